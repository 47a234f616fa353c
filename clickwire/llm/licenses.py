"""Licence scans: whole texts that are a known licence, by digest of a canonical form."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word, in canonical form last.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense", "organisation": "organization",
    "non infringement": "noninfringement", "merchantibility": "merchantability", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "acknowledgement": "acknowledgment", "per cent": "percent", "favour": "favor",
    "fulfil": "fulfill", "whilst": "while", "https": "http",
    "philosophy why not lgpl": "licenses why not lgpl",
}
# What follows "copyright" or an item (c) where a line of running text begins with it.
PROSE = (r"(?!\s*[,;.)\x22”]|-\p{L}|\s+(?:holders?|owners?|ownership|licen[cs]es?|notices?|statements?|laws?|patents?|interests?|rights?|"
         r"disclaimers?|treaty|permission|and|or|in|is|on|to|by|for|if|no|under|the|an?|any|all|you|your|accompany|prominently|resulting|status|doctrines?)\b)")
TITLE = (r"(?m)\A[^\p{L}\p{N}]*(?:[\p{L}\p{N}.-]+[ \t]+){1,5}licen[cs]e\b(?:[^\p{L}\p{N}\n]+[\p{L}\p{N}-]+)?[^\p{L}\p{N}\n]*$")
# Where the Free Software Foundation has been at home; its licences name the address of their time.
FSF_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301\s+USA")
FSF_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")
# The last words of the terms, before advice on how to apply them that many copies leave out.
TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """A text without case, punctuation, title, copyright lines and differences of spelling.

    A copyright line begins with the word or the sign, after marks at most, or grants no more
    than "all rights reserved". Running text may break its lines before these words and stays. A
    title is a first line of a few words that ends with "license", or with a short name after it.
    """
    lines = r"(?m)^[^\p{L}\p{N}©]*(?:copyright\b" + PROSE + r"|\(c\)" + PROSE + r"|©|all rights reserved).*$"
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), lines, " ")
    plain = F.regexp_replace(plain, TITLE, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, common in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.trim(F.regexp_replace(plain, " +", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def _wordings(text: str) -> set[str]:
    """The text with each address that it may name, and with and without what follows the terms."""
    moved = {FSF_ADDRESS.sub(address, text) for address in FSF_ADDRESSES}
    terms = {t[:t.index(TERMS_END)] for t in moved if TERMS_END in t}
    return moved | terms | {t + TERMS_END for t in terms}


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id, license_text`` of the licences that come with the library; add rows as needed.

    A licence has a row for each of its usual wordings. Files are named by the id, after which a
    ``+`` and a word may tell wordings apart.
    """
    files = sorted((Path(__file__).parent / "known_licenses").glob("*.txt"))
    rows = [(f.stem.split("+")[0], text) for f in files for text in sorted(_wordings(f.read_text("utf-8")))]
    return spark.createDataFrame(rows, "license_id string, license_text string")


def scan_licenses(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``digest`` and ``license_id``, NULL where the text is no known licence.

    The whole text must be the licence, but for case, punctuation, title, copyright lines and spelling.
    Missing and empty texts match nothing. Repeated rows stay; where ``known`` has the same text
    under several ids, the first in order counts.
    """
    licences = known.groupBy(digest(F.col("license_text")).alias("digest")).agg(F.min("license_id").alias("license_id")).where(
        F.col("digest") != F.sha2(F.lit(""), 256))
    kept = [c for c in docs.columns if c not in (text, "digest", "license_id")]
    return docs.select(*[F.col(f"`{c}`") for c in kept], digest(F.col(text)).alias("digest")).join(licences, "digest", "left").select(
        *[F.col(f"`{c}`") for c in kept], "digest", "license_id")
