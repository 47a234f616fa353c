"""Search URLs: building the origin from a word, and reading the word back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes, keeping only A-Z a-z 0-9 - _ . ~ (a space is %20).

    ``url_encode`` is form encoding: it writes a space as '+', keeps '*' and encodes '~'.
    The three replacements turn it into strict percent-encoding (a literal '+' is already
    %2B, so no '+' in its output stands for anything else).
    """
    enc = F.url_encode(text)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def percent_decode(text: Column) -> Column:
    """Decode %XX sequences as UTF-8, leaving '+' as '+'; NULL when malformed."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def search_url(host, word: Column) -> Column:
    """``http://<host>/?q=<word>`` with the word percent-encoded."""
    h = host if isinstance(host, Column) else F.lit(host)
    return F.concat(F.lit("http://"), h, F.lit("/?q="), percent_encode(word))


# The first 'q' parameter of the query part: after '?', parameters split on '&', up to '#'.
_FIRST_Q = r"^[^?#]*+\?(?:[^&#]*+&)*?q=([^&#]*+)"
_HAS_Q = r"^[^?#]*+\?(?:[^&#]*+&)*?q="


def search_term(origin: Column) -> Column:
    """The percent-decoded value of the first ``q`` parameter; NULL when there is none."""
    raw = F.regexp_extract(origin, _FIRST_Q, 1)
    return F.when(origin.rlike(_HAS_Q), percent_decode(raw))
