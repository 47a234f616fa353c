import os
from pathlib import Path

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row_key string, ids string, prompt string"


@pytest.fixture(scope="session")
def word_pieces():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, None if i is None or i % 2 else "en", None, 0, "d", "r", "i", None) for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made up for the tests: missing, empty, blank, tied, repeated and very long texts."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one two"), (5, "one two"), (None, "no id here at all"),
            (7, "Größe é 漢字 🙂 x y"), (8, "again and again " * 20000), (9, "the same words in two rows"), (10, "the same words in two rows")]
