import hashlib
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickwire.llm import fingerprints, sentencepieces, token_counts, toxicity


def test_length_report_answers_any_limit(make_docs, odd_texts, word_pieces):
    tokenizer = Tokenizer.from_str(word_pieces)
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t in odd_texts]
    report = token_counts.length_report(token_counts.length_histogram(make_docs(odd_texts), word_pieces)).cache()
    limits = [0, 1, 2, 5, 100, 2048, 10 ** 9]
    assert token_counts.tokens_within(report, limits) == {n: sum(min(n, x) for x in lengths) for n in limits}
    assert token_counts.length_quantile(report, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]
    for row in report.collect():
        assert row["docs_from"] == sum(x >= row["length"] for x in lengths)
        assert row["tokens_from"] == sum(x for x in lengths if x >= row["length"])
    assert token_counts.length_report(token_counts.length_histogram(make_docs(odd_texts).limit(0), word_pieces)).count() == 0


def test_toxicity_is_learnt_on_other_rows(spark, make_docs, odd_texts):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) + (" you Rotter!" if i % 4 == 0 else "") for i in range(1200)]  # made-up insult
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = make_docs(list(enumerate(texts)) + [(5000, None), (5001, ""), (None, "Rotter")])
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(900, 1200))
    assert 0 < scores[5000] == scores[5001] < 0.5
    assert scores[5000] == pytest.approx((225 + 0.1) / 901)  # the share of toxic ones among the labelled
    assert toxicity.drop_toxic(make_docs(odd_texts), labels.limit(0)).count() == len(odd_texts)


def test_terms_of_an_edited_text_and_their_memory():
    """Made-up texts: cuts inside words, at white space and at either end; many different words."""
    text, added = " Élan  vital, (two)\tthree\n\nfour4 ", "Over the x"
    for cut in range(len(text) + 1):
        whole, kept = text.encode(), text[:cut].encode()
        found = fingerprints.edited_terms(whole, fingerprints.word_terms(whole), kept, added.encode())
        assert found.tolist() == fingerprints.word_terms(kept + added.encode()).tolist()
    assert fingerprints.word_terms(b"The, (the) THE").tolist() == [xxhash.xxh64_intdigest(b"the", 42)] * 3
    fingerprint = fingerprints.Fingerprinter(fingerprints.word_terms(b"one two"))
    tracemalloc.start()
    for i in range(100):
        fingerprint(fingerprints.word_terms(" ".join(f"word{i}x{k}" for k in range(1000)).encode()))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 1_000_000


def test_fingerprints_withstand_edits(make_docs, odd_texts):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = odd_texts + [(20 + i, " ".join(rng.sample(words, 100))) for i in range(60)]
    rows = fingerprints.compare_with_edits(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    ordered = sorted(((i, t or "") for i, t in texts), key=lambda r: -1 if r[0] is None else r[0])
    found = {r["doc_id"]: r for r in rows}
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        assert found[i]["n_chars"] == len(text)
        if i != 5:  # there twice
            assert found[i]["edited_sha256"] == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert found[9]["fingerprint"] == found[10]["fingerprint"] and found[9]["near_next"] == 1
    longer = [r for r in rows if (r["doc_id"] or 0) >= 20]
    assert np.mean([r["near_edited"] > r["near_next"] for r in longer]) > 0.9
    assert fingerprints.compare_with_edits(make_docs(texts).limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_sentence_pieces_equal_the_library(make_docs, odd_texts, model):
    official = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = odd_texts + [(50 + i, t) for i, t in enumerate([" ", "  a  b ", "<s> </s> <0x0A>", "line\nline\r\n", "▁ marker"])]
    encoded = sentencepieces.encode_pieces(make_docs(texts), model)
    assert encoded.columns.count("ids") == 1
    by_id = {r["doc_id"]: r for r in encoded.collect()}
    for i, text in texts:
        assert np.frombuffer(by_id[i]["ids"], "<u4").tolist() == official.encode(text or "")
        assert by_id[i]["round_trip"] == (official.decode(official.encode(text or "")) == (text or ""))
    back = {r["doc_id"]: r["text"] for r in sentencepieces.decode_pieces(encoded, model).collect()}
    assert all(back[i] == (t or "") for i, t in texts if by_id[i]["round_trip"])


def test_whole_texts_encode_alike(model):
    official, tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepieces.rebuild_tokenizer(model)
    for text in ("a plain line", "  two  spaces ", "naïve 漢字 🙂"):
        assert tokenizer.encode(text, add_special_tokens=False).ids == official.encode(text)
