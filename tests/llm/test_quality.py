import random
import re
from collections import Counter

from clickwire.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_ones(make_docs, odd_texts):
    rng = random.Random(1)
    texts = odd_texts + [(100 + i, "".join(rng.choice(["a", "b ", "c\n", " d", "#", "é ", "\t"]) for _ in range(rng.randrange(120)))) for i in range(200)]
    found = quality.judge_quality(make_docs(texts)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(str, ((r["doc_id"], *(r[n] for n in names)) for r in found))) == sorted(
        map(str, ((i, *plain_counts(t)) for i, t in texts)))
    for row in found:
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])


def test_outliers_go_and_ordinary_texts_stay(make_docs):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    plain = [(2 * i, " ".join(word() for _ in range(rng.randrange(30, 200))) + ".") for i in range(400)]
    noisy = [(2 * i, " ".join(word() + "###" for _ in range(80))) for i in range(400, 420)]  # deliberately corrupted text
    docs = make_docs(plain + noisy)
    kept = quality.drop_poor_quality(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in plain}
    assert quality.drop_poor_quality(docs.limit(0)).count() == 0


def test_distances_grow_smoothly_with_a_source(spark):
    """One more document in a small source hardly moves the others' distances, at any size of it."""
    rng = random.Random(4)
    word = lambda longest: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, longest)))
    rows = [(i, " ".join(word(9 if i < 400 else 14) for _ in range(60)), "en", "large" if i < 400 else "small") for i in range(601)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").cache()
    found = [{r["doc_id"]: r["distance"] for r in quality.judge_quality(docs.where(f"doc_id < {n}")).where("doc_id >= 400").collect()}
             for n in (599, 600, 601)]
    for fewer, more in zip(found, found[1:]):
        assert all(abs(more[i] - d) < 0.05 * (1 + d) for i, d in fewer.items())


def test_short_lines_repeated_in_mixed_order_go(make_docs):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    plain = [(2 * i, "\n".join(" ".join(word() for _ in range(12)) for _ in range(rng.randrange(3, 15)))) for i in range(400)]
    labels = [word() for _ in range(30)]
    menus = [(2 * i, "\n".join(rng.choice(labels) for _ in range(90))) for i in range(400, 410)]  # made-up menus
    found = quality.judge_quality(make_docs(plain + menus)).collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if r["kept"]} == {i for i, _ in plain}
