import random
import re

from clickwire.llm import decontamination


def plain_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    mine, hit, found = words(text), set(), set()
    for item, body in items:
        theirs = words(body)
        n = min(10, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else ()
        for i in range(len(mine) - n + 1):
            if n and tuple(mine[i:i + n]) in windows:
                hit.update(range(i, i + n))
                if item is not None:
                    found.add(str(item))
    return len(mine), len(hit), sorted(found)


def test_shared_passages_match_plain_search(spark, make_docs, odd_texts):
    """Texts over few words, so that windows overlap, repeat and almost match; some items are short."""
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choice(["a", "B", "É", "é", "d1", "漢"]) for _ in range(n))
    long_items = [(i, text(rng.randrange(10, 25))) for i in range(30)]
    texts = odd_texts + [(100 + i, ", ".join([text(rng.randrange(30)), rng.choice(long_items)[1][rng.randrange(9):], text(5)])) for i in range(150)]
    short = [(40, "a d1 漢"), (41, "again"), (42, "x"), (43, ""), (44, None), (None, "é é é d1 d1"), (1, "a second text of item 1")]
    for items in (long_items, long_items + short):
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        found = decontamination.shared_passages(make_docs(texts), benchmark).collect()
        assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in found) == sorted(
            (str(i), *plain_hits(t, items)) for i, t in texts)
    assert decontamination.drop_contaminated(make_docs(texts), benchmark.limit(0)).count() == len(texts)
    assert decontamination.shared_passages(make_docs(texts).limit(0), benchmark).count() == 0
