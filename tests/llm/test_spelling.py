import random
from collections import Counter

from clickwire.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 10 * counts[w] else None for w, v in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], -1)) for w, n in counts.items())


def test_variants_match_all_pairs(spark, monkeypatch):
    """Made-up words over few letters, near each other in every way; small tiles, so that blocks are cut."""
    monkeypatch.setattr(spelling, "TILE", 7)
    rng = random.Random(12)
    seen = []
    for _ in range(40):
        word = "".join(rng.choice("abéß×") for _ in range(rng.randrange(7, 11)))
        for _ in range(12):
            at, other = rng.randrange(len(word)), rng.choice("abéß")
            seen += [rng.choice([word[:at] + word[at + 1:], word[:at] + other + word[at:], word[:at] + other + word[at + 1:]])] * rng.choice([1, 2, 3, 30, 400])
        seen += [word] * rng.choice([2, 50, 5000])
    seen += ["x" * 30000, "x" * 30001] * 2 + ["short"] * 5
    words = spark.createDataFrame([(w, "n") for w in seen] + [(None, "n")], "word string, n string")
    counts = {w: n for w, n in Counter(seen).items() if len(w) >= 7 and n >= 2}
    found = spelling.spelling_variants(words)
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or -1) for r in found.collect()) == plain_variants(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([("ÉCOLEaBc étés, MOTHER-inlaws\nverylongword2x",), (None,), ("",)], "t string")
    assert [r[0] for r in rows.select(spelling.letter_runs(rows["t"], 7)).collect()] == [["Écoleabc", "inlaws"][:1] + ["verylongword"], None, []]
