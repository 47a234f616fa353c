import os

import numpy as np
from tokenizers import Tokenizer

from clickwire.llm import packing


def test_pieces_hold_every_token_once(make_docs, odd_texts, word_pieces):
    rows = packing.pack_documents(make_docs(odd_texts), word_pieces, capacity=2048).collect()
    tokenizer = Tokenizer.from_str(word_pieces)
    whole = {}
    for row in sorted(rows, key=lambda r: (str(r["doc_id"]), r["piece"])):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] <= 2048
        if row["doc_id"] != 5:  # there twice
            assert row["start"] == len(whole.setdefault(row["doc_id"], []))
            whole[row["doc_id"]] += ids
    assert whole == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in odd_texts if i != 5}
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) == -(-sum(r["length"] for r in rows) // 2048)
    assert packing.pack_documents(make_docs(odd_texts).limit(0), word_pieces).count() == 0


def test_evolution_saves_bins_that_best_fit_wastes():
    """Triplets that fill bins exactly, where putting the longest first goes wrong."""
    rng = np.random.default_rng(4)
    first = rng.integers(380, 490, 40)
    second = rng.integers(250, (1000 - first) // 2)
    lengths = np.concatenate([first, second, 1000 - first - second])
    start = packing._settle(lengths, 1000, 6, rng)
    best = packing.evolve(lengths, start, 1000, 300, rng)[0]
    assert np.bincount(best, lengths).max() <= 1000
    assert best.max() < start[0].max()


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(8)
    lengths = rng.integers(1, 900, 500)
    one, other = packing._settle(lengths, 1000, 2, rng)
    for _ in range(20):
        one = packing.crossover(lengths, one, other, 1000, rng)
        assert len(one) == 500 and one.min() == 0 and np.bincount(one, lengths).max() <= 1000
