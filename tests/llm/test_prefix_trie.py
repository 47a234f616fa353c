import hashlib
import random
from collections import defaultdict

import pytest

from clickwire.llm import lists, prefix_trie


def plain_trie(talks):
    """Every prefix of made-up conversations (id -> turns) with its members, counted one by one."""
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children(node), sum(not children(n) for n in subtree),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_trie_matches_plain_one(spark, monkeypatch):
    monkeypatch.setattr(lists, "SHORT", 40)  # so that the tour is ranked in several levels
    rng = random.Random(13)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "é", "long text"]))
    talks = {7 * i: [turn() for _ in range(rng.randrange(1, 6))] for i in range(60)} | {1000 + i: [("user", "same")] * 3 for i in range(30)}
    rows = [(c, None if n == 0 else n, role or None, text or None, "x") for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    turns = prefix_trie.in_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"))
    talks[5000] = []  # without turns
    convs = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie.prefix_trie(turns, convs)
    assert sorted(map(tuple, found.collect())) == plain_trie(talks)
    assert prefix_trie.prefix_trie(turns.limit(0), convs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 300])
def test_sums_to_end_of_lists(spark, monkeypatch, n):
    monkeypatch.setattr(lists, "SHORT", 20)
    order = list(range(1, n + 1))
    random.Random(3).shuffle(order)
    after = dict(zip(order, order[1:]))
    after.pop(order[n // 2], None) if n > 1 else None  # two lists
    rows = [(i, after.get(i), i, 1) for i in order]
    found = {r["id"]: (r["v"], r["w"]) for r in lists.sums_to_end(spark.createDataFrame(rows, "id long, next long, v long, w long"), ["v", "w"]).collect()}
    for i in order:
        chain = [i]
        while chain[-1] in after:
            chain.append(after[chain[-1]])
        assert found[i] == (sum(chain), len(chain))
    assert len(found) == n
