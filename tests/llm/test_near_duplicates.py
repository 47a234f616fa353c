import random

import xxhash
from pyspark.sql import functions as F

from clickwire.llm import simhash
from clickwire.operators.components import connected_components


def plain_simhash(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """The smallest member that each node reaches, by plain search."""
    root = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += [n for n in nodes if n not in root and linked(node, n)]
    return root


def test_fingerprints_follow_their_definition(make_docs, odd_texts):
    rows = simhash.near_duplicates(make_docs(odd_texts)).select("doc_id", simhash.hex_digits(F.col("fingerprint"))).collect()
    expected = [(i, f"{plain_simhash(t, 3):016x}") for i, t in odd_texts]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def linked_groups(spark, values, distance):
    fps = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    found = {r["node"]: r["root"] for r in connected_components(simhash.fingerprint_links(fps, distance)).collect()}
    return {v: found.get(signed(v), signed(v)) for v in values}


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):  # chains of small changes
        for _ in range(6):
            for _ in range(rng.choice([1, 2, 3])):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    for distance in (0, 1, 2):
        root = groups(values, lambda a, b: (a ^ b).bit_count() <= distance)
        found = linked_groups(spark, values, distance)
        assert len(set(found.values())) == len(set(root.values()))
        assert len({(found[v], root[v]) for v in values}) == len(set(root.values()))


def test_crowded_buckets_lose_no_link(spark):
    """Hundreds of fingerprints that share one half, more than a bucket may hold."""
    rng = random.Random(5)
    values = {(7 << 32) | sum(1 << b for b in rng.sample(range(32), rng.choice([3, 4, 9]))) for _ in range(500)}
    values |= {v ^ (1 << 40) for v in list(values)[::7]}
    for distance in (1, 2):
        root = groups(values, lambda a, b: (a ^ b).bit_count() <= distance)
        found = linked_groups(spark, values, distance)
        assert len({(found[v], root[v]) for v in values}) == len(set(found.values())) == len(set(root.values()))


def test_one_document_of_each_group_stays(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [1, 4, 5, 7, 8, 9]
    assert kept.where("doc_id is null").count() == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_become_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {(i, 0) for i in range(301)}
