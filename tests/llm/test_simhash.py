"""Fingerprints and groups against versions that compare everything with everything."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rarebal.llm.components import connected_components
from rarebal.llm.simhash import drop_near_duplicates, group_fingerprints, near_duplicate_groups, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """Smallest reachable node of each, by walking over all pairs."""
    found = {}
    for start in sorted(nodes):
        reach = [start]
        while reach:
            at = reach.pop()
            if at not in found:
                found[at] = start
                reach += [n for n in nodes if n not in found and linked(at, n)]
    return found


def near(a, b):
    return (a ^ b).bit_count() <= 4


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(6)
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(7, 7), (200, 201), (201, 200)]
    edges += [(rng.randint(300, 500), rng.randint(300, 500)) for _ in range(120)]
    rng.shuffle(edges)
    linked = {frozenset(e) for e in edges}
    expected = plain_components({n for e in edges for n in e}, lambda a, b: frozenset((a, b)) in linked)
    found = connected_components(spark.createDataFrame([*edges, (None, 3)], "`a.x` long, b long"))
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in expected.items()}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    for _ in range(400):  # chains and clusters at distances around the limit
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        prints.append(value)
    rows = [(i, p - (1 << 64) * (p >> 63)) for i, p in enumerate(prints)]
    groups = group_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    found = {r.fingerprint % (1 << 64): r.component_id for r in groups.collect()}
    components = plain_components(set(prints), near)
    smallest = {}
    for i, p in reversed(list(enumerate(prints))):
        smallest[components[p]] = i
    assert found == {p: smallest[components[p]] for p in prints}
    with pytest.raises(ValueError):
        group_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long"), 3).collect()


def test_fingerprints_of_odd_texts(documents):
    texts = ["", None, " \n", "One two", "one  TWO", "a b c d", "A\x0bb c d É", "x " * 100_000, "\x1ca b"]
    docs = documents(texts).withColumn("fingerprint", F.lit("taken")).withColumn("key", F.lit(0))
    rows = near_duplicates(docs.union(docs)).collect()
    assert len(rows) == 2 * len(texts)
    found = {r.doc_id: r.fingerprint % (1 << 64) for r in rows}
    assert found == {i + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert near_duplicates(docs.limit(0)).collect() == []


def test_one_document_of_each_group_stays(spark, documents):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    base = " ".join(rng.choices(words, k=600))
    texts = [base, base + " end", "own words only here", base, None, ""]
    docs = documents(texts).withColumn("row", F.lit(1))
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long")).limit(1)
    kept = drop_near_duplicates(docs.union(docs).union(nameless))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(1, base), (3, texts[2])]
    assert kept.count() == 3
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_groups_that_share_their_smallest_id_both_stay(spark):
    rng = random.Random(10)
    one, two, three = (" ".join(rng.choices([f"w{i}" for i in range(3000)], k=600)) for _ in range(3))
    rows = [(1, one), (2, one + " end"), (1, two), (3, two + " end"), (None, three), (None, three + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len({plain_fingerprint(text) for _, text in rows}) > 3
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, two), (None, three)], key=str)


def test_every_document_has_its_group(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_components(set(texts), lambda a, b: near(prints[a], prints[b]))
    rows = near_duplicate_groups(spark, sf_small).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in texts
    }
