"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from rarebal.llm import decontamination
from rarebal.llm.decontamination import contamination_report, drop_contaminated, find_benchmark_passages


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_report(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1 if own else 0):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def benchmark_of(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_equals_a_search_for_every_window(spark, documents, monkeypatch):
    rng = random.Random(11)
    few = ["the", "of", "Ünï", "a1", "x", "The", "and"]
    items = [(i, " ".join(rng.choices(few, k=rng.choice([1, 2, 3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(90, None), (91, "..."), (3, items[5][1]), (92, "one-off item; its words, all of them rare, fill more than a window")]
    texts = ["", None, "short"]
    for _ in range(80):
        parts = rng.choices(few, k=rng.randint(0, 30)) + [rng.choice(items)[1] or ""] + rng.choices(few, k=5)
        texts.append(rng.choice([" ", "-", ". "]).join(parts))
    docs = documents(texts).withColumn("ranges", F.lit("taken")).withColumn("row", F.lit(1))
    expected = {i + 1: plain_report(t, items) for i, t in enumerate(texts)}
    for chars in (1_000_000, 100):  # in one block and in several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        rows = find_benchmark_passages(docs, benchmark_of(spark, items)).collect()
        assert {r.row.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in rows} == expected


def test_only_contaminated_documents_go(spark, documents):
    item = "seven wise owls read old maps under one very bright lamp tonight"
    texts = ["They say " + item.upper() + "!", "seven wise owls read old maps under one", None, ""]
    docs = documents(texts)
    kept = drop_contaminated(docs.union(docs), benchmark_of(spark, [(1, item)]))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3, 3, 4, 4]
    assert drop_contaminated(docs, benchmark_of(spark, [])).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark_of(spark, [(1, item)])).collect() == []


def test_report_of_stored_tables(spark, sf_odd):
    items = [tuple(r) for r in spark.read.parquet(f"{sf_odd}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_odd}/documents.parquet").collect()}
    hits = 0
    for r in contamination_report(spark, sf_odd).collect():
        n_words, n_hit, found = plain_report(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        hits += r.contaminated
    assert hits


def test_an_item_and_a_document_that_repeat_one_word(spark, documents):
    docs = documents(["yes " * 200_000, "no " * 5])
    items = spark.createDataFrame([(1, "yes " * 20_000), (2, "yes " * 10), (3, "no no")], "item_id long, text string")
    began = time.monotonic()
    rows = find_benchmark_passages(docs, items).select("row.doc_id", "n_hit", "items").orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_hit, sorted(r["items"])) for r in rows] == [(1, 200_000, ["1", "2"]), (2, 5, ["3"])]
    assert time.monotonic() - began < 60
