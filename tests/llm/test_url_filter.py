"""URL rules against a version that tries every rule on every URL."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

from rarebal.llm import url_filter
from rarebal.llm.url_filter import PAGE_RULES, judge_pages, judged, share_rules, url_host, url_path

RULES = "host string, path string, verdict string"


def fits(rule, host, path):
    return (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1])


def expected(rules, host, path):
    found = max((r for r in rules if fits(r, host, path)), key=lambda r: (len(r[0] + r[1]), r[2]), default=None)
    return (found[0] + found[1], found[2]) if found else (None, "allow")


def test_every_page_gets_the_longest_rule_that_fits(spark, sf_odd):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf_odd}/pages.parquet").collect()}
    rows = judge_pages(spark, sf_odd).collect()
    assert len(rows) == spark.read.parquet(f"{sf_odd}/pages.parquet").count()
    for row in rows:
        parts = urlsplit(urls[row.page_id] or "")
        assert (row.host, row.path) == (parts.netloc, parts.path)
        assert (row.rule, row.verdict) == expected(PAGE_RULES, row.host, row.path)
    assert {r.verdict for r in rows} == {"allow", "block"}


def test_many_rules_in_several_files(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_PER_FILE", 40)
    rng = random.Random(3)
    hosts = [".".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(150)]
    paths = ["", "/", "/a", "/ab/", "/b/a"]
    rules = [(h, rng.choice(paths), rng.choice(["allow", "block"])) for h in hosts]
    files = share_rules(spark.createDataFrame(rules, RULES))
    assert len(files.names) > 1
    urls = [(h, p + rng.choice(["", "x", "/"])) for h in {*hosts, "c.b.a", "c", ""} for p in paths]
    found = spark.createDataFrame(urls, "host string, path string").select("*", judged("host", "path", files).alias("f"))
    for row in found.collect():
        candidates = [r for r in rules if fits(r, row.host, row.path)]
        longest = max((len(r[0] + r[1]) for r in candidates), default=None)
        texts = {r[0] + r[1] for r in candidates if len(r[0] + r[1]) == longest} or {None}
        assert row.f.rule in texts
        assert row.f.verdict == max((r[2] for r in candidates if r[0] + r[1] == row.f.rule), default="allow")


def test_odd_urls_and_no_rules(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM", "a://b?://c/d", "x://H#/p", "://h/p?q", "ftp://é.com/É\n/x",
            "http://" + "a." * 50_000 + "com/en/" + "x" * 100_000]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select(url_host("url").alias("h"), url_path("url").alias("p"))
    found = [tuple(r) for r in df.collect()]
    assert found[:8] == [("", ""), ("", ""), ("", ""), ("www.example.com", ""), ("b", ""), ("h", ""), ("h", "/p"),
                         ("é.com", "/É\n/x")]
    files = share_rules(spark.createDataFrame(PAGE_RULES + [(None, "/", "block"), ("com", "/", "block")], RULES))
    last = df.select(judged("h", "p", files).alias("f")).collect()[-1].f
    assert tuple(last) == ("com/", "block")
    none = share_rules(spark.createDataFrame([], RULES))
    assert {tuple(r.f) for r in df.select(judged("h", "p", none, "block").alias("f")).collect()} == {(None, "block")}


def test_equal_digests_are_told_apart_by_their_texts(spark, monkeypatch):
    import pyarrow as pa
    import numpy as np
    from xxhash import xxh64_intdigest

    digest = np.array([xxh64_intdigest(b"net/", 42)], np.uint64).view(np.int64)[0]
    table = pa.table({"digest": [digest, digest], "rule": ["other/", "net/"], "verdict": ["allow", "block"]})
    monkeypatch.setattr(url_filter, "_mapped", lambda name: (table["digest"].to_numpy(), table))
    files = url_filter.RuleFiles(("made up",), 5, (1,))
    assert url_filter._judge(["net", "org"], ["/", "/"], files, "allow") == (["net/", None], ["block", "allow"])
