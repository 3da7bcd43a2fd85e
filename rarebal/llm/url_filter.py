"""Allow and block rules for URLs, looked up in sorted arrays of 64-bit digests.

A rule names a host and the start of a path. It fits that host and all its subdomains where the URL's
path starts with the rule's. Of the rules that fit, the longest decides.

The rules are sorted by the digest of their text and stored as Arrow files in the shared folder. Spark
hands these to every executor, whose Python workers map the same file into memory: each process sees all
rules, and a machine holds them once. A batch of URLs is looked up in one binary search. Where a digest is
found, the rule's text is compared as well, so that two texts with one digest are never confused.
"""

from __future__ import annotations

import functools
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.workspace import fresh_dir

#: Rules in one file; a single one passes through the driver at a time.
RULES_PER_FILE = 1_000_000
#: Seed of Spark's `xxhash64`.
SEED = 42

# Rules for the hosts of `pages`: (host, start of the path, verdict).
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column | str) -> Column:
    """What stands between the first `://` and the path, with A-Z in lower case; '' if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host, up to `?` or `#`; '' if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class RuleFiles:
    """Names of the files that hold the rules, and how long their hosts and paths are."""

    names: tuple[str, ...]
    longest_host: int
    path_lengths: tuple[int, ...]


def _as_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's rules as one Arrow file."""
    rules = [batch for batch in batches if batch.num_rows]
    if rules:
        table, sink = pa.Table.from_batches(rules).combine_chunks(), pa.BufferOutputStream()
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["file"])


def share_rules(rules: DataFrame) -> RuleFiles:
    """Store rules (`host`, `path`, `verdict`) as sorted files and hand them to all executors.

    Rules without host, path or verdict are left out. Where one host and path has several verdicts,
    the last in alphabetical order holds, so `block` goes before `allow`.
    """
    spark = rules.sparkSession
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(F.concat(host, "path").alias("rule"), F.length("host").alias("hosts"), F.length("path").alias("paths"))
        .agg(F.max("verdict").alias("verdict"))
    )
    n, longest, lengths = rules.agg(F.count("*"), F.max("hosts"), F.collect_set("paths")).first()
    files = -(-n // RULES_PER_FILE)
    if not files:
        return RuleFiles((), 0, ())
    ordered = rules.select(F.xxhash64("rule").alias("digest"), "rule", "verdict").repartitionByRange(files, "digest")
    folder, names = fresh_dir(spark, "url_rules"), []
    for row in ordered.sortWithinPartitions("digest").mapInArrow(_as_file, "file binary").toLocalIterator():
        names.append(f"url-rules-{uuid.uuid4().hex}.arrow")
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{names[-1]}")
        out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
        out.write(row.file)
        out.close()
        spark.sparkContext.addFile(target.toString())
    return RuleFiles(tuple(names), longest, tuple(sorted(lengths)))


@functools.lru_cache(maxsize=64)
def _mapped(name: str) -> tuple[np.ndarray, pa.Table]:
    """A file's digests and rules, read from disk only where they are looked at."""
    table = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).read_all()
    return table.column("digest").chunk(0).to_numpy(), table


def _candidates(host: str, path: str, files: RuleFiles) -> Iterator[str]:
    """Texts of all rules that would fit, the longest host and then the longest path first."""
    starts = [path[:n] for n in reversed(files.path_lengths) if n <= len(path)]
    at = 0
    while at >= 0:
        if len(host) - at <= files.longest_host:
            for start in starts:
                yield host[at:] + start
        dot = host.find(".", max(at, len(host) - files.longest_host - 1))
        at = dot + 1 if dot >= 0 else -1


def _judge(hosts: list[str], paths: list[str], files: RuleFiles, default: str) -> tuple[list, list]:
    from xxhash import xxh64_intdigest

    texts, owners = [], []
    for n, (host, path) in enumerate(zip(hosts, paths, strict=True)):
        found = list(_candidates(host, path, files))
        texts += found
        owners += [n] * len(found)
    digests = np.array([xxh64_intdigest(t.encode("utf-8", "surrogatepass"), SEED) for t in texts], np.uint64).view(np.int64)
    rules, verdicts = [None] * len(hosts), [default] * len(hosts)
    for name in files.names:
        sorted_digests, table = _mapped(name)
        first = np.searchsorted(sorted_digests, digests)
        last = np.searchsorted(sorted_digests, digests, "right")
        for n in np.flatnonzero(first < last):
            for at in range(first[n], last[n]):
                better = len(texts[n]) > len(rules[owners[n]] or "")
                if better and table["rule"][at].as_py() == texts[n]:
                    rules[owners[n]], verdicts[owners[n]] = texts[n], table["verdict"][at].as_py()
    return rules, verdicts


def judged(host: Column | str, path: Column | str, files: RuleFiles, default: str = "allow") -> Column:
    """Struct of the `rule` that decides on a host and path, and its `verdict`.

    Where no rule fits, `rule` is NULL and `verdict` the default. NULL counts as an empty text.
    """

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        rules, verdicts = _judge(hosts.fillna("").tolist(), paths.fillna("").tolist(), files, default)
        return pd.DataFrame({"rule": pd.Series(rules, dtype=object), "verdict": pd.Series(verdicts, dtype=object)})

    return judge(host, path)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host and path, the rule that decides on it and the verdict.

    Pages that no rule fits are allowed, also those without a URL.
    """
    files = share_rules(spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string"))
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    pages = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    return pages.withColumn("found", judged("host", "path", files)).select("page_id", "host", "path", "found.*")
