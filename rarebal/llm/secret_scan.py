"""Credentials in documents, told apart by how many owners hold the same value.

A value that many owners publish is an example copied from a manual. One that a single owner holds
looks live. Everything runs on Spark SQL expressions, joins and partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.llm.spans import count_kind, cut, find_spans, labelled, once, pieces, running
from rarebal.workspace import checkpoint

#: Kinds in reporting order; spans at the same position keep it.
BASE_KINDS = ("assign", "access", "hex")
PROVIDER_KINDS = ("provider", "key_block")

ASSIGN = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: Token prefixes that hosting, chat and payment services document for their own keys.
PROVIDER = r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{20,}+|sk_live_[A-Za-z0-9]{20,}+)"
KEY_BLOCK = r"-----BEGIN (?:[A-Z]{2,10} ){0,2}PRIVATE KEY-----"

#: A value held by at least this many owners is a copied example.
EXAMPLE_OWNERS = 4
MIN_ASSIGNED_CHARS = 6


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end, value) for one text column, by position; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    spans = F.concat(
        find_spans(
            text,
            "assign",
            ASSIGN,
            lambda value: F.length(F.regexp_extract(value, ASSIGN, 2)) >= MIN_ASSIGNED_CHARS,
        ),
        find_spans(text, "access", ACCESS, trigger="AKIA"),
        find_spans(text, "hex", HEX),
        find_spans(text, "provider", PROVIDER),
        find_spans(text, "key_block", KEY_BLOCK, trigger="-----BEGIN "),
    )
    kinds = F.array(*map(F.lit, BASE_KINDS + PROVIDER_KINDS))
    ordered = F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("order"), s.alias("span")),
        )
    )
    return F.transform(ordered, lambda s: s["span"])


def _secret(span: Column) -> Column:
    """Hash of the credential alone, so that `token=x` and `token: x` count as the same one."""
    value = F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 2)).otherwise(span["value"])
    return F.xxhash64(value)


def ownership(found: DataFrame) -> DataFrame:
    """`n_owners` and `n_repositories` for each secret of rows with (secrets, owner, repository).

    Repeats are combined before each shuffle, so a secret in a third of all rows costs a few rows
    per task. A NULL owner or repository counts as one owner or repository of its own.
    """
    each = found.select(F.explode("secrets").alias("secret"), "owner", "repository").distinct()
    by_owner = each.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("secret").agg(
        F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories")
    )


def find_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "source",
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Each input row as struct `row` (only its columns `keep`, if given), with `spans`: (kind, start, end, value, n_owners,
    n_repositories, live).

    A span is live if fewer than `EXAMPLE_OWNERS` owners hold its value. Repeated rows are reported
    once each and count once for their owner; NULL and empty texts have no spans. The input's own
    columns stay inside `row`, so their names cannot clash with the new ones.
    """
    owner = F.col(owner) if isinstance(owner, str) else owner
    repository = F.col(repository) if isinstance(repository, str) else repository
    spans = secret_spans(F.col(text_col))

    # Exploding a one-row list that may be empty evaluates the patterns once; a filter on their
    # result would run them a second time.
    found = F.struct(
        F.transform(spans, _secret).alias("secrets"), owner.alias("owner"), repository.alias("repository")
    )
    holding = docs.select(F.explode(F.filter(F.array(found), lambda f: F.size(f["secrets"]) > 0)).alias("f"))
    holding = checkpoint(holding.select("f.*").distinct())

    # One row per distinct list of secrets carries the verdicts of all of them, in their order, so a document
    # joins once. Documents without secrets get a key of their own and spread over all partitions.
    def key_of(secrets: Column) -> Column:
        return F.struct(F.xxhash64(secrets).alias("a"), F.xxhash64(F.lit(1), secrets).alias("b"))

    lists = holding.select(key_of(F.col("secrets")).alias("key"), "secrets").dropDuplicates(["key"])
    verdicts = (
        lists.select("key", F.posexplode("secrets").alias("position", "secret"))
        .join(ownership(holding), "secret")
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("position", "n_owners", "n_repositories"))).alias("held"))
    )
    own_key = F.struct(F.xxhash64(*[c for c in docs.columns if c != text_col]).alias("a"), F.lit(0).cast("long").alias("b"))
    keyed = (
        docs.select(F.struct(*(keep or docs.columns)).alias("row"), own_key.alias("own_key"), spans.alias("spans"))
        .withColumn("secrets", F.transform("spans", _secret))
        .withColumn("key", F.when(F.size("secrets") > 0, key_of(F.col("secrets"))).otherwise(F.col("own_key")))
    )

    def judged(span: Column, position: Column) -> Column:
        held = F.get("held", position)
        return (
            span.withField("n_owners", held["n_owners"])
            .withField("n_repositories", held["n_repositories"])
            .withField("live", held["n_owners"] < EXAMPLE_OWNERS)
        )

    return keyed.join(verdicts, "key", "left").select("row", F.transform("spans", judged).alias("spans"))


def mask_secrets(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows given to `find_secrets`, every secret in their text replaced by a placeholder.

    Live-looking secrets become `<secret>` and copied examples `<example-secret>`. Where spans
    overlap, the text up to the furthest end is replaced once, as live if any of them is.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))

    def mark(live: Column) -> Column:
        return F.when(live, F.lit("<secret>")).otherwise(F.lit("<example-secret>"))

    # Furthest end and number of live spans up to each span tell where the spans that overlap begin and end.
    found_spans = F.struct(
        pieces(text).alias("pieces"),
        running(F.transform("spans", lambda s: s["end"]), F.greatest).alias("ends"),
        running(F.transform("spans", lambda s: s["live"].cast("int")), lambda x, before: x + before).alias("live"),
    )

    def join(f: Column) -> Column:
        last = F.size("spans") - 1
        starts = F.transform("spans", lambda s, i: F.when((i == 0) | (s["start"] >= F.get(f["ends"], i - 1)), i))

        def replaced(first: Column, n: Column, firsts: Column) -> Column:
            until = F.coalesce(F.get(firsts, n + 1) - 1, last)
            live = F.get(f["live"], until) > F.coalesce(F.get(f["live"], first - 1), F.lit(0))
            kept = cut(f["pieces"], F.coalesce(F.get(f["ends"], first - 1), F.lit(0)), F.get("spans", first)["start"])
            return F.concat(kept, mark(live))

        marked = once(F.array_compact(starts), lambda firsts: F.transform(firsts, lambda first, n: replaced(first, n, firsts)))
        rest = cut(f["pieces"], F.get(f["ends"], last), F.length(text))
        return F.concat(F.array_join(marked, ""), rest)

    masked = once(found_spans, join)
    clean = F.when(F.size("spans") == 0, F.col("row")[text_col]).otherwise(masked)
    return found.select(F.col("row").withField(text_col, clean).alias("row")).select("row.*")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per base kind, positions, a digest, and how many look live.

    A document's source is its owner; each language section of a source is a repository.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    found = find_secrets(docs, "source", F.struct("source", "lang"), keep=["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(labelled(base).cast("binary"), 256).alias("base_sha256"),
        labelled(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
