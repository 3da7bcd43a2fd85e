"""Structured Streaming versions of the intake jobs.

Every job reads landed files as a stream (``spark.readStream`` with a declared schema) and keeps its
progress in a checkpoint folder, so a stopped or crashed run restarts where it left off, counting
no row twice and skipping none:

* running counts keep their totals in the streaming state store and rewrite a small result table
  after each micro-batch;
* row outputs go to Spark's file sink, whose commit log makes each micro-batch appear exactly once;
* per-batch outputs written from ``foreachBatch`` are appended with their batch id; a batch replayed
  after a crash appends the same rows again, and readers resolve such repeats, so no job ever
  deletes or overwrites what it was given.

Each ``start_*`` function returns the running ``StreamingQuery``; pass ``available_now=True`` to
process what has landed and stop (a scheduled incremental load).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rarebal.operators import classify, dedup, encoding, profile
from rarebal.operators.cleaning import INTAKE_TYPES, cast_columns, drop_marker_rows, label_as_int
from rarebal.operators.repeats import split_by_repeats
from rarebal.sources import replace
from rarebal.sources.parquet import write_parquet

LANDING_ORDER = ("ingested_at", "source_file", "line_no")


def read_landed(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in ``folder`` (oldest first).

    Spark passes over files that are older than ``maxFileAge`` when it first lists them. A copied file
    keeps its old time, so the limit is set beyond any real age.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _append_snapshot(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: append the batch's complete result with its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def read_running_result(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot written by a running-count stream. A replayed batch appends an identical
    copy of its snapshot, which ``distinct`` removes."""
    snapshots = spark.read.parquet(path)
    latest = snapshots.agg(F.max("batch_id").alias("_latest"))
    return (snapshots.join(F.broadcast(latest), snapshots["batch_id"] == latest["_latest"])
            .drop("batch_id", "_latest").distinct())


def start_missing_counts(source: DataFrame, result: str, checkpoint: str, *,
                         available_now: bool = True) -> StreamingQuery:
    """Running counts of missing bmi and smoking status over every landed row."""
    counts = profile.missing_counts(source, ("bmi", "smoking_status"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_snapshot(result)))
    return _trigger(writer, available_now).start()


def start_class_counts(source: DataFrame, result: str, checkpoint: str, *,
                       available_now: bool = True) -> StreamingQuery:
    """Running row counts per converted stroke label of rows whose smoking status is known."""
    cleaned = drop_marker_rows(source, "smoking_status", "Unknown")
    counts = cleaned.groupBy(label_as_int("stroke").alias("stroke")).agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_snapshot(result)))
    return _trigger(writer, available_now).start()


def start_clean_typed(source: DataFrame, folder: str, checkpoint: str, *, clean: bool = True,
                      available_now: bool = True) -> StreamingQuery:
    """Append landed rows, typed (and first cleaned, when ``clean``), to a Parquet folder."""
    rows = drop_marker_rows(source, "smoking_status", "Unknown") if clean else source
    typed = cast_columns(rows, INTAKE_TYPES)
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", folder))
    return _trigger(writer, available_now).start()


def ingest_new_files(spark: SparkSession, source: DataFrame, folder: str, checkpoint: str, ledger: str) -> None:
    """One incremental load: every file landed since the last run, typed, appended once.

    The stream's source log records which files each batch took and the sink's commit log which
    output belongs to a committed batch; a file is never split across batches, so it is loaded
    entirely or not at all, and a rerun after a failure resumes from the last committed batch. The
    ``ledger`` then gets one row per newly loaded source_file with its number of rows.
    """
    start_clean_typed(source, folder, checkpoint, clean=False, available_now=True).awaitTermination()
    loaded = spark.read.parquet(folder).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    known = spark.createDataFrame([], loaded.schema)
    if replace.exists(spark, ledger):
        known = spark.read.parquet(ledger)
    new = loaded.join(known.select(F.col("source_file").alias("_known")),
                      F.col("source_file").eqNullSafe(F.col("_known")), "left_anti")
    new.write.mode("append").parquet(ledger)


LINE = ("source_file", "line_no", "ingested_at")


def start_remove_repeats(source: DataFrame, folder: str, checkpoint: str, *,
                         available_now: bool = True) -> StreamingQuery:
    """Forward each landed line once, however late its file arrives.

    Repeats of a line share source_file, line_no and ingested_at. A batch's lines are compared with the
    stored ones of the same landing days, which are partitions of the output. A batch that runs again
    after a crash finds the lines it has stored already, so it adds only what is missing. Each task writes a range of
    days, or part of a large one, so that the number of files grows with the days and not with days times tasks.
    """
    columns = source.columns

    def forward(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        once, again = split_by_repeats(batch, LINE)
        lines = once.union(again.dropDuplicates(list(LINE))).withColumn("landed_on", F.date_format("ingested_at", "yyyy-MM-dd"))
        if replace.exists(spark, folder):
            days = [r[0] for r in lines.select(F.coalesce("landed_on", F.lit(""))).distinct().collect()]
            stored = spark.read.schema(lines.schema).parquet(folder)
            stored = stored.where(F.coalesce("landed_on", F.lit("")).isin(days)).select(
                *[F.col(c).alias(f"_{c}") for c in LINE])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE]
            lines = lines.join(stored, same, "left_anti")
        lines = lines.select(*columns, "landed_on").repartitionByRange("landed_on", *LINE)
        lines.write.mode("append").partitionBy("landed_on").parquet(folder)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(forward)
    return _trigger(writer, available_now).start()


def start_latest_per_id(source: DataFrame, table: str, checkpoint: str, *,
                        available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into a stored table with one row per id, the latest by landing order.

    Each merge writes the new table beside the old one and then puts it in its place (see
    :mod:`rarebal.sources.replace`). Merging a batch again after a crash gives the same table.
    """
    columns = source.columns

    def merge(batch: DataFrame, _: int) -> None:
        spark, rows = batch.sparkSession, batch.select(*columns)
        replace.restore(spark, table)
        if replace.exists(spark, table):
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(table))
        replace.replace_table(spark, table, lambda: dedup.latest_per_key(rows, "id", list(LANDING_ORDER)), write_parquet)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now).start()


def save_scoring_model(model, enc: encoding.CategoryEncoding, folder: str, spark: SparkSession) -> None:
    """Store a fitted logistic model and its category levels for a scoring stream."""
    model.write().save(f"{folder}/model")
    encoding.save_encoding(spark, enc, f"{folder}/levels")


def start_scoring(spark: SparkSession, requests: DataFrame, model_folder: str, folder: str,
                  checkpoint: str, columns: tuple[str, ...], *,
                  available_now: bool = True) -> StreamingQuery:
    """Score arriving requests with the stored model; append (request_id, id, probability,
    prediction) to a Parquet folder, each request once."""
    from pyspark.ml.classification import LogisticRegressionModel

    model = LogisticRegressionModel.load(f"{model_folder}/model")
    enc = encoding.load_encoding(spark, f"{model_folder}/levels")
    encoded = requests.select("request_id", "id", enc.features(columns).alias("features"))
    scores = classify.score(model, encoded, "features").select(
        "request_id", "id", "probability", F.col("prediction").cast("int").alias("prediction"))
    writer = (scores.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", folder))
    return _trigger(writer, available_now).start()
