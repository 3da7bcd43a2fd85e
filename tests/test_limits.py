"""Results that must not depend on how rows are stored or on how large a plan would get."""

from __future__ import annotations

from pyspark.sql import functions as F
from rarebal.operators import balance, encoding


def test_a_rare_class_of_one_in_five_thousand(spark):
    rows = spark.range(100_020).withColumn("y", (F.col("id") < 20).cast("int"))
    out = balance.oversample_random(rows, "y", ["id"], "seed").groupBy("y").count().collect()
    counts = {r.y: r["count"] for r in out}
    assert counts[0] == 100_000 and abs(counts[1] - 100_000) < 5 * 100_000**0.5


def test_twenty_thousand_levels(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("level "), "id").alias("c"))
    fitted = encoding.fit_encoding(rows, ["c"])
    assert fitted.slots("c") == 19_999
    some = rows.limit(20).select("c", fitted.index("c").alias("i"), fitted.block("c").alias("b")).collect()
    assert all(r.b[int(r.i)] == 1.0 and sum(r.b) == 1.0 and len(r.b) == 19_999 for r in some)
