"""Jobs over time: record histories, gaps filled from them, one spelling per category, and drift by month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.functions.missing import is_missing
from rarebal.functions.times import utc_date
from rarebal.operators.drift import category_drift
from rarebal.operators.history import fill_from_history, validity_periods
from rarebal.operators.spelling import harmonise_spelling
from rarebal.plans import sql_rules as sql
from rarebal.plans.common import CATEGORICAL, PROFILED, REQUESTS, clean, cleaned, intake
from rarebal.sources.parquet import write_parquet
from rarebal.sources.tables import read_table
from rarebal.workspace import output_dir

#: Id that one front end sends instead of a patient's.
PLACEHOLDER_ID = -1


def complete_requests_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening requests with missing bmi and smoking status filled in from what was last known of the
    patient when the request was made, and a flag per cell that tells where."""
    return fill_from_history(
        read_table(spark, data_dir, REQUESTS), intake(spark, data_dir), "id", "requested_at", "ingested_at",
        ["source_file", "line_no"], {c: is_missing(c) for c in ("bmi", "smoking_status")}, [PLACEHOLDER_ID])


def build_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient record's clinical values with the period in which they were the latest landed."""
    return validity_periods(intake(spark, data_dir), "id", "ingested_at", ["source_file", "line_no"], PROFILED)


def harmonise_category_spelling(spark: SparkSession, data_dir: str,
                                choose: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Landed rows, or those that ``choose`` takes of them, in which each category has one spelling. What was replaced
    is reported below the job folder."""
    landed = intake(spark, data_dir)
    rows, report = harmonise_spelling(landed, CATEGORICAL, choose(landed))
    write_parquet(report, f"{output_dir(spark, data_dir, 'harmonise_category_spelling')}/replaced", mode="overwrite")
    return rows


def category_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's screening requests depart from the training rows, per category column."""
    month = F.trunc(utc_date("requested_at"), "month")
    drift = category_drift(cleaned(spark, data_dir, row_key=False), clean(read_table(spark, data_dir, REQUESTS)),
                           month, CATEGORICAL)
    return drift.withColumnsRenamed({"period": "month_start", "row_count": "request_count"})


# Reference SQL (DuckDB, over the tables registered as views under their names).

def _last_known(c: str) -> str:
    return f"""(SELECT request_id, {c} FROM (
      SELECT r.request_id, i.{c}, row_number() OVER (PARTITION BY r.request_id
               ORDER BY i.ingested_at DESC, i.source_file DESC, i.line_no DESC) AS place
      FROM screening_requests r JOIN stroke_intake i ON r.id = i.id AND i.ingested_at <= r.requested_at
      WHERE r.id <> -1 AND {sql.missing('r.' + c)} AND NOT {sql.missing('i.' + c)}) WHERE place = 1)"""


COMPLETE_REQUESTS_FROM_HISTORY_SQL = f"""
SELECT r.* REPLACE (coalesce(b.bmi, r.bmi) AS bmi, coalesce(s.smoking_status, r.smoking_status) AS smoking_status),
       b.request_id IS NOT NULL AS bmi_filled, s.request_id IS NOT NULL AS smoking_status_filled
FROM screening_requests r LEFT JOIN {_last_known('bmi')} b ON r.request_id = b.request_id
     LEFT JOIN {_last_known('smoking_status')} s ON r.request_id = s.request_id"""

_CLINICAL = ", ".join(PROFILED)

BUILD_RECORD_HISTORY_SQL = f"""
WITH versions AS (SELECT id, ingested_at, row({_CLINICAL}) AS state, {_CLINICAL} FROM stroke_intake
                  QUALIFY row_number() OVER (PARTITION BY id, ingested_at ORDER BY source_file DESC, line_no DESC) = 1),
     changes AS (SELECT * FROM versions WINDOW w AS (PARTITION BY id ORDER BY ingested_at)
                 QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT id, {_CLINICAL}, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY id ORDER BY ingested_at) AS valid_to
FROM changes"""

_FORM = "trim(regexp_replace(lower({0}), '[ \\t\\n\\r\\x0B\\f_-]+', ' ', 'g'))"


def _spellings(c: str) -> str:
    return f"""(SELECT {c} AS old, first_value({c}) OVER (PARTITION BY {_FORM.format(c)} ORDER BY count(*) DESC, {c}) AS new
      FROM stroke_intake WHERE {c} IS NOT NULL GROUP BY {c})"""


HARMONISE_CATEGORY_SPELLING_SQL = f"""
SELECT i.* REPLACE ({", ".join(f"{c}_s.new AS {c}" for c in CATEGORICAL)}) FROM stroke_intake i
{" ".join(f"LEFT JOIN {_spellings(c)} {c}_s ON i.{c} = {c}_s.old" for c in CATEGORICAL)}"""

CATEGORY_DRIFT_BY_MONTH_SQL = f"""
WITH train AS ({sql.CLEANED}),
     requests AS (SELECT CAST(date_trunc('month', timezone('UTC', requested_at)) AS DATE) AS month_start, *
                  FROM screening_requests WHERE smoking_status <> 'Unknown'),
     t AS (SELECT column_name, value, count(*) / (SELECT count(*) FROM train) AS share
           FROM ({sql.unpivot('train')}) GROUP BY ALL),
     r AS (SELECT month_start, column_name, value, count(*) AS n
           FROM ({" UNION ALL ".join(f"SELECT month_start, '{c}' AS column_name, {c} AS value FROM requests" for c in CATEGORICAL)})
           GROUP BY ALL),
     groups AS (SELECT month_start, column_name, CAST(sum(n) AS BIGINT) AS request_count FROM r GROUP BY ALL),
     every AS (SELECT g.*, v.value FROM groups g JOIN (SELECT column_name, value FROM t UNION SELECT column_name, value FROM r) v
               ON g.column_name = v.column_name)
SELECT e.month_start, e.column_name, e.request_count,
       CASE WHEN (SELECT count(*) FROM train) > 0
            THEN sum(abs(coalesce(r.n, 0) / e.request_count - coalesce(t.share, 0))) / 2 END AS drift
FROM every e LEFT JOIN r ON r.month_start = e.month_start AND r.column_name = e.column_name
                         AND r.value IS NOT DISTINCT FROM e.value
     LEFT JOIN t ON t.column_name = e.column_name AND t.value IS NOT DISTINCT FROM e.value
GROUP BY e.month_start, e.column_name, e.request_count"""
