"""The landed-cell rules written as portable SQL (DuckDB dialect), for reference queries that restate
what the Spark jobs compute."""

from __future__ import annotations


_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def stripped(c: str) -> str:
    return f"trim({c}, {_BLANKS})"


def missing(c: str) -> str:
    """The missing-cell rule of :mod:`rarebal.functions.missing` for a text column."""
    return (f"coalesce({c} IS NULL OR {c} = '' OR contains({c}, 'Unknown') OR contains({c}, 'N/A') "
            f"OR lower({stripped(c)}) = 'nan', true)")


def to_double(c: str) -> str:
    s = stripped(c)
    return (f"(CASE WHEN regexp_full_match({s}, '{_NUMBER}') OR lower({s}) = 'nan' "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def to_int(c: str) -> str:
    d = to_double(c)
    return f"(CASE WHEN isnan({d}) THEN NULL ELSE TRY_CAST(trunc({d}) AS INTEGER) END)"


def typed_intake_columns(prefix: str = "") -> str:
    """Select list of the intake columns with the clinical cells converted."""
    p = prefix
    return ", ".join([
        f"{p}id AS id", f"{p}gender AS gender", f"{to_int(p + 'age')} AS age",
        f"{to_int(p + 'hypertension')} AS hypertension", f"{to_int(p + 'heart_disease')} AS heart_disease",
        f"{p}ever_married AS ever_married", f"{p}work_type AS work_type",
        f"{p}residence_type AS residence_type", f"{to_double(p + 'avg_glucose_level')} AS avg_glucose_level",
        f"{to_double(p + 'bmi')} AS bmi", f"{p}smoking_status AS smoking_status",
        f"{to_int(p + 'stroke')} AS stroke", f"{p}facility AS facility", f"{p}source_file AS source_file",
        f"{p}line_no AS line_no", f"{p}recorded_at AS recorded_at", f"{p}ingested_at AS ingested_at",
    ])


TEXT_COLUMNS = ("gender", "age", "hypertension", "heart_disease", "ever_married", "work_type",
                "residence_type", "avg_glucose_level", "bmi", "smoking_status", "stroke", "facility",
                "source_file")


def empty_as_null_columns() -> str:
    """Select list of the intake columns with '' read back as NULL, as after a CSV round trip."""
    cols = []
    for c in ("id", *TEXT_COLUMNS[:12], "source_file", "line_no", "recorded_at", "ingested_at"):
        cols.append(f"nullif({c}, '') AS {c}" if c in TEXT_COLUMNS else c)
    return ", ".join(cols)


CLEANED = "SELECT * FROM stroke_intake WHERE smoking_status <> 'Unknown'"

CATEGORICAL = ("gender", "ever_married", "work_type", "residence_type", "smoking_status")


def unpivot(table: str, columns=CATEGORICAL) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM {table}" for c in columns)
