"""Personal data in documents: patterns propose spans, checksums confirm them, context scores them.

Everything is a projection of Spark SQL expressions: no shuffle, no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.llm.spans import count_kind, cut, find_spans, labelled, once, pieces

#: Kinds that are always reported when their validator passes, in reporting order.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that are reported only from this score on.
SCORED_KINDS = ("iban", "ssn")
MIN_SCORE = 0.5
#: Code points before a span in which context words count.
CONTEXT_CHARS = 48

# A run of these characters can only begin a match at its start or right after the previous match
# (\G). Saying so keeps long runs linear; possessive quantifiers do the same for backtracking.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = (
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}|\x20[0-9]{1,3})?+"
    r"(?![A-Za-z0-9])"
)
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Score of a span that passed its validator, without any context word.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT_BONUS = 0.3
#: Words that make a span of the kind more likely to be what it looks like.
CONTEXT_WORDS = {
    "email": "e-?mail|mail|contact|write",
    "ip": "ip|address|server|host|login",
    "card": "card|visa|mastercard|credit|debit|payment",
    "phone": "phone|tel|mobile|call|fax|contact",
    "iban": "iban|account|bank|transfer|konto|cuenta|compte",
    "ssn": "ssn|social|security|insurance",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_ip(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _valid_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _valid_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _valid_iban(value: Column) -> Column:
    """ISO 7064 mod 97: country code and check digits move to the end, letters become 10 to 35."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(compact).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


def _scored(text: Column, spans: Column) -> Column:
    """Add a score from 0 to 1 to each span: its kind's own, more if a context word stands before."""

    def score(span: Column, before: Column) -> Column:
        value = F.lit(0.0)
        for kind, words in CONTEXT_WORDS.items():
            near = F.when(before.rlike(rf"(?i)\b(?:{words})"), CONTEXT_BONUS).otherwise(0.0)
            value = F.when(span["kind"] == kind, F.least(F.lit(1.0), near + BASE_SCORE[kind])).otherwise(value)
        return value

    def with_scores(found: Column) -> Column:
        def before(span: Column) -> Column:
            return cut(found["pieces"], F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])

        return F.transform(
            found["spans"], lambda span: once(before(span), lambda text: span.withField("score", score(span, text)))
        )

    none = F.array().cast("array<string>")
    parts = F.struct(spans.alias("spans"))
    return once(
        once(parts, lambda p: F.struct(p["spans"].alias("spans"), F.when(F.size(p["spans"]) > 0, pieces(text)).otherwise(none).alias("pieces"))),
        with_scores,
    )


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end, value, score) for one text column; NULL counts as empty.

    Base kinds come first, in the order of `BASE_KINDS`, each by position. Kinds in `SCORED_KINDS`
    follow if their score reaches `MIN_SCORE`.
    """
    text = F.coalesce(text, F.lit(""))
    base = F.concat(
        find_spans(text, "email", EMAIL, trigger="@"),
        find_spans(text, "ip", IP, _valid_ip),
        find_spans(text, "card", CARD, _valid_card),
        find_spans(text, "phone", PHONE, _valid_phone, trigger="+"),
        find_spans(text, "iban", IBAN, _valid_iban),
        find_spans(text, "ssn", SSN),
    )
    return F.filter(
        _scored(text, base),
        lambda span: ~span["kind"].isin(*SCORED_KINDS) | (span["score"] >= MIN_SCORE),
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and `spans`, the array that `personal_spans` gives.

    Repeated rows are reported once each, rows with a NULL id keep it, NULL and empty texts have no
    spans, and other columns are ignored, whatever their names.
    """
    return docs.select(F.col(id_col), personal_spans(F.col(text_col)).alias("spans"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per base kind, positions, and a digest of them."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(labelled(base).cast("binary"), 256).alias("base_sha256"),
        labelled(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("max_score"),
    )
