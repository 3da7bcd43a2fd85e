"""Testing, choosing and explaining the stroke risk model on one current row per patient.

All models whose features are the category blocks are fitted and tested on counts per category combination. One
pass over the patients gives the counts per quarter or fold, and every training or test part is a sum of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebal.functions.times import utc_date
from rarebal.operators import classify
from rarebal.operators.balance import ClassSizes, replication_factor
from rarebal.operators.cleaning import INTAKE_TYPES, cast_columns
from rarebal.operators.dedup import latest_per_key
from rarebal.operators.encoding import CategoryEncoding, fit_encoding, unpivot_pairs
from rarebal.operators.evaluate import area_under_curve
from rarebal.operators.joins import stored
from rarebal.operators.model_store import save_classifier
from rarebal.operators.spelling import spelled_like
from rarebal.plans.common import CATEGORICAL, LABEL, NUMERIC, clean, labelled
from rarebal.plans.history import PLACEHOLDER_ID, complete_requests_from_history, harmonise_category_spelling
from rarebal.plans.records import current_records, deduplicate_intake_records
from rarebal.sources.replace import replace_table
from rarebal.workspace import output_dir

FOLDS = 5
NUM_TREES = 10
#: Candidates in the order in which ties are decided: model and depth of its trees.
CANDIDATES: tuple[tuple[str, int | None], ...] = (
    ("logistic_regression", None), ("decision_tree", 3), ("decision_tree", 5), ("decision_tree", 8),
    ("random_forest", 3), ("random_forest", 5), ("random_forest", 8))
#: Steps of risk within which a call list is sorted.
RISK_STEPS = 1000
#: Models fitted at a time. Each is a series of small jobs, which leave most cores idle.
AT_ONCE = 8


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per patient with a known smoking status and a label of 0 or 1."""
    return labelled(clean(deduplicate_intake_records(spark, data_dir)))


def _counts(rows: DataFrame, part: Column) -> DataFrame:
    """Stored counts per part, category combination and label."""
    return stored(rows.groupBy(part.alias("part"), *CATEGORICAL, LABEL).agg(F.count(F.lit(1)).alias("n")))


def _training(counts: DataFrame, sizes: ClassSizes) -> tuple[DataFrame, CategoryEncoding]:
    """Weighted rows for the classifiers from counts of training rows, and the encoding fitted on them. Each row of
    the minority counts floor(n0 / n1) times."""
    weight = F.when(F.col(LABEL) == 1, F.sum("n") * replication_factor(sizes)).otherwise(F.sum("n")).cast("double")
    combos = counts.groupBy(*CATEGORICAL, LABEL).agg(weight.alias(classify.WEIGHT))
    enc = fit_encoding(combos, CATEGORICAL, classify.WEIGHT)
    # Sorted, so that the optimisers sum in one order and a refit gives the same model.
    rows = combos.orderBy(*[F.col(c).asc_nulls_first() for c in [*CATEGORICAL, LABEL]])
    return stored(rows.select(enc.known_features().alias(classify.FEATURES),
                              F.col(LABEL).cast("double").alias(classify.LABEL), classify.WEIGHT)), enc


def _tested(model, enc: CategoryEncoding, counts: DataFrame, *keep: Column) -> DataFrame:
    """Test rows per category combination: ``probability`` and the number of ``ones`` and ``zeros``."""
    combos = counts.groupBy(*CATEGORICAL).agg(F.sum(F.when(F.col(LABEL) == 1, F.col("n")).otherwise(0)).alias("ones"),
                                              F.sum(F.when(F.col(LABEL) == 0, F.col("n")).otherwise(0)).alias("zeros"))
    scored = classify.score(model, combos.withColumn("_features", enc.known_features()), "_features")
    return scored.select(*keep, "probability", "ones", "zeros")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def backtest_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the logistic model, fitted on all patients recorded before a quarter, ranks and catches that quarter's.

    One row per calendar quarter (UTC) with patients, before which both classes occur, the majority no smaller.
    """
    rows = patients(spark, data_dir).where("recorded_at IS NOT NULL")
    counts = _counts(rows, F.to_date(F.date_trunc("quarter", utc_date("recorded_at"))))
    sizes = {(r.part, r[LABEL]): r.n for r in counts.groupBy("part", LABEL).agg(F.sum("n").alias("n")).collect()}
    quarters, n0, n1 = [], 0, 0
    for quarter in sorted({part for part, _ in sizes}):
        if n0 >= n1 > 0:
            quarters.append((quarter, ClassSizes(n0, n1)))
        n0, n1 = n0 + sizes.get((quarter, 0), 0), n1 + sizes.get((quarter, 1), 0)

    def test(quarter, before: ClassSizes) -> DataFrame:
        training, enc = _training(counts.where(F.col("part") < F.lit(quarter)), before)
        return _tested(classify.fit_logistic(training), enc, counts.where(F.col("part") == F.lit(quarter)),
                       F.lit(quarter).alias("quarter_start"), F.lit(before.majority + before.minority).cast("long").alias("training_rows"))

    if not quarters:
        return spark.createDataFrame([], "quarter_start date, training_rows long, test_rows long, stroke_rows long, "
                                         "flagged_rows long, caught_rows long, auc double")
    with ThreadPoolExecutor(AT_ONCE) as pool:
        tested = _union(list(pool.map(lambda q: test(*q), quarters)))
    flagged = F.col("probability") > 0.5
    both = F.col("ones") + F.col("zeros")
    return area_under_curve(
        tested, ["quarter_start", "training_rows"], "probability", "ones", "zeros",
        F.sum(both).alias("test_rows"), F.sum("ones").alias("stroke_rows"),
        F.sum(F.when(flagged, both).otherwise(0)).alias("flagged_rows"),
        F.sum(F.when(flagged, F.col("ones")).otherwise(0)).alias("caught_rows"))


def _fit(model: str, depth: int | None, training: DataFrame):
    if model == "logistic_regression":
        return classify.fit_logistic(training)
    if model == "decision_tree":
        return classify.fit_decision_tree(training, max_depth=depth)
    return classify.fit_random_forest(training, num_trees=NUM_TREES, max_depth=depth)


def tune_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifiers and tree depths compared by cross-validation over patients; the best is fitted on all.

    A patient's fold is the id's remainder by five. The chosen model is stored with its encoding below the job
    folder, where :func:`rarebal.operators.model_store.score_with` finds it.
    """
    counts = _counts(patients(spark, data_dir), F.pmod("id", F.lit(FOLDS)))
    by_fold = {(r.part, r[LABEL]): r.n for r in counts.groupBy("part", LABEL).agg(F.sum("n").alias("n")).collect()}

    def sizes(left_out: int | None) -> ClassSizes:
        return ClassSizes(*[sum(n for (fold, y), n in by_fold.items() if y == label and fold != left_out) for label in (0, 1)])

    folds = sorted({fold for fold, _ in by_fold})
    with ThreadPoolExecutor(AT_ONCE) as pool:
        training = dict(zip(folds, pool.map(lambda f: _training(counts.where(F.col("part") != f), sizes(f)), folds)))

        def test(task: tuple[int, int]) -> DataFrame:
            candidate, fold = task
            rows, enc = training[fold]
            return _tested(_fit(*CANDIDATES[candidate], rows), enc, counts.where(F.col("part") == fold),
                           F.lit(candidate).alias("candidate"), F.lit(fold).alias("fold"))

        tested = list(pool.map(test, [(c, f) for c in range(len(CANDIDATES)) for f in folds]))
        # One plan per candidate keeps the plans small; together they run at once.
        scores = dict(enumerate(pool.map(_fold_areas, [tested[c * len(folds):(c + 1) * len(folds)] for c in range(len(CANDIDATES))])))
    means = {c: sum(a) / len(a) for c, a in scores.items() if a}
    best = max(means, key=lambda c: (means[c], -c), default=None)
    if best is not None:
        rows, enc = _training(counts, sizes(None))
        model = _fit(*CANDIDATES[best], rows)
        replace_table(spark, f"{output_dir(spark, data_dir, 'tune_classifiers')}/model", lambda: None,
                      lambda _, folder: save_classifier(spark, model, enc, folder))
    report = [(name, depth, sum(by_fold.values()), means.get(c), min(scores[c], default=None), c == best)
              for c, (name, depth) in enumerate(CANDIDATES)]
    return spark.createDataFrame(report, "model string, max_depth int, test_rows long, mean_auc double, lowest_auc double, chosen boolean")


def _fold_areas(tested: list[DataFrame]) -> list[float]:
    """A candidate's area under the curve in each fold that has both labels."""
    areas = area_under_curve(_union(tested), ["fold"], "probability", "ones", "zeros").where("auc IS NOT NULL")
    return [r.auc for r in areas.orderBy("fold").collect()]


@dataclass(frozen=True)
class FullModel:
    """A logistic model of numbers and category levels, fitted on complete rows.

    ``levels`` has (level, rows, rows of label 1) per column, the most frequent level first. It is the reference:
    its block is all zeros, and so is that of a level the fit never saw.
    """

    model: object | None
    enc: CategoryEncoding
    numeric: tuple[str, ...]
    levels: dict[str, list[tuple[str | None, int, int]]]
    total: int
    ones: int

    def features(self) -> Column:
        return F.concat(F.array(*self.numeric), *[self.enc.block(c) for c in self.enc.columns if self.enc.slots(c)])

    def odds_ratios(self) -> dict[tuple[str, int | None], float]:
        """By column and, for categories, the level's place in ``levels``."""
        if self.model is None:
            return {}
        odds = iter(np.exp(self.model.coefficients.toArray()).tolist())
        ratios: dict[tuple[str, int | None], float] = {(c, None): next(odds) for c in self.numeric}
        for c in self.enc.columns:
            place = {level: n for n, (level, _, _) in enumerate(self.levels[c])}
            ratios |= {(c, place[level]): next(odds) for level in self.enc.levels[c][:-1]}
        return ratios


def fit_full_model(rows: DataFrame, label: str, numeric: tuple[str, ...], categorical: tuple[str, ...]) -> FullModel:
    """Maximum-likelihood fit, without penalty, on stored rows without missing numbers.

    Levels whose rows all have one label have no finite coefficient. They tell nothing about the other features, so
    the fit leaves their rows out.
    """
    found = unpivot_pairs(rows, categorical, label).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("ones")).collect()
    found = sorted(found, key=lambda r: (-r.n, r.value is None, r.value or ""))
    levels = {c: [(r.value, r.n, r.ones) for r in found if r.column_name == c] for c in categorical}
    total, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0))).first()
    finite, fitted = _levels_with_both_labels(rows, label, {c: [v for v, _, _ in own] for c, own in levels.items()})
    # The encoding drops a column's last level, so the most frequent one goes last.
    enc = CategoryEncoding(tuple(categorical), {c: tuple(reversed(finite[c])) for c in categorical})
    full = FullModel(None, enc, tuple(numeric), levels, total, ones)
    if not 0 < ones < total or fitted.isEmpty():
        return full
    training = stored(fitted.select(full.features().alias(classify.FEATURES), F.col(label).cast("double").alias(classify.LABEL),
                                    F.lit(1.0).alias(classify.WEIGHT)))
    return replace(full, model=classify.fit_logistic(training))


def complete_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per patient, stored: one spelling per category, five numbers, and the label. Patients without a
    number, a known smoking status or a label are left out."""
    rows = harmonise_category_spelling(spark, data_dir, current_records)
    rows = cast_columns(labelled(clean(rows)), {c: INTAKE_TYPES[c] for c in NUMERIC})
    return stored(rows.where(_complete()).select("id", *CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in NUMERIC], LABEL))


def _complete() -> Column:
    """Whether all numbers are known. NaN is greater than infinity, so one comparison finds both it and NULL."""
    complete = F.lit(True)
    for c in NUMERIC:
        complete = complete & (F.col(c).cast("double") <= F.lit(float("inf")))
    return complete


def risk_factor_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of every clinical feature with the others held equal, from one logistic fit on all ten.

    Numbers count per unit, category levels against the column's most frequent one. Levels whose patients all
    have one label have no finite ratio (NULL).
    """
    return odds_ratio_table(spark, fit_full_model(complete_patients(spark, data_dir), LABEL, NUMERIC, CATEGORICAL))


def odds_ratio_table(spark: SparkSession, full: FullModel) -> DataFrame:
    """``feature``, ``level``, ``row_count``, ``stroke_rows`` and ``odds_ratio`` of a fitted model."""
    ratios = full.odds_ratios()
    report = [(c, None, full.total, full.ones, ratios.get((c, None))) for c in full.numeric]
    for c, levels in full.levels.items():
        for place, (level, n, ones) in enumerate(levels):
            ratio = 1.0 if place == 0 else ratios.get((c, place))
            report.append((c, level, n, ones, ratio if 0 < ones < n else None))
    return spark.createDataFrame(report, "feature string, level string, row_count long, stroke_rows long, odds_ratio double")


def _levels_with_both_labels(rows: DataFrame, label: str, levels: dict[str, list]) -> tuple[dict[str, list], DataFrame]:
    """Levels in order that keep both labels once rows of other levels are gone, and the rows left."""
    kept = levels
    while True:
        left = rows
        for c in kept:
            gone = [v for v in levels[c] if v not in kept[c]]
            if gone:
                out = F.col(c).isin([v for v in gone if v is not None])
                left = left.where(~F.coalesce(out, F.lit(None in gone)))
        mixed = unpivot_pairs(left, list(kept), label).groupBy("column_name", "value").agg(
            F.min(label).alias("low"), F.max(label).alias("high")).where("low < high").collect()
        mixed = {(r.column_name, r.value) for r in mixed}
        now = {c: [v for v in own if (c, v) in mixed] for c, own in kept.items()}
        if now == kept:
            return kept, left
        kept = now


def rank_screening_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's call list: its screened patients by falling stroke risk, from the model of all ten features.

    Gaps are filled from history first. Of a patient's requests the latest counts; requests without a patient's id
    count each. A patient who still lacks a number has no risk and comes last.
    """
    full = fit_full_model(complete_patients(spark, data_dir), LABEL, NUMERIC, CATEGORICAL)
    requests = complete_requests_from_history(spark, data_dir)
    nobody = F.col("id") == PLACEHOLDER_ID
    latest = latest_per_key(requests.where(~nobody), "id", ["requested_at", "request_id"])
    rows = cast_columns(latest.union(requests.where(nobody)), {c: INTAKE_TYPES[c] for c in NUMERIC})
    rows = spelled_like(rows, harmonise_category_spelling(spark, data_dir), CATEGORICAL)
    rows = stored(rows.select("facility", "request_id", "id", *CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in NUMERIC]))
    return ranked(rows.select("facility", "request_id", "id", F.when(_complete(), _risk(full, rows)).alias("risk")))


def _risk(full: FullModel, rows: DataFrame) -> Column:
    """Probability of label 1. Levels that only ever had one label decide by themselves, 0 before 1."""
    if full.model is None:
        return F.lit(full.ones / full.total if full.total else None).cast("double")
    weights = [float(w) for w in full.model.coefficients.toArray()]
    products = F.zip_with(full.features(), F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>"), lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(float(full.model.intercept)), lambda total, x: total + x)
    risk = 1 / (1 + F.exp(-margin))
    for certain in (1, 0):
        for c, levels in full.levels.items():
            only = [v for v, n, ones in levels if ones == certain * n]
            hit = F.coalesce(F.col(c).isin([v for v in only if v is not None]), F.lit(None in only))
            risk = F.when(hit, F.lit(float(certain))).otherwise(risk)
    return risk


def ranked(rows: DataFrame) -> DataFrame:
    """Rows with ``list_rank`` from 1 within each facility: greatest risk first, NULL last, ties by ``request_id``.

    A facility's rows are numbered within steps of risk, and the rows in higher steps are counted first. So the
    list of a large facility is not sorted in one task.
    """
    rows = rows.withColumn("_step", F.coalesce(-F.floor(F.col("risk") * RISK_STEPS), F.lit(1)))
    sizes = rows.groupBy("facility", "_step").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("facility").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("facility", "_step", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("facility", "_step").orderBy(F.desc_nulls_last("risk"), "request_id")
    return rows.withColumn("_place", F.row_number().over(own)).join(before, ["facility", "_step"]).select(
        "facility", (F.col("_before") + F.col("_place")).cast("int").alias("list_rank"), "request_id", "id", "risk")
