"""Tests, choice and explanation of the risk model against plain NumPy versions on the stored tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarebal.operators.evaluate import area_under_curve
from rarebal.operators.model_store import load_classifier, score_with
from rarebal.plans import history, risk
from rarebal.plans.common import CATEGORICAL, LABEL, NUMERIC
from rarebal.workspace import output_dir


def pair_share(scores, labels):
    """Share of (one, zero) pairs that are in order, by counting all of them."""
    ones, zeros = scores[labels == 1], scores[labels == 0]
    if not len(ones) or not len(zeros):
        return None
    return float(((ones[:, None] > zeros).sum() + (ones[:, None] == zeros).sum() / 2) / (len(ones) * len(zeros)))


def newton(x, y, weights=None, steps=60):
    """Maximum-likelihood logistic coefficients, the intercept last; stops where it can't get better."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.ones(len(y)) if weights is None else weights
    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x
        b += np.linalg.lstsq(hessian + 1e-12 * np.eye(len(b)), x.T @ (weights * (y - p)), rcond=None)[0]
    return b


def test_areas_equal_a_count_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(rng.choice("abc"), rng.randint(0, 9) / 10, rng.randint(0, 1)) for _ in range(500)] + [("only ones", 0.5, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int").withColumn("n", 1 - F.col("y"))
    found = {r.g: r.auc for r in area_under_curve(df, ["g"], "s", "y", "n").collect()}
    for g in found:
        own = np.array([(s, y) for h, s, y in rows if h == g])
        expected = pair_share(own[:, 0], own[:, 1])
        assert found[g] == (expected if expected is None else pytest.approx(expected, abs=1e-12))


def test_backtest_equals_quarterly_newton_fits(spark, sf_small):
    found = {r.quarter_start: r for r in risk.backtest_risk_model(spark, sf_small).collect()}
    rows = risk.patients(spark, sf_small).where("recorded_at IS NOT NULL").select(
        F.to_date(F.date_trunc("quarter", "recorded_at")).alias("q"), *CATEGORICAL, LABEL).collect()
    quarters = sorted({r.q for r in rows})
    assert len(found) >= 5
    for quarter in quarters:
        before, now = [r for r in rows if r.q < quarter], [r for r in rows if r.q == quarter]
        y = np.array([r[LABEL] for r in before])
        if not (y == 0).sum() >= (y == 1).sum() > 0:
            assert quarter not in found
            continue
        got, labels = found[quarter], np.array([r[LABEL] for r in now])
        assert (got.training_rows, got.test_rows, got.stroke_rows) == (len(before), len(now), labels.sum())
        levels = []  # without the level of fewest rows, whose block is all zeros
        for c in CATEGORICAL:
            counts = defaultdict(int)
            for r in before:
                counts[r[c]] += (y == 0).sum() // (y == 1).sum() if r[LABEL] else 1
            order = sorted(counts, key=lambda v: (-counts[v], v is None, v or ""))
            levels += [(c, v) for v in order[:-1]]
        encoded = [np.array([[r[c] == v for c, v in levels] for r in part], float) for part in (before, now)]
        weights = np.where(y == 1, (y == 0).sum() // (y == 1).sum(), 1).astype(float)
        b = newton(encoded[0], y, weights)
        scores = 1 / (1 + np.exp(-(encoded[1] @ b[:-1] + b[-1])))
        sure = np.abs(scores - 0.5) > 1e-3
        assert abs(got.flagged_rows - (scores > 0.5).sum()) <= (~sure).sum()
        expected = pair_share(np.round(scores, 4), labels)
        assert got.auc == expected or got.auc == pytest.approx(expected, abs=0.02)


def test_the_chosen_model_is_stored_and_scores_new_rows(spark, sf_small):
    rows = risk.tune_classifiers(spark, sf_small).collect()
    assert [(r.model, r.max_depth) for r in rows] == list(risk.CANDIDATES)
    n = risk.patients(spark, sf_small).count()
    assert all(r.test_rows == n and 0 <= r.lowest_auc <= r.mean_auc <= 1 for r in rows)
    (best,) = [r for r in rows if r.chosen]
    assert best.mean_auc == max(r.mean_auc for r in rows)
    folder = f"{output_dir(spark, sf_small, 'tune_classifiers')}/model"
    _, enc = load_classifier(spark, folder)
    assert enc.columns == CATEGORICAL
    new = spark.createDataFrame([("Female", "Yes", "Contractor", None, "vapes")], ", ".join(f"{c} string" for c in CATEGORICAL))
    assert 0 <= score_with(spark, folder, new).first().probability <= 1


def test_odds_ratios_equal_a_newton_fit(spark):
    rng = np.random.default_rng(3)
    n = 3000
    age, bmi = rng.integers(20, 90, n).astype(float), rng.normal(28, 5, n)
    sex, job = rng.choice(["F", "M"], n, p=[0.6, 0.4]), rng.choice(["a", "b", "c", "never ill"], n, p=[0.5, 0.25, 0.2, 0.05])
    risk_of = -6 + 0.05 * age + 0.03 * bmi + 0.5 * (sex == "M") - 0.7 * (job == "b")
    y = (rng.random(n) < 1 / (1 + np.exp(-risk_of))).astype(int)
    y[job == "never ill"] = 0
    rows = [(float(a), float(b), str(s), str(j) if j != "c" else None, int(v)) for a, b, s, j, v in zip(age, bmi, sex, job, y)]
    df = spark.createDataFrame(rows, "age double, bmi double, sex string, job string, y int")
    full = risk.fit_full_model(df, "y", ("age", "bmi"), ("sex", "job"))
    found = {(r.feature, r.level): r for r in risk.odds_ratio_table(spark, full).collect()}
    some = job != "never ill"
    b = newton(np.stack([age, bmi, sex == "M", job == "b", job == "c"], 1)[some].astype(float), y[some])
    expected = dict(zip([("age", None), ("bmi", None), ("sex", "M"), ("job", "b"), ("job", None)], np.exp(b)))
    assert {k: found[k].odds_ratio for k in expected} == pytest.approx(expected, rel=1e-4)
    assert found["sex", "F"].odds_ratio == found["job", "a"].odds_ratio == 1
    assert found["job", "never ill"].odds_ratio is None and found["job", "never ill"].stroke_rows == 0
    assert found["age", None].row_count == n and found["sex", "M"].row_count == (sex == "M").sum()


def test_study_odds_ratios(spark, sf_small):
    rows = risk.risk_factor_odds_ratios(spark, sf_small).collect()
    assert [r.feature for r in rows if r.feature in NUMERIC] == list(NUMERIC)
    age = next(r for r in rows if r.feature == "age")
    assert age.odds_ratio > 1
    for c in CATEGORICAL:
        own = [r for r in rows if r.feature == c]
        assert sum(r.row_count for r in own) == age.row_count and sum(r.odds_ratio == 1 for r in own) >= 1


def test_call_lists_follow_the_odds_ratios(spark, sf_small):
    rows = risk.rank_screening_requests(spark, sf_small).collect()
    requests = {r.request_id: r for r in history.complete_requests_from_history(spark, sf_small).collect()}
    latest = {}
    for r in requests.values():
        key = r.id if r.id != -1 else ("nobody", r.request_id)
        if key not in latest or (r.requested_at, r.request_id) > latest[key]:
            latest[key] = (r.requested_at, r.request_id)
    assert sorted(r.request_id for r in rows) == sorted(n for _, n in latest.values())
    by_facility = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.list_rank):
        by_facility[r.facility].append(r)
    for own in by_facility.values():
        assert [r.list_rank for r in own] == list(range(1, len(own) + 1))
        order = [(r.risk is None, -(r.risk or 0), r.request_id) for r in own]
        assert order == sorted(order)
    # Odds of two patients differ by the ratios of what they differ in.
    ratios = {(r.feature, r.level): r.odds_ratio for r in risk.risk_factor_odds_ratios(spark, sf_small).collect()}

    def log_odds(request):
        total = 0.0
        for c in NUMERIC:
            value = float(request[c])
            total += (value if c in ("bmi", "avg_glucose_level") else int(value)) * np.log(ratios[c, None])
        for c in CATEGORICAL:
            if (c, request[c]) in ratios and ratios[c, request[c]] is None:
                return None
            total += np.log(ratios.get((c, request[c]), 1))
        return total

    plain = [(r.risk, log_odds(requests[r.request_id])) for r in rows if r.risk is not None and 0 < r.risk < 1
             and all((c, requests[r.request_id][c]) in ratios for c in CATEGORICAL)]
    shifts = [np.log(p / (1 - p)) - own for p, own in plain if own is not None]
    assert len(shifts) > 20 and np.ptp(shifts) < 1e-6
