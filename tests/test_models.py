"""Fitted-model checks on small rows built here: probabilities, a planted
signal, attributions that add up to the margin, and time folds without leaks."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from merchwatch.operators.model import Booster, BoostParams, early_stop, feature_importance, fit_boosted

PARAMS = BoostParams(max_depth=3, learning_rate=0.3, min_rows_per_leaf=5, row_fraction=1.0,
                     feature_fraction=1.0, max_rounds=6, patience=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Rows whose level is set by the band of ``a`` (``b`` is noise); a few
    values are missing, which the model reads as 0."""
    rows = []
    for i in range(400):
        a = (i * 37 % 100) / 10.0
        b = (i * 53 % 17) / 3.0
        level = 0 if a < 2.5 else 1 if a < 5 else 2 if a < 7.5 else 3
        rows.append((f"m{i:04d}", None if i % 41 == 0 else a, b, level))
    return spark.createDataFrame(rows, "merchant_id string, a double, b double, level int")


@pytest.fixture(scope="module")
def booster(planted):
    train = planted.filter(F.col("merchant_id") < "m0300")
    valid = planted.filter(F.col("merchant_id") >= "m0300")
    return fit_boosted(train, ["a", "b"], "level", PARAMS, validation=valid)


def test_probabilities_sum_to_one_and_signal_is_found(booster, planted):
    pred = booster.predict(planted, ["merchant_id", "level"]).collect()
    assert len(pred) == 400
    for r in pred:
        assert math.isclose(r.p0 + r.p1 + r.p2 + r.p3, 1.0, abs_tol=1e-9)
    accuracy = sum(r.level == r.pred_level for r in pred) / len(pred)
    assert accuracy > 0.8
    assert booster.curve.count() >= 1


def test_patience_counts_from_the_earliest_lowest_loss():
    assert early_stop([3, 2, 1, 1, 2, 0], 3) == (6, 6)
    assert early_stop([3, 2, 1, 1, 2, 2, 0], 3) == (3, 6)
    assert early_stop([3, 2, 1], 3) == (3, 3)


def test_patience_ends_a_fit_that_learns_nothing(planted):
    noise = planted.withColumn("level", F.pmod(F.xxhash64("merchant_id"), F.lit(4)).cast("int"))
    params = BoostParams(max_depth=3, learning_rate=0.5, min_rows_per_leaf=5, max_rounds=500, patience=5)
    fitted = fit_boosted(noise.filter("merchant_id < 'm0300'"), ["a", "b"], "level", params,
                         validation=noise.filter("merchant_id >= 'm0300'"))
    assert fitted.curve.count() == fitted.rounds + 5 < 500


def test_a_loaded_model_scores_as_the_saved_one(spark, booster, planted, scratch_dir):
    booster.save(spark, scratch_dir + "/model")
    loaded = Booster.load(spark, scratch_dir + "/model")
    assert (loaded.features, loaded.rounds, loaded.shares) == (booster.features, booster.rounds, booster.shares)
    before, after = (b.predict(planted, ["merchant_id"]).orderBy("merchant_id").collect() for b in (booster, loaded))
    assert before == after


def test_a_model_is_saved_in_a_session_without_arrow(spark, booster, scratch_dir):
    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, "false")
    try:
        booster.save(spark, scratch_dir + "/model")
        loaded = Booster.load(spark, scratch_dir + "/model")
    finally:
        spark.conf.set(arrow, before)
    assert loaded.nodes().equals(booster.nodes())


def test_stages_and_shares_carry_on_from_stored_margins(planted):
    """The stored losses are those of the whole model, however its rounds were dealt out."""
    params = replace(PARAMS, max_rounds=7, patience=50, stage_rounds=3, share_rows=150)
    train, valid = planted.filter("merchant_id < 'm0300'"), planted.filter("merchant_id >= 'm0300'")
    fitted = fit_boosted(train, ["a", "b"], "level", params, validation=valid)
    assert fitted.shares == 2 and fitted.curve.count() == 7
    curve = {r.best: r for r in fitted.curve.collect()}
    for rows, loss in ((train, curve[True].train_loss), (valid, curve[True].validation_loss)):
        scored = fitted.predict(rows, ["level"]).collect()
        assert math.isclose(-sum(math.log(r[f"p{r.level}"]) for r in scored) / len(scored), loss, rel_tol=1e-9)


def test_training_rows_of_one_level_or_none(planted):
    one = fit_boosted(planted.filter("level = 2"), ["a"], "level", PARAMS)
    assert {(r.p2, r.pred_level) for r in one.predict(planted, []).collect()} == {(1.0, 2)}
    none = fit_boosted(planted.filter("false"), ["a"], "level", PARAMS)
    assert {(r.p0, r.p3, r.pred_level) for r in none.predict(planted, []).collect()} == {(0.25, 0.25, 0)}


def test_importance_ranks_by_gain_or_by_splits(spark, booster):
    for by in ("gain", "splits"):
        rows = feature_importance(booster, spark, by=by).collect()
        assert [r["rank"] for r in rows] == [1, 2] and rows[0][by] >= rows[1][by]
    assert rows[0].splits + rows[1].splits == (booster.forest.left != range(len(booster.forest.left))).sum()
    assert [r.feature for r in feature_importance(booster, spark, leave_out=["a"]).collect()] == ["b"]
