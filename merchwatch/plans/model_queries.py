"""Model preparation, training, scoring and evaluation jobs.

Forecast preset: the panel is limited to 2023-01..2024-12 before any feature;
labels come from sales three rows ahead (escalated by streaks and customer
loss); training rows are labelled rows with tenure >= 3, the first 80% in
(merchant_id, month) order; the last 20% of those (in the same order) are held
out as validation rows for early stopping; the remaining 20% are test rows.

Hybrid preset: card B levels label every row of the whole panel; training rows
have tenure >= 3 and are split 80/20 within each level by a seeded hash.

The labelled feature panel is stored by column in the session's shared
checkpoint folder before any fit.  Later steps read only the columns they need,
and a lost executor's work is re-read instead of recomputed.  Splits of the
stored panel rank its keys alone and leave its rows where they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchwatch.functions.levels import level_name
from merchwatch.operators import attributions, commentary, metrics, validation
from merchwatch.operators.model import (
    FORECAST_PARAMS,
    HYBRID_PARAMS,
    LEVELS,
    Booster,
    BoostParams,
    feature_importance as booster_importance,
    fit_boosted,
)
from merchwatch.operators.panel import FLOW_MEASURES, METRICS, RENT_MEASURES, SALES_DOUBLES
from merchwatch.operators.reports import latest_snapshot
from merchwatch.operators.splits import ordered_split as split_in_order
from merchwatch.operators.splits import ordered_split_in_place, stratified_split_in_place
from merchwatch.operators.splits import stratified_split as split_by_level
from merchwatch.operators.windows import (
    CONTEXT_FEATURES,
    FULL,
    streak_columns,
    window_feature_columns,
)
from merchwatch.plans.features import candidate_panel, forecast_panel, hybrid_panel, rule_scored
from merchwatch.plans.outputs import deliver
from merchwatch.session import stored, work_folder
from merchwatch.sources.readers import read_inputs
from merchwatch.sources.schemas import SHARE_COLUMNS

KEY = ["merchant_id", "month"]

NUMERIC_CANDIDATES = (
    *METRICS, *SALES_DOUBLES, *SHARE_COLUMNS, "repeat_rate", "new_rate",
    *RENT_MEASURES, *FLOW_MEASURES,
    "tenure", *window_feature_columns(FULL), *streak_columns(FULL),
    "male_total", "female_total", "young_share", "middle_share", "senior_share", "mix_entropy",
    "young_diff_1", "young_diff_3", "middle_diff_1", "middle_diff_3", "senior_diff_1", "senior_diff_3",
    *CONTEXT_FEATURES, "days_since_open", "month_of_year", "quarter", "year",
)
CATEGORICAL = ("industry", "zone", "dominant_generation")
ENCODED_COLUMNS = ("industry", "zone", "month_of_year", "quarter", "year", "dominant_generation")
MAX_NULL_RATE = 0.9

# Feature families, in order; a feature belongs to every family it matches and
# is tagged with the first.
FAMILIES = (
    ("sales", ("sales", "transactions", "customers", "ticket"), ()),
    ("demographic", ("male_", "female_", "young", "middle", "senior", "mix_entropy",
                     "repeat_rate", "new_rate"), ()),
    ("time_series", (), ("_pct_", "_ma_", "_trend_", "_vol_", "_max_", "_peak_", "_streak_", "_diff_")),
    ("rent", ("rent",), ()),
    ("population", ("footfall", "residents", "workers", "resident_share", "worker_share"), ()),
)


def family_match(name: Column, prefixes: tuple, infixes: tuple) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | name.startswith(p)
    for s in infixes:
        cond = cond | name.contains(s)
    return cond


def first_family(name: Column) -> Column:
    expr = None
    for fam, pre, inf in FAMILIES:
        m = family_match(name, pre, inf)
        expr = F.when(m, F.lit(fam)) if expr is None else expr.when(m, F.lit(fam))
    return expr.otherwise(F.lit("other"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (eager, reliable)."""
    return stored(df, "rows", "zstd")


# -- forecast preparation ---------------------------------------------------------


def forecast_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast feature panel (all 2023-2024 rows), stored."""
    return checkpointed(forecast_panel(read_inputs(spark, data_dir)))


def training_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("label").isNotNull() & (F.col("tenure") >= 3))


def forecast_split(panel: DataFrame) -> DataFrame:
    """Training rows with ``split`` train/test in merchant-then-month order."""
    return split_in_order(training_rows(panel))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast split of labelled rows (first 80% in key order train)."""
    panel = forecast_panel(read_inputs(spark, data_dir))
    return forecast_split(panel).select(*KEY, "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing weight per label over the forecast training rows."""
    split = ordered_split(spark, data_dir).filter(F.col("split") == "train")
    return metrics.class_weights(split, "label")


def _rule_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast test rows with their card A level (scored on the whole panel)."""
    test = ordered_split(spark, data_dir).filter(F.col("split") == "test")
    rule = rule_scored(read_inputs(spark, data_dir)).select(*KEY, F.col("level").alias("rule_level"))
    return test.join(rule, KEY, "inner")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card A level against the three-rows-ahead label on forecast test rows."""
    return metrics.classification_report(_rule_vs_label(spark, data_dir), "label", "rule_level")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual forward label x card A level counts on forecast test rows."""
    return metrics.confusion_matrix(_rule_vs_label(spark, data_dir), "label", "rule_level")


def null_rates(panel: DataFrame, candidates=NUMERIC_CANDIDATES) -> DataFrame:
    """Null rate of every candidate in one aggregation, in long form."""
    rows = F.count(F.lit(1))
    wide = panel.agg(*[F.try_divide(rows - F.count(c), rows).alias(c) for c in candidates])
    long = wide.unpivot([], list(candidates), "column_name", "null_rate")
    return long.withColumn("selected", F.col("null_rate") < F.lit(MAX_NULL_RATE))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rate of each numeric candidate feature and whether the model keeps it."""
    return null_rates(candidate_panel(read_inputs(spark, data_dir)))


def feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected features per family (a feature counts in every family it matches)."""
    sel = select_features(spark, data_dir).filter("selected")
    name = F.col("column_name")
    tags = [F.when(family_match(name, pre, inf), F.lit(fam)) for fam, pre, inf in FAMILIES]
    none = ~reduce(lambda a, b: a | b, [family_match(name, pre, inf) for _, pre, inf in FAMILIES])
    tags.append(F.when(none, F.lit("other")))
    hits = sel.select(F.explode(F.array(*tags)).alias("family")).filter(F.col("family").isNotNull())
    counts = hits.groupBy("family").agg(F.count(F.lit(1)).alias("features"))
    fams = spark.createDataFrame([(f,) for f, _, _ in FAMILIES] + [("other",)], "family string")
    return fams.join(counts, "family", "left").select(
        "family", F.coalesce("features", F.lit(0)).cast("bigint").alias("features"))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the categorical model inputs, ordered by their text."""
    panel = forecast_panel(read_inputs(spark, data_dir))
    cells = panel.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c).cast("string"), F.lit("Unknown")).alias("value"))
        for c in ENCODED_COLUMNS
    ])).alias("c")).select("c.column_name", "c.value")
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value", (F.dense_rank().over(w) - 1).cast("int").alias("code"), "rows")


# -- fitting -------------------------------------------------------------------------


@dataclass
class TrainedModel:
    """A fitted model with the category codes that its features rest on."""

    booster: Booster
    indexers: list

    def encode(self, df: DataFrame) -> DataFrame:
        return encode_with(self.indexers, df)

    def predict(self, df: DataFrame, keep) -> DataFrame:
        """The ``keep`` columns of feature rows with p0..p3 and ``pred_level``."""
        return self.booster.predict(self.encode(df), list(keep))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, the feature list and the category codes to the new folder ``path``."""
        self.booster.save(spark, path)
        PipelineModel(stages=self.indexers).write().save(f"{path}/codes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedModel:
        return cls(Booster.load(spark, path), PipelineModel.load(f"{path}/codes").stages)


@dataclass
class FittedModel(TrainedModel):
    """A model with the feature panel that it was fitted on and its split."""

    panel: DataFrame
    split: DataFrame


def chosen_features(panel: DataFrame) -> list[str]:
    """Selected numeric features (a list of at most ~100 names reaches the driver)."""
    rows = null_rates(panel).filter("selected").select("column_name").collect()
    return sorted(r[0] for r in rows)


def fit_indexers(train: DataFrame, cols=CATEGORICAL) -> list:
    out = []
    for c in cols:
        ix = StringIndexer(inputCol=f"__cat_{c}", outputCol=f"{c}_code",
                           stringOrderType="alphabetAsc", handleInvalid="keep")
        out.append(ix)
    prepared = with_category_text(train, cols)
    return [ix.fit(prepared) for ix in out]


def with_category_text(df: DataFrame, cols=CATEGORICAL) -> DataFrame:
    return df.withColumns({f"__cat_{c}": F.coalesce(F.col(c).cast("string"), F.lit("Unknown")) for c in cols})


def encode_with(indexers: list, df: DataFrame) -> DataFrame:
    """Add the ``<col>_code`` columns of fitted indexers (null text is 'Unknown', a value not seen in fitting has the
    code after the last)."""
    cols = [ix.getInputCol().removeprefix("__cat_") for ix in indexers]
    return reduce(lambda acc, ix: ix.transform(acc), indexers, with_category_text(df, cols))


# Fitted models of this process, keyed by session, data folder and settings, so
# the jobs that report on one model (curve, importance, predictions...) fit it once.
_FITTED: dict[tuple, object] = {}


def _cached(kind: str, spark: SparkSession, data_dir: str, params, build):
    key = (kind, spark.sparkContext.applicationId, data_dir, params)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


def fit_forecast(spark: SparkSession, data_dir: str, params: BoostParams = FORECAST_PARAMS) -> FittedModel:
    """Fit the forecast model: train on the first 80% of training rows (in key
    order) and stop early on the last 20% of them.  Fitted once per session."""
    return _cached("forecast", spark, data_dir, params, lambda: _fit_forecast(spark, data_dir, params))


def _fit_forecast(spark: SparkSession, data_dir: str, params: BoostParams) -> FittedModel:
    return fit_on_panel(forecast_labelled(spark, data_dir), params)


def fit_on_panel(panel: DataFrame, params: BoostParams = FORECAST_PARAMS) -> FittedModel:
    """Fit the forecast model to the labelled rows of a stored feature panel."""
    split = ordered_split_in_place(training_rows(panel))
    fit_part = ordered_split_in_place(split.filter(F.col("split") == "train").drop("split"))
    fit_rows = fit_part.filter(F.col("split") == "train").drop("split")
    valid_rows = fit_part.filter(F.col("split") == "test").drop("split")
    indexers = fit_indexers(fit_rows)
    features = chosen_features(panel) + [f"{c}_code" for c in CATEGORICAL]
    booster = fit_boosted(encode_with(indexers, fit_rows), features, "label", params,
                          validation=encode_with(indexers, valid_rows))
    return FittedModel(booster, indexers, panel, split)


def forecast_predictions(fitted: FittedModel) -> DataFrame:
    """p0..p3 and pred_level for every 2023-2024 panel row."""
    return fitted.predict(fitted.panel, KEY)


def train_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forecast model; one row per level: rounds fitted and kept, and whether training rows had the level."""
    b = fit_forecast(spark, data_dir).booster
    rounds = b.curve.count()
    rows = [(lv, rounds, b.rounds, len(b.forest.root), len(b.features), lv in b.levels_present) for lv in LEVELS]
    return spark.createDataFrame(rows, "level int, rounds int, kept_rounds int, trees int, features int, fitted boolean")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation log-loss after each round, and the round kept."""
    curve = fit_forecast(spark, data_dir).booster.curve
    return curve.select("round", "train_loss", "validation_loss", "best")


def predict_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four level probabilities and the predicted level per 2023-2024 panel row."""
    return forecast_predictions(fit_forecast(spark, data_dir))


def risk_scores(pred: DataFrame) -> DataFrame:
    return pred.select(
        *KEY,
        (33 * F.col("p1") + 66 * F.col("p2") + 100 * F.col("p3")).alias("risk_score"),
        (25 * F.col("p1") + 50 * F.col("p2") + 75 * F.col("p3")).alias("hybrid_score"),
    )


def expected_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability-weighted risk scores (forecast and hybrid weights) per row."""
    return risk_scores(predict_levels(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 40 features of the fitted forecast model by total gain."""
    fitted = fit_forecast(spark, data_dir)
    return booster_importance(fitted.booster, spark, first_family, 40, [f"{c}_code" for c in CATEGORICAL])


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest average precision per level on forecast test rows."""
    pred = scored_test_rows(fit_forecast(spark, data_dir))
    return metrics.average_precision(pred, "label", ["p0", "p1", "p2", "p3"])


def scored_test_rows(fitted: FittedModel) -> DataFrame:
    """Label, probabilities and predicted level of the forecast test rows, stored
    so that the metrics' branches don't each evaluate the trees."""
    test = fitted.split.filter(F.col("split") == "test")
    return checkpointed(fitted.predict(test, ["label"]))


def forecast_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the forecast model on its test rows."""
    return metrics.classification_report(scored_test_rows(fit_forecast(spark, data_dir)), "label", "pred_level")


# Row columns carried through scoring by the latest-month reports, so the
# probabilities arrive on the report rows without a join back.
FORECAST_COLUMNS = (
    "merchant_id", "month", "name", "zone", "city", "sales", "sales_pct_3", "sales_streak_5",
    "dominant_generation", "young_share", "middle_share", "senior_share", "tenure", "days_since_open",
)
PROMPT_COLUMNS = FORECAST_COLUMNS + ("industry", "customers_pct_3", "sales_trend_3", "sales_vol_3",
                                     "young_diff_3", "senior_diff_3", "mix_entropy")
HYBRID_COLUMNS = ("merchant_id", "month", "name", "zone", "city", "level", "score", "sales",
                  "sales_trend_3", "sales_streak_0", "tenure")


def by_risk() -> list[Column]:
    return [F.col("pred_score").desc(), F.col("merchant_id").asc()]


FORECAST_REPORT = (
    "merchant_id", "name", "zone", "city", "pred_level", "pred_score", "p0", "p1", "p2", "p3",
    "sales", "sales_pct_3", "sales_streak", "dominant_generation", "young_share", "middle_share",
    "senior_share", "tenure", "days_since_open", "level_name",
)


def forecast_warning_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Predicted risk with demographics for every merchant of the latest month.

    ``folder`` (by default a new one under the session's work folder) receives
    the report as CSV, and the model's test report and confusion matrix."""
    fitted = fit_forecast(spark, data_dir)
    rows = fitted.predict(latest_snapshot(fitted.panel), FORECAST_COLUMNS)
    report = rows.select(
        "merchant_id", "name", "zone", "city", "pred_level",
        (33 * F.col("p1") + 66 * F.col("p2") + 100 * F.col("p3")).alias("pred_score"),
        "p0", "p1", "p2", "p3", "sales", "sales_pct_3",
        F.col("sales_streak_5").alias("sales_streak"), "dominant_generation", "young_share",
        "middle_share", "senior_share", F.col("tenure").cast("int").alias("tenure"),
        F.col("days_since_open").cast("int").alias("days_since_open"),
        level_name("pred_level").alias("level_name"),
    )
    test = scored_test_rows(fitted)
    return deliver(
        report, by_risk(), folder or work_folder(spark, "forecast-warnings"),
        test_report=metrics.classification_report(test, "label", "pred_level"),
        confusion_matrix=metrics.confusion_matrix(test, "label", "pred_level"))


def top_forecast_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` latest-month rows with the highest predicted risk score, with
    every feature, probability and a 1-based ``rank``."""
    from merchwatch.operators.reports import ranked

    fitted = fit_forecast(spark, data_dir)
    rows = fitted.predict(latest_snapshot(fitted.panel), PROMPT_COLUMNS)
    rows = rows.withColumns({
        "pred_score": 33 * F.col("p1") + 66 * F.col("p2") + 100 * F.col("p3"),
        "sales_streak": F.col("sales_streak_5"),
        "level_name": level_name("pred_level"),
    })
    return ranked(rows, [F.col("pred_score").desc(), F.col("merchant_id").asc()], n)


def analysis_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk-analysis request per top-twenty merchant of the forecast report."""
    return commentary.analysis_prompts(top_forecast_rows(spark, data_dir), "risk")


# -- attributions ------------------------------------------------------------------------


def feature_attributions(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per 2023-2024 panel row and level: Shapley attributions of every feature
    on the forecast model's margin, the base value, and the ``top`` features."""
    fitted = fit_forecast(spark, data_dir)
    return attributions.feature_attributions(fitted.booster, fitted.encode(fitted.panel), KEY, top)


def global_attributions(spark: SparkSession, data_dir: str, top: int = 40) -> DataFrame:
    """Features ranked by mean absolute attribution (summed over levels) over
    every scored row, with the mean per level and the feature family."""
    from merchwatch.operators.reports import ranked

    fitted = fit_forecast(spark, data_dir)
    means = attributions.global_attributions(fitted.booster, fitted.encode(fitted.panel))
    means = means.withColumn("family", first_family(F.col("feature")))
    return ranked(means, [F.col("mean_abs").desc(), F.col("feature").asc()], top).select(
        "rank", "feature", "mean_abs", *[f"mean_abs_{lv}" for lv in LEVELS], "family")


# -- time-ordered validation -----------------------------------------------------------

BACKTEST_START = "2023-06-01"


def _encoded_pair(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with category codes from encoders fitted on ``train`` only."""
    indexers = fit_indexers(train)
    return encode_with(indexers, train), encode_with(indexers, test)


def _validation_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    panel = forecast_labelled(spark, data_dir)
    return panel, chosen_features(panel) + [f"{c}_code" for c in CATEGORICAL]


def rolling_cv(spark: SparkSession, data_dir: str, folds: int = 5,
               params: BoostParams = FORECAST_PARAMS) -> DataFrame:
    """Five rolling time folds over the forecast training rows: each tests the
    next block of months and trains only on rows whose label month precedes it."""
    panel, features = _validation_inputs(spark, data_dir)
    rows = training_rows(panel)
    periods = validation.rolling_periods(validation.distinct_months(rows), folds)
    results = validation.evaluate_periods(rows, rows, periods, features, "label", params, _encoded_pair)
    return spark.createDataFrame(
        results, "fold int, test_start date, test_end date, train_rows bigint, test_rows bigint, "
                 "macro_f1 double, macro_recall double")


def monthly_backtest(spark: SparkSession, data_dir: str, start: str = BACKTEST_START,
                     params: BoostParams = FORECAST_PARAMS) -> DataFrame:
    """Refit on the past for every month from ``start`` and score that month's
    labelled rows; a final row (month null) holds the mean and sample standard
    deviation of the monthly macro F1."""
    import datetime as dt

    panel, features = _validation_inputs(spark, data_dir)
    train = training_rows(panel)
    test = panel.filter(F.col("label").isNotNull())
    periods = validation.backtest_periods(validation.distinct_months(test), dt.date.fromisoformat(start))
    results = validation.evaluate_periods(train, test, periods, features, "label", params, _encoded_pair)
    monthly = spark.createDataFrame(
        [(r[1], r[3], r[4], r[5]) for r in results],
        "month date, train_rows bigint, test_rows bigint, macro_f1 double")
    summary = monthly.agg(F.avg("macro_f1").alias("macro_f1"), F.stddev_samp("macro_f1").alias("f1_std"))
    return monthly.withColumn("f1_std", F.lit(None).cast("double")).unionByName(summary.select(
        F.lit(None).cast("date").alias("month"), F.lit(None).cast("bigint").alias("train_rows"),
        F.lit(None).cast("bigint").alias("test_rows"), "macro_f1", "f1_std"))


# -- hybrid -------------------------------------------------------------------------------

# The hybrid model takes calendar parts as categories, not as numbers.
HYBRID_CATEGORICAL = ("industry", "zone", "month_of_year", "quarter", "year")


def hybrid_features(panel: DataFrame) -> list[str]:
    cands = [c for c in NUMERIC_CANDIDATES if c in panel.columns and c not in ("days_since_open", *HYBRID_CATEGORICAL)]
    rows = null_rates(panel, cands).filter(F.col("null_rate") < 0.8).select("column_name").collect()
    return sorted(r[0] for r in rows)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of hybrid training rows within each card B level."""
    from merchwatch.plans.features import label_scored

    rows = label_scored(read_inputs(spark, data_dir)).filter(F.col("tenure") >= 3)
    return split_by_level(rows.select(*KEY, "level"), "level").select(*KEY, "level", "split")


def fit_hybrid(spark: SparkSession, data_dir: str, params: BoostParams = HYBRID_PARAMS) -> FittedModel:
    """Fit the hybrid model on card B levels (once per session)."""
    return _cached("hybrid", spark, data_dir, params, lambda: _fit_hybrid(spark, data_dir, params))


def _fit_hybrid(spark: SparkSession, data_dir: str, params: BoostParams) -> FittedModel:
    panel = checkpointed(hybrid_panel(read_inputs(spark, data_dir)))
    rows = panel.filter(F.col("tenure") >= 3)
    split = stratified_split_in_place(rows, "level")
    train = split.filter(F.col("split") == "train").drop("split")
    fit_part = stratified_split_in_place(train, "level", seed=7)
    fit_rows = fit_part.filter(F.col("split") == "train").drop("split")
    valid_rows = fit_part.filter(F.col("split") == "test").drop("split")
    indexers = fit_indexers(fit_rows, HYBRID_CATEGORICAL)
    features = hybrid_features(panel) + [f"{c}_code" for c in HYBRID_CATEGORICAL]
    booster = fit_boosted(encode_with(indexers, fit_rows), features, "level", params,
                          validation=encode_with(indexers, valid_rows))
    return FittedModel(booster, indexers, panel, split)


def scored_holdout(fitted: FittedModel) -> DataFrame:
    """Card B level and predicted level of the rows held out from the hybrid fit."""
    test = fitted.split.filter(F.col("split") == "test")
    return checkpointed(fitted.predict(test, ["level"]))


def hybrid_agreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the hybrid model reproduces card B levels on held-out rows."""
    return metrics.classification_report(scored_holdout(fit_hybrid(spark, data_dir)), "level", "pred_level")


def hybrid_warning_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Card B level and the model's predicted level and probabilities, latest month.

    ``folder`` (by default a new one under the session's work folder) receives
    the report as CSV, the hold-out report and confusion matrix, and the thirty
    most important features by gain and by number of splits."""
    fitted = fit_hybrid(spark, data_dir)
    rows = fitted.predict(latest_snapshot(fitted.panel), HYBRID_COLUMNS)
    report = rows.select(
        "merchant_id", "name", "zone", "city", F.col("level").cast("int").alias("level"), "pred_level",
        "score", (25 * F.col("p1") + 50 * F.col("p2") + 75 * F.col("p3")).alias("pred_score"),
        "p0", "p1", "p2", "p3", "sales", "sales_trend_3",
        F.col("sales_streak_0").alias("sales_streak"), F.col("tenure").cast("int").alias("tenure"),
    )
    test = scored_holdout(fitted)
    return deliver(
        report, by_risk(), folder or work_folder(spark, "hybrid-warnings"),
        holdout_report=metrics.classification_report(test, "level", "pred_level"),
        confusion_matrix=metrics.confusion_matrix(test, "level", "pred_level"),
        importance_by_gain=booster_importance(fitted.booster, spark, first_family, 30),
        importance_by_splits=booster_importance(fitted.booster, spark, first_family, 30, by="splits"))


def rule_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card A level against the hybrid model's predicted level, latest month."""
    fitted = fit_hybrid(spark, data_dir)
    # One row per latest merchant, materialised so that the join below reads it
    # instead of re-running the tree scoring.
    hybrid = checkpointed(fitted.predict(latest_snapshot(fitted.panel), ["merchant_id"]).select("merchant_id", "pred_level"))
    rule = latest_snapshot(rule_scored(read_inputs(spark, data_dir))).select(
        "merchant_id", F.col("level").alias("rule_level"))
    pairs = metrics.pair_counts(rule.join(hybrid, "merchant_id", "inner"), "rule_level", "pred_level")
    return pairs.select(F.col("actual").alias("rule_level"), F.col("predicted").alias("pred_level"),
                        F.col("n").cast("bigint").alias("count"))


__all__ = [
    "analysis_prompts",
    "class_weights",
    "classification_report",
    "confusion_matrix",
    "encode_categories",
    "expected_risk",
    "feature_attributions",
    "feature_groups",
    "global_attributions",
    "feature_importance",
    "forecast_test_report",
    "forecast_warning_job",
    "hybrid_agreement_report",
    "hybrid_warning_job",
    "monthly_backtest",
    "rolling_cv",
    "ordered_split",
    "pr_auc",
    "predict_levels",
    "rule_vs_model",
    "select_features",
    "stratified_split",
    "train_risk_classifier",
    "validation_curve",
]
