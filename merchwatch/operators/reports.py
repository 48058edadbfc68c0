"""Reports over a scored panel: snapshots, aggregates, rankings and histograms.

Inputs are panel DataFrames keyed by (merchant_id, month) that already carry
the needed feature and score columns.  Results are small DataFrames; nothing
is collected.  Where a report must show every level, band or bin even when
empty, the full set of keys is generated as a tiny literal table and the
counts are left-joined onto it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchwatch.functions.calendar import year_quarter
from merchwatch.functions.levels import score_to_level
from merchwatch.functions.mix import AGE_BANDS, GENDERS, NO_DATA
from merchwatch.operators.windows import by_merchant, recent_rows

LEVEL_IDS = (0, 1, 2, 3)


def share_mean(c) -> F.Column:
    """Mean of a percentage share, rounded to 9 decimals so that the summation
    order chosen by the engine cannot move the value across a rounding tie."""
    return F.round(F.avg(c), 9)


def key_table(df: DataFrame, name: str, values: Sequence, dtype: str = "int") -> DataFrame:
    """A one-column table of ``values`` (a fixed, tiny domain such as levels)."""
    return df.sparkSession.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def latest_month(df: DataFrame, month: str = "month") -> DataFrame:
    return df.agg(F.max(month).alias(month))


def latest_snapshot(df: DataFrame, month: str = "month") -> DataFrame:
    """Rows at the single greatest month of the whole panel.  Merchants without a
    row that month are absent.  The one-row maximum is broadcast into a semi-join."""
    return df.join(F.broadcast(latest_month(df, month)), month, "left_semi")


def panel_profile(df: DataFrame) -> DataFrame:
    """Row count, month span, distinct merchants and rows lacking a dominant generation."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.count_if(F.col("dominant_generation").isNull()).alias("no_generation_rows"),
    ).withColumn(
        "no_generation_pct",
        F.when(F.col("rows") > 0, F.col("no_generation_rows") * 100.0 / F.col("rows")),
    )


def level_counts(df: DataFrame, level: str = "level") -> DataFrame:
    """Count and percentage per level 0-3, zeros included."""
    counts = df.groupBy(level).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    out = key_table(df, level, LEVEL_IDS).join(counts, level, "left").fillna(0, ["count"])
    return out.withColumn(
        "pct", F.when(total > 0, F.col("count") * 100.0 / total).otherwise(F.lit(0.0))
    )


def level_distribution(scored: DataFrame) -> DataFrame:
    latest = level_counts(latest_snapshot(scored)).withColumn("scope", F.lit("latest"))
    every = level_counts(scored).withColumn("scope", F.lit("all"))
    return latest.unionByName(every).select("scope", "level", "count", "pct")


def score_stats(latest: DataFrame, score: str = "score") -> DataFrame:
    return latest.agg(
        F.count(F.lit(1)).alias("merchants"),
        F.avg(score).alias("mean_score"),
        F.median(score).cast("double").alias("median_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )


def monthly_level_counts(scored: DataFrame) -> DataFrame:
    pivoted = scored.groupBy("month").pivot("level", list(LEVEL_IDS)).agg(F.count(F.lit(1)))
    return pivoted.select(
        "month", *[F.coalesce(F.col(str(i)), F.lit(0)).cast("bigint").alias(f"level_{i}") for i in LEVEL_IDS]
    )


def monthly_kpis(scored: DataFrame) -> DataFrame:
    return scored.groupBy("month").agg(
        F.avg("sales").alias("mean_sales"),
        F.avg("transactions").alias("mean_transactions"),
        F.avg("customers").alias("mean_customers"),
        F.avg("score").alias("mean_score"),
        F.count_distinct("merchant_id").alias("merchants"),
    )


def quarterly_risk(scored: DataFrame, cuts: tuple[float, float] = (33.0, 66.0)) -> DataFrame:
    out = scored.groupBy(year_quarter("month").alias("year_quarter")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score")
    )
    band = (
        F.when(F.col("mean_score") < cuts[0], "low")
        .when(F.col("mean_score") < cuts[1], "medium")
        .otherwise("high")
    )
    return out.withColumn("band", band)


def score_histogram(latest: DataFrame, bins: int = 30, score: str = "score") -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin is closed.

    Scores are integers, so the rows are first reduced to counts per distinct
    score, a table bounded by the score range; binning then runs on that.
    Equal bounds are widened by 0.5 each way.
    """
    per_score = latest.groupBy(score).agg(F.count(F.lit(1)).alias("__n"))
    everything = Window.partitionBy()
    lo0 = F.min(score).over(everything).cast("double")
    hi0 = F.max(score).over(everything).cast("double")
    per_score = per_score.withColumns({
        "__lo": F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0),
        "__hi": F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0),
    })
    # Multiplying first keeps scores that lie on an edge in the bin that begins there.
    place = (F.col(score) - F.col("__lo")) * bins / (F.col("__hi") - F.col("__lo"))
    bin_of = F.least(F.floor(place) + 1, F.lit(bins)).cast("int")
    counts = per_score.groupBy(bin_of.alias("bin")).agg(F.sum("__n").alias("count"))
    bounds = per_score.groupBy().agg(F.max("__lo").alias("__lo"), F.max("__hi").alias("__hi"))
    edges = bounds.select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "__lo", "__hi"
    ).select(
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * (F.col("__hi") - F.col("__lo")) / bins).alias("lower"),
        (F.col("__lo") + F.col("bin") * (F.col("__hi") - F.col("__lo")) / bins).alias("upper"),
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def monthly_generation_mix(mix_features: DataFrame) -> DataFrame:
    return mix_features.groupBy("month").agg(
        share_mean("young_share").alias("young_share"),
        share_mean("middle_share").alias("middle_share"),
        share_mean("senior_share").alias("senior_share"),
    )


def monthly_segment_mix(panel: DataFrame) -> DataFrame:
    segments = [f"{g}_{b}" for g in GENDERS for b in AGE_BANDS]
    means = panel.groupBy("month").agg(*[share_mean(s).alias(s) for s in segments])
    return means.unpivot("month", segments, "segment", "mean_share")


def risk_by_generation(latest: DataFrame, mix_features: DataFrame) -> DataFrame:
    joined = latest.select("merchant_id", "month", "score").join(
        mix_features.select("merchant_id", "month", "dominant_generation"),
        ["merchant_id", "month"], "left",
    )
    out = joined.groupBy(F.coalesce("dominant_generation", F.lit(NO_DATA)).alias("dominant_generation")).agg(
        F.count(F.lit(1)).alias("merchants"), F.avg("score").alias("mean_score")
    )
    return out.withColumn("mean_score_1dp", F.bround("mean_score", 1))


def ranked(df: DataFrame, order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.  The limit runs as a
    distributed top-k; only the ``n`` survivors are numbered."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_risk(latest: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("score").desc(), F.col("merchant_id").asc()]
    return ranked(latest, order, n).select(
        "rank", "merchant_id", "name", "industry", "zone", "score", "level"
    )


def industry_risk(latest: DataFrame, n: int = 15) -> DataFrame:
    groups = latest.filter(F.col("industry").isNotNull()).groupBy("industry").agg(
        F.count(F.lit(1)).alias("merchants"), F.avg("score").alias("mean_score")
    )
    order = [F.col("mean_score").desc(), F.col("industry").asc()]
    return ranked(groups, order, n).select(
        "rank", "industry", "merchants", "mean_score", score_to_level("mean_score").alias("band")
    )


def histories_of(scored: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every panel row of the given merchants (a bounded list, broadcast)."""
    return scored.join(F.broadcast(merchants.select("merchant_id")), "merchant_id", "left_semi")


def recent_gender_mix(mix_features: DataFrame, n: int = 3) -> DataFrame:
    recent = recent_rows(mix_features.select("merchant_id", "month", "male_total", "female_total"), n)
    return recent.groupBy("merchant_id").agg(
        share_mean("male_total").alias("male_avg_3"), share_mean("female_total").alias("female_avg_3")
    )


def level_transitions(scored: DataFrame) -> DataFrame:
    prev = F.lag("level").over(by_merchant())
    pairs = scored.select(prev.alias("from_level"), F.col("level").alias("to_level")).filter(
        F.col("from_level").isNotNull()
    )
    counts = pairs.groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("count"))
    grid = scored.sparkSession.createDataFrame(
        [(a, b) for a in LEVEL_IDS for b in LEVEL_IDS], "from_level int, to_level int"
    )
    out = grid.join(counts, ["from_level", "to_level"], "left").fillna(0, ["count"])
    per_from = F.sum("count").over(Window.partitionBy("from_level"))
    return out.withColumn("share", F.when(per_from > 0, F.col("count") / per_from))


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact row count and approximate 50th/90th/99th percentile scores.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    rows / accuracy) and always returns a value that occurs in the group.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return scored.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")).select(
        "month", "rows",
        F.col("__q")[0].cast("int").alias("q50"),
        F.col("__q")[1].cast("int").alias("q90"),
        F.col("__q")[2].cast("int").alias("q99"),
    )


def approx_district_merchants(panel: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct merchants per district.  Theta sketches hold up to
    2^log_entries hashes and are merged across tasks; counts below that are exact."""
    return panel.filter(F.col("district").isNotNull()).groupBy("district").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("merchant_id", log_entries)).cast("bigint").alias("merchants")
    )


def peer_relative(panel: DataFrame, metrics: Sequence[str] = ("sales", "transactions", "customers"),
                  group: str = "industry") -> DataFrame:
    """Difference from and ratio to the group's mean that month.

    The group means form a small table (groups x months).  Adaptive execution
    broadcasts it once its size is known, or splits the partition of a dominant
    group, so no group concentrates panel rows in one task.
    """
    means = panel.filter(F.col(group).isNotNull()).groupBy(group, "month").agg(
        *[F.avg(m).alias(f"__peer_{m}") for m in metrics]
    )
    joined = panel.join(means, [group, "month"], "left")
    cols = []
    for m in metrics:
        peer = F.col(f"__peer_{m}")
        cols += [
            (F.col(m) - peer).alias(f"{m}_diff"),
            F.when(peer != 0, F.col(m) / peer).alias(f"{m}_ratio"),
        ]
    return joined.select("merchant_id", "month", *cols)


def gender_mix(latest_mix: DataFrame) -> DataFrame:
    return latest_mix.agg(
        share_mean(F.coalesce("male_total", F.lit(0.0))).alias("male_share"),
        share_mean(F.coalesce("female_total", F.lit(0.0))).alias("female_share"),
    )


def gender_age_matrix(latest_panel: DataFrame) -> DataFrame:
    cells = [(g, b) for g in GENDERS for b in AGE_BANDS]
    means = latest_panel.agg(*[share_mean(f"{g}_{b}").alias(f"{g}_{b}") for g, b in cells])
    long = means.unpivot([], [f"{g}_{b}" for g, b in cells], "__cell", "mean_share")
    return long.select(
        F.split_part("__cell", F.lit("_"), F.lit(1)).alias("gender"),
        F.split_part("__cell", F.lit("_"), F.lit(2)).alias("band"),
        "mean_share",
    )


def risk_by_age_band(latest_bands: DataFrame) -> DataFrame:
    long = latest_bands.select(
        "score",
        F.explode(F.array(
            F.struct(F.lit("male").alias("gender"), F.col("male_band").alias("band")),
            F.struct(F.lit("female").alias("gender"), F.col("female_band").alias("band")),
        )).alias("__gb"),
    ).select("__gb.gender", "__gb.band", "score")
    return long.groupBy("gender", "band").agg(
        F.count(F.lit(1)).alias("merchants"), F.avg("score").alias("mean_score")
    )
