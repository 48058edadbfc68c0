"""Time-series features over each merchant's rows in month order.

Every window here uses one specification, ``partitionBy(merchant_id)
.orderBy(month)``, so the whole feature set costs a single shuffle and sort; the
layers below are separate projections only because a window value cannot feed
another window in the same projection.  A merchant holds at most one row per
month, so partitions are bounded by the number of months and never skew.

Offsets and frames count rows, not calendar months: a skipped month stretches
"three months".  Rolling frames are trailing, include the current row, skip
nulls and accept partial frames.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchwatch.functions.mix import (
    AGE_BANDS,
    GENDERS,
    GENERATIONS,
    dominant_generation,
    gender_total,
    generation_share,
    mix_entropy,
)
from merchwatch.functions.values import round9

ENTITY = "merchant_id"
ORDER = "month"


def by_merchant(entity: str = ENTITY, order: str = ORDER):
    return Window.partitionBy(entity).orderBy(order)


def trailing(n: int, entity: str = ENTITY, order: str = ORDER):
    """Current row and the ``n - 1`` rows before it."""
    return by_merchant(entity, order).rowsBetween(1 - n, 0)


def to_date_so_far(entity: str = ENTITY, order: str = ORDER):
    return by_merchant(entity, order).rowsBetween(Window.unboundedPreceding, 0)


def pct_change(filled: Column, k: int, w) -> Column:
    """``(f / f_k - 1) * 100`` with ``f_k`` k rows back; null when either is null
    or the base is 0."""
    base = F.lag(filled, k).over(w)
    return F.when(base != 0, (filled / base - 1.0) * 100.0)


@dataclass(frozen=True)
class WindowSpec:
    """Which rolling features to derive, per metric."""

    metrics: tuple[str, ...] = ("sales", "transactions", "customers", "ticket")
    lags: tuple[int, ...] = (1, 3, 6)
    averages: tuple[int, ...] = (3, 6)
    trends: tuple[int, ...] = (3, 6)
    volatility: tuple[int, ...] = (3,)
    peaks: tuple[int, ...] = (6,)
    streak_metrics: tuple[str, ...] = ("sales", "transactions", "customers")
    # Streak name suffix -> threshold on the 1-row percent change.
    streaks: tuple[tuple[str, float], ...] = (("0", 0.0), ("5", -5.0))


FULL = WindowSpec()


def sales_window_features(df: DataFrame, spec: WindowSpec = FULL,
                          entity: str = ENTITY, order: str = ORDER) -> DataFrame:
    """Add ``tenure`` and, per metric ``x``: ``x_pct_k``, ``x_ma_k``, ``x_trend_k``,
    ``x_vol_k``, ``x_max_k``, ``x_peak_ratio_k`` and ``x_streak_<t>``.

    * tenure: 1-based position of the row in the merchant's history.
    * pct_k: percent change of the forward-filled metric against k rows back.
    * ma_k: mean of the metric over the trailing k rows.
    * trend_k: mean of pct_1 over the trailing k rows (not a slope).
    * vol_k: sample standard deviation over the trailing k rows.
    * max_k, peak_ratio_k: trailing maximum and ``x / max * 100``.
    * streak_<t>: length of the current run of rows with ``pct_1 < t``.
    """
    w = by_merchant(entity, order)
    wc = to_date_so_far(entity, order)
    lags = sorted(set(spec.lags) | ({1} if spec.trends or spec.streaks else set()))

    layer1: dict[str, Column] = {"tenure": F.row_number().over(w)}
    for m in spec.metrics:
        layer1[f"__ff_{m}"] = F.last(m, ignorenulls=True).over(wc)
        for k in spec.averages:
            layer1[f"{m}_ma_{k}"] = F.avg(m).over(trailing(k, entity, order))
        for k in spec.volatility:
            layer1[f"{m}_vol_{k}"] = F.stddev_samp(m).over(trailing(k, entity, order))
        for k in spec.peaks:
            layer1[f"{m}_max_{k}"] = F.max(m).over(trailing(k, entity, order))
    df = df.withColumns(layer1)

    layer2: dict[str, Column] = {}
    for m in spec.metrics:
        for k in lags:
            layer2[f"{m}_pct_{k}"] = pct_change(F.col(f"__ff_{m}"), k, w)
        for k in spec.peaks:
            mx = F.col(f"{m}_max_{k}")
            layer2[f"{m}_peak_ratio_{k}"] = F.when(mx != 0, F.col(m) / mx * 100.0)
    df = df.withColumns(layer2)

    layer3: dict[str, Column] = {}
    for m in spec.metrics:
        for k in spec.trends:
            layer3[f"{m}_trend_{k}"] = F.avg(f"{m}_pct_1").over(trailing(k, entity, order))
    for m in spec.streak_metrics:
        for name, threshold in spec.streaks:
            decline = F.coalesce(round9(f"{m}_pct_1") < F.lit(threshold), F.lit(False))
            layer3[f"__calm_{m}_{name}"] = F.max(F.when(~decline, F.col("tenure"))).over(wc)
    df = df.withColumns(layer3)

    layer4 = {
        f"{m}_streak_{name}": (F.col("tenure") - F.coalesce(f"__calm_{m}_{name}", F.lit(0))).cast("int")
        for m in spec.streak_metrics
        for name, _ in spec.streaks
    }
    df = df.withColumns(layer4)
    helpers = [c for c in df.columns if c.startswith("__ff_") or c.startswith("__calm_")]
    return df.drop(*helpers)


def window_feature_columns(spec: WindowSpec = FULL) -> list[str]:
    """Names added by ``sales_window_features`` (besides tenure and streaks), in
    metric-major order."""
    cols = []
    for m in spec.metrics:
        cols += [f"{m}_pct_{k}" for k in spec.lags]
        cols += [f"{m}_ma_{k}" for k in spec.averages]
        cols += [f"{m}_trend_{k}" for k in spec.trends]
        cols += [f"{m}_vol_{k}" for k in spec.volatility]
        cols += [f"{m}_max_{k}" for k in spec.peaks]
        cols += [f"{m}_peak_ratio_{k}" for k in spec.peaks]
    return cols


def streak_columns(spec: WindowSpec = FULL) -> list[str]:
    return [f"{m}_streak_{name}" for m in spec.streak_metrics for name, _ in spec.streaks]


MIX_FEATURES = (
    "male_total", "female_total", "young_share", "middle_share", "senior_share",
    "dominant_generation", "mix_entropy",
    "young_diff_1", "young_diff_3", "middle_diff_1", "middle_diff_3",
    "senior_diff_1", "senior_diff_3",
)


def mix_columns() -> dict[str, Column]:
    """Row-wise customer-mix columns (no window)."""
    cols: dict[str, Column] = {f"{g}_total": gender_total(g) for g in GENDERS}
    for name, _, bands in GENERATIONS:
        cols[name] = generation_share(bands)
    return cols


def customer_mix_features(df: DataFrame, diffs: Iterable[int] = (1, 3),
                          entity: str = ENTITY, order: str = ORDER) -> DataFrame:
    """Add gender totals, generation shares, dominant generation, entropy and
    percentage-point changes of each generation share ``k`` rows back."""
    w = by_merchant(entity, order)
    df = df.withColumns(mix_columns())
    df = df.withColumns({
        "dominant_generation": dominant_generation(),
        "mix_entropy": mix_entropy(),
    })
    changes = {}
    for name, _, _ in GENERATIONS:
        short = name.replace("_share", "")
        for k in diffs:
            changes[f"{short}_diff_{k}"] = F.col(name) - F.lag(name, k).over(w)
    return df.withColumns(changes)


CONTEXT_FEATURES = (
    "rent_efficiency_1000", "rent_efficiency_10000", "footfall_efficiency",
    "resident_share", "worker_share", "rent_pct_3", "footfall_pct_3",
)


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def context_features(df: DataFrame, entity: str = ENTITY, order: str = ORDER) -> DataFrame:
    """Sales relative to rent and footfall, resident/worker mix, and 3-row
    changes in rent and footfall along the merchant's own rows."""
    w = by_merchant(entity, order)
    wc = to_date_so_far(entity, order)
    df = df.withColumns({
        "rent_efficiency_1000": _safe_div(F.col("sales"), F.col("rent_all") / 1000.0 + 1.0),
        "rent_efficiency_10000": _safe_div(F.col("sales"), F.col("rent_all") / 10000.0 + 1.0),
        "footfall_efficiency": _safe_div(F.col("sales"), F.col("footfall") / 1000.0 + 1.0),
        "resident_share": _safe_div(F.col("residents"),
                                    F.col("residents") + F.col("workers") + 1.0) * 100.0,
        "worker_share": _safe_div(F.col("workers"),
                                  F.col("residents") + F.col("workers") + 1.0) * 100.0,
        "__ff_rent": F.last("rent_all", ignorenulls=True).over(wc),
        "__ff_footfall": F.last("footfall", ignorenulls=True).over(wc),
    })
    df = df.withColumns({
        "rent_pct_3": pct_change(F.col("__ff_rent"), 3, w),
        "footfall_pct_3": pct_change(F.col("__ff_footfall"), 3, w),
    })
    return df.drop("__ff_rent", "__ff_footfall")


def recent_rows(df: DataFrame, n: int = 3, entity: str = ENTITY, order: str = ORDER) -> DataFrame:
    """Each entity's ``n`` rows with the largest ``order`` (fewer if it has fewer)."""
    w = Window.partitionBy(entity).orderBy(F.col(order).desc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def last_row(df: DataFrame, entity: str = ENTITY, order: str = ORDER) -> DataFrame:
    """Each entity's own row with the largest ``order``."""
    return recent_rows(df, 1, entity, order)


__all__ = [
    "AGE_BANDS",
    "CONTEXT_FEATURES",
    "FULL",
    "MIX_FEATURES",
    "WindowSpec",
    "by_merchant",
    "context_features",
    "customer_mix_features",
    "last_row",
    "pct_change",
    "recent_rows",
    "sales_window_features",
    "streak_columns",
    "trailing",
    "window_feature_columns",
]
