"""Resolving repeated and restated deliveries of keyed feeds.

A monthly feed may deliver the same (merchant_id, month) several times: exact
repeats, and later restatements whose latest ``received_at`` is the truth.  When
differing rows share the latest time, the key cannot be resolved and is held back
(quarantined).

Everything here is plain aggregation.  Spark aggregates partially on the map
side before the shuffle, so a hot key (such as a catch-all terminal code that
carries a large share of all rows) is collapsed to one row per map task instead
of landing in one reduce task; there is no join back onto the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TS = "received_at"


def _value_columns(df: DataFrame, key: Sequence[str], ts: str) -> list[str]:
    return [c for c in df.columns if c not in key and c != ts]


def resolve_latest(df: DataFrame, key: Sequence[str], ts: str = TS) -> DataFrame:
    """One row per key: the latest delivery's values and whether it is consistent.

    Output columns: the key, ``rows`` (all stored rows of the key), ``latest_at``,
    ``consistent`` (all rows at ``latest_at`` are identical) and the value columns
    of the lexicographically greatest row at ``latest_at`` (the only one when
    consistent).

    The greatest and the least row at the latest time are found with ``max`` and
    ``min`` over structs that lead with the time (negated for the minimum); the
    two are equal exactly when every row at that time is identical.
    """
    vals = _value_columns(df, key, ts)
    neg_ts = (-F.unix_micros(F.col(ts))).alias("__neg_ts")
    agg = df.groupBy(*key).agg(
        F.max(F.struct(F.col(ts).alias("__ts"), *[F.col(c) for c in vals])).alias("__hi"),
        F.min(F.struct(neg_ts, *[F.col(c) for c in vals])).alias("__lo"),
        F.count(F.lit(1)).alias("rows"),
    )
    hi = F.struct(*[F.col("__hi")[c].alias(c) for c in vals])
    lo = F.struct(*[F.col("__lo")[c].alias(c) for c in vals])
    return agg.select(
        *key,
        "rows",
        F.col("__hi")["__ts"].alias("latest_at"),
        hi.eqNullSafe(lo).alias("consistent"),
        *[F.col("__hi")[c].alias(c) for c in vals],
    )


def latest_deliveries(df: DataFrame, key: Sequence[str], ts: str = TS) -> DataFrame:
    """Keep, per key, the single row delivered last; drop keys whose latest
    deliveries disagree.  Returns the input's columns, one row per kept key."""
    resolved = resolve_latest(df, key, ts)
    return (
        resolved.filter(F.col("consistent"))
        .withColumnRenamed("latest_at", ts)
        .select(*df.columns)
    )


def latest_conflicts(df: DataFrame, key: Sequence[str], ts: str = TS) -> DataFrame:
    """Keys whose latest deliveries disagree, with counts for follow-up.

    Columns: the key, ``rows`` (all stored rows of the key, repeats included),
    ``distinct_latest`` (distinct rows at the latest time) and ``latest_at``.
    Three hash aggregations, each combined on the map side before its shuffle.
    """
    vals = _value_columns(df, key, ts)
    per_row = df.groupBy(*key, ts, *vals).agg(F.count(F.lit(1)).alias("__n"))
    per_time = per_row.groupBy(*key, ts).agg(
        F.count(F.lit(1)).alias("__distinct"), F.sum("__n").alias("__rows")
    )
    per_key = per_time.groupBy(*key).agg(
        F.sum("__rows").alias("rows"),
        F.max_by("__distinct", ts).alias("distinct_latest"),
        F.max(ts).alias("latest_at"),
    )
    return per_key.filter(F.col("distinct_latest") >= 2)
