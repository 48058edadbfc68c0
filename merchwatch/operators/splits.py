"""Exact train/test splits without a global single-task sort.

An exact "first 80% in key order" or "exactly round(0.2 n) per class" needs a
global rank.  ``row_number`` over an unpartitioned window would run in one
task, so the rank is assembled instead from

* a block key that preserves the order (a prefix of the sort key, or the high
  bits of a hash), whose per-block counts form a small table;
* cumulative offsets of the blocks, computed on that small table;
* a row number within each block (one window partition per block).

rank = offset of the row's block + row number within the block.

Where a table is stored and its keys are unique, only the keys are ranked: the
last key of a part then tells for every row, without moving it, whether it
belongs there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def exact_rank(df: DataFrame, order: Sequence[Column], block: Column,
               groups: Sequence[str] = ()) -> DataFrame:
    """Add ``__rank`` (1-based position in ``order`` within ``groups``) and
    ``__group_rows`` (rows in the group).

    ``block`` must be monotone in ``order`` (rows of a smaller block come first).
    """
    groups = list(groups)
    df = df.withColumn("__block", block)
    counts = df.groupBy(*groups, "__block").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*groups).orderBy("__block")
    offsets = counts.select(
        *groups, "__block",
        F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(*groups)).alias("__group_rows"),
    )
    within = Window.partitionBy(*groups, "__block").orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(within))
    # The offsets table has one row per block (bounded by the block key), so
    # adaptive execution broadcasts it once its size is known.
    ranked = ranked.join(offsets, [*groups, "__block"], "inner")
    return ranked.withColumn("__rank", F.col("__offset") + F.col("__rn")).drop(
        "__block", "__rn", "__offset"
    )


def ordered_split(df: DataFrame, train_fraction: float = 0.8, key: str = "merchant_id",
                  order: str = "month", prefix: int = 3) -> DataFrame:
    """``split`` = 'train' for the first ``floor(train_fraction * n)`` rows in
    (key, order) order, 'test' for the rest.  Keys compare in code-point order;
    blocks are the first ``prefix`` characters of the key."""
    ranked = exact_rank(df, [F.col(key), F.col(order)], F.substring(key, 1, prefix))
    cut = F.floor(F.col("__group_rows") * F.lit(train_fraction))
    return ranked.withColumn("split", F.when(F.col("__rank") <= cut, "train").otherwise("test")).drop(
        "__rank", "__group_rows"
    )


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42,
                     keys: Sequence[str] = ("merchant_id", "month")) -> DataFrame:
    """Exactly ``round(test_fraction * n)`` rows of each label (halves up) are
    'test', chosen by a seeded hash of the key; the rest 'train'.  Stable across
    runs and partitionings."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    df = df.withColumn("__h", h)
    block = F.shiftright(F.col("__h"), 52)
    ranked = exact_rank(df, [F.col("__h"), *[F.col(k) for k in keys]], block, [label])
    n_test = F.floor(F.col("__group_rows") * F.lit(test_fraction) + F.lit(0.5))
    return ranked.withColumn("split", F.when(F.col("__rank") <= n_test, "test").otherwise("train")).drop(
        "__rank", "__group_rows", "__h"
    )


def up_to(columns: Sequence[Column], last: Sequence | None) -> Column:
    """Whether a row comes no later than ``last`` in the order of ``columns``; never, if there is no last row."""
    if last is None:
        return F.lit(False)
    within = F.lit(True)
    for c, value in reversed(list(zip(columns, last, strict=True))):
        within = (c < F.lit(value)) | ((c == F.lit(value)) & within)
    return within


def ordered_split_in_place(df: DataFrame, train_fraction: float = 0.8, key: str = "merchant_id", order: str = "month") -> DataFrame:
    """``ordered_split`` of a stored table with one row per (key, order), none of them null; no row is moved."""
    keys = ordered_split(df.select(key, order), train_fraction, key, order).filter(F.col("split") == "train")
    last = keys.agg(F.max(F.struct(key, order)).alias("last")).first()["last"]
    return df.withColumn("split", F.when(up_to([F.col(key), F.col(order)], last), "train").otherwise("test"))


def stratified_split_in_place(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42,
                              keys: Sequence[str] = ("merchant_id", "month")) -> DataFrame:
    """``stratified_split`` of a stored table whose keys are unique and never null; no row is moved.

    One row for each label reaches the driver."""
    order = [F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), *[F.col(k) for k in keys]]
    test = stratified_split(df.select(label, *keys), label, test_fraction, seed, keys).filter(F.col("split") == "test")
    lasts = test.groupBy(label).agg(F.max(F.struct(order[0].alias("__h"), *keys)).alias("last")).collect()
    tested = F.lit(False)
    for r in lasts:
        tested = tested | ((F.col(label) == F.lit(r[label])) & up_to(order, r["last"]))
    return df.filter(F.col(label).isNotNull()).withColumn("split", F.when(tested, "test").otherwise("train"))
