"""Four-level boosted-tree classifier, fitted and scored in Spark tasks.

A fit advances in stages of ``stage_rounds`` rounds.  In a stage, each task
boosts trees on its own share of the training rows, starting from the rows'
stored margins; a round's outcome is the mean over the shares.  A second pass
adds the new trees to the margins of all rows, training and validation alike,
stores them, and sums up the loss after every round.  So no round is computed
twice, and a fit goes on until its validation loss has not improved for
``patience`` rounds, or ``max_rounds`` is reached.  All levels share one softmax
and the splits of every tree.

A fitted model can be saved and loaded: a table of tree nodes and a row of
settings, on any storage that Spark writes to.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchwatch.operators import trees
from merchwatch.operators.trees import Forest, softmax
from merchwatch.session import stored

LEVELS = (0, 1, 2, 3)


@dataclass(frozen=True)
class BoostParams:
    """Tree-boosting settings (names follow the usual boosting vocabulary).

    A task learns from at most ``share_rows`` rows.  Larger training tables are
    dealt to up to ``max_shares`` tasks, and beyond that they are sampled.
    Validation losses and scores always cover all rows.
    """

    max_depth: int
    learning_rate: float
    min_rows_per_leaf: int
    max_leaves: int = 31
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    max_rounds: int = 1000
    patience: int = 100
    max_bins: int = 32
    shrink: float = 1.0
    seed: int = 42
    share_rows: int = 20_000
    max_shares: int = 8
    stage_rounds: int = 50


# Settings of the two model presets.
HYBRID_PARAMS = BoostParams(max_depth=7, max_leaves=31, learning_rate=0.05, min_rows_per_leaf=20,
                            max_rounds=500, patience=50)
FORECAST_PARAMS = BoostParams(max_depth=8, max_leaves=40, learning_rate=0.03, min_rows_per_leaf=30,
                              max_rounds=1000, patience=100)

NODES = ("round long, share long, node long, feature long, threshold double, left long, right long, "
         "value array<double>, cover double, gain double")
CURVE = "round int, train_loss double, validation_loss double, best boolean"


@dataclass
class Booster:
    """A fitted model: ``shares`` trees a round, whose mean counts, on top of each level's starting margin."""

    features: list[str]
    start: np.ndarray
    forest: Forest
    shares: int
    rounds: int
    depth: int
    curve: DataFrame | None = None  # the losses of the fit, which a saved model doesn't keep

    @property
    def levels_present(self) -> tuple[int, ...]:
        """The levels that the training rows had."""
        return tuple(lv for lv in LEVELS if np.isfinite(self.start[lv]))

    def feature_frame(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns and the features as one array ``__x``; missing values enter the model as 0."""
        return df.select(*keep, feature_array(self.features).alias("__x"))

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus p0..p3 (summing to 1) and ``pred_level`` (the likeliest, the lowest on ties)."""
        keep = list(keep)
        frame = self.feature_frame(df, keep)
        shipped = df.sparkSession.sparkContext.broadcast((self.start, self.forest, self.shares, self.depth))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, forest, shares, depth = shipped.value
            for batch in batches:
                x = rows_of(batch.column("__x"))
                p = softmax(sum(stage_margins(forest, x, depth, shares), np.tile(start, (len(x), 1))))
                more = {f"p{lv}": pa.array(p[:, lv]) for lv in LEVELS} | {"pred_level": pa.array(p.argmax(axis=1), pa.int32())}
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | more)

        schema = T.StructType(list(frame.select(*keep).schema.fields))
        for lv in LEVELS:
            schema = schema.add(f"p{lv}", T.DoubleType())
        return frame.mapInArrow(score, schema.add("pred_level", T.IntegerType()))

    def nodes(self) -> pd.DataFrame:
        """The trees as a table with the columns of ``NODES``."""
        f, tree = self.forest, np.searchsorted(self.forest.root, np.arange(len(self.forest.left)), "right") - 1
        first = f.root[tree] if len(tree) else tree
        return pd.DataFrame({
            "round": tree // self.shares + 1, "share": tree % self.shares, "node": np.arange(len(tree)) - first,
            "feature": f.feature, "threshold": f.threshold, "left": f.left - first, "right": f.right - first,
            "value": f.value.tolist(), "cover": f.cover, "gain": f.gain})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        spark.createDataFrame(self.nodes(), NODES).coalesce(1).write.parquet(os.path.join(path, "trees"))
        about = [(self.features, self.start.tolist(), self.shares, self.rounds, self.depth)]
        spark.createDataFrame(about, "features array<string>, start array<double>, shares int, rounds int, depth int").coalesce(
            1).write.parquet(os.path.join(path, "about"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Booster:
        """Read a saved model; it scores as it did before."""
        about = spark.read.parquet(os.path.join(path, "about")).first()
        nodes = spark.read.parquet(os.path.join(path, "trees")).toPandas()
        forest = forest_of(nodes)
        return cls(list(about.features), np.array(about.start), forest, about.shares, about.rounds, about.depth)


def feature_array(features: Sequence[str]):
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]).cast("array<double>")


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def forest_of(nodes: pd.DataFrame) -> Forest:
    """Trees from a table with the columns of ``NODES``, by round and share."""
    nodes = nodes.sort_values(["round", "share", "node"], ignore_index=True)
    root = np.flatnonzero(nodes["node"].to_numpy() == 0)
    first = np.repeat(root, np.diff([*root, len(nodes)]))
    value = np.array(nodes["value"].tolist(), float).reshape(-1, len(LEVELS))
    return Forest(root, nodes["feature"].to_numpy(int), nodes["threshold"].to_numpy(float), nodes["left"].to_numpy(int) + first,
                  nodes["right"].to_numpy(int) + first, value, nodes["cover"].to_numpy(float), nodes["gain"].to_numpy(float))


def stage_margins(forest: Forest, x: np.ndarray, depth: int, shares: int, rows: int = 32_768) -> Iterator[np.ndarray]:
    """What each round adds to the margins of all rows."""
    for first in range(0, len(forest.root), 25 * shares):
        some = forest.first(first + 25 * shares)
        part = some.root[first:]
        some = Forest(part, *(getattr(some, f.name) for f in fields(Forest)[1:]))
        leaf = np.concatenate([some.leaves(x[i:i + rows], depth) for i in range(0, len(x), rows)]) if len(x) else np.zeros((0, len(part)), int)
        for r in range(0, len(part), shares):
            yield sum(forest.value[leaf[:, r + s]] for s in range(shares)) / shares


def early_stop(losses: Sequence[float], patience: int) -> tuple[int, int]:
    """The 1-based round with the lowest loss, and the last round of a fit that
    waits ``patience`` rounds for a lower one."""
    best = 1
    for r, loss in enumerate(losses, 1):
        if loss < losses[best - 1]:
            best = r
        elif r - best >= patience:
            return best, r
    return best, len(losses)


def further_trees(rows: DataFrame, first: int, rounds: int, params: BoostParams) -> pd.DataFrame:
    """Each share's next ``rounds`` trees, from the margins that its training rows have reached."""

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        share = key[0].as_py()
        table = table.sort_by("id")  # the order in which rows arrive may differ between runs
        x, margin = (rows_of(table[c].combine_chunks()) for c in ("x", "margin"))
        forest = trees.boost(x, table["y"].to_numpy(), margin, rounds, 1000 * first + share, params)
        nodes = Booster([], np.zeros(len(LEVELS)), forest, 1, rounds, params.max_depth).nodes()
        nodes["round"] += first
        nodes["share"] = share
        return pa.Table.from_pandas(nodes, preserve_index=False)

    learning = rows.filter("share >= 0").select("id", "share", "y", "x", "margin")
    return learning.groupBy("share").applyInArrow(fit, NODES).toPandas()


def advanced(rows: DataFrame, forest: Forest, shares: int, depth: int) -> tuple[DataFrame, list[tuple[float, float]]]:
    """The rows with the new trees added to their margins, stored, and the mean losses after each of these rounds.

    ``rows`` holds training rows and validation rows (share -1).  Every batch carries its loss sums in its first row.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(forest)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new = shipped.value
        for batch in batches:
            if not len(batch):
                continue
            margin, y = rows_of(batch.column("margin")), batch.column("y").to_numpy()
            valid, sums = batch.column("share").to_numpy() < 0, []
            for step in stage_margins(new, rows_of(batch.column("x")), depth, shares):
                margin = margin + step
                loss = -np.log(np.maximum(softmax(margin)[np.arange(len(y)), y], 1e-15))
                sums.append([loss[~valid].sum(), loss[valid].sum()])
            first = [np.transpose(sums).ravel().tolist()] + [None] * (len(batch) - 1)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * margin.shape[1], pa.int32()), pa.array(margin.ravel()))
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in ("id", "share", "y", "x")} | {"margin": flat, "losses": pa.array(first, pa.list_(pa.float64()))})

    schema = "id long, share int, y int, x array<double>, margin array<double>, losses array<double>"
    out = stored(rows.select("id", "share", "y", "x", "margin").mapInArrow(add, schema), "boosted-rows", "zstd")
    counts = out.agg(F.count_if(F.col("share") >= 0), F.count_if(F.col("share") < 0)).first()
    sums = out.filter("losses is not null").select(F.posexplode("losses")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    half = len(sums) // 2
    train, valid = ([r[1] / max(n, 1) for r in part] for part, n in zip((sums[:half], sums[half:]), counts, strict=True))
    return out, list(zip(train, valid, strict=True))


def fit_boosted(train: DataFrame, features: Sequence[str], label: str, params: BoostParams,
                validation: DataFrame | None = None) -> Booster:
    """Fit a boosted classifier of the levels 0 to 3 in ``label``.

    With ``validation`` rows the fit ends once ``params.patience`` rounds have brought no lower validation loss, and
    the round with the lowest is kept; without, ``params.max_rounds`` are fitted.  Rows without a label are left out.
    Training rows of one level only, or none at all, give a model without trees.
    """
    features, spark = list(features), train.sparkSession

    def prepared(df: DataFrame, share) -> DataFrame:
        rows = df.filter(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("y"), feature_array(features).alias("x"))
        return rows.withColumn("id", F.xxhash64("x", "y")).withColumn("share", share)

    counts = {r["y"]: r["count"] for r in train.groupBy(F.col(label).cast("int").alias("y")).count().collect() if r["y"] is not None}
    total = sum(counts.values())
    with np.errstate(divide="ignore"):
        start = np.log(np.array([counts.get(lv, 0) for lv in LEVELS]) / total) if total else np.zeros(len(LEVELS))
    shares = min(params.max_shares, -(-total // params.share_rows)) or 1
    if len(counts) < 2:
        return Booster(features, start, Forest.of([], len(LEVELS)), shares, 0, params.max_depth, spark.createDataFrame([], CURVE))
    if total > shares * params.share_rows:
        train = train.sample(shares * params.share_rows / total, params.seed)
    rows = prepared(train, F.pmod(F.xxhash64("id", F.lit(params.seed)), F.lit(shares)).cast("int"))
    if validation is not None:
        rows = rows.unionByName(prepared(validation, F.lit(-1)))
    rows = stored(rows.withColumn("margin", F.lit(start.tolist())), "boosted-rows", "zstd")
    forests, losses = [], []
    while True:
        rounds = min(params.stage_rounds, params.max_rounds - len(losses))
        forests.append(forest_of(further_trees(rows, len(losses), rounds, params)))
        rows, more = advanced(rows, forests[-1], shares, params.max_depth)
        losses += more
        best, last = early_stop([v for _, v in losses], params.patience) if validation is not None else (len(losses),) * 2
        if len(losses) >= params.max_rounds or (validation is not None and last - best >= params.patience):
            break
    curve = spark.createDataFrame([(r, t, v if validation is not None else None, r == best) for r, (t, v) in enumerate(losses[:last], 1)],
                                  CURVE)
    return Booster(features, start, Forest.of(forests, len(LEVELS)).first(best * shares), shares, best, params.max_depth, curve)


def feature_importance(booster: Booster, spark: SparkSession, families=None, top: int = 40, leave_out: Sequence[str] = (),
                       by: str = "gain") -> DataFrame:
    """Total gain and number of splits of each feature over the kept trees, ranked ``by`` either, ties by name; the
    features in ``leave_out`` are not ranked."""
    nodes = booster.nodes()
    nodes = nodes[nodes["left"] != nodes["node"]]
    names = np.array(booster.features, object)[nodes["feature"].to_numpy(int)]
    per = nodes.groupby(names)["gain"].agg(["sum", "count"]).reset_index().set_axis(["feature", "gain", "splits"], axis=1)
    per = per[~per["feature"].isin(list(leave_out))].sort_values([by, "feature"], ascending=[False, True], ignore_index=True).head(top)
    rows = [(i + 1, r.feature, float(r.gain), int(r.splits)) for i, r in enumerate(per.itertuples())]
    out = spark.createDataFrame(rows, "rank int, feature string, gain double, splits bigint")
    return out.withColumn("family", families(F.col("feature")) if families is not None else F.lit("other"))
