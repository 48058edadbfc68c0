"""Near-duplicate vectors by search in a robust-pruned neighbour graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.llm.components import components
from merchwatch.llm.stored import stored

#: Vectors in a shard on average, shards that hold each vector, and the most of one shard that are compared as one block.
SHARD, COPIES, MOST = 300, 3, 3000
#: Vectors in range of one vector, on average, from which on a shard is compared instead of searched.
DENSE = 40
#: Neighbours that pruning leaves, how much nearer a kept neighbour must be to stand for another one, and the first beam.
DEGREE, ALPHA, BEAM = 24, 1.2, 16


def unit(vectors) -> np.ndarray:
    """Rows of length one, in double precision."""
    x = np.asarray(vectors, float)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def pruned_graph(x: np.ndarray, degree: int = DEGREE, alpha: float = ALPHA) -> np.ndarray:
    """Neighbours of each unit vector, nearest first, filled up with -1.

    A neighbour is dropped if one that is kept is nearer to it, by the factor alpha, than the vector itself is, so that
    the edges left lead in different directions.
    """
    n = len(x)
    wide = min(n - 1, 4 * degree)
    graph = np.full((n, degree), -1)
    if wide < 1:
        return graph
    for first in range(0, n, 512):
        rows = np.arange(first, min(n, first + 512))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -2
        at = np.argpartition(-near, wide - 1, 1)[:, :wide]
        at = np.take_along_axis(at, np.argsort(-np.take_along_axis(near, at, 1), 1, kind="stable"), 1)
        own = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, at, 1)))
        among = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nid,njd->nij", x[at], x[at])))
        alive, size = np.ones((len(rows), wide), bool), np.zeros(len(rows), int)
        for i in range(wide):
            take = alive[:, i] & (size < degree)
            graph[rows[take], size[take]] = at[take, i]
            size += take
            alive &= ~(take[:, None] & (alpha * among[:, i] <= own))
    return graph


def found_in_range(x: np.ndarray, graph: np.ndarray, cosine: float, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (searching vector, found vector) at or above the cosine, by greedy search from the medoid.

    All vectors search at once. A search opens the nearest place that it hasn't opened, among its beam nearest; as long as
    all of the beam lies within the range, or leads there, the beam grows.
    """
    n = len(x)
    medoid = int(np.argmax(x @ x.mean(0)))
    back = [[] for _ in range(n)]
    for a, row in enumerate(graph):
        for b in row[row >= 0]:
            back[b].append(a)
    wide = max(1, max(map(len, back)) + graph.shape[1])
    both = np.full((n, min(wide, 4 * graph.shape[1])), -1)
    for a in range(n):
        near = np.unique(np.concatenate((graph[a][graph[a] >= 0], np.array(back[a], int))))
        if len(near) > both.shape[1]:
            near = near[np.argsort(-(x[near] @ x[a]), kind="stable")[: both.shape[1]]]
        both[a, : len(near)] = near
    left, right = [], []
    for first in range(0, n, 256):
        rows = np.arange(first, min(n, first + 256))
        m = len(rows)
        near = np.full((m, n), -2.0)  # of the places seen
        opened = np.zeros((m, n), bool)
        near[:, medoid] = x[rows] @ x[medoid]
        busy = np.arange(m)
        while len(busy):
            open_ = np.where(opened[busy], -3.0, near[busy])
            best = open_.argmax(1)
            value = open_[np.arange(len(busy)), best]
            cut = -np.partition(-near[busy], min(beam, n) - 1, 1)[:, min(beam, n) - 1]
            go = (value > -2) & ((value >= cut) | (value >= cosine))
            busy, best = busy[go], best[go]
            opened[busy, best] = True
            next_ = both[best]
            who, where = np.repeat(busy, next_.shape[1])[next_.reshape(-1) >= 0], next_[next_ >= 0]
            fresh = near[who, where] == -2
            who, where = who[fresh], where[fresh]
            near[who, where] = np.einsum("ij,ij->i", x[rows[who]], x[where])
        a, b = np.nonzero(near >= cosine - 1e-9)
        left.append(rows[a])
        right.append(b)
    a, b = np.concatenate(left), np.concatenate(right)
    return a[a != b], b[a != b]


def centres_of(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of clusters of a sample of unit vectors."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        total = np.stack([np.bincount(nearest, sample[:, d], len(centres)) for d in range(sample.shape[1])], 1)
        full = np.linalg.norm(total, axis=1) > 1e-9
        centres[full] = unit(total[full])
    return centres


def apart(centres: np.ndarray, cosine: float) -> np.ndarray:
    """The centres without those that another one before them could link to.

    A dense group draws many centres of a sample. With one left, its vectors stay together in one shard.
    """
    keep = np.zeros(len(centres), bool)
    for i, near in enumerate(centres @ centres.T >= cosine):
        keep[i] = not (near & keep).any()
    return centres[keep]


def compared(x: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float):
    """All linked pairs of places in left and right, in slices; within one block, each pair once."""
    same = left is right
    for first in range(0, len(left), 256):
        near = x[left[first : first + 256]] @ x[right].T >= cosine
        a, b = np.nonzero(np.triu(near, first + 1) if same else near)
        yield left[first + a], right[b]


def searched(x: np.ndarray, cosine: float):
    """Linked pairs that a search in the neighbour graph finds, each once, confirmed on the vectors."""
    a, b = found_in_range(x, pruned_graph(x), cosine)
    a, b = np.divmod(np.unique(np.minimum(a, b) * len(x) + np.maximum(a, b)), len(x))
    exact = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
    yield a[exact], b[exact]


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each place reaches, once the pairs (a, b) are linked too."""
    while True:
        split = root[a] != root[b]
        if not split.any():
            return root
        a, b = a[split], b[split]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]


def link_counts(part: pa.Table, cosine: float) -> pa.Table:
    """How many vectors each vector of a shard, or of two of its blocks, links to, and the smallest id it reaches there.

    Two vectors may meet in several shards; their link counts in the first of these alone. What is returned grows with the
    vectors, not with their links.
    """
    part = part.sort_by("id")
    ids, copies, block = (part[c].to_numpy() for c in ("id", "copies", "block"))
    shard, shards = part["shard"][0].as_py(), np.stack(part["shards"].to_numpy())
    x = unit(np.stack(part["v"].to_numpy()))
    low, high = part["low"][0].as_py(), part["high"][0].as_py()
    some = x[:: max(1, len(x) // 64)]
    if part["blocks"][0].as_py() == 1 and (some @ x.T >= cosine).sum() < DENSE * len(some):
        pairs = searched(x, cosine)
    else:
        left = np.flatnonzero(block == low)
        pairs = compared(x, left, left if low == high else np.flatnonzero(block == high), cosine)
    others, root = np.zeros(len(x)), np.arange(len(x))
    for a, b in pairs:
        root = joined(root, a, b)
        first = np.ones(len(a), bool)
        for i in range(shards.shape[1]):
            for j in range(shards.shape[1]):
                first &= (shards[a, i] != shards[b, j]) | (shards[a, i] >= shard)
        a, b = a[first], b[first]
        others += np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    linked = (others > 0) | (root != np.arange(len(x)))
    return pa.table({"id": ids[linked], "others": others[linked].astype(np.int64), "root": ids[root[linked]]})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least the given one.

    Equal vectors count as one in the search. Centres are fitted on at most sample_rows vectors, taken by a hash; every
    vector then goes to the shards of its COPIES nearest centres, where a pruned neighbour graph is built and searched.
    Dense shards are compared instead, as a search would have to open nearly all of their vectors; those over MOST members
    by pairs of blocks, each in a group of its own. Shards pass on link counts and one edge a vector, never all pairs.
    link_recall() measures what share of the links was found.

    Returns one row for each row of the table: id_col, n_links (vectors linked directly), component_id (the smallest id
    that links reach) and kept (id_col = component_id). Vectors that are null, empty or zero, or hold a null or a
    non-finite number, link with nothing, as do rows with a null id, which are kept. Vectors of different lengths aren't
    linked. An empty table gives an empty result. Other columns are not read.
    """
    rows = stored(_sound(vectors, id_col, vector_col), "vectors")
    once = stored(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    found = once.select("id", F.lit(0).cast("long").alias("others"), F.col("id").alias("root")).limit(0)
    for size in [r["size"] for r in once.select(F.size("v").alias("size")).distinct().collect()]:  # lengths, mostly one
        found = found.unionByName(_links(once.where(F.size("v") == size), cosine, sample_rows))
    found = stored(found, "near")
    degree = found.groupBy("id").agg(F.sum("others").alias("others"))
    whole = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = once.join(degree, "id", "left").join(whole, "id", "left")
    groups = groups.select("v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = rows.join(groups, "v", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _sound(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors (id, v); v is null where it can't be linked."""
    table = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    return table.withColumn("v", F.when(sound & F.col("id").isNotNull(), F.col("v")))


def _links(once: DataFrame, cosine: float, sample_rows: int) -> DataFrame:
    """Links between distinct vectors of one length, as the rows of link_counts()."""
    n = once.count()
    sample = unit([r["v"] for r in once.orderBy(F.xxhash64("id")).limit(sample_rows).collect()])
    centres = apart(centres_of(sample, min(len(sample), max(1, min(sample_rows // 10, n // SHARD)))), cosine)
    copies = min(COPIES, len(centres))

    def deal(batches):
        for batch in batches:
            if len(batch):
                x = unit(np.stack(batch.column("v").to_numpy(zero_copy_only=False)))
                near = np.argsort(-(x @ centres.T), 1, kind="stable")[:, :copies].astype(np.int32)
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | {"shards": pa.array(list(near), pa.list_(pa.int32()))})

    dealt = stored(once.select("id", "copies", "v").mapInArrow(deal, "id long, copies long, v array<double>, shards array<int>"), "shards")
    sizes = dealt.select(F.explode("shards").alias("shard")).groupBy("shard").agg(F.ceil(F.count("*") / MOST).cast("int").alias("blocks"))
    rows = dealt.withColumn("shard", F.explode("shards")).join(F.broadcast(sizes), "shard")  # one row per centre at most
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
    return rows.groupBy("shard", "low", "high").applyInArrow(lambda part: link_counts(part, cosine), "id long, others long, root long")


def link_recall(vectors: DataFrame, result: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, queries: int = 1000) -> DataFrame:
    """Audit near_vectors(): compare so many vectors, taken by a hash of their ids, with the whole table.

    Returns id_col, n_links as in result and true_links, for ids that don't repeat. The share of links found is the sum of
    the one over that of the other.
    """
    rows = _sound(vectors, id_col, vector_col).where("v is not null")
    asked = rows.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(queries).collect()
    sides = {n: (np.array([r["id"] for r in asked if len(r["v"]) == n]), unit([r["v"] for r in asked if len(r["v"]) == n])) for n in {len(r["v"]) for r in asked}}

    def count(batches):
        for batch in batches:
            all_ = batch.column("v").to_numpy(zero_copy_only=False)
            length = np.array([len(v) for v in all_])
            for n, (ids, x) in sides.items():
                if (length == n).any():
                    near = x @ unit(np.stack(all_[length == n])).T >= cosine
                    yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "n": pa.array(near.sum(1), pa.int64())})

    true = rows.select("v").mapInArrow(count, "id long, n long").groupBy("id").agg((F.sum("n") - 1).alias("true_links"))
    return result.join(true.withColumnRenamed("id", id_col), id_col).select(id_col, "n_links", "true_links")
