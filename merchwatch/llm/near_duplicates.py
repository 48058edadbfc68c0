"""Near-duplicate documents: a set similarity join on word shingles by chosen paths."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.llm.components import components
from merchwatch.llm.memo import release
from merchwatch.llm.stored import stored
from merchwatch.llm.texts import Texts, mix, slices

#: Independent trees, the minwise tokens that a path may choose, and documents in a node that are compared in one place.
TREES, LEVELS, NODE = 10, 2, 256
#: Members of a large node that every one of its parts holds.
PIVOTS = 8


def shingle_sets(texts: Texts, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of words in lower case, sorted, and how many each text has.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    keys, first = texts.windows(words, lower=True)
    starts, ends, text = texts.words
    owner = text[first]
    count = np.bincount(text, minlength=len(texts))
    if (short := np.flatnonzero((count > 0) & (count < words))).size:
        begin = np.searchsorted(text, short)
        each, total = texts.hashes(starts, ends, lower=True), np.zeros(len(short), np.uint64)
        for i in range(words - 1):
            more = i < count[short]
            total[more] = total[more] * np.uint64(0x9E3779B97F4A7C15) + each[begin[more] + i] + np.uint64(i + 1)
        keys, owner = np.concatenate((keys, mix(total))), np.concatenate((owner, short))
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.bincount(owner[new], minlength=len(texts))


def sketch(texts: Texts, words: int, trees: int, levels: int) -> dict[str, pa.Array]:
    """Each text's number of shingles, a 128-bit digest of its set, and its minwise token for every tree and level."""
    keys, size = shingle_sets(texts, words)
    full = size > 0
    at = (np.cumsum(size) - size)[full]
    over = lambda reduce, values: reduce.reduceat(values, at) if len(at) else np.zeros(0, np.uint64)
    tokens = np.zeros((len(texts), trees * levels), np.uint64)
    for i, (salt, odd) in enumerate(np.random.default_rng(7).integers(1, 1 << 63, (trees * levels, 2), np.uint64)):
        tokens[full, i] = over(np.minimum, (keys ^ salt) * (odd | np.uint64(1)))
    digest = np.zeros((len(texts), 2), np.uint64)
    digest[full] = np.stack((over(np.add, mix(keys)), over(np.bitwise_xor, mix(keys + np.uint64(1)))), 1)
    flat = pa.array(tokens.view(np.int64).reshape(-1))
    return {
        "n_shingles": pa.array(size, pa.int64()),
        "digest": pa.array([d.tobytes() if f else None for d, f in zip(digest, full, strict=True)], pa.binary()),
        "tokens": pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * trees * levels), flat),
    }


def similar_groups(keys: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """For the sets of one node, the first member of the group that links at or above the similarity join each to."""
    n, owner = len(size), np.repeat(np.arange(len(size)), size)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[order][shared]
    both = np.zeros((n, n))
    if len(column):
        column = np.unique(column, return_inverse=True)[1]
        step = max(64, (1 << 22) // n)
        edges = np.searchsorted(column, np.arange(0, column[-1] + 1 + step, step))
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            has = np.zeros((n, min(step, column[-1] + 1 - k * step)), np.float32)
            has[owner[a:b], column[a:b] - k * step] = 1
            both += has @ has.T
    linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    root = np.arange(n)
    while True:
        new_root = np.where(linked, root[None, :], n).min(1)
        new_root = np.minimum(new_root, root)[np.minimum(new_root, root)]
        if (new_root == root).all():
            return root
        root = new_root


def compare_nodes(batches, words: int, percent: int):
    """Links found in nodes, from rows (node, id, text) in the order of node; a node may span batches."""
    rest = None

    def compared(table: pa.Table):
        table = table.combine_chunks()
        nodes, ids, ends = table["node"].to_numpy(), table["id"].to_numpy(), []
        ends = np.concatenate((np.flatnonzero(nodes[1:] != nodes[:-1]) + 1, [len(nodes)]))
        sets = [shingle_sets(texts, words) for chunk in table["text"].chunks for _, texts in slices(chunk)]
        keys, size = (np.concatenate(x) for x in zip(*sets, strict=True))
        at, first, a, b = np.concatenate(([0], np.cumsum(size))), 0, [], []
        for end in ends:
            if end - first > 1:
                root = similar_groups(keys[at[first] : at[end]], size[first:end], percent) + first
                more = np.flatnonzero(root != np.arange(first, end)) + first
                a.append(ids[more])
                b.append(ids[root[more - first]])
            first = end
        join = lambda x: pa.array(np.concatenate([np.zeros(0, np.int64), *x]))
        return pa.RecordBatch.from_pydict({"a": join(a), "b": join(b)})

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not len(table):
            continue
        nodes = table["node"].to_numpy()
        whole = int(np.searchsorted(nodes, nodes[-1]))
        if whole:
            yield compared(table.slice(0, whole))
        rest = table.slice(whole)
    if rest is not None and len(rest):
        yield compared(rest)
    release()


def distinct_nodes(rows: DataFrame) -> DataFrame:
    """Of the nodes (id, node) those with two members or more, and one of those with the same members."""
    members = rows.groupBy("node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"))
    once = members.where("n > 1").groupBy("n", "x", "y").agg(F.min("node").alias("node"))
    return rows.join(once.select("node"), "node")


def nodes_of(sets: DataFrame, trees: int, levels: int, node: int) -> tuple[DataFrame, DataFrame]:
    """The nodes (node, id) in which sets meet, each with 2 to about node members, and the large nodes before their division.

    In every tree a set goes to the node of its first minwise token. Members of a node that is too large go on to the
    node of their next token. What is still large after the last level is mostly one group of near copies: it is dealt
    out to parts, which all hold the same few members, so that links to those hold the parts together. Where they
    don't, remaining_nodes() has the comparisons that are left.
    """
    chosen = lambda tree, level: F.col("tokens")[F.lit(tree * levels + level)]
    path = lambda tree: F.array(*(F.xxhash64(F.lit(tree), *(chosen(tree, i) for i in range(level + 1))) for level in range(levels)))
    rows = sets.select("id", F.explode(F.array(*(path(t) for t in range(trees)))).alias("path")).withColumn("node", F.col("path")[0])
    large = lambda: rows.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > node)
    for level in range(1, levels):
        rows = stored(rows.join(large(), "node", "left").select("id", "path", F.when(F.col("n").isNotNull(), F.col("path")[level]).otherwise(F.col("node")).alias("node")), "paths")
    parts = F.ceil(F.col("n") / node)
    luck = F.pmod(F.xxhash64("id", "node"), F.lit(1 << 40))
    part = F.when(F.col("n").isNull(), F.array(F.lit(0).cast("long"))).when(luck * F.col("n") < F.lit(PIVOTS * (1 << 40)), F.sequence(F.lit(1).cast("long"), parts)).otherwise(F.array(luck % parts + 1))
    undivided = distinct_nodes(rows.join(large().select("node"), "node", "left_semi").select("id", "node"))
    rows = rows.join(large(), "node", "left").select("id", "node", F.explode(part).alias("part"))
    rows = stored(rows.select("id", F.when(F.col("part") == 0, F.col("node")).otherwise(F.xxhash64("node", "part")).alias("node")), "nodes")
    return distinct_nodes(rows), undivided


def remaining_nodes(large: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """Nodes (node, id) of two blocks each, in which members of large nodes meet that could still join two groups.

    groups has id and component_id of the sets linked so far. Members of a node's largest group needn't meet each other;
    every other member meets all members of the node, block by block.
    """
    member = stored(large.join(groups, "id", "left").select("node", "id", F.coalesce("component_id", "id").alias("component")), "members")
    size = member.groupBy("node", "component").agg(F.count("*").alias("n"))
    size = size.groupBy("node").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n")).where("n > most")
    size = size.select("node", "main", F.ceil((F.col("n") - F.col("most")) / block).alias("others"), F.ceil(F.col("most") / block).alias("mains"))
    luck, other = F.pmod(F.xxhash64("id", "node"), F.lit(1 << 40)), F.col("component") != F.col("main")
    own = F.when(other, luck % F.col("others")).otherwise(F.col("others") + luck % F.col("mains"))
    last = F.col("others") - 1 + F.when(other, F.col("mains")).otherwise(0)
    met = member.join(size, "node").select("id", "node", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("with")).where("own <> with")
    return met.select("id", F.xxhash64("node", F.least("own", "with"), F.greatest("own", "with")).alias("node"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75, trees: int = TREES, levels: int = LEVELS, node: int = NODE) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least percent / 100.

    Documents with equal sets count as one in the search. In each of several independent trees, a document follows the
    path of its minwise tokens to a node, and the few members of a node are compared on their full sets. A pair at
    similarity s meets at the first level of one of t trees with probability 1 - (1 - s) ** t; more trees find more.
    Members of a node that stays large are compared in parts first, and then with all members of the node unless
    they have joined its largest group.

    Returns one row for each row of docs: id_col (a long), n_shingles, component_id (the smallest id that links reach)
    and kept (id_col = component_id). Texts that are null or have no words have no shingles and link with nothing. A row
    with a null id links with nothing, has no component_id and is kept. Rows that share an id get the same component,
    and so the same verdict. An empty table gives an empty result. Other columns are not read.
    """
    table = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketched(batches):
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_pydict({"id": batch.column("id").slice(first, len(texts))} | sketch(texts, words, trees, levels))
        release()

    rows = stored(table.mapInArrow(sketched, "id long, n_shingles long, digest binary, tokens array<long>"), "sketches")
    sets = stored(rows.where("id is not null and digest is not null").groupBy("n_shingles", "digest").agg(F.min("id").alias("id"), F.any_value("tokens").alias("tokens")), "sets")

    def compared(met: DataFrame) -> DataFrame:
        found = met.join(table, "id").select("node", "id", "text").repartition("node").sortWithinPartitions("node")
        return found.mapInArrow(lambda batches: compare_nodes(batches, words, percent), "a long, b long")

    met, large = nodes_of(sets, trees, levels, node)
    groups = stored(components(compared(met)), "groups")
    links = compared(remaining_nodes(large, groups, node)).unionByName(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")))
    same_id = rows.join(sets.select("n_shingles", "digest", F.col("id").alias("first")), ["n_shingles", "digest"])
    links = links.unionByName(same_id.select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = components(links).withColumnRenamed("id", "linked")
    out = rows.join(found, rows["id"] == found["linked"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
