"""Ranked search for the words of many queries, over an index of documents in strata of like length."""

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchwatch.llm.stored import stored
from merchwatch.llm.texts import SLICE_BYTES, Texts, slices

#: Bytes of a term: digits, letters, and all that is not ASCII.
TERM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Query text that one pass over the documents answers; more is answered in further passes.
BLOCK_BYTES = 1 << 25
#: Most cells (stratum, term) of a part of the index that is searched at once.
CELLS = 1 << 20


class Terms(Texts):
    """Texts whose words are terms."""

    @cached_property
    def solid(self) -> np.ndarray:
        return TERM[self.data]


def term_slices(column: pa.Array):
    """Cut a column into (first row, Terms); a long text comes in several parts, cut between terms, with its row each."""
    for first, part in slices(column):
        if len(part) > 1 or len(part.data) <= SLICE_BYTES:
            yield first, Terms(part.data, part.offsets)
            continue
        gaps = np.flatnonzero(~TERM[part.data])
        near = np.searchsorted(gaps, np.arange(SLICE_BYTES, len(part.data), SLICE_BYTES))
        cuts = [0, *np.unique(gaps[near[near < len(gaps)]]).tolist(), len(part.data)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield first, Terms(part.data[a:b], np.array([0, b - a]))


class Queries:
    """The terms that queries ask for, each known by a 64-bit hash, and how often each query holds which."""

    def __init__(self, texts: list):
        found = [(t.hashes(*t.words[:2], lower=True), first + t.words[2]) for first, t in term_slices(pa.array(texts, pa.string()))]
        hashes, query = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
        self.hashes, term = np.unique(hashes, return_inverse=True)
        pairs, self.repeats = np.unique(query * max(1, len(self.hashes)) + term, return_counts=True)
        self.query, self.term = np.divmod(pairs, max(1, len(self.hashes)))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64(len(self.maybe) - 1)] = True

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these hashes are terms of a query, and the numbers of these terms."""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)])
        term = np.searchsorted(self.hashes, hashes[at])
        right = self.hashes[np.minimum(term, len(self.hashes) - 1)] == hashes[at] if len(self.hashes) else np.zeros(0, bool)
        return at[right], term[right]


def index_terms(docs: DataFrame, queries: Queries) -> DataFrame:
    """For each row its number n of terms, and the numbers and counts of those that a query asks for; docs has id and text."""

    def count(batches):
        for batch in batches:
            n, found = np.zeros(len(batch), np.int64), []
            for first, texts in term_slices(batch.column("text")):
                starts, ends, row = texts.words
                n[first : first + len(texts)] += np.bincount(row, minlength=len(texts))
                at, term = queries.known(texts.hashes(starts, ends, lower=True))
                found.append(np.unique((first + row[at]) * len(queries.hashes) + term, return_counts=True))
            keys, tf = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
            if len(found) > 1 and (np.diff(keys) <= 0).any():  # parts of one text
                keys, same = np.unique(keys, return_inverse=True)
                tf = np.bincount(same, tf).astype(np.int64)
            row, term = np.divmod(keys, max(1, len(queries.hashes)))
            ends = pa.array(np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(batch))))), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, tf)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), *lists], ["id", "n", "terms", "tf"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, tf array<int>")


class Best:
    """The highest scores of one query so far, with the lower id first among equal ones."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, top: int):
        self.terms, self.weights, self.top = terms, weights, top
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must score at least to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[order], scores[order]


class Strata:
    """Postings of some documents, by stratum and term. A stratum holds the documents with equal m."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, terms: int):
        norm, stratum = np.unique(m, return_inverse=True)
        cell = stratum[doc] * terms + term
        order = np.lexsort((tf, cell))
        self.ids, self.terms, self.count = ids, terms, len(norm)
        self.doc, cell, tf = doc[order], cell[order], tf[order].astype(np.int64)
        # A stratum's documents with equal counts of a term have one impact.
        kinds, kind = np.unique(cell // terms << 32 | tf, return_inverse=True)
        times = kinds & 0xFFFFFFFF
        self.impact = (10**9 * times // (1000 * times + 8 * norm[kinds >> 32]))[kind]
        self.ends = np.concatenate(([0], np.cumsum(np.bincount(cell, minlength=self.count * terms))))
        # The last posting of a cell has its highest count.
        self.highest = np.where(np.diff(self.ends) > 0, self.impact[np.maximum(self.ends[1:], 1) - 1], 0).reshape(self.count, terms)

    def visit(self, best: Best) -> None:
        """Score documents for a query, strata with the highest bound first, and leave out those that can't matter."""
        bounds = self.highest[:, best.terms] @ best.weights
        order, first, step = np.argsort(-bounds, kind="stable"), 0, 1
        while first < len(order) and bounds[order[first]] >= best.least:
            strata = order[first : first + step]
            strata = strata[bounds[strata] >= best.least]
            cells = (strata[:, None] * self.terms + best.terms).reshape(-1)
            size = self.ends[cells + 1] - self.ends[cells]
            at = np.repeat(self.ends[cells + 1] - np.cumsum(size), size) + np.arange(size.sum())
            scores = np.zeros(len(self.ids), np.int64)
            np.add.at(scores, self.doc[at], self.impact[at] * np.repeat(np.tile(best.weights, len(strata)), size))
            good = np.flatnonzero(scores >= best.least)
            best.add(self.ids[good], scores[good])
            first, step = first + step, step * 2


def _search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each query, by its number."""
    index = stored(index_terms(docs, queries), "term-index")
    n, total = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    with_term = np.zeros(len(queries.hashes), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of this block
        with_term[term] = count
    rarity = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in with_term.tolist()], np.int64)
    weights, terms = rarity[queries.term] * queries.repeats, max(1, len(queries.hashes))
    first = np.flatnonzero(np.diff(queries.query, prepend=-1))
    asked = [(int(queries.query[a]), queries.term[a:b], weights[a:b]) for a, b in zip(first, [*first[1:], len(weights)], strict=False)]
    norm = F.expr(f"25 + cast((75 * cast(n as decimal(18, 0)) * {n}) div {max(total, 1)} as long)")
    held = index.where("id is not null and size(terms) > 0").withColumn("m", norm)
    # Like lengths come together, and one frequent length may still fill many partitions.
    held = held.repartitionByRange("m", "id").sortWithinPartitions("m").select("id", "m", "terms", "tf")

    def search(batches):
        best = {q: Best(t, w, top) for q, t, w in asked}
        for batch in batches:
            ids, m = (batch.column(c).to_numpy() for c in ("id", "m"))
            ends = np.concatenate(([0], np.cumsum(batch.column("terms").value_lengths().to_numpy())))
            term, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "tf"))
            stratum = np.cumsum(np.diff(m, prepend=m[:1]) != 0) // max(1, CELLS // terms)
            edges = [*np.flatnonzero(np.diff(stratum, prepend=-1)).tolist(), len(m)]
            for a, b in zip(edges, edges[1:], strict=False):
                doc = np.repeat(np.arange(b - a), np.diff(ends[a : b + 1]))
                strata = Strata(ids[a:b], m[a:b], doc, term[ends[a] : ends[b]], tf[ends[a] : ends[b]], terms)
                for one in best.values():
                    strata.visit(one)
        rows = [(np.full(len(b.ids), q), b.ids, b.scores) for q, b in best.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*rows, strict=True)], ["query", "id", "score"])

    found = held.mapInArrow(search, "query long, id long, score long")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The documents that match each query best, by how rare its terms are and how often a document of what length has them.

    A term is a run of ASCII letters and digits and of any other characters beyond ASCII; A-Z count as a-z. A term in d of
    the N documents with any term weighs w = floor(1000 ln((2N + 2) / (2d + 1))), and adds w * (10^9 tf div (1000 tf + 8m)) for
    each time that the query has it to a document with tf of it. m = 25 + 75 n N div L grows with the document's number of
    terms n against the mean, L / N. All this is exact.

    Returns query_id, rank (from 1), id_col and score (long) of at most top documents with a score above 0 for each query;
    of equal scores the lower id comes first. Null and empty texts have no terms: such a query has no rows, and such a
    document counts for nothing. Documents with a null id count in N, L and d, but aren't returned. Each row of queries is a
    query, whatever its id. Texts of any length are worked through in parts. Without documents or queries nothing is found.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    out = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        names = queries.sparkSession.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], f"query long, name {queries.schema['id'].dataType.simpleString()}")
        found = _search(docs, Queries([r["text"] for r in rows]), top).join(names, "query")
        found = found.select(F.col("name").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
        out = found if out is None else out.unionByName(found)
    return out
