"""Language-model scores of texts by logistic mixing of hashed-context bit predictors.

A text is its words in lower case and an end; each word is spelt byte by byte and closed by a space. A byte is a few yes
or no decisions, along a tree in which common bytes lie near the root. For every decision several predictors look up, in
hashed tables, how it went before in the training words: after the last one, two or three bytes, and after the whole word
so far. Their log odds are summed with weights from a set that is picked by how often the word so far has been seen. A
last table corrects what the mixture has been wrong about. These contexts end with the word, so each distinct word is
spelt once. In a text, the spelling's probability is then refined by the words that came before: by how often the word has
followed the one before it, in training texts and in this text so far, and by how often this text has used it.
"""

import heapq
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.llm.stored import stored
from merchwatch.llm.texts import Texts, bytes_of, extended_schema, mix, slices

#: Bytes of context of each predictor; the last one sees the whole word so far.
ORDERS = (1, 2, 3, 99)
#: Slots of each predictor's table, sets of weights, and steps of the last table.
SLOTS, GATES, STEPS = 1 << 20, 12, 33
#: Vocabulary bytes that are spelt at once, words that a task counts before it passes them on, text bytes in a block.
SPELT, COUNTED, BLOCK_BYTES = 1 << 17, 500_000, 8 << 20
#: How many words a text's own word counts must outweigh, how much more its own word pairs count than training pairs, and
#: the factor and power of a word's count that tell how many pairs the spelling outweighs after it.
OWN_WORDS, OWN_PAIRS, SPELLING = 1000, 5, (3, 0.75)
#: Word pairs that a task counts before it passes them on.
COUNTED_PAIRS = 4_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def decision_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A Huffman tree over bytes: the nodes and turns to each byte, one byte after another, and where each begins."""
    heap = [(int(n) + 1, b, b) for b, n in enumerate(counts)]
    heapq.heapify(heap)
    parent, turn = {}, {}
    for node in range(256, 511):
        (n, _, a), (m, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[a], turn[a], parent[b], turn[b] = node, 0, node, 1
        heapq.heappush(heap, (n + m, node, node))
    paths = []
    for b in range(256):
        path = []
        while b in parent:
            path.append((parent[b] - 256, turn[b]))
            b = parent[b]
        paths.append(path[::-1])
    nodes, turns = np.array([x for p in paths for x in p], np.int64).T
    return nodes, turns.astype(np.float32), np.concatenate(([0], np.cumsum([len(p) for p in paths])))


@dataclass
class Spelling:
    """The decisions that spell some words: the word of each, its node and turn, and its slot for each predictor."""

    word: np.ndarray
    node: np.ndarray
    turn: np.ndarray
    slots: np.ndarray


def spell(words: list[bytes], tree) -> Spelling:
    nodes, turns, begin = tree
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    size = np.array([len(w) + 1 for w in words])
    word = np.repeat(np.arange(len(words)), size)
    at = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    contexts, seen = [], np.zeros(len(data), np.uint64)
    for back in range(1, 4):
        last = np.zeros(len(data), np.uint64)
        last[back:] = data[:-back]
        last[at < back] = 0
        seen = (seen + last + np.uint64(1)) * _FACTOR
        contexts.append(seen)
    # The word so far: a sum over its bytes of a hash of byte and place, taken from running totals.
    each = mix(data.astype(np.uint64) + (at.astype(np.uint64) << np.uint64(8)))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(each, dtype=np.uint64)))
    first = np.arange(len(data)) - at
    contexts.append(total[:-1] - total[first])
    n = np.diff(begin)[data]
    path = np.repeat(begin[data] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    node = nodes[path]
    own = mix(np.arange(256, dtype=np.uint64) + np.uint64(77))[node]
    slots = np.stack([(mix(np.repeat(c, n) ^ own) >> np.uint64(44)).astype(np.int32) for c in contexts])
    return Spelling(np.repeat(word, n), node, turns[path], slots)


def chunks(words: list[bytes], counts: np.ndarray):
    """The words and their counts, about SPELT bytes at a time."""
    ends = np.cumsum([len(w) + 1 for w in words])
    first = 0
    while first < len(words):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SPELT, "right")))
        yield words[first:last], counts[first:last]
        first = last


def odds_to_share(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Mixer:
    """Counts of turns by predictor and slot, weights by gate and predictor, and the last table's counts by node and step."""

    tree: tuple
    counts: np.ndarray  # (turn, predictor, slot)
    weights: np.ndarray  # (gate, predictor and a constant)
    last: np.ndarray  # (turn, node, step)

    def mixed(self, s: Spelling, less: float = 0.0):
        """Log odds of each decision, with the predictors' log odds and the gate; less: what the counts hold of the
        decision itself."""
        which = np.arange(len(ORDERS))[:, None]
        no, yes = self.counts[0][which, s.slots], self.counts[1][which, s.slots]
        no, yes = np.maximum(no - less * (1 - s.turn), 0), np.maximum(yes - less * s.turn, 0)
        gate = np.minimum(np.log2(no[-1] + yes[-1] + 1).astype(np.int64), GATES - 1)
        odds = np.concatenate((np.log((yes + 0.02) / (no + 0.02)), np.ones((1, len(gate)))), dtype=np.float32)
        weights = self.weights.astype(np.float32)
        return sum(weights[gate, p] * odds[p] for p in range(len(odds))), odds, gate

    def steps(self, odds: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(odds * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64)

    def learn(self, words: list[bytes], counts: np.ndarray, rate: float = 0.06) -> None:
        """Go through words once: predict every decision as if this word were met once less, then correct the weights."""
        for words, n in chunks(words, counts):
            s = spell(words, self.tree)
            n = n[s.word].astype(np.float32)
            mixed, odds, gate = self.mixed(s, less=1.0)
            share = odds_to_share(mixed)
            error, curve = n * (s.turn - share), n * (share * (1 - share) + 1e-4)
            for p in range(len(odds)):
                self.weights[:, p] += rate * np.bincount(gate, error * odds[p], GATES) / (np.bincount(gate, curve * odds[p] ** 2, GATES) + 1)
            cell = s.node * STEPS + self.steps(mixed)
            for turn in (0, 1):
                self.last[turn] += np.bincount(cell, n * (s.turn == turn), self.last[turn].size).reshape(self.last[turn].shape)

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 of each word's probability."""
        out = [np.zeros(0)]
        for words, _ in chunks(words, np.zeros(len(words))):
            s = spell(words, self.tree)
            mixed = self.mixed(s)[0]
            share, step = odds_to_share(mixed), self.steps(mixed)
            no, yes = self.last[0][s.node, step], self.last[1][s.node, step]
            share = (share + (yes + 20 * share) / (no + yes + 20)) / 2
            share = np.clip(np.where(s.turn == 1, share, 1 - share), 1e-9, 1)
            out.append(np.bincount(s.word, np.log10(share), len(words)))
        return np.concatenate(out)


def packed(words: list[bytes]) -> bytes:
    return b" ".join(words)


def bucket_of(word: bytes, buckets: int) -> int:
    return zlib.crc32(word) % buckets


def by_bucket(words, buckets: int) -> list[list[bytes]]:
    """Distinct words by bucket, in order."""
    out = [[] for _ in range(buckets)]
    for word in sorted(words):
        out[bucket_of(word, buckets)].append(word)
    return out


def counted(batches, buckets: int):
    """The words of texts and how often training texts hold them, for each bucket."""

    def parts():
        for bucket, words in enumerate(by_bucket(found, buckets)):
            if words:
                yield {"bucket": bucket, "words": packed(words), "counts": np.array([found[w] for w in words], np.int64).tobytes()}

    schema = pa.schema({"bucket": pa.int32(), "words": pa.binary(), "counts": pa.binary()})
    found = Counter()
    for batch in batches:
        for text, train in zip(bytes_of(batch.column("text")), batch.column("train").to_pylist(), strict=True):
            words = text.as_py().lower().split()
            found.update(words + [b""] if train else dict.fromkeys(words, 0) | {b"": 0})
            if len(found) > COUNTED:
                yield pa.RecordBatch.from_pylist(list(parts()), schema)
                found.clear()
    yield pa.RecordBatch.from_pylist(list(parts()), schema)


def pairs_in(texts: Texts) -> np.ndarray:
    """A hash of every token with the one before it. A text's end also stands before its first word."""
    starts, ends, text = texts.words
    token = np.zeros(len(starts) + len(texts), np.uint64)
    token[np.arange(len(starts)) + text] = texts.hashes(starts, ends, lower=True)
    return mix(np.concatenate((token[-1:], token[:-1])) * _FACTOR + token)


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values, in order. NumPy's own function for this hashes them, which is slower for so many."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))[: len(x)]]


def all_pairs_in(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(pairs_in(texts) for _, texts in slices(column))])


def planes(x: np.ndarray, width: int) -> bytes:
    """Whole numbers of so many bytes, all their first bytes first, which compresses well if they are small or in order."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return wide.view("<i8").reshape(-1)


def pairs_by_bucket(pairs: np.ndarray, buckets: int):
    """Cut sorted pairs into buckets of equal ranges: (bucket, slice, the pairs there in four bytes each, still in order).

    A bucket holds a few million pairs at any size of the table, so under one in a thousand unseen pairs looks like another.
    """
    width = -(-(1 << 64) // buckets)
    shift = np.uint64(max(0, (width - 1).bit_length() - 32))
    edges = np.searchsorted(pairs, np.array([b * width for b in range(buckets)], np.uint64))
    for bucket, (a, b) in enumerate(zip(edges, [*edges[1:], len(pairs)], strict=True)):
        if a < b:
            short = (pairs[a:b] - np.uint64(bucket * width)) >> shift
            yield bucket, slice(a, b), planes(short, 4)


def counted_pairs(batches, buckets: int):
    """How often each word follows each other one in texts, for each bucket."""

    def parts():
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        found = [(b, short, planes(counts[at], 8)) for b, at, short in pairs_by_bucket(pairs, buckets)]
        names = ("bucket", "pairs", "counts")
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], names)

    held = []
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            held.append(pairs_in(texts))
            if sum(map(len, held)) > COUNTED_PAIRS:
                yield parts()
                held.clear()
    if held:
        yield parts()


def answer_pairs(asked: pa.Table, counted: pa.Table) -> pa.Table:
    """The training counts of the pairs that blocks of texts ask for."""
    pairs = np.concatenate([np.zeros(0, np.int64), *(from_planes(x.as_py(), 4) for x in counted["pairs"])])
    counts = np.concatenate([np.zeros(0, np.int64), *(from_planes(x.as_py(), 8) for x in counted["counts"])])
    order = np.argsort(pairs, kind="stable")
    pairs, total = pairs[order], np.concatenate(([0], np.cumsum(counts[order])))

    def answer(short: np.ndarray) -> bytes:
        return planes(total[np.searchsorted(pairs, short, "right")] - total[np.searchsorted(pairs, short)], 8)

    answers = [answer(from_planes(x.as_py(), 4)) for x in asked["asked"]]
    return pa.table({"bucket": asked["bucket"], "block": asked["block"], "counts": pa.array(answers, pa.binary()), "scores": pa.nulls(len(asked), pa.binary())})


def earlier(keys: np.ndarray) -> np.ndarray:
    """How often each key, a whole number from 0 on, has occurred before."""
    n = len(keys)
    if n and int(keys.max()) < (1 << 62) // n:  # sorting key and place as one number is several times faster
        ordered, order = np.divmod(np.sort(keys * n + np.arange(n)), n)
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))[:n]
    place, out = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


def refined(spelt: np.ndarray, token: np.ndarray, size: np.ndarray, pairs: np.ndarray, followed: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 of each token's probability after the tokens before it, for texts of the given sizes that lie in a row.

    spelt: log10 of its probability by spelling; pairs: the number of its pair with the token before; followed: that pair's count in
    training texts; counts: each token's count there. What the words before leave open goes to the spelling, so that the
    probabilities of all words add up to one.
    """
    text = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size)
    before = np.concatenate((token[-1:], token[:-1]))  # the last token of a text is an end
    used = earlier(text * (int(token.max(initial=0)) + 1) + token)
    used_before = np.where(place > 0, np.concatenate((used[-1:], used[:-1])), 0)
    own = earlier(text * (int(pairs.max(initial=0)) + 1) + pairs.astype(np.int64))
    open_ = SPELLING[0] * (counts[before] + 1.0) ** SPELLING[1]
    known = followed + OWN_PAIRS * own + open_ * used / (place + OWN_WORDS)
    with np.errstate(divide="ignore"):
        either = np.logaddexp(np.log(known), np.log(open_ * OWN_WORDS / (place + OWN_WORDS)) + spelt * np.log(10))
    return (either - np.log(counts[before] + OWN_PAIRS * used_before + open_)) / np.log(10)


def vocabulary(table: pa.Table) -> pa.Table:
    """One row for a bucket, with all its words and their counts in all texts."""
    total = Counter()
    for words, counts in zip(table["words"].to_pylist(), table["counts"].to_pylist(), strict=True):
        total.update(dict(zip(words.split(b" "), np.frombuffer(counts, np.int64).tolist(), strict=True)))
    words = sorted(total)
    counts = np.array([total[w] for w in words], np.int64)
    spelt = np.frombuffer(packed(words) + b" ", np.uint8)
    used = np.bincount(spelt, np.repeat(counts, [len(w) + 1 for w in words]), 256)
    return pa.table({"bucket": table["bucket"][:1], "words": pa.array([packed(words)], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()), "tokens": [int(counts.sum())], "known": [int((counts > 0).sum())], "used": [used.tolist()]})


def trained(row) -> tuple[list[bytes], np.ndarray]:
    words, counts = row["words"].split(b" "), np.frombuffer(row["counts"], np.int64)
    return [w for w, n in zip(words, counts, strict=True) if n], counts[counts > 0]


def fit(words: DataFrame, tree) -> Mixer:
    """Count the turns of all training words, then learn weights from all of them, task by task, and average those.

    words has a row for each bucket of the vocabulary. A task passes on tables of fixed size, added up in parts.
    """
    part = SLOTS // 16
    context = words.sparkSession.sparkContext

    def count(batches):
        counts = np.zeros((2, len(ORDERS), SLOTS))
        for batch in batches:
            for row in batch.to_pylist():
                for some, n in chunks(*trained(row)):
                    s = spell(some, tree)
                    weight = n[s.word].astype(float)
                    for turn in (0, 1):
                        own = s.turn == turn
                        for p in range(len(ORDERS)):
                            counts[turn, p] += np.bincount(s.slots[p][own], weight[own], SLOTS)
        flat = counts.astype(np.float32).reshape(-1, part)
        at = [i for i in range(len(flat)) if flat[i].any()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(at, pa.int32()), "counts": pa.array([flat[i].tobytes() for i in at], pa.binary())})

    def add(batch: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(float) for x in batch["counts"])
        return pa.table({"part": batch["part"][:1], "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    counts = np.zeros((2 * len(ORDERS) * SLOTS // part, part), np.float32)
    few = words.coalesce(12)
    for row in few.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").toLocalIterator():
        counts[row["part"]] = np.frombuffer(row["counts"], np.float32)
    trust = 1 - 0.7 ** np.arange(GATES)  # in the whole word so far, by how often it has been seen
    weights = np.stack([0 * trust, 0.1 * (1 - trust), 0.9 * (1 - trust), trust, 0 * trust], 1)
    model = Mixer(tree, counts.reshape(2, len(ORDERS), SLOTS), weights, np.zeros((2, 256, STEPS)))
    shared = context.broadcast(model)  # of fixed size

    def learn(batches):
        own = Mixer(tree, shared.value.counts, weights.copy(), np.zeros((2, 256, STEPS)))
        total = 0
        for batch in batches:
            for row in batch.to_pylist():
                some, n = trained(row)
                shuffled = np.random.default_rng(0).permutation(len(some))
                own.learn([some[i] for i in shuffled], n[shuffled])
                total += int(n.sum())
        yield pa.RecordBatch.from_pydict({"n": pa.array([float(total)]), "weights": pa.array([own.weights.tobytes()], pa.binary()), "last": pa.array([own.last.tobytes()], pa.binary())})

    learnt = few.mapInArrow(learn, "n double, weights binary, last binary").collect()
    if total := sum(r.n for r in learnt):
        model.weights = sum(np.frombuffer(r.weights).reshape(weights.shape) * r.n for r in learnt) / total
        model.last = sum(np.frombuffer(r.last).reshape(model.last.shape) for r in learnt)
    return model


def score_texts(docs: DataFrame, train, keep: list[str] = ("doc_id",), text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score whole texts with a model learnt from all those for which the condition train holds.

    Returns the columns in keep, n_tokens (words and the end), n_known (those in a training text), train_tokens (all of
    them in training texts), base_score (log10 probability by smoothed word counts) and score (by the model). Null and
    empty texts have only an end. Without training texts every decision starts out even. Rows are scored one by one, so
    ids may be null or repeat; an empty table gives an empty result; a kept column named as a result is replaced by it.
    """
    keep = list(keep)
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).alias("n")).first()["n"]
    blocks = int(size // block_bytes) + 1
    buckets = max(12, blocks // 2)
    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    counts = rows.mapInArrow(lambda b: counted(b, buckets), "bucket int, words binary, counts binary")
    words = stored(counts.groupBy("bucket").applyInArrow(vocabulary, "bucket int, words binary, counts binary, tokens long, known long, used array<double>"), "vocabulary")
    totals = words.select("tokens", "known", "used").collect()  # one row for each bucket
    tokens, known = sum(r.tokens for r in totals), sum(r.known for r in totals)
    model = fit(words, decision_tree(np.sum([r.used for r in totals], 0) if totals else np.zeros(256)))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    texts = docs.select(*(f"`{k}`" for k in keep), F.coalesce(text_col, F.lit("")).alias("__text__"))
    spread = F.xxhash64(*(f"`{k}`" for k in keep), "__text__")  # copies of one text go to many blocks
    texts = texts.withColumn("block", F.pmod(spread, F.lit(blocks)))
    followers = rows.where("train").mapInArrow(lambda b: counted_pairs(b, buckets), "bucket int, pairs binary, counts binary")

    def ask(table: pa.Table) -> pa.Table:
        found = by_bucket({b""}.union(*(t.as_py().lower().split() for t in bytes_of(table["__text__"].combine_chunks()))), buckets)
        some = [i for i in range(buckets) if found[i]]
        return pa.table({"bucket": pa.array(some, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(some), pa.int64()), "asked": pa.array([packed(found[i]) for i in some], pa.binary())})

    def ask_pairs(table: pa.Table) -> pa.Table:
        found = list(pairs_by_bucket(distinct(all_pairs_in(table["__text__"].combine_chunks())), buckets))
        return pa.table({"bucket": pa.array([b for b, _, _ in found], pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(found), pa.int64()), "asked": pa.array([x for _, _, x in found], pa.binary())})

    def answer(asked: pa.Table, words: pa.Table) -> pa.Table:
        found, counts = words["words"][0].as_py().split(b" "), np.frombuffer(words["counts"][0].as_py(), np.int64)
        at, scores = {w: i for i, w in enumerate(found)}, shared.value.score(found)
        rows = [[at[w] for w in x.as_py().split(b" ")] for x in asked["asked"]]
        return pa.table({"bucket": asked["bucket"], "block": asked["block"], "counts": pa.array([counts[r].tobytes() for r in rows], pa.binary()), "scores": pa.array([scores[r].astype(np.float32).tobytes() for r in rows], pa.binary())})

    def total(table: pa.Table, answers: pa.Table) -> pa.Table:
        split = [t.as_py().lower().split() + [b""] for t in bytes_of(table["__text__"].combine_chunks())]
        found = by_bucket(set().union(*split), buckets)
        answers = sorted(answers.to_pylist(), key=lambda r: r["bucket"])
        of_words, of_pairs = ([r for r in answers if (r["scores"] is None) == x] for x in (False, True))
        counts, scores = (np.concatenate([np.frombuffer(r[name], kind) for r in of_words]) for name, kind in (("counts", np.int64), ("scores", np.float32)))
        followed = np.concatenate([from_planes(r["counts"], 8) for r in of_pairs])
        at = {w: i for i, w in enumerate(w for words in found for w in words)}
        size = np.array([len(words) for words in split], np.int64)
        token = np.fromiter(map(at.__getitem__, chain.from_iterable(split)), np.int64, int(size.sum()))
        pairs = np.unique(all_pairs_in(table["__text__"].combine_chunks()), return_inverse=True)[1]
        score = refined(scores[token].astype(float), token, size, pairs, followed[pairs], counts)
        sums = lambda x: np.add.reduceat(x, np.cumsum(size) - size) if len(size) else x
        new = {
            "n_tokens": pa.array(size),
            "n_known": pa.array(sums((counts[token] > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(size), tokens, np.int64)),
            "base_score": pa.array(sums(np.log10((counts[token] + 1) / (tokens + known + 1)))),
            "score": pa.array(sums(score)),
        }
        return pa.table({k: table[k] for k in keep if k not in new} | new)

    by_block = texts.groupBy("block")
    asked = by_block.applyInArrow(ask, "bucket int, block long, asked binary")
    answers = asked.groupBy("bucket").cogroup(words.groupBy("bucket")).applyInArrow(answer, "bucket int, block long, counts binary, scores binary")
    asked_pairs = by_block.applyInArrow(ask_pairs, "bucket int, block long, asked binary")
    answers = answers.unionByName(asked_pairs.groupBy("bucket").cogroup(followers.groupBy("bucket")).applyInArrow(answer_pairs, "bucket int, block long, counts binary, scores binary"))
    schema = extended_schema(docs, keep, "n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(total, schema)
