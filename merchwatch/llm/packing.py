"""Packing tokenised documents into as few training sequences as possible."""

import json
import re
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchwatch.llm.memo import Memo, release, shared
from merchwatch.llm.padded_bpe import SPLIT
from merchwatch.llm.stored import stored
from merchwatch.llm.texts import bytes_of, extended, extended_schema

# ---- Which lengths share a sequence. Lengths are whole numbers up to the room of a sequence, so however many pieces
# ---- there are, their counts by length say everything and fit the driver.

Plan = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many such sequences


def take(counts: list[int], bin_: tuple[int, ...]) -> int:
    """Remove a filling from the counts as often as it is there."""
    need = Counter(bin_)
    times = min(counts[s] // n for s, n in need.items())
    for s, n in need.items():
        counts[s] -= n * times
    return times


def best_fit(counts: list[int], room: int) -> Plan:
    """Best-fit decreasing: around the largest length, always add the largest that still fits."""
    counts, plan = counts[:], []
    for largest in range(room, 0, -1):
        while counts[largest]:
            bin_, left = [largest], room - largest
            counts[largest] -= 1
            size = left
            while size > 0:
                if counts[size]:
                    counts[size] -= 1
                    bin_.append(size)
                    left -= size
                    size = min(size, left)
                else:
                    size -= 1
            for s in bin_:
                counts[s] += 1
            plan.append((tuple(bin_), take(counts, tuple(bin_))))
    return plan


def fillings(counts: list[int], room: int, most_waste: int, steps: int = 2_000):
    """Undominated ways to fill the room beside the largest length, least waste first.

    A filling is dominated if one of its lengths could give way to a larger one that is there and still fits: whatever
    packing holds the first is no worse with the second.
    """
    there = [s for s in range(room, 0, -1) if counts[s]]
    if not there:
        yield 0, ()
        return
    budget = [steps]

    def exact(left: int, at: int, chosen: tuple[int, ...]):
        if left == 0:
            yield chosen
            return
        while at < len(there) and budget[0] > 0:
            size = there[at]
            budget[0] -= 1
            if size <= left and chosen.count(size) < counts[size]:
                yield from exact(left - size, at, (*chosen, size))
            at += 1

    for waste in range(min(most_waste, room) + 1):
        for chosen in exact(room - waste, 0, ()):
            used = Counter(chosen)
            if not waste or not any(counts[b] > used[b] for s in used for b in range(s + 1, min(s + waste, room) + 1)):
                yield waste, chosen


def complete_bins(counts: list[int], room: int, nodes: int = 400, branches: int = 8) -> Plan:
    """Bin completion with branch and bound; counts[s] is how many pieces have length s.

    The best-fit packing is the first incumbent. The search takes the largest length left and tries its fillings, each as
    often as the counts allow. It turns back as soon as the room wasted so far rules out fewer sequences than the
    incumbent has, and ends when no packing can be smaller or after so many nodes.
    """
    total = sum(s * n for s, n in enumerate(counts))
    size = lambda plan: sum(n for _, n in plan)
    best = best_fit(counts, room)
    least = max(-(-total // room), sum(counts[room // 2 + 1 :]))
    left, plan, waste = counts[:], [], 0
    stack: list = []
    while size(best) > least and nodes > 0:
        allowed = (size(best) - 1) * room - total
        largest = next((s for s in range(room, 0, -1) if left[s]), 0)
        if not largest:
            best = plan[:]
        else:
            left[largest] -= 1
            options = list(islice(fillings(left, room - largest, allowed - waste), branches)) if waste <= allowed else []
            left[largest] += 1
            stack.append((iter(options), largest, left[:], len(plan), waste))
        while stack:
            options, largest, before, depth, wasted = stack[-1]
            left, plan, waste = before[:], plan[:depth], wasted
            if option := next(options, None):
                nodes -= 1
                times = take(left, (largest, *option[1]))
                plan.append(((largest, *option[1]), times))
                waste += option[0] * times
                break
            stack.pop()
        if not stack:
            break
    return best


def places(plan: Plan) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: from the first-th piece of that length on, to sequences from sequence on."""
    rows, seen, sequence = [], Counter(), 0
    for bin_, times in plan:
        offset = 0
        for s in bin_:
            rows.append((s, seen[s], sequence, offset))
            seen[s] += times
            offset += s
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T, strict=True))


# ---- Documents to pieces, and pieces to their places.


def byte_ranks(tokenizer) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer as bytes and ranks, for encoders in which a token's id is its rank."""
    model = json.loads(tokenizer.to_str())["model"]
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer doesn't number its tokens in the order of their merges")
    # Visible characters of Latin-1 stand for their own byte, the characters from 256 on for the other bytes in turn.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(seen)))}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if byte.keys() >= set(token)}


class SpacedEncoder:
    """Ids of whole texts for a byte-level BPE tokenizer that keeps a space with the word behind it.

    Text up to a space that follows a visible character is encoded apart from the rest, so words are remembered. Texts
    with other white space before a space are encoded whole. Words in Latin letters, on whose kinds of characters all
    Unicode tables agree, are encoded by the tokenizer's ranks, which is faster; all others by the tokenizer itself.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.other = re.compile("|".join(["[^\n -~\u00a1-\u024f]", *added]))
        self.ranked = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=byte_ranks(self.tokenizer), special_tokens={})
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.spaced = np.array([t.startswith("\u0120") for t in tokens])  # how the tokenizer writes a space
        self.heads, self.memo = Memo(self.first_words), Memo(self.words)

    def ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def first_words(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of words at the beginning of a text; None where what follows could change them."""
        plain = [w.decode("utf-8", "replace") for w in words]
        return [x if t and not t[-1].isspace() else None for t, x in zip(plain, self.ids(plain), strict=True)]

    def words(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of words with the space before them, encoded as one text; None where what follows could change them."""
        plain = [w.decode("utf-8", "replace") for w in words]
        latin, other = [], []
        for i, t in enumerate(plain):
            if t and not t[-1].isspace():
                (other if self.other.search(t) else latin).append(i)
        out: list[bytes | None] = [None] * len(words)
        for apart, encode in ((latin, lambda t: self.ranked.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes()), (other, lambda t: self.ids([t])[0])):
            data = encode("".join([" " + plain[i] for i in apart]))
            edges = np.flatnonzero(self.spaced[np.frombuffer(data, "<u4")]) * 4
            if len(edges) != len(apart):
                raise ValueError("the tokenizer doesn't keep a space with the word behind it")
            edges = [*edges.tolist(), len(data)]
            for i, first, last in zip(apart, edges, edges[1:]):
                out[i] = data[first:last]
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split(b" ") for t in texts]
        self.heads.learn({w[0] for w in split})
        self.memo.learn(set().union(*(w[1:] for w in split)))
        out = []
        for text, words in zip(texts, split, strict=True):
            parts = [self.heads[words[0]], *[self.memo[w] for w in words[1:]]]
            out.append(self.ids([text.decode("utf-8", "replace")])[0] if None in parts else b"".join(parts))
        return out


NUMBERS = {"__part__": pa.int32(), "__row__": pa.int64()}


def numbered(batches, room: int):
    """Number a task's pieces, from 0, among those of equal length; NUMBERS has the columns that this adds."""
    part, seen = TaskContext.get().partitionId(), np.zeros(room + 1, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        order, counts = np.argsort(length, kind="stable"), np.bincount(length, minlength=room + 1)
        row = np.empty(len(length), np.int64)
        row[order] = np.arange(len(length)) + np.repeat(seen - (np.cumsum(counts) - counts), counts)
        seen += counts
        found = {"__part__": pa.array(np.full(len(row), part), pa.int32()), "__row__": pa.array(row)}
        yield extended(batch, [c for c in batch.schema.names if c not in NUMBERS], found)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, room: int = 1024, keep: list[str] = ("doc_id",), text_col: str = "text", number: bool = False) -> DataFrame:
    """Encode whole texts, end each with end_id, and cut those longer than room into pieces of room tokens.

    Only a text's first piece may be shorter. Returns the columns in keep, piece (from 0), start (the text's tokens
    before it), length and ids (binary: little-endian unsigned 32-bit integers). Null and empty texts are one piece that
    holds end_id alone. With number, the same workers also number the pieces as pack_pieces() needs them.
    """
    keep = list(keep)

    def cut(batches):
        encoder = shared(("spaced", tokenizer_file), lambda: SpacedEncoder(tokenizer_file))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = bytes_of(batch.column("__text__"))
            for first in range(0, len(texts), 256):
                rows = []
                for i, ids in enumerate(encoder.encode(texts[first : first + 256].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    edges = [0, *range(n % room or room, n + 1, room)]
                    rows += [(first + i, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                at, *new = zip(*rows, strict=True)
                kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
                yield extended(batch.take(pa.array(at)), keep, {k: pa.array(v, t) for (k, t), v in zip(kinds.items(), new, strict=True)})
        encoder.heads.clear()
        encoder.memo.clear()
        release()

    more = "piece int, start long, length long, ids binary" + (", __part__ int, __row__ long" if number else "")
    return docs.select(*(f"`{k}`" for k in keep), docs[text_col].alias("__text__")).mapInArrow(
        (lambda batches: numbered(cut(batches), room)) if number else cut, extended_schema(docs, keep, more)
    )


def pack_pieces(pieces: DataFrame, room: int = 1024) -> DataFrame:
    """Give every piece a sequence_id and its offset there; no sequence holds more than room tokens.

    pieces has a length from 1 to room and any other columns; it is written to shared storage once. Pieces of equal
    length are interchangeable, so each is numbered among those of its length: within its partition, as it is written,
    and after the pieces of earlier partitions. The packing of the lengths then says where that number goes. So no piece
    is moved.
    """
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset", *NUMBERS)]
    if not NUMBERS.keys() <= set(pieces.columns):
        pieces = pieces.select(*(f"`{k}`" for k in keep)).mapInArrow(
            lambda batches: numbered(batches, room), extended_schema(pieces, keep, "__part__ int, __row__ long")
        )
    rows = stored(pieces, "pieces")
    by_part = stored(rows.groupBy("length", "__part__").agg(F.count("*").alias("n")), "lengths")
    counts = [0] * (room + 1)
    for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most room rows
        counts[r["length"]] = r["n"]
    place = places(complete_bins(counts, room))
    earlier = Window.partitionBy("length").orderBy("__part__").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.select("length", "__part__", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before__"))
    key = place["length"] << 44 | place["first"]

    def put(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            row = batch.column("__before__").to_numpy() + batch.column("__row__").to_numpy()
            at = np.searchsorted(key, length << 44 | row, "right") - 1
            found = {"sequence_id": pa.array(place["sequence"][at] + row - place["first"][at]), "offset": pa.array(place["offset"][at])}
            yield extended(batch, keep, found)

    return rows.join(by_part, ["__part__", "length"]).mapInArrow(put, extended_schema(pieces, keep, "sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, room: int = 1024, keep: list[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of at most room tokens as can be found.

    Returns what token_pieces() returns, with each piece's sequence_id and offset, so that a sequence is its pieces' ids
    in the order of offset. Repeated rows and rows with null ids are packed like any other; an empty table gives an
    empty result; a kept column named as a result is replaced by it. tokenizer_file must exist on every executor.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, end_id, room, keep, text_col, number=True), room)
