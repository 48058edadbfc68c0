"""Removal of byte strings that also stand in an earlier document.

The strings of window bytes that begin at each place of a text are its suffixes, cut at that depth. Ordering them by a
most-significant-digit radix sort leaves equal strings next to each other. The first digit deals them out over the
cluster: it is the least gram of the string, by hash, and its place there, so equal strings go together, and neighbouring
strings of a text mostly share it and travel as one run of text. Runs whose gram stands in one document only are alone in
their group and drop out at once. A block sends each string once, from the first place where it has it, and finds the
other places itself; strings with a very common gram are dealt out by all of their bytes. The next passes order the rest by eight bytes at a time, and drop strings as soon as
they are alone.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.llm.memo import release
from merchwatch.llm.texts import Texts, extended_schema, mix, repeated, slices

GRAM = 20
#: Text bytes in a block, which one task holds at a time.
BLOCK_BYTES = 8 << 20
#: Runs with one gram that go to one task.
MOST_RUNS = 1 << 16
_LAST = np.iinfo(np.int64).max
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F)]


def least_ahead(x: np.ndarray, width: int) -> np.ndarray:
    """The least of x[i : i + width] for every i."""
    out, have = x.copy(), 1
    while have < width and len(x) > have:
        step = min(have, width - have)
        np.minimum(out[:-step], out[step:], out=out[:-step])
        have += step
    return out


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number; past the end stand zeros."""
    padded = np.concatenate((data, np.zeros(32, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 24,), (1,))


def gram_keys(eight: np.ndarray, at) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each place on."""
    place = (lambda i: eight[at.start + i : at.stop + i]) if isinstance(at, slice) else (lambda i: eight[at + i])
    key = place(0) * _FACTORS[0]
    key += place(8) * _FACTORS[1]
    key += place(GRAM - 8) * _FACTORS[2]
    return mix(key)


def runs(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that share their least gram: text, start and end of a run, and the gram's key and place."""
    n = len(texts.data)
    key = gram_keys(eight_bytes(texts.data), slice(0, n))
    places = np.uint64((1 << max(1, n.bit_length())) - 1)
    least = least_ahead((key & ~places) | np.arange(n, dtype=np.uint64), window - GRAM + 1)
    size = np.diff(texts.offsets)
    text = np.repeat(np.arange(len(texts)), size)
    first = np.flatnonzero(texts.offsets[1:][text] - np.arange(n) >= window)
    gram = (least[first] & places).astype(np.int64)
    new = np.ones(len(first), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (first[1:] != first[:-1] + 1)
    new = np.flatnonzero(new)
    last = first[np.append(new[1:], len(first)) - 1] if len(first) else first
    gram = gram[new]
    return text[first[new]], first[new], last + window, key[gram], gram


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many spans one after another."""
    return data[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def short(keys: np.ndarray) -> bytes:
    """The lower six bytes of keys. With the bucket they suffice to tell which strings may repeat; strings themselves settle it."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def long(data: bytes) -> np.ndarray:
    """What short() has packed, as numbers."""
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").reshape(-1)


def dealt(keys: np.ndarray, buckets: int):
    """The places of the keys of each bucket that has any."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
    for a, b in zip(edges, edges[1:]):
        yield int(bucket[order[a]]), order[a:b]


def block_texts(table: pa.Table):
    """A block's rows in the order of id and text, and slices of their texts with their first row."""
    table = table.sort_by([("__id__", "ascending"), ("__text__", "ascending")]).combine_chunks()
    row, parts = 0, []
    for chunk in table["__text__"].chunks:
        for _, texts in slices(chunk):
            parts.append((row, texts))
            row += len(texts)
    return table, parts


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of count strings from each first place on, and the number of the run that each belongs to."""
    run = np.repeat(np.arange(len(first)), count)
    return first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count), run


def string_hashes(eight: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """A 64-bit hash of the window bytes from each place on."""
    out = np.zeros(len(at), np.uint64)
    for digit in [*range(0, window - 8, 8), window - 8]:
        out = (out ^ eight[at + digit]) * _FACTORS[0]
        out ^= out >> np.uint64(32)
    return mix(out)


class Block:
    """A block's texts joined, in the order of id and text, and its strings, each at the first place that has it.

    runs: row, start and end of each run of such strings, and the gram's key and place. again and origin: where strings
    come again, and their first places.
    """

    def __init__(self, table: pa.Table, window: int):
        self.table, self.parts = block_texts(table)
        self.ids = self.table["__id__"].to_numpy()
        self.data = np.concatenate([texts.data for _, texts in self.parts])
        self.offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(texts.offsets) for _, texts in self.parts]))))
        found = []
        for row, texts in self.parts:
            base = self.offsets[row]
            text, first, last, key, gram = runs(texts, window)
            found.append((text + row, first + base, last + base, key, gram + base))
        row, first, last, key, gram = (np.concatenate(x) for x in zip(*found, strict=True))
        common = repeated(key)  # a string can only come again with its gram
        some = np.flatnonzero(common)
        at, run = spread(first[some], last[some] - first[some] - window + 1)
        digest = string_hashes(eight_bytes(self.data), at, window)
        order = np.argsort(digest, kind="stable")
        new = np.ones(len(at), bool)
        new[1:] = digest[order][1:] != digest[order][:-1]
        self.again, self.origin = at[order[~new]], at[order[new]][np.cumsum(new) - 1][~new]
        once = np.sort(order[new])
        at, run = at[once], some[run[once]]
        edge = np.ones(len(at), bool)
        edge[1:] = (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)
        edge = np.flatnonzero(edge)
        end = at[np.append(edge[1:], len(at)) - 1] + window if len(at) else at
        of = np.concatenate((np.flatnonzero(~common), run[edge]))
        self.runs = row[of], np.concatenate((first[~common], at[edge])), np.concatenate((last[~common], end)), key[of], gram[of]


def block_keys(table: pa.Table, window: int, buckets: int) -> pa.Table:
    """For each bucket the block's gram keys, and the logarithm of how many runs have them."""
    keys, count = np.unique(Block(table, window).runs[3], return_counts=True)
    count = np.ceil(np.log2(count)).astype(np.uint8)
    rows = [(bucket, short(keys[at]), count[at].tobytes()) for bucket, at in dealt(keys, buckets)]
    block = int(table["__block__"][0].as_py())
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int64()), "keys": pa.array([r[1] for r in rows], pa.binary()), "counts": pa.array([r[2] for r in rows], pa.binary())})


def shared_keys(table: pa.Table, most: int) -> pa.Table:
    """Of a bucket's keys those that stand in two blocks, for each block that has them, and which of them have over most runs."""
    parts = [long(x) for x in table["keys"].to_pylist()]
    keys, runs_ = np.concatenate(parts), np.exp2(np.concatenate([np.frombuffer(x, np.uint8) for x in table["counts"].to_pylist()]))
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared, hot = (count > 1)[at], (np.bincount(at, runs_) > most)[at]
    edges = np.cumsum([0, *map(len, parts)])
    found = [[short(keys[a:b][has[a:b]]) for a, b in zip(edges, edges[1:])] for has in (shared, shared & hot)]
    return pa.table({"block": table["block"], "shared": pa.array(found[0], pa.binary()), "hot": pa.array(found[1], pa.binary())})


RUN_COLUMNS = {"docs": np.int64, "rows": np.uint32, "starts": np.uint32, "places": np.uint8, "sizes": np.uint8, "bytes": np.uint8}


def shared_runs(table: pa.Table, shared: pa.Table, window: int, buckets: int) -> pa.Table:
    """A block's runs whose gram stands in two blocks, for each bucket; of a very common gram, each string by itself."""
    out = {"bucket": [], "block": []} | {k: [] for k in RUN_COLUMNS}
    known, hot = (long(b"".join(shared[k].to_pylist())) for k in ("shared", "hot"))
    if len(table) and len(known):
        block = Block(table, window)
        number, low = table["__block__"][0].as_py(), block.runs[3] & np.uint64((1 << 48) - 1)
        has, many = np.isin(low, known), np.isin(low, hot)
        row, first, last, key, gram = (x[has & ~many] for x in block.runs)
        if many.any():
            rows, firsts, lasts, _, grams = (x[many] for x in block.runs)
            at, run = spread(firsts, lasts - firsts - window + 1)
            more = rows[run], at, at + window, string_hashes(eight_bytes(block.data), at, window), grams[run]
            row, first, last, key, gram = (np.concatenate(x) for x in zip((row, first, last, key, gram), more, strict=True))
        for bucket, at in dealt(key, buckets):
            size = last[at] - first[at]
            new = (block.ids[row[at]], row[at], first[at] - block.offsets[row[at]], gram[at] - first[at], size, gathered(block.data, first[at], size))
            for name, value in zip(out, (bucket, number, *(x.astype(t).tobytes() for x, t in zip(new, RUN_COLUMNS.values(), strict=True))), strict=True):
                out[name].append(zstandard.compress(value, 1) if name == "bytes" else value)
    return pa.table({k: pa.array(v, {"bucket": pa.int32(), "block": pa.int64()}.get(k, pa.binary())) for k, v in out.items()})


def refine(groups: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups by their members' next digit; returns which members aren't alone, in order, and their new groups."""
    order = np.lexsort((digits, groups))
    groups, digits = groups[order], digits[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (groups[1:] != groups[:-1]) | (digits[1:] != digits[:-1])
    left = ~(new[:-1] & new[1:])
    return order[left], np.cumsum(new[:-1])[left]


def repeated_strings(eight: np.ndarray, at: np.ndarray, keys: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """Which strings of window bytes, given by their places, also begin in a smaller document; keys: their first digit."""
    members, groups = refine(keys, np.zeros(len(keys), np.uint8))
    for digit in [*range(0, window - 8, 8), window - 8]:
        left, groups = refine(groups, eight[at[members] + digit])
        members = members[left]
    out = np.zeros(len(at), bool)
    if len(members):
        edge = np.flatnonzero(np.diff(groups, prepend=-1))
        least = np.minimum.reduceat(docs[members], edge)
        out[members] = docs[members] > np.repeat(least, np.diff(np.append(edge, len(members))))
    return out


def repeated_spans(table: pa.Table, window: int) -> pa.Table:
    """The strings that a bucket's groups find repeated: rows in their blocks, and from where to where such strings begin."""
    blocks = table["block"].to_numpy()
    parts = {k: [np.frombuffer(zstandard.decompress(x) if k == "bytes" else x, t) for x in table[k].to_pylist()] for k, t in RUN_COLUMNS.items()}
    block = np.repeat(np.arange(len(blocks)), [len(x) for x in parts["docs"]])
    docs, rows, starts, places, sizes, data = (np.concatenate(x) for x in parts.values())
    rows, starts, sizes, places = (x.astype(np.int64) for x in (rows, starts, sizes, places))
    texts = Texts(data, np.concatenate(([0], np.cumsum(sizes))))
    first, eight = texts.offsets[:-1], eight_bytes(data)
    keys = gram_keys(eight, first + places)
    # Whole runs that are equal: all but those of the smallest document are repeated.
    whole = hashes_by_part(texts) ^ mix(places.astype(np.uint64))
    order = np.lexsort((docs, whole, keys))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (whole[order][1:] != whole[order][:-1])
    least = order[new][np.cumsum(new) - 1]
    covered = np.zeros(len(order), bool)
    covered[order] = docs[order] > docs[least]
    # The others are compared string by string.
    own = order[new]
    count = sizes[own] - window + 1
    run = np.repeat(own, count)
    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    found = repeated_strings(eight, first[run] + step, keys[run] + (places[run] - step).astype(np.uint64), docs[run], window)
    at = np.flatnonzero(found)
    # A smallest document may hold an equal run more than once.
    twins = np.flatnonzero(~covered[order] & ~new)
    if len(twins):
        extra = order[twins]
        of = least[twins]
        lookup = np.full(len(order), -1)
        lookup[own] = np.cumsum(count) - count
        n = sizes[extra] - window + 1
        which = np.repeat(lookup[of], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hit = np.flatnonzero(found[which])
        run, step = np.concatenate((run[at], np.repeat(extra, n)[hit])), np.concatenate((step[at], step[which[hit]]))
    else:
        run, step = run[at], step[at]
    covered = np.flatnonzero(covered)
    owner = np.concatenate((covered, run))
    begin = np.concatenate((starts[covered], starts[run] + step))
    end = np.concatenate((starts[covered] + sizes[covered] - window + 1, starts[run] + step + 1))
    order = np.lexsort((begin, rows[owner], block[owner]))
    owner, begin, end = owner[order], begin[order], end[order]
    apart = np.ones(len(owner), bool)  # neighbouring places make one span
    apart[1:] = (rows[owner][1:] != rows[owner][:-1]) | (block[owner][1:] != block[owner][:-1]) | (begin[1:] > end[:-1])
    edge = np.flatnonzero(apart)
    spans = np.stack((rows[owner[edge]], begin[edge], np.maximum.reduceat(end, edge) if len(edge) else end), 1)
    cuts = np.searchsorted(block[owner[edge]], np.arange(len(blocks) + 1))
    return pa.table({"block": table["block"], "spans": pa.array([spans[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def hashes_by_part(texts: Texts) -> np.ndarray:
    """A hash of each text, a few thousand at a time."""
    ends = np.searchsorted(texts.offsets, np.arange(0, len(texts.data) + (1 << 19), 1 << 19))
    ends = np.unique(np.minimum(np.append(ends, len(texts)), len(texts)))
    out = [np.zeros(0, np.uint64)]
    for a, b in zip(ends, ends[1:]):
        o = texts.offsets[a : b + 1]
        out.append(Texts(texts.data[o[0] : o[-1]], o - o[0]).hashes(o[:-1] - o[0], o[1:] - o[0]))
    return np.concatenate(out)


def within_spans(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in a span from first up to, but without, last. Spans may overlap."""
    some = np.flatnonzero(last > first)
    some = some[np.argsort(first[some], kind="stable")]
    first, last = first[some], np.maximum.accumulate(last[some])
    apart = np.flatnonzero(first[1:] > last[:-1]) + 1
    step = np.zeros(n + 1, np.int8)
    step[first[np.append(0, apart)] if len(first) else first] = 1
    step[last[np.append(apart, len(last)) - 1] if len(last) else last] = -1
    return np.cumsum(step[:n], dtype=np.int8).view(bool)


def without_spans(table: pa.Table, spans: pa.Table, keep: list[str], window: int, whole_characters: bool = False):
    """A block's rows with their texts' bytes outside repeated strings; spans: where those begin that other blocks have too."""
    if not len(table):
        return None
    block = Block(table, window)
    table, n, offsets = block.table, len(block.data), block.offsets
    found = np.frombuffer(b"".join(spans["spans"].to_pylist()), np.int64).reshape(-1, 3)
    base = offsets[found[:, 0]]
    begins = within_spans(base + found[:, 1], base + found[:, 2], n)
    doc = lambda at: block.ids[np.searchsorted(offsets, at, "right") - 1]
    begins[block.again] = begins[block.origin] | (doc(block.again) > doc(block.origin))
    edges = np.flatnonzero(np.diff(begins.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    all_gone = within_spans(edges[::2], np.minimum(edges[1::2] + window - 1, n), n)
    left_as = "kept_text" if whole_characters else "kept_bytes"
    out = {"n_bytes": [], "n_removed": [], "n_spans": [], left_as: []}
    for row, texts in block.parts:
        gone = all_gone[offsets[row] : offsets[row] + len(texts.data)]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = texts.offsets[:-1][texts.offsets[:-1] < len(gone)]
        begins[heads] = gone[heads]
        removed = texts.per_text(gone)
        left, size = texts.data[~gone].tobytes(), np.diff(texts.offsets) - removed
        ends = np.cumsum(size)
        out["n_bytes"].append(np.diff(texts.offsets))
        out["n_removed"].append(removed)
        out["n_spans"].append(texts.per_text(begins))
        kept = [left[e - s : e] for s, e in zip(size, ends, strict=True)]
        out[left_as] += [x.decode("utf-8", "ignore") for x in kept] if whole_characters else kept
    kind = pa.string() if whole_characters else pa.binary()
    new = {k: pa.array(v, kind) if k == left_as else pa.array(np.concatenate(v), pa.int64()) for k, v in out.items()}
    return pa.table({k: table[k] for k in keep if k not in new} | new)


def freed(result):
    """The result of a group, after the memory that it took has gone back to the system."""
    release()
    return result


def remove_repeated_bytes(docs: DataFrame, keep: list[str] = ("doc_id",), id_col: str = "doc_id", text_col: str = "text", window: int = 50, block_bytes: int = BLOCK_BYTES, most_runs: int = MOST_RUNS, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of window bytes that also begins in a document with a smaller id.

    Strings lie within one text's UTF-8 bytes and are judged on the input, not on what is left. Returns the columns in
    keep, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_bytes (binary: the rest, joined). What is cut may
    begin or end inside a character; with whole_characters the rest comes as the string kept_text instead, without the
    remains of characters that were cut in two. Null texts are empty. Null ids count as one document after all others, and rows that
    share an id as one document, so they don't repeat each other. An empty table gives an empty result; a kept column
    named as a result is replaced by it. window is from 36 to 150.
    """
    keep = list(keep)
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).alias("n")).first()["n"]
    blocks = buckets = int(total // block_bytes) + 1
    rows = docs.select(
        *(f"`{k}`" for k in keep),
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("__id__"),
        F.coalesce(text_col, F.lit("")).alias("__text__"),
    ).withColumn("__block__", F.pmod(F.xxhash64("__id__", "__text__"), F.lit(blocks)))
    by_block = rows.groupBy("__block__")
    keys = by_block.applyInArrow(lambda t: freed(block_keys(t, window, buckets)), "bucket int, block long, keys binary, counts binary")
    shared = keys.groupBy("bucket").applyInArrow(lambda t: freed(shared_keys(t, most_runs)), "block long, shared binary, hot binary")
    found = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        lambda t, s: freed(shared_runs(t, s, window, buckets)), "bucket int, block long, " + ", ".join(f"{k} binary" for k in RUN_COLUMNS)
    )
    spans = found.groupBy("bucket").applyInArrow(lambda t: freed(repeated_spans(t, window)), "block long, spans binary")
    left = "kept_text string" if whole_characters else "kept_bytes binary"
    schema = extended_schema(docs, keep, f"n_bytes long, n_removed long, n_spans long, {left}")
    empty = pa.table({"n": pa.array([], pa.int64())})
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(lambda t, s: freed(without_spans(t, s, keep, window, whole_characters)) or empty, schema)
