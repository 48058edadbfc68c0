"""Whole texts as flat byte buffers, so that words, lines and windows are found by numpy instead of one by one.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r. A null text counts as an empty one.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes handled at once; a longer text is handled alone. Scratch arrays take about 60 times this.
SLICE_BYTES = 1 << 19

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _STEP = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95))
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def within(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many true values each span holds."""
    total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
    return total[ends] - total[starts]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repeats_earlier(keys: np.ndarray) -> np.ndarray:
    """Which keys have occurred before."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return out


class Texts:
    """Texts one after another in data; text i lies between offsets i and i + 1."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "Texts":
        size = np.diff(self.offsets)[rows]
        offsets = np.concatenate(([0], np.cumsum(size)))
        source = np.repeat(self.offsets[:-1][rows] - offsets[:-1], size) + np.arange(offsets[-1])
        return Texts(self.data[source], offsets)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        return within(mask, self.offsets[:-1], self.offsets[1:])

    @cached_property
    def solid(self) -> np.ndarray:
        return ~SPACE[self.data]

    @cached_property
    def characters(self) -> np.ndarray:
        """True at the first byte of each code point."""
        return (self.data & 0xC0) != 0x80

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every word."""
        n, solid = len(self.data), self.solid
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], solid[:-1])) if n else solid
        after = np.concatenate((solid[1:], [False])) if n else solid
        starts = np.flatnonzero(solid & (edge[:n] | ~before))
        ends = np.flatnonzero(solid & (edge[1:] | ~after)) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line, without its line feed."""
        feeds = self.data == 10
        at = np.flatnonzero(feeds)
        starts = np.sort(np.concatenate((self.offsets[:-1], at + 1)))
        ends = np.sort(np.concatenate((at, self.offsets[1:])))
        return starts, ends, np.repeat(np.arange(len(self)), self.per_text(feeds) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each span's bytes, wherever it lies; lower: with A-Z as a-z."""
        up, down = _power(len(self.data) + 1)
        values = (_BYTE[LOWER] if lower else _BYTE)[self.data] * up[:-1]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
        return mix((total[ends] - total[starts]) * down[starts])

    def windows(self, words: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of so many words within a text, and the number of its first word."""
        starts, ends, text = self.words
        if len(starts) < words:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        each, n = self.hashes(starts, ends, lower), len(starts) - words + 1
        total = np.zeros(n, np.uint64)
        for i in range(words):
            total = total * _STEP + each[i : i + n]
        first = np.flatnonzero(text[:n] == text[words - 1 :])
        return mix(total[first]), first


def bytes_of(column: pa.Array) -> pa.Array:
    """A text column as bytes, nulls as empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def slices(column: pa.Array, limit: int = SLICE_BYTES):
    """Cut a column into (first row, Texts) of about limit bytes each."""
    column = bytes_of(column)
    if not len(column):
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, Texts(data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def extended(batch: pa.RecordBatch, keep: list[str], more: dict[str, pa.Array]) -> pa.RecordBatch:
    """The kept columns of a batch and new ones; a new column replaces a kept one of its name."""
    return pa.RecordBatch.from_pydict({k: batch.column(k) for k in keep if k not in more} | more)


def extended_schema(docs, keep: list[str], more: str) -> str:
    """The schema of what extended() makes; more: names and types of the new columns."""
    new = {x.split()[0] for x in more.split(",")}
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*(f"`{k}`" for k in keep)).schema if f.name not in new]
    return ", ".join([*kept, more])


def with_text(docs, keep: list[str], text_col: str):
    """The kept columns and the text, which is sent to Python once even if it is kept, and the text's name there."""
    kept = docs.select(*(f"`{k}`" for k in keep))
    return (kept, text_col) if text_col in keep else (docs.select(*(f"`{k}`" for k in keep), docs[text_col].alias("__text__")), "__text__")
