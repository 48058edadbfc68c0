"""Byte-level BPE encoding and decoding, with the merges of many words done at once in padded matrices."""

import base64
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from merchwatch.llm.memo import Memo, release, shared
from merchwatch.llm.texts import extended, extended_schema, slices

#: How texts are split before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and numbers that Unicode 17 has added, as ranges of code points. tiktoken's tables, of Unicode 16, take them for signs.
NEW_LETTERS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
NEW_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

#: Longest run of bytes that is one row of a matrix; a longer one is cut into rows, which are joined afterwards.
ROW = 256
#: Cells of a matrix, and characters that are split and looked up together.
CELLS, GROUP = 1 << 20, 1 << 20
#: The rank of two tokens that don't merge.
NONE = np.int32(2**31 - 1)


class Splitter:
    """Splits texts by a pattern of tiktoken's; texts of any length are split in portions."""

    def __init__(self, pattern: str = SPLIT):
        letters, numbers = (
            "".join("-".join(rf"\U{int(x, 16):08X}" for x in part.split("-")) for part in new.split()) for new in (NEW_LETTERS, NEW_NUMBERS)
        )
        self.plain = regex.compile(pattern)
        self.new = re.compile(f"[{letters}{numbers}]")
        careful = pattern.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||[{letters}{numbers}]]")
        careful = careful.replace(r" ?\p{L}", rf" ?[\p{{L}}--[{letters}]]").replace(r" ?\p{N}", rf" ?[\p{{N}}--[{numbers}]]")
        self.careful = regex.compile(careful, regex.V1)  # slower

    def portions(self, text: str):
        """Cut a long text before white space that follows something else, where every pattern of this kind splits."""
        first = 0
        while len(text) - first > GROUP:
            cut = re.compile(r"\S(?=\s)").search(text, first + GROUP)
            if not cut:
                break
            yield text[first : cut.end()]
            first = cut.end()
        yield text[first:] if first else text

    def words(self, text: str) -> list[str]:
        return (self.careful if self.new.search(text) else self.plain).findall(text)


class PaddedEncoder:
    """Encodes words by the ranks of a byte-level BPE vocabulary, in which a token's id is its rank.

    Words of similar length are the rows of one padded matrix of tokens. In each round every row merges the leftmost of
    its pairs with the least rank; all columns after it move up by one, and rows without a pair leave the matrix. The rank
    of a pair is looked up in a hash table.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.concatenate(([0], np.cumsum(self.size[:-1])))
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self._hash(*np.array(pairs, np.int64).reshape(-1, 3).T)

    def _hash(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> None:
        """Put all pairs into a table; a pair whose place is taken goes to the next one."""
        self.bits = max(8, int(4 * len(rank)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        keys = left << 32 | right
        at, self.probes = self._place(keys), 0
        while len(keys):
            self.probes += 1
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]  # of several that want a place, the last has it
            placed = self.keys[at] == keys
            self.values[at[placed]] = rank[placed]
            keys, rank, at = keys[~placed], rank[~placed], (at[~placed] + 1) & ((1 << self.bits) - 1)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what each two tokens merge to, NONE if they don't; a negative token is padding."""
        keys = left.astype(np.int64) << 32 | right
        at = self._place(keys)
        out = np.where(self.keys[at] == keys, self.values[at], NONE)
        unsure = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        for _ in range(self.probes - 1):
            if not len(unsure):
                break
            place = at[unsure] = (at[unsure] + 1) & ((1 << self.bits) - 1)
            found = self.keys[place]
            hit = found == keys[unsure]
            out[unsure[hit]] = self.values[place[hit]]
            unsure = unsure[~hit & (found >= 0)]
        out[(left < 0) | (right < 0)] = NONE
        return out

    def merge(self, rows: list[bytes]) -> list[np.ndarray]:
        """The tokens of each of these byte strings, by rounds in padded matrices."""
        out: list = [None] * len(rows)
        length = np.array([len(r) for r in rows], np.int64)
        order = np.argsort(length, kind="stable")
        first = 0
        while first < len(rows):
            # A bucket ends where the rows get a quarter longer, or with a full matrix.
            widest = max(8, int(length[order[first]] * 5 // 4))
            last = min(int(np.searchsorted(length[order], widest, "right")), first + max(1, CELLS // widest))
            self._merge_bucket(rows, order[first:last], length[order[first:last]], out)
            first = last
        return out

    def _merge_bucket(self, rows: list[bytes], which: np.ndarray, length: np.ndarray, out: list) -> None:
        inside = np.arange(max(1, int(length.max()))) < length[:, None]
        m = np.full(inside.shape, -1, np.int32)
        m[inside] = self.single[np.frombuffer(b"".join([rows[i] for i in which]), np.uint8)]
        rank = np.full((len(m), m.shape[1]), NONE, np.int32)  # the last column has no right neighbour
        flat = np.flatnonzero(inside[:, 1:])
        r, c = np.divmod(flat, max(1, m.shape[1] - 1))
        rank[r, c] = self.rank(m[r, c], m[r, c + 1])
        while len(m):
            at = rank.argmin(1)
            row = np.arange(len(m))
            best = rank[row, at]
            going = best != NONE
            if not going.all():
                for i, tokens, n in zip(which[~going].tolist(), m[~going], length[~going].tolist(), strict=True):
                    out[i] = tokens[:n]
                m, rank, which, length, at, best = (x[going] for x in (m, rank, which, length, at, best))
                if not len(m):
                    return
                row = row[: len(m)]
            stay = np.ones(m.shape, bool)
            stay[row, at + 1] = False
            m[row, at] = best
            rank[row, at] = rank[row, at + 1]
            m, rank = m[stay].reshape(len(m), -1), rank[stay].reshape(len(m), -1)
            length = length - 1
            right = np.minimum(at + 1, m.shape[1] - 1)
            rank[row, at] = np.where(at + 1 < m.shape[1], self.rank(best, m[row, right]), NONE)
            inner = np.flatnonzero(at)
            rank[inner, at[inner] - 1] = self.rank(m[inner, at[inner] - 1], best[inner])

    def words(self, words: list[bytes]) -> list[np.ndarray]:
        """The tokens of each word. One that is a token itself stays whole."""
        whole = [self.ranks.get(w) for w in words]
        rows = [[w[i : i + ROW] for i in range(0, len(w), ROW)] if r is None else [] for w, r in zip(words, whole, strict=True)]
        merged = iter(self.merge([x for r in rows for x in r]))
        parts = [[next(merged) for _ in r] for r in rows]
        long = [p for p in parts if len(p) > 1]
        while any(len(p) > 1 for p in long):  # join neighbours, then their neighbours
            joined = iter(self.join([(p[i], p[i + 1]) for p in long for i in range(0, len(p) - 1, 2)]))
            for p in long:
                p[:] = [next(joined) if i + 1 < len(p) else p[i] for i in range(0, len(p), 2)]
        return [np.array([r], np.int32) if r is not None else p[0] if p else np.zeros(0, np.int32) for r, p in zip(whole, parts, strict=True)]

    def join(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The encoding of what each two encodings stand for together.

        The tokens around a join are merged anew. Once the first and the last of them come out as they were, the rest on
        either side stands, as tokens are an encoding if every two neighbours are.
        """
        out: list = [None] * len(pairs)
        todo, reach = list(range(len(pairs))), 8
        while todo:
            near = [(pairs[i][0][-reach:], pairs[i][1][:reach]) for i in todo]
            again, left = self.merge([self.decode(np.concatenate(n)).tobytes() for n in near]), []
            for i, (a, b), new in zip(todo, near, again, strict=True):
                x, y = pairs[i]
                if (len(a) == len(x) or new[0] == a[0]) and (len(b) == len(y) or new[-1] == b[-1]):
                    out[i] = np.concatenate((x[: len(x) - len(a)], new, y[len(b) :]))
                else:
                    left.append(i)
            todo, reach = left, reach * 2
        return out

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for, one after another."""
        size = self.size[ids]
        end = np.cumsum(size)
        return self.data[np.repeat(self.start[ids] - end + size, size) + np.arange(end[-1] if len(end) else 0)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a token in base 64 and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def encode_and_decode(docs: DataFrame, ranks_file: str, keep: list[str] = ("doc_id",), text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Encode whole texts as tiktoken does, without special tokens, and decode the ids again.

    Returns the columns in keep, ids (array of int) and decoded (binary). Null and empty texts have no ids and decode to
    nothing. Texts of any length are split in portions, and long runs without a split are encoded in time that grows with
    their length. Rows are encoded one by one, so ids may be null or repeat; an empty table gives an empty result; a kept
    column named as a result is replaced by it. ranks_file must exist on every executor.
    """
    keep = list(keep)

    def make():
        encoder = PaddedEncoder(read_ranks(ranks_file))
        return Splitter(pattern), encoder, Memo(lambda words: [ids.tobytes() for ids in encoder.words([w.encode() for w in words])])

    def coded(batches):
        splitter, encoder, memo = shared(("padded", ranks_file, pattern), make)
        for batch in batches:
            column = batch.column("__text__")
            for first, part in slices(column, GROUP):  # many short texts, or one that may be long
                texts = column.slice(first, len(part)).to_pylist()
                turns = [texts] if len(texts) > 1 else ([x] for x in splitter.portions(texts[0] or ""))
                found = []
                for turn in turns:
                    words = [splitter.words(t or "") for t in turn]
                    memo.learn(set().union(*words))
                    found += [b"".join(map(memo.__getitem__, w)) for w in words]
                ids = [np.frombuffer(x, np.int32) for x in (found if len(texts) > 1 else [b"".join(found)])]
                flat = np.concatenate(ids)
                more = {
                    "ids": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(flat)),
                    "decoded": pa.array([encoder.decode(x).tobytes() for x in ids], pa.binary()),
                }
                yield extended(batch.slice(first, len(part)), keep, more)
        release()

    return docs.select(*(f"`{k}`" for k in keep), docs[text_col].alias("__text__")).mapInArrow(coded, extended_schema(docs, keep, "ids array<int>, decoded binary"))
