"""BPE encoding and decoding of whole texts, with long unsplit runs encoded as a tree of pieces."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from merchwatch.llm.memo import Memo, release, shared
from merchwatch.llm.texts import bytes_of, extended, extended_schema

#: Longest run of symbols that is encoded in one go.
LEAF = 256


class TreeEncoder:
    """Encodes runs of symbols, which a tokenizer's own splitting leaves whole, in pieces.

    A run's halves are encoded apart, down to leaves. Where two encodings meet, a window around the join is encoded
    anew and grows until it holds a token of the left side and a token of the right side, each at its own place. In
    BPE a sequence of tokens is the encoding of its text if every two neighbours are, so the tokens between those two
    may replace what lay there. The time grows with the length of a run, not faster, and leaves don't need each other.
    """

    def __init__(self, tokenizer, leaf: int = LEAF):
        self.tokenizer, self.leaf = tokenizer, leaf
        self.suffix = tokenizer.model.end_of_word_suffix or ""
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def piece(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and starts of the tokens, for text that is encoded in one go."""
        tokens = self.tokenizer.model.tokenize(text)
        size = [len(t.value) for t in tokens]
        return np.array([t.id for t in tokens], np.int64), np.concatenate(([0], np.cumsum(size[:-1]))).astype(np.int64)

    def run(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and starts of the tokens of one run."""
        if len(text) <= self.leaf:
            return self.piece(text)
        cut = len(text) // 2
        left, right = self.run(text[:cut]), self.run(text[cut:])
        return self.joined(text, left, (right[0], right[1] + cut), cut)

    def joined(self, text: str, left, right, cut: int):
        reach = 32
        while reach < len(text):
            first = left[1][max(0, np.searchsorted(left[1], cut - reach, "right") - 1)]
            after = np.searchsorted(right[1], cut + reach)
            last = right[1][after] if after < len(right[1]) else len(text)
            ids, at = self.piece(text[first:last])
            at = at + first
            a, b = self.common(left, (ids, at)), self.common(right, (ids, at))
            if first == 0:
                a = np.array([[0, 0]]) if not len(a) or a[0][1] else a
            if last < len(text):
                b = b[b[:, 1] < len(ids) - 1]  # the window's end may have shaped its last token
            if len(a) and (len(b) or last == len(text)):
                (i, j), (k, m) = a[0], b[-1] if len(b) else (len(right[0]), len(ids))
                if j <= m:
                    return tuple(np.concatenate((x[:i], y[j:m], z[k:])) for x, y, z in zip(left, (ids, at), right, strict=True))
            reach *= 2
        return self.piece(text)

    @staticmethod
    def common(side, window) -> np.ndarray:
        """Pairs of places where both hold the same token at the same start."""
        _, i, j = np.intersect1d(side[1], window[1], assume_unique=True, return_indices=True)
        same = side[0][i] == window[0][j]
        return np.stack((i[same], j[same]), 1)

    def long(self, text: str) -> list[int]:
        """Ids of a text of any length without white space."""
        if any(s in text for s in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        plain = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        runs = [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return np.concatenate([np.zeros(0, np.int64), *(self.run(x)[0] for x in runs)]).tolist()

    def words(self, words: list[bytes]) -> list[tuple[bytes, bytes]]:
        """For each word its ids as little-endian 32-bit integers, and its tokens with a space before each."""
        texts = [w.decode("utf-8", "replace") for w in words]
        short = iter(self.tokenizer.encode_batch_fast([t for t in texts if len(t) <= self.leaf], add_special_tokens=False))
        ids = [next(short).ids if len(t) <= self.leaf else self.long(t) for t in texts]
        token = self.tokenizer.id_to_token
        return [(np.array(x, "<u4").tobytes(), "".join([" " + token(i) for i in x]).encode()) for x in ids]


def _memo(path: str) -> Memo:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer must join its tokens with spaces, as it does without a decoder")
    return Memo(TreeEncoder(tokenizer).words)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, keep: list[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Encode whole texts with a tokenizer that drops white space, and decode the ids again.

    Returns the columns in keep, ids (binary: little-endian unsigned 32-bit integers) and decoded (string). Null and
    empty texts have no ids and decode to an empty string. Rows are encoded one by one, so ids may be null or repeat;
    an empty table gives an empty result; a kept column named as a result is replaced by it. tokenizer_file must exist
    on every executor.
    """
    keep = list(keep)

    def encode(batches):
        memo = shared(("words", tokenizer_file), lambda: _memo(tokenizer_file))
        for batch in batches:
            texts = bytes_of(batch.column("__text__"))
            for first in range(0, len(texts), 256):
                split = [t.split() for t in texts[first : first + 256].to_pylist()]
                memo.learn(set().union(*split))
                found = [[memo[w] for w in words] for words in split]
                ids = pa.array([b"".join([x[0] for x in f]) for f in found], pa.binary())
                decoded = pa.array([b"".join([x[1] for x in f])[1:] for f in found], pa.binary()).cast(pa.string())
                yield extended(batch.slice(first, 256), keep, {"ids": ids, "decoded": decoded})
        memo.clear()
        release()

    return docs.select(*(f"`{k}`" for k in keep), docs[text_col].alias("__text__")).mapInArrow(encode, extended_schema(docs, keep, "ids binary, decoded string"))
