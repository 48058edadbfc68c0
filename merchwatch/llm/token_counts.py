"""Exact token counts of texts and of all their prefixes."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from merchwatch.llm.memo import Memo, release, shared
from merchwatch.llm.texts import bytes_of, extended, extended_schema

MARK = "▁"


class PrefixCounts:
    """Token counts of every prefix of a text, for a SentencePiece BPE model.

    The model writes a space as a mark that only begins pieces, so the text up to a space is encoded apart from the
    rest. The count at the end of a word is the count before it plus the word's own. Inside a word, the last token of
    each prefix tells the rest: the count of the prefix is one more than the count where that token begins. The last
    token is the one piece that ends there and stays apart from the last token of what lies before it.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        inside = [p for p in pieces if MARK in p.lstrip(MARK)]
        if inside:
            raise ValueError(f"pieces with a space inside, such as {inside[0]!r}, don't allow counts by word")
        self.longest = max(map(len, pieces))
        self.pieces, self.pairs = set(pieces), {}
        self.memo = Memo(self.count_words)

    def count_words(self, words: list[bytes]) -> list[int | None]:
        """Tokens of each word with the space before it; None where its neighbours could change them."""
        safe = [w.decode("utf-8", "replace") for w in words]
        # A word that is empty or begins or ends with the mark touches further spaces.
        return [len(ids) if w and w[0] != MARK and w[-1] != MARK else None for w, ids in zip(safe, self.model.encode(safe, num_threads=1), strict=True)]

    def by_word(self, words: list[bytes]) -> np.ndarray | None:
        """The count at the end of each word, or None if the words aren't apart."""
        counts = [self.memo[w] for w in words]
        return None if None in counts else np.cumsum(counts, dtype=np.int64)

    def apart(self, left: str, right: str) -> bool:
        """Whether two tokens next to each other are the encoding of their text."""
        if (left, right) not in self.pairs:
            if len(self.pairs) > 500_000:
                self.pairs.clear()
            self.pairs[left, right] = self.pieces_of(left + right) == [left, right]
        return self.pairs[left, right]

    def pieces_of(self, marked: str) -> list[str]:
        """Pieces of text in which marks stand for spaces; the text is encoded as the inside of a longer one."""
        if marked.startswith(MARK):
            return self.model.encode(marked[1:].replace(MARK, " "), out_type=str) if marked != MARK else [MARK]
        out = self.model.encode("\n" + marked.replace(MARK, " "), out_type=str)  # a line feed joins with nothing
        return out[2:]

    def marked_prefixes(self, marked: str) -> np.ndarray:
        """The token count of each prefix of a text that begins with a mark and has marks for spaces."""
        counts, last = [0], [""]
        for end in range(1, len(marked) + 1):
            for begin in range(max(0, end - self.longest), end):
                token = marked[begin:end]
                if token in self.pieces and (begin == 0 or last[begin] is None or self.apart(last[begin], token)):
                    counts.append(counts[begin] + 1)
                    last.append(token)
                    break
            else:  # a character that is spelt in bytes, which join with nothing
                counts.append(counts[end - 1] + len(marked[end - 1].encode()))
                last.append(None)
        return np.array(counts)

    def prefixes(self, text: str) -> np.ndarray:
        """The token count of each prefix of the text, from the empty one to the whole."""
        return np.concatenate(([0], self.marked_prefixes(MARK + text.replace(" ", MARK))[2:]))

    def count(self, text: bytes, limit: int) -> tuple[int, int]:
        """Tokens of the text, and how many of its first characters hold at most limit tokens."""
        if not text:
            return 0, 0
        plain, words = text.decode("utf-8", "replace"), text.split(b" ")
        ends = self.by_word(words)
        if ends is None:  # spaces in a row, or marks in the text
            units = re.findall(f"{MARK}+[^{MARK}]*", MARK + plain.replace(" ", MARK))
            ends = np.cumsum([len(self.pieces_of(u)) for u in units])
        if ends[-1] <= limit:
            return int(ends[-1]), len(plain)
        whole = int(np.searchsorted(ends, limit, "right"))
        units = [MARK + w.decode("utf-8", "replace") for w in words[: whole + 1]] if len(ends) == len(words) else units
        left = limit - (int(ends[whole - 1]) if whole else 0)
        fits = np.flatnonzero(self.marked_prefixes(units[whole]) <= left)[-1]
        return int(ends[-1]), max(0, sum(map(len, units[:whole])) + int(fits) - 1)


def count_tokens(docs: DataFrame, model_file: str, limit: int, keep: list[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Count the tokens of whole texts and tell how much of each fits a budget, without encoding anything twice.

    Returns the columns in keep, n_bytes (UTF-8), n_tokens, and fit_chars: how many characters may stay so that the text
    has at most limit tokens. Null and empty texts have none. Rows are counted one by one, so ids may be null or repeat;
    an empty table gives an empty result; a kept column named as a result is replaced by it. model_file must exist on
    every executor.
    """
    keep = list(keep)

    def count(batches):
        counts = shared(("pieces", model_file), lambda: PrefixCounts(model_file))
        for batch in batches:
            column = bytes_of(batch.column("__text__"))
            for first in range(0, len(column), 256):
                texts = column[first : first + 256].to_pylist()
                counts.memo.learn(set().union(*(t.split(b" ") for t in texts)))
                found = np.array([counts.count(t, limit) for t in texts], np.int64).reshape(-1, 2)
                new = {"n_bytes": pa.array([len(t) for t in texts], pa.int64()), "n_tokens": pa.array(found[:, 0]), "fit_chars": pa.array(found[:, 1])}
                yield extended(batch.slice(first, 256), keep, new)
        counts.memo.clear()
        release()

    return docs.select(*(f"`{k}`" for k in keep), docs[text_col].alias("__text__")).mapInArrow(count, extended_schema(docs, keep, "n_bytes long, n_tokens long, fit_chars long"))
