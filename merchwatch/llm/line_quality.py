"""Document quality from a linear-chain conditional random field over lines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.llm.memo import release
from merchwatch.llm.texts import Texts, extended, extended_schema, mix, repeated, repeats_earlier, slices, with_text, within

_BYTES = np.arange(256)
CAPITAL, SMALL, DIGIT = ((_BYTES >= a) & (_BYTES <= b) for a, b in ((65, 90), (97, 122), (48, 57)))
MARKUP = np.isin(_BYTES, list(b"#*$%&|<>{}[]=_~^\\/@"))
SHOUT, STOP = np.isin(_BYTES, list(b"!?")), np.isin(_BYTES, list(b".!?:;\""))


def line_features(texts: Texts) -> np.ndarray:
    """A row for each line: a constant, then shares and rates from 0 to about 1 of the line, the one before and the one
    after it."""
    begin, end, owner = texts.lines
    starts, ends, text = texts.words
    solid = within(texts.solid, begin, end)
    share = lambda kind, of: within(kind[texts.data], begin, end) / np.maximum(of, 1)
    line = np.searchsorted(begin, starts, "right") - 1  # the line of each word; an empty one can't hold it
    words = np.bincount(line, minlength=len(begin))
    by_word = lambda x: np.bincount(line[x], minlength=len(begin)) / np.maximum(words, 1)
    keys = texts.hashes(starts, ends)
    same = np.zeros(len(starts), bool)
    same[1:] = (keys[1:] == keys[:-1]) & (text[1:] == text[:-1])
    windows, first = texts.windows(5)
    again = np.zeros(len(starts), bool)
    again[first] = repeated(windows ^ mix(text[first].astype(np.uint64)))
    letters = within((CAPITAL | SMALL)[texts.data], begin, end)
    last = STOP[texts.data[np.maximum(end - 1, 0)]] & (end > begin) if len(texts.data) else np.zeros(len(begin))
    own = np.stack(
        [
            words == 0,
            np.log1p(words) / 5,
            share(CAPITAL, letters),
            share(MARKUP, solid),
            np.minimum(share(MARKUP, solid) * 10, 1),
            share(DIGIT, solid),
            share(SHOUT, solid),
            np.minimum(solid / np.maximum(words, 1) / 20, 2),
            by_word(same),
            by_word(again),
            repeats_earlier(texts.hashes(begin, end) ^ mix(owner.astype(np.uint64))) & (words > 0),
            last,
        ],
        1,
    ).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    inside = owner[1:] == owner[:-1]
    before[1:][inside] = own[:-1][inside]
    after[:-1][inside] = own[1:][inside]
    return np.concatenate((np.ones((len(own), 1), np.float32), own, before, after), 1)


def passed_on(odds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """The log odds of good that a line's neighbour takes from its own; stay: log weights of bad-bad and good-good."""
    return np.logaddexp(odds + stay[1], 0) - np.logaddexp(odds, stay[0])


def messages(emit: np.ndarray, size: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds for chains of lines that lie one after another, sizes given; all chains advance
    together."""
    order = np.argsort(-size, kind="stable")
    first = (np.cumsum(size) - size)[order]
    last, alive = first + size[order] - 1, np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    forward, backward = emit.astype(np.float64), np.zeros(len(emit))
    for step in range(1, len(alive)):
        n = alive[step]
        at, back = first[:n] + step, last[:n] - step
        forward[at] += passed_on(forward[at - 1], stay)
        backward[back] = passed_on(emit[back + 1] + backward[back + 1], stay)
    return forward, backward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class LineField:
    """A fitted field: weights of the line features for good, and log weights of staying bad and staying good."""

    weights: np.ndarray
    stay: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        """For each text the mean probability that a line is good, weighted by the lines' lengths."""
        begin, end, owner = texts.lines
        emit = line_features(texts) @ self.weights
        forward, backward = messages(emit, np.bincount(owner, minlength=len(texts)), self.stay)
        weight = end - begin + 1
        total = lambda x: np.bincount(owner, x, minlength=len(texts))
        return np.clip(total(weight * sigmoid(forward + backward)) / total(weight), 0, 1)


def fit(features: list[np.ndarray], labels: np.ndarray, rounds: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> LineField:
    """Fit a field by gradient ascent on the likelihood of chains whose lines all bear their document's label.

    Every document counts the same, however many lines it has. Without documents, every text scores one half.
    """
    if not features:
        return LineField(np.zeros(37), np.zeros(2))
    x, size = np.concatenate(features).astype(np.float64), np.array([len(f) for f in features])
    y, share = np.repeat(labels.astype(float), size), np.repeat(1 / size / len(size), size)
    inner = np.ones(len(y), bool)
    inner[np.cumsum(size) - 1] = False
    now = np.flatnonzero(inner)
    params = np.zeros(x.shape[1] + 2)
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        emit, stay = x @ params[:-2], params[-2:]
        forward, backward = messages(emit, size, stay)
        ahead = emit[now + 1] + backward[now + 1]
        pairs = np.stack([np.full(len(now), stay[0]), ahead, forward[now], forward[now] + ahead + stay[1]], 1)
        pairs = np.exp(pairs - pairs.max(1, keepdims=True))
        pairs /= pairs.sum(1, keepdims=True)
        gain = np.concatenate((x.T @ (share * (y - sigmoid(forward + backward))), [share[now] @ (1 - y[now] - pairs[:, 0]), share[now] @ (y[now] - pairs[:, 3])]))
        gain -= penalty * params
        mean, spread = 0.9 * mean + 0.1 * gain, 0.99 * spread + 0.01 * gain**2
        params += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(params[:-2], params[-2:])


def fit_line_field(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineField:
    """Fit a field on at most sample_rows labelled documents, taken by a hash of their ids.

    Rows with a null id or label are left out. Only line features of the sample reach the driver.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")  # sample_rows at most

    def features(batches):
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                x, lines = line_features(texts), np.cumsum(np.bincount(texts.lines[2], minlength=len(texts)))
                parts = np.split(x, lines[:-1])
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_pydict({"id": part.column("id").cast(pa.string()), "label": part.column("label"), "x": pa.array([p.tobytes() for p in parts], pa.binary())})

    found = sorted(rows.mapInArrow(features, "id string, label int, x binary").collect())
    return fit([np.frombuffer(r.x, np.float32).reshape(-1, 37) for r in found], np.array([r.label for r in found]))


def score_quality(docs: DataFrame, field: LineField, keep: list[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Score whole texts with a fitted field: from 0 (bad) to 1 (good).

    Returns the columns in keep and score. Null and empty texts are one empty line and get its score. Rows are scored one
    by one, so ids may be null or repeat; an empty table gives an empty result; a kept column named score is replaced.
    """
    keep = list(keep)
    rows, text = with_text(docs, keep, text_col)

    def score(batches):
        for batch in batches:
            for first, texts in slices(batch.column(text)):
                yield extended(batch.slice(first, len(texts)), keep, {"score": pa.array(field.score(texts), pa.float64())})
        release()

    return rows.mapInArrow(score, extended_schema(docs, keep, "score double"))
