"""Quality rules for documents, run as a short-circuit cascade."""

import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from merchwatch.llm.memo import release
from merchwatch.llm.texts import Texts, extended, extended_schema, mix, repeated, repeats_earlier, slices, with_text, within

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, lines equal to an earlier one, and words in repeated five-word windows."""
    starts, ends, text = texts.words
    begin, end, owner = texts.lines
    worded = within(texts.solid, begin, end) > 0
    lines = owner[worded]
    line_keys = texts.hashes(begin[worded], end[worded]) ^ mix(lines.astype(np.uint64))
    windows, first = texts.windows(5)
    first = first[repeated(windows ^ mix(text[first].astype(np.uint64)))]
    cover = np.bincount(first, minlength=len(starts) + 5) - np.bincount(first + 5, minlength=len(starts) + 5)
    covered = np.cumsum(cover)[: len(starts)] > 0
    count = lambda x: np.bincount(x, minlength=len(texts))
    return {
        "n_words": count(text),
        "word_chars": texts.per_text(texts.solid & texts.characters),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_dup_lines": count(lines[repeats_earlier(line_keys)]),
        "n_repeat_words": count(text[covered]),
    }


def many_symbols(texts: Texts, m: dict) -> np.ndarray:
    """Over 6 symbols for each 100 characters of words: markup, tables and noise."""
    return 100 * m["n_symbols"] > 6 * m["word_chars"]


def many_repeated_lines(texts: Texts, m: dict) -> np.ndarray:
    """Over half of the lines with words repeat an earlier line."""
    begin, end, owner = texts.lines
    lines = np.bincount(owner[within(texts.solid, begin, end) > 0], minlength=len(texts))
    return 2 * m["n_dup_lines"] > lines


def odd_word_length(texts: Texts, m: dict) -> np.ndarray:
    """Words of under 2 or over 20 characters in the mean."""
    return (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])


def mostly_capitals(texts: Texts, m: dict) -> np.ndarray:
    """Over half of the ASCII letters are capitals."""
    capitals = texts.per_text((texts.data >= 65) & (texts.data <= 90))
    small = texts.per_text((texts.data >= 97) & (texts.data <= 122))
    return capitals > small


def same_word_runs(texts: Texts, m: dict) -> np.ndarray:
    """Over a fifth of the words equal the word before them."""
    starts, ends, text = texts.words
    keys = texts.hashes(starts, ends)
    same = (keys[1:] == keys[:-1]) & (text[1:] == text[:-1])
    return 5 * np.bincount(text[1:][same], minlength=len(texts)) > m["n_words"]


RULES = (many_symbols, many_repeated_lines, odd_word_length, mostly_capitals, same_word_runs)


def cascade_order(sample: DataFrame, rules=RULES, text_col: str = "text") -> list:
    """Rules by how many texts of the sample they reject in a second, most first.

    The sample is a small table that fits the driver. Its order only settles how fast a cascade runs, never its verdicts.
    """
    column = pa.array([r[0] for r in sample.select(text_col).toLocalIterator()], pa.string())
    rejected, seconds = dict.fromkeys(rules, 0), dict.fromkeys(rules, 1e-6)
    for _, texts in slices(column):
        found = measures(texts)
        for rule in rules:
            fresh, began = Texts(texts.data, texts.offsets), time.perf_counter()
            rejected[rule] += int(rule(fresh, found).sum())
            seconds[rule] += time.perf_counter() - began
    return sorted(rules, key=lambda rule: -rejected[rule] / seconds[rule])


def judged(texts: Texts, rules) -> dict[str, np.ndarray]:
    """The measures, whether the basic test fails, and whether the text passes it and every rule.

    Each rule sees only the texts that all rules before it have let through.
    """
    found = measures(texts)
    failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
    left, kept = np.flatnonzero(~failed), np.zeros(len(texts), bool)
    for rule in rules:
        if len(left):
            left = left[~rule(texts.take(left), {k: v[left] for k, v in found.items()})]
    kept[left] = True
    return found | {"base_failed": failed, "kept": kept}


def apply_quality_rules(docs: DataFrame, keep: list[str] = ("doc_id",), text_col: str = "text", rules=RULES, sample_rows: int = 1000) -> DataFrame:
    """Judge every document; returns the columns in keep, the measures, base_failed and kept.

    A sample of the table's first sample_rows rows orders the rules. Null and empty texts have no words and fail the
    basic test. Rows are judged one by one, so repeated rows and null ids get the same verdict as any other; an empty
    table gives an empty result; a kept column that has the name of a result is replaced by it.
    """
    order, keep = cascade_order(docs.limit(sample_rows), rules, text_col), list(keep)
    rows, text = with_text(docs, keep, text_col)

    def judge(batches):
        for batch in batches:
            for first, texts in slices(batch.column(text)):
                found = judged(texts, order)
                yield extended(batch.slice(first, len(texts)), keep, {k: pa.array(v, pa.bool_() if v.dtype == bool else pa.int64()) for k, v in found.items()})
        release()

    schema = extended_schema(docs, keep, ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, kept boolean")
    return rows.mapInArrow(judge, schema)
