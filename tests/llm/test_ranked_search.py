"""Ranked search against a plain version that scores every document for every query. All texts are made up."""

import math
import random
import re
from collections import Counter

import pyarrow as pa

from merchwatch.llm import ranked_search
from merchwatch.llm.texts import SLICE_BYTES


def terms(text) -> list[str]:
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain)


def scored(docs: dict, query: str, top: int) -> list[tuple[int, int]]:
    held = {i: terms(t) for i, t in docs.items()}
    total, number = sum(map(len, held.values())), sum(map(bool, held.values()))
    having = Counter(t for words in held.values() for t in set(words))
    out = []
    for i, words in held.items():
        m, count = 25 + 75 * len(words) * number // max(total, 1), Counter(words)
        score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * having[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m)) for t in terms(query) if count[t])
        out.append((-score, i))
    return [(i, -s) for s, i in sorted(out) if s < 0][:top]


def test_best_documents_match_a_full_scan(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["an", "The", "or", "é", "7", "日"]) for _ in range(rng.randint(1, 3)))
    texts = [" ".join(word() for _ in range(rng.choice([1, 3, 8, 8, 60, 200]))) for _ in range(300)]
    texts += [texts[0], texts[0], None, "", "-- \n", "An,an.AN an_an", "x" * 3000]
    docs = dict(enumerate(texts, 5))
    queries = {1: texts[3], 2: "the", 3: None, 4: "", 5: "unheard", 6: "an an or " + texts[7], 7: "é-日 7", 8: "the"}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], "doc_id long, text string, score string, rank int").repartition(5)
    asked = spark.createDataFrame([(i, t, "y") for i, t in queries.items()], "item_id long, text string, doc_id string")
    found = {}
    for r in ranked_search.search(table, asked, 6).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(found[r.item_id])
    want = {q: scored(docs, t, 6) for q, t in queries.items()}
    assert found == {q: rows for q, rows in want.items() if rows}


def test_bounds_never_hide_a_document(spark, monkeypatch):
    """With a few cells at once, the index is searched in many parts, and the answer stays."""
    rng = random.Random(9)
    docs = {i: " ".join(rng.choice("abcdefgh") for _ in range(1 + i % 40)) for i in range(400)}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b c"), (2, "h")], "item_id long, text string")
    monkeypatch.setattr(ranked_search, "CELLS", 20)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 3)
    rows = ranked_search.search(table, asked, 10).orderBy("item_id", "rank").collect()
    assert [(r.doc_id, r.score) for r in rows] == scored(docs, "a b c", 10) + scored(docs, "h", 10)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (2, "one"), (None, None)], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "one"), (None, None)], "item_id long, text string")
    assert [(r.item_id, r.doc_id) for r in ranked_search.search(docs, asked).collect()] == [(None, 2)]
    assert ranked_search.search(docs.where("false"), asked).count() == 0
    assert ranked_search.search(docs, asked.where("false")).count() == 0


def test_a_long_text_is_cut_between_terms():
    text = "some words, " * (SLICE_BYTES // 5)
    parts = list(ranked_search.term_slices(pa.array(["a b", text, "c"])))
    assert len(parts) > 3
    assert sum(len(p.words[0]) for _, p in parts) == len(terms(text)) + 3
    assert {first for first, p in parts if len(p) == 1} >= {1}
