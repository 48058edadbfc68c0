"""Operators on documents against brute-force versions and exact round trips, on small rows with odd ones among them.

All texts are made up for these tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from merchwatch.llm import bpe_tree, context_mixing, line_quality, near_duplicates, packing, quality_rules, repeated_bytes, shards, token_counts

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, kept string, score string, shard int, ids string, length string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> dict:
    """Prose, near and exact copies, shared passages, repeats, no text, white space, one very long word, odd characters."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "the", "or", "ti", "é", "sh", "in"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    out, passage = [prose(rng.randint(5, 150)) for _ in range(60)], prose(40)
    out += [out[3], out[3], out[4].upper(), passage + " " + prose(60), prose(50) + passage]
    for i in range(10):
        words = out[7 + i].split(" ")
        words[len(words) // 2] = "changed"
        out.append(" ".join(words))
    out += [None, "", " \n\t ", "one two", "One two", "x" * 5000, "same line\n" * 30, "a b  c \x85 日本語 🙂", "<|endoftext|> of", "a\x00b", "ab" * 90]
    return dict(enumerate(out, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with further columns that bear the names of results."""
    return spark.createDataFrame([(i, t, "a", "b", 3, "c", "d") for i, t in texts.items()], SCHEMA).repartition(3)


def words(text) -> list[str]:
    return WORD.findall(text or "")


def lower(text) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_measures_and_verdicts_of_quality_rules(docs, texts):
    for r in quality_rules.apply_quality_rules(docs, ["doc_id", "kept"]).collect():
        text, w = texts[r.doc_id] or "", words(texts[r.doc_id])
        count = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if count[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[m] for m in quality_rules.MEASURES) == want, text[:50]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_cascade_order_never_changes_verdicts(docs):
    orders = [quality_rules.RULES, quality_rules.RULES[::-1]]
    first, second = ({(r.doc_id, r.kept) for r in quality_rules.apply_quality_rules(docs, rules=o, sample_rows=n).collect()} for o, n in zip(orders, (1, 50)))
    assert first == second


def test_ids_and_decoded_text_are_the_tokenizers_own(docs, texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for r in bpe_tree.encode_and_decode(docs, tokenizer("word_bpe_49k.json")).collect():
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids
        assert r.decoded == own.decode(ids, skip_special_tokens=False)


def test_tree_of_pieces_encodes_unsplit_text_exactly():
    from tokenizers import Tokenizer

    own, rng = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), random.Random(1)
    tree = bpe_tree.TreeEncoder(own, leaf=16)
    for parts in (["a"], ["ab"], ["!", "?"], ["the", "ing", "é", "tion", "er", "日", "'s", "0"], list("aehinorst")):
        text = "".join(rng.choice(parts) for _ in range(900))
        assert tree.long(text) == own.encode(text, add_special_tokens=False).ids


def test_token_counts_and_budgets(docs, texts):
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for r in token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"), 40).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(own.encode(text)))
        assert len(own.encode(text[: r.fit_chars])) <= 40
        assert r.fit_chars == len(text) or len(own.encode(text)) > 40


def test_every_prefix_is_counted_exactly(texts):
    counts = token_counts.PrefixCounts(tokenizer("piece_bpe_32k.model"))
    for text in [*(t[:40] for t in texts.values() if t), "a  b   c", "▁", " x "]:
        assert counts.prefixes(text).tolist() == [len(counts.model.encode(text[:i])) for i in range(len(text) + 1)]


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = words(lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:  # until nothing changes, at most this often
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    for node in (256, 2):
        rows = near_duplicates.near_duplicates(docs, node=node).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_copies_that_resemble_only_their_original_are_found(spark):
    """Each copy has edits of its own, so that it's near the original but not near other copies."""
    rng = random.Random(3)
    original, rows = [f"w{i}" for i in range(500)], []
    for i in range(400):
        copy = list(original)
        for k in range(11):
            copy[20 + 45 * k + rng.randrange(30)] = f"edit{i}x{k}"
        rows.append((i + 2, " ".join(copy)))
    table = spark.createDataFrame([(1, " ".join(original)), *rows], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(table, node=32).collect()} == {1}


@pytest.mark.parametrize("block_bytes", [1000, 1 << 23])
def test_repeated_bytes_match_all_windows(docs, texts, block_bytes):
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        own, gone = {data[k : k + 50] for k in range(len(data) - 49)}, np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if data[k : k + 50] in seen:
                gone[k : k + 50] = True
        seen |= own
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    rows = repeated_bytes.remove_repeated_bytes(docs, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in rows} == want


def sent_and_left(texts: dict, blocks: int, most: int) -> tuple[int, dict]:
    """Run the steps of the removal on tables in memory: the most bytes of strings that one task gets, and what is left."""
    tables = [pa.table({"__id__": ids, "__text__": [texts[i] for i in ids], "__block__": [b] * len(ids)}) for b in range(blocks) if (ids := [i for i in texts if i % blocks == b])]
    by = lambda table, key: [table.filter(pc.equal(table[key], k)) for k in table[key].unique()]
    keys = pa.concat_tables([repeated_bytes.block_keys(t, 50, 4) for t in tables])
    shared = pa.concat_tables([repeated_bytes.shared_keys(t, most) for t in by(keys, "bucket")])
    own = lambda table, t: table.filter(pc.equal(table["block"], t["__block__"][0]))
    runs = by(pa.concat_tables([repeated_bytes.shared_runs(t, own(shared, t), 50, 4) for t in tables]), "bucket")
    size = max((sum(np.frombuffer(x, np.uint8).sum(dtype=int) for x in t["sizes"].to_pylist()) for t in runs), default=0)
    spans = pa.concat_tables([pa.table({"block": pa.array([], pa.int64()), "spans": pa.array([], pa.binary())}), *(repeated_bytes.repeated_spans(t, 50) for t in runs)])
    left = pa.concat_tables([repeated_bytes.without_spans(t, own(spans, t), ["__id__"], 50) for t in tables])
    return size, dict(zip(left["__id__"].to_pylist(), left["kept_bytes"].to_pylist(), strict=True))


def test_a_kept_column_named_block_stays_as_it_is(docs):
    kept = repeated_bytes.remove_repeated_bytes(docs.withColumn("block", F.concat(F.lit("b"), "doc_id")), ["doc_id", "block"], block_bytes=2000)
    assert all(r.block == f"b{r.doc_id}" for r in kept.collect())


def test_cut_texts_keep_whole_characters_in_one_pass_through_python(spark, capsys):
    made_up = {1: "é" * 30 + "x", 2: "z" + "\u0129" + "é" * 30 + "日本", 3: None, 4: "x" * 49 + "ü"}
    table = spark.createDataFrame(list(made_up.items()), "doc_id long, text string").withColumn("n_chars", F.lit(0).cast("long"))
    left = {r.doc_id: bytes(r.kept_bytes).decode("utf-8", "ignore") for r in repeated_bytes.remove_repeated_bytes(table).collect()}
    cut = corpus_pipeline.cut_repeated_passages(spark, table, "")
    assert {r.doc_id: (r.text, r.n_chars) for r in cut.collect()} == {i: (t, len(t)) for i, t in left.items()}
    assert left[2] == "z日本"  # the second character lost its last byte
    capsys.readouterr()
    cut.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out  # a second Python worker for every task


def test_spans_cover_places_like_marking_them_one_by_one():
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 60):
        for count in (0, 1, 12):
            first, last = np.sort(rng.integers(0, n + 1, (2, count)), axis=0)
            want = np.zeros(n, bool)
            for a, b in zip(first, last, strict=True):
                want[a:b] = True
            assert (repeated_bytes.within_spans(first, last, n) == want).all()


def test_repeated_stretches_are_sent_once_and_common_grams_are_dealt_out():
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    size, left = sent_and_left({0: "=" * 100_000 + "a", 1: "b" + "=" * 200_000}, 2, 1 << 16)
    assert size < 1000 and left == {0: b"=" * 100_000 + b"a", 1: b"b"}
    passage, line = noise(70), noise(25)
    texts = {i: noise(60) + line + noise(60) + (passage if i % 3 else "-" * 80) + noise(9) for i in range(60)}
    seen, want = set(), {}
    for i, text in texts.items():
        gone = {k + j for k in range(len(text) - 49) if text[k : k + 50] in seen for j in range(50)}
        seen |= {text[k : k + 50] for k in range(len(text) - 49)}
        want[i] = "".join(c for k, c in enumerate(text) if k not in gone).encode()
    for blocks in (1, 5):
        for most in (3, 1 << 16):
            assert sent_and_left(texts, blocks, most)[1] == want


def test_language_scores(docs, texts):
    known = Counter(w for i, t in texts.items() if i % 7 != 2 for w in [*words(lower(t)), None])
    total, rows = sum(known.values()), context_mixing.score_texts(docs, F.col("doc_id") % 7 != 2, block_bytes=3000).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*words(lower(texts[r.doc_id])), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in known for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in tokens))
        assert r.score < 0
    prose = [r for r in rows if r.doc_id % 7 == 2 and r.doc_id <= 60]
    assert sum(r.score for r in prose) > -2.41 * sum(len((texts[r.doc_id] or "").encode()) for r in prose) / 2  # half of an even guess


def test_words_before_refine_the_spelling():
    """After any words, the probabilities of all next words add up to one, and pairs met before gain."""
    train = [[0, 1, 2, 3], [0, 1, 0, 1, 3], [2, 3], [3]]  # 3 is the end
    pairs, counts = Counter(p for t in train for p in zip([3, *t], t)), np.bincount(sum(train, []), minlength=4)
    spelt = np.log10([0.4, 0.3, 0.2, 0.1])
    for history in ([], [0], [2, 1, 2], [0, 1, 0, 1, 0]):
        tails = [np.array([*history, x]) for x in range(4)]
        # The last token of each text must be an end, so one follows.
        tokens = np.concatenate([[*t, 3] for t in tails])
        keys = np.array([(b, x) for t in tails for b, x in zip([3, *t], [*t, 3])])
        followed = np.array([pairs[tuple(k)] for k in keys.tolist()])
        score = context_mixing.refined(spelt[tokens], tokens, np.full(4, len(history) + 2), (keys @ [4, 1]).astype(np.uint64), followed, counts)
        following = 10 ** score.reshape(4, -1)[:, -2]
        assert following.sum() == pytest.approx(1)
        if history == [0]:
            assert following[1] > 0.3


def test_line_field_tells_noise_from_prose_in_held_out_rows(spark, texts):
    noise = lambda i: "\n".join(f"{w}*** {w}%%% {w}###" for w in words(texts[i])[:20])
    rows = [(2 * i, texts[i]) for i in range(1, 61)] + [(2 * i + 1, noise(i)) for i in range(1, 61)]
    table, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows] + [(None, 1), (2, None)], "doc_id long, quality int")
    field = line_quality.fit_line_field(table, labels.where("doc_id % 3 <> 1"))
    held_out = [r for r in line_quality.score_quality(table, field).collect() if r.doc_id % 3 == 1]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held_out]) > 0.95


def test_chains_match_all_labellings():
    rng = np.random.default_rng(3)
    emit, stay = rng.normal(size=5), np.array([0.7, 1.1])
    ways = np.array([[(k >> i) & 1 for i in range(5)] for k in range(32)])
    weight = np.exp(ways @ emit + ((ways[:, 1:] == 1) & (ways[:, :-1] == 1)).sum(1) * stay[1] + ((ways[:, 1:] == 0) & (ways[:, :-1] == 0)).sum(1) * stay[0])
    forward, backward = line_quality.messages(emit, np.array([5]), stay)
    assert line_quality.sigmoid(forward + backward) == pytest.approx(weight @ ways / weight.sum())


def test_shards_are_even_and_contiguous(docs, texts):
    rows = sorted(shards.balanced_shards(docs, 4).collect(), key=lambda r: r.doc_id)
    assert [r["size"] for r in rows] == [len((texts[r.doc_id] or "").encode()) + 8 for r in rows]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in rows) / 4) <= max(r["size"] for r in rows)


def test_sequences_hold_every_document_once(docs, texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=2, room=100).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
    assert found == {i: [*own.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 100 and len(ends) <= 1.03 * sum(ends.values()) / 100 + 1


def test_pieces_are_placed_without_being_moved(spark):
    """Only the counts of lengths are sorted; pieces that come with the same length in several partitions get places of their own."""
    pieces = spark.range(0, 3000, 1, 7).select("id", (F.col("id") * F.col("id") % 100 + 1).alias("length"), F.lit("x").alias("offset"))
    packed = packing.pack_pieces(pieces, 100)
    assert packed.columns == ["id", "length", "sequence_id", "offset"]
    assert packed._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    rows, ends = packed.collect(), Counter()
    assert sorted((r.id, r.length) for r in rows) == [(i, i * i % 100 + 1) for i in range(3000)]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 100


def test_words_of_any_script_get_the_tokenizers_own_ids():
    from tokenizers import Tokenizer

    rng = random.Random(8)
    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    kinds = ["abst'  .\n1é<|>\tS", "".join(map(chr, range(0x250))), "aé Ωд 日本\u00a0\u2003🙂"]
    mixed = ["".join(rng.choices(kind, k=rng.randint(0, 40))) for kind in kinds for _ in range(2000)]  # made up for this test
    mixed += ["a <|endoftext|> b<|endoftext|>c  d"]
    found = packing.SpacedEncoder(tokenizer("byte_bpe_50k.json")).encode([t.encode() for t in mixed])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [e.ids for e in own.encode_batch(mixed, add_special_tokens=False)]


def test_bin_completion_beats_best_fit():
    counts = [0] * 11
    for size in (6, 5, 3, 2, 2, 2):  # best fit: 6 3, 5 2 2, 2
        counts[size] += 1
    assert sum(n for _, n in packing.best_fit(counts, 10)) == 3
    assert sum(n for _, n in packing.complete_bins(counts, 10)) == 2


def test_empty_tables_and_null_ids(spark, docs):
    word, piece, byte = (tokenizer(x) for x in ("word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.json"))
    field = line_quality.fit([], np.zeros(0))
    operators = [
        quality_rules.apply_quality_rules,
        repeated_bytes.remove_repeated_bytes,
        lambda d: context_mixing.score_texts(d, F.lit(True)),
        near_duplicates.near_duplicates,
        lambda d: bpe_tree.encode_and_decode(d, word),
        lambda d: token_counts.count_tokens(d, piece, 5),
        lambda d: line_quality.score_quality(d, field),
        lambda d: shards.balanced_shards(d, 3),
        lambda d: packing.pack_documents(d, byte, 2),
    ]
    odd = spark.createDataFrame([(None, "a b c d e f"), (None, None), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    for operator in operators:
        assert operator(docs.where("false")).count() == 0
        assert operator(odd).count() == 4
