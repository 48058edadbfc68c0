"""Byte-level encoding against the tiktoken library's own. All texts are made up."""

import os
import random

import numpy as np
import pytest

from merchwatch.llm import padded_bpe


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def own(ranks_file):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=padded_bpe.SPLIT, mergeable_ranks=padded_bpe.read_ranks(ranks_file), special_tokens={})


def odd_texts() -> list:
    rng = random.Random(3)
    kinds = [
        lambda n: "".join(rng.choice("ab") for _ in range(n)),
        lambda n: rng.choice("aeñ日 =-") * n,
        lambda n: "".join(rng.choice(["the", "ing", "tion", "er"]) for _ in range(n)),
        lambda n: "".join(rng.choice(["'s", "'re", " ", "\n", "  ", "\t", "a1", "\x85", "　", "Ab", "՘", "꟎", "\U00011de1"]) for _ in range(n)),
        lambda n: "".join(chr(rng.choice([rng.randrange(32, 592), rng.randrange(0x3000, 0x9FFF), rng.randrange(0x1F300, 0x1F700)])) for _ in range(n)),
    ]
    texts = [kind(n) for kind in kinds for n in (1, 2, 7, 40, 300, 1500) for _ in range(4)]
    return [*texts, None, "", " ", texts[0], "<|endoftext|> a\x00b"]


def test_ids_are_tiktokens_own_and_decode_to_the_text(spark, own, ranks_file):
    texts = odd_texts()
    table = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, decoded string, kept int").repartition(3)
    rows = padded_bpe.encode_and_decode(table, ranks_file, ["doc_id", "decoded", "text", "kept"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.ids == own.encode_ordinary(texts[r.doc_id] or ""), repr(texts[r.doc_id][:40])
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
        assert (r.text, r.kept) == (texts[r.doc_id], r.doc_id)
    assert padded_bpe.encode_and_decode(table.where("false"), ranks_file).count() == 0


def test_texts_split_alike_in_portions(monkeypatch):
    splitter, text = padded_bpe.Splitter(), "It's  a\n\n long\ttext, 1 2 34 of   words " * 20
    whole = splitter.words(text)
    monkeypatch.setattr(padded_bpe, "GROUP", 7)
    parts = list(splitter.portions(text))
    assert len(parts) > 30 and "".join(parts) == text
    assert [w for p in parts for w in splitter.words(p)] == whole


def test_long_runs_are_joined_as_if_never_cut(own, ranks_file, monkeypatch):
    encoder, rng = padded_bpe.PaddedEncoder(padded_bpe.read_ranks(ranks_file)), random.Random(4)
    monkeypatch.setattr(padded_bpe, "ROW", 5)
    words = ["".join(rng.choice(["th", "e", "ing", "a", "ti", "on"]) for _ in range(n)) for n in (3, 9, 50, 400) for _ in range(25)]
    for word, ids in zip(words, encoder.words([w.encode() for w in words]), strict=True):
        assert ids.tolist() == own.encode_ordinary(word)
        assert encoder.decode(np.array(ids)).tobytes() == word.encode()
