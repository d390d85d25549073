"""Encoding, decoding and token files against the tokenizers library."""

import os

import numpy as np
import pytest

from carelake.llm import bpe, token_files

TEXTS = [
    "Hello's WORLD!!  12ab naïve\tx", "<|endoftext|>a<|startoftext|>", None, "", " \n ", "aaaaaaaaaaaa aaaa", "İSTANBUL ẞ é ΣΑΣ \x00 😀",
    "word " * 3000, "Hello's WORLD!!  12ab naïve\tx",
    "ȺB Ⱦa", "don'ts d'été I'LL''s 'r x'é 2½'d", "été\xa0中文 <b>😀<|endoftext|>é 'velo\n",
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return ids, [library.decode(i, skip_special_tokens=False) for i in ids]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "kept apart") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_encode_and_decode_like_the_library(spark, docs, tokenizer, expected):
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == expected[0]
    assert [r.decoded for r in rows] == expected[1]
    assert bpe.encode(docs.limit(0), tokenizer).count() == 0


def test_token_files_give_back_every_id(spark, scratch, docs, tokenizer, expected, monkeypatch):
    token_files.write_tokens(docs, f"{scratch}/ids", tokenizer, end_id=1)
    rows = token_files.read_tokens(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*ids, 1] for ids in expected[0]]
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) + 1 for ids in expected[0])])[:-1].tolist()
    one = token_files.read_tokens(spark, f"{scratch}/ids", only=[7]).collect()
    assert [(r.doc_id, r.start, r.ids) for r in one] == [(7, rows[7].start, rows[7].ids)]


@pytest.mark.parametrize("high", [2, 50, 40_000])
def test_grammar_expands_to_its_input(high):
    ids = np.random.default_rng(high).integers(0, high, 20_000)
    symbols, rules = token_files.compress(ids, 50_000)
    assert np.array_equal(token_files.expand(symbols, rules, 50_000), ids)
    assert len(symbols) < len(ids) or high > 2
