"""Token counts against the tokenizer's own library, over texts made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from optcost.llm.tokens import Splitter, count_tokens
from tests.llm.conftest import make


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    signs = ["a", "Z", "é", "ß", "漢", "字", "1", "٣", "½", "'", "'s", "'LL", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x85", "\u3000", ".", "#", "🙂", "𝒳", "\U000323b0", "\u0301"]
    mixed = ["".join(pick.choices(signs, k=pick.randint(1, 200))) for _ in range(300)]
    special = ["<|endoftext|>", "a <|endoftext|><|endoftext|> b", "<|endoftext|", "  <|endoftext|>  x"]
    return [None, "", " ", *mixed, *special, *special, "the same word " * 300]


@pytest.mark.parametrize("common", [0, 20, 500_000])
def test_counts_match_the_library(spark, path, texts, common):
    encode = Tokenizer.from_file(path).encode
    want = [(i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    docs = make(spark, texts)
    found = count_tokens(docs, path, common=common)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted(map(tuple, found.collect())) == want
    assert count_tokens(docs.where("doc_id < 0"), path).count() == 0


def test_repeated_rows_count_on_their_own(spark, odd_docs, path):
    assert count_tokens(odd_docs, path).count() == odd_docs.count()


def test_long_texts_are_split_between_words(path, monkeypatch):
    monkeypatch.setattr("optcost.llm.tokens._PART", 50)
    with open(path, encoding="utf-8") as file:
        splitter = Splitter(file.read())
    text = "Some  words,\n and   more of 'em's\x1c \x85 here. " * 20
    parts = list(splitter.split(text))
    assert len(parts) > 10
    assert [t for part in parts for t in part] == splitter.usual(text)
