"""Token counts against the tokenizer itself, on texts made up for the tests."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeline.llm import token_counts as token_counts_module
from ridgeline.llm.token_counts import TokenCounter, symbols_after_merges, token_counts

ODD = [
    "", " ", "a  b", " a", "a ", "a \n b", "\n\n a", "it's  ok 's", "1 ٣ ½ x²", "é　a b", "tab\t x", "a \x1c b", "​ ᠎ x", "👩‍👩‍👧 ok", "ꭐ\u0870 \u0c5c1",
    "<|endoftext|>", "x <|endoftext|> y", "<|endoftext|><|endoftext|>\n", "a <|endoftext|", "aaaaaaaaaaaaaaaaaaaaa" * 50, "word " * 3000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both(vocabulary):
    from tokenizers import Tokenizer

    return TokenCounter(vocabulary), Tokenizer.from_file(vocabulary)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(both, text):
    counter, tokenizer = both
    assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("ab 'st\n.1é"), st.text("aehinorst ", min_size=20, max_size=200)))
def test_any_text(both, text):
    counter, tokenizer = both
    assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_lowest_rank_first_then_leftmost():
    assert symbols_after_merges([1, 2, 3], {(2, 3): (0, 4), (1, 2): (1, 5)}) == 2
    assert symbols_after_merges([1] * 5, {(1, 1): (0, 2), (2, 2): (1, 3)}) == 2
    assert symbols_after_merges([], {}) == 0


def test_long_texts_are_split_in_blocks(both, monkeypatch):
    counter, tokenizer = both
    monkeypatch.setattr(token_counts_module, "BLOCK", 40)
    for text in ["some words, it's  \n\n more   and 12 more. " * 20, "é " * 200, " " * 100, "一二 三 ௗ x " * 30]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_rows_of_a_table(spark, both, vocabulary):
    texts = [*ODD, None, "é", "é"]
    rows = [(i, text, 7, "clash") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, n_bytes string")
    found = {row.doc_id: (row.n_bytes, row.n_tokens) for row in token_counts(table, vocabulary).collect()}
    assert found == {i: (len((t or "").encode()), len(both[1].encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert token_counts(table.limit(0), vocabulary).count() == 0


def test_other_kinds_of_vocabulary_are_refused(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(os.path.join(os.path.dirname(vocabulary), "word_bpe_49k.json"))
