"""Phrases against a plain count of all of them, on rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from ridgeline.llm import phrases
from ridgeline.llm.phrases import collocations

DOCS = "doc_id long, text string, lang string, words string, n int, phrase string, list int, a int"


def counted_phrases(docs, least, top):
    """The same result from dictionaries of all phrases."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(zip(*(words[i:] for i in range(size))))
    rows = []
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (q := p[i:j]) != p and a >= of[q]}
        found = []
        for p, a in often.items():
            if p not in covered:
                cuts = [(1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def made_up_documents(seed):
    chance = random.Random(seed)
    # Invented words, with a passage that repeats, odd white space and signs that end a piece.
    words = ["A", "b", "çé", "d-d", "E", "f\x1cg", "x" * 70, *(f"rare{i}" for i in range(200))]
    weights = [30, 20, 10, 10, 10, 5, 3, *[0.1] * 200]
    docs = [("en", "Once upon a time there was a made up passage. " * 3)] * 9
    for i in range(200):
        text = "".join(w + chance.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n"]) for w in chance.choices(words, weights, k=chance.randrange(60)))
        docs.append((chance.choice(["en", "en", "de", None, "und"]), text))
    return [*docs, ("en", None), ("fr", ""), (None, " . "), ("en", docs[20][1])]


@pytest.mark.parametrize("least, top", [(8, 2000), (3, 7)])
def test_phrases_equal_a_plain_count(spark, least, top):
    docs = made_up_documents(least)
    table = spark.createDataFrame([(i, text, lang, "clash", 0, "clash", 0, 0) for i, (lang, text) in enumerate(docs)], DOCS)
    found = sorted(map(tuple, collocations(table, least, top).collect()))
    assert found == counted_phrases(docs, least, top)
    assert len(found) > 10


def test_phrases_across_blocks_and_counts_across_flushes(spark, monkeypatch):
    docs = made_up_documents(1)
    batch = [(lang or "und", (text or "").encode()) for lang, text in docs]
    import pyarrow as pa

    from ridgeline.llm import common

    columns = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*batch)], ["lang", "text"])
    whole = [(lang, w[i : i + 5]) for lang, w in phrases.texts_by_language(columns, 4) for i in range(len(w) - 4)]
    monkeypatch.setattr(phrases, "word_blocks", lambda data, overlap: common.word_blocks(data, overlap, size=50))
    cut = [(lang, w[i : i + 5]) for lang, w in phrases.texts_by_language(columns, 4) for i in range(len(w) - 4)]
    assert cut == whole


def test_scores_beyond_64_bits_are_exact(spark):
    # The product of count, words and 1000 passes 64 bits from about ten million equal words on; here only its type is checked.
    row = spark.sql("select cast(1000 as decimal(4,0)) * cast(3000000000000 as decimal(19,0)) * cast(7000000000001 as decimal(19,0)) as above, cast(3000000000001 as decimal(19,0)) * cast(3000000000007 as decimal(19,0)) as below")
    assert row.selectExpr("above div below").first()[0] == 1000 * 3000000000000 * 7000000000001 // (3000000000001 * 3000000000007)


def test_nothing_frequent_and_no_rows(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")).count() == 0
