"""Deduplication operators against brute force, on texts made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
import xxhash

from ridgeline.llm.common import BLOCK_BYTES
from ridgeline.llm.components import connected_components
from ridgeline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ridgeline.llm.paragraph_dedup import content_hash, shared_paragraphs, similar_contents, word_hashes
from ridgeline.llm.simhash_dedup import near_duplicates, simhash, with_neighbours
from ridgeline.llm.substring_dedup import remove_repeats, repeated_spans, trie_groups

SCHEMA = "doc_id long, text string, digest string, row int"
STORY = "The quick brown fox jumps over the lazy dog, again and again, until the very end of this invented story. "


def made_documents():
    random.seed(7)
    words = [f"w{i}" for i in range(400)]
    prose = [" ".join(random.choices(words, k=60)) for _ in range(12)]
    near = [text.replace("w1 ", "other ", 1) for text in prose[:4]]
    texts = [*prose, *near, *prose[:3], None, "", " \n", "one", "One", "a" * 400, "b" + "a" * 300, STORY * 3, "x " + STORY + "y"]
    return [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, prose[0], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA)


@pytest.mark.parametrize("least", [64, 2])  # 2: frequent texts take the broadcast
def test_exact_duplicates(spark, docs, least):
    groups = defaultdict(list)
    for doc_id, text, *_ in made_documents():
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    found = exact_duplicates(docs, least=least, counters=1000).collect()
    assert sum(row.kept for row in found) == len(groups)
    expected = {hashlib.sha256(text.encode()).hexdigest(): (max(ids), len(ids)) for text, ids in groups.items()}
    for row in found:
        keep_id = -1 if row.keep_id is None else row.keep_id
        assert expected[row.text_sha256] == (keep_id, row.group_size)
        assert not row.kept or row.doc_id == row.keep_id
    kept = drop_exact_duplicates(docs, least=least, counters=1000)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "same")] * 5 + [(2, "other")], "doc_id long, text string")
    assert exact_duplicates(rows).where("kept").count() == 2
    assert drop_exact_duplicates(rows, least=2).count() == 2


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [2, 3])
def test_near_duplicates(docs, distance):
    prints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in made_documents()]
    group = {value: value for _, value in prints}
    for _ in group:  # enough rounds for any chain
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= distance:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = defaultdict(set)
    for doc_id, value in prints:
        if doc_id is not None:
            lowest[group[value]].add(doc_id)
    expected = sorted((-1 if i is None else i, f"{v:016x}", min(lowest[group[v]])) for i, v in prints)
    found = near_duplicates(docs, distance=distance).collect()
    assert sorted((-1 if r[0] is None else r[0], r[1], r[2]) for r in found) == expected


@pytest.mark.parametrize("distance", [1, 2])
def test_only_fingerprints_with_neighbours_are_compared(spark, distance):
    random.seed(7)
    masks = [sum(1 << bit for bit in bits) for bits in itertools.combinations(range(64), distance)]
    near = {value ^ flipped for mask in masks for value in [random.getrandbits(64)] for flipped in (0, mask)}
    alone = {random.getrandbits(64) for _ in range(1000)}
    rows = [(value - (1 << 64) if value >> 63 else value,) for value in near | alone]
    found = with_neighbours(spark.createDataFrame(rows, "fingerprint long"), distance).collect()
    assert sorted(row.fingerprint % (1 << 64) for row in found) == sorted(near)


@pytest.mark.parametrize("after", ["", " b", " b c", " b c d e f", " \n"])
def test_fingerprint_of_a_text_whose_first_word_fills_a_block(after):
    text = "a" * (BLOCK_BYTES + 5) + after
    assert simhash(text.encode()) == fingerprint(text)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (200, 200)], "x long, y long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 200: 200}


def brute_removal(rows, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            if string in seen:
                covered[start : start + length] = b"\1" * length
            seen.add(string)
        out[doc_id] = bytes(byte for byte, gone in zip(data, covered) if not gone)
    return out


def test_removed_strings(spark):
    rows = [(i, text) for i, text, *_ in made_documents() if i is not None]
    rows += [(None, "Without an id. " + STORY * 2), (5000, STORY + "Without an id. " + STORY)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: bytes(row.kept) for row in found} == brute_removal(rows)


def test_strings_with_very_frequent_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "__defaults__", (50, 2))
    rows = [(i, f"{i} before " + STORY * (1 + i % 2) + f"after {i}") for i in range(12)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: bytes(row.kept) for row in found} == brute_removal(rows)


def test_trie_orders_and_groups():
    random.seed(1)
    strings = [bytes(random.choices(b"ab", k=6)) for _ in range(200)]
    groups = trie_groups(strings)
    assert [strings[group[0]] for group in groups] == sorted(set(strings))
    assert all(len({strings[i] for i in group}) == 1 for group in groups)
    assert sorted(i for group in groups for i in group) == list(range(200))


def test_shared_passages_are_found(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(5000)]
    rows, planted = [], set()
    for _ in range(100):
        passage = random.choices(words, k=random.randint(51, 90))
        for _ in range(2):
            planted.add(len(rows))
            around = [random.choices(words, k=random.randint(5, 100)) for _ in range(2)]
            rows.append((len(rows), " ".join([*around[0], *passage, *around[1]])))
    rows += [(i, " ".join(random.choices(words, k=200))) for i in range(1000, 1100)]
    rows += [(None, None), (2000, ""), (2001, "x " * 300), (2001, "x " * 300)]
    found = shared_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = {row.doc_id for row in found}
    assert len(named & planted) >= 0.95 * len(planted)
    assert not any(1000 <= doc_id < 1100 for doc_id in named)
    assert all(row.removed == ((row.doc_id, row.start_word) != (row.first_doc_id, row.first_start_word)) for row in found)


def test_band_members_meet_their_neighbour(spark):
    """Two similar texts of one id share a band with an unlike text that comes first."""
    words = [f"w{i}" for i in range(80)]
    texts = [(1, " ".join(words[40:])), (2, " ".join(words[:40])), (2, " ".join([*words[:39], "other"]))]
    contents = [content_hash(word_hashes(text.encode())) for _, text in texts]
    signed = [value - (1 << 64) if value >> 63 else value for value in contents]
    rows = [(content, (doc_id, 0, 40), [1, 5 + n]) for n, (content, (doc_id, _)) in enumerate(zip(signed, texts))]
    kind = "content long, first struct<doc_id:long,start:int,n_words:int>, bands array<long>"
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("doc_id", "cast(text as binary) text")
    links = similar_contents(documents, spark.createDataFrame(rows, kind)).collect()
    assert [{*link} for link in links] == [{*signed[1:]}]


def test_all_similar_members_of_a_band_are_linked(spark):
    """Two similar pairs alternate in the order of their band, after an unlike text."""
    words = [f"w{i}" for i in range(300)]
    texts = [words[200:], words[:80], words[100:180], [*words[:79], "other"], [*words[100:179], "other"]]
    contents = [content_hash(word_hashes(" ".join(text).encode())) for text in texts]
    signed = [value - (1 << 64) if value >> 63 else value for value in contents]
    rows = [(content, (n, 0, len(texts[n])), [1, 5 + n]) for n, content in enumerate(signed)]
    documents = spark.createDataFrame([(n, " ".join(text).encode()) for n, text in enumerate(texts)], "doc_id long, text binary")
    kind = "content long, first struct<doc_id:long,start:int,n_words:int>, bands array<long>"
    links = similar_contents(documents, spark.createDataFrame(rows, kind)).collect()
    assert {frozenset(link) for link in links} == {frozenset(signed[1::2]), frozenset(signed[2::2])}


def test_similar_members_far_apart_in_a_band_are_linked(spark):
    """Between the two texts of each pair stand 29 texts that are unlike both."""
    random.seed(9)
    firsts = [random.choices([f"w{i}" for i in range(5000)], k=random.randint(60, 90)) for _ in range(30)]
    texts = [*firsts, *([*text[:-1], "other"] for text in firsts)]
    contents = [content_hash(word_hashes(" ".join(text).encode())) for text in texts]
    signed = [value - (1 << 64) if value >> 63 else value for value in contents]
    rows = [(content, (n, 0, len(texts[n])), [1, 5 + n]) for n, content in enumerate(signed)]
    documents = spark.createDataFrame([(n, " ".join(text).encode()) for n, text in enumerate(texts)], "doc_id long, text binary")
    kind = "content long, first struct<doc_id:long,start:int,n_words:int>, bands array<long>"
    links = similar_contents(documents, spark.createDataFrame(rows, kind)).collect()
    assert {frozenset(link) for link in links} == {frozenset(signed[n::30]) for n in range(30)}


def test_changed_words_short_texts_and_ends_are_found(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for n in range(200):  # one changed word in the middle of 60
        text = random.choices(words, k=60)
        rows += [(2 * n, " ".join(text)), (2 * n + 1, " ".join([*text[:30], "changed", *text[31:]]))]
    rows += [(1000, "Two words"), (1001, "two  words")]
    start, end = (" ".join(random.choices(words, k=60)) for _ in range(2))
    rows += [(1002 + n, " ".join([start, *random.choices(words, k=100), end])) for n in range(2)]
    found = shared_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {row.doc_id for row in found if row.start_word == 0 and row.n_words == 60 and row.removed}
    assert len(whole) >= 0.97 * 200
    assert [row.removed for row in sorted(found) if row.doc_id in (1000, 1001)] == [False, True]
    copy = [row for row in found if row.doc_id == 1003]
    assert min(row.start_word for row in copy) == 0 and max(row.start_word + row.n_words for row in copy) == 220


def test_stock_phrases_are_no_passages_and_texts_without_ids_count(spark):
    random.seed(6)
    words = [f"w{i}" for i in range(5000)]
    phrase, passage = random.choices(words, k=20), random.choices(words, k=70)
    rows = [(i, " ".join([*random.choices(words, k=90), *phrase, *random.choices(words, k=90)])) for i in range(50)]
    rows += [(i, " ".join([*phrase, *random.choices(words, k=90), *phrase])) for i in range(50, 100)]
    rows += [(i, " ".join([*random.choices(words, k=90), *passage])) for i in (None, None, 200)]
    found = shared_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id for row in found} == {None, 200} and {row.first_doc_id for row in found} == {None}
    assert sum(row.removed for row in found) >= 2


def test_components_equal_those_of_all_pairs(spark):
    """Large families of near copies, some of them unlike their first member."""
    random.seed(8)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(4):
        base = random.choices(words, k=80)
        for _ in range(80):
            copy = list(base)
            for place in random.sample(range(80), random.randint(1, 3)):
                copy[place] = random.choice(words)
            texts.append(copy)
            if random.random() < 0.2:
                base = copy  # the family drifts away
    sets = [{tuple(text[i : i + 5]) for i in range(76)} for text in texts]
    group = list(range(len(texts)))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    for _ in range(30):
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    expected = {i: group[i] for i in range(len(texts)) if group[i] != i}
    found = shared_paragraphs(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {row.doc_id: row.first_doc_id for row in found.where("removed AND start_word = 0 AND n_words = 80").collect()}
    assert sum(got.get(i) == first for i, first in expected.items()) >= 0.95 * len(expected)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (exact_duplicates, drop_exact_duplicates, near_duplicates, remove_repeats, shared_paragraphs):
        assert operator(none).count() == 0
