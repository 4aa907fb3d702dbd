"""Filtering, formatting, sharding and packing, on rows made up for the tests."""

import array
import os
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import sharding
from ridgeline.llm.chat import chat_windows, escaped, read_targets, read_turns, unescaped, window_digests
from ridgeline.llm.decontamination import benchmark_matches
from ridgeline.llm.packing import WordEncoder, best_fit, pack_documents
from ridgeline.llm.sharding import shard_documents
from ridgeline.llm.toxicity import CharacterModel, Reader, character_counts, toxicity
from ridgeline.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, key string, size int"


def rows_of(texts):
    return [(i, text, "clash", 0) for i, text in enumerate(texts)]


# Made-up conversations; some texts hold control marks on purpose.
TURNS = [
    (1, 0, "system", "Be <|im_end|>\nbrief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\|im_start|> a\n"),
    (1, 3, "user", "b " * 120), (1, 4, "assistant", "c " * 90), (1, 5, "user", "d"), (1, 6, "assistant", ""),
    (2, 0, "user", None), (2, 1, None, "no role"), (2, 1, None, "no role"), (3, 5, "assistant", "alone " * 300), (3, None, "tool\nx", "é"),
]


@pytest.mark.parametrize("budget, history", [(2048, 512), (150, 40), (60, 30)])
def test_chat_windows_hold_every_turn_once(spark, budget, history):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    windows = chat_windows(turns, budget=budget, history=history)
    read = windows.select("*", read_turns(windows.text).alias("turns"), read_targets(windows.text, windows.loss_spans).alias("targets"))
    said, learned = defaultdict(list), defaultdict(list)
    for row in read.orderBy("conv_id", "chunk", "window").collect():
        said[row.conv_id] += [(turn.role, turn.text) for turn in row.turns[row.n_context :]]
        learned[row.conv_id] += row.targets
    for conversation in (1, 2, 3):
        own = sorted((t for t in TURNS if t[0] == conversation), key=lambda t: -1 if t[1] is None else t[1])
        assert said[conversation] == [(role or "", text or "") for _, _, role, text in own]
        assert learned[conversation] == [text or "" for _, _, role, text in own if role == "assistant"]
    digests = {row.conv_id: row.n_turns for row in window_digests(windows).collect()}
    assert digests == {1: 7, 2: 3, 3: 2}


def test_chat_windows_keep_to_their_budget(spark):
    # Made-up conversations: turns of x letters, each a token of its own here.
    draw, budget, marks = random.Random(5), 200, 5
    sizes = [1, 5, 20, 40, 90, 150, 190, 240]
    turns = []
    for conversation in range(60):
        turns.append((conversation, 0, "system", "s" * [3, 60, 94, 100, 150, 300][conversation % 6]))
        turns += [(conversation, n, ["assistant", "user"][n % 2], "x" * draw.choice(sizes)) for n in range(1, 30)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows(frame, tokens=F.length("text"), budget=budget, history=50)
    said, with_context, with_system = defaultdict(list), 0, 0
    for row in windows.select("*", read_turns(windows.text).alias("turns")).orderBy("conv_id", "chunk", "window").collect():
        said[row.conv_id] += [(turn.role, turn.text) for turn in row.turns[row.n_context :]]
        used = sum(len(turn.text) + marks for turn in row.turns)
        assert used <= budget or len(row.turns) == 1
        # The system turn is missing only where it is long or has no room.
        system = len(turns[row.conv_id * 30][3]) + marks
        has_system = row.turns[0].role == "system"
        assert has_system or system > budget // 2 or used + system > budget
        with_system += has_system and row.n_context > 0
        with_context += row.n_context > has_system
    assert said == {c: [(role, text) for n, _, role, text in turns if n == c] for c in range(60)}
    assert with_context > 50 and with_system > 50


@pytest.mark.parametrize("mark", ["<|reserved_special_token_0|>", "<start_of_turn>", "<｜User｜>", "<eos>", "<\\\\|im_end|>"])
def test_marks_are_escaped_reversibly(spark, mark):
    text = f"a {mark} b"
    row = spark.range(1).select(escaped(F.lit(text)).alias("safe"), unescaped(escaped(F.lit(text))).alias("back")).first()
    assert mark not in row.safe and row.back == text


def test_chat_uses_no_python(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    plan = window_digests(chat_windows(turns))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("copies", [0, 400])  # 400: one text holds more than a shard
def test_shards_are_even(spark, copies):
    texts = [f"text {i} " * (i % 17 + 1) for i in range(2000)] + ["again " * 60] * copies + [None, ""]
    found = shard_documents(spark.createDataFrame(rows_of(texts), DOCS), shards=4).collect()
    assert len(found) == len(texts)
    shards = defaultdict(list)
    for row in found:
        assert row["size"] == len((texts[row.doc_id] or "").encode()) + 1
        assert row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode())
        shards[row.shard].append(row)
    sizes = [sum(row["size"] for row in rows) for rows in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 2 * max(row["size"] for row in found)
    assert all(sorted(row.slot for row in rows) == list(range(len(rows))) for rows in shards.values())


@pytest.mark.parametrize("rows_per_range", [sharding.ROWS_PER_RANGE, 5])  # 5: more ranges than the shards alone ask for
def test_copies_share_a_shard(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", rows_per_range)
    texts = [f"text {i % 700} " * (i % 7 + 1) for i in range(2100)] + ["often " * 5] * 150 + [None, "", None]
    found = shard_documents(spark.createDataFrame(rows_of(texts), DOCS), shards=4).collect()
    shards = defaultdict(set)
    for row in found:
        shards[texts[row.doc_id] or ""].add(row.shard)
    assert len(found) == len(texts) and all(len(places) == 1 for places in shards.values())


def test_ids_match_the_tokenizer_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = WordEncoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    odd = ["a  b", " a", "a ", "a \n b", " ", "", "\n\n a", "it's  ok 's", "x <|endoftext|> y", "<|endoftext|><|endoftext|>\n", "a <|endoftext|", "1 ٣ ½ x²", "é　a b", "tab\t x", "a \x1c b"]
    texts = [*odd, None, "word " * 3000, *(f"some text {i} " * (i % 90) for i in range(300))]
    for text in texts:
        assert array.array("I", encoder.encode(text or "")).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    found = pack_documents(spark.createDataFrame(rows_of(texts), DOCS)).collect()
    sequences, total = defaultdict(list), 0
    for row in found:
        ids = array.array("I", encoder.encode(texts[row.doc_id] or "")).tolist() + [2]
        piece = array.array("I", ids[row.start : row.start + row.length])
        assert len(piece) == row.length and zlib.crc32(piece.tobytes()) == row.ids_crc32
        sequences[row.sequence_id].append((row.offset, row.length))
        total += row.length
    assert total == sum(len(encoder.encode(text or "")) // 4 + 1 for text in texts)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= total / 1024 * 1.05 + 1


def test_best_fit_takes_the_fullest_bin():
    assert best_fit([5, 7, 3, 5], 10) == [[1, 2], [0, 3]]


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), (None, "bad.org/"), ("allow", None)]
URLS = [
    ("http://a.example.net/en/1?x=/de/", "example.net/en/", "allow"), ("https://EXAMPLE.net/fr/", "net/", "block"),
    ("https://notexample.net/en/", "net/", "block"), ("http://x.example.com/de/a#b", "example.com/de/", "block"),
    ("http://example.com/en/", None, "allow"), ("http://bad.org/fr/", "bad.org/", "block"), ("http://very.bad.org", None, "allow"),
    (None, None, "allow"), ("no scheme/net/", None, "allow"), ("http://", None, "allow"), ("http://net/", "net/", "block"),
]


@pytest.mark.parametrize("ranges", [1, 7])
def test_url_rules(spark, ranges):
    pages = spark.createDataFrame([(i, url, "clash") for i, (url, _, _) in enumerate(URLS * 40)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    found = {row.page_id: (row.rule, row.verdict) for row in judge_urls(pages, rules, ranges=ranges).collect()}
    assert found == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(URLS * 40)}
    assert {row.verdict for row in judge_urls(pages, rules.limit(0), ranges=ranges, default="block").collect()} == {"block"}


def plain_judgement(host, path, rules):
    """Rule and verdict of a URL by trying every rule."""
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        if (not name or host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fits.append((len(rule), len(name), verdict == "block", rule, verdict))
    return max(fits)[3:] if fits else (None, "allow")


@pytest.mark.parametrize("ranges", [1, 5])
def test_url_rules_against_every_rule(spark, ranges):
    draw = random.Random(ranges)
    labels, folders = ["a", "b", "a-b", "ab"], ["x", "y", "xy", "é"]

    def host(least):
        return ".".join(draw.choices(labels, k=draw.randint(least, 3)))

    def path():
        return "".join("/" + folder for folder in draw.choices(folders, k=draw.randint(0, 3)))

    rules = [(draw.choice(["block", "allow"]), host(0) + path()) for _ in range(250)]
    urls = [(host(1), path()) for _ in range(1500)]
    pages = spark.createDataFrame([(i, f"http://{name}{rest}?q") for i, (name, rest) in enumerate(urls)], "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "verdict string, rule string"), ranges=ranges).collect()
    assert len(found) == len(urls)
    assert all((row.rule, row.verdict) == plain_judgement(*urls[row.page_id], rules) for row in found)


@pytest.mark.parametrize("windows_per_pass", [1000, 3])  # 3: several passes over the documents
def test_benchmark_passages(spark, windows_per_pass):
    item = " ".join(f"word{i}" for i in range(15))
    texts = ["x " * 40 + item.upper() + " y", item.replace("word7", "other"), "Short Item!", None, "", "short", ("z " * 600) + item, "a short item"]
    docs = spark.createDataFrame([*rows_of(texts), (0, texts[0], None, None)], DOCS)
    benchmark = spark.createDataFrame([(5, item), (40, item), (6, "short item"), (7, None), (8, " ")], "item_id long, text string")
    found = benchmark_matches(docs, benchmark, windows_per_pass=windows_per_pass).collect()
    got = sorted((row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated) for row in found)
    assert got == [
        (0, 56, 15, ("40", "5"), True), (0, 56, 15, ("40", "5"), True), (1, 15, 0, (), False), (2, 2, 2, ("6",), True), (3, 0, 0, (), False),
        (4, 0, 0, (), False), (5, 1, 0, (), False), (6, 615, 15, ("40", "5"), False), (7, 3, 2, ("6",), True),
    ]


def test_disguised_insults_are_scored(spark):
    # Mild made-up insults; ordinary sentences of the same kind are harmless.
    plain = [f"the weather in town {i} was fine and people went home to eat dinner number{i}" for i in range(900)]
    texts = [text + " idiot" * (i % 5 == 0) for i, text in enumerate(plain)]
    texts += [f"{plain[3]} what an {word}" for word in ("1d10t", "idiooot", "i d i o t")] + [None, "", plain[4]]
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity(docs, labels).collect()}
    held_out = [i for i in range(900) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in held_out)
    assert all(scores[i] >= 0.7 for i in (900, 901, 902)) and all(scores[i] < 0.7 for i in (903, 904, 905))
    assert {row.score for row in toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert CharacterModel(character_counts(docs)).restore("1d10t") == "idiot"


def test_spaced_and_doubled_words_are_read(spark):
    # Mild made-up insults.
    texts = ["what a moron he is", "such an idiot", "a good letter and a small book"] * 50
    reader = Reader(CharacterModel(character_counts(spark.createDataFrame(rows_of(texts), DOCS))))
    assert "moron" in reader.words("what a m o r o n")
    assert "idiot" in reader.words("he is, i-d-i-o-t, late") and "idiot" in reader.words("(i d i o t)")
    assert "idiot" in reader.words("an idioot") and "good" in reader.words("a good book")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rules = spark.createDataFrame([], "verdict string, rule string")
    results = [shard_documents(docs), pack_documents(docs), toxicity(docs, labels), benchmark_matches(docs, benchmark)]
    assert all(result.count() == 0 for result in [*results, judge_urls(pages, rules), chat_windows(turns)])
