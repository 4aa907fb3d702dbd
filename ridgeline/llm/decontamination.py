"""Finding benchmark passages inside a corpus.

An item is contaminated text when one of its windows (13 consecutive words, or
the whole item if it is shorter) occurs in a document word for word. That is a
set containment join, and a window can only be contained where its rarest word
is: windows are indexed by the word that the fewest documents have, documents
look up only those words, the word's position in the window fixes where the
window would have to start and end, and the words there are compared exactly.

The index of a benchmark is sent to every task in blocks of a bounded number of
windows; a larger benchmark takes more passes over the corpus, and what the
passes find is combined per document.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased. Defined cases: a null or empty text has no words, is never hit and
never contaminated; items without words match nothing; repeated items count
once per id; repeated documents each get their own row; null item ids are left
out of the list of items. Other columns play no part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus, stored
from ridgeline.operators.layout import expand_counts

WINDOW_WORDS = 13

# A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20

# Windows in the index that every task holds.
WINDOWS_PER_PASS = 250_000

# Turns a text's UTF-8 bytes into lower-case words between spaces.
_TO_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def words_of(data: bytes | None) -> list[bytes]:
    """The comparable words of a text given as UTF-8."""
    return (data or b"").translate(_TO_WORDS).split()


def item_windows(benchmark: DataFrame, item_column: str, text_column: str, window: int) -> DataFrame:
    """``(words, items)``: every distinct window with the ids of the items that have it."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, found = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                for start in range(max(1, len(words) - window + 1) if words else 0):
                    items.append(item)
                    found.append(b" ".join(words[start : start + window]))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(found, pa.binary())], ["item", "words"])

    columns = benchmark.select(F.col(item_column).cast("string"), F.col(text_column).cast("binary"))
    windows = columns.mapInArrow(per_batch, "item string, words binary")
    return windows.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))


def document_frequency(docs: DataFrame, text_column: str, vocabulary: set[bytes]) -> DataFrame:
    """``(word, documents)``: how many documents have each word of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(shared.value.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "documents"]
        )

    texts = docs.select(F.col(text_column).cast("binary"))
    return texts.mapInArrow(per_task, "word binary, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))


class WindowIndex:
    """Windows by their rarest word: word -> {(place of the word, window length)},
    and the windows themselves -> items."""

    def __init__(self, windows: list[tuple[bytes, list[str]]], documents: dict[bytes, int]):
        self.places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        self.items: dict[bytes, list[str]] = {}
        for joined, items in windows:
            words = joined.split(b" ")
            rarest = min(range(len(words)), key=lambda i: (documents.get(words[i], 0), words[i]))
            self.places[words[rarest]].add((rarest, len(words)))
            self.items[joined] = items

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Where windows occur in ``words`` as (start, end), and the items they belong to."""
        spans, found = set(), set()
        if self.places.keys().isdisjoint(words):
            return [], found
        places = self.places
        for at in [i for i, word in enumerate(words) if word in places]:
            for before, length in places[words[at]]:
                start = at - before
                if start < 0 or start + length > len(words):
                    continue
                items = self.items.get(b" ".join(words[start : start + length]))
                if items is not None:
                    spans.add((start, start + length))
                    found.update(items)
        return sorted(spans), found


def _search(texts: DataFrame, index: WindowIndex) -> DataFrame:
    """One pass over ``texts(doc_id, text)``: ``(doc_id, key, n_words, spans,
    items)``; ``key`` tells apart different texts of one id."""
    shared = texts.sparkSession.sparkContext.broadcast(index)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, spans, items = [], [], []
            for text in batch.column(2):
                words = words_of(text.as_py())
                hits, found = shared.value.find(words)
                lengths.append(len(words))
                spans.append([{"start": start, "end": end} for start, end in hits])
                items.append(sorted(found))
            found_columns = [pa.array(lengths, pa.int64()), pa.array(spans, span), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *found_columns], ["doc_id", "key", "n_words", "spans", "items"]
            )

    kind = f"doc_id {id_type}, key long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    return texts.select("doc_id", F.xxhash64("text").alias("key"), "text").mapInArrow(per_batch, kind)


def _combined(found: DataFrame) -> DataFrame:
    """One row per document from the rows of all passes (column ``number``)."""
    each = found.groupBy("doc_id", "key", "number").agg(
        F.first("n_words").alias("n_words"),
        F.first("spans").alias("spans"),
        F.first("items").alias("items"),
        F.count(F.lit(1)).alias("copies"),
    )
    together = each.groupBy("doc_id", "key").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.first("copies").alias("copies"),
    )
    return expand_counts(together, "copies", "copy")


def covered(spans: F.Column) -> F.Column:
    """How many words sorted ``spans`` of (start, end) cover, each counted once."""
    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(state: F.Column, span: F.Column) -> F.Column:
        new = F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(span["start"], state["end"]))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), (state["words"] + new).alias("words"))

    return F.aggregate(spans, nothing, add, lambda state: state["words"])


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated)`` for every document.

    ``n_hit`` counts the words inside any window that occurs, ``items`` holds
    the ids (as strings, sorted) of the items with such windows.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    windows = stored(item_windows(benchmark, item_column, item_text_column, window), "benchmark-windows")
    passes = max(1, -(-windows.count() // windows_per_pass))
    results = []
    for number in range(passes):
        block = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == number).collect()
        rows = [(bytes(row["words"]), row["items"]) for row in block]
        vocabulary = {word for joined, _ in rows for word in joined.split(b" ")}
        counts = document_frequency(texts, "text", vocabulary).collect()
        documents = {bytes(row["word"]): row["documents"] for row in counts}
        results.append(_search(texts, WindowIndex(rows, documents)))
    found = results[0]
    if passes > 1:
        for number, more in enumerate(results):
            numbered = more.withColumn("number", F.lit(number))
            found = found.unionByName(numbered) if number else numbered
        found = _combined(found)
    n_hit = covered(F.col("spans"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))
    )


def run_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark``, with a digest of the items found."""
    matches = benchmark_matches(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
