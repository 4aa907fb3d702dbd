"""Mining phrases whose words occur together more often than by chance.

The corpus of a language is a weighted graph: phrases are its nodes, and an edge
leads from a phrase to the one that begins a word later and overlaps it. Every
place in a text contributes one edge, the longest phrase that begins there: five
words, or fewer where the piece of text ends. All shorter counts follow from
these weights, since a phrase occurs as often as longer ones leave it, plus the
times a piece ends with it. A phrase whose whole flow goes into one longer phrase
lies on a path without branches; such paths are compacted to their longest phrase.

Most edges of a corpus are unique, while only frequent phrases are wanted. A
frequent phrase consists of frequent words, pairs and triples, so the texts are
read for words first, for pairs of those next, then for triples, and for edges
last; where a run of words is not frequent, an edge ends as at the end of a piece.
These runs are told by bit tables of fixed size, which let through some rare ones.
That costs time only: all counts come from the words themselves.

Defined cases: a null text is empty, a null language is ``und``. Letters A-Z are
lower-cased. Repeated rows count each. An empty table, or one without frequent
phrases, gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.common import BLOCK_BYTES, BitTable, read_corpus, stored, table_places, word_blocks
from ridgeline.operators.joins import join_small

PHRASE_WORDS = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000

# Different strings, or numbers, that one task counts before it hands them on.
COUNTED_AT_ONCE, NUMBERS_AT_ONCE = 200_000, 2_000_000

# Hashes of words that one Python worker remembers, for words of at most so many bytes.
CACHED_WORDS, CACHED_LENGTH = 200_000, 64

# Characters that end a piece of text all become the first of them.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_END = _ENDS[:1]
_MARKED = bytes.maketrans(_ENDS, _END * len(_ENDS))

_MIX = np.uint64(0x9E3779B185EBCA87)


class WordHashes(dict):
    """64-bit hashes of words; the end of a piece is 0."""

    def __missing__(self, word: bytes) -> int:
        value = 0 if word == _END else xxhash.xxh3_64_intdigest(word) | 1
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


def texts_by_language(batch: pa.RecordBatch, overlap: int) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a batch ``(lang, text)`` by language, ends of pieces among
    them, in lists of bounded length.

    At least ``overlap`` ends follow every text, and a list that goes on with the
    texts of the one before repeats its last ``overlap`` words."""
    ends = _END * (overlap + 1)

    def split(lang: str, several: list[bytes]) -> Iterator[tuple[str, list[bytes]]]:
        data = (ends.join(several) + ends).lower().translate(_MARKED).replace(_END, b" " + _END + b" ")
        for words in word_blocks(data, overlap):
            yield lang, words

    texts: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        texts.setdefault(lang, []).append(text.as_py())
        sizes[lang] += len(texts[lang][-1])
        if sizes[lang] >= BLOCK_BYTES:
            sizes[lang] = 0
            yield from split(lang, texts.pop(lang))
    for lang, several in texts.items():
        yield from split(lang, several)


def _counted(texts: DataFrame, overlap: int, keys: Callable[[str, list[bytes]], Iterator[bytes]]) -> DataFrame:
    """``(lang, words, n)``: how often ``keys`` names each string in ``texts(lang, text)``."""

    def listed(by_lang: dict[str, Counter]) -> pa.RecordBatch:
        langs = pa.array([lang for lang, counts in by_lang.items() for _ in counts], pa.string())
        words = pa.array([word for counts in by_lang.values() for word in counts], pa.binary()).cast(pa.string())
        numbers = pa.array([n for counts in by_lang.values() for n in counts.values()], pa.int64())
        return pa.RecordBatch.from_arrays([langs, words, numbers], ["lang", "words", "n"])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, Counter] = {}
        for batch in batches:
            for lang, words in texts_by_language(batch, overlap):
                by_lang.setdefault(lang, Counter()).update(keys(lang, words))
                if sum(map(len, by_lang.values())) >= COUNTED_AT_ONCE:
                    yield listed(by_lang)
                    by_lang = {}
        yield listed(by_lang)

    counts = texts.mapInArrow(per_task, "lang string, words string, n long")
    return counts.groupBy("lang", "words").agg(F.sum("n").alias("n"))


def language_hash(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (first >> np.uint64(31))) * _MIX + second


def _frequent_words(counts: DataFrame, least: int) -> BitTable:
    """The table of the words of ``counts(lang, words, n)`` that occur often enough."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            words = np.fromiter((hashes[word.encode()] for word in batch.column(1).to_pylist()), np.uint64, len(batch))
            langs = np.fromiter(map(language_hash, batch.column(0).to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(table_places(words ^ langs))], ["place"])

    return BitTable(counts.where(F.col("n") >= least).select("lang", "words").mapInArrow(per_batch, "place long"))


def frequent_runs(own: np.ndarray, lang: str, tables: Sequence[BitTable]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For words given by their hashes, which of them, which pairs, which triples and
    so on may be frequent, one array for each of ``tables`` and one flag for each
    place; and the hashes of the longest of these runs."""
    runs, of_lang = own, language_hash(lang)
    often = [(own != 0) & tables[0].holds(own ^ of_lang)]
    for size, table in enumerate(tables[1:], 2):
        runs = pair_hashes(runs[:-1], own[size - 1 :])
        often.append(often[-1][:-1] & often[-1][1:] & table.holds(runs ^ of_lang))
    return runs, often


def _longer_runs(texts: DataFrame, tables: Sequence[BitTable], least: int) -> BitTable:
    """The table of runs with one word more than the last of ``tables`` knows that
    occur often enough. Both runs inside such a run are frequent themselves."""
    size = len(tables) + 1

    def listed(found: list[np.ndarray]) -> pa.RecordBatch:
        runs, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts.astype(np.int64))], ["run", "n"])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found, held = WordHashes(), [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for lang, several in texts_by_language(batch, size - 1):
                own = np.fromiter(map(hashes.__getitem__, several), np.uint64, len(several))
                runs, often = frequent_runs(own, lang, tables)
                both = often[-1][:-1] & often[-1][1:]
                found.append(pair_hashes(runs[:-1][both], own[size - 1 :][both]) ^ language_hash(lang))
                held += len(found[-1])
                if held >= NUMBERS_AT_ONCE:
                    yield listed(found)
                    found, held = [np.zeros(0, np.uint64)], 0
        yield listed(found)

    counts = texts.mapInArrow(per_task, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return BitTable.of(counts.where(F.col("n") >= least).select("run"))


def phrase_edges(texts: DataFrame, tables: Sequence[BitTable]) -> DataFrame:
    """``(lang, words, n)``: the edges of the graph with their weights, that is the
    longest phrase that begins at each place, if it has two words at least.
    ``tables`` tell frequent words, pairs and triples."""
    hashes = WordHashes()

    def longest(lang: str, several: list[bytes]) -> Iterator[bytes]:
        own = np.fromiter(map(hashes.__getitem__, several), np.uint64, len(several))
        _, (_, pairs, triples) = frequent_runs(own, lang, tables)
        places = max(len(several) - PHRASE_WORDS + 1, 0)
        length = np.ones(places, dtype=np.int64)
        for step in reversed(range(PHRASE_WORDS - 2)):
            length = 1 + length * triples[step : step + places]
        length = 1 + length * pairs[:places]
        begins = np.flatnonzero(length > 1)
        return (b" ".join(several[at : at + n]) for at, n in zip(begins.tolist(), length[begins].tolist()))

    return _counted(texts, PHRASE_WORDS - 1, longest)


def _part(first: int | F.Column, length: int | F.Column) -> F.Column:
    """Some words of the array column ``list``, as one string."""
    return F.array_join(F.slice("list", first, length), " ")


def phrase_counts(edges: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, phrase, a)`` of phrases of two words and more that occur ``least``
    times: the weights of all edges that begin with a phrase."""
    split = edges.withColumn("list", F.split("words", " "))
    nodes = split.select("lang", "n", F.explode(F.transform(F.sequence(F.lit(2), F.size("list")), lambda k: _part(1, k))).alias("phrase"))
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANGUAGE, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts
    do, ``n`` the number of words. The phrase is cut where ``1000 * a * n / (l * r)``
    is smallest, and phrases with the largest such scores come first.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
    )
    words = stored(_counted(texts, 0, lambda lang, several: (word for word in several if word != _END)), "word-counts")
    tables = [_frequent_words(words, least)]
    for _ in ("pairs", "triples"):
        tables.append(_longer_runs(texts, tables, least))
    phrases = stored(phrase_counts(phrase_edges(texts, tables), least), "phrases")

    # Paths without branches: the longer phrase occurs as often as the one inside it.
    split = phrases.withColumn("list", F.split("phrase", " "))
    size = F.size("list")
    inside = F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("phrase")
    inner = split.where(size > 2).select("lang", inside, "a").distinct()
    longest = split.join(inner, ["lang", "phrase", "a"], "left_anti")

    cut = F.explode(F.sequence(F.lit(1), F.size("list") - 1)).alias("k")
    cuts = longest.select("lang", "phrase", "a", "list", cut).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.size("list")).alias("rest")
    )
    frequent = words.where(F.col("n") >= least).select("lang", F.col("words").alias("phrase"), F.col("n").alias("a"))
    counts = stored(frequent.unionByName(phrases), "part-counts")
    cuts = join_small(cuts, counts.toDF("lang", "first", "l"), ["lang", "first"])
    cuts = join_small(cuts, counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    # One row for each language; the products may exceed 64 bits.
    scored = join_small(cuts, totals, ["lang"]).withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"])
    scored = scored.withColumn("below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language in ``documents`` that stand out most."""
    return collocations(read_corpus(spark, tables_dir))
