"""Toxicity scores that see through disguised words.

Writers hide abuse by swapping letters for look-alikes (``1d10t``), repeating
them (``idiooot``) or spacing them out (``i d i o t``). This is treated as a
noisy channel: each visible character of a suspicious token could stand for a
few letters, or for none if it repeats the one before it, and a Viterbi search
picks the spelling that a character model of the whole corpus finds likeliest.
In spaced-out text the search also decides where words begin. Words with a doubled
letter are often spelled right, so they are read both as they stand and restored.

The restored text is scored by its words. A word is judged by itself and by its
first characters, since insults share stems: for each such string, labelled
documents tell how much more often toxic documents have it. A document's
evidence is that of its strongest words, and a logistic regression, fitted on
labelled documents that the strings were not learned from, turns it into a
probability.

Defined cases: a null, empty or blank text has no evidence and scores as such.
Ids that occur twice in the labels are toxic if any label says so; null labels
are ignored. With labels of one kind only, all scores are 1 if that is toxic and 0
otherwise; without labels they are 0. Scores depend on the text alone.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus, stored

TOXIC_SCORE = 0.7

# Labelled documents are learned from unless crc32 of their id, modulo FOLDS, is HELD_OUT.
FOLDS, HELD_OUT = 3, 1

# Most labelled documents that the word evidence and the regression are fitted on.
LABELLED_ROWS = 20_000

# Lengths of the word beginnings that can be stems, and of the character model's sequences.
STEM_CHARS = (4, 5, 6, 7, 8)
MODEL_CHARS = 4

# Strings say nothing that fewer toxic documents have, or that are not clearly
# more frequent in them (log ratio). At most STRINGS are kept.
LEAST_DOCUMENTS = 3
LEAST_EVIDENCE = 1.0
STRINGS = 200_000

# How many of a text's strongest words its score depends on.
WORDS_HEARD = 6

# The channel: letters that a character can stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}

# Log probabilities of the channel: a look-alike, and a repeated letter that stands for nothing.
SWAP_COST, REPEAT_COST = -1.0, -0.5

ALPHABET = 28  # word edge, a-z, any other character
_CODE = np.full(256, ALPHABET - 1, dtype=np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[[9, 10, 11, 12, 13, 32]] = 0

_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*][^\W_]){2,}(?![^\W_])")
_REPEATED = re.compile(r"([a-z])\1\1")
_DOUBLED = re.compile(r"([a-z])\1")
_DISGUISED = re.compile(r"[a-z][^a-z]*[0-9@$!|+(*]|[0-9@$!|+(*][^a-z]*[a-z]")
_EDGES = ".,;:!?\"'()[]{}<>%&#~^=/\\*-_"

# Characters counted at once.
_COUNTED = 1 << 22

# Restored words and scores that one Python worker remembers.
_REMEMBERED = 500_000


def character_counts(docs: DataFrame, text_column: str = "text", length: int = MODEL_CHARS) -> np.ndarray:
    """How often each sequence of ``length`` characters occurs in the corpus.

    Characters are reduced to ``ALPHABET`` classes, so the counts have a fixed
    size whatever the corpus.
    """
    cells = ALPHABET**length

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            data = " ".join(["", *(text or "" for text in batch.column(0).to_pylist()), ""]).lower().encode()
            for start in range(0, len(data) - length + 1, _COUNTED):
                codes = _CODE[np.frombuffer(data[start : start + _COUNTED + length - 1], dtype=np.uint8)]
                cell = codes[: len(codes) - length + 1].copy()
                for k in range(1, length):
                    cell *= ALPHABET
                    cell += codes[k : len(codes) - length + 1 + k]
                counts += np.bincount(cell, minlength=cells)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

    found = docs.select(F.col(text_column).cast("string")).mapInArrow(per_task, "cell long, n long")
    totals = np.zeros(cells, dtype=np.float64)
    for cell, n in found.groupBy("cell").agg(F.sum("n")).collect():
        totals[cell] = n
    return totals


class CharacterModel:
    """Log probability of a character after the ones before it."""

    def __init__(self, counts: np.ndarray, length: int = MODEL_CHARS):
        self.length = length
        table = counts.reshape(-1, ALPHABET) + 0.01
        self.scores = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32).ravel()
        self.contexts = ALPHABET ** (length - 1)

    def restore(self, token: str, several: bool = False) -> str:
        """The likeliest spelling behind ``token``, a word in lower case, or
        ``several`` words, which are then separated by spaces."""
        # context (last characters as one number) -> (log probability, letters chosen)
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        previous = ""
        for character in token:
            letters = [(character, 0.0)] if character.isalpha() else []
            letters += [(letter, SWAP_COST) for letter in LOOKS_LIKE.get(character, "")]
            if not letters:
                continue  # a sign that stands for no letter only separates
            ahead: dict[int, tuple[float, tuple]] = {}
            for context, (score, chosen) in paths.items():
                if character == previous and context % ALPHABET:
                    _keep(ahead, context, score + REPEAT_COST, chosen)
                for letter, cost in letters:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else ALPHABET - 1
                    cell = context * ALPHABET + code
                    _keep(ahead, cell % self.contexts, score + cost + float(self.scores[cell]), (chosen, letter))
            if several:
                for context, (score, chosen) in list(ahead.items()):
                    edge = context * ALPHABET
                    _keep(ahead, edge % self.contexts, score + float(self.scores[edge]), (chosen, " "))
            paths, previous = ahead, character
        best = max(paths.items(), key=lambda item: item[1][0] + float(self.scores[item[0] * ALPHABET]))
        letters, chosen = [], best[1][1]
        while chosen:
            chosen, letter = chosen
            letters.append(letter)
        return "".join(reversed(letters))


def _keep(paths: dict, context: int, score: float, chosen: tuple) -> None:
    if context not in paths or paths[context][0] < score:
        paths[context] = (score, chosen)


class Reader:
    """Distinct restored words of texts, remembering what tokens stand for."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self.known: dict[str, tuple[str, ...]] = {}

    def words(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        tokens = set(text.split())
        words = set(chain.from_iterable(map(self.readings, tokens)))
        for spaced in _SPACED.finditer(text):
            joined = "".join(c for c in spaced[0] if c.isalnum())
            words.update([self.model.restore(joined), *self.model.restore(joined, several=True).split()])
        words.discard("")
        return words

    def readings(self, token: str) -> tuple[str, ...]:
        """The words that a token can stand for."""
        found = self.known.get(token)
        if found is None:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            word = token.strip(_EDGES)
            if _REPEATED.search(word) or (not word.isalpha() and _DISGUISED.search(token)):
                found = (self.model.restore(token.rstrip(_EDGES)),)
            elif _DOUBLED.search(word):
                found = (word, self.model.restore(word))
            else:
                found = (word,)
            self.known[token] = found
        return found


def strings_of(word: str) -> list[str]:
    """What a word is judged by: itself and its possible stems."""
    return [word + "$", *(word[:length] for length in STEM_CHARS if len(word) >= length)]


def sketch(words: set[str]) -> int:
    """A number that copies of a text share, and most near copies too."""
    return min((xxhash.xxh64_intdigest(word) >> 1 for word in words), default=0)


def labelled_documents(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, most: int = LABELLED_ROWS
) -> DataFrame:
    """``(fold, toxic, text)`` of about ``most`` labelled documents, or all if
    there are fewer, without those held out. The bound on their labels is what
    makes them safe to broadcast."""
    known = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    share = most / max(most, known.count())
    chosen = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).cast("string").alias("text"))
    return (
        texts.join(F.broadcast(chosen), "labelled_id")
        .withColumn("fold", fold_of(F.col("labelled_id")))
        .where(F.col("fold") != HELD_OUT)
        .select("fold", "toxic", "text")
    )


def fold_of(doc_id: F.Column) -> F.Column:
    """Which part of the labelled documents an id belongs to."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS))


def string_evidence(learned: DataFrame, model: CharacterModel, most: int = STRINGS) -> dict[str, float]:
    """Log ratio of how often toxic and harmless documents have a string, for
    the ``most`` strings that speak most for toxicity. Near copies of a
    document count once."""
    shared = learned.sparkSession.sparkContext.broadcast(model)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            sketches, found = [], []
            for text in batch.column("text").to_pylist():
                words = reader.words(text)
                sketches.append(sketch(words))
                found.append(list({string for word in words for string in strings_of(word)}))
            columns = [batch.column("toxic"), pa.array(sketches, pa.int64()), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "sketch", "strings"])

    read = learned.select("toxic", "text").mapInArrow(strings, "toxic boolean, sketch long, strings array<string>")
    single = stored(read.groupBy("toxic", "sketch").agg(F.first("strings").alias("strings")), "labelled-strings")
    documents = {row["toxic"]: row["count"] for row in single.groupBy("toxic").count().collect()}
    if len(documents) < 2:
        return {}
    each = single.select("toxic", F.explode("strings").alias("string"))
    toxic = each.where("toxic").groupBy("string").agg(F.count(F.lit(1)).alias("toxic")).where(F.col("toxic") >= LEAST_DOCUMENTS)
    harmless = each.where("not toxic").groupBy("string").agg(F.count(F.lit(1)).alias("harmless"))
    seen = F.coalesce("harmless", F.lit(0))
    ratio = F.log((F.col("toxic") + 0.5) / documents[True]) - F.log((seen + 0.5) / documents[False])
    telling = toxic.join(harmless, "string", "left").select("string", ratio.alias("evidence")).where(F.col("evidence") > LEAST_EVIDENCE)
    return {row["string"]: row["evidence"] for row in telling.orderBy(F.desc("evidence"), "string").limit(most).collect()}


class Judge:
    """Finds the evidence in texts: that of each of their strongest words, in falling order."""

    def __init__(self, model: CharacterModel, evidence: dict[str, float]):
        self.model, self.evidence = model, evidence
        self.reader = Reader(model)
        self.known: dict[str, float] = {}

    def __reduce__(self):
        return Judge, (self.model, self.evidence)

    def of_word(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            found = self.known[word] = max(self.evidence.get(string, 0.0) for string in strings_of(word))
        return found

    def of_text(self, text: str | None) -> list[float]:
        strongest = heapq.nlargest(WORDS_HEARD, map(self.of_word, self.reader.words(text)))
        return strongest + [0.0] * (WORDS_HEARD - len(strongest))


def with_evidence(texts: DataFrame, judge: Judge) -> DataFrame:
    """Replace the column ``text`` by ``evidence_0``, ``evidence_1`` and so on."""
    shared = texts.sparkSession.sparkContext.broadcast(judge)
    kept = [column for column in texts.columns if column != "text"]
    added = [f"evidence_{i}" for i in range(WORDS_HEARD)]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.of_text(text.as_py()) for text in batch.column("text")]
            values = np.array(found, dtype=np.float64).reshape(-1, WORDS_HEARD)
            columns = [*(batch.column(column) for column in kept), *(pa.array(values[:, i]) for i in range(WORDS_HEARD))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *added])

    fields = [f"`{column}` {texts.schema[column].dataType.simpleString()}" for column in kept]
    return texts.mapInArrow(per_batch, ", ".join([*fields, *(f"{column} double" for column in added)]))


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    labelled_rows: int = LABELLED_ROWS,
) -> DataFrame:
    """``(doc_id, text_hash, score)`` with a score from 0 to 1 for every row of
    ``docs``. ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1)."""
    model = CharacterModel(character_counts(docs, text_column))
    learned = stored(labelled_documents(docs, labels, id_column, text_column, labelled_rows), "labelled-documents")
    words_fold, weights_fold = (fold for fold in range(FOLDS) if fold != HELD_OUT)
    judge = Judge(model, string_evidence(learned.where(F.col("fold") == words_fold), model))
    fitted = stored(with_evidence(learned.where(F.col("fold") == weights_fold).select("toxic", "text"), judge), "evidence")
    classes = fitted.groupBy("toxic").count().collect()
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = with_evidence(texts, judge)
    if len(classes) < 2:
        return found.select("doc_id", "text_hash", F.lit(float(any(row["toxic"] for row in classes))).alias("score"))
    columns = [f"evidence_{i}" for i in range(WORDS_HEARD)]
    features = VectorAssembler(inputCols=columns, outputCol="features")
    examples = features.transform(fitted.withColumn("label", F.col("toxic").cast("double")))
    # More evidence must never lower a score.
    fit = LogisticRegression(regParam=0.001, lowerBoundsOnCoefficients=Matrices.dense(1, WORDS_HEARD, [0.0] * WORDS_HEARD)).fit(examples)
    odds = sum((float(weight) * F.col(column) for weight, column in zip(fit.coefficients, columns)), F.lit(float(fit.intercept)))
    return found.select("doc_id", "text_hash", (1 / (1 + F.exp(-odds))).alias("score"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the decision at ``TOXIC_SCORE``."""
    scores = toxicity(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))
    return scores.select(
        "doc_id",
        (fold_of(F.col("doc_id")) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
