"""Finding passages that many documents share, with MinHash banding.

Shared passages often sit in the middle of other text, so line breaks do not
show where they begin. Texts are therefore cut where the words say so: in front
of a word whose hash is the smallest among its neighbours. The same passage is cut
in the same places wherever it stands. Two kinds of paragraphs follow from such
cuts. Exact ones are the ``EXACT_WORDS`` words before and after each of many cuts,
at least one of which lies whole in any shared passage of 50 words, while shorter
stock phrases hold none. Long ones lie between fewer cuts and have 50 words and
more, so that a changed word leaves most of the text alike. Both ends of a text
count as cuts, and a shorter text is a long paragraph as a whole.

Equal paragraphs are one text from then on. Different long ones are compared if
a band of their MinHash signatures agrees: seven bands of three independent
values find a pair of similarity 0.8 with a probability of 99.3 %. Those that
share a band are ordered by their next band, which brings similar ones together,
and each is checked against the first of them and the one before it by the exact
Jaccard similarity of their five-word shingles. Bands that are left in several
components can hold more similar pairs. An exact similarity join finds all of them:
two sets that are similar enough have one of their rarest shingles in common, so
only paragraphs that share such a shingle are checked. Linked paragraphs form
components; the first occurrence of a component stays, all others are removed.

Paragraphs outnumber documents by far, so they are cut twice, before and after
the comparison, instead of being saved in between. The second time a bit table of
fixed size tells most of those that occur once.

Defined cases: words are lower-cased A-Z between ASCII white space. A null or
blank text has no paragraphs; one of fewer than five words has equals only. A null
id is smaller than any other. Rows that repeat an id and its text do not remove
each other. An empty table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.common import BitTable, read_corpus, stored, word_blocks
from ridgeline.llm.components import connected_components
from ridgeline.operators.joins import fits_broadcast, join_small, skew_split_join

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A cut is in front of a word with the smallest hash among so many on each side.
SHORT_NEIGHBOURS, LONG_NEIGHBOURS = 6, 50

# Words of an exact paragraph, and the fewest of a long one that is not a whole text.
EXACT_WORDS, LONG_WORDS = 25, 50

# Paragraphs with the same rare shingle that one task checks; more are split over several.
SHINGLE_ROWS = 10_000

# Keeps bounds on sizes from failing by a rounding error.
ROUNDING = 1e-6

# MinHash values are grouped into bands; those of one band must all agree.
BANDS, BAND_VALUES = 7, 3
_FACTORS = np.array([xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(BANDS * BAND_VALUES)], dtype=np.uint64)
_MIX = np.uint64(0x9E3779B185EBCA87)

# Places of paragraphs that are sent to all tasks at about 24 bytes each; more are joined in a shuffle.
BROADCAST_PLACES = 4_000_000

# Classes of paragraphs that are sent to all tasks.
BROADCAST_CLASSES = 200_000

_BASE = 0x9E3779B185EBCA87
_INVERSE = pow(_BASE, -1, 1 << 64)


def content_hash(words: np.ndarray) -> int:
    """What equal paragraphs share."""
    return xxhash.xxh3_64_intdigest(words.tobytes())


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of a text given as UTF-8."""
    blocks = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64) for words in word_blocks(data.lower(), 0)]
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype=np.uint64)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each run of ``SHINGLE_WORDS`` words."""
    count = len(words) - SHINGLE_WORDS + 1
    hashes = np.zeros(max(count, 0), dtype=np.uint64)
    for place in range(SHINGLE_WORDS):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX + words[place : place + len(hashes)]
    return hashes ^ (hashes >> np.uint64(29))


def paragraph_bounds(words: np.ndarray, neighbours: int) -> np.ndarray:
    """Places of the words that paragraphs start at, and the end of the text."""
    width = 2 * neighbours + 1
    places = np.zeros(0, dtype=np.int64)
    if len(words) >= width:
        lowest, span = words, 1
        while span < width:  # the smallest of ever longer runs of words
            step = min(span, width - span)
            lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
        places = np.flatnonzero(words[neighbours : len(words) - neighbours] == lowest) + neighbours
        # A word that repeats soon starts a paragraph only once.
        places = places[np.diff(places, prepend=-width) > neighbours]
    return np.concatenate([[0], places, [len(words)]])


def band_hashes(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row for each paragraph between ``bounds``, with a hash for each band."""
    # The shingles inside a paragraph, without those that reach into the next.
    inside = np.stack([bounds[:-1], bounds[1:] - SHINGLE_WORDS + 1], axis=1).ravel()
    shingles = np.append(shingle_hashes(words), np.uint64(0))  # the last paragraph ends where the shingles do
    shingles ^= shingles >> np.uint64(32)
    bands = np.zeros((len(bounds) - 1, BANDS), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        band = bands[:, i // BAND_VALUES]
        band ^= np.minimum.reduceat(shingles * factor, inside)[::2]
        band *= _MIX
        band ^= band >> np.uint64(29)
    return bands


def exact_paragraphs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and content hashes of the ``EXACT_WORDS`` words before and after each cut."""
    cuts = paragraph_bounds(words, SHORT_NEIGHBOURS)
    starts = np.unique(np.concatenate([cuts - EXACT_WORDS, cuts]))
    starts = starts[(starts >= 0) & (starts <= len(words) - EXACT_WORDS)]
    # Sums of words times rising powers; the power at its start is divided out of each paragraph.
    powers = np.cumprod(np.full(len(words), _BASE, dtype=np.uint64))
    inverse = np.cumprod(np.full(len(words), _INVERSE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((words ^ (words >> np.uint64(32))) * powers)])
    hashes = (sums[starts + EXACT_WORDS] - sums[starts]) * inverse[starts]
    return starts, (hashes ^ (hashes >> np.uint64(29))) * _MIX


def paragraphs(texts: DataFrame, wanted: BitTable | None = None) -> DataFrame:
    """``(doc_id, start, n_words, content, bands)`` of the paragraphs of
    ``texts(doc_id, text)``: place in words, hash of the words and, for long
    paragraphs, the hashes of their bands. With ``wanted`` contents most others
    are left out, and so are the bands."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, starts, lengths, contents, bands = [], [], [], [], []
            for place, text in enumerate(batch.column(1)):
                words = word_hashes(text.as_py() or b"")
                if not len(words):
                    continue
                exact, hashes = exact_paragraphs(words)
                bounds = paragraph_bounds(words, LONG_NEIGHBOURS)
                sizes = np.diff(bounds)
                long = np.flatnonzero((sizes >= LONG_WORDS) | (sizes == len(words)))
                firsts, sizes = bounds[:-1][long], sizes[long]
                own = [content_hash(words[start : start + size]) for start, size in zip(firsts.tolist(), sizes.tolist())]
                places.append(np.full(len(exact) + len(long), place))
                starts += [exact, firsts]
                lengths += [np.full(len(exact), EXACT_WORDS), sizes]
                contents += [hashes, np.array(own, dtype=np.uint64)]
                if wanted:
                    keep = wanted.holds(np.concatenate(contents[-2:]))
                    places[-1] = places[-1][keep]
                    for column in (starts, lengths, contents):
                        column[-2:] = [np.concatenate(column[-2:])[keep]]
                    bands += [None] * len(places[-1])
                    continue
                hashed = len(words) >= SHINGLE_WORDS
                bands += [None] * len(exact)
                bands += list(band_hashes(words, bounds)[long].view(np.int64)) if hashed else [None] * len(long)
            none = [np.zeros(0, dtype=np.int64)]
            columns = [
                batch.column(0).take(pa.array(np.concatenate(places or none))),
                pa.array(np.concatenate(starts or none).astype(np.int32)),
                pa.array(np.concatenate(lengths or none).astype(np.int32)),
                pa.array(np.concatenate(contents or none).view(np.int64)),
                pa.array(bands, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_words", "content", "bands"])

    fields = f"doc_id {id_type}, start int, n_words int, content long, bands array<long>"
    return texts.select("doc_id", "text").mapInArrow(per_batch, fields)


def _shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(content, shingles)`` of ``wanted(content, doc_id, start, n_words)``,
    read from the texts. Where an id has several texts, the content tells which is meant."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, sets = [], []
            for text, places in zip(batch.column(0), batch.column(1).to_pylist()):
                words = word_hashes(text.as_py() or b"")
                for p in places:
                    paragraph = words[p["start"] : p["start"] + p["n_words"]]
                    if content_hash(paragraph) == p["content"] % (1 << 64):
                        contents.append(p["content"])
                        sets.append(np.unique(shingle_hashes(paragraph)).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(contents, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["content", "shingles"])

    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("content", "start", "n_words")).alias("places"))
    few = wanted.count() <= BROADCAST_PLACES
    found = join_small(texts, by_document, ["doc_id"], max_broadcast_rows=BROADCAST_PLACES if few else 0)
    return found.select("text", "places").mapInArrow(per_batch, "content long, shingles array<long>").dropDuplicates(["content"])


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs(a, b)`` whose shingles are similar enough."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _neighbours(members: DataFrame, group: str, order: str) -> DataFrame:
    """Pairs ``(a, b)`` of the contents of each group: every member with the first
    in order and with the one before it, if their components differ."""
    window = Window.partitionBy(group).orderBy(F.expr(order), "content")
    member = F.struct("content", "component")
    met = members.select("content", "component", F.array(F.first(member).over(window), F.lag(member).over(window)).alias("others"))
    met = met.select("content", "component", F.explode("others").alias("other")).where("component != other.component")
    return met.select(F.greatest("content", "other.content").alias("a"), F.least("content", "other.content").alias("b")).distinct()


def _rare_shingles(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``(shingle, content, component, size, place)``: the first shingles of each of
    ``members(content, component)`` in an order that is the same for all: those of
    a single component, then the rarest. Similar sets of different components
    share one of these, as they share at least the part ``similarity`` of each."""
    shingles = members.join(sets, "content").select("content", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    common = shingles.join(counts.where("low != high").select("shingle", "n"), "shingle")
    own = Window.partitionBy("content")
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("n", "shingle")) - 1
    first = common.withColumn("place", place).where(F.col("place") <= (1 - similarity) * F.col("size") + ROUNDING)
    return first.select("shingle", "content", "component", "size", "place")


def _candidates(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of different components, among them all that are similar enough.

    Of two components at a shingle, one at most is its most frequent. So the members
    of the others are paired with all, and a large component not with itself.
    """
    most = rare.groupBy("shingle").agg(F.mode("component", True).alias("most"))
    others = rare.join(most, "shingle").where("component != most").drop("most")
    others = others.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("content", "component", "size", "place")])
    pairs = skew_split_join(rare, others, ["shingle"], hot_key_rows=SHINGLE_ROWS).where("component != component_b")
    # What follows the first shingle that two sets share bounds how many they share.
    left = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    pairs = pairs.where(left + ROUNDING >= similarity / (1 + similarity) * (F.col("size") + F.col("size_b")))
    return pairs.select(F.greatest("content", "content_b").alias("a"), F.least("content", "content_b").alias("b")).distinct()


def _with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members(content, ...)`` with the component that ``links`` give them, else their own."""
    linked = connected_components(links).withColumnRenamed("node", "content")
    return members.join(linked, "content", "left").withColumn("component", F.coalesce("component", "content"))


def similar_contents(texts: DataFrame, distinct: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``(a, b)`` that connect all different paragraphs of
    ``distinct(content, first, bands)`` that share a band and are similar enough."""
    keys = F.transform(
        "bands", lambda band, i: F.struct(F.xxhash64(i, band).alias("band"), F.get("bands", (i + 1) % F.size("bands")).alias("other"))
    )
    banded = distinct.where("bands is not null").select("content", F.inline(keys))
    pairs = stored(_neighbours(banded.withColumn("component", F.col("content")), "band", "other"), "paragraph-pairs")
    ends = pairs.select(F.col("a").alias("content")).unionByName(pairs.select(F.col("b").alias("content"))).distinct()
    sets = stored(
        _shingle_sets(texts, distinct.join(ends, "content", "left_semi").select("content", "first.*")), "shingle-sets"
    )
    links = stored(_similar(pairs, sets, similarity), "similar-paragraphs")
    # Bands that these links leave in several components can hold more similar pairs.
    known = _with_components(banded, links)
    band = Window.partitionBy("band")
    split = known.withColumn("low", F.min("component").over(band)).withColumn("high", F.max("component").over(band))
    members = stored(split.where("low != high").select("content", "component").distinct(), "split-bands")
    rare = stored(_rare_shingles(members, sets, similarity), "rare-shingles")
    # Neighbours first: they join most of a large family, which leaves few pairs to the exact join.
    near = _similar(_neighbours(rare, "shingle", "xxhash64(shingle, content)"), sets, similarity)
    links = stored(links.unionByName(near), "near-links")
    rare = stored(_with_components(rare.drop("component"), links), "rare-shingles")
    return links.unionByName(_similar(_candidates(rare, similarity), sets, similarity))


def shared_paragraphs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The passages that occur more than once: ``(doc_id, start_word, n_words,
    first_doc_id, first_start_word, removed)``. Passages with the same first
    occurrence belong together; that occurrence alone is not removed."""
    # Texts without an id are told apart by what they say.
    key = F.struct(F.col(id_column).alias("id"), F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).alias("text"))
    texts = docs.select(key.alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    place = F.struct("doc_id", "start", "n_words")
    bands = F.first("bands", ignorenulls=True).alias("bands")
    counted = paragraphs(texts).groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), bands)
    distinct = stored(counted.where("n > 1 OR bands IS NOT NULL"), "distinct-paragraphs")
    linked = connected_components(similar_contents(texts, distinct, similarity)).withColumnRenamed("node", "content")
    # Paragraphs that occur once and resemble no other drop out here.
    known = distinct.join(linked, "content", "left").where(F.col("component").isNotNull() | (F.col("n") > 1))
    known = known.select("content", F.coalesce("component", "content").alias("component"), "first")
    firsts = known.groupBy("component").agg(F.min("first").alias("first"))
    classes = stored(known.drop("first").join(firsts, "component").select("content", "first"), "paragraph-classes")
    occurrences = paragraphs(texts, BitTable.of(classes.select("content"))).select("doc_id", "start", "n_words", "content")
    if not fits_broadcast(classes, BROADCAST_CLASSES):
        occurrences = stored(occurrences, "paragraphs")  # the join reads them more than once
    copies = join_small(occurrences, classes, ["content"], max_broadcast_rows=BROADCAST_CLASSES).where(place != F.col("first"))

    # Paragraphs that follow or overlap each other in both texts are one passage.
    copies = copies.withColumn("shift", F.col("start") - F.col("first.start")).withColumn("origin", F.col("first.doc_id"))
    order = Window.partitionBy("doc_id", "origin", "shift").orderBy("start")
    reached = F.max(F.col("start") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= reached, 0).otherwise(1)
    passages = copies.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = passages.groupBy("doc_id", "origin", "shift", "passage").agg(
        F.min("start").alias("start"), (F.max(F.col("start") + F.col("n_words")) - F.min("start")).alias("n_words")
    )
    ends = [F.struct("doc_id", "start", F.lit(True).alias("removed")), F.struct(F.col("origin").alias("doc_id"), (F.col("start") - F.col("shift")).alias("start"), F.lit(False).alias("removed"))]
    both = merged.select("n_words", ends[1].alias("first"), F.explode(F.array(*ends)).alias("at"))
    return both.select(
        F.col("at.doc_id.id").alias("doc_id"),
        F.col("at.start").alias("start_word"),
        "n_words",
        F.col("first.doc_id.id").alias("first_doc_id"),
        F.col("first.start").alias("first_start_word"),
        "at.removed",
    ).distinct()


def run_shared_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of ``documents`` that also occurs elsewhere."""
    return shared_paragraphs(read_corpus(spark, tables_dir))
