"""SimHash near-duplicate detection by meeting in the middle.

Each document gets a 64-bit fingerprint: its words (lower-cased A-Z, separated
by ASCII white space) form shingles, each shingle is hashed, and a bit of the
fingerprint is set when more than half of the hashes have it. Two fingerprints
within ``distance`` bits have a value between them that is at most half that
distance, rounded up, from both. So every distinct fingerprint sends out all
values that near, and fingerprints that meet on a value are compared. Around
one value only a bounded number of fingerprints can lie, whatever the data
hold: equal fingerprints count as one, and the ball of one bit has 65 members.
Most fingerprints have no other nearby. They are found by their parts first, and
send out nothing.

Defined cases: a null, empty or blank text has fingerprint zero and links like
any other; a text with fewer words than a shingle is one shingle. Repeated rows
get equal fingerprints. Columns other than the id and the text play no part.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus, stored, word_blocks
from ridgeline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Hashes whose bits are unpacked at once.
_HASHES = 1 << 14


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, given as UTF-8."""
    ones, total, words = np.zeros(64, dtype=np.int64), 0, []
    for words in word_blocks(data.lower(), shingle_words - 1):
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42)), dtype="<u8")
        total += len(hashes)
        for start in range(0, len(hashes), _HASHES):
            bits = np.unpackbits(hashes[start : start + _HASHES].view(np.uint8), bitorder="little").reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.int64)
    if not total and words:  # the last block holds all words of a text shorter than a shingle
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch.column(1))
            values = np.fromiter((simhash(text, shingle_words) for text in texts), dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(per_batch, f"doc_id {id_type}, fingerprint long")


def near_values(fingerprint: F.Column, bits: int) -> F.Column:
    """Array of all 64-bit values within ``bits`` of ``fingerprint``."""
    masks = [0]
    for flipped in range(1, bits + 1):
        masks += [sum(1 << bit for bit in chosen) for chosen in itertools.combinations(range(64), flipped)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.transform(F.array(*[F.lit(mask).cast("long") for mask in signed]), lambda m: fingerprint.bitwiseXOR(m))


def part_values(fingerprint: F.Column, distance: int) -> F.Column:
    """Array of ``fingerprint`` with all choices of ``distance`` of its
    ``distance + 3`` parts set to zero. Fingerprints within ``distance`` bits
    differ in that many parts at most, so they have one of these values in common."""
    parts = distance + 3
    edges = [64 * part // parts for part in range(parts + 1)]
    bits = [(1 << end) - (1 << start) for start, end in itertools.pairwise(edges)]
    kept = [sum(chosen) for chosen in itertools.combinations(bits, 3)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in kept]
    return F.transform(F.array(*[F.lit(mask).cast("long") for mask in signed]), lambda m: fingerprint.bitwiseAND(m))


def with_neighbours(distinct: DataFrame, distance: int) -> DataFrame:
    """The distinct fingerprints that may have another within ``distance`` bits:
    all that have one, and the few that share three parts with another by chance."""
    parts = distinct.select("fingerprint", F.explode(part_values(F.col("fingerprint"), distance)).alias("part"))
    shared = stored(parts.groupBy("part").count().where("count > 1").select("part"), "shared-parts")
    return parts.join(shared, "part", "left_semi").select("fingerprint").distinct()


def fingerprint_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (longs, column
    ``fingerprint``) that connect all that lie within ``distance`` bits.

    Members that meet on a value are each linked to the smallest of them; where
    that link is longer than ``distance`` (possible for odd distances only),
    the members are compared with every other of their bounded group.
    """
    half = (distance + 1) // 2
    near = with_neighbours(distinct, distance)
    sent = near.select("fingerprint", F.explode(near_values(F.col("fingerprint"), half)).alias("value"))
    if distance % 2 == 0:
        lowest = F.min("fingerprint").over(Window.partitionBy("value"))
        pairs = sent.select(F.col("fingerprint").alias("a"), lowest.alias("b"))
    else:
        met = sent.groupBy("value").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
        pairs = met.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row: 16 hex digits, and the
    smallest id that is reached over links of at most ``distance`` bits."""
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    reached = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    component = F.coalesce("component", "fingerprint")
    linked = distinct.join(reached, "fingerprint", "left").withColumn("component", component)
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    resolved = linked.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(resolved, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_corpus(spark, tables_dir))
