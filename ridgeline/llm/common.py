"""Helpers shared by the training-data operators."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import table_path
from ridgeline.sources.workspace import work_path

# Longest stretch of one text, in bytes, whose words are held as Python objects at once.
BLOCK_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"[\x09-\x0D\x20]")


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One table of the corpus, with the columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    Cuts the lineage in a way that survives lost executors, keeps values that
    depend on row order (generated ids) from changing when a task runs again,
    and lets several later steps share the work.
    """
    path = work_path(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_blocks(data: bytes, overlap: int, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``data`` (runs of bytes other than ASCII white space) in
    lists of bounded length; each list after the first starts with the last
    ``overlap`` words before it, so every run of ``overlap + 1`` words lies
    whole in exactly one list."""
    start, carried = 0, []
    while start < len(data):
        gap = _WHITE_SPACE.search(data, start + size) if start + size < len(data) else None
        stop = gap.start() if gap else len(data)
        words = carried + data[start:stop].split()
        yield words
        carried = words[-overlap:] if overlap else []
        start = stop


# Size of a bit table: 16 MB.
TABLE_BITS = 27


def table_places(hashes: np.ndarray) -> np.ndarray:
    """Places of 64-bit hashes in a bit table."""
    return ((hashes * np.uint64(0x9E3779B185EBCA87)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class BitTable:
    """Which 64-bit hashes may be in a set of any size: a table of bits that all
    tasks get. It lets through some others, the more the larger the set."""

    def __init__(self, places: DataFrame):
        """``places(place)``: the bits to set. At most 2 ** TABLE_BITS / 64 rows leave the executors."""
        words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
        )
        found = words.toArrow()
        table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
        table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
        self.shared = places.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    @classmethod
    def of(cls, hashes: DataFrame) -> BitTable:
        """The table of a column of hashes, given as longs."""

        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(table_places(batch.column(0).to_numpy().view(np.uint64)))], ["place"])

        return cls(hashes.mapInArrow(per_batch, "place long"))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places = table_places(hashes)
        return (self.shared.value[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
