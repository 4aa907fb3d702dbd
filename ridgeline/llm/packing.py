"""Packing tokenized documents into training sequences of fixed capacity.

A document is its token ids followed by one separator id. Documents longer than
a sequence are cut into pieces, the first of which may be shorter; pieces are
never cut again. Packing is hierarchical: every task packs the pieces it holds
by best fit, largest first, and emits the bins that are nearly full. The
underfull bins travel on as items, fewer tasks pack those in the same way, and
so on until one task holds the rest or a round joins hardly any bins. A task
holds a bounded number of items at a time.

Defined cases: a null or empty text is the separator alone. Repeated rows are
packed as often as they occur. An empty table gives an empty result. The string
of a token that was added to the vocabulary, such as an end-of-text mark, is that
one token wherever it stands in a text.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus, stored

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2

# Bins with at most this share of their capacity free are finished at once.
FREE_SHARE = 1 / 256

# Items that one task packs together.
ITEMS_PER_TASK = 200_000

# A round must lower the number of underfull bins by this share to be followed by another.
LEAST_GAIN = 0.02

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words that one Python worker remembers.
CACHED_WORDS = 300_000

_PIECE = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit values, of words with the space before them.

    A space before a visible character always starts a new token in this
    vocabulary, so a text's ids are those of its words one after another. The
    same words come back often, and looking them up is much faster than
    encoding them again. Texts that hold an added token go to the tokenizer whose
    definition lies beside the ranks, since such tokens have rules of their own.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.definition = os.path.splitext(ranks_path)[0] + ".json"
        with open(self.definition, encoding="utf-8") as lines:
            self.added = [token["content"] for token in json.load(lines)["added_tokens"]]

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.definition)

    def encode_whole(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.encoding.encode_ordinary(text))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode_whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *words = text.split(" ")
        if "" in words or any(word[0].isspace() for word in words):
            return self.encode_whole(text)  # spaces in a row belong to one token
        return self.encode_whole(first) + b"".join(map(self.__getitem__, words))


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``total`` tokens."""
    first = total % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for every piece of every document."""
    ranks_path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    separator = SEPARATOR_ID.to_bytes(4, "little")
    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(ranks_path)
        for batch in batches:
            rows = []
            for place, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + separator
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((place, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            places, *values = zip(*rows) if rows else [()] * 5
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(values, types)]
            ids_of_rows = batch.column(0).take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids_of_rows, *arrays], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return columns.mapInArrow(per_batch, _PIECE.format(id=id_type))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins as lists of places in ``sizes``: largest first, each into the
    fullest bin that has room for it."""
    bins: list[list[int]] = []
    free: list[int] = []  # sizes of free room that some bin has, ascending
    with_room: dict[int, list[int]] = {}
    for place in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect.bisect_left(free, sizes[place])
        if at == len(free):
            room, chosen = capacity, len(bins)
            bins.append([])
        else:
            room = free[at]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del free[at], with_room[room]
        bins[chosen].append(place)
        left = room - sizes[place]
        if left:
            if left not in with_room:
                bisect.insort(free, left)
                with_room[left] = []
            with_room[left].append(chosen)
    return bins


def _pack_round(items: DataFrame, capacity: int, items_per_task: int) -> DataFrame:
    """Pack the bins of each task into fewer; ``bin`` becomes that of the first member."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= items_per_task:
                yield from packed(held)
                held, count = [], 0
        if held:
            yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        used = table.column("used").to_pylist()
        bins = best_fit(used, capacity)
        order = pa.array([place for members in bins for place in members], pa.int64())
        pieces = table.column("pieces").take(order).combine_chunks()
        pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
        per_item = pieces.value_lengths().to_pylist()
        offsets, at, end = [0], 0, 0
        for members in bins:
            end += sum(per_item[at : at + len(members)])
            at += len(members)
            offsets.append(end)
        first = table.column("bin").take(pa.array([members[0] for members in bins], pa.int64())).combine_chunks()
        sizes = pa.array([sum(used[place] for place in members) for members in bins], pa.int64())
        joined = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces.flatten())
        yield from pa.table([first, sizes, joined], names=["bin", "used", "pieces"]).to_batches(max_chunksize=10_000)

    return items.mapInArrow(per_task, items.schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, start, length, ids_crc32)``."""
    columns = pieces.columns
    numbered = stored(
        pieces.select(
            F.monotonically_increasing_id().alias("bin"),
            F.col("length").alias("used"),
            F.array(F.struct(*columns)).alias("pieces"),
        ),
        "pieces",
    )
    nearly_full = int(capacity * (1 - FREE_SHARE))
    finished = numbered.where(F.col("used") >= nearly_full)
    waiting = numbered.where(F.col("used") < nearly_full)
    count = waiting.count()
    tasks = max(1, numbered.rdd.getNumPartitions())
    while count:
        packed = stored(_pack_round(waiting.repartition(tasks, "bin"), capacity, items_per_task), "bins")
        finished = finished.unionByName(packed.where(F.col("used") >= nearly_full))
        waiting = packed.where(F.col("used") < nearly_full)
        left = waiting.count()
        if left > (1 - LEAST_GAIN) * count or tasks == 1:
            break
        # A quarter of the tasks, but enough that none holds more than its share.
        count, tasks = left, max(-(-left // items_per_task), tasks // 4, 1)
    return _placed(finished.unionByName(waiting), columns)


def _placed(sequences: DataFrame, columns: list[str]) -> DataFrame:
    """One row per piece, with its sequence and the tokens before it there."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            counts = pieces.value_lengths().to_numpy(zero_copy_only=False)
            members = pieces.flatten()
            lengths = members.field("length").to_numpy(zero_copy_only=False)
            before = np.cumsum(lengths) - lengths
            firsts = np.cumsum(counts) - counts
            offsets = before - np.repeat(before[firsts], counts) if len(before) else before
            sequence = np.repeat(batch.column("bin").to_numpy(zero_copy_only=False), counts)
            arrays = [*members.flatten(), pa.array(sequence, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset"])

    piece = sequences.schema["pieces"].dataType.elementType
    fields = [*(f"{f.name} {f.dataType.simpleString()}" for f in piece), "sequence_id long", "offset long"]
    return sequences.select("bin", "pieces").mapInArrow(per_batch, ", ".join(fields))


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize ``docs`` and place every piece: ``(doc_id, piece, start, length,
    ids_crc32, sequence_id, offset)``. ``tokenizer_dir`` holds the vocabulary
    and is the same folder on every executor; by default the one that
    ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(tokenized_pieces(docs, folder, capacity, id_column, text_column), capacity)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return pack_documents(read_corpus(spark, tables_dir))
