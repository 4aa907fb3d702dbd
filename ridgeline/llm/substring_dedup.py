"""Removing long byte strings that occurred before, by sorting suffixes.

A byte is removed when a string of ``MATCH_BYTES`` bytes covers it that also
starts earlier: in a document with a smaller id, or further ahead in the same
one. Sorting the suffixes of a corpus puts equal strings side by side, but a
corpus has as many suffixes as bytes. Three steps leave only few to be sorted:

1. Each string of ``MATCH_BYTES`` bytes is assigned to an anchor: of the short
   strings in it, the first with the smallest hash. Equal strings have equal
   anchors, and neighbouring strings mostly share one, so a document is a
   sequence of runs: stretches of text whose strings have the same anchor.
2. Runs that are equal as a whole need no sorting: all but the earliest go.
3. What is left are different runs with the same anchor. Their strings, which
   start with equal characters for a while at most, are sorted deep-shallow: by
   their first ``SHALLOW_BYTES`` bytes with a multikey quicksort, then, in groups
   that are still equal, by a blind trie, which looks at single bits only and
   compares each string once in full.

Anchors that very many runs share (a passage in very many documents) would burden
the task that sorts them. Those with a large part of all runs are found with
Misra-Gries counters, others above ``SORTED_RUNS`` once runs are grouped; their
strings are compared one by one in an ordinary aggregation.

Defined cases: a null text is empty. A null id is smaller than any other; texts
that share an id are told apart and taken in a fixed order. Texts shorter than ``MATCH_BYTES`` lose
nothing. Rows that repeat an id and its text are one document and get equal
results. An empty table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ridgeline.llm.common import read_corpus, stored
from ridgeline.llm.exact_dedup import frequent_keys
from ridgeline.operators.joins import join_small

MATCH_BYTES = 100

# Length of the strings that anchors are chosen from.
ANCHOR_BYTES = 32

# Strings are sorted by so many bytes before a trie takes over.
SHALLOW_BYTES = 24

# Strings handled at once: when runs are cut from a text, and when they are sorted.
BLOCK = 1 << 17
SORTED_AT_ONCE = 2_000_000

# Runs with the same anchor that one task sorts.
SORTED_RUNS = 10_000

# Runs, or removed spans, that are sent to all tasks at 24 bytes each; more are joined in a shuffle.
BROADCAST_RUNS = 5_000_000

_POSITION = np.uint64(BLOCK * 2 - 1)
_FACTORS = [np.uint64(f) for f in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63)]


def text_runs(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor hashes, starts, stops) of the runs of a text, a block at a time.
    A run covers the bytes from its start up to its stop."""
    for begin in range(0, len(data) - MATCH_BYTES + 1, BLOCK):
        block = data[begin : begin + BLOCK + MATCH_BYTES - 1]
        words = np.ndarray((len(block) - 7,), dtype="<u8", buffer=block, strides=(1,))
        count = len(block) - ANCHOR_BYTES + 1
        hashes = np.zeros(count, dtype=np.uint64)
        for place, factor in enumerate(_FACTORS):
            hashes ^= hashes >> np.uint64(29)
            hashes += words[8 * place : 8 * place + count]
            hashes *= factor
        hashes ^= hashes >> np.uint64(32)
        # Smallest hash, then first place, over the strings inside each match.
        lowest = (hashes & ~_POSITION) | np.arange(count, dtype=np.uint64)
        width, wanted = 1, MATCH_BYTES - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        anchors = (lowest & _POSITION).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        stops = np.concatenate([starts[1:], [len(anchors)]]) + MATCH_BYTES - 1
        yield hashes[anchors[starts]].view(np.int64), starts + begin, stops + begin


def _runs_of_documents(texts: DataFrame) -> DataFrame:
    """``(doc_id, anchor, content, start, stop)`` for the runs of ``texts``.

    Of runs that repeat within a document only the first is listed with its
    anchor; the others are removed for certain and listed, joined where they
    touch, without one.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "anchor", "content", "start", "stop"]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for place, text in enumerate(batch.column(1)):
                data = text.as_py() or b""
                seen: set[tuple[int, int]] = set()
                for anchors, starts, stops in text_runs(data):
                    again = []
                    for anchor, start, stop in zip(anchors.tolist(), starts.tolist(), stops.tolist()):
                        run = (anchor, xxhash.xxh64_intdigest(data[start:stop]) - (1 << 63))
                        if run in seen:
                            again.append((start, stop))
                        else:
                            seen.add(run)
                            rows.append((place, *run, start, stop))
                    rows += [(place, None, None, *span) for span in joined(*zip(*again))] if again else []
                    if len(rows) >= BLOCK:
                        yield listed(batch, rows)
                        rows = []
            yield listed(batch, rows)

    def listed(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        places, *values = zip(*rows) if rows else [()] * len(names)
        columns = [pa.array(column, pa.int64()) for column in values]
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places, pa.int64())), *columns], names)

    return texts.mapInArrow(per_batch, f"doc_id {id_type}, anchor long, content long, start long, stop long")


def joined(starts, stops) -> list[tuple[int, int]]:
    """Spans, given in the order of their starts, with those that touch made one."""
    out: list[list[int]] = []
    for start, stop in zip(starts, stops):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], int(stop))
        else:
            out.append([int(start), int(stop)])
    return [(start, stop) for start, stop in out]


def trie_groups(strings: list[bytes]) -> list[list[int]]:
    """Places of equal strings (all of one length), in the order of the strings.

    Built as a blind trie: a node holds the number of the bit in which its two
    branches differ, nothing else of the strings.
    """
    bits = 8 * len(strings[0])
    numbers = [int.from_bytes(string, "big") for string in strings]
    root = [0]  # a leaf lists places, a node is (bit, zeros, ones) in a list of its own
    leaves = {id(root): True}
    for place in range(1, len(numbers)):
        number, node = numbers[place], root
        while id(node) not in leaves:
            node = node[1 + (number >> (bits - 1 - node[0]) & 1)]
        difference = number ^ numbers[node[0]]
        if not difference:
            node.append(place)
            continue
        bit = bits - difference.bit_length()
        parent, node = None, root
        while id(node) not in leaves and node[0] < bit:
            parent, node = node, node[1 + (number >> (bits - 1 - node[0]) & 1)]
        leaf = [place]
        leaves[id(leaf)] = True
        fork = [bit, node, leaf] if number >> (bits - 1 - bit) & 1 else [bit, leaf, node]
        if parent is None:
            root = fork
        else:
            parent[1 if parent[1] is node else 2] = fork
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if id(node) in leaves:
            ordered.append(node)
        else:
            waiting += [node[2], node[1]]
    return ordered


def shallow_groups(words: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> Iterator[np.ndarray]:
    """Places in ``starts`` of strings of the same group that begin with the same
    ``SHALLOW_BYTES`` bytes, for groups (given in a row) of two and more.

    A multikey quicksort of all groups at once: each is split by one of its words
    into smaller, equal and greater ones, and the equal go on with their next word.
    """
    order, depth, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64), groups
    while len(order):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(first, append=len(order))
        word = words[starts[order] + depth].astype(np.uint64)
        pivot = np.repeat(word[first + size // 2], size)
        group = 3 * np.repeat(np.arange(len(first)), size) + (word >= pivot) + (word > pivot)
        by = np.argsort(group, kind="stable")
        order, group = order[by], group[by]
        depth = depth[by] + 8 * (group % 3 == 1)
        several = np.bincount(group)[group] > 1
        done = several & (depth == SHALLOW_BYTES)
        if done.any():
            yield from np.split(order[done], np.flatnonzero(np.diff(group[done])) + 1)
        left = several & ~done
        order, depth, group = order[left], depth[left], group[left]


def equal_strings(buffer: bytes, starts: np.ndarray, groups: np.ndarray) -> Iterator[list[int]]:
    """Places in ``starts`` of equal strings of ``MATCH_BYTES`` bytes in
    ``buffer``, for strings of the same group that have an equal."""
    words = np.ndarray((len(buffer) - 7,), dtype=">u8", buffer=buffer, strides=(1,))
    for members in shallow_groups(words, starts, groups):
        places = members.tolist()
        for leaf in trie_groups([buffer[at : at + MATCH_BYTES] for at in starts[members].tolist()]):
            if len(leaf) > 1:
                yield [places[i] for i in leaf]


def _sorted_runs(runs: DataFrame) -> DataFrame:
    """Spans ``(doc_id, start, stop)`` that occur earlier in another of
    ``runs(anchor, doc_id, start, data)``; runs of an anchor are in one task, in a row."""
    id_type = runs.schema["doc_id"].dataType.simpleString()

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None
        for batch in batches:
            for run in zip(*(batch.column(name).to_pylist() for name in ("anchor", "doc_id", "start", "data"))):
                if run[0] != last and size >= SORTED_AT_ONCE:
                    yield found_in(held)
                    held, size = [], 0
                last = run[0]
                held.append(run)
                size += len(run[3]) - MATCH_BYTES + 1
        if held:
            yield found_in(held)

    def found_in(held: list[tuple]) -> pa.RecordBatch:
        anchors, documents, firsts, data = zip(*held)
        lengths = np.array([len(d) for d in data])
        counts = lengths - MATCH_BYTES + 1
        run_of = np.repeat(np.arange(len(held)), counts)
        within = np.arange(len(run_of)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(np.cumsum(lengths) - lengths, counts) + within
        groups = np.concatenate([[0], np.cumsum(np.array(anchors)[1:] != np.array(anchors)[:-1])])[run_of]
        later: dict[int, list[int]] = {}
        for places in equal_strings(b"".join(data), starts, groups):
            at = [(documents[run_of[p]], firsts[run_of[p]] + int(within[p])) for p in places]
            earliest = min(at, key=lambda where: (where[0]["id"] is not None, *where[0].values(), where[1]))
            for place, where in zip(places, at):
                if where != earliest:
                    later.setdefault(int(run_of[place]), []).append(where[1])
        spans = [(documents[run], *span) for run, at in later.items() for span in joined(sorted(at), (s + MATCH_BYTES for s in sorted(at)))]
        columns = list(zip(*spans)) if spans else [(), (), ()]
        kinds = [held_type, pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "stop"])

    held_type = to_arrow_type(runs.schema["doc_id"].dataType)
    return runs.mapInArrow(per_task, f"doc_id {id_type}, start long, stop long")


def repeated_spans(texts: DataFrame, counters: int = 65_536, least: int = SORTED_RUNS) -> DataFrame:
    """Spans ``(doc_id, start, stop)`` of ``texts(doc_id, text)`` whose strings
    all occur earlier. Spans may overlap."""
    listed = stored(_runs_of_documents(texts), "runs")
    runs = listed.where(F.col("anchor").isNotNull())
    frequent = stored(frequent_keys(runs.select(F.col("anchor").alias("key")), counters, least), "frequent-anchors")
    anchors = frequent.select(F.col("key").alias("anchor"))
    here = F.struct("doc_id", "start")

    # Few runs per anchor: one shuffle shows which are equal and which anchors have several different runs.
    anchor = Window.partitionBy("anchor")
    rare = runs.join(F.broadcast(anchors), "anchor", "left_anti").select(
        "*",
        F.min(here).over(Window.partitionBy("anchor", "content")).alias("first"),
        (F.min("content").over(anchor) != F.max("content").over(anchor)).alias("differ"),
        F.count(F.lit(1)).over(anchor).alias("runs"),
    )
    rare = stored(rare.where("runs > 1"), "shared-runs")
    different = rare.where(F.col("differ") & (here == F.col("first")))
    to_sort = different.where(F.col("runs") <= least)
    sorted_spans = _sorted_runs(
        _with_data(texts, to_sort).repartition("anchor").sortWithinPartitions("anchor")
    )

    # Very many runs per anchor: partial aggregates find the first of equal runs, then of equal strings.
    often = runs.join(F.broadcast(anchors), "anchor")
    firsts = often.groupBy("anchor", "content").agg(F.min(here).alias("first"))
    often = stored(often.join(firsts, ["anchor", "content"]), "frequent-runs")
    run = ["doc_id", "anchor", "start", "stop"]
    unsorted = often.where(here == F.col("first")).select(*run).unionByName(different.where(F.col("runs") > least).select(*run))
    single = _with_data(texts, unsorted).select(
        "doc_id",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.length("data") - MATCH_BYTES + 1), lambda i: F.col("data").substr(i, F.lit(MATCH_BYTES)))).alias("shift", "string"),
        "start",
    ).select("doc_id", (F.col("start") + F.col("shift")).alias("start"), F.unhex(F.sha2("string", 256)).alias("string"))
    single = stored(single, "frequent-strings")
    lowest = single.groupBy("string").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    string_spans = join_small(single, lowest, ["string"]).where(here != F.col("first")).select(
        "doc_id", "start", (F.col("start") + MATCH_BYTES).alias("stop")
    )

    span = ["doc_id", "start", "stop"]
    return (
        listed.where(F.col("anchor").isNull()).select(*span)
        .unionByName(rare.where(here != F.col("first")).select(*span))
        .unionByName(often.where(here != F.col("first")).select(*span))
        .unionByName(sorted_spans)
        .unionByName(string_spans)
    )


def _joined_lists(texts: DataFrame, lists: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with their ``lists`` of ``rows``, whose number decides about a broadcast."""
    return join_small(texts, lists, ["doc_id"], how, max_broadcast_rows=BROADCAST_RUNS if rows.count() <= BROADCAST_RUNS else 0)


def _with_data(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``(anchor, doc_id, start, data)``: the bytes of ``runs``, read from the texts."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("runs"))
    found = _joined_lists(texts, wanted, runs)
    run = F.col("run")
    data = F.col("text").substr((run["start"] + 1).cast("int"), (run["stop"] - run["start"]).cast("int"))
    return found.select("doc_id", "text", F.explode("runs").alias("run")).select(
        run["anchor"].alias("anchor"), "doc_id", run["start"].alias("start"), data.alias("data")
    )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs``: the
    removed spans as (start, stop) in bytes, and the remaining bytes."""
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    texts = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text")).alias("doc_id"), text.alias("text"))
    spans = stored(repeated_spans(texts).distinct(), "spans")
    listed = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    id_type = docs.schema[id_column].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, at, left = text.as_py(), 0, []
                gone = joined(*zip(*((s["start"], s["stop"]) for s in spans))) if spans else []
                for start, stop in gone:
                    left.append(data[at:start])
                    at = stop
                removed.append([{"start": start, "stop": stop} for start, stop in gone])
                kept.append(b"".join([*left, data[at:]]))
            sizes = pa.array([len(text) for text in batch.column("text").to_pylist()], pa.int64())
            columns = [batch.column(0), sizes, pa.array(removed, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    with_spans = _joined_lists(texts, listed, spans, "left")
    kind = f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"
    return with_spans.select("doc_id.id", "text", "spans").mapInArrow(cut, kind)


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of the rest."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return remove_repeats(read_corpus(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
