"""Repairing the order of turns in conversations at the lowest cost.

A sound conversation is empty, or has a system turn or none and then pairs of a
user and an assistant turn. Turns can be kept, given another role, deleted or
inserted with an empty text. Blank turns and ones that were said before must be
deleted; one that breaks off costs extra unless it is deleted. The cheapest edits
are found by iterative-deepening A*: a depth-first search tries the edits in the
order of their letters under a cost bound that rises until a path is accepted, so
the first accepted path is also the first in the alphabet. A table keeps what is
known to be needed from each state on, which ends hopeless branches early.

A conversation of up to ``PART_TURNS`` turns is searched as a whole. Longer ones
are cut into parts that many tasks search, for every state that a part can begin
and end in; the cheapest chain of parts is then chosen. No two paths through the
same part begin alike up to the end of one of them, so comparing part by part
gives the same order as comparing whole paths.

Defined cases: a null role or text is empty. Turns are taken by turn number, null
first, then by role and text. Rows with a null conversation id form one
conversation. An empty table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.common import stored
from ridgeline.operators.joins import join_small

# Turns that are searched together, and turn numbers that are put in order together.
PART_TURNS, CHUNK_TURNS = 64, 4096

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
CHANGE_COST, DELETE_COST, TRUNCATED_COST = 3, 4, 3

# What a repaired conversation ends with so far: nothing, a system, a user or an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]

_NEVER = 1 << 60


@lru_cache(maxsize=100_000)
def cheapest_edits(signs: str, begin: int, end: int | None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from state ``begin``
    through all turns: to state ``end`` right after the last one or, if that is
    ``None``, to a sound conversation. ``None`` where no edits do.

    A turn's sign is the first letter of its role, ``x`` for unknown roles, in
    upper case if it breaks off, or ``-`` if it must be deleted.
    """
    count = len(signs)
    needed = [0] * (count + 1)
    for place in reversed(range(count)):
        sign = signs[place]
        needed[place] = needed[place + 1] + (DELETE_COST if sign == "-" else TRUNCATED_COST if sign.isupper() else 0)
    known: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def steps(place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        following = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
        sign = signs[place] if place < count else ""
        extra = TRUNCATED_COST if sign.isupper() else 0
        if sign:
            yield DELETE, DELETE_COST, place + 1, state
        if sign or end is None:
            yield INSERT, CHANGE_COST, place, following
        if sign and sign != "-":
            if sign.lower() == ("a" if state == AFTER_USER else "u"):
                yield KEEP, extra, place + 1, following
            elif sign.lower() == "s" and state == START:
                yield KEEP, extra, place + 1, AFTER_SYSTEM
            yield REROLE, CHANGE_COST + extra, place + 1, following

    def visit(place: int, state: int, left: int) -> int:
        """0 if edits within ``left`` were found, else a cost that is needed at least."""
        if place == count and (state in (START, AFTER_ASSISTANT) if end is None else state == end):
            return 0
        least = _NEVER
        for letter, cost, next_place, next_state in steps(place, state):
            after = known.get((next_place, next_state), needed[next_place])
            if after <= left - cost:
                path.append(letter)
                after = visit(next_place, next_state, left - cost)
                if not after:
                    return 0
                path.pop()
            least = min(least, cost + after)
        known[place, state] = least
        return least

    bound = needed[0]
    # Deleting every turn and inserting three costs no more than this.
    while bound <= DELETE_COST * count + 3 * CHANGE_COST:
        more = visit(0, begin, bound)
        if not more:
            return bound, "".join(path)
        bound = more
    return None


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their fault, their part, and their place and sign in it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.md5(F.concat_ws(":", F.length(role), role, text)).alias("said"),
        F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1).alias("last"),
    )
    numbered = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = rows.groupBy("conv_id", "said").agg(F.min(numbered).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = repeated.where("n > 1").select(F.struct("conv_id", "said").alias("key"), "first")
    long = rows.groupBy(F.struct("conv_id").alias("conversation")).agg(F.count(F.lit(1)).alias("n"))
    long = long.where(F.col("n") > PART_TURNS).select("conversation", F.lit(True).alias("long"))
    marked = join_small(rows.withColumn("key", F.struct("conv_id", "said")), repeated, ["key"], "left")
    marked = join_small(marked.withColumn("conversation", F.struct("conv_id")), long, ["conversation"], "left")
    number = F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(1 << 62)))
    marked = marked.withColumn("chunk", F.when(F.col("long"), number).otherwise(0))

    order = Window.partitionBy("conv_id", "chunk").orderBy(F.asc_nulls_first("turn"), "role", "text")
    again = F.lag(F.struct("turn", "said")).over(order) == F.struct("turn", "said")
    placed = marked.select(
        "*", (F.row_number().over(order) - 1).alias("place"), (F.coalesce(again, F.lit(False)) | (numbered > F.col("first"))).alias("again")
    )
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("again"), "duplicate")
        .when(~F.col("last").isin(SENTENCE_ENDS), "truncated")
    )
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    return placed.withColumn("fault", fault).select(
        "conv_id", "chunk", F.floor(F.col("place") / PART_TURNS).alias("part"), "place", "turn", "role", "text", "fault",
        sign.alias("sign"), F.coalesce("long", F.lit(False)).alias("long"),
    )


def _chained(parts: DataFrame) -> DataFrame:
    """``(conv_id, chunk, part, begin, edits)`` for the parts of long conversations."""
    id_type = parts.schema["conv_id"].dataType.simpleString()
    key = f"conv_id {id_type}, chunk long, part long"
    states = range(4)

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, signs in enumerate(batch.column(3).to_pylist()):
                found = [(b, e, cheapest_edits(signs, b, e)) for b in states for e in states]
                rows += [(place, b, e, *way) for b, e, way in found if way]
            places, *values = zip(*rows) if rows else [()] * 5
            keys = [batch.column(i).take(pa.array(places, pa.int64())) for i in range(3)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.string()]
            columns = [pa.array(v, kind) for v, kind in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays([*keys, *columns], ["conv_id", "chunk", "part", "begin", "end", "cost", "edits"])

    found = stored(parts.select("conv_id", "chunk", "part", "signs").mapInArrow(ways, f"{key}, begin int, end int, cost long, edits string"), "ways")
    # What the choice between ways needs of their letters is which come first.
    order = Window.partitionBy("conv_id", "chunk", "part").orderBy("edits")
    way = F.struct("begin", "end", "cost", F.dense_rank().over(order).alias("order"))
    listed = found.select("conv_id", "chunk", "part", way.alias("way")).groupBy("conv_id", "chunk", "part").agg(F.collect_list("way").alias("ways"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, best, keys, came_from = None, {}, [], []

        def chosen() -> pa.RecordBatch:
            """The states before and after each part, going back from the cheapest end."""
            closing = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
            state = min(best, key=lambda s: (best[s][0] + CHANGE_COST * closing[s], best[s][1]))
            rows, added = [], INSERT * closing[state]
            for part, origins in zip(reversed(keys), reversed(came_from)):
                rows.append((*part, origins[state], state, added))
                state, added = origins[state], ""
            kinds = [id_arrow, pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
            names = ["conv_id", "chunk", "part", "begin", "end", "added"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for *part, several in zip(*(column.to_pylist() for column in batch.columns)):
                if keys and part[0] != conversation:
                    yield chosen()
                    keys, came_from = [], []
                if not keys:
                    conversation, best = part[0], {START: (0, 0)}
                reached: dict[int, tuple] = {}
                for w in several:
                    if w["begin"] in best:
                        cost, place = best[w["begin"]]
                        candidate = (cost + w["cost"], (place, w["order"]), w["begin"])
                        reached[w["end"]] = min(reached.get(w["end"], candidate), candidate)
                ranks = {place: i for i, place in enumerate(sorted({r[1] for r in reached.values()}))}
                best = {state: (cost, ranks[place]) for state, (cost, place, _) in reached.items()}
                keys.append(part)
                came_from.append(bytes(reached[s][2] if s in reached else 0 for s in states))
        if keys:
            yield chosen()

    by_conversation = listed.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "part")
    path = by_conversation.mapInArrow(chain, f"{key}, begin int, end int, added string")
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("conv_id", "chunk", "part", "begin", "end")]
    return path.alias("p").join(found.alias("w"), same).select("p.conv_id", "p.chunk", "p.part", "p.begin", F.concat("edits", "added").alias("edits"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits for ``turns(conv_id, turn, role, text)``.

    One row for each part of a conversation, ``(conv_id, chunk, part, begin, edits,
    turns)``, in the order of chunk and part: one letter for each edit, and the
    turns as they were, ``(place, turn, role, text, fault)``. :func:`repaired`
    applies the edits. ``begin`` is the state that the parts before leave.
    """
    turn = F.struct("place", "turn", "role", "text", "fault", "sign")
    parts = _ordered_turns(turns).groupBy("conv_id", "chunk", "part").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.first("long").alias("long")
    )
    parts = stored(parts.withColumn("signs", F.array_join("turns.sign", "")), "turn-parts")

    @F.pandas_udf("string")
    def whole(signs):
        return signs.map(lambda s: cheapest_edits(s, START, None)[1])

    short = parts.where(~F.col("long")).withColumn("begin", F.lit(START)).withColumn("edits", whole("signs"))
    long = parts.where("long")
    chosen = _chained(long).withColumnsRenamed({c: f"of_{c}" for c in ("conv_id", "chunk", "part")})
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("conv_id", "chunk", "part")]
    columns = ["conv_id", "chunk", "part", "begin", "edits", "turns"]
    return short.select(*columns).unionByName(long.join(chosen, same).select(*columns))


def repaired(turns: list[dict], edits: str, begin: int = START) -> Iterator[tuple[str, str]]:
    """Roles and texts of a part after its edits."""
    after_user, left = begin == AFTER_USER, iter(turns)
    for letter in edits:
        turn = next(left) if letter != INSERT else {"text": ""}
        if letter != DELETE:
            role = turn["role"] if letter == KEEP else "assistant" if after_user else "user"
            yield role, turn["text"]
            after_user = role[:1] == "u"


def conversation_reports(parts: DataFrame) -> DataFrame:
    """What was wrong with each conversation of :func:`repair_conversations` and
    what the repair costs: ``(conv_id, gaps, blank, duplicate, truncated, illegal,
    cost, audit, repaired_sha256)``.

    ``illegal`` counts neighbours whose roles must not follow one another. The
    digest is over ``role:text`` lines. Parts pass by in order, so a task holds
    some parts and the letters of one conversation, not its texts.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    id_type = parts.schema["conv_id"].dataType.simpleString()
    prices = {KEEP: 0, REROLE: CHANGE_COST, DELETE: DELETE_COST, INSERT: CHANGE_COST}

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> tuple:
            gaps = 0 if lowest is None else last_number - lowest + 1 - numbers
            return (current, gaps, *counts.values(), "".join(audit), digest.hexdigest())

        rows, current, first = [], None, True
        for batch in batches:
            for conv_id, begin, edits, turns in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if first or conv_id != current:
                    if not first:
                        rows.append(report())
                    current, first, numbers, last_number = conv_id, False, 0, None
                    lowest, before, audit, digest, separator = None, None, [], hashlib.sha256(), b""
                    counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
                for turn in turns:
                    if turn["turn"] is not None and turn["turn"] != last_number:
                        lowest = turn["turn"] if lowest is None else lowest
                        numbers, last_number = numbers + 1, turn["turn"]
                    if before is not None and before + turn["role"][:1] not in ("su", "ua", "au"):
                        counts["illegal"] += 1
                    before = turn["role"][:1]
                    if turn["fault"]:
                        counts[turn["fault"]] += 1
                done = (letter for letter in edits if letter != INSERT)
                counts["cost"] += sum(prices[letter] for letter in edits)
                counts["cost"] += sum(TRUNCATED_COST for turn, letter in zip(turns, done) if turn["fault"] == "truncated" and letter != DELETE)
                audit.append(edits)
                for role, text in repaired(turns, edits, begin):
                    digest.update(separator + f"{role}:{text}".encode())
                    separator = b"\n"

            if rows:
                yield listed(batch, rows)
                rows = []
        if not first:
            yield listed(batch, [report()])

    def listed(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        kinds = [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "part")
    kinds = [id_type, *["long"] * 6, "string", "string"]
    return ordered.select("conv_id", "begin", "edits", "turns").mapInArrow(per_task, ", ".join(map(" ".join, zip(names, kinds))))
