"""Formatting conversations into training windows of a bounded number of tokens.

Running sums of the turns' tokens decide where a window ends, always between
turns. Every window starts with the conversation's system turn, repeats a
limited part of the turns before it as context, and goes on with new turns. The
loss mask covers the new assistant turns only, so each is learned once.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. Strings inside a text that a chat template or
tokenizer could take for control marks get a backslash after their first
character; :func:`unescaped` takes exactly that backslash away again.

Only built-in DataFrame functions are used. A conversation is worked on in
chunks of ``CHUNK_TURNS`` turn numbers, so a very long one is shared by several
tasks; a chunk starts a window without repeated turns.

Defined cases: a null text is empty, a null role the empty role. Turns are taken
by turn number, null first; ties and repeated rows all stay, in the order of
role and text. No window of several turns exceeds the budget: context is left
out where new turns need its room, the system turn too, which is then a window
of its own. A system turn of over half the budget is formatted like any other
turn and not repeated. A turn that alone exceeds the budget is a window of its
own and is never cut. Only system rows that share the first turn number stay
together whatever their size. Rows with a null conversation id form one conversation.
An empty table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tokens of a window, and how many of them may repeat earlier turns.
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

# Turns directly before a window that it may repeat.
HISTORY_TURNS = 4

CHUNK_TURNS = 4096

SYSTEM, ASSISTANT = "system", "assistant"
START, END = "<|im_start|>", "<|im_end|>\n"

# Control marks of common chat templates and vocabularies, after their first character.
_MARKS = (
    r"\|[A-Za-z0-9_]+\|>|｜[^<>｜]+｜>|/?s>|/?INST\]|/?think>|</?SYS>>"
    r"|(?:start|end)_of_turn>|(?:bos|eos|pad|unk|mask)>"
)

# Rough number of tokens a turn's marks take.
MARK_TOKENS = 5


def escaped(text: F.Column) -> F.Column:
    """``text`` without any string that reads as a control mark."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_MARKS})", r"$1\\$2$3")


def unescaped(text: F.Column) -> F.Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_MARKS})", "$1$2$3")


def estimated_tokens(text: F.Column) -> F.Column:
    """A cautious stand-in for a tokenizer's count: one token for two letters of a
    word, and one for every other visible character. English prose has about half
    as many, random strings nearly as many."""
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,2}|[^\sA-Za-z]"))


def _numbered_turns(turns: DataFrame, tokens: F.Column | None, budget: int) -> DataFrame:
    """One row per turn with its chunk, plus a copy of the system turn in every
    further chunk of its conversation."""
    repeatable = (F.col("role") == SYSTEM) & (F.col("tokens") <= budget // 2)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.greatest(F.lit(1), F.coalesce(estimated_tokens(text) if tokens is None else tokens, F.lit(0)) + MARK_TOKENS)
        .cast("long").alias("tokens"),
    ).withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS).cast("long"), F.lit(-1).cast("long")))
    extent = rows.groupBy(F.col("conv_id").alias("conversation")).agg(
        F.min("turn").alias("first_turn"), F.collect_set("chunk").alias("chunks")
    )
    leading = F.col("conv_id").eqNullSafe(F.col("conversation")) & F.col("turn").eqNullSafe(F.col("first_turn"))
    system = rows.where(repeatable).join(extent, leading)
    copies = system.withColumn("own", F.col("chunk")).withColumn("chunk", F.explode("chunks"))
    named = ["conv_id", "chunk", "turn", "role", "text", "tokens"]
    return rows.join(
        system.select(F.col("conv_id").alias("conversation"), "first_turn").distinct(),
        leading & repeatable,
        "left_anti",
    ).select(*named, F.lit(False).alias("is_system"), F.lit(True).alias("is_own")).unionByName(
        copies.select(*named, F.lit(True).alias("is_system"), (F.col("chunk") == F.col("own")).alias("is_own"))
    )


def _placed_turns(rows: DataFrame, budget: int, history: int, history_turns: int) -> DataFrame:
    """Every turn once for each window that shows it: ``window`` counts from 1
    within a chunk, 0 is a system turn alone; ``is_new`` is false for context."""
    chunk = Window.partitionBy("conv_id", "chunk")
    order = chunk.orderBy(F.col("is_system").desc(), "turn", "role", "text")
    new_tokens = F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))
    system_tokens = F.sum(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(chunk)
    room = F.greatest(F.lit(budget // 4), F.lit(budget - history) - system_tokens)
    summed = rows.withColumn("room", room).withColumn("place", F.row_number().over(order)).withColumn(
        "before", F.sum(new_tokens).over(order.rowsBetween(Window.unboundedPreceding, 0)) - new_tokens
    )
    # A turn that crosses a multiple of the room stands alone; the others of a multiple fit together.
    part = F.floor(F.col("before") / F.col("room"))
    crosses = F.floor((F.col("before") + F.col("tokens") - 1) / F.col("room")) > part
    parts = summed.withColumn("part", F.when(~F.col("is_system"), 2 * part + crosses.cast("int")))
    opens = (~F.col("is_system") & ~F.col("part").eqNullSafe(F.lag("part").over(order))).cast("int")
    opened = parts.withColumn("opens", opens).withColumn(
        "window", F.greatest(F.lit(1), F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # What the new turns and the system turn leave of each window's budget.
    left = F.lit(budget) - system_tokens - F.sum(new_tokens).over(Window.partitionBy("conv_id", "chunk", "window"))
    opened = opened.withColumn("left", left)

    def later(steps: int) -> F.Column:
        """The window that opens ``steps`` turns later, if this turn is near enough to be its context."""
        between = F.lead("before", steps).over(order) - F.col("before")
        near = between <= F.least(F.lit(history), F.lead("left", steps).over(order))
        return F.when((F.lead("opens", steps).over(order) == 1) & near, F.lead("window", steps).over(order))

    repeated = F.array_compact(F.array(*[later(steps) for steps in range(1, history_turns + 1)]))
    # The system turn goes into every window that has room for it, and is new in the first one or alone.
    roomy = F.collect_set(F.when(F.col("left") >= 0, F.col("window"))).over(chunk)
    system_new = F.when(F.array_contains("roomy", F.lit(1).cast("long")), 1).otherwise(0)
    own = F.when(F.col("is_own") & (system_new == 0), F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<long>"))
    shown = F.when(F.col("is_system"), F.concat(own, "roomy")).otherwise(F.concat(F.array("window"), F.col("repeated")))
    return (
        opened.withColumn("repeated", repeated)
        .withColumn("roomy", roomy)
        .withColumn("system_new", system_new)
        .withColumn("shown", F.explode(shown))
        .withColumn(
            "is_new",
            F.when(F.col("is_system"), F.col("is_own") & (F.col("shown") == F.col("system_new"))).otherwise(
                F.col("shown") == F.col("window")
            ),
        )
        .select("conv_id", "chunk", F.col("shown").alias("window"), "place", "role", "text", "is_new")
    )


def chat_windows(
    turns: DataFrame,
    tokens: F.Column | None = None,
    budget: int = WINDOW_TOKENS,
    history: int = HISTORY_TOKENS,
    history_turns: int = HISTORY_TURNS,
) -> DataFrame:
    """Training windows of ``turns(conv_id, turn, role, text)``.

    Returns ``(conv_id, chunk, window, n_context, text, loss_spans)``: the first
    ``n_context`` turns of a window are context that another window holds as new
    turns; ``loss_spans`` are (start, length) in characters of ``text``.
    ``tokens`` is a column expression over ``turns`` with a tokenizer's counts,
    by default :func:`estimated_tokens`.
    """
    placed = _placed_turns(_numbered_turns(turns, tokens, budget), budget, history, history_turns)
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    body = escaped(F.col("text"))
    written = placed.withColumn("head", head).withColumn("body", body).withColumn(
        "piece", F.concat("head", "body", F.lit(END))
    )
    window = Window.partitionBy("conv_id", "chunk", "window").orderBy("place")
    start = F.sum(F.length("piece")).over(window) - F.length("piece") + F.length("head")
    target = F.when(
        F.col("is_new") & (F.col("role") == ASSISTANT), F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))
    )
    shown = F.array_sort(F.collect_list(F.struct("place", "piece", "target")))
    grouped = written.withColumn("target", target).groupBy("conv_id", "chunk", "window").agg(
        F.count_if(~F.col("is_new")).alias("n_context"), shown.alias("shown")
    )
    return grouped.select(
        "conv_id", "chunk", "window", "n_context",
        F.array_join(F.col("shown.piece"), "").alias("text"),
        F.array_compact(F.col("shown.target")).alias("loss_spans"),
    )


def read_turns(text: F.Column) -> F.Column:
    """The turns of a formatted window as an array of ``(role, text)``."""
    pieces = F.split(text, F.lit(END.replace("|", r"\|")))

    def turn(piece: F.Column) -> F.Column:
        head = F.substring_index(piece, "\n", 1)
        body = piece.substr(F.length(head) + 2, F.length(piece))
        return F.struct(F.url_decode(head.substr(F.lit(len(START) + 1), F.length(head))).alias("role"), unescaped(body).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_targets(text: F.Column, spans: F.Column) -> F.Column:
    """The texts under the loss mask of a window."""
    return F.transform(spans, lambda s: unescaped(text.substr((s["start"] + 1).cast("int"), s["length"].cast("int"))))


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text:
    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``.

    The digests cover every turn once, in order, and all text under the loss mask.
    """
    new = F.slice("turns", F.col("n_context").cast("int") + 1, F.size("turns"))
    said = F.transform(new, lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    read = windows.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id", "chunk", "window",
        F.size(new).alias("n_turns"),
        F.array_join(said, "").alias("said"),
        F.array_join(read_targets(F.col("text"), F.col("loss_spans")), "").alias("loss"),
        F.length("text").alias("chars"),
    )
    parts = F.array_sort(F.collect_list(F.struct("chunk", "window", "said", "loss")))
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), parts.alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    loss = F.array_join("parts.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
