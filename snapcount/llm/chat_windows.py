"""Chat conversations formatted into training windows of a bounded number of tokens.

Prefix sums of the turns' tokens choose the windows: a conversation that fits
is one window; a longer one is cut at turns, where its prefix sum passes
multiples of half the room, so each window is between half full and full. A
turn of more than half the room is a window of its own. Every window starts
with the conversation's system turn and repeats the last turns before it, up
to a limit. The loss mask covers each assistant text once, in the window that
it is new in; system, user and repeated turns are context.

All steps are column expressions and windows over one shuffle by
conversation. Texts are sorted with spilling and gathered one window at a
time.

The template writes a turn as ``<|role|>``, a line break, the text, ``</s>``
and a line break. Texts and roles that spell out a control string of this or
another common template get a backslash after its first character, which
:func:`read_turns` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</s>\n"
# What follows the first character of each control string: <s>, </s>, <|, |>, <<SYS>>, <</SYS>>, [INST], [/INST].
CONTROL_RESTS = r"(?=s>|/s>|\||>|<SYS>>|</SYS>>|INST\]|/INST\])"
TURN_TOKENS = 6


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside each control string."""
    return F.regexp_replace(text, r"([<|\[]\\*+)" + CONTROL_RESTS, r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"([<|\[]\\*)\\" + CONTROL_RESTS, "$1")


def token_estimate(text: Column) -> Column:
    """Tokens of a text: one for every four bytes, and those of the turn's marks."""
    return (F.ceil(F.octet_length(text) / 4) + TURN_TOKENS).cast("long")


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None) -> DataFrame:
    """Format conversations into windows of at most ``budget`` tokens.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``tokens`` counts a turn's tokens, at least one (by default
    :func:`token_estimate`). A conversation's rows are read by turn, nulls
    first, ties by role and text; repeated rows are turns of their own. Null
    texts and roles are empty. A first turn whose role is ``system`` is
    repeated at the head of every window. Turns are never cut: one that does
    not fit makes a window longer than the budget. An empty table has no
    windows.

    Returns ``conv_id``, ``window`` (from 0, ascending, with gaps), ``n_new``
    and ``n_repeated`` turns, ``text`` and ``loss``, an array of ``start`` and
    ``length`` in code points of ``text``.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    blank = F.lit("")
    turns = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    sized = turns.withColumn("tokens", token_estimate(F.col("text")) if tokens is None else tokens)
    placed = (
        sized.withColumn("place", F.row_number().over(by_turn))
        .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .withColumn("is_head", (F.col("place") == 1) & (F.col("role") == "system"))
        .withColumn("total", F.sum("tokens").over(whole))
        .withColumn("head_tokens", F.max(F.when(F.col("is_head"), F.col("tokens")).otherwise(0)).over(whole))
    )
    # What a window holds besides the head and the history. Long heads leave room for one turn at least.
    room = F.greatest(F.lit(budget - history) - F.col("head_tokens"), F.lit(2))
    step = F.when(F.col("total") <= budget, F.col("total") + 1).otherwise(F.floor(room / 2))
    # Even numbers for windows of several turns, odd ones for a turn that takes more than a step.
    number = 2 * F.floor((F.col("start") - F.col("head_tokens")) / step) + (F.col("tokens") > step).cast("int")
    placed = placed.withColumn("window", F.when(F.col("is_head"), 0).otherwise(number))

    # A turn is history of the windows that begin within ``history`` tokens after it begins.
    by_start = Window.partitionBy("conv_id").orderBy("start")
    begins = F.lag("window").over(by_start) != F.col("window")
    later = F.collect_list(F.when(F.col("begins"), F.col("window"))).over(by_start.rangeBetween(1, history))
    copies = F.when(F.col("is_head"), F.array("window")).otherwise(F.concat(F.array("window"), F.col("later")))
    written = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n"), escaped(F.col("text")), F.lit(END))
    rows = (
        placed.withColumn("begins", begins)
        .withColumn("later", later)
        .select("conv_id", "place", "is_head", "role", F.col("window").alias("new_in"), written.alias("written"),
                F.length(escaped(F.col("text"))).alias("n_text"), F.explode(copies).alias("window"))
        .withColumn("is_new", F.col("window") == F.col("new_in"))
    )

    in_window = Window.partitionBy("conv_id", "window").orderBy("place")
    ends = F.sum(F.length("written").cast("long")).over(in_window)
    span = F.struct((F.col("end") - F.col("n_text") - len(END)).alias("start"), F.col("n_text").cast("long").alias("length"))
    windows = (
        rows.withColumn("end", ends)
        .groupBy("conv_id", "window")
        .agg(
            F.count_if("is_new").alias("n_new"),
            F.count_if(~F.col("is_new")).alias("n_repeated"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "written"))), lambda t: t["written"]), "").alias("text"),
            F.array_sort(F.collect_list(F.when(F.col("is_new") & (F.col("role") == "assistant"), span))).alias("loss"),
            F.max(F.when(F.col("is_head"), F.col("written"))).alias("head"),
        )
    )
    first = F.first("head").over(Window.partitionBy("conv_id").orderBy("window").rowsBetween(Window.unboundedPreceding, 0))
    lead = F.when(F.col("head").isNull(), F.col("first_head"))
    shift = F.coalesce(F.length(lead), F.lit(0))
    return windows.withColumn("first_head", first).select(
        "conv_id", "window", "n_new", (F.col("n_repeated") + lead.isNotNull().cast("long")).alias("n_repeated"),
        F.concat(F.coalesce(lead, blank), "text").alias("text"),
        F.transform("loss", lambda s: F.struct((s["start"] + shift).alias("start"), s["length"].alias("length"))).alias("loss"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Add to formatted windows what their text says: ``turns``, the new ones, and ``targets``.

    ``turns`` is an array of ``role`` and ``text``; ``targets`` holds the texts under the loss mask.
    """
    written = F.slice(F.split("text", END, -1), F.col("n_repeated").cast("int") + 1, F.col("n_new").cast("int"))

    def parsed(turn: Column) -> Column:
        mark = F.instr(turn, "|>\n")
        return F.struct(
            unescaped(F.substring(turn, F.lit(3), mark - 3)).alias("role"), unescaped(F.substring(turn, mark + 3, F.length(turn))).alias("text")
        )

    targets = F.transform("loss", lambda s: unescaped(F.substring("text", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.withColumns({"turns": F.transform(written, parsed), "targets": targets})
