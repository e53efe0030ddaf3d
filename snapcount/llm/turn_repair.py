"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. The cheapest edits that lead there are
a shortest path through a lattice of (rows read, last role written). Two
searches with heaps, one from the start and one from the ends, meet in the
middle; both go on until every crossing of least cost is known. Of all
cheapest paths, the one whose edits spell the least text wins.

Spark finds the faults and puts each conversation's rows in order; the search
sees one letter for each row's role and one for its fault.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapcount.session import ship_package

WHITE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3  # added when a truncated row stays
# The role that may follow each last role, for rows that keep theirs; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

Node = tuple[int, str]
Edge = tuple[str, int, Node]


def edits_from(node: Node, roles: str, faults: str) -> Iterator[Edge]:
    """``(edit, cost, next node)`` of each edit that is allowed at a node."""
    row, last = node
    written = FOLLOWS[last][-1]  # what a new or renamed turn has to be
    yield INSERT, COSTS[INSERT], (row, written)
    if row < len(roles):
        yield DELETE, COSTS[DELETE], (row + 1, last)
        if faults[row] not in "bd":
            extra = CUT_OFF if faults[row] == "t" else 0
            yield REROLE, COSTS[REROLE] + extra, (row + 1, written)
            if roles[row] in FOLLOWS[last]:
                yield KEEP, COSTS[KEEP] + extra, (row + 1, roles[row])


def edits_to(node: Node, roles: str, faults: str) -> Iterator[Edge]:
    """``(edit, cost, previous node)`` of each edit that leads to a node."""
    row, last = node
    for before in [(r, q) for r in (row - 1, row) if r >= 0 for q in FOLLOWS]:
        for edit, cost, after in edits_from(before, roles, faults):
            if after == node:
                yield edit, cost, before


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the least text among equals.

    ``roles`` has one letter a row (``s``, ``u``, ``a`` or another), ``faults``
    one of ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) and ``.``.
    """
    sides = (edits_from, edits_to)
    starts = ([(0, "")], [(len(roles), last) for last in ENDS])
    cost: list[dict[Node, int]] = [dict.fromkeys(nodes, 0) for nodes in starts]
    done: list[set[Node]] = [set(), set()]
    heaps = [[(0, node) for node in nodes] for nodes in starts]
    least = min((0 for node in starts[0] if node in cost[1]), default=float("inf"))
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        spent, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        for _, price, after in sides[side](node, roles, faults):
            total = spent + price
            if total < cost[side].get(after, float("inf")):
                cost[side][after] = total
                heappush(heaps[side], (total, after))
            if after in cost[1 - side]:
                least = min(least, total + cost[1 - side][after])
    done[1].update(starts[1])
    spent, left = ({node: cost[side][node] for node in done[side]} for side in (0, 1))
    return int(least), least_text(roles, faults, spent, left, int(least))


def least_text(roles: str, faults: str, spent: dict[Node, int], left: dict[Node, int], least: int) -> str:
    """Letters of the cheapest path whose letters are least, given both searches' settled costs.

    Every node of a cheapest path is settled on one side at least. Those that
    only the first search settled get the cost that is left from the crossings
    behind them; the path then follows the least letter that stays cheapest.
    """
    crossings = [
        node for node, so_far in spent.items()
        if node not in left and any(left.get(after) == least - so_far - price for _, price, after in edits_from(node, roles, faults))
    ]
    while crossings:
        node = crossings.pop()
        left[node] = least - spent[node]
        crossings += [before for _, price, before in edits_to(node, roles, faults) if before not in left and spent.get(before) == spent[node] - price]
    node, letters = (0, ""), []
    while node[0] < len(roles) or node[1] not in ENDS or left[node]:
        edit, _, node = min((e, p, after) for e, p, after in edits_from(node, roles, faults) if left.get(after) == left[node] - p)
        letters.append(edit)
    return "".join(letters)


def written_turns(roles: str, edits: str) -> list[dict]:
    """Each turn that the edits leave: its ``row``, null if inserted, and its ``role``, null if it keeps its own."""
    turns, row, last = [], 0, ""
    for edit in edits:
        if edit != DELETE:
            last = roles[row] if edit == KEEP else FOLLOWS[last][-1]
            turns.append({"row": None if edit == INSERT else row, "role": None if edit == KEEP else NAMES[last]})
        row += edit != INSERT
    return turns


PLAN_TYPE = "struct<cost:long,edits:string,turns:array<struct<row:int,role:string>>>"


def plan_repairs(roles: pa.Array, faults: pa.Array) -> pa.Array:
    """The cheapest repair of each conversation; equal ones are searched once a batch."""
    pairs = list(zip(roles.to_pylist(), faults.to_pylist(), strict=True))
    plans = {}
    for pair in set(pairs):
        cost, edits = cheapest_edits(*pair)
        plans[pair] = {"cost": cost, "edits": edits, "turns": written_turns(pair[0], edits)}
    turn = pa.struct([("row", pa.int32()), ("role", pa.string())])
    return pa.array([plans[pair] for pair in pairs], pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("turns", pa.list_(turn))]))


def row_fault(role: Column, text: Column, earlier: Column) -> Column:
    """A row's first fault: ``b`` without text, ``d`` seen earlier, ``t`` without an end mark, else a dot."""
    end = F.rtrim(text, F.lit(WHITE))
    return F.when(end == "", "b").when(earlier, "d").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Rows are read by turn, nulls first, ties by role and text. Null roles and
    texts are empty. A row that repeats an earlier one's role and text is a
    duplicate. Only roles that begin with s, u or a can stay. An empty table
    gives an empty result. The repaired conversation is one value, so a
    conversation has to fit into a task's memory.

    Returns ``conv_id``; the counts ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbouring
    roles out of order); ``cost`` and ``edits`` of the repair, a letter each
    for keeping, renaming, deleting and inserting a turn; and ``turns``, the
    repaired conversation as an array of ``role`` and ``text``.
    """
    ship_package(turns.sparkSession)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("place", place)
        .withColumn("fault", row_fault(F.col("role"), F.col("text"), earlier))
        .withColumn("initial", F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("-"))
    )
    gathered = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "turn", "role", "text", "fault", "initial"))).alias("rows")
    )
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    pairs = F.zip_with("rows.initial", F.slice("rows.initial", F.lit(2), F.size("rows")), lambda a, b: F.concat(a, b))
    plan = F.arrow_udf(plan_repairs, PLAN_TYPE)(F.array_join("rows.initial", ""), F.array_join("rows.fault", ""))

    def counted(fault: str) -> Column:
        return F.size(F.filter("rows.fault", lambda f: f == fault)).cast("long")

    def repaired(turn: Column) -> Column:
        row = F.get("rows", turn["row"])
        return F.struct(F.coalesce(turn["role"], row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))

    return gathered.withColumn("plan", plan).select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        counted("b").alias("blank"), counted("d").alias("duplicate"), counted("t").alias("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin(*LEGAL_PAIRS))).cast("long").alias("illegal"),
        "plan.cost", "plan.edits", F.transform("plan.turns", repaired).alias("turns"),
    )
