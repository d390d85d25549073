"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation is empty, or an optional system turn and then one or more pairs
of a user and an assistant turn. Every conversation gets the cheapest edits that make
it sound: Keep a row (0), Rerole it to user or assistant (2), Delete it (3), or Insert
an empty turn (2). Blank and duplicate rows must go; a row kept although it is cut off
costs 1 more. Of equally cheap edits those win whose initials come first in ASCII.

The edits are found in one pass over a conversation's rows. For each part of the
pattern that the rows so far can end in, the pass holds the cheapest edits as a linked
node, so that edits with a common beginning share it. Nodes know their ancestors at
every power of two and a rolling hash of all edits up to them; two equally cheap
audits are compared at their first difference, which a binary search over the
ancestors finds. Where hashes of different edits collide, the links show it and the
edits are compared one by one. As soon as all candidates share a beginning, it is
returned and dropped, so a long conversation does not fill the memory.

Texts take no part in that pass: they are joined to the edits afterwards.

Null roles and texts count as empty. Rows are ordered by turn, null first, then by
role and text. Turns with a null conversation id form one conversation. Other columns
are not read. An empty table gives no edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import ship_package

SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = ("su", "ua", "au")

# Where a conversation stands: nothing yet, after the system turn, after a user's turn,
# after an assistant's. What each kind of role leads to, and the role it lacks next.
START, BRIEFED, ASKED, ANSWERED = range(4)
LEADS_TO = {START: {"s": BRIEFED, "u": ASKED}, BRIEFED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
LACKS = {START: ("user", ASKED), BRIEFED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
SETTLE_ROWS = 1024


class Edit:
    """An edit, linked to those before it; `cost` is that of all up to it."""

    __slots__ = ("cost", "depth", "edit", "hash", "role", "up")

    def __init__(self, before: Edit | None, edit: str = "", role: str | None = None, cost: int = 0):
        self.edit, self.role, self.cost, self.depth, self.hash, self.up = edit, role, cost, 0, 0, []
        if before is not None:
            self.depth = before.depth + 1
            self.hash = (before.hash * HASH_BASE + ord(edit)) % HASH_PRIME
            node, k = before, 0
            while True:
                self.up.append(node)
                if len(node.up) <= k:
                    break
                node, k = node.up[k], k + 1

    def at(self, depth: int) -> Edit:
        """The ancestor at `depth`, or the edit itself if it is no deeper."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the initials up to `a` come before those up to `b` in ASCII."""
    x, y = a.at(b.depth), b.at(a.depth)
    if x.hash != y.hash:
        for k in reversed(range(len(x.up))):
            if k < len(x.up) and x.up[k].hash != y.up[k].hash:
                x, y = x.up[k], y.up[k]
    first = x, y
    while x is not y:  # one step, unless hashes of different edits were equal
        if x.edit != y.edit:
            first = x, y
        x, y = x.up[0], y.up[0]
    return first[0].edit < first[1].edit or (first[0].edit == first[1].edit and a.depth < b.depth)


class Repair:
    """The cheapest edits of one conversation, row by row."""

    def __init__(self) -> None:
        self.row, self.made, self.settle_at = 0, 0, SETTLE_ROWS
        self.best = {START: Edit(None)}
        self._insert(self.best)

    def _offer(self, best: dict[int, Edit], state: int, before: Edit, edit: str, role: str | None, cost: int) -> bool:
        known, cost = best.get(state), before.cost + cost
        if known is not None and known.cost < cost:
            return False
        node = Edit(before, edit, role, cost)
        if known is not None and known.cost == cost and not precedes(node, known):
            return False
        best[state] = node
        self.made += 1
        return True

    def _insert(self, best: dict[int, Edit]) -> None:
        changed = True
        while changed:
            changed = False
            for state, last in list(best.items()):
                role, after = LACKS[state]
                changed |= self._offer(best, after, last, "I", role, INSERT)

    def add(self, initial: str, fault: str | None) -> None:
        best: dict[int, Edit] = {}
        cut = CUT_OFF if fault == "truncated" else 0
        for state, last in self.best.items():
            self._offer(best, state, last, "D", None, DELETE)
            if fault is None or cut:
                if initial in LEADS_TO[state]:
                    self._offer(best, LEADS_TO[state][initial], last, "K", None, cut)
                role, after = LACKS[state]
                self._offer(best, after, last, "R", role, REROLE + cut)
        self._insert(best)
        # Whatever can follow these could follow an answered conversation at less cost.
        answered = best[ANSWERED].cost
        if BRIEFED in best and best[BRIEFED].cost > answered:
            del best[BRIEFED]
        if START in best and best[START].cost > answered + DELETE:
            del best[START]
        self.best = best

    def settled(self) -> list[tuple]:
        """The edits that all candidates share, once per many rows; they are dropped here."""
        if self.made < self.settle_at:
            return []
        nodes = list(self.best.values())
        shared = nodes[0]
        for node in nodes[1:]:
            shared = _common(shared, node)
        out = self._rows(shared)
        copies = {id(shared): Edit(None, cost=shared.cost)}
        for node in nodes:
            path = []
            while id(node) not in copies:
                path.append(node)
                node = node.up[0]
            for old in reversed(path):
                copies[id(old)] = Edit(copies[id(old.up[0])], old.edit, old.role, old.cost)
        self.best = {state: copies[id(node)] for state, node in self.best.items()}
        self.made, self.settle_at = len(copies), max(SETTLE_ROWS, 2 * len(copies))
        return out

    def finish(self) -> list[tuple]:
        """The remaining edits of the cheapest sound conversation."""
        best = self.best[ANSWERED]
        other = self.best.get(START)
        if other is not None and (other.cost < best.cost or other.cost == best.cost and precedes(other, best)):
            best = other
        return self._rows(best)

    def _rows(self, last: Edit) -> list[tuple]:
        path = []
        while last.depth:
            path.append(last)
            last = last.up[0]
        out = []
        for node in reversed(path):
            self.row += node.edit != "I"
            out.append((node.edit, node.role, node.cost, None if node.edit == "I" else self.row))
        return out


def _common(a: Edit, b: Edit) -> Edit:
    """The last edit that two audits share."""
    a, b = a.at(b.depth), b.at(a.depth)
    if a is b:
        return a
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and a.up[k] is not b.up[k]:
            a, b = a.up[k], b.up[k]
    return a.up[0]


def with_faults(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) with their `place` in the conversation from
    1, and as `fault` the first of blank, duplicate (role and text seen earlier) and
    truncated (the last character is no end of a sentence) that holds."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    shown = F.rtrim("text", F.lit(SPACE))
    fault = F.when(shown == "", "blank").when(F.col("seen") > 1, "duplicate").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("seen", seen).select(
        "conv_id", "turn", "role", "text", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).alias("place"), fault.alias("fault")
    )


def fault_counts(faulty: DataFrame) -> DataFrame:
    """Per conversation of `with_faults`: missing turn numbers, rows by fault, and
    neighbours whose roles do not follow each other."""
    ordered = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    pairs = faulty.select(
        "conv_id",
        "turn",
        "fault",
        (F.col("turn").isNotNull() & ~F.lag("turn").over(ordered).eqNullSafe(F.col("turn"))).alias("new_turn"),
        F.concat(F.lag(initial).over(ordered), initial).alias("pair"),
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return pairs.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin(*LEGAL_PAIRS)).alias("illegal"),
    )


def cheapest_edits(faulty: DataFrame) -> DataFrame:
    """The edits of every conversation of `with_faults`, in their order by `step`:
    `edit` (D, I, K or R), `new_role` of inserted and reroled rows, `cost` of all edits
    so far, and the `place` of the row, null for an inserted one."""
    ship_package(faulty.sparkSession)
    kind = faulty.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, current, step, out, field = None, None, 0, [], None

        def take(edits: list[tuple]) -> None:
            nonlocal step
            for edit in edits:
                step += 1
                out.append((current, step, *edit))

        for batch in batches:
            field = batch.schema.field("conv_id")
            for conv, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))):
                if repair is None or conv != current:
                    if repair is not None:
                        take(repair.finish())
                    repair, current, step = Repair(), conv, 0
                repair.add(initial, fault)
                take(repair.settled())
            if out:
                yield _edit_batch(out, field)
                out.clear()
        if repair is not None:
            take(repair.finish())
            yield _edit_batch(out, field)

    ordered = faulty.select("conv_id", F.substring("role", 1, 1).alias("initial"), "fault", "place").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(run, f"conv_id {kind}, step long, edit string, new_role string, cost long, place int")


def _edit_batch(rows: list[tuple], conv_id: pa.Field) -> pa.RecordBatch:
    columns = list(zip(*rows))
    kinds = {"step": pa.int64(), "edit": pa.string(), "new_role": pa.string(), "cost": pa.int64(), "place": pa.int32()}
    arrays = [pa.array(columns[0], conv_id.type), *(pa.array(c, k) for c, k in zip(columns[1:], kinds.values()))]
    return pa.RecordBatch.from_arrays(arrays, names=["conv_id", *kinds])


def repaired_turns(faulty: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit with the `role` and `text` it leaves, both null for a deleted row."""
    texts = faulty.select(F.col("conv_id").alias("_conv_id"), F.col("place").alias("_place"), F.col("role").alias("_role"), F.col("text").alias("_text"))
    same_row = F.col("_conv_id").eqNullSafe(F.col("conv_id")) & (F.col("_place") == F.col("place"))
    stays = F.col("edit") != "D"
    return edits.join(texts, same_row, "left").select(
        "conv_id",
        "step",
        "edit",
        "cost",
        F.when(stays, F.coalesce("new_role", "_role")).alias("role"),
        F.when(stays, F.coalesce("_text", F.lit(""))).alias("text"),
    )
