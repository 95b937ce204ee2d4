"""Repairing the structure of chat conversations with the fewest edits.

Turns are checked for faults; the cheapest edits that make the roles alternate
are then a shortest path through a lattice of turns and role states with small
integer costs. The auction algorithm finds it: every node has a price, never
more than its true distance from the end. A path grows along an arc that its
last node's price allows, and where there is none the price rises and the path
shrinks. Where prices have converged, the arcs that fit them exactly are those
of all cheapest paths, from which the first in ASCII order is traced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.sinks.workspace import checkpoint_root

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# Role states: nothing yet, after a system turn, after a user's, after an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# For each state, the state after a turn whose role starts with the letter, where it may stand.
AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
# What is left to pay after the last turn: a conversation is empty or ends with an assistant's turn.
END = (0, NEVER, NEVER, 0)

# Faults, in the order in which they count.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
FINDINGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
ADJACENT = frozenset(("su", "ua", "au"))
WHITE_SPACE = " \t\n\x0b\f\r"
# Turns whose prices settle together, so that long conversations take more steps, not longer ones.
STRETCH = 16


def other_speaker(state: int) -> int:
    """The state after the turn that a user or an assistant may take next."""
    return ASSISTANT if state == USER else USER


class Stretch:
    """Lattice nodes (place, state) of successive turns, each turn a role's letter and a fault.

    ``ends`` is what each state still costs after the last turn.
    """

    def __init__(self, turns: list[str], ends: tuple[int, ...], final: bool) -> None:
        self.turns, self.ends, self.final = turns, ends, final
        self.prices = [[0] * 4 for _ in range(len(turns) + 1)]

    def arcs(self, place: int, state: int) -> list[tuple[str, int, int, int]]:
        """``(edit, cost, place, state)`` of every edit possible at a node, in ASCII order."""
        insert = (INSERT, INSERT_COST, place, other_speaker(state))
        if place == len(self.turns):
            return [insert] if self.final else []
        letter, fault = self.turns[place]
        out = [(DELETE, DELETE_COST, place + 1, state), insert]
        if fault in (TRUNCATED, SOUND):
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            if letter in AFTER[state]:
                out.append((KEEP, extra, place + 1, AFTER[state][letter]))
            out.append((REROLE, REROLE_COST + extra, place + 1, other_speaker(state)))
        return out

    def settle(self, place: int, state: int) -> int:
        """Run the auction from a node until its price is its distance from the end."""
        prices, path = self.prices, [(place, state)]
        while True:
            place, state = path[-1]
            least, following = self.ends[state] if place == len(self.turns) else NEVER, None
            for _, cost, p, s in self.arcs(place, state):
                if cost + prices[p][s] < least:
                    least, following = cost + prices[p][s], (p, s)
            if prices[place][state] < least:
                prices[place][state] = least
                if len(path) > 1:
                    path.pop()
            elif following:
                path.append(following)
            else:
                start, at = path[0]
                return prices[start][at]

    def trace(self, state: int) -> tuple[str, int]:
        """The first in ASCII order of the cheapest edits from ``state``, and the state after them."""
        place, edits = 0, ""
        while place < len(self.turns) or (self.final and self.ends[state]):
            price = self.settle(place, state)
            for edit, cost, p, s in self.arcs(place, state):
                # Prices only rise: an arc that fits before its end has settled may not fit afterwards.
                if cost + self.prices[p][s] == price and cost + self.settle(p, s) == price:
                    edits, place, state = edits + edit, p, s
                    break
        return edits, state


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits' initials in order."""
    stretches, ends, cost = [], END, 0
    for start in reversed(range(0, len(turns), STRETCH)):
        stretch = Stretch(turns[start : start + STRETCH], ends, not stretches)
        stretches.append(stretch)
        starts = [stretch.settle(0, state) for state in range(4 if start else 1)]
        # Passing on differences only keeps prices small, however long the conversation.
        cost += min(starts)
        ends = tuple(price - min(starts) for price in starts)
    state, edits = NOTHING, []
    while stretches:
        traced, state = stretches.pop().trace(state)
        edits.append(traced)
    return cost, "".join(edits)


def marked_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, mark``: the mark is the role's first letter and the turn's first fault.

    A turn is blank without any sign but white space, a duplicate when its role
    and text came before in the conversation, truncated when its last sign ends
    no sentence. All turns of a conversation end up in one partition, in order:
    by number, those without one first, ties by role and text.
    """
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(trimmed == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    )
    letter = F.rpad(F.substring(F.coalesce("role", F.lit("")), 1, 1), 1, "-")
    return (
        conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
        .withColumn("mark", F.concat(letter, fault))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )


def _findings(turns: list[int | None], marks: list[str]) -> tuple[int | str, ...]:
    known = {t for t in turns if t is not None}
    faults = [mark[1] for mark in marks]
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
        sum(a[0] + b[0] not in ADJACENT for a, b in zip(marks, marks[1:])),
        *cheapest_edits(marks),
    )


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    types = [key, *[pa.int64()] * len(FINDINGS), pa.string()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *FINDINGS, "audit"])


def structure_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost of repairing it and the edits that do.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    roles may not follow each other. ``audit`` has a letter per edit: Delete,
    Insert (an empty turn of a user or an assistant), Keep, Rerole. Blank and
    duplicate turns can only be deleted; a truncated turn that stays costs
    extra. Of equally cheap repairs the first in ASCII order is taken. Turns
    without ``conv_id`` are one conversation. Texts are not held: a task keeps a
    turn's number and mark only while it reads a conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, marks = None, [], []
        for batch in batches:
            done = []
            for conversation, turn, mark in zip(*(c.to_pylist() for c in batch.columns)):
                if marks and conversation != current:
                    done.append((current, *_findings(turns, marks)))
                    turns, marks = [], []
                current = conversation
                turns.append(turn)
                marks.append(mark)
            key = batch.column(0).type
            yield _batch(done, key)
        if marks:
            yield _batch([(current, *_findings(turns, marks))], key)

    key = conversations.schema["conv_id"].dataType.simpleString()
    marked = marked_turns(conversations).select("conv_id", F.col("turn").cast("long"), "mark")
    return marked.mapInArrow(run, f"conv_id {key}, {', '.join(f'{n} long' for n in FINDINGS)}, audit string")


def repaired_turns(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """The turns that ``report`` leaves of each conversation: ``conv_id, place, edit, role, text``.

    ``place`` counts from 0. A conversation's turns come in order and from one
    partition, so a reader of that partition needs no further sort. Each
    conversation's edits are sorted in front of its turns and applied while
    these stream by.
    """
    nothing = F.lit(None)
    edits = report.select("conv_id", F.lit(0).alias("kind"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), F.col("audit").alias("text"))
    turns = conversations.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), "role", "text")
    streamed = edits.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, NOTHING
        for batch in batches:
            out = []
            for conversation, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    audit, at, place, state = text, 0, 0, NOTHING
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        state = AFTER[state][role[0]] if edit == KEEP else other_speaker(state)
                        out.append((conversation, place, edit, role if edit == KEEP else NAMES[state], text))
                        place += 1
                while audit[at : at + 1] == INSERT:
                    state = other_speaker(state)
                    out.append((conversation, place, INSERT, NAMES[state], ""))
                    at, place = at + 1, place + 1
            columns = list(zip(*out)) or [()] * 5
            types = (batch.column(0).type, pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "edit", "role", "text"])

    key = conversations.schema["conv_id"].dataType.simpleString()
    return streamed.select("conv_id", "kind", "role", "text").mapInArrow(run, f"conv_id {key}, place long, edit string, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, for turns in the order of ``repaired_turns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text or ''}".encode())
            key = batch.column(0).type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], key), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], key), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    key = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {key}, sha256 string")


def repair_digest(conversations: DataFrame) -> DataFrame:
    """``structure_report`` with ``repaired_sha256`` of the repaired conversation's ``role:text`` lines."""
    checkpoint_root(conversations.sparkSession)
    report = structure_report(conversations).checkpoint()
    digests = conversation_digests(repaired_turns(conversations, report)).withColumnRenamed("conv_id", "repaired")
    return report.join(digests, report["conv_id"].eqNullSafe(digests["repaired"]), "left").select(
        *report.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    )
