"""Repair damaged conversations with the cheapest edits, however long they are.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns by turns, ending with the assistant. Turns may be kept,
given another role or deleted, and empty turns may be inserted. The cheapest
edits follow from a Viterbi search over four states, named by the last role
that was put out.

A long conversation is searched in chunks, all at once. Each starts at its end
from a speculative vector with the cost of the rest from every state. A
fix-up pass then hands each chunk what the following one found and runs those
again for which that is news. Vectors that differ only by a constant lead to
the same edits, so they count as the same; most chunks forget where they
started, and the passes soon end. The costs put together in this way say for each turn
and state which edit is best, and one walk from the front reads off the edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType

from ferry.llm.spread import joined_evenly, numbered
from ferry.llm.staging import stored

# Turns per chunk, unless a conversation then had more than MAX_CHUNKS of them.
CHUNK = 1 << 16
MAX_CHUNKS = 256

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# States: nothing yet, or the role of the last turn. From each, the state that a new or changed turn leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
# Cost from each state once no turn is left: a user turn lacks its answer, a lone system turn a question as well.
END = bytes([0, 2 * INSERT, INSERT, 0])

# A turn in one letter: blank, duplicate, or the role's initial (x for other roles), in upper case if truncated.
BLANK, DUPLICATE = "b", "d"
_STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_SPACE = r"[\x20\x09-\x0D]"

# The edits of one turn: insertions before it, its own edit, and insertions that end the conversation.
_EDITS_OF_TURN = re.compile("I*[DKR](?:I+$)?")


@lru_cache(maxsize=None)
def step(turn: str, after: bytes) -> tuple[bytes, str]:
    """Costs from each state before a turn, the least being 0, and the best edit there, ties by letter."""
    late = TRUNCATED if turn.isupper() else 0
    own = _STATE_OF.get(turn.lower())
    edits = []
    for state, to in enumerate(FOLLOWING):
        costs = {"D": DELETE + after[state]}
        if turn not in (BLANK, DUPLICATE):
            costs["R"] = REROLE + late + after[to]
            if own == to or (own == SYSTEM and state == START):
                costs["K"] = late + after[own]
        edits.append(costs)
    best = [min(costs.values()) for costs in edits]
    for _ in range(2):
        best = [min(cost, INSERT + best[to]) for cost, to in zip(best, FOLLOWING)]
    choices = ""
    for costs, cost, to in zip(edits, best, FOLLOWING):
        costs["I"] = INSERT + best[to]
        choices += min(edit for edit in costs if costs[edit] == cost)
    return bytes(cost - min(best) for cost in best), choices


def costs_before(turns: str, end: bytes) -> bytes:
    for turn in reversed(turns):
        end = step(turn, end)[0]
    return end


def walk(turns: str, end: bytes, state: int, last: bool) -> tuple[str, int]:
    """The best edits of these turns from ``state`` on, and the state they lead to."""
    choices = []
    for turn in reversed(turns):
        end, best = step(turn, end)
        choices.append(best)
    edits = []
    for turn, best in zip(turns, reversed(choices)):
        while (edit := best[state]) == "I":
            edits.append(edit)
            state = FOLLOWING[state]
        edits.append(edit)
        if edit != "D":
            state = SYSTEM if edit == "K" and turn in "sS" else FOLLOWING[state]
    while last and state in (SYSTEM, USER):
        edits.append("I")
        state = FOLLOWING[state]
    return "".join(edits), state


@F.pandas_udf(BinaryType())
def _costs_before(turns: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([costs_before(t, e) for t, e in zip(turns, end)], dtype=object)


@F.pandas_udf(ArrayType(IntegerType()))
def _exits(turns: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([[walk(t, e, state, False)[1] for state in range(4)] for t, e in zip(turns, end)])


@F.pandas_udf(StringType())
def _edits(turns: pd.Series, end: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([walk(*turn)[0] for turn in zip(turns, end, state, last)], dtype=object)


def _fault(text: str) -> Column:
    return (F.when(~F.col(text).rlike(r"[^\x20\x09-\x0D]"), BLANK)
            .when(~F.col(text).rlike(rf"[.!?]{_SPACE}*\z"), "truncated"))


def _chunks(rows: DataFrame, chunk: int) -> DataFrame:
    """``conv, part, parts, turns`` and ``turn, role, digest`` of the first turn of every chunk."""
    # Only what the search needs is numbered: faults and digests, not the texts.
    light = rows.select("conv", "turn", "role", "digest", _fault("text").alias("fault"),
                        F.concat(F.encode("conv", "utf-8"), "digest").alias("same"))
    placed = stored(numbered(light, ["conv"], ["turn", "role", "digest"], "turns_in_order"), "turns_numbered")
    groups = stored(placed.groupBy("same").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1"), "repeated_turns")
    placed = joined_evenly(placed, groups, "same", "copies", F.xxhash64("conv", "rank"))
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("x")
    letter = (F.when(F.col("fault") == BLANK, BLANK).when(F.col("rank") > F.col("first"), DUPLICATE)
              .when(F.col("fault").isNotNull(), F.upper(initial)).otherwise(initial))
    length = F.greatest(F.lit(chunk), F.ceil(F.col("size") / MAX_CHUNKS))
    turn = F.struct("rank", letter.alias("letter"))
    return (placed.withColumn("length", length).withColumn("part", F.floor(F.col("rank") / F.col("length")))
            .groupBy("conv", "part", F.ceil(F.col("size") / F.col("length")).alias("parts"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["letter"]), "").alias("turns"),
                 F.min(F.struct("rank", "turn", "role", "digest")).alias("first"))
            .select("conv", "part", "parts", "turns", "first.turn", "first.role", "first.digest"))


def _settled(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``end``, the costs from each state after the chunk, all true but for a constant."""
    # To begin with, every chunk takes its own end for that of the conversation.
    chunks = stored(chunks.withColumn("end", F.lit(END)).withColumn("costs", _costs_before("turns", "end")), "repair_pass")
    while True:
        told = chunks.where("part > 0").select("conv", (F.col("part") - 1).alias("part"), F.col("costs").alias("told"))
        heard = chunks.join(told, ["conv", "part"], "left").withColumn("news", F.col("told") != F.col("end"))
        if heard.where("news").isEmpty():
            return chunks.drop("costs")
        again = heard.where("news").withColumn("end", F.col("told")).withColumn("costs", _costs_before("turns", "end"))
        kept = heard.where("news IS NULL OR NOT news")
        chunks = stored(kept.unionByName(again).select(chunks.columns), "repair_pass")


def _edited(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``edits``, the letters of the best edits of their turns."""
    whole = chunks.where("parts = 1").withColumn("end", F.lit(END)).withColumn("state", F.lit(START))
    long = _settled(chunks.where("parts > 1"))
    # Where each chunk starts follows from the exits of those before it, at most MAX_CHUNKS short lists.
    exits = (long.select("conv", "part", _exits("turns", "end").alias("exits")).groupBy("conv")
             .agg(F.array_sort(F.collect_list(F.struct("part", "exits"))).alias("all")))
    states = F.aggregate("all", F.array(F.lit(START)),
                         lambda found, chunk: F.concat(found, F.array(chunk["exits"][F.element_at(found, -1)])))
    starts = exits.select("conv", F.posexplode(states).alias("part", "state"))
    long = long.join(starts.withColumn("part", F.col("part").cast("long")), ["conv", "part"])
    return whole.unionByName(long).withColumn(
        "edits", _edits("turns", "end", "state", F.col("part") == F.col("parts") - 1))


_TURNS = "conv string, turn long, role string, text string, new_role string, edit string, fault string"


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns with their edits, from sorted turns among which each chunk's edits come before its first turn."""
    conv, state, edits = None, START, []
    for batch in batches:
        out = []
        for its_conv, turn, role, text, letters, planned in zip(
                *(batch[c] for c in ("conv", "turn", "role", "text", "turns", "edits"))):
            if its_conv != conv:
                conv, state, edits = its_conv, START, []
            if planned is not None:
                edits.append(zip(letters, _EDITS_OF_TURN.finditer(planned)))
                continue
            while (found := next(edits[0], None)) is None:
                edits.pop(0)
            letter, planned = found
            fault = {BLANK: "blank", DUPLICATE: "duplicate"}.get(letter, "truncated" if letter.isupper() else None)
            for edit in planned.group():
                if edit == "D":
                    out.append((conv, turn, role, text, None, edit, fault))
                    continue
                kept_system = edit == "K" and letter in "sS"
                state = SYSTEM if kept_system else FOLLOWING[state]
                new = role if edit == "K" else ROLE_OF[state]
                out.append((conv, None, None, "", new, edit, None) if edit == "I" else
                           (conv, turn, role, text, new, edit, fault))
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in _TURNS.split(", ")])
        yield frame.astype({"turn": "Int64"})


def _with_conv(rows: DataFrame) -> DataFrame:
    return rows.withColumn("conv", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")))


def repaired_turns(rows: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every turn of ``conv_id, turn, role, text`` with its edit, and the inserted ones, in order.

    Returns ``conv, turn, role, text, new_role, edit, fault``. ``conv`` is ``=`` and the ``conv_id``, or empty for null:
    turns without a conversation count as one. ``edit`` is Keep, Rerole, Delete or Insert by its initial;
    ``new_role`` is null for what is deleted, ``turn`` and ``role`` are null for what is inserted. Rows lie sorted by
    conversation within partitions, in the order in which they are to be read.

    ``fault`` is the first of: ``blank`` (no text but white space), ``duplicate`` (role and text seen earlier),
    ``truncated`` (no full stop, exclamation or question mark at the end). Deleting costs 2 and is required for
    the first two, another role 1, an inserted turn 5; a truncated turn that stays adds 5. Among equally cheap
    edits, those whose letters come first are taken.

    Turns are in order of ``turn``, null first, then role and digest of the text. Null roles and texts count as one
    space. Texts count whole, however long. No rows give no rows; other columns are ignored.
    """
    rows = _with_conv(rows).select("conv", F.col("turn").cast("long").alias("turn"),
                                   *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("digest", F.unhex(F.sha2(
        F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)))
    edits = _edited(stored(_chunks(rows, chunk), "repair_chunks")).select(
        "conv", "turn", "role", "digest", F.lit(None).cast("string").alias("text"), "turns", "edits")
    empty = F.lit(None).cast("string")
    both = edits.unionByName(rows.withColumn("turns", empty).withColumn("edits", empty))
    return (both.repartition("conv").sortWithinPartitions("conv", "turn", "role", "digest", F.col("edits").isNull())
            .drop("digest").mapInPandas(_apply, _TURNS))


_REPORT = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


class _Report:
    """What is counted while the turns of one conversation pass by."""

    def __init__(self, conv: str):
        self.conv, self.faults, self.audit, self.text = conv, {}, [], sha256()
        self.first = self.turn = self.before = None
        self.turns = self.illegal = self.cost = self.put_out = 0

    def add(self, turn, role, text, new_role, edit, fault) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
        if edit != "I":
            self.faults[fault] = self.faults.get(fault, 0) + 1
            initial = role[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.cost += TRUNCATED if fault == "truncated" else 0
            self.text.update(f"{chr(10) if self.put_out else ''}{new_role}:{text}".encode())
            self.put_out += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return (self.conv, gaps, *(self.faults.get(f, 0) for f in ("blank", "duplicate", "truncated")), self.illegal,
                self.cost, "".join(self.audit), self.text.hexdigest())


def _report(batches: Iterator) -> Iterator:
    names = [c.split()[0] for c in _REPORT.split(", ")]
    report = None
    for batch in batches:
        done = []
        for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if report is None or conv != report.conv:
                if report:
                    done.append(report.row())
                report = _Report(conv)
            report.add(*turn)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done])
    if report:
        yield pa.RecordBatch.from_pylist([dict(zip(names, report.row()))])


def repair_conversations(rows: DataFrame, conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: what was wrong with it and how it is repaired.

    ``gaps`` counts the numbers missing between the first and last ``turn``, ``illegal`` the neighbours whose roles
    cannot follow each other; ``blank, duplicate, truncated`` count faults, ``cost`` and ``audit`` are
    those of the edits (see :func:`repaired_turns`), and ``repaired_sha256`` is the digest of the repaired turns, each
    ``role:text``, joined by newlines. A conversation without rows has zeros, no edits and the digest of empty text.
    """
    # The turns come sorted by conversation, so the report reads them as they pass, without keeping them.
    found = repaired_turns(rows, chunk).mapInArrow(_report, _REPORT)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (_with_conv(conversations.select("conv_id").distinct()).join(found, "conv", "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
