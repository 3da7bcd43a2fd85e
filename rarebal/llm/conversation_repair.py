"""Repairing the turns of damaged conversations with as few edits as possible.

A repaired conversation may open with a system turn; then user and assistant take turns, and the assistant
has the last word. An edit keeps a turn, gives it the role user or assistant, deletes it, or inserts an
empty turn. Blank turns and repeated ones must go.

What an edit costs depends only on a turn's role and fault, so a conversation becomes a short text of one
symbol per turn. The cheapest edits come from a dynamic programme over that text. It walks backward and
stores the costs of the four states only at about sqrt(n) checkpoints. Then it walks forward, computes the
costs of one block at a time again, and takes the first edit in alphabetical order that keeps the total.

Turns are put in order by a range partitioning, so a long conversation is spread over many tasks until
only its symbols are left. Its texts are then edited in one stream of turns that is never held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebal.workspace import checkpoint

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 0, 2, 3, 2, 1

# A turn's symbol is a letter: its role's initial (s, u, a or another) times four, plus its fault.
INITIALS = "sua"
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)

# States of a repaired conversation: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that the next user or assistant turn must have in each state, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
ENDS = (START, ASSISTANT)

BLANKS = " \t\n\r\x0b\x0c"
#: First characters of a text that decide on the order of turns with one number and role.
ORDERING_CHARS = 40
ORDER = ("turn", "role", "head", "digest")

Costs = tuple[int, int, int, int]


def _kept(state: int, symbol: int) -> int | None:
    """The state after a turn that keeps its role, or None if the role can't follow."""
    initial = symbol // 4
    if initial == 0:
        return SYSTEM if state == START else None
    after = NEXT[state][1]
    return after if initial < 3 and after == (USER, ASSISTANT)[initial - 1] else None


def _edits(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: initial, cost and the state after it."""
    yield "D", DELETE_COST, state
    if symbol % 4 in (SOUND, CUT_OFF):
        cut = CUT_OFF_COST if symbol % 4 == CUT_OFF else 0
        if (after := _kept(state, symbol)) is not None:
            yield "K", KEEP_COST + cut, after
        yield "R", REROLE_COST + cut, NEXT[state][1]


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs by state if turns may be inserted first."""
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER] = min(user, INSERT_COST + assistant)
    costs[ASSISTANT] = min(assistant, INSERT_COST + user)
    return tuple(min(costs[s], INSERT_COST + costs[NEXT[s][1]]) for s in range(4))


AT_END = _with_inserts([0 if s in ENDS else float("inf") for s in range(4)])


@lru_cache(maxsize=1 << 14)
def _before(after: Costs, symbol: int) -> Costs:
    """Least costs by state before a turn, from those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(s, symbol)) for s in range(4)])


def _step_back(costs: Costs, symbol: int) -> Costs:
    # Only differences matter, and few of them occur, so each is worked out once.
    least = min(costs)
    return tuple(c + least for c in _before(tuple(c - least for c in costs), symbol))


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of several, the first in alphabetical order."""
    turns = [s - ord("A") for s in symbols]
    block = isqrt(len(turns)) + 1
    costs, checkpoints = AT_END, {}
    for at in range(len(turns), 0, -1):
        if at % block == 0 or at == len(turns):
            checkpoints[at] = costs
        costs = _step_back(costs, turns[at - 1])
    total, state, initials = int(costs[START]), START, []
    for first in range(0, len(turns), block):
        last = min(first + block, len(turns))
        ahead = [checkpoints[last]]
        for at in range(last - 1, first, -1):
            ahead.append(_step_back(ahead[-1], turns[at]))
        for at in range(first, last):
            after, edited = ahead.pop(), False
            while not edited:
                options = [(i, cost + after[to], to, True) for i, cost, to in _edits(state, turns[at])]
                inserted = NEXT[state][1]
                options.append(("I", INSERT_COST + _step_back(after, turns[at])[inserted], inserted, False))
                least = min(option[1] for option in options)
                initial, _, state, edited = min(option for option in options if option[1] == least)
                initials.append(initial)
    while state not in ENDS:
        state = NEXT[state][1]
        initials.append("I")
    return total, "".join(initials)


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with all that their order and their faults depend on, in place of their texts."""
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", F.substring(text, 1, ORDERING_CHARS).alias("head"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.when(bare == "", BLANK).when(~F.right(bare, F.lit(1)).isin(*".!?"), CUT_OFF).otherwise(SOUND).alias("fault"),
        text.alias("text"),
    )


def _symbols(initial: Column, fault: Column) -> Column:
    return F.char(F.lit(ord("A")) + initial * 4 + fault)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ordered turns as one row per conversation: its symbols, first and last turn number, and how many there are."""
    now, symbols, low, high, n, schema = None, [], None, None, 0, None

    def piece() -> pa.RecordBatch:
        values = now, "".join(symbols), low, high, n
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    for batch in batches:
        numbers = [(name, pa.int64()) for name in ("low", "high", "n")]
        schema = pa.schema([batch.schema.field("conv_id"), ("symbols", pa.string()), *numbers])
        for conv, turn, some in zip(*(column.to_pylist() for column in batch.columns)):
            if symbols and conv != now:
                yield piece()
                symbols, low, high, n = [], None, None, 0
            now = conv
            symbols.append(some)
            if turn is not None and turn != high:
                low, high, n = turn if low is None else low, turn, n + 1
    if symbols:
        yield piece()


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _planned(pieces: pd.Series) -> pd.DataFrame:
    """Faults and cheapest edits of conversations, each given as its pieces in order."""
    rows = []
    for parts in pieces:
        symbols = "".join(p["symbols"] for p in parts).encode()
        numbered = [p for p in parts if p["n"]]
        turns = sum(p["n"] for p in numbered) - sum(a["high"] == b["low"] for a, b in pairwise(numbered))
        gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - turns if numbered else 0
        initials = "".join(f"{INITIALS}?"[(s - ord("A")) // 4] for s in symbols)
        legal = sum(a + b in ("su", "ua", "au") for a, b in pairwise(initials))
        faults = [sum(symbols.count(ord("A") + 4 * i + fault) for i in range(4)) for fault in (BLANK, DUPLICATE, CUT_OFF)]
        rows.append((gaps, *faults, max(0, len(symbols) - 1) - legal, *cheapest_edits(symbols)))
    return pd.DataFrame(rows, columns=["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are taken by
    number, those without one first; equal numbers by role, then by text (its first characters, then a
    digest). A turn's first fault counts:

    - `blank`: no text, or white space only (NULL is no text);
    - `duplicate`: role and text occurred earlier in the conversation;
    - `truncated`: the text doesn't end in `.`, `!` or `?`.

    `gaps` counts the numbers missing between the first and last turn, `illegal` the neighbouring turns
    whose roles can't follow each other. `audit` has one letter per edit: Delete, Insert, Keep or Rerole.
    """
    rows = _prepared(turns)
    rows = rows.select("conv_id", F.struct(*ORDER).alias("at"), "fault")
    # The first occurrence of a role and text is marked by a row of its own, which needs no join.
    first = rows.groupBy("conv_id", "at.role", "at.digest", "fault").agg(F.min("at").alias("at"))
    marked = rows.select("*", F.lit(1).alias("n"), F.lit(0).alias("first")).union(
        first.select("conv_id", "at", "fault", F.lit(0), F.lit(1))
    )
    counted = marked.groupBy("conv_id", "at", "fault").agg(F.sum("n").cast("int").alias("n"), F.max("first").alias("first"))
    initial = F.instr(F.lit(INITIALS), F.left("at.role", F.lit(1)))
    initial = F.when(F.length("at.role") > 0, initial).otherwise(0)
    initial = F.when(initial == 0, len(INITIALS)).otherwise(initial - 1)
    own = _symbols(initial, F.col("fault"))
    again = _symbols(initial, F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE))
    symbols = F.when(F.col("first") == 1, F.concat(own, F.repeat(again, F.col("n") - 1))).otherwise(F.repeat(again, F.col("n")))
    lines = counted.select("conv_id", "at", F.col("at.turn").alias("turn"), symbols.alias("symbols"))
    lines = lines.repartitionByRange("conv_id", "at").sortWithinPartitions("conv_id", "at").drop("at")
    conv_type = lines.schema["conv_id"].dataType.simpleString()
    pieces = lines.mapInArrow(_pieces, f"conv_id {conv_type}, symbols string, low long, high long, n long")
    piece = F.struct(F.spark_partition_id().alias("part"), "symbols", "low", "high", "n")
    together = pieces.select("conv_id", piece.alias("piece")).groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return together.select("conv_id", F.pandas_udf(_planned, PLAN)("pieces").alias("plan")).select("conv_id", "plan.*")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's edits, which stand in a row before its turns."""
    conv, audit, at, state, position, schema = None, "", 0, START, 0, None
    rows: list[tuple] = []

    def put(role: str, text: str) -> None:
        nonlocal position
        position += 1
        rows.append((conv, position, role, text))

    def insert() -> None:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            role, state = NEXT[state]
            put(role, "")
            at += 1

    def batch_of_rows() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        rows.clear()
        return out

    for batch in batches:
        schema = pa.schema([
            batch.schema.field("conv_id"), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())
        ])
        for owner, edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            insert()
            if edits is not None:
                conv, audit, at, state, position = owner, edits, 0, START, 0
                continue
            edit, at = audit[at], at + 1
            if edit == "K":
                state = SYSTEM if role[0] == INITIALS[0] else NEXT[state][1]
                put(role, text)
            elif edit == "R":
                role, state = NEXT[state]
                put(role, text)
        yield batch_of_rows()
    insert()
    if rows:
        yield batch_of_rows()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`plan_repairs`: `conv_id`, `position` (from 1), `role`, `text`.

    A conversation's turns come from one partition, in order. They pass through it one batch at a time.
    """
    texts = _prepared(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    heads = plans.select("conv_id", "audit", *[F.lit(None).cast(texts.schema[c].dataType).alias(c) for c in (*ORDER, "text")])
    ordered = heads.union(texts).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _edited, f"conv_id {conv_type}, position long, role string, text string"
    )


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 1:
                if digest is not None:
                    yield row()
                now, digest = conv, hashlib.sha256()
            line = f"{role}:{text}" if position == 1 else f"\n{role}:{text}"
            digest.update(line.encode("utf-8", "surrogatepass"))
    if digest is not None:
        yield row()


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`plan_repairs` with `repaired_sha256`, the digest of the repaired `role:text` lines.

    A conversation of which no turn is left has the digest of an empty text.
    """
    plans = checkpoint(plan_repairs(turns))
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, plans).mapInArrow(_digested, f"conv_id {conv_type}, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "owner")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("owner")), "left").drop("owner").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", nothing)
    )
