"""Repairs against a search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from rarebal.llm.conversation_repair import cheapest_edits, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
NEEDS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    """Each turn's first fault, from its definition."""
    seen, faults = set(), []
    for role, text in turns:
        bare = (text or "").strip(" \t\n\r\x0b\x0c")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    return faults


def search(turns):
    """Cheapest edits, least in alphabetical order, and the repaired lines: a uniform-cost search."""
    faults = faults_of(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        fresh = "assistant" if last == "u" else "user"
        steps = [(2, "I", at, fresh, "")]
        if at < len(turns):
            (role, text), cut = turns[at], faults[at] == "truncated"
            steps.append((3, "D", at + 1, None, None))
            if faults[at] in ("", "truncated"):
                steps.append((2 + cut, "R", at + 1, fresh, text))
                if (role or "")[:1] and role[0] in NEEDS[last]:
                    steps.append((cut, "K", at + 1, role, text))
        for more, edit, to, role, text in steps:
            new = lines if role is None else (*lines, f"{role}:{text}")
            heapq.heappush(queue, (cost + more, audit + edit, to, last if role is None else role[0], new))


def made_up(rng, n):
    texts = ["Hello.", "Hello", "Well?", " ", "", "Yes!  ", "No\n", "Why", "É.", None]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Text {rng.random()}.") for _ in range(n)]


def test_reports_equal_those_of_a_search_over_all_edits(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(150):
        turn = rng.choice([None, 0, 3])
        for role, text in made_up(rng, rng.randint(1, 12)):
            rows.append((conv, turn, role, text, "clashing name"))
            turn = (turn or 0) + rng.choice([0, 1, 1, 1, 2]) if turn is not None or rng.random() < 0.7 else None
    shuffled = rng.sample(rows, len(rows))
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(shuffled, SCHEMA)).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn is not None, turn or 0, role is not None, role or "", text or "", hashlib.sha256((text or "").encode()).digest()))
    assert found.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        turns = [(t[1] if t[0] else None, t[3] if t[2] else None, t[4]) for t in sorted(turns)]
        plain = [t[1:] for t in turns]
        cost, audit, lines = search(plain)
        got, faults, numbers = found[conv], faults_of(plain), {t[0] for t in turns} - {None}
        assert (got.cost, got.audit) == (cost, audit)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(role or "")[:1] for role, _ in plain]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_repaired_turns_are_legal_and_edits_tight(spark):
    rows = [(1, 1, "assistant", "Hi.", ""), (1, 2, "user", "Go on.", ""), (2, 1, "system", "Be brief.", ""), (3, 1, "user", " ", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    assert {r.conv_id: (r.audit, r.cost) for r in plans.collect()} == {1: ("IKKI", 4), 2: ("D", 3), 3: ("D", 3)}
    lines = [(r.conv_id, r.position, r.role, r.text) for r in repaired_turns(turns, plans).collect()]
    assert lines == [(1, 1, "user", ""), (1, 2, "assistant", "Hi."), (1, 3, "user", "Go on."), (1, 4, "assistant", "")]


def test_one_conversation_over_many_partitions(spark):
    turns = spark.range(30_000).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.when(F.col("id") % 10 == 9, "Yes.").otherwise(F.concat(F.lit("Text "), "id", F.lit("."))).alias("text"),
    )
    row = repair_report(turns.repartition(13)).first()
    assert (row.gaps, row.illegal, row.duplicate) == (0, 0, 2999)
    assert (row.audit, row.cost) == ("K" * 10 + "KKKKKKKKKDI" * 2999, 2999 * 5)


def test_no_turns_at_all(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert cheapest_edits(b"") == (0, "")
