"""Repair of conversations whose turns don't alternate: an optional system turn, then user and assistant in turn.

Every row is reduced to one letter for its role and its fault. These letters are aligned with
the allowed sequences of every feasible length by edit distance. A sequence of a given length
that ends with a given role is fixed, so one table holds all lengths: each of its cells is the
cost of aligning the remaining rows with the last so many roles. Cells that can't beat a
simple repair's cost are left out (Ukkonen's band). Audits are traced back for all lengths of
least cost and compared.

Long conversations are aligned in blocks from the end, each with the costs that the next block
gives for the role it starts after. So time grows with the number of rows, and memory
holds one letter for each row, no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Rows aligned at once.
BLOCK = 64
ROLES = {"u": "user", "a": "assistant"}
#: The role that follows each one; nothing ("") and "s" (system) are followed by a user turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NEVER = 1 << 40

AUDIT_SCHEMA = ("conv_id {id}, rows long, blank long, duplicate long, truncated long, illegal long, "
                "cost long, audit string")


class Plan(NamedTuple):
    """Least cost from some row on, and the audit: its first ``piece`` and the plan for what follows."""
    cost: int
    piece: str
    rest: "Plan | None"

    def pieces(self) -> Iterator[str]:
        at: Plan | None = self
        while at:
            yield at.piece
            at = at.rest


def _before(a: Plan, b: Plan) -> bool:
    """Whether plan ``a`` is better than ``b``: cheaper, or as cheap with an audit that sorts first."""
    if a.cost != b.cost:
        return a.cost < b.cost
    left, right, x, y = a.pieces(), b.pieces(), "", ""
    while True:
        x, y = x or next(left, ""), y or next(right, "")
        if not x or not y:
            return not x and bool(y)
        shared = min(len(x), len(y))
        if x[:shared] != y[:shared]:
            return x[:shared] < y[:shared]
        x, y = x[shared:], y[shared:]


def _fit(letter: str, role: str) -> int:
    """Cost of keeping a row as ``role``. Capital letters mark rows that are cut off, ``x`` those that have to go."""
    if letter == "x":
        return NEVER
    return (letter != letter.lower()) * CUT_OFF + (letter.lower() != role) * REROLE


def _band_limit(letters: str, after: dict[str, int]) -> int:
    """Cost that no best repair of these rows exceeds, whatever role they start after and the next rows need."""
    return sum(DELETE if x == "x" else _fit(x, " ") for x in letters) + 2 * INSERT + max(
        c for c in after.values() if c < NEVER) - min(after.values())


@lru_cache(maxsize=1 << 16)
def _tables(letters: str, spread: int) -> dict[str, list[dict[int, int]]]:
    """For either last role: ``table[i][k]``, cost of aligning rows from ``i`` on with the last ``k`` roles."""
    tables = {}
    for last in "ua":
        other = NEXT[last]
        rows: list[dict[int, int]] = [{}] * (len(letters) + 1)
        below: dict[int, int] = {}
        for i in range(len(letters), -1, -1):
            left, row = len(letters) - i, {}
            for k in range(max(0, left - spread // DELETE), left + spread // INSERT + 1):
                if i == len(letters):
                    cost = k * INSERT
                else:
                    cost = min(below.get(k, NEVER) + DELETE, row.get(k - 1, NEVER) + INSERT)
                    if k and k - 1 in below:
                        cost = min(cost, below[k - 1] + _fit(letters[i], last if k % 2 else other))
                row[k] = cost
            rows[i] = below = row
        tables[last] = rows
    return tables


def _trace(letters: str, table: list[dict[int, int]], last: str, i: int, k: int) -> str:
    """The audit that sorts first among the cheapest alignments of rows from ``i`` on with the last ``k`` roles."""
    audit = []
    while i < len(letters) or k:
        cost, below = table[i][k], table[i + 1] if i < len(letters) else {}
        fit = _fit(letters[i], last if k % 2 else NEXT[last]) if i < len(letters) and k else NEVER
        if below.get(k, NEVER) + DELETE == cost:
            audit.append("D")
            i += 1
        elif k and table[i].get(k - 1, NEVER) + INSERT == cost:
            audit.append("I")
            k -= 1
        else:
            audit.append("K" if fit < REROLE else "R")
            i, k = i + 1, k - 1
    return "".join(audit)


def _align_block(letters: str, after: dict[str, Plan]) -> dict[str, Plan]:
    """Best plans from this block on, by the role that comes before it, given those for the rows after it."""
    tables = _tables(letters, _band_limit(letters, {role: plan.cost for role, plan in after.items()}))
    best = {}
    for start in after:
        found = [Plan(len(letters) * DELETE + after[start].cost, "D" * len(letters), after[start])]
        ends = []  # cost, last role, number of roles, rows deleted before a system row that is kept
        for last, table in tables.items():
            if after[last].cost >= NEVER:
                continue
            ends += [(cost + after[last].cost, last, k, -1) for k, cost in table[0].items()
                     if k and (last if k % 2 else NEXT[last]) == NEXT[start]]
            if start == "":
                ends += [(i * DELETE + _fit(x, "s") + cost + after[last].cost, last, k, i) for i, x in enumerate(letters)
                         if x in "sS" for k, cost in table[i + 1].items() if k and (last if k % 2 else NEXT[last]) == "u"]
        least = min([end[0] for end in ends] + [found[0].cost])
        for cost, last, k, i in ends:
            if cost == least < NEVER:
                head = "D" * i + "K" if i >= 0 else ""
                found.append(Plan(cost, head + _trace(letters, tables[last], last, i + 1 if i >= 0 else 0, k), after[last]))
        if start == "" and after["s"].cost < NEVER:  # only a system row is kept
            found += [Plan((len(letters) - 1) * DELETE + _fit(x, "s") + after["s"].cost,
                           "D" * i + "K" + "D" * (len(letters) - 1 - i), after["s"]) for i, x in enumerate(letters) if x in "sS"]
        choice = found[0]
        for plan in found[1:]:
            if _before(plan, choice):
                choice = plan
        best[start] = choice._replace(cost=min(choice.cost, NEVER))
    return best


@lru_cache(maxsize=1 << 16)
def _short_audit(letters: str) -> tuple[int, str]:
    return _audit(letters)


def _audit(letters: str) -> tuple[int, str]:
    end = Plan(0, "", None)
    plans = {"": end, "a": end, "u": Plan(NEVER, "", None), "s": Plan(NEVER, "", None)}
    if not letters:
        return 0, ""
    for at in range((len(letters) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        plans = _align_block(letters[at:at + BLOCK], plans)
    return plans[""].cost, "".join(plans[""].pieces())


def cheapest_audit(letters: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of rows given by their letters.

    ``u``, ``a`` and ``s`` stand for the roles that start with them, ``o`` for any other, capital letters
    for rows whose text is cut off, and ``x`` for rows that have to go.
    """
    return _short_audit(letters) if len(letters) <= BLOCK else _audit(letters)


def _faults(turns: DataFrame) -> DataFrame:
    """Every row without its text: role initial, marks of its text, and whether an equal row has an earlier turn."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.md5(text.cast("binary")).alias("digest"),
                        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut_off"))
    again = (rows.where("not blank").groupBy("conv_id", "role", "digest")
             .agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1").drop("n"))
    same = (F.col("r.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("r.role") == F.col("f.role"))
            & (F.col("r.digest") == F.col("f.digest")))
    later = F.coalesce(F.struct("r.turn") > F.col("f.first"), F.lit(False))
    return rows.alias("r").join(again.alias("f"), same, "left").select("r.*", later.alias("repeats"))


def _conversation_audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted partition; holds a letter for each row of the current one."""
    done: list[tuple] = []
    conv, before, letters, initials, counts = None, None, bytearray(), None, None

    def close() -> None:
        if counts is not None:
            done.append((conv, len(letters), *counts, *cheapest_audit(letters.decode())))

    schema = None
    for batch in batches:
        schema = batch.schema
        for key, turn, role, digest, blank, cut_off, repeats in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if counts is None or key != conv:
                close()
                conv, before, letters, initials, counts = key, None, bytearray(), None, [0, 0, 0, 0]
            initial = role[:1] if role[:1] in ("u", "a", "s") else "o"
            copy = repeats or before == (turn, role, digest)
            if initials is not None and initials + initial not in ("su", "ua", "au"):
                counts[3] += 1
            before, initials = (turn, role, digest), initial
            fault = 0 if blank else 1 if copy else 2 if cut_off else None
            if fault is not None:
                counts[fault] += 1
            letters += (initial if fault is None else initial.upper() if fault == 2 else "x").encode()
        if len(done) > 10_000:
            yield _batch(done, schema)
            done.clear()
    close()
    if done:
        yield _batch(done, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    names = ["conv_id", "rows", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, their rows by turn (nulls first), role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows count by
    turn, nulls first; rows of one turn count by role and text. Null roles and texts are empty
    ones. A row's first fault counts: ``blank`` text, ``duplicate`` (the same role and text
    earlier on, repeated rows included) or ``truncated`` (the text doesn't end in ``.``, ``!`` or
    ``?``). ``illegal`` counts neighbouring rows whose roles may not follow each other.

    The ``audit`` has a letter for every step of the repair in order: K keeps a row, R gives it the role that
    is due, D deletes it, I inserts an empty turn. Of repairs of equal ``cost`` the audit that sorts first stays.
    A conversation without rows doesn't occur; an empty table gives no rows.
    """
    rows = _in_order(_faults(turns))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_conversation_audits, AUDIT_SCHEMA.format(id=kind))


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition after repair. Each conversation starts with a row that holds its audit."""
    audit, at, role, place = "", 0, "", 0
    for batch in batches:
        found: list[tuple] = []

        def put(conv: object, kind: str, text: str) -> None:
            nonlocal place
            found.append((conv, place, kind, text))
            place += 1

        def inserted(conv: object) -> None:
            nonlocal at, role
            while audit[at:at + 1] == "I":
                role = NEXT[role]
                put(conv, ROLES[role], "")
                at += 1

        names = ("conv_id", "audit", "role", "text")
        for conv, plan, kind, text in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if plan is not None:
                kept = len(plan) - plan.count("D")
                audit, at, place = plan, 0, 0
                role = "start" if kept % 2 else ""
                inserted(conv)
                continue
            step = audit[at]
            at += 1
            if step != "D":
                role = "s" if role == "start" else NEXT[role]
                put(conv, kind if step == "K" else ROLES[role], text)
            inserted(conv)
        if found:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)],
                                             names=["conv_id", "place", "role", "text"])


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    ``audits`` comes from :func:`audit_conversations` over the same ``turns``. Rows are streamed in
    order behind their conversation's audit, so no conversation is held in memory. Those of one
    conversation stay in order within one partition. Conversations of which nothing is left give no rows.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", role.alias("role"), text.alias("text"),
                        F.md5(text.cast("binary")).alias("digest"))
    plans = audits.select("conv_id", "audit", F.lit(None).alias("turn"), F.lit(None).alias("role"), F.lit(None).alias("text"),
                          F.lit(None).alias("digest"))
    both = plans.unionByName(rows).withColumn("is_row", F.col("audit").isNull())
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(both, "is_row").mapInArrow(_repaired, f"conv_id {kind}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``sha256`` of every repaired conversation's ``role:text`` rows, joined by line breaks."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, schema = None, None, None
        for batch in batches:
            schema, done = batch.schema, []
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not place:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _digests(done, schema)
        if digest:
            yield _digests([(conv, digest.hexdigest())], schema)

    def _digests(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], schema.field("conv_id").type),
                                           pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {kind}, sha256 string")
