"""Repair of conversations, on small ones made up here, against a search over all repairs."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wattgrid.llm import conversations

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def _with_insertions(best):
    changed = True
    while changed:
        changed = False
        for state, (cost, audit) in list(best.items()):
            new = (cost + 2, audit + "I")
            if AFTER[state] not in best or new < best[AFTER[state]]:
                best[AFTER[state]], changed = new, True
    return best


def _search(letters):
    """Cheapest repair by its state after each row: the last role that was written."""
    best = _with_insertions({"": (0, "")})
    for x in letters:
        new = {}
        for state, (cost, audit) in best.items():
            steps = [(state, 3, "D")]
            if x != "x":
                steps += [(AFTER[state], x.isupper() + (0 if x.lower() == AFTER[state] else 2), "K" if x.lower() == AFTER[state] else "R")]
                if x in "sS" and state == "":
                    steps.append(("s", int(x.isupper()), "K"))
            for to, price, letter in steps:
                new[to] = min(new.get(to, (1 << 40, "")), (cost + price, audit + letter))
        best = _with_insertions(new)
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("block", [5, 64])
def test_audits_are_the_cheapest_and_sort_first(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    conversations._short_audit.cache_clear()
    rng = random.Random(block)
    for n in [0, 1, 2, 3, 4, 6, 9, 14, 30] * 60:
        letters = "".join(rng.choice("uaUAsSoOxuaua" if n % 2 else "ua"[i % 2] * 9 + "xsU") for i in range(n))
        assert conversations.cheapest_audit(letters) == _search(letters), letters


def test_faults_and_repaired_rows(spark):
    # conversations made up for the test
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello.\n"),
        (2, 0, "user", "What now?"), (2, 1, "user", "What now?"), (2, 3, "assistant", "Nothing"), (2, 4, "assistant", " \t"),
        (3, 0, "assistant", None), (3, None, None, "Who?"),
        (4, 0, "user", "A."), (4, 0, "user", "A."), (4, 1, "assistant", "B."), (4, 2, "user", "A."), (4, 3, "assistant", "C!"),
        (None, 5, "user", "x" * 300_000 + "."), (None, 6, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("audit", F.lit(1))
    audits = conversations.audit_conversations(turns)
    found = {r.conv_id: r for r in audits.collect()}
    assert {k: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 2, 7, "KDKD"),
        3: (1, 0, 0, 1, 6, "DD"),
        4: (0, 2, 0, 1, 8, "KDKDIK"),
        None: (0, 0, 0, 0, 0, "KK"),
    }
    repaired = conversations.repair_conversations(turns, audits)
    kept = {}
    for r in repaired.collect():
        kept.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert [(role, text) for _, role, text in sorted(kept[2])] == [("user", "What now?"), ("assistant", "Nothing")]
    for conv, lines in kept.items():
        roles = "".join(role[0] for _, role, _ in sorted(lines))
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in sorted(lines)).encode()).hexdigest()
                       for conv, lines in kept.items()}


def test_no_rows_give_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    audits = conversations.audit_conversations(turns)
    assert audits.count() == 0 and conversations.repair_conversations(turns, audits).count() == 0
