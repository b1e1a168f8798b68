"""Conversation repair against a search over all edits; the chat turns are made up for this test."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from pnlcube.llm import conversations as C

ROLES = ["user", "assistant", "system", "tool", "", None]
TEXTS = ["Yes.", "No!", "Why? ", "cut off", "", " \n", "More.\n", None, "Well."]


def conversation(rng, conv_id, size):
    turns = [None if rng.random() < 0.05 else rng.randrange(size + 2) for _ in range(size)]
    return [(conv_id, t, rng.choices(ROLES, [6, 6, 2, 1, 1, 1])[0], rng.choice(TEXTS) if rng.random() < 0.6 else f"Turn {i}.") for i, t in enumerate(turns)]


def expected(rows):
    """Every possible edit of every turn in order, keeping the cheapest by cost and then by the edits' text."""
    rows = sorted(((-1 if t is None else t, " " if r is None else r, " " if x is None else x, t) for _, t, r, x in rows))
    faults, seen = [], set()
    for _, role, text, _ in rows:
        content = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else None
        faults.append(fault)
        seen.add((role, text))

    def fits(roles):
        return re.fullmatch("(s?(ua)*u?)?", roles) is not None

    @lru_cache(None)
    def best(i, roles, inserted):
        # `roles` is only needed as far as it decides what may follow.
        out = []
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", roles):
                out.append((0, "", ()))
        else:
            _, role, text, _ = rows[i]
            options = [(2, "D", None)]
            if faults[i] in (None, "truncated"):
                extra = 5 if faults[i] else 0
                options += [(extra, "K", role), (extra + 1, "R", "user"), (extra + 1, "R", "assistant")]
            for cost, edit, new in options:
                if new is not None and (not new or not fits(roles + new[0])):
                    continue
                rest = best(i + 1, short(roles + (new[0] if new else "")), 0)
                if rest:
                    out.append((cost + rest[0], edit + rest[1], (() if new is None else (f"{new}:{text}",)) + rest[2]))
        if inserted < 2:
            for new in ("user", "assistant"):
                if fits(roles + new[0]):
                    rest = best(i, short(roles + new[0]), inserted + 1)
                    if rest:
                        out.append((5 + rest[0], "I" + rest[1], (f"{new}:",) + rest[2]))
        return min(out, default=None)

    def short(roles):
        return roles if len(roles) < 4 else roles[:-2] if roles[-2:] in ("ua", "au") else roles

    cost, audit, lines = best(0, "", 0)
    turns = [t for *_, t in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[:1] for _, r, _, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


def repaired(spark, rows):
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, place long, audit string")
    return C.repair_conversations(turns.repartition(3))


@pytest.mark.parametrize("block", [C.BLOCK_TURNS, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_TURNS", block)
    rng = random.Random(7)
    convs = {i: conversation(rng, i, rng.randrange(1, 12)) for i in range(150)}
    found = repaired(spark, [r for rows in convs.values() for r in rows])
    sums = {r.conv_id: r.repaired_sha256 for r in found.checksums.collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    got = {r.conv_id: (*(r[n] for n in names), sums.get(r.conv_id)) for r in found.conversations.collect()}
    for i, rows in convs.items():
        assert got[i] == expected(rows), rows


def test_a_very_long_conversation_is_repaired_in_blocks(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(3001)]
    found = repaired(spark, rows)
    assert found.conversations.collect()[0].audit == "K" * 3000 + "D"
    turns = sorted((r.place, r.role, r.text) for r in found.turns.collect())
    assert turns == [(i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(3000)]


def test_no_turns_give_no_rows(spark):
    found = repaired(spark, [])
    assert found.conversations.count() == found.turns.count() == found.checksums.count() == 0
