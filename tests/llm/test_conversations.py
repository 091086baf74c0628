"""Conversation repair against plain references, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from recinto.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, plan int"


def cheapest(turns):
    """(cost, audit, repaired turns) by trying all edits; ``turns`` are (fault, role, text)."""
    best = None

    def go(i, roles, cost, audit, out):
        nonlocal best
        if best and cost > best[0]:
            return
        for n in range(3):
            for new in product(("user", "assistant"), repeat=n):
                so_far = roles + "".join(r[0] for r in new)
                if not re.fullmatch("(s?(ua)*u?)?", so_far):
                    continue
                state = cost + 2 * n, audit + "I" * n
                told = [*out, *((r, "") for r in new)]
                if i == len(turns):
                    if re.fullmatch("(s?(ua)+)?", so_far) and (best is None or state < best[:2]):
                        best = *state, told
                    continue
                fault, role, text = turns[i]
                go(i + 1, so_far, state[0] + 3, state[1] + "D", told)
                if fault not in ("blank", "duplicate"):
                    extra = fault == "truncated"
                    for other in ("user", "assistant"):
                        go(i + 1, so_far + other[0], state[0] + 2 + extra, state[1] + "R", [*told, (other, text)])
                    go(i + 1, so_far + (role[:1] or "x"), state[0] + extra, state[1] + "K", [*told, (role, text)])

    go(0, "", 0, "", [])
    return best


def expected(rows):
    """The report of one conversation, from (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((fault, role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    cost, audit, told = cheapest(turns)
    faults = [sum(f == name for f, _, _ in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in told).encode()).hexdigest()
    return (gaps, *faults, illegal, cost, audit, digest), told


@pytest.fixture(scope="module")
def chats():
    """Short conversations with every fault, NULLs and repeated turns; all texts are made up for the test."""
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "tool", ""], ["Hi.", "Yes!", "Why?\n", "well", "", " \t", None, "Ok. "]
    rows = {}
    for conv_id in [None, *range(80)]:
        rows[conv_id] = [(rng.choice([None, *range(7)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))]
    return rows


def test_reports_match_trying_all_edits(spark, chats):
    rows = [(c, *r, "x", 1) for c, turns in chats.items() for r in turns]
    report = conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in report} == {c: expected(turns)[0] for c, turns in chats.items()}


def test_repaired_turns_match_trying_all_edits(spark, chats):
    rows = [(c, *r, "x", 1) for c, turns in chats.items() for r in turns]
    told = {c: [] for c in chats}
    for r in sorted(conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["place"]):
        told[r["conv_id"]].append((r["role"], r["text"]))
    assert told == {c: expected(turns)[1] for c, turns in chats.items()}


def test_long_conversations_repair_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    turns = [(i, rng.choice(["user", "assistant"]), f"Made up {i}{rng.choice('.!x')}") for i in range(300)]
    rows = spark.createDataFrame([(1, *t, "x", 1) for t in turns], SCHEMA)
    whole = conversations.repair_report(rows).collect()
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 7)
    assert conversations.repair_report(rows).collect() == whole
    told = conversations.repair(rows).orderBy("place").collect()
    assert re.fullmatch("(ua)+", "".join(r["role"][0] for r in told))


def test_grammar_gives_the_same_costs_as_single_symbols():
    rng = random.Random(3)
    patterns = ["".join(rng.choices("uauaUA15xs", k=rng.randint(1, 60))) for _ in range(300)] + ["u" * 99]
    for pattern, solved in zip(patterns, conversations.solve_patterns(patterns), strict=True):
        plain = {}
        for symbol in pattern:
            transfer = conversations.symbol_transfer(symbol)
            plain = conversations.joined(plain, transfer) if plain else transfer
        text = lambda table: {way: (cost, "".join(conversations.letters(edits))) for way, (cost, edits) in table.items()}
        assert text(solved) == text(plain)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair(none).count() == 0
    assert conversations.repair_report(none).count() == 0
