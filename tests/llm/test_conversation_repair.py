"""Conversation repair against all edits tried one by one. The turns are made up for the tests."""

import hashlib
import random

import pytest

from shoplens.llm import conversation_repair
from shoplens.llm.conversation_repair import (
    Grammar,
    digest_messages,
    learn_grammar,
    repair_conversations,
)

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}  # initials in a row
NAMES = {"u": "user", "a": "assistant"}


def fault_of(turns, at):
    role, text = turns[at]
    end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
    if not end:
        return "blank"
    if (role, text) in turns[:at]:
        return "duplicate"
    return "sound" if end in ".!?" else "truncated"


def with_insertions(ways):
    """Every way so far, also with one or two turns inserted after it."""
    found = set(ways)
    for _ in range(2):
        found |= {(cost + 3, audit + "I", new, made + (f"{NAMES[new]}:",))
                  for cost, audit, last, made in found for new in NAMES if (last, new) in FOLLOWS}
    return found


def cheapest(ways):
    """Of the ways that end in the same role, those of least cost, with all their edits."""
    least = {}
    for cost, _, last, _ in ways:
        least[last] = min(cost, least.get(last, cost))
    return {way for way in ways if way[0] == least[way[2]]}


def expected(turns):
    faults = [fault_of(turns, i) for i in range(len(turns))]
    ways = {(0, "", "", ())}
    for (role, text), fault in zip(turns, faults):
        tried = set()
        for cost, audit, last, made in cheapest(with_insertions(ways)):
            tried.add((cost + 4, audit + "D", last, made))
            if fault in ("sound", "truncated"):
                cost += 3 * (fault == "truncated")
                if (last, role[:1]) in FOLLOWS:
                    tried.add((cost, audit + "K", role[:1], made + (f"{role}:{text}",)))
                tried |= {(cost + 3, audit + "R", new, made + (f"{name}:{text}",))
                          for new, name in NAMES.items() if (last, new) in FOLLOWS}
        ways = cheapest(tried)
    cost, audit, _, made = min(w for w in with_insertions(ways) if w[2] in ("", "a"))
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au")
                  for (a, _), (b, _) in zip(turns, turns[1:]))
    return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(made).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    """Random turns, all in order by number, with every fault."""
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No?", "Why!\n ", "And then", "", " \n", "日本。", "a.b", *[f"{i}." for i in range(40)]]
    found = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 4, 6, 8]))]
             for i in range(200)}
    found[200] = [("user", "Same."), *[("assistant", "Again.")] * 7]
    return found


@pytest.mark.parametrize("segment", [1024, 3])
def test_repair_equals_trying_all_edits(spark, conversations, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    rows = [(c, 2 * i, role, text, "clash", "clash") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r["conv_id"]: r["sha256"] for r in digest_messages(repair.messages).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = {r["conv_id"]: (r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"],
                          r["audit"], digests.get(r["conv_id"], nothing))
           for r in repair.conversations.collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}
    gaps = {r["conv_id"]: r["gaps"] for r in repair.conversations.collect()}
    assert gaps == {c: len(turns) - 1 for c, turns in conversations.items()}


def test_a_long_conversation_is_repaired_alike_in_one_or_many_segments(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(1, i, rng.choice(["user", "assistant", "system"]), f"{rng.randrange(4000)}{end}")
            for i in range(3000) for end in [rng.choice("..,")]]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = set()
    for segment in (5000, 1024, 7):
        monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
        repair = repair_conversations(frame)
        found.add((*repair.conversations.first(), digest_messages(repair.messages).first()))
    assert len(found) == 1


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "user", "First."), (1, 5, "assistant", "Last."), (1, 5, "assistant", "Last."),
            (2, None, None, None), (None, 1, "user", "Nobody's."), (3, 4, "user", "B."),
            (3, 4, "assistant", "A.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repair = repair_conversations(frame)
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"])
           for r in repair.conversations.collect()}
    # Equal turn numbers are taken by role, so the third conversation starts with its answer.
    assert got == {1: (0, 0, 1, 4, "KKD"), 2: (0, 1, 0, 4, "D"), 3: (0, 0, 0, 6, "IKKI")}


def test_no_messages_give_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.conversations.count() == repair.messages.count() == 0
    assert digest_messages(repair.messages).count() == 0


def test_grammar_shares_frequent_pairs(spark):
    sequences = spark.createDataFrame([("ua" * n,) for n in range(1, 40)], "sequence string")
    grammar = learn_grammar(sequences)
    assert len(grammar.compress("ua" * 32)) <= 8 < 64
    assert len(grammar.matrices()) == 12 + len(grammar.rules)
    assert Grammar([]).compress("uaua") == "uaua"
