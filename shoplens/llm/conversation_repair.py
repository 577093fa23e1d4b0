"""Repair of conversations whose turns are missing, repeated, cut short or under a wrong role.

A sound conversation is an optional system turn and then user and assistant in turn. The cheapest
edits that lead there follow from a state machine with costs: each turn's role and fault is a
symbol, and each symbol a small matrix of what it costs to get from one state to another, with the
edits themselves. Matrices of neighbouring turns multiply, by adding costs and taking minima.

Most conversations go wrong in the same few ways. So symbol pairs that occur often are replaced by
new symbols, again and again, and each such rule gets its matrix once, from those of its two parts,
for all conversations. Long conversations are cut into segments, which are evaluated apart."""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.operators.aggregates import running_sum_by_key

ROLES = "suao"  # initials of system, user and assistant; o is any other role
FAULTS = ("sound", "truncated", "blank", "duplicate")
# One symbol per role and kind of fault: sound, cut short, and to be deleted in any case.
SYMBOLS = "suao" "SUAO" "0123"
FULL_NAMES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Where a repaired conversation can stand: nothing yet, after system, after user, after assistant.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
# Roles to insert to get from one state to another.
INSERTS = {(EMPTY, USER): "u", (EMPTY, ASSISTANT): "ua", (SYSTEM, USER): "u",
           (SYSTEM, ASSISTANT): "ua", (USER, ASSISTANT): "a", (ASSISTANT, USER): "u",
           **{(s, s): "" for s in STATES}}
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3

SEGMENT = 1024  # turns evaluated as one sequence
MOST_RULES = 512
_FIRST_RULE = 0xE000  # rules are private-use characters from here on

# A matrix maps (state before, state after) to (cost, rope). A rope spells the edits K(eep),
# R(erole), D(elete) and I(nsert): it is a text or a pair of ropes, so that rules share theirs.


def spell(rope) -> str:
    """The text of a rope."""
    parts, todo = [], [rope]
    while todo:
        rope = todo.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            todo += (rope[1], rope[0])
    return "".join(parts)


def _best(found: dict, at, cost: int, rope) -> None:
    """Keep the cheaper way, on equal costs the one whose edits come first in the alphabet."""
    if at not in found or cost < found[at][0] or (
            cost == found[at][0] and spell(rope) < spell(found[at][1])):
        found[at] = cost, rope


def symbol_matrix(symbol: str) -> dict:
    """All ways to treat one turn, with insertions before it. As every way ends with the turn's own
    edit, no way's text begins another's, and the first of two texts stays first when both go on."""
    kind, role = divmod(SYMBOLS.index(symbol), len(ROLES))
    found: dict = {}
    for (before, state), inserted in INSERTS.items():
        cost, edits = INSERT_COST * len(inserted), "I" * len(inserted)
        _best(found, (before, state), cost + DELETE_COST, edits + "D")
        if kind == 2:
            continue
        cost += TRUNCATED_COST * kind
        if (state, ROLES[role]) in NEXT:
            _best(found, (before, NEXT[state, ROLES[role]]), cost, edits + "K")
        for new in FULL_NAMES:
            if (state, new) in NEXT:
                _best(found, (before, NEXT[state, new]), cost + REROLE_COST, edits + "R")
    return found


def multiply(left: dict, right: dict) -> dict:
    """The matrix of two neighbouring parts."""
    found: dict = {}
    for (before, middle), (cost, rope) in left.items():
        for after in STATES:
            if (middle, after) in right:
                more, rest = right[middle, after]
                _best(found, (before, after), cost + more, (rope, rest))
    return found


@dataclass
class Grammar:
    """Rules in order; each replaces a pair of symbols by the next private-use character."""

    rules: list[str]

    def compress(self, sequence: str) -> str:
        for number, pair in enumerate(self.rules):
            sequence = sequence.replace(pair, chr(_FIRST_RULE + number))
        return sequence

    def matrices(self) -> dict[str, dict]:
        """The matrix of every symbol and rule, from the bottom up."""
        found = {symbol: symbol_matrix(symbol) for symbol in SYMBOLS}
        for number, (left, right) in enumerate(self.rules):
            found[chr(_FIRST_RULE + number)] = multiply(found[left], found[right])
        return found


def learn_grammar(sequences: DataFrame, most_rules: int = MOST_RULES) -> Grammar:
    """Rules for the pairs that occur most in all ``sequence`` texts.

    Each round counts the pairs that are left and replaces the most frequent ones that share no
    symbol. It ends when a round would save less than a hundredth of all symbols. The grammar
    decides how much work is shared, never the result."""
    grammar = Grammar([])
    while len(grammar.rules) < most_rules:
        def pairs(batches, grammar=grammar):
            found = Counter()
            for frame in batches:
                for sequence in map(grammar.compress, frame["sequence"]):
                    found.update(map("".join, zip(sequence, sequence[1:])))
                    found[""] += len(sequence)
            if found:
                yield pd.DataFrame({"pair": list(found), "n": list(found.values())})

        counts = {r["pair"]: r["n"] for r in sequences.select("sequence").mapInPandas(
            pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()}
        symbols, taken, rules = counts.pop("", 0), set(), []
        for pair, n in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
            if n > 1 and not taken & set(pair):
                taken |= set(pair)
                rules.append(pair)
        if not rules or 100 * sum(counts[pair] for pair in rules) < symbols:
            break
        grammar = Grammar((grammar.rules + rules)[:most_rules])
    return grammar


def _evaluate(grammar: Grammar):
    """Per distinct sequence the costs and edits between all states, and its illegal neighbours."""
    def evaluate(batches):
        matrices = grammar.matrices()
        for frame in batches:
            out = []
            for sequence in frame["sequence"]:
                parts = grammar.compress(sequence)
                whole = matrices[parts[0]]
                for symbol in parts[1:]:
                    whole = multiply(whole, matrices[symbol])
                out.append((sequence, illegal_neighbours(sequence), [
                    (before, after, cost, spell(rope)) for (before, after), (cost, rope)
                    in whole.items()]))
            yield pd.DataFrame(out, columns=["sequence", "illegal", "ways"])

    return evaluate


def illegal_neighbours(sequence: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = [ROLES[SYMBOLS.index(symbol) % len(ROLES)] for symbol in sequence]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


_WAY = itemgetter("before", "after", "cost", "edits")


def _choose_ways(segments: list) -> tuple[int, list[tuple[int, str]], str]:
    """The cheapest edits of a conversation: their cost, for each of its ``segments`` the state
    before it with its edits, and the roles to insert at the end.

    Only costs and the alphabetical order of the edits so far are carried on, not the edits."""
    reached = {EMPTY: (0, 0)}  # state: cost, place in alphabetical order
    steps = []
    for segment in segments:
        ways: dict = {}
        for before, after, cost, edits in map(_WAY, segment.ways):
            if before in reached:
                way = reached[before][0] + cost, reached[before][1], edits, before
                ways[after] = min(ways.get(after, way), way)
        order = sorted(way[1:3] for way in ways.values())
        reached = {state: (way[0], order.index(way[1:3])) for state, way in ways.items()}
        steps.append(ways)
    ends = {state: INSERTS[state, EMPTY if state == EMPTY else ASSISTANT] for state in reached}
    state = min(reached, key=lambda s: (reached[s][0] + INSERT_COST * len(ends[s]), reached[s][1]))
    cost, end, chosen = reached[state][0] + INSERT_COST * len(ends[state]), ends[state], []
    for ways in reversed(steps):
        _, _, edits, state = ways[state]
        chosen.append((state, edits))
    return cost, chosen[::-1], end


def _turn_edits(sequence: str, state: int, edits: str) -> list[str]:
    """For each turn what takes its place: new roles in lower case for insertions, then K for the
    turn as it is, U or A for the turn under a new role, or nothing."""
    turns, now, at = [], "", 0
    for edit in edits:
        if edit in "IR":
            role = "u" if (state, "u") in NEXT else "a"
            now += role if edit == "I" else role.upper()
        elif edit == "K":
            role = ROLES[SYMBOLS.index(sequence[at]) % len(ROLES)]
            now += "K"
        if edit != "D":
            state = NEXT[state, role]
        if edit != "I":
            turns.append(now)
            now, at = "", at + 1
    return turns


def _repair_segments(batches):
    """Edits of every segment, from the evaluated segments of whole conversations in order."""
    rows = (row for frame in batches for row in frame.itertuples(index=False))
    out = []
    for conv_id, segments in groupby(rows, key=lambda row: row.conv_id):
        segments = list(segments)
        cost, chosen, end = _choose_ways(segments)
        borders = sum(illegal_neighbours(a.sequence[-1] + b.sequence[0])
                      for a, b in zip(segments, segments[1:]))
        for segment, (state, edits) in zip(segments, chosen):
            last = segment is segments[-1]
            turns = _turn_edits(segment.sequence, state, edits)
            if last:
                turns[-1] += end
            out.append((conv_id, segment.segment, turns, edits + "I" * len(end) * last,
                        cost if last else 0, segment.illegal + (borders if last else 0)))
        if len(out) >= 1000:
            yield pd.DataFrame(out, columns=_SEGMENT_COLUMNS)
            out = []
    if out:
        yield pd.DataFrame(out, columns=_SEGMENT_COLUMNS)


_SEGMENT_COLUMNS = ["conv_id", "segment", "turns", "edits", "cost", "illegal"]


def _faulty_turns(messages: DataFrame) -> DataFrame:
    """Turns with their place in the conversation (from 0) and their first fault."""
    rows = messages.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = written(
        running_sum_by_key(rows.withColumn("one", F.lit(1)), "conv_id", ["turn", "role", "text"],
                           "one", "n")
        .select("conv_id", "turn", "role", "text", (F.col("n") - 1).alias("place"),
                F.md5(F.concat(F.md5("role"), "text")).alias("digest")), "placed-turns")
    repeated = written(placed.groupBy("conv_id", "digest").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "repeated-turns")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("sound"))
    return (placed.join(repeated, ["conv_id", "digest"], "left")
            .select("conv_id", "turn", "role", "text", "place", fault.alias("fault"),
                    F.floor(F.col("place") / SEGMENT).alias("segment")))


def _symbol(role: Column, fault: Column) -> Column:
    initial = F.left(role, F.lit(1))
    at = F.when(initial.isin(*ROLES[:3]), F.instr(F.lit(ROLES), initial)).otherwise(4)
    kind = F.when(fault == "sound", 0).when(fault == "truncated", 4).otherwise(8)
    return F.substring(F.lit(SYMBOLS), at + kind, F.lit(1))


@dataclass
class Repair:
    """``conversations`` has a row for each ``conv_id`` with its faults, ``cost`` and ``audit``;
    ``messages`` the repaired turns by ``place`` and ``part``, in that order."""

    conversations: DataFrame
    messages: DataFrame


def repair_conversations(messages: DataFrame) -> Repair:
    """Find and apply the cheapest edits that make every conversation sound.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by ``turn`` (nulls first),
    then role and text. Null role or text counts as empty; rows without ``conv_id`` belong to no
    conversation. Blank turns and repetitions of an earlier turn are always deleted. Turns that end
    in no full stop, question or exclamation mark count as cut short, and keeping one costs as much
    as a change of role. Inserted turns have no text. Only a role's initial counts.

    ``audit`` lists the edits in order: K(eep), R(erole), D(elete), I(nsert); of equally cheap ones
    the alphabetically first. ``gaps`` are turn numbers missing between the least and the largest."""
    turns = written(_faulty_turns(messages), "faulty-turns")
    in_order = F.sort_array(F.collect_list(F.struct("place", _symbol(F.col("role"), F.col("fault"))
                                                    .alias("symbol"))))
    segments = written(turns.groupBy("conv_id", "segment")
                       .agg(F.array_join(in_order["symbol"], "").alias("sequence")), "segments")
    distinct = written(segments.select("sequence").distinct(), "turn-sequences")
    way = "struct<before: int, after: int, cost: long, edits: string>"
    evaluated = written(distinct.mapInPandas(
        _evaluate(learn_grammar(distinct)), f"sequence string, illegal long, ways array<{way}>"),
        "evaluated-sequences")

    conv_type = messages.schema["conv_id"].dataType.simpleString()
    repaired = written(
        segments.join(evaluated, "sequence").repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment").mapInPandas(
            _repair_segments, f"conv_id {conv_type}, segment long, turns array<string>, "
                              "edits string, cost long, illegal long"), "repaired-segments")

    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
        .cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS[1:]])
    audits = repaired.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("segment", "edits")))["edits"], "")
        .alias("audit"))

    edit = F.get("turns", (F.col("place") % SEGMENT).cast("int"))
    letters = F.filter(F.split(edit, ""), lambda x: x != "")
    new_role = F.create_map(*[F.lit(x) for k, v in FULL_NAMES.items()
                              for x in (k, v, k.upper(), v)])
    parts = F.transform(letters, lambda x: F.struct(
        F.when(x == "K", F.col("role")).otherwise(new_role[x]).alias("role"),
        F.when(x == F.upper(x), F.col("text")).otherwise("").alias("text")))
    after = (turns.join(repaired.select("conv_id", "segment", "turns"), ["conv_id", "segment"])
             .select("conv_id", "place", F.posexplode(parts).alias("part", "message"))
             .select("conv_id", "place", "part", "message.role", "message.text"))
    return Repair(numbers.join(audits, "conv_id"), after)


def _digest(batches):
    """SHA-256 of each conversation, whose messages come in order."""
    now, state, out = None, None, []
    for frame in batches:
        for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
            if state is None or conv_id != now:
                if state is not None:
                    out.append((now, state.hexdigest()))
                now, state = conv_id, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        if out:
            yield pd.DataFrame(out, columns=["conv_id", "sha256"])
            out = []
    if state is not None:
        yield pd.DataFrame([(now, state.hexdigest())], columns=["conv_id", "sha256"])


def digest_messages(messages: DataFrame) -> DataFrame:
    """SHA-256 per ``conv_id`` over its ``role:text`` lines, in hexadecimal.

    A digest needs all text of a conversation in order, so one task reads it, but as a stream: no
    conversation is ever held in memory."""
    conv_type = messages.schema["conv_id"].dataType.simpleString()
    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .select("conv_id", "role", "text")
            .mapInPandas(_digest, f"conv_id {conv_type}, sha256 string"))
