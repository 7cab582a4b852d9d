"""Repaired conversations against plain searches, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pointlake.llm.conversations import (ASSISTANT, START, SYSTEM, USER, Costs, Turn, repair, repair_conversations,
                                         transcript_digests)

NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}


def turn_by_turn(turns, costs):
    """Least (cost, audit): after every turn the best edits for each state of the grammar."""

    def with_inserts(best):
        for _ in range(4):
            for state, (cost, audit) in list(best.items()):
                for letter in "ua":
                    if (state, letter) in NEXT:
                        after = NEXT[state, letter]
                        best[after] = min(best.get(after, (10**9, "")), (cost + costs.insert, audit + "I"))
        return best

    best = with_inserts({START: (0, "")})
    for initial, fault in turns:
        options = {}
        for state, (cost, audit) in best.items():
            moves = [(state, costs.delete, "D")]
            if fault not in ("blank", "duplicate"):
                kept = costs.truncated if fault else 0
                moves += [(after, kept + (costs.rerole if letter != initial else 0), "R" if letter != initial else "K")
                          for (before, letter), after in NEXT.items()
                          if before == state and (letter == initial or letter != "s")]
            for after, more, edit in moves:
                options[after] = min(options.get(after, (10**9, "")), (cost + more, audit + edit))
        best = with_inserts(options)
    return min(best[end] for end in (START, ASSISTANT) if end in best)


@pytest.mark.parametrize("costs", [Costs(), Costs(1, 2, 1, 1), Costs(3, 2, 2, 1), Costs(2, 5, 1, 3), Costs(1, 1, 1, 1)])
def test_edits_are_the_cheapest_and_first_in_ascii(costs):
    rng = random.Random(21)
    for size in [1, 2, 3, 4, 5, 6, 7] * 60 + [63, 64, 65, 200]:
        turns = [Turn(rng.choice("suauaua x"), rng.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for _ in range(size)]
        ways = repair(turns, costs)
        assert min(ways[START, end] for end in (START, ASSISTANT) if (START, end) in ways) == turn_by_turn(turns, costs)


def plainly(rows):
    """The expected row of one conversation's (turn, role, text), and its repaired lines."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append(Turn(role[:1] or " ", fault))
    cost, audit = turn_by_turn(turns, Costs())
    numbers = [t for t, *_ in rows if t is not None]
    initials = [t.initial for t in turns]
    lines, left, kept = [], iter(rows), ""
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit != "D":
            role = role if edit == "K" else "assistant" if kept.endswith("u") else "user"
            kept += role[0]
            lines.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", kept)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(t.fault == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), lines


def test_conversations_of_any_length_on_many_machines(spark):
    rng = random.Random(22)
    texts = ["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, "é."] + [f"Text {n}." for n in range(40)]
    roles = ["user", "assistant"] * 6 + ["system", None, "", "tool", "élan"]
    talks = {n: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
             for n in [None, *range(150)]}
    talks[200] = [(n, "ua"[n % 2] + "x", f"{n}.") for n in range(3_000) if n % 11] + [(1, "ux", "1.")] * 500
    rows = [(key, *row, "clashing", 1) for key, own in talks.items() for row in own]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string, at int")
    done = repair_conversations(table.repartition(5))
    got = {r["key"]: tuple(r)[1:] for r in done.conversations.collect()}
    digests = {r["key"]: r["sha256"] for r in transcript_digests(done.turns).collect()}
    assert set(got) == set(talks)
    for key, own in talks.items():
        expected, lines = plainly(own)
        assert got[key] == expected, own
        assert digests.get(key) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_conversation(spark):
    done = repair_conversations(spark.createDataFrame([], "conv_id string, turn long, role string, text string"))
    assert done.conversations.collect() == done.turns.collect() == transcript_digests(done.turns).collect() == []
