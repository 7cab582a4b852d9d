"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation alternates user and assistant, may open with a system turn, ends with the assistant
and holds no blank or repeated turn. As a string of role initials it is empty or reads ``s?(ua)+``.
Every turn is kept, given another role or deleted, and empty turns may be inserted.

The turns are aligned to the grammar's string of every feasible length by the Wagner-Fischer table. All
lengths share one table, since it is filled from the end, where their strings agree. The cost of a simple
repair found beforehand bounds the search: lengths and cells that cannot lead to a cheaper one lie outside
Ukkonen's band and are left out. Among equally cheap repairs, the edits traced back through the table are
compared, and the audit (K keep, R rerole, D delete, I insert, in order) that comes first in ASCII wins.

Long conversations are cut into pieces that are aligned apart, from every state of the grammar to every
other; the pieces' best edits are then joined. This gives the same repair, and no task needs a whole
conversation: turns are spread over the cluster by a range sort, wherever conversations begin and end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pointlake.session import cut_lineage, scratch_path

BLOCK_BITS = 12  # turns that one call aligns, as a power of two
PIECE = 64
LEGAL = {"su", "ua", "au"}
# What a repaired conversation can have read so far, and the next letter that it takes.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # for a turn that breaks off and is not deleted


class Turn(NamedTuple):
    initial: str
    fault: str | None  # blank, duplicate, truncated or none


def letter_before(end: int, left: int) -> str:
    """First of the last ``left`` letters of an alternating string that ends in state ``end``."""
    return "ua"[(left + (end == USER)) % 2 == 1]


def lengths(start: int, end: int, most: int) -> Iterable[int]:
    """Lengths up to ``most`` of the alternating strings that lead from one state to another."""
    if start == end:
        return range(0, most + 1, 2) if start in (USER, ASSISTANT) else (0,)
    if end in (START, SYSTEM):
        return ()
    first = "a" if start == USER else "u"
    return (n for n in range(1, most + 1) if letter_before(end, n) == first)


def simple_repair(turns: Sequence[Turn], start: int, end: int, costs: Costs) -> float:
    """Cost of deleting every turn that does not fit and inserting what is missing at the end."""
    missing = {(s, e): min(lengths(s, e, 2), default=float("inf")) for s in range(4) for e in range(4)}
    state, cost = start, 0
    for initial, fault in turns:
        fits = initial == ("a" if state == USER else "u") or (initial == "s" and state == START)
        if fault or not fits:
            cost += costs.delete
        else:
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[initial]
    without_any = len(turns) * costs.delete + missing[start, end] * costs.insert
    return min(cost + missing[state, end] * costs.insert, without_any)


def align(turns: Sequence[Turn], start: int, end: int, costs: Costs) -> tuple[int, str] | None:
    """Cheapest edits, as cost and audit, after which the turns lead from ``start`` to ``end``."""
    count, never = len(turns), float("inf")
    bound = simple_repair(turns, start, end, costs)
    if bound == never:  # only a system turn of its own leads here
        bound = count * costs.delete + costs.truncated
    fewer, more = int(bound // costs.delete), int(bound // costs.insert)

    def taken(n: int, letter: str) -> float:
        initial, fault = turns[n]
        if fault in ("blank", "duplicate"):
            return never
        return (initial != letter) * costs.rerole + (fault == "truncated") * costs.truncated

    # table[n][left]: cost of turning turns[n:] into the last ``left`` letters, within the band
    table = [{} for _ in range(count + 1)]
    for n in range(count, -1, -1):
        here, after = table[n], table[n + 1] if n < count else {}
        widest = count - n + more if end in (USER, ASSISTANT) else 0
        for left in range(max(0, count - n - fewer), widest + 1):
            options = [after.get(left, never) + costs.delete] if n < count else [0 if left == 0 else never]
            if left:
                options.append(here.get(left - 1, never) + costs.insert)
                if n < count:
                    options.append(after.get(left - 1, never) + taken(n, letter_before(end, left)))
            here[left] = min(options)

    def trace(n: int, left: int) -> str:
        """The edits behind a cell; of equally cheap ones the first in ASCII at every step."""
        audit = []
        while n < count or left:
            cost = table[n][left]
            if n < count and table[n + 1].get(left, never) + costs.delete == cost:
                n, edit = n + 1, "D"
            elif left and table[n].get(left - 1, never) + costs.insert == cost:
                left, edit = left - 1, "I"
            else:
                edit = "K" if turns[n].initial == letter_before(end, left) else "R"
                n, left = n + 1, left - 1
            audit.append(edit)
        return "".join(audit)

    # (cost, edits before, cell) of every length, with and without an opening system turn
    found = [(table[0].get(n, never), "", 0, n) for n in lengths(start, end, count + more)]
    if start == START:
        for n, (initial, _) in enumerate(turns):
            opening = n * costs.delete + taken(n, "s")
            if initial == "s" and opening < never:
                found += [(opening + table[n + 1].get(left, never), "D" * n + "K", n + 1, left)
                          for left in lengths(SYSTEM, end, count + more)]
    least = min((f[0] for f in found), default=never)
    if least == never:
        return None
    return int(least), min(before + trace(n, left) for cost, before, n, left in found if cost == least)


Ways = dict[tuple[int, int], tuple[int, str]]  # (start, end) -> cost and audit


def joined(ways: list[Ways]) -> Ways:
    """Cheapest edits across neighbouring pieces, for every state before the first and after the last."""
    while len(ways) > 1:
        pairs = []
        for n in range(0, len(ways) - 1, 2):
            both = {}
            for (start, middle), (cost, audit) in ways[n].items():
                for end in range(4):
                    if (middle, end) in ways[n + 1]:
                        more, rest = ways[n + 1][middle, end]
                        both[start, end] = min(both.get((start, end), (float("inf"), "")), (cost + more, audit + rest))
            pairs.append(both)
        ways = pairs + ways[len(pairs) * 2:]
    return ways[0]


def repair(turns: Sequence[Turn], costs: Costs, begins: bool = True, ends: bool = True) -> Ways:
    """Cheapest edits of neighbouring turns; only a conversation's own begin and end have fixed states."""
    pieces = []
    for low in range(0, len(turns), PIECE):
        piece = turns[low:low + PIECE]
        starts = (START,) if begins and low == 0 else range(4)
        stops = ENDS if ends and low + PIECE >= len(turns) else range(4)
        found = {(a, b): align(piece, a, b, costs) for a in starts for b in stops}
        pieces.append({states: best for states, best in found.items() if best})
    return joined(pieces)


RUN = "turns long, initials string, blank long, duplicate long, truncated long, low long, high long, distinct long, " \
      "ways array<struct<start:int,end:int,cost:long,audit:string>>"


def _align_block(costs: Costs, schema: pa.Schema):
    def align_block(block: pa.Table) -> pa.Table:
        known = cache(lambda turns, begins, ends: repair(turns, costs, begins, ends))  # short runs are often alike
        rows = block.sort_by("at").to_pylist()
        runs = [(key, list(own)) for key, own in groupby(rows, lambda row: row["key"])]
        out = []
        for place, (key, own) in enumerate(runs):
            turns = tuple(Turn(row["initial"], row["fault"]) for row in own)
            ways = known(turns, place > 0, place < len(runs) - 1)
            numbers = {row["turn"] for row in own} - {None}
            faults = [turn.fault for turn in turns]
            out.append({
                "key": key, "at": own[0]["at"], "turns": len(own), "initials": "".join(t.initial for t in turns),
                **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "low": min(numbers, default=None), "high": max(numbers, default=None), "distinct": len(numbers),
                "ways": [{"start": a, "end": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in ways.items()]})
        return pa.Table.from_pylist(out, schema)

    return align_block


def edits_of(audit: str, initials: str, ats: Iterator[int]) -> Iterator[dict]:
    """One record per letter of an audit: the turn it is about (none if inserted) and its new role, if any."""
    letters, roles = iter(initials), 0
    for edit in audit:
        at, initial = (None, None) if edit == "I" else (next(ats), next(letters))
        role = ("user", "assistant")[roles % 2] if edit in "IR" else None
        yield {"at": at, "edit": edit, "role": role}
        roles += edit != "D" and not (edit == "K" and initial == "s" and roles == 0)


def _join_runs(schema: pa.Schema):
    def conversation(key, runs: list[dict]) -> Iterator[dict]:
        ways = [{(w["start"], w["end"]): (w["cost"], w["audit"]) for w in run["ways"]} for run in runs]
        best = joined(ways)
        cost, audit = min(best[START, end] for end in ENDS if (START, end) in best)
        initials = "".join(run["initials"] for run in runs)
        lows, highs = ([run[n] for run in runs if run[n] is not None] for n in ("low", "high"))
        shared = sum(a["high"] is not None and a["high"] == b["low"] for a, b in zip(runs, runs[1:]))
        distinct = sum(run["distinct"] for run in runs) - shared
        whole = {"gaps": max(highs) - min(lows) + 1 - distinct if lows else 0, "cost": cost, "audit": audit,
                 "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
                 **{fault: sum(run[fault] for run in runs) for fault in ("blank", "duplicate", "truncated")}}
        ats = (at for run in runs for at in range(run["at"], run["at"] + run["turns"]))
        edits = edits_of(audit, initials, ats)
        for begin in range(0, len(audit), 1 << BLOCK_BITS):
            part = [edit for edit, _ in zip(edits, range(min(1 << BLOCK_BITS, len(audit) - begin)))]
            yield {"key": key, "begin": begin, "whole": whole if begin == 0 else None, "edits": part}

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        ready = []
        for key, runs in groupby(rows, lambda row: row["key"]):
            for part in conversation(key, list(runs)):
                ready.append(part)
                if len(ready) == 1_000:
                    yield pa.RecordBatch.from_pylist(ready, schema)
                    ready = []
        yield pa.RecordBatch.from_pylist(ready, schema)

    return join_runs


class Repaired(NamedTuple):
    """``conversations``: key, gaps, blank, duplicate, truncated, illegal, cost, audit, one row each.
    ``turns``: key, place, edit, role, text of every turn, deleted and inserted ones included."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame, costs: Costs = Costs(), key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> Repaired:
    """Repair all conversations; a row is one turn.

    Turns are taken in order of ``turn`` (null first), then role and text. A turn's first fault counts: it is
    blank (null, or white space only), a duplicate of an earlier turn's role and text, or truncated (its last
    visible character is none of ``.!?``). Blank and duplicate turns must go. ``gaps`` counts turn numbers
    missing between a conversation's least and greatest. Rows without a key form one conversation. A null role
    is an empty one. Other columns are ignored.
    """
    spark = rows.sparkSession
    turns = rows.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    order = ["key", "turn", "role", "text"]
    equal = F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id())  # spreads equal rows
    folder = scratch_path(spark, "conversation-turns")
    (turns.withColumn("equal", equal).repartitionByRange(*order, "equal").sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).withColumn("print", F.unhex(F.md5("text")))
     .withColumn("visible", F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1))
     .drop("equal").write.parquet(folder))
    turns = spark.read.parquet(folder)
    first = turns.groupBy("key", "role", "print").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    fault = (F.when(F.col("visible") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("visible").isin(".", "!", "?"), "truncated"))
    # an empty role still takes one place among the initials
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    marked = turns.join(first.select("at", "first"), "at", "left").select(
        "at", "key", "turn", initial.alias("initial"), fault.alias("fault"), F.shiftright("at", BLOCK_BITS).alias("block"))
    own = T.StructType([turns.schema["key"], turns.schema["at"]])
    run = T.StructType(own.fields + T.StructType.fromDDL(RUN).fields)
    runs = marked.groupBy("block").applyInArrow(_align_block(costs, to_arrow_schema(run)), run)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    part = T.StructType(own.fields[:1] + T.StructType.fromDDL(
        f"begin long, whole struct<{','.join(c + ':long' for c in counts)},audit:string>, "
        "edits array<struct<at:long,edit:string,role:string>>").fields)
    parts = cut_lineage(runs.repartition("key").sortWithinPartitions("key", "at")
                        .mapInArrow(_join_runs(to_arrow_schema(part)), part))
    edits = parts.select("key", "begin", F.posexplode("edits").alias("n", "e")).select(
        "key", (F.col("begin") + F.col("n")).alias("place"), "e.edit", F.col("e.role").alias("given"), "e.at")
    stored = turns.select("at", "role", "text")
    return Repaired(
        parts.where("whole is not null").select("key", *(f"whole.{c}" for c in [*counts, "audit"])),
        edits.join(stored, "at", "left").select("key", "place", "edit", F.coalesce("given", "role").alias("role"),
                                                F.coalesce("text", F.lit("")).alias("text")))


def _hash_lines(schema: pa.Schema):
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        lines = (line for batch in batches for line in batch.to_pylist())
        for key, own in groupby(lines, lambda line: line["key"]):
            digest = sha256(next(own)["line"].encode())
            for line in own:
                digest.update(b"\n" + line["line"].encode())
            out.append({"key": key, "sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(out, schema)

    return hash_lines


def transcript_digests(turns: DataFrame) -> DataFrame:
    """key and sha256 of every repaired conversation's transcript: its ``role:text`` lines, joined by newlines.

    A conversation's lines are hashed as they come, so none has to fit in memory. Conversations without any
    turn left have no row.
    """
    lines = turns.where("edit != 'D'").select("key", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    schema = T.StructType([turns.schema["key"], T.StructField("sha256", T.StringType())])
    in_order = lines.repartition("key").sortWithinPartitions("key", "place")
    return in_order.mapInArrow(_hash_lines(to_arrow_schema(schema)), schema)
