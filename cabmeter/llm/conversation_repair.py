"""Repair of the turn structure of conversations by lightest derivations.

A well-formed conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn.  Turns can be kept, given another role,
deleted or inserted.  Each edit is a weighted deduction that extends a repaired
stretch of turns; derivations are taken from an agenda in the order of their
cost, so the first one that reaches the goal is the cheapest repair.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
#: Role names by initial; only the last two may be given to a turn or inserted.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: How a conversation can stand: at its start, after a system, a user or an
#: assistant turn.  For each state, the states and initials that lead there.
START, SYSTEM, USER, ASSISTANT = range(4)
ARRIVALS = {
    START: (), SYSTEM: ((START, "s"),), USER: ((START, "u"), (SYSTEM, "u"), (ASSISTANT, "u")), ASSISTANT: ((USER, "a"),),
}
COMPLETE = (START, ASSISTANT)
#: Turns that are repaired in one go.  Longer conversations are put together from parts.
PART_TURNS = 200
SPOOL_BYTES = 1 << 25
BATCH_ROWS = 1000

PART_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text_key string, last_turn bigint, last_initial string, "
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "derivations array<struct<came:int,went:int,cost:bigint,audit:string>>, "
    "turns array<struct<role:string,text:string,fault:string,copies:bigint>>"
)
REPAIRED_SCHEMA = (
    "conv_id bigint, part int, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, turns array<struct<role:string,text:string>>"
)
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def derive(turns: list[dict], ends: Iterable[int], goal: int | None) -> dict[int, tuple[int, str]]:
    """Lightest repair of ``turns`` that ends in one of ``ends``, by the state it starts from.

    Items are (turns left in front, state).  Repairs grow from the back, so that
    a better rest stays better whatever edit is put before it.  Costs never fall
    along a derivation, and an edit without a cost uses up a turn; so an item is
    final when it leaves the agenda.  Stops at state ``goal``, if given.
    """
    agenda = [(0, 0, "", len(turns), state) for state in ends]
    final, starts = set(), {}
    while agenda:
        cost, used, audit, left, state = heapq.heappop(agenda)
        if (left, state) in final:
            continue
        final.add((left, state))
        if left == 0:
            starts[state] = (cost, audit)
            if state == goal:
                break
        for before, initial in ARRIVALS[state]:
            if initial != "s":
                heapq.heappush(agenda, (cost + INSERT_COST, used, INSERT + audit, left, before))
        if left == 0:
            continue
        turn = turns[left - 1]
        copies = turn["copies"]
        heapq.heappush(agenda, (cost + DELETE_COST * copies, used + 1, DELETE * copies + audit, left - 1, state))
        if turn["fault"] in ("blank", "duplicate"):
            continue
        cost += TRUNCATED_COST if turn["fault"] == "truncated" else 0
        for before, initial in ARRIVALS[state]:
            if turn["role"][:1] == initial:
                heapq.heappush(agenda, (cost, used + 1, KEEP + audit, left - 1, before))
            elif initial != "s":
                heapq.heappush(agenda, (cost + REROLE_COST, used + 1, REROLE + audit, left - 1, before))
    return starts


def repaired(turns: list[dict], audit: str, state: int) -> list[dict]:
    """The turns that are left after the edits of ``audit``, from ``state`` on."""
    out, rest, skip = [], iter(turns), 0
    for edit in audit:
        if skip:
            skip -= 1
            continue
        turn = next(rest) if edit != INSERT else {"role": "", "text": ""}
        if edit == DELETE:
            skip = turn["copies"] - 1
            continue
        role = turn["role"] if edit == KEEP else ROLES["a" if state == USER else "u"]
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[:1]]
        out.append({"role": role, "text": turn["text"]})
    return out


class Part:
    """Turns of one conversation that follow each other, with their faults."""

    def __init__(self, row: dict) -> None:
        self.first, self.turns, self.last_turn, self.last_initial = row, [], None, None
        self.counts = dict.fromkeys(FAULTS, 0)

    def add(self, row: dict) -> None:
        """Take a group of equal rows; all but the first of them are duplicates."""
        copies, fault, initial = row["copies"], row["fault"], row["role"][:1]
        self.counts["gaps"] += missing_turns(self.last_turn, row["turn"])
        self.counts["illegal"] += (self.last_initial is not None and is_illegal(self.last_initial, initial)) + (
            (copies - 1) * is_illegal(initial, initial))
        self.last_turn, self.last_initial = row["turn"], initial
        if fault != "blank" and row["text"] is None:
            fault = "duplicate"
        alone = fault not in ("blank", "duplicate")
        if alone:
            self.turns.append({"role": row["role"], "text": row["text"], "fault": fault, "copies": 1})
            self.counts["truncated"] += fault == "truncated"
            copies, fault = copies - 1, "duplicate"
        if copies:
            self.turns.append({"role": row["role"], "text": None, "fault": fault, "copies": copies})
            self.counts[fault] += copies

    def close(self, whole: bool) -> dict:
        """The part with its lightest repairs: one for a whole conversation, else one for each way through."""
        if whole:
            ways = [(START, ASSISTANT, *derive(self.turns, COMPLETE, START)[START])]
        else:
            ways = [(came, end, *best) for end in ARRIVALS for came, best in derive(self.turns, [end], None).items()]
        return {
            **{c: self.first[c] for c in ("conv_id", "turn", "role", "text_key")}, **self.counts,
            "last_turn": self.last_turn, "last_initial": self.last_initial, "turns": self.turns,
            "derivations": [dict(zip(("came", "went", "cost", "audit"), way)) for way in ways],
        }


def is_illegal(first: str, second: str) -> bool:
    """Whether turns with these role initials may not follow each other."""
    return first + second not in ("su", "ua", "au")


def missing_turns(last: int | None, turn: int | None) -> int:
    """Turn numbers left out between two turns; turns without a number come first."""
    return 0 if last is None or turn is None or turn == last else turn - last - 1


def map_rows(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], columns: str) -> DataFrame:
    """Pass the rows of each partition through a function, in order and a batch at a time."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = function(row for batch in batches for row in batch.to_pylist())
        while part := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(part, schema)

    return df.mapInArrow(run, columns)


def parts(rows: Iterator[dict], part_turns: int) -> Iterator[dict]:
    """Cut sorted rows into parts and repair each.

    Only the first and the last conversation of a task may go on elsewhere, so all
    others of one part are known to be whole.
    """
    part, at_edge = None, True
    for row in merged_marks(rows):
        if part is not None and (row["conv_id"] != part.first["conv_id"] or len(part.turns) >= part_turns):
            ends = row["conv_id"] != part.first["conv_id"]
            yield part.close(whole=ends and not at_edge)
            part, at_edge = None, not ends
        if part is None:
            part = Part(row)
        part.add(row)
    if part is not None:
        yield part.close(whole=False)


def merged_marks(rows: Iterator[dict]) -> Iterator[dict]:
    """Join the row that carries a text to the row that counts its copies next to it."""
    for _, same in groupby(rows, key=lambda r: (r["conv_id"], r["turn"], r["role"], r["text_key"])):
        same = list(same)
        text = next((r["text"] for r in same if r["text"] is not None), None)
        counted = next(r for r in same if r["copies"])
        yield {**counted, "text": text}


def chained(rows: Iterator[dict]) -> Iterator[dict]:
    """Choose the lightest way through the parts of each conversation, and apply it.

    The parts of a conversation wait in a file of the task while its best ways
    are followed, so memory holds one part and the edits.
    """
    for conv_id, group in groupby(rows, key=lambda r: r["conv_id"]):
        best = {START: (0, "", ())}
        with SpooledTemporaryFile(max_size=SPOOL_BYTES) as waiting:
            number, last_turn, last_initial = 0, None, None
            for number, part in enumerate(group, 1):
                ways = part.pop("derivations")
                options = {}
                for way in ways:
                    if way["came"] in best:
                        cost, audit, path = best[way["came"]]
                        option = (cost + way["cost"], audit + way["audit"], (path, way["came"], way["audit"], way["cost"]))
                        options.setdefault(way["went"], []).append(option)
                best = {state: min(found, key=lambda o: o[:2]) for state, found in options.items()}
                part["gaps"] += missing_turns(last_turn, part["turn"])
                if last_initial is not None:
                    part["illegal"] += is_illegal(last_initial, part["role"][:1])
                last_turn, last_initial = part["last_turn"], part["last_initial"]
                pickle.dump(part, waiting)
            path = min((best[s] for s in COMPLETE if s in best), key=lambda o: o[:2])[2]
            steps = []
            while path:
                path, *step = path
                steps.append(step)
            waiting.seek(0)
            for place in range(number):
                part, (state, audit, cost) = pickle.load(waiting), steps.pop()
                yield {
                    "conv_id": conv_id, "part": place, **{f: part[f] for f in FAULTS}, "cost": cost, "audit": audit,
                    "turns": repaired(part["turns"], audit, state),
                }


def repair_conversations(rows: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair every conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    Turns follow each other by ``turn``, without a number first, ties by role and
    a hash of the text.  A turn is blank without a character other than ASCII
    white space, a duplicate when role and text occurred before, and truncated
    when its last such character is not one of ``.!?``; the first fault counts.
    Blank and duplicate turns must go.  Keeping a truncated turn costs extra.
    Of the cheapest repairs, that with the least sequence of edit initials is taken.

    Returns parts of about ``part_turns`` turns at most, one for most conversations:
    ``conv_id``, ``part`` from 0, the number of missing turn numbers (``gaps``), of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours,
    ``cost``, ``audit`` (edit initials) and the repaired ``turns``.  The parts of a
    conversation follow each other in one partition.  Null roles and texts count
    as one space, a null ``conv_id`` is a conversation like any other, and a table
    without rows gives none.
    """
    rows = rows.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("none")
    )
    key = F.md5("text").alias("text_key")
    counted = (
        rows.select("conv_id", "turn", "role", key, fault.alias("fault"))
        .groupBy("conv_id", "turn", "role", "text_key", "fault").agg(F.count("*").alias("copies"))
    )
    # The first turn with a text carries it; the others only count, so copies travel once.
    earliest = F.min(F.struct("turn"))["turn"].alias("turn")
    texts = rows.where(fault != "blank").groupBy("conv_id", "role", "text").agg(earliest)
    order = ["conv_id", "turn", "role", "text_key"]
    in_order = (
        counted.withColumn("text", F.lit(None).cast("string"))
        .unionByName(texts.select("conv_id", "turn", "role", key, "text"), allowMissingColumns=True)
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
    cut = map_rows(in_order, lambda r: parts(r, part_turns), PART_SCHEMA)
    return map_rows(cut.repartition("conv_id").sortWithinPartitions(*order), chained, REPAIRED_SCHEMA)


def summarise(repaired_parts: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, with a hash of the repaired turns.

    ``repaired_sha256`` is taken over ``role:text`` of all turns, joined by line feeds.
    """
    schema = "conv_id bigint, " + ", ".join(f"{f} bigint" for f in (*FAULTS, "cost")) + ", audit string, repaired_sha256 string"

    def summaries(parts: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(parts, key=lambda r: r["conv_id"]):
            out, audit, digest, sep = {"conv_id": conv_id, **dict.fromkeys((*FAULTS, "cost"), 0)}, [], hashlib.sha256(), ""
            for part in group:
                for name in (*FAULTS, "cost"):
                    out[name] += part[name]
                audit.append(part["audit"])
                for turn in part["turns"]:
                    digest.update(f"{sep}{turn['role']}:{turn['text']}".encode())
                    sep = "\n"
            yield {**out, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    return map_rows(repaired_parts, summaries, schema)
