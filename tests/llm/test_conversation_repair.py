"""Conversation repair against a search over all edit sequences.  All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from cabmeter.llm import conversation_repair as cr

TEXTS = ["Hello.", "Why?", "cut off", " ", "", "Yes!", "Hello."]
ROLES = ["user", "assistant", "system", "tool", None]


def expected(turns):
    """Faults, cheapest edits and repaired turns of one small conversation, by trying every repair."""
    turns = sorted(
        ((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
        key=lambda c: (c[0] is not None, c[0] or 0, c[1], hashlib.md5(c[2].encode()).hexdigest()),
    )
    seen, faults = set(), []
    for _, role, text in turns:
        last = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    best = None
    stack = [(0, "", "", (), 0)]
    while stack:
        cost, audit, initials, kept, at = stack.pop()
        if cost > 4 * len(turns):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best or (cost, audit, kept), (cost, audit, kept))
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            stack.append((cost + 3, audit + "I", initials + role[0], (*kept, f"{role}:"), at))
        if at < len(turns):
            _, role, text = turns[at]
            stack.append((cost + 4, audit + "D", initials, kept, at + 1))
            if faults[at] in ("", "truncated"):
                extra = 3 if faults[at] else 0
                stack.append((cost + extra, audit + "K", initials + role[:1], (*kept, f"{role}:{text}"), at + 1))
                for new in ("user", "assistant"):
                    stack.append((cost + extra + 3, audit + "R", initials + new[0], (*kept, f"{new}:{text}"), at + 1))
    numbers = [t for t, _, _ in turns if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
        sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1],
        hashlib.sha256("\n".join(best[2]).encode()).hexdigest(),
    )


@pytest.mark.parametrize("part_turns", [cr.PART_TURNS, 2])
def test_repairs_are_the_cheapest_ones(spark, part_turns):
    # Parts of two turns make every longer conversation come together from several.
    rng = random.Random(4)
    talks = {
        c: [(rng.choice([None, *range(6)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 4))]
        for c in [None, *range(60)]
    }
    rows = spark.createDataFrame(
        [(c, *turn, "x") for c, turns in talks.items() for turn in turns],
        "conv_id bigint, turn bigint, role string, text string, fault string",
    )
    got = cr.summarise(cr.repair_conversations(rows.repartition(5), part_turns)).collect()
    assert len(got) == len(talks)
    for row in got:
        assert tuple(row)[1:] == expected(talks[row["conv_id"]]), talks[row["conv_id"]]


def test_parts_join_to_the_same_repair():
    rng = random.Random(9)
    row = lambda c, t: {
        "conv_id": c, "turn": t, "role": rng.choice(["user", "assistant", "system"]), "text_key": str(t), "text": f"t{t}.",
        "fault": rng.choice(["none", "none", "truncated"]), "copies": rng.choice([1, 1, 1, 3]),
    }
    for length in (1, 7, 40, 90):
        rows = [row(1, t) for t in range(length)]

        def split(size):
            out = []
            for start in range(0, length, size):
                part = cr.Part(rows[start])
                for r in rows[start : start + size]:
                    part.add(r)
                out.append(part.close(whole=size >= length))
            return out

        results = []
        for size in (length, 1, 8):
            found = list(cr.chained(iter(split(size))))
            turns = [t for f in found for t in f["turns"]]
            results.append((sum(f["cost"] for f in found), "".join(f["audit"] for f in found), turns))
            assert [f["part"] for f in found] == list(range(len(found)))
        assert results[0] == results[1] == results[2]


def test_a_long_conversation_of_one_repeated_turn(spark):
    rows = spark.range(50_000).selectExpr("1 conv_id", "0 turn", "'user' role", "'Hello.' text")
    other = spark.createDataFrame([(2, None, "user", "A" * 300_000 + ".")], "conv_id int, turn int, role string, text string")
    found = {r["conv_id"]: r for r in cr.summarise(cr.repair_conversations(rows.union(other))).collect()}
    assert found[1]["duplicate"] == 49_999 and found[1]["cost"] == 3 + 4 * 49_999
    assert found[1]["audit"] == "K" + "D" * 49_999 + "I"
    assert found[2]["audit"] == "KI" and found[2]["gaps"] == 0


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert cr.repair_conversations(rows).collect() == []
