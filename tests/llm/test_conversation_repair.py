"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from storeledger.llm import conversation_repair
from storeledger.llm.conversation_repair import EditLattice, repaired_conversations

SPACE = " \t\n\v\f\r"
COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def may_follow(written: str, initial: str) -> bool:
    return initial == "u" if written[-1:] in ("", "s", "a") else initial == "a" and written[-1] == "u"


def plain_repair(turns: list[tuple]) -> tuple:
    """Faults and cheapest repair of one conversation, by growing every edit sequence one edit at a time."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))

    # The best (cost, edits, repaired turns) for each last role written.
    def grown(ways: dict) -> dict:
        ways = dict(ways)
        for _ in range(2):
            for last, (cost, edits, out) in list(ways.items()):
                due = "a" if last == "u" else "u"
                way = (cost + 2, edits + "I", [*out, {"u": "user:", "a": "assistant:"}[due]])
                ways[due] = min(ways.get(due, way), way)
        return ways

    ways = grown({"": (0, "", [])})
    for (_, role, text), fault in zip(turns, faults):
        after = defaultdict(list)
        for last, (cost, edits, out) in ways.items():
            after[last].append((cost + 3, edits + "D", out))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                due = "a" if last == "u" else "u"
                after[due].append((cost + 2 + extra, edits + "R", [*out, f"{'user' if due == 'u' else 'assistant'}:{text}"]))
                if may_follow(last, role[:1]) or (not last and role[:1] == "s"):
                    after[role[0]].append((cost + extra, edits + "K", [*out, f"{role}:{text}"]))
        ways = grown({last: min(found) for last, found in after.items()})
    cost, audit, out = min(ways[last] for last in ("", "a") if last in ways)
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, digest


def made_up_turns(conversations: int, longest: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No", "é ü?", " \n", "", None, "line\nbreak!", "."] + [f"said {n}." for n in range(20)]
    return [
        (conv, rng.choice([None, *range(n + 2)]) if rng.random() < 0.3 else n, rng.choice(roles) if rng.random() < 0.4 else roles[n % 2], rng.choice(texts))
        for conv in range(conversations)
        for n in range(rng.randrange(1, longest))
    ]


@pytest.mark.parametrize("piece", [256, 5])
def test_repairs_equal_a_plain_search(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece)
    turns = made_up_turns(60, 24, piece)
    expected = defaultdict(list)
    for conv, *turn in turns:
        expected[conv].append(turn)
    # The extra columns are named like inner ones.
    table = spark.createDataFrame([(*t, 1, "x") for t in [*turns, (None, 0, "user", "Lost.")]], "conv_id bigint, turn bigint, role string, text string, id int, audit string")
    result = repaired_conversations(table)
    assert result.columns == COLUMNS
    found = {row[0]: tuple(row)[1:] for row in result.collect()}
    assert found == {conv: plain_repair(turns) for conv, turns in expected.items()}


def test_ties_go_to_the_least_edits():
    # Two user turns: inserting between them costs 2 and so does recasting the second; three need more.
    assert EditLattice("uu", True).cheapest("-", "-a") == (2, "KR")
    assert EditLattice("u", True).cheapest("-", "-a") == (2, "KI")
    assert EditLattice("a", True).cheapest("-", "-a") == (2, "IK")
    assert EditLattice("xx", True).cheapest("-", "-a") == (6, "DD")
    assert EditLattice("s", True).cheapest("-", "-a") == (3, "D")
    assert EditLattice("", True).cheapest("-", "-a") == (0, "")


def test_repeated_rows_and_empty_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    copies = spark.createDataFrame([(1, 0, "user", "Hello.")] * 700 + [(1, 1, "assistant", "Hi.")], schema)
    (row,) = repaired_conversations(copies).collect()
    assert (row.duplicate, row.cost, row.audit) == (699, 3 * 699, "K" + "D" * 699 + "K")
    assert row.repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi.").hexdigest()
    assert repaired_conversations(spark.createDataFrame([], schema)).collect() == []
