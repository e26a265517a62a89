"""Chat repairs against an exhaustive search, on made-up chats."""

import hashlib
import random
from functools import lru_cache

from cinelytics.llm import conversations
from cinelytics.llm.conversations import apply_repairs, plan_repairs, repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, codes string, at int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # by the last role


def cheapest(codes):
    """Every edit at every turn, up to three inserts in a row, with whole strings compared."""

    @lru_cache(None)
    def rest(i, last, inserts):
        found = [(0, "")] if i == len(codes) and last in ("", "a") else []
        steps = [(5, "I", r, i, inserts + 1) for r in "ua" if inserts < 3]
        if i < len(codes):
            steps.append((2, "D", last, i + 1, 0))
            if codes[i] != "x":
                extra = 5 * codes[i].isupper()
                steps += [(extra, "K", codes[i].lower(), i + 1, 0), *((extra + 1, "R", r, i + 1, 0) for r in "ua")]
        for cost, edit, role, at, many in steps:
            if edit == "D" or role in FOLLOWS[last]:
                more, edits = rest(at, role, many)
                found.append((cost + more, edit + edits))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_repairs_are_the_cheapest(monkeypatch):
    draw = random.Random(5)
    chats = ["", *("".join(draw.choices("suaoxSUAO", (2, 6, 6, 1, 2, 1, 2, 2, 1), k=draw.randint(1, 14))) for _ in range(3000))]
    expected = [cheapest(chat) for chat in chats]
    assert [repair(chat) for chat in chats] == expected
    monkeypatch.setattr(conversations, "_BLOCK", 3)
    assert [conversations._repair(chat) for chat in chats] == expected


def test_very_long_chat():
    assert repair("ua" * 20_000 + "u") == (2, "K" * 40_000 + "D")


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi.", "x", 1), (1, 1, "assistant", "Hello.", "x", 1),
        (2, 0, "user", "One", "x", 1), (2, 3, "user", "Two.", "x", 1), (2, 3, "user", "Two.", "x", 1),
        (3, None, None, None, None, None), (None, 5, "system", "Be kind.", "x", 1), (4, 1, "tool", "Out!", "x", 1),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    plans = {r.conv_id: r for r in plan_repairs(table).collect()}
    faults = lambda i: tuple(plans[i][n] for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert faults(1) == (0, 0, 0, 0, 0, 0, "KK")
    assert faults(2) == (2, 0, 1, 1, 2, 6, "DDD")
    assert faults(3) == (0, 1, 0, 0, 0, 2, "D")
    assert faults(None) == (0, 0, 0, 0, 0, 2, "D")
    turns = apply_repairs(table, plan_repairs(table)).where("conv_id = 1").orderBy("position").collect()
    assert [(t.edit, t.role, t.text) for t in turns] == [("K", "user", "Hi."), ("K", "assistant", "Hello.")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(table).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert digests[3] == hashlib.sha256(b"").hexdigest()
    assert digests.keys() == {1, 2, 3, 4, None}


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
