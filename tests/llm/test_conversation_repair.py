"""The messages here are made up for the tests."""

import hashlib
import random

import pytest

from cohortkit.llm import conversation_repair as repair


def brute_force(messages):
    """Least (cost, letters) over all edits, from the last message to the first; what comes after a message depends on the role before it."""
    after = {"": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}
    for role, fault in reversed(messages):
        gone = fault in ("blank", "duplicate")

        def here(last, inserts):
            fitting = "a" if last == "u" else "u"
            ways = [(4 + after[last][0], "D" + after[last][1])]
            if inserts < 3:
                cost, letters = here(fitting, inserts + 1)
                ways.append((3 + cost, "I" + letters))
            extra = 3 if fault == "truncated" else 0
            if not gone:
                if role == fitting or (role == "s" and last == ""):
                    ways.append((extra + after[role][0], "K" + after[role][1]))
                ways.append((3 + extra + after[fitting][0], "R" + after[fitting][1]))
            return min(ways)

        after = {last: here(last, 0) for last in after}
    return after[""]


@pytest.mark.parametrize("stretch", [2, 5, 64])
def test_edits_match_brute_force(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    draw = random.Random(stretch)
    for n in range(1500):
        size = draw.randrange(9) if n % 100 else 300
        messages = [(draw.choice("ssuuuaaa? "), draw.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(size)]
        assert repair.repair(messages) == brute_force(messages), messages


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 1, "user", " \t"), (2, 5, "assistant", "It is"),
    (3, None, "user", "First?"), (3, 7, "assistant", None), (3, 9, None, "Who says this?"),
    (None, 1, "assistant", "No one asked."), (5, 3, "", "é\n.\n"), (6, None, "user", None),
]
SOUND = {
    1: ("KKK", 0, "system:Be kind.\nuser:Hello.\nassistant:Hi!"),
    2: ("KDDK", 11, "user:Hello.\nassistant:It is"),
    3: ("KDR", 7, "user:First?\nassistant:Who says this?"),
    None: ("IK", 3, "user:\nassistant:No one asked."),
    5: ("D", 4, ""), 6: ("D", 4, ""), 7: ("", 0, ""),
}


def test_report_and_repaired_messages(spark):
    rows = spark.createDataFrame([(*row, "x") for row in ROWS], "conv_id int, turn int, role string, text string, message string")
    every = spark.createDataFrame([(1,), (7,), (7,)], "conv_id int")
    got = {r.conv_id: r for r in repair.report(rows.repartition(5), every).collect()}
    assert {c: (r.audit, r.cost, r.repaired_sha256) for c, r in got.items()} == {
        c: (audit, cost, hashlib.sha256(text.encode()).hexdigest()) for c, (audit, cost, text) in SOUND.items()}
    faults = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for c, r in got.items()}
    assert faults == {1: (0, 0, 0, 0, 0), 2: (3, 1, 1, 1, 2), 3: (1, 1, 0, 0, 1), None: (0,) * 5, 5: (0,) * 5, 6: (0, 1, 0, 0, 0), 7: (0,) * 5}
    lines = {}
    for r in repair.repaired(rows).orderBy("conv_id", "turn").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {c: "\n".join(own) for c, own in lines.items()} == {c: text for c, (_, _, text) in SOUND.items() if text}
    assert repair.report(rows.limit(0)).count() == 0


def test_a_long_conversation(spark):
    rows = spark.range(30_000).selectExpr("1 AS conv_id", "id AS turn", "if(id % 3 = 0, 'user', 'assistant') AS role", "concat('No ', id, '.') AS text")
    (found,) = repair.report(rows).collect()
    assert (found.cost, found.illegal, found.audit) == (30_000, 10_000, "KKIK" * 10_000)


def test_each_conversation_has_one_row_in_many_partitions(spark):
    rows = spark.range(20_000).selectExpr("id % 5000 AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repair.report(rows, rows).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len({r.conv_id for r in found}) == 5000 and {r.audit for r in found} == {"KRKR"}
