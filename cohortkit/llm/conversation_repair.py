"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by turns of
a user and an assistant. Every message can be kept (K), given the role that its place
asks for (R) or deleted (D), and empty messages can be inserted (I). Blank and repeated
messages must be deleted; a message whose text breaks off costs extra if it stays.

The edits are found by iterative-deepening A*: a depth-first search tries edits
in ASCII order under a bound on their cost and starts anew with the next larger
bound when it fails. A table keeps what each failed state needs at least, so no state
is searched twice under the same bound. The first path that gets through is the
cheapest, and of the cheapest the least in ASCII order.

A long conversation is searched in stretches of `STRETCH` messages, from the last to the
first. Each starts from what the messages after it cost, so the time grows in
proportion to the length.

1. `findings`: messages without their texts, sorted by conversation and turn,
   become one row for each conversation with its faults and edits.
2. `repaired` and `report`: that row goes ahead of the conversation's messages, which
   pass by one at a time. No conversation is held in memory, except for a
   letter or two for each of its messages.

Messages are taken by turn, nulls first; those of one turn by role and a digest of the
text. A null text is blank. A null or unknown role fits nowhere. Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, RELABEL, TRUNCATED = 4, 3, 3, 3
STRETCH = 64
SPACES = " \t\n\v\f\r"
#: What the last message of a repaired part was, and what may come next: nothing yet, system, user, assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Messages that complete a conversation after each of these, and their cost.
CLOSING = [("", 0), ("II", 2 * INSERT), ("I", INSERT), ("", 0)]
FINDINGS = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def cheapest(messages: list[tuple[str, str]], after: list[int], start: int) -> tuple[int, str, int]:
    """Cost, edits and last state of the best way through `messages` from the state `start`.

    A message is its role's initial and its fault. `after` is the cost of all that follows, for each last state.
    """
    forced = [DELETE if fault in ("blank", "duplicate") else TRUNCATED if fault else 0 for _, fault in messages]
    # What each state needs at least: at first, what the faults alone cost.
    rest = accumulate(reversed(forced), initial=min(after))
    need = [[cost] * 4 for cost in rest][::-1]
    need[-1] = after
    edits: list[str] = []

    def moves(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        role, cost = messages[i][0], forced[i]
        fitting = 3 if state == 2 else 2
        yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, fitting
        if cost != DELETE:
            if role in NEXT[state]:
                yield "K", cost, i + 1, NEXT[state][role]
            yield "R", cost + RELABEL, i + 1, fitting

    def passes(i: int, state: int, left: int) -> int | None:
        """The last state of a way that costs at most `left`; else the table learns what this state needs."""
        if i == len(messages):
            return state if after[state] <= left else None
        least = None
        for edit, cost, then, into in moves(i, state):
            if cost + need[then][into] <= left:
                end = passes(then, into, left - cost)
                if end is not None:
                    edits.append(edit)
                    return end
            least = min(cost + need[then][into], least or cost + need[then][into])
        need[i][state] = least
        return None

    while True:
        bound = need[0][start]
        end = passes(0, start, bound)
        if end is not None:
            return bound, "".join(reversed(edits)), end


def repair(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best edits."""
    after, ways = [cost for _, cost in CLOSING], []
    for first in reversed(range(0, len(messages), STRETCH)):
        found = [cheapest(messages[first:first + STRETCH], after, state) for state in (range(4) if first else (0,))]
        ways.append(found)
        after = [cost for cost, _, _ in found]
    state, audit = 0, []
    for found in reversed(ways):
        _, edits, state = found[state]
        audit.append(edits)
    return after[0], "".join(audit) + CLOSING[state][0]


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and its rows, one at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def batched(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == most:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, w)) for w in waiting], schema)
            waiting = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, w)) for w in waiting], schema)


def findings(messages: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Faults and edits of each conversation of `messages`, as `prepared` gives them, and of `conversations` (conv_id)."""
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    rows = messages.select("conv_id", "turn", "role", "digest", last.alias("last"), F.lit(True).alias("message"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    # One shuffle serves both the search for repeated messages and the order by turn.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = (F.when(F.col("last") == "", "blank").when(earlier, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
             .otherwise(""))
    rows = rows.repartition("conv_id").withColumns({"fault": fault, "initial": F.substring("role", 1, 1)})
    schema = pa.schema([pa.field("conv_id", pa.int64()), *(
        pa.field(n, pa.string() if k == "string" else pa.int64()) for n, k in (c.split() for c in FINDINGS.split(", ")))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched((examined(conv_id, own) for conv_id, own in streamed(batches)), schema)

    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "digest")
    return rows.select("conv_id", "turn", "initial", "fault", "message").mapInArrow(found, f"conv_id bigint, {FINDINGS}")


def examined(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """One row of `findings` from a conversation's rows (conv_id, turn, initial, fault, message)."""
    coded, turns, distinct, illegal = [], [], 0, 0
    for _, turn, initial, fault, message in rows:
        if not message:
            continue
        if turn is not None:
            distinct += not turns or turn != turns[-1]
            turns = [turns[0] if turns else turn, turn]
        illegal += bool(coded) and coded[-1][0] + initial not in ("su", "ua", "au")
        coded.append((initial, fault))
    counts = [sum(fault == kind for _, fault in coded) for kind in ("blank", "duplicate", "truncated")]
    return conv_id, turns[-1] - turns[0] + 1 - distinct if turns else 0, *counts, illegal, *repair(coded)


def edited(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The messages (role, text) that the letters of `audit` make of `rows`."""
    last = "a"
    for edit in audit:
        fitting = "assistant" if last == "u" else "user"
        role, text = (fitting, "") if edit == "I" else next(rows)
        if edit != "D":
            role = role if edit == "K" else fitting
            last = role[0]
            yield role, text


def prepared(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                                role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def finished(messages: DataFrame, conversations: DataFrame | None,
             finish: Callable[[tuple, Iterator[tuple[str, str]]], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that `finish` makes of each conversation's findings and its repaired messages."""
    rows, kinds = prepared(messages), {"string": pa.string(), "bigint": pa.int64()}
    found = findings(rows, conversations)
    names = found.columns[1:]
    # The findings have no role and sort before the messages.
    both = rows.withColumn("message", F.lit(True)).unionByName(found.withColumn("message", F.lit(False)), allowMissingColumns=True)
    types = pa.schema([pa.field(n, kinds[k]) for n, k in (c.split() for c in schema.split(", "))])

    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for _, own in streamed(batches):
                conv_id, _, _, *faults, audit = next(own)
                yield from finish((conv_id, *faults, audit), edited(audit, ((row[1], row[2]) for row in own)))

        return batched(each(), types)

    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "message", "turn", "role", "digest")
    return both.select("conv_id", "role", "text", *names).mapInArrow(out, schema)


def repaired(messages: DataFrame) -> DataFrame:
    """The repaired conversations of `messages` (conv_id, turn, role, text), with turns numbered from 0."""

    def finish(found: tuple, own: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        return ((found[0], turn, role, text) for turn, (role, text) in enumerate(own))

    return finished(messages, None, finish, "conv_id bigint, turn bigint, role string, text string")


def report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, the edits that repair it, and a digest of the result.

    `conversations` (conv_id) may name conversations that have no message left; they get a row too.
    The digest is the SHA-256 of the lines `role:text`.
    """

    def finish(found: tuple, own: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        digest, between = hashlib.sha256(), ""
        for role, text in own:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield *found, digest.hexdigest()

    return finished(messages, conversations, finish, f"conv_id bigint, {FINDINGS}, repaired_sha256 string")
