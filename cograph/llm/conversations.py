"""Repair of conversation structure with the fewest, cheapest edits.

A good conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, ending with the assistant.  A damaged one is
mended by keeping, deleting or re-roling its turns and inserting empty ones.

The cheapest edits are found backwards: what it costs to finish from each of
four states (start, after a system, user or assistant turn) follows from the
costs one turn later.  Those costs are stored only at about the square root of
the number of turns; walking forward, each stretch between two checkpoints is
computed again and the first edit in alphabetical order that keeps the cost is
taken.  That needs one byte per turn, and neither texts nor turns are gathered:

1. Turns travel without their text to be numbered and checked.  Repeated turns
   are found per role and checksum, so no task holds a set of what it has seen.
2. The edits, one letter per turn, meet the texts again in the same order and
   are applied as the turns stream by.

A conversation may have any number of turns.  Its turns stream through one
task, because its edits and its checksum are each one value that depends on
the order of all of them.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
INSERT, REROLE, DELETE, CUT = 3, 3, 4, 3  # CUT: a truncated turn that stays
_NEVER = 1 << 60

# States: 0 start, 1 after system, 2 after user, 3 after assistant.
_DUE = (2, 2, 3, 2)                                                        # where the next user or assistant turn leads
_KEEP = ((1, None, None, None), (2, 2, None, 2), (None, None, 3, None), (None,) * 4)  # by role: s, u, a, any other
_ROLE = {2: "user", 3: "assistant"}
_LEGAL = {(0, 1), (1, 2), (2, 1)}                                          # roles that may follow each other: su, ua, au
# A turn as one number: its role above, plus _TRUNCATED; or one of the two that must go.
_TRUNCATED, _BLANK, _DUPLICATE = 4, 8, 9


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost to finish from each state before a turn, given that after it."""
    costs = [DELETE + c for c in after]
    if turn < _BLANK:
        cut = CUT if turn & _TRUNCATED else 0
        for state, to in enumerate(_KEEP[turn & 3]):
            costs[state] = min(costs[state], cut + (REROLE + after[_DUE[state]] if to is None else after[to]))
    return _with_inserts(costs)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """(cost, edits) for the coded turns: K keeps, R re-roles and D deletes a turn, I inserts one.

    Of equally cheap edits the alphabetically first ones are chosen.
    """
    n, width = len(turns), isqrt(len(turns)) + 1
    checkpoints, costs = {}, _END
    for i in range(n - 1, -1, -1):
        if (i + 1) % width == 0:
            checkpoints[i + 1] = costs
        costs = _before(turns[i], costs)
    total, state, edits = costs[0], 0, bytearray()
    for lo in range(0, n, width):
        hi = min(lo + width, n)
        block = [checkpoints.get(hi, _END)]
        for i in range(hi - 1, lo - 1, -1):
            block.append(_before(turns[i], block[-1]))
        for i in range(lo, hi):
            here, after = block.pop(), block[-1]
            while here[state] != DELETE + after[state] and here[state] == INSERT + here[_DUE[state]]:
                edits += b"I"
                state = _DUE[state]
            if here[state] == DELETE + after[state]:
                edits += b"D"
                continue
            to = _KEEP[turns[i] & 3][state]
            edits += b"R" if to is None else b"K"
            state = _DUE[state] if to is None else to
    while _END[state]:
        edits += b"I"
        state = _DUE[state]
    return total, edits.decode()


def _filled(turns: DataFrame) -> DataFrame:
    """The turns with nulls in role and text as one space, and a checksum that orders turns of one number."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.unhex(F.md5(text)).alias("mark"), text.alias("text"))


_ORDER = ["turn", "role", "mark"]
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audit(batches):
    """Rows (conv_id, turn, code), sorted, with one code for each turn -> one row per conversation."""
    def summed(conv, codes, numbers):
        low, high, distinct = numbers
        illegal = sum(pair not in _LEGAL for pair in zip(codes[1::2], codes[3::2]))
        turns = bytes(codes[::2])
        cost, edits = cheapest_edits(turns)
        return (conv, high - low + 1 - distinct if distinct else 0, turns.count(_BLANK), turns.count(_DUPLICATE),
                sum(t < _BLANK and t & _TRUNCATED > 0 for t in turns), illegal, cost, edits)

    def batch_of(rows, kind):
        kinds = [kind, *[pa.int64()] * len(_COUNTS), pa.large_string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", *_COUNTS, "audit"])

    conv, codes, numbers, kind = None, bytearray(), None, None
    for batch in batches:
        kind, rows = batch.schema.field("conv_id").type, []
        for own, turn, code, role in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "code", "initial"))):
            if numbers is None or own != conv:
                if numbers is not None:
                    rows.append(summed(conv, codes, numbers))
                conv, codes, numbers = own, bytearray(), (0, 0, 0)
            codes += bytes((code, role))
            if turn is not None:
                low, high, distinct = numbers
                numbers = (turn, turn, 1) if not distinct else (low, turn, distinct + (turn != high))
        if rows:
            yield batch_of(rows, kind)
    if numbers is not None:
        yield batch_of([summed(conv, codes, numbers)], kind)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each conversation of (conv_id, turn, role, text).

    Turns are taken by number, those without one first, then by role and text
    checksum.  The first fault of a turn counts: blank, the same role and text
    as an earlier turn, or an end other than ``.``, ``!`` or ``?``.  ``gaps``
    is how many numbers are missing between the least and the greatest;
    ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` holds the cheapest edits (see ``cheapest_edits``).  A null role
    or text counts as one space; turns without ``conv_id`` form a conversation
    of their own; an empty table gives an empty result.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.coalesce(*[F.when(F.substring("role", 1, 1) == c, i) for i, c in enumerate("sua")], F.lit(3))
    rows = _filled(turns).select("conv_id", *_ORDER, initial.alias("initial"), end.alias("end"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy("turn"))
    code = (F.when(F.col("end") == "", _BLANK).when(nth > 1, _DUPLICATE)
            .otherwise(F.col("initial") + F.when(F.col("end").isin(".", "!", "?"), 0).otherwise(_TRUNCATED)))
    return (rows.select("conv_id", *_ORDER, "initial", code.alias("code"))
            .repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER).select("conv_id", "turn", "code", "initial")
            .mapInArrow(_audit, f"conv_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string"))


def _apply(batches):
    """Rows (conv_id, kind, role, text), sorted: a conversation's edits, then its turns -> the repaired turns."""
    conv, edits, at, state, position, kind = None, "", 0, 0, 0, None
    rows = []

    def inserted():
        nonlocal at, state, position
        while edits[at:at + 1] == "I":
            at, state = at + 1, _DUE[state]
            rows.append((conv, position, _ROLE[state], ""))
            position += 1

    def batch_of():
        kinds = [kind, pa.int64(), pa.large_string(), pa.large_string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "position", "role", "text"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for own, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
            if not is_turn:
                inserted()
                conv, edits, at, state, position = own, text, 0, 0, 0
                continue
            inserted()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            to = _KEEP[{"s": 0, "u": 1, "a": 2}.get(role[:1], 3)][state] if edit == "K" else _DUE[state]
            rows.append((conv, position, role if edit == "K" else _ROLE[to], text))
            state, position = to, position + 1
        if rows:
            yield batch_of()
            rows = []
    inserted()
    if rows:
        yield batch_of()


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns after the edits of ``audit_conversations``.

    The turns of a conversation follow each other in order within one
    partition; ``position`` counts from 0.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    none = [F.lit(None).cast(t).alias(c) for c, t in zip(_ORDER, ("long", "string", "binary"))]
    both = (_filled(turns).select("conv_id", F.lit(True).alias("is_turn"), *_ORDER, "text")
            .unionByName(audits.select("conv_id", F.lit(False).alias("is_turn"), *none, F.col("audit").alias("text"))))
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_ORDER)
            .select("conv_id", "is_turn", "role", "text")
            .mapInArrow(_apply, f"conv_id {kind}, position long, role string, text string"))


def _checksums(batches):
    conv, digest, kind = None, None, None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for own, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if position == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = own, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (kind, pa.string()))], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def conversation_checksums(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of ``repaired_turns``: SHA-256 of the ``role:text`` lines of each conversation."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_checksums, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, audits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its audit and the checksum of its repaired turns.

    Conversations without turns count as repaired at no cost, with no edits.
    """
    checksums = conversation_checksums(repaired_turns(turns, audits))
    out = conversations.select("conv_id").distinct()
    for found in (audits, checksums):
        own = found.withColumnRenamed("conv_id", "_conv")
        out = out.join(own, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return out.fillna(0, _COUNTS).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
