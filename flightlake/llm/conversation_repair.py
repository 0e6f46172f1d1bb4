"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty or has an optional system turn, then user and
assistant in turn, ending with the assistant. Every turn can be kept, get
another role or go, and empty turns can be put in.

Each conversation is a small parsing problem. An item says: the last ``n``
turns are repaired, and the result begins with this role. Items follow from
each other by one edit, and Knuth's agenda settles them from the cheapest on,
so the first complete item is the best repair. Items are built from the end, as
only then a smaller list of edits stays smaller when an edit is put before it.

The agenda gets a few bytes per turn. Texts are joined to the result afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.turns import turn_digest
from flightlake.session import checkpoint_root

RETELL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

_WHITE = " \t\n\v\f\r"
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The roles that may stand before a result which begins with the given one.
_BEFORE = {"": "a", "a": "u", "u": "as", "s": ""}
_SOUND_PAIRS = {"su", "ua", "au"}


@dataclass
class Repairs:
    """``conversations``: faults, cost and edits of each; ``turns``: the repaired turns in order."""

    conversations: DataFrame
    turns: DataFrame


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, list[tuple[str, str]]]:
    """Cost and ``(edit, role initial)`` list of the best repair.

    Edits are Keep, Rerole, Delete and Insert; the initial is that of the edited
    turn's new role, or of what follows a deleted turn. Of equally cheap repairs,
    the one whose edits' initials sort first wins.
    """
    total = len(initials)
    # An entry's rest is the place of the item it continues. Items of equal cost and
    # length are settled in the order of their edits, so places compare like edits.
    agenda = [(0, 0, "", -1, "")]
    settled, items = set(), []
    while True:
        cost, n, edit, rest, first = heappop(agenda)
        if (n, first) in settled:
            continue
        settled.add((n, first))
        items.append((edit, first, rest))
        here = len(items) - 1
        if n == total and first != "a":
            break
        if n < total:
            heappush(agenda, (cost + DELETE, n + 1, "D", here, first))
            own, fault = initials[total - 1 - n], faults[total - 1 - n]
            loss = cost + CUT_OFF * (fault == "truncated")
        for role in _BEFORE[first]:
            if role != "s":
                heappush(agenda, (cost + INSERT, n, "I", here, role))
            if n < total and fault not in ("blank", "duplicate"):
                if own == role:
                    heappush(agenda, (loss, n + 1, "K", here, role))
                elif role != "s":
                    heappush(agenda, (loss + RETELL, n + 1, "R", here, role))
    edits = []
    while rest >= 0:
        edits.append((edit, first))
        edit, first, rest = items[rest]
    return cost, edits


def _faults(ends: list[str], digests: list[bytes]) -> list[str]:
    """The first fault of each turn, or an empty string."""
    seen, found = set(), []
    for end, digest in zip(ends, digests):
        found.append("blank" if not end else "duplicate" if digest in seen else "truncated" if end not in ".!?" else "")
        seen.add(digest)
    return found


_PLAN = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("digest", pa.binary()),
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
])


def _plan(conv_id: int, turns: list, initials: list[str], ends: list[str], digests: list[bytes]) -> list[dict]:
    """A row for the conversation, which has no place, and one for each turn of its repaired form."""
    faults = _faults(ends, digests)
    cost, edits = cheapest_edits(initials, faults)
    numbers = {turn for turn in turns if turn is not None}
    rows = [{
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in _SOUND_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": "".join(edit for edit, _ in edits),
    }]
    source = iter(digests)
    for edit, role in edits:
        digest = None if edit == "I" else next(source)
        if edit != "D":
            rows.append({"conv_id": conv_id, "place": len(rows), "role": None if edit == "K" else _ROLES[role], "digest": digest})
    return rows


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, columns = None, ([], [], [], [])
    for batch in batches:
        rows = []
        for own, *values in zip(*(column.to_pylist() for column in batch.columns)):
            if own != conv_id:
                if conv_id is not None:
                    rows += _plan(conv_id, *columns)
                conv_id, columns = own, ([], [], [], [])
            for column, value in zip(columns, values):
                column.append(value)
        yield pa.RecordBatch.from_pylist(rows, _PLAN)
    if conv_id is not None:
        yield pa.RecordBatch.from_pylist(_plan(conv_id, *columns), _PLAN)


def repair_conversations(conversations: DataFrame) -> Repairs:
    """Finds the faults of every conversation and its cheapest repair.

    Takes ``conv_id, turn, role, text``. Turns are ordered by ``turn``, nulls
    first, then by role and a digest of the text. A null role or text reads as
    empty, and rows without ``conv_id`` are left out.

    A turn is blank if it has only white space, a duplicate if its role and text
    came earlier, and truncated if it doesn't end with ``.``, ``!`` or ``?``; its
    first fault counts. Blank and duplicate turns must go. ``gaps`` counts the
    missing turn numbers, ``illegal`` the neighbours whose roles don't follow each
    other in a sound conversation. ``audit`` lists the edits: K, R, D and I.
    """
    checkpoint_root(conversations.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        text.alias("text"), turn_digest(role, text).alias("digest"),
    )
    last = F.substring(F.rtrim(F.col("text"), F.lit(_WHITE)), -1, 1)
    marks = rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), last.alias("end"), "digest", "role")
    in_order = marks.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").drop("role")
    kinds = "conv_id long, place long, role string, digest binary, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    plans = in_order.mapInArrow(_plans, kinds).checkpoint()

    texts = rows.groupBy("conv_id", "digest").agg(F.first("role").alias("old_role"), F.first("text").alias("text"))
    turns = plans.where("place is not null").select("conv_id", "place", "role", "digest")
    return Repairs(
        plans.where("place is null").drop("place", "role", "digest"),
        turns.join(texts, ["conv_id", "digest"], "left").select(
            "conv_id", "place", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ),
    )
