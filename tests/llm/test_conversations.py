"""Conversation tries and repairs against plain versions, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from flightlake.llm import prefix_trie
from flightlake.llm.conversation_repair import cheapest_edits, repair_conversations
from flightlake.llm.turns import joined_digests

TURNS = "conv_id long, turn long, role string, text string, place int, depth string"


def _table(spark, rows):
    return spark.createDataFrame([(*row, 0, "x") for row in rows], TURNS)


def _plain_trie(sequences: dict[int, tuple]) -> dict:
    members = defaultdict(set)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv)
    found = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        found[min(convs), len(node)] = (parent, len(convs), len(children), len(leaves), saved)
    return found


def _rows(found) -> dict:
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in found.collect()}


def _random_turns(rng, conv, n):
    return [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "ccc"])) for turn in range(n)]


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 3)  # several blocks in most conversations
    rng = random.Random(1)
    own = {conv: _random_turns(rng, conv, rng.randint(1, 9)) for conv in range(60)}
    own[60] = [(60, *row[1:]) for row in own[7]]
    rows = [row for turns in own.values() for row in turns]
    sequences = {conv: tuple((role, text) for _, _, role, text in turns) for conv, turns in own.items()}
    found = prefix_trie.prefix_trie(_table(spark, rows))
    assert _rows(found.nodes) == _plain_trie(sequences)
    for r in found.nodes.where("depth > 0").collect():
        assert own[r.turn_conv_id][r.turn_place - 1][2:] == (own[r.conv_id][r.depth - 1])[2:]

    recipes = [(conv, rng.choice([0, 1, 2, 99]), rng.randint(0, 6)) for conv in range(70)]
    built = {c: sequences.get(b, ())[:h] + sequences.get(c, ())[h:] for c, b, h in recipes}
    found = prefix_trie.prefix_trie(_table(spark, rows), spark.createDataFrame(recipes, "conv_id long, base_id long, n_head int"))
    assert _rows(found.nodes) == _plain_trie(built)
    ends = {(r.conv_id, r.node_id, r.depth) for r in found.ends.collect()}
    owner = {turns: min(c for c in built if built[c][: len(turns)] == turns) for turns in built.values()}
    assert ends == {(c, owner[turns], len(turns)) for c, turns in built.items()}


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x" * 100_000), (1, 0, "user", "a"), (2, None, "", ""), (None, 0, "user", "a"), (2, 5, None, "é")]
    found = _rows(prefix_trie.prefix_trie(_table(spark, rows)).nodes)
    assert found[1, 0] == (None, 2, 1, 2, 0) and found[1, 1] == (1, 2, 2, 2, 0) and found[2, 2] == (1, 1, 0, 1, 0)
    assert prefix_trie.prefix_trie(_table(spark, rows).limit(0)).nodes.count() == 0


def _all_repairs(initials, faults, most_inserts):
    """Every edit list with few inserts: (cost, edits, roles)."""
    if most_inserts:
        for role in "ua":
            yield from ((c + 2, "I" + e, role + r) for c, e, r in _all_repairs(initials, faults, most_inserts - 1))
    if not initials:
        yield 0, "", ""
        return
    for cost, edits, roles in _all_repairs(initials[1:], faults[1:], most_inserts):
        yield cost + 3, "D" + edits, roles
        if faults[0] not in ("blank", "duplicate"):
            loss = cost + (faults[0] == "truncated")
            yield loss, "K" + edits, initials[0] + roles
            for role in "ua":
                yield loss + 2, "R" + edits, role + roles


def _is_sound(roles):
    rest = roles.removeprefix("s")
    return not roles or (len(rest) > 0 and rest == "ua" * (len(rest) // 2))


def test_edits_are_the_cheapest_and_then_the_first_by_name():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(0, 5)
        initials = rng.choices("suuaax", k=n)
        faults = rng.choices(["", "", "", "blank", "duplicate", "truncated"], k=n)
        best = min((c, e) for c, e, roles in _all_repairs(initials, faults, 3) if _is_sound(roles))
        cost, edits = cheapest_edits(initials, faults)
        assert (cost, "".join(edit for edit, _ in edits)) == best


def test_repair_of_whole_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "cut off"),
        (3, None, None, None), (4, 0, "user", "Alone."), (None, 1, "user", "No id."), (5, 1, "user", "x" * 50_000 + "."), (5, 2, "user", "B."),
    ]
    found = repair_conversations(_table(spark, rows))
    cases = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in found.conversations.collect()}
    assert cases == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 4, "KDK"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 2, "KI"), 5: (0, 0, 0, 0, 1, 2, "KR"),
    }
    turns = defaultdict(list)
    for r in found.turns.orderBy("conv_id", "place").collect():
        turns[r.conv_id].append((r.role, r.text))
    assert turns[1] == [row[2:] for row in rows[:3]] and turns[2] == [("user", "One?"), ("assistant", "cut off")]
    assert turns[4] == [("user", "Alone."), ("assistant", "")] and turns[5][1] == ("assistant", "B.") and 3 not in turns
    assert repair_conversations(_table(spark, rows).limit(0)).conversations.count() == 0


def test_joined_digests(spark):
    rows = [(k % 3, k, str(k) * (k % 5)) for k in range(3000)]
    table = spark.createDataFrame(rows, "g long, k long, text string")
    found = {r.g: r.sha256 for r in joined_digests(table, ["g"], ["k"], "text", "\n").collect()}
    assert found == {g: hashlib.sha256("\n".join(t for own, _, t in rows if own == g).encode()).hexdigest() for g in range(3)}
