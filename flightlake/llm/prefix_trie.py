"""The trie of conversations that begin alike, without building their texts.

A conversation may be a recipe: the first turns of a base conversation, then its
own later ones. Many recipes share a base, so texts are never put together.
Instead, every sequence of turns has a fingerprint from a monoid:

    value(turns) = sum of hash(turn i) * BASE**i, modulo a prime
    value(a + b) = value(a) + BASE**len(a) * value(b)

A recipe's fingerprints follow from those of the stored turns by one
multiplication and one addition. Equal fingerprints at equal depth form a node.
Each node keeps a reference to its last turn, and all its members must agree on
that turn's digest; as this holds at every depth, their sequences are equal.

Sums over subtrees need no walk through the levels. Every node belongs to its
smallest member, whose own nodes form the lower end of its path. A node's
subtree is what its owner holds from there on and all that its other members own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.turns import turn_digest
from flightlake.session import checkpoint_root

#: One lane of the fingerprint for each prime and base. Products of two residues fit a long.
PRIMES = (2147483647, 2147483629, 2147483587)
BASES = (1103515245, 1664525001, 1220703125)
LANES = ("v0", "v1", "v2")

#: Turns or nodes of one conversation that one window covers.
BLOCK = 1000

_DIGIT_BITS, _DIGITS = 6, 5


@dataclass
class PrefixTrie:
    """``nodes`` of the trie, and for each ``conv_id`` the node ``(node_id, depth)`` at which it ``ends``."""

    nodes: DataFrame
    ends: DataFrame


def _power(lane: int, exponent: Column, inverse: bool = False) -> Column:
    """``BASE**exponent`` modulo the lane's prime, for exponents of up to 30 bits, from tables of their digits."""
    prime, result = PRIMES[lane], None
    base = pow(BASES[lane], -1, prime) if inverse else BASES[lane]
    for digit in range(_DIGITS):
        step = pow(base, 1 << _DIGIT_BITS * digit, prime)
        table = F.expr("array(" + ", ".join(f"{pow(step, k, prime)}L" for k in range(1 << _DIGIT_BITS)) + ")")
        place = F.shiftright(exponent, _DIGIT_BITS * digit).bitwiseAND((1 << _DIGIT_BITS) - 1)
        factor = F.get(table, place.cast("int"))
        result = factor if result is None else result * factor % prime
    return result


def _element(lane: int, digest: Column, depth: Column) -> Column:
    """What a turn at the given depth adds to a fingerprint."""
    return (F.pmod(F.xxhash64(digest, F.lit(lane)), F.lit(PRIMES[lane] - 1)) + 1) * _power(lane, depth) % PRIMES[lane]


def _each_lane(make) -> dict[str, Column]:
    return {name: make(lane, name) for lane, name in enumerate(LANES)}


def _stored_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, digest, n_chars`` of every turn, with the fingerprint of all turns up to it.

    Turns are counted and summed within blocks of turn numbers, then the blocks'
    fingerprints are combined, so a very long conversation isn't one task's work.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).alias("block"),
        role.alias("role"),
        turn_digest(role, text).alias("digest"),
        F.length(text).cast("long").alias("n_chars"),
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "digest").rowsBetween(Window.unboundedPreceding, 0)
    local = turns.withColumn("place", F.count(F.lit(1)).over(so_far))
    local = local.withColumns(_each_lane(lambda k, v: _element(k, F.col("digest"), F.col("place"))))
    local = local.withColumns(_each_lane(lambda k, v: F.sum(v).over(so_far) % PRIMES[k]))

    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = local.groupBy("conv_id", "block").agg(F.max(F.struct("place", *LANES)).alias("all"))
    blocks = blocks.select("conv_id", "block", "all.*").withColumn("before", F.coalesce(F.sum("place").over(earlier), F.lit(0)))
    blocks = blocks.withColumns(_each_lane(lambda k, v: F.col(v) * _power(k, F.col("before")) % PRIMES[k]))
    carried = [F.coalesce(F.sum(v).over(earlier) % PRIMES[k], F.lit(0)).alias(f"{v}_before") for k, v in enumerate(LANES)]
    joined = local.join(blocks.select("conv_id", "block", "before", *carried), ["conv_id", "block"])
    whole = _each_lane(lambda k, v: (F.col(f"{v}_before") + _power(k, F.col("before")) * F.col(v)) % PRIMES[k])
    return joined.withColumns(whole).select(
        "conv_id", (F.col("before") + F.col("place")).alias("place"), "digest", "n_chars", *LANES
    )


def _paths(turns: DataFrame, recipes: DataFrame) -> DataFrame:
    """A row for every depth of every conversation: the fingerprint up to there, and the last turn."""
    last_turn = ["digest", "n_chars", "turn_conv_id", "turn_place"]
    turns = turns.withColumns({"turn_conv_id": F.col("conv_id"), "turn_place": F.col("place")})
    heads = recipes.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= n_head")
    heads = heads.withColumnRenamed("place", "depth").select("conv_id", "depth", *LANES, *last_turn)

    head_ends = heads.groupBy("conv_id").agg(F.max(F.struct("depth", *LANES)).alias("head"))
    own = turns.join(recipes.select("conv_id", "n_head"), "conv_id").groupBy("conv_id").agg(
        F.max("place").alias("n_own"), F.max(F.when(F.col("place") == F.col("n_head"), F.struct(*LANES))).alias("cut")
    )
    zero = F.lit(0).cast("long")
    n_kept = F.coalesce("head.depth", zero)
    plans = recipes.join(head_ends, "conv_id", "left").join(own, "conv_id", "left").select(
        "conv_id", "n_head", "head", "cut", n_kept.alias("n_kept"),
        (n_kept + F.greatest(F.coalesce("n_own", zero) - F.col("n_head"), zero)).alias("length"),
    )

    def composed(k: int, v: str) -> Column:
        """The head's fingerprint and that of the own turns after the cut, moved up if the base was too short."""
        tail = (F.col(v) - F.coalesce(f"cut.{v}", zero) + PRIMES[k]) % PRIMES[k]
        moved = tail * _power(k, F.col("n_head") - F.col("n_kept"), inverse=True) % PRIMES[k]
        return (F.coalesce(f"head.{v}", zero) + moved) % PRIMES[k]

    tails = turns.join(plans, "conv_id").where("place > n_head").withColumns(_each_lane(composed))
    depth = F.col("place") - F.col("n_head") + F.col("n_kept")
    rows = heads.join(plans.select("conv_id", "length"), "conv_id").unionByName(
        tails.select("conv_id", depth.alias("depth"), *LANES, *last_turn, "length")
    )
    roots = plans.select("conv_id", zero.alias("depth"), *(zero.alias(v) for v in LANES), "length")
    return rows.unionByName(roots, allowMissingColumns=True).withColumn("is_end", F.col("depth") == F.col("length")).drop("length")


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns, with its smallest member and its parent's fingerprint."""
    least, most = F.min("digest"), F.max("digest")
    same = F.when(least.eqNullSafe(most), least).otherwise(
        F.raise_error(F.lit("two sequences of turns share a fingerprint; change BASES")).cast("binary")
    )
    nodes = paths.groupBy("depth", *LANES).agg(
        F.min(F.struct("conv_id", "turn_conv_id", "turn_place", "n_chars")).alias("first"),
        same.alias("digest"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if("is_end").alias("n_ends"),
    )
    parent = {f"parent_{v}": (F.col(v) - _element(k, F.col("digest"), F.col("depth")) + PRIMES[k]) % PRIMES[k] for k, v in enumerate(LANES)}
    return nodes.select("depth", *LANES, "first.*", "digest", "n_convs", "n_ends").withColumns(parent).withColumns({
        "leaves": (F.col("n_convs") == F.col("n_ends")).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.coalesce("n_chars", F.lit(0)),
    })


def _with_own_sums(nodes: DataFrame, sums: tuple[str, ...]) -> DataFrame:
    """Adds ``own_<sum>``: the sum over the owner's nodes from this depth on. Runs in blocks of depths."""
    nodes = nodes.withColumn("block", F.floor(F.col("depth") / BLOCK))
    deeper = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = nodes.groupBy("conv_id", "block").agg(*(F.sum(s).alias(s) for s in sums))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"below_{s}") for s in sums))
    nodes = nodes.withColumns({f"own_{s}": F.sum(s).over(deeper) for s in sums}).join(blocks, ["conv_id", "block"])
    return nodes.withColumns({f"own_{s}": F.col(f"own_{s}") + F.col(f"below_{s}") for s in sums})


def prefix_trie(conversations: DataFrame, recipes: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations; a node is a distinct sequence of first turns.

    Takes ``conv_id, turn, role, text``. Turns are ordered by ``turn``, nulls
    first, then by role and a digest of the text. A null role or text reads as
    empty, and rows without ``conv_id`` are left out.

    ``recipes`` (``conv_id, base_id, n_head``) lists the conversations to compare: the
    first ``n_head`` turns of the base, or all if it has fewer, then the own turns after
    the first ``n_head``. Either part may be missing. Without recipes, every stored
    conversation is taken as it is.

    Nodes have ``conv_id`` (their smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree) and
    ``saved_chars`` (characters in the subtree that storing each node once saves).
    ``turn_conv_id`` and ``turn_place`` say where the last turn is stored; the root has none.
    """
    checkpoint_root(conversations.sparkSession)
    turns = _stored_turns(conversations).checkpoint()
    if recipes is None:
        recipes = turns.select("conv_id", F.lit(None).cast("long").alias("base_id"), F.lit(0).alias("n_head")).distinct()
    recipes = recipes.select(*(F.col(c).cast("long").alias(c) for c in ("conv_id", "base_id", "n_head"))).dropDuplicates(["conv_id"])
    paths = _paths(turns, recipes).checkpoint()
    nodes = _nodes(paths).checkpoint()

    key, sums = ["depth", *LANES], ("leaves", "saved")
    owned = nodes.groupBy("conv_id").agg(*(F.sum(s).alias(f"all_{s}") for s in sums))
    subtrees = paths.select("conv_id", *key).join(owned, "conv_id").groupBy(*key).agg(*(F.sum(f"all_{s}").alias(f"members_{s}") for s in sums))
    parent_key = [(F.col("depth") - 1).alias("depth"), *(F.col(f"parent_{v}").alias(v) for v in LANES)]
    children = nodes.where("depth > 0").groupBy(*parent_key).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(v).alias(f"parent_{v}") for v in LANES), F.col("conv_id").alias("parent_conv_id"))
    whole = (
        _with_own_sums(nodes, sums)
        .join(owned, "conv_id")
        .join(subtrees, key)
        .join(children, key, "left")
        .join(parents, ["depth", *(f"parent_{v}" for v in LANES)], "left")
    )
    total = {s: F.col(f"members_{s}") - F.col(f"all_{s}") + F.col(f"own_{s}") for s in sums}
    ends = paths.where("is_end").join(nodes.select(*key, F.col("conv_id").alias("node_id")), key)
    return PrefixTrie(
        whole.select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            total["leaves"].alias("n_leaves"), total["saved"].alias("saved_chars"), "turn_conv_id", "turn_place",
        ),
        ends.select("node_id", "depth", "conv_id"),
    )
