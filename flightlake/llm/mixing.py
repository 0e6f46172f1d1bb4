"""Mixing sources to target weights by Pfair scheduling.

The documents of each source are cut into blocks. A source with share ``w`` of
``T`` slots may start its block ``k`` from slot ``k * T / w`` on and must have
placed it before slot ``(k + 1) * T / w``. Of the blocks that may start, the one
with the earliest deadline gets the slot. At every slot each source is then
less than one block away from its target. Whole shares repeat after ``T``
slots, so one period is scheduled and all blocks are looked up in it.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered together; a source of any size is spread over many such buckets.
BUCKET_ROWS = 10_000


def tempered_shares(docs: DataFrame, slots: int = 1000, power: float = 0.5, source_col: str = "source") -> DataFrame:
    """Target shares ``(source, share)``: document counts raised to ``power``, at least one slot each.

    A power below 1 lifts small sources and holds back large ones.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))
    share = F.greatest(F.lit(1), F.round(F.col("size") * slots / F.col("total"))).cast("long")
    return sizes.join(F.broadcast(total)).select("source", share.alias("share"))


def period_schedule(shares: DataFrame) -> DataFrame:
    """One period: ``(source, share, turn, slot, n_slots)``, a row per slot.

    ``turn`` numbers the slots of a source. Sources without a positive share
    get no slot. The table has as many rows as the shares add up to.
    """
    named = F.struct(F.col("share").cast("long").alias("share"), "source")
    all_shares = shares.where("share > 0").agg(F.array_sort(F.collect_list(named)).alias("shares"))

    def step(state: Column, slot: Column) -> Column:
        def window(item: Column, k: Column) -> Column:
            done = F.element_at(state["done"], k + 1)
            starts = F.floor(done * state["n_slots"] / item["share"])
            deadline = F.ceil((done + 1) * state["n_slots"] / item["share"])
            return F.when(starts <= slot, F.struct(deadline.alias("deadline"), k.alias("k")))

        chosen = F.array_min(F.transform(state["shares"], window))["k"]
        return F.struct(
            state["shares"].alias("shares"),
            state["n_slots"].alias("n_slots"),
            F.transform(state["done"], lambda n, k: F.when(k == chosen, n + 1).otherwise(n)).alias("done"),
            F.concat(state["order"], F.array(chosen)).alias("order"),
        )

    n_slots = F.aggregate("shares", F.lit(0).cast("long"), lambda total, item: total + item["share"])
    start = F.struct(
        F.col("shares"),
        F.col("n_slots"),
        F.transform("shares", lambda _: F.lit(0).cast("long")).alias("done"),
        F.array().cast("array<int>").alias("order"),
    )
    planned = all_shares.withColumn("n_slots", n_slots).where("n_slots > 0").select(
        "shares", "n_slots", F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1), start, step)["order"].alias("order")
    )
    rows = planned.select("shares", "n_slots", F.posexplode("order").alias("slot", "k"))
    item = F.element_at("shares", F.col("k") + 1)
    turn = F.row_number().over(Window.partitionBy("k").orderBy("slot")) - 1
    return rows.select(item["source"].alias("source"), item["share"].alias("share"), turn.alias("turn"), "slot", "n_slots")


def _numbered(docs: DataFrame) -> DataFrame:
    """``(source, id, place)``: places from 0 within each source, in an order that a hash shuffles.

    Rows are numbered inside buckets, and each bucket starts where the ones
    before it end, so no task holds a whole source.
    """
    n_buckets = max(1, -(-docs.count() // BUCKET_ROWS))
    rows = docs.groupBy("source", "id").agg(F.count(F.lit(1)).alias("copies")).withColumn("order", F.xxhash64("id"))
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(n_buckets)))
    before = Window.partitionBy("source", "bucket").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bucket").agg(F.sum("copies").alias("size")).select(
        F.col("source").alias("of"), F.col("bucket").alias("in"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")
    )
    inside = rows.withColumn("inside", F.coalesce(F.sum("copies").over(before), F.lit(0)))
    return inside.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in"))).select(
        "source", "id", (F.col("start") + F.col("inside")).alias("place")
    )


def mixing_order(
    docs: DataFrame, shares: DataFrame | None = None, block_rows: int = 32,
    id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """The place of every document in the mixed order: ``id_col, source, slot, place``.

    Sort by ``slot``, then ``place``. Every document keeps exactly one place.
    Once a source has run out, the others go on in the same order among
    themselves. A null source is a source of its own. Documents of a source
    without a share come last. Repeated rows of one id and source have one
    place together.
    """
    shares = tempered_shares(docs, source_col=source_col) if shares is None else shares
    plan = period_schedule(shares)
    # At most one row per slot of the period, whatever the number of documents.
    plan = F.broadcast(plan.select(F.col("source").alias("_source"), "share", "turn", "slot", "n_slots"))
    sizes = F.broadcast(shares.where("share > 0").select(F.col("source").alias("of"), F.col("share").cast("long").alias("turns")))
    rows = _numbered(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id")))
    rows = rows.join(sizes, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("block", F.floor(F.col("place") / block_rows))
    placed = rows.join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.pmod("block", "turns") == F.col("turn")), "left"
    )
    slot = F.floor(F.col("block") / F.col("share")) * F.col("n_slots") + F.col("slot")
    return placed.select(
        F.col("id").alias(id_col),
        "source",
        F.coalesce(slot, F.lit(2**62) + F.col("block")).cast("long").alias("slot"),
        F.pmod("place", F.lit(block_rows)).cast("int").alias("place"),
    )


def mixed(docs: DataFrame, shares: DataFrame | None = None, with_place: bool = False, **options) -> DataFrame:
    """All documents with all columns, in mixed order from the first partition to the last.

    Files are not read back in the order they were written. ``with_place`` adds
    the columns ``slot`` and ``place``, which restore the order of a stored table.
    """
    id_col, source_col = options.get("id_col", "doc_id"), options.get("source_col", "source")
    order = mixing_order(docs, shares, **options).select(
        F.col(id_col).alias("_id"), F.col("source").alias("_source"), F.col("slot").alias("_slot"), F.col("place").alias("_place")
    )
    same = F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source"))
    places = [F.col("_slot").alias("slot"), F.col("_place").alias("place")] if with_place else []
    return docs.join(order, same).sort("_slot", "_place").select(*docs.columns, *places)
