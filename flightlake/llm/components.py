"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; ``root`` is the smallest node reachable.

    Every node repeatedly takes the smallest label among its own, its
    neighbours' and its label's label. The last one halves the distance to the
    root each time, so long chains need few rounds. Rounds end in a reliable
    checkpoint, so a lost executor costs one round. Nodes without a link to
    another node are left out.

    ``links`` is computed once, and each link is turned round where it is made:
    links that depend on the order of rows may differ if they are made again.
    """
    checkpoint_root(links.sparkSession)
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.where(F.col("a") != F.col("b")).select(F.inline(ways)).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root"))
    labels = labels.checkpoint()
    while True:
        seen = labels.select(F.col("node").alias("b"), "root")
        near = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        up = labels.select(F.col("node").alias("next"), F.col("root").alias("hop"))
        moved = step.join(up, "next").select("node", "root", F.least("next", "hop").alias("next")).checkpoint()
        settled = moved.where(F.col("next") != F.col("root")).isEmpty()
        labels = moved.select("node", F.col("next").alias("root"))
        if settled:
            return labels
