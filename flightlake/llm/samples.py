"""Bounded samples of labelled texts, for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id"):
    """True for the quarter of all ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(
    labelled: DataFrame, per_label: int, id_col: str, text_col: str, label_col: str
) -> list[tuple[object, str]]:
    """``(label, text)`` of at most ``per_label`` texts for each label, chosen by a hash of the id.

    The choice is made on ids alone, then the few chosen texts are read.
    Null labels, null texts and held-out ids are passed over.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out(id_col))
    ids = rows.select(F.col(label_col).alias("label"), F.col(id_col).alias("id"), F.xxhash64(id_col).alias("order"))
    # About twice the wanted number pass by their hash, so the ranking below sees few rows of any label.
    sizes = ids.groupBy("label").count()
    near = F.pmod("order", F.lit(1_000_000)) * F.col("count") < F.lit(2_000_000 * per_label)
    chosen = (
        ids.join(F.broadcast(sizes), "label")  # one row per label
        .where(near)
        .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("order", "id")))
        .where(F.col("place") <= per_label)
        .select("id")
        .distinct()
    )
    texts = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    found = texts.join(F.broadcast(chosen), "id", "left_semi").dropDuplicates(["id"]).collect()
    return [(row.label, row.text) for row in sorted(found, key=lambda row: (str(row.label), row.id))]
