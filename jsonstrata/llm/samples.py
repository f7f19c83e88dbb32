"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``doc_id, text, label`` for at most ``per_label`` documents of every label.

    ``labels`` holds ``doc_id, label``; rows without either are ignored.  The
    choice depends on a hash of the id alone, so it is the same in every run.
    """
    hashed = F.xxhash64("doc_id")

    def least(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(hashed, "doc_id")
        return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank")

    chosen = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    # Ranked in parts first, so that a label with very many documents is no burden to one task.
    chosen = least(chosen.withColumn("_part", F.pmod(hashed, F.lit(PARTS))), "label", "_part").drop("_part")
    chosen = least(chosen, "label")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
