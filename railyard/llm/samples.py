"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, per_label: int, max_chars: int,
                   extra: tuple[str, ...] = ()) -> pd.DataFrame:
    """At most ``per_label`` texts of each label as ``text``, ``label`` and the ``extra`` columns of ``docs``.

    ``labels`` has the columns ``id`` and ``label``; rows with a null in either are
    left out.  Ids are chosen by their hash, so the sample is the same in every run.
    Chosen texts longer than ``max_chars`` characters, and null texts, are left out
    of the sample, which bounds it to ``per_label * max_chars`` characters a label.
    """
    labels = labels.where("id is not null and label is not null")
    # About twice as many rows as needed are ranked, so that a frequent label is no burden for one task.
    # The counts have one row for each label.
    counts = labels.groupBy("label").agg((F.lit(2.0 * per_label + 100) / F.count(F.lit(1))).alias("_share"))
    chance = F.xxhash64("id").cast("double") / 2.0**64 + 0.5
    first = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (
        labels.join(F.broadcast(counts), "label").where(chance < F.col("_share")).withColumn("_place", F.row_number().over(first))
        .where(F.col("_place") <= per_label).select("id", "label")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *extra).where(
        F.length("text") <= max_chars
    )
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label", *extra).toPandas()
    return rows.sort_values(["id", "text"]).drop(columns="id").reset_index(drop=True)
