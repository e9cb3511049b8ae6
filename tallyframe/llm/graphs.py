"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, label): each id that occurs in links (a, b), with the smallest id it is connected to.

    Every round gives each id the smallest label around it and then that label's own label, so long
    chains shorten by half. Rounds are cut off from their past in the checkpoint folder.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least("id", F.min("other")).alias("label")).checkpoint()
    while True:
        around = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("label").alias("near"))
        lower = labels.join(around, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        own = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        new = lower.join(own, "label", "left").select("id", "old", F.least("label", "next").alias("label")).checkpoint()
        labels = new.select("id", "label")
        if new.filter("label < old").isEmpty():
            return labels
