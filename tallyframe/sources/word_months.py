"""Stored word counts by month, and how each word's share of the text moves between months."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.words import distinct_lines, tokens

# The first folder named like 2026-03.
_MONTH = "(?:^|/)([0-9]{4}-[0-9]{2})/"


def month_of(path: str) -> Column:
    """The month that a file's path names, or '' if it names none."""
    return F.regexp_extract(path, _MONTH, 1)


class MonthlyWordCounts:
    """A catalog table (word, cnt, month), with a partition for each month, bucketed and sorted by word.

    All months put a word into the same bucket, so comparing months by word reads the buckets side by side and moves no rows.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """The table stored at `path`; it is made if the catalog does not have it. `buckets` defaults to the shuffle partitions."""
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"word_months_{zlib.crc32(path.encode()):08x}"
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (word string, cnt bigint, month string) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY (month) CLUSTERED BY (word) SORTED BY (word) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )

    def put(self, lines: DataFrame) -> None:
        """Count the words of whole months of text. Months that `lines` has are replaced; others are neither read nor written.

        Files without a month in their path are left out, and rows that repeat a line count once.
        """
        dated = distinct_lines(lines).withColumn("month", month_of("file_path")).where("month != ''")
        counts = tokens(dated, keep=["month"]).where("word != ''").groupBy("month", "word").agg(F.count("*").alias("cnt"))
        counts.select("word", "cnt", "month").repartition(self.buckets, "word").write.insertInto(self.name, overwrite=True)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def trends(self) -> DataFrame:
        """(word, month, cnt, share, growth) from each word's first month to the last of all.

        Months in which the word is absent have a row with 0; months without any word do not count. growth is NULL in the first month
        and after a month without the word.
        """
        counts = self.read()
        # One row per calendar month.
        order = Window.orderBy("month")
        months = counts.groupBy("month").agg(F.sum("cnt").alias("total")).withColumn("at", F.row_number().over(order))
        months = months.withColumn("last", F.max("at").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        own = Window.partitionBy("word").orderBy("at")
        present = counts.join(F.broadcast(months.select("month", "at", "last")), "month")
        until = present.withColumn("until", F.coalesce(F.lead("at").over(own) - 1, F.col("last")))
        spread = until.select("word", "cnt", F.col("at").alias("seen"), F.explode(F.sequence("at", "until")).alias("at"))
        cnt = F.when(F.col("at") == F.col("seen"), F.col("cnt")).otherwise(0)
        shares = spread.withColumn("cnt", cnt).join(F.broadcast(months.select("at", "month", "total")), "at").withColumn("share", F.col("cnt") / F.col("total"))
        growth = F.col("share") / F.nullif(F.lag("share").over(own), F.lit(0.0))
        return shares.select("word", "month", "cnt", "share", growth.alias("growth"))
