"""Quality rules for documents: word statistics of each text, and lines that a source repeats everywhere.

All of it is DataFrame expressions. A line that stands in too many different texts of its source is
boilerplate and is removed; a document that is mostly boilerplate is rejected. Copies of one text count once, so a
page is not taken for boilerplate because it was crawled often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.linetext import SPACE_RUN, SPACES, line_key, lines, trimmed
from tallyframe.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Of a source's different texts. What one page in twenty repeats word for word belongs to the site, not to what a page is about.
MAX_LINE_SHARE = 0.05
MIN_LINE_TEXTS = 20
MAX_BOILERPLATE_SHARE = 0.5  # of a document's characters


def _pairs(items: str) -> Column:
    """Each element of an array column with the next one."""
    n = F.greatest(F.size(items) - 1, F.lit(0))
    return F.arrays_zip(F.slice(items, F.lit(1), n).alias("a"), F.slice(items, F.lit(2), n).alias("b"))


def text_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, source, copy, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) per row; copy is the text's hash."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = trimmed(text)
    rows = documents.select("doc_id", "source", F.xxhash64("text").alias("copy"), text.alias("text"), F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN)).alias("words"))
    filled = F.filter(lines(F.col("text")), lambda line: trimmed(line) != "")
    n = F.greatest(F.size("words") - 2, F.lit(0))
    triples = F.arrays_zip(*(F.slice("words", F.lit(i), n).alias(f"w{i}") for i in (1, 2, 3)))
    rows = rows.select(
        "doc_id", "source", "copy",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        filled.alias("filled"),
        F.transform(triples, lambda t: F.xxhash64(t["w1"], t["w2"], t["w3"])).alias("grams"),
    )
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    ordered = F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    rows = rows.select("*", F.when(repeats, ordered).otherwise(F.array().cast("array<struct<gram:bigint,at:int>>")).alias("ordered"))
    twins = F.filter(_pairs("ordered"), lambda p: p["a"]["gram"] == p["b"]["gram"])
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(twins, lambda p: F.array(p["a"]["at"], p["b"]["at"])))))
    rows = rows.select("*", places.alias("places"))
    # Each repeated window covers three words, or as many as lie before the next one.
    covered = F.aggregate(_pairs("places"), F.lit(0).cast("long"), lambda total, p: total + F.least(F.lit(3), p["b"] - p["a"]))
    rows = rows.select("*", F.when(F.size("places") > 0, covered + 3).otherwise(0).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.select(
        "doc_id", "source", "copy", "n_words", "word_chars", "n_symbols",
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"), "n_repeat_words", failed.alias("base_failed"),
    )


def _host(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # no source is a source of its own


def _boilerplate_lines(documents: DataFrame) -> DataFrame:
    """(host, copy, total, line, size): every line of a text that stands in too many texts of its source, once per place."""
    host = _host("source").alias("host")
    parts = documents.select(host, F.xxhash64("text").alias("copy"), F.length("text").alias("total"), F.posexplode(lines(F.col("text"))).alias("place", "line"))
    parts = parts.select("host", "copy", "total", "place", line_key(F.col("line")).alias("key")).filter("key != ''")
    parts = parts.select("host", "copy", "total", "place", F.xxhash64("key").alias("line"), F.length("key").alias("size"))
    texts = documents.select(host, F.xxhash64("text").alias("copy")).groupBy("host").agg(F.count_distinct("copy").alias("n_texts"))
    spread = parts.groupBy("host", "line").agg(F.count_distinct("copy").alias("n")).filter(F.col("n") >= MIN_LINE_TEXTS)
    frequent = spread.join(texts, "host").filter(F.col("n") > MAX_LINE_SHARE * F.col("n_texts")).select("host", "line")
    return parts.join(frequent, ["host", "line"]).dropDuplicates(["host", "copy", "place"])


def boilerplate(documents: DataFrame) -> DataFrame:
    """(host, copy, lost, total, lines) of each different text that has boilerplate: its characters there and in all, and the lines' hashes."""
    return _boilerplate_lines(documents).groupBy("host", "copy").agg(F.sum("size").alias("lost"), F.max("total").alias("total"), F.collect_set("line").alias("lines"))


def _depleted() -> Column:
    return F.coalesce(F.col("lost") > MAX_BOILERPLATE_SHARE * F.col("total"), F.lit(False))


def judge(documents: DataFrame) -> DataFrame:
    """`text_statistics` of every row, and `kept`: whether the document passes all rules.

    A document fails with fewer than 50 words, with more than half its words in repeated three-word windows, or if
    lines that stand in over 5% of its source's different texts make up more than half of it. Null and empty
    texts fail. The verdict depends on text and source only, so repeated rows, and rows without a doc_id or with a shared one,
    are each judged on their own. An empty table gives no rows. Other columns are ignored.
    """
    rows = text_statistics(documents).withColumn("host", _host("source"))
    joined = rows.join(boilerplate(documents).drop("lines"), ["host", "copy"], "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~_depleted()).drop("host", "copy", "lost", "total")


def passing_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, as `judge` has them, without their boilerplate lines.

    All columns stay, whatever their names. Repeated rows stay or go together; an empty table gives no rows.
    """
    found = boilerplate(documents)
    judged = text_statistics(documents).withColumn("host", _host("source")).join(found, ["host", "copy"], "left")
    failed = judged.filter(F.col("base_failed") | _depleted()).select("host", "copy").distinct()
    rows = documents.select(F.struct("*").alias("row"), _host("source").alias("host"), F.xxhash64("text").alias("copy"))
    rows = rows.join(failed, ["host", "copy"], "left_anti").join(found, ["host", "copy"], "left")
    rest = F.array_join(F.filter(lines(F.col("row.text")), lambda line: (line_key(line) == "") | ~F.array_contains("lines", F.xxhash64(line_key(line)))), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(rest)
    return rows.select(*((text if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word statistics and whether it passes the quality rules."""
    return judge(spark.read.parquet(table_path(data_dir, "documents"))).drop("source")
