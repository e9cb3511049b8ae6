"""Prepare a corpus for training: filter, remove repeated lines and documents, decontaminate, pack.

Each stage takes (spark, docs, data_dir) and returns a table. `run` writes every stage's result to the
shared folder and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.decontamination import clean_documents
from tallyframe.llm.line_dedup import without_repeated_lines
from tallyframe.llm.near_dup import first_of_each_group
from tallyframe.llm.packing import pack
from tallyframe.llm.quality import passing_documents
from tallyframe.session import new_output_dir
from tallyframe.sources.tables import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with `n_chars`, if they have it, as long as their text is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their source repeats everywhere."""
    return _measured(passing_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the lines that earlier ones hold; those left without text go."""
    return _measured(without_repeated_lines(docs).filter("text is null or text != ''"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    return clean_documents(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return what the last one gives."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        out = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
