"""File-tree sources: an inventory of a real folder tree and a collection source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.paths import ancestor_dirs, base_name, parent_path
from tallyframe.operators.positions import slice_of


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Every data file under `root`: path, parent, name, length, modified.

    Uses the binaryFile source without reading contents (only metadata is
    selected, so no file is opened). Like all file sources it skips empty
    files' contents but lists them, and skips names starting with '_' or '.'.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    meta = reader.load(root).select("path", "length", F.col("modificationTime").alias("modified"))
    local = F.regexp_replace("path", "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return meta.select(
        local.alias("path"),
        parent_path(local).alias("parent"),
        base_name(local).alias("name"),
        F.col("length").cast("long").alias("length"),
        "modified",
    )


def usage_by_directory(files: DataFrame, root: str | None = None) -> DataFrame:
    """File count and bytes beneath each folder that holds a file at any
    depth, from a (path, length) table; `root` limits the folders reported
    to it and below."""
    per_dir = (
        files.select(F.explode(ancestor_dirs("path")).alias("dir"), "length")
        .groupBy("dir")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("long").alias("bytes"))
    )
    if root is not None:
        top = root.rstrip("/") or "/"
        per_dir = per_dir.where((F.col("dir") == top) | F.col("dir").startswith(top.rstrip("/") + "/"))
    return per_dir


def from_collection(spark: SparkSession, values: list, n_slices: int, column: str = "value") -> DataFrame:
    """A dataset made from a local sequence in n contiguous slices, in order:
    (pos, slice, value). For small driver-side lists only."""
    n = len(values)
    rows = [(i, v) for i, v in enumerate(values)]
    schema = T.StructType([T.StructField("pos", T.LongType()), T.StructField(column, _infer(values))])
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("_n", F.lit(n)).withColumn("slice", slice_of("pos", "_n", n_slices)).select(
        "pos", "slice", column
    )


def _infer(values: list) -> T.DataType:
    sample = next((v for v in values if v is not None), None)
    if isinstance(sample, bool):
        return T.BooleanType()
    if isinstance(sample, int):
        return T.LongType()
    if isinstance(sample, float):
        return T.DoubleType()
    return T.StringType()
