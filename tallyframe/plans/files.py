"""File-system listing queries over `file_status`.

A listing snapshot may list a path twice (overlapping listings); such rows are
copies, so every query but the copy job first keeps one row per path.
Directories are rows with is_dir true; a path's parent is the text up to its
last '/', or '/' for top-level paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.paths import ancestor_dirs, base_name, parent_path
from tallyframe.operators.aggregate import combine_by_key, fold_sum, reduce_all, reduce_by_key
from tallyframe.operators.positions import with_positions
from tallyframe.operators.rows import map_values
from tallyframe.operators.scans import running
from tallyframe.session import new_output_dir
from tallyframe.sources.tables import FILE_STATUS, load


def listing(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per path of the listing, with `path`, `is_dir` and the given
    columns. Repeated paths are exact copies, so a distinct over the columns a
    query needs (path among them) keeps one row per path and reads no more."""
    wanted = ["path", "is_dir"] + [c for c in (columns or []) if c not in ("path", "is_dir")]
    return load(spark, data_dir, "file_status").select(*wanted).distinct()


def files(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per listed file (not directory)."""
    return listing(spark, data_dir, columns).where(~F.col("is_dir"))


def small_file_merge_plan(spark: SparkSession, data_dir: str, block_size: int = 128 << 20) -> DataFrame:
    """Which small files of each folder to merge into one: path, folder, length and merge_group."""
    hidden = F.col("path").rlike(r"(^|/)[._]")
    small = files(spark, data_dir, ["length"]).where((F.col("length") > 0) & (F.col("length") < block_size) & ~hidden)
    return merge_groups(small.select("path", parent_path("path").alias("folder"), "length"), block_size)


def merge_groups(small: DataFrame, block_size: int) -> DataFrame:
    """Add `merge_group`: groups of at most `block_size` bytes in each folder, at most 1 + floor(bytes / half a block) of them.

    Files over half a block are groups of their own. The others are laid end to end; those that begin in the same
    half block form a group, which is less than a block long. Both need only running sums, so one huge folder
    is planned by many tasks."""
    half = block_size // 2
    large = F.col("length") > half
    order = [F.when(large, 0).otherwise(1).asc(), F.col("path").asc()]
    placed = running(small, ["folder"], order, {"n_large": ("sum", large.cast("long")), "start": ("sum", F.when(large, 0).otherwise(F.col("length")))})
    group = F.coalesce("n_large", F.lit(0)) + F.when(large, 0).otherwise(F.floor(F.coalesce("start", F.lit(0)) / half))
    return placed.select("path", "folder", "length", group.cast("long").alias("merge_group"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file, recursively: path, parent, name, length, modified, and
    hidden (name starts with '.' or '_')."""
    name = base_name("path")
    return files(spark, data_dir, ["length", "modified"]).select(
        "path",
        parent_path("path").alias("parent"),
        name.alias("name"),
        "length",
        "modified",
        (name.startswith(".") | name.startswith("_")).alias("hidden"),
    )


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed directory: files beneath it at any depth, their bytes, and
    bytes times replication. Each file contributes to each of its ancestor
    folders; sums are combined map-side, so the root's total never gathers
    file rows in one task."""
    entries = listing(spark, data_dir, ["length", "replication"])
    per_dir = (
        entries.where(~F.col("is_dir"))
        .select(
            F.explode(ancestor_dirs("path")).alias("dir"),
            "length",
            (F.col("length") * F.col("replication")).alias("raw"),
        )
        .groupBy("dir")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("length").alias("bytes"),
            F.sum("raw").alias("raw_bytes"),
        )
    )
    dirs = entries.where(F.col("is_dir")).select(F.col("path").alias("dir"))
    return dirs.join(per_dir, "dir", "left").select(
        "dir",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.coalesce("raw_bytes", F.lit(0)).cast("long").alias("raw_bytes"),
    )


def directory_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed directory: its immediate children, counted as files and
    directories."""
    entries = listing(spark, data_dir)
    children = (
        entries.where(F.col("path") != "/")
        .groupBy(parent_path("path").alias("dir"))
        .agg(
            F.count(F.when(~F.col("is_dir"), 1)).alias("n_files"),
            F.count(F.when(F.col("is_dir"), 1)).alias("n_dirs"),
        )
    )
    dirs = entries.where(F.col("is_dir")).select(F.col("path").alias("dir"))
    return dirs.join(children, "dir", "left").select(
        "dir",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_dirs", F.lit(0)).cast("long").alias("n_dirs"),
    )


def dataset_copy_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the listing's records to a new folder (overwrite), append them once
    more, and read the folder back: every record twice. Records are kept, not
    the file layout."""
    source = load(spark, data_dir, "file_status")
    target = new_output_dir(spark, "dataset_copy")
    copy_dataset(source, target, mode="overwrite")
    copy_dataset(source, target, mode="append")
    return spark.read.schema(FILE_STATUS).parquet(target)


def copy_dataset(df: DataFrame, target: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write `df`'s records to `target` in format `fmt` with save mode `mode`
    ('overwrite', 'append', 'errorifexists' or 'ignore')."""
    df.write.format(fmt).mode(mode).save(target)


def bytes_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bytes of each owner's files, a 64-bit sum per owner."""
    return reduce_by_key(files(spark, data_dir, ["owner", "length"]), "owner", "length", "sum", alias="bytes")


def mean_file_length_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: file count and mean length, from a (sum, count) accumulator
    merged across tasks."""
    return combine_by_key(
        files(spark, data_dir, ["owner", "length"]),
        "owner",
        create={"_sum": F.col("length"), "_n": F.lit(1)},
        merge={"_sum": F.sum("_sum"), "_n": F.count(F.lit(1))},
        finish={
            "n_files": F.col("_n").cast("long"),
            "mean_length": (F.col("_sum") / F.col("_n")).cast("double"),
        },
    )


def largest_files(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n largest files, ties by path; rank 1..n. A top-n without a full sort."""
    order = [F.col("length").desc(), F.col("path").asc()]
    top = files(spark, data_dir, ["length"]).orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "path", "length")


def empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of length 0: path and modification time."""
    return files(spark, data_dir, ["length", "modified"]).where(F.col("length") == 0).select("path", "modified")


def file_size_mib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's length in whole mebibytes, rounded up."""
    keyed = files(spark, data_dir, ["length"]).select("path", F.col("length").alias("mib"))
    # Whole mebibytes rounded up, in exact integer arithmetic (2^20 bytes each).
    return map_values(keyed, "mib", lambda length: F.shiftright(length + F.lit(1048575), 20))


def file_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of file length (rank error
    1e-4 of the file count)."""
    qs = [0.25, 0.5, 0.75, 0.99]
    est = files(spark, data_dir, ["length"]).agg(F.percentile_approx("length", qs, 10000).alias("_v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.v").cast("long").alias("length_q"))


def total_file_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all file lengths; NULL when there are no files."""
    return reduce_all(files(spark, data_dir, ["length"]), "length", "sum", alias="total_bytes")


def file_bytes_fold(spark: SparkSession, data_dir: str, zero: int = 10, slices: int = 3) -> DataFrame:
    """Fold of file lengths with start value `zero` applied once per slice and
    once at the merge: sum + zero * (slices + 1)."""
    return fold_sum(files(spark, data_dir, ["length"]), "length", zero, slices).select(
        F.col("folded").cast("long").alias("folded")
    )


def files_sorted_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """All files by length descending, then path; pos is the 0-based place."""
    ranked = with_positions(files(spark, data_dir, ["length"]), [F.col("length").desc(), F.col("path").asc()])
    return ranked.select("pos", "path", "length")


# Reference SQL over the same tables, used by the tests.

DIRECTORY_USAGE_SQL = """
WITH p AS (SELECT DISTINCT ON (path) * FROM file_status),
     d AS (SELECT path AS dir FROM p WHERE is_dir),
     f AS (SELECT path, length, replication FROM p WHERE NOT is_dir)
SELECT d.dir,
       count(f.path)::BIGINT AS n_files,
       coalesce(sum(f.length), 0)::BIGINT AS bytes,
       coalesce(sum(f.length * f.replication), 0)::BIGINT AS raw_bytes
FROM d LEFT JOIN f ON d.dir = '/' OR starts_with(f.path, d.dir || '/')
GROUP BY d.dir
"""

DIRECTORY_LISTING_SQL = """
WITH p AS (SELECT DISTINCT ON (path) * FROM file_status),
     c AS (SELECT CASE WHEN regexp_replace(path, '/[^/]*$', '') = '' THEN '/'
                       ELSE regexp_replace(path, '/[^/]*$', '') END AS parent, is_dir
           FROM p WHERE path <> '/')
SELECT d.path AS dir,
       count(*) FILTER (WHERE c.is_dir = false)::BIGINT AS n_files,
       count(*) FILTER (WHERE c.is_dir = true)::BIGINT AS n_dirs
FROM p d LEFT JOIN c ON c.parent = d.path
WHERE d.is_dir
GROUP BY d.path
"""

FILE_INVENTORY_SQL = """
WITH p AS (SELECT DISTINCT ON (path) * FROM file_status WHERE NOT is_dir)
SELECT path,
       CASE WHEN regexp_replace(path, '/[^/]*$', '') = '' THEN '/'
            ELSE regexp_replace(path, '/[^/]*$', '') END AS parent,
       regexp_extract(path, '[^/]*$') AS name,
       length, modified,
       starts_with(regexp_extract(path, '[^/]*$'), '.') OR starts_with(regexp_extract(path, '[^/]*$'), '_') AS hidden
FROM p
"""

BYTES_PER_OWNER_SQL = """
SELECT owner, sum(length)::BIGINT AS bytes
FROM (SELECT DISTINCT ON (path) * FROM file_status) WHERE NOT is_dir GROUP BY owner
"""

MEAN_FILE_LENGTH_BY_OWNER_SQL = """
SELECT owner, count(*)::BIGINT AS n_files, avg(length)::DOUBLE AS mean_length
FROM (SELECT DISTINCT ON (path) * FROM file_status) WHERE NOT is_dir GROUP BY owner
"""

LARGEST_FILES_SQL = """
SELECT row_number() OVER (ORDER BY length DESC, path)::INT AS rank, path, length
FROM (SELECT DISTINCT ON (path) * FROM file_status) WHERE NOT is_dir
ORDER BY length DESC, path LIMIT 20
"""

EMPTY_FILES_SQL = """
SELECT path, modified FROM (SELECT DISTINCT ON (path) * FROM file_status)
WHERE NOT is_dir AND length = 0
"""

FILE_SIZE_MIB_SQL = """
SELECT path, ((length + 1048575) // 1048576)::BIGINT AS mib
FROM (SELECT DISTINCT ON (path) * FROM file_status) WHERE NOT is_dir
"""

TOTAL_FILE_BYTES_SQL = """
SELECT sum(length)::BIGINT AS total_bytes
FROM (SELECT DISTINCT ON (path) * FROM file_status) WHERE NOT is_dir
"""

FILE_BYTES_FOLD_SQL = """
SELECT (coalesce(sum(length), 0) + 10 * (3 + 1))::BIGINT AS folded
FROM (SELECT DISTINCT ON (path) * FROM file_status) WHERE NOT is_dir
"""

FILES_SORTED_BY_SIZE_SQL = """
SELECT (row_number() OVER (ORDER BY length DESC, path) - 1)::BIGINT AS pos, path, length
FROM (SELECT DISTINCT ON (path) * FROM file_status) WHERE NOT is_dir
"""

DATASET_COPY_APPEND_SQL = """
SELECT * FROM file_status UNION ALL SELECT * FROM file_status
"""
