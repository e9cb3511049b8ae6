"""Word and line queries over `text_lines` (file_path, line_offset, line).

A line is split on single spaces as Java's `split(" ")` does (see
`tallyframe.functions.text.split_words`). Rows repeating (file_path,
line_offset) are re-reads of the same line and count once wherever a count
depends on it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.hashing import seeded_hash32
from tallyframe.functions.text import utf16_length
from tallyframe.operators.aggregate import aggregate_by_key
from tallyframe.operators.combine import union_all
from tallyframe.operators.mapreduce import map_reduce
from tallyframe.operators.ordering import take_sample_with_replacement
from tallyframe.operators.search import read_search_index, search_index, write_search_index
from tallyframe.operators.words import (
    distinct_lines,
    first_letter_bucket,
    heavy_hitters,
    tokens,
    tokens_with_position,
    word_counts,
)
from tallyframe.session import new_output_dir
from tallyframe.sources.tables import load, table_path, TEXT_LINES
from tallyframe.sources.text import read_key_values, read_lines, write_lines, write_sorted_key_values


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "text_lines")


# --- word count as a batch job ------------------------------------------------

def run_word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count the words of a text_lines table and write `word<TAB>cnt` lines,
    sorted by word in byte order, as one file in a new folder.

    Fails if either location is missing or the output folder exists.
    """
    if not input_path or not output_path:
        raise ValueError("both an input table and an output folder are required")
    lines = spark.read.schema(TEXT_LINES).parquet(input_path)
    counts = word_counts(distinct_lines(lines))
    write_sorted_key_values(counts, "word", "cnt", output_path, n_files=1)


def main(argv: list[str] | None = None) -> int:
    """Command line: python -m tallyframe.plans.words <text_lines.parquet> <output folder>."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m tallyframe.plans.words <input> <output>", file=sys.stderr)
        return 2
    from pyspark import SparkConf

    builder = SparkSession.builder.appName("word_count_job")
    if not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")  # run directly, not through spark-submit
    spark = builder.getOrCreate()
    run_word_count_job(spark, args[0], args[1])
    return 0


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written by the batch job as one sorted `word<TAB>cnt` file
    in a fresh folder, then read back as (word, cnt)."""
    out = new_output_dir(spark, "word_count")
    run_word_count_job(spark, table_path(data_dir, "text_lines"), out)
    back = read_key_values(spark, out, "string", "bigint")
    return back.select(F.col("key").alias("word"), F.col("value").alias("cnt"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, cnt) for every distinct space-separated token of the distinct
    lines, the empty token included."""
    return word_counts(distinct_lines(_lines(spark, data_dir)))


def word_mapper(offset: int, line: str):
    """User mapper: one line to (token, 1) pairs, splitting as Java's
    `split(" ")` does (trailing empty tokens dropped)."""
    if line == "":
        return [("", 1)]
    body = line.rstrip(" ")
    return [(word, 1) for word in body.split(" ")] if body else []


def sum_reducer(word: str, values) -> int:
    """User reducer: the sum of one word's values."""
    return sum(values)


def map_reduce_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count run as the user's mapper and reducer, unchanged, with the
    reducer doubling as a map-side combiner."""
    lines = distinct_lines(_lines(spark, data_dir))
    pairs = map_reduce(lines, word_mapper, sum_reducer, ["line_offset", "line"], combiner=sum_reducer)
    return pairs.select(F.col("key").alias("word"), F.col("value").alias("cnt"))


def tokens_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: file_path, line_offset, pos (0-based INT), token."""
    lines = distinct_lines(_lines(spark, data_dir))
    return tokens_with_position(lines, keep=["file_path", "line_offset"])


def text_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word the files and lines that hold it, weighted by how telling the word is; stored for fast lookups."""
    path = new_output_dir(spark, "search_index")
    write_search_index(search_index(_lines(spark, data_dir)), path)
    return read_search_index(spark, path)


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n most frequent non-empty words; ties by word in byte order; rank 1..n."""
    counts = word_count(spark, data_dir).where(F.col("word") != "")
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(n)
    # At most n rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "cnt")


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty words: a mergeable HyperLogLog
    sketch per task (2^16 buckets, about 0.4% relative standard error)."""
    words = tokens(_lines(spark, data_dir)).where(F.col("word") != "")
    sketch = F.hll_sketch_agg("word", 16)
    return words.agg(F.hll_sketch_estimate(sketch).cast("long").alias("n_words"))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, estimated in one pass with
    mergeable Misra-Gries summaries; estimates are within 0.025% of the token
    count and no word below 0.05% is reported."""
    words = tokens(distinct_lines(_lines(spark, data_dir)))
    return heavy_hitters(words, support=0.001, error=0.00025)


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n_files): files with at least one line holding the non-empty word.
    Pairs are made distinct per file first, then counted per word."""
    words = tokens(_lines(spark, data_dir), keep=["file_path"]).where(F.col("word") != "")
    return aggregate_by_key(words, "word", "file_path", F.max(F.lit(1)), "sum", alias="n_files").select(
        "word", F.col("n_files").cast("long")
    )


def word_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens placed by first character: a-i in partition 0, j-q in 1,
    all else in 2. The result has exactly three partitions and each row lives
    in the partition its `part` names."""
    words = tokens(_lines(spark, data_dir)).select("word").distinct()
    placed = words.withColumn("part", first_letter_bucket("word"))
    return placed.repartitionById(3, F.col("part"))


def whole_file_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file: its distinct lines in offset order joined by LF."""
    lines = _lines(spark, data_dir)
    grouped = lines.groupBy("file_path").agg(
        F.array_sort(F.collect_set(F.struct("line_offset", "line"))).alias("_lines")
    )
    content = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    return grouped.select(
        "file_path",
        content.alias("content"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.octet_length(content).cast("long").alias("n_bytes"),
    )


def text_file_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file: line count, end of its last line in bytes, and the listed
    length; status 'missing', 'ok' (0 to 2 bytes of final terminator) or
    'mismatch'."""
    lines = distinct_lines(_lines(spark, data_dir))
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by(F.col("line_offset") + F.octet_length("line"), "line_offset").alias("data_end"),
    )
    listed = (
        load(spark, data_dir, "file_status")
        .where(~F.col("is_dir"))
        .groupBy("path")
        .agg(F.max("length").alias("listed_length"))
    )
    joined = per_file.join(listed, per_file["file_path"] == listed["path"], "left")
    gap = F.col("listed_length") - F.col("data_end")
    status = (
        F.when(F.col("listed_length").isNull(), F.lit("missing"))
        .when(gap.between(0, 2), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "file_path",
        F.col("n_lines").cast("long"),
        F.col("data_end").cast("long"),
        F.col("listed_length").cast("long"),
        status.alias("status"),
    )


def text_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line written as plain-text part files into a new folder
    (refusing an existing one), then read back as one row per line."""
    out = new_output_dir(spark, "text_sink")
    write_lines(_lines(spark, data_dir), out, "line")
    return read_lines(spark, out)


def line_utf16_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored line's length in UTF-16 code units (characters beyond the
    BMP count 2): (file_path, line_offset, len16)."""
    lines = _lines(spark, data_dir)
    return lines.select("file_path", "line_offset", utf16_length("line").alias("len16"))


def corpus_paths_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct text file paths (src 'lines') followed by distinct listed corpus
    file paths (src 'listing'); a path in both appears twice."""
    from_lines = _lines(spark, data_dir).select(F.col("file_path").alias("path")).distinct()
    from_listing = (
        load(spark, data_dir, "file_status")
        .where(~F.col("is_dir") & F.col("path").startswith("/data/corpus/"))
        .select("path")
        .distinct()
    )
    return union_all(from_lines.withColumn("src", F.lit("lines")), from_listing.withColumn("src", F.lit("listing")))


def _distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select(F.col("file_path").alias("path")).distinct()


def file_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly n distinct text files without replacement: the n smallest seeded
    hashes of the path, ties by path. Reproducible and partition-independent."""
    paths = _distinct_paths(spark, data_dir)
    return (
        paths.withColumn("_h", seeded_hash32(seed, "path"))
        .orderBy("_h", "path")
        .limit(n)
        .select("path")
    )


def file_sample_with_replacement(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """n draws with replacement: draw i takes the path at position
    floor(h(i) * N / 2^32) of the N distinct paths in byte order."""
    paths = _distinct_paths(spark, data_dir)
    drawn = take_sample_with_replacement(spark, paths, [F.col("path").asc()], n, seed)
    return drawn.select("draw", "path")


if __name__ == "__main__":
    raise SystemExit(main())


# Reference SQL over the same tables, used by the tests.

_DISTINCT_LINES = "(SELECT DISTINCT ON (file_path, line_offset) * FROM text_lines)"
_TOKENS = """CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_TOKENS}) AS word FROM {_DISTINCT_LINES})
GROUP BY word
"""

TOKENS_BY_POSITION_SQL = f"""
SELECT file_path, line_offset, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS token
FROM (SELECT file_path, line_offset, {_TOKENS} AS t FROM {_DISTINCT_LINES})
"""

TEXT_SEARCH_INDEX_SQL = f"""
WITH t AS (SELECT word, file_path, line_offset FROM (
  SELECT file_path, line_offset, unnest({_TOKENS}) AS word FROM {_DISTINCT_LINES}) WHERE word <> ''),
g AS (SELECT word, file_path, count(*) AS cnt, list_sort(list(DISTINCT line_offset)) AS line_offsets FROM t GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY word) AS n_files,
       cnt * ln((SELECT count(DISTINCT file_path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS tf_idf FROM g
"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INT AS rank, word, cnt
FROM ({WORD_COUNT_SQL}) WHERE word <> ''
ORDER BY cnt DESC, word LIMIT 100
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_path)::BIGINT AS n_files
FROM (SELECT file_path, unnest({_TOKENS}) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""

WORD_PARTITION_SQL = f"""
SELECT word,
       (CASE WHEN left(word, 1) BETWEEN 'a' AND 'i' AND length(left(word, 1)) = 1 THEN 0
             WHEN left(word, 1) BETWEEN 'j' AND 'q' AND length(left(word, 1)) = 1 THEN 1
             ELSE 2 END)::INT AS part
FROM (SELECT DISTINCT unnest({_TOKENS}) AS word FROM text_lines)
"""

WHOLE_FILE_CONTENT_SQL = f"""
SELECT file_path, string_agg(line, chr(10) ORDER BY line_offset) AS content,
       count(*)::BIGINT AS n_lines,
       octet_length(encode(string_agg(line, chr(10) ORDER BY line_offset)))::BIGINT AS n_bytes
FROM {_DISTINCT_LINES} GROUP BY file_path
"""

TEXT_FILE_LENGTH_CHECK_SQL = f"""
WITH l AS (SELECT file_path, count(*)::BIGINT AS n_lines,
                  arg_max(line_offset + octet_length(encode(line)), line_offset)::BIGINT AS data_end
           FROM {_DISTINCT_LINES} GROUP BY file_path),
     f AS (SELECT path, max(length) AS listed_length FROM file_status WHERE NOT is_dir GROUP BY path)
SELECT l.file_path, l.n_lines, l.data_end, f.listed_length::BIGINT AS listed_length,
       CASE WHEN f.listed_length IS NULL THEN 'missing'
            WHEN f.listed_length - l.data_end BETWEEN 0 AND 2 THEN 'ok'
            ELSE 'mismatch' END AS status
FROM l LEFT JOIN f ON l.file_path = f.path
"""

LINE_UTF16_LENGTH_SQL = """
SELECT file_path, line_offset,
       (length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::INT AS len16
FROM text_lines
"""

CORPUS_PATHS_UNION_SQL = """
SELECT DISTINCT file_path AS path, 'lines' AS src FROM text_lines
UNION ALL
SELECT DISTINCT path, 'listing' AS src FROM file_status
WHERE NOT is_dir AND starts_with(path, '/data/corpus/')
"""

FILE_SAMPLE_SQL = """
SELECT path FROM (SELECT DISTINCT file_path AS path FROM text_lines)
ORDER BY ('0x' || substr(md5('42:' || path), 1, 8))::BIGINT, path
LIMIT 1000
"""
