"""Queries over `text_lines` about phrases, and about words over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import phrases
from tallyframe.plans.words import TOKENS_BY_POSITION_SQL
from tallyframe.session import new_output_dir
from tallyframe.sources.tables import load
from tallyframe.sources.word_months import MonthlyWordCounts


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of neighbouring words with its count, files and lift: above 1, it occurs more often than by chance."""
    return phrases.word_pairs(load(spark, data_dir, "text_lines"))


def word_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's share of a month's text and its growth since the month before, from stored monthly counts."""
    counts = MonthlyWordCounts(spark, new_output_dir(spark, "word_months"))
    counts.put(load(spark, data_dir, "text_lines"))
    return counts.trends()


# Reference SQL over the same tables, used by the tests.

WORD_PAIRS_SQL = f"""
WITH t AS (SELECT * FROM ({TOKENS_BY_POSITION_SQL}) WHERE token <> ''),
p AS (SELECT file_path, token AS first_word, lead(token) OVER (PARTITION BY file_path, line_offset ORDER BY pos) AS second_word FROM t),
c AS (SELECT first_word, second_word, count(*) AS cnt, count(DISTINCT file_path) AS n_files FROM p WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT *, cnt::DOUBLE * sum(cnt) OVER () / (sum(cnt) OVER (PARTITION BY first_word)::DOUBLE * sum(cnt) OVER (PARTITION BY second_word)) AS lift FROM c
"""

WORD_TRENDS_MONTHLY_SQL = f"""
WITH t AS (SELECT regexp_extract(file_path, '(?:^|/)([0-9]{{4}}-[0-9]{{2}})/', 1) AS month, token AS word FROM ({TOKENS_BY_POSITION_SQL}) WHERE token <> ''),
c AS (SELECT word, month, count(*) AS cnt FROM t WHERE month <> '' GROUP BY ALL),
m AS (SELECT month, sum(cnt) AS total FROM c GROUP BY month),
g AS (SELECT w.word, m.month, coalesce(c.cnt, 0) AS cnt, coalesce(c.cnt, 0) / m.total AS share
      FROM (SELECT word, min(month) AS first FROM c GROUP BY word) w JOIN m ON m.month >= w.first LEFT JOIN c ON c.word = w.word AND c.month = m.month)
SELECT *, share / nullif(lag(share) OVER (PARTITION BY word ORDER BY month), 0) AS growth FROM g
"""
