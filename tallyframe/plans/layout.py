"""Queries over the wide-column log about how tables are laid out, and what surrounded a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.cells import value_periods
from tallyframe.operators.regions import readings_in_context, row_regions, write_regions
from tallyframe.plans.cells import CELL_VALUE_HISTORY_SQL, cell_state
from tallyframe.session import new_output_dir, shared_dir
from tallyframe.sources.tables import load


def cell_region_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's bytes and region; the tables are stored in that order, so that one row is found by reading little."""
    shared_dir(spark)
    cells = cell_state(spark, data_dir).checkpoint()
    regions = row_regions(cells).checkpoint()
    write_regions(cells, regions, new_output_dir(spark, "cell_regions"))
    return regions


def device_readings_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each temperature reading beside the device's firmware, battery, status, model and site at that moment."""
    columns = {"fw": ("state", "fw"), "battery": ("state", "battery"), "status": ("state", "status"), "model": ("meta", "model"), "site": ("meta", "site")}
    wanted = F.col("qualifier").isNull() | F.col("qualifier").isin("temp_c", *columns)
    log = load(spark, data_dir, "cell_mutations").where((F.col("table_name") == "iot:device_state") & wanted)
    families = load(spark, data_dir, "column_families").dropDuplicates(["table_name", "family"])
    return readings_in_context(value_periods(log, families), ("state", "temp_c"), columns).withColumnRenamed("reading", "temp_c")


# Reference SQL over the same tables, used by the tests.

DEVICE_READINGS_IN_CONTEXT_SQL = f"""
WITH h AS (SELECT * FROM ({CELL_VALUE_HISTORY_SQL}) WHERE table_name = 'iot:device_state'),
r AS (SELECT row_key, valid_from AS read_at, value AS temp_c FROM h WHERE family = 'state' AND qualifier = 'temp_c')
SELECT r.row_key, r.read_at, r.temp_c,
       max(value) FILTER (WHERE family = 'state' AND qualifier = 'fw') AS fw,
       max(value) FILTER (WHERE family = 'state' AND qualifier = 'battery') AS battery,
       max(value) FILTER (WHERE family = 'state' AND qualifier = 'status') AS status,
       max(value) FILTER (WHERE family = 'meta' AND qualifier = 'model') AS model,
       max(value) FILTER (WHERE family = 'meta' AND qualifier = 'site') AS site
FROM r LEFT JOIN h ON h.row_key = r.row_key AND h.valid_from <= r.read_at AND (h.valid_to IS NULL OR h.valid_to > r.read_at)
GROUP BY ALL
"""
