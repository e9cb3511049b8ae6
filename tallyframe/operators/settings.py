"""Read settings out of stored payloads in SQL, and list how they change."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.scans import running
from tallyframe.session import ship_package


class _Written(str):
    """A number as its text was written."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def json_settings(payload: str | None) -> dict[str, str]:
    """The top-level strings, numbers and booleans of a JSON object, by name, numbers as written.

    Of fields with equal names the last counts. Raises ValueError if the payload is not one JSON object.
    """
    try:
        fields = json.loads(payload or "", parse_int=_Written, parse_float=_Written, parse_constant=_no_constant)
    except RecursionError as deep:
        raise ValueError("nested too deeply") from deep
    if not isinstance(fields, dict):
        raise ValueError("not a JSON object")
    texts = {k: str(v).lower() if isinstance(v, bool) else v for k, v in fields.items() if isinstance(v, (str, bool))}
    # Half a surrogate pair has no UTF-8 form.
    return {_whole(k): _whole(v) for k, v in texts.items()}


def _whole(text: str) -> str:
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


class SettingReader:
    """A SQL table function: one payload in, a row (setting, value, problem) out for each setting.

    A payload that cannot be read gives one row with the problem alone, one without settings gives a row of NULLs. Subclasses
    with another `read` serve other formats.
    """

    read = staticmethod(json_settings)

    def eval(self, payload: str) -> Iterator[tuple[str | None, str | None, str | None]]:
        try:
            settings = self.read(payload)
        except ValueError as problem:
            yield None, None, str(problem)
        else:
            for name, value in settings.items() or [(None, None)]:
                yield name, value, None


def setting_changes(events: DataFrame, quarantine: str, reader: type[SettingReader] = SettingReader) -> DataFrame:
    """(zxid, path, setting, change, old_value, new_value, event_at, session_id) for each setting that an event changes.

    `events` are creates, sets and deletes of configuration nodes; copies of an event count once. Each is compared with the one
    before it on its path; a delete leaves no settings. A path's first event counts only if it is a create. Payloads that
    `reader` cannot read change nothing: their zxid, path and problem are written to the new folder `quarantine`.
    """
    spark = events.sparkSession
    ship_package(spark)
    spark.udtf.register("read_settings", F.udtf(reader, returnType="setting string, value string, problem string"))
    events = events.select("zxid", "path", "op", "data", "event_at", "session_id").distinct()
    written = spark.sql(
        "SELECT e.zxid, e.path, e.op, e.event_at, e.session_id, s.* FROM {events} e, LATERAL read_settings(e.data) s",
        events=events.where("op in ('create', 'set')"),
    )
    of_event = ["zxid", "path", "op", "event_at", "session_id"]
    entry = F.when(F.col("setting").isNotNull(), F.struct("setting", "value"))
    payloads = written.groupBy(*of_event).agg(F.map_from_entries(F.collect_list(entry)).alias("settings"), F.max("problem").alias("problem"))
    payloads.withColumn("readable", F.col("problem").isNull()).write.partitionBy("readable").parquet(quarantine)
    stored = spark.read.schema(payloads.schema.add("readable", "boolean")).parquet(quarantine)
    none = F.from_json(F.lit("{}"), "map<string,string>")
    deletes = events.where("op = 'delete'").select(*of_event, none.alias("settings"))
    log = stored.where("readable").select(*of_event, "settings").union(deletes)
    states = running(log, ["path"], [F.col("zxid").asc()], {"before": ("last", F.struct("settings"))})
    known = states.where("before is not null or op = 'create'").withColumn("old", F.coalesce("before.settings", none))
    names = F.array_union(F.map_keys("settings"), F.map_keys("old"))
    pairs = known.select(*of_event, "settings", "old", F.explode(names).alias("setting"))
    values = pairs.withColumn("old_value", F.try_element_at("old", "setting")).withColumn("new_value", F.try_element_at("settings", "setting"))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    differ = values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return differ.select("zxid", "path", "setting", change.alias("change"), "old_value", "new_value", "event_at", "session_id")


def unreadable_payloads(spark: SparkSession, quarantine: str) -> DataFrame:
    """(zxid, path, problem) of the payloads that were set aside."""
    columns = "zxid bigint, path string, problem string, readable boolean"
    return spark.read.schema(columns).parquet(quarantine).where("not readable").drop("readable")
