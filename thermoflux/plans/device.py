"""Device JSON lake and API landing jobs.

The device lake holds one JSON document per (user, day, metric) file; the API landing
holds the raw vendor responses per request date. Documents are routed by file name,
parsed once, and flattened with ``inline`` / ``posexplode`` into long tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.session import replace_partitions, scratch_path
from thermoflux.sources import device_json as dj
from thermoflux.sources.tables import read_table

DATASET = "array<struct<time:string,value:double>>"


def lake_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = dj.documents(read_table(spark, data_dir, "device_files"), dj.LAKE_PREFIX)
    return docs.withColumn("kind", dj.route(F.col("name")))


def _valid(docs: DataFrame, kind: str) -> DataFrame:
    return docs.where((F.col("kind") == kind) & F.col("doc").isNotNull())


def heart_intraday_rows(docs: DataFrame) -> DataFrame:
    d = _valid(docs, "heart_intraday")
    day = F.coalesce(dj.vget(F.col("doc"), '$["activities-heart"][0].dateTime', "string"), F.lit(""))
    items = dj.vget(F.col("doc"), '$["activities-heart-intraday"].dataset', DATASET)
    x = d.select("file_path", "user_id", day.alias("day"), F.inline(items))
    return x.select("file_path", "user_id", "time",
                    dj.wall_clock(F.concat(F.col("day"), F.lit("T"), F.col("time"))).alias("ts"), "value")


def flatten_heart_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per intraday heart-rate dataset item, timed by the document's day."""
    return heart_intraday_rows(lake_documents(spark, data_dir))


def activity_intraday_rows(docs: DataFrame) -> DataFrame:
    d = _valid(docs, "intraday").withColumn("metric", dj.intraday_metric(F.col("name"))) \
        .where(F.col("metric").isNotNull())
    exprs = []
    for m in dj.INTRADAY_METRICS:
        day = F.coalesce(dj.vget(F.col("doc"), f'$["activities-{m}"][0].dateTime', "string"), F.lit(""))
        items = dj.vget(F.col("doc"), f'$["activities-{m}-intraday"].dataset', DATASET)
        exprs.append((m, day, items))
    day = F.coalesce(*[F.when(F.col("metric") == m, dd) for m, dd, _ in exprs])
    items = F.coalesce(*[F.when(F.col("metric") == m, it) for m, _, it in exprs])
    x = d.select("file_path", "user_id", "metric", day.alias("day"), F.inline(items))
    return x.select("file_path", "user_id", "metric", "time",
                    dj.wall_clock(F.concat(F.col("day"), F.lit("T"), F.col("time"))).alias("ts"), "value")


def flatten_activity_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday calories, steps, distance, floors and elevation as one long table."""
    return activity_intraday_rows(lake_documents(spark, data_dir))


def heart_daily_rows(docs: DataFrame) -> DataFrame:
    d = _valid(docs, "heart_daily")
    days = dj.vget(F.col("doc"), '$["activities-heart"]', "array<variant>")
    x = d.select("file_path", "user_id", F.explode(days).alias("e"))
    zones = dj.vget(F.col("e"), "$.value.heartRateZones", "array<variant>")
    minutes = F.transform(F.coalesce(zones, F.array().cast("array<variant>")),
                          lambda z: F.coalesce(dj.vget(z, "$.minutes", "long"), F.lit(0)))
    return x.select("file_path", "user_id",
                    dj.vget(F.col("e"), "$.dateTime", "string").alias("day"),
                    dj.vget(F.col("e"), "$.value.restingHeartRate", "long").alias("resting_hr"),
                    F.coalesce(F.size(zones), F.lit(0)).cast("long").alias("n_zones"),
                    F.aggregate(minutes, F.lit(0).cast("long"), lambda a, b: a + b).alias("zone_minutes"))


def daily_heart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resting heart rate and heart-rate zones per day from daily heart documents."""
    return heart_daily_rows(lake_documents(spark, data_dir))


def activity_summary_rows(docs: DataFrame) -> DataFrame:
    d = _valid(docs, "activities")
    summary = dj.vget(F.col("doc"), "$.summary", "map<string,variant>")
    s = d.where(F.size(summary) > 0)
    g = lambda path, t: dj.vget(F.col("doc"), f"$.summary.{path}", t)
    return s.select("file_path", "user_id", "date",
                    g("steps", "long").alias("steps"),
                    g("caloriesOut", "long").alias("calories"),
                    g("distances[0].distance", "double").alias("distance"),
                    (F.coalesce(g("fairlyActiveMinutes", "long"), F.lit(0))
                     + F.coalesce(g("veryActiveMinutes", "long"), F.lit(0))).alias("active_minutes"),
                    g("sedentaryMinutes", "long").alias("sedentary_minutes"))


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily steps, calories, first distance, active and sedentary minutes."""
    return activity_summary_rows(lake_documents(spark, data_dir))


def sleep_rows(docs: DataFrame) -> DataFrame:
    d = _valid(docs, "sleep")
    sessions = dj.vget(F.col("doc"), "$.sleep", "array<variant>")
    x = d.select("file_path", "user_id", F.posexplode(sessions).alias("session_no", "s"))
    g = lambda path, t: dj.vget(F.col("s"), f"$.{path}", t)
    stages = F.coalesce(g("levels.summary", "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    return x.select("file_path", F.col("session_no").cast("long"), "user_id",
                    dj.wall_clock(g("startTime", "string")).alias("start_time"),
                    dj.wall_clock(g("endTime", "string")).alias("end_time"),
                    g("duration", "long").alias("duration_ms"),
                    g("efficiency", "long").alias("efficiency"),
                    g("minutesAsleep", "long").alias("minutes_asleep"),
                    g("minutesAwake", "long").alias("minutes_awake"),
                    F.transform_values(stages, lambda k, v: dj.vget(v, "$.minutes", "long")).alias("stage_minutes"))


def sleep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep sessions with times, duration, efficiency, asleep / awake minutes and stage minutes."""
    return sleep_rows(lake_documents(spark, data_dir))


def generic_rows(docs: DataFrame) -> DataFrame:
    d = _valid(docs, "generic")
    top = F.schema_of_variant(F.col("doc"))
    as_array = dj.vget(F.col("doc"), "$", "array<variant>")
    records = (F.when(top.startswith("ARRAY"), as_array)
               .when(top.startswith("OBJECT"), F.array(F.col("doc"))))
    x = d.select("file_path", "user_id", "name", F.posexplode(records).alias("record_no", "r"))
    keys = dj.vget(F.col("r"), "$", "map<string,variant>")
    kind = dj.record_kind(F.col("r"))
    return x.select("file_path", F.col("record_no").cast("long"), "user_id", "name", kind.alias("record_kind"),
                    F.when(kind == "object", F.size(keys)).cast("long").alias("n_keys"))


def generic_device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrecognised documents passed through as records."""
    return generic_rows(lake_documents(spark, data_dir))


def _record_count(docs: DataFrame):
    """Rows a document yields in the flattening job of its kind, computed without exploding."""
    doc = F.col("doc")
    n = lambda arr: F.coalesce(F.size(arr), F.lit(0))
    heart_items = n(dj.vget(doc, '$["activities-heart-intraday"].dataset', "array<variant>"))
    metric = dj.intraday_metric(F.col("name"))
    intraday_items = F.coalesce(*[F.when(metric == m, n(dj.vget(doc, f'$["activities-{m}-intraday"].dataset',
                                                                 "array<variant>")))
                                  for m in dj.INTRADAY_METRICS], F.lit(0))
    summary = dj.vget(doc, "$.summary", "map<string,variant>")
    top = F.schema_of_variant(doc)
    generic = (F.when(top.startswith("ARRAY"), n(dj.vget(doc, "$", "array<variant>")))
               .when(top.startswith("OBJECT"), F.lit(1)).otherwise(F.lit(0)))
    k = F.col("kind")
    return (F.when(doc.isNull(), F.lit(0))
            .when(k == "heart_intraday", heart_items)
            .when(k == "intraday", intraday_items)
            .when(k == "heart_daily", n(dj.vget(doc, '$["activities-heart"]', "array<variant>")))
            .when(k == "activities", F.when(F.coalesce(F.size(summary), F.lit(0)) > 0, 1).otherwise(0))
            .when(k == "sleep", n(dj.vget(doc, "$.sleep", "array<variant>")))
            .otherwise(generic)).cast("long")


def ingest_device_lake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the device lake as tables; returns every distinct document with its route, whether it parsed, and its rows.

    Tables go to ``out_dir``, or to a new folder in the shared directory (see :func:`write_device_lake`). The
    record count is read from the sizes of the lists that the flattening job of a document explodes.
    """
    docs = lake_documents(spark, data_dir)
    write_device_lake(docs, out_dir or scratch_path(spark, "device-lake"))
    return docs.select("file_path", "user_id", "date", "name", "kind", F.col("doc").isNotNull().alias("parsed"),
                       _record_count(docs).alias("n_records"))


def write_device_lake(docs: DataFrame, out_dir: str) -> None:
    """Write one table per document kind with user_id and date, the rejected paths, and
    the parsed file names per user and date."""
    tables = {"heart_intraday": heart_intraday_rows(docs), "intraday": activity_intraday_rows(docs),
              "heart_daily": heart_daily_rows(docs), "activities": activity_summary_rows(docs),
              "sleep": sleep_rows(docs), "generic": generic_rows(docs)}
    for kind, rows in tables.items():
        dated = rows.withColumn("date", F.split("file_path", "/")[2])
        (dated.repartitionByRange("date", "user_id").sortWithinPartitions("date", "user_id")
         .write.mode("overwrite").parquet(f"{out_dir}/{kind}"))
    docs.where(F.col("doc").isNull()).select("file_path", "user_id", "date", "name") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejects")
    docs.where(F.col("doc").isNotNull()).groupBy("user_id", "date").agg(
        F.sort_array(F.collect_set("name")).alias("parsed_names")).write.mode("overwrite").parquet(f"{out_dir}/parsed_names")


def latest_device_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device-lake subject with its latest day folder (string order)."""
    docs = lake_documents(spark, data_dir).select("file_path", "user_id", "date")
    latest = docs.groupBy("user_id").agg(F.max("date").alias("latest_date"),
                                         F.count_distinct("date").alias("n_days"))
    on_latest = docs.join(latest, "user_id").where(F.col("date") == F.col("latest_date")) \
        .groupBy("user_id").agg(F.count_distinct("file_path").alias("n_files_latest"))
    return latest.join(on_latest, "user_id").select("user_id", "latest_date", F.col("n_days").cast("long"),
                                                    F.col("n_files_latest").cast("long"))


# ------------------------------------------------------------ API landing
# API file names and the metric and item list each carries.
API_INTRADAY = (("steps_intraday", "steps", "activities-steps-intraday"),
                ("calories_intraday", "calories", "activities-calories-intraday"),
                ("azm_intraday", "azm", "activities-active-zone-minutes-intraday"))
API_DAILY = (("hrv_daily", "hrv", "hrv"),
             ("wrist_temp_daily", "wrist_temp", "tempSkin"))


def api_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = dj.documents(read_table(spark, data_dir, "device_files"), dj.API_PREFIX)
    return docs.where(F.col("doc").isNotNull()).withColumn("request_date", F.try_to_date(F.col("date")))


def api_intraday_rows(docs: DataFrame) -> DataFrame:
    metric = F.coalesce(*[F.when(F.col("name") == fname, F.lit(m)) for fname, m, _ in API_INTRADAY])
    items = F.coalesce(*[F.when(F.col("name") == fname, dj.vget(F.col("doc"), f'$["{key}"].dataset', DATASET))
                         for fname, _, key in API_INTRADAY])
    x = docs.select("user_id", metric.alias("metric"), "request_date", items.alias("items")) \
        .where(F.col("metric").isNotNull()).select("user_id", "metric", "request_date", F.inline("items"))
    dt = F.try_to_timestamp(F.concat(F.col("request_date").cast("string"), F.lit(" "), F.col("time"))) \
        .cast("timestamp_ntz")
    return x.select("user_id", "metric", "request_date", "time", dt.alias("datetime"), "value")


def api_intraday_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday steps, calories and active-zone-minutes items, dated by the request date."""
    return api_intraday_rows(api_documents(spark, data_dir))


def _numeric_members(obj_map):
    numeric = F.map_filter(obj_map, lambda k, v: F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                                             "DOUBLE", "FLOAT")
                           | F.schema_of_variant(v).startswith("DECIMAL"))
    return F.transform_values(numeric, lambda k, v: dj.vget(v, "$", "double"))


def api_daily_rows(docs: DataFrame) -> DataFrame:
    metric = F.coalesce(*[F.when(F.col("name") == fname, F.lit(m)) for fname, m, _ in API_DAILY])
    items = F.coalesce(*[F.when(F.col("name") == fname, dj.vget(F.col("doc"), f'$["{key}"]', "array<variant>"))
                         for fname, _, key in API_DAILY])
    x = docs.select("user_id", metric.alias("metric"), "request_date", items.alias("items")) \
        .where(F.col("metric").isNotNull()) \
        .select("user_id", "metric", "request_date", F.posexplode("items").alias("item_no", "e"))
    values = F.coalesce(dj.vget(F.col("e"), "$.value", "map<string,variant>"),
                        F.create_map().cast("map<string,variant>"))
    return x.select("user_id", "metric", "request_date", F.col("item_no").cast("long"),
                    dj.vget(F.col("e"), "$.dateTime", "string").alias("item_date"),
                    _numeric_members(values).alias("value"))


def api_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily HRV and nightly wrist-temperature items, nested values untouched."""
    return api_daily_rows(api_documents(spark, data_dir))


LANDED_BY = ["user_id", "metric", "request_date"]
LANDED_SCHEMA = "item string, user_id string, metric string, request_date date"


def land_documents(files: DataFrame, out_dir: str) -> None:
    """Parse API documents and replace the day partitions they produce (empty payloads skip)."""
    docs = dj.documents(files, dj.API_PREFIX).where(F.col("doc").isNotNull()) \
        .withColumn("request_date", F.try_to_date(F.col("date")))
    intra = api_intraday_rows(docs).select(*LANDED_BY, F.to_json(F.struct("time", "datetime", "value")).alias("item"))
    daily = api_daily_rows(docs).select(*LANDED_BY, F.to_json(F.struct("item_no", "item_date", "value")).alias("item"))
    replace_partitions(intra.unionByName(daily), out_dir, LANDED_BY)


def landed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(out_dir).groupBy(*LANDED_BY).agg(F.count(F.lit(1)).alias("n_rows")) \
        .select("user_id", "metric", "request_date", "n_rows")


def land_daily_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the API payloads per subject, metric and request day; returns the rows of every day in the table.

    A day that runs again is replaced, others stay. The table is ``out_dir``, or a new one in the shared directory.
    """
    out_dir = out_dir or scratch_path(spark, "landed-metrics")
    land_documents(read_table(spark, data_dir, "device_files").dropDuplicates(["file_path"]), out_dir)
    return landed_counts(spark, out_dir)
