"""Export normalization: raw export lines -> clean UTC readings per subject.

Every landed table holds export lines with cells as text. Each signal is parsed
with column expressions, filtered, localized to UTC and de-duplicated to one row
per (subject, instant), the winning line being the least (source_file, row_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.functions import numbers, subjects, timeparse
from thermoflux.operators.dedupe import collapse_report, keep_first
from thermoflux.operators.quantiles import exact_quantiles
from thermoflux.sources.tables import read_table
from thermoflux.spec import EXPORT_ZONE

HR_RANGE = (30.0, 220.0)
CBT_F_RANGE = (95.0, 105.0)
FAHRENHEIT_MEDIAN = 50.0  # a subject's room temperatures with a median above this are °F


def fahrenheit_to_celsius(c):
    return (c - 32) * 5 / 9


def celsius_to_fahrenheit(c):
    return c * 9 / 5 + 32


# ---------------------------------------------------------------- parse steps
def parse_heart_rate_lines(raw: DataFrame) -> DataFrame:
    """Heart-rate lines that survive parsing and the plausibility filter (before de-duplication)."""
    parsed = F.struct(timeparse.parse_utc_instant(F.col("time_text")).alias("timestamp"),
                      numbers.parse_decimal(F.col("bpm_text")).alias("heart_rate"))
    lines = (raw.select("source_file", "row_no", "landed_at", timeparse.once(parsed).alias("parsed"))
             .where(F.col("parsed.timestamp").isNotNull() & F.col("parsed.heart_rate").between(*HR_RANGE)))
    return lines.select(subjects.subject_id(F.col("source_file")).alias("user_id"), "parsed.timestamp", "parsed.heart_rate",
                        "source_file", "row_no", "landed_at")


def parse_skin_lines(raw: DataFrame, zone: str = EXPORT_ZONE) -> DataFrame:
    """Skin lines with a readable time; a missing reading stays as a null value."""
    local = timeparse.parse_iso_local(F.col("recorded_text"), timeparse.SKIN_LOCAL_RE)
    lines = raw.select(
        subjects.subject_id(F.col("source_file")).alias("user_id"),
        timeparse.once(local).alias("local_ts"),
        numbers.parse_number(F.col("temperature_text")).alias("skin_temperature"),
        "source_file", "row_no", "landed_at").where(F.col("local_ts").isNotNull())
    return timeparse.with_utc(lines, "local_ts", "timestamp", zone).select(
        "user_id", "timestamp", "skin_temperature", "source_file", "row_no", "landed_at")


def parse_environment_lines(raw: DataFrame, zone: str = EXPORT_ZONE) -> DataFrame:
    """Room-sensor lines with a readable time and at least one measure (temperature as read)."""
    local = timeparse.parse_iso_local(F.col("time_text"), timeparse.ENV_LOCAL_RE)
    lines = (raw.select(
        subjects.subject_id(F.col("source_file")).alias("user_id"),
        timeparse.once(local).alias("local_ts"),
        numbers.parse_number(F.col("temp_text")).alias("temp"),
        numbers.parse_number(F.col("humidity_text")).alias("humidity"),
        "source_file", "row_no", "landed_at")
        .where(F.col("local_ts").isNotNull() & (F.col("temp").isNotNull() | F.col("humidity").isNotNull())))
    return timeparse.with_utc(lines, "local_ts", "timestamp", zone).select(
        "user_id", "timestamp", "temp", "humidity", "source_file", "row_no", "landed_at")


def parse_cbt_lines(raw: DataFrame, zone: str = EXPORT_ZONE) -> DataFrame:
    """Label lines with a readable date/time and a plausible °F value, converted to °C."""
    fahr = numbers.parse_decimal(F.col("cbt_text"))
    typed = raw.select(
        subjects.subject_id(F.col("source_file")).alias("user_id"),
        "date_text", "time_text", fahr.alias("cbt_fahrenheit"),
        "source_file", "row_no", "landed_at").where(F.col("cbt_fahrenheit").between(*CBT_F_RANGE))
    lines = timeparse.with_label_local(typed, "date_text", "time_text", "local_ts") \
        .where(F.col("local_ts").isNotNull())
    return timeparse.with_utc(lines, "local_ts", "timestamp", zone).select(
        "user_id", "timestamp", fahrenheit_to_celsius(F.col("cbt_fahrenheit")).alias("cbt_celsius"),
        "source_file", "row_no", "landed_at")


# ------------------------------------------------------------- clean tables
def clean_heart_rate(raw: DataFrame) -> DataFrame:
    lines = parse_heart_rate_lines(raw)
    return keep_first(lines, ["user_id", "timestamp"], ["source_file", "row_no"], ["heart_rate"]) \
        .select("user_id", "timestamp", "heart_rate")


def clean_skin(raw: DataFrame, zone: str = EXPORT_ZONE) -> DataFrame:
    lines = parse_skin_lines(raw, zone)
    return keep_first(lines, ["user_id", "timestamp"], ["source_file", "row_no"], ["skin_temperature"]) \
        .select("user_id", "timestamp", "skin_temperature")


def env_unit_decisions(deduped: DataFrame) -> DataFrame:
    """Per subject: number of room temperatures as read, and whether they are °F, that is, whether their median is above the bound.

    Counting the values above the bound decides it. Where exactly half of them are above, the median is the mean of the two next to the bound.
    """
    above = F.col("temp") > FAHRENHEIT_MEDIAN
    counted = deduped.groupBy("user_id").agg(
        F.count("temp").alias("n_temp"), (2 * F.count_if(above)).alias("_twice"),
        ((F.max(F.when(~above, F.col("temp"))) + F.min(F.when(above, F.col("temp")))) / 2).alias("_middle"))
    half = (F.col("_twice") == F.col("n_temp")) & F.coalesce(F.col("_middle") > FAHRENHEIT_MEDIAN, F.lit(False))
    return counted.select("user_id", "n_temp", ((F.col("_twice") > F.col("n_temp")) | half).alias("fahrenheit"))


def _env_deduped(raw: DataFrame, zone: str) -> DataFrame:
    lines = parse_environment_lines(raw, zone)
    return keep_first(lines, ["user_id", "timestamp"], ["source_file", "row_no"], ["temp", "humidity"])


def clean_environment(raw: DataFrame, zone: str = EXPORT_ZONE) -> DataFrame:
    """Deduplicated room readings with temperature in °C (unit decided per subject)."""
    dd = _env_deduped(raw, zone)
    units = env_unit_decisions(dd).select(F.col("user_id").alias("unit_of"), "fahrenheit")
    # A plain equality would filter null subjects from one side only, and the lines would be parsed and shuffled once for each side.
    return (dd.join(units, F.col("user_id").eqNullSafe(F.col("unit_of")), "left")
            .select("user_id", "timestamp",
                    F.when(F.col("user_id").isNotNull() & F.col("fahrenheit"), fahrenheit_to_celsius(F.col("temp")))
                    .otherwise(F.col("temp")).alias("ambient_temp"),
                    "humidity"))


def clean_cbt(raw: DataFrame, zone: str = EXPORT_ZONE) -> DataFrame:
    lines = parse_cbt_lines(raw, zone)
    return keep_first(lines, ["user_id", "timestamp"], ["source_file", "row_no"], ["cbt_celsius"]) \
        .select("user_id", "timestamp", "cbt_celsius")


# ------------------------------------------------------------------- jobs
def ingest_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean UTC heart-rate readings, one per subject and instant."""
    return clean_heart_rate(read_table(spark, data_dir, "hr_readings"))


def ingest_skin_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC skin-deviation readings, keeping readings whose value is missing."""
    return clean_skin(read_table(spark, data_dir, "skin_readings"))


def ingest_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC ambient temperature in °C and humidity; PM2.5 is never read."""
    return clean_environment(read_table(spark, data_dir, "env_readings"))


def ingest_cbt_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC core-temperature labels in °C from the hand-written sheets."""
    return clean_cbt(read_table(spark, data_dir, "cbt_readings"))


def detect_env_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: whether room temperatures are °F by the median rule, and the °C range."""
    dd = _env_deduped(read_table(spark, data_dir, "env_readings"), EXPORT_ZONE)
    medians = exact_quantiles(dd, "user_id", "temp", (0.5,)).select("user_id", F.col("quantiles")[0].alias("median_temp"))
    units = env_unit_decisions(dd).join(medians, "user_id", "left")
    celsius = (dd.join(units.select("user_id", "fahrenheit"), "user_id")
               .select("user_id", F.when(F.col("fahrenheit"), fahrenheit_to_celsius(F.col("temp")))
                       .otherwise(F.col("temp")).alias("t_c"))
               .groupBy("user_id").agg(F.min("t_c").alias("min_celsius"), F.max("t_c").alias("max_celsius")))
    return units.join(celsius, "user_id").select(
        "user_id", "n_temp", "median_temp", "fahrenheit", "min_celsius", "max_celsius")


def subject_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject key of every distinct export file of the four reading tables."""
    files = _distinct_export_files(spark, data_dir)
    return files.select("source_file",
                        subjects.file_name(F.col("source_file")).alias("file_name"),
                        subjects.subject_id(F.col("source_file")).alias("user_id"))


def _distinct_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["hr_readings", "skin_readings", "env_readings", "cbt_readings"]
    parts = [read_table(spark, data_dir, n).select("source_file").distinct() for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def route_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal of every distinct export file by its folder name, with its line count."""
    names = ["hr_readings", "skin_readings", "env_readings", "cbt_readings"]
    counts = None
    for n in names:
        part = read_table(spark, data_dir, n).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("source_file").agg(F.sum("n_lines").alias("n_lines"))
    return counts.select("source_file",
                         subjects.route_signal(F.col("source_file")).alias("signal"),
                         subjects.subject_id(F.col("source_file")).alias("user_id"),
                         F.col("n_lines").cast("long").alias("n_lines"))


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (date_text, time_text) of the label sheets, parsed to wall-clock time."""
    pairs = read_table(spark, data_dir, "cbt_readings").select("date_text", "time_text").distinct()
    parsed = timeparse.with_label_local(pairs, "date_text", "time_text", "local_ts")
    return parsed.select("date_text", "time_text", "local_ts", F.col("local_ts").isNotNull().alias("ok"))


def local_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct wall-clock text of the skin and room exports, converted to UTC."""
    skin = read_table(spark, data_dir, "skin_readings").select(F.trim("recorded_text").alias("local_text"))
    env = read_table(spark, data_dir, "env_readings").select(F.trim("time_text").alias("local_text"))
    texts = skin.unionByName(env).where(F.col("local_text").rlike(timeparse.ISO_LOCAL_RE)).distinct()
    local = texts.select("local_text", timeparse.parse_iso_local(F.col("local_text")).alias("local_ts"))
    return (timeparse.with_utc(local.where(F.col("local_ts").isNotNull()), "local_ts", "utc_ts", EXPORT_ZONE)
            .select("local_text", "utc_ts"))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and signal: parsed lines, kept instants, dropped copies and conflicting instants."""
    parsed = {
        "heart_rate": (parse_heart_rate_lines(read_table(spark, data_dir, "hr_readings")), ["heart_rate"]),
        "skin_temperature": (parse_skin_lines(read_table(spark, data_dir, "skin_readings")), ["skin_temperature"]),
        "environment": (parse_environment_lines(read_table(spark, data_dir, "env_readings")), ["temp", "humidity"]),
        "cbt": (parse_cbt_lines(read_table(spark, data_dir, "cbt_readings")), ["cbt_celsius"]),
    }
    out = None
    for signal, (lines, values) in parsed.items():
        per_key = collapse_report(lines, ["user_id", "timestamp"], values)
        part = per_key.groupBy("user_id").agg(
            F.sum("n_lines").alias("n_parsed"),
            F.count(F.lit(1)).alias("n_kept"),
            F.count_if(F.col("n_versions") > 1).alias("n_conflicts"),
        ).select("user_id", F.lit(signal).alias("signal"),
                 F.col("n_parsed").cast("long"), F.col("n_kept").cast("long"),
                 (F.col("n_parsed") - F.col("n_kept")).cast("long").alias("n_dropped"),
                 F.col("n_conflicts").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
