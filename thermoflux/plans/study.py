"""Study-data jobs: wearable as-of joins, label look-back windows and label features.

Labels (hand-written CBT readings) are sparse anchors; readings are dense series.
Every job here keeps the readings partitioned by (subject, time bucket) so no task
ever holds a whole subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.operators.asof import asof_join
from thermoflux.operators.features import time_dialect
from thermoflux.operators.interval import interval_join
from thermoflux.plans import ingest
from thermoflux.session import materialize
from thermoflux.spec import (ASOF_TOLERANCE_MINUTES, DEFAULT_SPEC, GATE_ORDER, LABEL_LOOKBACK_MINUTES, SIGNALS,
                             FeatureSpec)

MIN_BY_SIGNAL = {s.column: s.min_samples for s in SIGNALS}


# ------------------------------------------------------------ as-of joins
def wearable(hr: DataFrame, skin: DataFrame, direction: str = "nearest",
             tolerance_minutes: int = ASOF_TOLERANCE_MINUTES) -> DataFrame:
    """Heart-rate rows with the nearest (or latest earlier) skin reading of the subject."""
    return asof_join(hr.select("user_id", "timestamp", "heart_rate"),
                     skin.select("user_id", "timestamp", "skin_temperature"),
                     key="user_id", ts="timestamp", right_values=["skin_temperature"],
                     tolerance_seconds=tolerance_minutes * 60, direction=direction,
                     right_ts_name="skin_timestamp")


def asof_nearest_skin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean heart-rate reading with the nearest skin reading within 15 minutes."""
    return wearable(ingest.ingest_heart_rate(spark, data_dir), ingest.ingest_skin_temperature(spark, data_dir))


def asof_backward_skin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free variant: the latest skin reading at or before each heart-rate reading."""
    return wearable(ingest.ingest_heart_rate(spark, data_dir), ingest.ingest_skin_temperature(spark, data_dir),
                    direction="backward")


def asof_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: rows, heart-rate values, skin values, both, and unmatched rows."""
    w = asof_nearest_skin(spark, data_dir)
    return w.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("heart_rate").alias("n_hr"),
        F.count("skin_temperature").alias("n_skin"),
        F.count_if(F.col("heart_rate").isNotNull() & F.col("skin_temperature").isNotNull()).alias("n_both"),
        F.count_if(F.col("skin_timestamp").isNull()).alias("n_unmatched"))


# ------------------------------------------------------- label look-backs
class StudyInputs:
    """The clean study tables of one folder, built once per job.

    Jobs read these tables several times (search, window rows, gate counts), so they
    are materialized in the shared checkpoint folder: each raw export is parsed,
    de-duplicated and as-of joined exactly once per job.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialized: bool = True):
        keep = materialize if materialized else (lambda df: df)
        self.hr = keep(ingest.ingest_heart_rate(spark, data_dir))
        self.skin = ingest.ingest_skin_temperature(spark, data_dir)
        self.env = keep(ingest.ingest_environment(spark, data_dir))
        self.labels = keep(ingest.ingest_cbt_labels(spark, data_dir))
        self.wear = keep(wearable(self.hr, self.skin))


def _anchors(labels: DataFrame, lookback_minutes: int) -> DataFrame:
    return labels.select(
        "user_id", F.col("timestamp").alias("anchor_ts"),
        (F.col("timestamp") - F.make_dt_interval(mins=F.lit(lookback_minutes))).alias("lo"),
        F.col("timestamp").alias("hi"))


def lookback_rows(anchors: DataFrame, readings: DataFrame, lookback_minutes: int) -> DataFrame:
    """(anchor, reading) pairs for readings in the closed [t - lookback, t]."""
    r = readings.withColumnRenamed("timestamp", "reading_ts")
    return interval_join(anchors, r, "user_id", "lo", "hi", "reading_ts", bucket_seconds=lookback_minutes * 60)


COUNT_COLS = ("n_wearable", "n_heart_rate", "n_skin", "n_env", "n_ambient", "n_humidity")


def tagged_readings(inp: StudyInputs) -> DataFrame:
    """Wearable and environment rows in one table: ``src`` is w or e, the other source's signals are null."""
    wear = inp.wear.select("user_id", "timestamp", F.lit("w").alias("src"), "heart_rate", "skin_temperature",
                           F.lit(None).cast("double").alias("ambient_temp"),
                           F.lit(None).cast("double").alias("humidity"))
    env = inp.env.select("user_id", "timestamp", F.lit("e").alias("src"),
                         F.lit(None).cast("double").alias("heart_rate"),
                         F.lit(None).cast("double").alias("skin_temperature"), "ambient_temp", "humidity")
    return wear.unionByName(env)


def label_history(inp: StudyInputs, lookback_minutes: int = LABEL_LOOKBACK_MINUTES,
                  anchors: DataFrame | None = None) -> DataFrame:
    """Wearable and environment rows in each anchor's closed look-back, tagged by source.

    Anchors default to the labels; any (user_id, timestamp) table may be passed.
    """
    anchors = _anchors(inp.labels if anchors is None else anchors, lookback_minutes)
    return lookback_rows(anchors, tagged_readings(inp), lookback_minutes)


def count_aggs() -> list:
    """Per-anchor counts and time ranges of the two sources."""
    is_w = F.col("src") == "w"
    is_e = F.col("src") == "e"
    return [
        F.count_if(is_w).alias("n_wearable"),
        F.count("heart_rate").alias("n_heart_rate"),
        F.count("skin_temperature").alias("n_skin"),
        F.min(F.when(is_w, F.col("reading_ts"))).alias("first_wearable"),
        F.max(F.when(is_w, F.col("reading_ts"))).alias("last_wearable"),
        F.count_if(is_e).alias("n_env"),
        F.count("ambient_temp").alias("n_ambient"),
        F.count("humidity").alias("n_humidity"),
        F.min(F.when(is_e, F.col("reading_ts"))).alias("first_env"),
        F.max(F.when(is_e, F.col("reading_ts"))).alias("last_env"),
    ]


def lookback_counts(inp: StudyInputs, lookback_minutes: int = LABEL_LOOKBACK_MINUTES) -> DataFrame:
    """Per label: counts and time range of the wearable and environment rows in its look-back."""
    per_anchor = label_history(inp, lookback_minutes).groupBy("user_id", "anchor_ts").agg(*count_aggs())
    base = inp.labels.select("user_id", F.col("timestamp").alias("anchor_ts"))
    out = base.join(per_anchor, ["user_id", "anchor_ts"], "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_COLS}
    return out.withColumns(zero).withColumnRenamed("anchor_ts", "timestamp")


def gate_columns(heart_rate: str = "n_heart_rate", skin: str = "n_skin", ambient: str = "n_ambient",
                 humidity: str = "n_humidity") -> dict:
    """``passes`` and the ordered shortfall texts 'name (n/min)' from the four counts."""
    counts = {"heart_rate": heart_rate, "skin_temperature": skin, "ambient_temp": ambient, "humidity": humidity}
    short = [F.when(F.col(counts[name]) < MIN_BY_SIGNAL[name],
                    F.format_string(f"{name} (%d/{MIN_BY_SIGNAL[name]})", F.col(counts[name])))
             for name in GATE_ORDER]
    passes = None
    for name in GATE_ORDER:
        cond = F.col(counts[name]) >= MIN_BY_SIGNAL[name]
        passes = cond if passes is None else passes & cond
    return {"passes": passes, "reasons": F.array_compact(F.array(*short))}


def lookback_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels whose preceding hour holds enough readings of every signal, with counts and ranges."""
    c = lookback_counts(StudyInputs(spark, data_dir))
    return c.withColumns(gate_columns()).where("passes").select(
        "user_id", "timestamp", "n_wearable", "n_env", "n_heart_rate", "n_skin", "n_ambient", "n_humidity",
        "first_wearable", "last_wearable", "first_env", "last_env")


def sufficiency_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label with its four look-back counts, whether it passes, and the shortfalls."""
    c = lookback_counts(StudyInputs(spark, data_dir))
    return c.withColumns(gate_columns()).select(
        "user_id", "timestamp", "n_heart_rate", "n_skin", "n_ambient", "n_humidity", "passes", "reasons")


# ---------------------------------------------------------- label features
def anchor_features(inp: StudyInputs, anchors: DataFrame, lookback_minutes: int = LABEL_LOOKBACK_MINUTES,
                    spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Time-dialect features and gate columns at arbitrary (user_id, timestamp) anchors.

    Anchors without any reading in their look-back are kept with zero counts.
    """
    feats = time_dialect(label_history(inp, lookback_minutes, anchors), ["user_id", "anchor_ts"], "anchor_ts",
                         "reading_ts", spec, extra_aggs=count_aggs())
    base = anchors.select("user_id", F.col("timestamp").alias("anchor_ts"))
    out = base.join(feats, ["user_id", "anchor_ts"], "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_COLS}
    return out.withColumns(zero).withColumns(gate_columns()).withColumnRenamed("anchor_ts", "timestamp")


def label_features(inp: StudyInputs, lookback_minutes: int = LABEL_LOOKBACK_MINUTES,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Time-dialect features at every label that passes the gate, over its look-back.

    One interval join and one aggregation give both the gate counts and the feature
    arrays. Returns user_id, timestamp, the look-back wearable row count
    ``n_wearable`` and the 84 features.
    """
    feats = time_dialect(label_history(inp, lookback_minutes), ["user_id", "anchor_ts"], "anchor_ts",
                         "reading_ts", spec, extra_aggs=count_aggs())
    return (feats.withColumns(gate_columns()).where("passes")
            .withColumnRenamed("anchor_ts", "timestamp")
            .select("user_id", "timestamp", "n_wearable", *spec.feature_columns))


def flagship_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every clean label, the 84 features of the preceding hour (labels passing the gate)."""
    f = label_features(StudyInputs(spark, data_dir))
    return f.select(*DEFAULT_SPEC.feature_columns, "user_id", "timestamp")


def confidence_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence grade of each label feature row from its row count and non-zero share."""
    f = label_features(StudyInputs(spark, data_dir))
    return grade_confidence(f, F.col("n_wearable")).select(
        "user_id", "timestamp", F.col("n_wearable").alias("n"), "nonzero", "score", "grade")


def grade_confidence(features: DataFrame, n_rows, feature_cols: list[str] | None = None) -> DataFrame:
    """Adds ``nonzero``, ``score`` and ``grade``.

    quantity = 1 / 0.7 / 0.4 / 0.2 for n >= 60 / 30 / 15 / fewer; completeness =
    min(1, 1.5 x share of non-zero among the features and the two key columns, a
    null counting as non-zero); score = 0.6 quantity + 0.4 completeness.
    """
    cols = feature_cols or DEFAULT_SPEC.feature_columns
    nonzero = sum((F.when(F.col(c).isNull() | (F.col(c) != 0), 1).otherwise(0) for c in cols), F.lit(0)) + 2
    total = len(cols) + 2
    quantity = (F.when(n_rows >= 60, 1.0).when(n_rows >= 30, 0.7).when(n_rows >= 15, 0.4).otherwise(0.2))
    staged = features.withColumn("nonzero", nonzero.cast("long"))
    completeness = F.least(F.lit(1.0), 1.5 * F.col("nonzero") / total)
    staged = staged.withColumn("score", 0.6 * quantity + 0.4 * completeness)
    return staged.withColumn("grade", F.when(F.col("score") >= 0.7, "high")
                             .when(F.col("score") >= 0.4, "medium").otherwise("low"))
