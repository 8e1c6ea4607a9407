"""Evaluation reports: the metric tables of one predictor written together.

A report folder holds ``metrics`` (metric, value), ``error_bands``, ``metadata`` (one
JSON document: model settings, data folder, anything the caller records) and, when a
second prediction column is given, ``comparison``. The scores are materialized once,
so every table reads the same rows and the predictor is not recomputed per table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from thermoflux.operators import evaluation as ev
from thermoflux.session import materialize


def write_evaluation_report(spark: SparkSession, scores: DataFrame, out_dir: str, metadata: dict,
                            y: str = "y", p: str = "p", second: str | None = None) -> DataFrame:
    """Write the report of ``p`` against ``y`` under ``out_dir``; returns the written metrics.

    ``second`` names another prediction column of the same rows; the report then holds
    the model comparison of ``p`` (base) and ``second`` (tuned).
    """
    cols = [y, p] + ([second] if second else [])
    scored = materialize(scores.select(*cols))
    ev.metrics_long(scored, y, p).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    ev.error_by_band(spark, scored, y, p).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/error_bands")
    if second:
        ev.model_comparison(scored, y, p, second).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/comparison")
    spark.createDataFrame([(json.dumps(metadata, sort_keys=True, default=str),)], "metadata string") \
        .coalesce(1).write.mode("overwrite").text(f"{out_dir}/metadata")
    return spark.read.parquet(f"{out_dir}/metrics")


def read_report(spark: SparkSession, out_dir: str) -> dict:
    """The tables of a written report (comparison only when it was written) and its metadata."""
    out = {"metrics": spark.read.parquet(f"{out_dir}/metrics"),
           "error_bands": spark.read.parquet(f"{out_dir}/error_bands"),
           "metadata": json.loads(spark.read.text(f"{out_dir}/metadata").first()[0])}
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/comparison")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        out["comparison"] = spark.read.parquet(f"{out_dir}/comparison")
    return out
