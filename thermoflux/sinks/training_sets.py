"""Versioned training sets: every publication is a new folder, and nothing that is published changes.

Layout under a root folder: ``<version>/<name>`` (Parquet) for each set and ``<version>/manifest`` (one JSON document). The
manifest is written last. A version counts only once it has one, so readers never see part of a publication, and the
newest version is the one with the greatest name, which begins with the time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def publish(sets: dict[str, DataFrame], root: str, metadata: dict, version: str | None = None) -> str:
    """Write several sets as one new version under ``root``; returns its name.

    The manifest holds ``metadata`` and each set's schema, with which it is read back. Raises if the version exists.
    """
    version = version or new_version()
    base = f"{root.rstrip('/')}/{version}"
    for name, rows in sets.items():
        rows.write.mode("errorifexists").parquet(f"{base}/{name}")
    spark = next(iter(sets.values())).sparkSession
    manifest = {"version": version, "sets": {name: rows.schema.jsonValue() for name, rows in sets.items()}, "metadata": metadata}
    text = json.dumps(manifest, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "manifest string").coalesce(1).write.mode("errorifexists").text(f"{base}/manifest")
    return version


def versions(spark: SparkSession, root: str) -> DataFrame:
    """``version`` and ``manifest`` of everything published under ``root``, newest first."""
    found = spark.read.schema("manifest string").text(f"{root.rstrip('/')}/*/manifest")
    return found.select(F.get_json_object("manifest", "$.version").alias("version"), "manifest").orderBy(F.desc("version"))


def load(spark: SparkSession, root: str, version: str | None = None) -> tuple[dict[str, DataFrame], dict]:
    """The sets and the metadata of a version, or of the newest one."""
    found = versions(spark, root)
    row = (found if version is None else found.where(F.col("version") == version)).first()
    if row is None:
        raise ValueError(f"no published training sets {version or ''} under {root}")
    manifest = json.loads(row.manifest)
    base = f"{root.rstrip('/')}/{row.version}"
    return {name: spark.read.schema(StructType.fromJson(schema)).parquet(f"{base}/{name}") for name, schema in manifest["sets"].items()}, manifest["metadata"]
