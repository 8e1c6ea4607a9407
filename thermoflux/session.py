"""Session helpers: sane defaults for the jobs and a shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "12g",
    "spark.ui.showConsoleProgress": "false",
    # JVM case mapping for lower()/upper(): file names and unit words are ASCII, and the
    # ICU tables cost a long one-off initialisation in every executor JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "thermoflux",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All instants in this package are UTC; the session zone must agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, model bundles and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a cluster
    the folder must be configured; a local-mode session without one (a test or a
    laptop run) gets a fresh folder under the system temp directory.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for this cluster")
        value = tempfile.mkdtemp(prefix="thermoflux-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared directory for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used for intermediate tables that a job reads several times (clean readings,
    training samples): the work is done once, the lineage is cut, and a lost executor
    re-reads the written files instead of recomputing from the raw exports.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet and delete the shuffle files of this write as soon as it ends.

    By default Spark deletes them once the driver has collected the plan, which on a calm driver can take half an hour.
    """
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet in a new folder of the shared directory and continue from there.

    Later steps read only the columns that they need, and a lost executor costs no earlier step.
    """
    path = scratch_path(rows.sparkSession, name)
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Intermediate tables that a job needs only while it runs.

    Gives a function that writes a table and continues from it, as :func:`written` does. The new folder that holds them all is deleted at the end.
    """
    folder = scratch_path(spark, name)

    def write(rows: DataFrame, label: str) -> DataFrame:
        write_table(rows, f"{folder}/{label}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{label}")

    try:
        yield write
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replace_partitions(rows: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` holds, also if ``rows`` reads that table.

    The rows are first written to a folder of this call's own beside the table, which is removed afterwards.
    """
    spark = rows.sparkSession
    staging = f"{path.rstrip('/')}__staging-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partitions).parquet(staging)
    (spark.read.schema(rows.schema).parquet(staging).select(*rows.columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
