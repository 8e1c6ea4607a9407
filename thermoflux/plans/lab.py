"""Climate-chamber lab sheets: loading, cleaning, segmentation and training features.

A lab sheet has no subject or time column; file order (``row_index``) is time
order, one row a minute, and several participants follow each other in one file.
Every step below keeps the sheet as an ordered series keyed by (source_file,
position) and runs block-parallel (see :mod:`thermoflux.operators.series`).

Cleaning order (each step reads the previous one):
  load -> drop failed-sensor rows -> implausible values to null -> interpolate short
  heart-rate gaps -> segment participants -> synthetic clock -> ``rows`` features.
The raw-sheet path used by the notebook-style features is separate:
  load -> 9999 to null -> drop sparse rows -> drop repeated rows -> ``shifted`` features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflux.functions.numbers import nan_to_null
from thermoflux.operators import arraystats as A
from thermoflux.operators.series import (dense_position, nearest_valid, running_sum, with_history_blocks)
from thermoflux.session import scratch_path
from thermoflux.sources import lab_csv
from thermoflux.sources.tables import read_table
from thermoflux.spec import DEFAULT_SPEC, FeatureSpec

LAB_COLUMNS = ("humidity", "ambient_temp", "cbt_celsius", "skin_temperature", "heart_rate")
MISSING_CODE = 9999.0
FAILED_SKIN_BELOW = -9000.0
# Inclusive plausible ranges of the lab columns.
VALID_RANGES = {
    "heart_rate": (30.0, 220.0),
    "skin_temperature": (-10.0, 10.0),
    "ambient_temp": (10.0, 50.0),
    "humidity": (0.0, 100.0),
    "cbt_celsius": (35.0, 42.0),
}
INTERPOLATE_LIMIT = 5
AMBIENT_JUMP = 3.0
CBT_JUMP = 1.0
CLOCK_ORIGIN = "2025-01-01 00:00:00"
MIN_VALUES_PER_SIGNAL = 3
ROWS_HISTORY = 45   # current row plus the 45 before it
ROWS_WARMUP = 35    # rows of each file skipped before the first sample

# Lab column feeding each feature signal.
LAB_SIGNAL_SOURCE = {"skin_temperature": "skin_temperature", "heart_rate": "heart_rate",
                     "ambient_temp": "ambient_temp", "humidity": "humidity"}


# ------------------------------------------------------------------ loading
def load_lab(raw: DataFrame) -> DataFrame:
    """Five numeric columns per row (NaN to null), in file order with a 0-based position."""
    typed = raw.select("source_file", "row_index",
                       *[nan_to_null(F.col(c).cast("double")).alias(c) for c in LAB_COLUMNS])
    return dense_position(typed, "source_file", "row_index").select(
        "source_file", "row_index", "position", *LAB_COLUMNS)


def load_lab_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chamber sheets from the landed raw files as five ordered numeric columns.

    Sheets that lack a column, or have several headers for one, are left out and written to ``rejected`` in ``out_dir`` or a new shared folder.
    """
    sheets = lab_csv.lab_sheets(read_table(spark, data_dir, "raw_files"))
    lab_csv.rejected_sheets(sheets).write.mode("overwrite").parquet(f"{out_dir or scratch_path(spark, 'lab-csv')}/rejected")
    return lab_csv.sheet_rows(sheets)


def load_lab_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered climate-chamber sheets as five numeric columns per row."""
    return load_lab(read_table(spark, data_dir, "lab_rows"))


# -------------------------------------------------------- raw-sheet cleaning
def sentinel_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) != MISSING_CODE, F.col(c)) for c in LAB_COLUMNS})


def drop_sparse(df: DataFrame, min_present: int = 4) -> DataFrame:
    present = sum((F.col(c).isNotNull().cast("int") for c in LAB_COLUMNS), F.lit(0))
    return df.where(present >= min_present)


def drop_repeated(df: DataFrame) -> DataFrame:
    """First of identical rows (nulls equal) per file: group on the values, keep least row_index."""
    return (df.groupBy("source_file", *LAB_COLUMNS).agg(F.min("row_index").alias("row_index"))
            .select("source_file", "row_index", *LAB_COLUMNS))


def lab_sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value equal to the missing-value code 9999 becomes null."""
    return sentinel_to_null(load_lab_study(spark, data_dir)).select("source_file", "row_index", *LAB_COLUMNS)


def lab_drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at least four of the five values present."""
    return drop_sparse(lab_sentinel_to_null(spark, data_dir))


def lab_drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first of identical rows anywhere in a sheet."""
    return drop_repeated(lab_drop_sparse_rows(spark, data_dir))


def sheet_state(sheet: DataFrame, state: str) -> DataFrame:
    """Per column of a sheet in some ``state``: rows, valid values and nulls, and how many rows repeat another of their file."""
    equal = sheet.groupBy("source_file", *LAB_COLUMNS).agg(F.count("*").alias("n"))
    totals = equal.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_repeated_rows"),
                       *(F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("n"))), F.lit(0)).alias(c) for c in LAB_COLUMNS))
    valid = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("n_valid")) for c in LAB_COLUMNS))
    return (totals.select("n_rows", "n_repeated_rows", F.inline(valid))
            .select(F.lit(state).alias("state"), "column", "n_rows", "n_valid", (F.col("n_rows") - F.col("n_valid")).alias("n_null"), "n_repeated_rows"))


def write_clean_sheet(loaded: DataFrame, path: str) -> DataFrame:
    """Clean a loaded sheet and write it to ``path``, with the feature table and the report that belong to it.

    Writes ``sheet``, ``features`` (the ``shifted`` dialect) and ``report`` (:func:`sheet_state` before and after); returns the written sheet.
    """
    raw = loaded.select("source_file", "row_index", *LAB_COLUMNS)
    clean = drop_repeated(drop_sparse(sentinel_to_null(raw)))
    clean.write.parquet(f"{path}/sheet")
    sheet = loaded.sparkSession.read.schema(clean.schema).parquet(f"{path}/sheet")
    shifted_dialect(sheet).write.parquet(f"{path}/features")
    sheet_state(raw, "before").unionByName(sheet_state(sheet, "after")).coalesce(1).write.parquet(f"{path}/report")
    return sheet


def clean_lab_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned five-column sheet: codes to null, sparse and repeated rows dropped; written with its features and a report."""
    return write_clean_sheet(load_lab_study(spark, data_dir), scratch_path(spark, "lab-sheet"))


# ----------------------------------------------------- preparation cleaning
def drop_failed_skin(loaded: DataFrame) -> DataFrame:
    kept = loaded.where(F.col("skin_temperature").isNull() | (F.col("skin_temperature") >= FAILED_SKIN_BELOW))
    return dense_position(kept.drop("position"), "source_file", "row_index").select(
        "source_file", "row_index", "position", *LAB_COLUMNS)


def range_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi) in VALID_RANGES.items()})


def interpolate_heart_rate(df: DataFrame, limit: int = INTERPOLATE_LIMIT) -> DataFrame:
    """Linear fill of null heart rates over position, within ``limit`` rows of a valid neighbour."""
    nv = nearest_valid(df, "source_file", "position", "heart_rate")
    i = F.col("position")
    p, q = F.col("_prev"), F.col("_next")
    both = p.isNotNull() & q.isNotNull()
    linear = p["v"] + (q["v"] - p["v"]) * (i - p["p"]) / (q["p"] - p["p"])
    filled = (F.when(F.col("heart_rate").isNotNull(), F.col("heart_rate"))
              .when(both & ((i - p["p"] <= limit) | (q["p"] - i <= limit)), linear)
              .when(p.isNotNull() & q.isNull() & (i - p["p"] <= limit), p["v"])
              .when(q.isNotNull() & p.isNull() & (q["p"] - i <= limit), q["v"]))
    return (nv.withColumn("interpolated", F.col("heart_rate").isNull() & filled.isNotNull())
            .withColumn("heart_rate", filled).drop("_prev", "_next"))


def segment_participants(df: DataFrame) -> DataFrame:
    """Segment ids from jumps of ambient (> 3) or CBT (> 1) between adjacent rows; from 1."""
    blocks = with_history_blocks(df, "source_file", "position", overlap=1)
    w = Window.partitionBy("source_file", "_blk").orderBy("position")
    d_amb = F.abs(F.col("ambient_temp") - F.lag("ambient_temp").over(w))
    d_cbt = F.abs(F.col("cbt_celsius") - F.lag("cbt_celsius").over(w))
    flagged = blocks.withColumn("_break", (F.coalesce(d_amb > AMBIENT_JUMP, F.lit(False))
                                           | F.coalesce(d_cbt > CBT_JUMP, F.lit(False))).cast("long"))
    rows = flagged.where(~F.col("_ctx")).drop("_ctx", "_blk")
    seg = running_sum(rows, "source_file", "position", F.col("_break"), "_nbreaks")
    return seg.withColumn("segment", (F.col("_nbreaks") + 1).cast("long")).drop("_break", "_nbreaks")


def synthetic_clock(df: DataFrame) -> DataFrame:
    """seg_position (rank within the segment) and a clock: one day per segment, one minute per row."""
    starts = df.groupBy("source_file", "segment").agg(F.min("position").alias("_seg_start"))
    out = df.join(starts, ["source_file", "segment"]).withColumn(
        "seg_position", (F.col("position") - F.col("_seg_start")).cast("long")).drop("_seg_start")
    origin = F.to_timestamp(F.lit(CLOCK_ORIGIN))
    ts = F.timestamp_add("DAY", F.col("segment") - 1, origin)
    return out.withColumn("timestamp", F.timestamp_add("MINUTE", F.col("seg_position"), ts))


def lab_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """All preparation cleaning steps with the flags and ids each adds."""
    loaded = load_lab_study(spark, data_dir)
    x = interpolate_heart_rate(range_to_null(drop_failed_skin(loaded)))
    return synthetic_clock(segment_participants(x))


def lab_drop_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows without the failed-sensor skin sentinel, re-numbered."""
    return drop_failed_skin(load_lab_study(spark, data_dir))


def lab_range_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible lab values nulled, rows kept."""
    return range_to_null(lab_drop_sentinels(spark, data_dir))


def interpolate_lab_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short heart-rate gaps filled by linear interpolation over position."""
    return interpolate_heart_rate(lab_range_to_null(spark, data_dir)).select(
        "source_file", "row_index", "position", *LAB_COLUMNS, "interpolated")


def segment_lab_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participant segment of every lab row."""
    return segment_participants(interpolate_lab_heart_rate(spark, data_dir)).select(
        "source_file", "row_index", "position", "segment")


def synthetic_lab_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic timestamp of every lab row."""
    seg = segment_participants(interpolate_lab_heart_rate(spark, data_dir))
    return synthetic_clock(seg).select("source_file", "row_index", "segment", "seg_position", "timestamp")


# ------------------------------------------------------------------ audits
def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet and column: rows, valid values and share, 9999 codes, repeated rows."""
    loaded = load_lab_study(spark, data_dir)
    rep = (loaded.groupBy("source_file", *LAB_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
           .groupBy("source_file").agg(F.sum(F.col("_n") - 1).alias("n_repeated_rows")))
    per = loaded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(c).alias(f"v_{c}") for c in LAB_COLUMNS],
        *[F.count_if(F.col(c) == MISSING_CODE).alias(f"k_{c}") for c in LAB_COLUMNS])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"v_{c}").alias("n_valid"),
                                         F.col(f"k_{c}").alias("n_code9999")) for c in LAB_COLUMNS]))
    long = per.select("source_file", "n_rows", stack.alias("s")).select(
        "source_file", "s.column", "n_rows", "s.n_valid", "s.n_code9999")
    return long.join(rep, "source_file").select(
        "source_file", "column", F.col("n_rows").cast("long"), F.col("n_valid").cast("long"),
        (100.0 * F.col("n_valid") / F.col("n_rows")).alias("pct_valid"),
        F.col("n_code9999").cast("long"), F.col("n_repeated_rows").cast("long"))


def lab_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: rows in, failed-sensor rows dropped, cells nulled, values interpolated, segments."""
    loaded = load_lab_study(spark, data_dir)
    kept = drop_failed_skin(loaded)
    ranged = range_to_null(kept)
    interp = interpolate_heart_rate(ranged)
    seg = segment_participants(interp)
    n_in = loaded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows_in"),
        F.count_if(F.col("skin_temperature") < FAILED_SKIN_BELOW).alias("n_sentinel_rows"))
    before = kept.select("source_file", "row_index", *[F.col(c).alias(f"b_{c}") for c in LAB_COLUMNS])
    nulled = (ranged.join(before, ["source_file", "row_index"])
              .select("source_file", sum((F.col(f"b_{c}").isNotNull() & F.col(c).isNull()).cast("long")
                                          for c in LAB_COLUMNS).alias("_nulled"))
              .groupBy("source_file").agg(F.sum("_nulled").alias("n_cells_nulled")))
    n_interp = interp.groupBy("source_file").agg(F.count_if("interpolated").alias("n_interpolated"))
    n_seg = seg.groupBy("source_file").agg(F.count_distinct("segment").alias("n_segments"))
    out = (n_in.join(nulled, "source_file", "left").join(n_interp, "source_file", "left")
           .join(n_seg, "source_file", "left"))
    return out.select("source_file", F.col("n_rows_in").cast("long"), F.col("n_sentinel_rows").cast("long"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("n_cells_nulled", "n_interpolated", "n_segments")])


# ------------------------------------------------------- training features
def rows_dialect(prepared: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """``rows``-dialect features for every labelled row from position 35 on.

    History: the row and the 45 before it in its file. A signal with fewer than three
    values in the history drops the row.
    """
    blocks = with_history_blocks(prepared, "source_file", "position", overlap=ROWS_HISTORY)
    w = Window.partitionBy("source_file", "_blk").orderBy("position").rowsBetween(-ROWS_HISTORY, 0)
    hist = blocks.withColumns({f"_h_{s.prefix}": F.collect_list(F.col(LAB_SIGNAL_SOURCE[s.column])).over(w)
                               for s in spec.signals})
    rows = hist.where(~F.col("_ctx") & (F.col("position") >= ROWS_WARMUP) & F.col("cbt_celsius").isNotNull())
    enough = None
    for s in spec.signals:
        cond = F.size(F.col(f"_h_{s.prefix}")) >= MIN_VALUES_PER_SIGNAL
        enough = cond if enough is None else enough & cond
    rows = rows.where(enough)
    stage = {}
    for s in spec.signals:
        h = F.col(f"_h_{s.prefix}")
        strided = F.filter(h, lambda x, i: i % spec.lag_stride == 0)
        for win in spec.windows:
            stage[f"_w{win}_{s.prefix}"] = A.tail(h, win)
            stage[f"_l{win}_{s.prefix}"] = A.tail(strided, win)
    rows = rows.withColumns(stage)
    means = {}
    for s in spec.signals:
        for win in spec.windows:
            means[f"_m{win}_{s.prefix}"] = A.arr_mean(F.col(f"_w{win}_{s.prefix}"))
            means[f"_lm{win}_{s.prefix}"] = A.arr_mean(F.col(f"_l{win}_{s.prefix}"))
    rows = rows.withColumns(means)
    out: list[Column] = []
    for s in spec.signals:
        p = s.prefix
        h = F.col(f"_h_{p}")
        out.append(F.element_at(h, -1).alias(s.current_name))
        for win in spec.windows:
            a = F.col(f"_w{win}_{p}")
            out += [F.col(f"_m{win}_{p}").alias(f"{p}_mean_{win}min"),
                    A.arr_median(F.array_sort(a)).alias(f"{p}_median_{win}min"),
                    A.arr_std_pop(a, F.col(f"_m{win}_{p}")).alias(f"{p}_std_{win}min")]
        for win in spec.windows:
            a = F.col(f"_l{win}_{p}")
            out += [F.col(f"_lm{win}_{p}").alias(f"{p}_mean_{win}min_lag10m"),
                    A.arr_median(F.array_sort(a)).alias(f"{p}_median_{win}min_lag10m"),
                    A.arr_std_pop(a, F.col(f"_lm{win}_{p}")).alias(f"{p}_std_{win}min_lag10m")]
        out.append(F.when(F.size(h) >= 2, F.element_at(h, -1) - F.element_at(h, -2)).otherwise(F.lit(0.0))
                   .alias(f"{p}_diff_1"))
        out.append(A.arr_index_slope(A.tail(h, spec.slope_window)).alias(f"{p}_slope_5m"))
    return rows.select(*out, F.concat(F.lit("lab_seg"), F.col("segment").cast("string")).alias("user_id"),
                       "timestamp", "cbt_celsius", "source_file", "row_index", "segment")


def prepare_lab_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab training samples: 84 ``rows``-dialect features, keys and the CBT label."""
    return rows_dialect(lab_prepared(spark, data_dir))


def shifted_dialect(sheet: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """``shifted``-dialect features for every row of a cleaned sheet, in row_index order.

    Row frames of N rows (nulls ignored, at least one value), sample std, the same
    statistics 10 rows earlier, adjacent-row difference and the endpoint slope over up
    to 5 rows. Runs per (file, block) with a 45-row overlap.
    """
    pos = dense_position(sheet, "source_file", "row_index")
    lookback = max(spec.windows) + spec.lag_stride
    blocks = with_history_blocks(pos, "source_file", "position", overlap=lookback)
    base = Window.partitionBy("source_file", "_blk").orderBy("position")
    stats = {}
    for s in spec.signals:
        c = F.col(LAB_SIGNAL_SOURCE[s.column])
        for win in spec.windows:
            fr = base.rowsBetween(1 - win, 0)
            stats[f"{s.prefix}_mean_{win}min"] = F.avg(c).over(fr)
            stats[f"{s.prefix}_median_{win}min"] = F.percentile(c, 0.5).over(fr)
            stats[f"{s.prefix}_std_{win}min"] = F.stddev_samp(c).over(fr)
        fr5 = base.rowsBetween(1 - spec.slope_window, 0)
        n5 = F.count(F.lit(1)).over(fr5)
        first5 = F.first(c).over(fr5)
        stats[f"{s.prefix}_diff_1"] = c - F.lag(c).over(base)
        stats[f"{s.prefix}_slope_5m"] = F.when(n5 == 1, F.when(c.isNotNull(), F.lit(0.0))) \
            .otherwise((c - first5) / (n5 - 1))
        stats[s.current_name] = c
    staged = blocks.withColumns(stats)
    lagged = {}
    for s in spec.signals:
        for win in spec.windows:
            for st in ("mean", "median", "std"):
                lagged[f"{s.prefix}_{st}_{win}min_lag10m"] = F.lag(f"{s.prefix}_{st}_{win}min", spec.lag_stride).over(base)
    out = staged.withColumns(lagged).where(~F.col("_ctx"))
    return out.select(*spec.feature_columns, "cbt_celsius", "source_file", "row_index")


def features_shifted_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook-style features of every cleaned raw-sheet row."""
    return shifted_dialect(lab_drop_repeated_rows(spark, data_dir))
