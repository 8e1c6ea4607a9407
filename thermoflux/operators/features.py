"""The 84-feature table in its three dialects.

``time``    (study data, serving): at an anchor instant t, over the history handed in
            (readings with ts <= t): windows are the closed [t - w min, t]; the
            ``_lag10m`` statistics use the last w non-empty ten-minute clock buckets
            (each bucket's last value); diff uses the last two values; the slope is the
            OLS slope against sample index over the 5-minute window.
``rows``    (lab pre-training): over the current row and the 45 before it; windows are
            the last N non-null values; ``_lag10m`` takes every 10th non-null value from
            the oldest, then the last N; slope over the last 5 values.
``shifted`` (notebook): row frames over raw rows with sample std, statistics lagged by
            10 rows, adjacent-row difference and endpoint slope.

Each dialect is one aggregation (or one window pass) producing all columns in a
single projection; nothing is built column by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflux.operators import arraystats as A
from thermoflux.spec import DEFAULT_SPEC, FeatureSpec

MINUTE_US = 60_000_000


def time_dialect(history: DataFrame, anchor_keys: list[str], anchor_ts: str, reading_ts: str,
                 spec: FeatureSpec = DEFAULT_SPEC, extra_aggs: list[Column] | None = None) -> DataFrame:
    """Feature row per anchor from its history rows.

    ``history`` holds one row per (anchor, reading) with the anchor keys, the anchor
    instant ``anchor_ts``, the reading instant ``reading_ts`` (<= anchor instant) and
    the signal columns. A signal with fewer than two values gives null features.
    ``extra_aggs`` are computed in the same aggregation (counts for the gate, say).
    Returns the anchor keys, the extra aggregates and the feature columns of ``spec``.
    """
    signals = list(spec.signals)
    t_us = F.unix_micros(F.col(reading_ts))
    aggs = [F.array_sort(F.collect_list(F.when(F.col(s.column).isNotNull(),
                                                 F.struct(t_us.alias("t"), F.col(s.column).cast("double").alias("v")))))
            .alias(f"_a_{s.prefix}") for s in signals]
    extra = list(extra_aggs or [])
    grouped = history.groupBy(*anchor_keys).agg(*extra, *aggs)
    extra_names = [c for c in grouped.columns if c not in anchor_keys and not c.startswith("_a_")]
    anchor_us = F.unix_micros(F.col(anchor_ts))
    bucket_us = spec.bucket_minutes * MINUTE_US

    # Stage 1: value arrays, per-window arrays and the bucketed history.
    stage1 = {}
    for s in signals:
        a = F.col(f"_a_{s.prefix}")
        stage1[f"_v_{s.prefix}"] = F.transform(a, lambda x: x["v"])
        for w in spec.windows:
            lo = anchor_us - w * MINUTE_US
            stage1[f"_w{w}_{s.prefix}"] = F.transform(F.filter(a, lambda x: x["t"] >= lo), lambda x: x["v"])
        last_in_bucket = F.filter(
            a, lambda x, i: (i == F.size(a) - 1)
            | (F.floor(F.get(a, i + 1)["t"] / bucket_us) != F.floor(x["t"] / bucket_us)))
        stage1[f"_b_{s.prefix}"] = F.transform(last_in_bucket, lambda x: x["v"])
    s1 = grouped.withColumns(stage1)

    # Stage 2: the arrays each statistic runs on (sorted copies for medians).
    stage2 = {}
    for s in signals:
        for w in spec.windows:
            stage2[f"_ws{w}_{s.prefix}"] = F.array_sort(F.col(f"_w{w}_{s.prefix}"))
            lagged = A.tail(F.col(f"_b_{s.prefix}"), w)
            stage2[f"_l{w}_{s.prefix}"] = lagged
            stage2[f"_ls{w}_{s.prefix}"] = F.array_sort(lagged)
        stage2[f"_cur_{s.prefix}"] = F.when(F.size(F.col(f"_v_{s.prefix}")) >= 2, F.element_at(F.col(f"_v_{s.prefix}"), -1))
    s2 = s1.withColumns(stage2)

    # Stage 3: means (needed by the deviations).
    stage3 = {}
    for s in signals:
        for w in spec.windows:
            stage3[f"_m{w}_{s.prefix}"] = A.arr_mean(F.col(f"_w{w}_{s.prefix}"))
            stage3[f"_lm{w}_{s.prefix}"] = A.arr_mean(F.col(f"_l{w}_{s.prefix}"))
    s3 = s2.withColumns(stage3)

    # Stage 4: the contract columns.
    out = [F.col(k) for k in anchor_keys] + [F.col(c) for c in extra_names]
    for s in signals:
        p = s.prefix
        cur = F.col(f"_cur_{p}")
        ok = cur.isNotNull()
        vals = F.col(f"_v_{p}")
        cols: dict[str, Column] = {s.current_name: cur}
        for w in spec.windows:
            win = F.col(f"_w{w}_{p}")
            has = F.size(win) > 0
            cols[f"{p}_mean_{w}min"] = F.when(ok, F.when(has, F.col(f"_m{w}_{p}")).otherwise(cur))
            cols[f"{p}_median_{w}min"] = F.when(ok, F.when(has, A.arr_median(F.col(f"_ws{w}_{p}"))).otherwise(cur))
            cols[f"{p}_std_{w}min"] = F.when(ok, F.when(has, A.arr_std_pop(win, F.col(f"_m{w}_{p}"))).otherwise(F.lit(0.0)))
        for w in spec.windows:
            lag = F.col(f"_l{w}_{p}")
            has = F.size(lag) > 0
            cols[f"{p}_mean_{w}min_lag10m"] = F.when(ok, F.when(has, F.col(f"_lm{w}_{p}")).otherwise(cur))
            cols[f"{p}_median_{w}min_lag10m"] = F.when(ok, F.when(has, A.arr_median(F.col(f"_ls{w}_{p}"))).otherwise(cur))
            cols[f"{p}_std_{w}min_lag10m"] = F.when(ok, F.when(has, A.arr_std_pop(lag, F.col(f"_lm{w}_{p}"))).otherwise(F.lit(0.0)))
        cols[f"{p}_diff_1"] = F.when(ok, F.element_at(vals, -1) - F.element_at(vals, -2))
        cols[f"{p}_slope_5m"] = F.when(ok, A.arr_index_slope(F.col(f"_w{spec.slope_window}_{p}")))
        out += [c.alias(name) for name, c in cols.items()]
    return s3.select(*out)
