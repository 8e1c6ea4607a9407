"""The feature contract and the knobs that generate it.

Four signals, each contributing 21 columns in a fixed order: the current value;
mean / median / std over the 5, 20 and 35 minute windows (window is the outer
loop); the same nine with suffix ``_lag10m``; ``_diff_1``; ``_slope_5m``.
``user_id`` and ``timestamp`` follow the 84 features.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Signal:
    column: str        # column name in the clean tables
    current_name: str  # name of the current-value feature
    prefix: str        # prefix of the derived features
    min_samples: int   # non-null readings the sufficiency gate requires
    source: str        # "wearable" or "environment"


# The four model inputs, in contract order, with the gate minimums.
SIGNALS: tuple[Signal, ...] = (
    Signal("skin_temperature", "temperature", "temp", 5, "wearable"),
    Signal("heart_rate", "bpm", "bpm", 30, "wearable"),
    Signal("ambient_temp", "env_Temperature_Celsius", "temp_env", 5, "environment"),
    Signal("humidity", "Relative_Humidity", "humidity_env", 5, "environment"),
)

# Order in which gate shortfalls are reported.
GATE_ORDER = ("heart_rate", "skin_temperature", "ambient_temp", "humidity")


@dataclass(frozen=True)
class FeatureSpec:
    """Parameters of the rolling-feature table.

    windows:          rolling window sizes (minutes, or rows in the ``rows`` dialect)
    bucket_minutes:   size of the clock buckets behind the ``_lag10m`` statistics
    lag_stride:       stride of the subsampled history in the ``rows`` dialect
    slope_window:     size of the slope window
    lookback_minutes: history handed to the feature computation at each anchor
    dialect:          ``time`` (study data), ``rows`` (lab pre-training), ``shifted`` (notebook)
    """

    windows: tuple[int, ...] = (5, 20, 35)
    bucket_minutes: int = 10
    lag_stride: int = 10
    slope_window: int = 5
    lookback_minutes: int = 60
    dialect: str = "time"
    signals: tuple[Signal, ...] = field(default=SIGNALS)

    def signal_columns(self, sig: Signal) -> list[str]:
        cols = [sig.current_name]
        for w in self.windows:
            cols += [f"{sig.prefix}_{s}_{w}min" for s in ("mean", "median", "std")]
        for w in self.windows:
            cols += [f"{sig.prefix}_{s}_{w}min_lag10m" for s in ("mean", "median", "std")]
        cols += [f"{sig.prefix}_diff_1", f"{sig.prefix}_slope_5m"]
        return cols

    @property
    def feature_columns(self) -> list[str]:
        out: list[str] = []
        for sig in self.signals:
            out += self.signal_columns(sig)
        return out

    @property
    def columns(self) -> list[str]:
        return self.feature_columns + ["user_id", "timestamp"]


DEFAULT_SPEC = FeatureSpec()
FEATURES: list[str] = DEFAULT_SPEC.feature_columns

# Study-data defaults: as-of tolerance, window searched around each label.
ASOF_TOLERANCE_MINUTES = 15
SEARCH_WINDOW_MINUTES = 10
SEARCH_TOLERANCE_MINUTES = 15
LABEL_LOOKBACK_MINUTES = 60

# Local zone of the skin, environment and label exports.
EXPORT_ZONE = "America/Chicago"
