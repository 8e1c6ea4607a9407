"""thermoflux: Spark-native data work for wearable core-body-temperature studies.

The package turns raw device exports (heart rate, wrist skin temperature, room
sensors, hand-written core-temperature sheets, climate-chamber lab sheets and
device JSON documents) into clean per-subject time series, aligns them to sparse
labels with as-of and interval joins, derives the 84 rolling features, and
trains, fine-tunes, evaluates and applies Spark ML regressors, in batch and on
streams.

Layout:
  sources/    readers for the landed tables and device documents
  functions/  column expressions (time parsing, subjects, numbers)
  operators/  DataFrame -> DataFrame building blocks (joins, windows, cleaning)
  plans/      end-to-end jobs composed from operators, one per named query
  sinks/      writers (partitioned tables, model bundles, reports)
  streaming/  Structured Streaming versions of the ingest and scoring jobs
"""

__all__ = ["session", "spec"]
