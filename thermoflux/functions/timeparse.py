"""Time parsing for the export formats, as column expressions.

Every function returns a Column; nothing is parsed row by row in Python. Instants
are ``TimestampType`` under a UTC session; wall-clock times are ``TimestampType``
values holding the local reading (they are localized with :func:`local_to_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Heart-rate export instants: ISO date, 'T' or space, time, optional fraction,
# optional 'Z' or '+00:00'. They are already UTC.
UTC_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)?$"
# Wall-clock forms of the skin exports.
SKIN_LOCAL_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})$"
# Wall-clock form of the room-sensor exports.
ENV_LOCAL_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Any ISO wall-clock time: date, 'T' or space, HH:MM with optional :SS.
ISO_LOCAL_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def parse_utc_instant(text: Column) -> Column:
    """Trimmed ISO UTC text to an instant; other shapes or impossible values give null."""
    t = F.trim(text)
    body = F.substring_index(F.substring_index(t, "Z", 1), "+", 1)
    return F.when(t.rlike(UTC_INSTANT_RE), body.try_cast("timestamp"))


def parse_iso_local(text: Column, pattern: str = ISO_LOCAL_RE) -> Column:
    """Trimmed ISO wall-clock text (shape checked by ``pattern``) to a wall-clock value."""
    t = F.trim(text)
    body = F.regexp_replace(t, "T", " ")
    body = F.when(F.length(body) == 16, F.concat(body, F.lit(":00"))).otherwise(body)
    return F.when(t.rlike(pattern), F.try_to_timestamp(body, F.lit("yyyy-MM-dd HH:mm:ss")))


def _offset_seconds(instant: Column, zone: Column) -> Column:
    """UTC offset of ``zone`` at ``instant``, in seconds."""
    return F.unix_seconds(F.from_utc_timestamp(instant, zone)) - F.unix_seconds(instant)


def let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable and evaluate ``body(var)``.

    Keeps expression trees linear: ``body`` may use the variable many times while the
    (possibly large) bound expression appears once, so optimizer rewrites that inline
    projections (filter push-down, inferred not-null filters) cannot duplicate it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def once(value: Column) -> Column:
    """``value``, computed once per row: a filter on what a generator gives does not repeat its expression."""
    return F.explode(F.array(value))


def local_to_utc(local: Column, zone: str = "America/Chicago") -> Column:
    """Instant of a wall-clock time in ``zone``.

    Times repeated when clocks fall back take the standard (smaller) offset; times
    skipped when clocks spring forward take the daylight (larger) offset. Elsewhere
    the single valid offset applies. The offsets three hours either side of the
    wall-clock time bracket any one-hour transition.
    """
    z = F.lit(zone)

    def resolve(loc: Column) -> Column:
        micros = F.unix_micros(loc)

        def with_probe(probe: Column) -> Column:
            off_a = _offset_seconds(probe - F.expr("INTERVAL 3 HOURS"), z)
            off_b = _offset_seconds(probe + F.expr("INTERVAL 3 HOURS"), z)
            offsets = F.struct(F.least(off_a, off_b).alias("std"), F.greatest(off_a, off_b).alias("dst"))

            def pick(o: Column) -> Column:
                cand_std = F.timestamp_micros(micros - o["std"] * 1_000_000)
                cand_dst = F.timestamp_micros(micros - o["dst"] * 1_000_000)
                std_ok = F.unix_micros(F.from_utc_timestamp(cand_std, z)) == micros
                dst_ok = F.unix_micros(F.from_utc_timestamp(cand_dst, z)) == micros
                return F.when(std_ok, cand_std).when(dst_ok, cand_dst).otherwise(cand_dst)

            return let(offsets, pick)

        return F.when(loc.isNotNull(), let(F.to_utc_timestamp(loc, z), with_probe))

    return let(local, resolve)


def with_utc(df: DataFrame, local_col: str, out_col: str, zone: str = "America/Chicago") -> DataFrame:
    """Add ``out_col``: :func:`local_to_utc` of the wall-clock column ``local_col``."""
    return df.withColumn(out_col, local_to_utc(F.col(local_col), zone))


# Date shapes of the hand-written label sheets.
_US_DATE_4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_US_DATE_2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
# Time shapes: 12-hour with AM/PM (one space or none), 24-hour HH:MM[:SS].
_TIME_12 = r"^([0-9]{1,2}):([0-9]{2}) ?([AaPp][Mm])$"
_TIME_24 = r"^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$"


def _num(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def _label_date_parts(t: Column) -> list[Column]:
    """(year, month, day) of a trimmed label-sheet date text, null when no shape matches."""
    kinds = ((_US_DATE_4, (3, 1, 2), 0), (_US_DATE_2, (3, 1, 2), 2000), (_ISO_DATE, (1, 2, 3), 0))
    parts = []
    for slot in range(3):
        expr = None
        for pattern, idx, base in kinds:
            value = _num(t, pattern, idx[slot]) + (base if slot == 0 else 0)
            expr = F.when(t.rlike(pattern), value) if expr is None else expr.when(t.rlike(pattern), value)
        parts.append(expr)
    return parts


def label_local(date_text: Column, time_text: Column) -> Column:
    """Wall-clock time of a label from its date and time cells, or null.

    Dates: M/D/YYYY, MM/DD/YYYY, M/D/YY (two-digit years are 20YY) and YYYY-MM-DD.
    Times: H:MM or HH:MM with AM/PM (one space or none; 12 AM is midnight, 12 PM noon),
    HH:MM and HH:MM:SS in 24 hours; a null or empty time means midnight. Impossible
    dates or times give null.
    """
    def build(t: Column) -> Column:
        y, m, d = _label_date_parts(t)
        parts = F.struct(y.alias("y"), m.alias("m"), d.alias("d"), parse_label_time_seconds(time_text).alias("s"))

        def assemble(p: Column) -> Column:
            text_date = F.format_string("%04d-%02d-%02d", p["y"], p["m"], p["d"])
            day = F.when(p["y"].isNotNull() & p["m"].isNotNull() & p["d"].isNotNull(),
                         F.try_to_timestamp(text_date, F.lit("yyyy-MM-dd")))
            return F.when(day.isNotNull() & p["s"].isNotNull(),
                          F.timestamp_seconds(F.unix_seconds(day) + p["s"]))

        return let(parts, assemble)

    return let(F.trim(date_text), build)


def with_label_local(df: DataFrame, date_col: str, time_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: :func:`label_local` of the two text columns."""
    return df.withColumn(out_col, label_local(F.col(date_col), F.col(time_col)))


def parse_label_time_seconds(text: Column) -> Column:
    """Label-sheet time text to seconds after midnight; null or empty means midnight.

    12-hour times need hours 1..12 (12 AM is midnight, 12 PM noon); 24-hour times need
    two-digit hours 00..23. Anything else gives null.
    """
    t = F.trim(text)
    h12 = _num(t, _TIME_12, 1)
    m12 = _num(t, _TIME_12, 2)
    pm = F.upper(F.regexp_extract(t, _TIME_12, 3)) == "PM"
    ok12 = t.rlike(_TIME_12) & h12.between(1, 12) & m12.between(0, 59)
    secs12 = ((h12 % 12) + F.when(pm, 12).otherwise(0)) * 3600 + m12 * 60
    h24 = _num(t, _TIME_24, 1)
    m24 = _num(t, _TIME_24, 2)
    s24 = F.coalesce(_num(t, _TIME_24, 4), F.lit(0))
    ok24 = t.rlike(_TIME_24) & h24.between(0, 23) & m24.between(0, 59) & s24.between(0, 59)
    secs24 = h24 * 3600 + m24 * 60 + s24
    return (F.when(text.isNull() | (t == ""), F.lit(0))
            .when(ok12, secs12)
            .when(ok24, secs24))


def canonical_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' rendering of an instant (session zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
