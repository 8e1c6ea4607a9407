"""Raw export CSV files: tolerant scan, header resolution, and the landed-table shape.

Export files arrive as CSV of unknown encoding and separator, with headers that vary
between devices and app versions. Each file is read once as bytes (``binaryFile``), then
split into lines and cells with column expressions, so the work stays in the JVM and
one task handles one file. The read of a file is chosen in this order:

1. UTF-8, comma separated;
2. Latin-1, comma separated;
3. UTF-8, tab separated;

each accepted when it decodes, its header has more than one column and no data line has
more cells than the header. As a last resort the file is read as UTF-8 with commas,
skipping the lines with too many cells. Files that fit none are reported with a null
method and give no lines.

Cells: a quoted cell loses its quotes (doubled quotes become one); an unquoted empty
cell is missing (null), a quoted empty cell is the empty text. Blank lines are skipped;
``row_no`` is the 1-based position of a data line among the file's non-blank lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.functions import subjects
from thermoflux.functions.timeparse import once
from thermoflux.session import materialize

# Read attempts in order: (method name, charset, separator).
ATTEMPTS = (
    ("utf8_comma", "UTF-8", ","),
    ("latin1_comma", "ISO-8859-1", ","),
    ("utf8_tab", "UTF-8", "\t"),
)
LAST_RESORT = ("utf8_comma_skip_bad_lines", "UTF-8", ",")

# A separator outside double quotes (an even number of quotes follows it). Nothing is given back once matched,
# so that a line may hold any number of quotes.
_OUTSIDE_QUOTES = r'(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def _cells(line: Column, sep: str) -> Column:
    """Raw cells of one CSV line (quotes still on)."""
    return F.when(line.contains('"'), F.split(line, sep + _OUTSIDE_QUOTES, -1)).otherwise(F.split(line, sep, -1))


def _clean_cells(line: Column, sep: str) -> Column:
    return F.transform(_cells(line, sep), lambda c: _unquote_lambda(c))


def _unquote_lambda(c: Column) -> Column:
    quoted = c.rlike(r'^".*"$') & (F.length(c) >= 2)
    inner = F.regexp_replace(F.substring(c, 2, 1 << 30), r'"$', "")
    return (F.when(quoted, F.regexp_replace(inner, '""', '"'))
            .when(c == "", F.lit(None).cast("string"))
            .otherwise(c))


def _lines(content: Column, charset: str) -> Column:
    """Non-blank lines of the decoded file (line ends \\n or \\r\\n), without a byte-order mark.

    Bytes that are not valid UTF-8 decode to null rather than failing the task, so the
    UTF-8 attempts simply do not fit such a file.
    """
    if charset == "UTF-8":
        content = F.when(F.is_valid_utf8(content), content)
    text = F.regexp_replace(F.decode(content, charset), "^\ufeff", "")
    return F.filter(F.split(text, r"\r?\n", -1), lambda ln: F.length(ln) > 0)


def _fits(content: Column, charset: str, sep: str) -> Column:
    """The attempt decodes, the header has more than one column and no line has more cells."""
    lines = _lines(content, charset)
    n_header = F.size(_cells(F.get(lines, 0), sep))
    widest = F.array_max(F.transform(F.slice(lines, 2, 1 << 30), lambda ln: F.size(_cells(ln, sep))))
    decodes = F.lit(True) if charset != "UTF-8" else F.is_valid_utf8(content)
    return decodes & (F.size(lines) > 0) & (n_header > 1) & (F.coalesce(widest, F.lit(0)) <= n_header)


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV file under ``root`` with its read method, charset, separator and content.

    ``source_file`` is the path relative to ``root``; ``landed_at`` the file's
    modification time. A file no attempt fits has a null method.
    """
    base = _qualified(spark, root)
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.[cC][sS][vV]").load(root))
    return with_read_choice(raw.select(
        F.expr(f"substring(path, {len(base) + 2})").alias("source_file"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length").alias("n_bytes"), "content"))


def with_read_choice(files: DataFrame) -> DataFrame:
    """``files`` (with the bytes of each file as ``content``) and the read that fits each one."""
    content = F.col("content")
    method = None
    for name, charset, sep in ATTEMPTS:
        cond = _fits(content, charset, sep)
        method = F.when(cond, F.lit(name)) if method is None else method.when(cond, F.lit(name))
    method = method.when(F.is_valid_utf8(content), F.lit(LAST_RESORT[0])).otherwise(F.lit(None).cast("string"))
    files = files.withColumn("method", once(method))
    by_method = {n: (c, s) for n, c, s in ATTEMPTS + (LAST_RESORT,)}

    def pick(field: int) -> Column:
        expr = None
        for name, spec in by_method.items():
            value = F.lit(spec[field])
            expr = F.when(F.col("method") == name, value) if expr is None else expr.when(F.col("method") == name, value)
        return expr

    return files.withColumn("charset", pick(0)).withColumn("separator", pick(1))


def file_tables(files: DataFrame, keep_unread: bool = False) -> DataFrame:
    """(file columns, header cells, data lines) for the chosen read of every readable file.

    ``keep_unread`` keeps the files that no read fits, with a null header.

    One projection over the single file scan: the decode and split of the chosen read are
    picked per row, so each file is read and decoded once.
    """
    charset, sep = F.col("charset"), F.col("separator")
    lines = F.when(charset == "UTF-8", _lines(F.col("content"), "UTF-8")) \
        .when(charset.isNotNull(), _lines(F.col("content"), "ISO-8859-1"))
    staged = (files if keep_unread else files.where(F.col("method").isNotNull())).withColumn("_lines", lines)
    head = F.get(F.col("_lines"), 0)
    body = F.slice(F.col("_lines"), 2, 1 << 30)
    header = F.when(sep == "\t", _clean_cells(head, "\t")).otherwise(_clean_cells(head, ","))
    rows = F.when(sep == "\t", F.transform(body, lambda ln: _clean_cells(ln, "\t"))) \
        .otherwise(F.transform(body, lambda ln: _clean_cells(ln, ",")))
    return staged.select("source_file", "landed_at", "method", "charset", "separator",
                         header.alias("header"), rows.alias("rows"))


def scan_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every readable export CSV under ``root``, as cells.

    Columns: source_file, landed_at, method, charset, separator, header (cells of the
    header line), row_no, cells. Lines the last resort skips (more cells than the
    header) keep their row number and are left out.
    """
    per_file = file_tables(export_files(spark, root))
    lines = per_file.select("source_file", "landed_at", "method", "charset", "separator", "header",
                            F.posexplode("rows").alias("pos", "cells"))
    kept = lines.where(F.size("cells") <= F.size("header"))
    return kept.select("source_file", "landed_at", "method", "charset", "separator", "header",
                       (F.col("pos") + 1).cast("long").alias("row_no"), "cells")


def scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: the read chosen, the header, and how many lines were read or skipped."""
    per_file = file_tables(export_files(spark, root))
    n_header = F.size("header")
    return per_file.select(
        "source_file", "landed_at", "method", "charset", "separator", "header",
        F.size("rows").cast("long").alias("n_lines"),
        F.size(F.filter("rows", lambda r: F.size(r) > n_header)).cast("long").alias("n_skipped"))


# ---------------------------------------------------------------- headers
# Compatibility forms that change how a header reads to the rules below: the fullwidth
# ASCII block U+FF01..U+FF5E folds to U+0021..U+007E (as NFKC folds it), and the
# no-break and ideographic spaces become plain spaces.
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_ASCII = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))


def compat_fold(text: Column) -> Column:
    """Fold fullwidth ASCII and wide spaces of a header text to plain ASCII."""
    return F.translate(text, _FULLWIDTH + "\u00a0\u3000", _ASCII + "  ")


# Header rules per signal, as the export processors apply them to normalised header
# texts. Each role: (test, words, which match wins). Tests: "contains" any word,
# "starts_or_equals" (starts with the first word or equals one of the others),
# "equals" one of the words, "contains_not" (contains the first word but not the second).
HEADER_RULES = {
    "heart_rate": {
        "time": ("contains", ("timestamp", "time"), "first"),
        "heart_rate": ("contains", ("beat", "bpm", "heart"), "first"),
    },
    "skin_temperature": {
        "time": ("contains", ("recorded", "timestamp", "time"), "first"),
        "temperature": ("contains", ("temp",), "first"),
    },
    "environment": {
        "time": ("starts_or_equals", ("timestamp", "time", "datetime"), "first"),
        "temperature": ("contains_not", ("temperature", "pm"), "first"),
        "humidity": ("contains", ("humid",), "first"),
    },
    "cbt": {
        "date": ("equals", ("date",), "last"),
        "time": ("equals", ("time",), "last"),
        "cbt": ("contains", ("cbt", "core", "body"), "last"),
    },
}
# Roles a file must resolve; for the room sensor one of the two measures is enough.
REQUIRED = {
    "heart_rate": (("time",), ("heart_rate",)),
    "skin_temperature": (("time",), ("temperature",)),
    "environment": (("time",), ("temperature", "humidity")),
    "cbt": (("date",), ("time",), ("cbt",)),
}


def normalised_header(header: Column, signal: Column) -> Column:
    """Header texts as each signal's rules read them.

    Room-sensor headers: compatibility forms folded (:func:`compat_fold`), lower case,
    trimmed. Label sheets: lower case, trimmed, trailing colons removed. Others: lower
    case, trimmed.
    """
    folded = F.transform(header, lambda h: F.trim(F.lower(compat_fold(h))))
    plain = F.transform(header, lambda h: F.trim(F.lower(h)))
    colon = F.transform(plain, lambda h: F.regexp_replace(h, ":+$", ""))
    return (F.when(signal == "environment", folded)
            .when(signal == "cbt", colon)
            .otherwise(plain))


def _test(kind: str, words: tuple[str, ...], h: Column) -> Column:
    if kind == "contains":
        cond = None
        for w in words:
            c = F.instr(h, w) > 0
            cond = c if cond is None else cond | c
        return cond
    if kind == "starts_or_equals":
        return h.startswith(words[0]) | h.isin(*words[1:])
    if kind == "equals":
        return h.isin(*words)
    if kind == "contains_not":
        return (F.instr(h, words[0]) > 0) & (F.instr(h, words[1]) == 0)
    raise ValueError(kind)


def _position(norm: Column, kind: str, words: tuple[str, ...], which: str) -> Column:
    """1-based position of the first (or last) header passing the test, or null."""
    hits = F.filter(F.sequence(F.lit(1), F.greatest(F.size(norm), F.lit(1))),
                    lambda i: F.coalesce(_test(kind, words, F.get(norm, i - 1)), F.lit(False)))
    return F.get(hits, 0) if which == "first" else F.get(hits, F.size(hits) - 1)


def resolve_headers(files: DataFrame) -> DataFrame:
    """Map each file's header to the signal's columns.

    ``files`` holds source_file and header (as :func:`scan_report` gives them). The
    signal comes from the file's folder. Output per file: signal, header, the 1-based
    cell position of every role (``positions``, roles not found left out), the
    required roles it lacks (``missing``) and ``ok``. Files without a known signal
    are not ok and lack every role.

    The result (one row per file) is written once to the shared checkpoint folder:
    filters on ``ok`` or ``signal`` downstream would otherwise be pushed through the
    header rules and inline them into every predicate and join of the caller's plan.
    """
    signal = subjects.route_signal(F.col("source_file"))
    base = files.select("source_file", "header", signal.alias("signal"))
    norm = normalised_header(F.col("header"), F.col("signal"))
    positions = None
    missing = None
    for sig, rules in HEADER_RULES.items():
        entries = []
        for role, (kind, words, which) in rules.items():
            entries.append(F.struct(F.lit(role).alias("role"), _position(F.col("_norm"), kind, words, which).alias("pos")))
        found = F.filter(F.array(*entries), lambda e: e["pos"].isNotNull())
        pmap = F.map_from_entries(found)
        lacks = []
        for group in REQUIRED[sig]:
            have = None
            for role in group:
                c = F.map_contains_key(pmap, role)
                have = c if have is None else have | c
            lacks.append(F.when(~have, F.lit("|".join(group))))
        miss = F.filter(F.array(*lacks), lambda x: x.isNotNull())
        positions = (F.when(F.col("signal") == sig, pmap) if positions is None
                     else positions.when(F.col("signal") == sig, pmap))
        missing = (F.when(F.col("signal") == sig, miss) if missing is None
                   else missing.when(F.col("signal") == sig, miss))
    out = base.withColumn("_norm", norm).select(
        "source_file", "signal", "header",
        positions.otherwise(F.create_map().cast("map<string,int>")).alias("positions"),
        missing.otherwise(F.array(F.lit("signal"))).alias("missing"))
    return materialize(out.withColumn("ok", F.size("missing") == 0))


# ------------------------------------------------------- landed-table shape
# Cell text columns of the landed tables, by signal and role.
LANDED_COLUMNS = {
    "heart_rate": (("time_text", "time"), ("bpm_text", "heart_rate")),
    "skin_temperature": (("recorded_text", "time"), ("temperature_text", "temperature")),
    "environment": (("time_text", "time"), ("pm25_text", "pm25"), ("temp_text", "temperature"),
                    ("humidity_text", "humidity")),
    "cbt": (("date_text", "date"), ("time_text", "time"), ("cbt_text", "cbt")),
}


def _pm25_position(header: Column) -> Column:
    """The room sensor's PM2.5 column: first header containing 'pm'."""
    norm = F.transform(header, lambda h: F.trim(F.lower(compat_fold(h))))
    hits = F.filter(F.sequence(F.lit(1), F.greatest(F.size(norm), F.lit(1))),
                    lambda i: F.coalesce(F.instr(F.get(norm, i - 1), "pm") > 0, F.lit(False)))
    return F.get(hits, 0)


def landed_lines(lines: DataFrame, resolved: DataFrame, signal: str) -> DataFrame:
    """Export lines of one signal in the shape of the landed tables.

    Joins every line to its file's resolution (files that are not ok give nothing)
    and picks the cells by position; a role the file lacks gives a null cell.
    """
    files = resolved.where((F.col("signal") == signal) & F.col("ok")).select("source_file", "positions")
    joined = lines.join(files, "source_file")
    if signal == "environment":
        joined = joined.withColumn("positions", F.map_concat(
            "positions", F.map_from_arrays(F.array(F.lit("pm25")), F.array(_pm25_position(F.col("header"))))))
    cols = [F.get(F.col("cells"), F.try_element_at(F.col("positions"), F.lit(role)) - 1).alias(name)
            for name, role in LANDED_COLUMNS[signal]]
    return joined.select("source_file", "row_no", *cols, "landed_at")
