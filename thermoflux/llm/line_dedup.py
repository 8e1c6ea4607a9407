"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join on the words of each line, in DataFrame operations only. Lines of the same words are
reduced to their first occurrence. The words of the others are ordered by rarity, so that two lines above the threshold share
one of their first words in that order. Lengths, the place of the shared word and parity bitmaps rule out
nearly all pairs that meet there; the rest is verified on whole lines, and the later line of a match goes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.session import passing_tables, written
from thermoflux.sources.tables import read_table

PERCENT = 80
COUNTER_BITS = 19
PLACE = ("doc_id", "version", "line_no")
SET = ("set_a", "set_b")


def _pieces(text: Column) -> Column:
    """Words of a text between spaces, tabs and the like, as written, with empty pieces between neighbouring spaces."""
    other = ["\t", "\x0b", "\f", "\r"]
    return F.split(F.when(reduce(Column.__or__, (text.contains(x) for x in other)), F.translate(text, "".join(other), "    ")).otherwise(text), " ")


def _words(line: Column) -> Column:
    """Words of a line between white space, as written."""
    return F.array_remove(_pieces(line), "")


def _once(value: Column) -> Column:
    """``value``, computed once per row: what a generator gives is not copied into expressions further down."""
    return F.explode(F.array(value))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its place. Rows of one id but other text are told apart by a hash of the text."""
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _rarity(docs: DataFrame) -> Column:
    """How common the words of each of a fixed number of counters are, as powers of two up to 15.

    Only the order of words depends on it, which decides how many lines meet, but not which match.
    """
    words = docs.select(F.explode(_pieces(F.replace("text", F.lit("\n"), F.lit(" ")))).alias("word"))
    slots = words.groupBy(F.shiftrightunsigned(F.xxhash64("word"), 64 - COUNTER_BITS).alias("slot")).count().toArrow()
    classes = np.zeros(1 << COUNTER_BITS, np.int64)
    classes[slots["slot"].to_numpy()] = np.minimum(np.log2(slots["count"].to_numpy()), 15)
    return F.split(F.lit(",".join(map(str, classes.tolist()))), ",").cast("array<bigint>")


def _sets(docs: DataFrame, percent: int) -> DataFrame:
    """Lines with a word: place, identity and size of the word set, the halves of a bitmap of it, and its rarest words as ``prefix``."""
    classes = _rarity(docs)
    hashes = _lines(docs).select(*PLACE, _once(F.transform(_words(F.col("line")), lambda x: F.xxhash64(x))).alias("words")).where(F.size("words") > 0)
    key = lambda x: F.shiftleft(F.get(classes, F.shiftrightunsigned(x, 64 - COUNTER_BITS).cast("int")), 59).bitwiseOR(F.shiftrightunsigned(x, 5))
    keys = hashes.select(*PLACE, _once(F.sort_array(F.array_distinct(F.transform("words", key)))).alias("keys"))
    size = F.size("keys")
    mark = lambda half: F.aggregate("keys", F.lit(0).cast("long"), lambda bits, x: bits.bitwiseXOR(_bit(x, half)))
    return keys.select(*PLACE, F.xxhash64("keys").alias("set_a"), F.xxhash64(F.lit(1), "keys").alias("set_b"), size.alias("n"), mark(0).alias("mark_a"), mark(64).alias("mark_b"),
                       F.transform(F.slice("keys", 1, size - F.ceil(size * percent / 100).cast("int") + 1), lambda x: x.bitwiseAND(F.lit(2**31 - 1)).cast("int")).alias("prefix"))


def _bit(x: Column, half: int) -> Column:
    """The half of a bitmap of 128 bits, from bit 0 or 64 on, that has the one bit set that the last seven bits of ``x`` name."""
    return F.call_function("shiftleft", (x.bitwiseAND(F.lit(64)) == half).cast("long"), x.bitwiseAND(F.lit(63)).cast("int"))


def _possible(earlier: DataFrame, later: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a rare word and that nothing but a comparison can rule out.

    ``a`` occurs before ``b``; ``apart`` tells how unlike their bitmaps are. A pair comes once per rare word that it shares.
    """
    entries = lambda sets: sets.select("place", "n", "mark_a", "mark_b", F.posexplode("prefix").alias("at", "key"))
    x, y = entries(earlier).alias("x"), entries(later).alias("y")
    total = F.col("x.n") + F.col("y.n")
    long_enough = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    # Of the first word that two lines share, all that follows may be shared at most.
    enough_left = (100 + percent) * F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= percent * total
    apart = sum(F.bit_count(F.col(f"x.{mark}").bitwiseXOR(F.col(f"y.{mark}"))) for mark in ("mark_a", "mark_b"))
    # Each word that only one line has flips a bit, unless another one flips it back.
    near = (100 + percent) * apart <= (100 - percent) * total
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.place") < F.col("y.place")) & long_enough & enough_left & near)
            .select(F.col("x.place").alias("a"), F.col("y.place").alias("b"), (apart / total).alias("apart")))


def _words_of(docs: DataFrame, first: DataFrame, pairs: DataFrame) -> DataFrame:
    """All words of every set that is in a pair, read from its first line."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("place")).distinct().join(first, "place").select("place", "first.*")
    members = docs.join(asked.select("doc_id").distinct(), "doc_id", "left_semi")
    return _lines(members).join(asked, list(PLACE)).select("place", F.array_distinct(F.transform(_words(F.col("line")), lambda x: F.xxhash64(x))).alias("words"))


def _similar(words: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The later sets ``b`` of the pairs that are similar."""
    side = lambda name: words.select(F.col("place").alias(name), F.col("words").alias(f"{name}_words"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    return both.where((100 + percent) * shared >= percent * (F.size("a_words") + F.size("b_words"))).select("b").distinct()


def _later_sets(docs: DataFrame, first: DataFrame, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The sets ``b`` that are similar to one that occurs earlier.

    One similar line is enough for a line to go, so each set is compared with the likeliest earlier one, and with all
    others only if that fails. Many lines that are all alike thus cost a comparison each and not one per pair.
    """
    likely = keep(_possible(first, first, percent).groupBy("b").agg(F.min_by("a", "apart").alias("a")), "likely")
    found = keep(_similar(keep(_words_of(docs, first, likely), "likely-words"), likely, percent), "found")
    unsure = keep(first.join(likely.join(found, "b", "left_anti").select(F.col("b").alias("place")), "place", "left_semi"), "unsure")
    others = keep(_possible(first, unsure, percent).select("a", "b").distinct().join(likely, ["a", "b"], "left_anti"), "others")
    return found.unionAll(_similar(keep(_words_of(docs, first, others), "other-words"), others, percent))


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Places of lines to remove: ``doc_id``, ``version`` (a hash of the text) and ``line_no`` (from 0).

    A line goes if the words of a line before it, by doc_id and position, have a Jaccard similarity of ``percent`` or more with its
    own. Lines without a word stay, as do all lines of rows without an id. Rows of equal id stand in the order of
    their versions; those of equal text too count as one, so that the same lines go from each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    with passing_tables(docs.sparkSession, "line-dedup") as keep:
        sets = keep(_sets(docs, percent), "sets")
        details = F.struct("n", "mark_a", "mark_b", "prefix")
        first = sets.groupBy(*SET).agg(F.min(F.struct(*PLACE)).alias("first"), F.max(F.struct(*PLACE)).alias("last"), F.min(details).alias("x"))
        # Numbers in the order of the corpus stand for the sets from here on.
        first = first.orderBy("first").select(F.monotonically_increasing_id().alias("place"), *SET, "first", "last", "x.*")
        first = keep(first, "distinct")
        later = _later_sets(docs, first, percent, keep).select(F.col("b").alias("place"), F.lit(True).alias("gone"))
        marked = first.join(later, "place", "left").where("gone or first != last").select(*SET, "first", "gone")
        repeated = sets.select(*PLACE, *SET).join(marked, list(SET)).where(F.col("gone") | (F.struct(*PLACE) != F.col("first")))
        return written(repeated.select(*PLACE), "repeated-lines")


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number as ``lines_removed``.

    Every row and column stays; null texts stay null, and a text may become empty. The first of
    several like lines stays where it is.
    """
    gone = repeated_lines(docs, percent).groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("__gone"))
    gone = gone.withColumnsRenamed({"doc_id": "__id", "version": "__version"})
    joined = docs.join(gone, (F.col("doc_id").cast("long") == F.col("__id")) & (F.xxhash64("text") == F.col("__version")), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("__gone", at))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({"text": text, "lines_removed": F.coalesce(F.size("__gone"), F.lit(0))}).drop("__id", "__version", "__gone")


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus without repeated lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
