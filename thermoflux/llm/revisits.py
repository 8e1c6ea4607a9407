"""Not-modified revisits of a web crawl, resolved to the full response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may bring up to date (HTTP semantics, RFC 9110, section 15.4.5).
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
BUCKET_SECONDS = 86_400
NOT_MODIFIED = 304


def canonical_url(url: Column) -> Column:
    """A key for addresses of one page: host in lower case without ``www.`` and default port; no scheme,
    fragment, ``utm_`` parameters or trailing slash; other parameters sorted."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    parts = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.startswith("utm_"))
    return F.concat(host, path, F.when(F.size(parts) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(parts), "&"))).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join every not-modified record to the latest earlier full response of the same canonical URL.

    ``records`` has ``record_id`` (long), ``url``, ``captured_at``, ``status``, ``headers`` (name to value) and
    ``payload_digest``; status 304 marks revisits, 200 full responses, others are left out. Of records at one
    instant the smaller record_id counts as earlier. Returns a row per revisit: ``record_id``, ``response_id``,
    ``check`` and, where that is not ``mismatch``, the response's ``payload_digest`` and its ``headers`` with
    those that a revisit may update replaced. ``check`` names the validator that agrees (``etag``,
    ``last-modified`` or ``digest``), or is ``unchecked`` if both have none in common, ``mismatch`` if the first
    in common differs, ``missing`` without an earlier response. Revisits without URL or time are ``missing``.
    A record that is listed more than once counts once; records without an id are left out.

    The search runs per URL and day, and carries the last response of earlier days in, so that the
    records of a very common URL are spread over tasks.
    """
    header = lambda of, name: F.get(F.map_values(F.map_filter(of, lambda k, v: F.lower(k) == name)), 0)
    validators = F.struct(F.regexp_replace(header(F.col("headers"), "etag"), "^W/", "").alias("etag"),
                          header(F.col("headers"), "last-modified").alias("modified"), F.col("payload_digest").alias("digest"))
    known = records.where(F.col("status").isin(200, NOT_MODIFIED) & F.col("record_id").isNotNull()).dropDuplicates(["record_id"]).select(
        "record_id", "status", "headers", canonical_url(F.col("url")).alias("page"), F.col("captured_at").alias("at"), validators.alias("own"),
        F.floor(F.unix_timestamp("captured_at") / BUCKET_SECONDS).alias("day"))
    placed = known.where("page is not null and at is not null")
    response = F.when(F.col("status") == 200, F.struct("at", "record_id"))
    days = placed.groupBy("page", "day").agg(F.max(response).alias("latest"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "day", F.max("latest").over(before).alias("carried"))
    within = Window.partitionBy("page", "day").orderBy("at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    asked = (placed.select("page", "day", "at", "record_id", "status", F.last(response, True).over(within).alias("near"))
             .where(F.col("status") == NOT_MODIFIED).join(days, ["page", "day"])
             .select("record_id", F.coalesce("near", "carried").record_id.alias("response_id")))
    revisits = known.where(F.col("status") == NOT_MODIFIED).select("record_id", "headers", "own").join(asked, "record_id", "left")
    full = known.where(F.col("status") == 200).select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), F.col("own").alias("their"))
    both = revisits.join(full, "response_id", "left")
    check = F.when(F.col("response_id").isNull(), "missing")
    for part, name in (("etag", "etag"), ("modified", "last-modified"), ("digest", "digest")):
        mine, theirs = F.col("own")[part], F.col("their")[part]
        check = check.when(mine == theirs, name).when(mine != theirs, "mismatch")
    both = both.withColumn("check", check.otherwise("unchecked"))
    fresh = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: F.lower(k).isin(UPDATED))
    names = F.transform(F.map_keys(fresh), lambda k: F.lower(k))
    old = F.map_filter(F.coalesce("stored", F.create_map().cast("map<string,string>")), lambda k, v: ~F.array_contains(names, F.lower(k)))
    usable = ~F.col("check").isin("mismatch", "missing")
    return both.select("record_id", "response_id", "check", F.when(usable, F.col("their.digest")).alias("payload_digest"),
                       F.when(usable, F.map_concat(old, fresh)).alias("headers"))
