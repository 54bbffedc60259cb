"""Resolving not-modified captures of web archives.

A crawler that asks for a page again may get "304 Not Modified": headers, but no
body. Such a capture stands for the latest earlier full response of the same URL.
This module finds that response, checks that both carry the same validator, and
gives the capture the stored body with the headers brought up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 that describe the body or the connection; the stored ones stay.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port or fragment, parameters in order, ``/`` for no path."""
    parts = r"(?s)\A([^:/?#]+)://([^/?#]*)([^?#]*)(?:[?]([^#]*))?.*\z"
    scheme, host, path, query = (F.regexp_extract(url, parts, i) for i in (1, 2, 3, 4))
    scheme, host = F.lower(scheme), F.lower(host)
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host)
    ordered = F.array_join(F.sort_array(F.split(query, "&")), "&")
    joined = F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path),
                      F.when(ordered != "", F.concat(F.lit("?"), ordered)).otherwise(""))
    return F.when(scheme != "", joined).otherwise(url)


def _header(name: str) -> Column:
    """The value of a header; NULL if it is missing."""
    return F.get(F.filter("headers", lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per 304 capture: ``record_id, url, refers_to, outcome, headers, body``.

    ``captures`` has ``record_id`` (unique), ``url, captured_at, status, headers``
    (array of ``name, value``) and ``body``; full responses have status 200. The
    ``outcome`` is ``resolved``, ``changed`` if both captures have an ETag (or else a
    Last-Modified) and these differ, or ``no_original`` if no full response is earlier;
    only resolved rows have a body. Captures without URL or time find no original.
    Responses of one instant are taken in order of record_id. Other columns are ignored;
    an empty table gives no rows.
    """
    etag = F.regexp_replace(_header("etag"), r"^W/", "")
    seen = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "status",
        F.date_trunc("hour", "captured_at").alias("hour"), etag.alias("etag"), _header("last-modified").alias("modified"),
    ).filter("status IN (200, 304)")
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "etag", "modified"))
    # An often-captured URL is split by hour; the last response before an hour is carried into it.
    within = Window.partitionBy("page", "hour").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = seen.filter("page IS NOT NULL AND captured_at IS NOT NULL")
    hours = known.groupBy("page", "hour").agg(F.max(full).alias("last")).select(
        "page", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = known.withColumn("original", F.last(full, ignorenulls=True).over(within)).filter("status = 304").join(
        hours, ["page", "hour"]).withColumn("original", F.coalesce("original", "before"))
    other = F.coalesce(F.col("etag") != F.col("original.etag"), F.col("modified") != F.col("original.modified"), F.lit(False))
    matched = found.select(
        "record_id", F.col("original.record_id").alias("refers_to"),
        F.when(F.col("original").isNull(), "no_original").when(other, "changed").otherwise("resolved").alias("outcome"))

    revisits = captures.filter("status = 304").select("record_id", "url", "headers").join(matched, "record_id", "left")
    stored = captures.filter("status = 200").select(
        F.col("record_id").alias("stored_id"), F.col("headers").alias("stored_headers"), "body")
    resolved = revisits.join(stored, (F.col("refers_to") == F.col("stored_id")) & (F.col("outcome") == "resolved"), "left")
    new = F.filter("headers", lambda h: ~F.lower(h["name"]).isin(*KEPT_HEADERS))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("stored_headers", lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)
    return resolved.select(
        "record_id", "url", "refers_to", F.coalesce("outcome", F.lit("no_original")).alias("outcome"),
        F.coalesce(merged, "headers").alias("headers"), "body")
