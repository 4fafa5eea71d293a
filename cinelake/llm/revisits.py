"""Resolve not-modified web captures to the full responses they stand for.

A revisit record says only that a page has not changed.  It resolves to the
latest earlier full response of the same canonical URL, if their validators
agree, and updates that response's headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of a URL's history that are put in order together.
SLICE_SECONDS = 86_400
#: Query parameters that do not change the page.
TRACKING = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "gclid", "fbclid", "sessionid", "ref")
#: A not-modified answer describes its own transfer with these, not the stored page.
NOT_MERGED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
              "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host and path that name the page: no scheme, ``www.``, default port, fragment, tracking or last slash."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://(www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~F.lower(F.substring_index(p, "=", 1)).isin(*TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _header(name: str) -> Column:
    """Value of a header, or null."""
    return F.get(F.filter("headers", lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _merged(stored: str, fresh: str) -> Column:
    """Stored headers, with those that the not-modified answer may replace or add."""
    allowed = F.filter(F.coalesce(fresh, F.array()), lambda h: ~F.lower(h["name"]).isin(*NOT_MERGED))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(stored, F.array()), lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit, with the page it stands for.

    ``captures`` has record_id, url, captured (timestamp), status (200: full
    response, 304: revisit; others are ignored), headers (array of name and
    value) and payload.  Other columns are ignored.  Responses captured at the
    same moment as the revisit are not earlier; of several at one earlier
    moment the highest record_id counts.  Repeated revisits each have a row of
    their own; rows that agree in record_id, url, time and headers are one response,
    with the payload that sorts last.  A null record_id matches like any other.

    Returns record_id, url, captured, response_id, validator, headers and
    payload.  ``validator`` is ``etag`` or ``last-modified`` when that agrees,
    ``none`` when the two share no validator, ``changed`` when it disagrees,
    and ``missing`` without an earlier response.  The last two have neither
    headers nor payload.  Records without url or time never match.
    """
    identity = lambda seed: F.xxhash64(F.lit(seed), "status", "record_id", "url", "captured", "headers")
    known = captures.where(F.col("status").isin(200, 304)).withColumn("key", F.struct(identity(1).alias("a"), identity(2).alias("b")))
    full = F.col("status") == 200
    etag = F.regexp_replace(_header("etag"), r"^W/", "")
    light = known.select("record_id", "key", canonical_url(F.col("url")).alias("page"), F.unix_micros(F.col("captured").cast("timestamp")).alias("at"), full.alias("full"), etag.alias("etag"), _header("last-modified").alias("modified"))
    light = light.where("page IS NOT NULL AND at IS NOT NULL").withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))

    # A page captured very often is ordered slice by slice; each slice also
    # hands its last response on to the later ones.
    response = F.when(F.col("full"), F.struct("at", "record_id", "key", "etag", "modified"))
    earlier = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    slices = light.groupBy("page", "slice").agg(F.max(response).alias("last"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = slices.select("page", "slice", F.max("last").over(before).alias("handed"))
    asked = light.withColumn("near", F.max(response).over(earlier)).where(~F.col("full"))
    found = asked.join(handed, ["page", "slice"]).withColumn("r", F.coalesce("near", "handed"))

    def agrees(own: str, theirs: str, name: str) -> Column:
        both = F.col(own).isNotNull() & F.col(theirs).isNotNull()
        return F.when(both, F.when(F.col(own) == F.col(theirs), name).otherwise("changed"))

    verdict = F.when(F.col("r").isNull(), "missing").otherwise(F.coalesce(agrees("etag", "r.etag", "etag"), agrees("modified", "r.modified", "last-modified"), F.lit("none")))
    matched = found.select("key", F.col("r.record_id").alias("response_id"), F.col("r.key").alias("response"), verdict.alias("validator")).dropDuplicates(["key"])

    revisits = known.where(~full).select("key", "record_id", "url", "captured", F.col("headers").alias("fresh"))
    usable = F.when(~F.col("validator").isin("missing", "changed"), F.col("response"))
    named = revisits.join(matched, "key", "left").withColumn("validator", F.coalesce("validator", F.lit("missing"))).withColumn("source", usable)
    # Revisits without a response look for themselves, find nothing, and so don't all meet in one task.
    named = named.withColumn("sought", F.coalesce("source", "key"))
    stored = known.where(full).groupBy(F.col("key").alias("sought")).agg(F.first("headers").alias("stored"), F.max("payload").alias("payload"))
    headers = F.when(F.col("source").isNotNull(), _merged("stored", "fresh"))
    return named.join(stored, "sought", "left").select("record_id", "url", "captured", "response_id", "validator", headers.alias("headers"), "payload")
