"""Resolving "not modified" captures of a web archive to the response they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Its page is the latest earlier full response for the same address, if the
validators of the two agree. Headers that such an answer may update replace
those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.asof import asof_join

#: Headers that a "304 Not Modified" answer updates.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Address without scheme, default port, fragment and tracking parameters, with the host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r":(80|443)$", ""))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"^$", "/")
    query = F.array_join(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|gclid|fbclid)(=|$)")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; the first of those that repeat a name counts."""
    entries = F.coalesce(F.map_entries(headers), F.array())
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    return F.map_from_entries(F.transform(
        F.filter(entries, lambda e, i: F.array_position(names, F.lower(e["key"])) == i + 1),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def _validators_agree(revisit: Column, response: Column) -> Column:
    """Entity tags decide where both records have one, else modification dates."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")
    return F.coalesce(tag(revisit) == tag(response), revisit["last-modified"] == response["last-modified"], F.lit(False))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Full content for every revisit record.

    ``records`` has record_id, record_type ("response" or "revisit"), url,
    captured_at, status, headers (a map) and payload; more columns are ignored.
    Returns one row per revisit: record_id, url_key, captured_at, outcome,
    response_id, headers and payload. The outcome is "resolved", "changed" (the
    validators disagree or are missing) or "no response"; only resolved rows have
    a response, its payload and merged headers, while others keep their own
    headers. Only responses with status 200 count. Of responses captured at the
    same time the greatest record_id counts, and one captured together with the
    revisit is not earlier. A revisit without an address or time has no response.
    A response stored several times counts once, with the greatest of its payloads;
    a revisit stored several times gives as many rows.
    """
    rows = records.select("record_id", "record_type", canonical_url(F.col("url")).alias("url_key"), "captured_at",
                          "status", _lower_names(F.col("headers")).alias("headers"))
    revisits = rows.where("record_type = 'revisit'").select(
        "record_id", "url_key", "captured_at", F.col("headers").alias("own"),
        (F.col("captured_at") - F.expr("interval 1 microsecond")).alias("before"))
    responses = rows.where("record_type = 'response' and status = 200 and url_key is not null").select(
        "url_key", F.col("captured_at").alias("at"), F.col("record_id").alias("response_id"), F.col("headers").alias("stored"))
    # structs are ordered by the as-of join, which maps do not allow
    responses = responses.withColumn("stored", F.map_entries("stored"))
    own = revisits.withColumn("own", F.map_entries("own"))
    found = asof_join(own, responses, "url_key", "before", "at", ["response_id"], ["response_id", "stored"], "found",
                      bucket_seconds=7 * 86_400)
    own_headers, stored = F.map_from_entries("own"), F.map_from_entries("found.stored")
    agree = _validators_agree(own_headers, stored)
    updates = F.map_filter(own_headers, lambda name, _: name.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name)), updates)
    outcome = F.when(F.col("found").isNull(), "no response").when(agree, "resolved").otherwise("changed")
    resolved = found.select("record_id", "url_key", "captured_at", outcome.alias("outcome"),
                            F.when(agree, F.col("found.response_id")).alias("response_id"),
                            F.when(agree, merged).otherwise(own_headers).alias("headers"))
    payloads = records.where("record_type = 'response' and status = 200").groupBy(
        F.col("record_id").alias("response_id")).agg(F.max("payload").alias("payload"))
    return resolved.join(payloads, "response_id", "left").select(
        "record_id", "url_key", "captured_at", "outcome", "response_id", "headers", "payload")
