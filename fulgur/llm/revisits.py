"""Resolving "not modified" captures of a web archive to the responses they stand for.

A revisit record says that a page had not changed and holds no body. It belongs to the latest earlier
full response of the same canonical address, provided that the validators agree. The as-of join runs
in two steps so that a hot address is spread over many tasks: the last response of every address and
day is carried forward over the days, and only captures of the same day are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a "not modified" answer that replace the stored ones.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """Address without scheme, default port, fragment and final slash, its host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The revisits of ``records``, each with the response it stands for.

    ``records`` has ``record_id, kind`` ("response" or "revisit"), ``url, fetched, headers`` (a map with
    lower-case names) and ``body``. Returns one row per revisit row: ``record_id, url, fetched,
    response_id, outcome, headers, body``. ``outcome`` is "resolved", "changed" (the entity tags, or
    else the modification dates, differ) or "missing" (no earlier response); only resolved revisits
    have a body and the response's headers, updated by the permitted ones of the revisit. Responses of
    the same instant don't count as earlier; of several at one time the largest id is taken. Rows
    without address or time are "missing", and a repeated response counts once.
    """
    tag, modified = F.element_at("headers", "etag"), F.element_at("headers", "last-modified")
    known = F.col("url").isNotNull() & F.col("fetched").isNotNull()
    index = records.select(
        "record_id", "kind", canonical_url(F.col("url")).alias("page"), "fetched", F.to_date("fetched").alias("day"), known.alias("known"),
        F.struct(F.unix_micros(F.col("fetched").cast("timestamp")).alias("at"), F.col("record_id").alias("id"), tag.alias("tag"), modified.alias("modified")).alias("capture"),
    )
    full = F.when(F.col("known") & (F.col("kind") == "response"), F.col("capture"))
    days = index.filter("known").groupBy("page", "day").agg(F.max(full).alias("last"))
    earlier_days = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col("page").alias("p"), F.col("day").alias("d"), F.max("last").over(earlier_days).alias("carried"))
    same_day = Window.partitionBy("page", "day").orderBy("capture.at").rangeBetween(Window.unboundedPreceding, -1)
    placed = index.withColumn("latest", F.max(full).over(same_day)).filter("kind = 'revisit'")
    found = placed.join(carried, (F.col("page") == F.col("p")) & (F.col("day") == F.col("d")), "left")
    source = F.when(F.col("known"), F.coalesce("latest", "carried"))
    differs = F.coalesce(F.col("source.tag") != F.col("capture.tag"), F.col("source.modified") != F.col("capture.modified"), F.lit(False))
    outcome = F.when(F.col("source").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    matched = found.withColumn("source", source).select(
        F.col("record_id").alias("revisit"), F.col("source.id").alias("response_id"), outcome.alias("outcome")
    ).dropDuplicates(["revisit"])
    stored = records.filter("kind = 'response'").select(
        F.col("record_id").alias("stored_id"), F.col("headers").alias("stored"), "body"
    ).dropDuplicates(["stored_id"])
    revisits = records.filter("kind = 'revisit'").select("record_id", "url", "fetched", F.col("headers").alias("own"))
    wanted = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    joined = revisits.join(matched, F.col("record_id").eqNullSafe(F.col("revisit")), "left").withColumn("wanted", wanted)
    joined = joined.join(stored, F.col("wanted") == F.col("stored_id"), "left")
    fresh = F.map_filter(F.coalesce("own", F.create_map().cast("map<string,string>")), lambda k, _: k.isin(*PERMITTED))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(fresh, k))
    return joined.select("record_id", "url", "fetched", "response_id", "outcome", F.map_concat(kept, fresh).alias("headers"), "body")
