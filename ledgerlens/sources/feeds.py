"""Landed feed documents: exchange candles, total value locked, stablecoin
circulation and consensus-latency samples.

Each document is one row ``(source, fetched_at, body)``. Bodies are parsed
on the executors with ``from_json``; a body that is not valid JSON of the
expected shape parses to NULL, is counted per source as bad, and is never
allowed to stop the job. Where documents overlap (feeds resend whole
histories), the document fetched last wins for each key, chosen with
``max_by`` inside one aggregation rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import NS_PER_SECOND
from ..functions.json import json_elements
from ..functions.periods import DAY_NS

CANDLE_SOURCES = ("exch_alpha", "exch_beta", "exch_gamma", "exch_delta")

_ROW = "array<string>"


def _is_number(c):
    return c.try_cast("decimal(38,10)").isNotNull()


def candle_rows(feed_document: DataFrame) -> DataFrame:
    """One row per candle element: ``source, fetched_at, doc_id, open_time_ms,
    close_price`` (NULL when missing or not numeric), plus ``candles`` = the
    number of elements in the document (NULL if it did not parse)."""
    docs = feed_document.filter(F.col("source").isin(*CANDLE_SOURCES)).withColumn(
        "doc_id", F.xxhash64("source", "fetched_at", "body")
    )
    body = F.trim(F.col("body"))
    # In an object, the field is read as text first, and then like a bare array.
    whole = json_elements(F.concat(F.lit("["), body, F.lit("]")))
    outer = F.from_json(F.when((F.size(whole) == 1) & whole[0].startswith("{"), whole[0]), "data string")
    parsed = docs.select("source", "fetched_at", "doc_id", json_elements(F.coalesce(outer["data"], body)).alias("rows"))
    rows = parsed.select("source", "fetched_at", "doc_id", F.explode_outer("rows").alias("c")).withColumn(
        "c", F.from_json(F.when(F.col("c").startswith("["), F.col("c")), _ROW))
    open_ms = F.get(F.col("c"), 0)
    close = F.get(F.col("c"), 4)
    return rows.select(
        "source", "fetched_at", "doc_id",
        # Through decimal: a numeric string such as "1704067200000" or
        # "1.7E12" never loses digits the way a double would; text that is
        # not a number becomes NULL instead of failing the job.
        F.when(_is_number(open_ms), open_ms.try_cast("decimal(38,10)").try_cast("long")).alias("open_time_ms"),
        close.try_cast("decimal(20,8)").alias("close_price"),
    )


def exchange_candles(feed_document: DataFrame) -> DataFrame:
    """Candles of the four venues as one table ``(source, open_time_ms,
    close_price)``, one row per venue and open time, the close taken from
    the latest fetched document carrying that candle."""
    return latest_candles(candle_rows(feed_document))


def latest_candles(rows: DataFrame) -> DataFrame:
    """:func:`exchange_candles` from already parsed :func:`candle_rows`."""
    rows = rows.filter(F.col("open_time_ms").isNotNull() & F.col("close_price").isNotNull())
    return (
        rows.groupBy("source", "open_time_ms")
        .agg(F.max_by("close_price", F.struct("fetched_at", "doc_id")).alias("close_price"))
        .select("source", "open_time_ms", F.col("close_price").cast("decimal(20,8)"))
    )


def set_aside_candle_documents(feed_document: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The candle documents that yielded no usable candle (invalid JSON,
    another shape, empty, or no numeric candle), as they were landed.
    ``rows`` may pass already parsed :func:`candle_rows`."""
    rows = candle_rows(feed_document) if rows is None else rows
    per_doc = rows.groupBy("doc_id").agg(
        F.count_if(F.col("open_time_ms").isNotNull() & F.col("close_price").isNotNull()).alias("good"))
    bad = per_doc.filter(F.col("good") == 0).select("doc_id")
    docs = feed_document.filter(F.col("source").isin(*CANDLE_SOURCES)).withColumn(
        "doc_id", F.xxhash64("source", "fetched_at", "body"))
    return docs.join(bad, "doc_id", "left_semi").select("source", "fetched_at", "body")


def bad_candle_documents(feed_document: DataFrame) -> DataFrame:
    """Per source, the number of documents that yielded no usable candle."""
    rows = candle_rows(feed_document)
    per_doc = rows.groupBy("source", "doc_id").agg(
        F.count_if(F.col("open_time_ms").isNotNull() & F.col("close_price").isNotNull()).alias("good")
    )
    return per_doc.groupBy("source").agg(F.count_if(F.col("good") == 0).alias("bad_documents"))


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.max_by("total", F.struct("fetched_at", "doc_id")).alias("total")
    )


_SHAPES = {
    "tvl": "struct<date:string,tvl:string>",
    "stablecoins": "struct<date:string,totalCirculating:struct<peggedUSD:string>>",
}


def _array_body(shape: str):
    """Elements of bodies that are JSON arrays, each parsed as ``shape`` by
    itself; an element of another shape has no fields. Other bodies (an error
    object, truncated text) are NULL."""
    return F.transform(json_elements(F.col("body")), lambda e: F.from_json(e, shape))


def _latency_samples():
    """The samples of the first series, each as an array of two texts."""
    series = F.from_json(F.get(json_elements(F.col("body")), 0), "struct<values:string>")
    return F.transform(json_elements(series["values"]), lambda v: F.from_json(F.when(v.startswith("["), v), _ROW))


def _doc_ids(feed_document: DataFrame, source: str) -> DataFrame:
    return feed_document.filter(F.col("source") == source).withColumn(
        "doc_id", F.xxhash64("source", "fetched_at", "body")
    )


def _daily_rows(parsed: DataFrame, name: str) -> DataFrame:
    """``parsed`` has ``fetched_at, doc_id, date_s (decimal), value (decimal)``."""
    ok = parsed.filter(F.col("date_s").isNotNull() & F.col("value").isNotNull())
    rows = ok.select(
        "fetched_at", "doc_id",
        (F.floor(F.col("date_s")).cast("long") * F.lit(NS_PER_SECOND)).alias("start_ns"),
        F.round(F.col("value"), 0).cast("long").alias("total"),
    )
    latest = _latest_per_key(rows, ["start_ns"])
    return latest.select(
        F.lit(name).alias("name"), F.lit("day").alias("period"), "start_ns",
        (F.col("start_ns") + F.lit(DAY_NS)).alias("end_ns"), "total",
    )


def network_tvl_rows(feed_document: DataFrame) -> DataFrame:
    """Daily ``network_tvl`` store rows from ``[{date: s, tvl: usd}]`` bodies,
    tvl rounded to whole USD (halves away from zero)."""
    docs = _doc_ids(feed_document, "tvl")
    items = _array_body(_SHAPES["tvl"])
    el = docs.select("fetched_at", "doc_id", F.explode(items).alias("e"))
    parsed = el.select(
        "fetched_at", "doc_id",
        F.col("e.date").try_cast("decimal(38,6)").alias("date_s"),
        F.col("e.tvl").try_cast("decimal(38,6)").alias("value"),
    )
    return _daily_rows(parsed, "network_tvl")


def stablecoin_rows(feed_document: DataFrame) -> DataFrame:
    """Daily ``stablecoin_marketcap`` store rows from
    ``[{date: "s", totalCirculating: {peggedUSD: usd}}]`` bodies."""
    docs = _doc_ids(feed_document, "stablecoins")
    items = _array_body(_SHAPES["stablecoins"])
    el = docs.select("fetched_at", "doc_id", F.explode(items).alias("e"))
    parsed = el.select(
        "fetched_at", "doc_id",
        F.col("e.date").try_cast("decimal(38,6)").alias("date_s"),
        F.col("e.totalCirculating.peggedUSD").try_cast("decimal(38,6)").alias("value"),
    )
    return _daily_rows(parsed, "stablecoin_marketcap")


LATENCY_STEP_SECONDS = {"hour": 3600, "day": 86400}


def latency_rows(feed_document: DataFrame, period: str = "hour") -> DataFrame:
    """``avg_time_to_consensus`` store rows from latency documents: each
    ``[seconds, "value"]`` sample of the first series covers
    ``[floor(seconds), floor(seconds) + step)`` with total ``floor(value x 10^9)`` ns."""
    if period not in LATENCY_STEP_SECONDS:
        raise ValueError("latency samples are stored by hour or day")
    step = LATENCY_STEP_SECONDS[period]
    docs = _doc_ids(feed_document, "latency")
    el = docs.select("fetched_at", "doc_id", F.explode(_latency_samples()).alias("v"))
    parsed = el.select(
        "fetched_at", "doc_id",
        F.get(F.col("v"), 0).try_cast("decimal(38,6)").alias("sec"),
        F.get(F.col("v"), 1).try_cast("decimal(38,12)").alias("value"),
    ).filter(F.col("sec").isNotNull() & F.col("value").isNotNull())
    rows = parsed.select(
        "fetched_at", "doc_id",
        (F.floor("sec").cast("long") * F.lit(NS_PER_SECOND)).alias("start_ns"),
        F.floor(F.col("value") * F.lit(NS_PER_SECOND)).cast("long").alias("total"),
    )
    latest = _latest_per_key(rows, ["start_ns"])
    return latest.select(
        F.lit("avg_time_to_consensus").alias("name"), F.lit(period).alias("period"), "start_ns",
        (F.col("start_ns") + F.lit(step * NS_PER_SECOND)).alias("end_ns"), "total",
    )


def skipped_feed_documents(feed_document: DataFrame, source: str) -> DataFrame:
    """One row ``(source, skipped_documents, skipped_elements)``: documents
    that are not an array of the feed's shape (or hold no element), and
    elements of the others that lack a usable value."""
    docs = feed_document.filter(F.col("source") == source)
    items = _latency_samples() if source == "latency" else _array_body(_SHAPES[source])
    if source == "latency":
        good = "x -> try_cast(x[0] AS DECIMAL(38,6)) IS NOT NULL AND try_cast(x[1] AS DECIMAL(38,12)) IS NOT NULL"
    elif source == "tvl":
        good = "x -> try_cast(x.date AS DECIMAL(38,6)) IS NOT NULL AND try_cast(x.tvl AS DECIMAL(38,6)) IS NOT NULL"
    else:
        good = ("x -> try_cast(x.date AS DECIMAL(38,6)) IS NOT NULL "
                "AND try_cast(x.totalCirculating.peggedUSD AS DECIMAL(38,6)) IS NOT NULL")
    per_doc = docs.select(items.alias("items")).select(
        "items", F.expr(f"size(filter(items, {good}))").alias("good"))
    return per_doc.agg(
        F.count_if(F.col("items").isNull() | (F.size("items") <= 0)).alias("skipped_documents"),
        F.sum(F.when(F.col("items").isNotNull(), F.size("items") - F.col("good"))).cast("long")
        .alias("skipped_elements"),
    ).select(F.lit(source).alias("source"), "skipped_documents", F.coalesce("skipped_elements", F.lit(0))
             .alias("skipped_elements"))


# Reference SQL (DuckDB).
EXCHANGE_CANDLES_SQL = """
WITH d AS (
  SELECT source, fetched_at, body FROM feed_document
  WHERE source IN ('exch_alpha', 'exch_beta', 'exch_gamma', 'exch_delta') AND json_valid(body)),
c AS (
  SELECT source, fetched_at, unnest(json_extract(body, '$[*]')) AS c FROM d WHERE json_type(body) = 'ARRAY'
  UNION ALL
  SELECT source, fetched_at, unnest(json_extract(body, '$.data[*]')) FROM d
  WHERE json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
v AS (
  SELECT source, fetched_at,
         CAST(TRY_CAST(json_extract_string(c, '$[0]') AS DECIMAL(38,10)) AS BIGINT) AS open_time_ms,
         TRY_CAST(json_extract_string(c, '$[4]') AS DECIMAL(20,8)) AS close_price
  FROM c WHERE json_type(c) = 'ARRAY')
SELECT source, open_time_ms, arg_max(close_price, fetched_at) AS close_price
FROM v WHERE open_time_ms IS NOT NULL AND close_price IS NOT NULL GROUP BY 1, 2
"""
