"""Landed API responses: scan, pick the counted copy of each key, parse bodies.

A harvest lands one row per fetched page, keyed by
``(harvest_id, resource, request_id, page_no)``. Retries and double landings
repeat a key; the counted copy is the one fetched last (ties broken by the
greatest body). Everything downstream reads counted copies only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import schemas

KEY = ["harvest_id", "resource", "request_id", "page_no"]


def scan_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan landed responses with the declared envelope schema.

    ``fmt`` is ``parquet`` or ``json`` (JSON Lines, one envelope per line).
    """
    reader = spark.read.schema(schemas.RESPONSES)
    return reader.parquet(path) if fmt == "parquet" else reader.json(path)


def counted_responses(responses: DataFrame) -> DataFrame:
    """One row per response key: the counted copy, with how many copies landed.

    A single aggregation keyed by the response key; the partial aggregate keeps
    one candidate per key and task, so repeated landings shrink before the
    shuffle.
    """
    latest = F.max(F.struct("fetched_at", "body"))
    return (
        responses.filter(F.col("resource").isin(*schemas.RESOURCES))
        .groupBy(*KEY)
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("copies"))
        .select(
            *KEY,
            F.col("_latest.fetched_at").alias("fetched_at"),
            F.col("_latest.body").alias("body"),
            "copies",
        )
    )


def is_malformed(body: Column) -> Column:
    """True when the body is anything but one whole JSON object.

    Wrapped in brackets it must be a list of one, so text after the object is
    caught. Fields of an unexpected type do not matter here.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    one = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return ~F.coalesce(body.rlike(r"^\s*\{") & one, F.lit(False))


def parse_bodies(counted: DataFrame, resource: str) -> DataFrame:
    """Counted copies of one resource kind with the body parsed as ``doc``.

    Adds ``malformed``; ``doc`` is NULL for malformed bodies. The raw body is
    dropped so that later shuffles move only the parsed fields they use.
    """
    schema = schemas.BODY_SCHEMAS[resource]
    parsed = counted.filter(F.col("resource") == resource).withColumn(
        "doc",
        F.from_json("body", schema),
    )
    malformed = is_malformed(F.col("body"))
    return parsed.select(
        *[c for c in parsed.columns if c not in ("body", "doc")],
        malformed.alias("malformed"),
        F.when(~malformed, F.col("doc")).alias("doc"),
    )


def read_responses(responses: DataFrame) -> DataFrame:
    """The counted copy of every response key and the shape of its body.

    One scan and one aggregation: each body is parsed once, with its own
    kind's schema, inside a CASE on ``resource`` that evaluates only the
    matching branch.
    """
    counted = counted_responses(responses)
    docs = counted.select(
        *KEY,
        "fetched_at",
        "copies",
        is_malformed(F.col("body")).alias("_malformed"),
        *[
            F.when(F.col("resource") == r, F.from_json("body", schemas.BODY_SCHEMAS[r])).alias(f"_doc_{r}")
            for r in schemas.RESOURCES
        ],
    )
    malformed = F.lit(None).cast("boolean")
    size = F.lit(None).cast("int")
    token = F.lit(None).cast("string")
    for r in schemas.RESOURCES:
        doc = F.col(f"_doc_{r}")
        mine = F.col("resource") == r
        bad = F.col("_malformed")
        malformed = F.when(mine, bad).otherwise(malformed)
        size = F.when(mine & ~bad & doc["items"].isNotNull(), F.size(doc["items"])).otherwise(size)
        token = F.when(mine & ~bad, doc["nextPageToken"]).otherwise(token)
    return docs.select(
        *KEY,
        "fetched_at",
        "copies",
        malformed.alias("malformed"),
        size.cast("int").alias("item_count"),
        token.alias("next_page_token"),
    )
