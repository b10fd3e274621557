"""Declared schemas of the input tables and a reader that applies them.

Reading with an explicit schema keeps types stable across files, lets
Parquet prune columns and push filters down, and never infers anything from
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ, nullable) for name, typ, nullable in fields])


SCHEMAS: dict[str, T.StructType] = {
    "quote_pages": _schema(("snapshot_id", L, True), ("fetched_at", TS, True), ("html", S, True)),
    "live_quotes": _schema(
        ("snapshot_id", L, True), ("row_ord", L, True), ("state", S, True), ("market", S, True),
        ("commodity", S, True), ("min_price", S, True), ("modal_price", S, True), ("max_price", S, True),
    ),
    "price_history": _schema(
        ("state", S, True), ("district", S, True), ("market_name", S, True), ("commodity", S, True),
        ("variety", S, True), ("grade", S, True), ("min_price", S, True), ("max_price", S, True),
        ("modal_price", S, True), ("price_date", S, True),
    ),
    "market_arrivals": _schema(
        ("report_id", L, True), ("state", S, True), ("market_name", S, True), ("commodity", S, True),
        ("report_date", S, True), ("arrival_tonnes", S, True),
    ),
    "commodity_aliases": _schema(("live_name", S, True), ("canonical", S, True)),
    "users": _schema(
        ("id", L, True), ("full_name", S, True), ("email", S, True), ("phone", S, True), ("user_type", S, True),
        ("state", S, True), ("district", S, True), ("farm_size", D, True), ("primary_crops", S, True),
        ("created_at", TS, True), ("last_login", TS, True), ("is_active", B, True),
    ),
    "posts": _schema(
        ("id", L, True), ("user_id", L, True), ("title", S, True), ("content", S, True), ("category", S, True),
        ("likes", L, True), ("created_at", TS, True), ("updated_at", TS, True),
    ),
    "new_posts": _schema(
        ("seq", L, True), ("submitted_at", TS, True), ("user_id", L, True), ("title", S, True),
        ("content", S, True), ("category", S, True),
    ),
    "registrations": _schema(
        ("seq", L, True), ("submitted_at", TS, True), ("full_name", S, True), ("email", S, True),
        ("phone", S, True), ("user_type", S, True), ("state", S, True), ("district", S, True),
        ("farm_size", S, True), ("crops", T.ArrayType(S, True), True),
    ),
    "site_events": _schema(
        ("event_id", L, True), ("ts", TS, True), ("user_id", L, True), ("action", S, True),
        ("post_id", L, True), ("success", B, True),
    ),
    "shipments": _schema(
        ("shipment_id", L, True), ("crop", S, True), ("origin", S, True), ("destination", S, True),
        ("quantity", S, True), ("price", S, True), ("distance", S, True), ("rate_per_km", S, True),
    ),
    "places": _schema(("place", S, True), ("hit_rank", I, True), ("lat", D, True), ("lon", D, True)),
    "routes": _schema(
        ("origin", S, True), ("destination", S, True), ("route_rank", I, True), ("distance_m", D, True),
    ),
}

# Declared constraints of the community tables: required columns may not be null.
REQUIRED = {
    "users": ("id", "full_name", "email", "phone", "user_type"),
    "posts": ("id", "user_id", "title", "content"),
}


def declared_schema(name: str) -> T.StructType:
    """The schema of ``name`` with its required columns marked non-nullable."""
    required = set(REQUIRED.get(name, ()))
    return T.StructType(
        [T.StructField(f.name, f.dataType, f.name not in required) for f in SCHEMAS[name].fields]
    )


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table file in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))

