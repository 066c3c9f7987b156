"""Builders of small warehouse tables for tests."""

from datetime import date, datetime

from grantlens.sources.schemas import TABLE_SCHEMAS
from grantlens.sources.warehouse import FrameWarehouse


def T(s: str) -> datetime:
    return datetime.fromisoformat(s)


def D(s: str) -> date:
    return date.fromisoformat(s)


def frame(spark, table, rows):
    schema = TABLE_SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def warehouse(spark, **tables):
    return FrameWarehouse(spark, **{name: frame(spark, name, rows) for name, rows in tables.items()})
