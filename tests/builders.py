"""Builders for small test inputs. All names, values and responses are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.schemas import INPUT_TABLES


def day(day_number):
    """Convert a day number to a date. Day 1 is Monday, 2024-01-01."""
    return None if day_number is None else date(2023, 12, 31) + timedelta(day_number)


def make_arrow_table(schema, rows):
    """Build an Arrow table. ``schema`` is an input table name or a DDL string; short rows are padded with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_TABLES.get(schema, schema)
    )


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def rows_of(result, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in result.select(*(columns or ["*"])).collect()),
        key=_nulls_first_key,
    )


def _nulls_first_key(row):
    return [
        (cell is not None, cell if not isinstance(cell, dict) else repr(cell))
        for cell in row
    ]


def make_series_rows(name, values, first_day=1):
    """Build one row per value on consecutive days; ``...`` skips a day."""
    return [
        (name, day(first_day + n), value)
        for n, value in enumerate(values)
        if value is not ...
    ]


def make_observation(
    snapshot, period, value, respondent="A", timezone="East", kind="D", note=None
):
    return day(snapshot), day(period), respondent, timezone, kind, value, note


def record(period, value, respondent="A", timezone="East", kind="D", **extra):
    period = str(day(period)) if isinstance(period, int) else period
    return {
        "period": period,
        "respondent": respondent,
        "timezone": timezone,
        "type": kind,
        "value": value,
        **extra,
    }


def body(*records):
    return json.dumps({"response": {"total": len(records), "data": records}})


def response(response_id, run_day, text, feed=1, hour=12, row_cap=5000, status=200):
    fetched_at = datetime.combine(day(run_day), datetime.min.time()) + timedelta(
        hours=hour
    )
    return response_id, feed, day(run_day), fetched_at, row_cap, status, text


def page(page_id, page_number, values, feed=1, hour=12, period=1):
    """Build a page attempt for the day 1 request, with a page size of two. ``values=None`` simulates a timeout."""
    text = (
        None if values is None else body(*(record(period, value) for value in values))
    )
    return (
        page_id,
        feed,
        day(1),
        day(1),
        page_number,
        2,
        response(page_id, 1, text, hour=hour)[3],
        200,
        text,
    )
