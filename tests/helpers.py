"""Helpers for building test DataFrames and comparing results."""

import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from yieldloom import schemas
from yieldloom.sources import tables
from yieldloom.sources.inputs import table_path

START = datetime(2025, 3, 7, tzinfo=UTC)


def at(hours=0, seconds=0):
    return START + timedelta(hours=hours, seconds=seconds)


def make_df(spark, schema, records):
    """Create a DataFrame with the given schema, or that of the named input table. Omitted columns are null."""
    schema = schemas.INPUTS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def facts(spark, table, records):
    """Create a fact DataFrame. By default, row ids are sequential and ``created_at`` is ``at(batch_id)``."""
    defaults = (
        {"row_id": n, "batch_id": 1, "created_at": at(r.get("batch_id", 1))}
        for n, r in enumerate(records, 1)
    )
    return make_df(
        spark,
        table,
        (default | record for default, record in zip(defaults, records, strict=True)),
    )


def make_reply(feed, batch_id, body, **overrides):
    """Build a successful reply fetched at ``at(batch_id)``. The body is JSON-encoded unless it is a string or None."""
    body_text = body if isinstance(body, str | None) else json.dumps(body)
    defaults = {"fetched_at": at(batch_id), "request_key": "page-1", "status": 200}
    return (
        {"feed": feed, "batch_id": batch_id, "body": body_text} | defaults | overrides
    )


def replies(spark, *records, first_id=1):
    return make_df(
        spark,
        "feed_replies",
        ({"reply_id": n} | record for n, record in enumerate(records, first_id)),
    )


def to_records(table):
    return table.toArrow().to_pylist() if isinstance(table, DataFrame) else list(table)


def values(table, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        (tuple(row[name] for name in columns) for row in to_records(table)),
        key=_row_sort_key,
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


@contextmanager
def stopping_at(table, after=False):
    """Inject a failure just before or just after every commit to ``table``, and assert that it is raised."""
    original_commit = tables.commit

    def failing_commit(load):
        if after or f"/{table}/" not in load.path:
            original_commit(load)
        if f"/{table}/" in load.path:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(tables, "commit", failing_commit)
        yield


def corrupt_file(path):
    """Zero out a file so reads fail, preserving its size and timestamps so file listings are unchanged."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.INPUTS:
            connection.read_parquet(table_path(data_dir, name)).to_table(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def _row_sort_key(row):
    """Sort nulls first and compare doubles last, so rounding errors cannot affect the order of exact columns."""
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _is_close(left, right, abs_tol):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=abs_tol)
    return left == right


def assert_tables_equal(actual, expected, abs_tol=0.0):
    """Assert that two tables have the same columns and rows, ignoring row order.

    Doubles use a relative tolerance of 1e-8. ``abs_tol`` is only needed for differences prone to cancellation error.
    """
    actual, expected = to_records(actual), to_records(expected)
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_counts, expected_counts = (
        Counter(tuple(row.values()) for row in table) for table in (actual, expected)
    )
    unexpected, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for left, right in zip(unexpected, missing, strict=True):
        assert all(
            _is_close(*pair, abs_tol) for pair in zip(left, right, strict=True)
        ), f"got {left}, expected {right}"
