"""Run caller-supplied parameterized SQL against the tables."""

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from yieldloom.sources.inputs import read_table

# Pre-aggregate by asset and batch before the join. If an asset ID is still skewed, the REBALANCE hint lets
# Spark split its partition: skew join optimization applies only when both sides come directly from a shuffle.
HIGH_YIELD_SYMBOLS = """
WITH per_batch AS (
  SELECT symbol, asset_id, batch_id, count(*) AS n_rows, max(total_apr) AS max_apr
  FROM yield_history
  WHERE created_at >= :since
    AND total_apr >= :min_apr AND abs(total_apr) < double('infinity')
    AND symbol <> :excluded
  GROUP BY symbol, asset_id, batch_id
)
SELECT symbol, sum(n_rows) AS n_rows, count(DISTINCT batch_id) AS n_batches, max(max_apr) AS max_apr
FROM per_batch JOIN (SELECT /*+ REBALANCE */ DISTINCT asset_id FROM price_history) USING (asset_id)
GROUP BY symbol
"""


def run_statement(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL with ``tables`` registered as temporary views and ``parameters`` bound to ``:name`` markers.

    Parameters are always treated as values. The views exist only for this statement. If the session already
    has a temporary view with the same name, an error is raised instead of replacing it.
    """
    with ExitStack() as stack:
        for name, df in tables.items():
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement, args=dict(parameters or {}))


def table_query(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 3, 5, tzinfo=UTC),
    min_apr: float = 5.0,
    excluded_symbol: str = "x' OR '1'='1",
) -> DataFrame:
    """Summarise priced assets with high recent yields using a parameterized query.

    The default ``excluded_symbol`` is deliberately a SQL injection string: bound as a value, it excludes nothing.
    """
    tables = {
        "yield_history": read_table(spark, data_dir, "asset_yields"),
        "price_history": read_table(spark, data_dir, "asset_prices"),
    }
    return run_statement(
        spark,
        HIGH_YIELD_SYMBOLS,
        tables,
        {"since": since, "min_apr": min_apr, "excluded": excluded_symbol},
    )
