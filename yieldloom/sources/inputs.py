"""Read input tables with their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files. A
warehouse root is also a valid data directory, so every report can run on the live tables.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from yieldloom import schemas
from yieldloom.sources.facts import FACT_TABLES, Facts
from yieldloom.sources.files import Location
from yieldloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PRICE_TABLES = ("asset_prices", "staking_assets")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: bool = True
) -> DataFrame:
    """Read a table. If it is missing and not ``required``, log a warning and return an empty DataFrame."""
    schema = schemas.INPUTS[name]
    if Location(spark, table_path(data_dir, name)).exists():
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    warehouse = Warehouse(spark, data_dir)
    if name in schemas.WAREHOUSE and warehouse.table(name).location.exists():
        return warehouse.read(name).select(*schema.names)
    if required:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    log.warning("Table %s is absent from %s and counts as empty.", name, data_dir)
    return schemas.create_empty_df(spark, schema)


def read_facts(spark: SparkSession, data_dir: str) -> Facts:
    """Read the fact tables. Price tables are optional because yields are useful without prices."""
    return Facts(
        *(
            read_table(spark, data_dir, name, required=name not in PRICE_TABLES)
            for name in FACT_TABLES
        )
    )
