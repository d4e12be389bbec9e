"""Asset registry: a CSV of asset IDs and symbols in which later records override earlier ones."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom import schemas
from yieldloom.operators.ordered import OrderedGroups, position
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed, new_scratch_path

log = logging.getLogger(__name__)

# Placeholder for an unknown symbol, used in the registry and the downstream yield table.
NO_SYMBOL = "N/A"
# Only IDs below this bound have on-chain price quotes.
PRICED_ID_BOUND = 30

CSV_SCHEMA = schemas.build_schema(ID=schemas.TEXT, Symbol=schemas.TEXT)
# Use standard quoting and disable trimming: whitespace and line breaks are part of a symbol.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def numeric_asset_id() -> Column:
    """Cast ``asset_id`` to long if it consists of 1 to 18 ASCII digits; otherwise return null."""
    return F.when(
        F.col("asset_id").rlike(r"\A[0-9]{1,18}\z"), F.col("asset_id").try_cast("long")
    )


def known_symbol() -> Column:
    """Return ``symbol``, or null if it is empty or the ``NO_SYMBOL`` placeholder."""
    return F.when(~F.col("symbol").isin("", NO_SYMBOL), F.col("symbol"))


def get_latest_symbol_per_id(registry: DataFrame) -> DataFrame:
    """Return the latest symbol for each asset ID, even if unknown, with the record count in ``n_lines``."""
    latest_symbol = F.max_by(known_symbol(), "line_no")
    return registry.groupBy("asset_id").agg(
        latest_symbol.alias("symbol"), F.count("*").alias("n_lines")
    )


def write_registry_csv(registry: DataFrame, path: str) -> None:
    """Write the registry as CSV, with file names and records ordered by ``line_no``."""
    sorted_df = (
        registry.orderBy("line_no").select("asset_id", "symbol").toDF(*CSV_SCHEMA.names)
    )
    sorted_df.write.csv(path, quoteAll=True, **CSV_OPTIONS)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of CSV files in name order, and number the records in ``line_no``.

    If the path is missing or the header does not match, log an error and return an empty DataFrame.
    """
    try:
        raw_df = spark.read.csv(
            path, CSV_SCHEMA, multiLine=True, enforceSchema=False, **CSV_OPTIONS
        )
        # Multiline CSV files are not splittable, so one task reads each file and the generated IDs follow record order.
        indexed_df = checkpointed(
            raw_df.select(
                F.col("_metadata.file_path").alias("file"),
                F.monotonically_increasing_id().alias("record"),
                F.col("ID").alias("asset_id"),
                F.col("Symbol").alias("symbol"),
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        if not any(
            error_class in str(error)
            for error_class in ("PATH_NOT_FOUND", "FAILED_READ_FILE")
        ):
            raise
        log.error("The asset registry at %s cannot be read: %s", path, error)
        return schemas.create_empty_df(spark, schemas.ASSET_REGISTRY)
    numbered = OrderedGroups.in_blocks(
        indexed_df, [], ["record"], F.col("file")
    ).with_columns(line_no=position())
    return numbered.rows.select(*schemas.ASSET_REGISTRY.names)


def build_lookup_table(
    registry: DataFrame, id_bound: int = PRICED_ID_BOUND
) -> DataFrame:
    """Return the latest symbol for each numeric asset ID, flagging IDs below the pricing bound."""
    return get_latest_symbol_per_id(
        registry.filter(numeric_asset_id().isNotNull())
    ).withColumn("below_bound", numeric_asset_id() < id_bound)


def registry_csv_load(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Export the asset registry to CSV and load it back as a lookup table with one symbol per ID."""
    csv_dir = csv_dir or new_scratch_path(spark, "registry")
    write_registry_csv(read_table(spark, data_dir, "asset_registry"), csv_dir)
    return build_lookup_table(read_registry_csv(spark, csv_dir))
