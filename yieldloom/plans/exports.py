"""Export the yield history as nested JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions.documents import record_to_json, to_strict_json
from yieldloom.functions.times import utc_day
from yieldloom.operators.joins import apply_by_size
from yieldloom.operators.ordered import BLOCK_COLUMN, OrderedGroups
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import new_scratch_path

RECORD_FIELDS = ("batch_id", "symbol", "total_apr", "tvl_usd", "created_at")
DAILY_DOCUMENT_SCHEMA = """
    asset_id STRING, day DATE,
    records ARRAY<STRUCT<batch_id: BIGINT, symbol: STRING, total_apr: DOUBLE, tvl_usd: DOUBLE, created_at: STRING>>
"""


def write_daily_documents(yields: DataFrame, path: str) -> None:
    """Write one line of strict JSON per asset and day, with that day's records in insertion order.

    Each document is a single value, so it must fit in one task's memory. Records for skewed assets are
    first sorted and concatenated by range, so the final task only concatenates the partial results.
    """
    record_json = record_to_json(yields.schema, {name: name for name in RECORD_FIELDS})
    header_json = to_strict_json(
        F.struct("asset_id", utc_day("created_at").alias("day"))
    )

    def concat_records(df: DataFrame, *keys: str) -> DataFrame:
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("row_id", "text")))["text"], ","
        )
        return df.groupBy("head", *keys).agg(
            F.min("row_id").alias("row_id"), concatenated.alias("text")
        )

    def concat_records_by_range(df: DataFrame) -> DataFrame:
        return concat_records(
            concat_records(
                OrderedGroups.in_ranges(df, ["head"], ["row_id"]).blocked, BLOCK_COLUMN
            )
        )

    serialized_df = yields.select(
        header_json.alias("head"), "row_id", record_json.alias("text")
    )
    documents_df = apply_by_size(
        serialized_df, ["head"], concat_records, concat_records_by_range
    )
    header_prefix = F.left("head", F.length("head") - 1)
    documents_df.select(
        F.concat(header_prefix, F.lit(',"records":['), "text", F.lit("]}"))
    ).write.text(path)


def read_daily_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents as both raw JSON (``document``) and typed columns."""
    lines = spark.read.text(path).toDF("document")
    parsed = F.from_json("document", DAILY_DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    return lines.withColumn("parsed", parsed).select("document", "parsed.*")


def asset_day_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the yield history as one JSON document per asset and day, then read back and summarise the output."""
    output_dir = output_dir or new_scratch_path(spark, "documents")
    write_daily_documents(read_table(spark, data_dir, "asset_yields"), output_dir)
    last_record = F.element_at("records", -1)
    return read_daily_documents(spark, output_dir).select(
        "asset_id",
        "day",
        "document",
        F.size("records").cast("long").alias("n_records"),
        F.size(F.filter("records.total_apr", lambda apr: apr.isNull()))
        .cast("long")
        .alias("n_null_apr"),
        F.element_at("records", 1)["batch_id"].alias("first_batch_id"),
        last_record["total_apr"].alias("last_total_apr"),
        last_record["created_at"].alias("last_created_at"),
    )
