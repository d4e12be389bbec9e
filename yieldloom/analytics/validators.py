"""Daily validator metrics for each staking asset, derived from the node fields reported by the site."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.functions import documents
from yieldloom.functions.numbers import parse_double, parse_int
from yieldloom.functions.times import utc_day
from yieldloom.operators.latest import STAMP_COLUMNS, last_per_key
from yieldloom.sources.inputs import read_table

# Maps each yield component's output column to its source JSON field.
YIELD_SOURCE_FIELDS = {
    "staking_apy": "stakingApy",
    "mev_apy": "mevApy",
    "gas_fee_apy": "gasFeeApy",
}


def _parse_node_count(field: str) -> Column:
    """Parse ``field`` from the ``fields`` column as a non-negative 32-bit integer, or null if invalid."""
    count = parse_int(documents.text_at(F.col("fields"), f"$.{field}"))
    return F.when(count >= 0, count).alias(field)


def compute_daily_health(site_metrics: DataFrame) -> DataFrame:
    """Per asset and UTC day, compute the online node share across all polls and other metrics from the latest poll.

    Filters to rows whose ``extra`` is a JSON object, then deduplicates to the latest row per poll. ``new_slashes``
    is the change in slash count since the asset's previous day with such rows.
    """
    documents.allow_duplicate_keys(site_metrics.sparkSession)
    fields = documents.parse_with_placeholders(F.col("extra"))
    # A plain filter on is_object would be pushed down, causing every JSON string to be parsed twice.
    reports = site_metrics.filter(
        (F.col("asset") != "") & F.isnotnull("extra")
    ).withColumn(
        "fields",
        F.explode(F.filter(F.array(fields), lambda value: documents.is_object(value))),
    )
    asset = F.lower("asset").alias("asset")
    day = utc_day("created_at").alias("day")
    node_counts = reports.select(
        asset,
        day,
        "row_id",
        *STAMP_COLUMNS,
        "extra",
        *map(_parse_node_count, ("total_node", "online_node")),
    )
    polls = last_per_key(node_counts, ["asset", "day", "batch_id"], ["row_id"])

    has_node_counts = F.isnotnull("total_node") & F.isnotnull("online_node")
    online, total = (
        F.sum(F.when(has_node_counts, F.col(name)))
        for name in ("online_node", "total_node")
    )
    daily = polls.groupBy("asset", "day").agg(
        F.count("*").alias("n_polls"),
        F.try_divide(online, total).alias("online_share"),
        F.max_by("extra", F.struct(*STAMP_COLUMNS)).alias("extra"),
    )

    # The variant type does not distinguish 7 from 7.0, so also read the id as a raw string.
    raw_id = F.from_json("extra", "id string")["id"]
    is_valid_id = documents.is_text(
        F.try_variant_get("fields", "$.id", "variant")
    ) | raw_id.rlike(r"\A-?[0-9]+\z")
    rates = (
        parse_double(
            F.translate(documents.text_at(F.col("fields"), f"$.{field}"), ",%", "")
        ).alias(name)
        for name, field in YIELD_SOURCE_FIELDS.items()
    )
    metric_columns = (
        F.when(is_valid_id, raw_id).alias("node_id"),
        _parse_node_count("total_node"),
        _parse_node_count("slash_num"),
        *rates,
    )
    parsed = daily.withColumn("fields", fields).select(
        "asset", "day", "n_polls", "online_share", *metric_columns
    )
    new_slashes = F.col("slash_num") - F.lag("slash_num").over(
        Window.partitionBy("asset").orderBy("day")
    )
    non_yield_columns = [
        name for name in parsed.columns if name not in YIELD_SOURCE_FIELDS
    ]
    return parsed.select(
        *non_yield_columns, new_slashes.alias("new_slashes"), *YIELD_SOURCE_FIELDS
    )


def validator_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staking asset's daily online node share, new slashes and yields from the stored node fields."""
    return compute_daily_health(read_table(spark, data_dir, "site_metrics"))
