"""Reports on staking token terms, realised growth and holders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions import documents
from yieldloom.functions.markets import DAYS_PER_YEAR
from yieldloom.functions.numbers import parse_int
from yieldloom.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from yieldloom.operators.latest import RECENCY_ORDER, last_per_day, last_per_key
from yieldloom.operators.ordered import OrderedGroups, PreviousValue, RunningSum
from yieldloom.sources.inputs import read_table

TERM_COLUMNS = ("fee", "unstaking_time")


def _key_by_address(staking: DataFrame, *columns: str) -> DataFrame:
    with_address = staking.filter(F.col("contract_address") != "")
    return with_address.select(
        F.lower("contract_address").alias("contract_address"), *RECENCY_ORDER, *columns
    )


def build_terms_history(staking: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a token's fee and unstaking time."""
    terms = F.struct(*TERM_COLUMNS)
    is_new_version = ~F.col("before").eqNullSafe(terms)
    versioned = (
        OrderedGroups.by_size(
            _key_by_address(staking, *TERM_COLUMNS), ["contract_address"], RECENCY_ORDER
        )
        .with_columns(before=PreviousValue(terms))
        .with_columns(version=RunningSum(is_new_version.cast("int")))
        .rows
    )
    # Also assign each version's first row to the previous version, to supply its valid_to.
    version_offsets = F.when(
        is_new_version & (F.col("version") > 1), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    is_same_version = F.col("back") == 0
    return (
        versioned.withColumn("back", F.explode(version_offsets))
        .groupBy(
            "contract_address",
            (F.col("version") - F.col("back")).cast("int").alias("version"),
        )
        .agg(
            *(
                F.max(F.when(is_same_version, F.col(term))).alias(term)
                for term in TERM_COLUMNS
            ),
            F.min("created_at").alias("valid_from"),
            F.max(F.when(~is_same_version, F.col("created_at"))).alias("valid_to"),
            F.count_distinct(F.when(is_same_version, F.col("batch_id"))).alias(
                "n_batches"
            ),
        )
    )


def fit_growth(staking: DataFrame, min_timestamps: int = 3) -> DataFrame:
    """Fit a least-squares linear regression of log exchange ratio against time for each token."""
    valid_ratios = _key_by_address(
        staking.filter(F.col("exchange_ratio") > 0), "exchange_ratio", "apr"
    )
    points = last_per_key(
        valid_ratios, ["contract_address", "batch_id"], ["row_id"]
    ).withColumns(
        {
            "seconds": F.unix_micros("created_at") / MICROS_PER_SECOND,
            "level": F.log("exchange_ratio"),
        }
    )
    slope = F.regr_slope("level", "seconds")
    fitted = points.groupBy("contract_address").agg(
        F.count("*").alias("n_points"),
        (slope * (100 * DAYS_PER_YEAR * SECONDS_PER_DAY)).alias("realised_apr"),
        F.exp(F.avg("level") + slope * (F.max("seconds") - F.avg("seconds"))).alias(
            "fitted_ratio"
        ),
        F.avg(F.col("apr").cast("double")).alias("stated_apr"),
        F.count_distinct("created_at").alias("n_times"),
    )
    return fitted.filter(F.col("n_times") >= min_timestamps).drop("n_times")


def count_network_holders(site_metrics: DataFrame) -> DataFrame:
    """Sum holders per day and network from each asset's latest holder list that day. Malformed lists contribute nothing."""
    documents.allow_duplicate_keys(site_metrics.sparkSession)
    holder_lists = last_per_day(
        site_metrics.filter(F.col("asset") != ""),
        F.lower("asset"),
        text=F.col("holders_list"),
    )
    entries = documents.elements(
        documents.parse_with_placeholders(F.col("text")),
        kind="struct<network: variant, holders: string>",
    )
    network = F.when(
        documents.is_text(F.col("network")), F.lower(F.col("network").cast("string"))
    )
    return (
        holder_lists.select("key", "day", F.inline(entries))
        .withColumns({"network": network, "holders": parse_int(F.col("holders"))})
        .dropna(subset=["network", "holders"])
        .groupBy("day", "network")
        .agg(
            F.sum("holders").alias("holders"), F.count_distinct("key").alias("n_assets")
        )
    )


def staking_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the staking snapshots into versions of each token's terms, with validity periods."""
    return build_terms_history(read_table(spark, data_dir, "staking_assets"))


def staking_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staking token's realised yield with its advertised yield."""
    return fit_growth(read_table(spark, data_dir, "staking_assets"))


def holders_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and aggregate the stored holder lists into daily holder counts per network."""
    return count_network_holders(read_table(spark, data_dir, "site_metrics"))
