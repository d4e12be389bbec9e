"""Schemas for every table that the jobs read or write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
SITE_TOTAL = DecimalType(20, 3)
AMOUNT = DecimalType(20, 6)
HIGH_PRECISION_AMOUNT = DecimalType(38, 18)
INTEGER_AMOUNT = DecimalType(38, 0)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    source_exprs = dict.fromkeys(schema.names, "NULL") | {
        name: f"`{name}`" for name in df.columns
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from the query plan."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _build_fact_schema(**columns: DataType) -> StructType:
    """Build a fact table schema: ``row_id`` (insertion order), ``batch_id`` (poll), ``columns``, then insert time."""
    return build_schema(row_id=LONG, batch_id=LONG, **columns, created_at=TIMESTAMP)


FEED_REPLIES = build_schema(
    reply_id=LONG,
    feed=TEXT,
    batch_id=LONG,
    fetched_at=TIMESTAMP,
    request_key=TEXT,
    status=INT,
    body=TEXT,
)
ASSET_REGISTRY = build_schema(line_no=LONG, asset_id=TEXT, symbol=TEXT)
SWAP_QUOTES = build_schema(
    quote_id=LONG,
    batch_id=LONG,
    quoted_at=TIMESTAMP,
    asset_id=TEXT,
    amount_out=TEXT,
    failure=TEXT,
)
POOL_POSITIONS = build_schema(
    position_id=LONG,
    batch_id=LONG,
    fetched_at=TIMESTAMP,
    pool_id=TEXT,
    tick_lower=INT,
    tick_upper=INT,
    liquidity=TEXT,
    pool_tick=INT,
    sqrt_price=TEXT,
    token0=build_schema(symbol=TEXT, decimals=INT),
    token1=build_schema(symbol=TEXT, decimals=INT),
)
POOL_HOURS = build_schema(
    record_id=LONG,
    pool_id=TEXT,
    period_start=TIMESTAMP,
    volume_usd=DOUBLE,
    fees_usd=DOUBLE,
    received_at=TIMESTAMP,
)

SITE_METRICS = _build_fact_schema(
    asset=TEXT,
    scalar_value=SITE_TOTAL,
    tvl=AMOUNT,
    tvm=AMOUNT,
    holders=INT,
    apy=AMOUNT,
    apy_base=AMOUNT,
    apy_reward=AMOUNT,
    total_issuance=AMOUNT,
    holders_list=TEXT,
    extra=TEXT,
)
STAKING_ASSETS = _build_fact_schema(
    contract_address=TEXT,
    symbol=TEXT,
    slug=TEXT,
    base_slug=TEXT,
    unstaking_time=INT,
    users=INT,
    apr=AMOUNT,
    fee=AMOUNT,
    price=AMOUNT,
    exchange_ratio=AMOUNT,
    supply=AMOUNT,
)
ASSET_YIELDS = _build_fact_schema(
    asset_id=TEXT,
    symbol=TEXT,
    farm_apr=DOUBLE,
    pool_apr=DOUBLE,
    total_apr=DOUBLE,
    tvl_usd=DOUBLE,
    volume_usd=DOUBLE,
    fetched_text=TEXT,
)
YIELD_MEASURES = ("farm_apr", "pool_apr", "total_apr", "tvl_usd", "volume_usd")
ASSET_PRICES = _build_fact_schema(asset_id=TEXT, symbol=TEXT, price_usdt=DOUBLE)
POOL_METRICS = _build_fact_schema(
    pool_id=TEXT,
    token0_id=TEXT,
    symbol=TEXT,
    token0_name=TEXT,
    token0_decimals=INT,
    token1_id=TEXT,
    token1_symbol=TEXT,
    token1_name=TEXT,
    token1_decimals=INT,
    liquidity=DOUBLE,
    sqrt_price=DOUBLE,
    tick=INT,
    volume_usd_current=DOUBLE,
    volume_usd_24h_ago=DOUBLE,
    volume_usd_24h=DOUBLE,
    tx_count=INT,
    fees_usd_current=DOUBLE,
    fees_usd_24h_ago=DOUBLE,
    fees_usd_24h=DOUBLE,
    amount_token0=DOUBLE,
    amount_token1=DOUBLE,
    pools_apr=DOUBLE,
    farming_apr=DOUBLE,
    final_apr=DOUBLE,
    token_rewards=TEXT,
    fetched_text=TEXT,
)

BATCH_LEDGER = build_schema(
    row_id=LONG,
    feed=TEXT,
    batch_id=LONG,
    status=TEXT,
    data_hash=TEXT,
    created_at=TIMESTAMP,
)
LEGACY_YIELDS = build_schema(
    row_id=LONG,
    source=TEXT,
    batch_id=LONG,
    symbol=TEXT,
    farm_apy=TEXT,
    pool_apy=TEXT,
    apy=TEXT,
    tvl=TEXT,
    volume=TEXT,
    tx=LONG,
    created_at=TIMESTAMP,
    inserted_at=TIMESTAMP,
)
UNIFIED_YIELDS = build_schema(
    row_id=LONG,
    source=TEXT,
    chain=TEXT,
    batch_id=LONG,
    symbol=TEXT,
    farm_apy=HIGH_PRECISION_AMOUNT,
    pool_apy=HIGH_PRECISION_AMOUNT,
    apy=HIGH_PRECISION_AMOUNT,
    tvl=HIGH_PRECISION_AMOUNT,
    volume=HIGH_PRECISION_AMOUNT,
    tx=LONG,
    price=HIGH_PRECISION_AMOUNT,
    created_at=TIMESTAMP,
    inserted_at=TIMESTAMP,
)
UNIFIED_MEASURES = ("farm_apy", "pool_apy", "apy", "tvl", "volume")
MERGED_SNAPSHOTS = build_schema(
    snapshot_id=LONG,
    section=INT,
    first_pos=LONG,
    fragment=TEXT,
    data_hash=TEXT,
    created_at=TIMESTAMP,
)
QUARANTINE = build_schema(
    level=TEXT,
    feed=TEXT,
    batch_id=LONG,
    reply_id=LONG,
    request_key=TEXT,
    entry=TEXT,
    reason=TEXT,
    content=TEXT,
)
POLL_LOG = build_schema(
    batch_id=LONG,
    run=TEXT,
    created_at=TIMESTAMP,
    n_replies=LONG,
    ids_digest=LONG,
    n_landed=LONG,
    data_hash=TEXT,
    reason=TEXT,
)

INPUTS = {
    "feed_replies": FEED_REPLIES,
    "asset_registry": ASSET_REGISTRY,
    "swap_quotes": SWAP_QUOTES,
    "pool_positions": POOL_POSITIONS,
    "pool_hours": POOL_HOURS,
    "site_metrics": SITE_METRICS,
    "staking_assets": STAKING_ASSETS,
    "asset_yields": ASSET_YIELDS,
    "asset_prices": ASSET_PRICES,
    "pool_metrics": POOL_METRICS,
    "batch_ledger": BATCH_LEDGER,
    "legacy_yields": LEGACY_YIELDS,
}

# Ingested prices and pools have extra lineage columns, which are null for imported history.
WAREHOUSE = {
    "site_metrics": SITE_METRICS,
    "staking_assets": STAKING_ASSETS,
    "asset_yields": ASSET_YIELDS,
    "asset_prices": build_schema(ASSET_PRICES, line_no=LONG),
    "pool_metrics": build_schema(POOL_METRICS, request_key=TEXT, pos=INT),
    "batch_ledger": build_schema(BATCH_LEDGER, chain=TEXT),
    "unified_yields": UNIFIED_YIELDS,
    "merged_snapshots": MERGED_SNAPSHOTS,
    "snapshot_archive": MERGED_SNAPSHOTS,
    "set_aside": QUARANTINE,
}
