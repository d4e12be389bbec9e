"""The four ingest jobs that load landed replies into fact tables.

Each job accepts any number of complete polls, so the same code handles backfills and streaming micro-batches.
Jobs are idempotent, even after an interruption at any point, and handle replies that arrive after their
poll was stored. Unusable records are quarantined in ``set_aside`` with a rejection reason.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom import schemas
from yieldloom.feeds import pools, prices, quotes, yields
from yieldloom.feeds.replies import (
    UNKNOWN_FEEDS,
    stage_for_ingest,
    get_rejected_replies,
)
from yieldloom.feeds.site import build_site_rows
from yieldloom.feeds.staking import get_malformed_tokens, staking_rows
from yieldloom.operators.batches import serialize_columns, ordered_fingerprints
from yieldloom.operators.frames import union_all
from yieldloom.operators.latest import RECENCY_ORDER
from yieldloom.plans.ingest_run import EMPTY, NO_REGISTRY, IngestRun, Landed
from yieldloom.session import run_together
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed, scratch_folder
from yieldloom.sources.warehouse import Warehouse

PAGE_ORDER = ("request_key", "pos")

Replies = DataFrame | Landed
# Arguments: replies, asset registry, warehouse, and whether to backfill late data for change-gated polls.
Job = Callable[[Replies, DataFrame, Warehouse, bool], None]


@contextmanager
def _parse_pending_replies(
    pending: DataFrame, service: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split ``pending`` into valid and rejected replies. Both DataFrames are usable only inside the context."""
    with scratch_folder(pending.sparkSession, service) as folder:
        validated = stage_for_ingest(pending, service, f"{folder}/replies")
        yield validated.filter(F.isnull("reason")), get_rejected_replies(validated)


def ingest_staking(
    replies: Replies, warehouse: Warehouse, backfill: bool = False
) -> None:
    """Store the site and staking facts of each changed poll. With ``backfill``, also apply late-arriving replies.

    If one feed failed, the other is still ingested. If both failed, the poll is recorded without facts.
    """
    run = IngestRun(warehouse, "staking", replies, backfill)
    if (pending := run.pending()) is None:
        return run.finish()
    with _parse_pending_replies(pending, run.service) as (parsed, rejected):
        site, staking, malformed = run_together(
            warehouse.spark,
            lambda: checkpointed(build_site_rows(parsed)),
            lambda: checkpointed(staking_rows(parsed)),
            lambda: get_malformed_tokens(parsed),
        )
        facts = {"site_metrics": site, "staking_assets": staking}

        def serialize_facts(name: str) -> DataFrame:
            serialized = serialize_columns(
                facts[name].schema,
                set(schemas.WAREHOUSE[name].names) - set(RECENCY_ORDER),
            )
            return facts[name].select(
                "batch_id",
                F.lit(name).alias("fact_table"),
                *PAGE_ORDER,
                serialized.alias("content"),
            )

        hashes = ordered_fingerprints(
            union_all(map(serialize_facts, facts)),
            ["fact_table", *PAGE_ORDER],
            F.col("content"),
        )
        return run.finish(facts, PAGE_ORDER, [rejected, malformed], hashes)


def ingest_prices(
    replies: Replies,
    registry: DataFrame,
    warehouse: Warehouse,
    id_bound: int | None = None,
    backfill: bool = False,
) -> None:
    """Store registered asset prices for each valid, changed poll. A poll with any invalid record is rejected."""
    run = IngestRun(
        warehouse, "prices", replies, backfill, new_polls_only=registry.isEmpty()
    )
    if (pending := run.pending()) is None:
        return run.finish()
    with _parse_pending_replies(pending, run.service) as (parsed, rejected):
        return _store_prices(
            run,
            checkpointed(prices.quoted_prices(parsed)),
            rejected,
            registry,
            id_bound,
        )


def ingest_quotes(
    swap_quotes: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    id_bound: int | None = None,
    backfill: bool = False,
) -> None:
    """Store registered asset prices from swap quotes. Each batch is timestamped by its first quote, valid or not."""
    # Map quotes to reply columns, since the poll log treats each quote as the reply to a single-asset request.
    column_mapping = {
        "reply_id": "quote_id",
        "fetched_at": "quoted_at",
        "request_key": "asset_id",
        "body": "amount_out",
    }
    replies = swap_quotes.withColumns(
        {"feed": F.lit("prices")}
        | {target: F.col(source) for target, source in column_mapping.items()}
    )
    run = IngestRun(
        warehouse, "prices", replies, backfill, new_polls_only=registry.isEmpty()
    )
    if (pending := run.pending()) is None:
        return run.finish()
    validated = checkpointed(
        quotes.validate_quotes(pending.select(*swap_quotes.columns))
    )
    return _store_prices(
        run,
        quotes.get_valid_prices(validated),
        quotes.get_rejected_quotes(validated),
        registry,
        id_bound,
    )


def _store_prices(
    run: IngestRun,
    quoted_prices: DataFrame,
    rejected: DataFrame,
    registry: DataFrame,
    id_bound: int | None,
) -> None:
    """Store prices, hashing each poll's ordered ids, symbols and prices but not its registry line numbers."""
    price_rows = checkpointed(
        prices.get_registered_prices(quoted_prices, registry, id_bound)
    )
    hashes = ordered_fingerprints(
        price_rows,
        ["line_no"],
        serialize_columns(price_rows.schema, ["asset_id", "symbol", "price_usdt"]),
    )
    outcomes = union_all(
        [hashes, prices.find_rejected_polls(quoted_prices, price_rows)]
    )
    empty_reason = NO_REGISTRY if run.new_polls_only else EMPTY
    run.finish(
        {"asset_prices": price_rows}, ["line_no"], [rejected], outcomes, empty_reason
    )


def ingest_yields(
    replies: Replies,
    registry: DataFrame,
    warehouse: Warehouse,
    id_range: tuple[int, int] | None = None,
) -> None:
    """Store the yields of each poll that is new or has new replies. A failed asset does not invalidate its poll."""
    run = IngestRun(warehouse, "yields", replies, new_polls_only=registry.isEmpty())
    if (pending := run.pending()) is None:
        return run.finish()
    with _parse_pending_replies(pending, run.service) as (parsed, rejected):
        farms = checkpointed(yields.get_farm_entries(parsed, id_range))
        rejections = [rejected, yields.get_failed_farms(parsed, farms)]
        if run.new_polls_only:
            return run.finish(findings=rejections, if_empty=NO_REGISTRY)
        yield_rows = checkpointed(
            yields.build_yield_rows(farms, yields.asset_statistics(parsed), registry)
        )
        return run.finish({"asset_yields": yield_rows}, PAGE_ORDER, rejections)


def ingest_pools(replies: Replies, warehouse: Warehouse) -> None:
    """Store the pools of each poll that is new or has new replies. A malformed pool does not invalidate its poll."""
    run = IngestRun(warehouse, "pools", replies)
    if (pending := run.pending()) is None:
        return run.finish()
    with _parse_pending_replies(pending, run.service) as (parsed, rejected):
        pool_entries, positions, aprs = run_together(
            warehouse.spark,
            lambda: checkpointed(pools.pool_entries(parsed)),
            lambda: checkpointed(pools.position_entries(parsed).drop("position_id")),
            lambda: checkpointed(pools.pool_aprs(parsed)),
        )
        valid_inputs = pools.get_valid_entries(pool_entries), pools.build_position_rows(
            positions
        )
        pool_rows, *malformed = run_together(
            warehouse.spark,
            lambda: checkpointed(pools.build_pool_rows(*valid_inputs, aprs)),
            lambda: pools.get_malformed_entries(parsed, "pools", pool_entries),
            lambda: pools.get_malformed_entries(parsed, "positions", positions),
        )
        return run.finish(
            {"pool_metrics": pool_rows}, PAGE_ORDER, [rejected, *malformed]
        )


def quarantine_unknown_feeds(replies: Replies, warehouse: Warehouse) -> None:
    """Quarantine replies from feeds that do not belong to any service."""
    run = IngestRun(warehouse, UNKNOWN_FEEDS, replies)
    if (pending := run.pending()) is not None:
        with _parse_pending_replies(pending, run.service) as (_, rejected):
            run.finish(findings=[rejected])


JOBS: dict[str, Job] = {
    "staking": lambda replies, _, warehouse, backfill: ingest_staking(
        replies, warehouse, backfill=backfill
    ),
    "yields": lambda replies, registry, warehouse, _: ingest_yields(
        replies, registry, warehouse
    ),
    "prices": lambda replies, registry, warehouse, backfill: ingest_prices(
        replies, registry, warehouse, backfill=backfill
    ),
    "pools": lambda replies, _, warehouse, __: ingest_pools(replies, warehouse),
    UNKNOWN_FEEDS: lambda replies, _, warehouse, __: quarantine_unknown_feeds(
        replies, warehouse
    ),
}


def ingest_all(
    replies: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    backfill: bool = False,
) -> None:
    """Run all ingest jobs concurrently. A failed job does not stop the others; its error is raised at the end."""
    landed = Landed(replies, checkpointed(Landed.of(replies, *JOBS).polls))
    run_together(
        warehouse.spark,
        *(partial(job, landed, registry, warehouse, backfill) for job in JOBS.values()),
    )


def read_stored_staking(warehouse: Warehouse) -> DataFrame:
    """Return the key metrics of every stored site fact, staking fact and staking ledger entry."""

    def select_metrics(df: DataFrame, kind: str, **column_mapping: str) -> DataFrame:
        metric_columns: list[Column] = [
            F.col(source).alias(target) for target, source in column_mapping.items()
        ]
        return df.select(
            "batch_id", F.lit(kind).alias("kind"), *metric_columns, "created_at"
        )

    return union_all(
        [
            select_metrics(
                warehouse.read("site_metrics"),
                "site",
                name="asset",
                rate="apy",
                amount="tvl",
            ),
            select_metrics(
                warehouse.read("staking_assets"),
                "staking",
                name="symbol",
                rate="apr",
                amount="price",
            ),
            select_metrics(
                warehouse.read("batch_ledger").filter("feed = 'staking'"), "ledger"
            ),
        ]
    )


def read_stored_yields(warehouse: Warehouse) -> DataFrame:
    """Return the stored yields per poll and asset."""
    df = warehouse.read("asset_yields")
    return df.select(
        "batch_id", "asset_id", "symbol", *schemas.YIELD_MEASURES, "created_at"
    )


def read_stored_prices(warehouse: Warehouse) -> DataFrame:
    """Return the stored prices per poll and registry line."""
    df = warehouse.read("asset_prices")
    return df.select(
        "batch_id", "line_no", "asset_id", "symbol", "price_usdt", "created_at"
    )


def read_stored_pools(warehouse: Warehouse) -> DataFrame:
    """Return the derived metrics of the stored pools, per poll and position within the replies."""
    return warehouse.read("pool_metrics").select(
        "batch_id",
        *PAGE_ORDER,
        "pool_id",
        "symbol",
        "token1_symbol",
        "volume_usd_current",
        "volume_usd_24h",
        "fees_usd_current",
        "fees_usd_24h",
        "amount_token0",
        "amount_token1",
        "pools_apr",
        "farming_apr",
        "final_apr",
        "created_at",
    )


def read_quarantined_records(warehouse: Warehouse) -> DataFrame:
    """Return quarantined records with detailed reasons grouped into categories, excluding polls that had no facts."""
    reason = F.col("reason")
    category = (
        F.when(
            (F.col("level") == "entry")
            & F.col("feed").isin("staking", "pools", "positions"),
            "malformed",
        )
        .when(reason == "incomplete_record", "bad_structure")
        .when(reason.isin("negative_price", "unreadable_price"), "bad_price")
        .otherwise(reason)
    )
    quarantined = (
        warehouse.read("set_aside")
        .filter(~reason.isin(EMPTY, NO_REGISTRY))
        .withColumnRenamed("entry", "item")
    )
    return quarantined.select(
        "level",
        "feed",
        "batch_id",
        "reply_id",
        "request_key",
        "item",
        category.alias("reason"),
    )


def staking_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the landed site and staking replies, skipping unchanged polls, and return the stored records."""
    warehouse = warehouse or Warehouse.fresh(spark)
    ingest_staking(read_table(spark, data_dir, "feed_replies"), warehouse)
    return read_stored_staking(warehouse)


def yield_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the landed farm APR, TVL and volume replies, and return the stored yields."""
    warehouse = warehouse or Warehouse.fresh(spark)
    ingest_yields(
        read_table(spark, data_dir, "feed_replies"),
        read_table(spark, data_dir, "asset_registry"),
        warehouse,
    )
    return read_stored_yields(warehouse)


def price_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the landed price replies, skipping invalid and unchanged polls, and return the stored prices."""
    warehouse = warehouse or Warehouse.fresh(spark)
    ingest_prices(
        read_table(spark, data_dir, "feed_replies"),
        read_table(spark, data_dir, "asset_registry"),
        warehouse,
    )
    return read_stored_prices(warehouse)


def quote_price_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest prices directly from swap quotes, skipping unchanged batches, and return the stored prices."""
    warehouse = warehouse or Warehouse.fresh(spark)
    ingest_quotes(
        read_table(spark, data_dir, "swap_quotes"),
        read_table(spark, data_dir, "asset_registry"),
        warehouse,
    )
    return read_stored_prices(warehouse)


def pool_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the landed pool, position and APR replies, and return the stored pools."""
    warehouse = warehouse or Warehouse.fresh(spark)
    ingest_pools(read_table(spark, data_dir, "feed_replies"), warehouse)
    return read_stored_pools(warehouse)


def set_aside_listing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest all landed replies, and return every quarantined reply, entry and poll with its reason."""
    warehouse = warehouse or Warehouse.fresh(spark)
    ingest_all(
        read_table(spark, data_dir, "feed_replies"),
        read_table(spark, data_dir, "asset_registry"),
        warehouse,
    )
    return read_quarantined_records(warehouse)
