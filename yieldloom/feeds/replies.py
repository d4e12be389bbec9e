"""Shared logic for all feeds: reply deduplication, parsing, validation and poll timestamps.

A collector writes one row per reply. Retries share the same feed, batch and request key, and only the
latest is kept, even if it failed and an earlier one succeeded.
"""

from functools import reduce
from operator import getitem
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from yieldloom.functions import documents, json_text
from yieldloom.functions.numbers import parse_double
from yieldloom.functions.times import truncate_to_seconds
from yieldloom.operators.joins import Measured, broadcast_if_small
from yieldloom.operators.latest import last_per_key
from yieldloom.session import built_once
from yieldloom.sources.files import Location
from yieldloom.sources.scratch import materialize_to_parquet

REQUEST_KEY_COLUMNS = ("feed", "batch_id", "request_key")
SUPERSEDED = "superseded"
SMALL_FILE_BYTES = 32 * 2**20
# Columns of a parsed reply that are null unless its body exceeds Spark's parser limits; see ``with_document``.
EXTREMES = "extremes"
FITTED = "fitted"
OVERSIZED = "oversized"

# Feeds by service. A service's feeds are polled together and share a batch id.
SERVICE_FEEDS = {
    "staking": ("site", "staking"),
    "yields": ("farm_apr", "tvl", "volume"),
    "prices": ("prices",),
    "pools": ("pool_apr", "farming_apr", "pools", "positions"),
}
# The job that handles replies from unrecognised feeds.
UNKNOWN_FEEDS = "strays"
FEEDS = tuple(feed for feeds in SERVICE_FEEDS.values() for feed in feeds)

# The type check and JSON path of each feed's payload.
PAYLOADS = {
    "site": (documents.is_object, "$"),
    "staking": (documents.is_list, "$.supportedAssets"),
    "farm_apr": (documents.is_object, "$"),
    "tvl": (documents.is_list, "$"),
    "volume": (documents.is_list, "$"),
    "prices": (documents.is_list, "$"),
    "pool_apr": (documents.is_object, "$.result"),
    "farming_apr": (documents.is_object, "$.result.pools"),
    "pools": (documents.is_list, "$.data.pools"),
    "positions": (documents.is_list, "$.data.positions"),
}


def filter_by_feed(replies: DataFrame, *feeds: str) -> DataFrame:
    """Filter replies to the given feeds."""
    return replies.filter(F.col("feed").isin(*feeds))


@built_once
def service_of_reply() -> Column:
    """Return the service that a reply's feed belongs to."""
    service_cases = (
        F.when(F.col("feed").isin(*feeds), service)
        for service, feeds in SERVICE_FEEDS.items()
    )
    return F.coalesce(*service_cases, F.lit(UNKNOWN_FEEDS)).alias("service")


def is_successful() -> Column:
    """Check whether a reply has HTTP status 200; false for a null status."""
    return F.col("status").eqNullSafe(200)


def get_poll_times(replies: DataFrame) -> DataFrame:
    """Return a lookup of each poll's ``created_at``: its earliest fetch time across feeds, truncated to seconds."""
    return broadcast_if_small(
        replies.groupBy("batch_id").agg(
            truncate_to_seconds(F.min("fetched_at")).alias("created_at")
        )
    )


def with_poll_time(rows: DataFrame, poll_times: DataFrame) -> DataFrame:
    """Add ``created_at`` from ``get_poll_times`` rather than the current time, so replays are deterministic."""
    return rows.join(poll_times.select("batch_id", "created_at"), "batch_id").select(
        *rows.columns, "created_at"
    )


def mark_retries(replies: DataFrame) -> DataFrame:
    """Deduplicate replies, count their ``copies`` and flag those ``superseded`` by a later reply to the same request.

    Requests with multiple rows are found from the key and id columns alone. If they are few enough to
    broadcast, only their bodies are shuffled. A single small file is shuffled in full instead, because
    it would otherwise be parsed by a single task.
    """
    files = replies.inputFiles()
    if (
        len(files) == 1
        and Location(replies.sparkSession, unquote(files[0])).size() <= SMALL_FILE_BYTES
    ):
        request_window = Window.partitionBy(*REQUEST_KEY_COLUMNS).orderBy("reply_id")
        next_id = F.lead("reply_id").over(request_window)
        copies = F.count("*").over(request_window.rangeBetween(0, 0))
        deduped = replies.withColumns({"next_id": next_id, "copies": copies}).filter(
            "NOT next_id <=> reply_id"
        )
        return deduped.withColumn(SUPERSEDED, F.isnotnull("next_id")).drop("next_id")
    counts = replies.groupBy(*REQUEST_KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"), F.max("reply_id").alias("last_id")
    )
    duplicate_keys = Measured.of(counts.filter("n_rows > 1").drop("n_rows"))
    with_defaults = replies.withColumns(
        {"copies": F.lit(1).cast("long"), SUPERSEDED: F.lit(False)}
    )
    if not duplicate_keys.n_rows:
        return with_defaults
    retried_keys = (
        F.broadcast(duplicate_keys.rows)
        if duplicate_keys.is_small
        else duplicate_keys.rows
    )
    attempts = replies.join(retried_keys, list(REQUEST_KEY_COLUMNS)).withColumn(
        SUPERSEDED, F.expr("reply_id < last_id")
    )
    deduped = last_per_key(
        attempts.drop("last_id"),
        ["reply_id", SUPERSEDED],
        ["fetched_at"],
        copies=F.count("*"),
    )
    return with_defaults.join(
        retried_keys, list(REQUEST_KEY_COLUMNS), "left_anti"
    ).unionByName(deduped)


def with_document(replies: DataFrame) -> DataFrame:
    """Add ``document``, the parsed body. It is null if the request failed or the body is not JSON.

    A body that Spark's parser rejects is validated as text. If it is valid, deeply nested values and overlong keys
    move to ``extremes`` and the remainder (``fitted``) is parsed; ``restored`` reinserts them into decoded rows.
    A remainder too large for one variant is stored in ``oversized``, which ``payload`` parses entry by entry.
    """
    documents.allow_duplicate_keys(replies.sparkSession)
    return reduce(lambda df, step: df.withColumns(step), _parsing_steps(), replies)


@built_once
def _parsing_steps() -> list[dict[str, Column]]:
    body = F.col("body")
    is_unparsed = F.isnull("document")
    status_fields = F.to_variant_object(
        F.from_json(FITTED, "isSuccess variant, code variant")
    )
    return [
        {"document": F.when(is_successful(), documents.parse(body))},
        {
            EXTREMES: F.when(
                is_successful() & is_unparsed & json_text.is_valid(body),
                json_text.split_oversized_parts(body),
            )
        },
        {
            FITTED: json_text.bind_once(
                json_text.with_stand_ins(F.col(EXTREMES)), documents.short_numbers
            )
        },
        {"document": F.coalesce("document", documents.parse_valid(F.col(FITTED)))},
        {
            "document": F.coalesce("document", status_fields),
            OVERSIZED: F.when(is_unparsed, F.col(FITTED)),
        },
    ]


@built_once
def payload(feed: str, entry_type: str = "variant") -> Column:
    """Extract a parsed reply's payload as an array or map of ``entry_type``; null if it has none."""
    type_check, path = PAYLOADS[feed]
    payload_type = (
        f"array<{entry_type}>"
        if type_check is documents.is_list
        else f"map<string,{entry_type}>"
    )
    fallback = oversized_payload(feed, F.col(OVERSIZED)).try_cast(payload_type)
    return F.when(
        F.isnull(OVERSIZED), F.try_variant_get("document", path, payload_type)
    ).otherwise(fallback)


def oversized_payload(feed: str, text: Column) -> Column:
    """Extract a feed's payload directly from valid JSON text, parsing each entry as a separate variant."""
    type_check, path = PAYLOADS[feed]
    path_parts = path.split(".")[1:]
    schema = (
        "array<variant>" if type_check is documents.is_list else "map<string,variant>"
    )
    for name in reversed(path_parts):
        schema = f"struct<{name}: {schema}>"
    # Check the root type, since Spark would parse an object as a single-element array.
    checked_text = F.when(text.rlike(r"\A\s*\[") == schema.startswith("array"), text)
    entries = reduce(getitem, path_parts, F.from_json(checked_text, schema))
    return (
        entries
        if type_check is documents.is_list
        else json_text.bind_once(entries, documents.without_repeated_keys)
    )


def restored(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace placeholders in the given string columns with their original text, then drop ``extremes``."""
    return rows.withColumns(
        {name: _restore_placeholders(name) for name in columns}
    ).drop(EXTREMES)


@built_once
def _restore_placeholders(name: str) -> Column:
    return json_text.restore_placeholders(F.col(name), F.col(EXTREMES))


def parse_replies(replies: DataFrame, *feeds: str) -> DataFrame:
    """Parse the latest reply per request for the given feeds into ``document``. This is the input to every decoder."""
    latest = mark_retries(filter_by_feed(replies, *feeds)).filter(~F.col(SUPERSEDED))
    return with_document(latest.drop("fetched_at", "copies", SUPERSEDED))


@built_once
def good_body() -> Column:
    """Return the JSON text of a successfully parsed reply, for details that the variant does not preserve."""
    return F.when(
        F.isnotnull("document"),
        F.coalesce(FITTED, documents.short_numbers(F.col("body"))),
    )


def get_valid_replies(parsed: DataFrame) -> DataFrame:
    """Return the parsed replies with a non-null ``document``."""
    # A plain filter would be pushed below the projection and parse every body a second time.
    return parsed.withColumn(
        "document", F.explode(F.array_compact(F.array("document")))
    )


@built_once
def reports_success(feed: str) -> Column:
    """Check whether a feed's document reports success. Only the pool and farming APR feeds can report failure."""
    if feed == "pool_apr":
        return documents.is_truthy(
            F.try_variant_get("document", "$.isSuccess", "variant")
        )
    if feed == "farming_apr":
        code = F.try_variant_get("document", "$.code", "variant")
        return parse_double(code.try_cast("string")).eqNullSafe(
            200
        ) & ~documents.is_text(code)
    return F.lit(True)


@built_once
def problem(*feeds: str) -> Column:
    """Return a parsed reply's rejection reason, or null if it is valid. Only the given feeds are accepted."""
    document = F.col("document")

    def has_valid_payload(feed: str) -> Column:
        type_check, path = PAYLOADS[feed]
        has_entries = oversized_payload(feed, F.col(OVERSIZED)).isNotNull()
        return F.when(F.isnull(OVERSIZED), type_check(document, path)).otherwise(
            has_entries
        ) & reports_success(feed)

    is_valid = F.coalesce(
        *(F.when(F.col("feed") == feed, has_valid_payload(feed)) for feed in feeds),
        F.lit(False),
    )
    return (
        F.when(~is_successful(), "bad_status")
        .when(F.isnull("body") | ~F.col("body").rlike(r"[^ \t\r\n]"), "empty_body")
        .when(document.isNull(), "bad_json")
        .when(~is_valid, "wrong_shape")
    )


def stage_for_ingest(replies: DataFrame, service: str, path: str) -> DataFrame:
    """Parse a service's replies once and stage them at ``path``, partitioned by feed. Rejected ones get a ``reason``.

    Each decoder then reads only its own partition and columns. The raw body is kept only where it is
    needed downstream: for rejected replies, or for ``good_body``.
    """
    superseded = F.col(SUPERSEDED)
    parsed = with_document(mark_retries(replies)).withColumn(
        "document", F.when(~superseded, F.col("document"))
    )
    reason = F.when(superseded, SUPERSEDED).otherwise(
        problem(*SERVICE_FEEDS.get(service, ()))
    )
    needs_body = F.isnotnull("reason") | F.col("feed").isin(
        "site", "farm_apr", "farming_apr"
    )
    # Wrap the variant in an array to prevent shredding, which would write a column for every key.
    columns = F.array("document").alias("document"), F.when(
        needs_body, F.col("body")
    ).alias("body")
    fallback_cols = (EXTREMES, FITTED, OVERSIZED)
    metrics = Observation()
    validated = parsed.withColumn("reason", reason).select(
        *REQUEST_KEY_COLUMNS, "reply_id", "reason", *columns, *fallback_cols
    )
    staged = materialize_to_parquet(
        validated.observe(metrics, F.count(EXTREMES).alias(EXTREMES)),
        path,
        partition_by=["feed"],
    )
    # Replacing all-null columns with literals lets the optimiser prune the fallback parsing from every decoder.
    nulls = (
        {}
        if metrics.get[EXTREMES]
        else {
            name: F.lit(None).cast(staged.schema[name].dataType)
            for name in fallback_cols
        }
    )
    return staged.withColumns(nulls | {"document": F.get("document", 0)})


def get_rejected_replies(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return quarantine rows for replies with a rejection ``reason``, including any ``extra_cols``."""
    rejected = validated.filter(F.isnotnull("reason"))
    return rejected.selectExpr(
        "'reply' AS level",
        *REQUEST_KEY_COLUMNS,
        "reply_id",
        "reason",
        "body AS content",
        *extra_cols,
    )


def get_rejected_entries(parsed: DataFrame, feed: str, errors: DataFrame) -> DataFrame:
    """Return quarantine rows, with their ``reason``, for the array entries listed in ``errors`` by request and ``pos``.

    Errors are grouped by request and broadcast if small, to avoid shuffling documents for a few bad entries.
    """
    join_keys = ["batch_id", "request_key"]
    reply_errors = broadcast_if_small(
        errors.groupBy(*join_keys).agg(
            F.collect_list(F.struct("pos", "reason")).alias("flaws")
        )
    )
    joined = (
        filter_by_feed(parsed, feed)
        .join(reply_errors, join_keys)
        .withColumn("listed", F.explode(F.array(payload(feed))))
    )
    rejected = joined.select(
        F.lit("entry").alias("level"),
        *REQUEST_KEY_COLUMNS,
        "reply_id",
        EXTREMES,
        _explode_entry_errors(),
    )
    return restored(rejected, "content")


@built_once
def _explode_entry_errors() -> Column:
    """Explode a reply's ``flaws`` into one row per error, with the entry at that position in ``listed``."""

    def build_error_record(error: Column) -> Column:
        content = F.to_json(F.element_at("listed", error["pos"])).alias("content")
        return F.struct(
            error["pos"].cast("string").alias("entry"),
            error["reason"].alias("reason"),
            content,
        )

    return F.inline(F.transform("flaws", build_error_record))
