"""Decode the staking site's feed: a JSON object keyed by asset, with varying fields and value types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.feeds.replies import (
    EXTREMES,
    good_body,
    get_valid_replies,
    filter_by_feed,
    parse_replies,
    payload,
    get_poll_times,
    restored,
    with_poll_time,
)
from yieldloom.functions import documents, json_text
from yieldloom.functions.names import missing_to_null
from yieldloom.functions.numbers import parse_double, parse_rounded
from yieldloom.schemas import SITE_METRICS, SITE_TOTAL
from yieldloom.session import built_once
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed

# Maps the feed's numeric fields to column names.
NUMBER_FIELDS = {
    "tvl": "tvl",
    "tvm": "tvm",
    "holders": "holders",
    "apy": "apy",
    "apyBase": "apy_base",
    "apyReward": "apy_reward",
    "totalIssuance": "total_issuance",
}
KNOWN_FIELDS = ("Asset", *NUMBER_FIELDS, "holdersList")
KNOWN_FIELDS_SCHEMA = f"struct<Asset: variant, holdersList: variant, {', '.join(f'{f}: string' for f in NUMBER_FIELDS)}>"
MISSING_VALUE_PATTERN = r"(?i)\A(?:[+-]?(?:nan|inf|infinity))?\z"


def build_site_rows(parsed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Flatten each site reply into one typed row per top-level key (``entry_key``), with its position ``pos``.

    An object populates the asset columns, and its unknown fields are kept as JSON in ``extra`` so that schema
    drift never breaks a load. Any other value is a site-wide total and populates ``scalar_value``.
    ``extra_cols`` selects additional columns, such as ``unknown_field_values``.
    """
    reply_cols = "batch_id", "request_key", EXTREMES
    entries = (
        filter_by_feed(parsed, "site")
        .select(*reply_cols, _entries())
        .withColumns(_entry_parts())
    )
    typed = entries.select(*reply_cols, *_site_columns(), "extra_fields", *extra_cols)
    return restored(typed, "entry_key", "asset", "holders_list", "extra")


def unknown_field_values() -> Column:
    """Return a site row's unknown fields as a string map: strings as is, other values as JSON, missing ones as null."""

    def restore_text(text: Column) -> Column:
        return json_text.restore_placeholders(text, F.col(EXTREMES))

    def format_value(_: Column, value: Column) -> Column:
        string_case = F.when(
            documents.is_text(value), missing_to_null(documents.unmarked_text(value))
        )
        return json_text.bind_once(
            string_case.when(~F.is_variant_null(value), documents.unmarked_json(value)),
            restore_text,
        )

    return F.transform_keys(
        F.transform_values(_extra_fields(), format_value),
        lambda field, _: restore_text(field),
    )


def _extra_fields() -> Column:
    return F.map_filter(
        documents.members(F.col("entry.value")),
        lambda field, _: ~field.isin(*KNOWN_FIELDS),
    )


def is_missing(text: Column) -> Column:
    """Check whether a string value is null, empty or non-finite, and therefore ignored by type inference."""
    return text.isNull() | text.rlike(MISSING_VALUE_PATTERN)


@built_once
def _entries() -> Column:
    """Explode a body into one row per top-level ``entry``, with its ``index`` in source order."""
    return F.posexplode(
        documents.ordered_members(documents.mark_non_finite(good_body()))
    ).alias("index", "entry")


@built_once
def _entry_parts() -> dict[str, Column]:
    """Return columns for an entry's ``known`` fields (null if it is not an object) and its unknown field count."""
    value = F.col("entry.value")
    return {
        "known": value.try_cast(KNOWN_FIELDS_SCHEMA),
        "extra_fields": F.greatest(
            F.size(_unknown_keys(documents.members(value, kind="struct<>"))), F.lit(0)
        ),
    }


@built_once
def _site_columns() -> tuple[Column, ...]:
    value = F.col("entry.value")
    holders = F.col("known.holdersList")
    asset_name = F.when(F.isnull("known.Asset"), F.col("entry.key")).otherwise(
        documents.unmarked_text(F.col("known.Asset"))
    )
    numeric_cols = (
        parse_rounded(F.col("known")[field], SITE_METRICS[column].dataType).alias(
            column
        )
        for field, column in NUMBER_FIELDS.items()
    )
    return (
        (F.col("index") + 1).alias("pos"),
        F.col("entry.key").alias("entry_key"),
        missing_to_null(asset_name).alias("asset"),
        F.when(
            F.isnull("known"), parse_rounded(value.try_cast("string"), SITE_TOTAL)
        ).alias("scalar_value"),
        *numeric_cols,
        F.when(~F.is_variant_null(holders), documents.unmarked_json(holders)).alias(
            "holders_list"
        ),
        F.when(
            F.col("extra_fields") > 0, documents.unmarked_json(_extra_fields())
        ).alias("extra"),
    )


def _unknown_keys(fields: Column | str) -> Column:
    """Return the map keys that are not in ``KNOWN_FIELDS``."""
    return F.array_except(F.map_keys(fields), F.lit(list(KNOWN_FIELDS)))


def _get_site_objects(parsed: DataFrame) -> DataFrame:
    """Return one row per top-level value that is an object, with its ``fields`` as a string map."""
    objects = F.explode(payload("site", "map<string,string>")).alias(
        "entry_key", "fields"
    )
    return (
        filter_by_feed(parsed, "site")
        .select("batch_id", EXTREMES, objects)
        .filter(F.isnotnull("fields"))
    )


def field_types(parsed: DataFrame) -> DataFrame:
    """Profile each field per poll: whether all non-missing values are numeric and, if so, their min and max."""
    values = _get_site_objects(parsed).select(
        "batch_id", EXTREMES, F.explode("fields").alias("field", "text")
    )
    text = F.col("text")
    parsed_values = restored(values, "field").withColumns(
        {"missing": is_missing(text), "number": parse_double(text)}
    )
    is_numeric = F.count_if("missing") + F.count("number") == F.count("*")
    return parsed_values.groupBy("batch_id", "field").agg(
        F.count("*").alias("n_values"),
        F.count_if("missing").alias("n_missing"),
        F.count("number").alias("n_numbers"),
        is_numeric.alias("is_numeric"),
        F.when(is_numeric, F.min("number")).alias("min_value"),
        F.when(is_numeric, F.max("number")).alias("max_value"),
    )


def find_unknown_fields(parsed: DataFrame) -> DataFrame:
    """Find fields that are not in the schema, with their first and last poll and their poll and asset counts."""
    # Objects with no unknown fields are grouped under a null field, so they still count when finding the latest poll.
    occurrences = _get_site_objects(parsed).withColumn(
        "field", F.explode_outer(_unknown_keys("fields"))
    )
    occurrences = restored(occurrences, "entry_key", "field")
    field_stats = checkpointed(
        occurrences.groupBy("field").agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.count_distinct("entry_key").alias("n_assets"),
        )
    )
    latest_batch_id = field_stats.agg(F.max("last_batch_id")).scalar()
    return field_stats.filter(F.isnotnull("field")).withColumn(
        "still_sent", F.col("last_batch_id") == latest_batch_id
    )


def sanitize_bodies(parsed: DataFrame) -> DataFrame:
    """Convert each valid reply to strict JSON, counting its leaf values and how many were replaced with null.

    Cleaning works on the raw text. Leaves are counted from the parsed document, or by tokenising the body
    if parts of it were moved to ``extremes``.
    """
    body = F.col("body")
    is_fully_parsed = F.isnull(EXTREMES)
    cleaned = get_valid_replies(parsed).withColumn(
        "clean_body", documents.null_non_finite(body)
    )
    reparsed = F.try_parse_json(documents.short_numbers(F.col("clean_body")))
    skeletons = cleaned.select(
        "reply_id",
        "batch_id",
        "clean_body",
        F.when(is_fully_parsed, documents.json_skeleton(F.col("document"))).alias(
            "before"
        ),
        F.when(
            is_fully_parsed & (F.col("clean_body") != body),
            documents.json_skeleton(reparsed),
        ).alias("after"),
        F.when(~is_fully_parsed, json_text.leaf_counts(body)).alias("counted"),
    )
    leaf_count = F.regexp_count("before", F.lit(r"[^\[\]{},:]++(?!:)"))
    replaced_count = F.regexp_count("after", F.lit("null")) - F.regexp_count(
        "before", F.lit("null")
    )
    return skeletons.select(
        "reply_id",
        "batch_id",
        "clean_body",
        F.coalesce("counted.n_leaves", leaf_count).alias("n_leaves"),
        F.coalesce("counted.n_unusable", replaced_count, F.lit(0)).alias("n_replaced"),
    )


def site_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all raw site replies into typed rows, one per asset, page and poll."""
    replies = read_table(spark, data_dir, "feed_replies")
    return with_poll_time(
        build_site_rows(parse_replies(replies, "site")).drop("pos"),
        get_poll_times(replies),
    )


def site_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which site fields are numeric in each poll; a single non-numeric value makes a field a string."""
    return field_types(
        parse_replies(read_table(spark, data_dir, "feed_replies"), "site")
    )


def site_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site fields that are not in the table schema, and when each was first and last seen."""
    return find_unknown_fields(
        parse_replies(read_table(spark, data_dir, "feed_replies"), "site")
    )


def deep_clean_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the site replies as strict JSON, for consumers that reject NaN and infinity."""
    return sanitize_bodies(
        parse_replies(read_table(spark, data_dir, "feed_replies"), "site")
    )
