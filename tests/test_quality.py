"""Test batch fingerprints, quarantine rules and health reports."""

import json
import math
import re
from decimal import Decimal

from tests.helpers import (
    assert_tables_equal,
    at,
    facts,
    to_records,
    replies,
    make_reply,
    run_sql,
    values,
)
from yieldloom.feeds.site import deep_clean_json, site_flatten
from yieldloom.plain_sql import statement
from yieldloom.quality.batches import (
    YIELD_CONTENT_COLUMNS,
    batch_fingerprint,
    write_validated_batches,
    compute_batch_hashes,
)
from yieldloom.quality.health import feed_health_report, check_feed_freshness
from yieldloom.quality.replies import reply_quarantine, find_unusable_replies
from yieldloom.sources.inputs import table_path


def test_batch_hashes_match_iff_contents_are_equal(spark, data_dir):
    result = batch_fingerprint(spark, data_dir)
    assert_tables_equal(
        result.drop("data_hash"), run_sql(statement("equal_batches"), data_dir)
    )
    assert all(
        re.fullmatch("[0-9a-f]{64}", data_hash)
        for data_hash in values(result, "data_hash")
    )


def test_batch_hash_depends_only_on_normalized_content_and_row_order(spark):
    a, b = {"symbol": "A"}, {"symbol": "B"}
    distinct_batches = [[a, b], [b, a], [a, b, b], [a], [a, a]]
    distinct_batches += [
        [{"asset_id": "A"}],
        [{"symbol": ""}],
        [{"tvl_usd": 0.0}],
        [{}],
    ]
    batches = [*distinct_batches, [{"tvl_usd": -0.0}], [{"tvl_usd": math.nan}]]
    df = facts(
        spark,
        "asset_yields",
        [row | {"batch_id": n} for n, batch in enumerate(batches) for row in batch],
    )
    result = compute_batch_hashes(df, YIELD_CONTENT_COLUMNS)
    hashes = [data_hash for _, data_hash in values(result, "batch_id", "data_hash")]
    assert len(set(hashes)) == len(distinct_batches) and hashes[-2:] == hashes[-4:-2]
    repartitioned_df = df.withColumn("row_id", df.row_id * 100_000).repartition(7)
    assert_tables_equal(
        compute_batch_hashes(repartitioned_df, YIELD_CONTENT_COLUMNS[::-1]), result
    )


def test_negative_value_quarantines_entire_batch(spark, tmp_path):
    prices = [
        (1, 0.0),
        (1, math.nan),
        (1, math.inf),
        (1, None),
        (2, 5.0),
        (2, -math.inf),
    ]
    df = facts(
        spark,
        "asset_prices",
        [{"batch_id": batch_id, "price_usdt": price} for batch_id, price in prices],
    )
    write_validated_batches(df, ["price_usdt"], f"{tmp_path}/sorted")
    for verdict, row_ids in (("accepted", [1, 2, 3, 4]), ("quarantined", [5, 6])):
        assert (
            values(spark.read.parquet(f"{tmp_path}/sorted/verdict={verdict}"), "row_id")
            == row_ids
        )


def test_failed_retry_supersedes_successful_reply(spark):
    unusable_df = find_unusable_replies(
        replies(
            spark,
            make_reply("site", 1, {"A": 1}),
            make_reply("site", 1, "busy", status=429),
        )
    )
    assert values(unusable_df, "reason", "body") == [
        ("bad_status", "busy"),
        ("superseded", '{"A": 1}'),
    ]


def test_feed_is_stale_at_exactly_max_age(spark):
    replies_df = replies(
        spark,
        make_reply("site", 1, None, fetched_at=at(1, 0.5)),
        make_reply("tvl", 1, None, status=500),
    )
    report = check_feed_freshness(
        replies_df, as_of=at(3), feeds=["site", "tvl", "pools"]
    )
    expected = [
        ("pools", None, "failed"),
        ("site", 7199, "ok"),
        ("tvl", 7200, "failed"),
    ]
    assert values(report, "feed", "age_seconds", "status") == expected


def test_stale_feed_does_not_fail_refreshed_health_report(spark, odd_dir, tmp_path):
    path = tmp_path / "health.json"
    feed_health_report(spark, odd_dir, report_path=str(path))
    assert (
        len(
            to_records(
                feed_health_report(
                    spark, odd_dir, at(10_000), feed="site", report_path=str(path)
                )
            )
        )
        == 1
    )
    assert json.loads(path.read_text()) == {
        "status": "ok",
        "checks": {"site": "failed"},
    }


def test_reads_valid_json_exceeding_parser_limits(spark, tmp_path):
    digits = "1" * 1_001
    nested_array = "[" * 1_001 + "]" * 1_001
    bodies = [
        f'{{"A": {{"tvl": -{digits}, "apy": 0.{digits}, "note": "{digits}"}}}}',
        f'{{"A": {nested_array}}}',
        json.dumps({"A": {"k" * 50_001: 1}}),
        json.dumps({"B": {"k" * 50_000: "v" * 50_001}}),
        f'{{"A": {nested_array}',
        f'{{"A": 0{digits}}}',
        json.dumps({"A": "v" * 50_001}) + ",",
    ]
    replies_df = replies(
        spark, *(make_reply("site", n, body) for n, body in enumerate(bodies))
    )
    replies_df.write.parquet(table_path(tmp_path, "feed_replies"))
    reasons = [(4, "bad_json"), (5, "bad_json"), (6, "bad_json")]
    assert values(reply_quarantine(spark, tmp_path), "batch_id", "reason") == reasons
    flattened = values(site_flatten(spark, tmp_path), "asset", "tvl", "apy")
    assert flattened == [("A", None, None)] * 2 + [
        ("A", None, Decimal("0.111111")),
        ("B", None, None),
    ]
    cleaned = values(
        deep_clean_json(spark, tmp_path),
        "batch_id",
        "clean_body",
        "n_leaves",
        "n_replaced",
    )
    assert cleaned[1:] == [
        (1, bodies[1], 0, 0),
        (2, bodies[2], 1, 0),
        (3, bodies[3], 1, 0),
    ]
    _, clean_body, *counts = cleaned[0]
    assert (json.loads(clean_body), counts) == (
        {"A": {"tvl": None, "apy": 1 / 9, "note": digits}},
        [3, 1],
    )
