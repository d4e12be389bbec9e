"""Tests for JSON that exceeds Spark's parser limits. All bodies are synthetic, and many are deliberately malformed."""

import json
import random
import sys
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.helpers import assert_tables_equal, make_df, to_records, make_reply, values
from tests.odd_tables import write_tables
from tests.test_against_python import comparable
from yieldloom.feeds import pools, prices, site, site_columns, staking, yields
from yieldloom.feeds.replies import (
    FEEDS,
    OVERSIZED,
    good_body,
    parse_replies,
    problem,
    with_document,
)
from yieldloom.functions import json_text
from yieldloom.plans import ingest
from yieldloom.quality.replies import reply_quarantine
from yieldloom.schemas import TEXT, build_schema
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed

LONG_KEY = 'k"é' * 20_000


def make_nested_json(inner, depth=600):
    return '[{"in": ' * depth + inner + "}]" * depth


def apply(spark, column_fn, texts):
    df = make_df(
        spark, build_schema(text=TEXT), ({"text": text} for text in texts)
    ).repartition(8)
    return {
        row["text"]: row["result"]
        for row in to_records(df.withColumn("result", column_fn(F.col("text"))))
    }


def random_json(rng, max_depth=7):
    scalars = [
        "1",
        "-0.5e3",
        "NaN",
        "-Infinity",
        "1e309",
        "null",
        "true",
        '"NaN"',
        r'"a\"]}:,"',
        '"é😀"',
        r'"\u00001"',
    ]
    if not max_depth or rng.random() < 0.25:
        return rng.choice(scalars)
    items = [random_json(rng, max_depth - 1) for _ in range(rng.randint(0, 3))]
    if rng.random() < 0.4:
        return f"[{' , '.join(items)}]"
    keys = rng.choices(['"a"', r'"\u0061"', '"b"', '"{"', '""'], k=len(items))
    return (
        "{"
        + ",\n".join(f"{key} :{item}" for key, item in zip(keys, items, strict=True))
        + " }"
    )


def test_is_valid_matches_python_on_exhaustive_short_and_fuzzed_long_inputs(spark):
    tokens = ["[", "]", "{", "}", ",", '"k":', "1 "]
    rng = random.Random(1)
    texts = {
        "".join(sequence)
        for size in range(6)
        for sequence in product(tokens, repeat=size)
    }
    for _ in range(4_000):
        text = random_json(rng)
        offset = rng.randrange(len(text))
        texts |= {
            text,
            text[:offset]
            + rng.choice([*tokens, "", '"', "\\", "\t", "0", "+", ":"])
            + text[offset + 1 :],
        }
    texts |= {
        "01",
        "1.",
        "-",
        "+1",
        "+Infinity",
        "nan",
        r'"\u12"',
        "\ufeff{}",
        "[1]\x0c",
        '[1,"k":2]',
        '{"k":1,2}',
    }
    expected = {text: by_hand.load(text) is not by_hand.INVALID for text in texts}
    assert apply(spark, json_text.is_valid, texts) == expected


def test_is_valid_detects_syntax_errors_in_deeply_nested_json(spark):
    nested = make_nested_json("1", 50_000)
    expected = {
        nested: True,
        nested[:-1]: False,
        nested.replace("1}]", "1]}"): False,
        nested.replace("1}", "1,2}"): False,
    }
    assert apply(spark, json_text.is_valid, expected) == expected


def test_leaf_counts_use_last_value_of_duplicate_keys(spark):
    def collect_leaves(value):
        children = value.values() if isinstance(value, dict) else value
        return (
            [leaf for child in children for leaf in collect_leaves(child)]
            if isinstance(value, dict | list)
            else [value]
        )

    def count_leaves(text):
        leaves = collect_leaves(json.loads(text))
        return {
            "n_leaves": len(leaves),
            "n_unusable": sum(
                isinstance(x, float) and not abs(x) <= 1e308 for x in leaves
            ),
        }

    texts = {random_json(random.Random(seed)) for seed in range(1_500)}
    assert apply(spark, json_text.leaf_counts, texts) == {
        text: count_leaves(text) for text in texts
    }


def test_placeholder_round_trip_is_lossless(spark):
    def round_trip(parts):
        substituted = json_text.with_stand_ins(parts)
        return F.array(substituted, json_text.restore_placeholders(substituted, parts))

    texts = [
        make_nested_json(random_json(random.Random(seed)), 14) for seed in range(300)
    ]
    texts.append(f"{{{json.dumps(LONG_KEY)} : {make_nested_json('1')}}}")
    results = apply(
        spark,
        lambda text: json_text.bind_once(
            json_text.split_oversized_parts(text), round_trip
        ),
        texts,
    )
    assert all(
        restored == text and json.loads(substituted)
        for text, (substituted, restored) in results.items()
    )
    assert len(results[texts[-1]][0]) < 200


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    key = json.dumps(LONG_KEY)
    nested = make_nested_json('{"x": [NaN, 1], "x": [Infinity, "NaN", 2]}')
    position = '{"id": "p", "tickLower": {"tickIdx": 1}, "liquidity": "5", "pool": {"sqrtPrice": "7"}'
    bodies = [
        (
            "site",
            f'{{"A": {{"apy": 1, "holdersList": {nested}, "odd": {nested}}}, "B": {nested}, "tvl": 5}}',
        ),
        (
            "site",
            f'{{{key}: {{"apy": 2}}, "C": {{{key}: 3, "n": "4", {key}: 5}}, {key}: {{"apy": 6, "n": NaN}}}}',
        ),
        ("site", f'{{"A": {nested.replace("2]", "2,]")}}}'),
        ("site", '{"A": oops' + " " * 17 * 2**20 + "}"),
        ("site", nested),
        (
            "staking",
            f'{{"supportedAssets": [{{"symbol": "S", "price": 2, "note": {nested}, {key}: 1}}, {nested}]}}',
        ),
        ("farm_apr", f'{{{key}: 4.5, "2": {{"error": {nested}}}}}'),
        ("tvl", f'[{{"tvl_usd": 3, {key}: 1}}]'),
        ("prices", f'[{{"assetId": "1", "price": 2, "route": {nested}}}]'),
        ("pool_apr", f'{{"isSuccess": {nested}, "result": {{{key}: 1}}}}'),
        (
            "farming_apr",
            f'{{"code": 200, "result": {{"pools": {{{key}: {{"tokenRewards": {{{key}: {nested}}}}}}}}}}}',
        ),
        ("positions", f'{{"data": {{"positions": [{position}, "log": {nested}}}]}}}}'),
    ]
    reply_rows = [
        make_reply(feed, 1, body, reply_id=n, request_key=f"page-{n}")
        for n, (feed, body) in enumerate(bodies)
    ]
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        lambda name: reply_rows if name == "feed_replies" else [],
    )


@pytest.fixture
def deep_recursion():
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(10_000)
    yield
    sys.setrecursionlimit(original_limit)


@pytest.mark.parametrize(
    "job",
    [
        site.deep_clean_json,
        site.site_flatten,
        site.site_field_types,
        site_columns.site_typed_columns,
        staking.staking_decode,
        yields.farm_apr_decode,
        yields.asset_stats_decode,
        prices.price_decode,
        pools.pool_apr_decode,
        pools.position_decode,
        reply_quarantine,
        ingest.staking_ingest,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_with_deep_nesting_and_long_keys(
    spark, extreme_dir, deep_recursion, job
):
    expected = list(getattr(by_hand.ReferenceReplyJobs(extreme_dir), job.__name__)())
    assert expected
    assert_tables_equal(map(comparable, to_records(job(spark, extreme_dir))), expected)


def test_per_entry_parsing_matches_whole_document_parsing(spark, odd_dir):
    parsed_df = checkpointed(
        parse_replies(read_table(spark, odd_dir, "feed_replies"), *FEEDS)
    )
    status_fields = F.to_variant_object(
        F.from_json(good_body(), "isSuccess variant, code variant")
    )
    oversized_df = checkpointed(
        parsed_df.withColumns({OVERSIZED: good_body(), "document": status_fields})
    )
    for decode in (
        lambda df: df.select("reply_id", problem(*FEEDS).alias("reason")),
        *(
            staking.staking_rows,
            yields.asset_statistics,
            prices.quoted_prices,
            site.field_types,
        ),
        *(pools.pool_entries, pools.position_entries, pools.pool_aprs),
    ):
        assert_tables_equal(decode(oversized_df), decode(parsed_df))


def test_parses_body_exceeding_variant_size_limit(spark):
    # Each of these small numbers takes two bytes as text and five in a variant.
    record_expr = """'{"assetId": "' || n || '", "price": 2, "log": [' || repeat('0,', 3100000 + id) || '0]}'"""
    body_expr = f"'[' || array_join(transform(sequence(1, 9), n -> {record_expr}), ',') || ']' AS body"
    replies_df = spark.range(1).selectExpr(
        "'prices' AS feed",
        "id AS batch_id",
        "'' AS request_key",
        "200 AS status",
        body_expr,
    )
    parsed_df = checkpointed(with_document(replies_df).drop("body", "fitted"))
    assert parsed_df.filter(F.isnull(OVERSIZED)).isEmpty()
    assert values(prices.quoted_prices(parsed_df), "asset_id", "price_usdt") == [
        (str(n), 2) for n in range(1, 10)
    ]
