"""Tests for column expressions, using worked examples and Python reference results."""

import json
import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import by_hand
from tests.helpers import at, make_df, to_records
from yieldloom.functions import documents, markets, numbers, times
from yieldloom.schemas import AMOUNT, DOUBLE, INT, TEXT, TIMESTAMP, build_schema

few_examples = settings(max_examples=15, deadline=None, derandomize=True)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.floats()
    | st.integers(-(10**50), 10**50)
    | st.text()
    | st.just("NaN"),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
)


def apply(spark, column_fn, data_type, inputs):
    df = make_df(spark, build_schema(x=data_type), ({"x": value} for value in inputs))
    return [row["y"] for row in to_records(df.select(column_fn(F.col("x")).alias("y")))]


@pytest.fixture(scope="module")
def doubles():
    rng = random.Random(0)
    random_doubles = [
        rng.uniform(-1, 1) * 10.0 ** rng.randint(-20, 19) for _ in range(20_000)
    ]
    return (
        random_doubles
        + [n / 1000 for n in range(20_000)]
        + [2.0**n for n in range(-60, 67)]
        + [9.9e19, 1e17]
    )


def test_round_to_cents_matches_python_round(spark, doubles):
    assert apply(spark, numbers.round_to_cents, DOUBLE, [2.675, 0.125, math.nan]) == [
        2.67,
        0.12,
        None,
    ]
    assert apply(spark, numbers.round_to_cents, DOUBLE, doubles) == [
        round(value, 2) for value in doubles
    ]


def test_shortest_decimal_matches_python_repr(spark, doubles):
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        context.quantize(Decimal(repr(value)), Decimal("1e-18")) for value in doubles
    ]
    assert apply(spark, numbers.shortest_decimal, DOUBLE, doubles) == expected
    assert (
        apply(
            spark, numbers.shortest_decimal, DOUBLE, [1e20, math.nan, -math.inf, None]
        )
        == [None] * 4
    )


def test_numeric_string_parsing_matches_python(spark):
    rng = random.Random(0)
    inputs = [
        "".join(rng.choices("0123456789" * 2 + "..e+- dfx,", k=rng.randint(0, 12)))
        for _ in range(30_000)
    ]
    inputs += [
        "2147483647.4",
        "2147483647.5",
        "-2147483648",
        "9" * 400,
        "1e-999999999",
        "0e999999999",
        "NaN",
        None,
    ]
    parsers = [
        (numbers.parse_double, by_hand.number),
        (numbers.parse_int, by_hand.whole),
        (lambda text: numbers.parse_rounded(text, AMOUNT), by_hand.fixed),
        (
            lambda text: numbers.parse_rounded(text, INT),
            lambda text: by_hand.fixed(text, 0),
        ),
        (
            lambda text: numbers.is_positive_text(text).eqNullSafe(True),
            lambda text: (by_hand.number(text) or 0) > 0,
        ),
    ]
    for spark_fn, reference_fn in parsers:
        assert apply(spark, spark_fn, TEXT, inputs) == list(map(reference_fn, inputs))


def test_lenient_decimal_strips_commas_and_percent_signs(spark):
    inputs = [" 1,234.5% ", "10.5\u00a0", "2e1", "", "nan", "abc", "4e25"]
    assert apply(spark, numbers.lenient_decimal, TEXT, inputs) == [
        1234.5,
        10.5,
        20,
        None,
        None,
        None,
        None,
    ]


def test_fee_apr(spark):
    rates = apply(
        spark,
        lambda tvl: markets.fee_apr(tvl, F.lit(1000.0)),
        DOUBLE,
        [100_000.0, 0.0, -1.0],
    )
    assert rates == pytest.approx([0.9125, 0, 0])


@pytest.mark.parametrize("bounds", [(0, 13_864), (13_864, 0)])
def test_position_shifts_from_token0_to_token1_as_price_rises(spark, bounds):
    schema = build_schema(
        liquidity=DOUBLE,
        sqrt_price=DOUBLE,
        **dict.fromkeys(
            markets.TICK_BOUND_COLUMNS + markets.POOL_STATE_COLUMNS[1:], INT
        ),
    )
    rows = [
        dict(zip(schema.names, (600.0, sqrt_price * 2**96, *bounds, 0, 2), strict=True))
        for sqrt_price in (0.5, 1.5, 3.0)
    ]
    token_amounts = (
        markets.with_token_amounts(make_df(spark, schema, rows))
        .select(*markets.TOKEN_AMOUNT_COLUMNS)
        .collect()
    )
    # The tick bounds correspond to square-root prices of 1 and 2.
    assert [amount for row in token_amounts for amount in row] == pytest.approx(
        [300, 0, 100, 3, 0, 6], rel=1e-3
    )


def test_dates_and_iso_strings_use_utc_across_dst_transition(spark):
    timestamps = [at(half_hours / 2, -1) for half_hours in range(150)] + [
        at(-600_000, 0.5)
    ]
    assert apply(spark, times.utc_day, TIMESTAMP, timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert apply(spark, times.iso_text, TIMESTAMP, timestamps) == [
        f"{ts:%Y-%m-%dT%H:%M:%S}" for ts in timestamps
    ]


def test_parse_accepts_only_a_single_complete_json_value(spark):
    documents.allow_duplicate_keys(spark)
    valid = [
        "null",
        " {} ",
        "NaN",
        "[-Infinity]",
        '{"a":1,"a":2}',
        '["-INF"]',
        '{"+Inf":",-INF"}',
    ]
    # These inputs are intentionally malformed.
    invalid = [
        "",
        "{",
        "{} x",
        "[1]]",
        "1,2",
        "{'a':1}",
        "[1,]",
        "[-INF]",
        "+Infinity",
        "01",
        '"a\tb"',
        None,
    ]
    is_valid = apply(
        spark, lambda text: documents.parse(text).isNotNull(), TEXT, valid + invalid
    )
    assert is_valid == [True] * len(valid) + [False] * len(invalid)


@few_examples
@given(st.lists(json_values, min_size=5))
def test_null_non_finite_preserves_all_other_values(spark, payloads):
    def finite_or_none(text):
        return float(text) if abs(float(text)) <= 1e308 else None

    inputs = [json.dumps(value, ensure_ascii=False, indent=1) for value in payloads]
    cleaned = apply(spark, documents.null_non_finite, TEXT, inputs)
    expected = [
        json.loads(text, parse_float=finite_or_none, parse_constant=finite_or_none)
        for text in inputs
    ]
    assert [
        json.loads(text, parse_constant=pytest.fail) for text in cleaned
    ] == expected
    assert apply(spark, documents.null_non_finite, TEXT, cleaned) == cleaned


@few_examples
@given(st.lists(json_values, min_size=5))
def test_round_trip_distinguishes_non_finite_literals_from_strings(spark, payloads):
    def round_trip(text):
        return documents.unmarked_json(F.parse_json(documents.mark_non_finite(text)))

    def parse_with_tagged_constants(text):
        return json.loads(
            text, parse_int=float, parse_constant=lambda name: ("bare", name)
        )

    inputs = [
        json.dumps([value, math.nan, "NaN", -math.inf, {"-Infinity": 'a"NaN'}])
        for value in payloads
    ]
    assert list(
        map(parse_with_tagged_constants, apply(spark, round_trip, TEXT, inputs))
    ) == list(map(parse_with_tagged_constants, inputs))


def test_ordered_members_preserves_order_of_large_object_with_duplicate_key(spark):
    documents.allow_duplicate_keys(spark)
    text = (
        json.dumps({str(-n): "first" for n in range(50_000)}).removesuffix("}")
        + ', "-7": "last"}'
    )
    [members] = apply(
        spark, lambda text: documents.ordered_members(text, "string"), TEXT, [text]
    )
    assert [tuple(member.values()) for member in members] == list(
        json.loads(text).items()
    )


def test_null_non_finite_handles_large_payload(spark):
    large_payload = json.dumps(['a\\"' * 200_000, *range(200_000), 10**400, math.nan])
    [cleaned] = apply(spark, documents.null_non_finite, TEXT, [large_payload])
    assert json.loads(cleaned) == [*json.loads(large_payload)[:-2], None, None]


def test_record_to_json_serializes_nested_types_as_strict_json(spark):
    schema = StructType.fromDDL(
        "lists ARRAY<ARRAY<DOUBLE>>, named MAP<STRING, STRUCT<at: TIMESTAMP, n: DECIMAL(5,1)>>"
    )
    row = {
        "lists": [[2.5, math.inf], None],
        "named": {"é": {"at": at(12), "n": Decimal("1.5")}, "none": None},
    }
    json_col = documents.record_to_json(schema, {"a": "lists", "b": "named"})
    [(text,)] = make_df(spark, schema, [row]).select(json_col).collect()
    assert (
        text
        == '{"a":[[2.5,null],null],"b":{"é":{"at":"2025-03-07T12:00:00","n":1.5},"none":null}}'
    )
