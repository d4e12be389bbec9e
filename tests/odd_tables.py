"""Small synthetic input tables with ties, nulls, duplicates and malformed values."""

import json
import math
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import at
from yieldloom import schemas
from yieldloom.sources.inputs import table_path

SYMBOLS = [
    *("DOT", "DOT", "dot", "DÖT", "DOT ", "KSM", "ksm", "GLM"),
    *("x币", 'a"b,c', "it's", "tvl", "TVL", "N/A", "", None),
]
ASSET_IDS = ["1", "2", "3", "4", "10", "29", "30", "007", "x", "", None]
POOL_IDS = ["0xaa", "0xAA", "0xbb", "0xcc", "0xdd", "0xÉ", ""]
TOKEN_IDS = [f"0xT{n}" for n in range(14)] + ["0xt1", None]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.5,
    5.0,
    0.1,
    3e-19,
    2.82879384806159e17,
    1e21,
]
HOURS = [
    0,
    1,
    2,
    3,
    4,
    9,
    22,
    23,
    24,
    25,
    26,
    27,
    47,
    48,
    49,
    50,
    51,
    52,
    53,
    54,
    100,
    101,
    102,
]

# Edge-case JSON fragments to substitute for numeric values.
EDGE_CASE_NUMBERS = [
    *(
        "null",
        "NaN",
        "Infinity",
        "-Infinity",
        "true",
        "[1]",
        "{}",
        "0",
        "-3",
        "2.675",
        "2.5",
        "1e3",
        "1.5e308",
    ),
    *(
        '"NaN"',
        '"nan"',
        '"-INF"',
        '"+inf"',
        '""',
        '" 12.5 "',
        '"1,204.50"',
        '"4%"',
        '"1e2"',
        '"5d"',
        '"0x1f"',
    ),
    *(
        '".5"',
        '"+7."',
        '"0.0000005"',
        '"2147483648"',
        '"99999999999999.9999995"',
        '"1e-400"',
        '"1e400"',
    ),
]
EDGE_CASE_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[]",
    "{}",
    "7",
    '"{}"',
    '{"a":',
    "{'a':1}",
    "{} x",
    "[1]]",
    "1,2",
    '{"a":-INF}',
]


def _json_object(members):
    return (
        "{"
        + ", ".join(
            f"{json.dumps(key, ensure_ascii=False)}: {value}" for key, value in members
        )
        + "}"
    )


def _json_array(items):
    return "[" + ",".join(items) + "]"


class EdgeCaseGenerator(random.Random):
    def rarely(self, default, edge_cases, probability=0.2):
        return self.choice(edge_cases) if self.random() < probability else default

    def double(self, edge_case_rate=0.2):
        return self.rarely(
            round(self.uniform(1, 30), 3), EDGE_CASE_DOUBLES, edge_case_rate
        )

    def decimal(self):
        return self.rarely(
            Decimal(self.randrange(1, 30_000_000)) / 10**6,
            [None, None, Decimal(0), Decimal(5)],
            0.4,
        )

    def number(self, edge_case_rate=0.25):
        value = str(round(self.uniform(0, 900), 3))
        return self.rarely(
            self.choice([value, f'"{value}"']), EDGE_CASE_NUMBERS, edge_case_rate
        )

    def whole(self, low, high):
        return self.rarely(f'"{self.randint(low, high)}"', EDGE_CASE_NUMBERS, 0.04)

    def text(self, choices):
        edge_cases = ['"NaN"', '"-Inf"', '"Infinity"', "NaN", "12", "false"]
        return self.rarely(json.dumps(self.choice(choices)), edge_cases, 0.1)

    def record(self, edge_case_rate=0.04, **members):
        """Generate a JSON object, occasionally dropping or duplicating keys or returning a non-object value."""
        included = [
            member for member in members.items() if self.random() > edge_case_rate
        ]
        duplicates = [
            (key, '"overridden"') for key, _ in included if self.random() < 0.05
        ]
        return self.rarely(
            _json_object(duplicates + included),
            ["null", "3", "[]", json.dumps(_json_object(included))],
            edge_case_rate,
        )

    def several(self, make_item, max_items=5):
        return [make_item() for _ in range(self.randint(0, max_items))]

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))

    def history(self, make_row):
        """Generate batch history with repeated batches, late arrivals and tied insert timestamps."""
        rows, batch = [], []
        for hour in (hour for hour in HOURS if self.random() < 0.9):
            batch = (
                batch
                if batch and self.random() < 0.2
                else [make_row() for _ in range(self.randint(1, 24))]
            )
            insert_hour = hour + self.rarely(0, [1, 3], 0.15)
            for row in batch:
                created_at = at(insert_hour, self.choice([0, 0, 1, -1]))
                rows.append(
                    {"batch_id": int(at(hour).timestamp()), "created_at": created_at}
                    | row
                )
        return self.sample(
            [{"row_id": n * 40_000 - 90_000} | row for n, row in enumerate(rows)],
            len(rows),
        )

    def holder_list(self):
        networks = ["North", "north", ""]
        entries = self.several(
            lambda: self.record(network=self.text(networks), holders=self.whole(0, 99))
        )
        return self.rarely(_json_array(entries), EDGE_CASE_NUMBERS)

    def rewards(self):
        return _json_object(
            self.several(
                lambda: (self.choice(["GLM", "glm", "DOT", ""]), self.number()), 3
            )
        )

    def site_metrics(self):
        return self.history(
            lambda: {
                name: self.decimal()
                for name in ("tvl", "apy", "apy_base", "apy_reward")
            }
            | {
                "asset": self.choice(SYMBOLS),
                "holders_list": self.rarely(self.holder_list(), EDGE_CASE_BODIES),
            }
        )

    def staking_assets(self):
        return self.history(
            lambda: {
                name: self.decimal() for name in ("apr", "price", "exchange_ratio")
            }
            | {
                "contract_address": self.choice([*POOL_IDS, None]),
                "symbol": self.choice(SYMBOLS),
                "fee": self.rarely(Decimal(10), [None, Decimal(8)]),
                "unstaking_time": self.rarely(60, [None, 0]),
            }
        )

    def asset_yields(self):
        return self.history(
            lambda: {name: self.double(0.1) for name in schemas.YIELD_MEASURES}
            | {"asset_id": self.choice(ASSET_IDS), "symbol": self.choice(SYMBOLS)}
        )

    def asset_prices(self):
        return self.history(
            lambda: {
                "asset_id": self.choice(ASSET_IDS[2:]),
                "symbol": self.choice(SYMBOLS),
                "price_usdt": self.double(),
            }
        )

    def pool_metrics(self):
        def make_pool():
            rewards = self.rewards()
            return {
                field.name: self.double()
                for field in schemas.POOL_METRICS
                if field.dataType == schemas.DOUBLE
            } | {
                "pool_id": self.choice([*POOL_IDS, None]),
                "token0_id": self.choice(TOKEN_IDS),
                "token1_id": self.choice(TOKEN_IDS),
                "symbol": self.rarely("unlisted", SYMBOLS, 0.5),
                "token1_symbol": self.rarely("other", SYMBOLS, 0.3),
                "token0_decimals": self.rarely(6, [None, 8]),
                "token1_decimals": self.rarely(6, [None, 8]),
                "liquidity": self.rarely(7.0, [9.0, *EDGE_CASE_DOUBLES], 0.4),
                "sqrt_price": self.rarely(
                    self.uniform(0.5, 2) * 2**96, [None, math.nan, 0.0], 0.1
                ),
                "tx_count": self.choice([None, 4]),
                "token_rewards": self.rarely(
                    self.choice([rewards, rewards.replace('"', "'")]),
                    [None, "None", "{'a':"],
                ),
            }

        return self.history(make_pool)

    def asset_registry(self):
        symbols = [
            *SYMBOLS,
            " lead",
            "two\nlines",
            "cr\r\nlf",
            "cr\r",
            "back\\slash",
            '"',
            "#hash",
        ]
        ids = [
            *ASSET_IDS[1:],
            "1" * 18,
            "1" * 19,
            "5\n",
            " 6",
            *map(str, range(40, 60)),
        ]
        line_numbers = self.sample(range(500), 70)
        return [
            {"line_no": n, "asset_id": self.choice(ids), "symbol": self.choice(symbols)}
            for n in line_numbers
        ]

    def swap_quotes(self):
        def make_quote(n):
            amount = json.loads(self.number(0.5))
            return {
                "quote_id": n,
                "batch_id": self.randint(1, 6),
                "quoted_at": at(0, n),
                "asset_id": self.choice(ASSET_IDS[:-1]),
                "amount_out": None if amount is None else str(amount),
                "failure": self.rarely(None, ["no route", ""]),
            }

        return self.with_copies([make_quote(n) for n in range(100)])

    def pool_positions(self):
        def make_token():
            return self.rarely(
                {
                    "symbol": self.choice(SYMBOLS),
                    "decimals": self.rarely(6, [18, None]),
                },
                [None],
                0.05,
            )

        def make_position(batch_id, position_id):
            liquidity_values = [
                "0",
                "9" * 38,
                "1" + "0" * 38,
                "1e3",
                "007",
                "12.5",
                "-1",
                "",
                "NaN",
                " 5",
                None,
            ]
            tick_columns = ("tick_lower", "tick_upper", "pool_tick")
            ticks = {
                name: self.rarely(self.randint(-3, 3) * 600, [None], 0.1)
                for name in tick_columns
            }
            return ticks | {
                "position_id": position_id,
                "batch_id": batch_id,
                "fetched_at": at(batch_id * 20),
                "pool_id": self.rarely(POOL_IDS[position_id % 5], POOL_IDS, 0.1),
                "liquidity": self.rarely(
                    str(10**25 + position_id), liquidity_values, 0.5
                ),
                "sqrt_price": self.rarely(
                    str(int(self.uniform(0.8, 1.2) * 2**96)),
                    [None, "x", "0", "1" + "0" * 45],
                ),
                "token0": make_token(),
                "token1": make_token(),
            }

        return self.with_copies(
            [
                make_position(b, p)
                for b in (1, 2, 4, 7)
                for p in range(60)
                if self.random() < 0.8
            ]
        )

    def pool_hours(self):
        def make_hourly_record(n):
            return {
                "record_id": n,
                "pool_id": self.choice(POOL_IDS),
                "period_start": at(self.choice(HOURS), self.rarely(0, [1, -1], 0.1)),
                "volume_usd": self.rarely(
                    float(self.randint(1, 30)), EDGE_CASE_DOUBLES[:8]
                ),
                "fees_usd": self.rarely(
                    float(self.randint(1, 30)), EDGE_CASE_DOUBLES[:8]
                ),
                "received_at": at(n),
            }

        return self.with_copies([make_hourly_record(n) for n in range(200)])

    def batch_ledger(self):
        def make_entry(n):
            return {
                "row_id": n,
                "feed": self.choice(
                    ["staking", "staking", "prices", "prices", "Prices"]
                ),
                "batch_id": int(
                    at(HOURS[n // 4] + self.rarely(0, [-2, 1])).timestamp()
                ),
                "data_hash": self.choice(["A", "A", "A", "B", "", None]),
                "created_at": at(self.choice(HOURS)),
            }

        return [make_entry(n) for n in range(4 * len(HOURS))]

    def legacy_yields(self):
        raw_values = [
            *(" 1,234.5% ", "", "nan", "inf", "1e2", "4e25", "1_0"),
            *("0.0000000000000000005", "-.5", "\t3\n", "5d", None),
        ]
        rows = [
            {name: self.choice(raw_values) for name in schemas.UNIFIED_MEASURES}
            | {"source": "pool_data", "batch_id": self.choice([1, None])}
            | {"symbol": self.choice(['{"symbol": "A"}', None])}
            for _ in range(30)
        ]
        return [
            {"row_id": n, "inserted_at": at(self.choice(HOURS))} | self.choice(rows)
            for n in range(60)
        ]

    def body(self, feed):
        def make_json_map(keys, make_value):
            return _json_object(
                self.several(
                    lambda: (
                        self.choice([key for key in keys if key is not None]),
                        make_value(),
                    ),
                    7,
                )
            )

        def make_site_entry():
            names = (
                "apy",
                "apyBase",
                "apyReward",
                "tvl",
                "tvm",
                "totalIssuance",
                "holders",
            )
            metrics = {name: self.number() for name in names}
            optional_fields = dict(
                Asset=self.text(SYMBOLS),
                holdersList=self.holder_list(),
                APY=self.number(),
                id='"node"',
            )
            sampled_fields = dict(
                self.sample(sorted(optional_fields.items()), self.randint(0, 2))
            )
            return self.rarely(
                self.record(**metrics, **sampled_fields), EDGE_CASE_NUMBERS
            )

        def make_token():
            identifiers = {
                "id": json.dumps(self.choice(TOKEN_IDS)),
                "symbol": json.dumps(self.choice(SYMBOLS)),
            }
            return self.record(0.01, **identifiers, decimals=self.whole(0, 8))

        def make_pool():
            totals = {
                name: self.number(0.03)
                for name in ("liquidity", "sqrtPrice", "volumeUSD", "feesUSD")
            }
            history = self.several(
                lambda: self.record(
                    volumeUSD=self.number(0.05), feesUSD=self.number(0.05)
                ),
                2,
            )
            counts = {"tick": self.whole(-9, 9), "txCount": self.whole(0, 99)}
            tokens = {"token0": make_token(), "token1": make_token()}
            hourly_data = self.rarely(_json_array(history), ["null", "{}"])
            return self.record(
                0.01,
                id=self.text(POOL_IDS),
                poolHourData=hourly_data,
                **tokens,
                **totals,
                **counts,
            )

        def make_position():
            pool_state = self.record(
                sqrtPrice=self.whole(2**95, 2**97),
                token0=make_token(),
                token1=make_token(),
            )
            bounds = {
                name: self.record(tickIdx=self.whole(-9000, 9000))
                for name in ("tickLower", "tickUpper")
            }
            return self.record(
                id=self.choice(['"p1"', "7", "null"]),
                liquidity=self.number(),
                pool=pool_state,
                **bounds,
            )

        def make_staking_asset():
            string_fields = {
                name: self.text(SYMBOLS)
                for name in ("contractAddress", "symbol", "slug", "baseSlug")
            }
            names = (
                "unstakingTime",
                "users",
                "apr",
                "fee",
                "price",
                "exchangeRatio",
                "supply",
            )
            return self.record(
                0.15, **string_fields, **{name: self.number() for name in names}
            )

        def make_price():
            return self.record(
                0.01,
                assetId=self.rarely(self.text(ASSET_IDS), ["2", "3"]),
                price=self.number(0.15),
            )

        def make_farm():
            return self.record(
                0.1,
                apr=self.number(),
                tokenRewards=self.rarely(self.rewards(), EDGE_CASE_NUMBERS),
            )

        flags = [
            "false",
            "0",
            "0.0",
            '""',
            "[]",
            "{}",
            "null",
            '"false"',
            '"0"',
            "1",
            "NaN",
            "[0]",
        ]
        generators = {
            "site": lambda: make_json_map([*SYMBOLS, "nan"], make_site_entry),
            "staking": lambda: self.record(
                supportedAssets=_json_array(self.several(make_staking_asset))
            ),
            "farm_apr": lambda: make_json_map(ASSET_IDS, self.number),
            "tvl": lambda: _json_array(
                self.several(lambda: self.record(tvl_usd=self.number()), 3)
            ),
            "volume": lambda: _json_array(
                self.several(lambda: self.record(volume_usd=self.number()), 3)
            ),
            "prices": lambda: _json_array(self.several(make_price, 7)),
            "pool_apr": lambda: self.record(
                isSuccess=self.rarely("true", flags, 0.5),
                result=make_json_map(POOL_IDS, self.number),
            ),
            "farming_apr": lambda: self.record(
                code=self.rarely("200", ['"200"', "200.0", "2e2", "500"], 0.4),
                result=self.record(pools=make_json_map(POOL_IDS, make_farm)),
            ),
            "pools": lambda: self.record(
                data=self.record(pools=_json_array(self.several(make_pool, 7)))
            ),
            "positions": lambda: self.record(
                data=self.record(positions=_json_array(self.several(make_position)))
            ),
            "Site": lambda: "{}",
        }
        return self.rarely(generators[feed](), EDGE_CASE_BODIES, 0.1)

    def feed_replies(self):
        pages = ["page-10", "page-9", "página"]
        services = [
            {"site": pages, "staking": pages},
            {"farm_apr": pages, "tvl": ASSET_IDS[:-1], "volume": ASSET_IDS[:-1]},
            {"prices": pages},
            {
                "pool_apr": pages,
                "farming_apr": pages,
                "pools": pages,
                "positions": POOL_IDS,
            },
            {"Site": pages[:1]},
        ]
        rows = []
        for service in services:
            poll = []
            for hour in HOURS[: self.randint(8, 12)]:
                if not poll or self.random() < 0.7:
                    requests = [
                        (feed, key) for feed, keys in service.items() for key in keys
                    ]
                    sampled_requests = self.choices(
                        requests, k=self.rarely(2 * len(requests), [1])
                    )
                    poll = [
                        (feed, key, self.rarely(200, [500, None], 0.1), self.body(feed))
                        for feed, key in sampled_requests
                    ]
                batch_id = int(at(hour).timestamp()) + self.choice([0, 1])
                for feed, key, status, body in poll:
                    fetched_at = at(hour + self.rarely(0, [2], 0.05)) + timedelta(
                        milliseconds=self.randrange(90_000)
                    )
                    request = {"feed": feed, "batch_id": batch_id, "request_key": key}
                    rows.append(
                        request
                        | {"fetched_at": fetched_at, "status": status, "body": body}
                    )
        rows.sort(key=lambda row: row["batch_id"])
        return self.with_copies([{"reply_id": n} | row for n, row in enumerate(rows)])


def write_tables(output_dir, make_rows):
    for name, schema in schemas.INPUTS.items():
        pq.write_table(
            pa.Table.from_pylist(make_rows(name), to_arrow_schema(schema)),
            table_path(output_dir, name),
        )
    return str(output_dir)


def write_edge_case_tables(output_dir, seed):
    generator = EdgeCaseGenerator(seed)
    return write_tables(output_dir, lambda name: getattr(generator, name)())


def write_empty_tables(output_dir):
    return write_tables(output_dir, lambda name: [])
