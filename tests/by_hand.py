"""Row-by-row reference implementations of the JSON jobs in plain Python."""

import json
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from yieldloom.sources.inputs import table_path

INVALID = object()
SITE_FIELDS = [
    "Asset",
    "tvl",
    "tvm",
    "holders",
    "apy",
    "apyBase",
    "apyReward",
    "totalIssuance",
    "holdersList",
]


def table(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def load(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID


def get_nested_value(value, *path, kind=object):
    for segment in path:
        if isinstance(segment, int):
            value = value[segment] if isinstance(value, list) and value else None
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def number(value):
    if (
        isinstance(value, bool)
        or not isinstance(value, int | float | str)
        or "_" in str(value)
    ):
        return None
    try:
        return finite(float(value))
    except ValueError:
        return None


def finite(value):
    return value if value is not None and math.isfinite(value) else None


def whole(value):
    parsed = number(value)
    return (
        int(parsed)
        if parsed is not None and parsed.is_integer() and -(2**31) <= parsed < 2**31
        else None
    )


def fixed(value, places=6):
    if number(value) is None or abs(number(value)) > 1e18:
        return None
    rounded = Decimal(str(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
    if not places:
        return whole(int(rounded))
    return rounded if abs(rounded) < 10 ** (20 - places) else None


def text(value):
    return value if isinstance(value, str | None) else json.dumps(value)


def name(value):
    return (
        None
        if text(value) in ("NaN", "nan", "NAN", "Inf", "INF", "-Inf", "-INF")
        else text(value)
    )


def to_snake_case(field):
    return re.sub("[A-Z]", lambda match: "_" + match[0].lower(), field)


def to_canonical_json(value):
    """Serialize to canonical JSON, so equal values produce identical strings."""
    normalized = json.loads(json.dumps(value), parse_int=float)
    return None if value is None else json.dumps(normalized, sort_keys=True)


def normalize_text(raw_text):
    """Return canonical JSON if the text is valid JSON, otherwise return it unchanged."""
    return raw_text if load(raw_text) is INVALID else to_canonical_json(load(raw_text))


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


class ReferenceReplyJobs:
    def __init__(self, data_dir, keep=lambda row: True):
        self.rows = sorted(
            filter(keep, table(data_dir, "feed_replies")),
            key=lambda row: row["reply_id"],
        )
        self.registry = sorted(
            table(data_dir, "asset_registry"), key=lambda row: row["line_no"]
        )
        self.standing = {
            (row["feed"], row["batch_id"], row["request_key"]): row for row in self.rows
        }
        latest_first = sorted(
            self.rows, key=lambda row: row["fetched_at"], reverse=True
        )
        self.times = {
            row["batch_id"]: row["fetched_at"].replace(microsecond=0)
            for row in latest_first
        }

    def good(self, feed):
        for (reply_feed, batch, request_key), row in sorted(self.standing.items()):
            if (
                reply_feed == feed
                and row["status"] == 200
                and (body := load(row["body"])) is not INVALID
            ):
                yield {"batch_id": batch, "request_key": request_key}, body

    def listed(self, feed, *path):
        for key, body in self.good(feed):
            for pos, item in enumerate(
                get_nested_value(body, *path, kind=list) or [], 1
            ):
                yield key | {"pos": pos}, item

    def keyed(self, feed, *path, when=lambda body: True):
        for key, body in self.good(feed):
            if when(body):
                yield from (
                    (key, *member)
                    for member in (
                        get_nested_value(body, *path, kind=dict) or {}
                    ).items()
                )

    def timed(self, row):
        return row | {"created_at": self.times[row["batch_id"]]}

    def reply_id(self, feed, key):
        return self.standing[feed, key["batch_id"], key["request_key"]]["reply_id"]

    def site_flatten(self):
        for key, entry, value in self.keyed("site"):
            fields = get_nested_value(value, kind=dict) or {}
            extra = {
                field: item
                for field, item in fields.items()
                if field not in SITE_FIELDS
            }
            yield self.timed(
                key
                | {
                    "entry_key": entry,
                    "asset": name(fields.get("Asset", entry)),
                    "scalar_value": fixed(value, 3),
                }
                | {
                    to_snake_case(f): fixed(fields.get(f), 0 if f == "holders" else 6)
                    for f in SITE_FIELDS[1:-1]
                }
                | {
                    "holders_list": to_canonical_json(fields.get("holdersList")),
                    "extra": to_canonical_json(extra or None),
                }
                | {"extra_fields": len(extra)}
            )

    def site_field_types(self):
        field_values = defaultdict(list)
        for key, _, value in self.keyed("site"):
            for field, item in (get_nested_value(value, kind=dict) or {}).items():
                field_values[key["batch_id"], field].append(item)
        null_markers = [
            "",
            *(
                sign + word
                for sign in ("", "+", "-")
                for word in ("nan", "inf", "infinity")
            ),
        ]
        for (batch, field), items in field_values.items():
            numbers = [number(item) for item in items if number(item) is not None]
            n_missing = sum(
                item is None or str(item).lower() in null_markers for item in items
            )
            is_numeric = n_missing + len(numbers) == len(items)
            yield {
                "batch_id": batch,
                "field": field,
                "n_values": len(items),
                "n_missing": n_missing,
                "n_numbers": len(numbers),
                "is_numeric": is_numeric,
                "min_value": min(numbers, default=None) if is_numeric else None,
                "max_value": max(numbers, default=None) if is_numeric else None,
            }

    def site_typed_columns(self):
        string_fields = {
            row["field"] for row in self.site_field_types() if not row["is_numeric"]
        }
        for key, entry, value in self.keyed("site"):
            fields = get_nested_value(value, kind=dict) or {}
            for field in fields.keys() - set(SITE_FIELDS):
                item = (
                    finite(fields[field])
                    if isinstance(fields[field], float)
                    else fields[field]
                )
                typed_value = (
                    ("string", None, normalize_text(name(item)))
                    if field in string_fields
                    else ("double", number(item), None)
                )
                if typed_value[1:] != (None, None):
                    row = key | {
                        "entry_key": entry,
                        "field": field,
                        "asset": name(fields.get("Asset", entry)),
                    }
                    yield row | dict(
                        zip(
                            ("column_type", "number_value", "text_value"),
                            typed_value,
                            strict=True,
                        )
                    )

    def site_schema_drift(self):
        entries = (
            (key["batch_id"], entry, value) for key, entry, value in self.keyed("site")
        )
        objects = [
            (batch, entry, value)
            for batch, entry, value in entries
            if isinstance(value, dict)
        ]
        for field in {field for *_, value in objects for field in value} - set(
            SITE_FIELDS
        ):
            batches = {batch for batch, _, value in objects if field in value}
            assets = {entry for _, entry, value in objects if field in value}
            yield {
                "field": field,
                "first_batch_id": min(batches),
                "last_batch_id": max(batches),
                "n_batches": len(batches),
                "n_assets": len(assets),
                "still_sent": objects[-1][0] in batches,
            }

    def deep_clean_json(self):
        def clean(value, counts):
            if isinstance(value, dict):
                return {key: clean(item, counts) for key, item in value.items()}
            if isinstance(value, list):
                return [clean(item, counts) for item in value]
            should_replace = isinstance(value, int | float) and not abs(value) <= 1e308
            counts["n_leaves"] += 1
            counts["n_replaced"] += should_replace
            return None if should_replace else value

        for key, body in self.good("site"):
            counts = {"n_leaves": 0, "n_replaced": 0}
            cleaned = to_canonical_json(clean(body, counts))
            yield {
                "reply_id": self.reply_id("site", key),
                "batch_id": key["batch_id"],
                "clean_body": cleaned,
            } | counts

    def staking_decode(self):
        decimal_defaults = {
            "apr": 0,
            "fee": 10,
            "price": 0,
            "exchangeRatio": 1,
            "supply": 0,
        }
        for key, item in self.listed("staking", "supportedAssets"):
            if isinstance(item, dict):
                yield self.timed(
                    key
                    | {
                        to_snake_case(f): name(item.get(f, ""))
                        for f in ("contractAddress", "symbol", "slug", "baseSlug")
                    }
                    | {
                        to_snake_case(f): fixed(item.get(f, 0), 0)
                        for f in ("unstakingTime", "users")
                    }
                    | {
                        to_snake_case(f): fixed(item.get(f, default))
                        for f, default in decimal_defaults.items()
                    }
                )

    def staking_ingest(self):
        decoded = {
            "site": list(self.site_flatten()),
            "staking": list(self.staking_decode()),
        }
        source_columns = {
            "site": ("asset", "apy", "tvl"),
            "staking": ("symbol", "apr", "price"),
            "ledger": (None,) * 3,
        }
        previous_snapshot = None
        for batch in sorted(
            {batch for feed, batch, _ in self.standing if feed in decoded}
        ):
            batch_rows = [
                (kind, row)
                for kind, rows in decoded.items()
                for row in rows
                if row["batch_id"] == batch
            ]
            snapshot = [(kind, list(row.values())[3:-1]) for kind, row in batch_rows]
            if snapshot != previous_snapshot:
                for kind, row in [*batch_rows, ("ledger", {})]:
                    projected = dict(
                        zip(
                            ("name", "rate", "amount"),
                            map(row.get, source_columns[kind]),
                            strict=True,
                        )
                    )
                    yield self.timed({"batch_id": batch, "kind": kind} | projected)
            previous_snapshot = snapshot

    def farm_apr_decode(self):
        for (batch, asset), value in {
            (k["batch_id"], a): v for k, a, v in self.keyed("farm_apr")
        }.items():
            failure = normalize_text(text(value)) if number(value) is None else None
            yield {
                "batch_id": batch,
                "asset_id": asset,
                "farm_apr": number(value),
                "failure": failure,
            }

    def asset_stats_decode(self):
        tvl = {
            tuple(key.values()): number(get_nested_value(body, 0, "tvl_usd"))
            for key, body in self.good("tvl")
        }
        volume = {
            tuple(key.values()): number(get_nested_value(body, -1, "volume_usd"))
            for key, body in self.good("volume")
        }
        for key in {
            request[1:] for request in self.standing if request[0] in ("tvl", "volume")
        }:
            yield {
                "batch_id": key[0],
                "asset_id": key[1],
                "tvl_usd": tvl.get(key),
                "volume_usd": volume.get(key),
            }

    def lines(self):
        return [
            entry | {"symbol": None} if entry["symbol"] in ("", "N/A") else entry
            for entry in self.registry
        ]

    def yield_ingest(self):
        symbols = {entry["asset_id"]: entry["symbol"] for entry in self.lines()}
        stats_by_key = {
            (row["batch_id"], row["asset_id"]): row for row in self.asset_stats_decode()
        }
        for batch, asset, farm_apr, _ in (
            row.values() for row in self.farm_apr_decode()
        ):
            if farm_apr is not None and symbols:
                stats = stats_by_key.get((batch, asset), {})
                tvl = stats.get("tvl_usd") or 0.0
                volume = stats.get("volume_usd") or 0.0
                fee_apr = volume * 0.0025 * 365 / tvl * 100 if tvl > 0 else 0.0
                metrics = dict(
                    farm_apr=farm_apr,
                    pool_apr=fee_apr,
                    total_apr=farm_apr + fee_apr,
                    tvl_usd=tvl,
                    volume_usd=volume,
                )
                rounded = {
                    column: finite(round(value, 2)) for column, value in metrics.items()
                }
                yield self.timed(
                    {
                        "batch_id": batch,
                        "asset_id": asset,
                        "symbol": symbols.get(asset, "N/A"),
                    }
                    | rounded
                )

    def price_decode(self):
        complete_entries = (
            (key, item)
            for key, item in self.listed("prices")
            if self.has_keys(item, "assetId", "price")
        )
        for (batch, asset), price in {
            (k["batch_id"], text(i["assetId"])): i["price"] for k, i in complete_entries
        }.items():
            error = "negative_price" if (number(price) or 0) < 0 else None
            if number(price) is None and str(price).lower() not in (
                "none",
                "nan",
                "inf",
                "+inf",
                "infinity",
            ):
                error = "unreadable_price"
            if asset is not None:
                yield {
                    "batch_id": batch,
                    "asset_id": asset,
                    "price_usdt": number(price),
                    "fault": error,
                }

    @staticmethod
    def has_keys(item, *keys):
        return isinstance(item, dict) and all(key in item for key in keys)

    def price_polls(self):
        """Yield ``(batch_id, rows, skip_reason)`` per price poll. The reason is None if the rows are stored."""
        malformed_batches = {
            key["batch_id"]
            for key, item in self.listed("prices")
            if not self.has_keys(item, "assetId", "price")
        }
        polls, previous_snapshot = defaultdict(dict), None
        for row in self.price_decode():
            if row["price_usdt"] != 0:
                polls[row["batch_id"]][row["asset_id"]] = row
        for batch in sorted(polls.keys() | malformed_batches):
            rows = [
                entry | polls[batch][entry["asset_id"]]
                for entry in self.lines()
                if entry["asset_id"] in polls[batch]
            ]
            snapshot = select_columns(rows, "asset_id", "symbol", "price_usdt")
            if batch in malformed_batches or any(row["fault"] for row in rows):
                yield batch, rows, (
                    "bad_structure" if batch in malformed_batches else "bad_price"
                )
            elif rows:
                yield batch, rows, (
                    "unchanged" if snapshot == previous_snapshot else None
                )
                previous_snapshot = snapshot

    def price_ingest(self):
        rows = [
            row
            for _, batch_rows, skip_reason in self.price_polls()
            if not skip_reason
            for row in batch_rows
        ]
        return map(
            self.timed,
            select_columns(
                rows, "batch_id", "line_no", "asset_id", "symbol", "price_usdt"
            ),
        )

    def set_aside_listing(self):
        def make_rejection(
            level,
            feed,
            reason,
            item=None,
            *,
            batch_id,
            request_key=None,
            reply_id=None,
            **_,
        ):
            if level == "entry":
                reply_id = self.standing[feed, batch_id, request_key]["reply_id"]
            source_keys = {
                "batch_id": batch_id,
                "reply_id": reply_id,
                "request_key": request_key,
            }
            return (
                {"level": level, "feed": feed}
                | source_keys
                | {"item": item, "reason": reason}
            )

        yield from (make_rejection("reply", **row) for row in self.reply_quarantine())
        for key, asset, value in {
            (k["batch_id"], a): (k, a, v) for k, a, v in self.keyed("farm_apr")
        }.values():
            if number(value) is None:
                reason = (
                    "farm_error" if self.has_keys(value, "error") else "not_a_number"
                )
                yield make_rejection("entry", "farm_apr", reason, asset, **key)
        positions = (
            row
            for row in self.position_decode()
            if None not in (row | {"position_id": ""}).values()
        )
        for feed, path, rows in (
            ("staking", ["supportedAssets"], self.staking_decode()),
            ("pools", ["data", "pools"], self.pool_decode()),
            ("positions", ["data", "positions"], positions),
        ):
            valid_keys = {
                (row["batch_id"], row["request_key"], row["pos"]) for row in rows
            }
            malformed_keys = (
                key
                for key, _ in self.listed(feed, *path)
                if tuple(key.values()) not in valid_keys
            )
            yield from (
                make_rejection("entry", feed, "malformed", str(key["pos"]), **key)
                for key in malformed_keys
            )
        yield from (
            make_rejection("poll", "prices", skip_reason, batch_id=batch)
            for batch, _, skip_reason in self.price_polls()
            if skip_reason
        )
        polled_batches = {
            batch for feed, batch, _ in self.standing if feed in ("site", "staking")
        }
        skipped_batches = polled_batches - {
            row["batch_id"] for row in self.staking_ingest()
        }
        yield from (
            make_rejection("poll", "staking", "unchanged", batch_id=batch)
            for batch in skipped_batches
        )

    def pool_apr_decode(self):
        fee_entries = self.keyed(
            "pool_apr", "result", when=lambda body: get_nested_value(body, "isSuccess")
        )
        farm_entries = self.keyed(
            "farming_apr",
            "result",
            "pools",
            when=lambda body: get_nested_value(body, "code") == 200,
        )
        fee_aprs = {(key["batch_id"], pool): value for key, pool, value in fee_entries}
        farms = {(key["batch_id"], pool): value for key, pool, value in farm_entries}
        for key in fee_aprs | farms:
            rewards = get_nested_value(farms.get(key), "tokenRewards", kind=dict) or {}
            yield {
                "batch_id": key[0],
                "pool_id": key[1],
                "pools_apr": number(fee_aprs.get(key)),
                "farming_apr": number(get_nested_value(farms.get(key), "apr")),
                "token_rewards": to_canonical_json(rewards),
                "reward_tokens": len(rewards),
            }

    def pool_decode(self):
        for key, pool in self.listed("pools", "data", "pools"):
            row = key | {"pool_id": get_nested_value(pool, "id", kind=str)}
            nullable_columns = (
                set()
                if get_nested_value(pool, "poolHourData", kind=list)
                else {"volume_usd_24h_ago", "fees_usd_24h_ago"}
            )
            for token in ("token0", "token1"):
                for field in ("id", "symbol", "name"):
                    column = f"{token}_{field}".replace("token0_symbol", "symbol")
                    row[column] = text(get_nested_value(pool, token, field))
                    nullable_columns.add(column)
                row[f"{token}_decimals"] = whole(
                    get_nested_value(pool, token, "decimals")
                )
            row |= {
                to_snake_case(field): number(get_nested_value(pool, field))
                for field in ("liquidity", "sqrtPrice")
            }
            row |= {
                to_snake_case(field): whole(get_nested_value(pool, field))
                for field in ("tick", "txCount")
            }
            for metric in ("volume", "fees"):
                row[f"{metric}_usd_current"] = number(
                    get_nested_value(pool, f"{metric}USD")
                )
                row[f"{metric}_usd_24h_ago"] = number(
                    get_nested_value(pool, "poolHourData", 0, f"{metric}USD")
                )
            if all(
                value is not None or column in nullable_columns
                for column, value in row.items()
            ):
                yield self.timed(row)

    def position_decode(self):
        for key, item in self.listed("positions", "data", "positions"):
            if key["pos"] == 1:
                pool = get_nested_value(item, "pool")
            if isinstance(item, dict):
                yield key | {
                    "position_id": text(item.get("id")),
                    "tick_lower": whole(get_nested_value(item, "tickLower", "tickIdx")),
                    "tick_upper": whole(get_nested_value(item, "tickUpper", "tickIdx")),
                    "liquidity": number(item.get("liquidity")),
                    "sqrt_price": number(get_nested_value(pool, "sqrtPrice")),
                    "token0_decimals": whole(
                        get_nested_value(pool, "token0", "decimals")
                    ),
                    "token1_decimals": whole(
                        get_nested_value(pool, "token1", "decimals")
                    ),
                }

    def pool_ingest(self):
        reserves = defaultdict(lambda: [0.0, 0.0])
        for batch, pool, _, _, *position_values in (
            row.values() for row in self.position_decode()
        ):
            if None not in position_values and position_values[2] > 0:
                *ticks, liquidity, sqrt_price_x96, decimals0, decimals1 = (
                    position_values
                )
                sqrt_lower, sqrt_upper = sorted(
                    math.sqrt(1.0001**tick) for tick in ticks
                )
                sqrt_price = sorted([sqrt_lower, sqrt_price_x96 / 2**96, sqrt_upper])[1]
                reserves[batch, pool][0] += (
                    liquidity
                    * (sqrt_upper - sqrt_price)
                    / (sqrt_price * sqrt_upper)
                    / 10.0**decimals0
                )
                reserves[batch, pool][1] += (
                    liquidity * (sqrt_price - sqrt_lower) / 10.0**decimals1
                )
        aprs = {
            (row["batch_id"], row["pool_id"]): row for row in self.pool_apr_decode()
        }
        for pool in self.pool_decode():
            [row] = select_columns(
                [pool],
                "batch_id",
                "request_key",
                "pos",
                "pool_id",
                "symbol",
                "token1_symbol",
            )
            for metric in ("volume_usd", "fees_usd"):
                current = pool[f"{metric}_current"]
                previous = pool[f"{metric}_24h_ago"]
                row |= {
                    f"{metric}_current": current,
                    f"{metric}_24h": None if previous is None else current - previous,
                }
            row["amount_token0"], row["amount_token1"] = map(
                finite, reserves[row["batch_id"], row["pool_id"].lower()]
            )
            for column in ("pools_apr", "farming_apr"):
                row[column] = (
                    aprs.get((row["batch_id"], row["pool_id"]), {}).get(column) or 0.0
                )
            yield self.timed(
                row | {"final_apr": finite(row["pools_apr"] + row["farming_apr"])}
            )

    def reply_quarantine(self):
        expected_shapes = {
            **dict.fromkeys(["site", "farm_apr"], (dict,)),
            **dict.fromkeys(["tvl", "volume", "prices"], (list,)),
            "staking": (list, "supportedAssets"),
            "pools": (list, "data", "pools"),
            "positions": (list, "data", "positions"),
            "pool_apr": (dict, "result"),
            "farming_apr": (dict, "result", "pools"),
        }
        reply_counts = Counter(row["reply_id"] for row in self.rows)
        for row in {row["reply_id"]: row for row in self.rows}.values():
            feed, body = row["feed"], load(row["body"])
            expected_type, *path = expected_shapes.get(feed, (bytes,))
            is_api_error = {
                "pool_apr": not get_nested_value(body, "isSuccess"),
                "farming_apr": get_nested_value(body, "code") != 200,
            }.get(feed)
            checks = {
                "superseded": self.reply_id(feed, row) != row["reply_id"],
                "bad_status": row["status"] != 200,
                "empty_body": not (row["body"] or "").strip(" \t\r\n"),
                "bad_json": body is INVALID,
                "wrong_shape": is_api_error
                or get_nested_value(body, *path, kind=expected_type) is None,
            }
            if reason := next(
                (reason for reason, applies in checks.items() if applies), None
            ):
                [key] = select_columns(
                    [row], "reply_id", "feed", "batch_id", "request_key"
                )
                yield key | {"reason": reason, "copies": reply_counts[row["reply_id"]]}

    def required_keys_check(self):
        rules = {
            "prices": ([], ["assetId", "price"]),
            "staking": (["supportedAssets"], ["symbol", "apr", "price"]),
        }
        for feed, (path, required_keys) in rules.items():
            rows = []
            for key, body in self.good(feed):
                items = get_nested_value(body, *path, kind=list)
                invalid_items = [
                    item
                    for item in items or []
                    if not self.has_keys(item, *required_keys)
                ]
                counts = (
                    (None, None) if items is None else (len(items), len(invalid_items))
                )
                rows.append(
                    {
                        "reply_id": self.reply_id(feed, key),
                        "feed": feed,
                        "batch_id": key["batch_id"],
                    }
                    | {
                        "n_records": counts[0],
                        "n_failing": counts[1],
                        "valid": counts[1] == 0,
                    }
                )
            failed_batches = {row["batch_id"] for row in rows if not row["valid"]}
            yield from (
                row | {"batch_valid": row["batch_id"] not in failed_batches}
                for row in rows
            )


def get_latest_per_day(rows, key_column):
    sorted_rows = sorted(
        rows, key=lambda row: (row["created_at"], row["batch_id"], row["row_id"])
    )
    return {
        (row["created_at"].date(), row[key_column].lower()): row
        for row in sorted_rows
        if row[key_column] is not None
    }


def holders_by_network(data_dir):
    entries = defaultdict(list)
    for (day, asset), row in get_latest_per_day(
        table(data_dir, "site_metrics"), "asset"
    ).items():
        for entry in get_nested_value(load(row["holders_list"]), kind=list) or []:
            network = get_nested_value(entry, "network", kind=str)
            holders = whole(get_nested_value(entry, "holders"))
            if asset and None not in (network, holders):
                entries[day, network.lower()].append((asset, holders))
    for (day, network), holder_counts in entries.items():
        yield {
            "day": day,
            "network": network,
            "holders": sum(n for _, n in holder_counts),
            "n_assets": len(dict(holder_counts)),
        }


def reward_token_summary(data_dir):
    def normalize_quotes(match):
        return match[0] if match[1] is None else json.dumps(match[1])

    rates = defaultdict(list)
    for (day, _), row in get_latest_per_day(
        table(data_dir, "pool_metrics"), "pool_id"
    ).items():
        rewards = load(
            re.sub(
                r""""(?:[^"\\]|\\.)*"|'([^']*)'""",
                normalize_quotes,
                row["token_rewards"] or "",
            )
        )
        for token, rate in (get_nested_value(rewards, kind=dict) or {}).items():
            if number(rate) is not None:
                rates[day, token].append(number(rate))
    for (day, token), aprs in rates.items():
        metrics = {
            "n_pools": len(aprs),
            "mean_apr": sum(aprs) / len(aprs),
            "max_apr": max(aprs),
        }
        yield {"day": day, "reward_token": token} | metrics


def token_route_prices(pools, reference_prices):
    symbols, edges = {}, []
    for pool in sorted(pools, key=lambda pool: pool["row_id"]):
        ids = [
            pool[column] and pool[column].lower()
            for column in ("token0_id", "token1_id")
        ]
        symbols |= {ids[1]: pool["token1_symbol"]} | {ids[0]: pool["symbol"]}
        decimals = [pool["token0_decimals"], pool["token1_decimals"]]
        if (
            None not in ids + decimals
            and min(finite(pool[column]) or 0 for column in ("liquidity", "sqrt_price"))
            > 0
        ):
            rate = (pool["sqrt_price"] / 2**96) ** 2 * 10.0 ** (
                decimals[0] - decimals[1]
            )
            rank = (pool["liquidity"], -pool["row_id"])
            edges += [(rank, ids[1], ids[0], rate), (rank, ids[0], ids[1], 1 / rate)]
    symbols.pop(None, None)
    prices = {
        row["price_key"]: float(row["price"])
        for row in reference_prices
        if (row["price"] or 0) > 0
    }
    routes = {
        token: (0, None, prices[s.lower()])
        for token, s in symbols.items()
        if s and s.lower() in prices
    }
    while frontier := {
        target: (routes[source][0] + 1, -rank[1], routes[source][2] * rate)
        for rank, source, target, rate in sorted(edges)
        if source in routes and target not in routes
    }:
        routes |= frontier
    for token, symbol in symbols.items():
        hops, via_row_id, price = routes.get(token, (None,) * 3)
        yield {
            "token_id": token,
            "symbol": symbol,
            "hops": hops,
            "via_row_id": via_row_id,
            "price": price,
        }


def validator_daily_health(data_dir):
    def parse_count(fields, field):
        return (
            whole(fields.get(field)) if (whole(fields.get(field)) or 0) >= 0 else None
        )

    def parse_rate(value):
        return number(re.sub("[,%]", "", value) if isinstance(value, str) else value)

    daily_polls, slashes = defaultdict(dict), {}
    for row in sorted(table(data_dir, "site_metrics"), key=lambda row: row["row_id"]):
        if row["asset"] and isinstance(fields := load(row["extra"]), dict):
            sort_key = row["created_at"], row["batch_id"]
            daily_polls[row["asset"].lower(), row["created_at"].date()][
                row["batch_id"]
            ] = (sort_key, fields)
    for (asset, day), polls in sorted(daily_polls.items()):
        node_counts = [
            (parse_count(fields, "online_node"), parse_count(fields, "total_node"))
            for _, fields in polls.values()
        ]
        online, total = (
            sum(pair[index] for pair in node_counts if None not in pair)
            for index in (0, 1)
        )
        _, latest = max(polls.values())
        previous_slashes, slashes[asset] = slashes.get(asset), parse_count(
            latest, "slash_num"
        )
        yield {
            "asset": asset,
            "day": day,
            "n_polls": len(polls),
            "online_share": online / total if total else None,
            "node_id": (
                str(latest["id"]) if type(latest.get("id")) in (str, int) else None
            ),
            "total_node": parse_count(latest, "total_node"),
            "slash_num": slashes[asset],
            "new_slashes": (
                None
                if None in (previous_slashes, slashes[asset])
                else slashes[asset] - previous_slashes
            ),
        } | {
            to_snake_case(field): parse_rate(latest.get(field))
            for field in ("stakingApy", "mevApy", "gasFeeApy")
        }
