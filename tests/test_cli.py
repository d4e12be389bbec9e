"""End-to-end CLI tests, from ingesting landed replies to reporting on the warehouse."""

import json

import pytest

from tests.helpers import assert_tables_equal, at, replies, make_reply, values
from yieldloom.cli import main
from yieldloom.plans import ingest
from yieldloom.sources.warehouse import Warehouse


@pytest.fixture
def inputs(spark, tmp_path):
    (tmp_path / "assets.csv").write_text("ID,Symbol\n1,DOT\n99,FAR\n")
    replies(
        spark,
        make_reply("site", 1, {"DOT": {"apy": 7}}),
        make_reply("farm_apr", 2, {"1": 9, "99": 3}),
        make_reply("prices", 3, [{"assetId": "1", "price": 4}]),
    ).write.parquet(f"{tmp_path}/landing/day-1")
    return ["--landing", f"{tmp_path}/landing", "--registry", f"{tmp_path}/assets.csv"]


def test_pipeline_end_to_end(spark, inputs, warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    for command in (
        ["upgrade"],
        ["run", *inputs],
        ["unify"],
        ["merge"],
        ["backfill", "--day", "2025-03-07"],
    ):
        assert main([*command, *warehouse_args]) == 0

    query = "SELECT chain, apy, price FROM offers WHERE apy > :least"
    bindings = ["--alias", "offers=unified_yields", "--parameter", "least=5"]
    main(["sql", query, *bindings, "--output", f"{tmp_path}/found", *warehouse_args])
    actual = values(spark.read.parquet(f"{tmp_path}/found"), "chain", "apy", "price")
    assert actual == [("bifrost", 7, 4)] * 2 + [("hydration", 9, 4)] * 2

    for command in (["repair", *inputs], ["compact"], ["archive"]):
        assert main([*command, *warehouse_args]) == 0
    for name, day_args in (("current", []), ("archived", ["--day", "2025-03-09"])):
        main(["document", *day_args, "--output", f"{tmp_path}/{name}", *warehouse_args])
        document = json.loads(
            "".join(
                part.read_text() for part in sorted(tmp_path.glob(f"{name}/part-*"))
            )
        )
        assert document["hydration_price_data"] == [
            {"asset_id": "1", "symbol": "DOT", "price_usdt": 4}
        ]

    main(["report", "cross_chain_spread", "--data", warehouse.root])
    assert "2025-03-07" in capsys.readouterr().out
    main(["health", *inputs[:2], *warehouse_args])
    checks = json.loads(capsys.readouterr().out)["checks"]
    assert (checks["unified_job"], checks["site"]) == ("ok", "failed")


def test_stream_once_matches_batch_ingest(spark, inputs, warehouse):
    stream_warehouse = Warehouse.fresh(spark)
    main(["ingest", "yields", *inputs, "--warehouse", warehouse.root])
    main(["stream", "yields", "--once", *inputs, "--warehouse", stream_warehouse.root])
    assert_tables_equal(
        ingest.read_stored_yields(stream_warehouse),
        ingest.read_stored_yields(warehouse),
    )


def test_ingestion_lookup_and_retention_commands(
    spark, inputs, warehouse, tmp_path, capsys
):
    warehouse_args = ["--warehouse", warehouse.root]
    assert main(["drain", *inputs, "--max-bytes", "1000000", *warehouse_args]) == 0
    replies(spark, make_reply("farm_apr", 30, {"1": 4}), first_id=9).write.parquet(
        f"{tmp_path}/landing/day-2"
    )
    assert main(["update", *inputs, *warehouse_args]) == 0
    main(
        [
            "lookup",
            "asset_yields",
            "--as-of",
            at(29).isoformat(),
            "--output",
            f"{tmp_path}/then",
            *warehouse_args,
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/then"), "farm_apr") == [3, 9]
    main(
        [
            "retain",
            "--archive",
            f"{tmp_path}/archive",
            "--cutoff",
            at(24).isoformat(),
            *warehouse_args,
        ]
    )
    assert "asset_yields 1 2" in capsys.readouterr().out
    main(["widen", *inputs[:2], "--output", f"{tmp_path}/wide"])
    assert values(spark.read.parquet(f"{tmp_path}/wide"), "asset") == ["DOT"]


def test_core_assets_flag_excludes_high_ids(inputs, warehouse):
    main(["ingest", "yields", "--core-assets", *inputs, "--warehouse", warehouse.root])
    assert values(warehouse.read("asset_yields"), "symbol") == ["DOT"]


@pytest.mark.parametrize(
    ("options", "exit_code"),
    [([], 0), (["--feed", "prices"], 0), (["--feed", "site"], 1)],
)
def test_health_exits_nonzero_only_when_selected_feed_is_stale(
    inputs, options, exit_code
):
    assert (
        main(["health", *inputs[:2], "--as-of", at(4).isoformat(), *options])
        == exit_code
    )
