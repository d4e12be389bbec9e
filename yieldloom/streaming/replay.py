"""Replay an archived table through a stream in chunks."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldloom.operators.frames import quantile_bounds
from yieldloom.session import run_together
from yieldloom.sources.files import Location, ManagedFolder
from yieldloom.sources.inputs import read_table
from yieldloom.sources.warehouse import Warehouse


def landing_folder(warehouse: Warehouse, table: str) -> str:
    """Return the landing folder for a table's replayed files."""
    return f"{warehouse.path('landing')}/{table}"


def write_to_landing(df: DataFrame, folder: str, subfolder: str) -> None:
    """Atomically write ``df`` to ``subfolder`` of a landing folder, unless that subfolder already exists."""
    spark = df.sparkSession
    target = Location(spark, f"{folder}/{subfolder}")
    if not target.exists():
        staging_folder = ManagedFolder(spark, f"{folder}/_staged/{uuid.uuid4().hex}")
        df.write.parquet(staging_folder.path, mode="append")
        staging_folder.move_to(target)


def replay(
    tables: Mapping[str, DataFrame],
    order_col: str,
    run_once: Callable[[], None],
    warehouse: Warehouse,
) -> None:
    """Land ``tables`` in chunks ordered by ``order_col``, restarting the stream after each chunk.

    Each chunk is written atomically to a folder named after its maximum ``order_col`` value. A later call
    resumes from that high-water mark, so no row is written twice, and runs the stream at least once.
    """

    def get_pending_rows(name: str) -> DataFrame:
        folders = Location(warehouse.spark, landing_folder(warehouse, name)).find(
            "through_*"
        )
        written_bounds = [int(folder.removeprefix("through_")) for folder in folders]
        return (
            tables[name].filter(F.col(order_col) > max(written_bounds))
            if written_bounds
            else tables[name]
        )

    def compute_chunk_bounds(name: str) -> list[int]:
        return sorted(set(quantile_bounds(get_pending_rows(name), order_col)))

    def write_chunk(name: str, upper_bound: int | None) -> None:
        if upper_bound is not None:
            write_to_landing(
                get_pending_rows(name).filter(F.col(order_col) <= upper_bound),
                landing_folder(warehouse, name),
                f"through_{upper_bound}",
            )

    bounds_per_table = run_together(
        warehouse.spark, *(partial(compute_chunk_bounds, name) for name in tables)
    )
    for upper_bounds in zip_longest(*bounds_per_table):
        run_together(
            warehouse.spark,
            *(
                partial(write_chunk, *chunk)
                for chunk in zip(tables, upper_bounds, strict=True)
            ),
        )
        run_once()
    if not any(bounds_per_table):
        run_once()


def replay_table(
    data_dir: str,
    table: str,
    order_col: str,
    start_stream: Callable[..., StreamingQuery],
    warehouse: Warehouse,
) -> None:
    """Replay one table from ``data_dir`` through ``start_stream(folder, warehouse)``."""
    df = read_table(warehouse.spark, data_dir, table)
    folder = landing_folder(warehouse, table)
    replay(
        {table: df},
        order_col,
        lambda: start_stream(folder, warehouse, every=None).awaitTermination(),
        warehouse,
    )
