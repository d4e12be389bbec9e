"""Track which landed files a reader has processed and which polls each file contains.

Files are identified by path, size and modification time. A high-water mark on modification time alone would miss
files moved or restored into the directory. New files are detected from metadata, without opening any files.
"""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom import schemas
from yieldloom.feeds.replies import service_of_reply
from yieldloom.schemas import LONG, TEXT, TIMESTAMP
from yieldloom.session import get_shuffle_partitions
from yieldloom.sources.files import Location
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.tables import AppendTable
from yieldloom.sources.warehouse import Warehouse

FILES_SCHEMA = schemas.build_schema(
    file_path=TEXT, file_size=LONG, file_modification_time=TIMESTAMP
)
# One row per file and poll. A file with no replies has a single row with null poll columns.
FILE_POLLS_SCHEMA = schemas.build_schema(FILES_SCHEMA, service=TEXT, batch_id=LONG)


def file_metadata_columns() -> list[Column]:
    """Return the metadata columns that identify a row's source file."""
    return [F.col(f"_metadata.{name}") for name in FILES_SCHEMA.names]


def read_files(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Read only the given Parquet files. ``paths`` are URL-encoded, as reported by ``_metadata.file_path``."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths
    ]
    return spark.read.schema(schema).parquet(*escaped_paths)


def read_reply_files(files_df: DataFrame) -> DataFrame | None:
    """Read replies and file metadata from the files listed in ``files_df``. Return None if there are no files."""
    paths = sorted(
        path for (path,) in files_df.select("file_path").distinct().collect()
    )
    return (
        read_files(files_df.sparkSession, schemas.FEED_REPLIES, paths).select(
            "*", *file_metadata_columns()
        )
        if paths
        else None
    )


def get_polls_per_file(replies_df: DataFrame) -> DataFrame:
    """Return the distinct polls per file from replies with file metadata, without reading reply bodies."""
    return replies_df.select(
        *FILES_SCHEMA.names, service_of_reply(), "batch_id"
    ).distinct()


class LandingIndex:
    """An index of the files processed by one reader. Readers that progress independently need distinct names."""

    def __init__(self, warehouse: Warehouse, reader_name: str):
        self._spark = warehouse.spark
        self._table = AppendTable(
            warehouse.spark,
            f"{warehouse.path('landed_files')}/{reader_name}",
            FILE_POLLS_SCHEMA,
        )

    def contents(self) -> DataFrame:
        return self._table.read()

    def discover(self, directory: str) -> DataFrame | None:
        """Return the unprocessed files under ``directory`` with their polls, or None if there are no new files."""
        new_files_df = checkpointed(
            list_files(self._spark, directory).join(
                self.contents(), FILES_SCHEMA.names, "left_anti"
            )
        )
        replies_df = read_reply_files(new_files_df)
        return (
            None
            if replies_df is None
            else checkpointed(
                new_files_df.join(
                    get_polls_per_file(replies_df), FILES_SCHEMA.names, "left"
                )
            )
        )

    def enter(self, file_polls_df: DataFrame) -> None:
        """Mark files as processed. Call this last so that the files are rediscovered if the run is interrupted."""
        self._table.append(file_polls_df, "files")
        self._table.consolidate()


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List data files under ``directory`` recursively. No files are opened because ``content`` is not selected."""
    if not Location(spark, directory).exists():
        return schemas.create_empty_df(spark, FILES_SCHEMA)
    files_df = spark.read.load(directory, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(*file_metadata_columns()).coalesce(
        get_shuffle_partitions(spark)
    )
