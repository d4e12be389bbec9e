"""Publish targets for polls and documents: a SQL database or directory-based tables.

Each target keeps a manifest recording which version of each poll is in each table. The manifest is updated
atomically with the rows, so missing data can be determined from the target alone, even after a failed attempt.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom import schemas
from yieldloom.functions.times import truncate_to_seconds
from yieldloom.schemas import INT, LONG, TEXT, TIMESTAMP
from yieldloom.session import run_together
from yieldloom.sources.jdbc import TableChange, JdbcStore
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.tables import AppendTable, PartitionOverwriteTable
from yieldloom.sources.warehouse import week_of_poll, with_service

MANIFEST = "published_polls"
DOCUMENTS = "documents"
MANIFEST_KEYS = ["target_table", "service", "batch_id"]
# A poll's version consists of the ingest run that produced it and its count of imported (not ingested) rows.
TARGET_SCHEMAS = schemas.WAREHOUSE | {
    MANIFEST: schemas.build_schema(
        target_table=TEXT,
        service=TEXT,
        batch_id=LONG,
        run=TEXT,
        n_imported=LONG,
        n_rows=LONG,
    ),
    DOCUMENTS: schemas.build_schema(
        doc_no=INT, payload=TEXT, data_hash=TEXT, created_at=TIMESTAMP
    ),
}
PAYLOAD_LINES_SCHEMA = schemas.build_schema(
    doc_no=INT, block=LONG, place=LONG, line=TEXT
)


def truncate_timestamps(df: DataFrame) -> DataFrame:
    """Truncate all timestamp columns to seconds, since many SQL databases do not store fractional seconds."""
    return df.withColumns(
        {
            name: truncate_to_seconds(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )


@dataclass(frozen=True)
class SqlTarget:
    """A publish target backed by a SQL database. ``names`` overrides the default table names."""

    store: JdbcStore
    names: Mapping[str, str] = field(default_factory=dict)

    def name(self, table: str) -> str:
        return self.names.get(table, table)

    def create(self, table: str) -> None:
        self.store.create(
            self.name(table),
            like=schemas.create_empty_df(self.store.spark, TARGET_SCHEMAS[table]),
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with predicate pushdown disabled, since some databases cannot compare their text type."""
        partition_column = "doc_no" if table == DOCUMENTS else "batch_id"
        return self.store.read(
            self.name(table), partition_column, pushDownPredicate="false"
        )

    def replace_polls(
        self, manifest_df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> None:
        """Upsert ``manifest_df`` and replace its polls with the rows in ``tables``, in a single transaction."""

        def build_change(table: str, df: DataFrame) -> TableChange:
            polls_df = manifest_df.filter(F.col("target_table") == self.name(table))
            key_exprs = (
                ["batch_id", "service AS feed"]
                if table == "batch_ledger"
                else ["batch_id"]
            )
            return TableChange(
                self.name(table),
                truncate_timestamps(df),
                polls_df.selectExpr(*key_exprs),
            )

        manifest_change = TableChange(
            self.name(MANIFEST), manifest_df, manifest_df.select(MANIFEST_KEYS)
        )
        self.store.apply(
            [*(build_change(*item) for item in tables.items()), manifest_change]
        )

    def add_document(self, metadata_df: DataFrame, fragments_df: DataFrame) -> None:
        """Append the single row in ``metadata_df`` with a payload of the fragments concatenated in ``place`` order.

        A SQL column value cannot be sent in chunks, so a single task holds the entire payload in memory.
        """
        sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "fragment")))[
            "fragment"
        ]
        combined_df = metadata_df.unionByName(fragments_df, allowMissingColumns=True)
        document_df = combined_df.agg(
            F.array_join(sorted_fragments, "\n").alias("payload"),
            *(F.max(c).alias(c) for c in metadata_df.columns),
        )
        self.store.append(truncate_timestamps(document_df), self.name(DOCUMENTS))

    def payload_lines(self) -> DataFrame:
        """Return one row per payload ``line``. Sort by ``block`` and ``place`` to restore a document's line order."""
        lines = F.posexplode(F.split("payload", "\n")).alias("place", "line")
        return self.read(DOCUMENTS).select("doc_no", F.lit(0).alias("block"), lines)


@dataclass(frozen=True)
class FolderTarget:
    """A publish target with tables under ``root``, unless overridden in ``locations``. Readers must use ``read``.

    Rows are tagged with a delivery ID and become visible once the manifest references that ID for their poll, so
    one commit covers all tables. A document's ``payload`` names a directory that holds its text in a single file.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def name(self, table: str) -> str:
        return table

    def table(self, name: str) -> AppendTable | PartitionOverwriteTable:
        """Return the underlying table, which includes rows from superseded and incomplete deliveries."""
        path = self.locations.get(name, f"{self.root}/{name}")
        schema = schemas.build_schema(TARGET_SCHEMAS[name], delivery=TEXT)
        if name == MANIFEST:
            return PartitionOverwriteTable(self.spark, path, schema, week_of_poll())
        return AppendTable(self.spark, path, schema)

    def create(self, table: str) -> None:
        self.table(table).create()

    def read(self, table: str) -> DataFrame:
        return self.read_together(table)[table]

    def read_together(self, *tables: str) -> dict[str, DataFrame]:
        """Read multiple tables against the same manifest snapshot."""
        manifest_df = self.table(MANIFEST).read()

        def read_published(table: str) -> DataFrame:
            df = manifest_df if table == MANIFEST else self.table(table).read()
            if table not in (MANIFEST, DOCUMENTS):
                table_manifest_df = manifest_df.filter(F.col("target_table") == table)
                df = with_service(table, df).join(
                    table_manifest_df, ["service", "batch_id", "delivery"], "left_semi"
                )
            return df.select(TARGET_SCHEMAS[table].names)

        return {table: read_published(table) for table in tables}

    def replace_polls(
        self, manifest_df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> None:
        """Append the rows in ``tables``, then upsert ``manifest_df`` to make them their polls' current version."""
        delivery_id = F.lit(uuid.uuid4().hex[:16])

        def write_table(table: str) -> None:
            self.table(table).append(
                tables[table].withColumn("delivery", delivery_id), "delivery"
            )

        run_together(self.spark, *(partial(write_table, table) for table in tables))
        self.table(MANIFEST).upsert(
            manifest_df.withColumn("delivery", delivery_id), MANIFEST_KEYS
        )

    def add_document(self, metadata_df: DataFrame, fragments_df: DataFrame) -> None:
        """Stream the fragments to a single file in ``place`` order, then append the document's metadata row."""
        payload_id = uuid.uuid4().hex
        fragments_df.repartition(1).sortWithinPartitions("place").select(
            "fragment"
        ).write.text(self.payload_path(payload_id))
        self.table(DOCUMENTS).append(
            metadata_df.withColumn("payload", F.lit(payload_id)), "document"
        )

    def payload_path(self, payload_id: str) -> str:
        return f"{self.table(DOCUMENTS).path}/payloads/{payload_id}"

    def payload_lines(self) -> DataFrame:
        """Read payload blocks in parallel, one row per ``line``. Sort by ``block`` and ``place`` to restore order."""
        documents_df = self.read(DOCUMENTS).select("doc_no", "payload")
        if not (
            paths := [self.payload_path(row.payload) for row in documents_df.collect()]
        ):
            return schemas.create_empty_df(self.spark, PAYLOAD_LINES_SCHEMA)
        lines_df = self.spark.read.text(paths, lineSep="\n").select(
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias("payload"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
        return checkpointed(
            lines_df.join(documents_df, "payload").select(PAYLOAD_LINES_SCHEMA.names)
        )


Target = SqlTarget | FolderTarget
