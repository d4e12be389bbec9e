"""Read and write database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from yieldloom.operators.joins import Measured
from yieldloom.schemas import TEXT

STAGING_ATTEMPTS = 3
# Concurrent connections and rows per round trip. ``JdbcStore.options`` can override these.
DEFAULT_OPTIONS = {"numPartitions": "8", "fetchsize": "10000", "batchsize": "10000"}


class TableChange(NamedTuple):
    """A change to an existing table: delete rows matching ``keys``, then insert ``rows``. String keys must be short."""

    table: str
    rows: DataFrame
    keys: DataFrame | None = None


@dataclass(frozen=True)
class JdbcStore:
    """A database accessed with Spark's JDBC ``options``: ``url``, and usually ``user`` and ``password``.

    Table names are interpolated into SQL, so they may be qualified or quoted and must come from a trusted source.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    def columns(self, table: str) -> list[str]:
        return self._load(table).columns

    def read(self, table: str, split_by: str, **options: str) -> DataFrame:
        """Read a whole table in parallel, range-partitioned on the integer column ``split_by``."""
        column = self._quoted(table, [split_by])
        low, high = self._load(
            f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) bounds"
        ).first()
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": str(low or 0),
            "upperBound": str(high or 0),
        }
        return self._load(table, **partition_options, **options)

    def distinct(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Return the distinct values of ``columns``, pushing the query down to the database."""
        return self._load(
            f"(SELECT DISTINCT {self._quoted(table, columns)} FROM {table}) present"
        ).toDF(*columns)

    def create(self, table: str, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if it does not exist."""
        self._write(like.limit(0), table)

    def append(self, df: DataFrame, table: str) -> int:
        """Atomically append ``df`` to an existing table, writing each row exactly once, and return the row count."""
        return self.apply([TableChange(table, df)])

    def apply(self, changes: Sequence[TableChange]) -> int:
        """Apply all ``changes`` atomically in one transaction and return the number of rows inserted.

        Rows and keys are first loaded into staging tables using parallel writes. The transaction then runs
        entirely in the database and stays open only while its statements execute.
        """
        statements, n_inserted = [], 0
        with ExitStack() as stack:
            for table, df, keys_df in changes:
                if keys_df is not None and (delete_keys := Measured.of(keys_df)).n_rows:
                    statements.append(
                        self._deletion(
                            table,
                            stack.enter_context(self._staged(delete_keys)),
                            keys_df,
                        )
                    )
                if (inserts := Measured.of(df)).n_rows:
                    staging_table = stack.enter_context(self._staged(inserts))
                    target_columns, source_columns = (
                        self._quoted(name, df.columns)
                        for name in (table, staging_table)
                    )
                    statements.append(
                        f"INSERT INTO {table} ({target_columns}) SELECT {source_columns} FROM {staging_table}"
                    )
                    n_inserted += inserts.n_rows
            self._execute(*statements)
        return n_inserted

    def _deletion(self, table: str, staging_table: str, keys_df: DataFrame) -> str:
        def format_key(source_table: str, name: str) -> str:
            column = f"{source_table}.{self._quoted(source_table, [name])}"
            # Spark writes strings as a large text type such as CLOB, which some databases cannot compare.
            return (
                f"CAST({column} AS CHAR(200))"
                if keys_df.schema[name].dataType == TEXT
                else column
            )

        join_condition = " AND ".join(
            f"{format_key(staging_table, name)} = {format_key(table, name)}"
            for name in keys_df.columns
        )
        return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"

    @contextmanager
    def _staged(self, data: Measured) -> Iterator[str]:
        """Yield the name of a staging table containing exactly the rows in ``data``.

        Tasks commit independently, so a task retried after losing its executor just after the commit writes
        duplicates. If the row count does not match, the table is dropped and the write is retried with a new one.
        """
        for _ in range(STAGING_ATTEMPTS):
            with self._staging_table(data.rows) as staging_table:
                self._write(data.rows, staging_table)
                (n_staged,) = self._load(
                    f"(SELECT COUNT(*) AS n_rows FROM {staging_table}) staged"
                ).first()
                if n_staged == data.n_rows:
                    yield staging_table
                    return
        raise RuntimeError(
            "Repeated tasks kept doubling the staged rows; nothing was added."
        )

    @contextmanager
    def _staging_table(self, like: DataFrame) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex[:20]}"
        self._write(like.limit(0), name, mode="errorifexists")
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _load(self, table: str, **options: str) -> DataFrame:
        return self.spark.read.load(
            format="jdbc",
            dbtable=table,
            **{**DEFAULT_OPTIONS, **self.options, **options},
        )

    def _write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        df.write.save(
            format="jdbc",
            mode=mode,
            dbtable=table,
            **{**DEFAULT_OPTIONS, **self.options},
        )

    def _connection(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        return closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        )

    def _quoted(self, table: str, columns: Sequence[str]) -> str:
        """Return a comma-separated column list using the table's casing and the database's identifier quotes."""
        actual_names = {name.lower(): name for name in self.columns(table)}
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(
            f"{quote}{actual_names.get(name.lower(), name)}{quote}" for name in columns
        )

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()
