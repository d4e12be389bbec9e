"""Write the site feed as a wide table with a typed column for every undeclared field.

The schema depends on the data, so it is inferred first, from all replies. A field is numeric only if all of its
non-missing values parse as numbers; otherwise the whole column stays a string, so no data is lost.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.feeds.replies import parse_replies, get_poll_times, with_poll_time
from yieldloom.feeds.site import is_missing, build_site_rows, unknown_field_values
from yieldloom.functions.documents import literal
from yieldloom.functions.numbers import parse_double
from yieldloom.schemas import DOUBLE, TEXT
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import (
    new_scratch_path,
    scratch_folder,
    materialize_to_parquet,
)

# Column metadata key for the original field name, since column names are case-insensitive and sanitized.
FIELD_METADATA_KEY = "site_field"
# A feed with more fields than this is using data as keys and should be stored in long format.
MAX_COLUMNS = 10_000
_MAX_NAME_LENGTH = 48


def write_wide_table(
    replies: DataFrame, path: str, max_columns: int = MAX_COLUMNS
) -> None:
    """Write all site rows to the new directory ``path``: the declared columns, then one per undeclared field.

    Replies are parsed once. Only the field list is collected to the driver; if it exceeds ``max_columns``,
    a ``ValueError`` is raised and no output is written.
    """
    rows = build_site_rows(
        parse_replies(replies, "site"), unknown_field_values().alias("cells")
    ).drop("pos", "extra")
    with scratch_folder(replies.sparkSession, "site") as scratch_dir:
        rows = materialize_to_parquet(
            with_poll_time(rows, get_poll_times(replies)), f"{scratch_dir}/rows"
        )
        is_numeric = dict(infer_numeric_fields(rows).limit(max_columns + 1).collect())
        if len(is_numeric) > max_columns:
            raise ValueError(
                f"The site feed has more than {max_columns} undeclared fields."
            )
        declared_cols = rows.drop("cells").columns

        def build_column(field: str, name: str) -> Column:
            text = F.col("cells")[F.lit(field)]
            return (parse_double(text) if is_numeric[field] else text).alias(
                name, metadata={FIELD_METADATA_KEY: field}
            )

        added_cols = (
            build_column(field, name)
            for field, name in column_names(sorted(is_numeric), declared_cols).items()
        )
        rows.select(*declared_cols, *added_cols).write.parquet(path)


def infer_numeric_fields(rows: DataFrame) -> DataFrame:
    """Return each ``field`` in ``cells``, with ``is_numeric`` true if all its non-missing values parse as numbers."""
    text = F.col("text")
    is_numeric_or_missing = is_missing(text) | parse_double(text).isNotNull()
    cells = rows.select(F.explode("cells").alias("field", "text"))
    return cells.groupBy("field").agg(
        F.bool_and(is_numeric_or_missing).alias("is_numeric")
    )


def column_names(
    fields: Collection[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map each field to a column name. Unsafe or colliding names are sanitized and given a hash suffix."""
    name_counts = Counter(name.lower() for name in (*fields, *reserved_names))

    def to_column_name(field: str) -> str:
        sanitized = re.sub(r"\W", "_", field[:_MAX_NAME_LENGTH], flags=re.ASCII)
        if (
            field
            and sanitized == field
            and name_counts[field.lower()] == 1
            and "__" not in field
        ):
            return field
        return f"{sanitized}__{hashlib.sha256(field.encode()).hexdigest()[:12]}"

    return {field: to_column_name(field) for field in fields}


def unpivot_added_columns(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table's added columns into one row per non-null value, with its field name and column type."""
    added_cols = [col for col in wide_df.schema if FIELD_METADATA_KEY in col.metadata]
    column_info = [
        {
            "field": col.metadata[FIELD_METADATA_KEY],
            "column_type": col.dataType.simpleString(),
        }
        for col in added_cols
    ]
    struct_templates = {DOUBLE: "struct(`{}`, NULL)", TEXT: "struct(NULL, `{}`)"}
    cell_type = "struct<number_value: double, text_value: string>"
    cells = F.array(
        *(
            F.expr(struct_templates[col.dataType].format(col.name)).cast(cell_type)
            for col in added_cols
        )
    )
    key_cols = "batch_id", "request_key", "entry_key"
    return (
        wide_df.select(
            *key_cols,
            "asset",
            F.posexplode(cells.cast(f"array<{cell_type}>")).alias("place", "cell"),
        )
        .filter("cell.number_value IS NOT NULL OR cell.text_value IS NOT NULL")
        .withColumn(
            "about",
            literal(column_info, "array<struct<field: string, column_type: string>>")[
                F.col("place")
            ],
        )
        .select(*key_cols, "about.field", "asset", "about.column_type", "cell.*")
    )


def site_typed_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the site feed with a typed column per undeclared field, then read it back and unpivot those columns."""
    output_dir = output_dir or new_scratch_path(spark, "site-columns")
    write_wide_table(read_table(spark, data_dir, "feed_replies"), output_dir)
    return unpivot_added_columns(spark.read.parquet(output_dir))
