"""Helpers for running this package's Arrow and NumPy code in Spark tasks."""

import io
import os
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yieldloom.llm.arrays import as_bytes, iter_slices
from yieldloom.sources.files import Location
from yieldloom.sources.scratch import new_scratch_path

MEGABYTE = 2**20
# Maximum size of an Arrow batch sent to Python, unless a single row is larger. Spark's default is 16 times this.
BATCH_BYTES = 4 * MEGABYTE
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_UPLOAD_LOCK = threading.Lock()
_UPLOADED_TO = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship the library source to workers once per SparkContext."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    with _UPLOAD_LOCK:
        if spark.sparkContext in _UPLOADED_TO:
            return
        package_dir = Path(__file__).parents[1]
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        target = Location(spark, new_scratch_path(spark, package_dir.name) + ".zip")
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _UPLOADED_TO.add(spark.sparkContext)


def read_vocabulary_file(
    spark: SparkSession, filename: str, tokenizer_dir: str | None = None
) -> bytes:
    """Read a tokenizer file from ``tokenizer_dir``, which defaults to the local directory ``$TOKENIZER_DIR``."""
    return (
        Location(
            spark,
            tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}",
        )
        / filename
    ).read_bytes()


def with_text_columns(
    documents: DataFrame,
    func: Callable[[pa.LargeBinaryArray], dict],
    schema: pa.Schema,
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text``, overwriting existing columns with the same names.

    Only ``text`` is sent to Python, and there is no shuffle. ``func`` receives complete texts in chunks
    of about ``slice_bytes``, with nulls replaced by empty strings.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = as_bytes(texts)
        batches = [
            pa.record_batch(func(texts[chunk]), schema)
            for chunk in iter_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    prepare_workers(documents.sparkSession)
    # Mark the UDF as nondeterministic so that a filter on one of the new columns does not evaluate it twice.
    text_udf = F.arrow_udf(
        process_batch, from_arrow_schema(schema)
    ).asNondeterministic()
    # Store the intermediate struct under an output column's name to avoid colliding with other columns.
    struct_col = schema.names[0]
    results = documents.withColumn(struct_col, text_udf(F.col("text").cast("string")))
    return results.withColumns(
        {name: results[struct_col][name] for name in schema.names}
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, which yields dicts of columns matching ``schema``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from (pa.record_batch(columns, schema) for columns in func(batches))
        _release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: pa.Schema
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller is responsible for bounding group size."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), schema), from_arrow_schema(schema)
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = MEGABYTE
) -> Iterator[tuple[pa.RecordBatch, pa.LargeBinaryArray]]:
    """Yield ``(rows, texts)`` slices with about ``slice_bytes`` of ``text`` each. Nulls become empty in ``texts``."""
    for batch in batches:
        texts = as_bytes(batch["text"])
        for chunk in iter_slices(texts, slice_bytes):
            yield batch[chunk], texts[chunk]


def _release_memory() -> None:
    """Release unused memory. Arrow and NumPy allocate separately, so a reused worker would retain both peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
