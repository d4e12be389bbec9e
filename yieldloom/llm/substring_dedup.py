"""Exact substring deduplication using super-k-mer partitioning (Li et al., 2013).

A window's minimiser is the minimum hash of its word trigrams. Identical windows have the same
minimiser, so it serves as the bucketing key. Consecutive windows usually share a minimiser and are
shuffled together as one string of words, a super-k-mer. For 13-word windows this shuffles about three
times the input text instead of thirteen times. Each bucket then sorts its windows to find duplicates.

Two steps reduce bucket skew. Map-side deduplication emits each distinct string only for the smallest
document id in the batch, and records its occurrences in other documents as confirmed duplicate spans. Windows
with a hot minimiser, one that is very frequent across different contexts, are bucketed by their own hashes.

A large corpus has far more buckets than one batch can fill shuffle blocks for. Consecutive buckets are then
grouped into one shuffle route, and the receiving task splits its routes back into buckets with a local sort.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from yieldloom.llm.arrays import (
    buffers,
    from_buffers,
    is_duplicated,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_slices,
    segment_sums,
)
from yieldloom.llm.tasks import BATCH_BYTES, MEGABYTE, map_batches, text_slices
from yieldloom.llm.words import Words
from yieldloom.operators.joins import Measured
from yieldloom.session import get_shuffle_partitions
from yieldloom.sources.scratch import checkpointed

DEDUPLICATED_SCHEMA = pa.schema(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)

_MINIMISER_WORDS = 3
# Sample one in this many documents to size the buckets, with a higher rate for long documents. This only
# affects load balancing, never the result.
_SAMPLE_STRIDE = 64
# Limits the size of the hot minimiser broadcast. Any minimiser beyond the limit has under 1/500,000 of the windows.
_MAX_HOT_MINIMISERS = 500_000
# A batch is split into at most this many routes, or one per shuffle partition if that is greater.
MAX_ROUTES = 512

_MINIMISER_LOAD_SCHEMA = pa.schema({"minimiser": pa.int64(), "windows": pa.float64()})
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "strings": pa.binary(),
        "places": pa.binary(),
        "settled": pa.binary(),
    }
)
_SPAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
)


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns each window to one of ``n_buckets`` based only on its words. Each route covers ``span`` buckets."""

    width: int
    n_buckets: int
    hot_minimisers: np.ndarray
    span: int = 1

    def super_kmers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, word count and bucket of each run of windows with the same bucketing key."""
        window_starts = words.windows(self.width)
        keys = minimisers(words, window_starts, self.width)
        hot_idx = np.flatnonzero(pc.is_in(keys, pa.array(self.hot_minimisers)))
        keys[hot_idx] = words.window_hashes(window_starts[hot_idx], self.width)
        offsets = run_offsets(keys, words.text_of[window_starts])
        buckets = mix64(keys[offsets[:-1]]) % np.uint64(self.n_buckets)
        return (
            window_starts[offsets[:-1]],
            np.diff(offsets) + self.width - 1,
            buckets.astype(np.int64),
        )


def find_duplicate_spans(
    documents: DataFrame, width: int = 13, windows_per_bucket: int = 250_000
) -> DataFrame:
    """Find the word ``spans`` covered by windows that also occur in a document with a smaller ``doc_id``.

    Returns one row per ``doc_id`` with duplicates. Each span is a range of word indices from ``start`` (inclusive)
    to ``stop`` (exclusive). A document's spans are sorted, disjoint and non-adjacent. Windows are compared word
    for word, not by hash.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    partitioner = documents.sparkSession.sparkContext.broadcast(
        _plan_partitioning(texts, width, windows_per_bucket)
    )
    # Map-side deduplication depends on the rows in each batch, so a retried task must form the same batches.
    blocks = map_batches(
        texts.sortWithinPartitions("doc_id"),
        lambda batches: pack_shuffle_blocks(batches, partitioner.value),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    # Assign routes to partitions round-robin. Hash partitioning would give some tasks twice as many as others.
    span = partitioner.value.span
    shuffled = blocks.repartitionById(
        get_shuffle_partitions(documents.sparkSession),
        F.expr(f"int(bucket DIV {span})"),
    )
    if span > 1:
        shuffled = map_batches(
            shuffled.sortWithinPartitions("bucket"),
            lambda batches: _repack_by_bucket(batches, span),
            _SHUFFLE_BLOCK_SCHEMA,
        )
    duplicate_spans = map_batches(
        shuffled.sortWithinPartitions("bucket"),
        lambda batches: _find_bucket_duplicates(batches, width),
        _SPAN_SCHEMA,
    )

    # A merged span starts only after all earlier spans have ended. Sorting starts and stops separately finds these gaps.
    starts, stops = F.col("starts"), F.col("stops")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True))
    )
    agg_exprs = (
        F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "stop")
    )
    span_bounds = duplicate_spans.groupBy("doc_id").agg(*agg_exprs)
    return span_bounds.select(
        "doc_id",
        F.arrays_zip(merged_starts.alias("start"), merged_stops.alias("stop")).alias(
            "spans"
        ),
    )


def remove_duplicate_spans(
    documents: DataFrame, width: int = 13, windows_per_bucket: int = 250_000
) -> DataFrame:
    """Remove from ``text`` every ``width``-word window that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, ``n_words`` and ``n_removed``. Duplicates are detected on the original input, so
    the first document containing a passage keeps all its occurrences. Remaining words keep their preceding
    whitespace, and texts without duplicates are unchanged.

    Null texts stay null and have zero words. Rows with a null id are excluded from matching. Rows that
    share an id are treated as one document, and the union of their spans is removed from each of them.
    All rows and columns are preserved, except for columns overwritten by the results, and empty input gives
    empty output. Even very long texts are processed whole, using memory proportional to their length.
    """
    spans = Measured.of(
        find_duplicate_spans(documents, width, windows_per_bucket)
    ).renamed("doc_id", "removed_spans")
    with_spans = spans.attach_to(documents.drop("removed_spans"), ["doc_id"], ["text"])
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    results = with_spans.withColumn(
        "text", remove_spans_udf(F.col("text").cast("string"), "removed_spans")
    )
    columns = {name: results["text"][name] for name in DEDUPLICATED_SCHEMA.names}
    return results.withColumns(
        columns | {"removed_spans": F.coalesce("removed_spans", F.array())}
    )


def minimisers(words: Words, window_starts: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimiser of the window at each of ``window_starts``."""
    ngram_size = min(_MINIMISER_WORDS, width)
    min_hashes = words.window_hashes(np.arange(len(words) - ngram_size + 1), ngram_size)
    n_covered = 1
    ngrams_per_window = width - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes[window_starts]


def _plan_partitioning(
    texts: DataFrame, width: int, windows_per_bucket: int
) -> WindowPartitioner:
    """Use a sample to choose the bucket count and find hot minimisers, which would each fill over 5 % of a bucket."""

    def estimate_window_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for rows, batch_texts in text_slices(batches):
            words = Words(batch_texts)
            window_starts = words.windows(width)
            keys, group_ids = np.unique(
                minimisers(words, window_starts, width), return_inverse=True
            )
            weights = 1 / rows["chance"].to_numpy()[words.text_of[window_starts]]
            yield {
                "minimiser": keys.view(np.int64),
                "windows": np.bincount(group_ids, weights),
            }

    sample_prob = F.least(
        F.greatest(F.octet_length("text") / MEGABYTE, F.lit(1 / _SAMPLE_STRIDE)),
        F.lit(1.0),
    )
    sample = texts.withColumn("chance", sample_prob).filter(
        F.pmod(F.xxhash64("doc_id"), 2**20) / 2**20 < F.col("chance")
    )
    window_counts = (
        map_batches(sample, estimate_window_counts, _MINIMISER_LOAD_SCHEMA)
        .groupBy("minimiser")
        .agg(F.sum("windows").alias("windows"))
    )
    observation = Observation()
    window_counts = window_counts.observe(
        observation, F.coalesce(F.sum("windows"), F.lit(0.0)).alias("windows")
    )
    heavy_hitters = checkpointed(
        window_counts.filter(F.col("windows") > windows_per_bucket / 20)
    )
    hot_minimisers = (
        heavy_hitters.orderBy(F.desc("windows"), "minimiser")
        .limit(_MAX_HOT_MINIMISERS)
        .toArrow()["minimiser"]
    )
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(
        math.ceil(observation.get["windows"] / windows_per_bucket), 8 * n_partitions
    )
    return WindowPartitioner(
        width,
        n_buckets,
        hot_minimisers.to_numpy().view(np.uint64),
        math.ceil(n_buckets / max(MAX_ROUTES, n_partitions)),
    )


def pack_shuffle_blocks(
    batches: Iterable[pa.RecordBatch], partitioner: WindowPartitioner
) -> Iterator[dict]:
    """Deduplicate each batch's super-k-mers and pack them into compressed shuffle blocks by route."""
    for rows, texts in text_slices(batches, BATCH_BYTES):
        # Splitting into words uses many times the memory of the text, so process it in small chunks.
        kmer_batches = (
            _super_kmers(rows["doc_id"][chunk], texts[chunk], partitioner)
            for chunk in iter_slices(texts, MEGABYTE // 2)
        )
        yield from _serialize_blocks(
            *_deduplicate_kmers(pa.concat_batches(list(kmer_batches))),
            range(0, partitioner.n_buckets, partitioner.span),
        )


def _repack_by_bucket(batches: Iterable[pa.RecordBatch], span: int) -> Iterator[dict]:
    """Split per-route blocks into per-bucket blocks, deduplicating their super-k-mers again."""
    for route, blocks in _chunk_by_target(batches):
        kmers, duplicate_spans = _deserialize_blocks(blocks)
        kmers, new_spans = _deduplicate_kmers(kmers)
        yield from _serialize_blocks(
            kmers, np.hstack([duplicate_spans, new_spans]), range(route, route + span)
        )


def _find_bucket_duplicates(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[dict]:
    """For each bucket, yield the spans of windows that also occur in a document with a smaller id.

    Only deduplicated super-k-mers are retained, so memory does not grow with the number of documents sharing a passage.
    """
    for _, chunks in groupby(_chunk_by_target(batches), itemgetter(0)):
        retained_kmers = None
        for kmers, duplicate_spans in (
            _deserialize_blocks(blocks) for _, blocks in chunks
        ):
            if retained_kmers is not None:
                kmers, new_spans = _deduplicate_kmers(
                    pa.concat_batches([retained_kmers, kmers])
                )
                duplicate_spans = np.hstack([duplicate_spans, new_spans])
            retained_kmers = kmers
            yield dict(zip(_SPAN_SCHEMA.names, _merged(*duplicate_spans), strict=True))
        yield dict(
            zip(
                _SPAN_SCHEMA.names,
                _merged(*_find_duplicate_windows(retained_kmers, width)),
                strict=True,
            )
        )


def _find_duplicate_windows(kmers: pa.RecordBatch, width: int) -> np.ndarray:
    words = Words(kmers["line"])
    window_starts = words.windows(width)
    # A window with a unique hash cannot be a duplicate. Only the rest need a word-by-word comparison.
    window_starts = window_starts[
        is_duplicated(words.window_hashes(window_starts, width))
    ]
    _, group_ids = np.unique(
        words.window_keys(window_starts, width), return_inverse=True
    )
    kmer_idx = words.text_of[window_starts]
    doc_id = kmers["doc_id"].to_numpy()[kmer_idx]
    start = (
        kmers["start"].to_numpy()[kmer_idx] + window_starts - words.offsets[kmer_idx]
    )
    return np.stack([doc_id, start, start + width])[
        :, _has_earlier_duplicate(group_ids, doc_id)
    ]


def _super_kmers(
    doc_ids: pa.Array, texts: pa.LargeBinaryArray, partitioner: WindowPartitioner
) -> pa.RecordBatch:
    """Return one row per super-k-mer, with its document id, first word index, ``bucket`` and text (``line``)."""
    words = Words(texts)
    start, length, bucket = partitioner.super_kmers(words)
    text_idx = words.text_of[start]
    positions = {
        "doc_id": doc_ids.take(text_idx),
        "start": start - words.offsets[text_idx],
    }
    return pa.record_batch(
        positions | {"bucket": bucket, "line": _join_word_runs(words, start, length)}
    )


def _deduplicate_kmers(kmers: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Keep each super-k-mer only for its smallest document id. Return those rows and the spans of the duplicates."""
    is_duplicate = _has_earlier_duplicate(
        kmers["line"].dictionary_encode().indices.to_numpy(), kmers["doc_id"].to_numpy()
    )
    duplicates = kmers.filter(is_duplicate)
    start = duplicates["start"].to_numpy()
    length = pc.count_substring(duplicates["line"], " ").to_numpy() + 1
    return kmers.filter(~is_duplicate), _merged(
        duplicates["doc_id"].to_numpy(), start, start + length
    )


def _serialize_blocks(
    kmers: pa.RecordBatch, spans: np.ndarray, targets: range
) -> Iterator[dict]:
    """Yield compressed shuffle blocks for ``targets``, each of which covers the buckets up to the next target.

    ``strings`` holds one super-k-mer per line, and ``places`` its document id, first word index and bucket offset
    within the target. ``settled`` passes confirmed duplicate spans through the shuffle, distributed by document id.
    """
    compress = ZstdCompressor(level=1).compress
    doc_id, start, bucket = (
        kmers[name].to_numpy() for name in ("doc_id", "start", "bucket")
    )
    target = bucket - bucket % targets.step
    order = np.argsort(target, kind="stable")
    (data, line_offsets), (block_targets, bounds) = buffers(
        kmers["line"].take(order)
    ), _find_key_runs(target[order])
    positions = np.stack([doc_id, start, bucket - target])[:, order]
    yield {
        "bucket": block_targets,
        "strings": [
            compress(data[line_offsets[lo] : line_offsets[hi]]) for lo, hi in bounds
        ],
        "places": [compress(positions[:, lo:hi].tobytes()) for lo, hi in bounds],
        "settled": [None] * len(block_targets),
    }
    span_targets = targets.start + targets.step * (
        mix64(spans[0] >> 4) % np.uint64(len(targets))
    ).astype(np.int64)
    spans = spans[:, np.argsort(span_targets)]
    block_targets, bounds = _find_key_runs(np.sort(span_targets))
    compressed_spans = [compress(spans[:, lo:hi].tobytes()) for lo, hi in bounds]
    yield {
        "bucket": block_targets,
        "strings": [None] * len(block_targets),
        "places": [None] * len(block_targets),
        "settled": compressed_spans,
    }


def _deserialize_blocks(blocks: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
    """Decode shuffle blocks for one target into super-k-mers and confirmed duplicate spans."""
    decompress = ZstdDecompressor().decompress

    def decompress_column(column: str) -> list[bytes]:
        return [
            decompress(payload) for payload in blocks[column].drop_null().to_pylist()
        ]

    def decode_int_matrix(column: str) -> np.ndarray:
        return np.hstack(
            [
                np.frombuffer(payload, np.int64).reshape(3, -1)
                for payload in [b"", *decompress_column(column)]
            ]
        )

    data, (doc_id, start, bucket_offset) = np.frombuffer(
        b"".join(decompress_column("strings")), np.uint8
    ), decode_int_matrix("places")
    lines = from_buffers(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))
    kmers = {
        "doc_id": doc_id,
        "start": start,
        "bucket": blocks["bucket"][0].as_py() + bucket_offset,
        "line": lines,
    }
    return pa.record_batch(kmers), decode_int_matrix("settled")


def _chunk_by_target(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Group sorted blocks by target and yield ``(target, chunk)`` pairs, limiting chunks to roughly ``BATCH_BYTES``."""
    runs = (
        batch[lo:hi]
        for batch in batches
        for lo, hi in _find_key_runs(batch["bucket"].to_numpy())[1]
    )
    for target, target_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
        chunk = []
        for run in target_runs:
            if sum(buffered.nbytes for buffered in chunk) >= BATCH_BYTES:
                yield target, pa.Table.from_batches(chunk)
                chunk = []
            chunk.append(run)
        yield target, pa.Table.from_batches(chunk)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove ``spans`` from ``texts`` and return a struct array matching ``DEDUPLICATED_SCHEMA``."""
    results = []
    for rows, batch_texts in text_slices(
        [pa.record_batch({"text": texts, "spans": spans})]
    ):
        words = Words(batch_texts)
        flat_spans = rows["spans"].flatten()
        text_idx = np.repeat(
            np.arange(len(rows)), rows["spans"].value_lengths().fill_null(0)
        )
        clipped_bounds = np.minimum(
            [flat_spans.field("start").to_numpy(), flat_spans.field("stop").to_numpy()],
            words.counts[text_idx],
        )
        start, stop = words.offsets[text_idx] + clipped_bounds
        text_idx, start, stop = (
            text_idx[start < stop],
            start[start < stop],
            stop[start < stop],
        )
        # Remove the whitespace before each span, and also after it if the span is at either end of its text.
        at_start = start == words.offsets[text_idx]
        at_end = stop == words.offsets[text_idx + 1]
        byte_start = np.where(
            at_start, words.text_offsets[text_idx], words.stops[start - 1]
        )
        byte_stop = np.where(
            at_start, words.starts.take(stop, mode="clip"), words.stops[stop - 1]
        )
        byte_stop = np.where(at_end, words.text_offsets[text_idx + 1], byte_stop)

        span_offsets = np.searchsorted(text_idx, np.arange(len(rows) + 1))
        lengths = np.diff(words.text_offsets) - segment_sums(
            byte_stop - byte_start, span_offsets
        )
        deduplicated = from_buffers(
            np.delete(words.data, concat_ranges(byte_start, byte_stop - byte_start)),
            lengths_to_offsets(lengths),
        )
        columns = {
            "text": pc.if_else(
                rows["text"].is_valid(), deduplicated.view(pa.large_string()), None
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(stop - start, span_offsets),
        }
        results.append(pa.record_batch(columns, DEDUPLICATED_SCHEMA).to_struct_array())
    return pa.concat_arrays(results)


def _join_word_runs(
    words: Words, start: np.ndarray, length: np.ndarray
) -> pa.LargeBinaryArray:
    """Join each run of words into a space-separated, newline-terminated string."""
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    data, offsets = buffers(
        pc.binary_join_element_wise(words.strings, empty, space).take(
            concat_ranges(start, length)
        )
    )
    data = data.copy()
    offsets = offsets[lengths_to_offsets(length)]
    data[offsets[1:] - 1] = ord("\n")
    return from_buffers(data, offsets)


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the distinct values of sorted ``keys`` and the ``(start, stop)`` index range of each."""
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], list(pairwise(offsets.tolist()))


def _has_earlier_duplicate(group_ids: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return a mask of entries whose group contains a smaller ``doc_id``. Groups are numbered from 0."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_id)
    return doc_id > min_doc_ids[group_ids]


def _merged(doc_id: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per document into an array with rows ``doc_id``, ``start`` and ``stop``."""
    stop = stop[np.lexsort([stop, doc_id])]
    order = np.lexsort([start, doc_id])
    doc_id, start = doc_id[order], start[order]
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = (doc_id[1:] != doc_id[:-1]) | (start[1:] > stop[:-1])
    return np.stack(
        [doc_id[is_new_span], start[is_new_span], stop[np.roll(is_new_span, -1)]]
    )
