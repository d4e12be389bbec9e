"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Each document piece consumes capacity in three dimensions: tokens, one document slot, and attention cost
(its length squared). Pieces are placed longest first, each into the sequence that minimizes the weighted
norm of the remaining capacity (Panigrahy et al., 2011).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import (
    from_buffers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from yieldloom.llm.byte_pairs import shared_encoder
from yieldloom.llm.tasks import BATCH_BYTES, map_batches, text_slices
from yieldloom.session import get_shuffle_partitions

_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}
PIECE_SCHEMA = pa.schema(_PIECE_FIELDS)
PLACEMENT_SCHEMA = pa.schema(
    _PIECE_FIELDS | {"sequence_id": pa.int64(), "offset": pa.int64()}
)


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and the ``weights`` of the three dimensions in the best-fit score.

    ``attention`` caps the sum of squared piece lengths, as a fraction of ``tokens`` squared. A piece
    that exceeds this limit by itself is placed in its own sequence.
    """

    tokens: int = 1024
    documents: int = 1024
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.001)


class SequencePacker:
    """Best-fit packer for one shard that tracks the remaining capacity of each open sequence."""

    def __init__(self, capacity: Capacity):
        self._empty = np.array(
            [
                capacity.tokens,
                capacity.documents,
                capacity.attention * capacity.tokens**2,
            ]
        )
        self._weights = np.array(capacity.weights) / np.square(self._empty)
        self._room = np.zeros((3, 16))
        self._open: list[int] = []
        self._count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting sequence, or a new one if none fits. Return the sequence ID and offset."""
        required = np.array([length, 1, length**2])
        remaining = self._room[:, : len(self._open)]
        candidates = np.flatnonzero(
            (remaining[0] >= required[0]) & (remaining[2] >= required[2])
        )
        if len(candidates):
            slot = candidates[
                np.argmin(
                    self._weights
                    @ np.square(remaining.take(candidates, axis=1) - required[:, None])
                )
            ]
        else:
            slot = self._begin()
        sequence_id = self._open[slot]
        offset = int(self._empty[0] - self._room[0, slot])
        self._room[:, slot] -= required
        # Close a sequence once any dimension is exhausted, so every open sequence has a free document slot.
        if self._room[:, slot].min() < 1:
            self._room[:, slot], self._open[slot] = (
                self._room[:, len(self._open) - 1],
                self._open[-1],
            )
            self._open.pop()
        return sequence_id, offset

    def _begin(self) -> int:
        if len(self._open) == self._room.shape[1]:
            self._room = np.hstack([self._room, self._room])
        self._room[:, len(self._open)] = self._empty
        self._open.append(self._count)
        self._count += 1
        return len(self._open) - 1


def pack_documents(
    documents: DataFrame,
    tokenizer: bytes,
    eos_token_id: int,
    capacity: Capacity = Capacity(),
    documents_per_shard: int = 8_192,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id`` and pack the pieces. Return ``PLACEMENT_SCHEMA`` rows.

    ``tokenizer`` is the JSON definition of a byte-level BPE. Only documents longer than a sequence are
    split: the first piece holds the remainder and the rest are full length. ``ids`` stores a piece's token
    IDs as little-endian uint32 values, and ``start`` is its token offset within the document.

    Pieces are hash-partitioned into shards of about ``documents_per_shard``, which are packed independently.
    This gives each shard the same length distribution regardless of source, and shuffles token IDs only once.
    Full-length pieces each fill a sequence, so they are spread across all tasks to avoid skew from long documents.

    A null or empty text produces one single-token piece. Duplicate rows and null IDs are packed normally.
    Length ties are broken by ID, so task retries are deterministic. Other columns are ignored.
    Empty input gives empty output.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    pieces_df = map_batches(
        texts_df,
        lambda batches: _cut(
            batches, tokenizer_bc.value, eos_token_id, capacity.tokens
        ),
        PIECE_SCHEMA,
    )

    n_shards = max(1, -(-documents.count() // documents_per_shard))
    n_partitions = get_shuffle_partitions(spark)
    piece_hash = F.xxhash64("doc_id", "piece", F.crc32("ids"))
    is_full = F.col("length") == capacity.tokens
    shard = F.when(is_full, n_shards + F.pmod(piece_hash, n_partitions)).otherwise(
        F.pmod(piece_hash, n_shards)
    )
    sharded_df = pieces_df.withColumn("shard", shard.cast("int")).repartitionById(
        n_partitions, "shard"
    )
    sorted_df = sharded_df.sortWithinPartitions(
        "shard", F.desc("length"), "doc_id", "piece", "start", "ids"
    )
    return map_batches(
        sorted_df, partial(_place_pieces, capacity=capacity), PLACEMENT_SCHEMA
    )


def assemble_sequences(placements_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return placements_df.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _cut(
    batches: Iterable[pa.RecordBatch],
    tokenizer: bytes,
    eos_token_id: int,
    max_tokens: int,
) -> Iterator[dict]:
    for batch, texts in text_slices(batches, BATCH_BYTES):
        token_ids, offsets = shared_encoder(tokenizer).encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // max_tokens)
        doc_indices = parent_indices(lengths_to_offsets(n_pieces))
        piece_indices = concat_ranges(0, n_pieces)
        piece_ends = (
            doc_lengths[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * max_tokens
        )
        piece_lengths = np.minimum(piece_ends, max_tokens)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids": from_buffers(
                token_ids, lengths_to_offsets(piece_lengths) * token_ids.itemsize
            ),
        }


def _place_pieces(
    batches: Iterable[pa.RecordBatch], capacity: Capacity
) -> Iterator[dict]:
    """Pack pieces presorted by shard and descending length, keeping only one shard's state in memory."""
    current_shard = packer = None
    for batch in batches:
        placements = np.zeros((len(batch), 2), np.int64)
        lengths = batch["length"].to_pylist()
        for i, shard in enumerate(batch["shard"].to_pylist()):
            if shard != current_shard:
                current_shard = shard
                packer = SequencePacker(capacity)
            sequence_id, offset = packer.place(lengths[i])
            placements[i] = shard << 32 | sequence_id, offset
        yield {name: batch[name] for name in PIECE_SCHEMA.names} | {
            "sequence_id": placements[:, 0],
            "offset": placements[:, 1],
        }
