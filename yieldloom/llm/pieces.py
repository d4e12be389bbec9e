"""Unigram SentencePiece encoding (Kudo, 2018) and lossless decoding. Neither requires a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import buffers, from_buffers, lengths_to_offsets, segment_sums
from yieldloom.llm.lattice import iter_lattices
from yieldloom.llm.tasks import BATCH_BYTES, prepare_workers, with_text_columns
from yieldloom.llm.vocabulary import Vocabulary

ENCODED_SCHEMA = pa.schema({"ids": pa.list_(pa.int32()), "n_byte_pieces": pa.int64()})

_NOTHING, _SPACE = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))


def encode(
    documents: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add ``ids``, the best-scoring segmentation of the full ``text``, and ``n_byte_pieces``, its byte piece count.

    A word-boundary marker is prepended, and no other normalisation is applied. Out-of-vocabulary characters
    and literal marker characters fall back to byte pieces, so encoding is lossless. With ``verify``, each
    result is also decoded, and ``round_trip`` reports whether it matches the input.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicates are preserved and empty
    input gives empty output. Other columns pass through unless an output column overwrites them. Time and
    memory are linear in the length of the longest text, even if it has no spaces.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.LargeBinaryArray) -> dict:
        ids, offsets = encode_texts(texts, broadcast_vocab.value)
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        columns = {
            "ids": id_lists,
            "n_byte_pieces": segment_sums(broadcast_vocab.value.is_byte[ids], offsets),
        }
        return columns | (
            {"round_trip": pc.equal(decode_ids(id_lists, broadcast_vocab.value), texts)}
            if verify
            else {}
        )

    schema = (
        ENCODED_SCHEMA.append(pa.field("round_trip", pa.bool_()))
        if verify
        else ENCODED_SCHEMA
    )
    return with_text_columns(documents, encode_batch, schema, BATCH_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into ``text``, converting word-boundary markers to spaces and stripping the leading one.

    Control ids and null lists decode to an empty string. Unknown, null and out-of-range ids, and invalid
    UTF-8 bytes, decode to U+FFFD.
    """
    prepare_workers(encoded.sparkSession)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in decode_ids(ids, broadcast_vocab.value).to_pylist()
            ]
        )

    return encoded.withColumn("text", F.arrow_udf(decode_batch, "string")("ids"))


def encode_texts(
    texts: pa.LargeBinaryArray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened ids and per-text offsets. Pieces never span words, so each distinct word is segmented once."""
    markers = pc.if_else(pc.equal(texts, _NOTHING), _NOTHING, _SPACE)
    data, text_offsets = buffers(pc.binary_join_element_wise(markers, texts, _NOTHING))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = from_buffers(data, word_offsets).dictionary_encode()

    pieces = [np.zeros(0, np.int32)]
    counts = [np.zeros(0, np.int64)]
    for _, lattice in iter_lattices(vocabulary.trie, words.dictionary):
        best_ids, offsets = lattice.best_pieces(vocabulary.scores)
        pieces.append(best_ids.astype(np.int32, copy=False))
        counts.append(np.diff(offsets))
    counts = np.concatenate(counts)
    word_indices = words.indices.to_numpy()
    ids = (
        pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), np.concatenate(pieces)
        )
        .take(word_indices)
        .flatten()
        .to_numpy()
    )
    return (
        ids,
        lengths_to_offsets(counts[word_indices])[
            np.searchsorted(word_offsets, text_offsets)
        ],
    )


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.LargeBinaryArray:
    """Decode each list of ids to bytes."""
    surfaces = pa.array([*vocabulary.surfaces, "�".encode()], pa.large_binary())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = buffers(
        surfaces.take(
            np.where((ids >= 0) & (ids < len(surfaces)), ids, len(surfaces) - 1)
        )
    )
    decoded = from_buffers(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )
