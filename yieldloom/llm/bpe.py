"""Byte-level BPE encoding and decoding that matches the ``tokenizers`` library and requires no shuffle.

Each task splits its texts into pre-tokens and encodes each distinct pre-token once per batch using
backtracking. Only the vocabulary is broadcast, which is a few megabytes regardless of corpus size.
"""

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm.arrays import buffers, from_buffers, lengths_to_offsets
from yieldloom.llm.backtracking import BacktrackingEncoder
from yieldloom.llm.pretokens import split_texts
from yieldloom.llm.tasks import (
    BATCH_BYTES,
    prepare_workers,
    read_vocabulary_file,
    with_text_columns,
)

ENCODED_SCHEMA = pa.schema({"ids": pa.list_(pa.int32())})

# Tokenizer files map these bytes to the same code point, and all others to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNSUPPORTED_MODEL_SETTINGS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class BpeVocabulary:
    """A byte-level BPE vocabulary and its encoder.

    The bytes of token ID ``n`` are ``spellings[offsets[n]:offsets[n + 1]]``. An empty entry follows the last ID.
    """

    encoder: BacktrackingEncoder
    id_of_rank: np.ndarray
    added_tokens: dict[bytes, int]
    spellings: np.ndarray
    offsets: np.ndarray

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, text_offsets = buffers(texts)
        pretoken_offsets = split_texts(texts, self.added_tokens)
        # Prepend the added tokens so that they become the first dictionary entries.
        n_added = len(self.added_tokens)
        added_tokens = pa.array(list(self.added_tokens), pa.large_binary())
        pretokens = pa.concat_arrays(
            [added_tokens, from_buffers(data, pretoken_offsets)]
        ).dictionary_encode()
        ranks, offsets = self.encoder.encode(pretokens.dictionary[n_added:])
        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()],
            ENCODED_SCHEMA.types[0],
        )
        encoded_dictionary = pa.concat_arrays(
            [added_ids, pa.ListArray.from_arrays(offsets, self.id_of_rank[ranks])]
        )
        encoded = encoded_dictionary.take(pretokens.indices[n_added:])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(pretoken_offsets, text_offsets)),
            encoded.values,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text."""
        token_table = from_buffers(self.spellings, self.offsets)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = buffers(
            token_table.take(
                np.where(
                    (ids >= 0) & (ids < len(token_table)), ids, len(token_table) - 1
                )
            )
        )
        text_bytes = from_buffers(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )


def encode_documents(documents_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without inserting special tokens, truncating or padding.

    Added tokens that appear in the text map to their own IDs. Null and empty texts produce no IDs. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output. An existing ``ids``
    column is replaced and all other columns pass through. Time and memory are linear in the length of the
    longest text, even if it is a single word.
    """
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_text_columns(
        documents_df,
        lambda texts: {"ids": broadcast_vocab.value.encode(texts)},
        ENCODED_SCHEMA,
        BATCH_BYTES,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode ``ids`` into ``text``, including special tokens. Other columns and duplicate rows are preserved.

    Null and unknown IDs are skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    prepare_workers(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return encoded_df.withColumn("text", F.arrow_udf(decode_batch, "string")("ids"))


def load_bpe(
    spark: SparkSession,
    filename: str = "byte_bpe_50k.json",
    directory: str | None = None,
) -> BpeVocabulary:
    """Load a tokenizer JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return parse_bpe(read_vocabulary_file(spark, filename, directory))


@lru_cache(maxsize=2)
def parse_bpe(tokenizer_json: bytes) -> BpeVocabulary:
    """Parse a byte-level BPE tokenizer definition into a vocabulary.

    The tokenizer must have no normalizer, and each merge must create a new token from two existing tokens.
    """
    config = json.loads(tokenizer_json)
    if not _is_supported(config):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that neither normalises nor adds or strips spaces."
        )
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }

    token_to_id = config["model"]["vocab"]
    ranks = dict(char_to_byte)
    merges = []
    for merge in config["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in ranks or right not in ranks or left + right in ranks:
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token of two older ones."
            )
        merges.append((ranks[left], ranks[right]))
        ranks[left + right] = len(ranks)
    rank_to_id = np.array(
        [token_to_id[token] for token in sorted(ranks, key=ranks.get)], np.int32
    )

    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {token_id: token for token, token_id in added_tokens.items()}
    id_to_bytes |= {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in token_to_id.items()
        if token_id not in id_to_bytes
    }
    token_table = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )
    return BpeVocabulary(
        BacktrackingEncoder(merges), rank_to_id, added_tokens, *buffers(token_table)
    )


def _is_supported(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    has_boundary_rules = any(
        token[rule]
        for token in config["added_tokens"]
        for rule in ("lstrip", "rstrip", "single_word")
    )
    has_unsupported_settings = any(map(model.get, _UNSUPPORTED_MODEL_SETTINGS))
    return pre_tokenizer["use_regex"] and not (
        pre_tokenizer["add_prefix_space"]
        or has_boundary_rules
        or has_unsupported_settings
    )
