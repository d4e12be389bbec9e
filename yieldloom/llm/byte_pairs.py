"""Batched byte-level BPE tokenization that encodes each distinct word only once per batch."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from yieldloom.llm.arrays import buffers, from_buffers, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenization pattern, and the bytes that tokenizer files map to the same code point.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Matches a short word that starts with a space and ends with a visible character.
# Limited to code points below U+0800, where Unicode versions do not differ.
_SIMPLE_WORD_PATTERN = r"\A (?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]){0,64}(?:[\x21-\x7e]|[\xc3-\xdf][\x80-\xbf])\z"


class BytePairEncoder:
    """BPE encoder that matches the ``tokenizers`` library's IDs for a full text, without inserting special tokens.

    The split pattern never joins a space to a preceding visible character, so texts can safely be split
    into words at those spaces. Simple words take a fast path through ``tiktoken``, which applies the same
    merges three times as fast. All other words fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        if not _supports_fast_path(config):
            raise ValueError(
                "The tokenizer must be a plain byte-level BPE whose ids follow the order of its merges."
            )
        self._added = [token["content"] for token in config["added_tokens"]]

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        vocab_items = config["model"]["vocab"].items()
        ranks = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in vocab_items
            if token not in self._added
        }
        self._merger = Encoding(
            "byte-pairs",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into flat token IDs and per-text offsets."""
        data, text_offsets = buffers(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & _ends_non_whitespace(data)[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_buffers(data, word_offsets).dictionary_encode()

        is_simple = pc.match_substring_regex(
            words.dictionary, _SIMPLE_WORD_PATTERN
        ).to_numpy(False)
        for token in self._added:
            is_simple &= ~pc.match_substring(words.dictionary, token).to_numpy(False)
        packed_ids = self._together(words.dictionary.filter(is_simple)), self._singly(
            words.dictionary.filter(~is_simple)
        )
        packed_indices = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )
        ids, offsets = buffers(
            pa.concat_arrays(packed_ids).take(packed_indices[words.indices.to_numpy()])
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _together(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode simple words as packed token IDs. Merges cannot span these words, so one call encodes them all."""
        data, offsets = buffers(words)
        ids = np.array(self._merger.encode_ordinary(data.tobytes().decode()), ID_TYPE)
        return from_buffers(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ids.itemsize,
        )

    def _singly(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        texts = (word.decode(errors="replace") for word in words.to_numpy(False))
        id_lists = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in id_lists], pa.large_binary()
        )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: bytes) -> BytePairEncoder:
    """Return an encoder cached per process, so each worker builds it once and reuses it across tasks."""
    return BytePairEncoder(tokenizer_json)


def _supports_fast_path(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merged_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    consumes_spaces = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not consumes_spaces
        and merged_ids == sorted(merged_ids)
    )


def _ends_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Check, for each byte, whether a character ending there is guaranteed not to be whitespace.

    Outside ASCII, all whitespace characters have a UTF-8 lead byte of C2, E1, E2 or E3.
    """
    two_bytes_back = np.roll(data, 2)
    maybe_whitespace = (np.roll(data, 1) == 0xC2) | (
        (two_bytes_back >= 0xE1) & (two_bytes_back <= 0xE3)
    )
    return (data > ord(" ")) & ~maybe_whitespace
