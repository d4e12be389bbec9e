"""Load a SentencePiece vocabulary as a trie of byte strings with log scores."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from yieldloom.llm.tasks import read_vocabulary_file
from yieldloom.llm.trie import DoubleArrayTrie

# SentencePiece encodes spaces with this marker, and scores unknown characters as its minimum score minus this penalty.
WHITESPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """A parsed SentencePiece vocabulary.

    ``surfaces`` holds the decoded bytes of each id. Control ids are empty, and whitespace markers become spaces.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    is_byte: np.ndarray
    trie: DoubleArrayTrie


def load_vocabulary(
    spark: SparkSession,
    filename: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
) -> Vocabulary:
    """Load a SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return parse_vocabulary(read_vocabulary_file(spark, filename, tokenizer_dir))


@lru_cache(maxsize=2)
def parse_vocabulary(model_proto: bytes) -> Vocabulary:
    """Parse a serialised model, which must have all 256 byte pieces and no piece spanning two words.

    Unigram models provide their own log scores. BPE models only have integer merge ranks, so
    their pieces are scored by position using Zipf's law.
    """
    processor = SentencePieceProcessor(model_proto=model_proto)
    surfaces = [b""] * len(processor)
    text_ids = []
    byte_ids = []
    for piece_id in range(len(processor)):
        if processor.is_byte(piece_id):
            surfaces[piece_id] = bytes([int(processor.id_to_piece(piece_id)[1:-1], 16)])
            byte_ids.append(piece_id)
        elif processor.is_unknown(piece_id):
            surfaces[piece_id] = "�".encode()
        elif not (processor.is_control(piece_id) or processor.is_unused(piece_id)):
            surfaces[piece_id] = (
                processor.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " ").encode()
            )
            text_ids.append(piece_id)
    if len(byte_ids) != 256 or any(
        b" " in surfaces[piece_id].lstrip(b" ") for piece_id in text_ids
    ):
        raise ValueError(
            "The model needs all 256 byte pieces, and no piece may span two words."
        )

    text_scores = np.array([processor.get_score(piece_id) for piece_id in text_ids])
    if (text_scores == text_scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(text_scores) + 1)
        text_scores = np.log(zipf_weights / zipf_weights.sum())
    scores = np.zeros(len(surfaces))
    scores[text_ids] = text_scores
    # Apply the byte fallback penalty once per character, on its leading byte.
    scores[[byte_id for byte_id in byte_ids if surfaces[byte_id][0] & 0xC0 != 0x80]] = (
        text_scores.min(initial=0) - UNKNOWN_PENALTY
    )
    trie = DoubleArrayTrie(
        {surfaces[piece_id]: piece_id for piece_id in byte_ids + text_ids}
    )
    return Vocabulary(
        surfaces, scores, np.isin(np.arange(len(surfaces)), byte_ids), trie
    )
