"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm.bpe import decode_documents, encode_documents, load_bpe
from yieldloom.llm.embedding_dedup import cluster_embeddings
from yieldloom.llm.filter_audit import audit_filters
from yieldloom.llm.jaccard_join import cluster_by_jaccard
from yieldloom.llm.language import fit_languages, identify_language
from yieldloom.llm.licenses import scan_licenses
from yieldloom.llm.packing import pack_documents
from yieldloom.llm.page_diff import COUNT_COLUMNS, extract_main_text
from yieldloom.llm.pieces import encode
from yieldloom.llm.quality_classifier import fit_quality, score_quality
from yieldloom.llm.quality_rules import apply_quality_rules
from yieldloom.llm.substring_dedup import remove_duplicate_spans
from yieldloom.llm.tasks import read_vocabulary_file
from yieldloom.llm.vocabulary import load_vocabulary
from yieldloom.sources.inputs import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth are marked ``held_out`` and excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_languages(documents.filter(~held_out), load_vocabulary(spark))
    return identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's counts, compression ratios and outcome."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as unigram token ids and check that they decode to the original text."""
    encoded = encode(_read_texts(spark, data_dir), load_vocabulary(spark), verify=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "n_byte_pieces",
        "round_trip",
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, *COUNT_COLUMNS)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in earlier documents, and return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_spans(_read_texts(spark, data_dir))
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and cluster at a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_by_jaccard(_read_texts(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document."""
    scanned = scan_licenses(_read_texts(spark, data_dir))
    sentence_ids = F.col("license_sentences")["id"].alias("sentence_ids")
    return scanned.select(
        "doc_id", "license", "license_category", "licenses", sentence_ids
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One third are marked ``held_out``, and their labels are excluded from training."""
    documents = _read_texts(spark, data_dir)
    held_out = _fold_id(3) == 1
    model = fit_quality(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return pack_for_training(_read_texts(spark, data_dir)).drop("ids")


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into sequences of 1,024 byte-level BPE tokens, with a checksum of each piece's token ids."""
    packed = pack_documents(
        documents,
        read_vocabulary_file(documents.sparkSession, PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five standard filters removes per source, for every filter ordering."""
    return audit_filters(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    vocabulary = load_bpe(spark)
    decoded = decode_documents(
        encode_documents(_read_texts(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
