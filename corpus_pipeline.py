"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous stage, and all but the last preserve their input columns.
The stages accept empty tables, nulls in any column, texts of any length and extra columns of any name.
The two dedup stages keep or drop all rows that share an id together; the others process each row independently.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm.jaccard_join import drop_near_duplicates
from yieldloom.llm.quality_classifier import fit_quality, score_quality
from yieldloom.llm.quality_rules import apply_quality_rules
from yieldloom.llm.queries import pack_for_training, read_corpus_table
from yieldloom.llm.substring_dedup import remove_duplicate_spans
from yieldloom.session import build_session
from yieldloom.sources.files import ManagedFolder
from yieldloom.sources.scratch import new_scratch_path, materialize_to_parquet


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is too short (including null or empty), repetitive or incompressible."""
    return _unwrap_documents(apply_quality_rules(_wrap_documents(docs)).filter("kept"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.5. If there are no labels, keep all documents.

    The model is trained on the unfiltered labelled documents, so it sees every kind of low-quality text in them.
    """
    model = fit_quality(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return _unwrap_documents(
        score_quality(_wrap_documents(docs), model).filter("predicted = 1")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return _unwrap_documents(drop_near_duplicates(_wrap_documents(docs)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in earlier documents and update ``n_chars``. Drop documents that lose all words."""
    deduped_df = _unwrap_documents(
        remove_duplicate_spans(_wrap_documents(docs)).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with their ids, into sequences of 1,024 tokens."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes
    at most part of one stage. Each checkpoint is deleted as soon as the next one has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ManagedFolder(spark, new_scratch_path(spark, name))
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir), f"{checkpoint.path}/rows"
        )
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the other columns in ``document`` so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    return wrapped_df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
