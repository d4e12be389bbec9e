"""Tests for the pipeline from raw documents to packed sequences, using a synthetic corpus."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import to_records
from tests.llm.corpus import make_conflicting_columns, documents, generate_prose
from yieldloom.sources.inputs import table_path
from yieldloom.sources.scratch import materialize_to_parquet


def shouting(seed):
    return generate_prose(seed, 150).upper().replace(" ", "### ")


def write_inputs(spark, input_dir, texts, quality_labels):
    extra_columns = make_conflicting_columns(
        len(texts), "kept", "score", "document", "n_words"
    ) | {"lang": [None] * len(texts)}
    docs_df = documents(spark, texts, **extra_columns).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    labels_df = spark.createDataFrame(
        list(enumerate(quality_labels)), "doc_id long, quality int"
    )
    labels_df.write.parquet(table_path(input_dir, "labels"))
    return materialize_to_parquet(docs_df, table_path(input_dir, "documents"))


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_texts = [generate_prose(n, 120 + 9 * n) for n in range(29)] + [
        generate_prose(29, 200_000)
    ]
    unique_text = generate_prose(99, 330)
    dirty_texts = [
        None,
        "",
        "buy it now " * 50,
        shouting(77),
        clean_texts[0],
        clean_texts[1] + " Ending.",
        f"{unique_text}\n{clean_texts[2]}",
    ]
    texts = [
        *clean_texts,
        *map(shouting, range(50, 60)),
        *dirty_texts,
        "\n".join(clean_texts[3:6]),
    ]
    docs_df = write_inputs(spark, tmp_path, texts, [1] * 30 + [0] * 10)
    edge_cases_df = docs_df.filter("doc_id = 7").union(
        docs_df.filter("doc_id = 8").withColumn("doc_id", F.lit(None))
    )
    docs_df = docs_df.union(edge_cases_df)
    dropped_ids = {}
    before = original = to_records(docs_df)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_to_parquet(
            stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        assert result_df.dtypes == docs_df.dtypes
        docs_df, after = result_df, to_records(result_df)
        dropped_ids[name] = sorted(
            Counter(row["doc_id"] for row in before)
            - Counter(row["doc_id"] for row in after)
        )
        before = after
    assert list(dropped_ids.values()) == [
        [40, 41, 42],
        [*range(30, 40), 43],
        [44, 45],
        [47],
    ]
    [changed] = [row for row in after if row not in original]
    assert (
        changed["doc_id"],
        changed["text"],
        changed["n_chars"],
        changed["kept"],
    ) == (46, unique_text, len(unique_text), "mine")
    pieces = to_records(corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)))
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == Counter(
        row["doc_id"] for row in after
    )


def test_span_join_does_not_duplicate_text_column(spark, tmp_path, tiny_tasks, capsys):
    docs_df = write_inputs(
        spark,
        tmp_path,
        [f"{generate_prose(n, 20)} {generate_prose(0, 20)}" for n in range(9)],
        [],
    )
    corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and not re.search(
        r"struct\([^\n]*text#\d+[^\n]*\) AS document", plan
    )


def test_empty_corpus_yields_no_sequences_and_retains_only_final_stage_output(
    spark, tmp_path
):
    write_inputs(spark, tmp_path, [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_records(packed_df) == [] and "sequence_id" in packed_df.columns
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert [
        name
        for name, _ in corpus_pipeline.STAGES
        if any(checkpoint_dir.glob(f"{name}-*"))
    ] == ["best_fit_packing"]
