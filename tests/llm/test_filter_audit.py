"""Tests comparing the filter audit with sequential filtering in every possible order. All texts are synthetic."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_prose,
    query_documents,
    stored,
    words_of,
)
from yieldloom.llm.filter_audit import RULES, audit_filters, evaluate_filters
from yieldloom.llm.queries import filter_audit
from yieldloom.plain_sql import statement

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def reference_audit(rows, labels):
    quality_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[label_col] == 1}
        for label_col in ("quality", "toxic")
    )
    seen_texts, failures_by_source = set(), {}
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        text, words = row["text"] or "", words_of(row["text"])
        failure_flags = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": text in seen_texts,
        }
        seen_texts.add(text)
        failures_by_source.setdefault(row["source"] or "", {})[row["doc_id"]] = {
            name for name, failed in failure_flags.items() if failed
        }
    steps, total_removed = [], Counter()
    for source, failures_by_doc in failures_by_source.items():
        for order in permutations("ABCDE"):
            remaining = set(failures_by_doc)
            for step, name in enumerate(order, 1):
                failing = {
                    doc_id
                    for doc_id in failures_by_doc
                    if name in failures_by_doc[doc_id]
                }
                removed = failing & remaining
                remaining = remaining - failing
                n_exclusive = sum(
                    failed_rules == {name} for failed_rules in failures_by_doc.values()
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing - removed),
                    n_exclusive,
                    len(removed & quality_ids),
                    len(removed & toxic_ids),
                )
                steps.append((source, "".join(order), step, *counts))
                total_removed[source, name] += len(removed)
    return sorted((*row, total_removed[row[0], row[1][row[2] - 1]]) for row in steps)


@pytest.mark.parametrize("crowded", [False, True])
def test_edge_case_counts_match_reference(request, spark, crowded):
    if crowded:
        request.getfixturevalue("tiny_tasks")
    unique_words = [f"w{n}" for n in range(200)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        unique_words[:100] * 2,
        unique_words[:100] * 2 + ["w0"],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        *("A" + "😀" * 49, "A" + "😀" * 48, "É" * 9),
        *(generate_prose(n % 9, 150 + n % 9 * 20) + " #" * (n % 2) for n in range(40)),
        *[generate_prose(3, 300)] * 30,
        generate_prose(4, 100_000),
    ]
    ids = [(7 * n) % 101 - 20 for n in range(len(texts))]
    sources = [(None, "", "web", "books")[n % 4] for n in range(len(texts))]
    labels = [
        (n, (0, 1, None)[n % 3], (1, None, 0, 0)[n % 4])
        for n in [*range(-10, 120), 4, 4]
    ]
    extra_columns = make_conflicting_columns(
        len(texts), "part", "hash", "failed", "words", "quality"
    )
    report_df = audit_filters(
        documents(spark, texts, ids, source=sources, **extra_columns),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    doc_rows = [
        dict(zip(("doc_id", "text", "source"), row, strict=True))
        for row in zip(ids, texts, sources, strict=True)
    ]
    label_rows = [
        dict(zip(("doc_id", "quality", "toxic"), row, strict=True)) for row in labels
    ]
    assert values(report_df, *report_df.columns) == reference_audit(
        doc_rows, label_rows
    )


def test_hash_collisions_are_not_flagged_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    failures_df = evaluate_filters(
        documents(spark, ["a", "b", "a", "c"], source=["s"] * 4), rules={}
    )
    assert values(failures_df.filter("failed > 0"), "doc_id") == [2]


def test_handles_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark,
        ["x", "x", "x", "x", "x", "y #"],
        [1, 1, None, None, 2, 2],
        source=list("aaaaba"),
    )
    report_df = audit_filters(docs_df, rules={"D": RULES["D"]}).filter(
        "filter_order = 'ED'"
    )
    assert values(report_df, "part", "step", "kept", "removed", "redundant") == [
        ("a", 1, 3, 1, 0),
        ("a", 2, 3, 0, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            documents(spark, [], source=[]),
            spark.createDataFrame([(1, 1, 1)], LABELS_SCHEMA),
        ).count()
        == 0
    )


def test_sample_matches_sql_and_python_references(spark, sample_dir):
    report = filter_audit(spark, sample_dir).toArrow().to_pylist()
    assert_tables_equal(
        report, query_documents(statement("filter_audit"), sample_dir, "labels")
    )
    assert values(report, *report[0]) == reference_audit(
        stored(sample_dir, "documents"), stored(sample_dir, "labels")
    )
