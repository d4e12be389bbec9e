"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_df
from yieldloom.llm.arrays import as_bytes
from yieldloom.schemas import LONG, TEXT, build_schema
from yieldloom.sources.inputs import table_path

SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ing tion ly".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  a  b \n",
    "naïve\xa0café　漢字 😀\x1f\0 end",
    "▁lit▁eral <s>",
    "12 34 !",
]


def generate_prose(seed, n_words, syllables=SYLLABLES):
    """Generate random sentences with a compression ratio similar to natural text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_batch(texts):
    return as_bytes(pa.array(texts, pa.string()))


def documents(spark, texts, ids=None, /, **extra):
    """Create a DataFrame of ``doc_id`` and ``text``, plus a string column for each list in ``extra``."""
    ids = range(len(texts)) if ids is None else ids
    schema = build_schema(doc_id=LONG, text=TEXT, **dict.fromkeys(extra, TEXT))
    rows = zip(ids, texts, *extra.values(), strict=True)
    return make_df(
        spark, schema, (dict(zip(schema.names, row, strict=True)) for row in rows)
    )


def make_conflicting_columns(n_rows, *names):
    """Build extra columns whose names collide with an operator's own columns."""
    return dict.fromkeys(names, ["mine"] * n_rows)


def stored(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def query_documents(statement, data_dir, *extra_tables):
    with duckdb.connect() as connection:
        for name in ("documents", *extra_tables):
            connection.read_parquet(table_path(data_dir, name)).to_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def reference_components(items, has_edge):
    """Compute each node's degree and the minimum id in its connected component by comparing all pairs."""
    neighbors = {
        a: [b for b in items if a != b and has_edge(items[a], items[b])] for a in items
    }
    component_ids = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return [
        (node, len(neighbors[node]), component_ids[node], node == component_ids[node])
        for node in sorted(items)
    ]
