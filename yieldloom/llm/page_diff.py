"""Extract the main text of web pages by diffing each page against the nearest URLs on the same host.

Pages with similar paths share a template. The lines and slots that two pages have in common, in the same
order, identify that template regardless of language or markup; see ``page_story``.

Pages are parsed into text lines and range-partitioned evenly by URL in one shuffle; a large host spans many
partitions. The ranges overlap slightly, so a page's neighbors do not depend on the partition boundaries.
"""

import json
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from yieldloom.llm.html_lines import Line, parse_text_lines
from yieldloom.llm.page_story import Overlap, compare_pages, judge
from yieldloom.llm.tasks import map_batches, text_slices
from yieldloom.session import get_shuffle_partitions

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string()}
COUNT_COLUMNS = ("n_partners", "n_shared_lines", "n_slot_lines", "n_marked_lines")
EXTRACTED_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"text": pa.string()} | dict.fromkeys(COUNT_COLUMNS, pa.int32())
)
_ROUTED_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {
        "key": pa.binary(),
        "lines": pa.binary(),
        "range": pa.int32(),
        "is_own": pa.bool_(),
    }
)

# Captures the host and the path with its query, per the RFC 3986 generic syntax. The scheme is optional.
_URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_KEYS_PER_RANGE = 200
_ROWS_PER_BATCH = 256


@dataclass
class _Page:
    """A parsed page in the URL-ordered window. ``overlaps`` has one entry per overlapping neighbor seen so far."""

    row: dict
    host: bytes
    lines: list[Line]
    overlaps: list[Overlap] = field(default_factory=list)


def extract_main_text(
    pages: DataFrame, n_neighbors: int = 3, use_markup: bool = True
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with blocks joined by newlines.

    Each page is compared with ``n_neighbors`` same-host pages on either side in path order, with ties broken
    by ID. ``n_partners`` counts the neighbors that overlap it. ``n_shared_lines`` and ``n_slot_lines`` count
    lines removed for matching text and matching slots; ``n_marked_lines`` counts further lines removed based
    on markup. A page with no URL or no other page on its host relies on markup alone. If ``use_markup`` is
    false, semantic tags, roles and class names are ignored.

    Null or empty ``html`` produces empty text, and empty input gives empty output. Duplicate pages do not
    remove each other's content. Every row is returned, including duplicates and null IDs, and other columns
    are ignored. Pages are never truncated; aligning two costs one bit per pair of lines shared out of order.
    """
    spark = pages.sparkSession
    url = F.col("url").cast("string")
    keyed_df = pages.select(
        F.col("page_id").cast("long"),
        url,
        _sort_key(url).alias("key"),
        F.col("html").cast("string").alias("text"),
    )
    sampled_keys_bc = spark.sparkContext.broadcast(
        _sample_range_bounds(keyed_df, get_shuffle_partitions(spark) * _KEYS_PER_RANGE)
    )
    routed_df = map_batches(
        keyed_df,
        lambda batches: _batched(
            _route_pages(batches, sampled_keys_bc.value, n_neighbors, use_markup)
        ),
        _ROUTED_SCHEMA,
    )
    n_ranges = len(sampled_keys_bc.value) // _KEYS_PER_RANGE + 1
    sorted_df = routed_df.repartitionById(n_ranges, "range").sortWithinPartitions(
        "key", "lines"
    )
    return map_batches(
        sorted_df,
        lambda batches: _batched(
            _extract_articles(_with_overlaps(batches, n_neighbors))
        ),
        EXTRACTED_SCHEMA,
    )


def _sort_key(url: Column) -> Column:
    """Build a binary key that sorts pages by host, path and ID. The first NUL byte terminates the host."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    hex_id = F.lpad(F.hex(F.col("page_id").cast("long")), 16, "0")
    return F.concat_ws("\0", F.lower(host), path, hex_id).cast("binary")


def _sample_range_bounds(keyed_df: DataFrame, max_keys: int) -> list[bytes]:
    """Return a sorted sample of up to ``max_keys`` keys. The sample affects partition balance, never the result."""
    step = keyed_df.count() // max_keys + 1
    sample_df = (
        keyed_df.filter(F.pmod(F.xxhash64("key"), step) == 0)
        .select("key")
        .distinct()
        .limit(max_keys)
    )
    return sorted(sample_df.toArrow()["key"].to_pylist())


def _route_pages(
    batches: Iterable[pa.RecordBatch],
    sampled_keys: list[bytes],
    n_neighbors: int,
    use_markup: bool,
) -> Iterator[dict]:
    """Parse each page into lines, assign it to its primary range and replicate it to nearby ranges.

    Every sampled key belongs to a page, so no range needs a page more than ``n_neighbors`` sampled keys away.
    """
    compress = ZstdCompressor(level=1).compress
    for batch, html_array in text_slices(batches):
        for row, html in zip(
            batch.drop_columns("text").to_pylist(), html_array.to_pylist(), strict=True
        ):
            lines = [
                line if use_markup else line.unmarked()
                for line in parse_text_lines(html.decode("utf-8-sig", "replace"))
            ]
            compressed_lines = compress(json.dumps(lines, ensure_ascii=False).encode())
            primary_range = bisect_right(sampled_keys, row["key"]) // _KEYS_PER_RANGE
            first_range = (
                max(bisect_left(sampled_keys, row["key"]) - n_neighbors, 0)
                // _KEYS_PER_RANGE
            )
            last_range = (
                min(
                    bisect_right(sampled_keys, row["key"]) + n_neighbors,
                    len(sampled_keys),
                )
                // _KEYS_PER_RANGE
            )
            for range_id in range(first_range, last_range + 1):
                yield row | {
                    "lines": compressed_lines,
                    "range": range_id,
                    "is_own": range_id == primary_range,
                }


def _with_overlaps(
    batches: Iterable[pa.RecordBatch], n_neighbors: int
) -> Iterator[_Page]:
    """Align the pages of one range in a sliding window, yielding each after comparing it with all its neighbors."""
    decompress = ZstdDecompressor().decompress
    window = deque()
    for row in (row for batch in batches for row in batch.to_pylist()):
        lines = [Line(*line) for line in json.loads(decompress(row["lines"]))]
        page = _Page(row, row["key"].partition(b"\0")[0], lines)
        for neighbor in window:
            if page.host and page.host == neighbor.host:
                for target_page, overlap in zip(
                    (neighbor, page),
                    compare_pages(neighbor.lines, page.lines),
                    strict=True,
                ):
                    target_page.overlaps += [overlap] if any(overlap) else []
        window.append(page)
        if len(window) > n_neighbors:
            yield window.popleft()
    yield from window


def _extract_articles(pages: Iterable[_Page]) -> Iterator[dict]:
    for page in pages:
        if page.row["is_own"]:
            content_indices, *template_groups = judge(page.lines, page.overlaps)
            counts = (
                len(page.overlaps),
                *map(len, template_groups),
                len(page.lines) - len(content_indices) - sum(map(len, template_groups)),
            )
            text = "\n".join(page.lines[i].text for i in content_indices)
            yield page.row | {"text": text} | dict(
                zip(COUNT_COLUMNS, counts, strict=True)
            )


def _batched(rows: Iterator[dict]) -> Iterator[dict]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield {name: [row[name] for row in batch] for name in batch[0]}
