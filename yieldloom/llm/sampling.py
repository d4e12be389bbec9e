"""Size-limited sampling for model training, deterministic across runs, row orders and partitionings."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each sampling level holds about 4 % fewer rows than the one below it.
_LEVELS_PER_HALVING = 16


def sample_per_class(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows per non-null value of ``label_col``, using a hash of ``doc_id``.

    Classes within the limit are kept in full. Rows are hashed into levels of geometrically decreasing size, and
    the highest levels that fit are selected. This needs one count over at most 1,009 levels per class, and
    avoids sorting the rows.
    """
    hash_value = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") + 1
    level_expr = F.floor(_LEVELS_PER_HALVING * (63 - F.log2(hash_value)))
    counts = (
        df.filter(F.isnotnull(label_col))
        .groupBy(level_expr.alias("level"), label_col)
        .count()
        .collect()
    )
    cumulative_counts, min_levels = Counter(), {}
    for level, label, count in sorted(counts, reverse=True):
        cumulative_counts[label] += count
        if cumulative_counts[label] <= max_rows:
            min_levels[label] = level
    if not min_levels:
        return df.limit(0)
    min_level_map = F.create_map(
        *(F.lit(item) for entry in min_levels.items() for item in entry)
    )
    return df.filter(level_expr >= F.try_element_at(min_level_map, F.col(label_col)))
