"""Pool segmentation using k-means clustering.

MLlib initializes k-means from partition-dependent samples, so the same pools could be clustered
differently between runs. Here random values are derived from pool id hashes, independent of partitioning.
Each iteration, including initialization, is a single aggregation over all pools, shared across restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions.documents import literal
from yieldloom.functions.numbers import finite_or_null
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed

FEATURE_SOURCES = {
    "volume_level": "volume_usd_24h",
    "fee_level": "pools_apr",
    "farm_level": "farming_apr",
}
SCALED_FEATURES = [f"scaled_{name}" for name in FEATURE_SOURCES]
NUM_RESTARTS = 8
# Convergence tolerances: the maximum fraction of pools that would change cluster in the next iteration.
# Restarts are compared at the coarse tolerance, and only the best one is refined further.
ROUGHLY_SETTLED, SETTLED = 0.02, 0.002

Centroids = list[list[float]]


def pool_levels(pools: DataFrame) -> DataFrame:
    """Compute ``log1p`` of each pool's mean volume, fee APR and farming APR."""
    means = {
        name: F.avg(F.when(F.col(column) >= 0, finite_or_null(column)))
        for name, column in FEATURE_SOURCES.items()
    }
    grouped = pools.filter(F.isnotnull("pool_id")).groupBy(
        F.lower("pool_id").alias("pool_id")
    )
    return grouped.agg(
        *(
            F.log1p(F.coalesce(mean, F.lit(0.0))).alias(name)
            for name, mean in means.items()
        )
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add ``SCALED_FEATURES`` as z-scores, rounding off floating-point noise caused by summation order."""
    rounded_features = [F.rint(F.col(name) * 1e9) / 1e9 for name in FEATURE_SOURCES]
    moments = features.agg(
        *(
            F.array(F.avg(feature), F.stddev_pop(feature))
            for feature in rounded_features
        )
    ).first()
    scaled_columns = {}
    for scaled_name, feature, (mean, stddev) in zip(
        SCALED_FEATURES, rounded_features, moments, strict=True
    ):
        scaled_columns[scaled_name] = (
            (feature - float(f"{mean:.10g}")) / float(f"{stddev:.8g}")
            if stddev
            else F.lit(0.0)
        )
    return features.withColumns(scaled_columns)


def _nearest_centroid(centroids: Column, num_clusters: int) -> Column:
    """Return the squared ``distance`` and ``segment`` index of the nearest of up to ``num_clusters`` centroids."""

    def build_candidate(segment: int) -> Column:
        offsets = [
            F.col(feature) - F.get(centroids, segment)[index]
            for index, feature in enumerate(SCALED_FEATURES)
        ]
        distance = F.coalesce(
            sum(offset * offset for offset in offsets), F.lit(float("inf"))
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(F.array(*map(build_candidate, range(num_clusters))))


def _centroids_literal(centroid_sets: list[Centroids]) -> Column:
    return literal(centroid_sets, "array<array<array<double>>>")


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Choose ``num_clusters`` initial centroids per restart with k-means++, or fewer if distinct points run out.

    Maximizing squared distance divided by an exponential variate samples a pool in proportion to its squared
    distance. The first restart always picks the farthest pool, so even the smallest cluster is found.
    """
    centroid_sets = [[] for _ in range(NUM_RESTARTS)]
    distance = _nearest_centroid(F.col("centres"), num_clusters)["distance"]
    for step in range(num_clusters):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("pool_id", "attempt", F.lit(step)), 12)
            + 0.5
        ) / 2.0**52
        sampling_score = (distance if step else F.lit(1.0)) / F.when(
            F.col("attempt") > 0, -F.log(uniform)
        ).otherwise(1.0)
        restart_points = points.select(
            "*",
            F.posexplode(_centroids_literal(centroid_sets)).alias("attempt", "centres"),
        )
        for restart, (best_score, *point) in (
            restart_points.groupBy("attempt")
            .agg(F.max(F.struct(sampling_score, *SCALED_FEATURES)))
            .collect()
        ):
            if best_score > 0:
                centroid_sets[restart].append(point)
    return centroid_sets


def _fit_best_centroids(
    points: DataFrame, centroid_sets: list[Centroids], tolerance: float
) -> Centroids:
    """Run Lloyd's algorithm until all restarts converge with no empty clusters; return the lowest-cost centroids."""
    num_clusters = len(centroid_sets[0])
    converged = []
    nearest = _nearest_centroid(F.col("centres"), num_clusters)
    previous_nearest = _nearest_centroid(F.col("former"), num_clusters)
    aggregates = [
        F.array(*map(F.avg, SCALED_FEATURES)).alias("mean"),
        F.max(F.array("nearest.distance", *SCALED_FEATURES)).alias("farthest"),
        F.sum("nearest.distance").alias("cost"),
        F.count("*").alias("size"),
        F.count_if(F.col("nearest.segment") != previous_nearest["segment"]).alias(
            "arrivals"
        ),
    ]
    unconverged = [([], centroids) for centroids in centroid_sets]
    while unconverged:
        previous_sets, centroid_sets = map(list, zip(*unconverged, strict=True))
        restart_points = points.select(
            *SCALED_FEATURES,
            F.posexplode(_centroids_literal(centroid_sets)).alias("attempt", "centres"),
        )
        assignments = restart_points.withColumns(
            {
                "nearest": nearest,
                "former": _centroids_literal(previous_sets)[F.col("attempt")],
            }
        )
        cluster_stats, unconverged = (
            sorted(
                assignments.groupBy("attempt", "nearest.segment")
                .agg(*aggregates)
                .collect()
            ),
            [],
        )
        for restart, (previous_centroids, centroids) in enumerate(
            zip(previous_sets, centroid_sets, strict=True)
        ):
            clusters = [row for row in cluster_stats if row.attempt == restart]
            means = [[round(value, 10) for value in row.mean] for row in clusters]
            within_tolerance = sum(row.arrivals for row in clusters) <= tolerance * sum(
                row.size for row in clusters
            )
            if len(clusters) < num_clusters:
                # Reinitialize an empty cluster from the pool farthest from its assigned centroid.
                unconverged.append(
                    ([], [*means, max(row.farthest for row in clusters)[1:]])
                )
            elif previous_centroids and within_tolerance:
                converged.append(
                    (
                        float(f"{sum(row.cost for row in clusters):.8g}"),
                        previous_centroids,
                    )
                )
            else:
                unconverged.append((centroids, means))
    return min(converged)[1]


def assign_segments(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster pools by their features and add a ``segment`` label from 0 to ``num_clusters - 1``."""
    points = _standardise_features(checkpointed(features))
    centroids, *_ = centroid_sets = _init_centroids(points, num_clusters)
    if len(centroids) == num_clusters:
        centroids = _fit_best_centroids(
            points,
            [_fit_best_centroids(points, centroid_sets, ROUGHLY_SETTLED)],
            SETTLED,
        )
    return points.select(
        *features.columns,
        _nearest_centroid(_centroids_literal([centroids])[0], num_clusters)[
            "segment"
        ].alias("segment"),
    )


def pool_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pools into four segments by volume, fee yield and farming yield."""
    return assign_segments(pool_levels(read_table(spark, data_dir, "pool_metrics")))
