"""Clusters vectors around centroids, finding the nearest one by Orchard's search.

Every centroid has the list of all centroids, nearest first. A vector looks
down the list of the nearest centroid it knows. Whenever it meets a nearer one
it goes on with that one's list; centroids it has met before are passed over.
By the triangle inequality it can stop at the first centroid that is more than
twice as far from the list's owner as the vector is.

Components are whole numbers, so sums, means and distances are exact and do
not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import stored, table

SCALE = 1024
#: Components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The usable vectors of (id, array of doubles) rows, each component scaled and rounded down to a whole number."""
    for batch in batches:
        ids, vectors = batch.columns
        vectors = vectors.filter(full := pc.equal(vectors.value_lengths(), size).fill_null(False))
        values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)  # a null component becomes NaN
        usable = np.isfinite(values).all(axis=1)
        whole = np.clip(np.floor(values[usable] * SCALE), -LARGEST, LARGEST).astype(np.int32)
        offsets = np.arange(0, whole.size + 1, size, dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole.ravel()))
        yield pa.RecordBatch.from_arrays([ids.filter(full).filter(pa.array(usable)), lists], names=["vec_id", "vector"])


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances between all centroids, and for each one all centroids from near to far."""
    gaps = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    return gaps, np.argsort(gaps, axis=1, kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest of equally near ones, and its squared distance."""
    gaps, order = lists
    n = len(vectors)
    best, distance = np.zeros(n, np.int64), ((vectors - centroids[0]) ** 2).sum(axis=1)
    met = np.zeros((n, len(centroids)), bool)
    met[:, 0] = True
    place = np.zeros(n, np.int64)
    looking = np.arange(n)
    while len(looking):
        owner = best[looking]
        other = order[owner, place[looking]]
        place[looking] += 1
        near = gaps[owner, other] <= 4 * distance[looking]
        looking, other = looking[near], other[near]
        fresh = ~met[looking, other]
        row, new = looking[fresh], other[fresh]
        met[row, new] = True
        reach = ((vectors[row] - centroids[new]) ** 2).sum(axis=1)
        better = (reach < distance[row]) | ((reach == distance[row]) & (new < best[row]))
        row, new = row[better], new[better]
        best[row], distance[row], place[row] = new, reach[better], 0
        looking = looking[place[looking] < len(centroids)]
    return best, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    lists = neighbour_lists(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0))
            of, _ = nearest(rows, centroids, lists)
            for c in np.unique(of):
                total[c] += rows[of == c].sum(axis=0)
            count += np.bincount(of, minlength=len(centroids))
        cluster, component = np.divmod(np.arange(total.size), total.shape[1])
        columns = [pa.array(a) for a in (cluster, component, total.ravel(), count[cluster])]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "component", "total", "n"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, component long, total long, n long")
    out = centroids.copy()
    # One row per centroid and component, however many vectors there are.
    for r in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        out[r["cluster"], r["component"]] = r["total"] // r["n"]
    return out


def centroid_clusters(
    vectors: DataFrame, clusters: int = 8, size: int = 64, rounds: int = 10, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Cluster of every vector that has exactly `size` components, none of them null or not finite.

    Other rows, null vectors included, are left out. A component x counts as
    floor(1024 * x), held within 2**26 either way. The first centroids are the
    vectors whose ids, behind the seed, have the smallest SHA-256; with fewer
    vectors there are fewer clusters, and an empty table gives no rows. Ids may
    be repeated, and every row counts. Rows without an id are clustered but
    start no centroid. Other columns are ignored.

    Returns vec_id, cluster, distance (squared, to the final centroid),
    cluster_inertia and inertia (distances summed over the cluster and over all
    vectors), and centroid, the components of the cluster's final centroid.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    whole = stored(rows.mapInArrow(lambda batches: whole_vectors(batches, size), f"vec_id {kind}, vector array<int>"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.where("vec_id is not null").orderBy(key, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        moved = _moved(whole, centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    lists = neighbour_lists(centroids) if first else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if lists and len(batch):
                of, distance = nearest(_matrix(batch.column(1)), centroids, lists)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(of.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stored(whole.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    columns = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    return assigned.join(F.broadcast(vectors.sparkSession.createDataFrame(summary, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings, with a digest of each final centroid."""
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return centroid_clusters(table(spark, folder, "embeddings")).withColumn("centroid_sha256", digest).drop("centroid")
