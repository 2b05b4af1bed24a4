"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is turned by a random rotation and keeps one bit per coordinate, its
sign. With the stored factor, how well the bits stand for the vector, they give
an unbiased estimate of its cosine with another vector, and a bound on the
estimate's error. Only pairs whose bound reaches the similarity asked for are
computed exactly, in double precision.

Which vectors meet at all is also up to signs: more random rotations give each
vector a short key in several tables, and those with an equal key in some table
are compared. Keys grow with the number of vectors and tables with the keys,
so that buckets stay small and the share of missed links does not change.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import connected_components
from llm.storage import stored, table

SIMILARITY = 0.9
#: Chance at most that no table brings together two vectors just at the similarity.
MISS = 0.0005
#: Vectors wanted in a bucket, and compared at most with as many others in one task.
BUCKET_ROWS, BLOCK_ROWS = 800, 2048
#: The estimate's error bound, in standard errors.
CONFIDENCE = 5.0


def _rotations(dimension: int, rows: int, seed: int) -> np.ndarray:
    """Rows of as many random rotations as it takes."""
    random = np.random.default_rng([seed, dimension])
    turns = [np.linalg.qr(random.standard_normal((dimension, dimension)))[0] for _ in range(max(1, -(-rows // dimension)))]
    return np.concatenate(turns)[:rows]


def _plan(vectors: int, similarity: float) -> tuple[int, int]:
    """Bits in a key and number of tables."""
    bits = max(1, round(math.log2(max(vectors, 1) / BUCKET_ROWS))) if vectors > BUCKET_ROWS else 0
    alike = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - alike)) if bits else 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codes(column: pa.Array, bits: int, tables: int) -> pa.Array:
    """Sign bits, correction factor and table keys of each vector; all vectors of one length at a time."""
    out: list = [None] * len(column)
    vectors = column.to_numpy(zero_copy_only=False)
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        unit = _unit(np.stack(vectors[rows]).astype(float))
        turned = unit @ _rotations(size, size, seed=1).T
        factor = np.abs(turned).sum(axis=1) / math.sqrt(size)
        signs = (unit @ _rotations(size, bits * tables, seed=2).T > 0).reshape(len(rows), tables, bits)
        keys = signs @ (1 << np.arange(bits))
        for row, code, f, k in zip(rows, np.packbits(turned > 0, axis=1), factor, keys, strict=True):
            out[row] = {"code": code.tobytes(), "factor": f, "keys": k.tolist()}
    return pa.array(out, pa.struct([("code", pa.binary()), ("factor", pa.float64()), ("keys", pa.list_(pa.int64()))]))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Positions of links a-b that connect all that the links connect, without circles."""
    label, chosen, open_ = np.arange(n), [], np.arange(len(a))
    while True:
        x, y = label[a[open_]], label[b[open_]]
        apart = x != y
        open_, low, high = open_[apart], np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        if not len(open_):
            return np.concatenate(chosen) if chosen else open_
        # Each component joins one smaller one, so no circle can close.
        joined, first = np.unique(high, return_index=True)
        chosen.append(open_[first])
        parent = np.arange(n)
        parent[joined] = low[first]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]


def _compare(number: int, same_block: bool, group: pa.Table, similarity: float) -> pa.Table:
    """Links found in one bucket, or between two blocks of a large one, that no earlier table finds.

    Returns link counts (other null) and enough links to connect all linked vectors.
    """
    group = group.combine_chunks()
    ids, copies, side = group["first_id"].to_numpy(), group["copies"].to_numpy(), group["block"].to_numpy()
    unit = _unit(np.stack(group["embedding"].to_numpy()).astype(float))
    size = unit.shape[1]
    signs = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in group["code"].to_pylist()]), axis=1, count=size) * np.float32(2 / math.sqrt(size)) - np.float32(1 / math.sqrt(size))
    factor, keys = group["factor"].to_numpy(), np.stack(group["keys"].to_numpy())[:, :number]
    turned = (unit @ _rotations(size, size, seed=1).T).astype(np.float32)
    reach = similarity - CONFIDENCE * np.sqrt(np.maximum(1 / factor**2 - 1, 0) / max(size - 1, 1))
    counts, linked = np.zeros(len(ids), np.int64), []
    for low in range(0, len(ids), 512):
        rows = slice(low, low + 512)
        estimate = signs[rows] @ turned.T / factor[rows, None]
        a, b = np.nonzero(estimate >= reach[rows, None] - 1e-6)
        a += low
        new = (a < b) & (same_block | (side[a] != side[b]))
        a, b = a[new], b[new]
        for part in range(0, len(a), 1 << 17):
            x, y = a[part : part + (1 << 17)], b[part : part + (1 << 17)]
            near = np.einsum("ij,ij->i", unit[x], unit[y]) >= similarity
            x, y = x[near], y[near]
            fresh = ~(keys[x] == keys[y]).any(axis=1)
            x, y = x[fresh], y[fresh]
            counts += np.bincount(x, copies[y], len(ids)).astype(np.int64) + np.bincount(y, copies[x], len(ids)).astype(np.int64)
            kept = _forest(x, y, len(ids))
            linked.append((x[kept], y[kept]))
    x, y = (np.concatenate(side) for side in zip(*linked, strict=True)) if linked else (np.zeros(0, int),) * 2
    kept, some = _forest(x, y, len(ids)), np.flatnonzero(counts)
    return pa.table(
        {
            "vec_id": np.concatenate([ids[some], ids[x[kept]]]),
            "other": pa.array(np.concatenate([ids[some], ids[y[kept]]]), mask=np.arange(len(some) + len(kept)) < len(some)),
            "n": np.concatenate([counts[some], np.zeros(len(kept), np.int64)]),
        }
    )


def near_vector_groups(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and group of every embedding.

    vectors has `vec_id` and `embedding`. Two embeddings of equal length are
    linked when their cosine is at least the similarity. Returns per row
    `vec_id`, `n_links` (other vectors it is linked with), `component_id` (the
    smallest id it can reach over links) and `kept` (whether that is its own).

    Of pairs just at the similarity, one in 2,000 may be missed, of more
    similar ones far fewer; none below it is linked. A vector that is null,
    empty or zero, or has a null or non-finite component, has no links, nor has
    a row without an id. Repeated rows count as links of each other. Other
    columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = stored(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    bits, tables = _plan(distinct.count(), similarity)

    coded = F.arrow_udf(lambda column: _codes(column, bits, tables), "struct<code: binary, factor: double, keys: array<long>>")
    codes = stored(distinct.withColumn("c", coded("embedding")).select("first_id", "copies", "embedding", F.size("embedding").alias("size"), "c.*"))
    entries = codes.select("first_id", "size", F.posexplode("keys").alias("number", "key"))
    bucket = ["size", "number", "key"]
    blocks = stored(entries.groupBy(*bucket).count().where("count > 1").select(*bucket, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    places = (
        entries.join(blocks, bucket)
        .withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("first_id", "number", "key", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )

    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, number, _, i, j = (k.as_py() for k in key)
        return _compare(number, i == j, group, similarity)

    found = stored(places.join(codes, "first_id").groupBy(*bucket, "i", "j").applyInArrow(compare, "vec_id long, other long, n long"))
    counts = found.where("other is null").groupBy("vec_id").agg(F.sum("n").alias("n")).withColumnRenamed("vec_id", "first_id")
    components = connected_components(found.where("other is not null").select("vec_id", "other")).withColumnRenamed("node", "first_id")
    groups = distinct.join(counts, "first_id", "left").join(components, "first_id", "left")
    groups = groups.select("embedding", F.coalesce("component", "first_id").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    own = F.when(usable, F.col("embedding"))
    return (
        rows.select("vec_id", own.alias("embedding"))
        .join(groups, "embedding", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_vector_groups(table(spark, folder, "embeddings"))
