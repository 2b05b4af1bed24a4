"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders every shingle. A document's sketch keeps the smallest
hashes of its set, a few from each residue class of the hash, so that the
number of differing shingles decides how many classes two similar documents
can differ in. Inverted lists of what a class retains bring together documents
that may be similar. Inside such a group the union of two sketches estimates
the overlap, and only pairs with a promising estimate are compared on their
full sets.

Equal sets are folded into one before anything else, lists are turned into
links to their first member, and large groups are compared in blocks, so
neither a text copied a million times nor a passage in every document makes a
task or a table of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import connected_components
from llm.storage import stored, table
from llm.words import mixed, shingles, slices, text_bytes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Residue classes of a large set, and hashes kept of each: at a similarity of 0.8
#: two documents keep at least one class alike but for about one pair in 20,000,
#: at 0.85 but for one in 3 million; sets below 160 shingles nearly always do.
CLASSES, PER_CLASS = 32, 6
#: Sets below this size also get single hashes as keys, by which no similar one is missed.
SMALL_SET = 40
#: Rows of a group that are compared with each other in one task: a sixteenth of the group within these bounds.
BLOCK_ROWS = (128, 4096)
#: Standard errors that an estimate may lie below the similarity asked for.
MARGIN = 5.0
#: Hashes in the union of two sketches, about.
UNION_SIZE = 96


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct shingle hashes in ascending order."""
    values = np.sort(shingles(hashes, width))
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _classes(size: float) -> int:
    return int(min(CLASSES, 2 ** max(0, np.ceil(np.log2(max(size, 1) / 5)))))


def retained(values: np.ndarray, similarity: float) -> np.ndarray:
    """One number for what each residue class retains of an ascending set.

    The number of classes follows the set's size. A set near a step also gets
    the classes of the sizes that a similar set may have.

    Small sets, and those that a small one may be similar to, also get their
    smallest hashes: one more than a similar set may lack. Two similar sets
    always have one of these in common.
    """
    out = []
    for classes in {_classes(len(values) * f) for f in (similarity, 1, 1 / similarity)}:
        kind = (values & np.uint64(classes - 1)).astype(np.uint8)
        order = np.argsort(kind, kind="stable")
        first = np.searchsorted(kind[order], np.arange(classes + 1))
        last = np.minimum(first[:-1] + PER_CLASS, first[1:])
        total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values[order]), dtype=np.uint64)])
        filled = last > first[:-1]
        out.append(mixed(total[last] - total[first[:-1]] + np.arange(classes, dtype=np.uint64) * np.uint64(977) + np.uint64(classes))[filled])
    if len(values) * similarity < SMALL_SET:
        lacking = len(values) * (100 - round(100 * similarity)) // 100
        out.append(mixed(values[: lacking + 1] ^ np.uint64(977)))
    return np.concatenate(out)


def _sketch(batches: Iterator[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        sizes, ids, keys = [], [], []
        for first, last in slices(offsets):
            hashes, _, _, bounds = word_hashes(data, offsets[first : last + 1], lower=True)
            for i in range(last - first):
                values = shingle_set(hashes[bounds[i] : bounds[i + 1]], width)
                sizes.append(len(values))
                ids.append((values.sum(dtype=np.uint64), mixed(values ^ np.uint64(width)).sum(dtype=np.uint64)))
                keys.append(retained(values, similarity) if len(values) else values)
        ids = np.array(ids, np.uint64).reshape(-1, 2).view(np.int64)
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
        )


def _links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs at the similarity or above, as many as connect all that such pairs connect.

    One set at a time is compared with those after it that it isn't connected
    with yet, so memory grows with the sets and not with their pairs.
    """
    size = np.array([len(s) for s in sets], float)
    # All hashes below one bound make a sketch of every set and of every union of two.
    bound = np.uint64(min(2**64 - 1, UNION_SIZE / np.median(size) * 2**64))
    sketch = [s[: np.searchsorted(s, bound, "right")] for s in sets]
    kept = np.array([len(s) for s in sketch])
    flat, owner = np.concatenate(sketch), np.repeat(np.arange(len(sets)), kept)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    group, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        rest = rest[np.minimum(size[i], size[rest]) >= similarity * np.maximum(size[i], size[rest]) - 1e-9]
        if not len(rest):
            continue
        holders = [owner[a:b] for a, b in zip(np.searchsorted(flat, sketch[i]).tolist(), np.searchsorted(flat, sketch[i], "right").tolist(), strict=True) if b - a > 1]
        both = np.bincount(np.concatenate(holders), minlength=len(sets))[rest] if holders else np.zeros(len(rest))
        union = np.maximum(kept[i] + kept[rest] - both, 1)
        slack = MARGIN * np.sqrt(similarity * (1 - similarity) / union) if bound < np.uint64(2**64 - 1) else 1e-6
        hopeful = np.flatnonzero((both / union >= similarity - slack) | (union < 8))
        for j in rest[hopeful[np.argsort(-(both / union)[hopeful], kind="stable")]].tolist():
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= round(100 * similarity) * (len(sets[i]) + len(sets[j]) - common):
                    group[group == group[j]] = group[i]
                    found.append((i, j))
    return found


def _compare(group: pa.Table, width: int, similarity: float) -> pa.Table:
    ids, sets = group["doc_id"].to_numpy(), []
    data, offsets = text_bytes(group["text"].combine_chunks())
    for first, last in slices(offsets):
        hashes, _, _, bounds = word_hashes(data, offsets[first : last + 1], lower=True)
        sets += [shingle_set(hashes[bounds[i] : bounds[i + 1]], width) for i in range(last - first)]
    filled = [i for i, s in enumerate(sets) if len(s)]
    found = _links([sets[i] for i in filled], similarity) if len(filled) > 1 else []
    pairs = np.array([(ids[filled[i]], ids[filled[j]]) for i, j in found], np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group of near-duplicates of every document.

    Two documents are linked when the sets of their distinct shingles (width
    words each, A-Z as a-z) have a Jaccard similarity of at least the one
    asked for, in whole percent. Returns per row of docs: `doc_id`,
    `n_shingles`, `component_id` (the smallest id reachable over links, its own
    without any) and `kept` (whether it is that smallest one).

    A text with fewer words than a shingle is one shingle; a null, empty or
    blank text has none and is linked with nothing. Repeated rows get equal
    results. A row without an id is in no group: its component is null and it
    is kept, though its equals are not. Other columns are ignored, whatever
    their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketched = texts.mapInArrow(partial(_sketch, width=width, similarity=similarity), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")
    # Texts without words equal no other; numbered by document, they also spread over tasks.
    sketches = stored(sketched.withColumn("set_a", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("set_a"))))
    same = ["set_a", "set_b", "n_shingles"]
    distinct = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys"))

    entries = distinct.select("first_id", F.explode("keys").alias("key"))
    lists = stored(entries.groupBy("key").agg(F.min("first_id").alias("head"), F.max("first_id").alias("tail")).where("head < tail").drop("tail"))
    groups = connected_components(entries.join(lists, "key").where("first_id <> head").select("first_id", "head"))

    low, high = BLOCK_ROWS
    sizes = groups.groupBy("component").count().select("component", F.ceil(F.col("count") / F.least(F.lit(high), F.greatest(F.lit(low), F.ceil(F.col("count") / 16)))).cast("int").alias("blocks"))
    members = groups.join(stored(sizes), "component").select(F.col("node").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    pairs = (
        texts.join(members, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "text", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, width, similarity)

    links = pairs.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")
    components = connected_components(links)

    heads = stored(distinct.select(*same, "first_id").join(components, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("component", "first_id").alias("head")))
    return (
        sketches.drop("keys")
        .join(heads, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("head", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicate_groups(table(spark, folder, "documents"), similarity=0.85)
