"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import stored, table
from llm.tokens import shared_ranks, token_counts

LENGTHS = (2048, 4096, 8192)
#: What a sequence costs beside its length, in tokens: launching it, its start and end.
SEQUENCE_COST = 64
#: Length at which attention, which grows with the square of the length, costs as much as all the rest.
ATTENTION_LENGTH = 32768
#: Pieces packed together in one task, about. Only each task's last sequences stay part-filled.
GROUP_ROWS = 2000


def sequence_cost(length: int) -> float:
    """What it takes to train on a sequence of this length, in tokens."""
    return SEQUENCE_COST + length + length**2 / ATTENTION_LENGTH


def _fill(length: int, sizes: list[int], count: int) -> int:
    """Tokens in a sequence that takes the largest piece that still fits, again and again, from the first count of the ascending sizes."""
    room = length
    while count := bisect_right(sizes, room, 0, count):
        if not sizes[count - 1]:
            break
        count -= 1
        room -= sizes[count]
    return length - room


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and each sequence's length.

    The largest pieces go first, each to the open sequence it fills best. Where
    none has room, every permitted length is tried on the pieces still to come,
    and the one opens that costs least per token it would hold. Last, every
    sequence shrinks to the shortest permitted length that holds its pieces.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    ascending = np.sort(sizes).tolist()
    room: list[tuple[int, int]] = []
    filled: list[int] = []
    sequence, offset = np.zeros((2, len(sizes)), np.int64)
    for at, i in enumerate(order.tolist()):
        size = int(sizes[i])
        k = bisect_left(room, (size, -1))
        if k < len(room):
            free, target = room.pop(k)
        else:
            left = len(sizes) - at - 1
            free = min((n for n in lengths if n >= size), key=lambda n: sequence_cost(n) / max(1, size + _fill(n - size, ascending, left)))
            target = len(filled)
            filled.append(0)
        sequence[i], offset[i] = target, filled[target]
        filled[target] += size
        insort(room, (free - size, target))
    return sequence, offset, np.array([lengths[bisect_left(lengths, n)] for n in filled], np.int64)


def pack(sizes: DataFrame, lengths: tuple[int, ...] = LENGTHS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """A place in a training sequence for every token of every document.

    sizes has `doc_id` and `n_tokens`. A document longer than the longest
    permitted length is cut into pieces of that length and a rest. Returns a row
    per piece: `sequence_id`, `sequence_length`, `offset` in the sequence,
    `doc_id`, `first_token` of the piece in its document and `n_tokens`. A
    document without tokens (or a null count) is a piece of size 0. Repeated
    rows and rows without an id are packed like any other.
    """
    longest = max(lengths)
    tokens = F.greatest(F.coalesce(F.col("n_tokens"), F.lit(0)), F.lit(0)).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(tokens - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = sizes.select("doc_id", tokens.alias("total"), F.explode(starts).alias("first_token"))
    pieces = pieces.select("doc_id", "first_token", F.least(F.col("total") - F.col("first_token"), F.lit(longest)).alias("n_tokens"))
    # Rows without an id would all hash alike, so their number deals them out. Stored numbers stay the same if a task runs again.
    pieces = stored(pieces.withColumn("number", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())))
    groups = max(1, -(-pieces.count() // group_rows))
    kind = sizes.schema["doc_id"].dataType.simpleString()

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("first_token", "ascending")])
        sequence, offset, length = best_fit(group["n_tokens"].to_numpy(), lengths)
        number = group["part"].to_numpy() + groups * sequence
        columns = [pa.array(number), pa.array(length[sequence]), pa.array(offset), group["doc_id"], group["first_token"], group["n_tokens"]]
        return pa.table(columns, names=["sequence_id", "sequence_length", "offset", "doc_id", "first_token", "n_tokens"])

    part = F.pmod(F.xxhash64("doc_id", "first_token", "n_tokens", "number"), F.lit(groups)).cast("long")
    schema = f"sequence_id long, sequence_length long, offset long, doc_id {kind}, first_token long, n_tokens long"
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(pack_group, schema)


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """The packing of whole documents, sized in tokens of the multilingual byte-level BPE. A null text has none."""
    ranks = shared_ranks(docs.sparkSession)
    return pack(docs.select("doc_id", token_counts(F.col("text").cast("string"), ranks).alias("n_tokens")), lengths)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048, 4096 or 8192 tokens."""
    return pack_documents(table(spark, folder, "documents"))
