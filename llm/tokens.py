"""Byte-level BPE of whole texts, with very long texts encoded in overlapping chunks.

A text up to `chunk_chars` long is encoded where it is. A longer one is cut
into overlapping chunks that are dealt over the cluster and pre-tokenised
there. What the pattern matches from some position on depends only on what
follows, so once two neighbouring chunks share a boundary between pre-tokens
they agree on all later ones: they are stitched at the first such boundary.
Every chunk runs on until a word ends before white space, which is a boundary
from wherever one starts, so neighbours always share one.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200

_WORD_END = regex.compile(r"(?<=\S)\s")
_STRETCH = pa.struct([("at", pa.int64()), ("ids", pa.list_(pa.int32()))])


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding for the contents of a rank file: a token in base64 and its rank on every line."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> pa.Array:
    """Bytes of each token, in the order of their numbers from 0."""
    tokens = {int(r): base64.b64decode(t) for t, r in map(bytes.split, ranks.splitlines())}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def _lists(tokens: Iterable[list[int]]) -> pa.Array:
    """Token numbers of each text as one Arrow column."""
    arrays = [array("i", ids) for ids in tokens]
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(arrays), np.int32)))


def shared_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file's contents (under 1 MB), read here and sent to the executors.

    path defaults to the multilingual file in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def overlapping_chunks(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[tuple[int, int, int]]:
    """Start and end of each chunk, and where its overlap with the one before ends."""
    start = joined = 0
    while start + size < len(text) and (found := _WORD_END.search(text, max(start + size, joined + 1))):
        yield start, found.start() + 1, joined
        joined = found.start()
        start = max(joined - overlap, start + 1)
    yield start, len(text), joined


def chunk_stretches(text: str, start: int, joined: int, last: bool, encode, overlap: int = OVERLAP_CHARS) -> list[tuple[int, list[int]]]:
    """Tokens of a chunk that starts at start: one stretch for each pre-token in an overlap, one for all between."""
    bounds = [m.start() for m in regex.finditer(PATTERN, text)]
    tail = len(text) if last else len(text) - 1 - overlap
    cuts = [b for b in bounds if b <= joined - start or b >= tail]
    middle = [b for b in bounds if joined - start < b < tail][:1]
    cuts = sorted(cuts + middle)
    return [(start + a, encode(text[a:b])) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def stitched(chunks: list[list[tuple[int, list[int]]]]) -> list[int]:
    """Tokens of a text from its chunks' stretches, each chunk taking over at the first boundary it shares with those before."""
    out = chunks[0]
    for chunk in chunks[1:]:
        known = {at for at, _ in out}
        here = next(at for at, _ in chunk if at in known)
        out = [s for s in out if s[0] < here] + [s for s in chunk if s[0] >= here]
    return [i for _, ids in out for i in ids]


def encode_texts(docs: DataFrame, ranks: Broadcast, chunk_chars: int = CHUNK_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `ids`, the token numbers of each row's whole text.

    The tokens are those of one pass over the whole text, without special
    tokens. A null text counts as empty and has no tokens. Ids may be null or
    repeated; every row gives one row. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        one = encoding(ranks.value).encode_ordinary
        return _lists(map(one, text.to_pylist()))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts = list(overlapping_chunks(text, chunk_chars))
                for k, (start, end, joined) in enumerate(parts):
                    columns = [[row], [doc_id], [start], [joined], [k == len(parts) - 1], [text[start:end]]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), batch.schema.field(1).type, pa.int64(), pa.int64(), pa.bool_(), pa.string()], strict=True)], names=["row", "doc_id", "start", "joined", "last", "text"])

    @F.arrow_udf("array<struct<at: long, ids: array<int>>>")
    def stretches(text: pa.Array, start: pa.Array, joined: pa.Array, last: pa.Array) -> pa.Array:
        one = encoding(ranks.value).encode_ordinary
        rows = zip(text.to_pylist(), start.to_pylist(), joined.to_pylist(), last.to_pylist(), strict=True)
        return pa.array([[{"at": at, "ids": ids} for at, ids in chunk_stretches(*row, one)] for row in rows], pa.list_(_STRETCH))

    @F.arrow_udf("array<int>")
    def stitch(chunks: pa.Array) -> pa.Array:
        return pa.array([stitched([[(s["at"], s["ids"]) for s in c["stretches"]] for c in doc]) for doc in chunks.to_pylist()], pa.list_(pa.int32()))

    kind = texts.schema["doc_id"].dataType.simpleString()
    short = texts.where(F.length("text") <= chunk_chars).select("doc_id", encode("text").alias("ids"))
    long = (
        texts.where(F.length("text") > chunk_chars)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(split, f"row long, doc_id {kind}, start long, joined long, last boolean, text string")
        .repartition("row", "start")
        .select("row", "doc_id", "start", stretches("text", "start", "joined", "last").alias("stretches"))
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stretches"))).alias("chunks"))
        .select("doc_id", stitch("chunks").alias("ids"))
    )
    return short.unionByName(long)


def decoded(ids: Column, ranks: Broadcast) -> Column:
    """The bytes of token numbers, concatenated; of none for a null. They need not be valid UTF-8 when the tokens stop inside a character."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        # The tokens' bytes lie end to end in the column taken, so a text's bytes are one slice of it.
        bounds = ids.offsets.to_numpy()
        taken = _token_bytes(ranks.value).take(ids.values[bounds[0] : bounds[-1]])
        ends = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]
        data = taken.buffers()[2]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[bounds - bounds[0]].tobytes()), data or pa.py_buffer(b"")])
        return texts.cast(pa.binary())

    return decode(ids)


def token_counts(text: Column, ranks: Broadcast) -> Column:
    """Number of tokens of each whole text; 0 for a null."""

    @F.arrow_udf("long")
    def count(text: pa.Array) -> pa.Array:
        one = encoding(ranks.value).encode_ordinary
        return pa.array(np.array([len(one(t)) if t else 0 for t in text.to_pylist()], np.int64))

    return count(text)


def encoded_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their tokens and of the bytes these decode to."""
    ranks = shared_ranks(spark)
    return encode_texts(table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
