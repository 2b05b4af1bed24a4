"""Ranks all documents for many queries at once, sharing the work that queries have in common.

Queries hold many of the same words. The sets of terms that several of them
share are found first: terms, most widespread first, that follow each other in
at least two queries become one node, and such nodes are joined further, until
nothing is shared any more. For each slice of documents the scores of every
node are added up once, from the two nodes it was made of, and each query adds
up the few nodes that are left of it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.storage import stored, table
from llm.words import slices, text_bytes, word_hashes

#: Queries evaluated together; more are evaluated in blocks of this size.
BLOCK_QUERIES = 2_000
#: Partial scores held at once by a task.
CELLS = 4_000_000


@dataclass(frozen=True)
class SharedTerms:
    """How the scores of queries are put together from those of their terms.

    Nodes are numbered: first the terms, then the terms that a query repeats
    (`repeated`: term and number of times), then those of each level, which add
    up two earlier nodes each. A query adds up `parts` from its `starts` on.
    """

    terms: int
    repeated: np.ndarray
    levels: list[np.ndarray]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def nodes(self) -> int:
        return self.terms + len(self.repeated) + sum(map(len, self.levels))

    def scores(self, term_scores: np.ndarray) -> np.ndarray:
        """Scores of queries by documents from those of terms by documents."""
        nodes = np.empty((self.nodes, term_scores.shape[1]), np.int64)
        nodes[: self.terms] = term_scores
        end = self.terms + len(self.repeated)
        if len(self.repeated):
            nodes[self.terms : end] = term_scores[self.repeated[:, 0]] * self.repeated[:, 1:]
        for level in self.levels:
            nodes[end : end + len(level)] = nodes[level[:, 0]] + nodes[level[:, 1]]
            end += len(level)
        return np.add.reduceat(nodes[self.parts], self.starts, axis=0)


def shared_terms(queries: list[dict[int, int]], terms: int) -> SharedTerms:
    """Finds the terms that queries share; each query, not empty, counts its terms by number."""
    repeats = sorted({(t, n) for q in queries for t, n in q.items() if n > 1})
    number = {pair: terms + i for i, pair in enumerate(repeats)}
    lists = [[number.get(pair, pair[0]) for pair in q.items()] for q in queries]
    spread = Counter(node for nodes in lists for node in nodes)
    lists = [sorted(nodes, key=lambda node: (-spread[node], node)) for nodes in lists]
    end, levels = terms + len(repeats), []
    while True:
        together = Counter(pair for nodes in lists for pair in zip(nodes, nodes[1:], strict=False))
        taken, joined = set(), {}
        for (a, b), n in sorted(together.items(), key=lambda item: (-item[1], item[0])):
            # No node is in two pairs, so every query that holds a pair can use it.
            if n > 1 and a not in taken and b not in taken:
                joined[a, b] = end + len(joined)
                taken |= {a, b}
        if not joined:
            break
        for i, nodes in enumerate(lists):
            out, at = [], 0
            while at < len(nodes):
                node = joined.get(tuple(nodes[at : at + 2]))
                out.append(nodes[at] if node is None else node)
                at += 1 if node is None else 2
            lists[i] = out
        levels.append(np.array(list(joined)))
        end += len(joined)
    starts = np.cumsum([0, *map(len, lists)])[:-1]
    return SharedTerms(terms, np.array(repeats, np.int64).reshape(-1, 2), levels, np.concatenate(lists), starts)


def _term_counts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document its number of terms, and which terms of the vocabulary it holds how often."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in slices(offsets):
            hashes, _, _, bounds = word_hashes(data, offsets[first : last + 1], lower=True, plain=True)
            term = np.searchsorted(vocabulary, hashes)
            term[term == len(vocabulary)] = 0
            found = np.flatnonzero(vocabulary[term] == hashes)
            doc = np.searchsorted(bounds, found, "right") - 1
            key, count = np.unique(doc * len(vocabulary) + term[found], return_counts=True)
            ends = pa.array(np.searchsorted(key, np.arange(last - first + 1) * len(vocabulary)).astype(np.int32))
            columns = [
                batch.column(0).slice(first, last - first),
                pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(ends, pa.array((key % len(vocabulary)).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])


def _best(found: pd.DataFrame, limit: int) -> pd.DataFrame:
    """The limit highest scores of each query, of equal ones those with the smallest ids."""
    return found.sort_values(["query", "score", "doc_id"], ascending=[True, False, True]).groupby("query", sort=False).head(limit)


def _top_documents(batches: Iterator[pa.RecordBatch], shared: SharedTerms, weights: np.ndarray, totals: tuple[int, int], limit: int) -> Iterator[pd.DataFrame]:
    """The best documents of a task for each query."""
    documents, words = totals
    best = None
    step = max(1, CELLS // (shared.nodes + len(shared.parts)))
    floor = np.ones(len(shared.starts), np.int64)
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            n = part.column(1).to_numpy()
            doc = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
            term, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
            m = 75 + 25 * n * documents // words
            term_scores = np.zeros((shared.terms, len(part)), np.int64)
            term_scores[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
            scores = shared.scores(term_scores)
            if len(part) > limit:
                # Only documents at least as good as the part's own best ones can count.
                floor = np.maximum(floor, np.partition(scores, -limit, axis=1)[:, -limit])
            query, doc = np.nonzero(scores >= floor[:, None])
            found = pd.DataFrame({"query": query, "score": scores[query, doc], "doc_id": part.column(0).take(pa.array(doc)).to_pandas(types_mapper=pd.ArrowDtype)})
            best = _best(found if best is None else pd.concat([best, found]), limit)
            full = best.groupby("query")["score"].agg(["size", "min"])
            full = full[full["size"] == limit]
            floor[full.index] = np.maximum(floor[full.index], full["min"])
    if best is not None:
        yield best


def _query_terms(text: str) -> Counter:
    """Hashes of a query's terms and how often it holds each."""
    data, offsets = text_bytes(pa.array([text]))
    return Counter(word_hashes(data, offsets, lower=True, plain=True)[0].tolist())


def ranked_documents(documents: DataFrame, queries: DataFrame, limit: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The `limit` documents with the highest scores above 0 for each query.

    Terms are runs of letters and digits: everything but ASCII punctuation,
    white space and control characters; only A to Z are lower-cased. A term
    counts more the fewer documents hold it, less with each repetition in a
    document, and less in a document longer than the average.

    A null text has no terms: such a document is never found, and such a query
    finds nothing. Each row of documents is one document, repeated rows too.
    Rows of queries with the same id, a null one as well, are one query made of
    their distinct texts. Other columns are ignored. Terms are compared by
    64-bit hashes.

    Returns the query's id, rank (from 1, highest score first, equal scores by
    id), doc_id and score.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind, key = texts.schema["doc_id"].dataType.simpleString(), queries.schema[query_id].dataType.simpleString()
    asked = queries.groupBy(F.col(query_id).alias("id")).agg(F.array_join(F.array_sort(F.collect_set(query_text)), " ").alias("text"))
    asked = stored(asked)
    blocks = math.ceil(asked.count() / BLOCK_QUERIES)
    found = documents.sparkSession.createDataFrame([], f"{query_id} {key}, doc_id {kind}, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        counted = [(r["id"], terms) for r in rows if (terms := _query_terms(r["text"]))]
        if counted:
            found = found.unionByName(_ranked_block(texts, counted, key, limit).select(F.col("id").alias(query_id), "doc_id", "score"))
    order = Window.partitionBy(query_id).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    # A query has at most `limit` rows from each task here.
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select(query_id, "rank", "doc_id", "score")


def _ranked_block(texts: DataFrame, queries: list[tuple], key: str, limit: int) -> DataFrame:
    """The best documents of every task for some queries, given as ids (of type key) and counts of hashed terms."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    vocabulary = np.unique(np.array([h for _, terms in queries for h in terms], np.uint64))
    number = {h: i for i, h in enumerate(vocabulary.tolist())}
    counts = stored(texts.mapInArrow(lambda b: _term_counts(b, vocabulary), f"doc_id {kind}, n long, terms array<int>, counts array<int>"))
    documents, words = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    shared = shared_terms([{number[h]: n for h, n in terms.items()} for _, terms in queries], len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for best in _top_documents(batches, shared, weights, (documents, words), limit):
            # The ids may come in several chunks, or in none where no document fits a query.
            yield from pa.table({"query": best["query"].to_numpy(np.int32), "doc_id": pa.array(best["doc_id"]), "score": best["score"].to_numpy(np.int64)}).to_batches()

    found = counts.where("n > 0").mapInArrow(search, f"query int, doc_id {kind}, score long")
    names = texts.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], f"query int, id {key}")
    return found.join(F.broadcast(names), "query").select("id", "doc_id", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
