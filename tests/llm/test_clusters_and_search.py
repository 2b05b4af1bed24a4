"""Centroid clusters, ranked search and piece encoding against plain versions that try everything."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from text_rows import document_rows, documents, importable, no_documents

from llm import centroids, pieces, ranked_search

__all__ = ["document_rows", "documents", "importable", "no_documents"]

# ---------------------------------------------------------------- centroid clusters


def plain_clusters(rows, clusters, size, rounds):
    """Every vector compared with every centroid."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    middles = [v for _, v in first[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(middles)) for _, v in kept]

    for _ in range(rounds):
        of = assigned()
        for c in range(len(middles)):
            own = [v for (_, v), (_, at) in zip(kept, of, strict=True) if at == c]
            if own:
                middles[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    of = assigned()
    inertia = Counter()
    for distance, c in of:
        inertia[c] += distance
    return [(i, c, d, inertia[c], sum(inertia.values()), middles[c]) for (i, _), (d, c) in zip(kept, of, strict=True)]


@pytest.fixture(scope="module")
def vector_rows():
    """Made-up vectors in loose groups, with copies, ties and unusable rows."""
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1, 0, 0, 1]) + rng.gauss(0, 0.1) for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, [0.5, -0.5, float(i % 2), 0.0]) for i in range(40)]
    rows += [(400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 1.0, 1.0]), (404, [1.0, math.nan, 1.0, 1.0]), (405, [math.inf] * 4)]
    return [*rows, rows[0], (None, [0.1, 0.2, 0.3, 0.4])]


def test_clusters_equal_those_of_comparing_everything(spark, vector_rows):
    table = spark.createDataFrame([(*r, "x", 7) for r in vector_rows], "vec_id long, embedding array<double>, cluster string, distance int")
    for clusters in (1, 3, 30):
        found = [tuple(r) for r in centroids.centroid_clusters(table, clusters, 4, 5).collect()]
        assert sorted(found, key=str) == sorted(plain_clusters(vector_rows, clusters, 4, 5), key=str)


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {r["cluster"] for r in centroids.centroid_clusters(table, 8, 2).collect()} == {0}
    assert centroids.centroid_clusters(table, 8, 3).collect() == []
    assert centroids.centroid_clusters(table.limit(0), 8, 2).collect() == []


def test_nearest_centroid_of_many_with_ties():
    rng = np.random.default_rng(3)
    vectors, middles = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (60, 3))
    distances = ((vectors[:, None] - middles) ** 2).sum(axis=2)
    found, distance = centroids.nearest(vectors, middles, centroids.neighbour_lists(middles))
    assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


# ---------------------------------------------------------------- ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(documents, queries, limit):
    """Every document scored for every query."""
    held = [(i, Counter(terms_of(text))) for i, text in documents]
    held = [(i, tf, sum(tf.values())) for i, tf in held if tf]
    total = sum(n for _, _, n in held)
    df = Counter(t for _, tf, _ in held for t in tf)
    out = []
    for query, text in queries:
        scored = []
        for i, tf, n in held:
            m = 100 - 25 + 25 * n * len(held) // total
            weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) for t in terms_of(text)}
            score = sum(weight[t] * (1_000_000_000 * tf[t] // (1000 * tf[t] + 12 * m)) for t in terms_of(text))
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(query, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:limit], 1)]
    return out


@pytest.fixture(scope="module")
def searched():
    """Made-up documents and queries of common and rare words, with copies."""
    rng = random.Random(8)
    words = ["The", "of", "and", "é", "größe", "x1"] + [f"w{i}" for i in range(60)]
    common = [1 / (1 + i) for i in range(len(words))]
    documents = [(i, rng.choice([" ", ", ", "\n-"]).join(rng.choices(words, common, k=rng.randint(1, 80)))) for i in range(400)]
    documents += [(500 + i, documents[7][1]) for i in range(50)]
    documents += [(600, None), (601, ""), (602, "--- !"), (603, "W1 " * 4000), (None, "w2 w3"), documents[0]]
    queries = [(i, " ".join(rng.choices(words, common, k=rng.randint(1, 40)))) for i in range(25)]
    queries += [(30, None), (31, ""), (32, "nowhere"), (33, documents[7][1]), (None, "w2 W2 the")]
    return documents, queries


@pytest.mark.parametrize(("limit", "cells", "block"), [(20, 4_000_000, 2_000), (3, 4_000, 7)])
def test_ranking_equals_that_of_scoring_everything(spark, searched, monkeypatch, limit, cells, block):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", block)
    documents, queries = searched
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, terms string, score int").repartition(5)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = [tuple(r) for r in ranked_search.ranked_documents(docs, asked, limit).collect()]
    assert sorted(found, key=str) == sorted(plain_ranking(documents, queries, limit), key=str)


def test_search_of_nothing(spark, searched):
    docs = spark.createDataFrame(searched[0], "doc_id long, text string")
    asked = spark.createDataFrame(searched[1], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.limit(0), asked).collect() == []
    assert ranked_search.ranked_documents(docs.where("text is null"), asked).collect() == []
    assert ranked_search.ranked_documents(docs, asked.limit(0)).collect() == []


def test_search_where_most_tasks_hold_no_match(spark):
    """One document fits; those of all other tasks, read in several batches, have words that no query asks for."""
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "20")
    docs = spark.createDataFrame([(i, "wanted" if i == 5 else "other words") for i in range(400)], "doc_id long, text string").repartition(4, "doc_id")
    asked = spark.createDataFrame([(1, "wanted")], "item_id long, text string")
    try:
        found = ranked_search.ranked_documents(docs, asked).collect()
    finally:
        spark.conf.set(batch, before)
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [(1, 1, 5)]


def test_queries_share_nodes(searched):
    """Shared terms are added up once: fewer additions than terms, equal sums."""
    rng = np.random.default_rng(4)
    queries = [dict(zip(rng.permutation(50)[:20].tolist(), rng.integers(1, 3, 20).tolist(), strict=True)) for _ in range(30)]
    queries += [{t: 1 for t in range(12)} for _ in range(5)]
    shared = ranked_search.shared_terms(queries, 50)
    scores = rng.integers(0, 1000, (50, 7))
    assert (shared.scores(scores) == [sum(scores[t] * n for t, n in q.items()) for q in queries]).all()
    assert sum(map(len, shared.levels)) + len(shared.parts) < sum(map(len, queries))
    counts = np.diff([*shared.starts, len(shared.parts)])
    assert (counts[-5:] == 1).all()


# ---------------------------------------------------------------- pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


@pytest.fixture(scope="module")
def model(library):
    return pieces.piece_model(library.serialized_model_proto())


@pytest.mark.parametrize("alphabet", ["ab", "aehinrst ", " ▁a", "abcdefghijklmnopqrstuvwxyzABC0123/+=", "théñü梦的一ᚠ \n\t\x00\U0001f600", "er tion"])
def test_pieces_equal_those_of_merging_pair_by_pair(library, model, alphabet):
    rng = random.Random(1)
    texts = [None, "", " ", *("".join(rng.choices(alphabet, k=rng.randint(1, 400))) for _ in range(200)), "".join(rng.choices(alphabet, k=30_000))]
    expected = [library.encode(text or "", add_bos=True, add_eos=True) for text in texts]
    assert pieces.encoded_texts(texts, model).to_pylist() == expected
    assert pieces.encoded_texts(texts[:60], model, size=23).to_pylist() == expected[:60]


def test_a_word_of_many_texts_is_merged_once(library, model, monkeypatch):
    texts, merged, word_pieces = ["the thing and the other thing", "another thing", "the end"] * 9, [], pieces.word_pieces
    monkeypatch.setattr(pieces, "word_pieces", lambda words, known: merged.extend(words) or word_pieces(words, known))
    assert pieces.encoded_texts(texts, model, size=20).to_pylist() == library.encode(texts, add_bos=True, add_eos=True)
    assert len(merged) == len(set(merged))


def test_any_pieces_decode_as_in_the_library(spark, library):
    rng = random.Random(2)
    rows = [None, [], [1, 2], [2, 1, 28705, 28705], [0], [0, 0, 260]]
    rows += [[rng.choice([0, 1, 2, rng.randrange(259, 32_000), rng.randrange(259, 32_000)]) for _ in range(rng.randint(0, 9))] for _ in range(300)]
    broken = [[rng.randrange(0, 400) for _ in range(9)] for _ in range(50)]
    for part in (rows, broken):
        table = spark.createDataFrame([(i, r) for i, r in enumerate(part)], "i int, ids array<int>")
        found = table.select("i", pieces.decoded_pieces(table["ids"], pieces.shared_model(spark))).collect()
        assert [t for _, t in sorted(map(tuple, found))] == [library.decode(r or []) for r in part]


def test_piece_round_trip_of_documents(spark, documents, library, no_documents):
    model = pieces.shared_model(spark)
    encoded = pieces.encode_pieces(documents, model)
    rows = [tuple(r) for r in encoded.select("doc_id", "ids", pieces.decoded_pieces(encoded["ids"], model)).collect()]
    texts = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    ids = [library.encode(text or "", add_bos=True, add_eos=True) for _, text in texts]
    assert sorted(rows, key=str) == sorted(((i, row, library.decode(row)) for (i, _), row in zip(texts, ids, strict=True)), key=str)
    assert pieces.encode_pieces(no_documents, model).collect() == []
