"""Near-duplicate documents and embeddings, and repeated passages, against brute force."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from text_rows import document_rows, documents, importable, no_documents

from llm.components import connected_components
from llm.near_duplicates import _links, near_duplicate_groups, retained
from llm.near_vectors import _plan, near_vector_groups

__all__ = ["document_rows", "documents", "importable", "no_documents"]


def groups(ids, linked) -> dict:
    """Smallest id each id reaches, by trying all pairs."""
    found = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def shingle_set(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 150)}}


def test_near_duplicates_equal_all_pairs(documents, document_rows):
    sets = {i: shingle_set(t) for i, t in document_rows if i is not None}
    want = groups(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and bool(sets[b]))
    rows = near_duplicate_groups(documents).collect()
    assert len(rows) == len(document_rows)
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], r.doc_id == want[r.doc_id])
    assert want[32] == want[31] == 30 and want[54] == 53


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_short_texts_always_share_a_key(percent):
    """Sets of 1 to 60 shingles, and the same without the last ones or with others in their place."""
    rng = np.random.default_rng(percent)
    for size in range(1, 61):
        for _ in range(40):
            values = rng.integers(0, 2**63, 2 * size).astype(np.uint64) * np.uint64(2) + rng.integers(0, 2, 2 * size).astype(np.uint64)
            for less in range(size):
                for more in {0, less}:
                    if 100 * (size - less) >= percent * (size + more):
                        a, b = np.sort(values[:size]), np.sort(values[less : size + more])
                        assert np.isin(retained(a, percent / 100), retained(b, percent / 100)).any()


def test_memory_grows_with_the_documents_of_a_large_group():
    """3,000 near copies of one set, compared without a table of all their pairs."""
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**64 - 1, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[5:], rng.integers(0, 2**64 - 1, 5, dtype=np.uint64)])) for _ in range(3000)]
    tracemalloc.start()
    found = _links(sets, 0.85)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 2999 and peak < 10 * sum(s.nbytes for s in sets)


def test_near_duplicates_of_no_documents(no_documents):
    assert near_duplicate_groups(no_documents).count() == 0


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Random directions, neighbours at known cosines, copies, and unusable vectors."""
    rng = np.random.default_rng(5)
    base = rng.standard_normal((900, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]

    def near(v, cosine):
        o = rng.standard_normal(32)
        o -= o @ v * v
        return 3 * (cosine * v + np.sqrt(1 - cosine**2) * o / np.linalg.norm(o))

    rows = [*base, *(near(v, 0.95) for v in base[:100]), *(near(v, 0.89) for v in base[100:200]), *[base[7]] * 5]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, *[1.0] * 31], [float("inf"), *[1.0] * 31], [1.0, 2.0], [2.0, 4.0]]
    return [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])]


def test_near_vectors_equal_all_pairs(spark, vectors):
    assert _plan(len(vectors), 0.9)[0] > 0
    usable = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _ in vectors}
    for size in {len(v) for v in usable.values()}:
        ids = np.array([i for i, v in usable.items() if len(v) == size])
        x = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in ids])
        for a, b in zip(*np.nonzero(x @ x.T >= 0.9), strict=True):
            if a != b:
                links[int(ids[a])].add(int(ids[b]))
    want = {i: i for i in links}
    for _ in range(10):
        want = {i: min([want[i], *(want[j] for j in links[i])]) for i in links}
    table = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, embedding array<double>, n_links string")
    rows = near_vector_groups(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {i: (len(links[i]), want[i], want[i] == i) for i in links}
    assert len(rows) == len(vectors)
