"""Document quality: gradient-boosted trees over text statistics, on top of two plain rules.

The trees are fitted to labelled documents and kept as flat node arrays, so a
batch of documents walks all trees at once. More symbols, capitals or repeats
can never raise a document's score: trees only split on those statistics in
that direction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table
from llm.words import mixed, shingles, slices, span_hashes, text_bytes, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

#: Statistics the trees see, with the direction in which each may move the score: -1 never up, 0 either way.
FEATURES = {
    "symbols_per_word": -1,
    "capital_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "exclamations_per_word": -1,
    "bars_per_word": -1,
    "digit_share": 0,
    "words_per_line": 0,
    "words_per_sentence": 0,
    "chars_per_word": 0,
    "distinct_word_share": 0,
}

#: Labelled documents used for fitting, at most: those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
TREES, DEPTH, RATE, BINS, MIN_LEAF, RIDGE = 60, 3, 0.2, 32, 10, 1.0
#: Documents whose estimated chance of being good is below this are rejected.
MIN_CHANCE = 0.5

_CLASSES = ("#*$%&<>", "|", "!", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".?", "\n", "abcdefghijklmnopqrstuvwxyz")
_CLASS = np.zeros(256, np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS[list(_chars.encode())] = _i + 1
_CLASS[128:192] = 9  # bytes that continue a character
_CLASS[[9, 11, 12, 13, 32]] = 10


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which values occur more than once under the same owner; the second result tells which are not the first."""
    key = mixed(hashes + mixed(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    equal = key[order[1:]] == key[order[:-1]]
    later, any_ = np.zeros((2, len(key)), bool)
    later[order[1:][equal]] = True
    any_[order[1:][equal]] = any_[order[:-1][equal]] = True
    return np.stack([any_, later])


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: the counts, then the features."""
    n, begin = len(offsets) - 1, offsets[0]
    part = data[begin : offsets[-1]]
    text_of = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(text_of * 11 + _CLASS[part], minlength=11 * n).reshape(n, 11)
    hashes, starts, _, bounds = word_hashes(data, offsets)
    words = np.diff(bounds)
    owner = np.repeat(np.arange(n), words)
    chars = np.diff(offsets) - kinds[:, 9] - kinds[:, 10] - kinds[:, 7]

    repeated = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        again = inside[_repeats(shingles(hashes, 3)[inside], owner[inside])[0]]
        for i in range(3):
            repeated[again + i] = True
    repeat_words = np.bincount(owner[repeated], minlength=n)

    breaks = np.flatnonzero(part == 10) + begin
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < offsets[-1]]
    line_ends = np.append(line_starts[1:], offsets[-1])
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 10)) if len(line_ends) else line_ends
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    later = _repeats(span_hashes(data, offsets, line_starts, line_ends), line_owner)[1] if len(line_starts) else np.zeros(0, bool)
    lines, dup_lines = np.bincount(line_owner, minlength=n), np.bincount(line_owner[later], minlength=n)
    distinct = words - np.bincount(owner[_repeats(hashes, owner)[1]], minlength=n) if len(hashes) else words

    per_word, letters = np.maximum(words, 1), np.maximum(kinds[:, 4] + kinds[:, 8], 1)
    symbols = kinds[:, 1] + kinds[:, 2]
    features = [
        symbols / per_word, kinds[:, 4] / letters, repeat_words / per_word, dup_lines / np.maximum(lines, 1),
        kinds[:, 3] / per_word, kinds[:, 2] / per_word, kinds[:, 5] / np.maximum(chars, 1), words / np.maximum(lines, 1),
        words / np.maximum(kinds[:, 6], 1), chars / per_word, distinct / per_word,
    ]
    return np.column_stack([words, chars, symbols, dup_lines, repeat_words, *features]).astype(float)


def statistics(column: pa.Array) -> np.ndarray:
    """Counts and features of whole texts, one row each; a null text has no words."""
    data, offsets = text_bytes(column)
    rows = [_statistics(data, offsets[a : b + 1]) for a, b in slices(offsets)]
    return np.concatenate(rows) if rows else np.zeros((0, len(COUNTS) + len(FEATURES)))


class Trees(NamedTuple):
    """All trees' nodes in one array each. A leaf splits on feature 0 at infinity and leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float

    def chance(self, features: np.ndarray) -> np.ndarray:
        """Estimated chance of a good document for each row of features."""
        node = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        row = np.arange(len(features))[:, None]
        for _ in range(DEPTH):
            goes_left = features[row, self.feature[node]] <= self.threshold[node]
            node = np.where(goes_left, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def _best_split(binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, low: float, high: float) -> tuple | None:
    """Gain, feature, bin and both leaf values of the best allowed split; None if no split gains."""
    best, whole = None, gradient.sum() ** 2 / (curvature.sum() + RIDGE)
    for f, direction in enumerate(FEATURES.values()):
        g, h, c = (np.cumsum(np.bincount(binned[:, f], w, BINS)) for w in (gradient, curvature, None))
        left, right = np.clip(g / (h + RIDGE), low, high), np.clip((g[-1] - g) / (h[-1] - h + RIDGE), low, high)
        gain = g**2 / (h + RIDGE) + (g[-1] - g) ** 2 / (h[-1] - h + RIDGE) - whole
        allowed = (c >= MIN_LEAF) & (c[-1] - c >= MIN_LEAF) & (direction * (right - left) >= 0)
        k = int(np.argmax(np.where(allowed, gain, -1)))
        if allowed[k] and gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
            best = (gain[k], f, k, left[k], right[k])
    return best


def fit_trees(features: np.ndarray, good: np.ndarray) -> Trees:
    """Boosted trees for the chance of a good document. Without both kinds of labels every document gets the same chance."""
    share = (good.sum() + 1) / (len(good) + 1.5)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots = []
    cuts = [np.unique(np.quantile(features[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(good) else np.zeros(0) for f in range(len(FEATURES))]
    binned = np.column_stack([np.searchsorted(c, features[:, f], "left") for f, c in enumerate(cuts)]) if len(good) else None
    score = np.full(len(good), base)

    def grow(rows: np.ndarray, depth: int, value: float, low: float, high: float) -> int:
        me = len(nodes)
        nodes.append([0, np.inf, me, me, RATE * value])
        split = _best_split(binned[rows], gradient[rows], curvature[rows], low, high) if depth else None
        if split is None:
            score[rows] += RATE * value
            return me
        _, f, k, left, right = split
        # A constrained split also bounds everything below it by the middle of its two sides.
        middle, direction = (left + right) / 2, list(FEATURES.values())[f]
        goes_left = binned[rows, f] <= k
        left_bounds, right_bounds = ((middle, high), (low, middle)) if direction < 0 else ((low, high), (low, high))
        a = grow(rows[goes_left], depth - 1, left, *left_bounds)
        b = grow(rows[~goes_left], depth - 1, right, *right_bounds)
        nodes[me][:4] = [f, cuts[f][k], a, b]
        return me

    for _ in range(TREES if 0 < good.sum() < len(good) else 0):
        chance = 1 / (1 + np.exp(-score))
        gradient, curvature = good - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(good)), DEPTH, 0.0, -5.0, 5.0))
    feature, threshold, left, right, value = np.array(nodes, float).reshape(-1, 5).T
    return Trees(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots, int), base)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted to the documents that labels marks with quality 1 (good) or 0.

    At most `rows` labelled documents are used. Only their statistics come to
    the driver, which fits the trees in seconds. Labels without a document, a
    doc_id or a quality are passed over.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    measured = F.arrow_udf(lambda text: pa.array(list(statistics(text)), pa.list_(pa.float64())), "array<double>")
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", measured("text").alias("s")).toPandas()
    found = found.sort_values("doc_id", kind="stable")
    features = np.array(found["s"].tolist(), float).reshape(-1, len(COUNTS) + len(FEATURES))[:, len(COUNTS) :]
    return fit_trees(features, found["quality"].to_numpy(float))


def judged(text: Column, trees: Trees) -> Column:
    """The counts, `base_failed`, `chance` and `kept` of each whole text, as a struct.

    A text fails the plain rules with fewer than 50 words, or when more than
    half its words stand in three-word runs that occur again in it. It is kept
    when it passes them and its chance of being good is at least one half. A
    null or blank text has no words and fails.
    """

    def judge(text: pa.Array) -> pa.Array:
        rows = statistics(text)
        counts = rows[:, : len(COUNTS)].astype(np.int64)
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
        chance = trees.chance(rows[:, len(COUNTS) :]) if len(rows) else np.zeros(0)
        columns = [*map(pa.array, counts.T), pa.array(failed), pa.array(chance), pa.array(~failed & (chance >= MIN_CHANCE))]
        return pa.StructArray.from_arrays(columns, [*COUNTS, "base_failed", "chance", "kept"])

    fields = ", ".join(f"{c}: long" for c in COUNTS)
    return F.arrow_udf(judge, f"struct<{fields}, base_failed: boolean, chance: double, kept: boolean>")(text)


def good_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """The rows of docs whose text is kept, with all their columns."""
    return docs.where(judged(F.col("text"), trees)["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = table(spark, folder, "documents")
    trees = fit_quality(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", judged(F.col("text"), trees).alias("judged")).select("doc_id", "judged.*")
