"""Licence notices in documents, by a trained paragraph classifier and a comparison with templates.

Every line of a text is a paragraph. A logistic regression over its words and
word pairs gives the chance of each licence family and of none. The class
"none" is learnt from paragraphs of the corpus itself, and all chances are
calibrated on paragraphs that were held out. What it takes for a licence must
also share most word pairs with one of the family's templates and bear its name.
A paragraph that speaks of a licence but fits no template is of the class
"unknown", which is learnt from notices of licences outside the families.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table
from llm.words import mixed, slices, text_bytes, word_hashes

#: Short notices of each licence family.
TEMPLATES = {
    "agpl": ("licensed under the GNU Affero General Public License version 3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "all-rights-reserved": ("All rights reserved.", "Copyright, all rights reserved."),
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License"),
    "bsd": ("Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "boost": ("Distributed under the Boost Software License, Version 1.0",),
    "cc-by": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc0": ("Licensed under CC0 1.0.", "dedicated to the public domain under CC0", "This is free and unencumbered software released into the public domain."),
    "epl": ("subject to the terms of the Eclipse Public License, v. 2.0", "made available under the terms of the Eclipse Public License v2.0"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "isc": ("Licensed under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "lgpl": ("licensed under the GNU Lesser General Public License version 3", "under the terms of the GNU Lesser General Public License"),
    "mit": ("Released under the MIT License.", "Licensed under the MIT license", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "mpl": ("subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"),
    "zlib": ("Released under the zlib License.", "This software is provided 'as-is', without any express or implied warranty"),
}
#: Short identifiers of each family, as files and package descriptions name it.
IDENTIFIERS = {
    "agpl": ("GNU Affero General Public", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "apache-2.0": ("Apache", "Apache-2.0"),
    "boost": ("BSL-1.0",),
    "bsd": ("BSD", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("CC-BY-4.0",),
    "cc-by-nc": ("CC-BY-NC-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "cc0": ("CC0-1.0", "Unlicense"),
    "epl": ("Eclipse Public", "EPL-2.0"),
    "gpl": ("GNU General Public", "GPL", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "isc": ("ISC",),
    "lgpl": ("GNU Lesser General Public", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "mit": ("MIT",),
    "mpl": ("Mozilla Public", "MPL-2.0"),
    "zlib": ("Zlib",),
}
#: Notices that consist of little but an identifier.
SHORT_FORMS = ("SPDX-License-Identifier: {}", "License: {}", "{} License", "The {} License")
#: Words of which a family's notice must have one if the template compared with has any.
NAMES = {"apache-2.0": "apache", "boost": "boost bsl", "bsd": "bsd", "epl": "eclipse epl", "isc": "isc", "mit": "mit", "mpl": "mozilla mpl", "zlib": "zlib"}
#: Licences outside the families, and how notices speak of them, for the class "unknown".
OTHERS = ("Artistic-2.0", "Academic Free", "CeCILL", "Common Development and Distribution", "European Union", "Microsoft", "Open Database", "PHP", "PostgreSQL", "Python-2.0", "Ruby", "SIL Open Font", "Sleepycat", "X11")
OTHER_FORMS = ("Licensed under the {} License", "subject to the terms of the {} Public License, v. 1.1", "distributed under the terms of the {} license", *SHORT_FORMS)
#: Word pairs that only notices have, and the longest paragraph that starting or ending in "license" makes one.
SIGNS = ("licensed under", "public license", "license identifier", "license version", "license agreement")
SIGN_WORDS = 6

FAMILIES = ("none", *TEMPLATES, "unknown")
#: Words that stand around notices, to vary the training paragraphs.
BEFORE = ("", "This work is", "This software is", "The text is", "Copyright 2021 The Authors.", "Copyright (c) 2019", "Notice:")
AFTER = ("", "See the LICENSE file for details.", "http", "or later", "Thanks for reading.")

#: Documents whose paragraphs teach the class "none", at most: those with the smallest hashes of their ids.
TRAINING_DOCUMENTS = 1000
#: Paragraphs of theirs used, likewise.
TRAINING_PARAGRAPHS = 3000
BUCKETS, STEPS, RATE, RIDGE = 1 << 12, 150, 20.0, 1e-5
MIN_CHANCE, MIN_OVERLAP = 0.5, 0.6


class Model(NamedTuple):
    """Weights of each feature bucket and family, the families' offsets, and the calibration's factor."""

    weights: np.ndarray
    offsets: np.ndarray
    scale: float


def _features(words: np.ndarray) -> np.ndarray:
    """Buckets of each word and of each word with the next one. The last pair belongs to no paragraph."""
    pairs = mixed(words + np.uint64(3) * np.append(words[1:], np.uint64(0)))
    return np.column_stack([words, pairs]) % np.uint64(BUCKETS)


def _sums(words: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of each paragraph's features, divided by the root of their number. Every paragraph has a word."""
    found = _features(words)
    total = weights[found[:, 0]]
    inside = np.ones(len(words), bool)
    inside[bounds[1:] - 1] = False
    total[inside] += weights[found[inside, 1]]
    return np.add.reduceat(total, bounds[:-1], axis=0) / np.sqrt(2 * np.diff(bounds) - 1)[:, None]


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word: hashes of all words, the len+1 bounds of each line's words, and the lines' starts and ends in data."""
    breaks = np.flatnonzero(data[offsets[0] : offsets[-1]] == 10) + offsets[0]
    edges = np.unique(np.concatenate([offsets, breaks + 1]))
    words, starts, _, _ = word_hashes(data, offsets, lower=True, plain=True)
    bounds = np.searchsorted(starts, edges)
    filled = np.diff(bounds) > 0
    first, last = edges[:-1][filled], edges[1:][filled]
    return words, np.append(bounds[:-1][filled], len(words)), first, last - (data[last - 1] == 10 if len(last) else 0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _chances(model: Model, sums: np.ndarray) -> np.ndarray:
    return _softmax(model.scale * (sums + model.offsets))


def _pairs(words: np.ndarray) -> np.ndarray:
    return np.unique(mixed(words[:-1] + np.uint64(3) * words[1:]))


def _hashed(text: str) -> np.ndarray:
    return word_hashes(*text_bytes(pa.array([text])), lower=True, plain=True)[0]


class Templates(NamedTuple):
    """All notices that a licence is confirmed by: hashed word pairs and names, one notice after the other."""

    family: np.ndarray
    short: np.ndarray
    pairs: np.ndarray
    pair_starts: np.ndarray
    names: np.ndarray
    name_owner: np.ndarray

    def overlaps(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """For each family, the largest part of a notice of it found in a paragraph.

        For a short form it is at most the part of the paragraph that is the
        form. A notice that names its family counts only with such a name.
        """
        found = np.add.reduceat(np.isin(self.pairs, pairs), self.pair_starts, dtype=np.int64)
        size = np.diff(np.append(self.pair_starts, len(self.pairs)))
        named = np.ones(len(found), bool)
        named[self.name_owner] = False
        named[self.name_owner[np.isin(self.names, words)]] = True
        out = np.zeros(len(FAMILIES))
        np.maximum.at(out, self.family, named * found / np.where(self.short, np.maximum(size, len(pairs)), size))
        return out


def templates() -> Templates:
    """The notices and short forms of all families."""
    notices = []
    for k, family in enumerate(TEMPLATES, 1):
        names = _hashed(NAMES.get(family, ""))
        for text in TEMPLATES[family]:
            words = _hashed(text)
            notices.append((k, False, _pairs(words), names[np.isin(names, words)]))
        notices += [(k, True, _pairs(_hashed(form.format(i))), _hashed(i)) for i in IDENTIFIERS.get(family, ()) for form in SHORT_FORMS]
    family, short, pairs, names = zip(*notices, strict=True)
    starts = np.cumsum([0, *(len(p) for p in pairs[:-1])])
    owner = np.repeat(np.arange(len(names)), [len(n) for n in names])
    return Templates(np.array(family), np.array(short), np.concatenate(pairs), starts, np.concatenate(names), owner)


def _speaks_of_a_license(words: np.ndarray, pairs: np.ndarray, signs: np.ndarray, license_words: np.ndarray) -> bool:
    """Whether a paragraph has the form of a notice, whatever licence it names."""
    return bool(np.isin(signs, pairs).any() or (len(words) <= SIGN_WORDS and np.isin(words[[0, -1]], license_words).any()))


def training_set(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per paragraph, and its family: varied notices, and the texts' own paragraphs as none.

    Paragraphs of the texts that hold most of a template or speak of a licence are left out.
    """
    known, unknown = templates(), len(FAMILIES) - 1
    signs, license_words = np.concatenate([_pairs(_hashed(t)) for t in SIGNS]), _hashed("license licence")
    examples = [(_hashed(f"{a} {notice} {b}"), k + 1) for k, notices in enumerate(TEMPLATES.values()) for notice in notices for a in BEFORE for b in AFTER]
    examples += [(_hashed(f"{form.format(i)} {b}"), FAMILIES.index(family)) for family, ids in IDENTIFIERS.items() for i in ids for form in SHORT_FORMS for b in AFTER[:2]]
    examples += [(_hashed(f"{a} {form.format(name)}"), unknown) for name in OTHERS for form in OTHER_FORMS for a in BEFORE[:4]]
    words, bounds, _, _ = paragraphs(*text_bytes(pa.array(texts, pa.string())))
    for i in range(len(bounds) - 1):
        own = words[bounds[i] : bounds[i + 1]]
        pairs = _pairs(own)
        if not _speaks_of_a_license(own, pairs, signs, license_words) and known.overlaps(own, pairs).max() < MIN_OVERLAP:
            examples.append((own, 0))
    rows = np.zeros((len(examples), BUCKETS), np.float32)
    for row, (own, _) in zip(rows, examples, strict=True):
        np.add.at(row, np.append(_features(own)[:, 0], _features(own)[:-1, 1]).astype(int), 1 / np.sqrt(2 * len(own) - 1))
    return rows, np.array([family for _, family in examples])


def fit_licenses(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, paragraphs_used: int = TRAINING_PARAGRAPHS) -> Model:
    """The classifier, fitted to the templates and to paragraphs of at most so many documents."""
    # Only ids are sorted; the few chosen ones then fetch their texts.
    chosen = docs.where("text is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").orderBy(F.xxhash64("line")).limit(paragraphs_used)
    rows, family = training_set([r["line"] for r in lines.collect()])
    held_out = np.arange(len(rows)) % 5 == 0
    x, y = rows[~held_out], np.eye(len(FAMILIES), dtype=np.float32)[family[~held_out]]
    share = 1 / np.maximum(y.sum(axis=0), 1)
    importance = (y @ share)[:, None] / len(FAMILIES)  # every family weighs the same
    weights, offsets = np.zeros((BUCKETS, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    for _ in range(STEPS):
        error = importance * (y - _softmax(x @ weights + offsets)).astype(np.float32)
        weights += RATE * (x.T @ error - RIDGE * weights)
        offsets += RATE / 10 * error.sum(axis=0)
    sums, right = rows[held_out] @ weights, family[held_out]

    def loss(scale: float) -> float:
        return -np.log(_chances(Model(weights, offsets, scale), sums)[np.arange(len(right)), right] + 1e-12).mean()

    return Model(weights, offsets, min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0), key=loss))


def license_notices(docs: DataFrame, model: Model) -> DataFrame:
    """Paragraphs that are licence notices.

    Returns `doc_id`, `start` and `end` of the paragraph in the text in
    characters (end exclusive), `family`, `chance` (calibrated) and `overlap`,
    the part of the best template's word pairs found in it. A notice that fits
    no template has the family "unknown", and as its chance that of being any
    licence. Documents without a notice, null and empty texts have no rows;
    repeated rows have theirs each time. Other columns are ignored.
    """
    known, unknown = templates(), len(FAMILIES) - 1
    signs, license_words = np.concatenate([_pairs(_hashed(t)) for t in SIGNS]), _hashed("license licence")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(text: pa.Array) -> pa.Array:
        data, offsets = text_bytes(text)
        out: list[list[dict]] = [[] for _ in range(len(text))]
        for a, b in slices(offsets):
            words, bounds, starts, ends = paragraphs(data, offsets[a : b + 1])
            if not len(words):
                continue
            chances = _chances(shared.value, _sums(words, bounds, shared.value.weights))
            for i in np.flatnonzero(1 - chances[:, 0] >= MIN_CHANCE):
                own = words[bounds[i] : bounds[i + 1]]
                pairs = _pairs(own)
                overlaps = known.overlaps(own, pairs)
                confirmed = np.flatnonzero(overlaps >= MIN_OVERLAP)
                if len(confirmed):
                    family = int(confirmed[chances[i, confirmed].argmax()])
                    chance, overlap = chances[i, family], overlaps[family]
                elif _speaks_of_a_license(own, pairs, signs, license_words):
                    family, chance, overlap = unknown, 1 - chances[i, 0], overlaps.max()
                else:
                    continue
                row = int(np.searchsorted(offsets, starts[i], "right")) - 1
                start, length = (int(np.count_nonzero((data[x:y] & 0xC0) != 0x80)) for x, y in ((offsets[row], starts[i]), (starts[i], ends[i])))
                out[row].append({"start": start, "end": start + length, "family": FAMILIES[family], "chance": float(chance), "overlap": float(overlap)})
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("family", pa.string()), ("chance", pa.float64()), ("overlap", pa.float64())])
        return pa.array(out, pa.list_(kind))

    found = F.arrow_udf(scan, "array<struct<start: long, end: long, family: string, chance: double, overlap: double>>")
    return docs.select("doc_id", F.explode(found(F.col("text").cast("string"))).alias("notice")).select("doc_id", "notice.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = table(spark, folder, "documents")
    return license_notices(docs, fit_licenses(docs))
