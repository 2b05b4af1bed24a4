"""Text operators against plain statements of what they compute, round trips and held-out rows."""

from __future__ import annotations

import collections
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from text_rows import document_rows, documents, importable, no_documents

from llm import chat, licenses, main_text, packing, personal_data, quality, tokens

__all__ = ["document_rows", "documents", "importable", "no_documents"]

ODD_TEXTS = [None, "", " ", "\n", "a", "a\n", "\na", "a\na\n\na", "x\n\n\nx ", "|é#|\n|é#|", "a b c a b c a b c", "\r\na\r\na\r", "word " * 300]


# ------------------------------------------------------------------ quality


def counted(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:], strict=False))
    seen = collections.Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_of_odd_and_real_texts(spark, tiny):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    got = quality.statistics(pa.array(texts, pa.string()))[:, : len(quality.COUNTS)].astype(int)
    assert got.tolist() == [counted(t) for t in texts]
    assert np.isfinite(quality.statistics(pa.array(texts, pa.string()))).all()


def test_trees_agree_with_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    trees = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"), rows=1500)
    held_out = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", quality.judged(F.col("text"), trees).alias("j"))
    right, total = held_out.where("not j.base_failed").select(F.sum((F.col("j.kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right > 0.97 * total


def test_more_symbols_never_raise_the_chance():
    rng = np.random.default_rng(3)
    x = rng.random((3000, len(quality.FEATURES)))
    good = (rng.random(3000) < 0.5 + 0.4 * np.sin(9 * x[:, 0]) * x[:, 5]).astype(float)
    trees = quality.fit_trees(x, good)
    for k, direction in enumerate(quality.FEATURES.values()):
        if direction:
            chances = [trees.chance(np.column_stack([x[:200, :k], np.full(200, v), x[:200, k + 1 :]])) for v in np.linspace(0, 1, 30)]
            assert (np.diff(chances, axis=0) <= 1e-12).all()


def test_quality_without_labels_or_documents(documents, no_documents):
    none = documents.select("doc_id", F.lit(None).cast("int").alias("quality"))
    trees = quality.fit_quality(documents, none)
    assert quality.good_documents(documents, trees).columns == documents.columns
    assert {r.doc_id for r in quality.good_documents(documents, trees).collect()} >= {0, 1, 30, 40}
    assert quality.good_documents(no_documents, trees).count() == 0


# ------------------------------------------------------------------ tokens


@pytest.mark.parametrize("chunk_chars", [7, 60, 400])
def test_chunked_tokens_equal_one_pass_and_decode_back(spark, chunk_chars):
    texts = [None, "", "a b  c\n\n d" * 40, "x" * 900, " " * 500, "日本語 テスト 12 \n" * 40, "it's  \n\n the'll we''ll " * 30]
    docs = spark.createDataFrame([(i % 6, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ranks = tokens.shared_ranks(spark)
    one = tokens.encoding(ranks.value)
    rows = tokens.encode_texts(docs, ranks, chunk_chars).withColumn("back", tokens.decoded(F.col("ids"), ranks)).collect()
    assert sorted((r.doc_id, r.ids, bytes(r.back)) for r in rows) == sorted((i % 6, one.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))


# ------------------------------------------------------------------ chat


def test_any_turns_come_back():
    rng = random.Random(1)
    pieces = ["<|im_start|>", "<|im_", "im_end|>", "\\", "<", "|", "</s>", "<\\/s>", "[INST]", "[\\\\INST]", "a", "\n", "<|im_end|>", "<</SYS>>", "s>"]
    for _ in range(3000):
        turns = [("".join(rng.choices(pieces, k=rng.randint(0, 3))), "".join(rng.choices(pieces, k=rng.randint(0, 7)))) for _ in range(rng.randint(0, 3))]
        text = chat.rendered(turns)
        assert [t[:2] for t in chat.parsed(text)] == turns
        assert not any(c in text[start:end] for _, _, start, end in chat.parsed(text) for c in chat.CONTROL)


def test_formatted_conversations(spark):
    # Made-up turns: control strings in a text, nulls, a repeated row and an unusual order.
    turns = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", None), (2, None, None, "hi"), (2, 3, "assistant", "b"), (2, 3, "assistant", "b")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, formatted int")
    made = chat.format_conversations(table).withColumn("learnt", chat.loss_text(F.col("formatted"), F.col("loss")))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learnt) for r in made.withColumn("turns", chat.parsed_turns(F.col("formatted"))).collect()}
    assert got[1] == ([("user", ""), ("assistant", "</s>[INST] ok")], "</s>[INST] ok")
    assert got[2] == ([("", "hi"), ("assistant", "b"), ("assistant", "b")], "bb")
    assert chat.formatted_digest(table.limit(0)).count() == 0


# ------------------------------------------------------------------ personal data


def test_accounts_end_where_their_country_says():
    """Published sample accounts, followed by a currency, bank codes and another account."""
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "DE89370400440532013000", "NO93 8601 1117 947"]
    for account in accounts:
        for after in ("", " EUR", " BIC", " KREDBEBB", " 2024", *(f" {a}" for a in accounts)):
            text = f"Pay to {account}{after}"
            found = [text[s.start : s.end] for s in personal_data.spans(text) if s.kind == "iban"]
            assert found == [account, *([after[1:]] if after[1:] in accounts else [])], text


def test_spans_and_redaction(spark):
    # Made-up addresses and numbers; the card and account numbers are published test values.
    text = "mail a.b@c.example or +1 (555) 123-4567; card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.256 10.0.0.25; IBAN DE89 3704 0044 0532 0130 00"
    assert [text[s.start : s.end] for s in personal_data.spans(text)] == ["a.b@c.example", "+1 (555) 123-4567", "4111 1111 1111 1111", "10.0.0.25", "DE89 3704 0044 0532 0130 00"]
    table = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "ssn 123-45-6789, part 123-45-6789", "x")], "doc_id long, text string, found string")
    cleaned = {r.doc_id: r.text for r in personal_data.without_personal_data(table).collect()}
    assert cleaned[1].startswith("mail <email> or <phone>; card <card>, not 4111") and cleaned[2] is None
    assert personal_data.without_personal_data(table).columns == table.columns


@pytest.mark.parametrize("text", ["@b.c@d.e", "a@b.c_d@e.f x@y", "a@@b.c", "a" * 50_000 + "@", "a@b" * 9_000])
def test_emails_equal_the_plain_pattern(text):
    plain = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+" if len(text) > 1000 else r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert [(s.start, s.end) for s in personal_data.spans(text) if s.kind == "email"] == [m.span() for m in plain.finditer(text)]


# ------------------------------------------------------------------ packing


def test_every_token_gets_a_place(spark):
    rng = random.Random(2)
    sizes = [(i, rng.choice([1, 300, 900, 2500, 8192, 20_000])) for i in range(300)] + [(None, 5), (7, None), (8, 0), (1, 300)]
    table = spark.createDataFrame([(*s, 1) for s in sizes], "doc_id long, n_tokens long, offset int")
    rows = packing.pack(table, group_rows=100).collect()
    assert sum(r.n_tokens for r in rows) == sum(n or 0 for _, n in sizes) and {r.doc_id for r in rows} == {i for i, _ in sizes}
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r.sequence_id, r.sequence_length].append((r.offset, r.n_tokens))
    assert len({s for s, _ in filled}) == len(filled)
    for (_, length), parts in filled.items():
        used = 0
        for offset, n in sorted(parts):
            assert offset == used
            used += n
        assert length == min(n for n in packing.LENGTHS if n >= used)
    assert packing.pack(table.limit(0)).count() == 0


def cheapest_packing(sizes: tuple[int, ...], lengths: tuple[int, ...]) -> float:
    """Least cost of any division of the pieces into sequences."""
    if not sizes:
        return 0.0
    first, rest = sizes[0], sizes[1:]
    best = np.inf
    for chosen in itertools.product((False, True), repeat=len(rest)):
        used = first + sum(n for n, c in zip(rest, chosen, strict=True) if c)
        if used <= max(lengths):
            own = min(packing.sequence_cost(n) for n in lengths if n >= used)
            best = min(best, own + cheapest_packing(tuple(n for n, c in zip(rest, chosen, strict=True) if not c), lengths))
    return best


def test_packing_is_close_to_the_cheapest():
    rng, lengths, total, best = random.Random(4), (2048, 4096, 8192), 0.0, 0.0
    for _ in range(60):
        sizes = tuple(rng.choice([rng.randint(1, 2048), rng.randint(1, 8192)]) for _ in range(6))
        own = sum(packing.sequence_cost(int(n)) for n in packing.best_fit(np.array(sizes), lengths)[2])
        cheapest = cheapest_packing(sizes, lengths)
        assert cheapest - 1e-6 <= own <= 1.5 * cheapest
        total, best = total + own, best + cheapest
    assert total <= 1.06 * best


def test_every_permitted_length_is_used():
    sizes = np.random.default_rng(1).lognormal(6.5, 1.2, 2000).astype(int).clip(1, 8192)
    assert set(packing.best_fit(sizes)[2].tolist()) == set(packing.LENGTHS)


# ------------------------------------------------------------------ pages


def test_main_text_of_marked_up_pages(spark):
    """Made-up pages: a template that only the site's other pages give away, declared boilerplate, broken markup."""
    page = "<body><div class=top>Welcome<ul><li>Home</ul></div><div class=x><p>Story {i} &lt;{j}&gt;<form>q</form></p><p>end  {i}<br>more</div><div id='comments'>nice</div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i=i, j=7 * i)) for i in range(30)]
    rows += [(40, None, None), (41, "x", ""), (42, "http://b.example/", "<div>a <b>b</b>c<p>d<li>e"), (43, "http://b.example", "<article><header><h1>T</h1></header>x<aside>y</aside><script>a</script")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int")
    got = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert [got[i] for i in range(30)] == [f"Story {i} <{7 * i}>\nend {i}\nmore" for i in range(30)]
    assert [got[i] for i in range(40, 44)] == ["", "", "a bc\nd\ne", "T\nx"]
    assert main_text.extract_main_text(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>one <b>two</b>\n<i>three</i></p>", "one two three"),
        ('<article class="post category-social"><p>a</p></article>', "a"),
        ('<div class="content has-sidebar"><p>a</p><div class="left sidebar">b</div><div class="site-footer">c</div></div>', "a"),
        ("<p title='a > b' data-x=\"<p>\">a</p><p>it's</p>", "a\nit's"),
        ("<p>a</p><b title='never closed>b</b>", "a"),
    ],
)
def test_main_text_of_odd_markup(page, text):
    assert main_text.main_text(page) == text


def test_copies_of_a_page_are_no_boilerplate(spark):
    """Made-up hosts: copies of one page only, and the same beside other pages that share a menu."""
    page = "<body><div class=top>Menu</div><div class=x><p>Story {}</p></div></body>"
    rows = [(i, "http://copies.example/", page.format("one")) for i in range(12)]
    rows += [(20 + i, "http://mixed.example/", page.format(max(0, i - 30))) for i in range(36)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(12)} == {"Menu\nStory one"}
    assert [got[20 + i] for i in range(36)] == [f"Story {max(0, i - 30)}" for i in range(36)]


@pytest.mark.parametrize("part", ["<b ", "<b '", "<!", '<b a="', "<b>", "<p>x"])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    main_text.main_text(part * 20_000)
    assert time.process_time() - start < 10


# ------------------------------------------------------------------ licences


@pytest.fixture(scope="module")
def license_model(spark, tiny):
    return licenses.fit_licenses(spark.read.parquet(f"{tiny}/documents.parquet"))


def test_license_notices(spark, license_model):
    # Made-up documents with notices between other lines.
    texts = [None, "", "é line\nThis program is licensed under the Apache License, Version 2.0.\nend", "the licence of a poet is to apply a mild version", "Released under the MIT License."]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, family string")
    found = sorted(licenses.license_notices(table, license_model).collect())
    assert [(r.doc_id, r.family) for r in found] == [(2, "apache-2.0"), (4, "mit")]
    assert texts[2][found[0].start : found[0].end] == texts[2].split("\n")[1]


@pytest.mark.parametrize(
    ("notice", "family"),
    [
        ("SPDX-License-Identifier: MIT", "mit"),
        ("# SPDX-License-Identifier: GPL-2.0-only", "gpl"),
        ("License: Apache-2.0", "apache-2.0"),
        ("MIT License", "mit"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", "isc"),
        ("This software is provided 'as-is', without any express or implied warranty. In no event", "zlib"),
        ("subject to the terms of the Eclipse Public License, v. 2.0", "epl"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
        ("subject to the terms of the Interbase Public License, v. 2.0", "unknown"),
        ("SPDX-License-Identifier: OFL-1.1", "unknown"),
        ("Licensed under the Nokia Open Source License", "unknown"),
        ("He failed the exam for the MIT License and took a poetic licence with the facts", None),
        ("My driving license expired", None),
    ],
)
def test_families_of_notices(spark, license_model, notice, family):
    found = licenses.license_notices(spark.createDataFrame([(1, notice)], "doc_id long, text string"), license_model).collect()
    assert [r.family for r in found] == ([family] if family else [])


def test_no_documents_have_no_notices(no_documents, license_model):
    assert licenses.license_notices(no_documents, license_model).count() == 0
