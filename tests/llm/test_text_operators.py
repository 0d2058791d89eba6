"""Operators on training text against brute-force versions, on small made-up documents with odd rows."""

import base64
import json
import os
import pickle
import re
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidings.llm import (decontamination, html_text, jaccard_join, language_model, licenses, packing, quality_rules,
                         repeated_passages, repeated_strings, secrets)
from tidings.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, QUALITY string, keys string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, repeats within a text, nulls, blanks and a very long one."""
    pick = random.Random(5)
    words = ["".join(pick.choices("aeioumnrst", k=pick.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(pick.choice(words) + pick.choice(["", "", "", ".", ",", ".\n"]) for _ in range(n))
    texts = [prose(pick.randint(1, 300)) for _ in range(40)]
    shared = prose(90) + "."
    texts += texts[:5] + texts[:2] + [f"{t}.\n{shared}\n{prose(60)}" for t in texts[5:12]]
    for text in texts[12:20]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        texts.append(" ".join(parts))
    texts += ["One. " * 200, prose(20000), None, "", " \n\t ", "É ß   x", "a", "A", shared.upper()]
    rows = [(i, t, None if i % 7 == 0 else "en", ["a", "b", None][i % 3], len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_counts_and_columns(docs, rows):
    found = by_id(quality_rules.quality_report(docs))
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words = WORDS.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.keep_sound_documents(docs).columns == docs.columns


@pytest.mark.parametrize("others", [10, 150, 300])
def test_texts_full_of_symbols_are_rejected_in_tables_of_any_size(spark, others):
    text = lambda i, end: " ".join(f"word{i}x{k}{end}" for k in range(60))
    rows = [(i, text(i, ""), "en", "a") for i in range(others)] + [(-1, text(0, "###"), "en", "a"), (-2, text(0, "###"), None, None), (-3, None, "en", "b")]
    found = by_id(quality_rules.quality_report(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))
    assert sorted(i for i, r in found.items() if not r.kept) == [-3, -2, -1]


def test_components_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORDS.findall(lower(text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in by_id(jaccard_join.similar_components(docs)).items()} == {
        i: (len(s), group[i]) for i, s in sets.items()}
    kept = jaccard_join.keep_one_per_component(docs.union(docs.where("doc_id < 9")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_pipeline_drops_copies_with_a_fifth_more_text(spark):
    text = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    docs = spark.createDataFrame([(1, text(0, 200)), (2, text(0, 240)), (3, text(1000, 1200)), (4, text(1000, 1270))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()) == [1, 3, 4]
    assert jaccard_join.keep_one_per_component(docs).count() == 4


def test_different_texts_with_one_id_all_stay(spark):
    text = lambda a: " ".join(f"w{i}" for i in range(a, a + 100))
    rows = [(7, text(0)), (7, text(1000)), (7, text(2000)), (7, text(2000)), (9, text(0) + " more"), (None, text(0)), (None, text(0))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in jaccard_join.keep_one_per_component(docs).where("doc_id is not null").collect())
    assert found == sorted([(7, text(0)), (7, text(1000)), (7, text(2000))])
    assert jaccard_join.keep_one_per_component(docs).where("doc_id is null").count() == 2


def test_part_keys_of_long_texts_are_not_stored(spark, monkeypatch):
    sizes, store = {}, jaccard_join.stored

    def measured(df, name):
        kept = store(df, name)
        sizes[name] = sum(Path(f.removeprefix("file:")).stat().st_size for f in kept.inputFiles())
        return kept

    monkeypatch.setattr(jaccard_join, "stored", measured)
    docs = spark.range(20).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 20000), i -> hex(hash(id, i)))) as text")
    assert jaccard_join.similar_components(docs).where("doc_id = component_id").count() == 20
    assert sum(sizes.values()) < 100_000  # the texts have 3.5 MB


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(90, 80)], "a long, b long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {90: 80}


@pytest.mark.parametrize("key_bytes", [repeated_strings.KEY_BYTES, 2000, 0])
def test_repeated_strings_equal_all_windows(docs, rows, monkeypatch, key_bytes):
    monkeypatch.setattr(repeated_strings, "KEY_BYTES", key_bytes)  # a small one divides the keys
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    windows = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    for i, r in by_id(repeated_strings.remove_repeated_strings(docs)).items():
        text, gone = texts[i], np.zeros(len(texts[i]) + 1, int)
        for k in range(len(text) - 399):
            if windows[text[k : k + 400]] > 1:
                gone[k] += 1
                gone[k + 400] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        assert bytes(r.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (r.n_removed, r.n_spans) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_near_copies_of_a_crowded_key_stay_a_few_rows_each(spark, monkeypatch):
    """Invented texts that differ in one number each, whose long strings before and behind it all repeat."""
    rows, store = {}, repeated_strings.stored

    def counted(df, name):
        kept = store(df, name)
        rows[name] = max(rows.get(name, 0), kept.count())
        return kept

    monkeypatch.setattr(repeated_strings, "stored", counted)
    monkeypatch.setattr(repeated_strings, "KEY_BYTES", 2000)
    around = [" ".join(f"{side}{i * i}" for i in range(120)) for side in ("before", "behind")]
    docs = spark.createDataFrame([(i, f"{around[0]} {i:06d} {around[1]}") for i in range(1000, 1200)], "doc_id long, text string")
    found = repeated_strings.remove_repeated_strings(docs).collect()
    assert len(found) == 200 and all(r.n_bytes - r.n_removed <= 6 for r in found)
    assert rows["divided-sections"] <= 200 * 40



def test_repeated_passages_stay_once(docs, rows):
    found = by_id(repeated_passages.remove_repeated_passages(docs))
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows}
    assert all("".join(repeated_passages.sentences(t)) == t for t in texts.values())
    passage = texts[50].split(".\n")[-1]  # the first document that ends in its own words stays whole
    assert found[0].text == texts[0] and found[40].text == "" and passage in found[50].text


def test_removed_sentences_are_those_of_repeated_windows(docs, rows):
    size = repeated_passages.RUN_WORDS
    words = {i: (t or "").split() for i, t, *_ in rows}
    count, first = Counter(), {}
    for i, w in words.items():
        count.update(tuple(w[k : k + size]) for k in range(len(w) - size + 1))
        for k in range(len(w) - 2 * size + 1):
            first.setdefault(tuple(w[k : k + 2 * size]), i)
    for i, r in by_id(repeated_passages.remove_repeated_passages(docs)).items():
        kept, at, w = r.text, 0, words[i]
        for part in repeated_passages.sentences(rows[i][1] or ""):
            end = at + len(part.split())
            around = range(max(0, end - 2 * size), min(at, len(w) - 2 * size) + 1)
            if kept.startswith(part):
                kept = kept[len(part) :]
                assert at == end or all(first[tuple(w[k : k + 2 * size])] == i for k in around)  # no earlier document has it
            elif end - at <= size:
                assert any(count[tuple(w[k : k + size])] > 1 for k in range(max(0, end - size), at + 1))
            at = end
        assert kept == ""


def test_passages_are_found_in_mid_sentence(spark):
    # 54 invented words whose three whole sentences hold 22.
    passage = " ".join(f"p{i}" + "." * (i in (15, 22, 30, 37)) for i in range(54))
    own = lambda name: " ".join(f"{name}{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{own(n)} {passage} {own(n + 'x')}.") for i, n in enumerate("abc")], "doc_id int, text string")
    texts = {i: r.text for i, r in by_id(repeated_passages.remove_repeated_passages(docs)).items()}
    assert passage in texts[0] and all("p15." in texts[i] and "p38 " in texts[i] for i in (1, 2))
    assert not any(f"p{k}" in texts[i].replace(".", "").split() for i in (1, 2) for k in range(16, 38))


def test_packing_is_a_round_trip(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = packing.pack_documents(docs, file).toPandas()
    exact = packing.Tokenizer.from_file(file)
    for i, text, *_ in rows:
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = placed[placed.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == list(own.ids_crc32)
    for _, pack in placed.sort_values("offset").groupby("sequence_id"):
        assert list(pack.offset) == [0, *pack.length.cumsum()[:-1]] and pack.length.sum() <= packing.SEQUENCE


def test_special_token_text_keeps_the_tokenizer_ids():
    own = packing.encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    for text in ("a<|endoftext|> b", "naïve  \n\n text's 12345 \U0001f600", ""):
        assert own.ids(text) == own.exact.encode(text, add_special_tokens=False).ids


def test_language_model_scores(docs, rows):
    found = by_id(language_model.score_documents(docs.withColumn("held_out", F.col("doc_id") % 5 == 1)))
    tokens = {i: [*WORDS.findall(lower(t or "")), None] for i, t, *_ in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert found[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
    held_out = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_leaks_are_found_in_changed_case_and_place(spark, docs, rows):
    item = " ".join(rows[20][1].split()[:40]) if len(rows[20][1].split()) >= 40 else " ".join(rows[6][1].split()[:40])
    items = spark.createDataFrame([(1, item), (2, "wholly other words that no invented document here has ever held at all"), (3, None),
                                   (4, "short"), (None, item)], "item_id int, text string")
    extra = spark.createDataFrame([(1000, "start " * 70 + item.upper() + " end" * 90), (1001, None)], "doc_id bigint, text string")
    all_docs = docs.select("doc_id", "text").union(extra)
    found = all_docs.select("doc_id", F.inline(decontamination.leaked_items(F.col("text"), items))).collect()
    holds = {r.doc_id for r in all_docs.collect() if item.lower() in " ".join((r.text or "").lower().split())}
    assert holds <= {r.doc_id for r in found} and {r.item_id for r in found} == {1} and 1000 in holds
    assert decontamination.drop_leaking_documents(docs, items.limit(0)).count() == len(rows)


def test_short_items_are_found_as_phrases(spark):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "who wrote"), (3, "it was"), (4, "?!"), (5, "Who wrote it?")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "So who wrote it, then?"), (2, "it"), (3, "was who"), (4, "wrote it")], "doc_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.leaked_items(F.col("text"), items))).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 2), (1, 5)]


def test_item_index_grows_with_the_words_not_with_items_times_words():
    texts = [" ".join(f"w{i * 7 + k}" for k in range(12)) for i in range(7000)]
    index = decontamination.ItemIndex(list(range(7000)), texts, decontamination.LeakRules())
    assert len(pickle.dumps(index)) < 10_000_000
    found = index.leaks(pa.array(["x " * 50 + texts[4321] + " y" * 50, "x y z"]))
    assert [[leak["item_id"] for leak in f] for f in found] == [[4321], []]


def test_secrets_are_confirmed_by_structure(spark):
    # Invented credentials: a DER key with meaningless numbers and a token signed by nobody.
    number = b"\x02\x10" + b"\x11" * 16
    body = b"\x02\x01\x00" + number * 4
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'none'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    noise = key[:20] + "x" + key[21:60]
    texts = [f"see {key} here", f"é {token}", noise, 'Token = "abcdef1" and secret: abc', "f" * 24, "AKIA" + "A" * 15, None, ""]
    assert [[s[0] for s in secrets.find_spans(t or "")] for t in texts] == [["key"], ["signed_token"], [], ["assign"], ["hex"], [], [], []]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert masked[0].text == "see [secret] here" and masked[1].text == "é [secret]" and masked[3].text == '[secret]" and secret: abc'
    assert masked[2].text == noise and masked[6].text is None and masked[0].n_chars == len(masked[0].text)


GNU_NOTICE = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD_TEXT = ("Redistribution and use in source and binary forms, with or without modification, are permitted. 2. Redistributions in binary form must "
            "reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
            "materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS")
BSD_THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
             "this software without specific prior written permission. ")


@pytest.mark.parametrize("text, found", [
    ("Licensed under the MIT License", "MIT"), ("Released under the MPL 2.0.", "MPL-2.0"), ("Available under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
    ("under law, under the MIT License, and the license of others", "MIT"),
    (GNU_NOTICE.format("", 2), "GPL-2.0"), (GNU_NOTICE.format("", 3), "GPL-3.0"), (GNU_NOTICE.format("Lesser ", 3), "LGPL-3.0"),
    (BSD_TEXT.format(""), "BSD-2-Clause"), (BSD_TEXT.format(BSD_THIRD), "BSD-3-Clause"),
    ("Under the license of the house, MIT students may redistribute it.", ""), ("The license of this work is not known.", ""),
    ("", ""), (None, "")])
def test_licenses_are_told_apart(spark, text, found):
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id int, text string")
    names = docs.select(F.array_join(licenses.license_notices(F.col("text")).getField("license"), ",").alias("names"))
    assert [r.names for r in names.collect()] == [found, found] and names.limit(0).count() == 0


def test_changed_notice_in_a_long_text(spark):
    notice = next(n.text for n in licenses.LONG_NOTICES if n.license == "MIT")
    changed = "word " * 30_000 + notice.replace("free of charge, ", "").replace("sell", "resell") + " More text."
    (row,) = spark.createDataFrame([(changed,)], "text string").select(F.inline(licenses.license_notices(F.col("text")))).collect()
    assert (row.license, row.start_word) == ("MIT", 30_000) and 0.9 < row.coverage < 1


def test_license_alignment():
    assert licenses.align("a b c d".split(), "a x c d".split()) == [(0, 0), (2, 2), (3, 3)]


@pytest.mark.parametrize("page, text", [
    ("<nav><a href=/>Home</a></nav><article><h1>T &amp; x</h1><p>One  <b>two</b>\nthree<p>Four.</article><footer>(c)</footer>", "T & x\nOne two three\nFour."),
    ('<main><p>Body text.</p><div class="comments"><p>Nice!</p></div><script>var a="</p>";</script></main><aside>More</aside>', "Body text."),
    ("<div class='layout has-sidebar'><h1>Title</h1><p>Body text.</p><div class=sidebar>More</div></div>", "Title\nBody text."),
    ("<article class='post has-comments'><p>Body text.</p></article>", "Body text."),
    ("<div class='columns sidebar-left'><h1>Title</h1><p>Body text of some words.</p></div><div class=comments>So nice</div>",
     "Title\nBody text of some words."),
    ("<form action=/><h1>Title</h1><p>Body text.</p></form><div class=legal>(c)</div>", "Title\nBody text."),
    ("<article><p>Short.</p><h2><a href=/x>A linked headline</a></h2><ul><li><a>One</a><li><a>Two</a></ul></article>",
     "Short.\nA linked headline\nOne\nTwo"),
    ("<article><h2 id='legal'>Legal matters</h2><p>Body text.</p><p class=advert>Buy!<p>End.</article>", "Legal matters\nBody text.\nEnd."),
    ("<article><span class=share>Share <span>now</span> or never</span><p>Body.</article>", "Body."),
    ("<ul><li><a>x</a></li></ul>", ""), ("", ""), (None, "")])
def test_main_text(page, text):
    assert html_text.main_text(page or "", html_text.labelled_tree()) == text


@pytest.mark.parametrize("page", ["<a " * 300_000, "<div>" * 100_000 + "x", "<div>" * 50_000 + "</p>" * 50_000, '<a =">" ' * 50_000])
def test_unclosed_markup_takes_linear_time(page):
    start = time.process_time()
    html_text.main_text(page, html_text.labelled_tree())
    assert time.process_time() - start < 5  # one that grows with the square takes minutes


def test_page_texts_of_repeated_null_and_no_rows(spark):
    page = "<article><p>" + "word " * 50_000 + "</article>"
    pages = spark.createDataFrame([(1, page), (1, page), (2, None)], "page_id int, html string")
    texts = pages.select("page_id", html_text.extracted(F.col("html")).alias("text"))
    assert sorted((r.page_id, r.text) for r in texts.collect()) == [(1, page[12:-11])] * 2 + [(2, "")]
    assert texts.limit(0).count() == 0


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_rules.keep_sound_documents(empty).count() == 0
    assert jaccard_join.keep_one_per_component(empty).count() == 0
    assert secrets.mask_secrets(empty).count() == 0
    assert packing.pack_documents(empty, packing.default_tokenizer()).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert repeated_strings.remove_repeated_strings(empty).count() == 0
    assert language_model.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0
