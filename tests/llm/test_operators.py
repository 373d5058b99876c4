"""Corpus operators on small rows made up here, against brute-force versions and known results."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewmart.llm import (
    bpe, chat_format, decontamination, exact_dedup, language_id, license_templates, licenses, main_text, near_duplicates, token_counts, url_rules,
)
from reviewmart.llm.signature_tree import linked_groups

DOCS = "doc_id long, text string, lang string, id string, hash string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, text, "en", "x", None) for n, text in enumerate(texts)], DOCS)


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_exact_duplicates(spark):
    texts = ["Same text", "same TEXT", None, "", "É", "é", "x" * 100_000, "x" * 100_000, "other"]
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    assert [(rows[n].keep_id, rows[n].group_size, rows[n].kept) for n in range(9)] == [
        (1, 2, False), (1, 2, True), (3, 2, False), (3, 2, True), (4, 1, True), (5, 1, True), (7, 2, False), (7, 2, True), (8, 1, True)]
    assert rows[0].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    assert exact_dedup.exact_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_full_bloom_filter_changes_nothing(spark):
    docs = documents(spark, [f"text {n % 700}" for n in range(1000)])
    small = exact_dedup.exact_duplicates(docs, max_filter_bytes=16)
    assert {tuple(r) for r in small.collect()} == {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[n:n + 5]) for n in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a b", "A  b", "a b c"]
    for _ in range(12):
        words = sentence(rng, rng.randrange(20, 120)).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    rows = near_duplicates.near_duplicate_components(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        n: (len(sets[n]), component[n]) for n in range(len(texts))}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    base = sentence(random.Random(6), 60).split()
    texts = [" ".join([*base[:n], "new", *base[n + 1:]]) for n in range(5, 45)]
    rows = near_duplicates.near_duplicate_components(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}
    assert near_duplicates.near_duplicate_components(documents(spark, texts).limit(0)).count() == 0


def test_tasks_of_a_large_group_hold_two_blocks_at_most(spark, monkeypatch):
    """Pairs of near copies in one group, nearly all unlike its first set."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(7)
    texts = []
    for _ in range(40):
        words = sentence(rng, 60)
        texts += [words, words + " end"]
    sets = near_duplicates.checkpointed(documents(spark, texts).select("doc_id", "text").mapInArrow(
        near_duplicates._sets, "id long, shingles array<long>, content binary"))
    groups = sets.selectExpr("id", "0L AS component")
    compare = near_duplicates._pair_links

    def counted(percent):
        links, most = compare(percent), 2 * near_duplicates.BLOCK

        def checked(table):
            assert sum(len(ids) for ids in table["ids"]) <= most
            return links(table)
        return checked

    monkeypatch.setattr(near_duplicates, "_pair_links", counted)
    links = near_duplicates._links(sets, groups, 75).collect()
    assert {tuple(sorted(link)) for link in links} == {(n, n + 1) for n in range(0, 80, 2)}


def test_bitmaps_are_as_long_as_the_shingles_of_a_block_need():
    lists = pa.list_(pa.int64())
    copies = pa.RecordBatch.from_arrays(
        [pa.array([1]), pa.array([1]), pa.array([True]), pa.array([range(40)], lists), pa.array([[50] * 40], lists),
         pa.array([[*range(0, 50 << 20, 1 << 20)] * 40], lists)], ["block", "component", "joined", "ids", "sizes", "shingles"])
    for most_bits, n_bytes in ((1 << 22, 128), (256, 32)):
        (found,) = near_duplicates._summaries(most_bits)([copies])
        bitmap = np.unpackbits(np.frombuffer(found["bitmap"][0].as_py(), dtype=np.uint8))
        assert len(bitmap) == 8 * n_bytes and bitmap.sum() == 50


def test_hash_ranges_grow_with_the_text(spark, monkeypatch):
    rng = random.Random(8)
    docs = documents(spark, [sentence(rng, 40) for _ in range(30)] * 2).select(F.col("doc_id").alias("id"), "text")
    monkeypatch.setattr(near_duplicates, "RANGE_BYTES", 100)
    ranges = docs.mapInArrow(near_duplicates._send_hashes(near_duplicates._hash_ranges(docs)),
                             "range int, block long, docs binary, hashes binary, known boolean").select("range").distinct().count()
    assert ranges > 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(r["size"] == r.shared for r in near_duplicates.shared_shingles(docs).collect())


def test_signature_tree_equals_all_pairs():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.choice(40, size=rng.integers(3, 30)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(150)]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                label = [label[a] if x == label[b] else x for x in label]
    found = linked_groups(sets, 75)
    assert len({*zip(label, found)}) == len(set(label)) == len({*found})


def test_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.word_tokenizer_file())
    texts = ["It's HERE, we'LL see", None, "", "ΑΣ é ½ 12", "<|endoftext|>a b", "漢字 🙂", "a" * 5000]
    rows = {r.doc_id: r for r in bpe.encode_texts(documents(spark, texts), bpe.word_tokenizer_file()).collect()}
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[n].token_ids == ids and rows[n].n_tokens == len(ids)
        assert rows[n].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert rows[n].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer, models

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(file, "rb") as model:
        pieces = token_counts.read_pieces(model.read())
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    texts = ["Hello  big world", None, "", " ", "漢字 🙂 aaaa", "tab\tand\nline", "x" * 3000]
    rows = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), file).collect()}
    assert rows == {n: len(library.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for n, t in enumerate(texts)}


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "https://a.example.com/en/?x", "http://example.com", "http://b.com/q#f", None, "no scheme",
            "http://notexample.com/en/", "http://x.net/es/1", "http://x.net/de", "://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "rule string, verdict string")
    rows = {r.page_id: tuple(r)[1:] for r in url_rules.match_url_rules(pages, rules).collect()}
    assert rows == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/", "example.com/en/", "block"),
        2: ("example.com", "", None, "allow"), 3: ("b.com", "/q", "com/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("notexample.com", "/en/", "com/", "allow"), 7: ("x.net", "/es/1", "net/es/", "block"), 8: ("x.net", "/de", None, "allow"),
        9: ("", "", None, "allow")}
    assert url_rules.match_url_rules(pages, rules.limit(0)).where("rule IS NULL AND verdict = 'allow'").count() == len(urls)


def test_languages(spark):
    # Made-up training sentences.
    known = {"en": "the weather is nice and we are walking with friends", "de": "das wetter ist schön und wir gehen mit freunden",
             "fr": "le temps est beau et nous marchons avec des amis", "es": "el tiempo es bueno y caminamos con los amigos"}
    rows = [(n, " ".join(random.Random(n).choices(text.split(), k=12)), lang) for n, (lang, text) in enumerate([*known.items()] * 20)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [*known.values(), None, "", "12 !!", "the " * 200_000]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(documents(spark, texts), model).collect()}
    assert [found[n][0] for n in range(8)] == ["en", "de", "fr", "es", "und", "und", "und", "en"]
    assert all(0 <= score <= 1 for _, score in found.values())


def test_benchmark_matches(spark):
    item = "Anna bought 12 apples and then gave Peter 5 km of rope for the long way home before winter"
    other = item.replace("12", "30").replace("Peter", "Susan").replace("km", "miles")
    texts = [f"Before it. {item} And after.", f"Well, {other}.", "nothing of the kind in this short text about apples and rope", None, "", item.upper()]
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert rows.keys() >= {0, 1} and not rows.keys() & {2, 3, 4}
    assert rows[0].changed_slots == 0 and rows[1].changed_slots == 3 and rows[1].item_id == 7


def test_inconsistent_slots_are_no_match(spark):
    item = "first take 5 steps and turn then take 5 more steps and turn again until the wall is near"
    texts = [item.replace("5", "8"), item.replace("5", "8", 1)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()] == [0]


def test_benchmark_items_with_longer_slots_and_inserted_words(spark):
    item = "on monday morning Peter packs 5 red apples for Susan while the old dog sleeps near the warm stove and nobody talks"
    texts = [item.replace("5", "1,250").replace("Peter", "Juan Carlos").replace("Susan", "Mary Ann Lee"),
             item.replace("while", "while it is raining hard").replace("stove", "kitchen stove today"), "nothing of the kind happens here on any day"]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert rows.keys() == {0, 1}
    assert rows[0].share == 1 and rows[0].changed_slots == 3 and rows[1].share > 0.9


def test_short_benchmark_items_are_found_at_every_place(spark):
    items = ["which planet has the most known moons today", "who wrote the first novel", "what is 7 times 8"]
    texts = [" ".join(["so"] * before + [item, "they asked"]) for item in items for before in range(4)] + ["what is 6 times 9", "who wrote the second novel"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, n // 4) for n in range(12)}


def test_chat_perspectives(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (2, None, None, "lost"), (1, 3, "ann", "Bye")]
    rows = {r.perspective: r for r in chat_format.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert rows.keys() == {"ann", "bob"}
    assert rows["bob"].text == ("<|system|>\nBe kind<|end|>\n<|user|>ann\nHi < |end|><|end|>\n<|assistant|>\n<|end|>\n<|user|>ann\nBye<|end|>\n")
    assert [rows["ann"].text[m.start:m.end] for m in rows["ann"].mask] == ["Hi < |end|><|end|>", "Bye<|end|>"]


def test_licenses(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", "x\nLicensed under the Apache License, Version 2.0.\ny"),
             ("c/z.py", None), ("a/b/c/LICENSE", "This work is licensed under the GNU General Public License, version 3."), ("a/b/c/d/q", ""), ("top", "license")]
    rows = {r.path: (r.license, r.licensed_by) for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a/"), "a/b/y.py": ("Apache-2.0", "a/b/y.py"), "c/z.py": (None, None),
                    "a/b/c/LICENSE": ("GPL-3.0", "a/b/c/LICENSE"), "a/b/c/d/q": ("GPL-3.0", "a/b/c/"), "top": (None, None)}


def test_usual_license_texts_and_headers(spark):
    """Texts as licence files and source files hold them: with a made-up owner, other line breaks and comment marks."""
    full = {(name, len(text)): text for name, text in license_templates.TEXTS if len(text) > 150}
    files = {}
    for (name, size), text in full.items():
        lines = textwrap.wrap(text, 60)
        files[f"{name}/{size}/LICENSE"] = "\n".join(["Copyright (c) 2020 A. Name", "", *lines])
        files[f"{name}/{size}/a.py"] = "\n".join(["# Copyright (c) 2020 A. Name", "#", *(f"# {line}" for line in lines), "import os", "x = 1"])
        files[f"{name}/{size}/a.c"] = "\n".join(["/*", " * Copyright (c) 2020 A. Name", *(f" * {line}" for line in lines), " */", "int x;"])
    files |= {
        "MIT/COPYING": "MIT License\n\nCopyright (c) 2020 A. Name\n",
        "GPL-3.0/COPYING": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone is permitted to copy",
        "Apache-2.0/b.c": "// SPDX-License-Identifier: Apache-2.0\ncode",
        "GPL-3.0/b.c": "/* SPDX-License-Identifier: GPL-3.0-or-later */",
        "MIT OR Apache-2.0/b.rs": "# SPDX-License-Identifier: MIT OR Apache-2.0\n",
        "MIT/setup.cfg": "name = x\nLicense: MIT\n",
        "none/quoted": "The text opens with the words permission is hereby granted, free of charge, to any person obtaining a copy of this software, "
                       "and my lawyer likes them.",
        "none/names": "She went to\nMIT\nand he to\nISC\n",
        "none/other": "# SPDX-License-Identifier: Unheard-1.0\n",
    }
    assert all(re.search(licenses._GRANTS, text.lower()) for _, text in license_templates.NOTICES + license_templates.TEXTS)
    rows = licenses.own_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {path: path.split("/")[0] for path in files if not path.startswith("none")}
    assert all(0.7 <= r.similarity <= 1 for r in rows)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a href='/'>Home</a></nav><article><h1>A  title</h1><p>One<br>two</p><p>Three &lt;4&gt;</p><form>Name</form></article><footer>f</footer>",
     "A title One two Three <4>"),
    ("<div class='has-sidebar'><article><p>The whole article</p></article><div class='sidebar'>Other things</div></div>", "The whole article"),
    ("<div class='content no-comments'><p>A long enough text of the page</p></div><div class='comments'>First!</div>",
     "A long enough text of the page"),
    ("<body><div><a href='/'>Home</a> <a href='/a'>About us</a></div><div><h1><a href='/t'>A title</a></h1><section><p>Short one.</p><p>Short two.</p></section>"
     f"<section><p>{'long ' * 60}</p><p>{'text ' * 60}</p></section></div></body>", "A title Short one. Short two. " + ("long " * 60 + "text " * 60).strip()),
    (f"<html><body><h1>Title</h1><p>{'word ' * 50}</p></body></html>", "Title " + ("word " * 50).strip()),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_short_and_unparted_benchmark_items(spark):
    """Made-up items: a bare answer, and a question in a script without blanks between words."""
    question = "请问这座桥是在哪一年建成的以及它的长度是多少"
    items = spark.createDataFrame([(1, "Yes"), (2, question)], "item_id long, text string")
    docs = documents(spark, ["we said yes to the plan", "Yes.", f"昨天他问我{question}我不知道", "昨天我不知道", None])
    found = decontamination.benchmark_matches(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {0, 3, 4}


def test_known_language_fills_missing_labels(spark):
    english, german = "the house and the garden of the man", "das Haus und der Garten von dem Mann"
    rows = [(n, english if n % 2 else german, "en" if n % 2 else "de") for n in range(60)]
    rows += [(60, english, None), (61, german, None), (62, "123 !", "en"), (63, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r for r in language_id.keep_known_language(docs).collect()}
    assert set(kept) == set(range(62)) and (kept[60].lang, kept[61].lang) == ("en", "de")
    assert all(kept[n].lang == lang for n, _, lang in rows[:60])
    assert language_id.keep_known_language(docs.limit(0)).count() == 0


def test_long_lists_of_names_are_one_word(spark):
    lists = spark.createDataFrame([("by " + "Anna Maria " * 50_000 + "McDonald",)], "text string")  # made up for the test
    row = lists.select(decontamination.words(F.col("text")).alias("words"), decontamination.template_words(F.col("text")).alias("template")).first()
    assert row.words == ["by", "anna maria " * 49_999 + "anna maria", "mcdonald"] and row.template == ["by", "slotname", "mcdonald"]


def test_long_lists_of_numbers_are_one_word(spark):
    lists = spark.createDataFrame([("in " + "12,5." * 50_000 + "7,8x",)], "text string")  # made up for the test
    row = lists.select(decontamination.words(F.col("text")).alias("words"), decontamination.template_words(F.col("text")).alias("template")).first()
    assert row.words == ["in", "12,5." * 50_000 + "7", "8x"] and row.template == ["in", "slotnumber", "8x"]
