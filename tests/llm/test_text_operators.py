"""Operators on single documents, held against brute-force versions on texts that the tests make up."""

import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsentry.llm import credentials, decontamination, licenses, packing, quality, quality_rules, token_counts, toxicity
from cardsentry.session import ship_package

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
WORDS = "the river stone of and über señal été walks Home 12 don't light".split()


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


ODD = [None, "", " \n ", "a", "<|endoftext|> x  y\n\n z", "漢字 🙂" * 50, prose(40, 1), prose(40, 1), prose(5000, 2)]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame([(i, t, None, "s", None, "own") for i, t in enumerate(ODD)], DOCS)


def test_token_counts_match_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, TOKENIZER).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}
    assert token_counts.token_counts(docs.limit(0), TOKENIZER).count() == 0


def test_packing_places_every_token_once(docs):
    rows = packing.packed(docs, TOKENIZER, 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= 64
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(ODD)}
    assert rows.groupby("doc_id").length.sum().to_dict() == want
    assert packing.packed(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n", "\t "])
def test_very_long_white_space_is_encoded_like_any_other(blank):
    text = "x" + blank * 500_000 + "end"
    ids = packing.token_ids(text, TOKENIZER).tolist()
    assert Tokenizer.from_file(TOKENIZER).decode(ids, skip_special_tokens=False) == text
    for n in (1500, 2500):  # both sides of the length from which the other library takes over
        text = prose(50, 3) + blank * n + "end " + blank * 3
        assert packing.token_ids(text, TOKENIZER).tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_packing_plan_is_near_the_bound():
    counts = np.zeros(1025, np.int64)
    for length in np.random.default_rng(3).integers(1, 1025, 20_000):
        counts[length] += 1
    plan = packing.pack_histogram(counts)
    assert (sum(config * n for config, n in plan) == counts).all()
    bound = max(counts[513:].sum(), -(-(counts @ np.arange(1025)) // 1024))
    assert sum(n for _, n in plan) <= 1.01 * bound


def test_benchmark_passages_are_found(spark, docs):
    item, short = prose(30, 7), "just four odd words"
    texts = [*ODD, f"before {item.upper()[:0]}{item} after", "x " + " ".join(item.split()[3:16]), f"say {short}, twice: {short}", " ".join(item.split()[:9])]
    rows = spark.createDataFrame([(i, t, None, "s", None, "own") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(10, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    want = {}
    for i, text in enumerate(texts):
        words, hit, items = find(lower(text)), set(), set()
        for name, wanted in (("10", find(lower(item))), ("2", find(short))):
            width = min(10, len(wanted))
            for at in range(len(words) - width + 1):
                if any(words[at : at + width] == wanted[k : k + width] for k in range(len(wanted) - width + 1)):
                    hit |= set(range(at, at + width))
                    items.add(name)
        want[i] = (len(words), len(hit), sorted(items))
    for block in (decontamination.BLOCK_BYTES, 1):  # in one pass, and in one for each text
        found = decontamination.benchmark_matches(rows, benchmark, block_bytes=block).collect()
        got = {r.doc_id: (r.benchmark_match.n_words, sum(b - a for a, b in r.benchmark_match.spans), sorted(r.benchmark_match["items"])) for r in found}
        assert got == want
    assert decontamination.decontaminated(rows, benchmark.limit(0)).count() == len(texts)


def test_secrets_are_found_and_redacted(spark):
    """All credentials here are made up for the test."""
    key, token = "AKIA" + "Q7" * 8, "9fK2xQ8vLm3ZpT6rWc1YbN5dHs"
    text = f"é password: hunter22, {key} and {'0a1b' * 6}; see {token} or 123e4567-e89b-12d3-a456-426614174000"
    found = credentials.find_secrets(text)
    assert [(credentials.KINDS[k], text[a:b]) for a, b, k in found] == [("assign", "password: hunter22"), ("access", key), ("hex", "0a1b" * 6), ("entropy", token)]
    assert credentials.redact(text, found).startswith("é [assign], [access] and [hex]; see [entropy] or 123e")
    assert credentials.find_secrets(None) == credentials.find_secrets("token=ab") == []
    rows = spark.createDataFrame([(1, text), (2, None), (3, "clean")], "doc_id long, text string")
    assert [r.text for r in credentials.redacted(rows).orderBy("doc_id").collect()][1:] == [None, "clean"]


def test_short_random_keys_are_found():
    """All keys here are random strings made up for the test."""
    rng = random.Random(3)
    for chars in (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits):
        keys = ["".join(rng.choices(chars, k=19)) + "7" for _ in range(2000)]
        for folder in ("", "example/", "keys/v1/"):
            missed = [k for k in keys if not credentials.find_secrets(f"see {folder}{k} there")]
            assert len(missed) < 0.03 * len(keys), (folder, len(missed))


def test_public_strings_are_no_secrets():
    """The keys here are made up for the test or come from public manuals."""
    public = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "users/123e4567-e89b-12d3-a456-426614174000", "docs/examples/GettingStarted/Part2", "x1" + "=" * 40]
    public.append("sha256-" + "q7Rz" * 10 + "Lk0=")
    assert [t for t in public if credentials.find_secrets(t)] == []


def test_text_rules_match_brute_force(docs):
    for r in quality_rules.text_rules(docs).collect():
        text = ODD[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.text_rules(docs.limit(0)).count() == 0


def test_failing_lines_are_removed_from_the_text(spark):
    texts = ["First line.\n\nAll rights reserved.\nHome | News | Shop | Help\nLast line.", "Nothing to\n\nremove.\n", None, " \n\n", "\n \nRead more\n\nEnd."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.clean_text for r in quality_rules.text_rules(rows).collect()} == {0: "First line.\n\nLast line.", 1: texts[1], 2: "", 3: texts[3], 4: "\n \nEnd."}


def test_lines_are_judged_by_several_signs(spark):
    """Made-up lines: ordinary ones with a symbol, a capital or a menu word stay, menus and notices go."""
    stay = [
        "What?", "Why not?", "R&D costs rose.", "# Title", "It fell by 50% in May.", "The Old House By The Sea\nIt stood empty.", "Home\nIs where we live.",
        "Copyright law changed again.", "Read more books, she said.", "The news about sports came late.", "a line that breaks\nin the middle of a sentence", "3 < 4",
        "Als Kind Las Anna Gern.", "„Wirklich?“", "Sehr geehrte Damen und Herren,",
    ]
    go = [
        "Home News Sport Weather Login", "Home\nNews\nContact\nLogin", "BUY!! NOW!! CHEAP!!", "the*** best### deals$$$", "Home | News | Shop | Help", "All rights reserved.",
        "© 2020 Some Company", "Click here to continue!", "We use cookies to improve your visit.", "Copyright 2019-2021 by the authors.", "Licensed under the MIT License.",
    ]
    rows = spark.createDataFrame(list(enumerate(stay + go)), "doc_id long, text string")
    got = {r.doc_id: r.clean_text for r in quality_rules.text_rules(rows).collect()}
    assert [t for i, t in enumerate(stay + go) if got[i] != (t if i < len(stay) else "")] == []


def test_texts_that_lose_too_much_are_rejected(spark):
    """Made-up texts of sentences with and without a longer menu; one is over a million characters long."""
    prose = " ".join(f"Sentence number {i} stands here." for i in range(30))
    menu = "\n".join(f"Home News Sport Weather Page{i}" for i in range(60))
    texts = {0: prose, 1: f"{prose}\n{menu}", 2: "\n".join(f"Line {i} of a long text." for i in range(60_000)), 3: "", 4: "one two"}
    rows = spark.createDataFrame([*texts.items(), (0, prose)], "doc_id long, text string")
    got = sorted((r.doc_id, r.base_failed, r.kept) for r in quality_rules.text_rules(rows).collect())
    assert got == [(0, False, True), (0, False, True), (1, False, False), (2, False, True), (3, True, False), (4, True, False)]


def test_licences_are_named_or_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "no notice here"), ("a/b/d.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore text of this file"), ("e/f.txt", None), ("e/g.txt", "a license to chill")]
    got = {r.path: (r.license, r.origin) for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "own"), "a/b/c.txt": ("MIT", "inherited"), "a/b/d.txt": ("Apache-2.0", "own"), "e/f.txt": (None, None), "e/g.txt": (None, None)}


def test_full_texts_headers_tags_and_grants_are_recognised(spark):
    """The owners named here are made up for the test."""
    full = {name: (licenses.TEXTS / f"{file}.txt").read_text() for name, file, _ in licenses.FULL_TEXTS if name not in ("AGPL-3.0",) and (name == "CC-BY-SA-4.0" or file != "CC-BY-SA-4.0")}
    body = full["MIT"].split("\n\n", 2)[2].replace(" to any", "\n * to any")
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n"
    files = {f"{name}/LICENSE": (text, name, "own") for name, text in full.items()}
    files |= {f"{name}/src/a.txt": ("plain text", name, "inherited") for name in full}
    files |= {
        "x/untitled/LICENSE": (f"Copyright 2020 Ann Example\n\n{body}", "MIT", "own"),
        "x/untitled/a.txt": (None, "MIT", "inherited"),
        "x/tag.py": ("# SPDX-License-Identifier: MIT\nprint(1)", "MIT", "own"),
        "x/tags.c": ("/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */\nint a;", "(GPL-2.0-only OR MIT)", "own"),
        "x/gnu.py": (f"{gnu}\nprint(1)\n" * 2, "GPL-3.0", "own"),
        "x/long.txt": ("The tool by Ann Example was first released under the MIT License in 2010 and has since found many users in the whole world.", "MIT", "own"),
        "x/none.txt": ("The driving license of the captain was lost under the old bridge.", None, None),
    }
    rows = [(path, text) for path, (text, *_) in files.items()]
    got = {r.path: (r.license, r.origin) for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: tuple(want) for path, (_, *want) in files.items()}


@pytest.mark.parametrize("module,column", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_learn_from_labels(spark, tmp_path, module, column):
    """Made-up texts; label 1 marks those that contain a certain word."""
    texts = [prose(60, i) + (" zzyzx QQQQ%% " if i % 2 else "") + prose(20, i + 900) for i in range(400)]
    spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", None, "own") for i, t in enumerate([*texts, None, ""])], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)] + [(0, None)], f"doc_id long, {column} int").write.parquet(f"{tmp_path}/labels.parquet")
    job = quality.score_quality if module is quality else toxicity.score_toxicity
    rows = job(spark, str(tmp_path)).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) >= 0.95 * len(held_out)


def test_toxicity_learns_from_every_labelled_document(spark):
    """Made-up texts; label 1 marks those with one of 40 words, far more than the documents that a model starts from can show."""
    ship_package(spark)
    signs = [f"zz{chr(97 + i % 26)}{chr(97 + i // 26)}qx" for i in range(40)]
    texts = [f"{prose(30, i)} {signs[i // 2 % 40] if i % 2 else ''} {prose(10, i + 900)}" for i in range(960)]
    docs = spark.createDataFrame([(i, t, "en", "s", None, "own") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(960)], "doc_id long, toxic int")
    model, _ = toxicity.train_toxicity_model(docs, labels, rows=20)
    scores = toxicity.toxicity_scores(docs, model).collect()
    assert sum((r.score >= toxicity.FLAGGED) == (r.doc_id % 2 == 1) for r in scores) >= 0.95 * len(scores)
