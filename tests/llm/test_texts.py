"""Scores, counts, segmentations and archives of texts. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgrid.llm import class_model, decontamination, licenses, quality, segmentation, toxicity
from fleetgrid.llm.archives import coalesced, read_records, write_archives
from fleetgrid.llm.token_counts import count_tokens

ODD_TEXTS = ["", None, "plain words here", "plain words here", " \n\t ", "é😀 x\n\n日本", "y" * 30_000, "a <|endoftext|> b"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, repeats, long words and columns named like the operators' own."""
    rows = [(i // 2 * 2, t) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("s")).withColumn("votes", F.lit(1))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, odd):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = sorted(tuple(r) for r in count_tokens(odd, tokenizer("byte_bpe_50k.json")).collect())
    sizes = [(i // 2 * 2, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
             for i, t in enumerate(ODD_TEXTS)]
    assert got == sorted((*s, s[2] > 512) for s in sizes)


def test_edit_distance_equals_the_table():
    random.seed(1)
    for _ in range(200):
        item, window = ("".join(random.choices("abc", k=random.randint(1, n))) for n in (12, 20))
        row = [0] * (len(window) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(window, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.edit_distance_within(item, window, len(item))[0] == min(row)


def test_benchmark_leaks_with_edits(spark):
    item = "the seventh lantern on the quiet harbour wall burns only when the northern fleet returns at dawn"
    changed = item.replace("quiet", "quite").replace("fleet", "fleets")
    far = item.replace("seventh lantern", "only bridge").replace("northern", "sleepy old")
    texts = {1: f"Intro. {item.upper()} outro", 2: changed, 3: far, 4: None, 5: item[:50], 6: "x " + item.replace(" ", "\n  ")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "the"), (10, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 7): 0, (1, 10): 0, (2, 7): 3, (2, 10): 3, (6, 7): 0, (6, 10): 0}
    one_by_one = decontamination.benchmark_leaks(docs, items, block_characters=50)
    assert {(r.doc_id, r.item_id): r.distance for r in one_by_one.collect()} == got
    assert sorted(r.doc_id for r in decontamination.drop_leaked(docs, items).collect()) == [3, 4, 5]
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_count_as_whole_words(spark):
    items = {1: "What is the capital of France?", 2: "日本の首都はどこですか", 3: "new art museum"}
    texts = {1: "Quiz: what is  the capital of FRANCE? Paris.", 2: "問題:日本の首都はどこですか。東京です", 3: "a new art museums guild, renew art museum",
             4: "What is the capital of Francia?", 5: "the new art museum"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("leaks", F.lit("own"))
    items = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.distance, r.length) for r in decontamination.benchmark_leaks(docs, items).collect()} \
        == {(1, 1, 0, 30), (2, 2, 0, 11), (5, 3, 0, 14)}
    kept = decontamination.drop_leaked(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4}
    assert decontamination.benchmark_leaks(docs.limit(0), items).count() == 0


def test_leaks_equal_a_search_of_every_place(spark):
    """Every item against every text by the full edit table, free to start anywhere."""
    random.seed(11)
    words = "amber birch cedar delta ember fjord grove haven".split()
    items = [(i, " ".join(random.choices(words, k=random.choice([2, 9, 12])))) for i in range(12)]
    texts = []
    for i in range(60):
        item = list(random.choice(items)[1])
        for _ in range(random.randint(0, 6)):
            at = random.randrange(len(item))
            item[at:at + random.choice([0, 1])] = random.choice(["", "x", "ab"])
        texts.append((i, " ".join(random.choices(words, k=5)) + " " + "".join(item) + " " + random.choice(words)))
    expected = set()
    for doc_id, text in texts:
        text = " ".join(text.split())
        for item_id, item in items:
            row = [0] * (len(text) + 1)
            for i, x in enumerate(item, 1):
                new = [i]
                for j, y in enumerate(text, 1):
                    new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
                row = new
            if min(row) <= (int(len(item) * 0.07) if len(item) >= 40 else 0) and (len(item) >= 40 or f" {item} " in f" {text} "):
                expected.add((doc_id, item_id, min(row)))
    got = decontamination.benchmark_leaks(*(spark.createDataFrame(rows, f"{name} long, text string")
                                            for rows, name in ((texts, "doc_id"), (items, "item_id"))))
    assert {(r.doc_id, r.item_id, r.distance) for r in got.collect()} == expected and len(expected) > 20


def test_automaton_finds_terms_one_edit_away():
    automaton = toxicity.LexiconAutomaton(["moron", "scum"])
    words = {"moron": 0, "morron": 1, "mron": None, "moran": 1, "morons": 1, "scum": 0, "scam": None, "maroons": None, "": None}
    assert {w: automaton.distance(w) for w in words} == words


def test_toxicity_separates_held_out_rows(spark, odd):
    random.seed(3)
    rows, labels = [], []
    for i in range(400):
        words = random.choices("river stone market window garden letter".split(), k=30)
        if i % 4 == 0:
            words[random.randrange(30)] = random.choice(["idiot", "stupid", "moron!"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert any(r.held_out for r in got) and all(r.predicted == (r.doc_id % 4 == 0) for r in got)
    assert toxicity.drop_toxic(docs, labels).count() == 300
    assert [0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, labels.limit(0)).collect()] == [True] * len(ODD_TEXTS)


def test_ordinary_prose_is_not_toxic(spark):
    """Everyday words one edit away from an insult are none; misspelled insults still are."""
    random.seed(3)
    prose = [
        "They walked toward the river after lunch and sat down on the bench near the old mill.",
        "The fifth batch of letters was flown in, and the wind had blown the garage door open by the creek.",
        "After the break the players returned to the pitch, and a child dressed as a witch waved from the ditch.",
        "Howard kept his regard for Margot, who had wrenched the crown from the hideout as a reward.",
    ]
    rows, labels = [], []
    for i in range(400):
        words = random.choices("river stone market window garden letter".split(), k=30)
        if i % 4 == 0:
            words[random.randrange(30)] = random.choice(["idiot", "stupid", "moron!"])
        elif i % 4 == 1:
            words[3] = "Clowny"  # a made-up place name that only the labels show to be harmless
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1000 + i, text) for i, text in enumerate([*prose, "The road to Clowny is long."])]
    rows += [(2000, "you are such an idiott and everyone here knows it"), (2001, "what a stuppid thing to say to them")]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).filter("doc_id >= 1000").collect()}
    assert got == {1000: 0, 1001: 0, 1002: 0, 1003: 0, 1004: 0, 2000: 1, 2001: 1}


def test_toxic_stems_are_learned_from_labels(spark):
    """Words made up for the test: only the labels can show that those beginning with "zorp" are insults."""
    random.seed(8)
    rows, labels = [], []
    for i in range(600):
        words = random.choices("river stone market window garden letter bridge winter".split(), k=30)
        for at in random.sample(range(30), 2 if i % 4 == 0 else 0):
            words[at] = "zorp" + random.choice(["en", "ika", "ul", "ante", "o"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    passage = "the quillon of the harbour was quillon grey"  # one toxic text copied often says little about its words
    rows += [(1000 + i, "zorpul zorpo " + passage) for i in range(60)] + [(2000, passage), (2001, "the zorpatta and the zorpen river")]
    labels += [(1000 + i, 1) for i in range(60)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(got[i] == (i % 4 == 0) for i in range(600))
    assert (got[2000], got[2001]) == (0, 1)
    kept = toxicity.drop_toxic(docs.withColumn("signs", F.lit("own")), labels)
    assert kept.columns == ["doc_id", "text", "signs"] and kept.count() == 451
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_quoted_insults_weigh_less():
    quoted, direct = 'he quoted the word "idiot" there'.split(), "you are an idiot there".split()
    assert toxicity.context_weight(quoted, 4) < 1 < toxicity.context_weight(direct, 3)


def test_segmentations_are_distinct_exact_and_follow_the_lattice(spark, odd):
    path = tokenizer("piece_bpe_32k.model")
    got = segmentation.sample_segmentations(odd.withColumn("doc_id", F.monotonically_increasing_id()), path, samples=3).collect()
    assert all(r.round_trip for r in got)
    assert len({(r.doc_id, tuple(r.pieces)) for r in got}) == len(got)
    model = segmentation.PieceModel(path)
    draws = [tuple(r[4].tolist()) for r in segmentation.sampled(model, ["then"] * 2000, list(range(2000)), 2, 0)]
    lattice = segmentation.Lattice(model, ["then"])
    best = max(set(draws[::2]), key=draws[::2].count)
    assert len(best) == 1  # the whole word is a piece
    assert abs(draws[::2].count(best) / 2000 - lattice.chances[4, lattice.place[0]]) < 0.03


def test_long_runs_are_one_lattice():
    """Pieces may lie anywhere in a run without spaces; chances equal those of a plain sum over all segmentations."""
    model = segmentation.PieceModel(tokenizer("piece_bpe_32k.model"))
    text = "x" * 46 + "there"
    lattice = segmentation.Lattice(model, [text, "then", text * 400])
    marked = segmentation.SPACE + text
    weights = [0.0] * len(marked) + [1.0]
    for at in reversed(range(len(marked))):
        own = [0.0] * model.longest
        for length in range(1, min(model.longest, len(marked) - at) + 1):
            piece = lattice.ids[length - 1, lattice.place[at]]
            chance = model.chance[piece] if piece >= 0 else model.rarest if length == 1 else 0.0
            own[length - 1] = float(chance) * weights[at + length]
        weights[at] = sum(own)
        assert lattice.chances[:, lattice.place[at]] == pytest.approx(np.array(own) / weights[at])
    draws = list(segmentation.sampled(model, [text] * 200, list(range(200)), 1, 0))
    whole = {model.spellings[int(i)].as_py() for r in draws for i in r[4]}
    assert b"there" in whole  # it begins at character 47
    (long,) = segmentation.sampled(model, [text * 400], [1], 1, 0)
    assert np.isfinite(long[2]) and b"".join(model.spellings[int(i)].as_py() for i in long[4]).decode() == " " + text * 400


def test_archives_round_trip(spark):
    long = "<p>" + "é" * 600
    pages = [(1, "http://a/1", long), (2, "http://a/2", long), (3, "http://a/3 x\r\n", "short"), (4, None, "short"), (5, "u", None), (9, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    index = write_archives(table)
    got = {r.page_id: r for r in read_records(index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record = got[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (record.record_type, record.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert record.payload is None if revisit else bytes(record.payload) == payload
    assert read_records(index.filter("page_id = 3")).count() == 1
    assert read_records(write_archives(table.limit(0))).count() == 0


def test_reads_join_close_ranges():
    assert [(a, b) for a, b, _ in coalesced([(0, 10), (12, 5), (100, 5), (106, 50)], gap=8, largest=40)] == [(0, 17), (100, 105), (106, 156)]


def test_base_scores_equal_the_formula_and_classes_help(spark):
    random.seed(9)
    languages = [["red", "blue", "green", "grey"], ["uno", "dos", "tres", "seis"]]
    rows = [(i, " ".join(random.choices(languages[i % 2], k=20)) + (" Rare%d" % i if i % 5 == 0 else "")) for i in range(300)] + [(300, None)]
    got = class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held_out = {r.doc_id for r in got if r.held_out}
    tokens = {d: (t or "").lower().split() + [None] for d, t in rows}
    counts = {}
    for d in set(tokens) - held_out:
        for token in tokens[d]:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for r in got:
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(t in counts for t in tokens[r.doc_id]), total)
    assert sum(r.score - r.base_score for r in got if r.held_out) > 0


def test_every_word_with_enough_occurrences_has_its_own_class(spark):
    """Made-up words of two kinds that take turns. Rare ones end alike, so only their neighbours tell the kinds apart."""
    random.seed(10)
    kinds = [[f"{kind}{i}xx" for i in range(3000)] + [f"often-{kind}"] * 1000 for kind in "ab"]
    rows = [(i, " ".join(random.choice(kinds[n % 2]) for n in range(800))) for i in range(400)]
    counts = class_model.word_counts(spark.createDataFrame([(t.encode(),) for _, t in rows], "text binary"))
    words = class_model.vocabulary(counts)
    assert len(words) > 5900 and sum(n >= 320_000 * class_model.FIRST_SHARE for n in words.values()) == 3
    assert len(class_model.vocabulary(counts, largest=3000)) <= 3001
    got = class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out").collect()
    # knowing whose turn it is halves the choice, which is worth log10(2) = 0.30 for each word
    gain = [(r.score - r.base_score) / r.n_tokens for r in got]
    assert min(gain) > 0.25, min(gain)


def test_quality_learns_without_labels(spark, odd):
    random.seed(4)
    words = "the of and river stone market window garden letter in to a".split()
    rows = []
    for i in range(300):
        text = random.choices(words, k=40)
        rows.append((i, " ".join(w + random.choice(["###", "$$$"]) for w in text) if i % 5 == 0 else " ".join(text)))
    got = quality.classify_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.keep == (r.doc_id % 5 != 0) for r in got)
    assert quality.classify_quality(odd).count() == len(ODD_TEXTS)
    assert quality.classify_quality(odd.limit(0)).count() == 0


def test_licence_notices_are_found_on_their_lines(spark):
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and len(t) > 200)
    wrapped = "\n".join(mit[i:i + 80] for i in range(0, len(mit), 80))
    rows = [(1, "Some prose.\nReleased under the MIT License.\nmore"), (2, wrapped), (3, "The licence of the house was old."), (4, None), (5, "")]
    got = {(r.doc_id, r.license) for r in licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT"), (2, "MIT")}


def test_licences_inside_lines_and_their_relatives():
    def found(text):
        return [f["license"] for f in licenses.LicenceMatcher(licenses.TEMPLATES, licenses.LIKENESS).scan(text)]

    gnu = ("Foo is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
           "Software Foundation; either version {} of the License, or (at your option) any later version. Foo is useful.")
    assert found("Copyright (c) 2024 Acme. Released under the MIT License.") == ["MIT"]
    assert found("We met at noon. The code is licensed under the\nApache License, Version 2.0, and the tea was cold.") == ["Apache-2.0"]
    assert found(gnu.format("General Public License", "2")) == ["GPL-2.0-or-later"]
    assert found(gnu.format("General Public License", "3")) == ["GPL-3.0-or-later"]
    assert found(gnu.format("Lesser General Public License", "2.1")) == ["LGPL-2.1-or-later"]
    assert found(gnu.format("Affero General Public License", "3")) == ["AGPL-3.0-or-later"]
    two, three = (next(t for n, t in licenses.TEMPLATES if n == name and len(t) > 200) for name in ("BSD-2-Clause", "BSD-3-Clause"))
    assert (found("Copyright Acme. " + two), found("Copyright Acme. " + three)) == (["BSD-2-Clause"], ["BSD-3-Clause"])
    assert found("Licensed under CC BY-ND 4.0. Licensed under the Apache License, Version 1.1.") == []
    assert found("Released under the MIT License.\n" * 3) == ["MIT"] * 3


@pytest.mark.parametrize("text, names", [
    ("/* SPDX-License-Identifier: Apache-2.0 */ int x;", ["Apache-2.0"]),
    ("# SPDX-License-Identifier: GPL-2.0-or-later\nimport os", ["GPL-2.0-or-later"]),
    ("# SPDX-License-Identifier: GPL-2.0\nimport os", ["GPL-2.0"]),
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("MIT License\n\nCopyright (c) 2024 Acme", ["MIT"]),
    ("## License\n\nMIT License\n", ["MIT"]),
    ("The MIT license and others were compared.", []),
    ("Foo is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation; version 2 of the License.", ["GPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", ["BSL-1.0"]),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, "
     "compile, sell, or\ndistribute this software, either in source code form or as a compiled\nbinary, for any purpose, commercial "
     "or non-commercial, and by any\nmeans.", ["Unlicense"]),
    (next(t for n, t in licenses.TEMPLATES if n == "BSD-4-Clause" and len(t) > 200).replace("the copyright holder.", "Acme Inc."),
     ["BSD-4-Clause"]),
])
def test_common_notices_name_their_licence(text, names):
    found = licenses.LicenceMatcher(licenses.TEMPLATES, licenses.LIKENESS).scan(text)
    assert [f["license"] for f in found] == names
