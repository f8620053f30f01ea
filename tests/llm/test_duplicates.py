"""Exact and near duplicates against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from fleetgrid.llm.components import connected_components
from fleetgrid.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from fleetgrid.llm.near_duplicates import drop_near_duplicates, near_duplicates, prefix_length

ODD = [(1, "a b"), (2, "ab"), (3, "a  b "), (4, None), (5, ""), (6, " \t\n\x0b\f\r"), (7, "a b"), (8, "ab"), (8, "ab"), (9, "x" * 200_000)]


def documents(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumn("digest", F.lit(1)).withColumn("keep_id", F.lit("x")).withColumn("key", F.lit(2.0))


def expected_groups(rows):
    packed = {}
    for doc_id, text in rows:
        key = (text or "").translate(dict.fromkeys((9, 10, 11, 12, 13, 32)))
        packed.setdefault(key, []).append((-len(text or ""), doc_id))
    return sorted((d, min(group)[1], len(group), d == min(group)[1], hashlib.sha256(key.encode()).hexdigest())
                  for key, group in packed.items() for _, d in group)


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.substring(text, 1, 0)], ids=["md5", "all texts collide"])
def test_exact_duplicates_equal_brute_force(spark, digest):
    got = exact_duplicates(documents(spark, ODD), digest).collect()
    assert sorted(map(tuple, got)) == expected_groups(ODD)


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    docs = documents(spark, ODD)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 7, 9]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_reused_and_missing_ids_lose_no_text(spark, drop):
    rows = [(1, "red stone"), (1, "blue river"), (None, "green hill"), (None, "grey sea"), (2, "old mill"), (None, "old  mill"),
            (3, "grey sea"), (1, "red stone")]
    kept = [" ".join(r.text.split()) for r in drop(documents(spark, rows)).collect()]
    assert sorted(kept) == ["blue river", "green hill", "grey sea", "old mill", "red stone"]


def similar_texts():
    random.seed(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for copy in range(40):
        words = list(base)
        for _ in range(copy % 6):
            words[random.randrange(120)] = f"n{random.random()}"
        texts.append(" ".join(words))
    texts += [" ".join(random.choices(base, k=60)) for _ in range(20)] + ["one two", "One  two", "", None, "one two three"]
    return list(enumerate(texts))


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [256, 7])
def test_near_duplicates_equal_brute_force(spark, block):
    rows = similar_texts()
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(spark, rows), block=block).collect()}
    distinct = {}
    for doc_id, text in rows:
        distinct.setdefault(tuple((text or "").lower().split()), doc_id)
    sets = {d: shingles(dict(rows)[d]) for d in distinct.values()}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
              and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    label = {d: d for d in sets}
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    for doc_id, text in rows:
        text_id = distinct[tuple((text or "").lower().split())]
        assert got[doc_id] == (label[text_id], sum(text_id in pair for pair in linked))


def test_drop_near_duplicates_and_empty_table(spark):
    docs = documents(spark, similar_texts())
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == near_duplicates(docs).select("class_id").distinct().count()
    assert near_duplicates(docs.limit(0)).count() == 0
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_matched_prefix_reaches_the_recall():
    length = prefix_length(0.8, 16, 0.99)
    assert 1 - (1 - 0.8**length) ** 16 >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** 16


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 130)}
