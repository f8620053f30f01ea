"""Benchmark decontamination: test items that occur in documents with a few edits.

Pigeonhole: split an item into one piece more than the edits it may have, and any
occurrence keeps at least one piece unchanged. One automaton finds all pieces in a pass
over the text; around each hit, Myers' bit-parallel algorithm finds the item's smallest
edit distance. Documents never move for this: the test items go to them, in blocks of
bounded size, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import body

EDIT_RATE = 0.07
EDITED_FROM = 40  # shorter items must occur as they are, between other words
SHORTEST = 8
BLOCK_CHARACTERS = 4_000_000


def plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(start, piece) of edits + 1 pieces of nearly equal length."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def edit_distance_within(item: str, window: str, most: int) -> tuple[int, int] | None:
    """(distance, end) of the item's best match that ends anywhere in the window, if at most `most` edits.

    Myers: the column of the edit table is held as two bit vectors of +1 and -1 steps.
    """
    length = len(item)
    matches: dict[str, int] = {}
    for i, letter in enumerate(item):
        matches[letter] = matches.get(letter, 0) | 1 << i
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, score = full, 0, length
    best, end = most + 1, 0
    for at, letter in enumerate(window):
        equal = matches.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises = down | ~(diagonal | up) & full
        falls = up & diagonal
        if rises & last:
            score += 1
        elif falls & last:
            score -= 1
        rises, falls = rises << 1, falls << 1
        vertical = equal | down
        up = (falls | ~(vertical | rises)) & full
        down = rises & vertical & full
        if score < best:
            best, end = score, at + 1
    return (best, end) if best <= most else None


def inside_word(text: str, at: int) -> bool:
    """Whether the place before text[at] is inside a word. Scripts without spaces have word ends everywhere."""
    around = text[at - 1:at + 1] if at else ""
    return len(around) == 2 and all(c.isalnum() and c < "\u2e80" for c in around)


class ItemFinder:
    """Finds approximate occurrences of a block of test items in plain texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        texts: dict[str, list[int]] = {}
        for item_id, text in items:
            texts.setdefault(plain(text), []).append(item_id)
        self.items = [(text, int(len(text) * edit_rate) if len(text) >= EDITED_FROM else 0, ids) for text, ids in texts.items()]
        found_in: dict[str, list[tuple[int, int]]] = {}
        for n, (text, edits, _) in enumerate(self.items):
            for start, piece in pieces(text, edits):
                found_in.setdefault(piece, []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found_in.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str) -> list[dict]:
        """Each item's closest occurrence: item_id, length, distance and where it ends in the plain text."""
        text = plain(text)
        best: dict[int, tuple[int, int]] = {}
        tried = set()
        for last, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                item, edits, _ = self.items[n]
                begin = last + 1 - size - offset
                if len(item) < EDITED_FROM and (inside_word(text, begin) or inside_word(text, last + 1)):
                    continue
                # windows overlap by the edits allowed, so hits of one occurrence share a verification
                place = (n, begin // (edits + 1))
                if place in tried or best.get(n, (1, 0))[0] == 0:
                    continue
                tried.add(place)
                start = max(0, place[1] * (edits + 1) - edits)
                match = edit_distance_within(item, text[start:start + len(item) + 3 * edits + 1], edits)
                if match and match[0] < best.get(n, (edits + 1, 0))[0]:
                    best[n] = (match[0], start + match[1])
        return [{"item_id": i, "distance": d, "end": e, "length": len(self.items[n][0])}
                for n, (d, e) in sorted(best.items()) for i in self.items[n][2]]


def item_blocks(benchmark: DataFrame, shortest: int = SHORTEST, block_characters: int = BLOCK_CHARACTERS) -> Iterator[list]:
    """The test items as (item_id, text) lists of about `block_characters` each.

    Items under `shortest` characters are left out: they are single words, which any text contains. Null texts are among them.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(
        (F.length("text") >= shortest) & (F.length(F.trim("text")) > 0))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_characters)
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [tuple(row) for row in chosen.collect()]
        yield [(i, t) for i, t in rows if len(plain(t)) >= shortest]


def found_items(items: list[tuple[int, str]], edit_rate: float = EDIT_RATE) -> Column:
    """The items that occur in the text column, as an array of structs."""
    @F.pandas_udf("array<struct<item_id: long, distance: int, end: int, length: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items, edit_rate)
        for texts in batches:
            yield texts.map(finder.search)
    return search(body())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, **options) -> DataFrame:
    """(doc_id, item_id, distance, end, length) for every document that contains a test item.

    An item may differ by one edit in 1 / `edit_rate` characters, after lower-casing and
    with single spaces; one under EDITED_FROM characters must occur unchanged, as whole words,
    and its `length` lets callers decide what that means. Each pair has its closest occurrence;
    `end` counts characters of that plain text. Items with equal texts are all reported. Repeated
    documents give repeated rows; null and empty texts contain nothing; an empty table on either
    side gives an empty result.
    """
    found = docs.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(0).alias("distance"),
                        F.lit(0).alias("end"), F.lit(0).alias("length")).limit(0)
    for items in item_blocks(benchmark, **options):
        if items:
            found = found.union(docs.select("doc_id", F.inline(found_items(items, edit_rate))))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, **options) -> DataFrame:
    """The rows of `docs` that contain no test item, with all their columns."""
    for items in item_blocks(benchmark, **options):
        if items:
            docs = docs.filter(F.size(found_items(items, edit_rate)) == 0)
    return docs
