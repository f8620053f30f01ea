"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a forest of min-hash tries. A text has one path of hash values
per tree, and texts are matched on a prefix of it: the longest at which the forest
still finds a pair at the threshold with the target recall. Equal texts enter once.
The members of a matched prefix are then compared exactly, in blocks of bounded size,
so that a group of thousands of copies becomes many tasks. A comparison returns each
text's number of links and a tree of links that connects the same texts, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.components import connected_components
from fleetgrid.llm.staging import staged, unused_name
from fleetgrid.llm.word_hashes import mixed, shingle_hashes, slices, word_hashes

TREES = 16
RECALL = 0.99
BLOCK = 256
COLUMNS = 4096


def prefix_length(threshold: float, trees: int = TREES, recall: float = RECALL, longest: int = 12) -> int:
    """Shorten the matched prefix until a pair at the threshold shares it in some tree with the wanted probability."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def trie_prefixes(shingles: np.ndarray, runs: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each text with shingles, one 64-bit key per tree for the first `length` min-hashes of its path."""
    starts = (np.cumsum(runs) - runs)[runs > 0]
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(7).integers(0, 1 << 32, (trees * length, 2), np.uint32)
    keys = np.zeros((len(starts), trees), np.uint64)
    for tree in range(trees):
        path = np.full(len(starts), tree, np.uint64)
        for flip, factor in seeds[tree * length:(tree + 1) * length]:
            value = (low ^ flip) * (factor | np.uint32(1))
            value ^= value >> np.uint32(15)
            path = mixed(path + np.minimum.reduceat(value * np.uint32(0x2C1B3C6D), starts).astype(np.uint64))
        keys[:, tree] = path
    return keys.view(np.int64)


def _signed(words: int, trees: int, length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                texts = batch["text"][start:stop]
                hashes, counts = word_hashes(texts)
                ends = np.cumsum(counts)
                same = [hashlib.blake2b(hashes[e - n:e].tobytes(), digest_size=16).digest()
                        for e, n in zip(ends, counts)]
                shingles, runs = shingle_hashes(texts, words)
                keys = [None] * len(texts)
                if len(shingles):
                    for i, row in zip(np.flatnonzero(runs), trie_prefixes(shingles, runs, trees, length)):
                        keys[i] = row
                yield pa.record_batch([batch["doc_id"][start:stop], pa.array(same, pa.binary()),
                                       pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "same", "keys"])
    return sign


def comparisons(own: int, blocks: int) -> Iterator[tuple[int, int]]:
    """(pair, side) of every comparison that a member of block `own` takes part in.

    Side 0 is the comparison of the block with itself; else 1 is the lower block and 2 the higher.
    """
    for other in range(blocks):
        side = 0 if own == other else 1 if own < other else 2
        yield min(own, other) * blocks + max(own, other), side


def _shipped(words: int):
    """One row for each comparison that a text takes part in, with its distinct shingles."""
    names = ["key", "pair", "side", "doc_id", "keys", "shingles"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                shingles, runs = shingle_hashes(batch["text"][start:stop], words)
                rows = batch.slice(start, stop - start).select(["doc_id", "groups"]).to_pylist()
                out = []
                for row, end, n in zip(rows, np.cumsum(runs), runs):
                    data = np.unique(shingles[end - n:end]).tobytes()
                    keys = [g["key"] for g in row["groups"]]
                    out += [(g["key"], pair, side, row["doc_id"], keys, data)
                            for g in row["groups"] for pair, side in comparisons(g["block"], g["blocks"])]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    return ship


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from matrix products over slices of the shared shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        total += part @ part.T
    return total


def linked_pairs(key: int, side: np.ndarray, keys: list[list[int]], sets: list[np.ndarray],
                 threshold: float) -> np.ndarray:
    """Which members of one comparison are linked, leaving out pairs that meet under a smaller key too."""
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = shared_counts(sets)
    linked = shared / (sizes[:, None] + sizes[None, :] - shared) >= threshold
    np.fill_diagonal(linked, False)
    linked &= (side[:, None] == 0) | (side[:, None] != side[None, :])
    members: dict[int, list[int]] = {}
    for i, own in enumerate(keys):
        for k in own:
            if k < key:
                members.setdefault(k, []).append(i)
    for met in members.values():
        if len(met) > 1:
            linked[np.ix_(met, met)] = False
    return linked


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the same members as all links do."""
    unseen = linked.any(axis=1)
    while unseen.any():
        root = int(np.argmax(unseen))
        unseen[root] = False
        frontier = [root]
        while frontier:
            at = frontier.pop()
            found = np.flatnonzero(linked[at] & unseen)
            unseen[found] = False
            frontier += found.tolist()
            yield from ((at, int(f)) for f in found)


def _compared(threshold: float):
    """Compare the texts of each (key, pair), which arrive together and in order."""
    def close(group: tuple[int, int], rows: list[dict]) -> pa.RecordBatch:
        linked = linked_pairs(group[0], np.array([r["side"] for r in rows]), [r["keys"] for r in rows],
                              [np.frombuffer(r["shingles"], np.uint64) for r in rows], threshold)
        ids = np.array([r["doc_id"] for r in rows])
        counts = linked.sum(axis=1)
        tree = list(spanning_links(linked))
        found = np.flatnonzero(counts)
        a, b = np.array(tree, np.int64).reshape(-1, 2).T
        columns = (ids[np.concatenate((found, a))], ids[np.concatenate((found, b))],
                   np.concatenate((counts[found], np.zeros(len(tree), np.int64))))
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["a", "b", "links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["key"], row["pair"]) != group:
                    if len(rows) > 1:
                        yield close(group, rows)
                    group, rows = (row["key"], row["pair"]), []
                if not rows or rows[-1]["doc_id"] != row["doc_id"]:
                    rows.append(row)
        if len(rows) > 1:
            yield close(group, rows)
    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, trees: int = TREES,
                    recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """(doc_id, class_id, n_links) for every row: its class of near duplicates and how many other texts it is linked to.

    Words are lower-cased and separated by white space. class_id is the smallest doc_id
    that links reach. Equal word sequences are one text: they share class and links, and
    links between them are not counted. Texts shorter than a shingle compare by all their
    words; null, empty and blank texts are one class. Rows that repeat a doc_id give one
    row each, and are compared by one of their texts. An empty table gives an empty result.
    """
    length = prefix_length(threshold, trees, recall)
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = staged(plain.mapInArrow(_signed(words, trees, length), "doc_id long, same binary, keys array<long>"), "signed")

    texts = staged(signed.groupBy("same").agg(F.min("doc_id").alias("text_id"), F.first("keys").alias("keys")), "texts")
    paths = staged(texts.select("text_id", F.explode("keys").alias("key")), "paths")
    # a prefix that matches the very texts of another prefix adds nothing
    prefixes = (
        paths.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("members"))
        .filter("size > 1")
        .groupBy("size", "members").agg(F.min("key").alias("key"))
        .select(F.col("key").alias("prefix"), F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    )
    prefixes = staged(prefixes, "prefixes")
    own_block = F.pmod(F.xxhash64("text_id", "key"), F.col("blocks")).cast("int")
    groups = (
        paths.join(prefixes.hint("merge"), F.col("key") == F.col("prefix"))
        .groupBy("text_id").agg(F.collect_list(F.struct("key", "blocks", own_block.alias("block"))).alias("groups"))
    )
    shipped = (
        plain.join(groups.hint("merge"), F.col("doc_id") == F.col("text_id"))
        .select("doc_id", "text", "groups")
        .mapInArrow(_shipped(words), "key long, pair long, side int, doc_id long, keys array<long>, shingles binary")
    )
    links = staged(shipped.repartition("key", "pair").sortWithinPartitions("key", "pair", "doc_id")
                   .mapInArrow(_compared(threshold), "a long, b long, links long"), "similar")

    degree = links.groupBy("a").agg(F.sum("links").alias("n_links"))
    classes = connected_components(links).join(degree.hint("merge"), F.col("node") == F.col("a"))
    found = texts.select("same", "text_id").join(classes.hint("merge"), F.col("text_id") == F.col("node"), "left") \
        .select(F.col("same").alias("text"), F.coalesce("component", "text_id").alias("class_id"),
                F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    return signed.join(staged(found, "classes").hint("merge"), F.col("same") == F.col("text")) \
        .select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """`docs` with one document of each class: the one with the smallest doc_id, without a doc_id only if none has one.

    Rows are numbered first, so different texts may share a doc_id or have none.
    """
    row = unused_name(docs, "row")
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    classes = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), **options)
    ids = numbered.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    kept = (
        classes.join(ids.hint("merge"), F.col("doc_id") == F.col("row"))
        .groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"))
        .select(F.col("first.row").alias(row))
    )
    return numbered.join(kept.hint("merge"), row, "left_semi").drop(row)
