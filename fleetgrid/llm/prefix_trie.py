"""The trie of all conversation beginnings, with totals over every subtree.

A node is a distinct sequence of first turns. It is known by a 128-bit signature, so that no
text moves between tasks. Subtree totals come in bands of a fixed height: a node adds its
values only to its ancestors in its own band, and the nodes at band edges, taken as a trie
of their own, pass completed totals on. Deep conversations thus cost a few rounds more, and
no node is ever copied to more than `height` ancestors a round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgrid.llm.staging import staged

BAND = 8
TURNS_TOGETHER = 4096  # turns of one conversation that one task orders


def signature(*parts: Column) -> Column:
    """128 bits that tell apart rows that differ in `parts`."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second half"), *parts).alias("b"))


def xor_over(column: str, window: WindowSpec) -> Column:
    return F.struct(F.bit_xor(f"{column}.a").over(window).alias("a"), F.bit_xor(f"{column}.b").over(window).alias("b"))


def joined_signs(one: Column, other: Column) -> Column:
    return F.struct(one["a"].bitwiseXOR(other["a"]).alias("a"), one["b"].bitwiseXOR(other["b"]).alias("b"))


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """conv, depth, node, parent, size (code points of the last turn) and is_last for each turn of each conversation.

    Long conversations are ordered in pieces; each piece then adds what the pieces before it hold.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    piece = F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-1 << 62))
    rows = turns.select(F.struct("conv_id").alias("conv"), piece.alias("piece"), "turn", role.alias("role"),
                        F.length(text).alias("size"), signature(role, text).alias("sign"))
    inside = Window.partitionBy("conv", "piece").orderBy("turn", "role", "sign")
    numbered = rows.select("conv", "piece", "size", "sign", F.row_number().over(inside).alias("rank"),
                           F.lead(F.lit(True)).over(inside).isNull().alias("ends_piece"))
    pieces = Window.partitionBy("conv").orderBy("piece")
    earlier = pieces.rowsBetween(Window.unboundedPreceding, -1)
    places = (
        numbered.filter("ends_piece")
        .select("conv", "piece", F.sum("rank").over(earlier).alias("before"), F.lead(F.lit(True)).over(pieces).alias("goes_on"))
        .filter("before is not null or goes_on")
    )
    so_far = Window.partitionBy("conv", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        numbered.join(places, ["conv", "piece"], "left")
        .withColumn("depth", F.col("rank") + F.coalesce("before", F.lit(0)))
        .withColumn("sign", signature("depth", "sign"))
        .withColumn("node", xor_over("sign", so_far))
    )
    carried = placed.filter("ends_piece").select("conv", "piece", xor_over("node", earlier).alias("carry")).filter("carry.a is not null")
    node = F.when(F.col("carry").isNull(), F.col("node")).otherwise(joined_signs(F.col("node"), F.col("carry")))
    return (
        placed.join(carried, ["conv", "piece"], "left").withColumn("node", node)
        .select("conv", "depth", "node", joined_signs(F.col("node"), F.col("sign")).alias("parent"), "size",
                (F.col("ends_piece") & F.col("goes_on").isNull()).alias("is_last"))
    )


def band_paths(prefixes: DataFrame, height: int) -> DataFrame:
    """node and path for every node but the root: its ancestors from the edge of its band down to its parent."""
    band = F.floor(F.col("depth") / height)
    bands = F.when((F.col("depth") % height == 0) & (F.col("depth") > 0), F.array(band - 1, band)).otherwise(F.array(band))
    above = Window.partitionBy("conv", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return (
        prefixes.select("conv", "depth", "node", F.explode(bands).alias("band"))
        .select("node", F.collect_list("node").over(above).alias("path"))
        .filter(F.size("path") > 0).groupBy("node").agg(F.first("path").alias("path"))
    )


def subtree_totals(prefixes: DataFrame, values: DataFrame, names: list[str], deepest: int, height: int) -> DataFrame:
    """`values` (node, depth and the columns `names`) with every node's columns summed over its subtree.

    `prefixes` holds conv, depth and node of all conversations, depth 0 included.
    """
    if deepest == 0:
        return values
    own = staged(values.join(band_paths(prefixes, height), "node", "left"), "band-paths")
    edge = F.col("depth") % height == 0

    def summed(*parts: DataFrame) -> DataFrame:
        together = parts[0]
        for part in parts[1:]:
            together = together.unionByName(part)
        return together.groupBy("node").agg(F.max("depth").alias("depth"), *[F.sum(n).alias(n) for n in names])

    def to_ancestors(nodes: DataFrame) -> DataFrame:
        return nodes.select(F.explode("path").alias("node"), F.lit(None).cast("long").alias("depth"), *names)

    in_band = summed(values, to_ancestors(own.filter(~edge)))
    if deepest < height:
        return in_band
    in_band = staged(in_band, "band-totals")
    edges = subtree_totals(
        prefixes.filter(edge).withColumn("depth", (F.col("depth") / height).cast("long")),
        in_band.filter(edge).withColumn("depth", (F.col("depth") / height).cast("long")), names, deepest // height, height)
    edges = staged(edges.withColumn("depth", F.col("depth") * height), "band-edges")
    inner_path = F.slice("path", 2, height).alias("path")  # without the edge above, whose total is complete
    return summed(in_band.filter(~edge), edges, to_ancestors(edges.join(own.select("node", inner_path), "node")))


def ending_members(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: a digest of the ids of the conversations that end at the node, in order.

    The ids of a node pass through one task in order and are never held together.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv_id in zip(batch["a"], batch["b"], batch["conv_id"]):
                if node == (a, b):
                    digest.update(b"," + conv_id.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(conv_id.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "conv.conv_id") \
        .select("node.a", "node.b", F.coalesce(F.col("conv.conv_id").cast("string"), F.lit("")).alias("conv_id"))
    return ordered.mapInPandas(digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, turnless: DataFrame | None = None, height: int = BAND) -> DataFrame:
    """One row per node of the trie of all beginnings of conversations.

    `turns` holds conv_id, turn, role and text; `turnless` the conv_id of conversations without any turn.
    A conversation's turns follow each other by turn (null first), equal ones by role and then by a digest of
    the text. Null roles and texts are empty; rows without conv_id form one conversation. Columns: conv_id
    (smallest member), depth, parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes of the
    subtree), saved_tokens (code points that sharing saves in the subtree) and ends_sha256 (digest of the
    comma-joined ids of the conversations that end here). Without any conversation the result is empty.
    """
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))  # the signature of no turns
    prefixes = staged(conversation_prefixes(turns), "conversation-prefixes")
    starts = prefixes.filter("depth = 1").select("conv", F.lit(False).alias("is_last"))
    if turnless is not None:
        starts = starts.unionByName(turnless.select(F.struct("conv_id").alias("conv"), F.lit(True).alias("is_last")))
    prefixes = prefixes.unionByName(starts.select(
        "conv", F.lit(0).alias("depth"), root.alias("node"), F.when(F.lit(False), root).alias("parent"), F.lit(0).alias("size"), "is_last"))

    nodes = staged(
        prefixes.groupBy("node").agg(
            F.max("depth").alias("depth"), F.min("conv.conv_id").alias("conv_id"), F.max("parent").alias("parent"),
            F.count("*").alias("n_convs"), F.max("size").alias("size"), F.count_if("is_last").alias("n_ends")),
        "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    values = nodes.select("node", "depth", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = subtree_totals(prefixes.select("conv", "depth", "node"), values, ["n_leaves", "saved_tokens"], deepest, height)
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.select("node", "parent", "depth", "conv_id", "n_convs")
        .join(totals.drop("depth"), "node").join(children, "node", "left")
        .join(ending_members(prefixes.filter("is_last").select("node", "conv")), "node", "left")
        .join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
