"""Exact duplicates: equal texts apart from white space, found with SQL functions only.

Rows are grouped by a 128-bit digest of the text and, within a digest, by the text
itself, so two texts that share a digest stay apart. Map tasks combine copies before
the shuffle: a group that holds a third of all rows sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import body, staged, unused_name

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def text_groups(docs: DataFrame, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The rows with the digests of their texts, and each different text with the doc_id and length of the row that stays."""
    rows = (
        docs.select("doc_id", F.length(body()).alias("n_chars"), without_white_space(body()).alias("packed"))
        .withColumn("digest", digest(F.col("packed")))
        .withColumn("sha", F.sha2("packed", 256))
    )
    texts = rows.groupBy("digest", "packed", "n_chars").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    # from here on the second digest tells apart the texts that the grouping found to differ
    groups = (
        texts.select(F.col("digest").alias("group_digest"), F.sha2("packed", 256).alias("group_sha"),
                     "n_chars", "first_id", "n")
        .groupBy("group_digest", "group_sha")
        # ~first_id falls as first_id rises and, unlike -first_id, never overflows
        .agg(F.max(F.struct("n_chars", F.bitwise_not("first_id").alias("order"))).alias("best"),
             F.sum("n").alias("group_size"))
        .withColumn("keep_id", F.bitwise_not("best.order")).withColumn("keep_chars", F.col("best.n_chars")).drop("best")
    )
    return rows, staged(groups, "exact-groups")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every row of `docs` with the row that stands for its text.

    Of equal texts the one with the most code points, white space included, stays;
    then the smallest doc_id. Returns doc_id, keep_id, group_size, kept, text_sha256.
    Null texts are empty texts and form one group. Rows that repeat a doc_id with its
    text all count in group_size and are all kept or all dropped. A null doc_id stays
    only if its group has no other. An empty table gives an empty result.
    """
    rows, groups = text_groups(docs, digest)
    same_text = (F.col("digest") == F.col("group_digest")) & (F.col("sha") == F.col("group_sha"))
    return rows.select("doc_id", "digest", "sha").join(groups.hint("merge"), same_text).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each distinct text, repeated rows of a doc_id included.

    Rows are told apart by doc_id and text together: different texts may share a doc_id or have none.
    """
    def key(sha: Column, n_chars: Column, doc_id: Column) -> Column:
        return F.concat_ws(":", sha, n_chars.cast("string"), doc_id.cast("string"))  # leaves out a null doc_id

    row = unused_name(docs, "row")
    _, groups = text_groups(docs, F.md5)
    kept = groups.select(key(F.col("group_sha"), F.col("keep_chars"), F.col("keep_id")).alias(row))
    own = key(F.sha2(without_white_space(body()), 256), F.length(body()), F.col("doc_id"))
    return docs.withColumn(row, own).join(kept.hint("merge"), row, "left_semi").dropDuplicates([row]).drop(row)
