"""Rearranges documents so that a model learns to fill in the middle.

A text is cut at two line ends into prefix, middle and suffix. The lines of a text form an
indexable skip list: every link of an express lane knows how many lines and how many code
points it passes, so going down the lanes leads to the start of any line in a few steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetgrid.llm.staging import body

SPAN = 16  # links of one lane that a link of the lane above passes
MARKERS = ("<P>", "<S>", "<M>")


class LineSkipList:
    """Lines of a text by rank, with their widths in code points."""

    def __init__(self, text: str):
        ends, at = [], text.find("\n")
        while at >= 0:
            ends.append(at + 1)
            at = text.find("\n", at + 1)
        if len(text) > (ends[-1] if ends else 0):
            ends.append(len(text))
        chars = np.diff(np.array(ends, np.int64), prepend=0)
        self.lanes = [(np.ones(len(ends), np.int64), chars)]
        while len(self.lanes[-1][0]) > SPAN:
            starts = np.arange(0, len(self.lanes[-1][0]), SPAN)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))
        self.size = len(ends)

    def offset(self, rank: int) -> int:
        """Code points before the line of this rank (counted from 0); those of the whole text for the rank after the last."""
        at = passed = offset = 0
        for units, chars in reversed(self.lanes):
            at *= SPAN
            while at < len(units) and passed + units[at] <= rank:
                passed += int(units[at])
                offset += int(chars[at])
                at += 1
        return offset


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def line_cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Lines of a text, and the offsets of the two cuts that the draws choose among all line ends."""
    def cuts(text: str, one: int, other: int) -> tuple[int, int, int]:
        lines = LineSkipList(text)
        ranks = sorted((one % (lines.size + 1), other % (lines.size + 1)))
        return lines.size, lines.offset(ranks[0]), lines.offset(ranks[1])

    for texts, ones, others in batches:
        yield pd.DataFrame(list(map(cuts, texts, ones, others)), columns=["n", "first", "second"], dtype="int64")


def marker_pattern(markers: tuple[str, str, str]) -> str:
    return "|".join(re.escape(marker) for marker in markers)


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """doc_id, n (lines), form, prefix_chars, middle_chars and output for every document.

    Of 100 texts about `rate` are rearranged, of these `suffix_first` in 100 into the form spm (suffix,
    prefix, middle), others into psm. The draws depend on `seed` and doc_id only. Empty texts, null ones
    among them, and texts that hold a marker stay plain: output is the text, and the cuts are null.
    Rows that share an id are drawn alike; an empty table gives an empty result.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("draw", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    plain = (F.col("text") == "") | F.col("text").rlike(marker_pattern(markers)) | (draws[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")

    def part(start: Column, length: Column) -> Column:
        return F.substring(F.col("text"), start.cast("int") + 1, length.cast("int"))

    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle, suffix = part(F.lit(0), first), part(first, second - first), part(second, F.length("text"))
    before, after, fill = map(F.lit, markers)
    return (
        docs.select("doc_id", body().alias("text"), draw.alias("draw"))
        .select("doc_id", "text", form.alias("form"), line_cuts("text", draws[0], draws[1]).alias("cut"))
        .select("doc_id", "cut.n", "form",
                F.when(F.col("form") != "plain", first).alias("prefix_chars"),
                F.when(F.col("form") != "plain", second - first).alias("middle_chars"),
                F.when(F.col("form") == "psm", F.concat(before, prefix, after, suffix, fill, middle))
                .when(F.col("form") == "spm", F.concat(after, suffix, before, prefix, fill, middle))
                .otherwise(F.col("text")).alias("output"))
    )


def restored(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text before it was rearranged, from output and form alone."""
    parts = F.split(F.col(output), marker_pattern(markers))  # rearranged texts hold each marker once, the first at the start
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )
