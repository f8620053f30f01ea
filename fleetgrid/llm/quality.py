"""A quality classifier that needs no labels: overlapping rules of thumb teach a linear scorer.

Each rule votes good, bad or nothing on a text. Expectation-maximisation over the counts
of vote patterns estimates how far each rule can be trusted, and so the chance that a
text with a given pattern is good. A logistic regression on hashed word forms learns those
chances and generalises from what the rules see to how such texts are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import body, staged

SYMBOLS = "#$%&*|~^<>{}=\\@"
FUNCTION_WORDS = frozenset(
    "the of and to in a is that it for was on are as with be by at this or from an der die das und ist von zu mit den ein "
    "le la les de des et en un une que qui dans pour par el los las y un una por con del se su".split())
ABSTAIN, BAD, GOOD = -1, 0, 1
RULES = ["symbols", "shouting", "repetition", "function_words", "word_length", "exclamations"]
FIT_ROWS = 20_000
HASHED = 1 << 16


def votes_on(text: str) -> list[int]:
    """One vote per rule; texts under five words get none."""
    words = text.split()
    n = len(words)
    if n < 5:
        return [ABSTAIN] * len(RULES)

    def vote(value: float, good: float, bad: float) -> int:
        """Good up to one bound, bad from the other on."""
        return GOOD if value <= good else BAD if value >= bad else ABSTAIN

    return [
        vote(sum(map(text.count, SYMBOLS)) / n, 0.02, 0.3),
        vote(sum(map(str.isupper, words)) / n, 0.05, 0.3),
        vote(sum(map(eq, words, words[1:])) / n, 0.02, 0.2),
        vote(-sum(map(FUNCTION_WORDS.__contains__, words)) / n, -0.2, -0.08),
        vote(abs((len(text) - n + 1) / n - 5.5), 2.0, 4.0),
        vote((text.count("!") + text.count("?")) / n, 0.05, 0.3),
    ]


def rule_votes() -> Column:
    @F.pandas_udf("array<int>")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(votes_on)
    return votes(body())


def pattern_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance of a good text for each vote pattern, by expectation-maximisation.

    Rules are taken to err independently, each with its own rates for good and bad texts.
    The start is the share of good votes, which also fixes which of the two classes is good.
    """
    cast = patterns != ABSTAIN
    good = ((patterns == GOOD).sum(1) + 1) / (cast.sum(1) + 2)
    for _ in range(rounds):
        logs = []
        for weight in (counts * good, counts * (1 - good)):
            rates = ((weight[:, None] * (patterns == GOOD)).sum(0) + 1) / ((weight[:, None] * cast).sum(0) + 2)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2))
                        + np.where(patterns == GOOD, np.log(rates), np.where(cast, np.log(1 - rates), 0)).sum(1))
        updated = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(updated - good).max() < 1e-6:
            break
        good = updated
    return good


def word_forms(docs: DataFrame) -> DataFrame:
    """Adds `features`: hashed words of the text with their letters reduced to their kind, scaled to unit length."""
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(body(), r"\p{Lu}{2,}", "AA"), r"\p{Ll}{4,}", "aaaa"), r"\d+", "0")
    hashed = HashingTF(inputCol="forms", outputCol="counts", numFeatures=HASHED).transform(docs.withColumn("forms", F.split(form, r"\s+")))
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed).drop("forms", "counts")


def fit_quality(docs: DataFrame, fit_rows: int = FIT_ROWS) -> LogisticRegressionModel | None:
    """The scorer: votes of all rows decide how far rules are trusted, about `fit_rows` rows train the regression.

    None if there are no rows.
    """
    votes = staged(docs.select("doc_id", rule_votes().alias("votes")), "votes")
    table = votes.groupBy("votes").count().toPandas()  # at most 3 ** rules patterns
    if table.empty:
        return None
    chances = pattern_chances(np.array(table["votes"].tolist()), table["count"].to_numpy(float))
    patterns = docs.sparkSession.createDataFrame(
        [(list(map(int, v)), float(c)) for v, c in zip(table["votes"], chances)], "pattern array<int>, good double")
    sample = votes.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows) \
        .join(F.broadcast(patterns), F.col("votes") == F.col("pattern")).select(F.col("doc_id").alias("chosen"), "good")
    rows = word_forms(docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("chosen")))
    # a chance of p is one good example of weight p and a bad one of weight 1 - p
    examples = rows.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("e")) \
        .select("features", "e.label", "e.weight").persist()
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(examples)
    examples.unpersist()
    return model


def classify_quality(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """doc_id, score (the chance that the text is good) and keep (score of 0.5 or more) for every row.

    Null and empty texts have no word forms and get the model's prior. Repeated rows give
    repeated results; an empty table gives an empty result.
    """
    model = fit_quality(docs, fit_rows)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("keep"))
    return model.transform(word_forms(docs.select("doc_id", "text"))) \
        .select("doc_id", vector_to_array("probability")[1].alias("score")).withColumn("keep", F.col("score") >= 0.5)
