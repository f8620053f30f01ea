"""Text probabilities under a class-based bigram model, trained on the table itself.

Words get classes by exchange clustering: each word moves to the class in which the class
bigrams explain the training text best. The most frequent words move first, one by one;
then all words with enough occurrences move together, each by the classes of its own
neighbours, which Spark counts. A text's probability is the product, over its words, of
the class given the class before and the word given its class.

Word counts differ wildly in number and in size, so they travel in two ways. Words with
classes of their own are bounded in number and go to every task. All others are joined by
a shuffle, in which no key can be hot.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import body, staged
from fleetgrid.llm.toxicity import training_row

ENOUGH = 20  # occurrences that give a word a class of its own
LARGEST_VOCABULARY = 500_000
FIRST_SHARE = 4e-4  # of all tokens: words that move one by one
ENDINGS = 512
CLASSES = 64
SWEEPS = 8
END = b" "  # stands for the end of a text; no word holds a space


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def word_counts(training: DataFrame) -> DataFrame:
    """(word, n) over all texts, END included; map tasks add up each batch first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"]:
                found.update(words_of(text.as_py()))
            found[END] += len(batch)
            yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
    return staged(training.select("text").mapInArrow(count, "word binary, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


class Items(dict):
    """Numbers of what is clustered: words with a class of their own one by one, all others by their last two bytes."""

    def __init__(self, single: list[bytes]):
        super().__init__((word, i) for i, word in enumerate(single))

    def __missing__(self, word: bytes) -> int:
        return len(self) + zlib.crc32(word[-2:]) % ENDINGS

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def vocabulary(counts: DataFrame, enough: int = ENOUGH, largest: int = LARGEST_VOCABULARY) -> dict[bytes, int]:
    """Counts of the words with enough occurrences, frequent ones first; END always leads.

    Where more than `largest` words have enough, it takes more occurrences.
    """
    size = F.floor(F.log2("n") * 8)
    words, smallest = 0, None
    for row in sorted(counts.filter(F.col("n") >= enough).groupBy(size.alias("size")).count().collect(), reverse=True):
        words += row["count"]
        if words > largest:
            break
        smallest = row["size"]
    wanted = F.col("word") == END
    if smallest is not None:
        wanted |= (F.col("n") >= enough) & (size >= smallest)
    found = counts.filter(wanted).toPandas()
    found = dict(sorted(zip(map(bytes, found["word"]), found["n"].tolist()), key=lambda x: (-x[1], x[0])))
    return {END: found.pop(END, 0)} | found


def paths(batches: Iterator[pa.RecordBatch], items: Items, tokens: int = 1 << 20) -> Iterator[np.ndarray]:
    """The items of all texts in a row, about `tokens` at a time, with END before, between and after the texts."""
    end = np.array([items[END]])
    parts, size = [end], 0
    for batch in batches:
        for text in batch["text"]:
            found = items.of(words_of(text.as_py()))
            parts += [found, end]
            size += len(found) + 1
            if size > tokens:
                yield np.concatenate(parts)
                parts, size = [end], 0
    yield np.concatenate(parts)


def pair_counts(training: DataFrame, items: Items, groups: np.ndarray, size: int) -> np.ndarray:
    """How often each group of items follows each other one; at most `size` squared sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for path in paths(batches, items):
            path = groups[path]
            total += np.bincount(path[:-1] * size + path[1:], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    rows = training.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return out.reshape(size, size)


def moved_by_neighbours(training: DataFrame, items: Items, own: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The class of each item in which the classes before and after its occurrences are likeliest."""
    classes = len(steps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in paths(batches, items):
            near = own[path]
            seen, n = np.unique(np.concatenate([path[1:] * 2 * classes + near[:-1], (path[:-1] * 2 + 1) * classes + near[1:]]),
                                return_counts=True)
            yield pa.record_batch([pa.array(seen // (2 * classes)), pa.array(seen % (2 * classes)), pa.array(n)], ["item", "near", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros((len(batch), 2 * classes))
            near[np.repeat(np.arange(len(batch)), pc.list_value_length(batch["near"])), pc.list_flatten(batch["near"])] = pc.list_flatten(batch["n"])
            fit = near[:, :classes] @ steps + near[:, classes:] @ steps.T
            yield pa.record_batch([batch["item"], pa.array(fit.argmax(1))], ["item", "own"])

    found = (training.select("text").mapInArrow(count, "item long, near long, n long")
             .groupBy("item", "near").agg(F.sum("n").alias("n"))
             .groupBy("item").agg(F.collect_list(F.struct("near", "n")).alias("seen")).select("item", "seen.near", "seen.n")
             .mapInArrow(choose, "item long, own long").toPandas())
    own = own.copy()
    own[found["item"].to_numpy(np.int64)] = found["own"]
    return own


def n_log_n(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each item: moves items one by one to where the likelihood of the class bigrams is largest."""
    size = len(bigrams)
    frequency = bigrams.sum(0)
    order = np.argsort(-frequency, kind="stable")
    own = np.zeros(size, np.int64)
    own[order] = np.arange(size) % classes
    member = np.eye(classes)[own]
    follows, precedes = bigrams @ member, bigrams.T @ member
    table = member.T @ follows
    for _ in range(sweeps):
        moved = 0
        for item in order[frequency[order] > 0]:
            old, again = own[item], bigrams[item, item]
            after, before = follows[item].copy(), precedes[item].copy()
            after[old] -= again
            before[old] -= again
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= again
            gain = (n_log_n(table + after) - n_log_n(table)).sum(1) + (n_log_n(table + before[:, None]) - n_log_n(table)).sum(0)
            diagonal = np.diag(table)
            gain += (n_log_n(diagonal + after + before + again) + n_log_n(diagonal)
                     - n_log_n(diagonal + after) - n_log_n(diagonal + before))
            rows, columns = table.sum(1) + before, table.sum(0) + after
            gain -= n_log_n(rows + after.sum() + again) - n_log_n(rows) + n_log_n(columns + before.sum() + again) - n_log_n(columns)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += again
            if new != old:
                moved += 1
                own[item] = new
                follows[:, old] -= bigrams[:, item]
                follows[:, new] += bigrams[:, item]
                precedes[:, old] -= bigrams[item]
                precedes[:, new] += bigrams[item]
        if not moved:
            break
    return own


def class_steps(table: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """log10 of P(class | class before) / (weight of all the class's words and one unseen one)."""
    classes = len(table)
    share = (table.sum(0) + 1) / (table.sum() + classes)
    transition = (table + classes * share) / (table.sum(1, keepdims=True) + classes)
    return np.log10(transition) - np.log10(table.sum(0) + 0.5 * (distinct + 1))


def words_by_class(counts: DataFrame, items: Items, own: np.ndarray) -> np.ndarray:
    """How many different words each class has."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.bincount(own[items.of(batch["word"].to_pylist())], minlength=CLASSES)
            yield pa.record_batch([pa.array(np.arange(CLASSES)), pa.array(sizes)], ["own", "n"])

    out = np.zeros(CLASSES)
    for group, n in counts.select("word").mapInArrow(number, "own long, n long").groupBy("own").agg(F.sum("n")).collect():
        out[group] = n
    return out


def learned_classes(training: DataFrame, counts: DataFrame, words: dict[bytes, int], total: int) -> tuple[Items, np.ndarray, np.ndarray]:
    """Items, their classes and the steps between classes."""
    items = Items(list(words))
    first = Items([w for w, n in words.items() if n >= total * FIRST_SHARE or w == END])
    size = len(first) + ENDINGS
    bigrams = pair_counts(training, first, np.arange(size), size)
    start = exchange_clusters(bigrams)
    member = np.eye(CLASSES)[start]
    own = np.concatenate([start[first.of(list(words))], start[len(first):]])
    own = moved_by_neighbours(training, items, own, class_steps(member.T @ bigrams @ member, words_by_class(counts, items, own)))
    return items, own, class_steps(pair_counts(training, items, own, CLASSES), words_by_class(counts, items, own))


def score_texts(docs: DataFrame, fold: int = 1) -> DataFrame:
    """log10 probabilities of every text, learned from the rows outside the held-out fold.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and
    perplexity. base_score is that of single words with 0.5 added to each count; score is
    the class model's. A word that training has not seen counts 0.5 in the class of its
    ending. Null and empty texts consist of their end. Repeated rows give repeated
    results; without training rows every word is unseen; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", body().cast("binary").alias("text"))
    learned = F.coalesce(training_row("doc_id", fold), F.lit(True))
    training = rows.filter(learned)
    counts = word_counts(training)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    words = vocabulary(counts)
    items, own, steps = learned_classes(training, counts, words, total)
    known = spark.sparkContext.broadcast((items, own, np.log10(np.array(list(words.values())) + 0.5), steps, words[END] > 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, own, word_logs, steps, end_known = known.value
        end = [items[END]]
        for batch in batches:
            out = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                words = words_of(text.as_py())
                path = np.concatenate([end, items.of(words), end])
                single = path < len(items)
                rare = Counter(words[i - 1] for i in np.flatnonzero(~single))
                near = own[path]
                out.append((row.as_py(), doc_id.as_py(), len(words) + 1, int(single.sum()) - 2 + end_known,
                            float(word_logs[path[1:][single[1:]]].sum()), float(steps[near[:-1], near[1:]].sum()),
                            list(rare), list(rare.values())))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                  ["row", "doc_id", "n_tokens", "n_frequent", "logs", "steps", "rare", "times"])

    scored = staged(
        rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(score, "row long, doc_id long, n_tokens long, n_frequent long, logs double, steps double, "
                           "rare array<binary>, times array<long>"), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", "r.rare", "r.times")
    looked_up = (
        rare.join(counts.hint("merge"), F.col("rare") == F.col("word"), "left")
        .groupBy(F.col("row").alias("of")).agg(
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return (
        scored.drop("rare", "times").join(looked_up.hint("merge"), F.col("row") == F.col("of"), "left")
        .select("doc_id", (~F.coalesce(training_row("doc_id", fold), F.lit(True))).alias("held_out"), "n_tokens",
                (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                F.lit(total).cast("long").alias("train_tokens"),
                (logs - F.col("n_tokens") * math.log10(total + 0.5 * (distinct + 1))).alias("base_score"),
                (logs + F.col("steps")).alias("score"))
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )
