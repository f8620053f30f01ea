"""Token counts of byte-level BPE tokenizers, without making the tokens.

A word starts as a linked list of byte symbols, and a heap holds its adjacent pairs by
merge rank. The lowest pair is popped and merged, and its new neighbours join the heap,
until no pair has a rank. The count is the initial symbols less the merges. That takes
n log n steps for n symbols, so a text without any space is no trouble.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import body

# the published split pattern of byte-level BPE vocabularies of this kind
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONGEST_KNOWN = 400_000
LIMIT = 512


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the tokenizer file at `path` gives them; its special strings are one token each."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocabulary = tokenizer["model"]["vocab"]
        self.symbols = [vocabulary[letter] for letter in byte_letters()]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        special = sorted((t["content"] for t in tokenizer["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def merged_size(self, word: str) -> int:
        """Symbols left of a word when every possible merge is done."""
        symbols: list[int | None] = [self.symbols[b] for b in word.encode()]
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        merges = self.merges
        heap = []
        for i in range(size - 1):
            merge = merges.get((symbols[i], symbols[i + 1]))
            if merge:
                heap.append((merge[0], i, merge[1], symbols[i], symbols[i + 1]))
        heapq.heapify(heap)
        left = size
        while heap:
            _, i, joined, first, second = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != first or j >= size or symbols[j] != second:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = joined, None
            left -= 1
            j = after[i] = after[j]
            if j < size:
                before[j] = i
                merge = merges.get((joined, symbols[j]))
                if merge:
                    heapq.heappush(heap, (merge[0], i, merge[1], joined, symbols[j]))
            h = before[i]
            if h >= 0:
                merge = merges.get((symbols[h], joined))
                if merge:
                    heapq.heappush(heap, (merge[0], h, merge[1], symbols[h], joined))
        return left

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        known, total = self.known, len(parts) - 1
        for part in parts:
            for word in WORD.findall(part):
                size = known.get(word)
                if size is None:
                    size = self.merged_size(word)
                    if len(word) <= 64:
                        known[word] = size
                total += size
        if len(known) > LONGEST_KNOWN:
            known.clear()
        return total


def token_count(tokenizer_path: str) -> Column:
    """Number of tokens of the text column; null counts as empty."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer_path)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")
    return count(body())


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row.

    Whole texts count, without tokens for their begin or end. Null and empty texts have
    none. Repeated rows give repeated results; an empty table gives an empty result.
    """
    return docs.select("doc_id", F.octet_length(body()).cast("long").alias("n_bytes"),
                       token_count(tokenizer_path).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
