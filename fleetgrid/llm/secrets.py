"""Finds passwords, keys and tokens in texts.

Patterns find secrets that are named or have a known form. Others show by their randomness:
a window slides over every long run of key characters, and the Shannon entropy inside it is
kept up to date by the counts of the one character that enters and the one that leaves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fleetgrid.llm.staging import body

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "random"]

WINDOW = 24
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# bits per character that a window needs, by the class of characters that its run is made of;
# 24 random characters have about 3.4, 4.1 and 4.2 bits
LEAST_ENTROPY = {"hex": 3.0, "one case": 3.85, "mixed": 3.9}
# strings as random as keys that open nothing: UUIDs, checksums with their name, alphabets, stand-ins, words joined to paths
ALLOWED = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|abcdefgh|12345678|example|placeholder|your[_-]|x{6}|(^|[^a-z])(md5|sha\d*)[-_=]|([a-z]{3,}[-_/]){2}", re.I | re.A)
ALLOWED_BEFORE = re.compile(r"(://\S*|base64,|\b(md5|sha-?\d*|checksum|digest|integrity|commit)\W{1,3})$", re.I | re.A)
BEFORE = 200

BITS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def character_class(run: str) -> str | None:
    """The class of a run, or None for letters alone: those are words."""
    if not re.search(r"\d", run) or not re.search("[A-Za-z]", run):
        return None
    if re.fullmatch("[0-9a-fA-F]+", run):
        return "hex"
    return "mixed" if re.search("[a-z]", run) and re.search("[A-Z]", run) else "one case"


def random_stretches(run: str, least: float) -> list[tuple[int, int]]:
    """The stretches of `run` covered by windows with at least this entropy."""
    counts: dict[str, int] = {}
    repeated = 0.0  # sum of n log n over the counts; the entropy is log W - repeated / W
    most = (math.log2(WINDOW) - least) * WINDOW
    found: list[tuple[int, int]] = []
    for end, entering in enumerate(run, 1):
        n = counts.get(entering, 0)
        counts[entering] = n + 1
        repeated += BITS[n + 1] - BITS[n]
        if end < WINDOW:
            continue
        start = end - WINDOW
        if repeated <= most + 1e-9:
            if found and found[-1][1] >= start:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
        n = counts[run[start]]
        counts[run[start]] = n - 1
        repeated += BITS[n - 1] - BITS[n]
    return found


def random_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in CANDIDATE.finditer(text):
        run, start = match.group(), match.start()
        kind = character_class(run)
        if kind is None or ALLOWED.search(run) or ALLOWED_BEFORE.search(text[max(0, start - BEFORE):start]):
            continue
        for a, b in random_stretches(run, LEAST_ENTROPY[kind]):
            yield start + a, start + b


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in order; kinds are places in KINDS. Random stretches inside others are left out."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m.group()) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    known, reached = [], 0  # what the patterns cover, as separate stretches
    for start, _, end in spans:
        if end > reached:
            known.append((max(start, reached), end))
            reached = end
    at = 0
    for start, end in random_spans(text):
        while at < len(known) and known[at][1] <= start:
            at += 1
        if at == len(known) or known[at][0] >= end:
            spans.append((start, 3, end))
    return sorted(spans)


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


@F.pandas_udf(SPANS)
def secret_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(lambda text: [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text)])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the secrets (kind, start, end in code points, end exclusive) of every document.

    The whole text is searched. Null and empty texts have none; repeated rows give repeated results.
    """
    return docs.select("doc_id", secret_spans(body()).alias("secrets"))


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
