"""The streaming scans behind ride pooling and emergency-stop overlaps.

Spark hands these scans Arrow batches that may end anywhere inside a block or
an island; the result must not depend on where the batches are cut.
"""

import random

import pandas as pd
import pytest

from fleetgrid.operators import patterns, pooling


def _cut(pdf, sizes):
    out, at = [], 0
    for size in sizes:
        out.append(pdf.iloc[at:at + size].reset_index(drop=True).copy())
        at += size
    out.append(pdf.iloc[at:].reset_index(drop=True).copy())
    return [b for b in out if len(b)]


def _openers_brute(steps, entry):
    flags, i = [False] * len(steps), entry
    while i < len(steps):
        flags[i] = True
        i += steps[i]
    return flags


@pytest.mark.parametrize("seed", range(5))
def test_block_openers_ignore_batch_cuts(seed):
    rnd = random.Random(seed)
    rows = []
    for block in range(4):
        n = rnd.randint(1, 9)
        for k in range(n):
            rows.append(dict(destination="D", _chunk=0, _sub=block, us=block * 100 + k, seq=k,
                             _step=rnd.randint(1, 3)))
    pdf = pd.DataFrame(rows)
    sizes = [rnd.randint(1, 4) for _ in range(len(rows))]
    got = pd.concat(list(pooling._block_openers(3)(iter(_cut(pdf, sizes)))), ignore_index=True)
    for block, part in pdf.groupby("_sub"):
        steps = part["_step"].tolist()
        mine = got[got["_sub"] == block]
        for e in range(3):
            assert mine[f"_o{e}"].tolist() == _openers_brute(steps, e)


@pytest.mark.parametrize("seed", range(5))
def test_overlap_scan_ignores_batch_cuts(seed):
    rnd = random.Random(seed)
    rows, t = [], 0
    for island in range(3):
        t += 100
        first = t
        end = t
        for k in range(rnd.randint(1, 8)):
            start = t if k == 0 else rnd.randint(t, end)
            t = start
            stop = start + rnd.randint(2, 9)
            end = max(end, stop)
            rows.append(dict(_opens=k == 0, _i_ms=start, _i_seq=len(rows), _end_ms=stop, _end_seq=len(rows) + 1000,
                             _island=first))
    pdf = pd.DataFrame(rows)
    expected = []
    for _, part in pdf.groupby("_island", sort=True):
        last = None
        for r in part.to_dict("records"):
            if last is None or (r["_i_ms"], r["_i_seq"]) > last:
                expected.append(r["_i_seq"])
                last = (r["_end_ms"], r["_end_seq"])
    sizes = [rnd.randint(1, 3) for _ in range(len(rows))]
    got = pd.concat(list(patterns._keep_greedy(iter(_cut(pdf, sizes)))), ignore_index=True)
    assert got["_i_seq"].tolist() == expected
