"""Sampled SentencePiece segmentations of whole texts, several per text and all different.

A text's segmentations are the paths of a lattice of pieces. The sampler emits the k
paths whose log-probabilities plus Gumbel noise are largest, without building the others.
It keeps regions of paths (a common beginning and pieces that may not follow it), each
with the largest perturbed value it can hold, takes the best region, draws a path from it
and splits what is left of the region at every step of that path. That is sampling
without replacement, and inclusion probabilities follow from the best value left over.

No piece reaches across a space, so the lattice is a chain of word lattices. They are
built and walked for all words of a slice of texts at once, as numpy arrays by position.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import body
from fleetgrid.llm.word_hashes import slices

SPACE = "▁"
NEWLINE = ord("\n")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SLOT_SHIFT = np.uint64(64 - 21)
CROWDED = -2


def extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings after one more character each."""
    mixed = (hashes ^ codes.astype(np.uint64)) * FACTOR
    return mixed ^ (mixed >> np.uint64(29))


class PieceModel:
    """Pieces of a SentencePiece model with their probabilities.

    Pieces are ranked by their score, and a piece of rank r has a probability in
    proportion to 1 / r. Characters without a piece are spelled in byte pieces.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        norm = math.log(size) + 0.5772
        self.rarest = 1 / (norm * size)
        spellings = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        pieces: dict[str, int] = {}
        self.chance = np.zeros(size, np.float32)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                spellings[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                pieces[piece] = i
                self.chance[i] = 1 / (norm * (1 - model.get_score(i)))
                spellings[i] = piece.replace(SPACE, " ").encode()
        self.spellings = pa.array(spellings, pa.large_binary())
        self.longest = max(map(len, pieces))
        # pieces by hash: a slot has its piece's id, or CROWDED if it has several
        self.hash_of = np.zeros(size, np.uint64)
        self.slots = np.full(1 << 21, -1, np.int32)
        self.beginnings = np.zeros(1 << 21, bool)
        ids = np.array(list(pieces.values()), np.int32)
        sizes = np.array(list(map(len, pieces)))
        letters = np.array(list(pieces)).view(np.uint32).reshape(len(ids), -1)
        for length in range(1, self.longest + 1):
            ids, letters, sizes = (a[sizes >= length] for a in (ids, letters, sizes))
            self.hash_of[ids] = extended(self.hash_of[ids], letters[:, length - 1])
            self.beginnings[self.hash_of[ids] >> SLOT_SHIFT] = True
        ids = np.array(list(pieces.values()), np.int32)
        slots, first, uses = np.unique(self.hash_of[ids] >> SLOT_SHIFT, return_index=True, return_counts=True)
        self.slots[slots] = np.where(uses == 1, ids[first], CROWDED)
        self.sorted_ids = np.array(sorted(pieces.values(), key=lambda i: self.hash_of[i]), np.int32)
        self.sorted_hashes = self.hash_of[self.sorted_ids]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, -1 where there is none."""
        ids = self.slots[hashes >> SLOT_SHIFT]
        crowded = np.flatnonzero(ids == CROWDED)
        if len(crowded):
            place = np.searchsorted(self.sorted_hashes, hashes[crowded]).clip(max=len(self.sorted_ids) - 1)
            ids[crowded] = self.sorted_ids[place]
        return np.where((ids >= 0) & (self.hash_of[ids] == hashes), ids, -1)

    def decode(self, pieces: pa.ListArray) -> list[str]:
        """The texts that lists of piece ids stand for, without the space that encoding puts in front."""
        if not len(pieces.values):
            return [""] * len(pieces)
        _, offsets, data = self.spellings.take(pieces.values).buffers()
        ends, data = np.frombuffer(offsets, np.int64)[pieces.offsets].tolist(), data.to_pybytes()
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(ends, ends[1:])]


class Lattice:
    """The pieces that may begin at each position of several texts, with their chances.

    Words repeat, so pieces are looked up and weighed once for each different word. The
    words' characters lie in blocks by their distance from the word's end, longer words
    first: a step of n characters leads n blocks back, to the same place in the block.
    `place` leads from a position in the texts to its character in the blocks.
    """

    def __init__(self, model: PieceModel, texts: list[str]):
        self.model = model
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        self.ends = np.cumsum([len(t) for t in marked])
        self.codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        size = len(self.codes)
        space, newline = self.codes == ord(SPACE), self.codes == NEWLINE
        self.begins = np.ones(size + 1, bool)
        self.begins[1:size] = space[1:] & ~space[:-1] | newline[1:] | newline[:-1]
        self.begins[self.ends] = True
        bounds = np.flatnonzero(self.begins)
        self.starts = bounds[:-1]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [
            None, pa.py_buffer(bounds * 4), pa.py_buffer(self.codes)]).dictionary_encode()
        sizes = pc.binary_length(words.dictionary).to_numpy() // 4
        longer_first = np.argsort(-sizes, kind="stable")
        rank = np.empty_like(longer_first)
        rank[longer_first] = np.arange(len(sizes))
        # words that reach each distance, and where the distance's block begins; block 0 is the words' ends
        self.reach = np.searchsorted(-sizes[longer_first], -np.arange(sizes.max(initial=0) + 1), "right")
        self.blocks = np.cumsum(self.reach) - self.reach
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(size)
        self.place = self.blocks[left] + np.repeat(rank[words.indices], np.diff(bounds))
        self._find_pieces()
        self._weigh()

    def _find_pieces(self) -> None:
        """Fill `ids` and `chances`, the pieces' own for now, by piece length - 1 and character."""
        model, size = self.model, int(self.reach.sum())
        codes = np.zeros(size, np.uint32)
        codes[self.place] = self.codes
        following = np.arange(size) - np.repeat(np.append(0, self.reach[:-1]), self.reach)
        self.ids = np.full((model.longest, size), -1, np.int32)
        self.chances = np.zeros((model.longest, size))
        at = last = np.arange(self.reach[0], size)
        hashes = np.zeros(len(at), np.uint64)
        for length in range(1, model.longest + 1):
            hashes = extended(hashes, codes[last])
            ids = model.find(hashes)
            found = ids >= 0
            self.ids[length - 1, at[found]] = ids[found]
            self.chances[length - 1, at[found]] = model.chance[ids[found]]
            last = following[last]
            alive = model.beginnings[hashes >> SLOT_SHIFT] & (last >= self.reach[0])
            at, last, hashes = at[alive], last[alive], hashes[alive]
        self.chances[0, self.ids[0] < 0] = model.rarest

    def _weigh(self) -> None:
        """Turn pieces' own chances into those of being next, by the weight of all that can follow them in the word."""
        # weights of what follows pieces of each length, in proportion to that of the last distance: no run is too long for them
        rest = np.zeros((self.model.longest, self.reach[0]))
        rest[0] = 1
        for n, start in zip(self.reach[1:], self.blocks[1:]):
            block = self.chances[:, start:start + n]
            block *= rest[:, :n]
            total = block.sum(0)
            block /= total
            rest = np.concatenate([np.ones((1, n)), rest[:-1, :n] / total])

    def walk(self, at: np.ndarray, uniform: np.ndarray, lengths: np.ndarray) -> None:
        """Segment the words' rests from these positions at random; writes each piece's length at its start."""
        while len(at):
            chosen = np.ones(len(at), np.int64)
            # a little under 1, so that rounding leaves no draw beyond the last piece
            open_, here, left = np.arange(len(at)), self.place[at], uniform[at] * (1 - 1e-12)
            for length, chances in enumerate(self.chances, 1):
                left = left - chances[here]
                beyond = np.flatnonzero(left >= 0)
                if not len(beyond):
                    break
                open_, here, left = open_[beyond], here[beyond], left[beyond]
                chosen[open_] = length + 1
            lengths[at] = chosen
            at = at + chosen
            at = at[~self.begins[at]]

    def piece_ids(self, lengths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces at these positions, and how many each has: characters without a piece have their bytes."""
        ids = self.ids[lengths[at] - 1, self.place[at]]
        spelled = ids < 0
        sizes = np.ones(len(ids), np.int64)
        letters = [chr(c).encode() for c in self.codes[at[spelled]]]
        sizes[spelled] = [len(x) for x in letters]
        out = np.repeat(ids, sizes)
        out[out < 0] = self.model.byte_ids[np.frombuffer(b"".join(letters), np.uint8)]
        return out, sizes


class TextSampler:
    """Draws the segmentations of one text in the order of their perturbed log-probabilities."""

    def __init__(self, lattice: Lattice, start: int, end: int, rng: np.random.Generator, samples: int):
        self.lattice, self.start, self.end, self.rng, self.samples = lattice, start, end, rng, samples
        self.regions: list[tuple] = []
        self.drawn: list[tuple[np.ndarray, float]] = []
        self.bound = rng.gumbel()
        self.fork = (start, frozenset(), 0.0)

    def add(self, lengths: np.ndarray, at: np.ndarray, chances: np.ndarray, logs: np.ndarray) -> None:
        """Take a drawn path in, and split the rest of its region at every later step."""
        total = float(logs.sum())
        left_to_draw = self.samples - len(self.drawn)
        self.drawn.append((lengths[self.start:self.end].astype(np.uint8) if left_to_draw > 1 else None, total))
        first, barred, barred_chance = self.fork
        later = int(np.searchsorted(at, first))
        before = np.cumsum(logs[later:]) - logs[later:]
        # a part 60 nats below the region is never drawn
        near = slice(later, later + int(np.searchsorted(-before, 60)))
        before, left, places = before[:near.stop - later] + logs[:later].sum(), 1 - chances[near], at[near]
        left[:1] -= barred_chance
        wide = left > 1e-14
        if wide.any():
            # Gumbel noise on each part, given that none exceeds the region's own
            noise = before[wide] + np.log(left[wide]) + self.rng.gumbel(size=int(wide.sum()))
            bounds = -np.logaddexp(-self.bound, -noise)
            for n in np.argsort(-bounds)[:left_to_draw]:
                place = int(places[wide][n])
                rest = (barred, barred_chance) if place == first else (frozenset(), 0.0)
                heapq.heappush(self.regions, (-float(bounds[n]), len(self.drawn) - 1, place, *rest))

    def branch(self, lengths: np.ndarray) -> int | None:
        """Write the beginning of the next path; returns where the random rest begins, None if no path is left."""
        if not self.regions:
            return None
        bound, source, place, barred, barred_chance = heapq.heappop(self.regions)
        self.bound = -bound
        lattice, own = self.lattice, self.drawn[source][0]
        taken = int(own[place - self.start])
        barred = barred | {taken}
        chances = lattice.chances[:, lattice.place[place]]
        self.fork = (place, barred, barred_chance + float(chances[taken - 1]))
        scale = np.cumsum([0 if n in barred else chance for n, chance in enumerate(chances.tolist(), 1)])
        if not scale[-1]:
            return self.branch(lengths)
        length = int(np.searchsorted(scale, self.rng.random() * scale[-1], "right")) + 1
        lengths[self.start:place] = own[:place - self.start]
        lengths[place] = length
        return place + length


def sampled(model: PieceModel, texts: list[str], keys: list[int | None], samples: int, seed: int) -> Iterator[tuple]:
    """(row, rank, log-probability, log inclusion probability, ids) of the segmentations of each text."""
    lattice = Lattice(model, texts)
    samplers = [TextSampler(lattice, int(end) - len(text) - bool(text), int(end),
                            np.random.default_rng([seed, (key or 0) & (1 << 64) - 1]), samples)
                for text, key, end in zip(texts, keys, lattice.ends)]
    results: list[list[np.ndarray]] = [[] for _ in texts]
    going = list(range(len(texts)))
    for turn in range(samples):
        lengths = np.zeros(len(lattice.codes), np.int64)
        uniform = np.zeros(len(lattice.codes))
        todo, still = [], []
        for n in going:
            sampler = samplers[n]
            begin = sampler.branch(lengths) if turn else sampler.start
            if begin is None:
                continue
            still.append(n)
            uniform[begin:sampler.end] = sampler.rng.random(sampler.end - begin)
            a, b = np.searchsorted(lattice.starts, [begin, sampler.end])
            todo.append(lattice.starts[a:b])
            if begin < sampler.end and (a == b or lattice.starts[a] != begin):
                todo.append(np.array([begin]))
        going = still
        lattice.walk(np.concatenate([np.zeros(0, np.int64), *todo]), uniform, lengths)
        at = np.flatnonzero(lengths)
        chances = lattice.chances[lengths[at] - 1, lattice.place[at]]
        logs = np.log(chances)
        ids, sizes = lattice.piece_ids(lengths, at)
        id_ends = np.append(0, np.cumsum(sizes))
        for n in going:
            a, b = np.searchsorted(at, [samplers[n].start, samplers[n].end])
            samplers[n].add(lengths, at[a:b], chances[a:b], logs[a:b])
            results[n].append(ids[id_ends[a]:id_ends[b]])
    for n, sampler in enumerate(samplers):
        threshold = -sampler.regions[0][0] if sampler.regions else -math.inf
        for rank, ((_, log_chance), ids) in enumerate(zip(sampler.drawn, results[n])):
            over = log_chance - threshold
            inclusion = 0.0 if over > 5 else over if over < -36 else math.log(-math.expm1(-math.exp(over)))
            yield n, rank, log_chance, inclusion, ids


def sample_segmentations(docs: DataFrame, model_path: str, samples: int = 2, seed: int = 0) -> DataFrame:
    """`samples` different segmentations of every text, likelier ones more often, in drawing order.

    Returns doc_id, sample (from 0), n_pieces, log_probability, log_inclusion (of the
    probability that a draw of this size contains the segmentation), round_trip (whether
    the pieces decode to the text) and pieces, the piece ids. The draw depends on the
    seed, doc_id and text alone. A text with fewer segmentations gives as many rows as it
    has; null and empty texts have one, without pieces. Runs without a space are whole,
    however long. Repeated rows give repeated results; an empty table an empty result.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_path)
        names = ["doc_id", "sample", "n_pieces", "log_probability", "log_inclusion", "round_trip", "pieces"]
        for batch in batches:
            for start, stop in slices(batch["text"]):
                texts, keys = batch["text"][start:stop].to_pylist(), batch["doc_id"][start:stop].to_pylist()
                rows = list(sampled(model, texts, keys, samples, seed))
                sizes = [len(r[4]) for r in rows]
                pieces = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                                  pa.array(np.concatenate([r[4] for r in rows]), pa.int32()))
                round_trip = [text == texts[r[0]] for text, r in zip(model.decode(pieces), rows)]
                yield pa.record_batch([
                    pa.array([keys[r[0]] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                    pa.array(sizes, pa.int32()), pa.array([r[2] for r in rows]), pa.array([r[3] for r in rows]),
                    pa.array(round_trip), pieces], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), body().alias("text")).mapInArrow(
        sample, "doc_id long, sample int, n_pieces int, log_probability double, log_inclusion double, "
                "round_trip boolean, pieces array<int>")
