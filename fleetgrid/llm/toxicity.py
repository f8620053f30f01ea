"""Toxicity scores from a lexicon of insults, misspellings included, read in their context.

The lexicon starts from common insults; labelled texts add the words and word stems that
speak for toxicity in any language, and tell which look-alikes are harmless.

The insults form a trie. A Levenshtein automaton for one edit runs along it: a state is
the set of trie nodes that the letters read so far can have reached, with the edits
spent on each. States are built when a text first needs them and then reused, so a word
costs one dictionary look-up per letter, and most words leave the trie after a few.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import body

# common insults in the languages of the corpus
LEXICON = (
    "arschloch blödmann bastard bitch brainless clown coward cretin creep degenerate depp despicable dimwit disgusting "
    "dumb dumbass estúpido filth fool freak garbage gilipollas hideous hypocrite idiot idiota idioten imbecile imbécil "
    "imbécile jerk loser lowlife maggot miserable moron parasite pathetic pig repulsive retard scum shameful sleazebag "
    "stupid stupide subhuman trash ugly useless vermin weakling worthless wretched abschaum connard crétin"
).split()
QUOTES = frozenset("\"'“”„«»‘’`")
REPORTING = frozenset("called calls said says wrote writes quote quoted quotes word term phrase means meaning defined "
                      "definition nannte sagte wort dijo palabra dit mot".split())
ADDRESS = frozenset("you your you're youre u ur are such du dein bist tu eres es ton tes vous".split())
PUNCTUATION = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "“”„«»‘’…¡¿"
LONGEST_KNOWN = 300_000
WINDOW = 8
FIT_ROWS = 20_000
FEATURES = ["evidence", "strongest", "density"]  # of insults, then of misspelled ones, then of learned words
MISSPELLED = 0.8
STEM = range(4, 13)  # letters of a learned stem
LONGEST_WORD = 40
TELLING = 0.9  # share of a word's uses that must be toxic


class LexiconAutomaton:
    """Finds lexicon terms at most one edit away from a word; terms under five letters must match exactly."""

    def __init__(self, terms: list[str], edits: int = 1, shortest_edited: int = 5):
        self.edits = edits
        self.next: list[dict[str, int]] = [{}]
        self.longest_below = [0]
        self.is_end = [False]
        for term in terms:
            node = 0
            for letter in term:
                self.longest_below[node] = max(self.longest_below[node], len(term))
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.longest_below.append(0)
                    self.is_end.append(False)
                node = self.next[node][letter]
            self.longest_below[node] = max(self.longest_below[node], len(term))
            self.is_end[node] = True
        self.shortest_edited = shortest_edited
        self.start = self._closed({0: 0})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, reached: dict[int, int]) -> frozenset:
        """Add the nodes reached by letters that the word left out."""
        todo = list(reached.items())
        while todo:
            node, spent = todo.pop()
            if spent < self.edits:
                for child in self.next[node].values():
                    if reached.get(child, self.edits + 1) > spent + 1 and self.longest_below[child] >= self.shortest_edited:
                        reached[child] = spent + 1
                        todo.append((child, spent + 1))
        return frozenset(reached.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached: dict[int, int] = {}
        for node, spent in state:
            moves = [(self.next[node][letter], spent)] if letter in self.next[node] else []
            if spent < self.edits:
                moves += [(child, spent + 1) for child in self.next[node].values()] + [(node, spent + 1)]
            for target, cost in moves:
                if reached.get(target, self.edits + 1) > cost and (not cost or self.longest_below[target] >= self.shortest_edited):
                    reached[target] = cost
        return self._closed(reached)

    def distance(self, word: str) -> int | None:
        """Edits to the nearest term, or None. Words too short to be a misspelling must be terms."""
        state = self.start
        for letter in word:
            key = (state, letter)
            following = self.steps.get(key)
            if following is None:
                following = self.steps[key] = self._step(state, letter)
            if not following:
                return None
            state = following
        ends = [spent for node, spent in state if self.is_end[node]]
        nearest = min(ends, default=None)
        return None if nearest and len(word) < self.shortest_edited else nearest


def context_weight(tokens: list[str], at: int) -> float:
    """How far the words around a hit speak for abuse (above 1) or for quoting it (below 1)."""
    around = tokens[max(0, at - WINDOW):at] + tokens[at + 1:at + 1 + WINDOW]
    own = tokens[at]
    before, after = tokens[max(0, at - 1):at], tokens[at + 1:at + 2]
    quoted = bool(QUOTES & {own[0], own[-1]}) or any(w[0] in QUOTES for w in before) and any(w[-1] in QUOTES for w in after)
    weight = 1.0
    if quoted or any(w.strip(PUNCTUATION) in REPORTING for w in around[-WINDOW - 3:]) and QUOTES & set("".join(around)):
        weight = 0.4
    if any(w in ADDRESS for w in around) or own.endswith("!"):
        weight *= 1.25
    return weight


@dataclass(frozen=True)
class Lexicon:
    """What a scorer looks for. Stems stand for all words that begin with them."""

    insults: frozenset[str]
    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    ordinary: frozenset[str] = frozenset()  # look-alikes that are no insults


def one_of_each(word: str) -> str:
    return re.sub(r"(.)\1+", r"\1", word)


class HitFinder:
    """Tells insults (0), misspelled insults (1) and learned words (2) from other tokens; remembers every token.

    A word one edit away from an insult is a misspelling if it repeats a letter, has a sign or
    digit among its letters, leaves out a vowel or adds an ending. One letter in place of another
    gives everyday words as often (toward, creek), so such words count only once labels show them toxic.
    """

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = LexiconAutomaton(sorted(lexicon.insults))
        self.plain = {one_of_each(term) for term in lexicon.insults}
        self.shortened = {t[:i] + t[i + 1:] for t in lexicon.insults for i, letter in enumerate(t) if letter in "aeiouáéíóúäöü"}
        self.known: dict[str, int | None] = {}

    def kind(self, word: str) -> int | None:
        lexicon = self.lexicon
        edits = self.automaton.distance(word)
        if edits == 0 and word not in lexicon.ordinary:
            return 0
        if word in lexicon.words or any(word[:n] in lexicon.stems for n in STEM if n <= len(word)):
            return 2
        if edits and word not in lexicon.ordinary and (
                not word.isalpha() or one_of_each(word) in self.plain or word in self.shortened or word[:-1] in lexicon.insults):
            return 1
        return None

    def hits(self, tokens: set[str]) -> dict[str, int]:
        if len(self.known) > LONGEST_KNOWN:
            self.known.clear()
        found = {}
        for token in tokens:
            if token not in self.known:
                self.known[token] = self.kind(token.strip(PUNCTUATION))
            if self.known[token] is not None:
                found[token] = self.known[token]
        return found


def toxic_signs(lexicon: Lexicon) -> Column:
    """The FEATURES of each kind of hit in the text column, as an array of doubles."""
    @F.pandas_udf("array<double>")
    def signs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = HitFinder(lexicon)

        def features(text: str) -> list[float]:
            tokens = text.lower().split()
            hits = finder.hits(set(tokens))
            if not hits:
                return [0.0] * 3 * len(FEATURES)
            total, strongest = [0.0] * 3, [0.0] * 3
            for at, word in enumerate(tokens):
                if word in hits:
                    kind = hits[word]
                    weight = (MISSPELLED if kind == 1 else 1.0) * context_weight(tokens, at)
                    total[kind] += weight
                    strongest[kind] = max(strongest[kind], weight)
            return [x for t, s in zip(total, strongest) for x in (min(t, 5.0), min(s, 1.0), min(t * 20 / len(tokens), 1.0))]

        for texts in batches:
            yield texts.map(features)

    return signs(body())


def training_row(doc_id: str, fold: int) -> Column:
    """Whether a row may be learned from: its id's checksum leaves another remainder than the held-out fold."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) != fold


def labelled_texts(docs: DataFrame, labels: DataFrame, fold: int, fit_rows: int) -> DataFrame:
    """text and label of about `fit_rows` training rows at most, chosen by a hash of their ids."""
    usable = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("double").alias("label")) \
        .filter(training_row("labelled", fold) & F.col("label").isin(0.0, 1.0))
    share = min(1.0, fit_rows / max(usable.count(), 1))
    sample = usable.filter(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("text", "label")


def word_uses(texts: DataFrame) -> DataFrame:
    """In how many surroundings toxic and clean texts use each word and each stem (marked by a star).

    Uses between the same two words count once: a passage copied into many texts is no more telling than one.
    """
    tokens = F.transform(F.split(F.lower(body()), r"\s+"), lambda token: F.btrim(token, F.lit(PUNCTUATION)))
    longest = F.least(F.length("term"), F.lit(STEM.stop))
    stems = F.transform(F.sequence(F.lit(STEM.start), longest), lambda n: F.when(
        n < longest, F.concat(F.substring("term", 1, n), F.lit("*"))).otherwise(F.col("term")))
    uses = (
        texts.select("label", tokens.alias("tokens"))
        .select("label", F.explode(F.arrays_zip(
            F.col("tokens").alias("term"), F.concat(F.array(F.lit("")), F.col("tokens")).alias("before"),
            F.slice("tokens", 2, F.size("tokens")).alias("after"))).alias("use"))
        .select("label", "use.term", F.xxhash64("use.before", "use.after").alias("around"))
        .filter(F.length("term").between(STEM.start, LONGEST_WORD)).distinct()
    )
    words = uses.groupBy("term").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    return words.select(F.explode(stems).alias("term"), "toxic", "clean").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def most_specific(terms: dict[str, tuple[int, int]]) -> set[str]:
    """The terms without stems that a longer term with the same uses explains, and without terms that a kept stem covers."""
    explained = {term.rstrip("*")[:-1] + "*" for term, uses in terms.items() if terms.get(term.rstrip("*")[:-1] + "*") == uses}
    kept = terms.keys() - explained
    return {t for t in kept if not any(t[:n] + "*" in kept and t != t[:n] + "*" for n in range(STEM.start, len(t)))}


def learned_lexicon(texts: DataFrame, insults: frozenset[str]) -> Lexicon:
    """The insults, and what labelled texts tell about words.

    A word or stem is learned if at least TELLING of its uses are toxic and chance would hardly
    give any of all terms such uses. Insults and their look-alikes with more clean than toxic uses are ordinary.
    """
    uses = word_uses(texts).persist()
    total = uses.agg(F.count("*").alias("terms"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total.toxic or not total.clean:
        uses.unpersist()
        return Lexicon(insults)
    usual = total.toxic / (total.toxic + total.clean)
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log10(rate / usual) \
        + F.when(F.col("clean") > 0, F.col("clean") * F.log10((1 - rate) / (1 - usual))).otherwise(0.0)
    telling = uses.filter((rate >= TELLING) & (surprise >= math.log10(total.terms) + 1)).collect()
    automaton = LexiconAutomaton(sorted(insults))

    @F.pandas_udf("boolean")
    def resembles_insult(words: pd.Series) -> pd.Series:
        return words.map(lambda word: automaton.distance(word) is not None)

    ordinary = uses.filter("clean >= 2 and clean > toxic and term not like '%*'").filter(resembles_insult("term")).collect()
    uses.unpersist()
    terms = most_specific({row.term: (row.toxic, row.clean) for row in telling}) - insults
    return Lexicon(insults, frozenset(t for t in terms if t[-1] != "*"), frozenset(t[:-1] for t in terms if t[-1] == "*"),
                   frozenset(row.term for row in ordinary))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fold: int = 0, fit_rows: int = FIT_ROWS,
                 insults: tuple[str, ...] = tuple(LEXICON)) -> Column:
    """The score of the text column, as an expression.

    Fitted on about `fit_rows` labelled rows spread over all, which bounds the lexicon too. Misspelled
    insults have their own weights, which stay near those of exact ones unless the labels speak
    against it. Without labels of both kinds the strongest hit itself is the score.
    """
    texts = labelled_texts(docs, labels, fold, fit_rows).persist()
    lexicon = learned_lexicon(texts, frozenset(term.lower() for term in insults))
    signs, n = toxic_signs(lexicon), len(FEATURES)
    if texts.select("label").distinct().count() < 2:
        texts.unpersist()
        return F.array_max(F.filter(signs, lambda _, i: i % n == FEATURES.index("strongest")))
    either = F.zip_with(F.slice("signs", 1, n), F.slice("signs", n + 1, n), lambda a, b: a + b)
    rows = texts.select("label", signs.alias("signs")) \
        .select("label", array_to_vector(F.concat(either, F.slice("signs", n + 1, 2 * n))).alias("features"))
    never_lower = Matrices.dense(1, 3 * n, [0.0] * n + [-100.0] * n + [0.0] * n)  # a further insult never lowers a score
    model = LogisticRegression(regParam=0.001, lowerBoundsOnCoefficients=never_lower).fit(rows)
    texts.unpersist()
    shared, extra, learned = model.coefficients.toArray().reshape(3, n)
    weights = F.array(*[F.lit(float(max(w, 0.0))) for w in (*shared, *(shared + extra), *learned)])
    total = F.aggregate(F.zip_with(signs, weights, lambda a, b: a * b), F.lit(float(model.intercept)), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))


def score_toxicity(docs: DataFrame, labels: DataFrame, fold: int = 0) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of `docs`.

    Only the text decides a score. Null and empty texts get the score of a text without
    insults. Repeated rows give repeated results; an empty table gives an empty result.
    """
    return (
        docs.select("doc_id", fit_toxicity(docs, labels, fold).alias("score"))
        .select("doc_id", (~F.coalesce(training_row("doc_id", fold), F.lit(True))).alias("held_out"), "score",
                (F.col("score") >= 0.5).cast("int").alias("predicted"))
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose text scores under 0.5, with all their columns. An empty table stays empty."""
    return docs.filter(fit_toxicity(docs, labels) < 0.5)
