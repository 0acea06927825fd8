"""Score documents for toxicity with a weighted finite-state grammar over clauses.

Five small automata read a clause word by word: insults, threats, targets,
negation and reported speech. They are composed into one, which knows at each
insult or threat whether somebody is addressed, whether it is negated and
whether it is only quoted. A document's score comes from the kinds of matches
in its clauses, not from isolated words.

Insults are word beginnings. A general list is built in; more are learned from
labelled documents, as are the weights of the kinds of matches. Both are fitted
on a sample of ``SAMPLE`` labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.samples import sample_by_hash

#: Labelled documents that the lexicon and the weights are fitted on.
SAMPLE = 8_000
#: A learned word beginning occurs in so many toxic documents and such a share of them at least, and so seldom in others.
LEAST_DOCUMENTS, LEAST_SHARE, MOST_CLEAN_SHARE = 5, 0.02, 0.02
#: Learned beginnings that a toxic document may still vote for before it counts as explained.
EXPLANATIONS = 4
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

#: Word beginnings of common insults in English, German, French and Spanish; $ ends a whole word.
INSULTS = """idiot moron$ morons$ stupid imbecile loser$ losers$ pathetic$ scum$ scumbag worthless$ disgusting$ dumbass asshole bastard
bitch trash$ clown$ clowns$ dummkopf arschloch abschaum trottel vollidiot connard connasse salaud imbécile abruti crétin
imbécil estúpid gilipollas pendej cabrón""".split()
#: Verbs that threaten somebody who is named next to them.
THREATS = "kill hurt murder destroy strangle stab töten umbringen tuer frapper matar matarte".split()
TARGETS = "you your you're youre u he she they him her them du dich dir ihr euch sie tu toi vous il elle ils tú ti te usted ustedes".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote called quoted according reported sagte schrieb nannte dit disait écrit dijo escribió llamó".split()

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.,;:!?\n]")
#: What a match can be; the order is that of the fitted weights.
KINDS = ("plain", "targeted", "negated", "reported")


class Automaton:
    """States and weighted moves on symbols; a symbol without a move leaves the state as it is."""

    def __init__(self, moves: dict[tuple[int, str], tuple[int, str]]) -> None:
        self._moves = moves

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self._moves.get((state, symbol), (state, ""))


#: State 1 remembers that the word was read earlier in the clause; matches report it.
NEGATED = Automaton({(0, "negation"): (1, ""), (1, "insult"): (0, "negated"), (1, "threat"): (0, "negated")})
REPORTED = Automaton({(0, "report"): (1, ""), (1, "insult"): (1, "reported"), (1, "threat"): (1, "reported")})
TARGETED = Automaton({(0, "target"): (1, ""), (1, "insult"): (1, "targeted"), (1, "threat"): (1, "targeted"), (0, "insult"): (2, ""), (2, "target"): (1, "targeted"), (0, "threat"): (3, ""), (3, "target"): (1, "targeted")})


def compose(machines: tuple[Automaton, ...]):
    """The product of automata: one state for all, and the outputs of each move."""

    @lru_cache(maxsize=None)
    def step(states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], tuple[str, ...]]:
        moved = [m.step(s, symbol) for m, s in zip(machines, states, strict=True)]
        return tuple(s for s, _ in moved), tuple(out for _, out in moved if out)

    return step


@dataclass(frozen=True)
class Grammar:
    """Insult beginnings and the fitted weight of each kind of match."""

    insults: tuple[str, ...]
    weights: tuple[float, ...] = (2.0, 1.0, -1.0, -1.0)
    bias: float = -3.0

    def matcher(self):
        """A function from a text to its number of matches by kind."""
        ends = [re.escape(w).replace(r"\$", r"(?![^\W\d_])") for w in self.insults]
        insult = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(ends)})") if ends else re.compile(r"(?!)")
        hit = re.compile("|".join(filter(None, [insult.pattern, rf"(?<![^\W\d_])(?:{'|'.join(THREATS)})(?![^\W\d_])"])))
        symbols = {w: s for s, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}
        step = compose((NEGATED, REPORTED, TARGETED))

        def matches(text: str) -> list[int]:
            text = text.lower()
            found = dict.fromkeys(KINDS, 0)
            at = 0
            while m := hit.search(text, at):
                start = max((e.end() for e in _CLAUSE_END.finditer(text, at, m.start())), default=at)
                stop = _CLAUSE_END.search(text, m.end())
                at = stop.end() if stop else len(text)
                states = (0, 0, 0)
                for word in _WORD.finditer(text, start, at):
                    symbol = "insult" if insult.match(text, word.start()) else symbols.get(word.group())
                    if symbol:
                        states, out = step(states, symbol)
                        found["plain"] += symbol == "insult"  # a threat counts only by its target
                        for kind in out:
                            found[kind] += 1
            return [found[k] for k in KINDS]

        return matches

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.log1p(counts) @ np.asarray(self.weights) + self.bias)))


def _beginnings(text: str) -> set[str]:
    words = {w.lower() for w in _WORD.findall(text)}
    return {w[:k] for w in words for k in range(4, min(len(w), 10) + 1)} | {w + "$" for w in words if len(w) > 3}


def learn_insults(texts: list[str], labels: list[int]) -> list[str]:
    """Word beginnings that toxic documents share and others lack, the one that explains most documents first.

    Of beginnings that explain equally many documents the longest is taken, so
    chance resemblances in other texts stay rare.
    """
    toxic = [_beginnings(t) for t, y in zip(texts, labels, strict=True) if y]
    support = Counter(b for found in toxic for b in found)
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * len(toxic))
    candidates = {b for b, n in support.items() if n >= least}
    clean: Counter[str] = Counter()
    for text, y in zip(texts, labels, strict=True):
        if not y:
            words = {w.lower() for w in _WORD.findall(text)}
            clean.update({b for w in words for k in range(4, 11) if (b := w[:k]) in candidates} | {b for w in words if (b := w + "$") in candidates})
    candidates = {b for b in candidates if clean[b] <= MOST_CLEAN_SHARE * support[b]}
    left = [(found & candidates, EXPLANATIONS) for found in toxic]
    learned: list[str] = []
    while True:
        support = Counter(b for found, _ in left for b in found)
        best = max(support, key=lambda b: (support[b], len(b), b), default=None)
        if best is None or support[best] < least:
            return learned
        learned.append(best)
        stem = best.rstrip("$")
        related = {b for b in candidates if b.startswith(stem) or stem.startswith(b.rstrip("$"))}
        left = [(found - related, n - (best in found)) for found, n in left]
        left = [(found, n) for found, n in left if n and found]


def fit_grammar(texts: list[str], labels: list[int]) -> Grammar:
    """Learn insults and, by logistic regression, the weight of each kind of match.

    Without toxic and other examples the built-in list and weights are used.
    """
    labels = [int(y) for y in labels]
    if len(set(labels)) < 2:
        return Grammar(tuple(INSULTS))
    unique = dict(zip(texts, labels, strict=True))
    grammar = Grammar(tuple(dict.fromkeys([*INSULTS, *learn_insults(list(unique), list(unique.values()))])))
    matches = grammar.matcher()
    x = np.log1p(np.asarray([matches(t) for t in texts], dtype=float))
    y = np.asarray(labels, dtype=float)
    start = np.asarray([*grammar.weights, grammar.bias])
    x, w = np.column_stack([x, np.ones(len(x))]), start.copy()
    for _ in range(30):  # Newton's method; the penalty keeps weights near the built-in ones
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + (w - start)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return Grammar(grammar.insults, tuple(w[:-1]), float(w[-1]))


def score_texts(documents: DataFrame, grammar: Grammar, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with a toxicity from 0 to 1 in column ``score``; null and empty texts get the score of no match."""

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matches = grammar.matcher()
        for texts in batches:
            yield pd.Series(grammar.scores(np.asarray([matches(t) for t in texts], dtype=float).reshape(-1, len(KINDS))), dtype=float)

    return documents.withColumn(score, F.pandas_udf(scored, "double")(F.coalesce(F.col(text), F.lit(""))))


def held_out(doc_id: Column) -> Column:
    """Rows kept for measuring the scores: never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, at_most: int = SAMPLE) -> tuple[Iterable[str], Iterable[int]]:
    """Texts and toxicity labels of at most ``at_most`` documents outside the held-out rows."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sample_by_hash(known, "doc_id", at_most)
    rows = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas()
    return rows["text"].tolist(), rows["toxic"].tolist()


def toxic_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the grammar on ``labels`` and score every row of ``documents``."""
    grammar = fit_grammar(*labelled_sample(documents, labels))
    return score_texts(documents.select("doc_id", "text"), grammar).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
