"""Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Four patterns give the base spans. A skip-chain conditional random field adds
what they miss, such as a phone number and a card number that run into each
other. Its nodes are the words that hold a digit or an @. Neighbours are linked,
and so are distant words that are equal or look alike, so loopy message passing
gives them the same label throughout a document.

The field's weights are fitted by pseudo-likelihood on ``SAMPLE`` documents,
labelled by the patterns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.samples import sample_by_hash

#: Documents that the field's weights are fitted on.
SAMPLE = 3_000
KINDS = ("email", "ip", "card", "phone")
ROUNDS = 6

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NODE = re.compile(r"\S+")
_DIGIT_OR_AT = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, kind, end


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern from left to right, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that the patterns find, and matches that their checks drop; neither overlaps within a kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    dropped = []
    for kind, pattern, check in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        for m in pattern.finditer(text):
            (found if check(m.group()) else dropped).append((m.start(), kind, m.end()))
    return sorted(found), sorted(dropped)


@dataclass
class Nodes:
    """The words of some texts that hold a digit or an @, and the links between them."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    adjacent: np.ndarray
    alike: np.ndarray


_FEATURES = 20


def _features(word: str) -> list[bool]:
    n = len(_digits(word))
    letters = any(c.isalpha() for c in word)
    return [
        True, "@" in word, word.startswith("+"), word.startswith("("), word.endswith(")"), "-" in word, "=" in word or '"' in word, letters,
        word.count(".") == 3 and not letters, *(low <= n <= high for low, high in ((0, 0), (1, 2), (3, 3), (4, 6), (7, 7), (8, 9), (10, 13), (14, 19), (20, 1 << 30))),
        letters and n > 3, not letters and n == len(word),
    ]


def find_nodes(texts: list[str]) -> Nodes:
    where, features, adjacent, alike = [], [], [], []
    for i, text in enumerate(texts):
        last: dict[str, int] = {}
        if not _DIGIT_OR_AT.search(text):
            continue
        for m in _NODE.finditer(text):
            word = m.group()
            if not _DIGIT_OR_AT.search(word):
                continue
            left = len(word) - len(word.lstrip("\"'[{<,;:"))
            right = len(word.rstrip("\"'.,;:!?]}>"))
            node, start, end = len(where), m.start() + left, m.start() + max(right, left)
            if where and where[-1][0] == i and not text[where[-1][2] : start].strip(" "):
                adjacent.append((node - 1, node))
            core = text[start:end]
            for key in {core, "~" + re.sub(r"[a-z]+", "a", re.sub(r"[0-9]", "9", core.lower()))}:
                if last.get(key, node - 1) < node - 1:
                    alike.append((last[key], node))
                last[key] = node
            where.append((i, start, end))
            features.append(_features(core))
    at = np.asarray(where, dtype=np.int64).reshape(-1, 3)
    edges = [np.asarray(e, dtype=np.int64).reshape(-1, 2) for e in (adjacent, alike)]
    return Nodes(at[:, 0], at[:, 1], at[:, 2], np.asarray(features, dtype=float).reshape(-1, _FEATURES), *edges)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SkipChainField:
    """Log-potentials: features by label, and pairs of labels on adjacent and on similar words. Label 0 is none."""

    words: np.ndarray
    adjacent: np.ndarray
    alike: np.ndarray

    def labels(self, nodes: Nodes) -> np.ndarray:
        """The likeliest label of each node after ``ROUNDS`` rounds of loopy belief propagation."""
        own = nodes.features @ self.words
        edges = np.concatenate([nodes.adjacent, nodes.alike])
        if not len(edges):
            return own.argmax(axis=1)
        pair = np.concatenate([np.broadcast_to(p, (len(e), *p.shape)) for p, e in ((self.adjacent, nodes.adjacent), (self.alike, nodes.alike))])
        sender, receiver = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        pair = np.exp(np.concatenate([pair, pair.transpose(0, 2, 1)]))
        back = np.roll(np.arange(len(sender)), len(edges))
        messages = np.zeros((len(sender), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, receiver, messages)
            out = _softmax(belief[sender] - messages[back])
            messages = np.log(np.einsum("ei,eij->ej", out, pair) + 1e-300)
            messages -= messages.max(axis=1, keepdims=True)
        belief = own.copy()
        np.add.at(belief, receiver, messages)
        return belief.argmax(axis=1)


def fit_field(texts: list[str]) -> SkipChainField:
    """Weights that make each word's pattern label likeliest given its neighbours' labels (pseudo-likelihood).

    Words of matches that a check dropped are left out: their label is unknown.
    """
    nodes = find_nodes(texts)
    spans = [pattern_spans(t) for t in texts]
    k = len(KINDS) + 1
    labels = np.zeros(len(nodes.text), dtype=np.int64)
    known = np.ones(len(labels), dtype=bool)
    for n, (i, start, end) in enumerate(zip(nodes.text, nodes.start, nodes.end, strict=True)):
        found, dropped = spans[i]
        labels[n] = next((kind + 1 for s, kind, e in found if s < end and start < e), 0)
        known[n] = labels[n] > 0 or not any(s < end and start < e for s, _, e in dropped)
    one = np.eye(k)[labels] * known[:, None]
    near = np.zeros((len(labels), 3 * k))
    np.add.at(near[:, :k], nodes.adjacent[:, 1], one[nodes.adjacent[:, 0]])
    np.add.at(near[:, k : 2 * k], nodes.adjacent[:, 0], one[nodes.adjacent[:, 1]])
    for a, b in (nodes.alike.T, nodes.alike.T[::-1]):
        np.add.at(near[:, 2 * k :], b, one[a])
    x, y = np.column_stack([nodes.features, near])[known], np.eye(k)[labels[known]]
    w = np.zeros((x.shape[1], k))
    step = 1.0 / max(1.0, 0.5 * float((x * x).sum(axis=1).mean()) if len(x) else 1.0)
    speed = np.zeros_like(w)
    for _ in range(400 if len(x) else 0):  # gradient steps with momentum and a small penalty
        speed = 0.9 * speed - step * (x.T @ (_softmax(x @ w) - y) / len(x) + 1e-4 * w)
        w += speed
    f = nodes.features.shape[1]
    return SkipChainField(w[:f], (w[f : f + k] + w[f + k : f + 2 * k].T) / 2, (w[f + 2 * k :] + w[f + 2 * k :].T) / 2)


_CHECKS = (lambda t: _DOMAIN.match(t, t.find("@") + 1) is not None and "@" in t, lambda t: _IP.fullmatch(t) is not None and _is_ip(t), _is_card, _is_phone)
_ALLOWED = (re.compile(r"[A-Za-z0-9._%+@-]+"), re.compile(r"[0-9.]+"), re.compile(r"[0-9 -]+"), re.compile(r"[+(]?[ ().0-9-]+"))


def added_spans(texts: list[str], found: list[list[Span]], field: SkipChainField) -> list[list[Span]]:
    """Runs of adjacent words with one label that pass the kind's check and touch no base span."""
    nodes = find_nodes(texts)
    added: list[list[Span]] = [[] for _ in texts]
    if not len(nodes.text):
        return added
    labels = field.labels(nodes)
    joined = set(nodes.adjacent[:, 1].tolist())
    n = 0
    while n < len(labels):
        last = n
        while last + 1 < len(labels) and last + 1 in joined and labels[last + 1] == labels[n]:
            last += 1
        if labels[n]:
            i, kind = int(nodes.text[n]), int(labels[n]) - 1
            start, end = int(nodes.start[n]), int(nodes.end[last])
            text = texts[i][start:end]
            if _ALLOWED[kind].fullmatch(text) and _CHECKS[kind](text) and not any(s < end and start < e for s, _, e in found[i]):
                added[i].append((start, kind, end))
        n = last + 1
    return added


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


SCHEMA = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def find_personal_data(documents: DataFrame, field: SkipChainField) -> DataFrame:
    """``documents`` with a struct ``found``: base spans by kind, their digest, and all spans.

    A null or empty text has none. Positions count code points, the end is exclusive.
    """

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            base = [pattern_spans(t)[0] for t in texts]
            rows = []
            for own, more in zip(base, added_spans(texts, base, field), strict=True):
                counts = [sum(kind == k for _, kind, _ in own) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_joined(own).encode()).hexdigest(), _joined(own + more)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return documents.withColumn("found", F.pandas_udf(found, SCHEMA)(F.coalesce("text", F.lit(""))))


def personal_data(documents: DataFrame) -> DataFrame:
    """Fit the field on a sample of ``documents`` and search every row."""
    sample = sample_by_hash(documents.select("doc_id", "text").where(F.col("text").isNotNull()), "doc_id", SAMPLE)
    field = fit_field([row.text for row in sample.select("text").collect()])
    return find_personal_data(documents.select("doc_id", "text"), field).select("doc_id", "found.*")
