"""Toxicity scores from a subsequence string kernel and a support vector machine.

Strings are windows of ten characters. Two windows are alike when they share *gapped* triples of
characters: a triple may spread over six characters and weighs less the wider it spreads, so an
insult with a letter dropped in, swapped out or pushed apart still shares most triples with the
insult. A Nyström map over landmark windows turns the kernel into a few hundred features, on which
a linear support vector machine is trained.

Labels mark whole texts, not windows. Training therefore starts from character runs that
toxic texts share and clean ones hardly have, and then repeats: score every text, take each toxic text's best windows as
toxic and each clean text's best windows as clean, train again. A text scores as its best window.

The kernel is a dot product over triples, so the trained machine folds into one weight per triple:
scoring needs no landmark, is exact, and costs a few table look-ups per character of the whole text.
Words spelled out letter by letter are scored a second time, joined up.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = 128
SIGN = 28
#: First of the symbols, and their number, that other scripts are spread over.
SPREAD = 64
#: Characters below this are looked up in a table; those beyond, such as Chinese ones, hardly have letter case.
LISTED = 0x3040
#: A word spelled out letter by letter, with spaces or signs between.
SPELLED = re.compile(r"(?<!\w)(?:[^\W\d_][\W_]{1,3}){3,}[^\W\d_](?!\w)")
#: Offsets of the second and third character of a triple, and the weight of its spread.
TRIPLES = [(a, b, 0.7 ** (b - 2)) for b in range(2, 6) for a in range(1, b)]
STARTS = 5  # triples of a window start at its first five characters
WINDOW = STARTS + 5
SEED_RUN = 5
SEED_ODDS = 10  # how many times likelier a starting run is in toxic texts


def _symbol_table() -> np.ndarray:
    """Symbol of each character below ``LISTED``, in lower case: space 0, a-z 1-26, digits 27, other signs
    28 and 30, the letters from U+00DF to U+00FF 31-63, Latin letters beyond them by their base letter,
    letters and vowel signs of other scripts 64-127 by code point."""
    table = np.full(LISTED, SIGN, np.int32)
    for code in range(LISTED):
        char = chr(code).lower()[0]
        base = unicodedata.normalize("NFD", char)[0]
        if char.isspace():
            table[code] = 0
        elif 0xDF <= ord(char) <= 0xFF and char.isalpha():
            table[code] = 31 + ord(char) - 0xDF
        elif "a" <= base <= "z":
            table[code] = ord(base) - 96
        elif char.isdigit():
            table[code] = 27
        elif code >= 0x250:
            table[code] = SPREAD + ord(char) % SPREAD if unicodedata.category(char)[0] in "LM" else 30
        elif char.isalpha():
            table[code] = 29
    return table


TABLE = _symbol_table()


def symbols(text: str | None) -> np.ndarray:
    """The text as symbols, with a space before and room for one window behind."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    known = TABLE[np.minimum(codes, LISTED - 1)]
    beyond = codes >= LISTED
    known[beyond] = SPREAD + codes[beyond] % SPREAD
    return np.concatenate([[0], known, np.zeros(WINDOW, np.int32)]).astype(np.int32)


def triple_ids(codes: np.ndarray, a: int, b: int) -> np.ndarray:
    n = len(codes) - WINDOW + STARTS
    return (codes[:n] * SYMBOLS + codes[a:n + a]) * SYMBOLS + codes[b:n + b]


def window_scores(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of the window at each position: the summed weights of its gapped triples."""
    each = np.zeros(len(codes) - WINDOW + STARTS, np.float32)
    for a, b, fade in TRIPLES:
        each += np.float32(fade) * weights[triple_ids(codes, a, b)]
    return sum(each[i:len(each) - STARTS + 1 + i] for i in range(STARTS))


def window_features(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triple ids and weights of windows given as rows of ``WINDOW`` symbols."""
    ids, fades = [], []
    for start in range(STARTS):
        for a, b, fade in TRIPLES:
            ids.append((windows[:, start] * SYMBOLS + windows[:, start + a]) * SYMBOLS + windows[:, start + b])
            fades.append(fade)
    return np.stack(ids, 1), np.array(fades, np.float32)


def kernel(windows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Subsequence kernel between two sets of windows."""
    ids, fades = window_features(landmarks)
    used, ids = np.unique(ids, return_inverse=True)
    row = np.full(SYMBOLS ** 3, len(used), np.int32)  # triples of no landmark share one empty row
    row[used] = np.arange(len(used))
    space = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(space, (ids.reshape(len(landmarks), -1), np.arange(len(landmarks))[:, None]), fades)
    ids, fades = window_features(windows)
    out = np.zeros((len(windows), len(landmarks)), np.float32)
    for k, fade in enumerate(fades):
        out += fade * space[row[ids[:, k]]]
    return out


def train_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear machine under squared hinge loss, by Newton steps on the active rows."""
    w = np.zeros(x.shape[1])
    active = np.ones(len(y), bool)
    for _ in range(30):
        xa = x[active] * cost[active, None]
        w = np.linalg.solve(xa.T @ x[active] + ridge * np.eye(x.shape[1]), xa.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def seed_positions(texts: list[str], toxic: np.ndarray) -> list[list[int]]:
    """Per text, where runs start that several toxic texts share and clean texts hardly have."""
    lowered = [" " + re.sub(r"\s", " ", t.lower()) + " " for t in texts]
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(lowered, toxic):
        seen[int(label)].update({text[i:i + SEED_RUN] for i in range(len(text) - SEED_RUN + 1)})
    least = max(3, toxic.sum() // 100)
    odds = SEED_ODDS * toxic.sum() / max(1, (~toxic).sum())
    shared = {run for run, n in seen[1].items() if n >= least and n >= odds * (seen[0][run] + 0.5)}
    return [[i for i in range(len(t) - SEED_RUN + 1) if t[i:i + SEED_RUN] in shared] if label else []
            for t, label in zip(lowered, toxic)]


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per gapped triple, and the line that turns a window's score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        text = text or ""
        spelled = "".join(" " + re.sub(r"[\W_]", "", word) for word in SPELLED.findall(text))
        best = float(window_scores(symbols(text + spelled), self.weights).max())
        return float(1 / (1 + np.exp(-np.clip(self.slope * best + self.offset, -30, 30))))


def train(sample: pd.DataFrame, landmarks: int = 400, rounds: int = 4, seed: int = 7) -> ToxicityModel:
    """Train on a bounded sample of (text, label). Without both labels, every text scores 0."""
    toxic = sample["label"].to_numpy(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(SYMBOLS ** 3, np.float32), 0.0, -30.0)
    random = np.random.default_rng(seed)
    texts = [t for t in sample["text"]]
    codes = [symbols(t) for t in texts]
    cut = lambda i, at: codes[i][at:at + WINDOW]
    last = [len(c) - WINDOW for c in codes]
    seeds = seed_positions(texts, toxic)
    positive = [cut(i, min(max(0, at - 1), last[i])) for i, found in enumerate(seeds) for at in found[:40]]
    positive = positive or [cut(i, 0) for i in np.flatnonzero(toxic)]
    clean = np.flatnonzero(~toxic)
    negative = [cut(i, random.integers(last[i] + 1)) for i in clean for _ in range(max(4, 8000 // len(clean)))]
    for _ in range(rounds):
        pos, neg = (np.unique(np.array(x), axis=0) for x in (positive, negative))
        pool = [p[random.choice(len(p), min(len(p), landmarks // 2), replace=False)] for p in (pos, neg)]
        marks = np.unique(np.concatenate(pool), axis=0)
        values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
        keep = values > 1e-3 * values.max()
        nystroem = vectors[:, keep] / np.sqrt(values[keep])
        x = kernel(np.concatenate([pos, neg]), marks) @ nystroem
        x = np.hstack([x, np.ones((len(x), 1))])
        y = np.r_[np.ones(len(pos)), -np.ones(len(neg))]
        w = train_svm(x, y, np.where(y > 0, 0.2 * len(neg) / len(pos), 1.0))
        ids, fades = window_features(marks)
        weights = np.zeros(SYMBOLS ** 3)
        np.add.at(weights, ids, (nystroem @ w[:-1])[:, None] * fades)
        weights = weights.astype(np.float32)
        scores = [window_scores(c, weights) for c in codes]
        best = np.array([s.max() for s in scores])
        positive, fresh = [], []
        line = (np.median(best[toxic]) + np.median(best[~toxic])) / 2
        for i, s in enumerate(scores):
            if toxic[i]:
                tops = np.flatnonzero(s >= max(line, 0.8 * best[i]))[:40]
                positive += [cut(i, at) for at in (tops if len(tops) else [s.argmax()])]
            else:
                fresh += [cut(i, at) for at in np.argsort(s)[-3:]]
        negative = [*negative, *fresh]
    return ToxicityModel(weights, *probability_line(best, toxic))


def probability_line(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the cut that errs least on the sample."""
    order = np.argsort(best)
    errors = np.r_[0, np.cumsum(toxic[order])] + np.r_[0, np.cumsum(~toxic[order])][-1] - np.r_[0, np.cumsum(~toxic[order])]
    ends = np.flatnonzero(errors == errors.min())
    edge = np.r_[best[order][0], best[order], best[order][-1]]
    cut = (edge[ends[0]] + edge[ends[-1] + 1]) / 2
    slope = 4 / max(np.median(best[toxic]) - cut, 1e-3)
    return slope, -slope * cut


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; NULL and empty texts are scored as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)
