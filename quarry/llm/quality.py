"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters of four bytes slide over the whole text. The text is cut into chunks that overlap by
a filter's width less one, so no position is lost at a cut; each filter keeps its highest response
of every chunk and then of all chunks, and one logistic unit combines these maxima into a
probability. A filter is a sum of one weight per byte and place; for scoring, two places are folded
into one table, so a position costs two look-ups for all filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 4
CHUNK = 65_536


def text_bytes(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes, with zeros behind so that every text has a position."""
    return np.frombuffer((text or "").encode("utf-8", "replace") + bytes(WIDTH), np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """Filter weights by place and byte, and the logistic unit over the filters' maxima."""

    filters: np.ndarray  # (WIDTH, 256, number of filters)
    combine: np.ndarray
    offset: float

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to the first and to the last two bytes of a position, by the bytes' number."""
        f = self.filters
        return tuple((f[i][None, :, :] + f[i + 1][:, None, :]).reshape(65_536, -1) for i in (0, 2))

    def maxima(self, data: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        best = np.full(self.filters.shape[2], -np.inf, np.float32)
        for at in range(0, len(data) - WIDTH + 1, CHUNK - WIDTH + 1):
            chunk = data[at:at + CHUNK].astype(np.int32)
            two = chunk[:-1] + 256 * chunk[1:]
            best = np.maximum(best, (pairs[0][two[:-2]] + pairs[1][two[2:]]).max(0))
        return best

    def score(self, text: str | None, pairs: tuple[np.ndarray, np.ndarray]) -> float:
        z = np.maximum(self.maxima(text_bytes(text), pairs), 0) @ self.combine + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(sample: pd.DataFrame, filters: int = 8, epochs: int = 12, seed: int = 5) -> QualityModel:
    """Train on a bounded sample of (text, label), on every text as a whole.

    Plain Adam on the logistic loss, both labels weighing the same; the gradient reaches a filter
    at its position of highest response. Without both labels the model returns their share.
    """
    random = np.random.default_rng(seed)
    model = QualityModel((random.normal(0, 0.1, (WIDTH, 256, filters))).astype(np.float32),
                         random.normal(0, 0.3, filters).astype(np.float32), 0.0)
    y = sample["label"].to_numpy(float)
    if len(set(y)) < 2:
        sure = 30.0 if len(y) and y[0] else -30.0 if len(y) else 0.0
        return QualityModel(model.filters, np.zeros(filters, np.float32), sure)
    data = [text_bytes(t) for t in sample["text"]]
    # A good text's beginning is good too: short ones keep the network from missing length.
    short = random.choice(np.flatnonzero(y), min(int(y.sum()), len(y) // 4), replace=False)
    data += [text_bytes(sample["text"].iloc[i][:random.integers(3, 200)]) for i in short]
    y = np.r_[y, np.ones(len(short))]
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    state = [model.filters, model.combine, np.zeros(1, np.float32)]
    moment = [[np.zeros_like(s), np.zeros_like(s)] for s in state]
    step = 0
    for epoch in range(epochs):
        for batch in np.array_split(random.permutation(len(data)), max(1, len(data) // 32)):
            now = QualityModel(state[0], state[1], float(state[2][0]))
            pairs, grads = now.pairs(), [np.zeros_like(s) for s in state]
            for i in batch:
                chunk = data[i].astype(np.int32)
                two = chunk[:-1] + 256 * chunk[1:]
                response = pairs[0][two[:-2]] + pairs[1][two[2:]]
                at = response.argmax(0)
                top = np.maximum(response[at, np.arange(filters)], 0)
                p = 1 / (1 + np.exp(-np.clip(top @ now.combine + now.offset, -30, 30)))
                error = weight[i] * (p - y[i]) / len(batch)
                grads[1] += error * top
                grads[2] += error
                back = error * now.combine * np.where(top > 0, 1, 0.1)
                for k in range(WIDTH):
                    grads[0][k, chunk[at + k], np.arange(filters)] += back
            step += 1
            for s, g, m in zip(state, grads, moment):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                s -= 0.03 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-7)
    return QualityModel(state[0], state[1], float(state[2][0]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that ``text`` is of good quality; NULL counts as an empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = model.pairs()
        for texts in batches:
            yield pd.Series([model.score(t, pairs) for t in texts], dtype=float)

    return score(text)
