"""Find credentials in texts: known shapes, and strings too random to be language.

Known shapes are assignments to password-like names, cloud access keys and long hexadecimal
strings. On top of them, runs of one character class (hexadecimal, base64) are searched with a
sliding window: where the Shannon entropy of the window reaches the class's threshold, its
characters are part of a span. The entropy follows from the window's character counts, which a
step changes in two places only. Words and names of letters alone, and strings on the allow-list (UUIDs,
web addresses, lower-case identifiers by default), are never reported by the entropy search; known shapes always are.

A NULL or empty text has no spans. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED = 8

#: Strings that look random but are public: UUIDs, paths and addresses, plain identifiers.
ALLOWED = (
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(https?:)?/[a-z0-9_/-]*",
    r"[a-z]+([_-]([a-z]+[0-9]{0,4}|[0-9]+))+",
)

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class CharClass:
    """A class of characters, the window slid over its runs and the least entropy of a secret."""

    chars: str
    window: int
    bits: float


CLASSES = (CharClass("0-9a-fA-F", 24, 3.0), CharClass("A-Za-z0-9+/_-", 20, 3.8))


def random_spans(run: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Merged spans of the windows of ``run`` whose entropy is at least ``bits`` per character."""
    if len(run) < window:
        return
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, start, end = 0.0, None, 0
    limit = window * (math.log2(window) - bits) + 1e-9
    for i, char in enumerate(run):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= window:
            n = counts[run[i - window]]
            counts[run[i - window]] = n - 1
            total += weight[n - 1] - weight[n]
        if i >= window - 1 and total <= limit:
            first = i - window + 1
            if start is not None and first > end:
                yield start, end
                start = None
            start = first if start is None else start
            end = i + 1
    if start is not None:
        yield start, end


def one_case(run: str) -> bool:
    """Whether ``run`` is letters whose case changes as seldom as in words and names."""
    return run.isalpha() and 4 * sum(a.isupper() != b.isupper() for a, b in zip(run, run[1:])) < len(run)


class Scanner:
    """All patterns, compiled once per task."""

    def __init__(self, classes: Sequence[CharClass] = CLASSES, allowed: Sequence[str] = ALLOWED):
        self.runs = [(c, re.compile(f"(?<![{c.chars}])[{c.chars}]{{{c.window},}}")) for c in classes]
        self.allowed = re.compile("|".join(f"(?:{a})" for a in allowed)) if allowed else None

    def known(self, text: str) -> list[tuple[int, int, int]]:
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
                 if m.end(2) - m.start(2) >= MIN_ASSIGNED]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]

    def random(self, text: str) -> Iterator[tuple[int, int, int]]:
        for kind, pattern in self.runs:
            for m in pattern.finditer(text):
                run = m.group()
                if one_case(run) or run.isdigit() or self.allowed and self.allowed.fullmatch(run):
                    continue
                for start, end in random_spans(run, kind.window, kind.bits):
                    yield m.start() + start, 3, m.start() + end

    def __call__(self, text: str | None) -> list[dict]:
        if not text:
            return []
        known = sorted(self.known(text))
        added: list[tuple[int, int, int]] = []
        reach, seen = 0, 0  # where the spans that start no later end at most
        for start, kind, end in sorted(self.random(text)):
            while seen < len(known) and known[seen][0] <= start:
                reach, seen = max(reach, known[seen][2]), seen + 1
            if end > reach:
                added.append((start, kind, end))
                reach = end
        return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(known + added)]


def secret_spans(text: Column, classes: Sequence[CharClass] = CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans of ``text`` that hold secrets, as an array of (kind, start, end) by start and kind.

    An entropy span inside another span is left out, as it adds nothing to it.
    """
    @F.pandas_udf(SPAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(classes, allowed)
        for texts in batches:
            yield pd.Series([scanner(t) for t in texts], dtype=object)

    return scan(text)


def redact(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` brought in line.

    All rows and columns stay. Overlapping spans are replaced together. Texts without secrets,
    NULL ones included, stay as they are, with the ``n_chars`` they had.
    """
    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner()
        for texts in batches:
            yield pd.Series([replace_spans(t, scanner(t), mark) for t in texts], dtype=object)

    # One struct column: both parts below come from a single scan of the text.
    cleaned = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "text"],
                          F.struct("text", clean("text").alias("clean")).alias("text"))
    changed = ~F.col("text.text").eqNullSafe(F.col("text.clean"))
    columns = {"text": F.col("text.clean").alias("text"),
               "n_chars": F.when(changed, F.length("text.clean").cast("long"))
               .otherwise(F.col("n_chars") if "n_chars" in docs.columns else F.lit(None)).alias("n_chars")}
    return cleaned.select(*[columns.get(c, F.col(f"`{c}`")) for c in docs.columns])


def replace_spans(text: str | None, spans: list[dict], mark: str) -> str | None:
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], mark]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
