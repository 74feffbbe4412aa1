"""Find personal data in texts with built-in Spark functions alone.

E-mail addresses, IP addresses, payment cards and international phone numbers have formats that speak
for themselves; they are always reported. Other numbers are personal only in some formats and some
places: the digits of a phone number without its country code can as well be a part number. For these,
generators with high recall propose spans, and boosted trees judge each by its format and by the words
around it. What scores above its generator's threshold is reported as well. The thresholds are calibrated
on sentences that the trees have not seen, so that nearly all that is reported is personal.

The trees are trained on sentences put together from the lists below. All offsets count code points, ends
are exclusive. Patterns are written so that a text takes time in proportion to its length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
DOMAIN = "[A-Za-z0-9-]++"

#: Kinds that are always reported, in the order in which spans are listed.
KNOWN = {
    # A run of address characters is tried from its start only, or from where the last address ended.
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@{DOMAIN}(?:\.{DOMAIN})++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PARTS = r"^(0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(\.|\z)){4}\z"

#: Generators of spans for the trees to judge. None reaches into what the patterns above report.
PROPOSED = {
    # Phone numbers without country code, identity numbers - and dates, prices, part numbers.
    "number": r"(?<![0-9A-Za-z_@/.+-])(?<!\+[0-9 ().-]{1,16})(?![0-9]++(?:\.[0-9]++){3})"
              r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}+(?![0-9A-Za-z_@/]|[ -][0-9])",
    # Bank accounts: a country, check digits and the account.
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![0-9A-Za-z])",
    # E-mail addresses spelled out so that programs miss them.
    "address": rf"(?i)(?<![{LOCAL}])[{LOCAL}]++ ?(?:\(at\)|\[at\]| at ) ?{DOMAIN}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?{DOMAIN})++",
}

#: Words before a span that speak for personal data, and words that speak against it.
PERSONAL = ["phone", "call", "tel", "fax", "mobile", "cell", "telefon", "anruf", "llame", "appelez", "ssn",
            "social security", "passport", "iban", "account", "konto", "compte", "cuenta", "contact", "mail", "write to"]
OTHER = ["order", "invoice", "isbn", "version", "item", "serial", "part", "page", "article", "model", "build", "ref"]
UNITS = r"^ ?(%|€|\$|£|km|kg|mm|cm|usd|eur|bytes|years|people)"

#: How training sentences write spans (9 stands for any digit, A for any capital, ## for check digits) and which are personal:
#: always, unless a word speaks against it, or only after a word that speaks for it. The rest never is.
FORMATS = {
    "unless": ["(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "999-99-9999", "(0999) 999999",
               "name [at] mail [dot] org", "name(at)mail.example.com", "name at mail dot net",
               "AA## 9999 9999 9999 9999 99", "AA##AAAA99999999999999"],
    "only": ["9999999999", "09999999999", "0999 9999999", "099 99999999", "999 99 99 99", "999-9999", "99 99 99 99 99",
             "AA99 9999 9999 9999 9999 99", "AA99AAAA99999999999999"],
    "never": ["9999-99-99", "99.99.9999", "9999-9999", "9999 9999", "999 999 999", "9999999", "99999999", "9999 9999 9999",
              "978-9-99-999999-9", "99999-99999", "999999999999999", "1.999.999.999", "9999.99.99", "look at example.com",
              "AA99AAAAAAAAAAAAA", "99 999 999", "999 999 999 999", "9.9999999"],
}
SENTENCES = 12_000
PRECISION = 0.99
FEATURES = ("kind", "digits", "groups", "first", "last", "bracket", "dotted", "cue", "unit", "proof")
ROUNDS = 12
DEPTH = 4
STEP = 0.7
#: Spans whose offsets are summed up together; keeps texts with very many spans fast.
BLOCK = 500


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sums_before(lengths: Column) -> Column:
    """Per element of a non-empty array: the sum of all elements before it."""
    empty = F.array().cast("array<int>")
    start = lambda: F.struct(F.lit(0).alias("sum"), empty.alias("all"))
    block = lambda b: F.aggregate(F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK)), start(), lambda a, n: F.struct(
        (a["sum"] + n).alias("sum"), F.array_append(a["all"], a["sum"]).alias("all")))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")), block)
    return F.aggregate(blocks, start(), lambda a, b: F.struct(
        (a["sum"] + b["sum"]).alias("sum"),
        F.concat(a["all"], F.transform(b["all"], lambda n: n + a["sum"])).alias("all")), lambda a: a["all"])


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: an array of start, end, text and the text just before and after."""
    def placed(gaps: Column, found: Column) -> Column:
        lengths = F.transform(found, lambda f, i: F.length(f) + F.length(gaps[i]))
        return _let(_let(lengths, _sums_before), lambda before: F.transform(found, lambda f, i: F.struct(
            (before[i] + F.length(gaps[i])).alias("start"),
            (before[i] + F.length(gaps[i]) + F.length(f)).alias("end"), f.alias("text"),
            F.right(gaps[i], F.lit(30)).alias("before"), F.left(gaps[i + 1], F.lit(12)).alias("after"))))

    def located(found: Column) -> Column:
        return F.when(F.size(found) > 0, _let(F.split(text, pattern, -1), lambda gaps: placed(gaps, found)))

    none = F.array().cast("array<struct<start:int,end:int,text:string,before:string,after:string>>")
    return F.coalesce(_let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located), none)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, span: Column) -> Column:
    """Whether a match of a known kind is real."""
    text = span["text"]
    if kind == "ip":
        return text.rlike(IP_PARTS)
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def _account_rest(text: Column) -> Column:
    """What a bank account leaves when divided by 97, its first four characters last: 1 if the check digits are right."""
    plain = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(
        F.when(value(c) > 9, a * 100 + value(c)).otherwise(a * 10 + value(c)) % 97).cast("int"))


def _features(kind: str, span: Column) -> Column:
    """A proposed span by small numbers: its format, and what the words around it speak for."""
    text, before = span["text"], F.lower(span["before"])
    groups = F.filter(F.split(text, "[^0-9]+"), lambda g: g != "")
    ends = lambda words: before.rlike(rf"(?<![a-z])({'|'.join(words)})[^0-9;!?]{{0,14}}\z")
    proof = {"account": _account_rest(text) == 1, "address": text.rlike(r"[(\[]| dot ")}.get(
        kind, before.rlike("[a-z]{2}[0-9]{2} ?([0-9]{4} )*\\z"))
    flags = {"bracket": text.startswith("("), "dotted": text.contains("."), "unit": F.lower(span["after"]).rlike(UNITS),
             "proof": proof}
    size = lambda group: F.coalesce(F.length(group), F.lit(0))
    return F.struct(
        F.lit(list(PROPOSED).index(kind)).alias("kind"), F.length(_digits(text)).alias("digits"), F.size(groups).alias("groups"),
        size(F.try_element_at(groups, F.lit(1))).alias("first"), size(F.try_element_at(groups, F.lit(-1))).alias("last"),
        F.when(ends(OTHER), 0).when(ends(PERSONAL), 2).otherwise(1).alias("cue"),
        *[flag.cast("int").alias(name) for name, flag in flags.items()])


def _proposals(text: Column) -> Column:
    """All spans that the generators propose, with their features."""
    return F.concat(*[F.transform(matches(text, pattern), partial(_proposal, kind)) for kind, pattern in PROPOSED.items()])


def _proposal(kind: str, span: Column) -> Column:
    return F.struct(_features(kind, span).alias("features"), span.alias("span"))


@dataclass(frozen=True)
class Tree:
    """A leaf with its value, or a feature, the most it may be on the left, and both sides."""

    value: float = 0.0
    feature: str | None = None
    most: int = 0
    sides: tuple[Tree, Tree] | None = None

    def column(self, features: Column) -> Column:
        if self.sides is None:
            return F.lit(self.value)
        left, right = (side.column(features) for side in self.sides)
        return F.when(features[self.feature] <= self.most, left).otherwise(right)

    def __call__(self, cell: dict) -> float:
        return self.value if self.sides is None else self.sides[cell[self.feature] > self.most](cell)


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees, and for each generator the least sum of their values that is reported."""

    trees: tuple[Tree, ...]
    least: dict[str, float]

    def score(self, features: Column) -> Column:
        return sum((t.column(features) for t in self.trees), F.lit(0.0))


def _grow(cells: Sequence[dict], depth: int) -> Tree:
    """A regression tree by Newton steps on the logistic loss; cells carry their gradient and curvature."""
    def gain(part: Sequence[dict]) -> float:
        return sum(c["gradient"] for c in part) ** 2 / (sum(c["curve"] for c in part) + 1)

    best = (gain(cells) + 1e-6, None)
    for feature in FEATURES if depth else ():
        for most in sorted({c[feature] for c in cells})[:-1]:
            sides = [[c for c in cells if (c[feature] > most) == right] for right in (False, True)]
            best = max(best, (sum(map(gain, sides)), (feature, most)), key=lambda b: b[0])
    if best[1] is None:
        return Tree(STEP * sum(c["gradient"] for c in cells) / (sum(c["curve"] for c in cells) + 1))
    feature, most = best[1]
    sides = tuple(_grow([c for c in cells if (c[feature] > most) == right], depth - 1) for right in (False, True))
    return Tree(feature=feature, most=most, sides=sides)


def boost(cells: Sequence[dict]) -> tuple[Tree, ...]:
    """Boosted trees over cells: rows of equal features with their numbers of personal and other spans."""
    trees: list[Tree] = []
    scores = [0.0] * len(cells)
    for _ in range(ROUNDS):
        rows = []
        for cell, score in zip(cells, scores):
            p = 1 / (1 + math.exp(-score))
            n = cell["personal"] + cell["other"]
            rows.append(cell | {"gradient": cell["personal"] - n * p, "curve": n * p * (1 - p)})
        trees.append(_grow(rows, DEPTH))
        scores = [s + trees[-1](c) for s, c in zip(scores, cells)]
    return tuple(trees)


def calibrate(cells: Sequence[dict], trees: Sequence[Tree], precision: float) -> float:
    """The least score from which on at least ``precision`` of the spans are personal."""
    scored = sorted(((sum(t(c) for t in trees), c["personal"], c["other"]) for c in cells), reverse=True)
    least, personal, other = math.inf, 0, 0
    for i, (score, yes, no) in enumerate(scored):
        personal, other = personal + yes, other + no
        last = i + 1 == len(scored) or scored[i + 1][0] < score
        if last and personal and personal >= precision * (personal + other):
            least = score
    return least


def training_sentences(spark: SparkSession, count: int = SENTENCES) -> DataFrame:
    """Made-up sentences with one span each: id, text and personal, 1 if the span is personal data."""
    def pick(values: Sequence[Column], salt: int) -> Column:
        return F.element_at(F.array(*values), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))

    pair = lambda text, role: F.struct(F.lit(text).alias("text"), F.lit(role).alias("role"))
    texts = lambda *values: [F.lit(v) for v in values]
    formats = [pair(f, when) for when, listed in FORMATS.items() for f in listed]
    plain = ["and", "the", "with", "de", "is", "on"] * 4
    cues = [pair(c, role) for role, words in {"for": PERSONAL, "against": OTHER, "none": plain}.items() for c in words]
    drawn = lambda c, i, n: F.pmod(F.xxhash64("id", i), F.lit(n)).cast("int")
    filled = F.array_join(F.transform(F.split("format.text", ""), lambda c, i: F.when(c == "9", drawn(c, i, 10).cast("string"))
                                      .when(c == "A", F.char(drawn(c, i, 26) + 65)).otherwise(c)), "")
    checked = F.replace(filled, F.lit("##"), F.lpad((98 - _account_rest(F.replace(filled, F.lit("##"), F.lit("00")))).cast("string"), 2, "0"))
    made = spark.range(count).select("id", pick(formats, 1).alias("format"), pick(cues, 2).alias("cue"))
    personal = F.when(F.col("format.role") == "only", F.col("cue.role") == "for").otherwise(
        (F.col("format.role") == "unless") & (F.col("cue.role") != "against"))
    return made.select("id", F.concat(
        F.lit("so far "), "cue.text", pick(texts(" ", ": ", " no. ", " "), 3),
        F.when(F.contains("format.text", F.lit("##")), checked).otherwise(filled),
        pick(texts(" and more", ".", ", then", " today"), 4)).alias("text"), personal.cast("int").alias("personal"))


def train(spark: SparkSession, precision: float = PRECISION) -> PersonalDataModel:
    """Train on three quarters of the made-up sentences and calibrate on the rest.

    Spans of equal features are counted by Spark. Only these counts reach its driver; how many there
    are follows from the formats and words listed, not from any data.
    """
    sentences = training_sentences(spark)
    seen = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(4)) > 0
    counted = (sentences.select(seen.alias("seen"), "personal", F.explode(_proposals(F.col("text"))).alias("f"))
               .select("seen", "personal", "f.features.*").groupBy("seen", *FEATURES)
               .agg(F.sum("personal").alias("personal"), F.sum(1 - F.col("personal")).alias("other")))
    cells = [r.asDict() for r in counted.orderBy("seen", *FEATURES).collect()]
    trees = boost([c for c in cells if c["seen"]])
    return PersonalDataModel(trees, {kind: calibrate([c for c in cells if not c["seen"] and c["kind"] == i], trees, precision)
                                     for i, kind in enumerate(PROPOSED)})


def personal_spans(text: Column, model: PersonalDataModel) -> Column:
    """Personal data in ``text``: an array of (kind, start, end), by kind as listed above, then by start.

    A NULL or empty text has none.
    """
    def shown(kind: Column, span: Column) -> Column:
        return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    known = [F.transform(F.filter(matches(text, pattern), partial(_valid, kind)), partial(shown, F.lit(kind)))
             for kind, pattern in KNOWN.items()]
    # One list of all proposals: the trees are long, so the plan holds them once.
    judged = F.filter(_proposals(text), lambda p: model.score(p["features"]) >= F.element_at(
        F.array(*[F.lit(model.least[kind]) for kind in PROPOSED]), p["features"]["kind"] + 1))
    kinds = F.array(*map(F.lit, PROPOSED))
    found = [*known, F.transform(judged, lambda p: shown(F.element_at(kinds, p["features"]["kind"] + 1), p["span"]))]
    return F.when(text.isNotNull(), F.concat(*found)).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))
