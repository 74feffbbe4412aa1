"""Source divergence, spelling variants and personal data against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import personal_data
from quarry.llm.divergence import audit_sources
from quarry.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, lang string, source string, value string, n long"


def edits(word, letters):
    yield from (word[:i] + word[i + 1:] for i in range(len(word)))
    yield from (word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters)
    yield from (word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters)


@pytest.fixture(scope="module")
def mixed_docs(spark):
    """Texts over a small alphabet, so that words repeat and are near each other, and odd rows."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("aabcé", k=pick.randint(3, 8)))
    words = [word() for _ in range(40)]
    slip = lambda w: pick.choice(list(edits(w, "ab"))) if pick.random() < 0.3 else w
    rows = [(i, " ".join(map(slip, pick.choices([*words, word().upper()], range(1, 42), k=60))), pick.choice(["en", "fr", None]),
             pick.choice(["s1", "s2", "s3", None]), "x", None) for i in range(80)]
    rows += [(90, None, "en", "s9", None, 1), (91, "", None, None, None, 1), (None, "aaaa bbbb", "de", "s1", "y", 2),
             (92, "Ünï 漢字 x-1y_z~" * 500, "fr", "s1", None, None), rows[0]]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_source_differences_equal_the_definition(mixed_docs):
    rows, docs = mixed_docs
    least, prior, top = 3, 5, 6
    counts, docs_with = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs_with[lang or ""].update(set(terms))
    expected = set()
    for lang, seen in docs_with.items():
        kept = [t for t, n in seen.items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + prior) // (total + prior * len(kept)) for t in kept}

        mine = {s: c for (at, s), c in counts.items() if at == lang}
        overall = shares(sum(mine.values(), Counter()))
        for source, count in mine.items():
            p = shares(count)
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), s) for s, q in
                           ((s, shares(c)) for s, c in mine.items() if s != source))
            terms = sorted((overall[t] - p[t], t) for t in kept if count[t] and p[t] > overall[t])[:top]
            expected |= {(lang, source, part, item, -value, rank + 1) for part, found in (("pair", pairs), ("term", terms))
                         for rank, (value, item) in enumerate(found)}
    got = [tuple(r) for r in audit_sources(docs, min_docs=least, prior=prior, top=top).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_variants_equal_a_search_over_all_edits(mixed_docs):
    rows, docs = mixed_docs
    counts = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), w) for _, text, *_ in rows
                     for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}
    near = {w: {v for v in edits(w, "abcéÉ") if v in words and v != w} for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    got = spelling_variants(docs, min_count=2).collect()
    assert len(got) == len(words) and len(form) > 5
    for r in got:
        root = r.word
        while root in form:
            root = form[root]
        assert tuple(r) == (r.word, form.get(r.word), root, words[r.word], len(near[r.word]), words.get(form.get(r.word)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_sources(none).count() == spelling_variants(none).count() == 0


# All addresses, numbers and accounts below are made up for the tests.
@pytest.fixture(scope="module")
def model(spark):
    return personal_data.train(spark)


def spans_of(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = rows.select("id", personal_data.personal_spans(F.col("text"), model).alias("s")).collect()
    return [[tuple(s) for s in r.s] for r in sorted(found)]


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(number):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, real) in tests.items()
            for m in re.finditer(pattern, text or "") if real(m.group())]


def test_known_kinds_equal_plain_patterns(spark, model):
    pick = random.Random(11)
    parts = ["a", "é", "漢", "@", ".", "..", "b.c", "@d.e", "_", "-", " ", "+", "+1", "(2)", "0", "255", "256", "007", "1.2.3.4",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "555 0147", "\n", "x@y.org", "%"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "a" * 5_000, "1 " * 50_000, "a@b" + ".c" * 50_000, "+1 555 0100 0147, " * 3_000, "9" * 5_000]
    for text, found in zip(texts, spans_of(spark, model, texts)):
        assert [s for s in found if s[0] in personal_data.KNOWN] == plain_spans(text)


def test_other_numbers_depend_on_format_and_place(spark, model):
    personal = ["call me at (212) 555-0147 today", "my ssn 123-45-6789.", "write to jane [at] mail [dot] org now",
                "account DE89 3704 0044 0532 0130 00 is mine", "tel 2125550147"]
    other = ["order 212-555-0147 is late", "on 2024-05-17 we met", "look at example.com for more", "pi is 3.1415926535",
             "serial 2125550147", "part 4404 4404 4404", "in 1999-2003", "card 4111 1111 1111 1112"]
    found = spans_of(spark, model, personal + other)
    assert [[personal[i][s:e] for _, s, e in spans] for i, spans in enumerate(found[:len(personal)])] == [
        ["(212) 555-0147"], ["123-45-6789"], ["jane [at] mail [dot] org"], ["DE89 3704 0044 0532 0130 00"], ["2125550147"]]
    assert found[len(personal):] == [[]] * len(other)


def test_held_out_sentences(spark, model):
    """Sentences that training has not drawn: nearly all that is reported is personal, and most of that is found."""
    rows = personal_data.training_sentences(spark, 16_000).filter("id >= 12000")
    hit = F.size(personal_data.personal_spans(F.col("text"), model)) > 0
    n = {(r.personal, r.hit): r["count"] for r in rows.groupBy("personal", hit.alias("hit")).count().collect()}
    assert n[1, True] / (n[1, True] + n.get((0, True), 0)) > 0.97
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) > 0.8
