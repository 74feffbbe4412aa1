from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import lm_score, mixing, packing, passages, quality, secret_scan, simhash, toxicity
from quarry.llm.components import connected_components
from quarry.llm.queries import tokenizer_file
from quarry.llm.samples import labelled_texts

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7" * 8
TOKEN = "zT9-kQ2mXw84LrPv" + "B6nYd3Hs"


def spans(docs):
    rows = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s")).collect()
    return {r.doc_id: [tuple(s) for s in r.s] for r in rows}


def test_secrets_of_every_kind_with_code_point_offsets(make_docs):
    found = spans(make_docs([
        (1, 'é Password: "hunter2hunter2" end', None), (2, f"id {KEY}.", None), (3, "x " + "0f" * 20, None),
        (4, "password=short", None), (5, f"see {TOKEN} there", None), (6, None, None), (7, "", None),
        (8, "id 123e4567-e89b-12d3-a456-426614174000 is a public number", None),
        (9, "token=a token=abcdefgh1 secret = '12345678'", None)]))
    assert found[1] == [("assign", 2, 27)]
    assert found[2] == [("access", 3, 23)]
    assert found[3] == [("hex", 2, 42)]
    assert found[4] == found[6] == found[7] == found[8] == []
    assert found[5] == [("entropy", 4, 4 + len(TOKEN))]
    assert found[9] == [("assign", 8, 23), ("assign", 24, 42)]


def test_random_parts_do_not_pass_as_identifiers():
    # The keys are made up for the test.
    scan = secret_scan.Scanner()
    for key in ("key-3ax6xnjp29jd6fds4gc373sgvjxteol0", "live_q8z1mw5kx0v7r2tb9ycn4hj6"):
        assert [(s["kind"], s["start"]) for s in scan(f"see {key} there")] == [("entropy", 4)]
    for name in ("quarterly_budget-report_final-v2_2024", "export-customer_invoices-by-week-sha256"):
        assert scan(f"see {name} there") == []


def test_many_keys_and_keys_of_letters():
    # The keys are made up for the test.
    pick = random.Random(9)
    scan = secret_scan.Scanner()
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(pick.choices(letters, k=32)) for _ in range(30_000)]
    started = time.monotonic()
    found = scan(" ".join(keys))
    assert time.monotonic() - started < 30 and len(found) > 29_000
    for name in ("InternalServerErrorExceptionHandler", "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT", "getUserNameFromDatabaseConnection"):
        assert scan(f"see {name} there") == []


def test_samples_never_lose_a_label_silently(spark, make_docs, words):
    docs = make_docs([(i, words(i, 5 if i % 3 else 400), "s") for i in range(60)])
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(60)], "doc_id long, toxic int")
    found = labelled_texts(docs, labels, "toxic", F.lit(True), 15, 200)
    assert found["label"].tolist().count(0) == found["label"].tolist().count(1) == 15
    only_long = labels.filter("toxic = 0 OR doc_id % 3 = 0")
    with pytest.raises(ValueError, match="toxic"):
        labelled_texts(docs, only_long, "toxic", F.lit(True), 15, 200)
    assert labelled_texts(docs, labels.filter("toxic = 0"), "toxic", F.lit(True), 15, 200)["label"].nunique() == 1


def test_window_entropy_equals_the_definition():
    pick = random.Random(3)
    for _ in range(50):
        run = "".join(pick.choices("abcdef0123", k=pick.randint(8, 40)))
        expected = set()
        for i in range(len(run) - 7):
            part = Counter(run[i:i + 8]).values()
            if -sum(n / 8 * math.log2(n / 8) for n in part) >= 2.5 - 1e-9:
                expected |= set(range(i, i + 8))
        got = {i for a, b in secret_scan.random_spans(run, 8, 2.5) for i in range(a, b)}
        assert got == expected


def test_redaction_leaves_no_secret_and_no_other_change(make_docs, odd_docs):
    docs = make_docs([(1, f"a password={TOKEN} b", "s"), (2, "clean", "s"), (3, None, "s")])
    rows = {r.doc_id: r for r in secret_scan.redact(docs).collect()}
    assert rows[1].text == "a [REDACTED] b" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == "clean" and rows[3].text is None
    assert secret_scan.redact(odd_docs).exceptAll(odd_docs).count() == 0


def brute_groups(rows):
    """Fingerprints bit by bit and groups by comparing every pair."""
    def print_of(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    prints = [print_of(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in group}
    return Counter((rows[i][0], prints[i], least[group[i]]) for i in range(len(rows)))


def test_near_duplicates_equal_all_pairs(make_docs, odd_docs, words):
    base = words(50, 300)
    rows = [(100 + i, base.replace(" ", f" x{i} ", 1), "s") for i in range(8)]
    docs = odd_docs.unionByName(make_docs(rows))
    got = simhash.near_duplicate_groups(docs).collect()
    expected = brute_groups([(r.doc_id, r.text) for r in docs.filter("doc_id is null or doc_id != 23").collect()])
    assert Counter((r.doc_id, r.point & (1 << 64) - 1, r.component_id) for r in got if r.doc_id != 23) == expected
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted({k[2] for k in expected if k[2] is not None} | {23})


def test_bk_tree_links_a_shard_like_all_pairs():
    random_ = np.random.default_rng(1)
    points = np.unique(random_.integers(0, 1 << 12, 400))
    for radius in (0, 1, 2):
        near = np.bitwise_count(points[:, None] ^ points[None]) <= radius
        tree = simhash.BKTree(points)
        found = np.zeros_like(near)
        for q, n in tree.pairs(points, radius):
            found[q, n] = True
        assert (found == near).all()
        group = simhash.link_shard(points, radius, block=64)
        assert all(group[i] == group[j] for i, j in zip(*np.nonzero(near)))


def test_large_shards_are_cut_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 20)
    points = np.unique(np.random.default_rng(4).integers(0, 1 << 24, 300) & 0xFFF0FF)  # all agree on the upper blocks
    rows = spark.createDataFrame([(int(p),) for p in points], "point long")

    def groups(links):
        first = {int(p): int(p) for p in points}
        for a, b in links:
            old, new = first[a], first[b]
            first = {p: new if f == old else f for p, f in first.items()}
        return Counter(frozenset(p for p in first if first[p] == f) for f in set(first.values()))

    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None]) <= 3)
    assert groups((r.a, r.b) for r in simhash.near_links(rows, 3).collect()) == groups((int(points[i]), int(points[j])) for i, j in near)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (300, 299), (300, 299)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {299: 299, 300: 299}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mixture_meets_its_targets(odd_docs, make_docs, words):
    rows = [(1000 + i, words(i, 3 + i % 37), f"s{i % 4}" if i % 9 else None) for i in range(600)]
    docs = make_docs(rows)
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == 600 and got["copies"].between(0, 2).all()
    source = got["doc"].map(lambda d: d["source"] or "none")
    taken = (got["copies"] * got["size"]).groupby(source).sum()
    target = got.groupby(source)["target"].first()
    assert ((target - taken) < 1).all() and (taken <= target).all()
    assert abs(target.sum() / got["size"].sum() - 1.5) < 1e-9
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    key = lambda x: sorted((d["doc_id"], c) for d, c in zip(x["doc"], x["copies"]))
    assert key(got) == key(again)
    mixed = mixing.mixture(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.distinct().exceptAll(odd_docs.distinct()).count() == 0


def test_targets_are_capped_and_shared_again():
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 1.5, 2) == pytest.approx(
        {"a": 20, "b": 295 * 2 / 3, None: 295 / 3})
    assert mixing.source_targets({}, (5, 2, 1), 1.5, 2) == {}
    assert mixing.source_targets({"a": 0}, (5, 2, 1), 1.5, 2) == {"a": 0}


def test_knapsack_finds_the_best_sum():
    pick = random.Random(2)
    for _ in range(40):
        lengths = np.array(sorted(pick.sample(range(2, 30), 4)))
        counts = np.array([pick.randint(0, 3) for _ in lengths])
        budget = pick.randint(0, int(lengths @ counts))
        sums = {0}
        for n, c in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * n for s in sums for k in range(c + 1)}
        take = mixing._knapsack(lengths, counts, budget)
        assert (take <= counts).all() and lengths @ take == max(s for s in sums if s <= budget)


def test_packing_is_gapless_and_keeps_every_token(odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for row in odd_docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        for n, at in enumerate(range(0, len(ids), 2048)):
            expected[row.doc_id, n, at, zlib.crc32(ids[at:at + 2048].tobytes())] += 1
    rows = packing.pack_documents(odd_docs, tokenizer_file()).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows) == expected
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048


def test_ids_after_every_letter():
    """Letters that the tokenizer turns into a letter and a mark keep a full stop behind them."""
    words = packing.WordTokenizer(tokenizer_file())
    texts = [f"ab{chr(c)}{chr(c)}. {chr(c)}, x" for c in range(128, 0x3100) if chr(c).isalpha()] + ["VEKİLİ. İ, a."]
    for text, ids in zip(texts, words.encode(pd.Series(texts))):
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_remembered_words_take_little_memory():
    """A worker remembers many words; each may cost little more than its letters and ids."""
    tokenizer, count = packing.WordTokenizer(tokenizer_file()), 50_000
    text = pd.Series([" ".join(f"{i:06d}" for i in range(count))])  # made-up words, none repeats
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        assert sum(map(len, tokenizer.encode(text))) >= count
        kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert len(tokenizer.known) == count and kept < 100 * count


def test_batch_size_of_the_session_stays(make_docs, spark):
    before = spark.conf.get(packing.BATCH_SETTING)
    packing.pack_documents(make_docs([(1, "a few words", "s")]), tokenizer_file())
    assert spark.conf.get(packing.BATCH_SETTING) == before


def test_sequences_hardly_depend_on_partitions(make_docs, words):
    docs = make_docs([(i, words(i, 1 + i * 7 % 900), "s") for i in range(600)])
    for parts in (1, 12, 40):
        rows = packing.pack_documents(docs.repartition(parts), tokenizer_file(), keep_ids=False)
        found = rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.count("*"), F.sum("n")).first()
        assert found[0] <= 1.01 * -(-found[1] // 2048) + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(4).integers(1, 100, 500)
    sequence, offset = packing.best_fit(lengths, packing.Capacity(100, 4, 5000 + 100 * 50), rule)
    groups = pd.DataFrame({"s": sequence, "n": lengths, "c": lengths ** 2}).groupby("s")
    assert groups["n"].sum().max() <= 100 and groups["n"].count().max() <= 4 and groups["c"].sum().max() <= 10_000
    assert len(packing.best_fit(np.empty(0, np.int64), packing.Capacity())[0]) == 0


def test_language_model_scores_equal_counting(odd_docs):
    docs = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in odd_docs.collect()]
    one, two = Counter(), Counter()
    for _, w in docs:
        one.update(w)
        two.update(zip(w, w[1:]))
    total, expected = sum(one.values()), []
    for i, w in docs:
        own1, own2, score = Counter(w), Counter(zip(w, w[1:])), 0.0
        for k, x in enumerate(w):
            share = ((one[x] - own1[x]) or 0.4) / max(total - len(w), 1)
            pair = (w[k - 1], x) if k else None
            if pair and two[pair] > own2[pair]:
                score += math.log((two[pair] - own2[pair]) / (one[w[k - 1]] - own1[w[k - 1]]))
            else:
                score += math.log((0.4 if k else 1) * share)
        expected.append((-1 if i is None else i, len(w), score))
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_words, r.log_score) for r in lm_score.score_documents(odd_docs).collect()]
    for a, b in zip(sorted(got), sorted(expected), strict=True):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2], rel=1e-9, abs=1e-9)


def test_repeated_passages_stay_once(make_docs, odd_docs, words):
    passage = ". ".join(words(900 + i, 9) for i in range(7)) + ". "
    own = {i: ". ".join(words(70 * i + k, 8) for k in range(5)) + ". " for i in (1, 2, 3, 4)}
    docs = make_docs([(1, own[1] + passage, "s"), (2, own[2] + passage.upper() + "End.", "s"),
                      (3, passage + own[3], "s"), (4, own[4], "s")])
    rows = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert rows[1].text == own[1] + passage and rows[4].text == own[4] and rows[4].removed == []
    assert rows[2].text == own[2] + "End." and rows[3].text == own[3]
    assert [tuple(s) for s in rows[3].removed] == [(0, len(passage))]
    assert passages.drop_repeated_passages(odd_docs).count() == odd_docs.count()


def test_passages_go_to_their_last_sentence(make_docs, words):
    # The last three sentences together are shorter than the least passage.
    passage = ". ".join(words(800 + i, 8) for i in range(6)) + ". So it was. "
    docs = make_docs([(1, passage, "s"), (2, f"Once more. {passage}Another end.", "s"), (3, passage, "s")])
    rows = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert rows == {1: passage, 2: "Once more. Another end.", 3: ""}


def test_most_of_a_passage_within_one_long_sentence_goes(make_docs, words):
    passage = words(850, 120)
    docs = make_docs([(1, f"He said {passage} and left.", "s"), (2, f"Then {passage} came up. Twice.", "s")])
    rows = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert rows[1] == f"He said {passage} and left."
    assert rows[2].startswith("Then ") and rows[2].endswith(" came up. Twice.") and len(rows[2].split()) < 50


def test_sentences_join_up_again(words):
    for text in ("", "a", "A b. C d!\n\nE", "...", "x.\n", "\n\n", " \t ", words(5, 500), "漢字。 漢字！漢"):
        assert "".join(passages.sentences(text)) == text


def test_repeats_equal_comparing_all_runs_of_sentences(make_docs, words):
    pick = random.Random(6)
    pool = [f"{words(600 + i, pick.randint(1, 25))}. " for i in range(50)]
    texts = {}
    for i in range(40):
        parts = []
        for k in range(3):
            at = pick.randint(0, 45)
            parts += [*pool[at:at + pick.randint(1, 9)], f"{words(7000 + 10 * i + k, pick.randint(1, 9))}. "]
        texts[i] = parts
    length = lambda run: sum(len(s.split()) for s in run)
    seen, expected = {}, {}
    for i, parts in texts.items():
        every = [(a, b) for a in range(len(parts)) for b in range(a + 1, len(parts) + 1) if length(parts[a:b]) >= passages.MIN_WORDS]
        gone = set()
        for a, b in every:
            if seen.setdefault(tuple(parts[a:b]), (i, a)) != (i, a):
                gone |= set(range(a, b))
        expected[i] = "".join(s for k, s in enumerate(parts) if k not in gone)
    got = {r.doc_id: r.text for r in passages.drop_repeated_passages(make_docs([(i, "".join(p), "s") for i, p in texts.items()])).collect()}
    assert got == expected and sum(map(len, got.values())) < 0.8 * sum(len("".join(p)) for p in texts.values())


def labelled(words, mark):
    """Invented texts, every second one marked."""
    texts = [words(3000 + i, 60) for i in range(240)]
    return pd.DataFrame({"text": [mark(t, i) if i % 2 else t for i, t in enumerate(texts)],
                         "label": [i % 2 for i in range(240)]})


def test_toxicity_on_held_out_texts(words):
    # "grobknarz" and "fuzzwump" stand in for insults.
    sample = labelled(words, lambda t, i: t.replace(" ", f" {('grobknarz', 'fuzzwump')[i % 4 // 2]} ", 3))
    model = toxicity.train(sample[:200])
    right = [(model.score(t) >= 0.5) == bool(y) for t, y in zip(sample["text"][200:], sample["label"][200:])]
    assert np.mean(right) >= 0.95
    clean = words(1, 30)
    assert model.score(f"{clean} g.r.o.b.k.n.a.r.z {clean}") >= 0.5 > model.score(clean)
    assert model.score(None) == model.score("") < 0.5


def test_toxicity_in_another_script(words):
    # "жгубыц" stands in for an insult; it is as long as other words.
    cyrillic = str.maketrans("therondai", "тхеронлаи")
    sample = labelled(words, lambda t, i: t.replace(" ", " жгубыц ", 3))
    sample["text"] = sample["text"].str.translate(cyrillic)
    model = toxicity.train(sample[:200])
    right = [(model.score(t) >= 0.5) == bool(y) for t, y in zip(sample["text"][200:], sample["label"][200:])]
    assert np.mean(right) >= 0.95
    clean = words(1, 30).translate(cyrillic)
    assert model.score(f"{clean} ЖГУБЫЦ {clean}") >= 0.5 > model.score(clean)


def test_quality_on_held_out_texts(words):
    sample = labelled(words, lambda t, i: t.replace(" ", " | "))
    sample["label"] = 1 - sample["label"]
    model = quality.train(sample[:200])
    pairs = model.pairs()
    right = [(model.score(t, pairs) >= 0.7) == bool(y) for t, y in zip(sample["text"][200:], sample["label"][200:])]
    assert np.mean(right) >= 0.95
    text = words(5, 200) + " | " + words(6, 200)
    small = quality.CHUNK
    try:
        quality.CHUNK = 100  # cutting the text elsewhere must not change its score
        assert model.score(text, pairs) == pytest.approx(quality.QualityModel.score(model, text, pairs))
        chunked = model.maxima(quality.text_bytes(text), pairs)
    finally:
        quality.CHUNK = small
    assert (chunked == model.maxima(quality.text_bytes(text), pairs)).all()


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_without_labels_still_score(module):
    model = module.train(pd.DataFrame({"text": pd.Series(dtype=str), "label": pd.Series(dtype=int)}))
    score = model.score("text", model.pairs()) if module is quality else model.score("text")
    assert 0 <= score <= 1


def test_operators_take_an_empty_table(make_docs):
    empty = make_docs([])
    results = [simhash.near_duplicate_groups(empty), simhash.keep_one_per_group(empty), mixing.mix_sources(empty),
               packing.pack_documents(empty, tokenizer_file()), lm_score.score_documents(empty),
               passages.drop_repeated_passages(empty), secret_scan.redact(empty)]
    assert [r.count() for r in results] == [0] * len(results)
