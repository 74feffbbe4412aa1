"""What the operators return for a folder of tables, and the pipeline from documents to packed pieces."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from quarry.llm import queries


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r.doc_id: r for r in queries.table(spark, sf001, "documents").collect()}


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


@pytest.mark.parametrize("job,folds,held_out,cut", [(queries.toxic_documents, 5, 0, 0.5), (queries.document_quality, 4, 2, 0.7)])
def test_classifiers_score_every_document_and_mark_held_out_ones(spark, sf001, documents, job, folds, held_out, cut):
    rows = by_id(job(spark, sf001))
    assert rows.keys() == documents.keys()
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % folds == held_out)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= cut)


def test_secret_digest_equals_plain_patterns(spark, sf001, documents):
    kinds = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    rows = by_id(queries.secrets(spark, sf001))
    assert rows.keys() == documents.keys()
    for i, r in rows.items():
        found = [(m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(kinds.items())
                 for m in re.finditer(pattern, documents[i].text or "") if len(m[1]) >= least[kind]]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(f[2] == kind for f in found) for kind in kinds]


def test_mixture_takes_near_the_targets(spark, sf001, documents):
    rows = by_id(queries.source_mixture(spark, sf001))
    assert rows.keys() == documents.keys()
    taken, target, longest = defaultdict(int), {}, defaultdict(int)
    for i, r in rows.items():
        source = documents[i].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", documents[i].text or "")) and 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
        target[source], longest[source] = r.target, max(longest[source], r.size)
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in target)


def test_near_duplicates_name_their_smallest_document(spark, sf001, documents):
    rows = by_id(queries.near_duplicates(spark, sf001))
    assert rows.keys() == documents.keys()
    groups = defaultdict(list)
    for r in rows.values():
        assert re.fullmatch("[0-9a-f]{16}", r.fingerprint)
        groups[r.component_id].append(r.doc_id)
    assert all(i == min(members) for i, members in groups.items())


def test_pipeline_packs_what_its_stages_keep(spark, sf001, documents):
    pieces = corpus_pipeline.run(spark, sf001).collect()
    assert {p.doc_id for p in pieces} <= documents.keys() and pieces
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    toxic = {r.doc_id for r in queries.toxic_documents(spark, sf001).collect() if r.predicted}
    assert toxic and not toxic & {p.doc_id for p in pieces}
