"""The columns that the corpus jobs return, recomputed in plain Python over made-up documents."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import combinations

import pytest

from carelens.llm.license_scan import align, in_order
from carelens.llm.line_dedup import frequent_lines_removed, line_dedup
from carelens.llm.secret_scan import secret_scan
from carelens.llm.source_mix import source_mix
from carelens.llm.substring_dedup import repeated_words, substring_dedup
from carelens.llm.suffix_dedup import repeated_strings, suffix_dedup


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("job, operator", [(substring_dedup, repeated_words), (suffix_dedup, repeated_strings), (line_dedup, frequent_lines_removed)])
def test_digests_are_those_of_the_kept_texts(spark, docs, folder, job, operator):
    expected = {r.doc_id: sha256(r.kept.encode() if isinstance(r.kept, str) else bytes(r.kept)).hexdigest() for r in operator(docs).collect()}
    assert {r.doc_id: r.kept_sha256 for r in job(spark, folder).collect()} == expected


PATTERNS = {  # kind: pattern, least length, and the group that it applies to
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""), 12, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18, 0),
    "hex": (re.compile(r"[0-9a-f]+"), 16, 0),
}


def test_pattern_secrets_are_those_of_plain_patterns(spark, tmp_path):
    rng = random.Random(21)
    parts = ["password", "PassWD", "api_key", "ApiKey", '"', "'", " ", " ", ":", "=", "\n", "é", "AKIA", "deadbeef", "0123456789", "ABCDEFGH", "xYz-_", "token", "=="]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", "ş" * 9 + "secret=" + "a" * 12]  # no real secrets
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    total = 0
    for r in secret_scan(spark, str(tmp_path)).collect():
        spans = []
        for place, (kind, (pattern, least, group)) in enumerate(PATTERNS.items()):
            found = [m for m in pattern.finditer(texts[r.doc_id] or "") if len(m[group]) >= least]
            assert r[f"n_{kind}"] == len(found)
            spans += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in found]
        base = [s for *_, s in sorted(spans)]
        assert r.base_sha256 == sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}
        total += len(base)
    assert total > 300


def test_anchors_are_a_longest_rising_subsequence():
    rng = random.Random(22)
    for _ in range(200):
        places = rng.sample(range(12), rng.randint(0, 8))
        longest = max(k for k in range(len(places) + 1) if any(list(c) == sorted(c) for c in combinations(places, k)))
        found = in_order(list(enumerate(places)))
        assert len(found) == longest and found == sorted(found, key=lambda p: p[1]) and set(found) <= set(enumerate(places))


def test_alignment_pairs_equal_words_in_order():
    rng = random.Random(23)
    for _ in range(200):
        template = [rng.randrange(30) for _ in range(25)]
        text = [w for w in template if rng.random() > 0.1]
        text[5:5] = [99, 98]
        pairs = align(text, template)
        assert all(text[a] == template[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert align(template, template) == [(i, i) for i in range(25)]


def test_each_source_comes_near_its_target(spark, tmp_path):
    rng = random.Random(24)
    rows = [(i, ["web", "books", None][i % 7 % 3], " ".join(["word"] * rng.randint(1, 40))) for i in range(6000)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    source = {i: s for i, s, _ in rows}
    taken, target, variance = {}, {}, {}
    for r in source_mix(spark, str(tmp_path)).collect():
        assert r.taken <= 3 * r["size"]
        s, chance = source[r.doc_id], r.target / r.source_size % 1
        taken[s] = taken.get(s, 0) + r.taken
        variance[s] = variance.get(s, 0) + r["size"] ** 2 * chance * (1 - chance)
        target[s] = r.target
    assert sum(target.values()) == pytest.approx(sum(len(t.split()) for *_, t in rows))
    assert all(abs(taken[s] - target[s]) <= 3 * variance[s] ** 0.5 < 0.1 * target[s] for s in target)
