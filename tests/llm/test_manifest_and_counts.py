"""Spelling variants, token counts and dataset proofs against plain Python over small made-up rows."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carelens.llm.merkle_manifest import completed, manifest, position
from carelens.llm.spelling_variants import near_words, spelling_variants
from carelens.llm.token_counts import TokenCounter, token_counts


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def misspelt_vocabulary():
    rng = random.Random(2)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 11))) for _ in range(60)]
    return sorted({w[:i] + rng.choice(["", "a", "b", "é", w[i]]) + w[i + 1:] for w in base for i in range(len(w))} | set(base))


def test_near_words_are_one_edit_apart(spark):
    words = misspelt_vocabulary()
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(expected) > 200
    frame = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    for most in (4096, 3):  # with 3, nearly all halves are dealt again by single places
        found = near_words(frame, most, batch=100).collect()
        assert len(found) == len(expected) and {(r.word, r.near) for r in found} == expected
        assert all(words[r.n] == r.word and words[r.near_n] == r.near for r in found)


def test_variants_follow_the_most_frequent_form(spark, docs, rows, no_docs):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["Rechnung", "Rechnunq", "Rechnunqq", "ÄRGER-freie", "ärger", "kurz", "x" * 3000], [700, 60, 9, 5, 2, 9, 1], k=90)) for _ in range(20)]
    texts += [None, "", "straße" * 2, "÷÷÷÷÷÷ " * 5]
    counts = {}
    for text in texts:
        for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            counts[w] = counts.get(w, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert root("rechnunqq") == "rechnung" and form["rechnunqq"] == "rechnunq"
    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len(found) == len(counts)
    assert spelling_variants(no_docs).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def awkward_texts():
    rng = random.Random(6)
    parts = ["'re", "'", "don't", " ", "   ", "\n\n", "\t", "<|endoftext|>", "<|endof", "text|>", "ab", "Straße", "日本語", "é", "🙂", "123", "==", "x" * 90, " " * 70, "word ", " the"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(150)] + ["=" * 3000, " " * 3000, "a b " * 900, ""]


def test_spliced_chunks_hold_the_tokens_of_the_whole_text(vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    texts = awkward_texts()
    expected = [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]
    for chunk, overlap in ((40, 1), (100, 30), (700, 64)):
        assert TokenCounter(Path(vocabulary).read_text(), chunk, overlap).counts(texts) == expected


def test_tokens_of_every_row(docs, rows, no_docs, vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    expected = [(i, len((t or "").encode()), len(whole.encode(t or "").ids)) for i, t in rows]
    found = [tuple(r) for r in token_counts(docs, vocabulary, chunk=1000, overlap=20).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert token_counts(no_docs, vocabulary).count() == 0


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_above(nodes):
    """Each level of a tree in runs of three, from the leaves to the single root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h(out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(levels, at):
    for level in levels[:-1]:
        first = at - at % 3
        yield at % 3, [level[i] for i in range(first, min(first + 3, len(level))) if i != at]
        at //= 3


def test_nodes_stand_in_the_log_where_the_formula_says():
    for levels, leaves in ((0, 1), (1, 2), (2, 9), (3, 10), (3, 27), (4, 29), (4, 81)):
        nodes = [bytes([i]) * 32 for i in range(leaves)]
        log = completed(nodes, levels)
        for level, row in enumerate(levels_above([n.hex() for n in nodes])):
            assert [log[position(level, i, leaves, levels)].hex() for i in range(len(row))] == row
        assert len(set(log)) == len(log)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_lead_to_the_root(spark, levels):
    rng = random.Random(8)
    sizes = {None: 1, "": 4, "a": 40, "b": 3, "é": 10, "z": 28}
    rows = [(source, f"line {rng.random()}\n" * (i % 3), i) for source, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    table = [(k if k % 11 else None if k == 0 else k, source, None if k % 5 else "en", k, text if k % 7 else None) for k, (source, text, _) in enumerate(rows)]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in table], "doc_id long, source string, lang string, n_chars long, text string, tree string, place int")
    claimed = F.replace("text", F.lit("\n"), F.lit(""))
    found = {r.doc_id: r for r in manifest(frame, claimed, levels=levels).collect()}

    def leaf(row):
        return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    groups = {}
    for row in sorted(table, key=lambda r: (r[0] is not None, r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = {source: levels_above([leaf(r) for r in groups[source]]) for source in groups}
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    top = levels_above([trees[s][-1][0] for s in order])
    assert len(found) == len(table)
    for source, members in groups.items():
        for at, row in enumerate(members):
            path = [*siblings(trees[source], at), *siblings(top, order.index(source))]
            node = leaf([v.replace("\n", "") if k == 4 and v else v for k, v in enumerate(row)])
            for place, others in path:
                node = h([*others[:place], node, *others[place:]])
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root) == (leaf(row), trees[source][-1][0], top[-1][0])
            assert r.proof_sha256 == h(s for _, others in path for s in others)
            assert r.folded_root == node and r.verified == (node == top[-1][0])
    assert {r.verified for r in found.values()} == {True, False}


def test_an_empty_dataset_has_no_proofs(no_docs):
    assert manifest(no_docs, F.col("text"), ("doc_id", "source", "n_chars", "text")).count() == 0
