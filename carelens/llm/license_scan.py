"""Find licence notices by patience alignment with their templates.

Words that occur once in the text and once in the template are sure anchors.
The longest run of anchors in the same order on both sides fixes the alignment,
and the gaps between them are aligned the same way.  The share of template words
aligned is the notice's coverage, which tolerates reflowed lines, names filled in
and small edits.

Words that tell a licence apart, such as its name and version, are marked in the
template.  They must stand in the text as they are, one right after the other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm import words
from carelens.llm.license_templates import TEMPLATES
from carelens.llm.store import input_table

NOTICES = "notices array<struct<license: string, first_word: bigint, last_word: bigint, coverage: double>>"


def in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that also rises on the second side."""
    tails, chain, before = [], [], []
    for at, (_, place) in enumerate(pairs):
        pile = bisect_left(tails, place)
        tails[pile:pile + 1] = [place]
        chain[pile:pile + 1] = [at]
        before.append(chain[pile - 1] if pile else -1)
    at, out = chain[-1] if chain else -1, []
    while at >= 0:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Aligned places of two word lists.  Gaps wait on a stack, so depth doesn't matter."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a >= b or c >= d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: c + i for i, w in enumerate(template[c:d]) if there[w] == 1}
        anchors = in_order([(a + i, place[w]) for i, w in enumerate(text[a:b]) if here[w] == 1 and w in place])
        if anchors:
            found += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(ends, ends[1:])]
    return sorted(found)


@dataclass
class Template:
    """A notice's words as hashes, and the marked runs among them, the longest first."""

    license: str
    words: list[int]
    marks: list[tuple[int, int]]

    @classmethod
    def parse(cls, name: str, text: str) -> Template:
        parts = words.find_words(*_lowered(pa.array(re.split("[{}]", text))), words.ALPHANUMERIC)
        runs = list(zip(parts.first.tolist(), parts.first[1:].tolist()))[1::2]
        return cls(name, parts.hashes().tolist(), sorted(runs, key=lambda r: r[0] - r[1]))

    def places(self, text: np.ndarray) -> Iterator[list[tuple[int, int]]]:
        """The alignment around every place in the text where the longest marked run stands.

        Up to half the template's length may be put in before and after the run.
        Without marks, the template is aligned from each of its words in the text.
        """
        size, slack = len(self.words), len(self.words) // 2
        a, b = self.marks[0] if self.marks else (0, 0)
        here = np.isin(text, self.words) if a == b else text == self.words[a]
        for at in np.flatnonzero(here).tolist():
            if text[at:at + b - a].tolist() != self.words[a:b]:
                continue
            low, next_ = max(0, at - a - slack), at + b - a
            before = align(text[low:at].tolist(), self.words[:a])
            after = align(text[next_:next_ + size - b + slack].tolist(), self.words[b:])
            found = [(low + x, y) for x, y in before] + [(at + i, a + i) for i in range(b - a)] + [(next_ + x, b + y) for x, y in after]
            place = {y: x for x, y in found}
            if all(place.get(y, -1) == place.get(c, -2) + y - c for c, d in self.marks for y in range(c, d)):
                yield found


def license_notices(docs: DataFrame, min_coverage: float = 0.8, templates: list[tuple[str, str]] | None = None,
                    text_col: str = "text") -> DataFrame:
    """Per document: ``row`` (the input columns but for the text) and ``notices``.

    A notice has its licence, its first and last word and the coverage.  Words
    are letters and digits in lower case.  Where templates overlap in the text,
    the one with most aligned words stays.  A null text has no notices.
    ``templates`` are licences and their notices, with braces around the words
    that no other licence has in their place.
    """
    models = [Template.parse(name, text) for name, text in templates or TEMPLATES]
    needed = [{m.words[i] for a, b in m.marks for i in range(a, b)} for m in models]
    # Templates wait under the marked word that fewest of them share, so a text is held against few.
    shared = Counter(w for marked in needed for w in marked)
    waiting: dict[int | None, list[tuple[Template, set[int]]]] = {}
    for model, marked in zip(models, needed):
        waiting.setdefault(min(marked, key=shared.__getitem__, default=None), []).append((model, marked))

    def matches(text: np.ndarray, known: np.ndarray) -> list[dict]:
        found, here = [], set(text[known].tolist())
        for model, marked in (pair for word in (here & waiting.keys()) | {None} for pair in waiting.get(word, [])):
            if not marked <= here:
                continue
            size = len(model.words)
            for places in model.places(text):
                if places and len(places) >= min_coverage * size:
                    found.append((len(places), model.license, places[0][0], places[-1][0], len(places) / size))
        kept: list[dict] = []
        for _, name, a, b, coverage in sorted(found, key=lambda x: (-x[0], -x[4], x[2], x[1])):
            if all(b < k["first_word"] or k["last_word"] < a for k in kept):
                kept.append({"license": name, "first_word": a, "last_word": b, "coverage": coverage})
        return sorted(kept, key=lambda k: k["first_word"])

    rare = np.unique(np.array([w for m in models for w in m.words], np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            found = words.find_words(*_lowered(part["text"]), words.ALPHANUMERIC)
            keys = found.hashes()
            known = np.isin(keys, rare)
            rows = [matches(keys[a:b], known[a:b]) for a, b in zip(found.first, found.first[1:])]
            kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())]))
            yield pa.record_batch({"row": part["row"], "notices": pa.array(rows, kind)})

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return packed.mapInArrow(scan, T.StructType([packed.schema["row"], *T.StructType.fromDDL(NOTICES)]))


def _lowered(column) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = words.text_bytes(column)
    return words.LOWER[data], offsets


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """The licences that every document names, and the best coverage of a notice."""
    found = license_notices(input_table(spark, path, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
                        F.size("notices").cast("long").alias("n_notices"), F.array_max("notices.coverage").alias("coverage"))
