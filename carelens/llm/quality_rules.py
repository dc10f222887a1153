"""Quality rules kept as a ledger of failure bits and measurements.

Every document is measured once and every rule judged once.  The ledger holds
one bit per failed rule.  A policy is a named set of rules, so a new policy, or
the question what a rule costs, is a bit operation over the ledger and never
reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import blocks, words
from carelens.llm.store import input_table, saved

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
LETTERS = words.NOT_SPACE & ~words.byte_class((0x80, 0xBF))  # the first byte of each character in a word
LINE = ~words.byte_class((0x0A, 0x0A))
LETTER = words.byte_class((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xFF))  # letters, and whatever is not ASCII
REPEAT_WINDOW = 8
BULLETS, ELLIPSES = (b"-", b"*", "\u2022".encode()), (b"...", "\u2026".encode())

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_letter_words", "n_bullet_lines", "n_ellipsis_lines")


def rules() -> dict[str, Column]:
    """Each rule's failure condition.  Its place is its bit: append new rules, never reorder."""
    n = F.col("n_words")
    return {
        "too_short": n < 20,
        "repeated_words": 100 * F.col("n_repeat_words") > 30 * n,
        "symbols": 100 * F.col("n_symbols") > 40 * n,
        "repeated_lines": (F.col("n_dup_lines") >= 4) & (100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "few_letters": 100 * F.col("n_letter_words") < 80 * n,
        "bullets": 100 * F.col("n_bullet_lines") > 90 * F.col("n_lines"),
        "ellipses": 100 * F.col("n_ellipsis_lines") > 30 * F.col("n_lines"),
    }


POLICIES = {
    "base": ("too_short", "repeated_words"),
    "v1": ("too_short", "repeated_words", "symbols", "repeated_lines", "word_length"),
    "v2": ("too_short", "repeated_words", "symbols", "repeated_lines", "word_length", "few_letters", "bullets", "ellipses"),
}


def policy_mask(policy: str) -> int:
    names = list(rules())
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[offsets])


def _holds(data: np.ndarray, start: np.ndarray, texts: tuple[bytes, ...]) -> np.ndarray:
    """Where one of ``texts`` stands in ``data`` at ``start``; a negative start holds none."""
    found = np.zeros(len(start), bool)
    for text in texts:
        fits = (start >= 0) & (start + len(text) <= len(data))
        same = fits.copy()
        for i, byte in enumerate(text):
            same[fits] &= data[start[fits] + i] == byte
        found |= same
    return found


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = words.text_bytes(column)
    found = words.find_words(data, offsets, words.NOT_SPACE)
    lines = words.find_words(data, offsets, LINE)
    sums = np.zeros(len(data) + 1, np.int32)
    np.cumsum(words.NOT_SPACE[data], out=sums[1:])
    written = sums[lines.end] > sums[lines.start]
    line_text = lines.text[written]
    keys = words.mixed(lines.hashes()[written] + line_text.astype(np.uint64))
    order, new = blocks.groups(keys)

    at = words.windows(found, REPEAT_WINDOW)
    keys = words.range_hashes(found.hashes(), at, at + REPEAT_WINDOW)
    twice = blocks.in_several(words.mixed(keys + found.text[at].astype(np.uint64)), None, None)
    repeated = words.covered(at[twice], REPEAT_WINDOW, len(found.start))
    size = len(offsets) - 1
    np.cumsum(LETTER[data], out=sums[1:])
    lettered = sums[found.end] > sums[found.start]
    # The first and the last word of each line that has one.
    begins = found.start[np.searchsorted(found.start, lines.start[written])]
    ends = found.end[np.searchsorted(found.end, lines.end[written], "right") - 1]
    trailing = np.zeros(len(ends), bool)
    for text in ELLIPSES:
        at = ends - len(text)
        trailing |= _holds(data, np.where(at >= lines.start[written], at, -1), (text,))
    return {
        "n_words": found.counts,
        "word_chars": _per_text(LETTERS[data], offsets),
        "n_symbols": _per_text(SYMBOLS[data], offsets),
        "n_lines": np.bincount(line_text, minlength=size),
        "n_dup_lines": np.bincount(line_text[order[~new]], minlength=size),
        "n_repeat_words": np.bincount(found.text[repeated], minlength=size),
        "n_letter_words": np.bincount(found.text[lettered], minlength=size),
        "n_bullet_lines": np.bincount(line_text[_holds(data, begins, BULLETS)], minlength=size),
        "n_ellipsis_lines": np.bincount(line_text[trailing], minlength=size),
    }


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per document: ``row`` (the input columns), the measures and ``failed``, the bits.

    A null text measures as an empty one.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in runs of
    eight that the text holds twice or more.
    """
    place = docs.columns.index(text_col)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (pa.record_batch({"row": b["row"], "text": b["row"].field(place).cast(pa.string())}) for b in batches)
        for part in words.slices(texts, "text"):
            yield pa.record_batch({"row": part["row"], **{k: v.astype(np.int64) for k, v in measure(part["text"]).items()}})

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    schema = packed.select("row").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    bits = [F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(rules().values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return packed.mapInArrow(measured, schema).withColumn("failed", failed.cast("long"))


def passes(policy: str) -> Column:
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str, documents: str | None = None) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that only it rejects.

    ``documents`` names the column with their number where the ledger is summed up.
    """
    names = list(rules())
    hit = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    sets = ledger.groupBy(hit.alias("hit")).agg(F.sum(documents or F.lit(1)).alias("count"))
    one = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit")) for rule in POLICIES[policy]]
    return (sets.select("hit", "count", F.explode(F.array(*one)).alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone")))


def quality_rules(spark: SparkSession, path: str, policy: str = "v1") -> DataFrame:
    """Every document's measures, failure bits and whether the policy keeps it."""
    docs = input_table(spark, path, "documents").select("doc_id", "text")
    ledger = quality_ledger(docs.select("doc_id", "text"))
    return ledger.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"), "failed")


def quality_ablation(spark: SparkSession, path: str) -> DataFrame:
    """What each rule of each policy costs: ``policy``, ``rule``, documents that fail it, and that only it rejects.

    The texts are measured once; all policies read the same ledger.
    """
    ledger = quality_ledger(input_table(spark, path, "documents").select("text")).groupBy("failed").count()
    ledger = saved(ledger.withColumnRenamed("count", "documents"), "quality_ledger")
    return reduce(DataFrame.unionByName, (ablation(ledger, p, "documents").select(F.lit(p).alias("policy"), "rule", "failed", "failed_alone") for p in POLICIES))


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that a policy keeps, with their own columns only."""
    return quality_ledger(docs).where(passes(policy)).select("row.*")
