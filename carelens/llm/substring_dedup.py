"""Remove passages of words that an earlier document already holds.

A difference cover picks positions modulo a period such that any two
occurrences of a long enough passage have a picked position in common,
wherever they start.  Only short anchors at picked positions are compared
across the corpus.  Where an anchor recurs, the match is extended: the full
windows around it are compared, and the smallest document id that holds a
window keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import blocks, words
from carelens.llm.store import input_table

# Differences of these residues give every residue of the period.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def _cover(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least half a window."""
    fits = [p for p in COVERS if p <= window // 2 + 1]
    return (max(fits), COVERS[max(fits)]) if fits else (1, (0,))


class _Block:
    """What one block of documents knows of its own windows and anchors."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = blocks.doc_ids(table)
        data, self.offsets = words.text_bytes(table["text"])
        self.words = words.find_words(data, self.offsets, words.NOT_SPACE)
        self.hashes = self.words.hashes()
        self.period, self.cover = _cover(window)
        self.window, self.anchor = window, window - self.period + 1
        self.starts = words.windows(self.words, window)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the anchors; their distinct hashes and which are in several documents here."""
        at = words.windows(self.words, self.anchor)
        place = (at - self.words.first[self.words.text[at]]) % self.period
        at = at[np.isin(place, self.cover)]
        return at, *self._distinct(at, self.anchor)[:2]

    def _distinct(self, at: np.ndarray, size: int):
        keys = words.range_hashes(self.hashes, at, at + size)
        order, new = blocks.groups(keys)
        first = np.flatnonzero(new)
        ids = self.ids[self.words.text[at[order]]]
        low = np.minimum.reduceat(ids, first) if len(first) else ids
        high = np.maximum.reduceat(ids, first) if len(first) else ids
        group = np.empty(len(at), np.int64)
        group[order] = np.cumsum(new) - 1
        return (keys[order[first]], group), low < high, low

    def candidates(self, at: np.ndarray, recurs: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold a recurring anchor."""
        hits = np.zeros(len(self.words.start) + self.period + 1, np.int64)
        hits[at[recurs] + 1] = 1
        hits = np.cumsum(hits)
        return self.starts[hits[self.starts + self.period] > hits[self.starts]]


def repeated_words(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the text without words that repeat an earlier document.

    A word goes if it lies in ``window`` consecutive words that also start in a
    document with a smaller id.  Returns ``row`` (the input columns but for the
    text), doc_id, n_words, n_removed and ``kept``, the words left joined by a
    space.  A null text has no words.  Documents without an id count as last
    of all, and rows with equal ids do not clean each other.
    """
    dealt = blocks.blocks_of(docs, id_col, text_col)
    buckets = dealt.buckets

    def ask_anchors(table):
        _, (keys, _), _ = _Block(table, window).anchors()
        yield from blocks.deal(keys, buckets, width=np.uint32)

    def ask_windows(table, replies):
        block = _Block(table, window)
        at, (keys, group), here = block.anchors()
        recurs = blocks.read_replies(replies, keys, buckets) | here
        found = block.candidates(at, recurs[group])
        (keys, _), _, low = block._distinct(found, window)
        yield from blocks.deal(keys, buckets, low)
        chosen = np.zeros(len(block.words.start), bool)
        chosen[found] = True
        yield {"bucket": table["block"][0].as_py() % buckets, "note": np.packbits(chosen).tobytes()}

    def clean(table, replies):
        block = _Block(table, window)
        total = len(block.words.start)
        found = np.flatnonzero(np.unpackbits(np.frombuffer(blocks.note_of(replies), np.uint8), count=total))
        (keys, group), _, low = block._distinct(found, window)
        earlier = blocks.read_replies(replies, keys, buckets)
        earlier = earlier[group] | (block.ids[block.words.text[found]] > low[group])
        gone = words.covered(found[earlier], window, total)
        removed = np.bincount(block.words.text[gone], minlength=len(table))
        return pa.table({
            "row": table["row"], "doc_id": table["doc_id"], "n_words": block.words.counts, "n_removed": removed,
            "kept": words.join_words(block.words, block.offsets, ~gone)})

    anchors = blocks.answer(dealt.send(ask_anchors), blocks.in_several, width=np.uint32)
    found = blocks.answer(dealt.resend(anchors, ask_windows), blocks.lower_elsewhere)
    return dealt.finish(found, clean, "n_words long, n_removed long, kept string")


def substring_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Documents without passages of 13 words that an earlier document holds."""
    found = repeated_words(input_table(spark, path, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
