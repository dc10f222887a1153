"""Drop lines that many documents share.

Most lines occur once, so exact counting would shuffle the corpus for nothing.
Each bucket of hash values keeps two Bloom filters, one for hashes it has seen
and one for those it has seen again.  Only lines in the second filter are sent
a second time, with their document counts, and those counts decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import blocks, words
from carelens.llm.store import input_table

NEWLINE = words.byte_class((0x0A, 0x0A))
COUNTS = np.dtype([("docs", "<i8"), ("first", "<i8")])
FREQUENT, FIRST = 1, 2
BITS_PER_KEY, PROBES = 16, 4


class BloomFilter:
    """Membership with a small chance of a false yes and none of a false no."""

    def __init__(self, expected: int):
        self.bits = np.zeros(max(64, BITS_PER_KEY * expected), bool)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        mixed = words.mixed(keys.astype(np.uint64))
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        return np.stack([(mixed + np.uint64(i) * step) % np.uint64(len(self.bits)) for i in range(PROBES)])

    def add(self, keys: np.ndarray) -> None:
        self.bits[self._places(keys)] = True

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self._places(keys)].all(axis=0)


def seen_twice(keys: np.ndarray, _vals: np.ndarray | None, sender: np.ndarray) -> np.ndarray:
    """Which keys more than one block seems to have sent, by two Bloom filters."""
    once, twice = BloomFilter(len(keys)), BloomFilter(len(keys))
    cuts = np.flatnonzero(np.diff(sender, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):  # a block's own keys are distinct
        part = keys[a:b]
        twice.add(part[once.holds(part)])
        once.add(part)
    return twice.holds(keys)


class _Lines:
    """The lines of a block; ``at`` are those with a key, ``group`` their place in ``keys``."""

    def __init__(self, table: pa.Table):
        self.data, self.offsets = words.text_bytes(table["text"])
        newlines = NEWLINE[self.data]
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(newlines, out=sums[1:])
        size = np.diff(sums[self.offsets]) + 1
        self.first = np.concatenate([[0], np.cumsum(size)])
        self.text = np.repeat(np.arange(len(size)), size)
        breaks = np.flatnonzero(newlines)
        self.start = np.empty(self.first[-1], np.int64)
        later = np.ones(self.first[-1], bool)
        later[self.first[:-1]] = False
        self.start[~later], self.start[later] = self.offsets[:-1], breaks + 1
        self.end = np.empty_like(self.start)
        last = np.zeros(self.first[-1], bool)
        last[self.first[1:] - 1] = True
        self.end[last], self.end[~last] = self.offsets[1:], breaks

        found = words.find_words(self.data, self.offsets, words.NOT_SPACE)
        line = found.text + sums[found.start]  # each text adds one line to the breaks before it
        begins, ends = np.diff(line, prepend=-1) > 0, np.diff(line, append=np.iinfo(np.int64).max) > 0
        self.at = line[begins]
        hashes = words.range_hashes(words.LOWER[self.data], found.start[begins], found.end[ends])
        order, new = blocks.groups(hashes)
        self.keys = hashes[order[new]]
        self.group = np.empty(len(order), np.int64)
        self.group[order] = np.cumsum(new) - 1
        ids = blocks.doc_ids(table)
        text = self.text[self.at[order]]
        fresh = new.copy()
        fresh[1:] |= text[1:] != text[:-1]
        self.counts = np.zeros(len(self.keys), COUNTS)
        if len(order):
            self.counts["docs"] = np.add.reduceat(fresh, np.flatnonzero(new), dtype=np.int64)
            self.counts["first"] = np.minimum.reduceat(ids[text], np.flatnonzero(new))
        self.ids = ids

    def kept(self, keep: np.ndarray) -> pa.Array:
        """The lines marked in ``keep``, joined by newlines."""
        at = np.flatnonzero(keep)
        joined = np.zeros(len(at), np.int64)
        joined[:-1] = self.text[at[1:]] == self.text[at[:-1]]
        change = np.bincount(self.start[at], minlength=len(self.data) + 2) - np.bincount(self.end[at] + joined, minlength=len(self.data) + 2)
        data = self.data.copy()
        data[self.end[at[joined > 0]]] = 0x0A
        return words.select_bytes(data, self.offsets, np.cumsum(change[:len(data)]) > 0).cast(pa.large_string()).cast(pa.string())


def frequent_lines_removed(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the text without lines found in ``min_docs`` documents or more.

    Lines are compared without white space at their ends and with A-Z in lower
    case; blank lines always stay.  With ``keep_first`` the first such line of
    the smallest document id stays.  Returns ``row`` (the input columns but
    for the text), doc_id, n_lines, n_dropped and ``kept``.  A null or empty
    text is one empty line.
    """
    dealt = blocks.blocks_of(docs, id_col, text_col)
    buckets = dealt.buckets

    def confirm(keys, vals, _sender):
        order, new = blocks.groups(keys)
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        vals = vals[order]
        out = np.zeros(len(keys), np.uint8)
        out[order] = (np.add.reduceat(vals["docs"], first) >= min_docs)[group] * FREQUENT
        out[order] |= (vals["first"] == np.minimum.reduceat(vals["first"], first)[group]).astype(np.uint8) * FIRST
        return out

    def ask(table):
        yield from blocks.deal(_Lines(table).keys, buckets, width=np.uint32)

    def ask_again(table, replies):
        lines = _Lines(table)
        suspect = blocks.read_replies(replies, lines.keys, buckets) | (lines.counts["docs"] > 1)
        yield from blocks.deal(lines.keys[suspect], buckets, lines.counts[suspect])
        yield {"bucket": table["block"][0].as_py() % buckets, "note": np.packbits(suspect).tobytes()}

    def clean(table, replies):
        lines = _Lines(table)
        suspect = np.unpackbits(np.frombuffer(blocks.note_of(replies), np.uint8), count=len(lines.keys)).astype(bool)
        reply = np.zeros(len(lines.keys), np.uint8)
        reply[suspect] = blocks.read_replies(replies, lines.keys[suspect], buckets, np.uint8)
        drop = reply[lines.group] & FREQUENT > 0
        if keep_first:
            text = lines.text[lines.at]
            home = (reply[lines.group] & FIRST > 0) & (lines.ids[text] == lines.counts["first"][lines.group])
            _, first = np.unique(np.where(home, lines.group, -1), return_index=True)
            drop[first[home[first]]] = False
        keep = np.ones(len(lines.start), bool)
        keep[lines.at[drop]] = False
        return pa.table({
            "row": table["row"], "doc_id": table["doc_id"], "n_lines": np.diff(lines.first),
            "n_dropped": np.bincount(lines.text[~keep], minlength=len(table)), "kept": lines.kept(keep)})

    suspects = blocks.answer(dealt.send(ask), seen_twice, width=np.uint32)
    confirmed = blocks.answer(dealt.resend(suspects, ask_again), confirm, val_type=COUNTS)
    return dealt.finish(confirmed, clean, "n_lines long, n_dropped long, kept string")


def line_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    found = frequent_lines_removed(input_table(spark, path, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, text_col: str = "text") -> DataFrame:
    """The documents with their own columns, their texts without frequent lines.

    ``n_chars``, where there is one, follows the text.
    """
    found = frequent_lines_removed(docs, min_docs, text_col=text_col)

    def column(name):
        if name == text_col:
            return F.col("kept").alias(name)
        if name == "n_chars":
            return F.char_length("kept").cast(docs.schema[name].dataType).alias(name)
        return F.col(f"row.`{name}`")

    return found.select(*(column(c) for c in docs.columns))
