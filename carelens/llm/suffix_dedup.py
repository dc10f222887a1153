"""Remove long byte strings that already occur earlier, with a family of suffix arrays.

A suffix array lists the places of a text in the order of the strings that start
there, so equal strings stand side by side.  One array over a corpus could not
take in new text without being rebuilt.  Here each new batch gets a small array
of its own, which is scanned against the arrays so far; long matches show there.
Arrays of like size are merged, as in a log-structured index: a string takes part
in few merges however many batches come.

Only strings that can repeat are indexed.  Every string of the given length has a
least short gram in it, by hash.  Equal strings have the same least gram, so runs
of strings are dealt by it, and a run whose least gram occurs nowhere else is left
out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import blocks, words
from carelens.llm.store import input_table

GRAM = 32
SEGMENT = 1 << 19  # places looked at together
PLACE_BITS = 20
BATCH = 1 << 16  # strings indexed at a time
RUN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<i8")])


def differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where two arrays of strings of one length differ, compared by whole words."""
    size = next(w for w in (8, 4, 2, 1) if a.itemsize % w == 0)
    rows = (x.view(f"u{size}").reshape(len(x), x.itemsize // size) for x in (a, b))
    return np.not_equal(*rows).any(axis=1)


def string_order(strings: np.ndarray) -> np.ndarray:
    """The order that sorts strings of one length: by their first 13 bytes as numbers, and in full only where those tie."""
    if strings.itemsize < 16 or len(strings) >= 1 << 24 or not len(strings):
        return np.argsort(strings, kind="stable")
    head = strings.view(np.uint8).reshape(len(strings), -1)[:, :16].copy().view(">u8").astype(np.uint64)
    order = np.argsort(head[:, 0])
    first = head[order, 0]
    key = np.concatenate([[0], np.cumsum(first[1:] != first[:-1])]).astype(np.uint64) << np.uint64(40) | head[order, 1] >> np.uint64(24)
    again = np.argsort(key)
    order, key = order[again], key[again]
    whole, tied = np.take(strings, order), key[1:] == key[:-1]
    group = np.concatenate([[0], np.cumsum(~tied)])
    mixed = np.zeros(group[-1] + 1, bool)
    mixed[group[1:][tied & differ(whole[1:], whole[:-1])]] = True
    unsure = np.flatnonzero(mixed[group])
    order[unsure] = order[unsure][np.argsort(whole[unsure], kind="stable")]
    return order


class SuffixLevels:
    """Suffix arrays of geometrically growing size over strings of one length.

    ``rank`` orders all places of the corpus part that is indexed.  A level holds
    sorted, distinct strings, each with the first place it is known to start at.
    """

    def __init__(self, rank: np.ndarray):
        self.rank = rank
        self.later = np.zeros(len(rank), bool)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.twins: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, places: np.ndarray) -> None:
        """Index a batch: sort it, scan it against every level for matches, and keep what is new.

        A string that a level holds never enters another one.  Levels no larger
        than the new one are then merged with it.
        """
        order = string_order(strings)
        strings, places = np.take(strings, order), places[order]  # several times as fast as an index here
        new = np.ones(len(strings), bool)
        new[1:] = differ(strings[1:], strings[:-1])
        group = np.cumsum(new) - 1
        places = places[np.argsort((group << 40) + self.rank[places])]  # the first place of each string leads
        self._settle(places[~new], places[new][group[~new]])
        strings, places = strings[new], places[new]
        for held, first in self.levels:
            at = np.minimum(np.searchsorted(held, strings), len(held) - 1)
            match = ~differ(np.take(held, at), strings)
            at, own = at[match], places[match]
            old, earlier = first[at], self.rank[own] < self.rank[first[at]]
            first[at[earlier]] = own[earlier]
            self._settle(np.where(earlier, old, own), np.where(earlier, own, old))
            if match.any():
                strings, places = strings[~match], places[~match]
        level = strings, places
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._merge(self.levels.pop(), level)
        if len(level[0]):
            self.levels.append(level)

    def _settle(self, places: np.ndarray, firsts: np.ndarray) -> None:
        """``places`` hold the strings of ``firsts`` again: they come later, unless both stand at the same rank."""
        same = self.rank[places] == self.rank[firsts]
        self.later[places[~same]] = True
        self.twins.append((places[same], firsts[same]))

    @staticmethod
    def _merge(old, new):
        """Merge two sorted arrays."""
        at = np.searchsorted(old[0], new[0], side="right") + np.arange(len(new[0]))
        rest = np.ones(len(old[0]) + len(new[0]), bool)
        rest[at] = False
        out = []
        for a, b in zip(old, new):
            both = np.empty(len(rest), a.dtype)
            both[rest], both[at] = a, b
            out.append(both)
        return tuple(out)

    def repeats(self) -> np.ndarray:
        """Which places hold a string that starts earlier elsewhere."""
        for places, firsts in reversed(self.twins):  # a twin shares the lot of its first place
            self.later[places] |= self.later[firsts]
        return self.later


def least_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values, by doubling the reach."""
    reach, total = 1, len(values) - size + 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:total], values[size - reach:size - reach + total])


class _Runs:
    """Runs of string starts with one least gram: ``start``, ``size`` and ``key``; ``loops`` if the gram recurs inside."""

    def __init__(self, table: pa.Table, length: int):
        self.length, self.ids = length, blocks.doc_ids(table)
        self.data, self.offsets = words.text_bytes(table["text"])
        total = len(self.data) - length + 1
        parts = [self._segment(a, min(a + SEGMENT, total)) for a in range(0, max(total, 0), SEGMENT)]
        self.start, self.size, self.key, self.loops = (
            np.concatenate(x) for x in zip((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)), *parts))
        self.text = np.searchsorted(self.offsets, self.start, "right") - 1
        order, new = blocks.groups(self.key)
        self.keys = self.key[order[new]]
        self.group = np.empty(len(order), np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.here = (np.bincount(self.group, minlength=len(self.keys)) > 1)[self.group] | self.loops

    def _segment(self, a: int, b: int):
        gram = min(GRAM, self.length)
        place = np.arange(b - a + self.length - gram)
        grams = words.range_hashes(self.data[a:b + self.length - 1], place, place + gram)
        tagged = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place.astype(np.uint64)
        least = least_in_window(tagged, self.length - gram + 1)
        value, where = least >> np.uint64(PLACE_BITS), least & np.uint64((1 << PLACE_BITS) - 1)
        # A string may not reach into the next text.
        inside = np.ones(b - a + 1, bool)
        for edge in self.offsets[np.searchsorted(self.offsets, a, "right"):np.searchsorted(self.offsets, b + self.length, "right")]:
            inside[max(0, edge - a - self.length + 1):max(0, edge - a)] = False
        inside = inside[:-1]
        new = np.ones(b - a, bool)
        new[1:] = (value[1:] != value[:-1]) | (inside[1:] != inside[:-1])
        start = np.flatnonzero(new)
        size = np.diff(start, append=b - a)
        moved = np.zeros(b - a + 1, np.int32)
        np.cumsum(np.diff(where, prepend=where[:1]) != 0, out=moved[1:])
        loops = moved[start + size] > moved[start + 1]
        whole = inside[start]
        return start[whole] + a, size[whole], words.mixed(value[start[whole]]), loops[whole]

    def distinct(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of equal runs among ``chosen`` the first, sorted by key; and all that have an earlier equal."""
        whole = words.range_hashes(self.data, self.start[chosen], self.start[chosen] + self.size[chosen] + self.length - 1)
        order = np.lexsort((self.start[chosen], self.ids[self.text[chosen]], whole, self.key[chosen]))
        same = np.zeros(len(chosen), bool)
        same[1:] = (whole[order[1:]] == whole[order[:-1]]) & (self.key[chosen[order[1:]]] == self.key[chosen[order[:-1]]])
        return chosen[order[~same]], chosen[order[same]]


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start``."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _earlier(length: int):
    """Tell senders which of their strings also start earlier."""
    def bucket(table: pa.Table) -> pa.Table:
        runs = [blocks.unpacked(vals, RUN) if vals else np.empty(0, RUN) for vals in table["vals"].to_pylist()]
        counts = [int(run["size"].sum()) for run in runs]
        run = np.concatenate(runs)
        doc, start = np.repeat(run["doc"], run["size"]), _spread(run["start"], run["size"])
        order = np.lexsort((start, doc))
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (doc[order[1:]] != doc[order[:-1]]) | (start[order[1:]] != start[order[:-1]])
        rank = np.empty(len(doc), np.int64)
        rank[order] = np.cumsum(fresh)
        levels, at, batch = SuffixLevels(rank), 0, []
        for i, (raw, own, count) in enumerate(zip(table["keys"].to_pylist(), runs, counts), 1):
            if count:
                reach = own["size"] + length - 1
                starts = _spread(np.cumsum(reach) - reach, own["size"])
                text = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), length)
                batch.append(text[starts].view(f"S{length}").reshape(-1))
            size = sum(map(len, batch))
            if size >= BATCH or (size and i == len(runs)):
                levels.add(np.concatenate(batch), np.arange(at, at + size))
                at, batch = at + size, []
        later = levels.repeats()
        cuts = np.concatenate([[0], np.cumsum(counts)]).astype(int)
        return pa.table({"block": table["block"], "bucket": table["bucket"], "note": table["note"],
                         "reply": pa.array([np.packbits(later[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return bucket


def repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the UTF-8 bytes without strings of ``length`` bytes that occur earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Returns ``row`` (the input columns but for the text), doc_id, n_bytes,
    n_removed, n_spans (unbroken removed stretches) and ``kept``, the bytes left.
    A null text is empty.  Documents without an id come last; rows with equal ids
    clean each other only where a string starts further up.
    """
    dealt = blocks.blocks_of(docs, id_col, text_col, block_bytes=4 << 20)
    buckets, fine = dealt.buckets, 4 * dealt.buckets

    def ask(table):
        yield from blocks.deal(_Runs(table, length).keys, buckets, width=np.uint32)

    def ask_strings(table, replies):
        runs = _Runs(table, length)
        chosen = blocks.read_replies(replies, runs.keys, buckets)[runs.group] | runs.here
        first, _ = runs.distinct(np.flatnonzero(chosen))
        for bucket, part in by_bucket(runs, first):
            sent = np.zeros(len(part), RUN)
            text = runs.text[part]
            sent["doc"], sent["start"], sent["size"] = runs.ids[text], runs.start[part] - runs.offsets[text], runs.size[part]
            yield {"bucket": bucket, "vals": blocks.packed(sent),
                   "keys": runs.data[_spread(runs.start[part], runs.size[part] + length - 1)].tobytes()}
        yield {"bucket": table["block"][0].as_py() % fine, "note": np.packbits(chosen).tobytes()}

    def by_bucket(runs, first):
        edges = np.array([(b << 64) // fine for b in range(1, fine)], np.uint64)
        cuts = [0, *np.searchsorted(runs.key[first], edges).tolist(), len(first)]
        return [(bucket, first[a:b]) for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]

    def clean(table, replies):
        runs = _Runs(table, length)
        chosen = np.unpackbits(np.frombuffer(blocks.note_of(replies), np.uint8), count=len(runs.key)).astype(bool)
        first, again = runs.distinct(np.flatnonzero(chosen))
        got = {b: r for b, r, n in zip(*(replies[c].to_pylist() for c in ("bucket", "reply", "note"))) if n is None}
        hits = np.zeros(len(runs.data) + length, np.int32)  # marks one place after a removed string's start
        hits[_spread(runs.start[again], runs.size[again]) + 1] = 1
        for bucket, part in by_bucket(runs, first):
            starts = _spread(runs.start[part], runs.size[part])
            hits[starts[np.unpackbits(np.frombuffer(got[bucket], np.uint8), count=len(starts)).astype(bool)] + 1] = 1
        np.cumsum(hits, out=hits)
        size = len(runs.data)
        gone = hits[1:size + 1] > np.concatenate([np.zeros(min(size, length - 1), np.int32), hits[:max(0, size - length + 1)]])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = runs.offsets[runs.offsets < size]
        begins[edges] = gone[edges]

        def per_text(marks):
            return np.diff(np.searchsorted(np.flatnonzero(marks), runs.offsets))

        return pa.table({"row": table["row"], "doc_id": table["doc_id"], "n_bytes": np.diff(runs.offsets),
                         "n_removed": per_text(gone), "n_spans": per_text(begins),
                         "kept": words.select_bytes(runs.data, runs.offsets, ~gone).cast(pa.binary())})

    grams = blocks.answer(dealt.send(ask), blocks.in_several, width=np.uint32)
    found = dealt.resend(grams, ask_strings).groupBy("bucket").applyInArrow(_earlier(length), blocks.REPLY)
    return dealt.finish(found, clean, "n_bytes long, n_removed long, n_spans long, kept binary")


def suffix_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Documents without strings of 100 bytes that occur earlier in the corpus."""
    found = repeated_strings(input_table(spark, path, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
