"""Find benchmark passages in a corpus through a positional inverted index.

Every slice of documents stores, per term, the positions it occurs at.  A phrase
is looked up from its rarest term: that term's positions, shifted to where the
phrase would begin, are intersected with the shifted positions of the next
rarest, until a list is empty or all terms agree.  A large benchmark is searched in
batches of phrases, for which the index is written once, so neither the corpus nor
the benchmark has to fit anywhere.  If all phrases fit one batch, each slice is
searched as soon as it is indexed, and its postings never leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import blocks, words
from carelens.llm.store import few_texts_at_a_time, input_table, keyed, saved

INDEX = "slice long, doc_ids binary, first binary, terms binary, ends binary, positions binary"
FOUND = "slice long, place int, doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"
CANDIDATES = 1 << 20  # positions intersected at a time


def _terms(column) -> tuple[words.Words, np.ndarray]:
    data, offsets = words.text_bytes(column)
    found = words.find_words(words.LOWER[data], offsets, words.ALPHANUMERIC)
    return found, found.hashes()


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_slice = TaskContext.get().partitionId() << 33
    for number, part in enumerate(words.slices(batches, "text")):
        found, hashes = _terms(part["text"])
        order, new = blocks.groups(hashes)
        starts = np.flatnonzero(new)
        row = (part["doc_id"].fill_null(blocks.ID_IF_NULL).to_numpy(zero_copy_only=False).astype(np.int64),
               found.first.astype(np.int64), hashes[order[starts]], np.append(starts[1:], len(order))[:len(starts)], order.astype(np.uint32))
        yield pa.record_batch([pa.array([first_slice + number], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in row)],
                              names=["slice", "doc_ids", "first", "terms", "ends", "positions"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of all terms: one row per slice of documents, terms sorted, positions ascending."""
    return _texts(docs, id_col, text_col).mapInArrow(_postings, INDEX)


@dataclass
class Phrases:
    """Phrases of up to ``len(terms[0])`` terms; ``size`` of them count.  ``items`` are their benchmark items."""

    terms: np.ndarray
    size: np.ndarray
    item: np.ndarray
    names: list[str | None]


def phrases_of(rows: list, window: int) -> Phrases:
    """All windows of the items; an item shorter than a window is one phrase."""
    found, hashes = _terms(pa.array([r["text"] for r in rows], pa.string()))
    at = np.concatenate([words.windows(found, window), found.first[:-1][(found.counts > 0) & (found.counts < window)]])
    size = np.minimum(found.counts[found.text[at]], window)
    place = at[:, None] + np.minimum(np.arange(window), size[:, None] - 1)
    return Phrases(hashes[place], size, found.text[at], [r["item"] for r in rows])


class Postings:
    """One slice of the index, opened for phrase searches."""

    def __init__(self, row: dict):
        self.ids, self.first, self.ends, = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "first", "ends"))
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.span = len(self.positions) + 64
        # A term's place and a position in one number: all lists are one sorted array.
        self.lists = np.repeat(np.arange(len(self.terms)) * self.span, self.ends - self.starts) + self.positions
        self.text = np.repeat(np.arange(len(self.ids)), np.diff(self.first))

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each term's place, and how many positions it has."""
        if not len(self.terms):
            return np.zeros(terms.shape, np.int64), np.zeros(terms.shape, np.int64)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return place, np.where(self.terms[place] == terms, self.ends[place] - self.starts[place], 0)

    def starts_of(self, term: np.ndarray, offset: np.ndarray, phrase: np.ndarray, size: np.ndarray):
        """Where each phrase would begin for every position of its ``term``, in bounded parts."""
        count = self.ends[term] - self.starts[term]
        part = np.cumsum(count) // CANDIDATES
        for chosen in np.split(np.arange(len(term)), np.flatnonzero(np.diff(part)) + 1):
            n = count[chosen]
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            which = np.repeat(chosen, n)
            begin = self.positions[self.starts[term[which]] + inner] - offset[which]
            fits = (begin >= 0) & (begin + size[which] <= len(self.text))
            begin, which = begin[fits], which[fits]
            one_text = self.text[begin] == self.text[begin + size[which] - 1]
            yield phrase[which[one_text]], begin[one_text]

    def within(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether ``term`` has a position from ``low`` to ``high``."""
        base = term * self.span
        at = np.searchsorted(self.lists, base + np.maximum(low, 0))
        return self.lists[np.minimum(at, len(self.lists) - 1)] <= base + high if len(self.lists) else np.zeros(len(term), bool)

    def exact(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Phrases and the positions they begin at."""
        place, count = self.look_up(phrases.terms)
        rare = np.argsort(count, axis=1, kind="stable")
        alive = np.flatnonzero(count.min(axis=1, initial=1) > 0)
        found = [(np.empty(0, np.int64),) * 2]
        if len(alive):
            lead = rare[alive, 0]
            for phrase, begin in self.starts_of(place[alive, lead], np.minimum(lead, phrases.size[alive] - 1), alive, phrases.size[alive]):
                for rank in range(1, phrases.terms.shape[1]):
                    offset = rare[phrase, rank]
                    at = begin + np.minimum(offset, phrases.size[phrase] - 1)
                    same = self.within(place[phrase, offset], at, at)
                    phrase, begin = phrase[same], begin[same]
                found.append((phrase, begin))
        return tuple(np.concatenate(x) for x in zip(*found))

    def near(self, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Full phrases of which all terms but one at most stand within ``slop`` words of their place.

        One of the two rarest terms must then be there, so those two lists
        lead to every such match.
        """
        whole = np.flatnonzero(phrases.size == phrases.terms.shape[1])
        place, count = self.look_up(phrases.terms[whole])
        whole, place, count = (x[(count == 0).sum(axis=1) <= 1] for x in (whole, place, count))
        rare = np.argsort(count, axis=1, kind="stable")
        found = [(np.empty(0, np.int64),) * 2]
        for rank in range(min(2, phrases.terms.shape[1])) if len(whole) else ():
            row = np.flatnonzero(count[np.arange(len(whole)), rare[:, rank]] > 0)
            lead = rare[row, rank]
            for phrase, begin in self.starts_of(place[row, lead], lead, row, phrases.size[whole[row]]):
                missing = np.zeros(len(phrase), np.int64)
                for other in range(phrases.terms.shape[1]):
                    offset = rare[phrase, other]
                    missing += ~((count[phrase, offset] > 0) & self.within(place[phrase, offset], begin + offset - slop, begin + offset + slop))
                    phrase, begin, missing = (x[missing <= 1] for x in (phrase, begin, missing))
                found.append((whole[phrase], begin))
        return tuple(np.concatenate(x) for x in zip(*found))


def _matches(phrases: Phrases, slop: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                postings = Postings(row)
                phrase, begin = postings.exact(phrases)
                reach = phrases.size[phrase]
                total = len(postings.text) + 1
                hit = np.cumsum(np.bincount(begin, minlength=total) - np.bincount(begin + reach, minlength=total))[:-1] > 0
                hits = np.flatnonzero(hit)
                items: dict[int, set] = {}
                nearby: dict[int, set] = {}
                for into, (which, at) in ((items, (phrase, begin)), (nearby, postings.near(phrases, slop))):
                    for text, item in set(zip(postings.text[at].tolist(), phrases.item[which].tolist())):
                        into.setdefault(text, set()).add(phrases.names[item])
                texts = range(len(postings.ids))
                cuts = np.searchsorted(hits, postings.first)
                inner = hits - postings.first[postings.text[hits]]
                yield pa.record_batch({
                    "slice": pa.array([row["slice"]] * len(texts), pa.int64()), "place": pa.array(texts, pa.int32()),
                    "doc_id": pa.array(postings.ids, mask=postings.ids == blocks.ID_IF_NULL),
                    "n_words": np.diff(postings.first),
                    "hits": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(inner, pa.int32())),
                    **{c: pa.array([sorted(x.get(t, set()) - {None}) for t in texts], pa.list_(pa.string()))
                       for c, x in (("items", items), ("near_items", nearby))}})

    return find


def search(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    """Every document's word count, the words hit, and the items that match exactly or nearly."""
    return index.mapInArrow(_matches(phrases, slop), FOUND)


def index_and_search(docs: DataFrame, phrases: Phrases, slop: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same for documents that are searched only once, without storing their index."""
    find = _matches(phrases, slop)
    return _texts(docs, id_col, text_col).mapInArrow(lambda batches: find(_postings(batches)), FOUND)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2, batch_bytes: int = 16 << 20,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, ``hits`` (places of its words in benchmark phrases), items, near_items.

    A phrase is ``window`` consecutive words of an item, or a shorter item as a
    whole.  ``near_items`` also takes phrases with one word missing and others up
    to ``slop`` words off.  Null texts have no words, items without an id are
    found but not named, and rows with equal document ids are reported each.
    """
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-size // batch_bytes))
    if batches == 1:
        return index_and_search(docs, phrases_of(items.collect(), window), slop, id_col, text_col)
    # A large benchmark is searched a bounded batch at a time; each one's matches are stored.
    index = saved(positional_index(docs, id_col, text_col), "positional_index")
    found = None
    for number in range(batches):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(batches)) == number).collect()
        with few_texts_at_a_time(docs.sparkSession, 1):  # a row of the index holds a whole slice
            part = saved(search(index, phrases_of(rows, window), slop), "phrase_matches")
        found = part if found is None else found.unionByName(part)
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")]
    return found.groupBy("slice", "place", "doc_id", "n_words").agg(*merged)


def benchmark_decontamination(spark: SparkSession, path: str) -> DataFrame:
    """Documents with the words and items they share with the benchmark."""
    docs = input_table(spark, path, "documents").select("doc_id", "text")
    found = contamination(docs, input_table(spark, path, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark phrase."""
    rows, key = keyed(docs)
    found = contamination(rows.select(key, "text"), benchmark, id_col=key)
    with few_texts_at_a_time(docs.sparkSession):
        hit = saved(found.where(F.size("hits") > 0).select(F.col("doc_id").alias(key)), "contaminated")
    return rows.join(hit, key, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
