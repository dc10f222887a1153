"""Score texts with a smoothed n-gram model learnt from the whole corpus.

The model is a weighted backoff automaton.  Its states are the contexts seen in
training.  A state has an arc for every word seen after it, and a failure arc to
the next shorter context for all others; the empty context knows every word.
Walking a text from left to right carries one state and adds up the weights.

No task holds the whole automaton.  Every block of documents asks for the counts
of the n-grams that its own texts contain, which are all the arcs it can walk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import blocks, words
from carelens.llm.store import input_table

BEGIN, END = np.uint64(1), np.uint64(2)  # marks at both ends of a text; only the end counts as a token
PRIOR = 0.5  # added to every word's count, and once for all unseen words


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, never teaches the model."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 1, F.lit(False))


class _Sequence:
    """The tokens of a block's texts, each text between its marks."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        data, offsets = words.text_bytes(table["text"])
        found = words.find_words(words.LOWER[data], offsets, words.NOT_SPACE)
        n = len(offsets) - 1
        self.first = found.first + 2 * np.arange(n + 1)
        self.tokens = np.full(self.first[-1], BEGIN)
        self.tokens[self.first[1:] - 1] = END
        self.tokens[np.arange(len(found.start)) + 2 * found.text + 1] = found.hashes()
        self.text = np.repeat(np.arange(n), np.diff(self.first))
        self.trains = ~np.asarray(table["held_out"].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table["held_out"].to_numpy(), bool)

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the n-gram that ends at each place, and where there is one."""
        end = np.arange(order, len(self.tokens) + 1)
        end = end[self.text[end - order] == self.text[end - 1]] if len(end) else end
        return end - 1, words.range_hashes(self.tokens, end - order, end)

    def counted(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, each one's count in training texts, and every place's key."""
        order, new = blocks.groups(keys)
        group = np.empty(len(keys), np.int64)
        group[order] = np.cumsum(new) - 1
        return keys[order[new]], np.bincount(group, self.trains[self.text[at]], new.sum()).astype(np.int64), group


def _sums(keys: np.ndarray, vals: np.ndarray, _sender: np.ndarray) -> np.ndarray:
    order, new = blocks.groups(keys)
    total = np.add.reduceat(vals[order], np.flatnonzero(new))
    out = np.empty(len(keys), np.int64)
    out[order] = total[np.cumsum(new) - 1]
    return out


def training_totals(docs: DataFrame, buckets: int = 64) -> tuple[int, int]:
    """The number of training tokens and of distinct ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            sequence = _Sequence(part)
            at = np.flatnonzero(sequence.tokens != BEGIN)
            keys, counts, _ = sequence.counted(sequence.tokens[at], at)
            rows = list(blocks.deal(keys[counts > 0], buckets, counts[counts > 0]))
            yield pa.record_batch({"bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
                                   "keys": pa.array([r["keys"] for r in rows], pa.binary()),
                                   "tokens": pa.array([int(blocks.unpacked(r["vals"], np.int64).sum()) for r in rows], pa.int64())})

    def distinct(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([blocks.dealt_keys(k) for k in table["keys"].to_pylist()]))
        return pa.table({"n": [len(keys)], "tokens": [sum(table["tokens"].to_pylist())]})

    found = docs.select("text", "held_out").mapInArrow(count, "bucket int, keys binary, tokens long")
    row = found.groupBy("bucket").applyInArrow(distinct, "n long, tokens long").agg(F.sum("tokens"), F.sum("n")).first()
    return row[0] or 0, row[1] or 0


def walk(sequence: _Sequence, arcs: list[np.ndarray], weights: list[np.ndarray], fails: list[np.ndarray]) -> np.ndarray:
    """Each text's log-probability, adding up weights from left to right.

    For a context of ``n`` words, ``arcs[n]`` tells whether the next word is known
    after it, ``weights[n]`` what the arc weighs and ``fails[n]`` what it costs to
    shorten the context.  The state is the length of the context carried along.
    """
    longest = len(arcs) - 1
    out = np.zeros(len(sequence.first) - 1)
    for text, (a, b) in enumerate(zip(sequence.first.tolist(), sequence.first[1:].tolist())):
        columns = [list(zip(*(x[a + 1:b].tolist() for x in level))) for level in zip(arcs, weights, fails)]
        total, state = 0.0, min(1, longest)
        for at in range(b - a - 1):
            known, weight, fail = columns[state][at]
            while not known:
                total += fail
                state -= 1
                known, weight, fail = columns[state][at]
            total += weight
            if state < longest:
                state += 1
        out[text] = total
    return out


def text_scores(docs: DataFrame, order: int = 2, strength: float = 50.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: row, doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score, in log10.

    ``base_score`` uses single words only.  ``score`` uses up to ``order`` words:
    a context's own counts are mixed with the next shorter context, which counts
    as ``strength`` tokens.  A null text is empty and has the end token alone.
    Documents without an id teach the model.  With no training text, every word
    is unseen.
    """
    held_out = is_held_out(F.col(f"`{id_col}`"))
    total, distinct = training_totals(docs.select(F.col(f"`{text_col}`").cast("string").alias("text"), held_out.alias("held_out")))
    dealt = blocks.blocks_of(docs, id_col, text_col, block_bytes=5 << 20)
    dealt = blocks.Blocks(dealt.frame.withColumn("held_out", is_held_out(F.col("doc_id"))), dealt.buckets)
    buckets = dealt.buckets

    def gathered(table):
        sequence = _Sequence(table)
        at, keys = zip(*(sequence.grams(n) for n in range(1, order + 1)))
        return sequence, at, *sequence.counted(np.concatenate(keys), np.concatenate(at))

    def ask(table):
        _, _, keys, counts, _ = gathered(table)
        yield from blocks.deal(keys, buckets, counts)

    def score(table, replies):
        sequence, at, keys, _, group = gathered(table)
        counts = blocks.read_replies(replies, keys, buckets, np.int64)[group]
        cuts = np.cumsum([0, *map(len, at)])
        size = len(sequence.tokens)
        arcs, weights, fails, share, context = [], [], [], None, None
        for n in range(order):
            own = np.zeros(size, np.int64)
            own[at[n]] = counts[cuts[n]:cuts[n + 1]]
            if n == 0:
                share = (own + PRIOR) / (total + PRIOR * (distinct + 1))
                arcs.append(np.ones(size, bool))
                fails.append(np.zeros(size))
            else:
                before = np.concatenate([[0], context[:-1]])
                share = (own + strength * share) / (before + strength)
                arcs.append(own > 0)
                fails.append(np.log10(strength / (before + strength)))
            weights.append(np.log10(share))
            context = own
        token = sequence.tokens != BEGIN
        known = np.zeros(size, bool)
        known[at[0]] = counts[:cuts[1]] > 0
        n = len(table)
        return pa.table({
            "row": table["row"], "doc_id": table["doc_id"], "held_out": table["held_out"],
            "n_tokens": np.bincount(sequence.text[token], minlength=n), "n_known": np.bincount(sequence.text[token & known], minlength=n),
            "train_tokens": np.full(n, total), "base_score": np.bincount(sequence.text[token], weights[0][token], n),
            "score": walk(sequence, arcs, weights, fails)})

    return dealt.finish(blocks.answer(dealt.send(ask), _sums), score,
                        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Every document's log-probability under a bigram model of the corpus."""
    return text_scores(input_table(spark, path, "documents").select("doc_id", "text")).drop("row")
