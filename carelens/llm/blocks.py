"""Questions that every text asks about the whole corpus, answered in bulk.

Documents are dealt by a hash of their id into blocks of a bounded number of
bytes.  A block sends the distinct hashes it holds to buckets, each of which
owns a range of hash values.  A bucket compares what all blocks sent and
replies to each block in the order of the hashes it got, often with one bit
each.  However frequent a word, line or passage is, a block sends it once, so
no bucket grows with the number of copies, and nothing passes the driver.

Both steps are Spark groupings, so a lost executor costs only its own groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENT = "bucket int, block int, keys binary, vals binary, note binary"
REPLY = "block int, bucket int, reply binary, note binary"
ID_IF_NULL = np.iinfo(np.int64).max  # documents without an id come last


@dataclass(frozen=True)
class Blocks:
    """``frame``: block, doc_id, text and ``row``, the other columns as a struct."""

    frame: DataFrame
    buckets: int

    def send(self, emit: Callable[[pa.Table], Iterator[dict]]) -> DataFrame:
        return self.frame.groupBy("block").applyInArrow(lambda t: _sent(in_order(t), emit), SENT)

    def resend(self, replies: DataFrame, emit: Callable[[pa.Table, pa.Table], Iterator[dict]]) -> DataFrame:
        """Ask again, knowing the replies to an earlier question."""
        return self.frame.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
            lambda t, r: _sent(in_order(t), lambda t: emit(t, r)), SENT)

    def finish(self, replies: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], more: str) -> DataFrame:
        """``finish(block, replies)`` returns row, doc_id and the columns named in ``more``."""
        schema = T.StructType([self.frame.schema["row"], self.frame.schema["doc_id"], *T.StructType.fromDDL(more)])
        return self.frame.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
            lambda t, r: finish(in_order(t), r), schema)


def in_order(block: pa.Table) -> pa.Table:
    """The rows of a block in the same order at every step.

    Spark fetches the rows of a group from other executors in any order, while
    notes and replies speak of places in the block.  Rows that agree in id and
    text hold the same words, so either may come first.
    """
    return block.take(pc.sort_indices(block, [("doc_id", "ascending"), ("text", "ascending")]))


def blocks_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              block_bytes: int = 8 << 20, least: int = 48) -> Blocks:
    """Deal documents into blocks of about ``block_bytes`` of text.

    One aggregate over the text lengths sets the number of blocks, so a task's
    memory stays the same at every size of the corpus.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`").cast("string")))).first()[0] or 0
    count = max(least, -(-total // block_bytes))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    own = F.when(F.col(f"`{id_col}`").isNull(), F.col(f"`{text_col}`"))  # rows without an id are spread by their text
    frame = docs.select(
        F.pmod(F.xxhash64(F.col(f"`{id_col}`"), own, F.lit(7)), F.lit(count)).cast("int").alias("block"),
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.struct(*others).alias("row"))
    return Blocks(frame, count)


def doc_ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(ID_IF_NULL).to_numpy().astype(np.int64)


def packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: small numbers then compress to little."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def deal(keys: np.ndarray, buckets: int, vals: np.ndarray | None = None, width: type = np.uint64) -> Iterator[dict]:
    """Messages with the sorted, distinct ``keys``, split by the bucket that owns them.

    ``width`` uint32 sends only the low half of each key.  With the bucket
    it still tells keys apart but for about one in a thousand, enough
    for a sieve.
    """
    steps = np.diff(keys, prepend=np.uint64(0))  # between sorted keys, smaller numbers than the keys
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            steps[a] = keys[a]
            yield {"bucket": bucket, "keys": packed(steps[a:b]) if width is np.uint64 else keys[a:b].astype(width).tobytes(),
                   "vals": None if vals is None else packed(vals[a:b])}


def dealt_keys(raw: bytes, width: type = np.uint64) -> np.ndarray:
    return np.cumsum(unpacked(raw, np.uint64), dtype=np.uint64) if width is np.uint64 else np.frombuffer(raw, width)


def _sent(table: pa.Table, emit) -> pa.Table:
    block = table["block"][0].as_py() if len(table) else 0
    rows = [{"bucket": 0, "keys": b"", "vals": None, "note": None, **row, "block": block} for row in emit(table)] if len(table) else []
    return pa.table({
        "bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
        "block": pa.array([block] * len(rows), pa.int32()),
        **{c: pa.array([r[c] for r in rows], pa.binary()) for c in ("keys", "vals", "note")}})


def answer(sent: DataFrame, decide: Callable[[np.ndarray, np.ndarray | None, np.ndarray], np.ndarray],
           width: type = np.uint64, val_type: type = np.int64) -> DataFrame:
    """Let each bucket ``decide(keys, vals, sender)`` over all it got.

    The result, one element per key, goes back to the senders; booleans are
    packed into bits.  Notes are returned to their block unread.
    """
    def bucket(table: pa.Table) -> pa.Table:
        notes, raw = table["note"].to_pylist(), table["keys"].to_pylist()
        keys = [dealt_keys(k, width) for k in raw]
        vals = [unpacked(v, val_type) for v in table["vals"].to_pylist() if v is not None]
        sizes = np.array([len(k) for k in keys], np.int64)
        sender = np.repeat(np.arange(len(keys)), sizes)
        out = decide(np.concatenate(keys), np.concatenate(vals) if vals else None, sender) if sizes.sum() else np.empty(0, bool)
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        replies = [np.packbits(out[a:b]).tobytes() if out.dtype == bool else packed(out[a:b]) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"block": table["block"].combine_chunks(), "bucket": table["bucket"].combine_chunks(),
                         "reply": pa.array(replies, pa.binary()), "note": pa.array(notes, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(bucket, REPLY)


def read_replies(replies: pa.Table, keys: np.ndarray, buckets: int, kind: type = bool) -> np.ndarray:
    """The replies to the sorted, distinct ``keys`` a block has sent, in their order."""
    got = {b: r for b, r, n in zip(*(replies[c].to_pylist() for c in ("bucket", "reply", "note"))) if n is None}
    out = np.zeros(len(keys), kind)
    at = 0
    for message in deal(keys, buckets, width=np.uint8):
        size, raw = len(message["keys"]), got[message["bucket"]]
        out[at:at + size] = np.unpackbits(np.frombuffer(raw, np.uint8), count=size) if kind is bool else unpacked(raw, kind)
        at += size
    return out


def note_of(replies: pa.Table) -> bytes:
    return next(n for n in replies["note"].to_pylist() if n is not None)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` (ties as they stand) and where each new key begins in it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.empty(len(keys), bool)
    new[:1] = True
    new[1:] = ranked[1:] != ranked[:-1]
    return order, new


def in_several(keys: np.ndarray, _vals: np.ndarray | None, _sender: np.ndarray) -> np.ndarray:
    """Decide which keys more than one block has sent."""
    order, new = groups(keys)
    single = new.copy()
    single[:-1] &= new[1:]
    out = np.empty(len(keys), bool)
    out[order] = ~single
    return out


def lower_elsewhere(keys: np.ndarray, vals: np.ndarray, _sender: np.ndarray) -> np.ndarray:
    """Decide for which keys another block has sent a lower value."""
    order, new = groups(keys)
    lowest = np.minimum.reduceat(vals[order], np.flatnonzero(new)) if len(keys) else vals
    out = np.empty(len(keys), bool)
    out[order] = vals[order] > lowest[np.cumsum(new) - 1]
    return out
