"""Count the tokens of every text as a tokenizer's own library does.

Short texts are encoded whole.  A huge text is cut into overlapping chunks that
are encoded on their own, so memory stays bounded by the chunk.  A chunk that
starts in the middle of a word is wrong at first and right once it has a word
boundary in common with the chunk before it: where the next word begins depends
only on the text that follows.  The counts are spliced at such a boundary.  If an
overlap holds none, as in a long run of one letter, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import words
from carelens.llm.store import input_table

CHUNK, OVERLAP = 1 << 15, 1 << 8
LOOKAHEAD = 8  # characters after a word that can change where it ends


class TokenCounter:
    """Counts for one tokenizer, given as the text of its JSON file."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.margin = LOOKAHEAD + max((len(t.content) for t in special), default=0)

    def counts(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in texts]
        found = [len(e) for e in self.tokenizer.encode_batch_fast(short, add_special_tokens=False)]
        return [n if len(t) <= self.chunk else self.spliced(t) for n, t in zip(found, texts)]

    def boundaries(self, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
        """Where words begin in ``text[start:end]``, each with the tokens before it; and all tokens."""
        encoded = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        word, offsets = encoded.word_ids, encoded.offsets
        return {start + offsets[i][0]: i for i in range(1, len(word)) if word[i] != word[i - 1]}, len(word)

    def spliced(self, text: str) -> int:
        """The tokens of a text that is encoded in overlapping chunks."""
        start, total, skipped = 0, 0, 0  # tokens of the current chunk that the one before it has counted
        reach = min(self.chunk + self.overlap, len(text))
        here, size = self.boundaries(text, start, reach)
        while reach < len(text):
            following = start + self.chunk
            end = min(following + self.chunk + self.overlap, len(text))
            there, following_size = self.boundaries(text, following, end)
            extra = self.overlap
            while not (shared := [p for p in there if following < p <= min(reach, end) - self.margin and here.get(p, -1) >= skipped]):
                extra *= 2
                reach = min(following + extra, len(text))
                here, size = self.boundaries(text, start, reach)
                if reach == len(text):
                    return total + size - skipped
                if reach > end - self.margin:
                    end = min(reach + self.chunk, len(text))
                    there, following_size = self.boundaries(text, following, end)
            at = min(shared)
            total += here[at] - skipped
            start, reach, here, size, skipped = following, end, there, following_size, there[at]
        return total + size - skipped


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens.

    ``tokenizer`` is the path of a tokenizer's JSON file, which the driver reads
    once.  No begin or end tokens are added; special strings inside a text count
    as the library takes them by default.  A null text is empty.  Rows without an
    id and rows with equal ids are counted each on its own; other columns are not
    read.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        counter = TokenCounter(definition, chunk, overlap)
        for part in words.slices(batches, "text", 1 << 20):
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_bytes": pc.binary_length(part["text"]).cast(pa.int64()),
                "n_tokens": pa.array(counter.counts(part["text"].to_pylist()), pa.int64())})

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, path: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    ``tokenizer`` defaults to the 50k byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts(input_table(spark, path, "documents"), tokenizer)
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
