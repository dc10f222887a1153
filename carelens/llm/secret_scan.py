"""Find secrets by pattern, and those no pattern names by a small neural network.

The patterns label what they find.  A character-level convolutional network
learns from all of these findings what a secret and its surroundings look like,
then judges every other long token.  Its scores are calibrated on the fifth of
the tokens it was not trained on, and the threshold is the highest that still
finds the share of labelled secrets asked for.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm import words
from carelens.llm.store import input_table, saved

log = logging.getLogger(__name__)

# Pattern and least length of the part that counts.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
FINDINGS = "findings array<struct<kind: string, start: bigint, end: bigint>>"
HINTS = ("passw", "secret", "token", "api")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

BEFORE, INSIDE, AFTER = 24, 48, 24
FRAME = BEFORE + INSIDE + AFTER
STEP = INSIDE // 2  # frames overlap, so any 72 characters in a row stand whole in one of them
WIDTH, FILTERS = 5, 16
FINE = 1 << 14  # parts of one in which the network counts
HIGHEST, STEPS_PER_UNIT = 100, 64  # scores lie between -100 and 100, in steps of 1/64
# Character classes: the network sees a class per character, not the character.
CLASSES = np.zeros(256, np.int64)
for _number, _members in enumerate(("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "=:", "\"'`", "+/", "_-", ".,;!?", "\n\t\r", "#$%&*@|<>", "()[]{}"), 2):
    CLASSES[list(_members.encode())] = _number
CLASSES[128:] = 1
N_CLASSES = 16

# Whole numbers summed over tokens, given as their pictures and whether each is a secret.
Part = Callable[[list[bytes], np.ndarray], np.ndarray]
Total = Callable[[bool, Part], np.ndarray]


def base_findings(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every pattern match that is long enough."""
    found = []
    lower = text.lower()
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign" and not any(h in lower for h in HINTS) or kind == "access" and "AKIA" not in text:
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def picture(text: str, start: int, end: int) -> bytes:
    """A candidate between its surroundings: one frame, or overlapping ones over all of a longer candidate."""
    last = max(start, end - INSIDE)
    return b"".join(text[max(0, a - BEFORE):a].rjust(BEFORE, "\n").encode("latin-1", "replace")
                    + text[a:min(end, a + INSIDE)].ljust(INSIDE, "\n").encode("latin-1", "replace")
                    + text[min(end, a + INSIDE):min(end, a + INSIDE) + AFTER].ljust(AFTER, "\n").encode("latin-1", "replace")
                    for a in (*range(start, last, STEP), last))


def frames(pictures: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All frames of the pictures, and the first frame of each picture."""
    first = np.cumsum([0, *(len(p) // FRAME for p in pictures)])
    return np.frombuffer(b"".join(pictures), np.uint8).reshape(-1, FRAME), first


@dataclass
class CharacterNetwork:
    """One convolution over character classes, the maximum of each filter, and a logistic unit."""

    weights: np.ndarray  # filters (width, class, filter), a constant per filter, then the logistic unit's weights and constant
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0
    precision: float = float("nan")  # share of labelled secrets among the held-out tokens that reach the threshold

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per frame: each filter's maximum and its place, and the score."""
        filters, constants, out = np.split(self.weights, [WIDTH * N_CLASSES * FILTERS, -FILTERS - 1])
        a, b, c, d, e = filters.reshape(WIDTH, N_CLASSES, FILTERS)
        # A filter's answers to all runs of three and of two classes, in whole numbers that leave seven bits for the place.
        three = np.rint((a[:, None, None] + b[:, None] + c + constants) * FINE).astype(np.int32).reshape(-1, FILTERS) << 7
        two = np.rint((d[:, None] + e) * FINE).astype(np.int32).reshape(-1, FILTERS) << 7
        places = np.arange(FRAME - WIDTH + 1, dtype=np.int32)[:, None, None]
        highest = np.empty((len(x), FILTERS), np.int32)
        for at in range(0, len(x), 256):
            classes = CLASSES[x[at:at + 256].T]
            pairs = classes[:-1] * N_CLASSES + classes[1:]
            answers = three[pairs[:-3] * N_CLASSES + classes[2:-2]]
            answers += two[pairs[3:]]
            answers |= places
            highest[at:at + 256] = answers.max(axis=0)
        top = np.maximum(highest >> 7, 0) / FINE
        return top, highest & 127, (top * out[:-1]).sum(axis=1) + out[-1]

    def scores(self, pictures: list[bytes]) -> np.ndarray:
        """Calibrated probabilities."""
        return self._probability(self._steps(pictures) / STEPS_PER_UNIT)

    def _probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * score + self.shift, -500, 30)))

    def _steps(self, pictures: list[bytes]) -> np.ndarray:
        """The highest score among the frames of each picture, in whole steps."""
        x, first = frames(pictures)
        if not len(x):
            return np.empty(0, np.int64)
        highest = np.maximum.reduceat(self._forward(x)[2], first[:-1])
        return np.rint(np.clip(highest, -HIGHEST, HIGHEST) * STEPS_PER_UNIT).astype(np.int64)

    def slopes(self, pictures: list[bytes], secret: np.ndarray) -> np.ndarray:
        """How the loss changes with each weight: one sum over the secrets and one over the others.

        The sums are whole numbers, so they do not depend on how the tokens are split up.
        """
        x, first = frames(pictures)
        top, place, score = self._forward(x)
        # A longer token learns from the frame that scores highest.
        best = np.lexsort((score, np.repeat(np.arange(len(pictures)), np.diff(first))))[first[1:] - 1]
        x, top, place = CLASSES[x[best]], top[best], place[best]
        slope = 1 / (1 + np.exp(-np.clip(score[best], -30, 30))) - secret
        back = np.rint(slope[:, None] * self.weights[-FILTERS - 1:-1] * (top > 0) * FINE)
        out = np.rint(np.column_stack([slope[:, None] * top, slope]) * FINE)
        sums = []
        for part in (~secret, secret):
            seen = [(w * N_CLASSES + np.take_along_axis(x[part], place[part] + w, 1)) * FILTERS + np.arange(FILTERS) for w in range(WIDTH)]
            filters = sum(np.bincount(at.ravel(), back[part].ravel(), WIDTH * N_CLASSES * FILTERS) for at in seen)
            sums.append(np.concatenate([filters, back[part].sum(axis=0), out[part].sum(axis=0)]))
        return np.concatenate(sums).astype(np.int64)

    def tally(self, pictures: list[bytes], secret: np.ndarray) -> np.ndarray:
        """How many others and how many secrets have each score."""
        size = 2 * HIGHEST * STEPS_PER_UNIT + 1
        return np.bincount(secret * size + self._steps(pictures) + size // 2, minlength=2 * size)

    @classmethod
    def learn(cls, total: Total, recall: float, passes: int = 30, seed: int = 7) -> CharacterNetwork:
        """Fit on the tokens that are not held out, then calibrate and set the threshold on those that are.

        ``total(held, part)`` sums ``part`` over all tokens that are held out, or over all others.
        Every pass takes the slope over all tokens, with secrets and others of equal weight.  A
        weight's step grows while its slope keeps its sign and shrinks when that turns.
        """
        rng = np.random.default_rng(seed)
        net = cls(np.concatenate([rng.normal(0, 0.3, WIDTH * N_CLASSES * FILTERS), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS + 1)]))
        number, held = total(False, count), total(True, count)
        if min(number) == 0 or number[1] + held[1] < 10:
            return net  # nothing to learn from: the patterns stand alone
        step, before = np.full(len(net.weights), 0.02), np.zeros(len(net.weights))
        for _ in range(passes):
            slope = (total(False, net.slopes).reshape(2, -1) / number[:, None]).sum(axis=0)
            turned = slope * before
            step = np.clip(step * np.where(turned > 0, 1.2, np.where(turned < 0, 0.5, 1)), 1e-5, 0.3)
            before = np.where(turned < 0, 0, slope)
            net = cls(net.weights - step * np.sign(before))
        others, secrets = total(bool(held[1]), net.tally).reshape(2, -1)
        net._calibrate(others, secrets, recall)
        return net

    def _calibrate(self, others: np.ndarray, secrets: np.ndarray, recall: float) -> None:
        score = np.arange(len(secrets)) / STEPS_PER_UNIT - HIGHEST
        wrong, right = others / max(1, others.sum()), secrets / secrets.sum()
        for _ in range(200):  # a logistic fit of the labels over the score, with secrets and others of equal weight
            error = (self._probability(score) * (wrong + right) - right) / 2
            self.scale = max(0.01, self.scale - 0.1 * float(error @ score))
            self.shift -= 0.1 * float(error.sum())
        self.shift += float(np.log(secrets.sum() / max(1, others.sum())))
        least = int(np.searchsorted(np.cumsum(secrets), int((1 - recall) * secrets.sum()), "right"))
        self.threshold = float(self._probability(score[least] - 0.5 / STEPS_PER_UNIT))
        self.precision = float(secrets[least:].sum() / (secrets[least:].sum() + others[least:].sum()))

    @classmethod
    def train(cls, pictures: list[bytes], labels: np.ndarray, recall: float) -> CharacterNetwork:
        """Learn from tokens in memory; every fifth secret and every fifth other token is held out."""
        order = np.random.default_rng(7).permutation(len(labels))
        held = np.zeros(len(labels), bool)
        held[np.concatenate([order[labels[order]][::5], order[~labels[order]][::5]])] = True
        return cls.learn(lambda out, part: part([p for p, h in zip(pictures, held) if h == out], labels[held == out]), recall)


def count(pictures: list[bytes], secret: np.ndarray) -> np.ndarray:
    """The number of others and of secrets."""
    return np.bincount(secret, minlength=2)


def labelled_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every candidate of the table: its ``picture`` and whether the patterns call it a ``secret``."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            pictures, secret = [], []
            for text in part["text"].to_pylist():
                base = base_findings(text or "")
                for a, b in candidates(text or ""):
                    pictures.append(picture(text, a, b))
                    secret.append(any(s < b and a < e for _, s, e in base))
            yield pa.record_batch({"picture": pa.array(pictures, pa.binary()), "secret": pa.array(secret, pa.bool_())})

    return docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(label, "picture binary, secret boolean")


def learned_network(examples: DataFrame, recall: float) -> CharacterNetwork:
    """A network that has learned from all rows of ``labelled_candidates``.

    A fifth of the pictures, by their hash, is held out, so copies stay on one side.
    """
    examples = saved(examples.withColumn("held", F.pmod(F.xxhash64("picture"), F.lit(5)) == 0), "labelled_candidates")

    def total(held: bool, part: Part) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = part([], np.zeros(0, bool))
            for rows in words.slices(batches, "picture"):
                found = found + part(rows["picture"].to_pylist(), rows["secret"].to_numpy(zero_copy_only=False))
            place = np.flatnonzero(found)
            yield pa.record_batch({"place": pa.array(place, pa.int64()), "value": pa.array(found[place], pa.int64())})

        out = part([], np.zeros(0, bool))
        chosen = examples.where(F.col("held") == held).select("picture", "secret")
        for place, value in chosen.mapInArrow(sums, "place long, value long").groupBy("place").agg(F.sum("value")).collect():
            out[place] = value
        return out

    return CharacterNetwork.learn(total, recall)


def secret_findings(docs: DataFrame, recall: float = 0.95, text_col: str = "text") -> DataFrame:
    """Per document: ``row`` (the input columns but for the text) and ``findings``.

    A finding has a kind, start and end in characters (end exclusive), ordered
    by start and then kind.  ``model`` findings are tokens that only the network
    takes for secrets; they never overlap a pattern's.  The network learns from
    every candidate of the table.  With fewer than ten secrets to learn from, a
    warning is logged and the patterns stand alone.  A null text has no findings.
    """
    network = learned_network(labelled_candidates(docs, text_col), recall)
    if np.isnan(network.precision):
        log.warning("too few labelled secrets: the network is off and only patterns find secrets")
    log.info("secret network: threshold %.3g, precision %.3g on held-out tokens", network.threshold, network.precision)
    rank = {kind: place for place, kind in enumerate([*KINDS, "model"])}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            found, open_, pictures = [], [], []
            for place, text in enumerate(part["text"].to_pylist()):
                base = base_findings(text or "")
                found.append(base)
                for a, b in candidates(text or ""):
                    if not any(s < b and a < e for _, s, e in base):
                        open_.append((place, a, b))
                        pictures.append(picture(text, a, b))
            for (place, a, b), score in zip(open_, network.scores(pictures)):
                if score >= network.threshold:
                    found[place].append(("model", a, b))
            findings = [[{"kind": k, "start": a, "end": b} for k, a, b in sorted(f, key=lambda x: (x[1], rank[x[0]]))] for f in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"row": part["row"], "findings": pa.array(findings, kind)})

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return packed.mapInArrow(scan, T.StructType([packed.schema["row"], *T.StructType.fromDDL(FINDINGS)]))


def secret_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every document's secrets: counts per pattern, and all spans."""
    found = secret_findings(input_table(spark, path, "documents").select("doc_id", "text"))

    def count(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(findings):
        return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))))

    return found.select("row.doc_id", *(count(kind) for kind in KINDS),
                        F.sha2(spans(F.filter("findings", lambda f: f["kind"] != "model")), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))
