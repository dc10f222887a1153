"""Group the spelling variants of a corpus's own words, without a dictionary.

Two words are near if one edit of one letter turns one into the other.  A word
whose near word is far more frequent is taken as a variant of it.

Near words are found as a composition of finite-state machines: an acceptor of the
words, a machine that makes one edit, and the acceptor again.  The machine copies
letters until the edit, so both words start in the same state and part at the
edit.  Wherever it falls, the pair shares the first or the last half of its
letters.  Words are dealt by such halves, and each half is an initial state whose
pairs are listed on their own.  The acceptors are minimal: where both words are in
one state after the edit, all endings of that state fit both.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.store import few_texts_at_a_time, saved

WORD = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")  # a-z and the letters from U+00C0 to U+00FF, in UTF-8
HELD = 1 << 18  # distinct words a task counts before it hands them on


def word_counts(docs: DataFrame, text_col: str = "text", least: int = 6) -> DataFrame:
    """``word`` and ``n`` for all words of ``least`` letters or more; only A-Z are lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def held():
            return pa.record_batch({"word": pa.array([w.decode() for w in seen], pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    seen.update(w for w in WORD.findall(text.as_buffer().to_pybytes().lower()) if len(w) >= least)
                if len(seen) > HELD:
                    yield held()
                    seen.clear()
        yield held()

    found = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return found.where(F.char_length("word") >= least).groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimal acyclic acceptor.  State 0 accepts nothing but the end."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}

    def start(self, strings: list[str]) -> int:
        """The state that accepts just these sorted, distinct strings; equal states are one."""
        return self._state(strings, 0, len(strings), 0)

    def _state(self, strings: list[str], low: int, high: int, depth: int) -> int:
        final = len(strings[low]) == depth
        at, arcs = low + final, {}
        while at < high:
            letter, end = strings[at][depth], at + 1
            while end < high and strings[end][depth] == letter:
                end += 1
            arcs[letter] = self._state(strings, at, end, depth + 1)
            at = end
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.known[key]

    def endings(self, a: int, b: int) -> list[str]:
        """The strings accepted from both states."""
        key = (a, b) if a < b else (b, a)
        if key not in self.shared:
            one, other = self.arcs[a], self.arcs[b]
            self.shared[key] = ([""] if self.final[a] and self.final[b] else []) + [
                letter + rest for letter, to in one.items() if letter in other for rest in self.endings(to, other[letter])]
        return self.shared[key]

    def near(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs accepted from ``start`` that differ by one edit, by composition."""
        waiting = [(start, "")]
        while waiting:
            state, read = waiting.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, to) in enumerate(arcs):
                waiting.append((to, read + letter))
                for rest in self.endings(to, state):
                    yield read + letter + rest, read + rest
                for other, there in arcs[:i]:
                    for rest in self.endings(to, there):
                        yield read + letter + rest, read + other + rest


def spots(words: DataFrame) -> DataFrame:
    """``words`` once for each half in which an edit may fall: the letters from ``low`` to ``high`` of the longer word.

    A word takes part as the longer or equally long one (``size`` letters) and as
    the shorter one of a pair.
    """
    length = F.char_length("word")
    sizes = words.withColumn("size", F.explode(F.array(length, length + 1))).withColumn("half", F.floor(F.col("size") / 2).cast("int"))
    return sizes.select("word", "n", "size", F.inline(F.array(
        F.struct(F.lit(0).alias("low"), F.col("half").alias("high")), F.struct(F.col("half").alias("low"), F.col("size").alias("high")))))


def with_state(found: DataFrame) -> DataFrame:
    """The letters that both words of a pair share around the edit, which name the initial state."""
    after = F.col("size") - F.col("high")
    return found.withColumn("state", F.concat_ws(
        "\n", "size", "low", "high", F.substring("word", F.lit(1), F.col("low")), F.when(after > 0, F.right("word", after)).otherwise("")))


def near_words(words: DataFrame, most: int = 4096, batch: int = 1 << 15) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all pairs that differ by one edit, both ways round.

    A half that more than ``most`` words share is dealt again by every single
    place of the edit; then all words of a state differ in one letter, so their
    number has the alphabet as its bound.
    """
    found = saved(with_state(spots(words)), "edit_halves")
    sizes = saved(found.groupBy("state").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "edit_states")
    shared = found.join(sizes, "state")
    split = shared.where(F.col("members") > most).withColumn("low", F.explode(F.sequence("low", F.col("high") - 1)))
    split = with_state(split.withColumn("high", F.col("low") + 1))
    rows = shared.where(F.col("members") <= most).unionByName(split)
    total = sizes.agg(F.sum(F.when(F.col("members") <= most, F.col("members")).otherwise(8 * F.col("members")))).first()[0] or 0
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("state"), F.lit(1 + total // batch)))

    def compose(table: pa.Table) -> pa.Table:
        states: dict[str, list] = {}
        for row in zip(*(table[c].to_pylist() for c in ("state", "word", "n", "size", "low", "high"))):
            states.setdefault(row[0], []).append(row[1:])
        machine, out = Acceptor(), []
        longest = pc.max(pc.utf8_length(table["word"])).as_py()
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 2 * longest))  # a state per letter
        for members in states.values():
            if len(members) > 1:
                word, _, size, low, high = members[0]
                begin, end = word[:low], word[len(word) - (size - high):]
                times = {w[low:len(w) - len(end)]: n for w, n, *_ in members}
                for a, b in machine.near(machine.start(sorted(times))):
                    one, other = (begin + a + end, times[a]), (begin + b + end, times[b])
                    out += [(*one, *other), (*other, *one)]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 4, _NEAR.types)], _NEAR)

    pairs = rows.select("bucket", "state", "word", "n", "size", "low", "high").groupBy("bucket").applyInArrow(
        compose, "word string, n long, near string, near_n long")
    return pairs.distinct()  # a doubled letter can be left out in two places


_NEAR = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its forms end.  Each round doubles the steps taken."""
    hops = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        following = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(hops.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        hops = step.select("word", "root")
        if step.where("moved").isEmpty():
            return hops


def spelling_variants(docs: DataFrame, text_col: str = "text", least: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Per word: n, n_near, form, form_n and root.

    Words are runs of Latin letters of ``least`` letters or more that occur
    ``min_count`` times or more.  ``form`` is the most frequent near word (of ties
    the first in code-point order) if it is at least ``times`` as frequent, else
    null; ``root`` follows forms to the last.  A null or empty text has no words.
    """
    with few_texts_at_a_time(docs.sparkSession):
        words = saved(word_counts(docs, text_col, least).where(F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "word_forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
