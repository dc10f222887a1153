"""Small corpora made up for these tests, with copies, odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long, row string, kept string, block int, key long"


def made_up_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    vocabulary = ["of", "the", "Rhein", "été", "alpha", "Beta,", "naïve", "x1", "long-word", "end."] + [f"w{i}" for i in range(60)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows: list[tuple[int | None, str | None]] = []
    for doc_id in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(1, 120))]
        if doc_id % 3 == 0:
            cut = rng.randint(0, 30)
            words[len(words) // 2:len(words) // 2] = passage[cut:cut + 30]
        text = "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words)
        if doc_id % 4 == 0:
            text += "\n  Shared FOOTER line \n" + "tail"
        rows.append((doc_id * 7 % 61, text))
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, rows[3][1] + " more"), (103, None), (104, ""), (105, " \n\n "),
             (106, "=" * 500), (107, "ab" * 200), (108, "loop it " * 3000), (None, rows[5][1])]
    return rows


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i is None else f"s{i % 4}", None, "r", "k", 1, 2) for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
