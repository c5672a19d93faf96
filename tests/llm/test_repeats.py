"""Removal of repeated passages against a plain search. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quarterline.llm import repeats as R


def plain(texts: list[str | None], window: int) -> list[tuple]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    counts = Counter(tuple(words[i:i + window]) for words in split for i in range(len(words) - window + 1))
    found = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        found.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return found


def test_lengths_double():
    assert R.window_lengths(35) == [9, 18, 35]
    assert R.window_lengths(64) == [8, 16, 32, 64]
    assert R.window_lengths(5) == [5]


@pytest.mark.parametrize("window", [1, 4, 16, 35])
def test_every_repeated_passage_goes(spark, window):
    rng = random.Random(window)
    word = lambda: rng.choice(["a", "b", "The", "the", "é", "x y", " ", "end."]) + str(rng.randrange(30))
    passages = [[word() for _ in range(rng.choice([window - 1, window, window + 1, 3 * window]))] for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = [rng.choice([rng.choice(passages), [word() for _ in range(rng.randrange(2 * window))]]) for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part))
    texts += [None, "", " \n", "same " * (window + 1), "once " * window, texts[3], texts[3], " ".join(word() for _ in range(20_000))]
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, id string")

    got = R.remove_repeats(docs, window=window).collect()
    wanted = [(i if i % 9 else None, *row) for i, row in enumerate(plain(texts, window))]
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == Counter(wanted)
    assert 0 < sum(r.n_removed for r in got) < sum(r.n_words for r in got) or window == 1


def test_an_empty_table_and_texts_without_repeats(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(100)))), (2, "short")], "doc_id long, text string")
    assert [r.n_removed for r in R.remove_repeats(docs).collect()] == [0, 0]
    assert R.remove_repeats(docs.limit(0)).count() == 0
