"""Near copies against a comparison of all texts.  All texts are made up for this test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adlens.llm import forest
from adlens.llm.shingles import Sketch, mixed
from tests.llm.test_corpus import closed


def shingles(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("run_texts", [512, 8])
def test_every_link_counts(spark, run_texts):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "a b", "A b", "a b c"]
    for copies in (1, 2, 3, 40) * 6:  # a large group is followed deeper, with runs of a few texts
        text = draw.choices(words, k=draw.choice((4, 40, 150)))
        for _ in range(copies):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    sets = {i: shingles(text and text.lower()) for i, text in enumerate(texts)}
    links = {i: [j for j, b in sets.items() if a and 100 * len(a & b) >= 85 * len(a | b)] for i, a in sets.items()}
    root = closed(sets, links)
    found = forest.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), run_texts=run_texts)
    assert {tuple(r) for r in found.collect()} == {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def test_texts_under_one_id_or_none(spark):
    a, b = " ".join(map(str, range(50))), " ".join(map(str, range(100, 150)))
    rows = [(1, a), (1, b), (2, a), (None, b), (None, "alone")]
    found = forest.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", "component_id", "kept").collect()), key=str) == sorted(
        [(1, 1, True), (1, 1, True), (2, 1, False), (None, 1, False), (None, None, True)], key=str)


@pytest.mark.parametrize("size", [5, 60, 3000])
def test_sketches_agree_as_often_as_sets_overlap(size):
    rng, sketch, agree = np.random.default_rng(8), Sketch(150), []
    for _ in range(200):
        every = mixed(rng.integers(0, 2**63, size).astype(np.uint64))
        agree.append(np.mean(sketch(np.sort(every[size // 5:])) == sketch(np.sort(every))))
    assert abs(np.mean(agree) - 0.8) < 0.02
