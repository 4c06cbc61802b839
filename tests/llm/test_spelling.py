"""Spelling variants against a comparison of all words.  All words are made up for this test."""

from __future__ import annotations

import random
from collections import Counter

from adlens.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_forms_and_roots_of_all_words(spark):
    draw = random.Random(10)
    counts = Counter()
    for _ in range(40):
        word = "".join(draw.choices("abé", k=draw.randrange(6, 10)))
        for times in (draw.choice((3000, 600)), 120, 24, 5, 5, 4):
            counts[word] += times
            i = draw.randrange(len(word))
            word = word[:i] + draw.choice(("", "a", "bb", "É")) + word[i + draw.randrange(2):]
    texts = [(f" 7{word.upper() if word.isascii() else word}-{word}, " * (n // 2) + word * (n % 2),) for word, n in counts.items()]
    want = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {a: [b for b in want if one_letter_apart(a, b)] for a in want}
    form = {a: min(near[a], key=lambda b: (-want[b], b), default=None) for a in want}
    form = {a: b if b and want[b] >= 5 * want[a] else None for a, b in form.items()}
    found = spelling.spelling_variants(spark.createDataFrame([*texts, (None,), ("",)], "text string")).collect()
    assert len(found) == len(want) and any(form[form[a]] for a in want if form[a])
    for r in found:
        root = r.word
        while form[root]:
            root = form[root]
        assert tuple(r) == (r.word, form[r.word], root, want[r.word], len(near[r.word]), want.get(form[r.word]))
