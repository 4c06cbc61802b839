"""License notices in texts, found although a few letters of them are wrong.

A notice with at most k edits, cut into k + 1 pieces, keeps at least one piece
unchanged.  So the pieces of all notices are looked up exactly in one pass; only
around the places where one stands does the bounded-error matching of the
``regex`` library check the whole notice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import regex
from pyspark.sql import DataFrame

from adlens.llm.common import scan_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Notice:
    """A notice: its label, its words joined by single spaces, and the edits it may have.

    ``name`` says that the words alone, without an edit, name the license.
    Words in ``exact`` must stand unchanged in a match.
    """

    label: str
    words: str
    edits: int
    name: bool = False
    exact: tuple[str, ...] = ()

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(self.words, literal_spaces=True)}){{e<={self.edits}}}(?![^ ])")

    def pieces(self) -> list[tuple[int, str]]:
        """The words cut into one piece more than edits are allowed, each with its offset."""
        cuts = [len(self.words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:])]


NOTICES = (
    Notice("mit", "mit license", 1, name=True, exact=("mit",)),
    Notice("apache", "apache license", 1, name=True),
    Notice("gpl", "general public license", 2, name=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache", "licensed under the apache license version 2 0", 3),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms", 7),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 6),
    Notice("cc", "licensed under a creative commons attribution", 4),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 6),
    Notice("proprietary", "all rights reserved", 1),
)


class NoticeScanner:
    """Looks up all notices in one text after another."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = notices

    def __reduce__(self):
        return NoticeScanner, (self.notices,)

    @cached_property
    def seeds(self) -> ahocorasick.Automaton:
        owners: dict[str, list[tuple[int, int]]] = {}
        for n, notice in enumerate(self.notices):
            for offset, piece in notice.pieces():
                owners.setdefault(piece, []).append((n, offset))
        found = ahocorasick.Automaton()
        for piece, places in owners.items():
            found.add_word(piece, (len(piece), places))
        found.make_automaton()
        return found

    def matches(self, line: str) -> list[tuple[int, int, int, int]]:
        """(start, end, notice, edits) of the closest match around every seed of a line of words."""
        found, tried = {}, set()
        for last, (size, places) in self.seeds.iter(line):
            for n, offset in places:
                notice = self.notices[n]
                start = last + 1 - size - offset
                if (n, start) in tried:
                    continue
                tried.add((n, start))
                hit = notice.pattern.search(
                    line, max(0, start - notice.edits), start + len(notice.words) + notice.edits)
                # The end of the searched part is no end of a word.
                if hit and (hit.end() == len(line) or line[hit.end()] == " ") \
                        and set(notice.exact) <= set(hit.group().split()):
                    found[hit.start(), hit.end(), n] = sum(hit.fuzzy_counts)
        return sorted((*place, edits) for place, edits in found.items())

    def __call__(self, text: str) -> tuple:
        words = WORD.findall(text.translate(LOWER))
        line = " ".join(words)
        spans, labels, names, starts, score = [], set(), set(), [], 0.0
        seen = at = 0
        for start, end, n, edits in self.matches(line):
            notice = self.notices[n]
            seen, at = seen + line.count(" ", at, start), start
            last = seen + line.count(" ", start, end)
            spans.append((notice.label, seen, last + 1, edits))
            labels.add(notice.label)
            score = max(score, 1 - edits / len(notice.words))
            if notice.name and not edits:
                names.add(notice.label)
                starts.append(seen)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(names)), ",".join(sorted(labels)), score,
                ",".join(f"{label}:{a}:{b}:{edits}" for label, a, b, edits in spans))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The license notices of every text.

    Words are runs of lower-cased letters, digits and non-ASCII characters.
    Returns the row id and

    * ``n_words``: words of the text,
    * ``n_base``, ``first_word``, ``last_word``: how often a license's name
      stands there unchanged, and the first and last word where one starts
      (null if none does),
    * ``base_labels``: labels of those names; ``labels``: of all notices found,
    * ``score``: 1 for an unchanged notice, less for each edit, 0 without one,
    * ``spans``: label:first word:end word:edits of every notice found.

    A missing or empty text has no words and no notices.  Each row is judged
    alone, so repeated rows get equal results.
    """
    return scan_texts(docs, id_col, text_col, NoticeScanner(notices),
                      "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                      "labels string, score double, spans string")
