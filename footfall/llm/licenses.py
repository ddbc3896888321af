"""Find licence statements in texts by templates with optional and replaceable parts.

A template is words in order. `[...]` holds words that may be missing, and may be nested; `<n>`
stands for up to n words of any kind, such as a name; `a|b` stands for either word. Each template
is compiled into an automaton over word hashes; a place matches if all its mandatory words stand
there exactly and in order. A licence is known by its whole text, so that one with a changed or
added term is not taken for it, or by a short notice that names it. Automata run only near a long
word from the template's beginning, which keeps the scan of other texts to one look-up per word.

Every place counts, except those inside a longer match of the same template. A null or
empty text has no words and no matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.license_texts import WHOLE_TEXTS
from footfall.llm.text_batches import extended_schema, text_slices, with_column, word_hashes, words_of

#: Fixed phrases that name a licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that name a licence.
NOTICES = {
    "[released] [licensed] [distributed] under the [terms of the] mit [x11] license": "mit",
    "[licensed under] [the] apache [software] license [version] 2 [0]": "apache-2",
    "gnu lesser general public license <8> version 3": "lgpl-3",
    "gnu lesser general public license <8> version 2": "lgpl-2",
    "[licensed under] [the] gnu general public license <8> version 3": "gpl-3",
    "[licensed under] [the] gnu general public license <8> version 2": "gpl-2",
    "gnu affero general public license <8> version 3": "agpl-3",
    "mozilla public license [version] [v] 2 [0]": "mpl-2",
    "[licensed under] [the] [2] [3] [clause] bsd license": "bsd",
    "cc by nc sa [4] [0]": "cc-by-nc-sa",
    "cc by nc nd [4] [0]": "cc-by-nc-nd",
    "cc by sa [4] [0]": "cc-by-sa",
    "cc by 4 [0]": "cc-by",
    "creative commons attribution noncommercial [4] [0]": "cc-by-nc",
    "creative commons attribution sharealike [4] [0]": "cc-by-sa",
    "creative commons attribution [4] [0] international": "cc-by",
    "[creative commons] cc0 [1] [0] [universal]": "cc0",
    "[copyright] <6> all rights reserved": "all-rights-reserved",
}

TEMPLATES = NOTICES | WHOLE_TEXTS

MATCHES = "array<struct<template:string,label:string,first:int,last:int,share:double>>"
SLOTS = 1 << 16
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
MARKUP = re.compile(rf"\[|\]|<\d+>|{WORD}(?:\|{WORD})*")
#: The word that calls for a template is the longest of this many mandatory ones from its beginning.
OPENING = 10


@dataclass
class Automaton:
    """State i is left for i + 1 by one of `words[i]` (None: any word); `reach[i]` are the states reached from it without a word."""

    template: str
    label: str
    words: list[frozenset[int] | None] = field(default_factory=list)
    anchor: int = 0
    before: tuple[int, int] = (0, 0)  # the fewest and the most words that stand before the anchor
    reach: list[frozenset[int]] = field(default_factory=list)

    def longest(self, text: list[int], at: int, end: int) -> int:
        """Where the longest match that begins at word `at` ends, or -1."""
        states, last = self.reach[0], -1
        while states and at < end:
            states = frozenset().union(*(self.reach[i + 1] for i in states
                                         if i < len(self.words) and (self.words[i] is None or text[at] in self.words[i])))
            at += 1
            if len(self.words) in states:
                last = at
        return last


def compiled(template: str, label: str) -> Automaton:
    out = Automaton(template, label)
    opened: list[int] = []
    skips: list[tuple[int, int]] = []
    plain: list[tuple[str, int]] = []
    for part in MARKUP.findall(template.translate(LOWER)):
        if part == "[":
            opened.append(len(out.words))
        elif part == "]":
            skips.append((opened.pop(), len(out.words)))
        elif part[0] == "<":
            for _ in range(int(part[1:-1])):
                skips.append((len(out.words), len(out.words) + 1))
                out.words.append(None)
        else:
            out.words.append(frozenset(word_hashes(part.split("|")).tolist()))
            if not opened and "|" not in part:
                plain.append((part, len(out.words) - 1))
    if opened or not plain:
        raise ValueError(f"open bracket or no mandatory word: {template}")
    word, place = max(plain[:OPENING], key=lambda p: len(p[0]))
    out.anchor = int(word_hashes([word])[0])
    for i in range(len(out.words) + 1):
        seen, new = {i}, [i]
        while new:
            new = [b for a, b in skips if a in new and b not in seen]
            seen.update(new)
        out.reach.append(frozenset(seen))
    states, fewest = out.reach[0], 0
    while place not in states:
        states, fewest = frozenset().union(*(out.reach[i + 1] for i in states if i < place)), fewest + 1
    out.before = fewest, place
    return out


class Finder:
    """All automata, by the word that calls for them."""

    def __init__(self, templates: dict[str, str]) -> None:
        self.by_anchor: dict[int, list[Automaton]] = {}
        for template, label in templates.items():
            automaton = compiled(template, label)
            self.by_anchor.setdefault(automaton.anchor, []).append(automaton)
        self.known = np.zeros(SLOTS, bool)
        self.known[[a % SLOTS for a in self.by_anchor]] = True

    def matches(self, text: list[int], anchors: list[int]) -> list[dict]:
        """The matches in a text given by word hashes, near the given positions."""
        starts: dict[str, tuple[Automaton, set[int]]] = {}
        for at in anchors:
            for automaton in self.by_anchor.get(text[at], ()):
                own = starts.setdefault(automaton.template, (automaton, set()))[1]
                own.update(range(max(0, at - automaton.before[1]), at - automaton.before[0] + 1))
        found = []
        for automaton, own in starts.values():
            longest = -1
            for at in sorted(own):
                end = automaton.longest(text, at, len(text))
                if end > longest:
                    longest = end
                    found.append({"template": automaton.template, "label": automaton.label, "first": at, "last": end - 1,
                                  "share": min(1.0, (end - at) / len(automaton.words))})
        return found


def find_licenses(docs: DataFrame, templates: dict[str, str], text_col: str = "text") -> DataFrame:
    """`docs` with `n_words` and `licenses`: template, label, first and last word, and how much of the template is there."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(templates)
        kind = pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()), ("first", pa.int32()),
                                   ("last", pa.int32()), ("share", pa.float64())]))
        for texts in text_slices(batches, text_col):
            words = words_of(texts)
            near = np.flatnonzero(finder.known[(words.hashes % np.uint64(SLOTS)).astype(np.int64)])
            bounds = np.searchsorted(near, words.first)
            found = [finder.matches(words.hashes[a:b].tolist(), (near[i:j] - a).tolist()) if i < j else []
                     for a, b, i, j in zip(words.first, words.first[1:], bounds, bounds[1:])]
            rows = with_column(texts.rows, "n_words", pa.array(np.diff(words.first)))
            yield with_column(rows, "licenses", pa.array(found, kind))

    return docs.mapInArrow(find, extended_schema(docs, n_words="long", licenses=MATCHES))
