"""License scans: template markup compiled into token automata.

A template is license wording with markup: ``[[ ... ]]`` encloses wording that
may be missing, ``<<n>>`` stands for up to n words of any kind, such as a
copyright holder.  All other words are mandatory.  A place in a text matches
when its words spell the mandatory wording exactly and in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martlet.llm.rows import map_columns, read_table

# Words are runs of ASCII digits, lower-case ASCII letters and non-ASCII
# characters, found in UTF-8 after lower-casing A-Z alone.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"\[\[|\]\]|<<\d+>>|[^\[\]<>]+")

# Phrases that name a license family wherever they stand.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices and license texts, with the label that each one proves.
TEMPLATES = {
    "released under the [[terms of the]] mit license": "mit-notice",
    "licensed under the apache license version 2.0": "apache-2.0",
    "[[this work is]] licensed under the gnu general public license version 2": "gpl-2.0",
    "[[this work is]] licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under [[a]] cc by 4.0": "cc-by-4.0",
    "licensed under [[a]] cc by sa 4.0": "cc-by-sa-4.0",
    "licensed under [[a]] cc by nc 4.0": "cc-by-nc-4.0",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction "
    "including without limitation the rights to use copy modify merge publish distribute "
    "sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions the above copyright notice and this "
    "permission notice [[including the next paragraph]] shall be included in all copies or "
    "substantial portions of the software": "mit-text",
    "permission to use copy modify and or distribute this software for any purpose with or "
    "without fee is hereby granted provided that the above copyright notice and this permission "
    "notice appear in all copies": "isc-text",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd-text",
    "copyright [[c]] <<12>> all rights reserved": "copyright-notice",
}


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


@dataclass
class Automaton:
    """States with word edges, any-word edges and edges that take no word."""

    words: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    any_word: list[int | None] = field(default_factory=lambda: [None])
    free: list[set[int]] = field(default_factory=lambda: [set()])

    def add_state(self) -> int:
        self.words.append({})
        self.any_word.append(None)
        self.free.append(set())
        return len(self.words) - 1

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that follow them without taking a word."""
        found, open_states = set(states), list(states)
        while open_states:
            for state in self.free[open_states.pop()] - found:
                found.add(state)
                open_states.append(state)
        return found

    def first_words(self) -> set[bytes]:
        return {word for state in self.reach({0}) for word in self.words[state]}

    def longest_match(self, words: list[bytes], start: int) -> int | None:
        """End of the longest match that begins at ``start``, or None."""
        last, end = len(self.words) - 1, None
        states = self.reach({0})
        for at in range(start, len(words)):
            word = words[at]
            after = {self.words[s][word] for s in states if word in self.words[s]}
            after |= {self.any_word[s] for s in states if self.any_word[s] is not None}
            if not after:
                break
            states = self.reach(after)
            if last in states:
                end = at + 1
        return end


def compile_template(template: str) -> Automaton:
    """Build the automaton of one template; it must begin with a word."""
    made, state, opened = Automaton(), 0, []
    for part in MARKUP.findall(template):
        if part == "[[":
            opened.append(state)
        elif part == "]]":
            # A join state of its own, so that the skip never leaves it early.
            end = made.add_state()
            made.free[state].add(end)
            made.free[opened.pop()].add(end)
            state = end
        elif part.startswith("<<"):
            skips = [state]
            for _ in range(int(part[2:-2])):
                following = made.add_state()
                made.any_word[state] = following
                state = following
                skips.append(state)
            end = made.add_state()
            for skip in skips:
                made.free[skip].add(end)
            state = end
        else:
            for word in words_of(part):
                following = made.add_state()
                made.words[state][word] = following
                state = following
    if opened or not made.first_words():
        raise ValueError(f"template needs a first word and closed brackets: {template!r}")
    return made


class LicenseScanner:
    """Finds every place where one of the templates matches."""

    def __init__(self, templates: dict[str, str]):
        self.by_first: dict[bytes, list[tuple[Automaton, str]]] = {}
        for template, label in templates.items():
            automaton = compile_template(template)
            for word in automaton.first_words():
                self.by_first.setdefault(word, []).append((automaton, label))

    def places(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """(start, end, label) of each match, in words, by start."""
        first = self.by_first
        return [(at, end, label)
                for at, word in enumerate(words) if word in first
                for automaton, label in first[word]
                if (end := automaton.longest_match(words, at)) is not None]


def covered(places: list[tuple[int, int, str]]) -> int:
    """Words inside at least one place; places come by start."""
    total = reached = 0
    for start, end, _ in places:
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licenses named or spelled out in each document.

    One row per row of ``documents`` (repeated rows repeat): its words, the
    places of the ``phrases`` with their first and last start (null without
    any), the labels these give, the labels of all templates, and as score the
    share of the text's words inside a match.  A null or empty text has no
    words, empty labels and score 0.
    """
    base = set(phrases.values())
    if base & set(templates.values()):
        raise ValueError("phrases and templates need labels of their own")
    scanner = LicenseScanner(phrases | templates)

    def scan(ids: list, texts: list) -> dict:
        made = {name: [] for name in ("n_words", "n_base", "first_word", "last_word",
                                      "base_labels", "labels", "score")}
        for text in texts:
            words = words_of(text)
            places = scanner.places(words)
            starts = [start for start, _, label in places if label in base]
            labels = {label for _, _, label in places}
            made["n_words"].append(len(words))
            made["n_base"].append(len(starts))
            made["first_word"].append(starts[0] if starts else None)
            made["last_word"].append(starts[-1] if starts else None)
            made["base_labels"].append(",".join(sorted(labels & base)))
            made["labels"].append(",".join(sorted(labels)))
            made["score"].append(covered(places) / len(words) if words else 0.0)
        return {"doc_id": ids} | made

    return map_columns(documents, ["doc_id", "text"], scan,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double")


def license_scan_from(spark: SparkSession, folder: str) -> DataFrame:
    return scan_licenses(read_table(spark, folder, "documents"))
