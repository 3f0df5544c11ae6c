"""Find licence texts and notices with a generalised suffix automaton.

The automaton holds every run of words of all templates: whole licence texts
and the usual notices.  Reading a document word by word, it knows at each
place the longest run ending there that stands in some template (the matching
statistics).  Long matches of one template are chained in order.  A chain
counts if it covers a whole notice or a part of a longer text, and words it
skips, in the document or in the template, count against it.  Where chains of
several templates lie over each other, the best one labels the span.  Fixed
phrases are found by the same reading: a phrase ends wherever the current
match ends with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from importlib.resources import files
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.common import slices

# Words: letters and digits of ASCII, and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The usual notices of public licences, by label.  The whole texts are in the folder ``licence_texts``.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl-2", "Released under the Mozilla Public License, version 2.0."),
    ("isc", "Released under the ISC License."),
    ("bsd", "Released under the BSD License."),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2."),
    ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "lgpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version",
    ),
    (
        "epl-2",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0",
    ),
    (
        "epl-1",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
]

CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
for _code, _name in CREATIVE_COMMONS.items():
    for _version in ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic"):
        # Before 4.0 the name was NoDerivs.
        _full = f"Creative Commons {_name if _version[0] == '4' else _name.replace('Derivatives', 'Derivs')} {_version}"
        TEMPLATES += [(f"cc-{_code}", f"This work is licensed under a {_full} License."), (f"cc-{_code}", _full)]
        TEMPLATES += [(f"cc-{_code}", f"Licensed under CC {_code.upper()} {_version[:3]}."), (f"cc-{_code}", f"CC {_code.upper()} {_version[:3]}")]

# Shortest match that a chain takes, the share of matched words it must reach,
# and the words that may lie between two matches of a chain.
LEAST_MATCH = 3
LEAST_COVER = 0.8
LARGEST_GAP = 8
# Words of a template that are enough to tell that it is quoted; shorter ones must be there whole.
LEAST_PART = 20


def licence_texts() -> list[tuple[str, str]]:
    """Label and text of each file of whole licence texts."""
    found = sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in found if file.name.endswith(".txt")]


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(_LOWER))


@dataclass(slots=True)
class _State:
    length: int
    link: int
    step: dict[str, int] = field(default_factory=dict)
    # Where the state's runs end in the templates: a range of the scanner's list of places.
    first: int = 0
    past: int = 0


class LicenceScanner:
    """Suffix automaton of the templates and phrases, and the scan that reads documents with it."""

    def __init__(self, templates: list[tuple[str, str]] | None = None, phrases: dict[str, str] = PHRASES):
        """Without ``templates``, all notices and whole texts are looked for."""
        self.templates = [(label, words_of(text)) for label, text in (TEMPLATES + licence_texts() if templates is None else templates)]
        self.phrases = [(words_of(text), label) for text, label in phrases.items()]
        self._states = [_State(0, -1)]
        self._own: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.templates):
            self._add(words, number)
        for words, _ in self.phrases:
            self._add(words, None)
        self._finish()

    def _add(self, words: list[str], number: int | None) -> None:
        """Extend the automaton by one sequence of words, starting again from the root."""
        last = 0
        for place, word in enumerate(words):
            last = self._extend(last, word)
            if number is not None:
                self._own.setdefault(last, []).append((number, place))

    def _extend(self, last: int, word: str) -> int:
        states = self._states
        known = states[last].step.get(word)
        if known is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, word, known)
        states.append(_State(states[last].length + 1, 0))
        new, at = len(states) - 1, last
        while at != -1 and word not in states[at].step:
            states[at].step[word] = new
            at = states[at].link
        if at != -1:
            target = states[at].step[word]
            states[new].link = target if states[target].length == states[at].length + 1 else self._split(at, word, target)
        return new

    def _split(self, at: int, word: str, target: int) -> int:
        """Give the runs of ``target`` that are no longer than those of ``at`` plus ``word`` a state of their own."""
        states = self._states
        states.append(_State(states[at].length + 1, states[target].link, dict(states[target].step)))
        clone = len(states) - 1
        while at != -1 and states[at].step.get(word) == target:
            states[at].step[word] = clone
            at = states[at].link
        states[target].link = clone
        return clone

    def _finish(self) -> None:
        """List the places where runs end so that each state's are a range, and mark where phrases end."""
        by_length = sorted(range(1, len(self._states)), key=lambda k: -self._states[k].length)
        longer: list[list[int]] = [[] for _ in self._states]
        for k in by_length:
            longer[self._states[k].link].append(k)
        self._places: list[tuple[int, int]] = []
        waiting = [(k, False) for k in longer[0]]
        while waiting:
            k, done = waiting.pop()
            if done:
                self._states[k].past = len(self._places)
                continue
            self._states[k].first = len(self._places)
            self._places += self._own.get(k, [])
            waiting.append((k, True))
            waiting += [(other, False) for other in longer[k]]
        self._phrase_ends: list[list[tuple[int, int]]] = [[] for _ in self._states]
        own = {}
        for number, (words, _) in enumerate(self.phrases):
            at = 0
            for word in words:
                at = self._states[at].step[word]
            own.setdefault(at, []).append((len(words), number))
        for k in reversed(by_length):
            self._phrase_ends[k] = self._phrase_ends[self._states[k].link] + own.get(k, [])
        self._vocabulary = frozenset(self._states[0].step)
        # The fewest matched words that can label a span.
        self._least = min((LEAST_COVER * min(len(words), LEAST_PART) for _, words in self.templates), default=0)

    def statistics(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Place, state and length of the longest template run ending at each word that is in any template."""
        states, vocabulary = self._states, self._vocabulary
        at, length, before = 0, 0, -1
        for place, word in enumerate(words):
            if word not in vocabulary:
                continue
            if place != before + 1:
                at, length = 0, 0
            before = place
            while word not in states[at].step:
                at = states[at].link
                length = states[at].length
            at, length = states[at].step[word], length + 1
            yield place, at, length

    def scan(self, text: str) -> dict:
        """Phrase places and template spans of a text.

        ``phrases`` lists (start, end, label) and ``spans`` lists (start, end,
        label, cover), all in words with ``end`` exclusive.  ``labels`` are the
        licences of both.
        """
        words = words_of(text)
        phrases, matches = [], []
        previous = None
        for place, state, length in self.statistics(words):
            for size, number in self._phrase_ends[state]:
                if size <= length:
                    phrases.append((place - size + 1, place + 1, self.phrases[number][1]))
            if previous and previous[2] >= LEAST_MATCH:
                # A match also ends for the templates that the next word leaves behind.
                before, now = self._states[previous[1]], self._states[state]
                if place != previous[0] + 1 or length != previous[2] + 1 or now.past - now.first < before.past - before.first:
                    matches.append(previous)
            previous = (place, state, length)
        if previous and previous[2] >= LEAST_MATCH:
            matches.append(previous)
        spans = self._best(self._chains(matches), len(words))
        labels = {label for _, _, label, *_ in spans + phrases}
        return {"words": len(words), "phrases": phrases, "spans": spans, "labels": sorted(labels)}

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, bool, int, int, str, float]]:
        """Chains of matches that cover enough: score, whether of a whole template, start, end, label and cover.

        The score is the number of matched words less the skipped ones.
        """
        chains = []
        # Start and end in the text, first place in the template, covered words and score of the best chain up to a template's place.
        open_: dict[tuple[int, int], tuple[int, int, int, int, int]] = {}
        reach = 0
        for k, (place, state, length) in enumerate(matches):
            start, end = place - length + 1, place + 1
            if start > reach + LARGEST_GAP:
                open_ = {}
                # A short match far from any other cannot label anything.
                if length < self._least and (k + 1 == len(matches) or matches[k + 1][0] - matches[k + 1][2] + 1 > end + LARGEST_GAP):
                    continue
            reach = end
            ended = []
            for number, last in self._places[self._states[state].first : self._states[state].past]:
                label, words = self.templates[number]
                part = min(len(words), LEAST_PART)
                first = last - length + 1
                best = (start, end, first, length, length)
                low = first - 1 - LARGEST_GAP
                near = range(low, last) if last - low < len(open_) else [at for other, at in open_ if other == number and low <= at < last]
                for at in near:
                    chain = open_.get((number, at))
                    if chain and chain[1] + LARGEST_GAP >= start:
                        # Words that both matches hold count once, in the text as in the template.
                        covered = chain[3] + min(last - max(first - 1, at), end - max(start, chain[1]))
                        score = 2 * covered - max(end - chain[0], last + 1 - chain[2])
                        if covered > chain[3] and score > max(best[4], chain[4]):
                            best = (chain[0], end, chain[2], covered, score)
                ended.append(((number, last), best))
                size = max(end - best[0], last + 1 - best[2], part)
                if best[3] >= LEAST_COVER * size:
                    chains.append((2 * best[3] - size, best[3] >= LEAST_COVER * len(words), best[0], end, label, best[3] / size))
            open_.update(ended)
        return chains

    def _best(self, chains: list[tuple[int, bool, int, int, str, float]], size: int) -> list[tuple[int, int, str, float]]:
        """The best chain of each span.

        A whole notice goes before an equal part of a longer text.  Licences
        that share the very words of a span all label it, unless the document
        quotes one of them elsewhere in words of its own.
        """
        taken, spans = bytearray(size), []
        chains.sort(key=lambda c: (-c[0], not c[1], c[2:]))
        for (_, _, start, end), equal in groupby(chains, key=lambda c: c[:4]):
            if 2 * taken.count(1, start, end) < end - start:
                taken[start:end] = b"\1" * (end - start)
                spans.append((start, end, {label: cover for *_, label, cover in equal}))
        sure = {label for *_, labels in spans if len(labels) == 1 for label in labels}
        return sorted((start, end, label, labels[label]) for start, end, labels in spans for label in (labels.keys() & sure or labels))


@cache
def _all_licences() -> LicenceScanner:
    return LicenceScanner()


def scan_licences(docs: DataFrame, scanner: LicenceScanner | None = None) -> DataFrame:
    """Licence phrases and template spans of each row.

    Returns doc_id, n_words, phrases (start, end, label), spans (start, end,
    label, cover), labels (of both) and
    score, the best cover of any span, or 1 if a phrase is there.  Null and empty texts have no words and score 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each Python process builds the large automaton once; it is not sent with the tasks.
        reader = scanner or _all_licences()
        place = [("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]
        phrases, spans = pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("cover", pa.float64())]))

        def structs(rows: list[tuple], names: tuple[str, ...]) -> list[dict]:
            return [dict(zip(names, row)) for row in rows]

        for batch in slices(batches):
            found = [reader.scan(text or "") for text in batch.column(1).to_pylist()]
            columns = [
                batch.column(0),
                pa.array([f["words"] for f in found], pa.int64()),
                pa.array([structs(f["phrases"], ("start", "end", "label")) for f in found], phrases),
                pa.array([structs(f["spans"], ("start", "end", "label", "cover")) for f in found], spans),
                pa.array([f["labels"] for f in found], pa.list_(pa.string())),
                pa.array([1.0 if f["phrases"] else max((span[3] for span in f["spans"]), default=0.0) for f in found]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "spans", "labels", "score"])

    schema = (
        "doc_id long, n_words long, phrases array<struct<start:long,end:long,label:string>>, "
        "spans array<struct<start:long,end:long,label:string,cover:double>>, labels array<string>, score double"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
