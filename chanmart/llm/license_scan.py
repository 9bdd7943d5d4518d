"""Licence notices in documents, found by matching their words against licence templates.

All templates form one generalised suffix automaton over words. Reading a document through it
gives, at every word, the longest run of words ending there that occurs in any template, in
time that does not depend on the number of templates. Long runs are then chained: runs of the
same template that follow each other in both texts, a few other words apart at most, cover one
span of it, so a notice is recognised with words changed, dropped or inserted. The words that tell
licences apart (their names, versions and terms) must be among those covered.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.words import ALPHANUMERIC, WordHasher, hash_of, hash_words, text_slices

#: Phrases that are reported wherever their words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Spellings of the terms of Creative Commons licences.
TERMS = {"nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"], "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"]}


def creative_commons(*terms: str) -> list[str]:
    """Notices of the Attribution licence with these terms, of version 4.0 and of any version."""
    names = [" ".join(("attribution", *spelt)) for spelt in product(*(TERMS[term] for term in terms))]
    return [" ".join(("licensed under cc by", *terms, "4 0")), *(f"licensed under a creative commons {name} {end}" for name in names for end in ("4 0 international license", "license"))]


def gnu(name: str, version: str) -> list[str]:
    """Notices of a GNU licence of one version."""
    return [
        f"licensed under the gnu {name} version {version}",
        f"it under the terms of the gnu {name} version {version} as published by the free software foundation",
        f"it under the terms of the gnu {name} as published by the free software foundation either version {version} of the license",
    ]


#: Usual notices and opening clauses of common licences.
TEMPLATES = {
    "agpl-3.0": gnu("affero general public license", "3"),
    "apache-2.0": [
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "cc-by": creative_commons(),
    "cc-by-nc": creative_commons("nc"),
    "cc-by-nc-nd": creative_commons("nc", "nd"),
    "cc-by-nc-sa": creative_commons("nc", "sa"),
    "cc-by-nd": creative_commons("nd"),
    "cc-by-sa": creative_commons("sa"),
    "gpl-2.0": gnu("general public license", "2"),
    "gpl-3.0": gnu("general public license", "3"),
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl-2.0": gnu("library general public license", "2"),
    "lgpl-2.1": gnu("lesser general public license", "2 1"),
    "lgpl-3.0": gnu("lesser general public license", "3"),
    "mit": ["released under the mit license", "licensed under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license"],
}
#: Words that a notice must have if its template does, besides the number of a version; those of
#: VARIANTS must not stand in a notice whose template lacks them.
NAMES = frozenset("apache general mit mozilla".split())
VARIANTS = frozenset("affero lesser library nc nd sa".split()) | {word for spellings in TERMS.values() for text in spellings for word in text.split() if word not in ("no", "non", "share", "works")}
#: Shortest run of words that is chained, and most words left out between two runs of a chain.
SHORTEST_RUN = 3
LARGEST_GAP = 6
#: Share of a template that a chain must cover for its label.
COVERED = 0.7


class Automaton:
    """Generalised suffix automaton of word sequences; each state knows where its runs end in which sequence."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last][number] = place
        # A run also ends wherever a longer one does that it is the end of.
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            for number, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, place)

    def _state(self, length, following, link):
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, before, word, state):
        """The state after ``before`` and ``word``, on its own if ``state`` also stands for longer runs."""
        if self.length[state] == self.length[before] + 1:
            return state
        own = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = own
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def _extend(self, last, word):
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def runs(self, words: list[int]) -> list[tuple[int, int, int]]:
        """(end in ``words``, length, state) of every run that cannot be made longer to either side."""
        found, state, length = [], 0, 0
        for place, word in enumerate(words):
            before = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length <= before[1] and before[1] >= SHORTEST_RUN:
                found.append((place - 1, before[1], before[0]))
        if length >= SHORTEST_RUN:
            found.append((len(words) - 1, length, state))
        return found


def chains(runs: list[tuple[int, int, int]], automaton: Automaton) -> dict[int, list[tuple[int, tuple]]]:
    """For each sequence, the chain that covers most of it up to each run: words covered, and their stretches.

    A stretch is its last word in the text, its length, and its last word in the sequence.
    """
    found: dict[int, list[tuple[int, tuple]]] = {}
    recent: dict[int, list[tuple[int, tuple]]] = {}
    for end, length, state in runs:
        for number, place in automaton.ends[state].items():
            own = length, ((end, length, place),)
            near = [c for c in recent.get(number, []) if end - length - c[1][-1][0] <= LARGEST_GAP]
            for covered, parts in near:
                at, _, last = parts[-1]
                more = min(length, end - at, place - last)
                if more > 0 and covered + more > own[0]:
                    own = covered + more, (*parts, (end, more, place))
            recent[number] = [*near, own]
            found.setdefault(number, []).append(own)
    return found


class Templates:
    """The words of all templates, numbered, and what a notice of each must have."""

    def __init__(self, number: dict[str, int]):
        self.labels, texts = zip(*((label, text.split()) for label, own in TEMPLATES.items() for text in own))
        self.sequences = [[number[w] for w in text] for text in texts]
        self.automaton = Automaton(self.sequences)
        self.needed = [{k for k, w in enumerate(text) if w in NAMES | VARIANTS or k and text[k - 1] == "version"} for text in texts]
        self.variants = {number[w] for w in VARIANTS}

    def notices(self, words: np.ndarray, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """(first word, end, template, share covered) of every notice in a text.

        A notice whose words all belong to a larger one is a part of it and left out.
        """
        able = []
        for number, every in chains(runs, self.automaton).items():
            for covered, parts in every:
                share = covered / len(self.sequences[number])
                if share >= COVERED and self.needed[number] <= {k for _, n, place in parts for k in range(place - n + 1, place + 1)}:
                    own = {k for end, n, _ in parts for k in range(end - n + 1, end + 1)}
                    if not any(k not in own and int(words[k]) in self.variants for k in range(min(own), max(own))):
                        able.append((-covered, -share, number, own))
        found, holders = [], {}
        for _, share, number, own in sorted(able, key=lambda x: x[:3]):
            over = [holders.get(k, set()) for k in own]
            if not set.intersection(*over) and not any(self.labels[found[k][2]] == self.labels[number] for k in set().union(*over)):
                for k in own:
                    holders.setdefault(k, set()).add(len(found))
                found.append((min(own), max(own) + 1, number, -share))
        return sorted(found)


def _scan(batches):
    hasher = WordHasher()
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    vocabulary = sorted({w for s in [*(text.split() for own in TEMPLATES.values() for text in own), *(p for p, _ in phrases)] for w in s})
    hashes = np.array([hash_of(w) for w in vocabulary], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    ranked, number = hashes[order], {vocabulary[k]: i for i, k in enumerate(order)}
    templates = Templates(number)
    phrases = [([number[w] for w in words], label) for words, label in phrases]
    for batch in text_slices(batches):
        found, firsts = hash_words(batch.column("text"), ALPHANUMERIC, hasher)
        at = np.minimum(np.searchsorted(ranked, found), len(ranked) - 1)
        words = np.where(ranked[at] == found, at, -1)
        n = np.diff(firsts)
        row = np.repeat(np.arange(len(n)), n)
        base = [[] for _ in n]
        for phrase, label in phrases:
            here = np.ones(max(0, len(words) - len(phrase) + 1), bool)
            for k, word in enumerate(phrase):
                here &= words[k : k + len(here)] == word
            starts = np.flatnonzero(here)
            for start in starts[row[starts] == row[starts + len(phrase) - 1]]:
                base[row[start]].append((int(start - firsts[row[start]]), label))
        # Only stretches of licence words within one document can hold a run.
        known = words >= 0
        begins = known.copy()
        begins[1:] &= ~known[:-1] | (row[1:] != row[:-1])
        begins = np.flatnonzero(begins)
        stops = known.copy()
        stops[:-1] &= ~known[1:] | (row[1:] != row[:-1])
        stops = np.flatnonzero(stops) + 1
        long = stops - begins >= SHORTEST_RUN
        runs: dict[int, list] = {}
        for begin, stop in zip(begins[long].tolist(), stops[long].tolist()):
            runs.setdefault(int(row[begin]), []).extend((begin + end, length, state) for end, length, state in templates.automaton.runs(words[begin:stop].tolist()))
        out = []
        for doc, places in enumerate(base):
            scores = {label: 1.0 for _, label in places}
            for _, _, template, share in templates.notices(words[firsts[doc] : firsts[doc + 1]], runs[doc]) if doc in runs else []:
                label = templates.labels[template]
                scores[label] = max(scores.get(label, 0), share)
            starts = [start for start, _ in places]
            own = ",".join(sorted({label for _, label in places}))
            out.append((int(n[doc]), len(places), min(starts, default=None), max(starts, default=None), own, ",".join(sorted(scores)), max(scores.values(), default=0.0)))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], ["doc_id", *names])


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every document (``doc_id``, ``text``); one row per input row.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of places of PHRASES, and
    the first words of the first and last, from 0, else null); ``base_labels``; ``labels`` (also
    those of TEMPLATES that a notice covers to at least COVERED); ``score`` (largest share
    covered, 1 for a phrase). Null and empty texts have no words and no labels.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
