"""Licence notices in texts, by templates with optional and replaceable regions.

A template's wording must occur exactly, but for regions marked in it:
``<<beginOptional>> ... <<endOptional>>`` may be missing, and ``<<var;words=N>>``
stands for up to N words of any kind. Each template is compiled to an automaton over
hashed words, which starts wherever its first two words stand. Short fixed phrases
are counted beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.sampling import table
from repscope.llm.text import ALPHANUMERIC, hash_of, runs, words

#: Phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Wordings of public licences and of the notices that refer to them.
TEMPLATES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
        substantial portions of the Software."""),
    ("mit", "Licensed under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("isc", """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: <<var;words=1>> Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. <<var;words=1>> Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution."""),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", """Licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License,
        <<beginOptional>>as published by the Free Software Foundation, either<<endOptional>> version 3"""),
    ("gpl-3", """Redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free
        Software Foundation, either version 3 of the License, or <<beginOptional>>(at your option)<<endOptional>> any later
        version."""),
    ("cc-by", "Licensed under <<beginOptional>>a<<endOptional>> Creative Commons Attribution <<var;words=1>> International License"),
    ("cc-by-nc", "Licensed under <<beginOptional>>a<<endOptional>> CC BY-NC <<beginOptional>>4.0<<endOptional>>"),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _hashes(text: str) -> list[int]:
    """Hashes of a text's words, lower-cased from A to Z."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    return [hash_of(w) for w in _WORD.findall(lower)]


class Automaton(NamedTuple):
    """Word i is consumed in state i, if it is ``match[i]`` or that is None; ``skips`` leads on without a word."""

    match: list[int | None]
    skips: dict[int, int]

    def reach(self, states: set[int]) -> set[int]:
        """All states that can be reached without a word."""
        todo, out = list(states), set(states)
        while todo:
            if (to := self.skips.get(todo.pop())) is not None and to not in out:
                out.add(to)
                todo.append(to)
        return out

    def accepts(self, tokens: list[int]) -> bool:
        """Whether the wording stands at the beginning of ``tokens``."""
        states = self.reach({0})
        for token in tokens:
            if len(self.match) in states or not states:
                break
            states = self.reach({s + 1 for s in states if self.match[s] in (None, token)})
        return len(self.match) in states


def compiled(template: str) -> Automaton:
    """The automaton of a template, whose first two words must be mandatory."""
    match, skips, opened = [], {}, None
    for part in re.split(r"(<<.*?>>)", template):
        if part == "<<beginOptional>>":
            opened = len(match)
        elif part == "<<endOptional>>":
            skips[opened], opened = len(match), None
        elif found := re.fullmatch(r"<<var;words=(\d+)>>", part):
            end = len(match) + int(found[1])
            skips.update(dict.fromkeys(range(len(match), end), end))
            match += [None] * int(found[1])
        elif part.startswith("<<"):
            raise ValueError(f"unknown markup {part}")
        else:
            match += _hashes(part)
    if len(match) < 2 or skips.keys() & {0, 1} or opened is not None:
        raise ValueError("a template begins with two mandatory words and closes its optional regions")
    return Automaton(match, skips)


def _places(hashes: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the phrase's words stand one after another."""
    at = np.flatnonzero(hashes[:max(0, len(hashes) - len(phrase) + 1)] == np.uint64(phrase[0]))
    for k, word in enumerate(phrase[1:], 1):
        at = at[hashes[at + k] == np.uint64(word)]
    return at


def scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple = TEMPLATES) -> DataFrame:
    """Licences named in whole texts: a row for each row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (their
    smallest and largest start, from 0), base_labels and labels (with the templates' labels;
    distinct, in order, joined by commas) and score: 1 if a template is accepted, 0.5 for
    phrases alone, else 0. Null texts are empty. Each row is scanned for itself.
    """
    fixed = [(_hashes(phrase), label) for phrase, label in phrases.items()]
    automata = [(compiled(template), label) for label, template in templates]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, starts in runs(batch.column("text")):
                hashes, first = words(data, starts, ALPHANUMERIC)
                base: dict[int, list] = {}
                more: dict[int, set] = {}
                for phrase, label in fixed:
                    at = _places(hashes, phrase)
                    row = np.searchsorted(first, at, "right") - 1
                    for r, place in zip(row.tolist(), (at - first[row]).tolist(), strict=True):
                        if first[r] + place + len(phrase) <= first[r + 1]:
                            base.setdefault(r, []).append((place, label))
                for automaton, label in automata:
                    at = _places(hashes, automaton.match[:2])
                    row = np.searchsorted(first, at, "right") - 1
                    for r, place in zip(row.tolist(), at.tolist(), strict=True):
                        if label not in more.get(r, ()) and automaton.accepts(
                                hashes[place:min(first[r + 1], place + len(automaton.match))].tolist()):
                            more.setdefault(r, set()).add(label)
                for r, n in enumerate(np.diff(first).tolist()):
                    found, own = base.get(r, []), more.get(r, set())
                    labels = {label for _, label in found}
                    rows.append((n, len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                                 ",".join(sorted(labels)), ",".join(sorted(labels | own)), 1.0 if own else 0.5 * bool(found)))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)], names=names)

    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")
    names = [column.split()[0] for column in schema.split(", ")]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return scan(table(spark, data_dir, "documents"))
