"""Licence scans: matches texts against licence templates with optional and replaceable parts.

A template is plain wording with two kinds of markup: ``[[...]]`` may be left out,
and ``<<n>>`` stands for one to n words of any kind (a name, a year).  ``||`` stands between wordings that
each do.  Each wording becomes an automaton over words; a text is accepted where all the mandatory wording follows in order and unaltered.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm.license_texts import TEXTS
from prognos.llm.words import ALNUM, as_bytes, chunks, split_words

#: Label of a notice that reserves all rights: it tells who owns a text, but licenses nothing.
RESERVED = "copyright-notice"
#: Phrases whose consecutive words name a licence family.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_MIT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions the above copyright notice and this permission notice "
        "[[including the next paragraph]] shall be included in all copies or substantial portions of the software "
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
        "merchantability fitness for a particular purpose and noninfringement in no event shall <<12>> be liable for any claim damages "
        "or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software "
        "or the use or other dealings in the software")
_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and "
        "the following disclaimer in the documentation and or other materials provided with the distribution ")
_BSD_NAMES = ("[[3]] neither the name of <<12>> nor the names of [[its]] [[his]] [[her]] [[their]] [[any]] contributors may be used to endorse "
              "or promote products derived from this software without specific prior written permission ")
_BSD_DISCLAIMER = ("this software is provided by <<12>> as is and any express or implied warranties including but not limited to the implied "
                   "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<12>> be liable for "
                   "any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
                   "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
                   "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the "
                   "use of this software even if advised of the possibility of such damage")


def _gnu(name: str, version: str) -> str:
    """Notices of a GNU licence: the short one and the one that its publisher recommends."""
    return (f"licensed under the [[terms of the]] gnu {name} [[v]] [[version]] {version} || licensed under the [[terms of the]] gnu {name} v{version} || "
            f"under the terms of the gnu {name} as published by the free software foundation [[either]] version {version} || "
            f"under the terms of the gnu {name} version {version} as published by the free software foundation")


def _creative_commons() -> dict[str, str]:
    """Notices of the six licences in each version: by short name, by full name and by address."""
    names = {"by": ["attribution"], "by sa": ["attribution sharealike"], "by nd": ["attribution noderivatives", "attribution noderivs"],
             "by nc": ["attribution noncommercial"], "by nc sa": ["attribution noncommercial sharealike"],
             "by nc nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs"]}
    out = {}
    for short, full in names.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            v = version.replace(".", " ")
            out[f"CC-{short.upper().replace(' ', '-')}-{version}"] = " || ".join(
                [f"licensed under [[a]] [[the]] [[creative commons]] cc {short} {v}", f"creativecommons org licenses {short} {v}",
                 *(f"creative commons {name} {v}" for name in full)])
    return out


#: Licence wording by label: common notices, and whole texts under labels that end in ``-text``.
TEMPLATES = {
    "Apache-2.0": "licensed under the apache license version 2 0 [[the license you may not use this file except in compliance with the license]]",
    "MIT": "released under the mit license || licensed under the [[terms of the]] mit license",
    "BSD": "licensed under the [[terms of the]] [[new]] [[modified]] [[simplified]] [[2 clause]] [[3 clause]] bsd [[2 clause]] [[3 clause]] license || "
           "governed by a bsd style license",
    "ISC": "licensed under the [[terms of the]] isc license",
    "MPL-2.0": "subject to the terms of the mozilla public license v 2 0 || licensed under the [[terms of the]] mozilla public license [[v]] [[version]] 2 0",
    "GPL-2.0": _gnu("general public license", "2"),
    "GPL-3.0": _gnu("general public license", "3"),
    "LGPL-2.1": _gnu("lesser general public license", "2 1"),
    "LGPL-3.0": _gnu("lesser general public license", "3"),
    "AGPL-3.0": _gnu("affero general public license", "3"),
    **_creative_commons(),
    "CC0-1.0": "creativecommons org publicdomain zero 1 0 || under [[the]] [[creative commons]] cc0 1 0",
    "MIT-text": f"{_MIT} || {_MIT.replace('noninfringement', 'non infringement')}",
    "ISC-text": "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted "
                "provided that the above copyright notice and this permission notice appear in all copies the software is provided as is "
                "and <<12>> disclaims all warranties with regard to this software including all implied warranties of merchantability and "
                "fitness in no event shall <<12>> be liable for any special direct indirect or consequential damages or any damages "
                "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action "
                "arising out of or in connection with the use or performance of this software",
    "BSD-2-Clause-text": _BSD + _BSD_DISCLAIMER,
    "BSD-3-Clause-text": _BSD + _BSD_NAMES + _BSD_DISCLAIMER,
    **TEXTS,
    RESERVED: "copyright [[c]] <<2>> by <<4>> all rights reserved",
}


class Template:
    """A token automaton: state i reads the i-th word of the template; ``skips`` lead past optional parts."""

    def __init__(self, label: str, wording: str):
        self.label = label
        self.reads: list[str | None] = []              # None reads any word
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        mandatory = []
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", wording):
            if part == "[[":
                opened.append(len(self.reads))
            elif part == "]]":
                self.skips.setdefault(opened.pop(), []).append(len(self.reads))
            elif part.startswith("<<"):
                self.reads.append(None)
                for _ in range(int(part[2:-2]) - 1):
                    self.skips.setdefault(len(self.reads), []).append(len(self.reads) + 1)
                    self.reads.append(None)
            else:
                self.reads.append(part)
                if not opened:
                    mandatory.append(part.encode())
        self.needs = sorted(set(mandatory), key=len, reverse=True)[:4]   # absent from most texts, so these rule them out
        self.first = {self.reads[s] for s in self._open({0})}

    def _open(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def occurs(self, words: list[str]) -> bool:
        """Whether the wording stands anywhere in ``words``."""
        done, states = len(self.reads), set()
        for w in words:
            if w in self.first or None in self.first:
                states = states | self._open({0})
            if states:
                states = self._open({s + 1 for s in states if s < done and self.reads[s] in (None, w)})
                if done in states:
                    return True
        return False


@lru_cache(maxsize=8)
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[Template]:
    return [Template(k, wording) for k, v in templates for wording in v.split("||")]


def _places(words: list[str], phrase: list[str]) -> list[int]:
    n = len(phrase)
    return [i for i, w in enumerate(words) if w == phrase[0] and words[i: i + n] == phrase]


def scan(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", phrases: dict[str, str] = PHRASES,
         templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """(id, n_words, n_phrases, first_word, last_word, phrase_labels, template_labels) for every row.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.  ``first_word`` and
    ``last_word`` are the smallest and largest start of a phrase, counted in words from 0, or NULL.
    NULL, empty and wordless texts have no words and no labels.
    """
    marked = tuple(sorted(templates.items()))
    named = [(p.split(), label) for p, label in phrases.items()]
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def look(batches):
        compiled = _compiled(marked)
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts):
                found = split_words(texts.slice(a, b - a), ALNUM, lower=True)
                folded, columns = found.data.tobytes(), [[] for _ in range(5)]
                for t in range(b - a):
                    own = folded[found.offsets[t]: found.offsets[t + 1]]
                    some = [p for p in named if all(w.encode() in own for w in p[0])]
                    maybe = [m for m in compiled if all(w in own for w in m.needs)]
                    words = []
                    if some or maybe:
                        lo, hi = found.first[t], found.first[t + 1]
                        words = [folded[x:y].decode() for x, y in zip(found.start[lo:hi].tolist(), found.end[lo:hi].tolist())]
                    places = [(i, label) for phrase, label in some for i in _places(words, phrase)]
                    at = [i for i, _ in places]
                    values = (len(at), min(at, default=None), max(at, default=None), sorted({label for _, label in places}),
                              sorted({m.label for m in maybe if m.occurs(words)}))
                    for column, value in zip(columns, values):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(found.counts.astype(np.int64)), *(pa.array(c, pa.int64()) for c in columns[:3]),
                     *(pa.array(c, pa.list_(pa.string())) for c in columns[3:])],
                    names=["id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "template_labels"])

    return rows.mapInArrow(look, f"id {kind}, n_words bigint, n_phrases bigint, first_word bigint, last_word bigint, "
                                 "phrase_labels array<string>, template_labels array<string>")
