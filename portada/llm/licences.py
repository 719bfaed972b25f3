"""Licence notices and identifiers in whole texts.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's words.  Identifier tags
carry an expression such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, which a
shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are counted as places, with their labels.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases that only add a label: names of licences, and sentences of their texts.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "boost",
    "artistic license": "artistic",
    "academic free license": "afl",
    "python software foundation license": "psf",
    "sil open font license": "ofl",
    "open database license": "odbl",
    "zlib license": "zlib",
    "isc license": "isc",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How sure a notice phrase, a known and an unknown identifier make a licence.
NOTICE, KNOWN, UNKNOWN = 0.8, 1.0, 0.5

_KNOWN = re.compile(r"(a?gpl|lgpl|gfdl|apache|mit|bsd|mpl|cc0|cc-by|isc|epl|eupl|cddl|bsl|artistic|afl|psf"
                    r"|python|ofl|odbl|zlib|unlicense|wtfpl|ncsa|x11|postgresql)\b")
#: What follows a tag on its line, up to the next tag.
_EXPRESSION = re.compile(r"spdx-license-identifier:?[ \t]*"
                         r"((?:(?!spdx-license-identifier)[^\r\n])*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}

_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                else 32 for b in range(256))


def evaluate(expression: str) -> tuple[frozenset[str], float]:
    """The licences an expression names, and how sure they are.

    ``and`` is as sure as its weaker side, ``or`` as its stronger side; ``with`` makes licence and
    exception one label and stands between two single names.  Anything after the end of a complete
    expression is ignored; an expression that is not complete names nothing.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []
    operand, single = True, False

    def apply() -> None:
        name, (b, sure_b), (a, sure_a) = waiting.pop(), values.pop(), values.pop()
        if name == "with":
            values.append(({f"{a.pop()} with {b.pop()}"}, sure_a))
        else:
            less, more = sorted((a, b), key=len)
            more |= less
            values.append((more, (min if name == "and" else max)(sure_a, sure_b)))

    for token in _TOKEN.findall(expression.lower()):
        exception = bool(waiting) and waiting[-1] == "with"
        if operand:
            if token == "(" and not exception:
                waiting.append(token)
                continue
            if token in _STRENGTH or token in "()":
                return frozenset(), 0.0
            values.append(({token}, KNOWN if _KNOWN.match(token) else UNKNOWN))
            operand, single = False, not exception
        elif token == "with" and not single:
            return frozenset(), 0.0
        elif token in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[token]:
                apply()
            waiting.append(token)
            operand = True
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
            single = False
        else:
            break
    if operand or "(" in waiting:
        return frozenset(), 0.0
    while waiting:
        apply()
    return frozenset(values[0][0]), values[0][1]


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in [*BASE_NOTICES, *MORE_NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> tuple:
    """Number of words, places, first and last place, base labels, all labels and score."""
    words = b" ".join([b"", *text.encode().translate(_SPACED).split(), b""])
    places, base, labels, score, tagged = [], set(), set(), 0.0, False
    for end, phrase in _automaton().iter(words.decode("latin-1")):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_NOTICES:
            places.append(end - len(phrase) - 1)
            base.add(BASE_NOTICES[phrase])
        else:
            labels.add(MORE_NOTICES[phrase])
        score = max(score, NOTICE)
    for expression in set(_EXPRESSION.findall(text)) if tagged else ():
        names, sure = evaluate(expression)
        labels |= names
        score = max(score, sure)
    first, last = ((words.count(b" ", 0, p) for p in (min(places), max(places))) if places
                   else (None, None))
    return (max(words.count(b" ") - 1, 0), len(places), first, last, ",".join(sorted(base)),
            ",".join(sorted(base | labels)), score)


_FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
           "base_labels": "string", "labels": "string", "score": "double"}


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what each whole text says about its licence.

    ``n_words`` (words of letters and digits), ``n_base`` (places of the four main notices),
    ``first_word`` and ``last_word`` (the smallest and largest start of those, else null),
    ``base_labels``, ``labels`` (those of other notices and identifiers too) and ``score``, from 0
    (no licence named) to 1 (a known identifier).  Null texts count as empty.  Columns of these
    names are replaced.
    """
    @F.pandas_udf(", ".join(f"{n} {t}" for n, t in _FIELDS.items()))
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan(t or "") for t in texts], columns=list(_FIELDS))
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    docs = docs.withColumn("_licence", found(F.col(text_col)))
    return docs.withColumns({n: F.col(f"_licence.{n}") for n in _FIELDS}).drop("_licence")
