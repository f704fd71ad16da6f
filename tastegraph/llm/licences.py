"""Licence detection by ordered signature rules.

A text is reduced to its words, joined by single spaces.  Every rule is a
regular expression over that line, tried only where its keyword occurs.  The
rules come in priority classes (an identifier line says more than a passing
mention), and a detection that lies inside another of the same or a better
class is suppressed.

The whole scan is one narrow pass: each document is judged on its own.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.stages import bound, lower_ascii

#: Characters that separate words, once A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose every occurrence is reported, with the label they carry.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label | keyword | full name | short identifier; names and identifiers are expressions over words.
#: The keyword stands in every spelling of the full name.
LICENCES = """
gpl-1.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v)?1(?: 0)? | (?:gnu )?gpl ?v?1(?: 0)?(?: only| or later)?
gpl-2.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v)?2(?: 0)? | (?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?
gpl-3.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v)?3(?: 0)? | (?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?
gpl | general public | gnu general public licen[cs]e | (?:gnu )?gpl
lgpl-2.0 | general public | (?:gnu )?(?:lesser|library) general public licen[cs]e (?:version |v)?2(?: 0)? | (?:gnu )?lgpl ?v?2(?: 0)?(?: only| or later)?
lgpl-2.1 | lesser general | (?:gnu )?lesser general public licen[cs]e (?:version |v)?2 1 | (?:gnu )?lgpl ?v?2 1(?: only| or later)?
lgpl-3.0 | lesser general | (?:gnu )?lesser general public licen[cs]e (?:version |v)?3(?: 0)? | (?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl | lesser general | (?:gnu )?lesser general public licen[cs]e | (?:gnu )?lgpl
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?: (?:version |v)?3(?: 0)?)? | (?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?
gfdl | free documentation | (?:gnu )?free documentation licen[cs]e(?: (?:version |v)?1 [1-3])? | gfdl(?: 1 [1-3])?(?: only| or later)?
apache-1.1 | apache | apache (?:software )?licen[cs]e (?:version |v)?1 1 | apache 1 1
apache-2.0 | apache | apache (?:software )?licen[cs]e (?:version |v)?2(?: 0)? | apache v?2(?: 0)?
apache | apache | apache (?:software )?licen[cs]e | apache
mit | licen | (?:mit|expat) licen[cs]e | mit
mit-0 | attribution | mit no attribution(?: licen[cs]e)? | mit 0
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)? | bsd 2 clause
bsd-3-clause | bsd | (?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)? | bsd 3 clause
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)? | bsd 4 clause
bsd | bsd | bsd licen[cs]e | bsd
0bsd | zero | (?:bsd zero clause|zero clause bsd)(?: licen[cs]e)? | 0bsd
isc | licen | (?:isc|internet systems consortium) licen[cs]e | isc
mpl-1.1 | mozilla | mozilla public licen[cs]e (?:version |v)?1 1 | mpl 1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e (?:version |v)?2(?: 0)? | mpl 2 0
mpl | mozilla | mozilla public licen[cs]e | mpl
epl-1.0 | eclipse | eclipse public licen[cs]e (?:version |v)?1(?: 0)? | epl 1 0
epl-2.0 | eclipse | eclipse public licen[cs]e (?:version |v)?2(?: 0)? | epl 2 0
eupl | european union | european union public licen[cs]e(?: (?:version |v)?1 [0-2])? | eupl(?: 1 [0-2])?
cddl | common development | common development and distribution licen[cs]e(?: (?:version |v)?1 [01])? | cddl(?: 1 [01])?
cpl | common public | common public licen[cs]e(?: (?:version |v)?1(?: 0)?)? | cpl(?: 1 0)?
artistic | artistic | (?:the )?artistic licen[cs]e(?: (?:version |v)?[12](?: 0)?)? | artistic [12] 0
boost | boost | boost software licen[cs]e(?: (?:version |v)?1(?: 0)?)? | bsl 1 0
zlib | zlib | zlib(?: libpng)? licen[cs]e | zlib
unlicense | unlicen | (?:the )?unlicen[cs]e | unlicen[cs]e
wtfpl | want to public | do what the f[a-z]* you want to public licen[cs]e | wtfpl
postgresql | postgresql | postgresql licen[cs]e | postgresql
python | python software | python software foundation licen[cs]e(?: (?:version |v)?2(?: 0)?)? | (?:psf|python) 2 0
php | php | php licen[cs]e(?: (?:version |v)?3(?: 0| 01)?)? | php 3 (?:0|01)
openssl | openssl | openssl licen[cs]e | openssl
ofl | open font | (?:sil )?open font licen[cs]e(?: (?:version |v)?1 [01])? | ofl(?: 1 [01])?
odbl | open database | open database licen[cs]e(?: (?:version |v)?1(?: 0)?)? | odbl(?: 1 0)?
odc-by | open data commons | open data commons attribution licen[cs]e | odc by(?: 1 0)?
pddl | dedication and | public domain dedication and licen[cs]e | pddl(?: 1 0)?
cc0 | creative commons zero | creative commons zero(?: (?:version |v)?1(?: 0)?)?(?: universal)? | cc0(?: 1 0)?
cc-by | commons attribution | creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)? | cc by(?: [1-4] [05])?
cc-by-sa | share | creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)? | cc by sa(?: [1-4] [05])?
cc-by-nd | deriv | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])? | cc by nd(?: [1-4] [05])?
cc-by-nc | commercial | creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)? | cc by nc(?: [1-4] [05])?
cc-by-nc-sa | commercial | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)? | cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd | commercial | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])? | cc by nc nd(?: [1-4] [05])?
ms-pl | microsoft public | microsoft public licen[cs]e | ms pl
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e | ms rl
osl-3.0 | open software | open software licen[cs]e(?: (?:version |v)?3(?: 0)?)? | osl 3 0
afl-3.0 | academic free | academic free licen[cs]e(?: (?:version |v)?3(?: 0)?)? | afl 3 0
ncsa | illinois | university of illinois(?: ncsa)? open source licen[cs]e | ncsa
vim | vim | vim licen[cs]e | vim
x11 | x11 | x11 licen[cs]e | x11
bsl-1.1 | business source | business source licen[cs]e(?: (?:version |v)?1 1)? | busl 1 1
sspl | side public | server side public licen[cs]e(?: (?:version |v)?1)? | sspl(?: 1 0)?
elastic-2.0 | elastic | elastic licen[cs]e(?: (?:version |v)?2(?: 0)?)? | elastic 2 0
openrail | rail | (?:open|creativeml open|bigscience) ?rail(?: m)?(?: licen[cs]e)? | openrail
public-domain | public domain | (?:released|dedicated|placed) (?:in|into|to) the public domain | public domain
proprietary | rights | all rights reserved | proprietary licen[cs]e
"""

#: label | keyword | a passage that stands in the licence's own text or in the notice its users are told to add.
PASSAGES = """
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
boost | hereby granted | permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software
isc | hereby granted | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided
0bsd | hereby granted | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | to endorse or promote | nor the names of (?:its |the )?contributors may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
zlib | held liable | in no event will the authors be held liable for any damages arising from the use of this software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
gpl-2.0 | published by the free | gnu general public licen[cs]e as published by the free software foundation (?:either )?version 2
gpl-3.0 | published by the free | gnu general public licen[cs]e as published by the free software foundation (?:either )?version 3
lgpl-2.1 | published by the free | gnu lesser general public licen[cs]e as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 | published by the free | gnu lesser general public licen[cs]e as published by the free software foundation (?:either )?version 3
agpl-3.0 | published by the free | gnu affero general public licen[cs]e as published by the free software foundation (?:either )?version 3
"""

#: Short identifiers that mean a licence wherever they stand; others, such as "mit", need a word about licensing.
PLAIN_IDENTIFIERS = ("gpl", "cc by", "cc0")

_GRANTED = r"(?:licen[cs]ed|released|distributed|available|published|provided|redistribute[d]?) under"
_GRANT = _GRANTED + r" (?:the )?(?:terms (?:and conditions )?of )?(?:an? |the )?"

#: Forms in which a licence is named: class (smaller is stronger), confidence, expression around name or identifier.
FORMS: dict[str, tuple[int, float, Callable[[str, str], str]]] = {
    "identifier": (1, 1.0, lambda name, short: f"spdx licen[cs]e identifier (?:{short})"),
    "grant": (1, 0.95, lambda name, short: f"{_GRANT}(?:{name})"),
    "short grant": (1, 0.9, lambda name, short: f"{_GRANT}(?:{short})(?: licen[cs]e)?"),
    "field": (2, 0.8, lambda name, short: f"licen[cs]e (?:is |type |name )?(?:the )?(?:{short})"),
    "name": (2, 0.7, lambda name, short: name),
}

#: Every text that a rule matches has one of these words with its expression, whatever separates the words; the
#: others are spared the scan.
GATES = dict.fromkeys(("licen", "domain", "rights", "rail", "bsd", "commons", "attribution", "gpl", "cc0"), "") | {
    "cc": "cc[^a-z]+by",
    "under": _GRANTED.replace(" ", SEPARATORS),
    "hereby": f"hereby{SEPARATORS}granted",
    "redistribution": f"redistribution{SEPARATORS}and{SEPARATORS}use",
    "contributors": f"contributors{SEPARATORS}may",
    "advertising": f"advertising{SEPARATORS}materials",
    "liable": f"held{SEPARATORS}liable",
}

_RULE = "struct<key:string,pattern:string,form:string,label:string,priority:int,score:double>"
_HIT = "struct<start:int,end:int,form:string,label:string,priority:int,score:double,kept:boolean>"


def rules() -> list[dict]:
    """The ordered rules: every licence in every form, passages of licence texts, plain identifiers and phrases.

    A rule is tried only on lines that contain its key: the licence's keyword
    for full names, a word of the form itself for short identifiers.
    """
    listed = []
    cells = lambda text: [[cell.strip() for cell in row.split(" | ")] for row in text.strip().splitlines()]
    table = cells(LICENCES)
    for form, (priority, score, build) in FORMS.items():
        for label, key, name, short in table:
            gate = key if form in ("grant", "name") else "licen" if form in ("identifier", "field") else " under "
            listed.append(
                {"key": gate, "pattern": build(name, short), "form": form, "label": label, "priority": priority, "score": score}
            )
    for label, key, passage in cells(PASSAGES):
        listed.append({"key": key, "pattern": passage, "form": "passage", "label": label, "priority": 1, "score": 0.9})
    for label, _, _, short in table:
        for key in PLAIN_IDENTIFIERS:
            if key in short:
                listed.append({"key": key, "pattern": short, "form": "plain identifier", "label": label, "priority": 2, "score": 0.6})
    for phrase, label in PHRASES.items():
        listed.append({"key": phrase, "pattern": phrase, "form": "phrase", "label": label, "priority": 3, "score": 0.5})
    return listed


def _may_match(lowered: Column) -> Column:
    """Whether one of the ``GATES`` opens for a lower-cased text."""
    words = [F.contains(lowered, F.lit(word)) & (lowered.rlike(near) if near else F.lit(True)) for word, near in GATES.items()]
    return reduce(Column.__or__, words)


def _word_places(words: Column, is_edge: Callable[[Column], Column]) -> Column:
    return F.filter(F.transform(words, lambda w, i: F.when(is_edge(w), i)), lambda i: i.isNotNull())


def _hits(line: Column, rule: Column) -> Column:
    """Word intervals at which ``rule`` matches; matches are marked in the line, then counted off by words."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    marked = F.split(F.regexp_replace(line, pattern, F.lit("\x01$0\x02")), " ")
    return bound(
        marked,
        lambda words: F.zip_with(
            _word_places(words, lambda w: F.startswith(w, F.lit("\x01"))),
            _word_places(words, lambda w: F.endswith(w, F.lit("\x02"))),
            lambda first, last: F.struct(
                (first - 1).alias("start"),
                last.alias("end"),
                rule["form"].alias("form"),
                rule["label"].alias("label"),
                rule["priority"].alias("priority"),
                rule["score"].alias("score"),
                F.lit(True).alias("kept"),
            ),
        ),
    )


def _suppressed(hits: Column) -> Column:
    """``hits`` in text order, with ``kept`` false on those inside another of the same or a better class.

    From left to right, the longest first, an interval lies inside an earlier
    one exactly when an earlier one ends no sooner.
    """
    ordered = F.array_sort(
        hits,
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
        .when(a["end"] != b["end"], b["end"] - a["end"])
        .when(a["priority"] != b["priority"], a["priority"] - b["priority"])
        .when(a["score"] > b["score"], -1)
        .when(a["score"] < b["score"], 1)
        .when(a["label"] < b["label"], -1)
        .when(a["label"] > b["label"], 1)
        .otherwise(0),
    )

    def step(state: Column, hit: Column) -> Column:
        classes = (1, 2, 3)
        reach = F.greatest(*[F.when(hit["priority"] >= c, state[f"end{c}"]).otherwise(0) for c in classes])
        return F.struct(
            *[
                F.greatest(state[f"end{c}"], F.when(hit["priority"] == c, hit["end"]).otherwise(0)).alias(f"end{c}")
                for c in classes
            ],
            F.concat(state["hits"], F.array(hit.withField("kept", reach < hit["end"]))).alias("hits"),
        )

    start = F.from_json(F.lit('{"end1":0,"end2":0,"end3":0,"hits":[]}'), f"end1 int, end2 int, end3 int, hits array<{_HIT}>")
    return F.aggregate(ordered, start, step, lambda state: state["hits"])


def detect_licences(docs: DataFrame) -> DataFrame:
    """Licence mentions of every document, as intervals of words.

    Returns ``doc_id``, ``n_words`` and ``hits``, an array of ``start, end``
    (words from 0, end exclusive), ``form, label, priority, score`` and
    ``kept``, false for a suppressed detection.  Words are runs of ASCII
    letters, digits and non-ASCII characters, A-Z lower-cased.  A null or
    empty text has no words and no hits; repeated rows are judged one by one.
    """
    table = F.from_json(F.lit(json.dumps(rules())), f"array<{_RULE}>")
    text = F.coalesce("text", F.lit(""))
    gate = bound(F.lower(text), _may_match)
    line = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower_ascii(text), SEPARATORS, " ")), F.lit(" "))
    none = F.array().cast(f"array<{_HIT}>")
    hits = bound(
        line,
        lambda words: _suppressed(
            F.flatten(
                F.transform(
                    F.filter(table, lambda rule: F.contains(words, rule["key"])), lambda rule: _hits(words, rule)
                )
            )
        ),
    )
    return docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"),
        F.when(gate, hits).otherwise(none).alias("hits"),
    )


def licence_report(docs: DataFrame) -> DataFrame:
    """One row per document: phrase occurrences, their labels, and all labels that the rules keep.

    ``n_base`` counts all places of the plain phrases, suppressed ones too,
    and ``first_word`` and ``last_word`` are the first and last word at which
    one starts.  ``labels`` adds the kept detections of all other rules;
    ``score`` is the strongest kept detection's confidence, 0 without any.
    """
    found = detect_licences(docs).select(
        "*",
        F.filter("hits", lambda h: h["form"] == "phrase").alias("phrases"),
        F.filter("hits", lambda h: h["kept"]).alias("kept"),
    )
    names = lambda hits: F.transform(hits, lambda h: h["label"])
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    starts = F.transform("phrases", lambda h: h["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(names("phrases")).alias("base_labels"),
        joined(F.concat(names("phrases"), names("kept"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("kept", lambda h: h["score"])), F.lit(0.0)).alias("score"),
    )
