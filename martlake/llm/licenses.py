"""Recognise licence notices in documents by their sentences.

Every sentence, also one wrapped over several lines, is normalised (lower case, words
and numbers only) and searched for known licence phrases, which gives a document its
sequence of phrase identifiers. Ordered rules then name the licences: a rule is the
sequence of identifiers, in order and with nothing recognised in between, that a notice
consists of. One phrase is enough for a reference such as "Released under the MIT
License."; a full licence text must show its phrases in their order.

All of it happens within a document's row, so nothing is shuffled.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence names as notices write them, after normalisation.
NAMES = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "MIT": ["mit license", "mit licence", "mit"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl version 2", "gpl v2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl version 3", "gpl v3", "gplv3"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "lgpl v2 1", "lgplv2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl v3", "lgplv3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl v3", "agplv3"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "new bsd license"],
    "ISC": ["isc license"],
    "Artistic-2.0": ["artistic license 2 0", "artistic license version 2 0"],
    "EPL-2.0": ["eclipse public license 2 0", "eclipse public license version 2 0", "eclipse public license v 2 0"],
    "GFDL-1.2": ["gnu free documentation license version 1 2"],
    "GFDL-1.3": ["gnu free documentation license version 1 3"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1 0", "cc0"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
}
for _spdx in ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]:
    NAMES[f"{_spdx}-or-later"] = [f"{name} {later}" for name in NAMES[_spdx] for later in ("or later", "or any later version", "or at your option any later version")]
    NAMES[_spdx].append(f"{_spdx.lower().replace('-', ' ').replace('.', ' ')} only")
for _spdx, _names in NAMES.items():  # licence tags give the SPDX name itself
    if (_name := _spdx.lower().replace("-", " ").replace(".", " ")) not in _names:
        _names.append(_name)

# How a notice introduces the name, whatever is licensed.
OPENINGS = [
    f"{verb} under {article}"
    for verb, article in product(
        ["licensed", "licenced", "released", "distributed", "available", "published"],
        ["", "a ", "an ", "the ", "the terms of the ", "terms of the "],
    )
]
# A tag names licences by their SPDX identifiers, known here or not.
TAG = "SPDX-License-Identifier:[ \\t]*([A-Za-z0-9.+() -]+)"

# Phrases of full licence texts, as regular expressions.
TEXT_SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies",
    "as-is": "the software is provided as is without warranty of any kind",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-name": "neither the names? of (?:[^ \\n]+ ){1,12}nor the names of (?:its|their|any|other|[^ \\n]+) ?contributors may be used",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license",
    "text:ISC": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "text:MPL-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "text:GPL-2.0": "the gnu general public license is intended to guarantee your freedom to share and change free software",
    "text:GPL-3.0": "the gnu general public license is intended to guarantee your freedom to share and change all versions of a program",
    "text:LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "text:LGPL-3.0": "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license",
    "text:GFDL-1.2": "modify this document under the terms of the gnu free documentation license version 1 2",
    "text:GFDL-1.3": "modify this document under the terms of the gnu free documentation license version 1 3",
    "text:Artistic-2.0": "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed",
    "text:CC0-1.0": "cc0 1 0 universal",
    "text:Unlicense": "this is free and unencumbered software released into the public domain",
    "gpl-warranty": "is distributed in the hope that it will be useful",
}
for _spdx, _family, _number in [
    ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "lesser ", "2 1"), ("LGPL-3.0", "lesser ", "3"), ("AGPL-3.0", "affero ", "3"),
]:
    _grant = (
        "is free software you can redistribute it and or modify it under the terms of the gnu "
        f"{_family}general public license as published by the free software foundation (?:either )?version {_number} of the license"
    )
    TEXT_SENTENCES[f"grant:{_spdx}-or-later"] = f"{_grant} or (?:at your option )?any later version"
    TEXT_SENTENCES[f"grant:{_spdx}"] = _grant

# Full texts, longest rule first where one begins like another.
TEXT_RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("Apache-2.0", ["ref:Apache-2.0", "apache-use", "apache-as-is"]),
    *((i.removeprefix("text:"), [i]) for i in TEXT_SENTENCES if i.startswith("text:")),
    *((i.removeprefix("grant:"), [i, "gpl-warranty"]) for i in TEXT_SENTENCES if i.startswith("grant:")),
]


def _pattern(phrase: str) -> str:
    """A phrase as it is found in normalised sentences, where words may stand on two lines."""
    return phrase.replace("[^ \\n]", "\0").replace(" ", "[ \\n]").replace("\0", "[^ \\n]")


def _any(phrases: list[str]) -> str:
    return "(?:" + "|".join(sorted(phrases, key=len, reverse=True)) + ")"


# "mit" alone can begin another name, so it must end its line or be listed with others.
_NAME = _any([n for names in NAMES.values() for n in names if n != "mit"] + ["mit(?= (?:or|and) |\\n|$)"]) + "(?![^ \\n])"
_REFERENCE = f"(?<![^ \\n])(?<!not ){_any([o.strip() for o in OPENINGS])} {_NAME}(?: (?:or|and) (?:the )?{_NAME})*"
_PHRASE = _pattern("|".join([_REFERENCE, *TEXT_SENTENCES.values()]))


def _normalised(sentence: Column) -> Column:
    """Words and numbers in lower case; line ends, ';' and ':' become line ends, all else single spaces."""
    words = F.regexp_replace(F.regexp_replace(F.lower(sentence), "[;:]\\s", "\n"), "[^\\p{L}\\p{N}\\n]+", " ")
    return F.btrim(F.regexp_replace(words, " ?\\n[ \\n]*", "\n"), F.lit(" \n"))


def _identifiers(phrase: Column) -> Column:
    """The identifiers of a phrase found: one of a licence text, or one for each licence it refers to."""
    known = F.create_map(*[F.lit(x) for spdx, names in NAMES.items() for n in names for x in (n, f"ref:{spdx}")])
    names = F.regexp_extract_all(phrase, F.lit(f"(?<![^ \\n]){_pattern(_NAME)}"), F.lit(0))
    found = F.transform(names, lambda n: F.element_at(known, F.translate(n, "\n", " ")))
    for identifier, words in reversed(TEXT_SENTENCES.items()):
        found = F.when(phrase.rlike(f"^(?:{_pattern(words)})$"), F.array(F.lit(identifier))).otherwise(found)
    return F.when(phrase.startswith("spdx:"), _tagged(F.substring(phrase, 6, 1 << 20))).otherwise(found)


def _tagged(tag: Column) -> Column:
    """The licences of a tag such as "MIT OR (GPL-2.0 WITH Classpath-exception-2.0)", known ones in their usual spelling."""
    usual = F.create_map(*[F.lit(x) for spdx in NAMES for x in (spdx.lower(), spdx)])
    plain = F.regexp_replace(F.regexp_replace(tag, " WITH [^ ()]+", ""), "[()]", " ")
    # After a licence only AND and OR lead to another one.
    listed = F.regexp_extract(plain, "^ *([^ ]+(?: +(?:AND|OR) +[^ ]+)*)", 1)
    names = F.filter(F.split(listed, " +(?:(?:AND|OR) +)?"), lambda n: n.rlike("[A-Za-z]"))
    return F.transform(names, lambda n: F.concat(F.lit("ref:"), F.coalesce(F.element_at(usual, F.lower(n)), n)))


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document that carries a licence notice: doc_id, licenses, sentences.

    ``licenses`` are the distinct licences by SPDX name, sorted; ``sentences`` the
    recognised (position of the sentence, identifier) pairs in text order. Documents without a known
    licence sentence or without text have no row. SPDX tags count with any identifier. Rows that share a doc_id are judged
    one by one. Columns other than doc_id and text are ignored.
    """
    wanted = "(?i)under|permi|distribut|software|licen|cc0"
    mentions = docs.select("doc_id", "text").filter(F.col("text").rlike(wanted))
    # Each step is a column of its own: an expression named twice inside a lambda runs twice.
    sentences = F.filter(
        F.transform(F.split("text", "(?<=[.!?])(?<! v\\.)\\s+"), lambda s, i: F.struct(i.alias("position"), s.alias("text"))),
        lambda s: s["text"].rlike(wanted),
    )
    phrases = F.flatten(F.transform("sentences", lambda s: F.transform(
        F.concat(
            F.regexp_extract_all(_normalised(s["text"]), F.lit(_PHRASE), F.lit(0)),
            F.transform(F.regexp_extract_all(s["text"], F.lit(TAG), F.lit(1)), lambda tag: F.concat(F.lit("spdx:"), tag)),
        ),
        lambda p: F.struct(s["position"].alias("position"), p.alias("phrase")),
    )))
    found = mentions.withColumn("sentences", sentences).withColumn("phrases", phrases).filter(F.size("phrases") > 0).withColumn(
        "sentences",
        F.flatten(F.transform("phrases", lambda p: F.transform(
            _identifiers(p["phrase"]), lambda i: F.struct(p["position"].alias("position"), i.alias("id"))
        ))),
    ).filter(F.size("sentences") > 0).withColumn("ids", F.concat(F.lit(" "), F.array_join("sentences.id", "  "), F.lit(" ")))
    licenses, rest = [], F.col("ids")
    for spdx, rule in TEXT_RULES:
        pattern = "  ".join(rule)
        licenses.append(F.when(F.contains(rest, F.lit(f" {pattern} ")), F.lit(spdx)))
        rest = F.replace(rest, F.lit(f" {pattern} "), F.lit(" "))
    named = F.regexp_extract_all(rest, F.lit(" ref:([^ ]+) "), F.lit(1))
    return found.select(
        "doc_id", F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*licenses)), named))).alias("licenses"), "sentences"
    ).filter(F.size("licenses") > 0)
