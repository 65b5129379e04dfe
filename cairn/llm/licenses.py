"""Licences named or quoted in documents, by sentence rules.

A text is freed of comment marks and cut into sentences, which are normalised and looked up among known
licence sentences. The identifiers found, in text order, are then matched with
licence rules: each rule is a run of identifiers, and longer rules are tried
first and use up what they match. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

#: Known licence sentences by identifier; several wordings may share one.
SENTENCES = {
    "apache-named": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0", "Apache License, Version 2.0"],
    "apache-header": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'],
    "apache-copy": [f"You may obtain a copy of the License at {at}://www.apache.org/licenses/LICENSE-2.0" for at in ("http", "https")],
    "apache-as-is": [
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'
    ],
    "apache-limits": ["See the License for the specific language governing permissions and limitations under the License"],
    "mit-named": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License", "MIT License", "The MIT License (MIT)"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "gpl-3-named": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License v3.0", "Licensed under the GPLv3"],
    "gpl-2-named": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License v2.0", "Licensed under the GPLv2"],
    "gpl-3-grant": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "gpl-2-grant": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"
    ],
    "lgpl-named": ["Licensed under the GNU Lesser General Public License", "Licensed under the GNU Lesser General Public License, version 3"],
    "mpl-named": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"],
    "bsd-terms": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
    ],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "lgpl-3-grant": [
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
        for what in ("program", "library")
    ],
    "lgpl-2.1-grant": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"
    ],
    "agpl-3-grant": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "cc0": ["Released under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
}

#: Short names of licences by sentence identifier, as they follow "licensed under".
NAMES = {
    "apache-named": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache 2.0"],
    "mit-named": ["MIT License", "MIT"],
    "gpl-3-named": ["GNU General Public License, version 3", "GNU GPLv3", "GPL v3", "GPL 3.0", "GPL 3.0 License"],
    "gpl-2-named": ["GNU General Public License, version 2", "GNU GPLv2", "GPL v2", "GPL 2.0", "GPL 2.0 License"],
    "lgpl-named": ["LGPL", "LGPLv3", "LGPL v3", "LGPL 3.0"],
    "agpl-3-named": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPLv3", "AGPLv3", "AGPL 3.0"],
    "mpl-named": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "bsd-3-named": ["BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause", "New BSD License"],
    "bsd-2-named": ["BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause", "Simplified BSD License"],
    "isc-named": ["ISC License", "ISC"],
}
#: Identifiers of licences in SPDX lines by sentence identifier.
SPDX = {
    "apache-named": ["Apache-2.0"],
    "mit-named": ["MIT"],
    "gpl-3-named": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-3.0+"],
    "gpl-2-named": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-2.0+"],
    "lgpl-3-grant": ["LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "lgpl-2.1-grant": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"],
    "agpl-3-named": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "mpl-named": ["MPL-2.0"],
    "bsd-3-named": ["BSD-3-Clause"],
    "bsd-2-named": ["BSD-2-Clause"],
    "isc-named": ["ISC"],
    "unlicense": ["Unlicense"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "cc0": ["CC0-1.0"],
}

#: Licence rules, longest first: the sentences of a licence in their order.
RULES = [
    ("Apache-2.0", ["apache-header", "apache-copy", "apache-as-is", "apache-limits"]),
    ("BSD-3-Clause", ["bsd-terms", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-terms", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-named", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-named"]),
    ("MIT", ["mit-named"]),
    ("GPL-3.0", ["gpl-3-grant"]),
    ("GPL-3.0", ["gpl-3-named"]),
    ("GPL-2.0", ["gpl-2-grant"]),
    ("GPL-2.0", ["gpl-2-named"]),
    ("LGPL-3.0", ["lgpl-3-grant"]),
    ("LGPL-2.1", ["lgpl-2.1-grant"]),
    ("LGPL", ["lgpl-named"]),
    ("AGPL-3.0", ["agpl-3-grant"]),
    ("AGPL-3.0", ["agpl-3-named"]),
    ("BSD-3-Clause", ["bsd-3-named"]),
    ("BSD-2-Clause", ["bsd-2-named"]),
    ("MPL-2.0", ["mpl-named"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-named"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc0"]),
]


def normalized(sentence: Column) -> Column:
    """A sentence in lower case, as words of letters and digits with one space between."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


#: How a notice leads up to a licence's name, in normalised words, and how it points to the full text after it.
_LEAD = (
    r"^(?:(?:this|the|our|all) (?:\w+ ){1,4}?(?:is|are) )?(?:licen[sc]ed|released|distributed|published|(?:made )?available) "
    r"under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
)
_POINTER = r" (?:please )?see (?:the )?(?:\w+ )?(?:license|licence|copying)\b.*$"


def canonical(words: Column) -> Column:
    """A normalised sentence with the usual ways to say "licensed under" made one, and without a pointer to the licence's file."""
    return F.regexp_replace(F.regexp_replace(words, _LEAD, "licensed under "), _POINTER, "")


#: Indentation and comment marks at the start of a line, and the end of a comment.
_MARGIN = r"(?m)^[ \t]*+(?:(?:[#;%*]++/?|//+!?|/\*+!?|--+>?|<!--|(?:dnl|REM)\b)[ \t]*+)?|[ \t]*+(?:\*/|-->)?[ \t\r]*+$"
#: A line's end after these words does not end a sentence.
_OPEN_END = r"(?<!,|\b(?:a|an|the|of|and|or|by|to|in|at|under|with|GNU|Public|Apache|Mozilla))"


#: Lines that are a passage of their own: those that claim a copyright, and SPDX lines.
_OWN_LINE = r"(?m)^((?:Copyright\b(?=[^\n]*(?:\([cC]\)|©|\d{4}))|\([cC]\) ?\d{4}|©|SPDX-License-Identifier:)[^\n]*)$"
#: Between two licences of an SPDX line.
_SPDX_NEXT = r" (?:OR|AND) (?<=SPDX-License-Identifier:[^\n]{1,200})"


def sentences(text: Column) -> Column:
    """Passages of a text without comment marks: they end at an end mark before a space, or at an empty line that no address follows."""
    lines = F.regexp_replace(F.regexp_replace(text, _MARGIN, ""), _OWN_LINE, "\n\n$1\n\n")
    return F.split(F.regexp_replace(lines, _SPDX_NEXT, "\n\nSPDX-License-Identifier: "), r"(?<=[.!?])\s+(?!\d)|\n{2,}(?!https?://)")


def pieces(passage: Column) -> Column:
    """Sentences of a passage that is not one as a whole: they also end at colons and at the ends of lines.

    A line that breaks a sentence (its next line begins in lower case, or it
    ends in a comma or a word that asks for another) does not end it.
    """
    return F.split(passage, rf"(?<=:)\s+(?!\d)|{_OPEN_END}\n+(?![a-z(\"])")


def _known() -> Column:
    pairs = [(text, name) for name, texts in SENTENCES.items() for text in texts]
    pairs += [(f"Licensed under the {text}", name) for name, texts in NAMES.items() for text in texts]
    pairs += [(f"SPDX-License-Identifier: {text}", name) for name, texts in SPDX.items() for text in texts]
    # Different wordings may have become one.
    entries = F.array_distinct(F.array(*[F.struct(canonical(normalized(F.lit(t))), F.lit(n)) for t, n in pairs]))
    return F.map_from_entries(entries)


def _identifier(words: Column) -> Column:
    """Identifier of a normalised sentence, null if it is not known."""
    return F.element_at(_known(), canonical(words))


def scan(docs: DataFrame) -> DataFrame:
    """Licences of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``licenses`` (in rule
    order, each once), ``sentences`` (identifiers in text order) and
    ``n_unknown``, the sentences that speak of a licence but are not known.
    Null and empty texts have none. Other columns are ignored.
    """
    # Only sentences with a word of this kind can be known or count as unknown.
    legal = r"\b(licen[sc]ed?|licen[sc]es?|copyright|permission|permitted|redistributions?|released|waived|free software|endorse|[al]?gpl(?:v\d)?)\b"

    def split_unless_known(passage: Column) -> Column:
        whole = normalized(passage)
        return F.when(_identifier(whole).isNotNull(), F.array(whole)).otherwise(F.transform(pieces(passage), normalized))

    passages = F.filter(sentences(F.coalesce("text", F.lit(""))), lambda s: normalized(s).rlike(legal))
    parts = docs.select("doc_id", F.flatten(F.transform(passages, split_unless_known)).alias("parts"))
    parts = parts.select("doc_id", F.filter("parts", lambda s: s.rlike(legal)).alias("parts"))
    named = parts.select(
        "doc_id", F.filter(F.transform("parts", _identifier), lambda i: i.isNotNull()).alias("sentences"),
        F.size("parts").alias("n"),
    )
    rules = F.array(*[F.struct(F.lit(f" {'  '.join(ids)} ").alias("run"), F.lit(name).alias("license")) for name, ids in RULES])
    start = F.struct(
        F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found")
    )

    def apply(state: Column, rule: Column) -> Column:
        used = F.struct(F.replace(state["left"], rule["run"], F.lit(" | ")).alias("left"), F.array_append(state["found"], rule["license"]).alias("found"))
        return F.when(F.contains(state["left"], rule["run"]), used).otherwise(state)

    found = F.when(F.size("sentences") > 0, F.aggregate(rules, start, apply, lambda s: F.array_distinct(s["found"])))
    return named.select(
        "doc_id", F.coalesce(found, F.array().cast("array<string>")).alias("licenses"), "sentences",
        (F.col("n") - F.size("sentences")).cast("bigint").alias("n_unknown"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan(read_table(spark, tables_dir, "documents"))
