from cairn.llm import licenses as lic


def test_rules_are_matched_in_order(spark):
    s = {k: v[0] for k, v in lic.SENTENCES.items()}
    bsd = [s["bsd-terms"], "1. " + s["bsd-source"] + ".", "2. " + s["bsd-binary"] + "."]
    texts = {
        1: "Some words.\nLicensed under the Apache License, Version 2.0.",
        2: "Released under the MIT License. More text. Licensed under CC BY-NC 4.0.",
        3: f"MIT License\n\nCopyright (c) 1999 Nobody\n\n{s['mit-grant']}\n\n{s['mit-notice']}.",
        4: " ".join([bsd[0], s["bsd-source"] + ".", s["bsd-binary"] + ".", s["bsd-names"] + "."]),
        5: " ".join([bsd[0], s["bsd-source"] + ".", s["bsd-binary"] + "."]),
        6: " ".join([s["bsd-binary"] + ".", s["bsd-source"] + ".", bsd[0]]),
        7: None, 8: "", 9: "No word of it. " * 20_000,
        10: "This is licensed under terms that nobody knows.",
        11: "THIS WORK IS LICENSED   under the GNU General\npublic license, Version 3!",
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(1, texts[1], None), (None, texts[1], None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, sentences string")
    got = lic.scan(df).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r.licenses for r in got}
    assert found == {
        1: ["Apache-2.0"], 2: ["MIT", "CC-BY-NC-4.0"], 3: ["MIT"], 4: ["BSD-3-Clause"], 5: ["BSD-2-Clause"], 6: [], 7: [], 8: [], 9: [],
        10: [], 11: ["GPL-3.0"], None: ["Apache-2.0"],
    }
    assert {r.doc_id: r.n_unknown for r in got}[10] == 1
    assert lic.scan(df.limit(0)).count() == 0


APACHE = """Copyright 2001 Nobody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def test_headers_are_found_as_they_stand_in_source_files(spark):
    marks = {"plain": ("", "", ""), "hash": ("", "# ", ""), "star": ("/*\n", " * ", "\n */"), "slash": ("", "// ", ""), "indented": ("", "    ", ""), "dash": ("", "-- ", "")}
    rows = [
        (f"{name} {mark}", begin + "\n".join((line_mark + line).rstrip() for line in text.split("\n")) + end + "\nimport os\n")
        for name, text in (("Apache-2.0", APACHE), ("GPL-3.0", GPL), ("GPL-3.0", GPL.replace("GNU General", "GNU\nGeneral")), ("MPL-2.0", MPL))
        for mark, (begin, line_mark, end) in marks.items()
    ]
    got = lic.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licenses) for r in got if r.licenses != [r.doc_id.split()[0]]] == []
    assert all(len(r.sentences) == 4 for r in got if r.doc_id.startswith("Apache"))
    one = spark.createDataFrame([(1, "Note: released under the MIT License\nMore")], "doc_id long, text string")
    assert lic.scan(one).first().licenses == ["MIT"]


def test_usual_notices_are_found(spark):
    notices = {
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "// SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)\nint x;": ["GPL-2.0", "BSD-3-Clause"],
        "/* SPDX-License-Identifier: Apache-2.0 */": ["Apache-2.0"],
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": ["MIT"],
        "This software is released under the terms of the Apache License 2.0.": ["Apache-2.0"],
        "Distributed under the BSD 3-Clause License. See LICENSE for more information.": ["BSD-3-Clause"],
        "The source code is available under the GPL v3.": ["GPL-3.0"],
        "Copyright (C) 2001 Nobody\n" + GPL: ["GPL-3.0"],
        "# Copyright 2001 Nobody\n# " + GPL.replace("GNU General", "GNU Affero General").replace("\n", "\n# "): ["AGPL-3.0"],
        LGPL: ["LGPL-2.1"],
        "The old road is available under the bridge.": [],
        "This book is licensed under terms that nobody knows.": [],
        "The driver is licensed, see the license office.": [],
    }
    df = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in lic.scan(df).collect()}
    assert {text: sorted(found[i]) for i, text in enumerate(notices)} == {text: sorted(names) for text, names in notices.items()}
