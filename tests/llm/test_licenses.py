"""Licences from notices and from the nearest licensed directory."""

import textwrap

import pytest

from txnrisk.llm.licenses import scan_licenses


def test_notices_and_inheritance(spark):
    apache = "code\n# Licensed under the Apache License, Version 2.0\ncode"
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/y.py", None), ("a/b/z.py", apache), ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
             ("a/b/c/d/e.py", ""), ("top.py", "x"), ("f/g.py", "our licence is secret, ask the owner of this building"), ("a/x.py", "code"), (None, apache)]
    got = {r.path: (r.license, r.found_in) for r in scan_licenses(spark.createDataFrame([(*f, 1) for f in files], "path string, text string, score int")).collect()}
    assert got == {"a/LICENSE": ("MIT", "file"), "a/x.py": ("MIT", "a"), "a/b/y.py": ("MIT", "a"), "a/b/z.py": ("Apache-2.0", "file"), "a/b/c/COPYING": ("GPL", "file"),
                   "a/b/c/d/e.py": ("GPL", "a/b/c"), "top.py": (None, None), "f/g.py": (None, None)}
    root = spark.createDataFrame([("LICENSE.txt", "Released under the MIT License"), ("a/b.py", "")], "path string, text string")
    assert {r.path: r.found_in for r in scan_licenses(root).collect()} == {"LICENSE.txt": "file", "a/b.py": ""}
    assert scan_licenses(root.limit(0)).count() == 0


GNU = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as published by the Free "
       "Software Foundation; either version {1} of the License, or (at your option) any later version.\n\nThis library is distributed in the hope that it will be "
       "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General "
       "Public License for more details.")
MPL = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can "
       "obtain one at https://mozilla.org/MPL/2.0/.")


@pytest.mark.parametrize("width", [40, 64, 72, 500])
def test_wrapped_notices(spark, width):
    notices = {"LGPL": GNU.format("Lesser", "2.1"), "AGPL": GNU.format("Affero", "3"), "GPL": GNU.format("", "2"), "MPL-2.0": MPL}
    files = [("LICENSE", "Released under the MIT License")]
    for name, notice in notices.items():
        lines = [line for part in notice.split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
        files.append((name, "/* Reads the settings of the tool.\n" + "\n".join(" * " + line for line in lines) + "\n */\nint main(void);"))
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"LICENSE": "MIT"} | {name: name for name in notices}


def test_identifiers(spark):
    ids = {"MIT": "MIT", "GPL-2.0-or-later": "GPL", "BSD-3-Clause": "BSD", "LGPL-2.1+ */": "LGPL", "ISC": "ISC", "(MIT OR Apache-2.0)": "(MIT OR Apache-2.0)", "CC-BY-SA-4.0 -->": "CC-BY-SA"}
    files = [("LICENSE", "under the terms of the GNU Affero General Public License"), *((str(i), f"// SPDX-License-Identifier: {x}\ncode") for i, x in enumerate(ids))]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [got[str(i)] for i in range(len(ids))] == list(ids.values())


def test_common_words_name_no_licence(spark):
    texts = ["You may use this under the terms of the License.", "Released under the Foo License", "Copyright (C) 2007 Foo Software, Inc. All rights reserved."]
    assert {r.license for r in scan_licenses(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")).collect()} == {None}
