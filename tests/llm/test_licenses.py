"""Licence notices in texts that hold several of them or much else.  The texts are made up for the tests."""

from __future__ import annotations

import pytest

from orderflow.llm.licenses import license_notices


def test_every_notice_of_a_text_is_found(spark):
    apache, gpl = (f"Licensed under the {x}." for x in ("Apache License, Version 2.0", "GNU General Public License, version 3"))
    other = "The public is in general free to obtain 3 or 4 copies; redistribution in binary forms, released by nc and sa. "
    rows = [(1, f"{apache} {gpl}"), (2, other * 300 + apache + other * 300),
            (3, f"{apache} {gpl} Released under the MIT license. Licensed under CC-BY-SA 4.0"),
            *((i, "version 2 0 of the license, under which apache is licensed") for i in range(4, 40))]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).where("doc_id < 4")
    got = {r.doc_id: (r.labels, r.score) for r in found.collect()}
    assert {i: labels for i, (labels, _) in got.items()} == {
        1: "apache,apache-2.0,gpl,gpl-3.0", 2: "apache,apache-2.0",
        3: "apache,apache-2.0,cc-by,cc-by-sa-4.0,gpl,gpl-3.0,mit"}
    assert all(score == pytest.approx(1) for _, score in got.values())


NOTICES = {
    "gpl,gpl-3.0": "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                   "version 3 of the License, or (at your option) any later version.",
    "lgpl-3.0": "under the terms of the GNU Lesser General Public License as published by\n * the Free Software Foundation, either\n"
                " * version 3 of the License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mit": "// SPDX-License-Identifier: MIT",
    "apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
    "gpl-2.0": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
    "": "The identifier of this license: SPDX says MIT. Version 3 of the general terms, either published or not, is free.",
}


def test_standard_notices_are_found(spark):
    rows = [(labels, f"int a = 1; {text} int b = 2;") for labels, text in NOTICES.items()] + [("", "plain words")] * 20
    got = license_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == len(rows)
    assert [(r.labels, r.score) for r in got if r.labels != r.doc_id] == []
    assert all(r.score == pytest.approx(1 if r.labels else 0) for r in got)
