"""Licence notices in short texts."""

import pytest

from kelp.llm.licences import NOTICES, Templates, find_notices

SCANNER = Templates(NOTICES, 0.8)


@pytest.mark.parametrize("licence,text", [(x, t) for x, texts in NOTICES.items() for t in texts])
def test_every_notice_is_found_inside_other_text(licence, text):
    page = f"Some words before İ it.\n{text.upper()}\nAnd others after it."
    (found,) = SCANNER.scan(page)
    assert found[0] == licence and found[1] == 1.0
    assert text.upper().startswith(page[found[2] : found[3]])


def test_neighbours_and_variants():
    text = "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\nreleased!! under!! the!! mit!! license!!"
    assert [n[0] for n in SCANNER.scan(text)] == ["MIT", "CC-BY-NC-4.0", "MIT"]
    assert SCANNER.scan("the license of the driver was under the seat, version 2 or 3") == []


BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution.\n",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.\n",
)


@pytest.mark.parametrize("clauses,licence", [(1, "BSD"), (2, "BSD-2-Clause"), (3, "BSD-3-Clause")])
def test_licences_that_begin_alike(clauses, licence):
    text = "".join(BSD[:clauses]) + "THIS SOFTWARE IS PROVIDED AS IS."
    (notice,) = SCANNER.scan(text)
    assert notice[0] == licence and notice[2] == 0


GNU_HEADER = (
    "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
)


@pytest.mark.parametrize(
    "licence,text",
    [
        ("MIT", "Licensed under the MIT License."),
        ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
        ("GPL-2.0", GNU_HEADER.format(";", "General Public License", ";", 2)),
        ("GPL-3.0", GNU_HEADER.format(":", "General Public License", ",", 3)),
        ("AGPL-3.0", GNU_HEADER.format(":", "Affero General Public License", ",", 3)),
        ("LGPL-3.0", GNU_HEADER.format(":", "Lesser General Public License", ",", 3)),
        ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("MIT", "The license of this small tool: it is released under the MIT License, see the file of the license."),
        ("GPL-2.0", "This package is distributed under the GNU General Public License, version 2."),
        ("ISC", "Licensed under the ISC License"),
        ("MIT", "This software is MIT licensed."),
        ("LGPL-2.1", "Released under the GNU LGPL v2.1"),
        (None, "This work is licensed under CC BY 3.0."),
        (None, "SPDX-License-Identifier: Zlib"),
    ],
)
def test_usual_wordings(licence, text):
    assert [n[0] for n in SCANNER.scan(text)] == [licence] * (licence is not None)


def test_table(spark):
    rows = [(1, None, 3), (2, "", 3), (3, "x " * 50_000 + "Licensed under CC BY 4.0.", 3), (3, "license", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, notices int")
    found = find_notices(documents).collect()
    assert [[n.licence for n in r.notices] for r in found] == [[], [], ["CC-BY-4.0"], []]
    assert find_notices(documents.limit(0)).count() == 0
