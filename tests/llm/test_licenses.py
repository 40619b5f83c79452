from reelforge.llm import licenses
from tests.llm.odd_rows import PLAIN, no_documents, odd_documents


def test_statements_and_texts_are_found(spark):
    mit = next(t for name, t in licenses.TEMPLATES if name == "MIT" and t.startswith("Permission"))
    rows = [
        (1, f"{PLAIN}\n{mit.replace('deal in', 'trade in')}\n{PLAIN}"), (2, f"{PLAIN} Released under the MIT License. {PLAIN}"),
        (3, "licensed   under the apache license -- version 2.0"), (4, f"{PLAIN} the license is under review"), (5, mit[:200]),
    ]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT"), (2, "MIT"), (3, "Apache-2.0")}


def test_every_template_finds_itself_anywhere(spark):
    rows = [(i * 10 + pad, " ".join([f"w{k}" for k in range(pad)] + [text] + ["end"] * pad)) for i, (_, text) in enumerate(licenses.TEMPLATES) for pad in (0, 3, 7)]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(i, licenses.TEMPLATES[i // 10][0]) for i, _ in rows} <= found


def test_licenses_that_differ_in_a_word_or_clause_are_told_apart(spark):
    grant = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
             "Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = {name: text for name, text in licenses.TEMPLATES if name.startswith("BSD")}
    cases = [
        ("licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
        ("licensed under the GNU General Public License, version 3", {"GPL-3.0"}),
        ("licensed under the GNU General Public License, version 9", set()),
        (grant.format("program", "General Public License", "2"), {"GPL-2.0"}),
        (grant.format("program", "General Public License", "3"), {"GPL-3.0"}),
        (grant.format("program", "Affero General Public License", "3"), {"AGPL-3.0"}),
        (grant.format("library", "Lesser General Public License", "2.1"), {"LGPL-2.1"}),
        (grant.format("program", "Lesser General Public License", "3"), {"LGPL-3.0"}),
        (grant.format("program", "General Public License", "2") + " " + grant.format("program", "General Public License", "3"), {"GPL-2.0", "GPL-3.0"}),
        (bsd["BSD-2-Clause"], {"BSD-2-Clause"}),
        (bsd["BSD-3-Clause"].replace("the copyright holder", "Example Works"), {"BSD-3-Clause"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
        ("Licensed under CC0 1.0 Released under the MIT License", {"CC0-1.0", "MIT"}),
    ]
    pads = (0, 5, 60, 100)  # so that windows cut the texts at different places
    rows = [(1000 * i + pad, " ".join([f"w{k}" for k in range(pad)] + [text, PLAIN])) for i, (text, _) in enumerate(cases) for pad in pads]
    found = {i: set() for i, _ in rows}
    for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].add(r["license"])
    assert found == {1000 * i + pad: expected for i, (_, expected) in enumerate(cases) for pad in pads}


def test_odd_documents(spark):
    assert licenses.find_licenses(odd_documents(spark)).collect() == []
    assert licenses.find_licenses(no_documents(spark)).collect() == []
