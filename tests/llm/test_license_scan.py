"""Licence notices against a plain comparison with every template."""

from __future__ import annotations

import re

from floorgraph.llm.license_scan import license_notices
from floorgraph.llm.license_templates import TEMPLATES


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], strict=False))


def expected(text, least=0.8):
    out = {}
    for passage in [*text.split("\n"), *(p for p in re.split(r"\n[ \t\r]*\n", text) if "\n" in p)]:
        own, best = pairs(passage), []
        for name, samples in TEMPLATES.items():
            for sample in map(pairs, samples):
                if own and (dice := 2 * len(own & sample) / (len(own) + len(sample))) >= least:
                    best.append((-dice, name))
        if best:
            dice, name = min(best)
            out[name] = min(out.get(name, (0.0, "")), (dice, passage))
    return {name: (passage, -dice) for name, (dice, passage) in out.items()}


def test_notices_against_every_template(spark):
    mit = TEMPLATES["MIT"][0]
    texts = [
        "Some prose.\nLicensed under CC BY-NC 4.0.", "LICENSED  under the apache license -- version 2.0", "Released under the MIT License.\n" * 2,
        f"Title\n\n{mit}\n\nmore text", f"# {mit.replace(chr(10), chr(10) + '# ')}", mit.replace("\n", " ").replace("free of charge", "at no cost"),
        "This work is licensed under the GNU General Public License, version 3.", "the license of the driver was under the table", "", "one", "\n\n",
        "licensed under " * 5000, "Licensed under CC BY 4.0.\nLicensed under CC BY-SA 4.0.",
    ]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(50, None, "", 0), (None, texts[0], "", 0), (60, texts[0], "", 0), (60, texts[0], "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, license string, pairs int")
    got = {}
    for r in license_notices(df).collect():
        assert r.license not in got.setdefault(r.doc_id, {})
        got[r.doc_id][r.license] = (r.passage, r.dice)
    want = {i: e for i, t, *_ in rows if t and (e := expected(t))}
    assert got == want and {0, 1, 2, 3, 4, 5, 6, 12} <= set(want)
    assert license_notices(df.limit(0)).collect() == []


def test_notices_inside_longer_passages(spark):
    mit, warranty = TEMPLATES["MIT"][:2]
    header = "\n".join(["/*", " * Copyright (c) 2024 Acme", " *", *(f" * {x}" for x in mit.split("\n")), " *",
                        " * The above copyright notice shall be included in all copies.", " *", *(f" * {x}" for x in warranty.split("\n")), " */"])
    # made-up notices
    line = "(c) 2024 Acme. All rights reserved. Released under the {}. Contact us for details."
    texts = [header, line.format("MIT License"), line.format("GPL version 3"), "Our permission to use the software is no license."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license): (r.passage, r.dice) for r in license_notices(df).collect()}
    assert set(got) == {(0, "MIT"), (1, "MIT"), (2, "GPL-3.0")}
    assert got[0, "MIT"][1] == 1 and got[1, "MIT"] == ("Released under the MIT License.", 1)


def test_no_python_in_the_plan(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = license_notices(df)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
