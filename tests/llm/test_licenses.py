"""Licence mentions against a plain search."""

from __future__ import annotations

import re

from tablescope.llm.licenses import BASE, FURTHER, scan_licences

GIVEN = [
    None, "", "...", "MIT License", "mit  -- LICENSE mit license", "the mit licensed", "é mit license\n", "Released under the MIT License.",
    "GNU GENERAL public,license apache/license", "Licensed under the Apache License, Version 2.0.", "gnu general public", "license", "Licensed under CC BY-NC 4.0. cc_by",
    "mit mit mit license license", "apache K license", "émit license", "word " * 20_000 + "cc by " * 300, "All rights reserved.", "GNU Lesser General Public License",
    "permission is hereby granted, free of charge, to any person obtaining a copy", "mit license" * 3, "acción success accede",
]


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = lambda phrase: [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    base = [(i, x.label) for x in BASE for i in at(x.words)]
    every = {label for _, label in base} | {x.label for x in FURTHER if at(x.words)}
    places = [i for i, _ in base]
    return len(words), len(base), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in base})), ",".join(sorted(every))


def test_mentions_equal_a_plain_search(texts):
    rows = {r.doc_id: r for r in scan_licences(texts(GIVEN)).collect()}
    assert len(rows) == len(GIVEN)
    for i, text in enumerate(GIVEN):
        assert tuple(rows[i])[1:7] == expected(text), text
        assert 0 <= rows[i].score <= 1 and (rows[i].score > 0) == bool(rows[i].labels)
    assert rows[9].score == rows[7].score == 1.0 and rows[3].score < 1


def test_runs_without_python_and_on_an_empty_table(spark, texts, capsys):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    scan_licences(texts(GIVEN)).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange hash", capsys.readouterr().out)
