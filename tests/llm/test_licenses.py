"""License scan against a plain search for word runs."""

import re

import pytest

from framelake.llm import licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def check(docs):
    want = {r.doc_id: plain(r.text) for r in docs.collect()}
    rows = licenses.scan(docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == want
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert (r.score > 0) == bool(r.labels) and r.score <= 1 and (r.score == 1 or not r.n_base)
    return {r.doc_id: r for r in rows}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, small_dir, name):
    check(spark.read.parquet(f"{small_dir[: -len('sf0.01')]}{name}/documents.parquet"))


def test_odd_texts(spark):
    texts = [
        None, "", "...", "CC BY-NC", "cc by cc by nc by nc", "under the MIT License under the mit license",
        "under the mİt license", "worK under the mit licenſe", "Apache License,\n\nVersion 2.0", "xunder the mit license",
        "x " * 30000 + "cc-by-nc 4.0", "ünder the mit license under", "cc by nc " * 500, "This uses the GNU General Public License, version 3.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of that program", "permission is granted free of charge",
    ]
    docs = spark.createDataFrame([(i, t, [t or ""]) for i, t in enumerate(texts)], "doc_id long, text string, words array<string>")
    got = check(docs)
    assert got[13].labels == "gpl-3" and got[14].labels == "mit" and 0.5 < got[14].score < 1 and not got[15].labels
    assert licenses.scan(docs.limit(0)).count() == 0


def test_gpl_file_headers(spark):
    header = "under the terms of the GNU General Public License as published by the\n * Free Software Foundation%s of the License"
    ends = ["; either version 2", ", either version 3", "; version 2", ", version 3", ", either version 1"]
    docs = spark.createDataFrame([(i, header % end + ", or (at your option)") for i, end in enumerate(ends)], "doc_id long, text string")
    assert [r.labels for r in licenses.scan(docs).orderBy("doc_id").collect()] == ["gpl-2", "gpl-3", "gpl-2", "gpl-3", ""]
