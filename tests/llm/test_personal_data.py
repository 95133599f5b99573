"""Personal-data spans against plain pattern searches; all addresses and numbers are made up for the test."""

import hashlib
import random
import re

import pytest

from framelake.llm import personal_data as pd

SEARCH = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, hit):
    digits = [int(c) for c in hit if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    spans = [(m.start(), k, m.end()) for k, kind in enumerate(SEARCH) for m in re.finditer(SEARCH[kind], text or "") if holds(kind, m[0])]
    written = [f"{pd.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans)]
    return (*(sum(k == i for _, k, _ in spans) for i in range(4)), hashlib.sha256(",".join(written).encode()).hexdigest()), written


def check(docs):
    want = {r.doc_id: plain(r.text) for r in docs.collect()}
    rows = {r.doc_id: r for r in pd.find(docs).collect()}
    assert {k: tuple(r)[1:6] for k, r in rows.items()} == {k: w[0] for k, w in want.items()}
    assert all(set(w[1]) <= set(rows[k].spans.split(",")) for k, w in want.items())
    return rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, small_dir, name):
    check(spark.read.parquet(f"{small_dir[: -len('sf0.01')]}{name}/documents.parquet"))


def test_odd_texts(spark):
    rng = random.Random(3)
    texts = [
        None, "", "@", "a@b", "a@b.c_d@e.f", "x.y@z.co.uk@q.com", "🙂 é me@host.org, you@host.org", "1.2.3.4.5.6.7.8", "256.1.1.1 001.002.003.0255",
        "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (017) 555-7713 +49 30 1234567 +1", "a" * 8000, "1" * 8000, "a@b" + ".c" * 8000, "1 " * 60000,
        "+" * 50000, "call me: 212-555-0100 or (212) 555-0101", "mail john [at] host [dot] com", *("".join(rng.choices("19.@a +-()", k=60)) for _ in range(400)),
    ]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, found long")
    check(docs.repartition(4))
    assert pd.find(docs.limit(0)).count() == 0


def test_votes_separate_personal_spans():
    counts = {(2, 7): 80, (2, 3): 60, (2, 5): 50, (2, 6): 40, (2, 0): 900, (2, 1): 90, (2, 2): 80, (2, 4): 50}
    soft = pd.reliabilities(counts)
    assert soft[2, 7] > 0.9 and soft[2, 0] < 0.1
    weights = pd.train(counts, soft)
    score = lambda votes: sum(a * b for a, b in zip(weights, pd._features(2, votes)))
    assert score(7) > 0 > score(0)
