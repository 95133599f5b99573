"""Bottom-k sketches against exact shingle sets, and the edited texts against a plain loop."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from framelake.llm import sketches as sk
from framelake.llm.shingles import shingle_hashes


def made(rng, n):
    return " ".join(rng.choices([f"w{i}" for i in range(400)], k=n))


def test_estimates_are_near_exact_values():
    rng = random.Random(2)
    errors, contained, counts = [], [], []
    for _ in range(150):
        a = made(rng, rng.randint(50, 3000))
        b = a[: int(len(a) * rng.random())] + " " + made(rng, rng.randint(0, 2000))
        x, y = (set(shingle_hashes(t.encode(), 5).tolist()) for t in (a, b))
        p, q = sk.sketch(a.encode()), sk.sketch(b.encode())
        errors.append(sk.resemblance(p, q) - len(x & y) / len(x | y))
        contained.append(sk.containment(p, q) - len(x & y) / len(x))
        counts.append(sk.distinct_shingles(p) / len(x) - 1)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05
    assert np.std(contained) < 0.1 and np.std(counts) < 0.12


def test_sketches_merge(spark):
    rng = random.Random(4)
    parts = [(i % 3, sk.encode(sk.sketch(made(rng, 300).encode()))) for i in range(30)] + [(1, None), (None, "")]
    rows = spark.createDataFrame(parts, "key int, fingerprint string").repartition(7)
    got = {r.key: r.fingerprint for r in sk.merged_sketches(rows, "key").collect()}
    for key in (0, 1, 2):
        every = np.unique(np.concatenate([sk.decode(f) for k, f in parts if k == key and f]))[: sk.SIZE]
        assert got[key] == sk.encode(every)
    assert got[None] == ""


def test_edited_texts(spark):
    rng = random.Random(6)
    texts = [None, "", "ab", "Ünï 🙂 cödé", "x " * 4000, *(made(rng, rng.randint(1, 80)) for _ in range(60))]
    ids = rng.sample(range(-(10**9), 10**12), len(texts))
    docs = spark.createDataFrame([(i, t, "b") for i, t in zip(ids, texts)], "doc_id long, text string, block string")
    got = {r.doc_id: r for r in sk.edited_likeness(docs.repartition(3)).collect()}
    order = sorted(zip(ids, texts), reverse=True)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + after[:n]
        row = got.pop(i)
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == sk.encode(sk.sketch(text.encode()))
        assert row.edited_fingerprint == sk.encode(sk.sketch(edited.encode()))
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1 or text != edited)
    assert not got


def test_repeated_missing_and_single_rows(spark):
    schema = "doc_id long, text string"
    rows = [(5, "a b c"), (5, "a b c"), (None, "d e f"), (None, None), (4, "g")]
    got = sk.edited_likeness(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 5), (4, 1), (5, 5), (5, 5)]
    (one,) = sk.edited_likeness(spark.createDataFrame([(1, "abc abc")], schema)).collect()
    assert one.near_next == 1 and one.edited_sha256 == hashlib.sha256(b"abc aab").hexdigest()
    assert sk.edited_likeness(spark.createDataFrame([], schema)).count() == 0


def test_many_keys_in_one_partition_merge_once(spark):
    """More keys than a task holds at a time, each in several rows far apart."""
    sketch = lambda word: sk.encode(sk.sketch(word.encode(), shingle=1))
    words = [sketch(w) for w in ("alpha", "beta", "gamma")]
    rows = spark.range(90_000).selectExpr("id % 30000 AS key", f"array('{words[0]}', '{words[1]}', '{words[2]}')[cast(id / 30000 as int)] AS fingerprint")
    got = sk.merged_sketches(rows.coalesce(1), "key").collect()
    whole = sk.encode(sk.sketch(b"alpha beta gamma", shingle=1))
    assert len(got) == 30_000 == len({r.key for r in got}) and {r.fingerprint for r in got} == {whole}


def test_an_outlying_doc_id_leaves_blocks_even(spark):
    ids = spark.range(20_000).selectExpr("if(id = 0, 1L << 60, id) AS doc_id")
    sizes = sk._blocks(ids, F.col("doc_id")).where("not next").groupBy("block").count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] < 1000 and sizes[1] == 20_000
