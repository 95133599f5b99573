"""Repeated passages against a dictionary of all 100-byte strings."""

import hashlib
import random

import pytest

from framelake.llm import repeats


def plain(texts):
    """texts: doc_id -> text; what must be left of each, by looking up every 100-byte string in order."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            piece = hashlib.blake2b(data[i : i + 100], digest_size=16).digest()
            if piece in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


def check(docs):
    want = plain({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: tuple(r)[1:5] for r in repeats.without_repeats(docs).collect()} == want
    return want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables(spark, small_dir, name):
    want = check(spark.read.parquet(f"{small_dir[: -len('sf0.01')]}{name}/documents.parquet"))
    assert any(removed for _, removed, *_ in want.values())


def test_made_texts(spark, monkeypatch):
    rng = random.Random(11)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    parts = [text(n) for n in (99, 100, 101, 130, 250, 700)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "ab" * 900, "a" * 5000, "abc " * 40, parts[0], parts[0]]
    for _ in range(150):
        made = text(rng.randint(0, 60)).join(rng.choices(parts, k=rng.randint(1, 4)))
        at = rng.randrange(len(made))
        texts.append(made[:at] + rng.choice(["", "X", "XYZ"]) + made[at + 1 :])
    ids = rng.sample(range(-500, 10**10), len(texts))
    docs = spark.createDataFrame([(i, t, b"k") for i, t in zip(ids, texts)], "doc_id long, text string, key binary")
    check(docs.repartition(6))


def test_long_text_in_slices(spark):
    rng = random.Random(12)
    passage, body = ("".join(rng.choices("abcdefgh ", k=n)) for n in (3000, repeats.SLICE))
    docs = spark.createDataFrame([(1, passage + body + passage), (2, body[-500:])], "doc_id long, text string")
    check(docs)


def test_missing_and_repeated_ids(spark):
    a, b = "x1 " * 10 + "first passage " * 10, "second " * 3 + "".join(map(str, range(90)))
    docs = spark.createDataFrame([(None, b), (5, b), (5, b), (7, None)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in repeats.without_repeats(docs).collect()}
    assert got == {None: len(b), 5: 0, 7: 0}
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_read_by_one_task(spark):
    rng = random.Random(13)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared, twice = text(130), text(400)
    rows = [(1, twice), (1, twice), (2, shared + text(900)), (3, text(50) + shared), (3, text(2000) + shared[1:] + text(30))]
    rows += [(None, text(rng.randint(100, 900)) + shared[:120] + text(9)) for _ in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    order = [(2**63 - 1 if r.doc_id is None else r.doc_id, r.body) for r in docs.selectExpr("doc_id", "xxhash64(cast(text as binary)) body").collect()]
    want = plain({at: t for at, (_, t) in zip(order, rows)})
    got = [tuple(r)[1:5] for r in repeats.without_repeats(docs).collect()]
    assert sorted(got) == sorted(want[at] for at in order)
    assert sum(removed == 0 for _, removed, *_ in got) == 3
