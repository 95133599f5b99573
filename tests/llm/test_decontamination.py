"""Decontamination against a comparison of every window with every item."""

import math
import random
import re

from framelake.llm import decontamination as dc


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def runs(w):
    return [tuple(w[i : i + 5]) for i in range(len(w) - 4)]


def plain(docs, items, least=0.8):
    """Every item-sized window of every document against every item, by weighted shared shingles."""
    sets = {i: set(runs(words(t))) for i, t in items.items() if len(words(t)) >= 5}
    weight = lambda s: math.log((len(sets) + 1) / max(1, sum(s in x for x in sets.values())))
    found = {}
    for d, text in docs.items():
        own = runs(words(text))
        for i, item in sets.items():
            n = len(words(items[i])) - 4
            for at in range(max(1, len(own) - n + 1)):
                window = set(own[at : at + n])
                if window & item:
                    both = 2 * sum(map(weight, window & item)) / (sum(map(weight, window)) + sum(map(weight, item)))
                    if both >= least:
                        found.setdefault(d, set()).add(i)
    return found


def test_against_all_windows(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choices([f"w{i}" for i in range(300)], k=n))
    items = {i: text(rng.randint(12, 50)) for i in range(30)} | {40: "one two", 41: None, 42: "Five words are enough here!"}
    docs = {0: None, 1: "", 2: "short", 3: "so five WORDS -- are enough, here", 4: items[0]}
    for d in range(5, 120):
        body, item = text(rng.randint(0, 200)).split(), items[rng.randrange(30)].split()
        for _ in range(rng.choice([0, 0, 1, 3])):
            item[rng.randrange(len(item))] = "changed"
        at = rng.randint(0, len(body))
        docs[d] = " ".join(body[:at] + item[: rng.choice([len(item), len(item), len(item) // 2])] + body[at:])
    rows = spark.createDataFrame([(d, t, 0) for d, t in docs.items()] + [(4, items[0], 1)], "doc_id long, text string, size int")
    tests = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    got = {r.doc_id: set(r.item_ids) for r in dc.contaminated(rows, tests).collect()}
    want = plain(docs, items)
    assert set(got) <= set(want) and all(got[d] <= want[d] for d in got)
    missed = [d for d in want if got.get(d) != want[d]]
    assert len(missed) <= 0.03 * len(want)  # fingerprints further apart than the radius
    kept = dc.keep_clean(rows, tests)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == set(docs) - set(got)


def test_planted_passages(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    held = {d for d, t in docs.items() for i in items.values() if i and i in (t or "")}
    got = {r.doc_id for r in dc.contaminated_documents(spark, small_dir).collect()}
    assert held and held <= got


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert sorted(str(r.doc_id) for r in dc.contaminated(docs, items).collect()) == ["1", "None"]
    assert dc.contaminated(docs, items.limit(0)).count() == 0 and dc.contaminated(docs.limit(0), items).count() == 0
