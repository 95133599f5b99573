"""Temperature mixing: exponents against direct evaluation, budgets and passes of the mixture."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from framelake.llm import mixing


def entropy_at(sizes, x):
    parts = [(n / sum(sizes)) ** x for n in sizes]
    weights = [p / sum(parts) for p in parts]
    return -sum(w * math.log(w) for w in weights) / math.log(len(sizes)), weights


def made(spark, sizes, seed=1):
    rng, rows = random.Random(seed), []
    for source, n in enumerate(sizes):
        while n > 0:
            size = min(n, rng.randint(1, 40))
            rows.append((len(rows), f"s{source}" if source else None, size, "x"))
            n -= size
    return spark.createDataFrame(rows, "doc_id long, source string, size long, weight string").repartition(5)


@pytest.mark.parametrize("sizes", [[6000, 500, 500, 300], [1000, 1000], [900]])
def test_mixture(spark, sizes):
    docs = made(spark, sizes)
    got = mixing.mix(docs.drop("weight"), F.col("size"), entropy=0.9, most_passes=50, block_tokens=700).collect()
    shares = {None if i == 0 else f"s{i}": n for i, n in enumerate(sizes)}
    assert {r.doc_id for r in got} == {r.doc_id for r in docs.collect()}
    assert all(n == 1 for n in Counter((r.doc_id, r["pass"]) for r in got).values())
    total = sum(r["size"] for r in got)
    if len(sizes) > 1:
        weights = {r.source: r.weight for r in got}
        real = -sum(w * math.log(w) for w in weights.values()) / math.log(len(sizes))
        natural = entropy_at(sizes, 1)[0]
        assert real == pytest.approx(max(0.9, natural), abs=1e-3)
        for half in (0, 1):  # each stretch of the mixture holds the sources at their weights
            part = [r for r in got if (r.position >= 0.5) == bool(half)]
            for source in shares:
                own = sum(r["size"] for r in part if r.source == source)
                assert own == pytest.approx(weights[source] * total / 2, abs=80)


def test_passes_are_limited_and_budgets_met(spark):
    sizes = [9000, 100, 800]
    few = mixing.mix(made(spark, sizes).drop("weight"), F.col("size"), entropy=1.0, most_passes=3, block_tokens=500).collect()
    assert max(r["pass"] for r in few) == 2
    small = mixing.mix(made(spark, sizes).drop("weight"), F.col("size"), entropy=0.5, budget=2000, block_tokens=500).collect()
    assert sum(r["size"] for r in small) == pytest.approx(2000, abs=120)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None), (1, None, None), (None, "a b", "s"), (2, "", "s"), (2, "c", "t")], "doc_id long, text string, source string"
    )
    got = mixing.mix(docs)
    assert got.columns == ["doc_id", "text", "source", "pass", "position", "weight"]
    assert sorted(Counter(r.doc_id for r in got.where("pass = 0").collect()).values()) == [1, 2, 2]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_sources_without_spaces_have_their_share(spark):
    texts = {"spaces": "some plain words " * 30, "lines": "some\nplain\twords\n" * 30, "none": "人人生而自由在尊严和权利上一律平等" * 10}
    docs = spark.createDataFrame([(i, texts[s], s) for i, s in enumerate([*texts] * 20)], "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    assert len(got) == 60
    assert all(r.weight == pytest.approx(1 / 3, abs=0.01) for r in got)


def test_added_columns_keep_out_of_the_way(spark):
    docs = spark.createDataFrame([(1, "a", "s", 7, 8, "w", 9)], "doc_id long, text string, source string, pass int, Position int, weight string, weight_ int")
    got = mixing.mix(docs)
    assert got.columns == [*docs.columns, "pass_", "position_", "weight__"]
    assert got.select(docs.columns).collect() == docs.collect()
