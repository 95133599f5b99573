"""Language-model scores: the base exactly, the model's probabilities sum to one and beat the base."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from framelake.llm import maxent, text_scores
from pyspark.sql import functions as F


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b""]


def plain(rows, held):
    counts = Counter(t for i, text in rows if not held(i) for t in tokens_of(text))
    size, distinct = sum(counts.values()), len(counts)
    out = []
    for i, text in rows:
        own = tokens_of(text)
        score = sum(math.log10((counts[t] + 1) / (size + distinct + 1)) for t in own)
        out.append((i, held(i), len(own), sum(counts[t] > 0 for t in own), size, score))
    return out


def check(got, want):
    order = lambda r: tuple(str(v) for v in r[:5])
    assert [tuple(r)[:5] for r in sorted(got, key=order)] == [r[:5] for r in sorted(want, key=order)]
    for g, w in zip(sorted(got, key=order), sorted(want, key=order)):
        assert g.base_score == pytest.approx(w[5], rel=1e-9)


def by_checksum(i):
    return i is not None and zlib.crc32(str(i).encode()) % 7 == 2


@pytest.mark.parametrize("vocabulary", [1 << 17, 1100])
def test_documents(spark, small_dir, vocabulary):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = text_scores.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, vocabulary).collect()
    check(got, plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], by_checksum))
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(text_scores, "TEXT_AT_ONCE", 200)
    monkeypatch.setattr(text_scores, "COUNTS_AT_ONCE", 50)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two\x0bÉ é TWO three\x1cfour "), (5, "long" * 50_000), (None, "no id")]
    rows += [(i, "the same words again and again") for i in range(6, 60)] + [(6, "the same words again and again")] * 3
    rows += [(70 + i, f"only{i} here") for i in range(30)]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "doc_id bigint, text string, n int, word string").repartition(3)
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    check(text_scores.score_texts(docs, held, 20).collect(), plain(rows, by_checksum))
    check(text_scores.score_texts(docs, F.lit(True)).collect(), plain(rows, lambda i: True))
    assert text_scores.score_texts(docs.where("false"), held).collect() == []


def small_model():
    rng = np.random.default_rng(4)
    contexts = rng.integers(0, 60, 4000) * maxent.SYMBOLS + rng.integers(0, 60, 4000)
    symbols = np.where(rng.random(4000) < 0.7, contexts % 50 * 7, rng.choice([3, 900, maxent.OTHER], 4000))
    counts = np.bincount(symbols, minlength=maxent.WORDS + 1)
    return maxent.Model.of_counts(counts[: maxent.WORDS], counts[maxent.OTHER]), contexts, symbols


def test_training_raises_the_probability():
    model, contexts, symbols = small_model()
    last = model.log_probabilities(contexts, symbols).mean()
    for feature in range(maxent.FEATURES):
        seen, expected = model.seen_and_expected(feature, contexts, symbols, np.ones(len(symbols)))
        assert seen.sum() == pytest.approx(expected.sum(), rel=1e-4)
        model.weights[feature] += maxent.step(seen, expected)
        now = model.log_probabilities(contexts, symbols).mean()
        assert now > last
        last = now


def test_probabilities_sum_to_one():
    model, contexts, symbols = small_model()
    model.weights[:] = np.random.default_rng(1).normal(0, 1, model.weights.shape)
    everything = np.arange(maxent.WORDS + 1)
    for context in contexts[:5]:
        logs = model.log_probabilities(np.full(len(everything), context), everything)
        assert np.exp(logs.astype(float)).sum() == pytest.approx(1.0, abs=1e-4)


def test_step_follows_the_gradient():
    """The counted gradient equals the change of the text's probability as one weight moves."""
    model, contexts, symbols = small_model()
    n = np.random.default_rng(2).integers(1, 9, len(symbols)).astype(float)
    model.weights = model.weights.astype(np.float64)
    seen, expected = model.seen_and_expected(0, contexts, symbols, n)
    total = lambda: (model.log_probabilities(contexts, symbols).astype(float) * n).sum()
    for weight in np.argsort(-np.abs(seen - expected))[:3]:
        model.weights[0, weight] += 0.01
        up = total()
        model.weights[0, weight] -= 0.02
        down = total()
        model.weights[0, weight] += 0.01
        assert (up - down) / 0.02 == pytest.approx(seen[weight] - expected[weight], rel=0.05)
