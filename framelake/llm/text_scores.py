"""Language-model scores of texts: word counts and a hashed maximum-entropy model, learnt from the corpus.

1. Count all words of the training texts.
2. Count every word with the two before it, by the model's symbols. These counts are all that training
   needs, and there is a limit to how many different ones exist, however large the corpus.
3. Train: tasks sum the gradient over their share of the counts, other tasks add the sums up and take a
   step, and the next round starts from the new weights.
4. Score all texts in batches.

The ``VOCABULARY`` most frequent words travel to every task with their counts. The counts of the others
are joined; each of them makes up less than one in ``VOCABULARY`` of the training tokens, so that no key
of the join is hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm.maxent import FEATURES, OTHER, START, SYMBOLS, WEIGHTS, WORDS, Model, step
from framelake.session import materialize
from framelake.sources.tables import table

VOCABULARY = 1 << 17
LONGEST = 256  # bytes of a word in the vocabulary
PASSES = 2
TEXT_AT_ONCE = 1 << 23
COUNTS_AT_ONCE = 1 << 22
PIECES = 64
END = ""  # the token after the last word


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, cut at ASCII white space, A to Z lower-cased, and how many each text has."""
    cut = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = cut.flatten()
    held = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(held)])
    bounds = cut.offsets.to_numpy() - cut.offsets[0].as_py()
    return words.filter(pa.array(held)), np.diff(before[bounds])


def _groups(batches: Iterator[pa.RecordBatch], at_once: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Batches with about ``at_once`` bytes of text each (a longer text is a batch of its own)."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = np.nonzero(np.diff(np.cumsum(sizes) // at_once))[0] + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(start, stop - start)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; the end of a text counts as the empty word."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches):
            counted = pc.value_counts(words_of(batch["text"])[0])
            words = pa.concat_arrays([counted.field(0), pa.array([END])])
            yield pa.RecordBatch.from_arrays([words, pa.concat_arrays([counted.field(1), pa.array([batch.num_rows], pa.int64())])], ["word", "n"])

    return docs.select("text").mapInArrow(work, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Tokens:
    """The tokens of some texts as places in the vocabulary (-1: not in it), with their contexts."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words, lengths = words_of(texts)
        coded = words.dictionary_encode()
        found = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)
        places = found[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.int64)
        self.rare = words.filter(pa.array(places < 0))
        self.lengths = lengths + 1
        ends = np.cumsum(self.lengths) - 1
        is_word = np.ones(int(self.lengths.sum()), bool)
        is_word[ends] = False
        self.places = np.zeros(len(is_word), np.int64)  # the end is the first of the vocabulary
        self.places[is_word] = places
        self.starts = ends + 1 - self.lengths
        self.symbols = np.where((self.places >= 0) & (self.places < WORDS), self.places, OTHER)
        last = np.roll(self.symbols, 1)
        last[self.starts] = START
        before = np.roll(last, 1)
        before[self.starts] = START
        self.contexts = before * SYMBOLS + last

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's tokens."""
        return np.add.reduceat(values, self.starts)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, ascending, and the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.nonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[0]
    return keys[first], np.add.reduceat(counts[order], first)


def count_contexts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """How often each symbol follows each context, as rows of packed ``keys`` and ``counts``."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

    def packed(keys: np.ndarray, counts: np.ndarray, shard: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([keys.tobytes()]), pa.array([counts.tobytes()])], schema=schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            shard = (keys // SYMBOLS % shards).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            for number, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                if start < stop:
                    yield packed(keys[order[start:stop]], counts[order[start:stop]].astype("<i8"), number)

        held = []
        for batch in _groups(batches):
            tokens = Tokens(batch["text"], vocabulary)
            held.append((tokens.contexts * SYMBOLS + tokens.symbols).astype("<u4"))
            if sum(map(len, held)) >= COUNTS_AT_ONCE:
                yield from dealt(held)
                held = []
        if held:
            yield from dealt(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, merged = [], [], 0
        for batch in batches:
            for own, n in zip(batch["keys"], batch["counts"]):
                keys.append(np.frombuffer(own.as_py(), "<u4"))
                counts.append(np.frombuffer(n.as_py(), "<i8"))
                if sum(map(len, keys[1:])) >= max(COUNTS_AT_ONCE, merged):
                    keys, counts = ([part] for part in _summed(keys, counts))
                    merged = len(keys[0])
        if keys:
            own, n = _summed(keys, counts)
            for at in range(0, len(own), 1 << 18):
                yield packed(own[at : at + (1 << 18)], n[at : at + (1 << 18)], 0)

    rows = docs.select("text").mapInArrow(gather, "shard int, keys binary, counts binary")
    return rows.repartition(shards, "shard").mapInArrow(merge, "shard int, keys binary, counts binary")


def improve(model: Model, contexts: DataFrame, feature: int) -> None:
    """One round of training: move all weights of a feature along the gradient over all counts."""
    spark = contexts.sparkSession
    shared = spark.sparkContext.broadcast(model)
    bounds = np.linspace(0, WEIGHTS, PIECES + 1).astype(int)

    def gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, expected = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                keys = np.frombuffer(keys.as_py(), "<u4").astype(np.int64)
                n = np.frombuffer(counts.as_py(), "<i8").astype(float)
                a, b = shared.value.seen_and_expected(feature, keys // SYMBOLS, keys % SYMBOLS, n)
                seen += a
                expected += b
        if seen.any():
            parts = [[pa.array([v[a:b].astype("<f4").tobytes() for a, b in zip(bounds, bounds[1:])])] for v in (seen, expected)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), *parts[0], *parts[1]], ["piece", "seen", "expected"])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, *counts in zip(*(c.to_pylist() for c in batch.columns)):
                both = np.stack([np.frombuffer(c, "<f4").astype(float) for c in counts])
                sums[piece] = sums[piece] + both if piece in sums else both
        if sums:
            moves = pa.array([step(*both).astype("<f4").tobytes() for both in sums.values()])
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), moves], ["piece", "move"])

    # A task for each core: every task sends sums of the size of the model, however much it reads.
    tasks = contexts.select("keys", "counts").coalesce(max(1, spark.sparkContext.defaultParallelism))
    sums = tasks.mapInArrow(gradients, "piece int, seen binary, expected binary")
    moves = sums.repartition("piece").mapInArrow(steps, "piece int, move binary").collect()
    shared.destroy()
    for piece, move in moves:
        model.weights[feature, bounds[piece] : bounds[piece + 1]] += np.frombuffer(move, "<f4")


def score_texts(docs: DataFrame, held_out: Column, vocabulary_size: int = VOCABULARY, passes: int = PASSES) -> DataFrame:
    """Score every text by models learnt from those that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (of word counts with one added) and ``score`` (of the maximum-entropy model), both the
    log10 probability of the whole text with its end. Both spread what they leave to unseen words over a single
    unknown one. Null texts count as empty; every input row gives one row; repeated rows count as often as
    they occur; other columns are ignored; a null condition counts as false. Without any training text every
    word is unknown.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("string").alias("text"),
    )
    training = docs.where(~F.col("held_out"))
    counts = materialize(count_tokens(training))
    size, distinct, ends = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == END, F.col("n")))).first()
    size, ends = size or 0, ends or 0
    listed = counts.where((F.col("word") != END) & (F.octet_length("word") <= LONGEST))
    top = listed.orderBy(F.desc("n"), "word").limit(vocabulary_size - 1).toArrow()
    words = pa.chunked_array([pa.array([END], top["word"].type), *top["word"].chunks]).combine_chunks()
    known = np.concatenate([[ends], top["n"].to_numpy()]).astype(np.int64)
    others = size - int(known[:WORDS].sum())  # tokens, and below different words, that share one symbol
    other_words = max(0, distinct - int((known[:WORDS] > 0).sum()))

    model = Model.of_counts(known[:WORDS], others + other_words)
    contexts = materialize(count_contexts(training, words[:WORDS]))
    for feature in [*range(FEATURES)] * passes:
        improve(model, contexts, feature)
    shared = spark.sparkContext.broadcast((model, words, known))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, known = shared.value
        log_counts = np.append(np.log10(known + 1.0), 0.0)  # the last one stands for words outside the vocabulary
        is_known = np.append(known > 0, False)
        for batch in _groups(batches):
            tokens = Tokens(batch["text"], words)
            logs, other = log_counts[tokens.places], tokens.symbols == OTHER
            chance = model.log_probabilities(tokens.contexts, tokens.symbols).astype(float) / math.log(10)
            bounds = np.concatenate([[0], np.cumsum(tokens.sums((tokens.places < 0).astype(np.int64)))]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": tokens.lengths.astype(np.int64),
                "n_known": tokens.sums(is_known[tokens.places].astype(np.int64)), "n_other": tokens.sums(other.astype(np.int64)),
                "base": tokens.sums(logs), "model": tokens.sums(chance + np.where(other, logs, 0.0)),
                "rare": pa.ListArray.from_arrays(pa.array(bounds), tokens.rare),
            })

    scored = docs.mapInArrow(
        work,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, n_other bigint, base double, model double, rare array<string>",
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(size).cast("bigint").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * math.log10(size + distinct + 1)).alias("base_score"),
        (F.col("model") + rare_log - F.col("n_other") * math.log10(others + other_words + 1)).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; about a seventh is held out, chosen by a checksum of its doc_id."""
    return score_texts(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
