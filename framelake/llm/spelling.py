"""Spelling variants: words one letter apart, each linked to a much more frequent neighbour.

A word's letters, the second ``e`` apart from the first, are a binary vector. Replacing a letter changes
two of its places, inserting or deleting one changes one, so near words have vectors within a Hamming
distance of two. PartEnum finds all of these exactly: the places are dealt into ``PARTS`` parts, and two
changes leave at least ``PARTS - 2`` parts untouched, so near words agree in one of the signatures made
of that many parts. Words that share a signature meet in an equi-join and are compared letter by letter.

Anagrams share all signatures. So a signature also holds letters in their order: one change leaves the
first or the last half of a word as it is, or all but its middle letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.session import materialize
from framelake.sources.tables import table

LEAST_LETTERS = 7
LEAST_COUNT = 2
MORE_FREQUENT = 10
PARTS = 4
# Letters by how common they are, so that every part gets common and rare ones.
COMMON_FIRST = "etaoinshrdlucmfwypvbgkjqxz"
MOST_COUNTED = 200_000


def runs(text: bytes | None, least: int = LEAST_LETTERS) -> list[str]:
    """The maximal runs of at least ``least`` Latin letters, A to Z lower-cased."""
    return re.findall(f"[a-zÀ-ÿ]{{{least},}}", (text or b"").lower().decode("utf-8", "replace"))


def count_words(docs: DataFrame, change: Callable[[int | None, str], str] | None = None, least: int = LEAST_LETTERS) -> DataFrame:
    """``(word, n)``: how often each word of at least ``least`` letters occurs in all texts.

    ``change(doc_id, word)`` may turn a word of a document into another. Tasks count their own words
    first and pass on their counts whenever they hold many.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], schema=schema)
            held.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch[0], batch[1]):
                found = runs(text.as_py(), least)
                if change is None:
                    held.update(found)
                else:
                    own = doc_id.as_py()
                    for word, n in Counter(found).items():
                        changed = change(own, word)
                        if len(changed) >= least:
                            held[changed] += n
                if len(held) > MOST_COUNTED:
                    yield out()
        if held:
            yield out()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(work, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


RANK = np.arange(256)
RANK[[ord(c) for c in COMMON_FIRST]] = np.arange(len(COMMON_FIRST))


def signatures(words: list[str], least: int = LEAST_LETTERS, parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of words of at least ``least`` letters, and the place of each one's word.

    There is one for every choice of ``parts - 2`` parts and every piece of the word that one change may
    leave alone.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    places = np.repeat(np.arange(len(words)), lengths) << 21 | codes
    order = np.argsort(places, kind="stable")
    ordered = places[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    at = np.arange(len(codes))
    repeat = np.empty(len(codes), np.int64)
    repeat[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    rank = np.where(codes < 256, RANK[np.minimum(codes, 255)], codes)
    part = (rank + 2 * repeat) % parts
    value = _mixed((codes << 32 | repeat).astype(np.uint64) + np.uint64(1))
    sums = [np.add.reduceat(np.where(part == p, value, np.uint64(0)), starts) for p in range(parts)]

    def letters(kind: int, *offsets: np.ndarray) -> np.ndarray:
        own = np.full(len(words), kind, np.uint64)
        for offset in offsets:
            own = _mixed(own * np.uint64(31) + codes[offset].astype(np.uint64))
        return own

    # Two near words share at least half of the shorter one's letters at one end. Only where both have an
    # odd number of letters, the middle one may differ; beyond ``least`` letters their ends are long enough.
    half = (least + 1) // 2
    everyone = np.arange(len(words))
    head, tail = [starts + i for i in range(half)], [starts + lengths - half + i for i in range(half)]
    pieces = [(everyone, letters(1, *head)), (everyone, letters(2, *tail))]
    if least % 2:
        shortest = np.nonzero(lengths == least)[0]
        pieces.append((shortest, letters(3, *head[:-1], *tail[1:])[shortest]))
    rows, found = [], []
    for number, chosen in enumerate(combinations(range(parts), parts - 2)):
        held = np.full(len(words), number, np.uint64)
        for p in chosen:
            held = _mixed(held + sums[p])
        for whose, piece in pieces:
            rows.append(whose)
            found.append(held[whose] ^ piece)
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def near_words(words: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``(a, b, a_n, b_n)``: all pairs of words that differ by one inserted, deleted or replaced letter, ``a < b``.

    ``words`` has different words of at least ``least`` letters, and their counts ``n``.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, signed = signatures(batch[0].to_pylist(), least)
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays([pa.array(signed), batch[0].take(rows), batch[1].take(rows)], ["signature", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "signature bigint, word string, n bigint")
    signed = signed.withColumn("length", F.length("word"))
    a, b = (signed.select("signature", *[F.col(c).alias(f"{side}_{c}") for c in ("word", "n", "length")]) for side in "ab")
    pairs = a.join(b, "signature").where(
        (F.abs(F.col("a_length") - F.col("b_length")) <= 1) & (F.col("a_word") < F.col("b_word"))
        & (F.levenshtein("a_word", "b_word", 1) == 1)
    )
    return pairs.select(F.col("a_word").alias("a"), F.col("b_word").alias("b"), "a_n", "b_n").distinct()


def last_forms(links: DataFrame) -> DataFrame:
    """``(word, root)`` for links ``(word, form)``: where following forms ends.

    Every pass doubles how far each word has got. Forms grow more frequent along the way, so ways are
    short and have no circles.
    """
    reached = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = materialize(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def variants(words: DataFrame, least: int = LEAST_LETTERS, more: int = MORE_FREQUENT) -> DataFrame:
    """Each word's form, the last form on from there, and its near words.

    A word's form is its most frequent near word (ties: the first in code-point order) if that is at
    least ``more`` times as frequent as the word itself. Returns ``word, form, root, n, n_near, form_n``.
    """
    words = materialize(words)
    pairs = materialize(near_words(words, least))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
    )
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    known = words.join(best, "word", "left")
    enough = -F.col("best.order") >= more * F.col("n")
    known = materialize(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n"),
    ))
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def drop_letters(doc_id: int | None, word: str, one_in: int = 31) -> str:
    """The word without one letter in one of ``one_in`` cases, fixed by document and word."""
    chosen = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if chosen % one_in:
        return word
    at = chosen % len(word)
    return word[:at] + word[at + 1 :]


def document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, after some words have lost a letter."""
    counted = count_words(table(spark, data_dir, "documents"), drop_letters)
    return variants(counted.where(F.col("n") >= LEAST_COUNT))
