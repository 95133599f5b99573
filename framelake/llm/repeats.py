"""Repeated passages: every 100-byte string of the corpus that also starts earlier, found exactly.

Shuffling every position would cost many times the corpus. Each 100-byte string instead picks the
smallest hash among its 32-byte pieces as its anchor; equal strings pick the same piece. Strings
that follow each other mostly share their anchor, so one row stands for a stretch of them:

1. Stretches with equal anchor and equal bytes hold equal strings. All but the first are repeats.
2. Where different stretches share an anchor, they are cut into short stretches, whose anchor is what
   their strings have in common.
3. Where those differ again, their strings are compared one by one.

All steps are the same: among rows with equal keys, all but the earliest are repeats. Keys are pairs
of 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.session import materialize
from framelake.sources.tables import table

LENGTH, PIECE = 100, 32
SLICE = 1 << 19
ROW = "anchor bigint, key bigint, doc bigint, body bigint, place bigint, done boolean"
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: A place packs the first start, 8 bits of the distance from there to the anchor, and 8 bits of further starts.
#: It belongs to the text with that ``doc`` and ``body``, the text's hash: several texts may share a doc_id.
ANCHOR, START = 8, 16
SHORT = 8


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ h >> np.uint64(29)) * np.uint64(0xFF51AFD7ED558CCD)


class Hasher:
    """Hashes of any substrings of one slice of bytes, from running sums of a polynomial modulo 2**64."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    _values = _mixed(np.arange(1, 257, dtype=np.uint64))

    def __init__(self, data: np.ndarray, base: int):
        if base not in self._powers:
            size = SLICE + 2 * LENGTH
            self._powers[base] = tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        up, self.down = self._powers[base]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._values[data] * up[: len(data)])])

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        """Hashes from ``start`` to ``stop``, two arrays of positions or two slices of equal length."""
        return _mixed((self.sums[stop] - self.sums[start]) * self.down[start])


def _slices(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Slices that together hold every 100-byte string exactly once."""
    for at in range(0, len(text) - LENGTH + 1, SLICE):
        yield at, np.frombuffer(text, np.uint8, min(SLICE + LENGTH - 1, len(text) - at), at)


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, key, first start, and distance to the anchor with further starts, for every stretch of a slice."""
    hasher = Hasher(data, BASES[0])
    pieces = hasher(slice(0, len(data) - PIECE + 1), slice(PIECE, len(data) + 1))
    # The position in the low bits makes the leftmost of equal pieces the smallest.
    low = pieces & ~np.uint64((1 << 20) - 1) | np.arange(len(pieces), dtype=np.uint64)
    width = 1
    while 2 * width <= LENGTH - PIECE + 1:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = LENGTH - PIECE + 1 - width
    low = np.minimum(low[: len(low) - rest], low[rest:])
    at = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
    first = np.nonzero(np.diff(at, prepend=-1))[0]
    last = np.append(first[1:], len(at)) - 1
    shape = (at[first] - first) << ANCHOR | last - first
    return pieces[at[first]], hasher(first, last + LENGTH) + shape.astype(np.uint64), first, shape


def _place(start: np.ndarray, shape: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << START) | shape


def _rows(anchor: np.ndarray, key: np.ndarray, doc: np.ndarray, body: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows for the shuffle; all but the earliest with equal keys are repeats already and are spread at random.

    The same place of the same text, read again from a repeated row, is no repeat and is left out.
    """
    order = np.lexsort((place, body, doc, key, anchor))
    anchor, key, doc, body, place = (c[order] for c in (anchor, key, doc, body, place))
    done = np.zeros(len(key), bool)
    done[1:] = (anchor[1:] == anchor[:-1]) & (key[1:] == key[:-1])
    again = np.zeros(len(key), bool)
    again[1:] = done[1:] & (doc[1:] == doc[:-1]) & (body[1:] == body[:-1]) & (place[1:] == place[:-1])
    if again.any():
        anchor, key, doc, body, place, done = (c[~again] for c in (anchor, key, doc, body, place, done))
    anchor = np.where(done, _mixed(doc.view(np.uint64)) >> np.uint64(48), anchor)
    key = np.where(done, np.uint64(0), key)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(key.view(np.int64)), pa.array(doc), pa.array(body), pa.array(place), pa.array(done)],
        ["anchor", "key", "doc", "body", "place", "done"],
    )


def _gathered(parts: Iterator[tuple[np.ndarray, ...]], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple[np.ndarray, ...]] = []
    size = 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size >= most:
            yield _rows(*map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if waiting:
        yield _rows(*map(np.concatenate, zip(*waiting)))


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, body, text in zip(batch["doc"].to_pylist(), batch["body"].to_pylist(), batch["text"]):
                text = text.as_py()
                for at, data in _slices(text):
                    anchor, key, first, shape = stretches(data)
                    yield anchor, key, np.full(len(key), doc, np.int64), np.full(len(key), body, np.int64), _place(first + at, shape)

    yield from _gathered(parts())


def _cut(size: int):
    """Cut the stretches listed per document into shorter ones of up to ``size`` strings."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, body, text, places in zip(batch["doc"].to_pylist(), batch["body"].to_pylist(), batch["text"], batch["places"]):
                text, places = text.as_py(), np.sort(np.array(places.as_py(), np.int64))
                count = (places & 0xFF) + 1
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(places >> START & 0xFFFFFFFF, count) + step
                before = np.repeat(places >> ANCHOR & 0xFF, count) - step  # from the string's start to its anchor
                new = (step == 0) | (np.diff(before // size, prepend=-1) != 0)
                first = np.nonzero(new)[0]
                more = np.diff(np.append(first, len(start))) - 1
                start, before = start[first], before[first]
                for at, data in _slices(text):
                    own = (start >= at) & (start < at + SLICE)
                    if own.any():
                        low, gap, rest = start[own] - at, before[own], more[own]
                        shape = gap << ANCHOR | rest
                        common = low + gap - gap // size * size
                        anchor = Hasher(data, BASES[0])(common, common + LENGTH - size + 1)
                        key = Hasher(data, BASES[1])(low, low + rest + LENGTH) + shape.astype(np.uint64) * np.uint64(size > 1)
                        yield anchor, key, np.full(len(low), doc, np.int64), np.full(len(low), body, np.int64), _place(low + at, shape)

    return lambda batches: _gathered(parts(batches))


def _later_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, key, doc, body and place: repeats, and first rows whose anchor has other keys too."""
    names = ["anchor", "key", "doc", "body", "place", "done"]
    last = None  # the first row of the key seen last, whether it was listed, and its anchor and key

    def out(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc", "body", "place", "repeat"])

    for batch in batches:
        anchor, key, doc, body, place, done = (batch[c].to_numpy(zero_copy_only=False) for c in names)
        if done.any():
            yield out(doc[done], body[done], place[done], np.ones(done.sum(), bool))
            anchor, key, doc, body, place = (c[~done] for c in (anchor, key, doc, body, place))
        if last is not None:  # the last first row stands in front again, so this batch can be judged by itself
            anchor, key, doc, body, place = (np.concatenate([[a], b]) for a, b in zip(last[:5], (anchor, key, doc, body, place)))
        if not len(key):
            continue
        listed = last is not None and last[5]
        same_anchor = anchor[1:] == anchor[:-1]
        new = np.ones(len(key), bool)
        new[1:] = ~same_anchor | (key[1:] != key[:-1])
        first = np.nonzero(new)[0]
        of = first[np.cumsum(new) - 1]
        repeat = ~new & ((doc != doc[of]) | (body != body[of]) | (place != place[of]))
        joined = anchor[first][1:] == anchor[first][:-1]
        several = np.append(joined, False) | np.append(False, joined)
        several[0] &= not listed
        chosen = np.concatenate([np.nonzero(repeat)[0], first[several]])
        if len(chosen):
            yield out(doc[chosen], body[chosen], place[chosen], repeat[chosen])
        end = first[-1]
        last = (anchor[end], key[end], doc[end], body[end], place[end], bool(several[-1]) or (listed and len(first) == 1))


def _compared(rows: DataFrame) -> DataFrame:
    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "key", "doc", "body", "place")
    return ordered.mapInArrow(_later_ones, "doc bigint, body bigint, place bigint, repeat boolean")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, places in zip(batch["text"], batch["places"]):
            text, places = text.as_py(), np.array(places.as_py() or [], np.int64)
            first = places >> START & 0xFFFFFFFF
            change = np.zeros(len(text) + 1, np.int32)
            np.add.at(change, first, 1)
            np.add.at(change, first + (places & 0xFF) + LENGTH, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string(), pa.binary()])] if rows else [pa.array([], t) for t in [pa.int64()] * 3 + [pa.string(), pa.binary()]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row what is left of its text once every byte of a repeated 100-byte string is gone.

    A string repeats if it also starts at a smaller doc_id, or earlier in its own text; strings are
    judged on the input. Columns: ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes),
    ``kept_sha256, kept`` (the remaining UTF-8 bytes; a cut may split a character). Null texts are
    empty. Rows without doc_id come last; rows that share a doc_id are ordered by a hash of their text,
    and equal rows count as one document. Other columns are ignored.
    """
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("bigint"), doc.alias("doc"), F.xxhash64(text).alias("body"), text.alias("text"))
    found = materialize(_compared(texts.select("doc", "body", "text").mapInArrow(_all_stretches, ROW)))
    repeats = [found.where("repeat")]
    for size in (SHORT, 1):
        # The shuffle of the texts is the same in each of these joins, so it runs once.
        unclear = found.where("not repeat").groupBy("doc", "body").agg(F.collect_list("place").alias("places"))
        found = _compared(texts.join(unclear, ["doc", "body"]).select("doc_id", "doc", "body", "text", "places").mapInArrow(_cut(size), ROW))
        repeats.append(found.where("repeat"))
    places = repeats[0].unionByName(repeats[1]).unionByName(repeats[2])
    places = places.groupBy("doc", "body").agg(F.collect_list("place").alias("places"))
    joined = texts.join(places, ["doc", "body"], "left").select("doc_id", "text", "places")
    return joined.mapInArrow(_kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of what is left."""
    return without_repeats(table(spark, data_dir, "documents")).drop("kept")
