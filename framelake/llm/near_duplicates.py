"""SimHash near-duplicates: fingerprints that differ in few bits meet at anchors of a covering code.

The 64 bits are cut into parts so that two near fingerprints differ by at most one bit in some
part. The anchors of a part are the words of a covering code: a Hamming code on its first 15 bits
(every value lies within one bit of exactly one code word) and every value of the remaining bits.
A fingerprint has one home anchor per part, and a copy goes to every anchor that is the home of a
value within one bit of its own. Two near fingerprints therefore share an anchor that is the home
of one of them, and only fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm.components import components
from framelake.llm.shingles import shingle_hashes
from framelake.session import materialize
from framelake.sources.tables import table

CODE_BITS = 15
PAIRS_AT_ONCE = 1 << 21
PAIRS_PER_TASK = 1 << 30


def simhash(text: bytes | None, shingle: int) -> int:
    """The majority of every bit over the hashes of all word shingles, as an unsigned number."""
    hashes = shingle_hashes(text, shingle)
    if not len(hashes):
        return 0
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fp)`` for every row; null and empty texts have fingerprint 0."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(
        per_batch, "doc_id bigint, fp bigint"
    )


def code_parts(max_distance: int) -> list[tuple[int, int]]:
    """Position and width of the parts in which near fingerprints differ by at most one bit."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 0 and 7")
    bounds = np.linspace(0, 64, max_distance // 2 + 2).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(bounds, bounds[1:])]


def home_anchor(values: np.ndarray) -> np.ndarray:
    """The code word within one bit of each value: the xor of its set positions names the wrong bit."""
    wrong = np.zeros(values.shape, np.uint64)
    for position in range(1, CODE_BITS + 1):
        wrong ^= (values >> np.uint64(position - 1) & np.uint64(1)) * np.uint64(position)
    return np.where(wrong > 0, values ^ (np.uint64(1) << (np.maximum(wrong, 1) - np.uint64(1))), values)


def anchored(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(part, anchor, chunk, home, fp)``: each fingerprint at its home anchors and at those within reach."""
    parts = code_parts(max_distance)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy(zero_copy_only=False).view(np.uint64)
            for part, (low, width) in enumerate(parts):
                mask = np.uint64((1 << width) - 1)
                value = fps >> np.uint64(low) & mask
                near = np.concatenate([[0], np.left_shift(np.uint64(1), np.arange(width, dtype=np.uint64))]).astype(np.uint64)
                homes = home_anchor(value[:, None] ^ near[None, :])
                own = homes[:, 0].copy()
                homes.sort(axis=1)
                first = np.ones(homes.shape, bool)
                first[:, 1:] = homes[:, 1:] != homes[:, :-1]
                row = np.nonzero(first)[0]
                anchors = homes[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(row), part, np.int32)),
                        pa.array(anchors.view(np.int64)),
                        pa.array(np.zeros(len(row), np.int32)),
                        pa.array(anchors == own[row]),
                        pa.array(fps[row].view(np.int64)),
                    ],
                    ["part", "anchor", "chunk", "home", "fp"],
                )

    return prints.mapInArrow(replicate, "part int, anchor bigint, chunk int, home boolean, fp bigint")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest node of its component: no more links than nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        for end in (label[a], label[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return nodes[label != np.arange(len(nodes))], nodes[label[label != np.arange(len(nodes))]]
        label = new


def _near_pairs(fps: np.ndarray, homes: np.ndarray, first: np.ndarray, size: np.ndarray, most: int) -> Iterator:
    """Links between home fingerprints and larger ones of their group (``first`` row, ``size``), in slices."""
    total = np.cumsum(size)
    at = 0
    while at < len(homes):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        n = size[at:to]
        a = np.repeat(fps[homes[at:to]], n)
        b = fps[np.arange(n.sum()) + np.repeat(first[at:to] - (np.cumsum(n) - n), n)]
        near = (np.bitwise_count(a ^ b) <= most) & (a < b)
        if near.any():
            yield _forest(a[near], b[near])
        at = to


def _compare(max_distance: int, pairs_per_task: int | None):
    """Compare the groups of a partition sorted by anchor; groups with too many pairs are dealt out again."""
    names = ["part", "anchor", "chunk", "home", "fp", "to"]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        """Whole groups only: rows of the last, perhaps unfinished group wait for the next batch."""
        kept: list[dict[str, np.ndarray]] = []
        for batch in batches:
            now = {c: batch[c].to_numpy(zero_copy_only=False) for c in names[:5]}
            keys = np.stack([now["part"], now["anchor"], now["chunk"]])
            changes = np.nonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))[0] + 1
            if kept and any(kept[-1][c][-1] != now[c][0] for c in names[:3]):
                changes = np.concatenate([[0], changes])
            if len(changes):
                cut = changes[-1]
                kept.append({c: v[:cut] for c, v in now.items()})
                yield {c: np.concatenate([k[c] for k in kept]) for c in names[:5]}
                kept = [{c: v[cut:] for c, v in now.items()}]
            else:
                kept.append(now)
        if kept:
            yield {c: np.concatenate([k[c] for k in kept]) for c in names[:5]}

    def rows(**columns: np.ndarray) -> pa.RecordBatch:
        n = len(columns["fp"])
        types = [pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in zip(names, types)], names
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g in groups(batches):
            fps = g["fp"].view(np.uint64)
            if not len(fps):
                continue
            new = np.ones(len(fps), bool)
            new[1:] = (g["part"][1:] != g["part"][:-1]) | (g["anchor"][1:] != g["anchor"][:-1]) | (g["chunk"][1:] != g["chunk"][:-1])
            start = np.nonzero(new)[0]
            sizes = np.diff(np.append(start, len(fps)))
            group = np.cumsum(new) - 1
            pairs = sizes * np.add.reduceat(g["home"].astype(np.int64), start)
            if pairs_per_task:
                for k in np.nonzero(pairs > pairs_per_task)[0]:
                    of, chunks = slice(start[k], start[k] + sizes[k]), int(pairs[k] // pairs_per_task) + 1
                    for chunk in range(chunks):
                        home = g["home"][of] & (np.arange(sizes[k]) % chunks == chunk)
                        same = {c: g[c][of] for c in ("part", "anchor", "fp")}
                        yield rows(**same, home=home, chunk=np.full(sizes[k], chunk, np.int32))
                g["home"] = g["home"] & (pairs <= pairs_per_task)[group]
            homes = np.nonzero(g["home"])[0]
            of = group[homes]
            for a, b in _near_pairs(fps, homes, start[of], sizes[of], max_distance):
                yield rows(fp=a.view(np.int64), to=b.view(np.int64))

    return run


def near_links(prints: DataFrame, max_distance: int = 4, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``(a, b)``: links that join exactly the distinct fingerprints within ``max_distance`` bits, directly or in steps.

    Groups at one anchor yield a forest, never all their pairs. A group with more than
    ``pairs_per_task`` comparisons is cut into chunks of home fingerprints that further tasks compare.
    """
    keys, schema = ["part", "anchor", "chunk"], "part int, anchor bigint, chunk int, home boolean, fp bigint, to bigint"
    dealt = anchored(prints.select("fp").distinct(), max_distance)
    first = materialize(
        dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(max_distance, pairs_per_task), schema)
    )
    large = first.where("to is null").drop("to").repartition(*keys).sortWithinPartitions(*keys)
    return (
        first.where("to is not null")
        .unionByName(large.mapInArrow(_compare(max_distance, None), schema))
        .select(F.col("fp").alias("a"), F.col("to").alias("b"))
    )


def duplicate_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)``: near-duplicates carry the smallest doc_id that links reach.

    Every input row gives one row. Null or empty texts have fingerprint 0 and link like any other;
    rows without doc_id never name a component, unless a component has no other rows (then null).
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle))
    roots = components(near_links(prints, max_distance))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    rooted = first.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    groups = duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its group, with all their columns.

    Rows that share a doc_id are one document and stay together; rows without doc_id stay.
    """
    gone = duplicate_groups(docs, shingle, max_distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
