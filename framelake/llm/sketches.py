"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the ascending list of the ``k`` smallest different shingle hashes. Sketches of parts
merge into the sketch of the whole, and two sketches estimate how alike two texts are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.llm.shingles import shingle_hashes
from framelake.sources.tables import table

SIZE = 128
SHINGLE = 5


def sketch(text: bytes | None, k: int = SIZE, shingle: int = SHINGLE) -> np.ndarray:
    """The ``k`` smallest different hashes of the text's word shingles; empty for texts without words."""
    hashes = shingle_hashes(text, shingle)
    if len(hashes) > 8 * k:
        least = np.unique(np.partition(hashes, 4 * k)[: 4 * k])
        if len(least) >= k:
            return least[:k]
    return np.unique(hashes)[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = SIZE) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = SIZE) -> float:
    """Number of different shingles: exact below ``k``, else estimated from the ``k``-th smallest hash."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**64 / float(a[k - 1])


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SIZE) -> float:
    """Estimated share of shared shingles among all of both texts; 1 for two texts without shingles."""
    both = merge(a, b, k)
    return float(np.isin(both, a).__and__(np.isin(both, b)).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, k: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def encode(a: np.ndarray) -> str:
    """A sketch as text: base 64 of its hashes as little-endian 64-bit numbers."""
    return base64.b64encode(a.astype("<u8").tobytes()).decode("ascii")


def decode(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def merged_sketches(sketches: DataFrame, key: str, k: int = SIZE) -> DataFrame:
    """``(key, fingerprint)``: the sketch of all rows with the same key; null fingerprints add nothing.

    Every task first merges its own rows, so a frequent key ships one sketch per task.
    """
    kind = sketches.schema[key].dataType.simpleString()

    def batch_of(found: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), arrow_kind), pa.array(map(encode, found.values()), pa.string())], [key, "fingerprint"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for name, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                now = decode(text or "")
                found[name] = merge(found[name], now, k) if name in found else now
            if len(found) > 10_000:
                yield batch_of(found)
                found = {}
        if found:
            yield batch_of(found)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key, so only the last key of a batch may go on in the next."""
        found: dict = {}
        for batch in batches:
            for name, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                now = decode(text)
                found[name] = merge(found[name], now, k) if name in found else now
            if len(found) > 1:
                last = {name: found.pop(name)}
                yield batch_of(found)
                found = last
        if found:
            yield batch_of(found)

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_kind = to_arrow_type(sketches.schema[key].dataType)
    rows = sketches.select(key, F.col("fingerprint").cast("string")).mapInArrow(gather, f"`{key}` {kind}, fingerprint string")
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(finish, rows.schema)


def _blocks(docs: DataFrame, doc_id: Column) -> DataFrame:
    """``docs`` cut into blocks of descending doc_id, each followed by the first documents of the next block.

    Blocks hold about equally many documents, however doc_ids are spread. Their number follows the
    number of shuffle partitions, not the data, so the table of first documents is small at every size.
    """
    count = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(doc_id, [n / count for n in range(1, count)], 100 * count)).first()[0]
    greater = F.size(F.filter(F.lit(sorted(set(cuts or []))).cast("array<bigint>"), lambda cut: cut >= doc_id))
    block = F.when(doc_id.isNull(), count + 1).otherwise(greater).cast("bigint")
    heads = docs.groupBy(block.alias("_own")).agg(F.max(doc_id).alias("_head"))
    order = Window.orderBy("_own")
    first = F.first("_own").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last = F.last("_own").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("_head", F.when(F.col("_own") == first, last).otherwise(F.lag("_own").over(order)).alias("_before"))
    copies = F.array(
        F.struct(block.alias("block"), F.lit(False).alias("next")), F.struct(F.col("_before").alias("block"), F.lit(True).alias("next"))
    )
    joined = docs.join(F.broadcast(heads), doc_id.eqNullSafe(F.col("_head")), "left")
    return joined.select("*", F.explode(copies).alias("_at")).where("_at.block is not null").select("*", "_at.*")


def with_next_text(docs: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work(doc_id, text, next_text)`` to every document and the one after it in descending doc_id.

    The last document is followed by the first. Documents are shuffled once and streamed in order;
    equal doc_ids follow each other by text, rows without doc_id come last.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting = [], None
        for batch in batches:
            arrow = pa.schema([(n, t) for n, t in zip(names, types)])
            for block, extra, doc_id, text in zip(*(batch[c] for c in ("block", "next", "doc_id", "text"))):
                block, extra, doc_id, text = block.as_py(), extra.as_py(), doc_id.as_py(), text.as_py() or ""
                if waiting and waiting[0] == block:
                    rows.append(work(*waiting[1:], text))
                waiting = None if extra else (block, doc_id, text)
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=arrow)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    fields = _parse_datatype_string(schema).fields
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dealt = _blocks(own, F.col("doc_id")).select("block", "next", "doc_id", "text")
    ordered = dealt.repartition("block").sortWithinPartitions("block", "next", F.desc("doc_id"), F.desc("text"))
    return ordered.mapInArrow(stream, schema)


def edited_likeness(docs: DataFrame, k: int = SIZE, shingle: int = SHINGLE) -> DataFrame:
    """Fingerprint every text and an edited copy whose last third comes from the next document.

    Each row has the sketches of both, the checksum of the edited text, and how much the text
    resembles the edited text and the next document. Null texts count as empty; every input row
    gives one row; other columns are ignored; an empty table gives an empty result.
    """
    seen: dict[str, np.ndarray] = {}

    def sketch_of(text: str) -> np.ndarray:
        if text not in seen:
            while len(seen) > 1:  # a document's sketch serves again as it becomes the next one's neighbour
                seen.pop(next(iter(seen)))
            seen[text] = sketch(text.encode("utf-8", "surrogatepass"), k, shingle)
        return seen[text]

    def work(doc_id: int | None, text: str, after: str) -> tuple:
        tail = len(text) // 3
        changed = (text[: len(text) - tail] + after[:tail]).encode("utf-8", "surrogatepass")
        own, following, edited = sketch_of(text), sketch_of(after), sketch(changed, k, shingle)
        near = resemblance(own, edited, k), resemblance(own, following, k)
        return doc_id, len(text), hashlib.sha256(changed).hexdigest(), encode(own), encode(edited), *near

    return with_next_text(
        docs,
        work,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit of the last third."""
    return edited_likeness(table(spark, data_dir, "documents"))
