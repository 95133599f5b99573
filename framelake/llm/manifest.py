"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of a group form a tree, the groups' roots form the tree above them,
and a row's siblings on the way up prove that it belongs to the root. Trees are worked on by
time-forward processing: nodes are labelled by level and place, a priority queue ordered by label
delivers the digests of children to their parents, and a sweep in reversed order delivers to every
node the part of its proof that lies above it.

The queue is external: several levels at a time form blocks, a shuffle sorted by label brings each
block's messages to one task, and a heap inside the task takes the messages between its own levels.
So memory holds one block, and the number of shuffles grows with the logarithm of the rows by
``2 ** LEVELS``.
"""

from __future__ import annotations

import heapq
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.session import materialize
from framelake.sources.tables import table

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 2
LEVELS = 12

NODE = "tree string, height int, place bigint, digest string"
MESSAGE = f"{NODE}, steps string, subroot string, root string"


def digest(text: str) -> str:
    """Lowercase hex SHA-256 of a text as UTF-8; digests themselves are chained as text."""
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """The digest of a row: each value as its number of UTF-8 bytes, a colon and itself, nulls as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(digests: list[str], levels: int, arity: int = ARITY) -> list[list[str]]:
    """The digests of all nodes of a block, level by level, from its lowest nodes up.

    Each node sends its digest to its parent through a queue ordered by label, so a parent finds
    all its children's digests in order when its own turn comes.
    """
    queue = [((0, place), place, own) for place, own in enumerate(digests)]
    nodes: list[list[str]] = [[] for _ in range(levels + 1)]
    while queue:
        label = level, place = queue[0][0]
        received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        own = digest("".join(received)) if level else received[0]
        nodes[level].append(own)
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // arity), place, own))
    return nodes


def descend(nodes: list[list[str]], above: str, arity: int = ARITY) -> list[str]:
    """What each lowest node of a block needs to reach the root, given what the block's top needs.

    Steps are separated by commas, from the lowest up; each holds the digests of the siblings before
    and after the node, with a bar between them.
    """
    steps = [above]
    for level in reversed(nodes[:-1]):
        lower = []
        for place in range(len(level)):
            first = place - place % arity
            step = "".join(level[first:place]) + "|" + "".join(level[place + 1 : first + arity])
            upper = steps[place // arity]
            lower.append(f"{step},{upper}" if upper else step)
        steps = lower
    return steps


def fold(own: str, steps: str) -> str:
    """The root that follows from a leaf and its siblings."""
    for step in steps.split(",") if steps else []:
        before, after = step.split("|")
        own = digest(before + own + after)
    return own


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each (tree, block), which follow each other but may be spread over batches."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(rows, lambda r: (r["tree"], r["block"])):
        yield list(block)


def _batches(rows: Iterator[dict], schema: pa.Schema, at_once: int = 5000) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == at_once:
            yield pa.RecordBatch.from_pylist(some, schema)
            some = []
    if some:
        yield pa.RecordBatch.from_pylist(some, schema)


def _dealt(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes by block in the order of their labels; a message from above (no digest) comes first."""
    block = F.when(F.col("digest").isNull(), F.col("place")).otherwise(F.floor(F.col("place") / width))
    n = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = nodes.withColumn("block", block).repartition(n, "tree", "block")
    return rows.sortWithinPartitions("tree", "block", F.col("digest").isNotNull(), "place")


def _lift(nodes: DataFrame, done: int, levels: int, arity: int) -> DataFrame:
    """The tops of all blocks of ``levels`` levels (fewer where a tree ends) as nodes."""
    schema = pa.schema([("tree", pa.string()), ("height", pa.int32()), ("place", pa.int64()), ("digest", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tops():
            for block in _blocks(batches):
                top = climb([r["digest"] for r in block], min(levels, block[0]["height"] - done), arity)[-1][0]
                yield {**block[0], "place": block[0]["block"], "digest": top}

        return _batches(tops(), schema)

    return _dealt(nodes.select("tree", "height", "place", "digest"), arity**levels).mapInArrow(work, NODE)


def _rounds(nodes: DataFrame, levels: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at which every round of blocks starts, and the roots of all trees."""
    highest = nodes.agg(F.max("height")).first()[0] or 0
    rounds = []
    for done in range(0, highest, levels):
        rounds.append(nodes)
        open_trees = nodes.where(F.col("height") > done)
        nodes = materialize(nodes.where(F.col("height") <= done).select("tree", "height", "place", "digest").unionByName(
            _lift(open_trees, done, levels, arity)
        ))
    return rounds, nodes


def _deliver(nodes: DataFrame, above: DataFrame, done: int, levels: int, arity: int, finish=None, schema: str = MESSAGE) -> DataFrame:
    """Hand every node its steps to the root; ``above`` has those of each block's top.

    ``finish`` turns a node's row, with its steps, into a result row.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told():
            for top, *block in _blocks(batches):
                climbed = climb([r["digest"] for r in block], max(0, min(levels, top["height"] - done)), arity)
                for row, steps in zip(block, descend(climbed, top["steps"], arity)):
                    row = {**row, "steps": steps, "subroot": top["subroot"], "root": top["root"]}
                    yield finish(row) if finish else {**row, "digest": None}

        return _batches(told(), arrow)

    # A tree that ended below this round has a single node here, its root.
    both = nodes.unionByName(above.withColumn("digest", F.lit(None).cast("string")), allowMissingColumns=True)
    return _dealt(both, arity**levels).mapInArrow(work, schema)


def _height(size: Column, arity: int) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves: how often runs of ``arity`` leave more than one node."""
    powers = F.array(*[F.lit(arity**i) for i in range(63) if arity**i < 1 << 62])
    return F.size(F.filter(powers, lambda p: p < size))


def _placed(leaves: DataFrame, arity: int) -> DataFrame:
    """``leaves`` with their place in their tree, by doc_id, then digest, and the tree's height.

    Rows are dealt by ranges of (tree, doc_id, digest), so a group of any size is spread; a small table
    of rows per tree and range turns positions within ranges into places.
    """
    order = ["tree", "doc_id", "digest"]
    n = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = leaves.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", "first", before.alias("before"), _height(F.sum("n").over(tree), arity).alias("height"))
    placed = ranged.join(parts, ["tree", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before"))
    return placed.drop("at", "part", "first", "before")


def prove(
    docs: DataFrame,
    columns: tuple[str, ...] = COLUMNS,
    group: str = "lang",
    found: dict[str, Column] | None = None,
    arity: int = ARITY,
    levels: int = LEVELS,
) -> DataFrame:
    """Digest every row, prove it, and check the proof on the row as it is found now.

    ``found`` gives expressions for columns that may have changed since the manifest was made. Returns
    ``doc_id, leaf, subroot`` (of the row's group), ``root, proof_sha256`` (of the siblings' digests, lowest
    first), ``folded_root`` (from the row as found) and ``verified``. The leaves of a group are ordered by
    doc_id, equal ones by digest; groups by their UTF-8 bytes, the null group first. Repeated rows are leaves
    of their own, nulls have a mark of their own, other columns are ignored, and an empty table gives an
    empty result.
    """
    found = found or {}
    kept = row_digest([F.col(c) for c in columns])
    now = row_digest([found.get(c, F.col(c)) for c in columns])
    changed = F.lit(False)
    for name, value in found.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), tree.alias("tree"), kept.alias("digest"), F.when(changed, now).alias("found")
    ))
    leaves = materialize(_placed(leaves, arity))
    rounds, subroots = _rounds(leaves, levels, arity)

    # The groups' roots are the leaves of one more tree, by the same steps.
    tops = subroots.select(F.lit("").alias("tree"), F.col("digest"), F.lit(None).cast("bigint").alias("doc_id"), F.col("tree").alias("group"), F.col("height").alias("own_height"))
    tops = tops.withColumn("place", (F.row_number().over(Window.orderBy("group")) - 1).cast("bigint"))  # a row per group
    tops = materialize(tops.withColumn("height", _height(F.lit(tops.count()), arity)))
    upper, root = _rounds(tops, levels, arity)
    steps = root.select("tree", "height", "place", F.lit("").alias("steps"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for done, nodes in reversed(list(zip(range(0, 1 << 30, levels), upper))):
        steps = _deliver(nodes.select("tree", "height", "place", "digest"), steps, done, levels, arity).drop("digest")
    steps = tops.join(steps.select("place", "steps", "root"), "place").select(
        F.col("group").alias("tree"), F.col("own_height").alias("height"), F.lit(0).cast("bigint").alias("place"), "steps",
        F.col("digest").alias("subroot"), "root",
    )

    def proven(row: dict) -> dict:
        folded = fold(row["found"] or row["digest"], row["steps"])
        siblings = row["steps"].replace(",", "").replace("|", "")
        return {
            "doc_id": row["doc_id"], "leaf": row["digest"], "subroot": row["subroot"], "root": row["root"],
            "proof_sha256": digest(siblings), "folded_root": folded, "verified": folded == row["root"],
        }

    result = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    for done, nodes in reversed(list(zip(range(0, 1 << 30, levels), rounds))):
        if done:
            steps = _deliver(nodes.select("tree", "height", "place", "digest"), steps, done, levels, arity).drop("digest")
    return _deliver(leaves, steps, 0, levels, arity, proven, result)


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove all documents, and check them after a seventh of them had its length changed."""
    docs = table(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return prove(docs, found={"n_chars": F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
