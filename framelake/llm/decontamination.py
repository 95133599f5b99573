"""Benchmark decontamination: documents that hold a benchmark item, possibly edited.

A window has as many words as an item and can only be like it if they share a run of five words, so
windows are laid where a document has such a run of some item. Their SimHash fingerprints are cut
into one block more than the allowed number of differing bits; two fingerprints within that radius
agree in at least one block, so a join on equal blocks misses none. Candidates are then verified by
the exact weighted similarity of their word shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.session import materialize
from framelake.sources.tables import table

SHINGLE = 5
RADIUS = 20


def words_of(text: str = "text") -> Column:
    """Letters and digits in lower case; everything else separates words."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, even where ``use`` needs it for every element."""
    return F.transform(F.array(value), use)[0]


def shingles_of(words: Column, shingle: int = SHINGLE) -> Column:
    """Hashes of all runs of ``shingle`` words, in order; none for shorter texts."""

    def runs(w: Column) -> Column:
        last = F.size(w) - shingle
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(w, i + 1, shingle)))
        return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return once(words, runs)


def simhash(hashes: Column) -> Column:
    """The 64 majority bits of an array of hashes."""
    return once(hashes, _majority)


def _majority(hashes: Column) -> Column:
    ones = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
    bit = lambda b: F.when(2 * ones(b) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda all_bits, b: all_bits.bitwiseOR(bit(b)))


def blocks(fingerprint: Column, radius: int) -> Column:
    """Number and value of each of ``radius`` + 1 blocks of nearly equal width."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    value = lambda low, high: F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("bigint"))
    return F.array(*[F.struct(F.lit(i).alias("block"), value(a, b).alias("value")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """``doc_id, item_ids, similarity, first_word`` for documents that hold an item of ``items`` (item_id, text).

    ``similarity`` is twice the weight of the shared shingles over the weight of both sides'; a
    shingle weighs less the more items hold it. Items with fewer than five words match nothing, and
    neither do null texts. Repeated items count once per item_id, rows that share a doc_id give one
    row, and other columns are ignored.
    """
    tests = items.select("item_id", words_of().alias("words")).where(F.size("words") >= SHINGLE)
    tests = materialize(tests.select("item_id", F.size("words").alias("size"), shingles_of(F.col("words")).alias("hashes")).distinct())
    n = tests.select("item_id").distinct().count()
    placed = tests.select("item_id", "size", F.posexplode("hashes").alias("at", "hash"))
    held = placed.groupBy("hash").agg(F.log((n + 1) / F.count_distinct("item_id")).alias("weight"))
    seeds = materialize(placed.select("hash", "size", "at").distinct())

    key = F.xxhash64("doc_id", "text")
    runs = docs.select(key.alias("key"), F.posexplode(shingles_of(words_of())).alias("found", "hash"))
    starts = runs.join(seeds, "hash").select("key", "size", F.greatest(F.col("found") - F.col("at"), F.lit(0)).alias("start"))
    starts = materialize(starts.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("windows")))

    texts = docs.select("doc_id", "text", key.alias("key")).join(starts, "key")
    texts = texts.select("doc_id", "windows", shingles_of(words_of()).alias("hashes"))
    windows = texts.select("doc_id", "hashes", F.explode("windows").alias("w"))
    windows = windows.select("doc_id", "w.*", F.array_distinct(F.slice("hashes", F.col("w.start") + 1, F.col("w.size") - SHINGLE + 1)).alias("window"))
    windows = materialize(windows.distinct().withColumn("print", simhash(F.col("window"))))

    weighted = placed.join(held, "hash").groupBy("item_id", "size").agg(F.collect_set(F.struct("hash", "weight")).alias("shingles"))
    prints = tests.select("item_id", "size", simhash(F.array_distinct("hashes")).alias("item_print"))
    blocked = prints.select("*", F.explode(blocks(F.col("item_print"), radius)).alias("b")).select("*", "b.*").drop("b")
    near = windows.select("doc_id", "start", "size", "print", F.explode(blocks(F.col("print"), radius)).alias("b")).select("*", "b.*").drop("b")
    near = near.join(blocked, ["size", "block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    near = near.select("doc_id", "start", "size", "print", "item_id").distinct()

    pairs = near.join(windows, [near[c].eqNullSafe(windows[c]) for c in ("doc_id", "start", "size", "print")]).select(
        near.doc_id, near.start, near["size"], "item_id", "window"
    ).join(weighted, ["item_id", "size"])
    total = lambda shingles: F.aggregate(shingles, F.lit(0.0), lambda a, s: a + s.weight)
    shared = F.filter("shingles", lambda s: F.array_contains("window", s["hash"]))
    strangers = (F.size("window") - F.size(shared)) * F.log(F.lit(n + 1.0))
    alike = 2 * total(shared) / (total(F.col("shingles")) + total(shared) + strangers)
    found = pairs.select("doc_id", "item_id", "start", alike.alias("alike")).where(F.col("alike") >= similarity)
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("alike").alias("similarity"), F.min("start").alias("first_word")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns; rows without doc_id stay."""
    return docs.join(contaminated(docs, items).select("doc_id"), "doc_id", "left_anti")
