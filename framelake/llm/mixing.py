"""Mixing sources to target weights by temperature.

The weight of a source is its share of all tokens raised to an exponent between 0 (all sources
alike) and 1 (natural shares), normalised. The exponent is narrowed down until the weights reach a
wanted entropy, without repeating any source more often than allowed. Each source then gives its
part of the token budget from permutations of its blocks, pass after pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.session import materialize
from framelake.sources.tables import table

STEPS = 64
ROUNDS = 5


def token_count(text: str = "text") -> Column:
    """Tokens of a text as a quarter of its UTF-8 bytes: a cheap measure for any script that is never 0."""
    return F.greatest(F.ceil(F.octet_length(text) / 4), F.lit(1)).cast("bigint")


def _measures(sources: DataFrame, exponents: list[float], budget: int | None) -> list:
    """For each exponent: entropy of the weights over its maximum, and the most often repeated source's passes."""
    tried = sources.withColumn("x", F.explode(F.array(*[F.lit(float(x)) for x in exponents])))
    part = F.pow("share", "x")
    sums = tried.groupBy("x").agg(
        F.sum(part).alias("z"), F.sum(part * F.log("share")).alias("l"), F.min("share").alias("low"),
        F.max("share").alias("high"), F.sum("tokens").alias("n"), F.count("*").alias("sources"),
    )
    found = []
    for r in sums.orderBy("x").collect():
        entropy = math.log(r.z) - r.x * r.l / r.z
        most = r.low ** (r.x - 1) / r.z * budget / r.n if budget else (r.low / r.high) ** (r.x - 1)
        found.append((r.x, entropy / math.log(r.sources) if r.sources > 1 else 1.0, most))
    return found


def exponent(sources: DataFrame, entropy: float, most_passes: float, budget: int | None = None) -> float:
    """The largest exponent whose weights reach ``entropy`` (of its maximum, 0 to 1).

    If that repeats a source more than ``most_passes`` times, the smallest exponent that doesn't.
    ``sources`` has a row with ``tokens`` and ``share`` for every source.
    """
    enough = lambda m: m[1] >= entropy
    repeats = lambda m: m[2] > most_passes * (1 + 1e-9)
    answers = []
    for low_side in (enough, repeats):
        low, high = 0.0, 1.0
        for _ in range(ROUNDS):
            found = _measures(sources, [low + (high - low) * i / STEPS for i in range(STEPS + 1)], budget)
            if not found or low_side(found[-1]):
                low = high
                break
            below = [m[0] for m in found if low_side(m)]
            if not below:
                high = low
                break
            low, high = max(below), min(m[0] for m in found if m[0] > max(below))
        answers.append(high if low_side is repeats else low)
    return max(answers)


def mix(
    docs: DataFrame,
    tokens: Column | None = None,
    entropy: float = 0.9,
    most_passes: float = 4.0,
    budget: int | None = None,
    block_tokens: int = 1 << 20,
    seed: int = 7,
) -> DataFrame:
    """``docs`` as the mixture holds them: all columns, ``pass``, ``position`` and ``weight`` (of the source).

    An added column takes underscores after its name as long as ``docs`` has a column of that name.

    ``position`` rises from 0 to 1 along the mixture; sorted by it, every stretch holds the sources
    at their weights. ``budget`` is the number of tokens of the whole mixture; by default it is the
    smallest at which every document appears at least once. A document belongs to the mixture if it
    starts within its source's budget. A null source is a source of its own, null texts count one
    token, repeated rows are mixed as rows of their own, and an empty table gives an empty result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    size = tokens if tokens is not None else token_count()
    doc_id = F.xxhash64("doc_id", *[c for c in ("text",) if c in docs.columns])
    rows = docs.select(
        row.alias("row"), size.alias("size"), doc_id.alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("from"),
    )
    sources = materialize(rows.groupBy("from").agg(F.sum("size").alias("tokens")))
    total = sources.agg(F.sum("tokens")).first()[0]
    sources = sources.withColumn("share", F.col("tokens") / F.lit(total))
    x = exponent(sources, entropy, most_passes, budget)
    parts = sources.select("*", F.pow("share", F.lit(x)).alias("part"))
    z, n, high = parts.agg(F.sum("part"), F.sum("tokens"), F.max("share")).first()
    whole = budget or (n or 0) * (high or 1.0) ** (1 - x) * (z or 1.0)
    wanted = F.col("weight") * F.lit(float(whole))
    parts = parts.select("from", "tokens", (F.col("part") / F.lit(z or 1.0)).alias("weight"))
    parts = parts.select("*", (F.round(wanted) if budget else F.greatest(F.round(wanted), "tokens")).cast("bigint").alias("budget"))
    parts = parts.withColumn("blocks", F.ceil(F.col("tokens") / block_tokens))

    placed = rows.join(parts.select("from", "blocks"), "from")
    placed = placed.withColumn("block", F.pmod("key", "blocks")).drop("blocks")
    sizes = placed.groupBy("from", "block").agg(F.sum("size").alias("block_size")).join(parts, "from")
    passes = sizes.withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("budget") / F.col("tokens")) - 1, F.lit(0)).cast("int"))))
    order = Window.partitionBy("from", "pass").orderBy(F.xxhash64("from", "block", "pass", F.lit(seed)), "block")
    before = F.coalesce(F.sum("block_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passes = passes.withColumn("start", F.col("pass") * F.col("tokens") + before).where("start < budget")
    visits = passes.groupBy("from", "block").agg(F.collect_list(F.struct("pass", "start", "budget", "weight")).alias("visits"))

    laid = placed.join(visits, ["from", "block"]).select("*", F.explode("visits").alias("v")).drop("visits").select("*", "v.*")
    inner = Window.partitionBy("from", "block", "pass").orderBy(F.xxhash64("key", "pass", F.lit(seed)), "key")
    at = F.col("start") + F.coalesce(F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    laid = laid.withColumn("at", at).where("at < budget")
    taken = {c.lower() for c in docs.columns}
    added = {"pass": F.col("pass"), "position": F.col("at") / F.col("budget"), "weight": F.col("weight")}
    names = {name: next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n not in taken) for name in added}
    return laid.select("row.*", *[value.alias(names[name]) for name, value in added.items()])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixture of all sources holds, how often, and where."""
    docs = table(spark, data_dir, "documents")
    return mix(docs.select("doc_id", "source", token_count().alias("n_tokens")), F.col("n_tokens"))
