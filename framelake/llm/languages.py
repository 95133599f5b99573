"""Language identification by fusing evidence: the text, its declared language, its host and address suffix.

A small model of byte trigrams, fitted on a bounded sample of the texts of every declared language, gives
the likelihood of each text. Grouped sums of these findings over the whole table then tell how far
declared languages can be trusted and which languages a host publishes; the prior of a host leans on
that of its address suffix, and this on the whole table. Bayes' rule joins the three per document.

Texts in none of these languages have a class of their own, in which letters follow each other by
chance: the trigrams of a language fit its own texts better than that, and those of others worse.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.session import materialize
from framelake.sources.tables import table

CLASSES = 32
AT_ONCE = 1 << 20
DRAWS = 1 << 40
#: Share of texts in unknown languages that is expected before any text is read, and how much one trigram
#: can speak for them: a single rare one must not outweigh all other evidence.
UNKNOWN, MOST = 0.001, 4.0


def _letter_classes() -> np.ndarray:
    """Class of every byte: 0 for anything but letters, 1 to 26 for a to z in either case, 27 to 31 beyond ASCII."""
    classes = np.zeros(256, np.int32)
    for first in b"aA":
        classes[first : first + 26] = np.arange(1, 27)
    classes[128:] = 27 + np.arange(128) % 5
    return classes


LETTERS = _letter_classes()


def trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Numbers of all letter trigrams of a text, in slices of bounded size; 0 stands for none."""
    text = b" " + text + b" "
    for at in range(0, len(text) - 2, AT_ONCE):
        x = LETTERS[np.frombuffer(text[at : at + AT_ONCE + 2], np.uint8)]
        yield x[:-2] * CLASSES**2 + x[1:-1] * CLASSES + x[2:]


def per_language(values: dict[str, object], kind: str) -> Column:
    """The value of each row's declared language, null for others; a literal of any number of languages."""
    return F.from_json(F.lit(json.dumps(values)), f"map<string,{kind}>")[F.col("declared")]


def by_chance(found: np.ndarray) -> np.ndarray:
    """Log-likelihood of every trigram if its letters are independent: half as common as in ``found``, half alike."""
    last = (found / np.maximum(found.sum(axis=0), 1)).sum(axis=1).reshape(-1, CLASSES).sum(axis=0)
    letters = np.log((last / max(last.sum(), 1e-9) + 1 / CLASSES) / 2)
    return (letters[:, None, None] + letters[:, None] + letters).ravel()


def fit(docs: DataFrame, training_rows: int = 4000) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All declared languages, log-likelihood ratios per trigram, and each language's share of the declared rows.

    The ratios and shares have one more column than there are languages, for all unknown ones.
    ``docs`` has columns ``doc_id``, ``text`` (binary) and ``declared``. About ``training_rows`` rows of
    each language are read, at least one, drawn by a hash of doc_id and text.
    """
    known = docs.where("declared is not null and length(text) > 0")
    known = known.select("text", "declared", F.pmod(F.xxhash64("doc_id", "text"), F.lit(DRAWS)).alias("draw"))
    held = {r.declared: r for r in known.groupBy("declared").agg(F.count("*").alias("rows"), F.min("draw").alias("first")).collect()}
    names = sorted(held)
    if not names:
        return [], np.zeros((CLASSES**3, 0), np.float32), np.zeros(0)
    last = {n: max(r.first, min(DRAWS, DRAWS * training_rows // r.rows)) for n, r in held.items()}
    sample = known.where(F.col("draw") <= per_language(last, "bigint"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, name in zip(batch["text"], batch["declared"]):
                own = counts.setdefault(name.as_py(), np.zeros(CLASSES**3, np.int64))
                for part in trigrams(text.as_py()):
                    own += np.bincount(part, minlength=CLASSES**3)
        for name, own in counts.items():
            seen = np.nonzero(own)[0]
            yield pa.RecordBatch.from_pydict({"declared": pa.array([name] * len(seen), pa.string()), "trigram": pa.array(seen), "n": pa.array(own[seen])})

    counted = sample.select("text", "declared").mapInArrow(count, "declared string, trigram bigint, n bigint")
    found = np.zeros((CLASSES**3, len(names)))
    sums = counted.groupBy("declared", "trigram").agg(F.sum("n").alias("n")).toArrow()
    column = {n: i for i, n in enumerate(names)}
    found[sums["trigram"].to_numpy(), [column[n] for n in sums["declared"].to_pylist()]] = sums["n"].to_numpy()
    every = found.sum(axis=1) + 1.0
    logs = np.log((found + 2 * every[:, None] / every.sum() * 100) / (found.sum(axis=0) + 200))
    logs = np.column_stack([logs, np.minimum(by_chance(found), logs.max(axis=1) + MOST)])
    logs -= np.log(every / every.sum())[:, None]
    logs[0] = 0
    rows = np.array([held[n].rows for n in names], float)
    return names, logs.astype(np.float32), np.append(rows / rows.sum() * (1 - UNKNOWN), UNKNOWN)


def text_evidence(docs: DataFrame, logs: np.ndarray, weight: int = 60) -> DataFrame:
    """Per row its log-likelihood for every language, and its number of trigrams.

    Neighbouring trigrams repeat each other, so a text counts like ``weight`` independent ones at most.
    """
    kept = [f for f in docs.columns if f != "text"]
    schema = ", ".join(f"`{f}` {docs.schema[f].dataType.simpleString()}" for f in kept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = np.zeros((batch.num_rows, logs.shape[1])), np.zeros(batch.num_rows, np.int64)
            for i, text in enumerate(batch["text"]):
                for part in trigrams(text.as_py() or b""):
                    seen = np.bincount(part, minlength=CLASSES**3) if len(part) > CLASSES**3 else None
                    sums[i] += seen @ logs if seen is not None else logs[part].sum(axis=0)
                    counts[i] += np.count_nonzero(part)
            sums *= (np.minimum(counts, weight) / np.maximum(counts, 1))[:, None]
            yield pa.RecordBatch.from_arrays(
                [*(batch[f] for f in kept), pa.array(list(sums), pa.list_(pa.float64())), pa.array(counts)], [*kept, "likelihood", "trigrams"]
            )

    return docs.mapInArrow(score, f"{schema}, likelihood array<double>, trigrams bigint")


def normalised(logs: Column) -> Column:
    """Probabilities from an array of logarithms."""
    parts = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(parts, lambda x: x / F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))


def _sums(column: str, n: int) -> Column:
    return F.array(*[F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0)) for i in range(n)])


def _smoothed(counts: Column, prior: Column, strength: float) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, prior, lambda c, p: (c + strength * p) / (total + strength))


def identify(
    docs: DataFrame,
    text: str = "text",
    declared: str = "lang",
    host: str = "source",
    training_rows: int = 4000,
    strength: float = 20.0,
    least: float = 0.5,
) -> DataFrame:
    """``doc_id, language, probability, text_language, declared, accepted`` for every row of ``docs``.

    ``host`` names a column with a host; the part behind its last dot is the address suffix. Missing
    declared languages and hosts add no evidence of their own. Texts most likely in a language that no
    row declares have a null language. A row is accepted if its text has letters and its language
    reaches the probability ``least``; null, empty and letterless texts are not. Without any declared language in the table all languages are null. Other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
        F.lower(F.trim(F.col(declared))).alias("declared"), F.lower(F.col(host).cast("string")).alias("host"),
    )
    names, logs, shares = fit(rows, training_rows)
    n = len(names) + 1  # the last class is for unknown languages
    if not names:
        nothing = F.lit(None).cast("string")
        return rows.select("doc_id", nothing.alias("language"), F.lit(0.0).alias("probability"), nothing.alias("text_language"), "declared", F.lit(False).alias("accepted"))
    # Where texts fit several languages alike, as with a rare misspelt name of a common one, the common one counts.
    usual = F.array(*map(F.lit, np.log(shares).tolist()))
    scored = text_evidence(rows, logs).withColumn("found", normalised(F.zip_with("likelihood", usual, lambda a, b: a + b)))
    scored = materialize(scored.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)))
    none = F.array(*[F.lit(0.0)] * n)
    read = scored.withColumn("found", F.when(F.col("trigrams") > 0, F.col("found")).otherwise(none))

    everywhere = [v + p for v, p in zip(read.agg(_sums("found", n).alias("c")).first().c, shares.tolist())]
    whole = F.array(*[F.lit(v / sum(everywhere)) for v in everywhere])
    suffixes = read.where("host is not null").groupBy("suffix").agg(_sums("found", n).alias("c"))
    hosts = read.where("host is not null").groupBy("host", "suffix").agg(_sums("found", n).alias("c"))
    suffixes = suffixes.select("suffix", _smoothed(F.col("c"), whole, strength).alias("above"))
    hosts = hosts.join(suffixes, "suffix").select("host", _smoothed(F.col("c"), F.col("above"), strength).alias("prior"))

    said = read.where(F.col("declared").isNotNull() & (F.col("trigrams") > 0)).groupBy("declared").agg(_sums("found", n).alias("c")).collect()
    counts = np.ones((n - 1, n))  # declared by true language
    for r in said:
        counts[names.index(r.declared)] += r.c
    trust = np.log(counts / counts.sum(axis=0))
    claims = per_language(dict(zip(names, trust.tolist())), "array<double>")

    joined = scored.join(hosts, "host", "left")
    evidence = F.zip_with("likelihood", F.coalesce(claims, none), lambda a, b: a + b)
    evidence = F.zip_with(evidence, F.coalesce("prior", whole), lambda a, b: a + F.log(b))
    languages = F.array(*map(F.lit, [*names, None]))
    best = lambda column, top: F.element_at(languages, F.array_position(column, top).cast("int"))
    joined = joined.withColumn("fused", normalised(evidence)).withColumn("probability", F.array_max("fused"))
    language = best(F.col("fused"), F.col("probability"))
    return joined.select(
        "doc_id", language.alias("language"), "probability",
        F.when(F.col("trigrams") > 0, best(F.col("found"), F.array_max("found"))).alias("text_language"), "declared",
        ((F.col("trigrams") > 0) & language.isNotNull() & (F.col("probability") >= least)).alias("accepted"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) in the form that ``identify`` reads: text, declared language and host."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return pages.select(
        F.col("page_id").alias("doc_id"), visible.alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1), F.lit("")).alias("lang"),
        F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.lit("")).alias("source"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with its probability."""
    return identify(table(spark, data_dir, "documents"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language was found, with all their columns; rows without doc_id stay."""
    rejected = identify(docs).where("not accepted").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
