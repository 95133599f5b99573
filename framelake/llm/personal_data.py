"""Personal data in texts: weak labelers vote on spans, and their agreement trains a classifier.

Patterns propose spans. Those that meet the format rules of their kind always count. The others,
such as card-like numbers with a wrong check digit or spelled-out addresses, get votes from three
labelers: a stricter pattern, a gazetteer (issuers, area codes, domain endings) and the words before
them. Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler
is, and its soft labels train a logistic classifier that decides. All work on texts is done by
column expressions; only the small table of vote counts is brought together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.session import materialize
from framelake.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
LOCAL = "[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class Pattern:
    """A search pattern for one kind, with patterns by which the labelers vote on its matches."""

    kind: str
    search: str
    needs: str  # a cheap sign without which a text has no match
    strict: str
    gazetteer: str
    context: str


#: The format patterns. Possessive repeats and look-behinds keep the search linear in long runs.
FORMATS = (
    Pattern("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", ".", r"\.(?:com|org|net|edu|[a-z]{2})$", r"mail|contact|write|kontakt|correo|courriel"),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", rf"^{BYTE}(?:\.{BYTE}){{3}}$", r"^(?:10|127|172|192|169)\.", r"\bip\b|address|host|server|login|client"),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9][ -]?[0-9]", r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$", r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", r"card|visa|credit|karte|tarjeta|carte|payment"),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", ".", r"^\+(?:1|3[0-9]|4[0-9])", r"phone|call|tel|mobile|fax|llam|appel|ruf"),
)
#: Looser spellings; none of their matches counts without votes.
SPELLINGS = (
    Pattern("email", r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++", r"[\[(]at[\])]", r"[\[(]dot[\])]|\.", r"(?:com|org|net|edu|[a-z]{2})$", r"mail|contact|write|kontakt|correo|courriel"),
    Pattern("phone", r"(?<![0-9+.(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])", r"[0-9]{3}[ .-][0-9]{4}", r"^\([0-9]{3}\) |^([0-9]{3})-[0-9]{3}-", r"^\(?[2-9][0-9]{2}", r"phone|call|tel|mobile|fax|llam|appel|ruf"),
)
MATCH = "struct<start:int,stop:int,hit:string,before:string>"


def matches(text: Column, pattern: Pattern) -> Column:
    """All leftmost non-overlapping matches with their positions in characters and the text just before.

    Cutting the text at the matches gives the stretches between them, whose lengths give the positions.
    """
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern.search), F.lit(0)), F.split(text, pattern.search, -1)

    def place(done: Column, pair: Column) -> Column:
        start = done.at + F.length(pair.gap)
        stop = start + F.length(pair.hit)
        one = F.struct(start.alias("start"), stop.alias("stop"), pair.hit.alias("hit"), F.right(pair.gap, F.lit(40)).alias("before"))
        return F.struct(stop.alias("at"), F.concat(done.out, F.array(one)).alias("out"))

    pairs = F.zip_with(hits, F.slice(gaps, 1, F.size(hits)), lambda h, g: F.struct(h.alias("hit"), g.alias("gap")))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCH}>").alias("out"))
    return F.when(text.rlike(pattern.needs), F.aggregate(pairs, first, place, lambda done: done.out)).otherwise(
        F.array().cast(f"array<{MATCH}>")
    )


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 above 9; the sum must end in 0."""
    backwards = F.reverse(digits)
    digit = lambda i: F.substring(backwards, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + F.when(digit(i) > 9, digit(i) - 9).otherwise(digit(i)))
    return total % 10 == 0


def valid(kind: str, hit: Column) -> Column:
    """Whether a match meets the format rules of its kind."""
    n = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(FORMATS[1].strict)
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(_digits(hit))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _span(pattern: Pattern):
    """A function from a match to its span: start, kind, stop, whether it meets the format rules, votes."""

    def span(m: Column) -> Column:
        vote = lambda told, weight: F.when(told, weight).otherwise(0)
        votes = vote(m.hit.rlike(pattern.strict), 1) + vote(F.lower(m.hit).rlike(pattern.gazetteer), 2)
        votes += vote(F.lower(m.before).rlike(pattern.context), 4)
        base = valid(pattern.kind, m.hit) if pattern in FORMATS else F.lit(False)
        kind = F.lit(KINDS.index(pattern.kind))
        return F.struct(m.start.alias("start"), kind.alias("kind"), m.stop.alias("stop"), base.alias("base"), votes.alias("votes"))

    return span


def candidates(text: Column) -> Column:
    """All proposed spans of a text, by start and kind."""
    found = []
    for pattern in FORMATS + SPELLINGS:
        spans = F.transform(matches(text, pattern), _span(pattern))
        if pattern.kind == "card":  # shorter numbers are no cards whatever stands around them
            spans = F.filter(spans, lambda s: s.base | (s.stop - s.start >= 12))
        found.append(spans)
    return F.array_sort(F.concat(*found))


def reliabilities(counts: dict[tuple[int, int], int], rounds: int = 50) -> dict[tuple[int, int], float]:
    """Probability that a span is personal, per kind and vote pattern, by expectation-maximisation.

    A labeler's reliability is how often it votes for personal and for other spans. The first guess
    trusts the majority; one pseudo-count each keeps rare patterns from certainty.
    """
    chance = {key: (key[1].bit_count() + 0.5) / 4 for key in counts}
    for _ in range(rounds if counts else 0):
        share, votes = {}, {}
        for kind in {k for k, _ in counts}:
            own = [(v, n, chance[k, v]) for (k, v), n in counts.items() if k == kind]
            for truth in (0, 1):
                weight = [(v, n * (p if truth else 1 - p)) for v, n, p in own]
                total = sum(w for _, w in weight)
                share[kind, truth] = (total + 1) / (sum(n for _, n, _ in own) + 2)
                for b in range(3):
                    votes[kind, truth, b] = (sum(w for v, w in weight if v >> b & 1) + (2 if truth else 1)) / (total + 3)
        for kind, v in counts:
            like = [share[kind, t] * math.prod(votes[kind, t, b] if v >> b & 1 else 1 - votes[kind, t, b] for b in range(3)) for t in (0, 1)]
            chance[kind, v] = like[1] / sum(like)
    return chance


def _features(kind: int, votes: int) -> list[float]:
    return [1.0, *(float(kind == k) for k in range(1, len(KINDS))), *(float(votes >> b & 1) for b in range(3)), float(votes.bit_count() > 1)]


def train(counts: dict[tuple[int, int], int], soft: dict[tuple[int, int], float], steps: int = 2000) -> list[float]:
    """Weights of a logistic classifier over kind and votes, fitted to the soft labels."""
    rows = [(_features(*key), n, soft[key]) for key, n in sorted(counts.items())]
    weights, total = [0.0] * 8, sum(n for _, n, _ in rows) or 1
    for _ in range(steps if rows else 0):
        slope = [1e-4 * w for w in weights]
        for x, n, p in rows:
            error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - p
            slope = [s + n / total * error * a for s, a in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def find(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per input row: counts of the spans that meet the format rules, their checksum, and all spans.

    Spans are written ``kind:start:end`` in characters, end exclusive, by start and then kind. Spans
    that only the classifier accepts (probability ``least``) never overlap one that meets the rules. Null texts are empty;
    other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(docs.select("doc_id", candidates(text).alias("found")))
    weak = rows.select(F.explode("found").alias("s")).where("not s.base").groupBy("s.kind", "s.votes").count()
    counts = {(r.kind, r.votes): r["count"] for r in weak.collect()}
    weights = train(counts, reliabilities(counts))
    chance = lambda kind, votes: 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, _features(kind, votes)))))
    accepted = [8 * kind + votes for kind in range(len(KINDS)) for votes in range(8) if counts and chance(kind, votes) >= least]

    base = F.filter("found", lambda s: s.base)
    apart = lambda s: ~F.exists("base", lambda b: (b.start < s.stop) & (s.start < b.stop))
    added = lambda s: s.base | ((s.kind * 8 + s.votes).isin(accepted) & apart(s)) if accepted else s.base
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.stop)), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s.kind == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    return rows.withColumn("base", base).select(
        "doc_id", *map(count, range(len(KINDS))), F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.filter("found", added)).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find(table(spark, data_dir, "documents"))
