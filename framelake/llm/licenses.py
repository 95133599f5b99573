"""License scan: a positional index of rare licence words, checked against key phrases.

A notice is a known run of words. The index lists the notices' rarest words, by how few documents
hold them, with their positions. A file looks up only these words; where all rare words of a notice
agree on its start, its key phrases are verified word by word. The remaining words of a notice may
differ and only lower the score. Everything runs as column expressions, without a shuffle of texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.sources.tables import table

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A run of words that names a licence; ``keys`` are the phrases in it that must stand exactly."""

    label: str
    text: str
    keys: tuple[str, ...] = ()
    base: bool = False
    words: list[str] = field(init=False, repr=False)

    def __post_init__(self):
        object.__setattr__(self, "words", self.text.split())

    def key_places(self) -> list[tuple[int, list[str]]]:
        """Position and words of every key phrase; the whole notice if it names none."""
        places = []
        for key in (k.split() for k in self.keys or (self.text,)):
            places.append((next(i for i in range(len(self.words)) if self.words[i : i + len(key)] == key), key))
        return places

    def rarest(self, idf: dict[str, float], most: int) -> list[int]:
        """Positions of the rarest words among those that must stand exactly."""
        fixed = {at + i for at, key in self.key_places() for i in range(len(key))}
        return sorted(fixed, key=lambda i: (-idf[self.words[i]], i))[:most]


#: Short phrases that name a licence by themselves.
PHRASES = (
    Notice("mit", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", base=True),
)
#: How file headers name a version of the GPL, with and without the choice of later ones.
GPL_HEADER = "gnu general public license as published by the free software foundation"
#: Openings and references of common licences.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("permission is hereby granted free of charge",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("redistribution and use in source and binary forms",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", ("permission to use copy modify",)),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("gpl-2", "gnu general public license version 2"),
    *(
        Notice(f"gpl-{n}", f"{GPL_HEADER} {either}version {n} of the license", (GPL_HEADER, f"version {n} of the license"))
        for n in (2, 3) for either in ("either ", "")
    ),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl-3", "gnu affero general public license"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("mpl-2", "mozilla public license v 2"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by", "creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


def words_of(text: Column) -> Column:
    """Words of a text: digits, letters and everything beyond ASCII, with A to Z in lower case.

    The Kelvin sign and the dotted capital I would turn into ASCII letters; another sign takes their place.
    """
    plain = F.coalesce(text.cast("string"), F.lit(""))
    for sign in ("K", "İ"):
        plain = F.replace(plain, F.lit(sign), F.lit("¤"))
    return F.array_remove(F.split(F.lower(plain), BREAKS), "")


def rarity(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all of ``docs``."""
    vocabulary = sorted({w for n in notices for w in n.words})
    own = F.array_intersect(F.array(*map(F.lit, vocabulary)), words_of(F.col("text")))
    held = dict.fromkeys(vocabulary, 0)
    total = docs.count()
    for r in docs.select(F.explode(own).alias("word")).groupBy("word").count().collect():
        held[r.word] = r["count"]
    return {w: math.log((total + 1) / (n + 1)) + 1e-6 for w, n in held.items()}


def scan(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, rare_words: int = 2) -> DataFrame:
    """One row per input row with the places of base notices, all labels and the best score.

    ``rare_words`` words of each notice are indexed. ``first_word`` and ``last_word`` are the smallest
    and largest start of a base notice, counted in words from 0, else null. ``score`` is the share of
    the best notice's words at their place, weighted by rarity. A null text has no words; other
    columns are ignored; an empty table gives an empty result.
    """
    idf = rarity(docs, notices)
    index, entries = [], []
    for number, notice in enumerate(notices):
        ranked = notice.rarest(idf, rare_words)
        index.append(F.struct(F.lit(notice.words[ranked[0]]).alias("word"), F.lit(number).alias("notice"), F.lit(ranked[0]).alias("at")))
        placed = lambda i: F.struct(F.lit(i).alias("at"), F.lit(notice.words[i]).alias("word"), F.lit(idf[notice.words[i]]).alias("idf"))
        keys = [F.struct(F.lit(at).alias("at"), F.array(*map(F.lit, key)).alias("words")) for at, key in notice.key_places()]
        entries.append(F.struct(
            F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"), F.array(*map(placed, ranked)).alias("rare"),
            F.array(*keys).alias("keys"), F.array(*map(placed, range(len(notice.words)))).alias("words"),
            F.lit(sum(idf[w] for w in notice.words)).alias("whole"),
        ))
    postings, known = F.array(*index), F.array(*entries)
    looked_up = sorted({notice.words[notice.rarest(idf, 1)[0]] for notice in notices})

    words = F.col("words")
    hits = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(looked_up), i)))
    starts = lambda i: F.transform(
        F.filter(postings, lambda p: p.word == F.get(words, i)), lambda p: F.struct(p.notice.alias("notice"), (i - p.at).alias("start"))
    )
    holds = lambda place: lambda r: F.coalesce(F.get(words, place.start + r.at) == r.word, F.lit(False))

    def verified(place: Column) -> Column:
        notice = F.get(known, place.notice)
        whole_key = lambda k: F.slice(words, place.start + k.at + 1, F.size(k.words)) == k.words
        return (place.start >= 0) & F.forall(notice.rare, holds(place)) & F.forall(notice.keys, whole_key)

    def found(place: Column) -> Column:
        notice = F.get(known, place.notice)
        share = F.aggregate(F.filter(notice.words, holds(place)), F.lit(0.0), lambda a, w: a + w.idf) / notice.whole
        return F.struct(place.start.alias("start"), notice.label.alias("label"), notice.base.alias("base"), F.least(share, F.lit(1.0)).alias("score"))

    rows = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    rows = rows.select("doc_id", "words", F.flatten(F.transform(hits, starts)).alias("places"))
    rows = rows.select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.transform(F.filter("places", verified), found).alias("found"))
    base = F.filter("found", lambda f: f.base)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f.label))), ",")
    at = F.transform(base, lambda f: f.start)
    return rows.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(at).cast("bigint").alias("first_word"),
        F.array_max(at).cast("bigint").alias("last_word"), labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f.score)), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan(table(spark, data_dir, "documents"))
