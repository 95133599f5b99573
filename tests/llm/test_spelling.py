"""Spelling variants against comparing all pairs of words."""

import random
import re
import zlib
from collections import Counter

from framelake.llm import spelling


def one_apart(a, b):
    """Exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts, more=10):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= more * counts[w] else None
    out = []
    for w in counts:
        root = w
        while forms[root] is not None:
            root = forms[root]
        out.append((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return out


def key(row):
    return tuple(str(v) for v in row)


def made_up_words(count, seed):
    """Words of a few syllables, many of them anagrams, and their misspellings."""
    rng = random.Random(seed)
    words = set()
    while len(words) < count:
        word = "".join(rng.choice(["th", "on", "er", "né", "aa", "st", "ÿ"]) for _ in range(rng.randint(4, 6)))
        at = rng.randrange(len(word))
        for w in (word, word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "e" + word[at + 1 :]):
            if len(w) >= 7:
                words.add(w)
    return {w: int(10 ** rng.uniform(0.3, 4)) for w in sorted(words)}


def test_equals_all_pairs(spark):
    counts = made_up_words(900, 5)
    counts.update({"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000, "q" * 3000: 7, "q" * 2999: 70})
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(4)
    got = spelling.variants(words).collect()
    assert sorted(map(key, got)) == sorted(map(key, plain(counts)))
    assert {r.word: r.root for r in got}["abcdefg"] == "abcdefghij"
    assert spelling.variants(words.where("false")).collect() == []


def test_near_words_share_a_signature():
    rng = random.Random(2)
    for word in [*made_up_words(300, 8), *["abcdefg"] * 99]:
        at, kind = rng.randrange(len(word)), rng.randrange(2)
        other = word[:at] + rng.choice("etaézx") + word[at + kind :]
        if len(other) >= 7:
            rows, signed = spelling.signatures([word, other])
            assert set(signed[rows == 0].tolist()) & set(signed[rows == 1].tolist())


def counted(rows):
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            found[word] += 1
    return {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}


def test_words_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_COUNTED", 3)
    rows = [(1, "Überraschung ÜBERRASCHUNG überraschung"), (2, None), (3, ""), (4, "a1 b2 " * 999 + "Straßenbahn " * 50), (5, "x" * 100_000)]
    rows += [(i, "Repeated words, REPEATED sentences; nothing else. " * 3) for i in range(6, 80)] + [(6, "Repeated words")] * 2
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id bigint, text string, n int, word string").repartition(3)
    got = spelling.count_words(docs, spelling.drop_letters).where("n >= 2")
    assert {r.word: r.n for r in got.collect()} == counted(rows)
    assert spelling.count_words(docs.where("false")).collect() == []


def test_all_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()
    want = plain(counted([tuple(r) for r in docs]))
    assert sorted(map(key, spelling.document_words(spark, tiny_dir).collect())) == sorted(map(key, want))
