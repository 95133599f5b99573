"""SimHash groups against a comparison of all pairs."""

import random

import xxhash

from framelake.llm import near_duplicates as nd
from framelake.llm.components import components

WORDS = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "zeta", "eta", "iota"]


def plain_simhash(text, shingle=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most):
    """prints: doc_id -> fingerprint; the smallest doc_id each reaches by near pairs."""
    left, out = set(prints), {}
    while left:
        first = min(left)
        group, todo = set(), [first]
        while todo:
            x = todo.pop()
            if x in left:
                left.discard(x)
                group.add(x)
                todo += [y for y in left if (prints[x] ^ prints[y]).bit_count() <= most]
        out |= dict.fromkeys(group, first)
    return out


def made_texts():
    """Texts invented for the test: originals, copies with one word changed, and odd rows."""
    rng = random.Random(5)
    rows = [None, "", " \t\n", "One", "ONE", "eins zwei", "Ünïcode word STAYS one", "a " * 3000]
    for _ in range(60):
        words = rng.choices(WORDS, k=rng.randint(5, 300))
        rows.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append(" ".join(words))
    return rows


def test_groups_equal_all_pairs(spark):
    texts = dict(enumerate(made_texts(), 10))
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, fp string")
    prints = {k: plain_simhash(t) for k, t in texts.items()}
    got = {r.doc_id: r for r in nd.duplicate_groups(docs).collect()}
    assert {k: r.fp % 2**64 for k, r in got.items()} == prints
    assert {k: r.component_id for k, r in got.items()} == plain_groups(prints, 4)


def test_links_of_dense_and_chained_fingerprints(spark):
    rng = random.Random(7)
    prints = set()
    for _ in range(30):
        x = rng.getrandbits(64)
        for _ in range(12):
            prints.add(x)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << b
    prints = dict(enumerate(sorted(prints)))
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    for most in (0, 1, 3, 4, 7):
        rows = spark.createDataFrame([(signed(v),) for v in prints.values()], "fp long")
        for limit in (nd.PAIRS_PER_TASK, 2):
            roots = {r.node: r.root for r in components(nd.near_links(rows, most, limit)).collect()}
            got = {}
            for k, v in prints.items():
                got.setdefault(roots.get(signed(v), signed(v)), set()).add(k)
            want = {}
            for k, first in plain_groups(prints, most).items():
                want.setdefault(first, set()).add(k)
            assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_one_document_per_group_stays(spark):
    docs = spark.createDataFrame(
        [(3, "same text here for all", "a"), (1, "same text here for all", "b"), (2, "another one", None), (None, None, "c")],
        "doc_id long, text string, component_id string",
    )
    kept = nd.keep_one_per_group(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "c"), (1, "b"), (2, None)]
    assert nd.duplicate_groups(docs.limit(0)).count() == 0
