"""Merkle manifest against a plain construction of the trees."""

import hashlib
import zlib

import pytest

from framelake.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string, tree int"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, bump=0):
    n = None if row[3] is None else row[3] + bump
    values = [None if v is None else str(v) for v in (row[0], row[1], row[2], n, row[4])]
    return h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def parents(nodes, arity):
    return [h("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)]


def proof(nodes, place, arity):
    """Siblings before and after, level by level, and the root."""
    steps = []
    while len(nodes) > 1:
        first = place - place % arity
        steps.append((nodes[first:place], nodes[place + 1 : first + arity]))
        nodes, place = parents(nodes, arity), place // arity
    return steps, nodes[0]


def plain(rows, arity=2, tampered=lambda row: False):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {}
    for g in names:
        ordered = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        leaves[g] = ordered, [leaf_of(r) for r in ordered]
    subroots = [proof(leaves[g][1], 0, arity)[1] for g in names]
    out = []
    for i, g in enumerate(names):
        above, root = proof(subroots, i, arity)
        for place, r in enumerate(leaves[g][0]):
            steps = proof(leaves[g][1], place, arity)[0] + above
            own = leaf_of(r, int(tampered(r)))
            for before, after in steps:
                own = h("".join(before) + own + "".join(after))
            siblings = h("".join("".join(b) + "".join(a) for b, a in steps))
            out.append((r[0], leaf_of(r), subroots[i], root, siblings, own, own == root))
    return out


def key(r):
    return tuple(str(v) for v in r)


def altered(row):
    return row[3] is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0


@pytest.mark.parametrize("levels,arity", [(2, 2), (12, 2), (1, 3)])
def test_equals_plain_trees(spark, levels, arity):
    """Groups of many sizes, repeated rows, nulls, clashing columns, and several rounds of blocks."""
    rows = []
    for lang, n in (("a", 37), ("b", 1), (None, 5), ("é", 16), ("", 2), ("z", 17)):
        rows += [(100 * len(rows) + i * 3, f"s{i % 3}", lang, i, "tëxt " * (i % 4), "x", 1) for i in range(n)]
    rows += [(None, None, "a", None, None, None, None)] * 2 + [(7, "s", "a", 7, "", "x", 1)] * 3 + [(7, "s", "a", 8, "", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    f = manifest.F
    changed = f.when(f.crc32(f.col("doc_id").cast("string")) % 7 == 0, f.col("n_chars") + 1).otherwise(f.col("n_chars"))
    got = manifest.prove(docs, found={"n_chars": changed}, levels=levels, arity=arity).collect()
    want = plain(rows, arity, altered)
    assert sorted(map(key, got)) == sorted(map(key, want))
    assert {r.verified for r in got} == {True, False}


def test_one_row_and_none(spark):
    one = [(3, "s", None, 4, "text", None, None)]
    assert sorted(map(tuple, manifest.prove(spark.createDataFrame(one, SCHEMA)).collect())) == plain(one)
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).collect() == []


def test_all_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")
    got = manifest.checked_documents(spark, small_dir).collect()
    assert sorted(map(key, got)) == sorted(map(key, plain([tuple(r) for r in docs.collect()], 2, altered)))
