"""Token files against the tokenizer itself, and round trips of the pair grammar."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from framelake.llm import token_files as tf

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    return [
        None, "", " ", "\n", "a", " lead", "trail ", "two  spaces", "tab\t and space", "it's Ünïcode, don't 've 's  x",
        "end\n next", "a<|endoftext|>b <|endoftext|>", "code:\n    if x:\n        y = 1", "x" * 20000, "ab " * 5000,
        "non\u00a0breaking \u2003em \u3000wide", "\x1c odd \x85 control", "emoji 🙂 🙂🙂 done",
    ]


def test_pair_grammar_round_trip():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 5000, 60000):
        ids = rng.integers(0, 9, n).astype("<u4") ** 2
        for data in (ids, np.zeros(n, "<u4"), np.tile(ids[:50], 1 + n // 50)[:n]):
            symbols, rules = tf.compress(data, 100, least=4)
            pairs = np.stack([symbols[:-1], symbols[1:]], 1)
            assert n < 2 or np.unique(pairs, axis=0, return_counts=True)[1].max(initial=0) < 4
            lengths = tf.rule_lengths(rules, 100).astype("<u4")
            rounds, stored = [len(r) for r in rules], b"".join(r.tobytes() for r in rules)
            block = tf.Block(100, True, symbols.astype("<u4").tobytes(), rounds, stored, lengths.tobytes())
            assert (block.ids(0, n) == data).all()
            for _ in range(20):
                a, b = sorted(rng.integers(0, n + 1, 2))
                assert (block.ids(a, b) == data[a:b]).all()
            if n > 5000:
                assert len(symbols) < n / 2


def test_pieces_equal_direct_encoding():
    """Words of every kind of letter, marks, digits and apostrophes, each after a space."""
    rng = random.Random(6)
    with open(FILE, encoding="utf-8") as f:
        encoder = tf.Encoder(f.read())
    assert encoder.knows_words
    letters = "etaoinshrTHEéÈñßÿİıǅдЖ中文אشªʰ\u0301\U00010400"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(4000)]
    words = [w + rng.choice(["", "", ",", ".", "!?", "'s", "7", "-", "…", ":"]) for w in words]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(200)]
    for text, got in zip(texts, encoder.ids(tf.pa.array(texts))):
        assert np.frombuffer(got, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_files_equal_direct_encoding(spark, tmp_path):
    rng = random.Random(1)
    texts = odd_texts() + [" ".join(rng.choices(["alpha", "beta,", "gamma\nx", "δέλτα"], k=300)) for _ in range(40)]
    ids = rng.sample(range(-50, 10**12), len(texts) - 2) + [None, 7]
    docs = spark.createDataFrame(list(zip(ids, texts, ["s"] * 99)), "doc_id long, text string, shard string")
    tf.write_token_files(docs.repartition(5), str(tmp_path / "t"), FILE, block_ids=3000)
    got = {r.doc_id: tuple(r)[1:] for r in tf.read_token_files(spark, str(tmp_path / "t")).collect()}
    tokenizer, start, want = Tokenizer.from_file(FILE), 0, {}
    for doc_id, text in sorted(zip(ids, texts), key=lambda x: (x[0] is not None, x[0] or 0)):
        own = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[doc_id] = (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert got == want


def test_whole_table(spark, tiny_dir):
    rows = tf.document_tokens(spark, tiny_dir).orderBy("doc_id").collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    tokenizer, start = Tokenizer.from_file(FILE), 0
    assert [r.doc_id for r in rows] == sorted(docs)
    for r in rows:
        own = np.array([*tokenizer.encode(docs[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_files(docs, str(tmp_path / "t"), FILE)
    assert tf.read_token_files(spark, str(tmp_path / "t")).count() == 0
