"""Token-id files: texts become token ids, compressed by a grammar of repeated pairs.

Documents are written in ascending doc_id order as blocks of whole documents. A block replaces
its most frequent neighbouring id pairs by new symbols, again and again, and keeps the resulting
sequence, the rules and the number of ids each rule stands for. The lengths say which symbols hold
any wanted stretch of ids, so a reader expands only those. Blocks are rows of a Parquet table and
can lie in any store that Spark reaches.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.session import scratch_location
from framelake.sources.tables import table

BLOCK_IDS = 1 << 20
LEAST_COUNT = 24
BINS = 20
BLOCK_SCHEMA = (
    "shard int, block int, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "base int, wide boolean, symbols binary, rounds array<int>, rules binary, lengths binary"
)


class Encoder:
    """Encodes whole texts with a tokenizer definition (the content of its JSON file).

    Byte-level tokenizers never join text across a single space between two visible characters,
    so texts are cut before such spaces and every different piece is encoded once. Texts with other
    white space around a cut, or with what may be a special token, are encoded as they are.

    Where the tokenizer's own rule splits text into runs of letters, digits and marks, a word of
    letters goes straight to its merge table, and a mark after it has ids of its own.
    """

    MARKS = ",.;:!?"

    MOST_PIECES = 1 << 20

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self.after_space = np.array([self.tokenizer.id_to_token(i).startswith("\u0120") for i in range(self.size)])
        self.pieces: dict[str, bytes | None] = {}  # None: not to be encoded by itself
        rule = json.loads(definition)
        splits = rule.get("pre_tokenizer") or {}
        self.knows_words = (
            rule["model"].get("type") == "BPE" and not rule.get("normalizer") and splits.get("type") == "ByteLevel"
            and splits.get("use_regex", True) and not any(t["content"].strip().isalpha() for t in rule.get("added_tokens", []))
        )
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]  # byte-level vocabularies write these as the characters from 256 on
        self.written = {b: 256 + i for i, b in enumerate(hidden)}
        self.stored = [np.array([i], "<u4").tobytes() for i in range(self.size)]
        self.marks = {"": b"", **{m: self._whole(m) for m in self.MARKS}}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word of letters after a space."""
        written = word if word.isascii() else word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.written)
        return b"".join([self.stored[t.id] for t in self.model.tokenize("\u0120" + written)])

    def _learn_words(self, pieces: list[str]) -> list[str]:
        """Encode words of letters, with or without a mark after them; returns the other pieces."""
        others = []
        for piece in pieces:
            mark = piece[-1] if piece[-1] in self.MARKS else ""
            word = piece[:-1] if mark else piece
            if not word.isalpha():
                others.append(piece)
                continue
            ids = self.pieces.get(word)
            if ids is None:
                ids = self.pieces[word] = self._word(word)
            if mark:
                self.pieces[piece] = ids + self.marks[mark]
        return others

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces together, each after a space, and cut the ids where a token holds that space."""
        if self.knows_words:
            pieces = self._learn_words(pieces)
        for at in range(0, len(pieces), 100):
            some = pieces[at : at + 100]
            (encoded,) = self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            starts = (4 * np.nonzero(self.after_space[ids])[0]).tolist()
            stored = ids.tobytes()
            self.pieces.update(zip(some, (stored[a:b] for a, b in zip(starts, [*starts[1:], len(stored)]))))

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null texts are empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        cut = pc.split_pattern(texts, " ")
        words = pc.list_flatten(cut).dictionary_encode()
        # Pieces hold no spaces: joined by them, all become Python strings at once.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), pa.scalar(" ", pa.large_string()))
        different = joined[0].as_py().split(" ") if len(words.dictionary) else []
        if len(self.pieces) > self.MOST_PIECES:
            self.pieces.clear()
        new = [p for p in different if p not in self.pieces]
        odd = {p for p in new if not p or p[0].isspace() or p[-1].isspace() or "<|" in p}
        self.pieces.update(dict.fromkeys(odd))
        self._learn([p for p in new if p not in odd])
        encoded = pa.array([self.pieces[p] for p in different], pa.large_binary()).take(words.indices)
        _, offsets, stored = encoded.buffers()
        ends = np.frombuffer(offsets, np.int64, len(encoded) + 1)
        unclear = np.concatenate([[0], np.cumsum(encoded.is_null().to_numpy(zero_copy_only=False))])
        bounds = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        for text, first, last in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
            if unclear[first] < unclear[last]:
                yield self._whole(text.as_py())
            else:
                start = different[words.indices[first].as_py()]
                yield self._whole(start) + stored[ends[first + 1] : ends[last]].to_pybytes()


def _place(pairs: np.ndarray) -> np.ndarray:
    """A hash of each pair below ``1 << BINS``."""
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BINS)).astype(np.int64)


def compress(ids: np.ndarray, base: int, least: int = LEAST_COUNT) -> tuple[np.ndarray, list[np.ndarray]]:
    """Replace pairs that occur ``least`` times by symbols from ``base`` on, until there are none left.

    Returns the sequence and the rules of each round (n, 2), which only use symbols of earlier rounds. A round
    counts all pairs and replaces the frequent ones from left to right where they don't overlap.
    """
    sequence, rules = ids.astype(np.uint64), []
    while len(sequence) > 1:
        pairs = sequence[:-1] << np.uint64(32) | sequence[1:]
        ordered = np.sort(pairs)
        bounds = np.nonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))[0]
        frequent = ordered[bounds[:-1][np.diff(bounds) >= least]]
        if not len(frequent):
            break
        number = np.full(1 << BINS, -1, np.int32)
        number[_place(frequent)] = np.arange(len(frequent), dtype=np.int32)
        found = number[_place(pairs)]
        at = np.nonzero(found >= 0)[0]
        at = at[frequent[found[at]] == pairs[at]]  # frequent pairs with the place of another have to wait a round
        run = np.arange(len(at))
        starts = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, run, 0))
        at = at[(run - starts) % 2 == 0]
        used = np.bincount(found[at], minlength=len(frequent)) > 0
        sequence[at] = base + (np.cumsum(used) - 1)[found[at]]
        stays = np.ones(len(sequence), bool)
        stays[at + 1] = False
        sequence = sequence[stays]
        chosen = frequent[used]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype("<u4"))
        base += len(chosen)
    return sequence, rules


def rule_lengths(rules: list[np.ndarray], base: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(base + sum(map(len, rules)), np.int64)
    for pairs in rules:
        lengths[base : base + len(pairs)] = lengths[pairs].sum(1)
        base += len(pairs)
    return lengths[len(lengths) - sum(map(len, rules)) :]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places from each start on, ``lengths`` of them, one stretch after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class Block:
    """Random access to the ids of one stored block."""

    def __init__(self, base: int, wide: bool, symbols: bytes, rounds: list[int], rules: bytes, lengths: bytes):
        self.symbols = np.frombuffer(symbols, "<u4" if wide else "<u2")
        self.length = np.concatenate([np.ones(base, np.int64), np.frombuffer(lengths, "<u4")])
        self.offset = np.cumsum(self.length) - self.length
        self.flat = np.empty(self.length.sum(), np.uint32)
        self.flat[:base] = np.arange(base)
        pairs = np.frombuffer(rules, "<u4").reshape(-1, 2)
        for count in rounds:  # the rules of a round are expanded together, by those of earlier ones
            own, pairs = pairs[:count].ravel(), pairs[count:]
            start = self.offset[base]
            expanded = self.flat[_spread(self.offset[own], self.length[own])]
            self.flat[start : start + len(expanded)] = expanded
            base += count
        self.ends = np.cumsum(self.length[self.symbols])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` (exclusive), as unsigned 32-bit numbers."""
        if stop <= start:
            return np.zeros(0, "<u4")
        low, high = np.searchsorted(self.ends, [start, stop - 1], "right")
        symbols = self.symbols[low : high + 1]
        expanded = self.flat[_spread(self.offset[symbols], self.length[symbols])]
        skip = start - (self.ends[low] - self.length[symbols[0]])
        return expanded[skip : skip + stop - start].astype("<u4")


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the pieces of earlier ones."""
    return Encoder(definition)


def _parts(encoder: Encoder, texts: pa.Array, at_once: int = 1 << 23) -> Iterator[bytes]:
    """The ids of all texts, encoded in groups of about ``at_once`` bytes."""
    group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // at_once
    cuts = [0, *(np.nonzero(np.diff(group))[0] + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield from encoder.ids(texts[start:stop])


def _pack(shard: int, number: int, doc_ids: list, parts: list[bytes], base: int) -> dict:
    ids = np.frombuffer(b"".join(parts), "<u4")
    symbols, rules = compress(ids, base)
    wide = base + sum(map(len, rules)) > 1 << 16
    return {
        "shard": shard, "block": number, "n_ids": len(ids), "doc_ids": doc_ids, "doc_lengths": [len(p) // 4 for p in parts],
        "base": base, "wide": wide, "symbols": symbols.astype("<u4" if wide else "<u2").tobytes(),
        "rounds": [len(r) for r in rules], "rules": b"".join(r.tobytes() for r in rules), "lengths": rule_lengths(rules, base).astype("<u4").tobytes(),
    }


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id`` to each, and write blocks in ascending doc_id order.

    Null and empty texts hold the end id alone; rows without doc_id come first; rows that share a
    doc_id follow each other. A text longer than a block has a block of its own. Other columns are
    ignored. The tokenizer file is read once here and travels with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        base = max(encoder.size, end_id + 1)
        schema = pa.schema([
            ("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_lengths", pa.list_(pa.int64())), ("base", pa.int32()), ("wide", pa.bool_()), ("symbols", pa.binary()),
            ("rounds", pa.list_(pa.int32())), ("rules", pa.binary()), ("lengths", pa.binary()),
        ])
        shard, number, size, doc_ids, parts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, part in zip(batch["doc_id"], _parts(encoder, batch["text"])):
                part += end
                if parts and size + len(part) > 4 * block_ids:
                    yield pa.RecordBatch.from_pylist([_pack(shard, number, doc_ids, parts, base)], schema)
                    number, size, doc_ids, parts = number + 1, 0, [], []
                doc_ids.append(doc_id.as_py())
                parts.append(part)
                size += len(part)
        if parts:
            yield pa.RecordBatch.from_pylist([_pack(shard, number, doc_ids, parts, base)], schema)

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: ``doc_id, start, n_tokens, ids_crc32``, from the stored blocks.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its ids
    as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {c: batch[c][row].as_py() for c in batch.schema.names}
                block = Block(r["base"], r["wide"], r["symbols"], r["rounds"], r["rules"], r["lengths"])
                ends = np.cumsum(r["doc_lengths"])
                starts = ends - r["doc_lengths"]
                ids = block.ids(0, int(ends[-1]))
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(len(ends), r["shard"], np.int32), "block": np.full(len(ends), r["block"], np.int32),
                    "doc_id": pa.array(r["doc_ids"], pa.int64()), "at": starts, "n_tokens": np.array(r["doc_lengths"], np.int64),
                    "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], np.int64),
                })

    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = sizes.select("shard", F.coalesce(F.sum("n").over(before().orderBy("shard")), F.lit(0)).alias("shard_start"))
    blocks = files.select("shard", "block", F.coalesce(F.sum("n_ids").over(before("shard").orderBy("block")), F.lit(0)).alias("block_start"))
    rows = files.drop("n_ids").mapInArrow(
        decode, "shard int, block int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return rows.join(blocks, ["shard", "block"]).join(shards, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_table(docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token files below the checkpoint folder and list them as read back."""
    spark = docs.sparkSession
    path = scratch_location(spark, f"token-files-{uuid.uuid4().hex}")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(docs, path, os.path.join(folder, "byte_bpe_50k.json"), end_id)
    return read_token_files(spark, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, number and checksum of the token ids of every document."""
    return token_table(table(spark, data_dir, "documents"))
