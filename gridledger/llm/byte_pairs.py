"""Byte-level byte-pair encoding of whole corpora, and back.

Texts are split into words, and each distinct word of the corpus is encoded
only once: every block of documents sends its distinct words to the shards that
encode them, and their ids come back to be put in the places of the words. A
frequent word is sent once a block, however often it occurs.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabularies' texts are cut into words; {L} stands for letters, {N} for digits, {O} for all other signs.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?{O}+|\s+(?!\S)|\s+"
LETTERS, DIGITS, OTHERS = r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"

# A block of documents is closed at this many words; a longer document is a block of its own.
BLOCK_WORDS = 2_000_000
# Longer texts are split bit by bit, so that their words are never held all at once.
LONG_TEXT = 1_000_000
DECODED_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a ``.tiktoken`` vocabulary and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_pattern(letters: str = LETTERS, digits: str = DIGITS, others: str = OTHERS) -> str:
    return SPLIT.replace("{L}", letters).replace("{N}", digits).replace("{O}", others)


def byte_pair_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=split_pattern(), mergeable_ranks=ranks, special_tokens={})


@lru_cache
def newer_signs() -> tuple[str, str]:
    """The letters and the digits of the ``regex`` module that the tokenizer library does not count as such.

    The two may follow different versions of Unicode. The signs are found by a
    vocabulary that joins a sign to the next one only within a word.
    """
    pairs = {sign + bytes([lead]) for sign in (b"a", b"1") for lead in range(0xC2, 0xF5)}
    ranks = {bytes([b]): b for b in range(256)} | {pair: 256 + i for i, pair in enumerate(sorted(pairs))}
    probe = byte_pair_encoder(ranks)
    signs = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    letters, digits = (
        "".join(c for c in regex.findall(kind, signs) if probe.encode_ordinary(before + c)[0] < 256)
        for kind, before in ((LETTERS, "a"), (DIGITS, "1"))
    )
    return letters, digits


def as_ranges(signs: str) -> str:
    """Sorted signs as the inside of a character class."""
    runs = groupby(enumerate(signs), key=lambda place: ord(place[1]) - place[0])
    return "".join(f"{run[0][1]}-{run[-1][1]}" for run in (list(r) for _, r in runs))


class WordSplitter:
    """Splits texts like the tokenizer library, also those with signs that are new to it."""

    def __init__(self, letters: str, digits: str) -> None:
        self.newer = frozenset(letters + digits)
        self.usual = self.exact = regex.compile(split_pattern())
        if self.newer:
            known = [f"[{kind}--[{as_ranges(new)}]]" if new else kind for kind, new in ((LETTERS, letters), (DIGITS, digits))]
            self.exact = regex.compile("(?V1)" + split_pattern(*known, f"[{OTHERS}{as_ranges(letters)}{as_ranges(digits)}]"))

    def words(self, text: str) -> Iterable[str]:
        pattern = self.usual if self.newer.isdisjoint(text) else self.exact
        return pattern.findall(text) if len(text) < LONG_TEXT else (m[0] for m in pattern.finditer(text))


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def pack(**columns: pa.Array) -> bytes:
    batch = pa.record_batch(list(columns.values()), list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def word_blocks(documents: DataFrame) -> DataFrame:
    """``block, documents, places, words``: documents as numbers of words, and the words in the order of their numbers.

    A block's most frequent words have the lowest numbers, and words of equal
    frequency are in order, so that both take little room.
    """
    newer = newer_signs()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(*newer)
        block = TaskContext.get().partitionId() << 32
        ids, texts, numbers, size, key = [], [], WordNumbers(), 0, None

        def close() -> pa.RecordBatch:
            asked, words = np.concatenate(texts), pa.array(list(numbers), pa.string())
            counted = pa.record_batch([np.bincount(asked, minlength=len(words)), words], ["count", "word"])
            order = pc.sort_indices(counted, [("count", "descending"), ("word", "ascending")])
            number = np.empty(len(words), dtype=np.uint32)
            number[order] = np.arange(len(words))
            # All first bytes, then all second ones and so on: most of the higher ones are zero.
            places = number[asked].view(np.uint8).reshape(-1, 4).T.ravel()
            data = [pack(doc_id=pa.array(ids, key), size=pa.array(map(len, texts), pa.int64())), pack(byte=pa.array(places)), pack(word=words.take(order))]
            return pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([d], pa.binary()) for d in data)], ["block", "documents", "places", "words"])

        for batch in batches:
            key = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ids.append(doc_id)
                texts.append(np.fromiter(map(numbers.__getitem__, splitter.words(text)), dtype=np.uint32))
                size += len(texts[-1])
                if size >= BLOCK_WORDS:
                    yield close()
                    block, ids, texts, numbers, size = block + 1, [], [], WordNumbers(), 0
        if ids:
            yield close()

    return documents.select("doc_id", "text").mapInArrow(run, "block long, documents binary, places binary, words binary")


class WordIds(dict):
    """Encodes each word when it is first asked for."""

    def __init__(self, vocabulary: str) -> None:
        self.encode = byte_pair_encoder(read_ranks(vocabulary)).encode_ordinary

    def __missing__(self, word: str) -> list[int]:
        self[word] = ids = self.encode(word)
        return ids


def shard_order(words: pa.Array, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard that encodes each word, and the words' places when ordered by shard."""
    shard = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(shards)
    return shard, np.argsort(shard, kind="stable")


def _send_words(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("words")):
                words = unpack(data.as_py()).column("word")
                shard, order = shard_order(words, shards)
                found, starts = np.unique(shard[order], return_index=True)
                parts = [pack(word=words.take(pa.array(part))) for part in np.split(order, starts[1:])] if len(words) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(parts), pa.int64()), pa.array(found.astype(np.int32)), pa.array(parts, pa.binary())], ["home", "shard", "words"]
                )

    return run


def _encode_words(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, current = WordIds(vocabulary), None
        for batch in batches:
            sent = []
            for shard, words in zip(batch.column("shard").to_pylist(), batch.column("words")):
                if shard != current:
                    current = shard
                    known.clear()
                ids = [known[word] for word in unpack(words.as_py()).column("word").to_pylist()]
                sent.append(pack(ids=pa.array(ids, pa.list_(pa.int32()))))
            yield pa.RecordBatch.from_arrays([batch.column("home"), batch.column("shard"), pa.array(sent, pa.binary())], ["home", "shard", "ids"])

    return run


def _place_ids(shards: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(blocks: pa.Table, encoded: pa.Table) -> pa.Table:
        """The documents of one block with every word replaced by its ids."""
        documents, places, words = (unpack(blocks[c][0].as_py()) for c in ("documents", "places", "words"))
        numbers = places.column("byte").to_numpy().reshape(4, -1).T.copy().view(np.uint32).ravel()
        _, order = shard_order(words.column("word"), shards)
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        parts = [unpack(data.as_py()).column("ids") for data in encoded.sort_by("shard")["ids"]]
        placed = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts]).take(pa.array(place[numbers]))
        bounds = pa.array(np.cumsum([0, *documents.column("size").to_numpy()]))
        return pa.table({"doc_id": documents.column("doc_id"), "ids": pa.ListArray.from_arrays(placed.offsets.take(bounds), placed.flatten())})

    return run


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``documents``; ``vocabulary`` is a ``.tiktoken`` file that executors have, too.

    The ids are those of the tokenizer library for the whole text, without
    special tokens. NULL and empty texts have none. Repeated rows and rows
    without an id come back as they are.
    """
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses read all columns, so that the blocks are built and shuffled only once.
    blocks = word_blocks(documents).repartition(shards, "block")
    words = blocks.mapInArrow(_send_words(shards), "home long, shard int, words binary")
    encoded = words.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(
        _encode_words(vocabulary), "home long, shard int, ids binary"
    )
    key = documents.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(encoded.groupBy("home")).applyInArrow(_place_ids(shards), f"doc_id {key}, ids array<int>")


def join_tokens(table: pa.Array, ids: pa.ListArray) -> pa.Array:
    """For each list of ids, their byte strings from ``table`` in one piece."""
    found = table.take(ids.flatten())
    ends = np.frombuffer(found.buffers()[1], dtype=np.int64)[: len(found) + 1]
    bounds = ends[np.cumsum([0, *ids.value_lengths().to_pylist()])]
    data = memoryview(found.buffers()[2] or b"")
    return pa.array([bytes(data[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())


def token_bytes(vocabulary: str) -> pa.Array:
    """The token-byte table: each id's byte string, at the place of the id."""
    ranks = read_ranks(vocabulary)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, data``: the bytes that the ids stand for, by a join with the vocabulary's token-byte table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), DECODED_AT_ONCE):
                part = batch.slice(start, DECODED_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns, join_tokens(table, part.column(1))], ["doc_id", "ids", "data"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {key}, ids array<int>, data binary")


def round_trip_digest(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, encoded and decoded again."""
    return decode_documents(encode_documents(documents, vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
