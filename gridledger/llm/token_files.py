"""Token ids in ORC files that are read stripe by stripe and pruned by document id."""

from __future__ import annotations

import os
import sys
import types
import zlib
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers

END_OF_DOCUMENT = 1
# Encoded words kept per worker process before the cache starts anew.
CACHED_WORDS = 400_000
# Characters of text whose ids are handed back to Spark in one batch.
BATCH_CHARACTERS = 2_000_000
# Characters that Python splits words at, but the tokenizer does not.
NOT_WHITE_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
# The pieces that the vocabulary never merges across; each ends with a word-end token.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _worker_cache(path: str) -> dict:
    """What this worker process keeps between tasks for one vocabulary.

    Functions shipped by value are rebuilt for every task, so module variables
    do not last; a module registered by name does.
    """
    home = sys.modules.setdefault("_token_file_cache", types.ModuleType("_token_file_cache"))
    return home.__dict__.setdefault(path, {})


class WordEncoder:
    """Encodes texts through a vocabulary whose words are independent of each other.

    Such a vocabulary lower-cases, drops white space and marks word ends, so a
    text's ids are those of its words one after the other. Natural text
    repeats its words; each new one goes through the tokenizer once. Texts
    that normalisation could change beyond lower-casing, or that spell out a
    special token, are encoded whole.
    """

    def __init__(self, path: str):
        kept = _worker_cache(path)
        if not kept:
            whole, normalised = Tokenizer.from_file(path), Tokenizer.from_file(path)
            normalised.normalizer = normalizers.Sequence([])
            ends = np.zeros(whole.get_vocab_size(), dtype=bool)
            for token, number in whole.get_vocab().items():
                ends[number] = token.endswith("</w>")
            odd = [t.content for t in whole.get_added_tokens_decoder().values()]
            kept.update(whole=whole, normalised=normalised, ends=ends, odd=(*odd, *NOT_WHITE_SPACE), known={})
        self.whole, self.normalised, self.ends = kept["whole"], kept["normalised"], kept["ends"]
        self.odd, self.known = kept["odd"], kept["known"]

    def encode_whole(self, text: str) -> bytes:
        return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, fresh: list[str]) -> None:
        encoded = self.normalised.encode_batch_fast([" ".join(fresh)], add_special_tokens=False)[0]
        ids = np.asarray(encoded.ids, dtype="<u4")
        piece_stops = np.flatnonzero(self.ends[ids]) + 1
        last_pieces = np.cumsum([len(PIECES.findall(w)) for w in fresh]) - 1
        if len(piece_stops) != last_pieces[-1] + 1:
            self.known.update((w, self.encode_whole(w)) for w in fresh)
            return
        data, start = ids.tobytes(), 0
        for word, stop in zip(fresh, (piece_stops[last_pieces] * 4).tolist()):
            self.known[word] = data[start:stop]
            start = stop

    def _words(self, text: str) -> list[str] | None:
        """The text's lower-case words, or None when it has to be encoded whole."""
        # Python gives a capital sigma at a word's end another small letter than the tokenizer does.
        lower = text.replace("Σ", "σ").lower()
        if any(s in text for s in self.odd) or not (is_normalized("NFC", text) and is_normalized("NFC", lower)):
            return None
        return lower.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self._words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        fresh = set().union(*(w for w in split if w)) - self.known.keys()
        if fresh:
            self._learn(list(fresh))
        find = self.known.__getitem__
        return [self.encode_whole(t) if w is None else b"".join(map(find, w)) for t, w in zip(texts, split)]


def _batches(rows: Iterator[tuple], size: Callable[[tuple], int]) -> Iterator[list[tuple]]:
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += size(row)
        if weight > BATCH_CHARACTERS:
            yield held
            held, weight = [], 0
    if held:
        yield held


def write_token_files(
    documents: DataFrame, path: str, vocabulary: str, end_id: int = END_OF_DOCUMENT, stripe_bytes: int = 64 << 20
) -> None:
    """Write every document's token ids, then ``end_id``, to ORC files in ascending ``doc_id`` order.

    Documents are range-partitioned and sorted by id, so each file covers one
    range of ids and its row index and Bloom filter let a reader skip all
    stripes without the ids it asks for. Columns: ``doc_id``; ``offset``, the
    ids before the document within its file; ``ids``, which ORC stores
    run-length encoded. A NULL text is an empty one. Rows that share an id
    follow each other in the order of their texts; rows without one come first.
    """
    kind = documents.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = WordEncoder(vocabulary), 0
        end = np.uint32(end_id).astype("<u4").tobytes()
        rows = ((k, t.as_py() or "") for b in batches for k, t in zip(b.column(0), b.column(1)))
        for group in _batches(rows, lambda row: len(row[1])):
            encoded = [ids + end for ids in encoder.encode([text for _, text in group])]
            counts = np.array([len(e) // 4 for e in encoded], dtype=np.int64)
            stops = np.concatenate([[0], np.cumsum(counts)])
            ids = np.frombuffer(b"".join(encoded), dtype="<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k.as_py() for k, _ in group], type=group[0][0].type),
                    pa.array(offset + stops[:-1]),
                    pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(ids)),
                ],
                ["doc_id", "offset", "ids"],
            )
            offset += int(stops[-1])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(run, f"doc_id {kind.simpleString()}, offset long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
        .option("orc.stripe.size", stripe_bytes).option("orc.compress", "ZSTD")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_id_type: T.DataType | None = None) -> DataFrame:
    """The files' rows; a filter on ``doc_id`` reads only stripes that may hold it."""
    schema = T.StructType().add("doc_id", doc_id_type or T.LongType()).add("offset", T.LongType()).add("ids", T.ArrayType(T.IntegerType()))
    return spark.read.schema(schema).orc(path)


def token_spans(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, read back from the files.

    ``start`` counts the ids of all documents before it. Each file stores its
    own offsets, so only one sum per file is ordered across files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            stops = lists.offsets.to_numpy().astype(np.int64)
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(stops.tolist(), stops[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(np.diff(stops)), pa.array(sums, type=pa.int64())],
                ["doc_id", "offset", "file", "n_tokens", "ids_crc32"],
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    # Part files are numbered in the order of their id ranges.
    name = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    spans = tokens.select("doc_id", "offset", "ids", name.alias("file")).mapInArrow(
        run, f"doc_id {kind}, offset long, file long, n_tokens long, ids_crc32 long"
    ).checkpoint()
    totals = spans.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = totals.select(
        "file", (F.sum("ids").over(Window.orderBy("file")) - F.col("ids")).alias("before")
    )
    return spans.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
