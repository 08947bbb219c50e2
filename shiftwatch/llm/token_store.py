"""Token ids of documents in a compressed binary store with access to single documents.

Documents are encoded with a ``tokenizers`` model and an end id, and each one is compressed on its
own with one zstandard dictionary that was trained on the id arrays of a few documents. Short
documents thus stay small, and any of them can be read without its neighbours.

The store is a folder that Spark writes and reads, so it works on every file system Spark knows,
and lost tasks are simply written again:

* ``blocks``: rows in ascending order of doc_id, each with the concatenated frames of some
  documents (``payload``), the offset index (``doc_ids``, ``frame_ends``, ``token_counts``) and
  the SHA-256 of the dictionary that the frames need;
* ``dictionary``: that dictionary, one row.

Ids are little-endian unsigned 32-bit integers.

Nulls and odd input: a null text counts as empty and holds only the end id. Repeated rows are
stored each on their own. An empty table gives an empty store.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwatch.llm.words import slices, text_bytes
from shiftwatch.session import fresh_output_dir

MODEL_FILE = "byte_bpe_50k.json"
END_ID = 2
DICTIONARY_BYTES = 64 << 10
#: Documents whose ids train the dictionary, at most about this many.
DICTIONARY_DOCUMENTS = 2_000
#: Of a longer text, so many slices of so many ids train the dictionary.
SAMPLE_SLICES, SLICE_IDS = 8, 256
BLOCK_BYTES = 1 << 20
LEVEL = 3
#: Text parts whose ids are kept in memory.
CACHE_PARTS = 250_000

# Letters of every Unicode version; parts with others are left to the model's own splitting.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԓא-תء-يぁ-ゖァ-ヺ一-龥가-힣"
_PLAIN = re.compile(f"[ -~{_LETTERS}]+")
#: The pieces into which byte-level models split plain text before they merge; a line end is in none.
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^ \\n0-9{_LETTERS}]+| +(?![^ \\n])| +")
_UNPRINTED = [*range(33), *range(127, 161), 173]
#: How such models write the bytes that have no printable character of their own.
_BYTE_NAMES = {byte: 256 + place for place, byte in enumerate(_UNPRINTED)}
_LINE_END = chr(_BYTE_NAMES[10])
#: Bytes that start no white space, in UTF-8.
_NO_BLANK = np.ones(256, bool)
_NO_BLANK[[*range(33), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER, _IS_SIGN = (np.array([byte < 128 and chr(byte).isalpha() == letter for byte in range(256)]) for letter in (True, False))
_BLOCKS = "shard int, block int, first_doc_id bigint, doc_ids array<bigint>, frame_ends array<bigint>, token_counts array<bigint>, n_tokens bigint, dictionary_sha256 string, payload binary"


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class TextEncoder:
    """Encodes texts with a byte-level BPE model of ``tokenizers``, each distinct part of them once.

    In such a model the last blank or line end before other characters always starts a piece, and so
    does a sign after a letter, so texts may be cut there. The serialized ids of the parts are kept. Splitting a part into pieces
    takes the model longer than merging them, so plain parts are handed to it as pieces.
    """

    def __init__(self, model_path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.model, self.merger = Tokenizer.from_file(model_path), Tokenizer.from_file(model_path)
        self.merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(_LINE_END)
        for model in (self.model, self.merger):
            model.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.model.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        if len(self.known) > CACHE_PARTS:
            self.known, self.older = {}, self.known
        new = []
        for part in parts:
            if part not in self.known:
                if part in self.older:
                    self.known[part] = self.older[part]
                else:
                    new.append(part)
        plain = list(filter(_PLAIN.fullmatch, new))
        pieces = "\n".join(_PIECES.findall("\n".join(plain)))
        ids = _ids(self.merger, pieces.encode().decode("latin-1").translate(_BYTE_NAMES))
        # The bytes that the tokens stand for tell where the ids of each part end.
        ends = 4 * np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(part.encode()) for part in plain])) + 4
        data, begin = ids.tobytes(), 0
        for part, end in zip(plain, ends.tolist(), strict=True):
            self.known[part] = data[begin:end]
            begin = end
        for part in new:
            if part not in self.known:
                self.known[part] = _ids(self.model, part).tobytes()

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The serialized ids of each text; a null is an empty text."""
        data, cuts, first = _cut(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        found = list(map(self.known.__getitem__, distinct))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        numbers = parts.indices.to_numpy()
        counts = sizes[numbers]
        ends = np.cumsum(counts)
        places = np.repeat((np.cumsum(sizes) - sizes)[numbers] - (ends - counts), counts) + np.arange(counts.sum())
        ids = np.frombuffer(b"".join(found), "<u4")[places]
        borders = np.concatenate([[0], ends])[first].tolist()
        return [ids[begin:end].tobytes() for begin, end in zip(borders, borders[1:])]


def _ids(model, text: str) -> np.ndarray:
    # The fast call leaves out the offsets, which take most of the time.
    return np.array(model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where their parts begin, and the number of the first part of each text.

    A text is cut before each blank and around each line end that other characters follow, and
    between an ASCII letter and any other ASCII character.
    """
    data, offsets = text_bytes(texts)
    follows = _NO_BLANK[data[1:]]
    follows[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    line_end = follows & (data[:-1] == 10)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[:-2] = line_end | (follows & (data[:-1] == 32))
    cuts[1:-1] |= line_end | (_IS_LETTER[data[:-1]] & _IS_SIGN[data[1:]])
    cuts[offsets] = True
    places = np.flatnonzero(cuts)
    return data, places, np.searchsorted(places, offsets)


@lru_cache(2)
def _encoder(model_path: str) -> TextEncoder:
    return TextEncoder(model_path)


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def _sample(ids: bytes) -> bytes:
    """All ids of a text, or of a long one slices spread evenly from its start to its end."""
    size = 4 * SLICE_IDS
    if len(ids) <= SAMPLE_SLICES * size:
        return ids
    starts = np.linspace(0, len(ids) // 4 - SLICE_IDS, SAMPLE_SLICES).astype(int) * 4
    return b"".join(ids[start : start + size] for start in starts.tolist())


def train_dictionary(documents: DataFrame, model_path: str) -> bytes:
    """A zstandard dictionary from the ids of about DICTIONARY_DOCUMENTS documents, spread evenly by hash.

    Too few or too uniform documents give an empty one, and frames then need none.
    """
    rows = documents.count()
    spread = 1 << 30
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < int(min(1.0, DICTIONARY_DOCUMENTS / max(rows, 1)) * spread)
    sample = documents.where(chosen).select("text")

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for batch in slices(batches):
            yield pa.record_batch([pa.array(map(_sample, encoder.encode(batch.column("text"))), pa.binary())], ["ids"])

    samples = [bytes(row.ids) for row in sample.mapInArrow(serialize, "ids binary").limit(2 * DICTIONARY_DOCUMENTS).collect() if row.ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_store(documents: DataFrame, folder: str, model_path: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of every row of ``documents`` (doc_id, text) to a new store at ``folder``."""
    spark, model_path = documents.sparkSession, model_path or default_model_path()
    rows = documents.select("doc_id", "text")
    dictionary = train_dictionary(rows, model_path)
    digest = hashlib.sha256(dictionary).hexdigest()
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(model_path), TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        block, doc_ids, frames, counts = 0, [], [], []

        def full_block() -> pa.RecordBatch:
            row = {
                "shard": shard, "block": block, "first_doc_id": doc_ids[0], "doc_ids": doc_ids, "frame_ends": np.cumsum([len(frame) for frame in frames]).tolist(),
                "token_counts": counts, "n_tokens": sum(counts), "dictionary_sha256": digest, "payload": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        size = 0
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids += end
                frames.append(compressor.compress(ids))
                doc_ids.append(doc_id)
                counts.append(len(ids) // 4)
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield full_block()
                    block, size, doc_ids, frames, counts = block + 1, 0, [], [], []
        if doc_ids:
            yield full_block()

    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, data binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, _BLOCKS).write.parquet(f"{folder}/blocks")


_BLOCK_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()), ("block", pa.int32()), ("first_doc_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("frame_ends", pa.list_(pa.int64())),
        ("token_counts", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("dictionary_sha256", pa.string()), ("payload", pa.binary()),
    ]
)


def read_blocks(spark: SparkSession, folder: str) -> tuple[DataFrame, bytes]:
    """The blocks of a store, each with ``start``: the number of ids before it; and the dictionary."""
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    shards = blocks.groupBy("shard").agg(F.min("first_doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy(F.asc_nulls_first("first"), "shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("shard", "block", within.alias("within")).join(shards.select("shard", before.alias("before")), "shard").select("shard", "block", (F.col("within") + F.col("before")).alias("start"))
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()["data"])
    # A few numbers for each block, so the blocks themselves stay where they are.
    return blocks.join(F.broadcast(starts), ["shard", "block"]), dictionary


def _frames(row: dict, decompressor: zstandard.ZstdDecompressor) -> Iterator[tuple[int, int, bytes]]:
    """Each document of a block: id, number of ids before it, serialized ids."""
    begin, start = 0, row["start"]
    for doc_id, end, count in zip(row["doc_ids"], row["frame_ends"], row["token_counts"], strict=True):
        yield doc_id, start, decompressor.decompress(row["payload"][begin:end])
        begin, start = end, start + count


def _read(blocks: DataFrame, dictionary: bytes, schema: str, row_of) -> DataFrame:
    digest = hashlib.sha256(dictionary).hexdigest()
    names = [column.split()[0] for column in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["dictionary_sha256"] != digest:
                    raise ValueError(f"block {row['shard']}/{row['block']} needs another dictionary")
                rows = [row_of(*frame) for frame in _frames(row, decompressor)]
                yield pa.RecordBatch.from_pydict({name: list(values) for name, values in zip(names, zip(*rows, strict=True), strict=True)})

    return blocks.mapInArrow(read, schema)


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of the stored documents, or of the given ones only."""
    blocks, dictionary = read_blocks(spark, folder)
    if doc_ids is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast("array<bigint>")))
    rows = _read(blocks, dictionary, "doc_id bigint, start bigint, ids array<bigint>", lambda doc_id, start, ids: (doc_id, start, np.frombuffer(ids, "<u4").astype(np.int64)))
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document, from its frame."""
    blocks, dictionary = read_blocks(spark, folder)
    return _read(blocks, dictionary, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", lambda doc_id, start, ids: (doc_id, start, len(ids) // 4, zlib.crc32(ids)))


def store_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ids of every document, read the store back and return a digest of each document."""
    folder = fresh_output_dir(spark, "tokens")
    write_store(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    return read_digests(spark, folder)
