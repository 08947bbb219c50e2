"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut at the same places as by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without a regular expression. Every code point becomes a symbol by its class, and every
symbol stands for a function from the state before it to the state after it. Composing
neighbouring functions is associative, so a scan that doubles its reach in each step gives the
state at every position of many texts at once; functions that have become constant need no
further steps. Symbol and state then say where a piece starts. Each distinct piece is merged by
the ranks once and kept in a bounded cache.

Nulls and odd input: a null text counts as empty and has no ids. Repeated rows are encoded each on
their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shiftwatch.llm.words import slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose ids are kept: as many again stay from the time before the cache was last full.
CACHE_PIECES = 250_000
#: Bytes up to which a plain search for the lowest rank beats a heap.
SHORT_PIECE = 400

SPACE, BLANK, LETTER, NUMBER, OTHER, APOSTROPHE, SUFFIX, SUFFIX_HEAD, SUFFIX_TAIL, BREAK = range(10)
# States: what the code point just read belongs to.
FREE, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, FRESH_APOSTROPHE, SUFFIX_DONE, SUFFIX_OPEN = range(8)
_STATES = range(8)
#: White space as in \s of the pattern.
_BLANKS = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


def _after(state: int, symbol: int) -> int:
    if symbol == APOSTROPHE:
        return IN_OTHERS if state in (AFTER_SPACE, IN_OTHERS, FRESH_APOSTROPHE) else FRESH_APOSTROPHE
    if symbol == SUFFIX:
        return SUFFIX_DONE if state == FRESH_APOSTROPHE else IN_LETTERS
    if symbol == SUFFIX_HEAD:
        return SUFFIX_OPEN if state == FRESH_APOSTROPHE else IN_LETTERS
    if symbol == SUFFIX_TAIL:
        return SUFFIX_DONE if state == SUFFIX_OPEN else IN_LETTERS
    return {SPACE: AFTER_SPACE, LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}.get(symbol, FREE)


def _starts(state: int, symbol: int) -> bool:
    """Whether a code point that is not white space starts a piece."""
    if symbol == NUMBER:
        return state not in (AFTER_SPACE, IN_NUMBERS)
    if symbol in (OTHER, APOSTROPHE):
        return state not in (AFTER_SPACE, IN_OTHERS, FRESH_APOSTROPHE)
    if symbol == BREAK or state in (SUFFIX_OPEN, AFTER_SPACE, IN_LETTERS):
        return symbol == BREAK
    return not (state == FRESH_APOSTROPHE and symbol in (SUFFIX, SUFFIX_HEAD))


#: Four bits for the state that follows each of the eight states.
_FUNCTIONS = np.array([sum(_after(state, symbol) << 4 * state for state in _STATES) for symbol in range(10)], np.uint32)
_START_TABLE = np.array([[_starts(state, symbol) for symbol in range(10)] for state in _STATES]).ravel()


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(code))[0], OTHER) for code in range(0x110000)), np.uint8, 0x110000)
    table[list(_BLANKS)] = BLANK
    table[0x20], table[0x27] = SPACE, APOSTROPHE
    return np.append(table, np.uint8(BREAK))


def _compose(after: np.ndarray, before: np.ndarray) -> np.ndarray:
    both = np.zeros_like(after)
    for state in _STATES:
        between = (before >> np.uint32(4 * state)) & np.uint32(7)
        both |= ((after >> (between << np.uint32(2))) & np.uint32(7)) << np.uint32(4 * state)
    return both


def _is_constant(functions: np.ndarray) -> np.ndarray:
    return functions == (functions & np.uint32(7)) * np.uint32(0x11111111)


def piece_starts(texts: list[str]) -> list[list[int]]:
    """For each text, where its pieces start and, last, its length, in code points."""
    joined = np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    breaks = np.cumsum([0, *(len(text) + 1 for text in texts)])
    joined[breaks] = 0x110000
    symbols = _classes()[joined]
    quotes = np.flatnonzero(symbols == APOSTROPHE)
    first, second = joined[quotes + 1], joined[np.minimum(quotes + 2, len(joined) - 1)]
    short = np.isin(first, [ord(c) for c in "stmd"])
    pair = (np.isin(first, [ord("r"), ord("v")]) & (second == ord("e"))) | ((first == ord("l")) & (second == ord("l")))
    symbols[quotes[short] + 1] = SUFFIX
    symbols[quotes[pair] + 1] = SUFFIX_HEAD
    symbols[quotes[pair] + 2] = SUFFIX_TAIL

    functions = _FUNCTIONS[symbols]
    active, reach = np.flatnonzero(~_is_constant(_FUNCTIONS)[symbols]), 1
    while len(active):
        functions[active] = _compose(functions[active], functions[active - reach])
        active = active[~_is_constant(functions[active])]
        reach *= 2
    states = (functions & np.uint32(7)).astype(np.uint8)

    starts = np.ones(len(symbols), bool)
    starts[1:] = _START_TABLE[states[:-1] * np.uint8(10) + symbols[1:]]
    blank = symbols <= BLANK
    full = ~blank & (symbols != BREAK)
    inner = blank[1:-1]
    starts[1:-1][inner] = (~blank[:-2] | full[2:])[inner]
    places = np.flatnonzero(starts)
    cuts = np.searchsorted(places, breaks)
    origins = breaks[:-1] + 1
    return [(places[a + 1 : b + 1] - origin).tolist() for a, b, origin in zip(cuts[:-1], cuts[1:], origins, strict=True)]


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one piece: join the neighbouring pair of lowest rank, leftmost first, until none has a rank."""
    if piece in ranks:
        return (ranks[piece],)
    return _merge_short(piece, ranks) if len(piece) <= SHORT_PIECE else _merge_long(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    none = len(ranks) + 1
    cuts = list(range(len(piece) + 1))
    pairs = [ranks.get(piece[at : at + 2], none) for at in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) != none:
        at = pairs.index(lowest)
        del pairs[at], cuts[at + 1]
        if at < len(pairs):
            pairs[at] = ranks.get(piece[cuts[at] : cuts[at + 2]], none)
        if at:
            pairs[at - 1] = ranks.get(piece[cuts[at - 1] : cuts[at + 1]], none)
    return tuple([ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])])


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    size = len(piece)
    end = list(range(1, size + 1))  # where the part that starts at each place ends
    before = list(range(-1, size))
    heap = [(rank, at, at + 2) for at in range(size - 1) if (rank := ranks.get(piece[at : at + 2])) is not None]
    heapq.heapify(heap)
    alive = [True] * size + [False]
    while heap:
        _, at, stop = heapq.heappop(heap)
        middle = end[at] if alive[at] else size
        if middle >= size or end[middle] != stop:
            continue
        alive[middle], end[at] = False, stop
        if stop < size:
            before[stop] = at
            if (rank := ranks.get(piece[at : end[stop]])) is not None:
                heapq.heappush(heap, (rank, at, end[stop]))
        if (left := before[at]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    return tuple(ranks[piece[at : end[at]]] for at in range(size) if alive[at])


class Codec(dict):
    """Encodes texts and decodes ids by a rank file; as a dictionary, the ids of the pieces met so far."""

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.names = {rank: str(rank) for rank in self.tokens}
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHE_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids = self.older.get(piece) or merge(piece.encode("utf-8", "surrogatepass"), self.ranks)
        return ids

    def encode_pieces(self, texts: list[str]) -> Iterator[tuple[list[tuple[int, ...]], list[int]]]:
        """The ids of each piece of each text, and where the pieces start."""
        for text, places in zip(texts, piece_starts(texts), strict=True):
            yield [self[text[a:b]] for a, b in zip([0, *places], places)] if text else [], places

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        for pieces, _ in self.encode_pieces(texts):
            yield list(chain.from_iterable(pieces))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def _codec(ranks_path: str) -> Codec:
    return Codec(ranks_path)


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return batch.column("text").fill_null("").to_pylist()


def encode_documents(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``piece_ends`` of every row of ``documents`` (doc_id, text).

    ``piece_ends`` holds, for each piece of the text, the number of ids up to its end, so that a
    part of a document can be decoded without cutting a character or word.
    """
    path = ranks_path or default_ranks_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in slices(batches):
            ids, ends = [], []
            for pieces, _ in codec.encode_pieces(_texts(batch)):
                ids.append(np.fromiter(chain.from_iterable(pieces), np.int32))
                ends.append(np.cumsum([len(piece) for piece in pieces], dtype=np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))], ["doc_id", "ids", "piece_ends"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, piece_ends array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and the original ``text`` of every row of ``encoded`` (doc_id, ids)."""
    path = ranks_path or default_ranks_path()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            texts = [codec.decode(ids or ()).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def round_trip(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encodes and decodes every document in one pass and returns digests of both results.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one blank) and
    decoded_sha256 (of the decoded bytes).
    """
    path = ranks_path or default_ranks_path()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in slices(batches):
            counts, encoded, decoded = [], [], []
            for ids in codec.encode(_texts(batch)):
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(codec.names.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"))
