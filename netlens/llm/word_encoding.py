"""Byte-level BPE over a corpus, with each distinct pre-token encoded once.

A text falls into pre-tokens, which BPE encodes independently of each other.
The corpus's distinct pre-tokens are brought together and encoded once each.
The most frequent ones, a bounded table, go to every task; the others find
their ids by a join on the word and return to their position in the text. A
pre-token that the corpus holds only once is encoded where it stands.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.tables import stored

Batches = Iterator[pa.RecordBatch]
#: How byte-level BPE of this vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNKNOWN = 0xFFFFFFFF
#: A byte that no UTF-8 text holds, between the words of a list.
BETWEEN = b"\xff"


def read_ranks(path: str | None = None) -> bytes:
    """The rank file: a base64 token and its id per line. By default the 50k vocabulary in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@cache
def _ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@cache
def _encoding(lines: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(lines), special_tokens={})


@cache
def _latin_pattern() -> re.Pattern:
    """PATTERN for texts whose code points are all below 256, with its classes written out, which is much faster."""
    kinds = {k: "".join(re.escape(chr(c)) for c in range(256) if unicodedata.category(chr(c))[0] == k) for k in "LN"}
    letters, numbers, spaces = kinds["L"], kinds["N"], r"\t-\r \x85\xa0"
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def pre_tokens(text: str) -> list[str]:
    """What BPE encodes one by one."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return regex.findall(PATTERN, text)
    return _latin_pattern().findall(text)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """The pre-tokens of each text, by row."""
    for row, text in enumerate(batch.column("text")):
        yield row, pre_tokens(text.as_py() or "")


def _distinct(batches: Batches) -> Batches:
    counts: Counter[str] = Counter()
    for batch in batches:
        for _, pieces in _texts(batch):
            counts.update(pieces)
            if len(counts) > 500_000:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _encode(lines: bytes):
    """Ids of each word."""

    def encode(batches: Batches) -> Batches:
        encode_word = _encoding(lines).encode_ordinary
        for batch in batches:
            words = batch.column("word")
            yield pa.RecordBatch.from_arrays(
                [words, batch.column("n"), pa.array([_packed(encode_word(w)) for w in words.to_pylist()], pa.binary())], names=["word", "n", "ids"])

    return encode


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _numbered(common):
    """Each text as numbers of its pre-tokens: those in the common table first, then the text's own ones, which go along."""

    def number(batches: Batches) -> Batches:
        known = {word: k for k, word in enumerate(common.value.column("word").to_pylist())}.get
        first = common.value.num_rows
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed, own = [], []
            for _, words in _texts(batch):
                numbers = np.fromiter(map(known, words, repeat(UNKNOWN)), np.uint32, len(words))
                places: dict[str, int] = {}
                for k in np.flatnonzero(numbers == UNKNOWN).tolist():
                    numbers[k] = first + places.setdefault(words[k], len(places))
                packed.append(pack(numbers.view(np.uint8).reshape(-1, 4).T.tobytes()))
                own.append(pack(BETWEEN.join([w.encode() for w in places])) if places else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("match"), pa.array(packed, pa.binary()), pa.array(own, pa.binary())],
                names=["doc_id", "match", "numbers", "own"])

    return number


def _unpacked(own: pa.Array) -> list[list[bytes]]:
    """Each text's own words."""
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(words).split(BETWEEN) if words else [] for words in own.to_pylist()]


def _own_words(batches: Batches) -> Batches:
    """A row for each text and word of its own."""
    for batch in batches:
        own = _unpacked(batch.column("own"))
        rows = np.repeat(np.arange(len(own)), list(map(len, own)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("match").take(pa.array(rows)), pa.array(chain.from_iterable(own), pa.binary()).cast(pa.string())], names=["match", "word"])


def _reassemble(common, lines: bytes):
    """Ids and decoded bytes of each text, its words' in order of position. Words found nowhere else are encoded here."""

    def reassemble(batches: Batches) -> Batches:
        known_ids, known_bytes = (common.value.column(k).to_pylist() for k in ("ids", "decoded"))
        encode_word, spelled = _encoding(lines).encode_ordinary, _spelled(lines)
        unpack, first = zstandard.ZstdDecompressor().decompress, common.value.num_rows
        for batch in batches:
            tokens, texts = [], []
            for numbers, own, shared in zip(batch.column("numbers").to_pylist(), _unpacked(batch.column("own")), batch.column("shared").to_pylist()):
                order = np.frombuffer(unpack(numbers), np.uint8).reshape(4, -1).T.copy().view(np.uint32).reshape(-1).tolist()
                found = {r["word"]: r["ids"] for r in shared or ()}
                own_ids = [found.get(w) or _packed(encode_word(w)) for w in map(bytes.decode, own)]
                own_bytes = [_decoded(ids, spelled) for ids in own_ids]
                tokens.append(b"".join([known_ids[k] if k < first else own_ids[k - first] for k in order]))
                texts.append(b"".join([known_bytes[k] if k < first else own_bytes[k - first] for k in order]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.binary()), pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return reassemble


@cache
def _spelled(lines: bytes) -> dict[int, bytes]:
    """The bytes that each token stands for."""
    return {rank: token for token, rank in _ranks(lines).items()}


def _decoded(ids: bytes, spelled: dict[int, bytes]) -> bytes:
    return b"".join(map(spelled.__getitem__, array("I", ids)))


def encode(docs: DataFrame, ranks: bytes | None = None, table_size: int = 400_000, word_length: int = 64) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text), and the bytes they decode to.

    Returns doc_id, ids (binary, little-endian unsigned 32-bit integers) and
    decoded (binary, the text's UTF-8 bytes again), one row for each row of
    ``docs``, whether its doc_id is null, repeated or neither. Null text is
    empty and has no ids. Other columns are ignored.

    ``table_size`` and ``word_length`` bound the table of common pre-tokens
    that every task holds, in words and characters a word; they change the
    amount of data joined, not the result.
    """
    ranks = ranks or read_ranks()
    # Rows are matched with their words by doc_id; a match of several rows only brings some words too many.
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("match"))
    words = docs.select("text").mapInArrow(_distinct, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    level = F.when(F.length("word") <= word_length, F.floor(8 * F.log2("n")).cast("int")).otherwise(-1)
    words = stored(words.mapInArrow(_encode(ranks), "word string, n long, ids binary").withColumn("level", level), "words")
    room, least = table_size, 1_000
    for row in words.where("level >= 0").groupBy("level").count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    # Small numbers for frequent words make the texts' numbers small.
    table = words.where(F.col("level") >= least).select("word", "ids", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    decoded = pa.array([_decoded(i, _spelled(ranks)) for i in table.column("ids").to_pylist()], pa.binary())
    common = docs.sparkSession.sparkContext.broadcast(table.drop_columns(["n"]).append_column("decoded", decoded).combine_chunks())

    # Both uses take all columns, so that Spark shuffles the texts' numbers once.
    numbered = docs.mapInArrow(_numbered(common), "doc_id long, match long, numbers binary, own binary").repartition("match")
    shared = (numbered.mapInArrow(_own_words, "match long, word string")
              .join(words.where(F.col("level") < least).select("word", "ids"), "word")
              .groupBy("match").agg(F.collect_list(F.struct("word", "ids")).alias("shared")))
    return numbered.join(shared, "match", "left").mapInArrow(_reassemble(common, ranks), "doc_id long, ids binary, decoded binary")
