"""Token ids in Parquet: list columns that readers can select and skip in.

Documents lie in ascending order of doc_id over numbered files. The ids
column is dictionary-encoded, which packs a 16-bit vocabulary into 16 bits;
row groups are of a chosen size, and the writer adds page indexes, so that a
reader with a range of doc_id or row touches only those pages.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netlens.llm.arrays import LOWER, runs, utf8
from netlens.session import checkpoint_root

Batches = Iterator[pa.RecordBatch]
END = 1
#: Bytes of text encoded together, so that a word that they repeat is looked up once.
RUN = 4 << 20
#: Pieces of words that a Python worker remembers, with their ids.
REMEMBERED = 400_000
SPACE, LETTER, NUMBER, SIGN = range(4)
#: What the vocabulary's tokenizer takes each code point below 256 for.
KINDS = np.array([SPACE if chr(c).isspace() and not 28 <= c < 32 else {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], SIGN)
                  for c in range(256)], np.uint8)
#: The same for bytes; those of longer characters count as signs until looked at together.
BYTE_KINDS = np.where(np.arange(256) < 128, KINDS, SIGN).astype(np.uint8)


def word_pieces(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """What BPE encodes one by one, and where each text's pieces begin; the last entry is their number.

    Words of Latin letters, digits and signs are lower-cased and split as the
    tokenizer would. A word with any code point from 256 on stays whole.
    """
    raw = np.insert(data, at[1:], 32)
    kind, text = BYTE_KINDS[raw], LOWER[raw]
    wide = np.flatnonzero((raw == 0xC2) | (raw == 0xC3))
    point = (raw[wide] << 6) | (raw[wide + 1] & 63)
    kind[wide] = kind[wide + 1] = KINDS[point]
    text[wide[(point >= 0xC0) & (point <= 0xDE) & (point != 0xD7)] + 1] += 32

    before = np.concatenate([[np.uint8(SPACE)], kind[:-1]])
    solid = kind != SPACE
    first = solid & ((kind != before) | (kind == NUMBER) & (raw & 0xC0 != 0x80))
    # 's, 't, 'm, 'd, 're, 've and 'll are pieces, unless the apostrophe follows another sign.
    quote = np.flatnonzero((text == 39) & (before != SIGN))
    one, two = text.take(quote + 1, mode="clip"), text.take(quote + 2, mode="clip")
    short = np.isin(one, [*b"stmd"])
    long = np.isin(one, [*b"rv"]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    first[quote[short | long] + 1] = False
    after = np.concatenate([quote[short] + 2, quote[long] + 3])
    first[after] = solid[after]

    other = raw >= 0xC4
    if other.any():
        begins = solid & (before == SPACE)
        word = np.cumsum(begins, dtype=np.int32)
        whole = np.isin(np.arange(word[-1] + 1), word[other])[word]
        first, text = np.where(whole, begins, first), np.where(whole, raw, text)
    text = text[solid]
    ends = np.append(np.flatnonzero(first[solid]), len(text))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(text)])
    return pieces, np.searchsorted(np.flatnonzero(first), at + np.arange(len(at)))


def _byte_signs() -> list[str]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return [chr(b) if b in seen else chr(256 + hidden.index(b)) for b in range(256)]


class WordIds(dict):
    """Packed ids by word or piece of one, made when first asked for.

    Normalising and splitting take most of the tokenizer's time. Lower-case
    Latin letters need neither, so they go to the BPE model directly; others
    take the full way.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._signs = dict(enumerate(_byte_signs()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text.islower() and (text.isascii() or max(text) < "\u0100"):
            signs = text if text.isascii() else word.decode("latin-1").translate(self._signs)
            ids = [t.id for t in self._model.tokenize(signs)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = packed = array("i", ids).tobytes()
        return packed

    def of(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word. Each different one is looked up once."""
        coded = words.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = [*map(self.__getitem__, different)]
        if len(self) > REMEMBERED:
            # Frequent words are among the latest ones.
            self.clear()
            self.update(zip(different, packed))
        return pa.array(packed, pa.binary()).take(coded.indices)


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file; by default the word-end BPE in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@cache
def _word_ids(vocabulary: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return WordIds(tokenizer)


def _encode(vocabulary: str, end: int):
    """Ids of each text. This kind of tokenizer drops white space, so the pieces between it are encoded one by one."""

    def encode(batches: Batches) -> Batches:
        known = _word_ids(vocabulary)
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for first, stop in runs(at, RUN):
                pieces, begins = word_pieces(data[at[first]:at[stop]], at[first:stop + 1] - at[first])
                packed, places = utf8(known.of(pieces))
                ends = places[begins] // 4
                ids = np.insert(packed.view(np.int32), ends[1:], end)
                ends += np.arange(len(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, stop - first), pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(ends.astype(np.int32), ids)],
                    names=["doc_id", "n_tokens", "ids"])

    return encode


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end: int = END, row_group_mb: int = 32) -> None:
    """Encode ``docs`` (doc_id, text) and write doc_id, n_tokens, ids and row to ``path``.

    ``end`` closes every document. Null text is empty, so that only ``end``
    is left. ``row`` grows in the order of the files. Rows that share a
    doc_id are written next to each other. Other columns are ignored.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(_encode(vocabulary or read_vocabulary(), end), "doc_id long, n_tokens long, ids array<int>")
     .withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").option("parquet.block.size", row_group_mb << 20)
     .option("parquet.enable.dictionary", "true").parquet(path))


def _checked(batches: Batches) -> Batches:
    """A checksum of each document's ids."""
    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_tokens"), batch.column("row"), pa.array(sums, pa.int64())],
            names=["doc_id", "n_tokens", "row", "ids_crc32"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token files' documents with ``start``, the number of ids before each, and a checksum.

    Sums run inside a file; only one total per file is added up across files.
    """
    rows = spark.read.parquet(path).mapInArrow(_checked, "doc_id long, n_tokens long, row long, ids_crc32 long")
    rows = rows.withColumn("file", F.shiftright("row", 33))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(path).groupBy(F.shiftright("row", 33).alias("file")).agg(F.sum("n_tokens").alias("all"))
    files = files.select("file", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, "file")
            .select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
