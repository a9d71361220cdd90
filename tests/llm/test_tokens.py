"""Token ids against the tokenizer libraries applied to whole texts, which are made up."""

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from netlens.llm import token_files
from netlens.llm.arrays import utf8
from netlens.llm.token_files import WordIds, new_folder, read_tokens, word_pieces, write_tokens
from netlens.llm.word_encoding import PATTERN, encode, pre_tokens

ODD = [None, "", " ", "\n\n  \t x", "don't  stop\r\nI'll go", "Ünḯ é 12345 ٣٤ !!??<|endoftext|>", "\x1c\x1f a\x00b", "a" * 3000,
       "  lead", "trail  ", "ΟΔΟΣ ΣΑΣ Σ", "日本語 テキスト", "👩‍💻 ok", "word " * 9000]


def texts():
    rng = random.Random(4)
    signs = "abcdefgh éßσ'.,12  \n\t  "
    return ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 300))) for _ in range(200)]


def test_each_word_encoded_once_gives_the_whole_texts_ids(spark):
    lines = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts())], "doc_id long, text string, word string")
    for size in (400_000, 20):
        for r in encode(docs, table_size=size).collect():
            text = texts()[r.doc_id] or ""
            assert np.frombuffer(r.ids, np.uint32).tolist() == whole.encode_ordinary(text)
            assert bytes(r.decoded).decode() == text
    assert encode(docs.limit(0)).count() == 0


def test_token_files_give_back_every_document(spark):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.encode_special_tokens = True
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts())], "doc_id long, text string, row int")
    write_tokens(docs.repartition(5), path := new_folder(spark, "tokens"))
    start = 0
    for r, t in zip(sorted(read_tokens(spark, path).collect()), texts(), strict=True):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, np.uint32).tobytes())), t
        start += len(ids)
    write_tokens(docs.limit(0), path := new_folder(spark, "tokens"))
    assert read_tokens(spark, path).count() == 0


def test_latin_texts_split_like_others():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(chr(rng.choice((rng.randrange(256), 32, 39, 115, 108, 10))) for _ in range(40))
        assert pre_tokens(text) == regex.findall(PATTERN, text)


def test_latin_words_have_the_tokenizers_ids():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.encode_special_tokens = True
    rng, ids = random.Random(8), WordIds(whole)
    for _ in range(4000):
        word = "".join(chr(rng.choice((rng.randrange(256), 39, 115, 84, 233, 49))) for _ in range(rng.randint(1, 9)))
        for w in word.encode().split():
            assert np.frombuffer(ids[w], np.int32).tolist() == whole.encode(w.decode(), add_special_tokens=False).ids, w


def test_texts_in_pieces_have_the_tokenizers_ids():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.encode_special_tokens = True
    rng, ids = random.Random(9), WordIds(whole)
    some = [*" \n\x85\xa0'stm'drevl'STLL'Éé1²!\u0301\u2019Σς\u3000İ日"]
    made_up = ["".join(rng.choice(some[:rng.choice((24, len(some)))]) if rng.random() < .9 else chr(rng.randrange(256))
                       for _ in range(rng.randrange(30))) for _ in range(6000)] + ["'", "s", "'", "re", "", "x'", "ll"]
    pieces, begins = word_pieces(*utf8(pa.array(made_up)))
    packed = ids.of(pieces).to_pylist()
    for text, a, b in zip(made_up, begins, begins[1:]):
        assert np.frombuffer(b"".join(packed[a:b]), np.int32).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_each_different_piece_is_looked_up_once(monkeypatch):
    """Also when a worker has forgotten most of what it knew."""
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    asked = []

    class Counted(WordIds):
        def __missing__(self, word):
            asked.append(word)
            return super().__missing__(word)

    ids = Counted(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    for text in ("the cat, The CAT's hat", "the hat, the dog's", "the hat"):
        ids.of(word_pieces(*utf8(pa.array([text] * 50)))[0])
    assert sorted(asked) == [b"'s", b",", b"cat", b"dog", b"hat", b"the"]


def test_rows_with_repeated_and_missing_ids_keep_their_own_words(spark):
    rows = [(1, "zebra apple kiwi"), (1, "apple plum plum"), (1, "apple plum plum"), (None, "zebra apple kiwi"), (None, "only here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (100, 0):
        found = [(r.doc_id, bytes(r.decoded).decode()) for r in encode(docs, table_size=size).collect()]
        assert sorted(found, key=str) == sorted([(i, t or "") for i, t in rows], key=str)
