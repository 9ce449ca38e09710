"""Byte-pair encoding over a table of distinct words, and decoding through a table of pieces.

Texts are split into words; a chunk of documents becomes the list of its
distinct words and, in their place, a row of word numbers.  Only the lists are
regrouped by word, so that each distinct word of the corpus is encoded once.
The words' ids then go back to their chunks and are joined to the word numbers,
which stay where they were written, by position.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import read_file, stored_by
from .token_records import separator_of, word_ids

# Words, repeats counted, after which a chunk is closed.
CHUNK_WORDS = 1_000_000
# In the table of pieces: what ends a piece, and what stands for an id without one.
END_OF_PIECE, NO_PIECE = "\x1e", "\x1f"


def _tokenizer(model: bytes) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed; their equal high bytes stand together."""
    return _squeeze(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_expand(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


class _Chunk:
    def __init__(self):
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__  # the next free number
        self.doc_ids, self.texts, self.words = [], [], 0

    def add(self, doc_id: str, text: str) -> None:
        # bytes split at ASCII white space only, which every tokenizer here treats as such
        words = text.encode("utf-8", "surrogatepass").split()
        self.doc_ids.append(doc_id)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.words += len(words)

    def rows(self, chunk: int, buckets: int) -> pd.DataFrame:
        """A row of word numbers, then one for each bucket of words."""
        numbers = np.concatenate([np.empty(0, np.uint32), *self.texts])
        order = np.argsort(-np.bincount(numbers, minlength=len(self.numbers)), kind="stable")
        rank = np.empty(len(order), np.uint32)  # frequent words get small numbers
        rank[order] = np.arange(len(order))
        words = np.array(list(self.numbers), object)[order]
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.uint32, len(words))
        by_bucket = np.argsort(bucket, kind="stable")
        found, first = np.unique(bucket[by_bucket], return_index=True)
        lists = [_squeeze(b" ".join(part)) for part in np.split(words[by_bucket], first[1:])] if len(words) else []
        head = {"chunk": chunk, "bucket": -1, "doc_ids": ",".join(self.doc_ids), "sizes": _pack(np.array([len(t) for t in self.texts])),
                "data": _pack(rank[numbers]), "places": _pack(by_bucket)}
        return pd.DataFrame([head] + [{"chunk": chunk, "bucket": int(b), "data": w} for b, w in zip(found, lists)])


CHUNKS = "chunk long, bucket int, doc_ids string, sizes binary, data binary, places binary"


def _chunks(docs: DataFrame, buckets: int, most_words: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n, chunk = TaskContext.get().partitionId(), 0, _Chunk()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                chunk.add(doc_id or "", text or "")
                if chunk.words >= most_words:
                    yield chunk.rows((part << 32) + n, buckets)
                    n, chunk = n + 1, _Chunk()
        if chunk.doc_ids:
            yield chunk.rows((part << 32) + n, buckets)

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(rows, CHUNKS)


def _encoded_words(lists: DataFrame, model: bytes) -> DataFrame:
    """Each bucket's words encoded, every distinct one once: ``sizes`` and ``data`` hold ids."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, bucket, known = _tokenizer(model), None, {}
        separator = separator_of(tokenizer)
        for batch in batches:
            for row in batch.itertuples():
                if row.bucket != bucket:
                    bucket, known = row.bucket, {}
                words = _expand(row.data).split(b" ")
                new = [w for w in words if w not in known]
                known.update(zip(new, word_ids(tokenizer, [w.decode("utf-8", "replace") for w in new], separator, "<u4")))
                ids = [known[w] for w in words]
                yield pd.DataFrame({"chunk": [row.chunk], "bucket": [row.bucket],
                                    "sizes": [_pack(np.array([len(i) // 4 for i in ids]))],
                                    "data": [_pack(np.frombuffer(b"".join(ids), "<u4"))]})

    return (lists.select("chunk", "bucket", "data").repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(rows, "chunk long, bucket int, sizes binary, data binary"))


def _joined(heads: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
    """The documents of one chunk, with their words' ids in the words' places."""
    head, lists = heads.iloc[0], lists.sort_values("bucket")
    none = np.empty(0, np.int64)
    places = _unpack(head["places"])
    by_bucket = np.concatenate([none, *map(_unpack, lists["sizes"])]).astype(np.int64)
    ids = np.concatenate([none, *map(_unpack, lists["data"])]).astype(np.int32)
    if len(by_bucket) != len(places):
        raise RuntimeError("a chunk lacks encoded words")
    sizes, first = np.empty(len(places), np.int64), np.empty(len(places), np.int64)
    sizes[places], first[places] = by_bucket, np.cumsum(by_bucket) - by_bucket
    numbers, texts, at = _unpack(head["data"]), [], 0
    for n in _unpack(head["sizes"]).tolist():
        own = numbers[at:at + n]
        many = sizes[own]
        end = np.cumsum(many)
        texts.append(ids[np.arange(end[-1] if n else 0) + np.repeat(first[own] - end + many, many)])
        at += n
    doc_ids = [int(i) if i else None for i in head["doc_ids"].split(",")]
    return pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "ids": texts})


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids)`` for every whole text, as the tokenizers library encodes it.

    ``tokenizer_path`` names a ``.json`` file whose tokenizer drops white space
    between words.  No special tokens are added; their strings inside a text
    are treated as the library does by default.  A null text counts as an empty
    one, which has no ids.  Rows that repeat a ``doc_id`` are encoded each.
    """
    model = read_file(tokenizer_path)
    encode = _tokenizer(model).encode
    if encode("a b", add_special_tokens=False).ids != [i for w in "ab" for i in encode(w, add_special_tokens=False).ids]:
        raise ValueError("the tokenizer keeps white space: its words can't be encoded one by one")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored_by(_chunks(docs, buckets, CHUNK_WORDS), "chunks", "chunk")
    words = _encoded_words(chunks.where("bucket >= 0"), model)
    return (chunks.where("bucket < 0").groupBy("chunk").cogroup(words.groupBy("chunk"))
            .applyInPandas(_joined, "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the tokenizers library makes of ``ids``.

    Each id is joined to its piece in the vocabulary, special tokens included;
    ids that the vocabulary lacks are left out, and null ``ids`` give null.  The
    table of pieces is as large as the vocabulary and goes to every task as one
    constant, in which an id is a position.
    """
    tokenizer = _tokenizer(read_file(tokenizer_path))
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder of their own turn ids into text piece by piece")
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    if any(END_OF_PIECE in p or p == NO_PIECE for p in vocabulary):
        raise ValueError("the vocabulary has control characters that separate pieces here")
    by_id = [NO_PIECE] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        by_id[i] = piece
    pieces = F.split(F.lit(END_OF_PIECE.join(by_id)), END_OF_PIECE)
    found = F.transform("ids", lambda i: F.get(pieces, i))
    return encoded.withColumn("decoded", F.array_join(F.array_remove(found, NO_PIECE), " "))
