"""Token ids in files of length-delimited binary records, with a separate offset index.

A file starts with ``MAGIC`` and one byte, the number of bytes per id.  Each
record is framed as

    length      8 bytes, little-endian
    check       4 bytes, masked CRC-32 of the length's bytes
    ids         ``length`` bytes, little-endian
    check       4 bytes, masked CRC-32 of the ids' bytes

so that a reader notices a torn or shifted file at once.  The index, a Parquet
table beside the files, says where each document's record begins: readers can
take records in any order without scanning.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tokenizers
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .shared import read_file
from .token_counts import ByteLevelTokens

MAGIC = b"TOKREC1"
# Words whose ids a worker remembers, and texts that it looks words up for at once.
CACHE_SIZE = 1_000_000
TEXTS_AT_ONCE = 64


def masked_crc(data: bytes) -> int:
    """A CRC-32, rotated and shifted, so that data which holds checks itself is checked soundly."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(ids: bytes) -> bytes:
    length = struct.pack("<Q", len(ids))
    return b"".join((length, struct.pack("<I", masked_crc(length)), ids, struct.pack("<I", masked_crc(ids))))


def unframed(record: bytes) -> bytes:
    """The ids' bytes of a record; a ``ValueError`` if it is damaged."""
    length, check = record[:8], struct.unpack_from("<I", record, 8)[0]
    ids = record[12:-4]
    if (check != masked_crc(length) or struct.unpack("<Q", length)[0] != len(ids)
            or struct.unpack("<I", record[-4:])[0] != masked_crc(ids)):
        raise ValueError("a damaged record, or an offset that is not a record's")
    return ids


def word_ids(tokenizer: tokenizers.Tokenizer, words: list[str], separator: str | None, id_type: str) -> list[bytes]:
    """The ids of each word, as bytes.

    ``separator`` is a special token: all words go through the tokenizer in one
    text, in which it keeps them apart.  That takes half the time of single calls.
    """
    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, id_type)

    if not separator or not words or any(separator in w for w in words):
        return [encode(w).tobytes() for w in words]
    ids = encode(separator.join(words))
    ends = np.append(np.flatnonzero(ids == tokenizer.token_to_id(separator)), len(ids)) * ids.itemsize
    data, starts = ids.tobytes(), np.append(0, ends[:-1] + ids.itemsize)
    return [data[i:j] for i, j in zip(starts.tolist(), ends.tolist())]


def separator_of(tokenizer: tokenizers.Tokenizer) -> str | None:
    """A special token that separates what stands around it and takes nothing from it."""
    return next((t.content for t in tokenizer.get_added_tokens_decoder().values()
                 if t.special and not t.lstrip and not t.rstrip and not t.single_word), None)


class WordIds:
    """Encodes texts through the ids of their words, as bytes, and remembers the words."""

    def __init__(self, model: bytes, id_type: str):
        self.tokens, self.id_type, self.known = ByteLevelTokens(model), id_type, {}
        self.separator = separator_of(self.tokens.model)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.tokens.split(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHE_SIZE:
            self.known = {}
            new = set().union(*split)
        new = list(new)
        self.known.update(zip(new, word_ids(self.tokens.model, new, self.separator, self.id_type)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _worker_words(model: bytes, id_type: str) -> WordIds:
    """One memory of words per worker process, which serves task after task."""
    return WordIds(model, id_type)


def _new_file(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))
    return filesystem, f"{path}/{name}"


def write_token_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, files: int) -> None:
    """Encode every whole text and write the ids, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as an empty one,
    and null ids come first.  ``end_id`` ends each document.  ``folder``, new
    and reachable from all executors, gets ``files`` record files and their
    index.  A file appears under its name only when it is complete, so a task
    that is run again after a lost executor replaces it by an equal one.
    """
    model = read_file(tokenizer_path)
    tokenizer = ByteLevelTokens(model).model
    id_type = "<u2" if max(end_id, tokenizer.get_vocab_size()) <= 0xFFFF else "<u4"
    end = np.array([end_id], id_type).tobytes()
    filesystem, path = _new_file(folder, "records")
    filesystem.create_dir(path, recursive=True)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, path = _new_file(folder, "records")
        part = TaskContext.get().partitionId()
        unfinished = f"{path}/.{part}-{uuid.uuid4().hex}"
        words, at, first = _worker_words(model, id_type), len(MAGIC) + 1, 0
        with filesystem.open_output_stream(unfinished) as out:
            out.write(MAGIC + bytes([len(end)]))
            for batch in batches:
                texts, index = batch["text"].fillna("").tolist(), []
                for i in range(0, len(texts), TEXTS_AT_ONCE):
                    for ids in words.encode(texts[i:i + TEXTS_AT_ONCE]):
                        record = framed(ids + end)
                        out.write(record)
                        n = len(ids) // len(end) + 1
                        index.append((part, at, len(record), first, n))
                        at, first = at + len(record), first + n
                yield pd.DataFrame(index, columns=["part", "offset", "length", "first", "n_tokens"]).assign(
                    doc_id=batch["doc_id"].astype("Int64"))
        filesystem.move(unfinished, f"{path}/{part:06d}.tokens")

    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(files, *order).sortWithinPartitions(*order)
     .mapInPandas(rows, "part int, offset long, length long, first long, n_tokens long, doc_id long")
     .write.parquet(f"{folder}/index"))


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` holds
    little-endian unsigned 32-bit integers.  Each record is found through the
    index and checked.
    """
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, records in batch.groupby("part"):
                filesystem, path = _new_file(folder, f"records/{part:06d}.tokens")
                with filesystem.open_input_file(path) as file:
                    head = file.read_at(len(MAGIC) + 1, 0)
                    if head[:-1] != MAGIC:
                        raise ValueError(f"{path} is no file of token records")
                    for i in range(0, len(records), TEXTS_AT_ONCE):
                        some = records.iloc[i:i + TEXTS_AT_ONCE]
                        ids = [np.frombuffer(unframed(file.read_at(length, offset)), f"<u{head[-1]}")
                               .astype("<u4").tobytes() for offset, length in zip(some["offset"], some["length"])]
                        yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64"), "start": some["start"],
                                            "n_tokens": some["n_tokens"], "ids": ids})

    return (index.join(F.broadcast(offsets), "part")
            .select("part", "offset", "length", "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens")
            .mapInPandas(rows, "doc_id long, start long, n_tokens long, ids binary"))
