"""Exact token counts without moving a word between machines.

A tokenizer cuts a text into pre-tokens and encodes each on its own, so a
text's token count is the sum of its pre-tokens' counts.  A few pre-tokens make
up most of any corpus: their counts are worked out once and sent to every
worker as a compact table.  The others are encoded where they turn up, and each
worker remembers its latest ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import read_file

# Pre-tokens in the table that all workers get (some 10 MB), those that a task
# proposes for it, and those that a worker remembers besides.
TABLE_SIZE = 100_000
TASK_PROPOSES = 40_000
CACHE_SIZE = 200_000

# White space as byte-level tokenizers understand it; Python's \s has more.
_SPACE = "\t-\r \x85\xa0  -     　"
WORD_WITH_SPACE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class PieceTokens:
    """A sentencepiece model whose pieces hold spaces at their start only.

    Its pre-tokens are words with the spaces before them.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the model has pieces that reach over a space: its words can't be encoded one by one")

    def split(self, text: str) -> list[str]:
        # U+2581 stands for a space in these models, also where a text has it
        text = text.replace("▁", " ")
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " ":
            # the model puts a space before the text, and before each word encoded alone
            return [w[1:] for w in re.findall(" +[^ ]+| +$", " " + text)]
        return text.split(" ")

    def length(self, word: str) -> int:
        # an empty word is a single space at the end of a text, which is one piece
        return len(self.model.encode(word)) or 1


class ByteLevelTokens:
    """A byte-level BPE tokenizer of the tokenizers library, without a normalizer.

    No pre-token goes on after white space has begun, so a word with the white
    space before it can be encoded alone.
    """

    def __init__(self, model: bytes):
        self.model = tokenizers.Tokenizer.from_str(model.decode())
        self.model.no_truncation()
        self.model.no_padding()
        if self.model.normalizer is not None or not isinstance(
                self.model.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel):
            raise ValueError("only byte-level tokenizers without a normalizer can be encoded word by word")

    def split(self, text: str) -> list[str]:
        return WORD_WITH_SPACE.findall(text)

    def ids(self, word: str) -> list[int]:
        return self.model.encode(word, add_special_tokens=False).ids

    def length(self, word: str) -> int:
        return len(self.ids(word))


def word_tokens(path: str, model: bytes) -> PieceTokens | ByteLevelTokens:
    """The tokenizer in a ``.model`` (sentencepiece) or ``.json`` (tokenizers) file."""
    return PieceTokens(model) if path.endswith(".model") else ByteLevelTokens(model)


class WordTable(dict):
    """A fixed table of words that works others out when asked and remembers a limited number."""

    def __init__(self, fixed: dict, work_out: Callable[[str], object], size: int = CACHE_SIZE):
        super().__init__(fixed)
        self.fixed, self.work_out, self.most = fixed, work_out, len(fixed) + size

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
            self.update(self.fixed)
        self[word] = found = self.work_out(word)
        return found


def frequent_words(docs: DataFrame, path: str, model: bytes) -> list[str]:
    """The pre-tokens that are the most frequent ones over all texts, about.

    Every task counts all its words but reports its most frequent ones only.
    Which words are chosen changes the speed of a count, never its result.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, counts = word_tokens(path, model), Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens.split(text or ""))
                if len(counts) > 20 * TASK_PROPOSES:
                    counts = Counter(dict(counts.most_common(10 * TASK_PROPOSES)))
        top = counts.most_common(TASK_PROPOSES)
        if top:
            yield pd.DataFrame({"word": [w for w, _ in top], "n": [n for _, n in top]})

    found = docs.select("text").mapInPandas(rows, "word string, n long").where("n > 1")
    return [r.word for r in found.groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(TABLE_SIZE).select("word").toLocalIterator()]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text, as the tokenizer's own library counts them.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as an empty one.
    No begin, end or other special tokens are added.  Returns one row per input
    row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).
    """
    model = read_file(tokenizer_path)
    tokens = word_tokens(tokenizer_path, model)
    words = frequent_words(docs, tokenizer_path, model)
    table = docs.sparkSession.sparkContext.broadcast((words, np.array([tokens.length(w) for w in words], np.int32)))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer_path, model)
        frequent, lengths = table.value
        known = WordTable(dict(zip(frequent, lengths.tolist())), tokens.length)
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "n_bytes": batch["n_bytes"],
                "n_tokens": [sum(map(known.__getitem__, tokens.split(t or ""))) for t in batch["text"]],
            })

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return (docs.select("doc_id", "text", n_bytes)
            .mapInPandas(rows, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
