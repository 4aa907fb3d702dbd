"""Counting the tokens of texts without building the tokens.

A byte-level BPE tokenizer starts from one symbol for each byte and merges
neighbouring symbols, the pair with the lowest rank first and the leftmost of
equal ones. Every merge makes one symbol out of two, so a text has as many tokens
as it has bytes, less the merges. Pairs wait in a heap, symbols are linked to
their neighbours, and so a word of n bytes takes n log n steps however long it
is. The same words come back often; their counts are remembered.

Defined cases: a null or empty text has no tokens. The string of a token that was
added to the vocabulary, such as an end-of-text mark, is one token wherever it
stands. Repeated rows are counted each. An empty table gives an empty result.
Other columns play no part.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus

# Texts with more tokens do not fit a model with this context.
TOKEN_LIMIT = 512

# Counts that one Python worker remembers, for words of at most so many characters.
CACHED_WORDS, CACHED_LENGTH = 500_000, 64

# Characters of a text that are split into words at once.
BLOCK = 1 << 20

# A space between visible characters always starts a new word.
_NEXT_WORD = re.compile(r" (?=\S)(?<=\S )")

# How byte-level vocabularies split texts, for letters that all versions of Unicode
# class alike. Texts with others are left to the tokenizer's own splitter.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_OTHER_LETTERS = re.compile("[^\0-\u0557\u2000-\u205f\u3041-\u3096\u4e00-\u9fa5\uac00-\ud7a3]")

# Such vocabularies write a byte as the character of its number, or as one from 256 on if that is not visible.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_CHARACTERS = {chr(256 + place): byte for place, byte in enumerate(_HIDDEN)} | {chr(byte): byte for byte in _VISIBLE}

_PLACE_BITS = 40


def symbols_after_merges(symbols: Sequence[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many of ``symbols`` are left when no neighbours can be merged any more.
    ``merges`` gives the rank of a pair and the symbol that it becomes."""
    left = count = len(symbols)
    # A pair waits as one number: its rank, then its place.
    waiting = [merges[pair][0] << _PLACE_BITS | place for place, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    if not waiting:
        return left
    heapq.heapify(waiting)
    held = [*symbols, -1, -1]  # the last but one ends the word, the last stands before it
    after, before = list(range(1, count + 2)), list(range(-1, count + 1))
    while waiting:
        entry = heapq.heappop(waiting)
        place = entry & (1 << _PLACE_BITS) - 1
        gone = after[place]
        rank, merged = merges.get((held[place], held[gone]), (-1, -1))
        if rank != entry >> _PLACE_BITS:
            continue  # one of the two was merged in the meantime
        held[place], held[gone] = merged, -1
        after[place] = following = after[gone]
        before[following] = place
        left -= 1
        pair = merges.get((held[before[place]], merged))
        if pair:
            heapq.heappush(waiting, pair[0] << _PLACE_BITS | before[place])
        pair = merges.get((merged, held[following]))
        if pair:
            heapq.heappush(waiting, pair[0] << _PLACE_BITS | place)
    return left


class TokenCounter(dict):
    """Token counts of words by a vocabulary file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        with open(vocabulary, encoding="utf-8") as lines:
            definition = json.load(lines)
        splitter, model = definition["pre_tokenizer"] or {}, definition["model"]
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if model["type"] != "BPE" or definition["normalizer"] or any(splitter.get(k) != v for k, v in expected.items()):
            raise ValueError(f"{vocabulary} is not a byte-level BPE vocabulary")
        numbers = model["vocab"]
        self.bytes = [numbers[character] for character, _ in sorted(BYTE_CHARACTERS.items(), key=lambda known: known[1])]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.merges = {(numbers[a], numbers[b]): (rank, numbers[a + b]) for rank, (a, b) in enumerate(pairs)}
        added = sorted((token["content"] for token in definition["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.splitter = Tokenizer.from_file(vocabulary).pre_tokenizer

    def __missing__(self, word: str) -> int:
        count = symbols_after_merges([self.bytes[byte] for byte in word.encode()], self.merges)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text that the vocabulary encodes one by one, in lists of bounded length."""
        start = 0
        while start < len(text):
            gap = _NEXT_WORD.search(text, start + BLOCK) if start + BLOCK < len(text) else None
            block = text[start : gap.start() if gap else len(text)]
            start += len(block)
            if block.isascii() or not _OTHER_LETTERS.search(block):
                yield _WORDS.findall(block)
            else:
                yield [block[begin:end] for _, (begin, end) in self.splitter.pre_tokenize_str(block)]

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, words)) for part in parts for words in self.words(part))


def token_counts(
    docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE definition, the same on every
    executor; by default ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    columns = docs.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(path)
        for batch in batches:
            counts = pa.array([counter.count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    return columns.mapInArrow(per_batch, f"doc_id {id_type}, n_bytes long, n_tokens long")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_counts(read_corpus(spark, tables_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
