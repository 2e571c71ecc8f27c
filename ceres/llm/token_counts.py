"""Token counts by a compiled finite-state transducer.

The merges of a byte-level BPE vocabulary define a deterministic transducer over bytes.
Its state holds every place where the running token may still have begun, with the token
before that place; a transition carries by how much the number of tokens changes.  The
encoding of a piece is the one token sequence in which each neighbouring pair is itself the
encoding of its bytes, so a transition needs only pair tests.  States are compiled when a
text first reaches them and thrown away when there are too many.

Long texts are cut into chunks.  A chunk maps whatever came before it to a count and an open
end: the text up to its first sure token boundary, the count between its first and last
boundary, and the text after the last.  Such maps compose associatively, so they are combined
pairwise in a tree instead of from left to right.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ceres.llm.tokenizer import (PIECES, WHITE, byte_alphabet, read_vocabulary, special_tokens,
                                 token_bytes, vocabulary_path)

MAX_STATES = 300_000
MAX_UNITS = 1_000_000
CHUNK_CHARS = 1 << 16

_PIECE = regex.compile(PIECES)
_UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_BOUNDARY = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")


class State(dict):
    """Transitions by byte: the next state and the change of the token count.

    ``places`` are (bytes since, token before, tokens up to there less tokens up to the end).
    """

    def __init__(self, transducer: Transducer, places: tuple):
        self.transducer, self.places = transducer, places

    def __missing__(self, byte: int) -> tuple[State, int]:
        step = self[byte] = self.transducer.compile(self.places, byte)
        return step


class Transducer:
    """Counts the tokens of a piece of bytes; transitions are compiled on first use."""

    def __init__(self, vocabulary: str, max_states: int = MAX_STATES):
        self.tokens = token_bytes(vocabulary)
        self.begins = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.model = Tokenizer.from_str(vocabulary).model
        self.letters = {b: c for c, b in byte_alphabet().items()}
        self.max_states = max_states
        self.stands = lru_cache(maxsize=MAX_STATES)(self._stands)
        self.states: dict[tuple, State] = {}

    def _stands(self, before: bytes, token: bytes) -> bool:
        """Whether the bytes of both are encoded as just these two tokens."""
        text = "".join(self.letters[b] for b in before + token)
        return [t.id for t in self.model.tokenize(text)] == [
            self.tokens[t] for t in (before, token) if t]

    def state(self, places: tuple) -> State:
        if places not in self.states:
            self.states[places] = State(self, places)
        return self.states[places]

    def compile(self, places: tuple, byte: int) -> tuple[State, int]:
        grown = [(rest + bytes([byte]), before, lead) for rest, before, lead in places]
        token, change = next((rest, lead + 1) for rest, before, lead in grown
                             if rest in self.tokens and self.stands(before, rest))
        return self.state((*((rest, before, lead - change) for rest, before, lead in grown
                             if rest in self.begins), (b"", token, 0))), change

    def count(self, piece: bytes) -> int:
        if len(self.states) > self.max_states:
            for state in self.states.values():
                state.clear()  # states refer to each other
            self.states = {}
        state, total = self.state(((b"", b"", 0),)), 0
        for byte in piece:
            state, change = state[byte]
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the count: ``tokens`` is None if it holds no sure boundary."""

    head: str
    tokens: int | None
    tail: str


class Counter(dict):
    """Token counts of units (white space and the printing characters after it)."""

    def __init__(self, vocabulary: str):
        self.transducer = Transducer(vocabulary)
        self.special = re.compile("|".join(map(re.escape, special_tokens(vocabulary))) or r"(?!)")

    def __missing__(self, unit: str) -> int:
        if len(self) >= MAX_UNITS:
            self.clear()
        parts = self.special.split(unit)
        total = self[unit] = len(parts) - 1 + sum(
            self.transducer.count(piece.encode()) for part in parts for piece in _PIECE.findall(part))
        return total

    def between(self, text: str) -> int:
        """Tokens of a text that begins and ends at token boundaries."""
        return sum(map(self.__getitem__, _UNIT.findall(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _BOUNDARY.search(chunk)
        if not first:
            return ChunkMap(chunk, None, "")
        units = _UNIT.findall(chunk, first.start())
        tail = units.pop()
        return ChunkMap(chunk[:first.start()], sum(map(self.__getitem__, units)), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tokens is None:
            cut = _BOUNDARY.search(a.head[-1:] + b.head[:1])
            if cut:  # the boundary lies between the two
                return self.compose(ChunkMap(a.head, 0, ""), b)
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self.between(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text."""
        if len(text) <= chunk_chars:
            return self.between(text)
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            odd = maps[len(maps) // 2 * 2:]
            maps = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
        whole = maps[0]
        return self.between(whole.head) + (whole.tokens or 0) + self.between(whole.tail)


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> Counter:
    """One counter per worker and vocabulary, kept between tasks."""
    return Counter(vocabulary)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text column; a null text has none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter(vocabulary).count).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; a null text counts as empty.

    Repeated rows are counted each for itself, other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                    token_count(F.col("text"), vocabulary).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 512 tokens."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        read_vocabulary(vocabulary_path()))
