"""Byte-level BPE vocabularies: exact token ids at the speed of a word lookup.

A vocabulary file is read once where the job is planned and travels with the task, so
executors need no copy of it.  Text is cut before single spaces that follow a printing
character: no token ever crosses such a place, so the ids of a text are the ids of its
words in a row, and each worker remembers the words it has met.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import tiktoken

# How byte-level BPE cuts text into pieces before merging (contractions, letters, digits,
# other signs, white space), and the white space that the pattern's \s stands for.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = "".join(map(chr, [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239,
                          8287, 12288]))

REMEMBERED_WORDS = 200_000  # per worker; the memory is emptied when full
_RAGGED = re.compile(f"[{WHITE}] (?:[{WHITE}]|\\Z)")


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer .json file, to be handed to tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies.

    Printing Latin-1 characters stand for themselves, the other bytes follow from U+0100.
    """
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printing))
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def special_tokens(vocabulary: str) -> dict[str, int]:
    """Added special strings and their ids."""
    return {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> dict[bytes, int]:
    """Ordinary tokens as bytes, with their ids."""
    alphabet, special = byte_alphabet(), special_tokens(vocabulary)
    return {bytes(alphabet[c] for c in token): i
            for token, i in json.loads(vocabulary)["model"]["vocab"].items() if token not in special}


class Words(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of a word with a space before it."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = array("I", self.encode(" " + word)).tobytes()
        return ids


class Encoder:
    """Token ids of whole texts; special strings inside a text count as their tokens."""

    def __init__(self, vocabulary: str):
        self.special = special_tokens(vocabulary)
        self.encoding = tiktoken.Encoding("corpus", pat_str=PIECES, special_tokens=self.special,
                                          mergeable_ranks=token_bytes(vocabulary))
        self.words = Words(self.encoding)

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit bytes."""
        if _RAGGED.search(text) or any(s in text for s in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        first, *rest = text.split(" ")
        return (array("I", self.encoding.encode_ordinary(first)).tobytes()
                + b"".join(map(self.words.__getitem__, rest)))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per worker and vocabulary, kept between tasks."""
    return Encoder(vocabulary)
