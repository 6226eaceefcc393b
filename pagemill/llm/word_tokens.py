"""Encoding texts word by word with the tokenizers library, inside tasks.

Words are the pre-tokens of byte-level vocabularies: the pieces that their
split pattern cuts a text into before any merge.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern of byte-level vocabularies, with the most frequent kind of word first.
SPLIT = r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# What a worker remembers, at most: characters of words, with an allowance for each word itself.
MEMO_CHARS = 100_000_000
WORD_CHARS = 100


def groups(texts: list[str | None], most: int, most_chars: int) -> Iterator[tuple[int, int]]:
    """Where to cut ``texts`` into runs of at most ``most`` texts and, unless one text is longer, ``most_chars``."""
    start = chars = 0
    for at, text in enumerate(texts):
        size = len(text or "")
        if at > start and (at - start == most or chars + size > most_chars):
            yield start, at
            start, chars = at, 0
        chars += size
    if texts:
        yield start, len(texts)


class Memo(dict):
    """What ``value`` makes of the ids of each word, worked out once while memory allows.

    ``value`` gets the ids of many words in one array and where each word ends.
    """

    def __init__(self, definition: str, value: Callable[[np.ndarray, np.ndarray], list], known: dict[str, Any]):
        super().__init__(known)
        self.value, self.known, self.held = value, known, 0
        self.cut = regex.compile(SPLIT).findall
        whole = json.loads(definition)
        added = {t["content"]: t["id"] for t in whole["added_tokens"]}
        # The longest first, as one may begin another.
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        # Words are cut already, so the library needn't look for more places to cut.
        whole["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": False}
        self.tokenizer = Tokenizer.from_str(json.dumps(whole))
        # A token's string has one character per byte, but for added tokens.
        self.n_bytes = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.n_bytes[i] = len(token.encode() if token in added else token)

    def words(self, text: str | None) -> list[str]:
        """The words of a text, with strings of added tokens as words of their own."""
        if not text:
            return []
        if not self.added.search(text):
            return self.cut(text)
        found, at = [], 0
        for match in self.added.finditer(text):
            found += [*self.cut(text[at : match.start()]), match[0]]
            at = match.end()
        return found + self.cut(text[at:])

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Encode the words of ``texts`` that aren't known yet."""
        if self.held > MEMO_CHARS:
            self.clear()
            self.update(self.known)
            self.held = 0
        new = list(set().union(*texts).difference(self))
        if new:
            found = self.tokenizer.encode_batch_fast([new], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found[0].ids, np.uint32)
            ends = np.cumsum(np.fromiter((len(w.encode()) for w in new), np.int64, len(new)))
            self.update(zip(new, self.value(ids, np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1)))
            self.held += int(ends[-1]) + WORD_CHARS * len(new)


@lru_cache(maxsize=2)
def memo(definition: str, value: Callable[[np.ndarray, np.ndarray], list], whole: tuple[str, ...] = ()) -> Memo:
    """A worker's memo for a tokenizer's JSON definition, shared by all its tasks.

    Words in ``whole`` are known to be one token each, with value 1.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Memo(definition, value, dict.fromkeys(whole, 1))
