"""Token ids from a `tokenizers` file, for use inside tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import compress
from string import ascii_letters

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from zonecast.llm.word_cache import WordCache

# Tables over bytes. The first marks those that can start a white space character in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_ENDS_WORD = np.isin(np.arange(256), list(b".,;:!?\n"))


def cached_tokenizer(tokenizer_json: str) -> WordCache:
    """Encodes texts exactly as the tokenizer does without added special tokens, truncation or padding."""
    # A task is meant to use one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        # A word of letters needs no further splitting, and the model alone takes half the time of the tokenizer.
        is_plain = [word.removeprefix(" ").isalpha() for word in words]
        as_bytes = normalizers.ByteLevel().normalize_str
        merge = tokenizer.model.tokenize
        plain = iter(
            as_bytes("\n".join(compress(words, is_plain))).split(as_bytes("\n"))
        )
        for word, takes_shortcut in zip(words, is_plain):
            yield (
                [token.id for token in merge(next(plain))]
                if takes_shortcut
                else encode_text(word)
            )

    if _splits_at_word_boundaries(tokenizer):
        return WordCache(_find_word_boundaries, encode_words)
    return WordCache(
        lambda content: np.zeros(len(content), bool),
        lambda texts: map(encode_text, texts),
    )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Whether no token can span a word's edges. If one could, texts are encoded whole."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in added
        )
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """The space before a word, and the punctuation right after its last letter."""
    starts = (content == ord(" ")) & ~_MAY_START_SPACE[np.roll(content, -1)]
    return starts | (_ENDS_WORD[content] & _IS_LETTER[np.roll(content, 1)])
