"""Utilities for loading tokenizers and caching their output so that each distinct word is tokenized only once."""

import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threatlake.functions.text import WHITE_SPACE
from threatlake.llm.batches import from_flat_bytes, to_flat_bytes

MAX_CACHE_BYTES = 64 * 1024 * 1024
# ASCII punctuation, excluding characters commonly used in special tokens.
_SPLIT_PUNCTUATION = re.sub(r"[<>\[\]|_/]", "", string.punctuation)
# The first code point after the Latin, Greek and Cyrillic alphabets.
_ALPHABETS_END = 0x530


def read_tokenizer(file: str) -> str:
    """Read the JSON of a local `tokenizers` file. Relative paths are resolved against `$TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", "."), file).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default because Spark allocates one core per task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, which encode as a single token in any context, longest first."""
    return sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )


def make_plain_word_normalizer(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Build a function that maps an alphabetic word to its single pre-tokenized piece, and any other word to None.

    Normalizing and pre-tokenizing a word costs several times as much as encoding it. For alphabetic words, both steps
    reduce to per-character substitution, so this fast path uses a translation table derived from the tokenizer.
    """

    def normalize_char(prefix: str, char: str) -> str | None:
        text = f"{prefix}{char}a"
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else []
        )
        match = (
            re.fullmatch(f"{prefix}(.*)a", pieces[0][0]) if len(pieces) == 1 else None
        )
        return match and match[1]

    letter_map = {
        c: normalized
        for c in map(chr, range(_ALPHABETS_END))
        if c.isalpha() and (normalized := normalize_char("a", c))
    }
    whitespace_map = {
        c: normalized
        for c in " \n"
        if (normalized := normalize_char("", c)) is not None
    }
    is_plain_word = re.compile(
        f"(?:{'|'.join(whitespace_map)})?[{''.join(letter_map)}]+"
        if letter_map
        else "(?!)"
    ).fullmatch
    translation_table = str.maketrans(letter_map | whitespace_map)
    use_fast_path = not any(map(is_plain_word, get_special_tokens(tokenizer)))
    return lambda word: (
        word.translate(translation_table)
        if use_fast_path and is_plain_word(word)
        else None
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before each whitespace run and each punctuation mark that follows a letter.

    Returns a flat array of words and each text's offsets into it. Only ASCII spaces, line feeds, letters and
    punctuation trigger a split; a missed boundary just produces a longer word.
    """
    data, offsets = to_flat_bytes(texts)
    space_indices = np.flatnonzero(_byte_mask(" \n")[data])
    punct_indices = np.flatnonzero(_byte_mask(_SPLIT_PUNCTUATION)[data])
    follows_space = _whitespace_suffix_table()[
        data.take(space_indices - 2, mode="clip"),
        data.take(space_indices - 1, mode="clip"),
    ]
    follows_letter = _byte_mask(string.ascii_letters)[
        data.take(punct_indices - 1, mode="clip")
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~follows_space]] = is_boundary[
        punct_indices[follows_letter]
    ] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, word_offsets, pa.large_string()), np.searchsorted(
        word_offsets, offsets
    )


def preserves_special_tokens(tokenizer: Tokenizer) -> bool:
    """Return whether `split_words` keeps all of the tokenizer's special tokens intact."""
    special_tokens = get_special_tokens(tokenizer)
    return len(split_words(pa.array(special_tokens, pa.string()))[0]) == len(
        special_tokens
    )


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that can end a whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, WHITE_SPACE):
        is_suffix[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return is_suffix


class WordCache:
    """Applies `compute` to each word of a text and concatenates the resulting bytes, caching results per word.

    When the cache is full, the newer half is evicted, because frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[str], bytes], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes and each text's offsets into them."""
        words, text_offsets = split_words(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._slots(encoded.dictionary)
        data, word_offsets = to_flat_bytes(
            self._values.take(cache_indices[encoded.indices.to_numpy()])
        )
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return data, word_offsets[text_offsets]

    def _slots(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, computing and inserting cache misses in sorted order."""
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_values = pa.array(
            map(self._compute, new_words.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        self._words, self._values = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._values, new_values])
        pa.default_memory_pool().release_unused()
        return cache_indices
