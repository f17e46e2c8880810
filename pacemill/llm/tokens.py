"""Encode full texts to token IDs using a ``tokenizers`` definition file."""

import hashlib
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pacemill.llm.texts import Texts, non_whitespace_mask, factorize

# Large enough that most words repeat within a slice, small enough that its IDs use little memory.
ENCODING_SLICE_BYTES = 2 << 20
MAX_CACHED_WORDS = 1_000_000

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Lowest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_LEAD_BYTE = 0xCC
# A fast path is enabled only if it produces the same IDs as the full tokenizer on this text.
_PROBE_TEXT = " ".join(
    [
        "It's one of THE  few, in 1 000 \n words\t : a b Éß é ́x . no1 I'LL",
        "".join(_LATIN_LETTERS[:100]),
        *(f"a{mark} the{mark}{mark}s" for mark in string.punctuation),
        "end ",
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the job so executors do not need the file."""

    name: str
    definition: str

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer definition from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.stem, path.read_text("utf-8"))

    @property
    def version(self) -> str:
        """Version string made of the name and a content hash of the definition."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


def _split_spaced_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split before each word's leading space and return the words and per-text word offsets."""
    space_indices = np.flatnonzero(texts.data[:-1] == ord(" "))
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[space_indices] = ~np.isin(
        texts.data[space_indices + 1], _WHITESPACE_LEAD_BYTES
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)


def _split_lowercased_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into normalized words and return the words and per-text word offsets.

    ASCII whitespace is dropped and ASCII letters are lowercased. Words are also split where an
    ASCII letter is followed by an ASCII non-letter.
    """
    data = texts.data.copy()
    in_word = non_whitespace_mask(texts.data)
    is_upper = (data[:-1] - np.uint8(ord("A")) < 26) & (
        data[1:] < _FIRST_COMBINING_LEAD_BYTE
    )
    data[:-1] += is_upper.view(np.uint8) * np.uint8(32)
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = ~in_word[:-1] | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_word_start[texts.offsets] = True
    is_word_start = is_word_start[:-1] & in_word
    indices = np.flatnonzero(in_word)
    boundaries = np.append(np.flatnonzero(is_word_start.take(indices)), len(indices))
    return Texts(data.take(indices), boundaries), np.searchsorted(
        indices.take(boundaries[:-1]), texts.offsets
    )


class Encoder:
    """Produces the same IDs as tokenizing each full text, without adding special tokens.

    Most tokenizers never merge across words, so a task encodes each distinct word once and caches
    the result. If the tokenizer also ignores case and whitespace, words are normalized first to
    improve the cache hit rate, and words of Latin letters go directly to the tokenizer's model.
    If the tokenizer supports no fast path, texts are encoded without splitting.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._markers = [
            t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self._spellings: dict[int, str] = {}
        self._can_cut = self._agrees(_split_spaced_words)
        self._spellings = self._letter_spellings()
        self._can_fold = self._agrees(_split_lowercased_words)
        if not self._can_fold:
            self._spellings = {}
        self._forget()

    def encode(self, texts: Texts) -> pa.LargeListArray:
        """Return the token IDs of each text as unsigned 32-bit integers."""
        if not self._can_cut:
            return self._encode_each(texts.to_arrow())
        data = texts.data.tobytes()
        can_normalize = self._can_fold and not any(
            added_token in data for added_token in self._markers
        )
        words, offsets = (
            _split_lowercased_words(texts)
            if can_normalize
            else _split_spaced_words(texts)
        )
        return self._join(words, offsets)

    def _agrees(self, split: Callable[[Texts], tuple[Texts, np.ndarray]]) -> bool:
        self._forget()
        return self._join(*split(Texts.of(pa.array([_PROBE_TEXT])))).to_pylist() == [
            self._ids_of(_PROBE_TEXT)
        ]

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table from Latin letters to their normalized, pre-tokenized forms."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        pre_tokenized = {
            c: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(c))
            for c in _LATIN_LETTERS
        }
        return {
            ord(letter): pieces[0][0]
            for letter, pieces in pre_tokenized.items()
            if len(pieces) == 1
        }

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        translation_table = self._spellings
        tokenize = self._model.tokenize
        is_translatable = frozenset(map(chr, translation_table)).issuperset
        ids = [
            (
                [token.id for token in tokenize(text.translate(translation_table))]
                if text and is_translatable(text)
                else self._ids_of(text)
            )
            for text in (
                text_bytes.decode(errors="replace")
                for text_bytes in texts.to_numpy(False)
            )
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _join(self, words: Texts, offsets: np.ndarray) -> pa.LargeListArray:
        codes, unique_words = factorize(words.to_arrow())
        ids = self._recall(unique_words).take(codes)
        return pa.LargeListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of distinct words, encoding only the cache misses."""
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(uncached_words)])
        return self._ids.take(cache_indices)
