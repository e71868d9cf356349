"""Encoding of text into token ids using a ``tokenizers`` file."""

from __future__ import annotations

import string
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A task clears its word encoding cache once it exceeds this many entries.
_MAX_CACHED_WORDS = 600_000
# Punctuation that is never part of the preceding word. Apostrophes can be, so they are excluded.
_TRAILING_PUNCTUATION = string.punctuation.replace("'", "")
# Synthetic text with the cases that make most tokenizers encode a word differently depending on context.
_PROBE_TEXT = " The dog's  owner,\tDr. Zoë, didn't pay $1,250.75!\n\n\"Really?\" she asked... (naïve) ÉCOLE; 東京: ok. "


class _CharNormalizationCache(dict):
    """Maps a code point to the normalized form seen by the tokenizer's model, or to a space if it splits its word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        word = f"a{chr(code_point)}a"
        normalized = self.normalizer.normalize_str(word) if self.normalizer else word
        pre_tokens = self.splitter.pre_tokenize_str(normalized) if self.splitter else []
        self[code_point] = pre_tokens[0][0][1:-1] if len(pre_tokens) == 1 else " "
        return self[code_point]


class _WordEncodingCache(dict):
    """Lazily maps words to packed token ids. Purely alphabetic words are passed directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self.encode = tokenizer.encode
        self.tokenize = tokenizer.model.tokenize
        self.spellings = _CharNormalizationCache(tokenizer)
        self.type_code = id_type.char

    def __missing__(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode(errors="replace")
        is_nfc_alpha = word.isalpha() and unicodedata.is_normalized("NFC", word)
        if is_nfc_alpha and " " not in (normalized := word.translate(self.spellings)):
            packed_ids = array(
                self.type_code, [token.id for token in self.tokenize(normalized)]
            ).tobytes()
        elif (
            (stem := word.rstrip(_TRAILING_PUNCTUATION)) != word
            and stem.isalpha()
            and self.spellings[ord(stem[-1])] != " "
        ):
            packed_ids = self[stem.encode()] + self[word[len(stem) :].encode()]
        else:
            packed_ids = array(
                self.type_code, self.encode(word, add_special_tokens=False).ids
            ).tobytes()
        self[word_bytes] = packed_ids
        return packed_ids


class Encoder:
    """Encodes whole texts without adding special tokens. Special token strings in the input are treated as plain text.

    A tokenizer that lowercases, drops whitespace and splits on punctuation gives a word the same ids regardless of
    context. For such tokenizers each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._words = _WordEncodingCache(self._tokenizer, id_type)
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._word_by_word(probe)[0], self._text_by_text(probe)[0]
        )

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return self._word_by_word(texts) if self.by_word else self._text_by_text(texts)

    def _text_by_text(self, texts: pa.StringArray) -> list[np.ndarray]:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids,
                self._id_type,
            )
            for text in decoded
        ]

    def _word_by_word(self, texts: pa.StringArray) -> list[np.ndarray]:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words.clear()
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.values.cast(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        word_ids = pa.array(
            map(self._words.__getitem__, distinct_words), pa.binary()
        ).take(words.indices)
        text_ids = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_ids), b""
        )
        return [np.frombuffer(ids, self._id_type) for ids in text_ids.to_pylist()]
