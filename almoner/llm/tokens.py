"""Encode texts as token ids using a given tokenizer file."""

import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from almoner.llm.arrays import Ragged, Words, utf8_bytes

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([!-&(-/:;?]*)")
_PROBE_TEXT = f"It's  {_LETTERS}, {'. '.join(_LETTERS)}?!\n\t(x1) 20.5% 's é ́e ΟΔΟΣ 字 a-b don't; end) "
_MAX_CACHE_ENTRIES = 350_000
_MAX_CACHED_WORD_LENGTH = 40
_TEXTS_PER_CALL = 32


class TokenEncoder:
    """Encoder that produces exactly the tokenizer's ids, without special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently. In that case only
    a block's distinct words are encoded and the results are stored in a bounded cache, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._remembered: dict[str, bytes] = {}
        self._spelling = self._letter_spelling()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = bool(self._spelling) and np.array_equal(
            self._by_words(probe)[0], self._by_texts(probe)[0]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text."""
        return self._by_words(texts) if self._by_word else self._by_texts(texts)

    def _by_texts(self, texts: pa.Array) -> Ragged:
        return _unpack_token_ids(
            pa.array(self._packed_ids(texts.to_pylist()), pa.large_binary())
        )

    def _by_words(self, texts: pa.Array) -> Ragged:
        words = Words.of(texts)
        dict_encoded = words.values.dictionary_encode()
        vocab_ids = pa.array(
            map(self._word_ids, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids = _unpack_token_ids(vocab_ids.take(dict_encoded.indices))
        return Ragged(ids.values, ids.offsets[words.offsets])

    def _word_ids(self, word: str) -> bytes:
        """Return a word's packed token ids. Plain alphabetic words bypass the normalizer and pre-tokenizer."""
        if (cached := self._remembered.get(word)) is not None:
            return cached
        if (match := _PLAIN_WORD_PATTERN.fullmatch(word)) is None:
            [ids] = self._packed_ids([word])
        elif match[2]:
            return self._word_ids(match[1]) + self._word_ids(match[2])
        else:
            ids = array(
                "I",
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ],
            ).tobytes()
        # Frequent words tend to appear early, so they are cached before the cache fills up.
        if (
            len(self._remembered) < _MAX_CACHE_ENTRIES
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._remembered[word] = ids
        return ids

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        return [
            array("I", encoding.ids).tobytes()
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]

    def _letter_spelling(self) -> dict[int, str]:
        """Map each plain letter to its model input form. Empty unless the tokenizer supports per-word encoding."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        end_of_word_suffix = getattr(self._model, "end_of_word_suffix", None)
        if (
            not end_of_word_suffix
            or normalizer is None
            or pre_tokenizer is None
            or any("<" not in token for token in added_tokens)
        ):
            return {}
        pieces_by_letter = {
            letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in _LETTERS
        }
        return {
            ord(letter): "".join(piece for piece, _ in pieces)
            for letter, pieces in pieces_by_letter.items()
        }


def _unpack_token_ids(packed: pa.Array) -> Ragged:
    raw = utf8_bytes(packed)
    return Ragged(raw.values.view(np.uint32), raw.offsets // 4)
