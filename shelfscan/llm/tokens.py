"""Encode texts to token ids, caching results so that each distinct word is tokenized only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfscan.llm.arrays import sizes_to_offsets
from shelfscan.llm.texts import Texts

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 500_000
ENCODE_BATCH_SIZE = 2048

_BYTES = np.arange(256)
_LETTER = np.array([bytes([value]).isalpha() for value in _BYTES])
_OTHER_ASCII = (_BYTES < 128) & ~_LETTER
# UTF-8 lead bytes that never start whitespace. All non-ASCII whitespace starts with one of the four excluded bytes.
_VISIBLE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without added tokens, treating special tokens as plain text.

    A byte-level BPE tokenizer never merges across the end of an ASCII word or with the text before a word's
    leading space. Texts are split at those boundaries and the token ids of each piece are cached. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._token_bytes: np.ndarray | None = None
        self._known: dict[bytes, bytes] = {}

    def encode(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if self._tokenizer is None:
            self._load()
        if self._token_bytes is None:
            ids = [self._ids(text or "") for text in block.to_pylist()]
            return np.concatenate(ids), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        texts = Texts.of(block)
        splits = _find_safe_split_points(texts)
        words = Texts(texts.data, splits).to_arrow().dictionary_encode()
        encoded = Texts.of(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False)).take(
                words.indices
            )
        )
        return (
            encoded.data.view(ID_TYPE),
            encoded.bounds[np.searchsorted(splits, texts.bounds)] // ID_TYPE.itemsize,
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        if _is_plain_byte_level(self._tokenizer) and vocabulary.keys() >= set(
            pre_tokenizers.ByteLevel.alphabet()
        ):
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _look_up(self, words: np.ndarray) -> pa.Array:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        cache_misses = [word for word in words if word not in self._known]
        for start in range(0, len(cache_misses), ENCODE_BATCH_SIZE):
            batch = cache_misses[start : start + ENCODE_BATCH_SIZE]
            strings = [word.decode(errors="replace") for word in batch]
            ids = self._ids(strings, is_pretokenized=True)
            word_offsets = sizes_to_offsets(
                [len(string.encode()) for string in strings]
            )
            offsets = (
                np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets)
                * ID_TYPE.itemsize
            )
            self._known.update(
                zip(
                    batch,
                    Texts(ids.view(np.uint8), offsets)
                    .to_arrow()
                    .to_numpy(zero_copy_only=False),
                )
            )
        return pa.array(list(map(self._known.get, words)), pa.large_binary())

    def _ids(self, text: str | list[str], is_pretokenized: bool = False) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )
        return np.array(encodings[0].ids, ID_TYPE)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    data = texts.data
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = _LETTER.take(data[:-1]) & _OTHER_ASCII.take(data[1:])
    split_mask[:-2] |= (data[:-1] == ord(" ")) & _VISIBLE.take(data[1:])
    # Don't treat a text's trailing space as the leading space of the next text's first word.
    split_mask[texts.bounds[1:] - 1] = False
    split_mask[texts.bounds] = True
    return np.flatnonzero(split_mask)
