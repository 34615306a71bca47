"""Batch encoding of texts to token ids."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm import arrays
from forecourt.llm.words import encode_utf8

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_CHUNK_BYTES = 1 << 12
# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def _is_plain_byte_level(config: dict) -> bool:
    """Check that tokens reproduce the input bytes exactly and never cross a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            "!" <= character <= "~"
            for token in added_tokens
            for character in token["content"]
        )
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
    )


class TokenEncoder:
    """Encode texts with a ``tokenizers`` JSON definition, without adding special tokens.

    With a byte-level vocabulary, each distinct word in a batch is encoded only once, which produces
    the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _word_ids(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words in chunks, then use token byte lengths to split the ids by word."""
        data, offsets = arrays.from_binary_array(words, np.uint8)
        raw, starts = data.tobytes(), offsets[:-1]
        continues_chunk = np.isin(
            starts, _find_word_boundaries(data)
        ) & ~arrays.is_run_start(starts // ENCODE_CHUNK_BYTES)
        chunk_offsets = offsets[arrays.get_run_offsets(~continues_chunk)].tolist()
        ids = np.concatenate(
            [
                self._ids(raw[start:stop])
                for start, stop in zip(chunk_offsets, chunk_offsets[1:])
            ]
        )
        token_offsets = arrays.lengths_to_offsets(self.token_bytes[ids])
        return arrays.to_binary_array(ids, np.searchsorted(token_offsets, offsets))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets. Nulls are treated as empty."""
        if not self.by_word:
            ids = [self._ids(text) for text in encode_utf8(texts)]
            return np.concatenate(ids), arrays.lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, text_offsets = arrays.from_binary_array(
            texts.fill_null("").cast(pa.binary()), np.uint8
        )
        split_points = np.sort(
            np.concatenate([text_offsets, _find_word_boundaries(data)]), kind="stable"
        )
        words = pc.dictionary_encode(arrays.to_binary_array(data, split_points))
        word_ids = self._word_ids(words.dictionary).take(words.indices)
        ids, word_offsets = arrays.from_binary_array(word_ids, TOKEN_ID_DTYPE)
        return ids, word_offsets[np.searchsorted(split_points, text_offsets)]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that are guaranteed to start a word."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)]
