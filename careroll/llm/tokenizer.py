"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Split pattern of the byte-level pre-tokenizer. The group speeds up the part without lookahead.
BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 and up.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with ids in merge order and only the standard pre-tokenization."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    if any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merge_ids == sorted(set(merge_ids)) and len(regular_tokens) == 256 + len(
        merge_ids
    )


class Encoder:
    """Text encoder that reads the tokenizer file once on the driver and is called on executors.

    Output matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation. Plain
    byte-level vocabularies use ``tiktoken``, which produces the same ids several times faster.
    With ``escape_special``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, escape_special: bool = False
    ):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._source = spark.sparkContext.broadcast(file.read_text("utf-8"))
        self._escape_special = escape_special

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._escape_special
        return tokenizer

    @cached_property
    def _fast(self) -> tuple[tiktoken.Encoding | None, list[str]]:
        """The ``tiktoken`` encoding (None if unsupported) and the added tokens it cannot handle."""
        config = json.loads(self._source.value)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        if not _is_plain_byte_level(config):
            return None, added_tokens
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)), start=0x100)
        )
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        settings = {
            "pat_str": BYTE_LEVEL_SPLIT,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("byte-level", **settings), added_tokens

    def __call__(self, text: str | None) -> np.ndarray:
        """Encode ``text`` as uint32 token ids. Null input returns an empty array."""
        text, (fast_encoder, added_tokens) = text or "", self._fast
        if fast_encoder and not any(token in text for token in added_tokens):
            try:
                return fast_encoder.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass  # tiktoken's regex engine fails on a million consecutive spaces, so fall back.
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )
