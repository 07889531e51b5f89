"""Pretrained tokenizers, broadcast to executors as bytes and loaded once per worker process."""

import base64
import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

# Token ids are serialised as little-endian uint32, matching the training shard format.
ID_TYPE = np.dtype("<u4")

# Pre-tokenisation pattern for byte-level BPE vocabularies that only provide merge ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_BYTES = 192 * 1024 * 1024
_CACHE_ENTRY_BYTES = 130

# Latin-1 letters, optionally followed by ASCII punctuation other than an apostrophe.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_ALPHABET = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}

_Encoder = Callable[[str], bytes]


class Tokenizer:
    """Wrapper for a Hugging Face ``.json``, ``.tiktoken`` or SentencePiece ``.model`` tokenizer.

    A relative ``file`` is resolved against ``folder``, falling back to ``$TOKENIZER_DIR``. Only the
    driver needs access to it. ``load`` builds an encoder from the file's contents and defaults to
    the loader for the file extension.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: str,
        folder: str | None = None,
        load: Callable[[bytes], _Encoder] | None = None,
    ):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in _LOADERS:
            raise ValueError(f"{file} does not end in one of {', '.join(_LOADERS)}")
        self.version = path.stem
        self._load = load or _LOADERS[path.suffix]
        self._shared = spark.sparkContext.broadcast({"definition": path.read_bytes()})

    def encode(self, text: str) -> bytes:
        """Encode the full text as serialised token ids, without adding special tokens."""
        # Python workers reuse broadcast values across tasks, so cache the encoder there.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self._load(worker_state["definition"])
        return worker_state["encoder"](text)


def get_word_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Return the tokenizer used for sequence packing: lowercase BPE with end-of-word markers."""
    return Tokenizer(spark, "word_bpe_49k.json", folder, load=_CachingWordEncoder)


class _CachingWordEncoder(dict):
    """Encoder that caches token ids per word, for tokenizers that discard whitespace.

    For a plain word, the normaliser and pre-tokenizer only lowercase it and split off punctuation.
    Those stages dominate the runtime, so plain words are passed directly to the BPE model.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = _parse_json(definition)
        self._merge = self._tokenizer.model.tokenize
        self._bytes = 0

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))

    def __missing__(self, word: bytes) -> bytes:
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        ids = self[word] = self._encode(word.decode())
        self._bytes += _CACHE_ENTRY_BYTES + len(word) + len(ids)
        return ids

    def _encode(self, word: str) -> bytes:
        plain_match = _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            return _serialize_ids(
                self._tokenizer.encode(word, add_special_tokens=False).ids
            )
        letters = plain_match[1].lower()
        if letters != word:
            return self[letters.encode()] + self[plain_match[2].encode()]
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_ALPHABET)
        return _serialize_ids([token.id for token in self._merge(word)])


def _serialize_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _parse_json(definition: bytes) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _load_json(definition: bytes) -> _Encoder:
    tokenizer = _parse_json(definition)
    return lambda text: _serialize_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
    )


def _load_tiktoken(definition: bytes) -> _Encoder:
    entries = map(bytes.split, definition.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: _serialize_ids(encoding.encode_ordinary(text))


def _load_sentencepiece(definition: bytes) -> _Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda text: _serialize_ids(processor.encode(text))


_LOADERS = {
    ".json": _load_json,
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
}
