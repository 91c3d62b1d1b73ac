"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tremorlake.llm.columns import doc_id, text_bytes
from tremorlake.llm.words import WHITESPACE_BYTES, iter_binary_values, iter_word_batches

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_DOCUMENTS_PER_BATCH = 512
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&()*,-.:;?@'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, chunk_size: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into chunks of up to `chunk_size` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids`. Null or empty text yields only `end_id`. Each row is treated as a separate
    document, including duplicates and rows with a null id. Only the driver needs `tokenizer_file`.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end_bytes = _pack_token_ids([end_id])
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _get_encoder(definition.value)
            documents = zip(
                batch["doc_id"].to_pylist(), iter_binary_values(batch["text"])
            )
            for document_batch in batched(documents, _DOCUMENTS_PER_BATCH):
                chunks = []
                for document_id, text in document_batch:
                    ids = encoder.encode(text) + end_bytes
                    for index, start in enumerate(
                        range(0, len(ids) // itemsize, chunk_size)
                    ):
                        chunk = ids[start * itemsize : (start + chunk_size) * itemsize]
                        chunks.append(
                            (document_id, index, start, len(chunk) // itemsize, chunk)
                        )
                yield pa.record_batch(
                    list(map(list, zip(*chunks))), schema=_CHUNK_SCHEMA
                )

    texts = docs.select(doc_id(), text_bytes().alias("text"))
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_CHUNK_SCHEMA))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "Encoder":
    """Return the worker's shared encoder, so its word cache is reused across tasks."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Tokenizer wrapper that caches the token ids of frequent words without changing the output.

    Per-word caching is valid for tokenizers that use an end-of-word suffix and discard whitespace.
    Other tokenizers fall back to encoding the full text.
    """

    def __init__(
        self, tokenizer: Tokenizer, remembered_words: int = _MAX_CACHED_WORDS
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered_words = remembered_words
        self._known = _WordTokenCache(tokenizer)
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(
            word_suffix and not _encode_full_text(tokenizer, WHITESPACE_BYTES)
        )

    def encode(self, text: bytes) -> bytes:
        """Encode `text` as packed token ids, without adding special tokens."""
        if not self._by_word:
            return _encode_full_text(self._tokenizer, text)
        return b"".join(map(self._encode_words, iter_word_batches(text)))

    def _encode_words(self, words: list[bytes]) -> bytes:
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(len(self._known) - self._remembered_words):
            self._known.popitem()
        return b"".join(map(self._known.__getitem__, words))


class _WordTokenCache(dict[bytes, bytes]):
    """Lazily populated cache that maps words to packed token ids.

    If the tokenizer is case-insensitive and splits letters from punctuation, "Word," reuses the
    entries for "word" and ",", and words of Latin letters go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer or WhitespaceSplit()
        self._spelling = {
            ord(c): pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS
        }
        model_ids = self._from_model(_LETTERS.lower()) + self._from_model(_PUNCTUATION)
        self._by_stem = model_ids == _encode_full_text(
            tokenizer, (_LETTERS + _PUNCTUATION).encode()
        )

    def __missing__(self, word: bytes) -> bytes:
        match = self._by_stem and _PLAIN_WORD_PATTERN.fullmatch(
            word.decode(errors="replace")
        )
        if not match:
            ids = _encode_full_text(self._tokenizer, word)
        elif (stem := match[1].lower()) == match[0]:
            ids = self._from_model(stem)
        else:
            ids = self[stem.encode()] + self[match[2].encode()]
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _from_model(self, word: str) -> bytes:
        return _pack_token_ids(
            [token.id for token in self._model.tokenize(word.translate(self._spelling))]
        )


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_token_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()
