"""Tokenize text using a tokenizer file from the `tokenizers` library.

The library takes about a second per megabyte, mostly on repeated words. A byte-level tokenizer never merges
across certain boundaries, so each batch is split at those boundaries and only the distinct pieces are
tokenized. Other tokenizers receive the full texts. Both paths produce the same token ids.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from counterfoil.llm.columns import text_slices, sanitize_text
from counterfoil.llm.ragged import Ragged, sizes_to_offsets, utf8_to_strings, utf8_bytes

# Larger batches deduplicate better, because a smaller fraction of their pieces is distinct.
_BATCH_BYTES = 16 * 2**20
_PIECES_PER_CALL = 256

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_IS_NON_LETTER = ~_IS_LETTER & (_BYTES < 128)
# In UTF-8, whitespace is either ASCII or starts with one of these four bytes.
_IS_NON_SPACE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# Lookup tables indexed by adjacent byte pair: whether a word is guaranteed to start, or end, at the first byte.
_STARTS_WORD = (_BYTES == ord(" "))[:, None] & _IS_NON_SPACE
_ENDS_WORD = _IS_LETTER[:, None] & _IS_NON_LETTER


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer definition that is serialized with each task, plus an optional end-of-text token id.

    The tokenizer adds no special tokens and encodes their strings as ordinary text. Null text is treated as empty.
    """

    definition: str
    token_bytes: np.ndarray | None
    end_id: int | None

    @classmethod
    def load(
        cls, tokenizer_file: str | Path, end_id: int | None = None
    ) -> "Tokenization":
        """Load a `tokenizer.json` file."""
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        return cls(
            definition, _token_byte_lengths(Tokenizer.from_str(definition)), end_id
        )

    def id_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize batches of `doc_id` and `text` into batches of `doc_id` and `ids`."""
        tokenizer = _load(self.definition)
        for docs in (
            batch[doc_slice]
            for batch in batches
            for doc_slice in text_slices(batch["text"], _BATCH_BYTES)
        ):
            chunks = [docs[doc_slice] for doc_slice in text_slices(docs["text"])]
            text_chunks = [chunk["text"] for chunk in chunks]
            if self.token_bytes is None:
                encoded = (_encode(tokenizer, texts) for texts in text_chunks)
            else:
                encoded = _encode_by_piece(tokenizer, text_chunks, self.token_bytes)
            for ids, chunk in zip(encoded, chunks):
                if self.end_id is not None:
                    ids = Ragged.of_sizes(
                        np.insert(ids.values, ids.offsets[1:], self.end_id),
                        ids.sizes + 1,
                    )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids.to_arrow()}
                )
            pa.default_memory_pool().release_unused()


def tokenize(docs: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text. Other columns are dropped."""
    return map_token_batches(
        docs, tokenization, lambda batches: batches, "doc_id bigint, ids array<int>"
    )


def map_token_batches(
    df: DataFrame, tokenization: Tokenization | None, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches of `doc_id` and `ids`.

    If `tokenization` is given, the input has a `text` column instead of `ids`. It is tokenized in the worker that
    runs `func`, so the ids, which are nearly twice the size of the text, avoid a round trip through Spark.
    """
    doc_id = col("doc_id").cast("bigint")
    if tokenization is None:
        return df.select(doc_id, "ids").mapInArrow(func, schema)
    texts = df.select(doc_id, sanitize_text().alias("text"))
    return texts.mapInArrow(
        lambda batches: func(tokenization.id_batches(batches)), schema
    )


def _load(definition: str) -> Tokenizer:
    # Disable parallelism by default, since each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(char in vocabulary for char in ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return byte_lengths


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    values, sizes = [], []
    for text_slice in text_slices(texts, 2**18):
        rows = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
        ]
        values.append(np.fromiter(chain.from_iterable(rows), np.int32))
        sizes += map(len, rows)
    return Ragged.of_sizes(np.concatenate(values), sizes)


def _encode_by_piece(
    tokenizer: Tokenizer, chunks: list[pa.Array], token_bytes: np.ndarray
) -> Iterator[Ragged]:
    """Yield the token ids for each chunk. Chunks share one dictionary of pieces but are expanded one at a time."""
    distinct_pieces, indices_by_chunk, offsets_by_chunk = _deduplicate_pieces(chunks)
    pa.default_memory_pool().release_unused()
    ids = _encode_pieces(tokenizer, utf8_bytes(distinct_pieces), token_bytes).to_arrow()
    for indices, text_offsets in zip(indices_by_chunk, offsets_by_chunk):
        ids_by_piece = Ragged.of_lists(ids.take(indices))
        yield Ragged(ids_by_piece.values, ids_by_piece.offsets[text_offsets])


def _deduplicate_pieces(
    chunks: list[pa.Array],
) -> tuple[pa.Array, list[pa.Array], list[np.ndarray]]:
    """Return the distinct pieces and, per chunk, the dictionary indices and the offset of each text's first piece.

    Each chunk is dictionary-encoded separately first, to avoid holding the pieces of all chunks in memory at once.
    """
    encoded_chunks, offsets_by_chunk = [], []
    for pieces, text_offsets in map(_pretokenize, chunks):
        encoded_chunks.append(pieces.dictionary_encode())
        offsets_by_chunk.append(text_offsets)
    unified_chunks = pa.chunked_array(encoded_chunks).unify_dictionaries().chunks
    return (
        unified_chunks[0].dictionary,
        [chunk.indices for chunk in unified_chunks],
        offsets_by_chunk,
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning the pieces and the offset of each text's first piece."""
    utf8 = utf8_bytes(texts)
    byte_pairs = utf8.values[:-1].astype(np.uint16) << 8 | utf8.values[1:]
    is_boundary = np.zeros(len(utf8.values) + 1, bool)
    is_boundary[: len(byte_pairs)] = _STARTS_WORD.take(byte_pairs)
    is_boundary[1 : len(byte_pairs) + 1] |= _ENDS_WORD.take(byte_pairs)
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return utf8_to_strings(Ragged(utf8.values, boundaries)).cast(
        pa.string()
    ), np.searchsorted(boundaries, utf8.offsets)


def _encode_pieces(
    tokenizer: Tokenizer, pieces: Ragged, token_bytes: np.ndarray
) -> Ragged:
    """Tokenize pieces in concatenated groups, then split the token ids back out by piece.

    A piece that starts a word can be appended to any other piece without changing the tokenization.
    """
    starts = pieces.offsets[:-1]
    can_append = _STARTS_WORD[
        pieces.values[starts], pieces.values.take(starts + 1, mode="clip")
    ] & (pieces.sizes > 1)
    can_append[::_PIECES_PER_CALL] = False
    groups = Ragged(pieces.values, np.append(starts[~can_append], pieces.offsets[-1]))
    ids = _encode(tokenizer, utf8_to_strings(groups)).values
    return Ragged(
        ids, np.searchsorted(sizes_to_offsets(token_bytes[ids]), pieces.offsets)
    )
