"""Byte-level BPE that encodes each distinct word in the corpus only once.

Encoding runs in three stages, separated by shuffles.

1. Split texts into words (pre-tokens) with their positions. To pre-aggregate, each block of a few megabytes
   is dictionary-encoded, and its *layout* stores the dictionary index of the word at each position.
2. Hash-partition each block's distinct words into one packed record (*parcel*) per block and partition. All
   occurrences of a word reach the same task, which encodes it once and reuses the token ids.
3. Cogroup the encoded parcels with the layouts by block to restore token order. Layouts are never shuffled.

Each word is shuffled once per block regardless of its frequency, so frequent words do not cause skew.
"""

import array
import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from counterfoil.llm.columns import (
    row_as_struct,
    slices_by_size,
    text_slices,
    sanitize_text,
)
from counterfoil.llm.ragged import (
    Ragged,
    sizes_to_offsets,
    run_start_mask,
    hash_strings,
    utf8_bytes,
)
from counterfoil.llm.varints import pack, pack_rows, unpack, unpack_rows
from counterfoil.sources.scratch import materialize_bucketed

# Pre-tokenization pattern used by GPT-2 and related models.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_BATCH = 2**20

# Each row is either a parcel (bucket, dictionary indices, words) or part of a layout (doc ids, dictionary indices).
_EXPLODED_SCHEMA = (
    "block bigint, bucket int, numbers binary, content binary, doc_ids array<bigint>"
)
_EXPLODED_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "numbers": pa.binary(),
        "content": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, rank_file: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a `.tiktoken` file, which has a base64 token and its rank on each line."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def token_table(self) -> pa.RecordBatch:
        """Return a lookup table from `id` to `token` bytes."""
        ids = pa.array(self.ranks.values(), pa.int32())
        tokens = pa.array(self.ranks.keys(), pa.large_binary())
        return pa.record_batch({"id": ids, "token": tokens})

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids by merging adjacent pairs, lowest rank first and leftmost on ties.

        Candidate merges are kept in a heap, so a million-byte word takes seconds rather than hours.
        """
        get_rank, size = self.ranks.get, len(word)
        if word in self.ranks:
            return [self.ranks[word]]
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        # Doubly linked list of tokens, indexed by start offset. A node removed by a merge points to the end.
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = next_start[start]
            if next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, size, start
            if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(word[start : next_start[end]])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, next_start[end]))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[word[start : next_start[start]]])
            start = next_start[start]
        return ids


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 8 * 2**20
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` and `id_bytes` (the ids as little-endian int32).

    Special tokens are treated as plain text. Null or empty text yields no ids. Rows with a null or duplicate
    `doc_id` remain separate, and other columns are dropped. Each second-stage task caches its partition's
    distinct words, so size `spark.sql.shuffle.partitions` for at most about a million per partition.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    explode_fn = partial(
        _explode_words,
        pattern=vocabulary.pattern,
        buckets=buckets,
        block_bytes=block_bytes,
    )
    # Materialize so that parcels and layouts stay consistent if a lost task is retried.
    exploded = materialize_bucketed(
        texts.mapInArrow(explode_fn, _EXPLODED_SCHEMA), "block", buckets
    )
    parcels = exploded.where("bucket IS NOT NULL").repartitionById(buckets, "bucket")
    encoded = parcels.mapInArrow(
        partial(_encode_distinct_words, vocabulary=vocabulary), _EXPLODED_SCHEMA
    )
    layouts = exploded.where("bucket IS NULL").select("block", "doc_ids", "numbers")
    blocks = layouts.groupBy("block").cogroup(
        encoded.select("block", "numbers", "content").groupBy("block")
    )
    return blocks.applyInArrow(
        _reassemble_documents, "doc_id bigint, ids array<int>, id_bytes binary"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, replacing the `ids` column with `decoded`.

    Null or empty `ids` decode to empty bytes, and out-of-vocabulary ids decode to U+FFFD. The token table is
    bounded by the vocabulary size, so it is sent to every task and hash-joined with each batch's flattened ids.
    """
    df = encoded.select(
        row_as_struct(encoded, ["ids", "decoded"]), col("ids").cast("array<int>")
    )
    decode_fn = partial(_decode_batches, table=vocabulary.token_table())
    return df.mapInArrow(
        decode_fn, df.select("row", lit(b"").alias("decoded")).schema
    ).select("row.*", "decoded")


def _explode_words(
    batches: Iterator[pa.RecordBatch], pattern: str, buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice, block_id in zip(
            text_slices(batch["text"], block_bytes), block_ids
        ):
            rows = [
                row | {"block": block_id}
                for row in _explode_block(batch[row_slice], pattern, buckets)
            ]
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_pylist(rows, _EXPLODED_ARROW_SCHEMA)


def _explode_block(docs: pa.RecordBatch, pattern: str, buckets: int) -> Iterator[dict]:
    splitter = regex.compile(pattern)
    doc_words = [
        pa.array(splitter.findall(text.as_py()), pa.large_string())
        for text in docs["text"]
    ]
    dict_encoded = pa.concat_arrays(doc_words).dictionary_encode()
    occurrences = Ragged.of_sizes(
        dict_encoded.indices.to_numpy(), [len(words) for words in doc_words]
    )
    distinct_words = pa.table(
        {
            "uses": np.bincount(occurrences.values),
            "bucket": (hash_strings(dict_encoded.dictionary) % buckets).astype(
                np.int32
            ),
            "word": dict_encoded.dictionary,
        }
    )
    # Sort for better compression: frequent words get small indices, and each parcel's words form sorted runs.
    order = pc.sort_indices(
        distinct_words,
        [("uses", "descending"), ("bucket", "ascending"), ("word", "ascending")],
    )
    yield from _bucket_words(distinct_words.take(order))
    index_map = np.argsort(order.to_numpy())
    for row_slice in text_slices(docs["text"]):
        offsets = occurrences.offsets[row_slice.start : row_slice.stop + 1]
        layout = Ragged(
            index_map[occurrences.values[offsets[0] : offsets[-1]]],
            offsets - offsets[0],
        )
        yield {
            "doc_ids": docs["doc_id"][row_slice].to_pylist(),
            "numbers": pack_rows(layout),
        }


def _bucket_words(dictionary: pa.Table) -> Iterator[dict]:
    bucket_ids = dictionary["bucket"].to_numpy()
    bucket_order = np.argsort(bucket_ids, kind="stable")
    for word_indices in np.split(
        bucket_order, np.flatnonzero(run_start_mask(bucket_ids[bucket_order]))
    )[1:]:
        yield {
            "bucket": bucket_ids[word_indices[0]],
            "numbers": pack(np.diff(word_indices, prepend=0)),
            "content": pack_rows(
                utf8_bytes(dictionary["word"].take(word_indices).combine_chunks())
            ),
        }


def _encode_distinct_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    ids_by_word: dict[bytes, bytes] = {}

    def encode_packed_words(content: pa.Scalar) -> bytes:
        word_bytes = unpack_rows(content.as_py())
        data = word_bytes.values.astype(np.uint8).tobytes()
        words = [
            data[start:stop] for start, stop in pairwise(word_bytes.offsets.tolist())
        ]
        for word in words:
            if word not in ids_by_word:
                ids_by_word[word] = array.array("I", vocabulary.merge(word)).tobytes()
        ids = [ids_by_word[word] for word in words]
        return pack_rows(
            Ragged.of_sizes(
                np.frombuffer(b"".join(ids), np.uint32), [len(buf) // 4 for buf in ids]
            )
        )

    for batch in batches:
        contents = pa.array(map(encode_packed_words, batch["content"]), pa.binary())
        yield batch.set_column(
            batch.schema.get_field_index("content"), "content", contents
        )


def _reassemble_documents(layouts: pa.Table, parcels: pa.Table) -> pa.Table:
    ids_by_word_index = _merge_word_buckets(parcels)
    batches = []
    for doc_ids, packed_indices in zip(layouts["doc_ids"], layouts["numbers"]):
        layout = unpack_rows(packed_indices.as_py())
        ids_per_word = Ragged.of_lists(ids_by_word_index.take(layout.values))
        ids = Ragged(
            ids_per_word.values.astype("<i4"), ids_per_word.offsets[layout.offsets]
        )
        id_bytes = pa.array([row.tobytes() for row in ids.rows()], pa.binary())
        batches.append(
            pa.record_batch(
                {"doc_id": doc_ids.values, "ids": ids.to_arrow(), "id_bytes": id_bytes}
            )
        )
    return pa.Table.from_batches(batches)


def _merge_word_buckets(parcels: pa.Table) -> pa.ListArray:
    """Return the token ids for each of a block's words, ordered by dictionary index."""
    if not parcels.num_rows:
        return pa.array([], pa.list_(pa.uint32()))
    word_indices = np.concatenate(
        [np.cumsum(unpack(deltas.as_py())) for deltas in parcels["numbers"]]
    )
    ids = pa.concat_arrays(
        [unpack_rows(content.as_py()).to_arrow() for content in parcels["content"]]
    )
    return ids.take(np.argsort(word_indices))


def _decode_batches(
    batches: Iterator[pa.RecordBatch], table: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
        for row_slice in slices_by_size(token_counts, _TOKENS_PER_BATCH):
            token_indices = pc.index_in(batch["ids"][row_slice].flatten(), table["id"])
            tokens = utf8_bytes(
                table["token"]
                .take(token_indices)
                .fill_null("\N{REPLACEMENT CHARACTER}".encode())
            )
            texts = Ragged(
                tokens.values, tokens.offsets[sizes_to_offsets(token_counts[row_slice])]
            )
            decoded = pa.array([text.tobytes() for text in texts.rows()], pa.binary())
            yield pa.record_batch({"row": batch["row"][row_slice], "decoded": decoded})
