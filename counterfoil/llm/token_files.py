"""Write and read token ids as Simple-8b encoded shards.

A shard is a file of little-endian 64-bit words:

    encoded ids | word offset of each block, plus the end offset | per document: id, null flag, end offset | trailer

The trailer holds the block count, the document count, the ids per block and `MAGIC`. A folder contains one
shard per partition and a Parquet table, `manifest`, that lists them in order. Each task attempt writes to a
unique file name and Spark commits only one attempt's manifest row, so orphaned files from a lost executor
are never read. The folder must be on a filesystem that PyArrow supports: local, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from counterfoil.llm.columns import slices_by_size
from counterfoil.llm.ragged import Ragged, sizes_to_offsets
from counterfoil.llm.simple8b import decode, encode
from counterfoil.llm.tokenizing import Tokenization, map_token_batches
from counterfoil.sources.folders import Folder

MAGIC = int.from_bytes(b"S8BTOK01", "little")

_MANIFEST_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_TRAILER_WORDS = 4
# Approximate number of token ids to encode or decode at a time.
_TOKENS_PER_BATCH = 2**19


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Sort documents by ascending `doc_id` across partitions, with nulls last and ties broken by text hash.

    Sort before tokenizing: text is smaller than its token ids, and sorting reads its input twice.
    """
    return docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))


def write_token_files(
    df: DataFrame,
    folder: str,
    tokenization: Tokenization | None = None,
    block_ids: int = 512,
) -> None:
    """Write each row's `doc_id` and `ids` in input order. If `tokenization` is given, derive the ids from `text`.

    Null `ids` are stored as empty, and null or duplicate `doc_id` values are preserved. Empty input produces no
    shards. Fails if the folder already contains a manifest.
    """
    write_partition = partial(
        _write_shard, folder=Folder(df.sparkSession, folder).uri(), block_ids=block_ids
    )
    map_token_batches(
        df, tokenization, write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each stored document's `doc_id`, `start`, `n_tokens`, `ids_crc32` and, optionally, `ids`.

    `start` is the total token count of all preceding documents. The checksum is computed from the decoded ids.
    Only the manifest, which has one row per shard, is collected to the driver.
    """
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .toArrow()
        .sort_by("shard")
    )
    starts = sizes_to_offsets(manifest["n_tokens"].to_numpy())[:-1]
    shard_table = pa.table(
        {
            "file": manifest["file"],
            "start": starts,
            "task": np.arange(len(starts), dtype=np.int32),
        }
    )
    shards = spark.createDataFrame(shard_table).repartitionById(
        max(1, len(starts)), "task"
    )
    read_partition = partial(
        _read_shards, folder=Folder(spark, folder).uri(), with_ids=with_ids
    )
    return shards.mapInArrow(
        read_partition,
        f"{_DOCUMENTS_SCHEMA}, ids array<bigint>" if with_ids else _DOCUMENTS_SCHEMA,
    )


def compute_checksums(ids: Ragged) -> np.ndarray:
    """Compute the CRC-32 of each row's ids, serialized as little-endian unsigned 32-bit integers."""
    return np.array(
        [crc32(row) for row in Ragged(ids.values.astype("<u4"), ids.offsets).rows()],
        np.int64,
    )


class ShardReader:
    """Random-access reader for an open shard. Can be used in a training loop without Spark."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() // 8 - _TRAILER_WORDS
        n_blocks, n_docs, self.block_ids, magic = self._words(
            trailer_offset, _TRAILER_WORDS
        ).tolist()
        if magic != MAGIC:
            raise ValueError("This is not a complete token shard")
        self.block_offsets = self._words(
            trailer_offset - 3 * n_docs - n_blocks - 1, n_blocks + 1
        )
        doc_ids, is_null, end_offsets = (
            self._words(trailer_offset - 3 * n_docs, 3 * n_docs).reshape(n_docs, 3).T
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null == 1)
        self.doc_offsets = np.append(0, end_offsets)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, reading only the blocks that contain them."""
        start_block = start // self.block_ids
        stop_block = -(-stop // self.block_ids)
        words = self._words(
            self.block_offsets[start_block],
            self.block_offsets[stop_block] - self.block_offsets[start_block],
        )
        return decode(words.view("<u8"))[
            start - start_block * self.block_ids : stop - start_block * self.block_ids
        ]

    def _words(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * int(count), 8 * int(offset)), "<i8")


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, block_ids: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"tokens-{shard_id:06}-{uuid4().hex}.s8b"
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{file_name}") as file:
        doc_entries, block_offsets, pending_ids = [], [], np.empty(0, np.int32)

        def write_blocks(ids: np.ndarray) -> None:
            words, offsets = encode(ids, block_ids)
            block_offsets.append(offsets + file.tell() // 8)
            file.write(words.astype("<u8").tobytes())

        for batch in chain([first_batch], batches):
            ids, doc_ids = Ragged.of_lists(batch["ids"]), batch["doc_id"]
            doc_entries.append(
                np.column_stack([doc_ids.fill_null(0), doc_ids.is_null(), ids.sizes])
            )
            for start in range(0, len(ids.values), _TOKENS_PER_BATCH):
                pending_ids = np.append(
                    pending_ids, ids.values[start : start + _TOKENS_PER_BATCH]
                )
                full_blocks, pending_ids = np.split(
                    pending_ids, [len(pending_ids) // block_ids * block_ids]
                )
                write_blocks(full_blocks)
        write_blocks(pending_ids)

        index = np.concatenate(doc_entries)
        offsets = np.concatenate([*block_offsets, [file.tell() // 8]])
        index[:, 2] = np.cumsum(index[:, 2])
        trailer = [len(offsets) - 1, len(index), block_ids, MAGIC]
        file.write(
            np.concatenate([offsets, index.ravel(), trailer]).astype("<i8").tobytes()
        )
    yield pa.record_batch(
        {
            "shard": [shard_id],
            "file": [file_name],
            "n_documents": [len(index)],
            "n_tokens": index[-1:, 2],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as file:
            reader = ShardReader(file)
            for doc_slice in slices_by_size(
                np.diff(reader.doc_offsets), _TOKENS_PER_BATCH
            ):
                offsets = reader.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = Ragged(reader.ids(offsets[0], offsets[-1]), offsets - offsets[0])
                columns = {
                    "doc_id": reader.doc_ids[doc_slice],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": ids.sizes,
                    "ids_crc32": compute_checksums(ids),
                }
                yield pa.record_batch(
                    columns | {"ids": ids.to_arrow()} if with_ids else columns
                )
