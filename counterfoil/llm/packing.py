"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first, each into the best-fitting open sequence that satisfies all three constraints
(Panigrahy et al., "Heuristics for vector bin packing", 2011).

Pieces are hash-partitioned into groups of bounded size that are packed in parallel. Each group has the same
length distribution as the corpus, so partitioning wastes about one sequence per group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from counterfoil.llm.columns import row_as_struct
from counterfoil.llm.ragged import Ragged, sizes_to_offsets
from counterfoil.llm.token_files import compute_checksums
from counterfoil.llm.tokenizing import Tokenization, map_token_batches
from counterfoil.sources.scratch import materialize


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacities and the heuristic used to score a fit.

    `attention` defaults to the cost of a single piece that fills the sequence. A piece that exceeds this capacity
    gets its own sequence. Demands and residuals are normalized by capacity and weighted. The best sequence
    minimizes either the `dot_product` of the demand and the residual after placement, or the `residual_norm`.
    Ties go to the sequence opened first.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    measure: Literal["dot_product", "residual_norm"] = "dot_product"

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack pieces of the given lengths and return each piece's sequence index and offset."""
        if lengths.max(initial=0) > self.tokens:
            raise ValueError(
                f"A piece has {lengths.max()} tokens; cut documents to {self.tokens} before packing"
            )
        capacity = np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2]
        )
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)[
            :, :, None
        ]
        residuals = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequences = np.zeros_like(lengths)
        offsets = np.zeros_like(lengths)
        n_open = 0
        for piece in np.argsort(-lengths, kind="stable"):
            demand, sequence = demands[piece], n_open
            if len(
                candidates := np.flatnonzero(residuals[0, :n_open] >= lengths[piece])
            ):
                remaining = residuals.take(candidates, axis=1) - demand
                costs = scale @ (
                    remaining
                    * (
                        demand
                        if self.measure == "dot_product"
                        else remaining.astype(float)
                    )
                )
                costs[remaining.min(axis=0) < 0] = np.inf
                if costs[best := costs.argmin()] < np.inf:
                    sequence = candidates[best]
            sequences[piece], offsets[piece] = (
                sequence,
                self.tokens - residuals[0, sequence],
            )
            residuals[:, sequence] -= demand[:, 0]
            n_open = max(n_open, sequence + 1)
        return sequences, offsets


def split_into_pieces(
    docs: DataFrame,
    tokenization: Tokenization | None = None,
    max_tokens: int = BestFitConfig.tokens,
) -> DataFrame:
    """Split rows of `doc_id` and `ids` into rows of `doc_id`, `piece`, `start`, `length`, `ids_crc32` and `ids`.

    If `tokenization` is given, the ids come from tokenizing `text`. Only documents longer than `max_tokens` are
    split: the first piece holds the remainder and the rest are full length. Null or empty ids produce no pieces.
    Other columns are dropped.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
    return map_token_batches(
        docs, tokenization, partial(_split_batches, max_tokens=max_tokens), schema
    )


def pack_pieces(
    pieces: DataFrame,
    config: BestFitConfig = BestFitConfig(),
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Add `sequence_id` and `offset` columns by packing rows on `length`. A null length is treated as 0.

    Pieces in a sequence are contiguous from offset 0. Only row ids and lengths are shuffled to the packing tasks.
    Group assignment is independent of document ids and sources, so skewed keys cannot produce an oversized group.
    """
    length = coalesce(col("length").cast("bigint"), lit(0)).alias("length")
    row_id = monotonically_increasing_id().alias("number")
    indexed = materialize(
        pieces.select(row_id, length, row_as_struct(pieces, ["sequence_id", "offset"]))
    )
    n_groups = max(1, math.ceil(indexed.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        sequences, offsets = config.place(group["length"].to_numpy())
        sequence_ids = sequences * n_groups + group["group"].to_numpy()
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    partitioned = indexed.select(
        "number",
        "length",
        pmod(xxhash64("number"), lit(n_groups)).cast("int").alias("group"),
    )
    # The rows are tiny but expensive to pack, so prevent Spark from coalescing partitions by size.
    n_partitions = min(
        n_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = partitioned.repartitionById(n_partitions, "group")
    assignments = partitioned.groupBy("group").applyInArrow(
        pack_group, "number bigint, sequence_id bigint, offset bigint"
    )
    return indexed.join(assignments, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with the concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = Ragged.of_lists(batch["ids"])
        piece_counts = -(-ids.sizes // max_tokens)
        doc_index = np.repeat(np.arange(len(ids)), piece_counts)
        piece_index = (
            np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
        )
        end = (
            ids.sizes[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * max_tokens
        )
        start = np.maximum(0, end - max_tokens)
        pieces = Ragged.of_sizes(ids.values.astype(np.int32, copy=False), end - start)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": pieces.sizes,
                "ids_crc32": compute_checksums(pieces),
                "ids": pieces.to_arrow(),
            }
        )
