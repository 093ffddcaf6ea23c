"""Pack documents into training sequences with best-fit decreasing, splitting only oversized ones.

Pieces are processed in descending order of length, and each is assigned to the open sequence with
the least remaining capacity that fits it. A segment tree over the remaining capacities finds that
sequence in logarithmic time (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersift.llm.documents import (
    map_slices,
    deduplicate_by_id,
    get_shard_task_count,
    select_texts,
)
from ordersift.llm.tokens import TOKEN_ID_DTYPE, Encoder

DOCUMENTS_PER_SHARD = 20_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class BestFitPacker:
    """Best-fit bin packer for fixed-capacity sequences, numbered from 0 in creation order."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        # Max segment tree: leaf r stores r if any sequence has exactly r tokens free, otherwise 0.
        self._n_leaves = 1 << (capacity - 1).bit_length()
        self._tree = [0] * (2 * self._n_leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence index and offset."""
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            sequence = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self.capacity
            sequence = self.n_sequences
            self.n_sequences += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence)
            self._refresh(remaining - length)
        return sequence, self.capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._n_leaves

    def _refresh(self, remaining: int) -> None:
        tree = self._tree
        node = self._n_leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    eos_token_id: int,
    sequence_tokens: int = 1024,
    tokenizer_path: str | None = None,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and pack the tokens into sequences.

    A document longer than a sequence is split into full-length pieces, with any remainder in the
    first piece. Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token
    offset in the document), `length`, `ids` (little-endian 32-bit), `sequence_id` and `offset`.
    The pieces of a sequence are contiguous, starting at offset 0.

    Pieces are hash-partitioned into shards that are packed in parallel. All shards have the same
    length distribution, so each adds only a few sequences of overhead compared with global packing.

    A null or empty text produces only the EOS token. The pieces of a very long text are distributed
    across shards. Ties in length are broken by `doc_id` and `piece`. Null and duplicate ids are
    handled by `deduplicate_by_id`. Empty input returns an empty DataFrame.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence holds at least one token")
    encoder = Encoder(tokenizer_path)
    id_size = TOKEN_ID_DTYPE.itemsize
    eos_bytes = eos_token_id.to_bytes(id_size, "little")
    n_shards = max(1, math.ceil(docs.count() / documents_per_shard))

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterable:
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids += eos_bytes
            for piece, stop in enumerate(
                reversed(range(len(ids) // id_size, 0, -sequence_tokens))
            ):
                start = max(0, stop - sequence_tokens)
                piece_bytes = ids[start * id_size : stop * id_size]
                pieces.append((doc_id, piece, start, stop - start, piece_bytes))
        return zip(*pieces)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(sequence_tokens)
                sequence, offset = packer.place(length)
                sequence_ids.append(sequence * n_shards + shard)
                offsets.append(offset)
            batch = batch.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield batch.append_column(
                "offset", pa.array(offsets, pa.int64())
            ).drop_columns("shard")

    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).cast("int")
    pieces = map_slices(
        select_texts(deduplicate_by_id(docs)), tokenize_and_split, _PIECE_SCHEMA
    ).withColumn("shard", shard)
    partitioned = pieces.repartitionById(
        get_shard_task_count(docs.sparkSession, n_shards), "shard"
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        "shard", F.desc("length"), "doc_id", "piece"
    )
    return sorted_pieces.mapInArrow(
        pack_partition,
        StructType.fromDDL(f"{_PIECE_SCHEMA}, sequence_id long, offset long"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, and its pieces' `doc_ids` and `offsets`.

    A trainer can use the offsets to mask cross-document attention.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
