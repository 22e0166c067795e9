"""Route tokens to partitions of a language model's weight table, so that each task loads at most one partition.

A token's partition (the ``piece`` column) is determined by its preceding words, as in the distributed models of
Brants et al. (2007), and has rows for all of the token's features. The token itself is not part of the partition key,
so the probabilities for a context sum to one.

A stream holds the tokens of a batch of texts, and a block holds the tokens of one stream routed to one partition.
The texts in a stream are numbered consecutively, starting at its ``stream`` id.
"""

import struct
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from ordermart.llm import maxent
from ordermart.llm.batches import lengths_to_offsets

_BLOCK_SCHEMA = "piece long, part long, stream long, size long, block binary"
_HEADER_FORMAT = "<3I"
_TOKENS_PER_CHUNK = 2**17
_HASH_MULTIPLIER_16 = 0x9E37


class TokenPartitioner:
    """Splits streams into roughly balanced partitions. Symbols are encoded as frequency ranks, which compress well."""

    def __init__(self, vocabulary: Broadcast, num_partitions: int):
        self._vocabulary = vocabulary
        self.pieces = num_partitions

    def stream(self, symbols: np.ndarray) -> bytes:
        """Encode the symbols of complete texts as a stream's ``tokens`` value."""
        return compress_matrix(self._ranks[symbols][None])

    def deal(self, streams: DataFrame) -> DataFrame:
        """Split ``streams`` (columns ``part``, ``stream`` and ``tokens``) into per-partition blocks."""
        return streams.mapInArrow(lambda batches: self._blocks(batches), _BLOCK_SCHEMA)

    def crowded(self, streams: DataFrame, tokens_per_task: int) -> dict[int, int]:
        """Return task counts for skewed partitions too large for one task, e.g. because of a very common phrase."""
        sizes = streams.mapInArrow(
            lambda batches: self._sizes(batches), "piece long, size long"
        )
        task_counts = sizes.groupBy("piece").agg(
            (F.floor(F.sum("size") / tokens_per_task) + 1).alias("tasks")
        )
        return dict(task_counts.where("tasks > 1").collect())

    def read(
        self, blocks: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Decode a partition's blocks in sorted chunks, yielding stream ids and each token's text id and window."""
        parts, stream_ids, sizes = (
            blocks[name].to_numpy() for name in ("part", "stream", "size")
        )
        order = np.lexsort((stream_ids, parts))
        chunk_ids = (
            lengths_to_offsets(sizes[order])[:-1] // _TOKENS_PER_CHUNK + parts[order]
        )
        for start, end in pairwise([*find_run_starts(chunk_ids), len(order)]):
            indices = order[start:end]
            decoded = [expand(blocks["block"][index].as_py()) for index in indices]
            text_ids = [
                stream_id + np.cumsum(block[0])
                for stream_id, block in zip(stream_ids[indices], decoded, strict=True)
            ]
            yield stream_ids[indices], np.concatenate(text_ids), self._symbols.take(
                np.hstack(decoded)[1:]
            )

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Lookup array from rank to symbol. The end token keeps its id."""
        return np.append(
            maxent.END_SYMBOL,
            np.argsort(-self._vocabulary.value[1][1:], kind="stable") + 1,
        )

    @cached_property
    def _ranks(self) -> np.ndarray:
        return np.argsort(self._symbols)

    def _placed(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Yield each stream with the context window and partition id of every token.

        Tokens are range partitioned, with each word's key range sized by its frequency. The previous word selects the
        range and a hash of the word before it selects the offset, so the most frequent words span many partitions.
        """
        frequencies = self._vocabulary.value[1][self._symbols]
        range_starts = lengths_to_offsets(frequencies)
        for batch in batches:
            for index in range(len(batch)):
                (stream,) = batch.slice(index, 1).to_pylist()
                windows = maxent.build_context_windows(
                    expand(stream.pop("tokens"))[0].astype(np.uint32)
                )
                keys = range_starts.take(windows[1]) + (
                    frequencies.take(windows[1])
                    * (windows[2] * _HASH_MULTIPLIER_16 & 0xFFFF)
                    >> 16
                )
                yield stream, windows, (
                    keys // -(-range_starts[-1] // self.pieces)
                ).astype(np.min_scalar_type(self.pieces))

    def _sizes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, partition_ids in self._placed(batches):
            sizes = np.bincount(partition_ids)
            yield pa.record_batch(
                {"piece": np.flatnonzero(sizes), "size": sizes[sizes > 0]}
            )

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream, windows, partition_ids in self._placed(batches):
            text_indices = np.cumsum(windows[1] == maxent.END_SYMBOL) - 1
            order, sizes = np.argsort(partition_ids, kind="stable"), np.bincount(
                partition_ids
            )
            non_empty = np.flatnonzero(sizes)
            blocks = [
                compress_matrix(
                    np.vstack(
                        [
                            np.diff(text_indices[indices], prepend=0),
                            windows.take(indices, axis=1),
                        ]
                    )
                )
                for indices in np.split(order, np.cumsum(sizes[non_empty])[:-1])
            ]
            id_columns = {
                name: np.full(len(blocks), stream[name]) for name in ("part", "stream")
            }
            yield pa.record_batch(
                {
                    "piece": non_empty,
                    **id_columns,
                    "size": sizes[non_empty],
                    "block": blocks,
                }
            )


def cogroup_blocks_with_weights(
    blocks: DataFrame, weights: DataFrame, skewed_partitions: Mapping[int, int]
) -> PandasCogroupedOps:
    """Cogroup blocks and weights by partition. For ``skewed_partitions``, salt the blocks and replicate the weights."""
    task_counts = F.map_from_arrays(
        *(
            F.lit(list(items)).cast("array<long>")
            for items in (skewed_partitions, skewed_partitions.values())
        )
    )
    num_tasks = F.coalesce(F.try_element_at(task_counts, "piece"), F.lit(1))
    salted_blocks = blocks.withColumn("task", F.pmod(F.xxhash64("stream"), num_tasks))
    replicated_weights = weights.withColumn(
        "task", F.explode(F.sequence(F.lit(0), num_tasks - 1))
    )
    return salted_blocks.groupBy("piece", "task").cogroup(
        replicated_weights.groupBy("piece", "task")
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers with zstd, after splitting it into byte planes by significance."""
    width = int(matrix.max()).bit_length() // 8 + 1
    planes = (
        np.ascontiguousarray(matrix, "<i8")[..., None]
        .view(np.uint8)
        .transpose(2, 0, 1)[:width]
    )
    return struct.pack(_HEADER_FORMAT, *planes.shape) + pa.compress(
        planes.copy().tobytes(), "zstd", asbytes=True
    )


def expand(squeezed: bytes) -> np.ndarray:
    """Decompress a matrix encoded by ``compress_matrix``."""
    width, rows, columns = struct.unpack_from(_HEADER_FORMAT, squeezed)
    planes = np.frombuffer(
        pa.decompress(
            squeezed[struct.calcsize(_HEADER_FORMAT) :], width * rows * columns, "zstd"
        ),
        np.uint8,
    )
    matrix_bytes = np.zeros((rows, columns, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(width, rows, columns)):
        matrix_bytes[..., byte_index] = plane
    return matrix_bytes.view("<i8")[..., 0]
