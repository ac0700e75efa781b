"""Pack integer tables into multi-row Spark records to reduce shuffle size.

One Spark row per token costs about twenty bytes in a shuffle. Instead, the rows that a task sends
to the same shard share a record, with each column stored as a base plus varint-encoded deltas from
that base. A word id then takes one or two bytes. Encoding is vectorised over the whole batch, so
small records cost no more work per row than large ones.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.llm.arrays import bounded_slices, run_starts

Columns = list[np.ndarray]
Batches = Iterator[pa.RecordBatch]

_RECORD_ROWS = 4096
_CHUNK_ROWS = 1 << 19


def schema(width: int) -> str:
    columns = (f"base{index} long, data{index} binary" for index in range(width))
    return ", ".join(["shard long, size long", *columns])


def pack(shards: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Group rows by shard and encode them as records matching `schema(len(columns))`."""
    sort_order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[sort_order].astype(np.int64)
    starts = run_starts(shards, np.arange(len(shards)) // _RECORD_ROWS)
    sizes = np.diff(starts, append=len(shards))
    record = {"shard": shards[starts], "size": sizes}
    for index, column in enumerate(columns):
        values = column[sort_order]
        bases = np.minimum.reduceat(values, starts)
        data, offsets = to_varints(values - np.repeat(bases, sizes))
        record_offsets = np.append(offsets[starts], len(data)).astype(np.int32)
        buffers = [None, pa.py_buffer(record_offsets), pa.py_buffer(data)]
        record[f"base{index}"] = bases
        record[f"data{index}"] = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        )
    return pa.record_batch(record)


def unpack(records: pa.RecordBatch, width: int) -> Columns:
    def decode_column(index: int) -> np.ndarray:
        data = b"".join(records[f"data{index}"].to_numpy(zero_copy_only=False))
        return from_varints(data) + np.repeat(records[f"base{index}"].to_numpy(), sizes)

    sizes = records["size"].to_numpy()
    return [decode_column(index) for index in range(width)]


def chunks(width: int, batches: Batches) -> Iterator[Columns]:
    """Unpack records and yield their rows in chunks of bounded size."""
    for batch in batches:
        for chunk_slice in bounded_slices(batch["size"].to_numpy(), _CHUNK_ROWS):
            yield unpack(batch[chunk_slice], width)


def group_sorted_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Group sorted batches by the key columns, yielding each key with its batch slices."""

    def split_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise([*run_starts(*columns), len(batch)]):
                yield tuple(column[start] for column in columns), batch[start:stop]

    for key, group in groupby(split_by_key(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def map_shards(
    records: DataFrame,
    width: int,
    transform: Callable[[Columns], pa.RecordBatch],
    output_width: int,
) -> DataFrame:
    """Repartition by shard and apply `transform` to each shard's unpacked rows."""

    def process_partition(batches: Batches) -> Batches:
        for _, shard_batches in group_sorted_batches(batches, ["shard"]):
            yield transform(unpack(pa.concat_batches(list(shard_batches)), width))

    partitioned = records.repartition("shard").sortWithinPartitions("shard")
    return partitioned.mapInArrow(process_partition, schema(output_width))


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit values as LEB128 varints, returning the bytes and each value's offset."""
    values = values.view(np.uint64)
    lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    offsets = positions = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.empty(lengths.sum(dtype=np.int64), np.uint8)
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return data, offsets


def from_varints(encoded: bytes) -> np.ndarray:
    data = np.frombuffer(encoded, np.uint8)
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending_indices = np.arange(len(positions))
    # Decode backwards from each value's final byte. Index -1 wraps around to another final byte,
    # which terminates the first value.
    while len(remaining := np.flatnonzero(data[positions - 1] > 0x7F)):
        positions = positions[remaining] - 1
        pending_indices = pending_indices[remaining]
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 0x7F
    return values


def row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine non-negative columns into one integer key per row, preserving order and equality."""
    keys = columns[0]
    for column in columns[1:]:
        if (
            int(keys.max(initial=0)).bit_length()
            + int(column.max(initial=0)).bit_length()
            > 63
        ):
            keys, column = (
                np.unique(part, return_inverse=True)[1] for part in (keys, column)
            )
        keys = keys << int(column.max(initial=0)).bit_length() | column
    return keys


def find_rows(table: Columns, queries: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Look up `queries` in a table of distinct rows. Return a match mask and the matched indices."""
    keys = row_keys([np.concatenate(pair) for pair in zip(table, queries)])
    table_keys, query_keys = np.split(keys, [len(table[0])])
    indices = pc.index_in(query_keys, value_set=pa.array(table_keys))
    return (
        indices.is_valid().to_numpy(zero_copy_only=False),
        indices.drop_null().to_numpy(),
    )
