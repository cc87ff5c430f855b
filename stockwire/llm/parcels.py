"""Compact shuffle payloads for tables with one row per word of the corpus.

Spark uses about 30 bytes for a row of three small integers. Here, each task packs its rows into one
compressed columnar payload per shard (the `parcel` column), using two to four bytes per row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from stockwire.llm.words import mix64, run_starts

PAYLOAD_SCHEMA = "shard int, parcel binary"


def get_shard_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which the user should tune to the data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_shards(keys: np.ndarray, num_shards: int | np.ndarray) -> np.ndarray:
    """Hash integer keys evenly across `num_shards` shards."""
    return (mix64(keys) >> 33).view(np.int64) * num_shards >> 31


def group_by_shard(df: DataFrame, num_partitions: int | None = None) -> GroupedData:
    """Group payloads by shard. Their size understates the work, so partitions are never coalesced."""
    return df.repartitionById(num_partitions or get_shard_count(df), "shard").groupBy(
        "shard"
    )


def pack_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack one payload per shard, preserving row order. An ascending first column compresses best."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids, columns = shard_ids[order], [column[order] for column in columns]
    starts = run_starts(shard_ids)
    payloads = [
        pack_columns([column[start:end] for column in columns])
        for start, end in zip(starts, [*starts[1:], len(shard_ids)])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def pack_rows_by_shard(
    shard_ids: np.ndarray, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Like `pack_by_shard`, for any column types. Text takes half the space of a Spark shuffle."""
    order = np.argsort(shard_ids, kind="stable")
    for row_indices in np.split(order, run_starts(shard_ids[order]))[1:]:
        stream = b"".join(
            [batch.schema.serialize(), batch.take(row_indices).serialize()]
        )
        shard_id = shard_ids[row_indices[:1]].astype(np.int32)
        yield pa.record_batch(
            {"shard": shard_id, "parcel": [zstandard.compress(stream)]}
        )


def unpack_rows(payload: pa.Scalar) -> pa.RecordBatch:
    """Decode a payload produced by `pack_rows_by_shard`."""
    return pa.ipc.open_stream(
        zstandard.decompress(payload.as_buffer())
    ).read_next_batch()


def unpack_payloads(
    payloads: pa.Table | pa.RecordBatch, num_columns: int
) -> np.ndarray:
    """Decode and concatenate payloads that each hold `num_columns` integer columns."""
    unpacked = [unpack_columns(payload.as_py()) for payload in payloads["parcel"]]
    return np.concatenate([np.empty((num_columns, 0), np.int64), *unpacked], axis=1)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by each column's per-key sums."""
    order = np.argsort(keys)
    starts = run_starts(keys := keys[order])
    return [
        keys[starts],
        *(np.add.reduceat(column[order], starts) for column in columns),
    ]


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns one byte plane at a time, delta-encoding the first column."""
    columns = [column.astype("<i8") for column in columns]
    columns[0] = np.diff(columns[0], prepend=0)
    byte_widths = [
        int(column.view("<u8").max(initial=1)).bit_length() + 7 >> 3
        for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        len(columns[0]) * sum(byte_widths)
    )
    chunks = [bytes([len(columns), *byte_widths])]
    for column, byte_width in zip(columns, byte_widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(payload: bytes) -> np.ndarray:
    """Decode a `pack_columns` payload into a signed integer matrix with one row per packed column."""
    byte_widths = payload[1 : 1 + payload[0]]
    data = np.frombuffer(
        zstandard.decompress(payload[1 + len(byte_widths) :]), np.uint8
    )
    stored_planes = iter(data.reshape(sum(byte_widths), -1))
    columns = np.zeros((len(byte_widths), len(data) // sum(byte_widths)), "<i8")
    for column, byte_width in zip(columns, byte_widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            plane[:] = next(stored_planes)
    np.cumsum(columns[0], out=columns[0])
    return columns
