"""Binary shards of token ids, stored in training order for sequential reads.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed
Feistel permutation with cycle-walking (Black and Rogaway, CT-RSA 2002) assigns each sequence a
slot without a sort or lookup table. Each slot range is written as one fixed-stride file, so a
reader can resume at any slot by computing its offset.

    FOLDER/shard-000000.bin   sequences of little-endian unsigned ids, in slot order
    FOLDER/index/             Parquet, one row per slot
    FOLDER/manifest.json      the layout; written last, so it also serves as the completion marker
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.filesystem import HadoopDirectory
from orderloom.llm.batches import (
    split_batches_by_text_size,
    apply_batch_udf,
    splitmix64_mix,
)
from orderloom.scratch import Scratch
from orderloom.session import SHUFFLE_CLEANUP_SETTINGS, default_settings

# Pre-tokenisation regex expected by byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int32(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_INDEX_SCHEMA = from_arrow_schema(_INDEX_ARROW_SCHEMA)
_FEISTEL_ROUNDS = 8
_HASH_RANGES_PER_TASK = 16
_SLICE_BYTES = 4 << 20
_STAGING_CONF = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. ``end_token`` ends each document and pads the stream."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_token: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_token_shards(
    docs: DataFrame,
    path: str,
    ranks_file: str,
    key: int = 0,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    passes: int = 3,
) -> DataFrame:
    """Tokenise ``docs`` in full, write shards to the new directory ``path`` and return the index.

    Output bytes depend only on the rows and arguments, not on partitioning. Writing is split into
    ``passes`` so that only a fraction of the tokens is shuffled at a time. Null or empty text yields
    a single end token. Rows with null or duplicate ids are all written, strings resembling special
    tokens are encoded as plain text, and other columns are ignored. Empty input produces no shards.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("lengths and passes must be at least 1")
    spark = docs.sparkSession
    output_dir = HadoopDirectory(spark, path).absolute()
    if output_dir.exists():
        raise FileExistsError(path)
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    end_token = max(ranks.values()) + 1
    dtype = "<u2" if end_token < 1 << 16 else "<u4"

    output_path = output_dir.path
    index_dir = (output_dir / "index").create()
    with Scratch(spark) as scratch, default_settings(spark, _STAGING_CONF):
        stream_df, total_tokens = _assign_stream_offsets(
            _tokenise(docs, ranks, end_token, dtype), key, scratch
        )
        layout = ShardLayout(
            total_tokens, sequence_length, shard_sequences, dtype, end_token, key
        )
        chunks_df = _pieces(stream_df, layout)
        shards_per_pass = max(1, -(-layout.shards // passes))
        for first_shard in range(0, layout.shards, shards_per_pass):
            index_df = (
                chunks_df.withColumn(
                    "range", expr(f"int(slot div {shard_sequences} - {first_shard})")
                )
                .where(col("range").between(0, shards_per_pass - 1))
                .repartitionById(shards_per_pass, "range")
                .groupBy("range")
                .applyInArrow(
                    lambda chunks: _write_shard(chunks, output_path, layout),
                    _INDEX_SCHEMA,
                )
            )
            index_df.write.mode("append").parquet(index_dir.path)
    output_dir.write_text("manifest.json", json.dumps(asdict(layout)))
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_dir.path)


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from a completed directory in training order, starting at ``first_slot``."""
    fs, root = _resolve_filesystem(path)
    with fs.open_input_stream(f"{root}/manifest.json") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(_get_shard_path(root, shard)) as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def permute(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(count)`` determined by ``key``.

    The Feistel network's domain is less than four times ``count``, so cycle-walking (reapplying
    the network until the result is in range) takes few steps and keeps the mapping bijective.
    """
    half_bits = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    subkeys = np.frombuffer(
        hashlib.shake_128(str(key).encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    values = indices.astype(np.uint64)
    if (values >= count).any():
        raise ValueError(f"numbers must be from 0 to {count - 1}")
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (splitmix64_mix(right ^ subkey) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def _tokenise(
    docs: DataFrame, ranks: dict[bytes, int], end_token: int, dtype: str
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for batch in split_batches_by_text_size(batches, _SLICE_BYTES):
            token_ids = [
                np.append(
                    encoding.encode_to_numpy(text or "", disallowed_special=()),
                    end_token,
                )
                for text in batch["text"].to_pylist()
            ]
            token_bytes = [ids.astype(dtype).tobytes() for ids in token_ids]
            lengths = [len(ids) for ids in token_ids]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "length": lengths, "tokens": token_bytes}
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(encode, "doc_id long, length long, tokens binary")


def _assign_stream_offsets(
    tokenised_df: DataFrame, key: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Assign each document a ``start`` offset in hash order; also return the total token count.

    Each hash range is a contiguous segment of the stream with its own prefix sum. The number of
    ranges depends on the shuffle partition count, not the data size, so their totals can be broadcast.
    """
    spark = tokenised_df.sparkSession
    num_ranges = _HASH_RANGES_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hashed_df = tokenised_df.withColumn("draw", xxhash64(lit(key), "doc_id", "tokens"))
    hashed_df = hashed_df.withColumn(
        "stretch", shiftright("draw", 64 - num_ranges.bit_length())
    )
    window = Window.partitionBy("stretch").orderBy("draw", "doc_id")
    running_total = F.sum("length").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged_df = scratch.materialize(
        hashed_df.withColumn("inside", running_total - col("length"))
    )
    totals = (
        staged_df.groupBy("stretch")
        .agg(F.sum("length").alias("n"))
        .toArrow()
        .sort_by("stretch")
    )
    lengths = totals["n"].to_numpy()
    base_offsets = pa.table(
        {"stretch": totals["stretch"], "base": np.cumsum(lengths) - lengths}
    )
    joined_df = staged_df.join(
        broadcast(spark.createDataFrame(base_offsets)), "stretch"
    )
    return joined_df.withColumn("start", col("base") + col("inside")), int(
        lengths.sum()
    )


def _pieces(stream_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split each document into one chunk per ``sequence``, with its ``position`` and ``slot``."""
    sequence_length = layout.sequence_length
    bytes_per_token = np.dtype(layout.dtype).itemsize
    spanned_sequences = expr(
        f"sequence(start div {sequence_length}, (start + length - 1) div {sequence_length})"
    )
    sequence_start = col("sequence") * sequence_length
    chunk_start = greatest("start", sequence_start)
    chunk_end = least(col("start") + col("length"), sequence_start + sequence_length)
    byte_offset = (chunk_start - col("start")) * bytes_per_token

    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), layout.sequences, layout.key))

    chunks_df = stream_df.withColumn("sequence", explode(spanned_sequences)).select(
        "doc_id",
        "sequence",
        (chunk_start - sequence_start).alias("position"),
        substring(
            "tokens", byte_offset + 1, (chunk_end - chunk_start) * bytes_per_token
        ).alias("tokens"),
    )
    return chunks_df.withColumn(
        "slot", apply_batch_udf(assign_slots, "sequence", "long")
    )


def _write_shard(chunks: pa.Table, path: str, layout: ShardLayout) -> pa.Table:
    """Write one shard idempotently: each attempt writes the same bytes to a temp file and renames it."""
    slots = chunks["slot"].to_numpy()
    order = np.lexsort((chunks["position"].to_numpy(), slots))
    token_bytes = chunks["tokens"].to_pylist()
    doc_ids = chunks["doc_id"].to_pylist()
    sequence_ids = chunks["sequence"].to_numpy()
    shard = int(slots[0]) // layout.shard_sequences
    padding = np.array(layout.end_token, layout.dtype).tobytes()
    fs, root = _resolve_filesystem(path)
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    index_rows = []
    with fs.open_output_stream(temp_path, buffer_size=_SLICE_BYTES) as file:
        for indices in np.split(order, np.flatnonzero(np.diff(slots[order])) + 1):
            content = b"".join(token_bytes[i] for i in indices)
            n_tokens = len(content) // len(padding)
            content += padding * (layout.sequence_length - n_tokens)
            file.write(content)
            location = (
                slots[indices[0]],
                sequence_ids[indices[0]],
                shard,
                len(index_rows) * layout.stride,
            )
            index_rows.append(
                (
                    *location,
                    n_tokens,
                    zlib.crc32(content),
                    [doc_ids[i] for i in indices],
                )
            )
    fs.move(temp_path, _get_shard_path(root, shard))
    return pa.Table.from_struct_array(
        pa.array(index_rows, pa.struct(_INDEX_ARROW_SCHEMA))
    )


def _get_shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.bin"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    uri = quote(path, safe=":/@") if ":/" in path else Path(path).resolve().as_uri()
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
