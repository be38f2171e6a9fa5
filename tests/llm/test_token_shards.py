"""Tests that token shards are lossless, deterministically shuffled and resumable from any slot."""

import base64
import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from orderloom.llm.bpe_vocabulary import get_tokenizer_path
from orderloom.llm.queries import BYTE_RANKS_FILE
from orderloom.llm.token_shards import permute, read_sequences, write_token_shards
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

ROWS = [(n, generate_text(n, 3 * n)) for n in range(30)]
ROWS += [(1, generate_text(1, 3)), (None, "é😀 <|endoftext|>"), (40, None, None, None)]
ROWS += [(41, generate_text(1, 20_000))]


def write(docs, folder: Path, **options) -> list:
    size_options = {"sequence_length": 64, "shard_sequences": 200}
    index_df = write_token_shards(
        docs,
        str(folder),
        get_tokenizer_path(BYTE_RANKS_FILE),
        **size_options,
        **options,
    )
    return index_df.orderBy("slot").collect()


def read_shard_bytes(folder: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(folder.glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens") / "with space"
    return folder, write(with_conflicting_columns(documents(spark, ROWS)), folder)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(count):
    assert sorted(permute(np.arange(count), count, key=7)) == list(range(count))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        indices,
        permute(indices, 10_000, key=1),
        permute(indices, 10_000, key=2),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05


def test_shards_decode_to_original_texts(written):
    folder, index = written
    sequences = list(read_sequences(str(folder)))
    assert [row.slot for row in index] == list(range(len(sequences)))
    assert [row.crc32 for row in index] == [
        zlib.crc32(sequence) for sequence in sequences
    ]
    unshuffled_index = sorted(index, key=lambda row: row.sequence)
    assert unshuffled_index != index
    lines = map(
        bytes.split, Path(get_tokenizer_path(BYTE_RANKS_FILE)).read_bytes().splitlines()
    )
    token_bytes = {int(rank): base64.b64decode(token) for token, rank in lines}
    token_bytes[json.loads((folder / "manifest.json").read_text())["end_token"]] = b"\0"
    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled_index]
    )
    *texts, trailing_text = (
        b"".join(token_bytes[token] for token in token_stream).decode().split("\0")
    )
    assert not trailing_text and Counter(texts) == Counter(row[1] or "" for row in ROWS)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in ROWS
    }


def test_reading_resumes_at_any_slot(written):
    folder, index = written
    all_bytes = b"".join(read_shard_bytes(folder))
    assert {len(shard) for shard in read_shard_bytes(folder)[:-1]} == {200 * 128}
    assert all(
        divmod(row.slot * 128, 200 * 128) == (row.shard, row.offset) for row in index
    )
    for slot in (0, 199, 200, 333, len(index), len(index) + 500):
        assert (
            b"".join(map(bytes, read_sequences(str(folder), slot)))
            == all_bytes[slot * 128 :]
        )


def test_output_is_independent_of_partitioning_and_pass_count(
    spark, written, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    index = write(
        documents(spark, ROWS[::-1]).repartition(2), tmp_path / "again", passes=1
    )
    assert (read_shard_bytes(tmp_path / "again"), index) == (
        read_shard_bytes(written[0]),
        written[1],
    )


def test_write_raises_if_output_folder_exists(spark, written):
    with pytest.raises(FileExistsError):
        write(documents(spark, ROWS), written[0])


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write(documents(spark, []), tmp_path / "none") == []
    assert list(read_sequences(str(tmp_path / "none"))) == []
