"""Compact the small files left by incremental loads without changing the table's data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, struct, to_json, when, xxhash64

from orderloom.sinks.catalog import Table, parse_partition
from orderloom.sinks.partitioning import NULL_PARTITION
from orderloom.sinks.runs import JobRun

TARGET_FILE_BYTES = 128 * 2**20
# Maximum number of folders per partition, regardless of how many loads have appended to it.
MAX_FOLDERS = 8


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> JobRun:
    """Rewrite partitions whose average file size is below half of ``target_bytes``.

    A partition smaller than the target becomes one file. Like any load, compaction is atomic and
    does not affect concurrent readers. Reports file counts and total bytes before and after.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    run = JobRun(table.database, "compaction")
    sizes = _file_sizes(table, table.version().paths)
    targets, previous_targets = _target_file_counts(sizes, target_bytes), {}
    while targets != previous_targets:
        with table.load() as load:
            paths = [
                path for path in load.base.paths if parse_partition(path) in targets
            ]
            load.write(
                _repartition_for_compaction(load.stored_in(paths), table, targets),
                gather=False,
            )
            # Compacted files compress better, so the target file counts may drop further.
            revised = _target_file_counts(
                _file_sizes(table, load.written), target_bytes
            )
            previous_targets, targets = targets, {
                p: min(n, revised.get(p, n)) for p, n in targets.items()
            }
            if targets == previous_targets:
                load.commit(replacing=(), folders=paths)
    after_metrics = _file_metrics(_file_sizes(table, table.version().paths), "after")
    run.count(
        rewritten_partitions=len(targets),
        **_file_metrics(sizes, "before"),
        **after_metrics,
    )
    return run


def select_folders_to_compact(table: Table, paths: Iterable[str]) -> list[str]:
    """Select the smallest ``paths`` of partitions at the folder limit for the next load to compact.

    Beyond the minimum needed, a folder is selected only if it is at most twice the total size
    selected so far, so each row is rewritten a logarithmic number of times as its partition grows.
    """
    selected_paths = []
    for folders in _group_by_partition(paths).values():
        if len(folders) >= MAX_FOLDERS:
            selected_bytes = 0
            by_size = sorted(((table.folder / path).size(), path) for path in folders)
            for num_selected, (size, path) in enumerate(by_size):
                if (
                    len(folders) - num_selected < MAX_FOLDERS - 1
                    and size > 2 * selected_bytes
                ):
                    break
                selected_bytes += size
                selected_paths.append(path)
    return selected_paths


def _group_by_partition(paths: Iterable[str]) -> dict[str, list[str]]:
    paths_by_partition = defaultdict(list)
    for path in paths:
        paths_by_partition[parse_partition(path)].append(path)
    return paths_by_partition


def _file_sizes(table: Table, paths: Iterable[str]) -> dict[str, list[int]]:
    return {
        partition: [
            size for path in folders for size in (table.folder / path).data_file_sizes()
        ]
        for partition, folders in _group_by_partition(paths).items()
    }


def _file_metrics(sizes: Mapping[str, list[int]], suffix: str) -> dict[str, int]:
    num_files = sum(map(len, sizes.values()))
    total_bytes = sum(map(sum, sizes.values()))
    return {f"files_{suffix}": num_files, f"bytes_{suffix}": total_bytes}


def _target_file_counts(
    sizes: Mapping[str, list[int]], target_bytes: int
) -> dict[str, int]:
    """Return the target file count for each partition that has too many files."""
    targets = {}
    for partition, file_sizes in sizes.items():
        size_ratio = sum(file_sizes) / target_bytes
        if len(file_sizes) > (1 if size_ratio < 1 else math.ceil(2 * size_ratio)):
            targets[partition] = math.ceil(size_ratio)
    return targets


def _repartition_for_compaction(
    rows: DataFrame, table: Table, files: Mapping[str, int]
) -> DataFrame:
    """Repartition ``rows`` so no table partition spans more tasks than its target file count."""
    partition = lit("")
    if table.partitioning:
        partition = coalesce(
            table.partitioning.value().cast("string"), lit(NULL_PARTITION)
        )
    multi_file_cases = (
        when(partition == name, n) for name, n in files.items() if n > 1
    )
    num_files = coalesce(*multi_file_cases, lit(1))
    salt = when(num_files > 1, pmod(xxhash64(to_json(struct("*"))), num_files))
    return (
        rows.withColumn("_file", struct(partition, salt))
        .repartition("_file")
        .drop("_file")
    )
