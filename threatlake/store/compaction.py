"""Compact the small files created by appends and migrate flat files to the day-partitioned layout.

Compaction works on the files present when it starts and does not take the writer lease, so ingestion can run
concurrently. It selects only files added since the last compaction, plus the small files to merge them with, so
rerunning it is a no-op. The narrow keys table is stored as a few size-tiered sorted runs, so each key is
rewritten a logarithmic number of times and a lookup reads one page per run.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.session import run_concurrently, get_shuffle_partitions
from threatlake.sources.data_files import DataFile, is_from_files
from threatlake.store import layout
from threatlake.store.checksums import verify_checksums
from threatlake.store.layout import DAY, KEYS, NO_DAY, WITHDRAWN
from threatlake.store.rewrite import RewriteTransaction, is_day_partitioned, rewriting
from threatlake.store.tables import Store

TARGET_FILE_BYTES = 128 * 1024 * 1024
KEY_RUN_RATIO = 4

_REWRITE_LABEL = "compaction"
_UNPARTITIONED_TABLES = ("observation_tags", "sources", "tags", WITHDRAWN)
# The partition value as it appears in the directory name.
_DAY_PARTITION_EXPR = f"coalesce(string({DAY}), '{NO_DAY}')"


def compact(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each day partition of observations and every other table into files of up to about `target_bytes`.

    All rows are preserved, including orphans and duplicates. The new files replace the old ones only if their
    checksums match; otherwise `ChecksumMismatchError` is raised and the store is unchanged.
    """
    with rewriting(store, _REWRITE_LABEL) as rewrite:
        unpartitioned_tasks = [
            partial(_merge, rewrite, name, target_bytes)
            for name in _UNPARTITIONED_TABLES
        ]
        run_concurrently(
            store.spark,
            partial(_compact_day_partitions, rewrite, target_bytes),
            *unpartitioned_tasks,
        )


def count_files_per_day(store: Store) -> DataFrame:
    """Return `(collected_date, files)` with the number of live observation files per day."""
    return (
        store.table("observations", DAY, "file")
        .groupBy(DAY)
        .agg(F.count_distinct("file").alias("files"))
    )


def build_daily_report(store: Store, files_before_df: DataFrame) -> DataFrame:
    """Return each day's observation count, id range, link count, and file counts before and after compaction."""
    link_counts_df = store.links.groupBy(F.col("observation_id").alias("id")).agg(
        F.count("*").alias("links")
    )
    daily_stats_df = (
        store.table("observations", DAY)
        .join(link_counts_df, "id", "left")
        .groupBy(DAY)
        .agg(
            F.count("*").alias("observations"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.zeroifnull(F.sum("links")).alias("links"),
        )
    )
    files_after_df = count_files_per_day(store).toDF(DAY, "files_after")
    return daily_stats_df.join(
        files_before_df.toDF(DAY, "files_before"), DAY, "left"
    ).join(files_after_df, DAY, "left")


def _merge(rewrite: RewriteTransaction, name: str, target_bytes: int) -> None:
    if selected := _select_files_to_compact(rewrite.store.files(name), target_bytes):
        _write_range_partitioned(
            rewrite,
            name,
            rewrite.take(name, _get_uris(selected)),
            _estimate_file_count(selected, target_bytes),
        )


def _compact_day_partitions(rewrite: RewriteTransaction, target_bytes: int) -> None:
    store = rewrite.store
    files_by_day = defaultdict(list)
    for file in store.files("observations"):
        files_by_day[
            (
                file.uri.split("/")[-2].removeprefix(f"{DAY}=")
                if is_day_partitioned(file.uri)
                else None
            )
        ].append(file)
    selected, file_counts = files_by_day.pop(None, []), {}
    incoming_bytes = _estimate_bytes_per_day(store, selected)
    for day in files_by_day.keys() | incoming_bytes.keys():
        if (
            day_files := _select_files_to_compact(
                files_by_day[day], target_bytes, incoming_bytes.get(day, 0)
            )
        ) or day in incoming_bytes:
            selected, file_counts[day] = [*selected, *day_files], _estimate_file_count(
                day_files, target_bytes, incoming_bytes.get(day, 0)
            )

    def compact_observations() -> None:
        if file_counts:
            source_df = rewrite.take("observations", _get_uris(selected))
            verify_checksums(
                "observations",
                source_df,
                rewrite.put(
                    "observations", _repartition_by_day(source_df, file_counts)
                ),
            )

    run_concurrently(
        store.spark,
        compact_observations,
        partial(_compact_keys, rewrite, selected if file_counts else [], target_bytes),
    )


def _compact_keys(
    rewrite: RewriteTransaction, merged: Sequence[DataFile], target_bytes: int
) -> None:
    """Merge the new keys into one sorted run, including the keys of any flat observation files in `merged`."""
    selected = _select_runs_to_merge(rewrite.store.files(KEYS), target_bytes)
    missing_keys_df = rewrite.missing_keys(_get_uris(merged))
    if missing_keys_df is not None:
        _write_range_partitioned(
            rewrite,
            KEYS,
            rewrite.take(KEYS, _get_uris(selected)).union(missing_keys_df),
            None,
        )
    elif selected[1:] and any(map(_is_uncompacted, selected)):
        _write_range_partitioned(
            rewrite,
            KEYS,
            rewrite.take(KEYS, _get_uris(selected)),
            _estimate_file_count(selected, target_bytes),
        )


def _select_runs_to_merge(
    key_files: Sequence[DataFile], target_bytes: int
) -> list[DataFile]:
    """Select uncompacted key files, plus each run that fits in one file or is not much larger than those selected."""
    selected, runs = [], defaultdict(list)
    for file in key_files:
        (
            selected if _is_uncompacted(file) else runs[file.uri.rpartition("/")[0]]
        ).append(file)
    for run in sorted(runs.values(), key=_size):
        if _size(run) <= max(KEY_RUN_RATIO * _size(selected), target_bytes):
            selected += run
    return selected


def _select_files_to_compact(
    data_files: Sequence[DataFile], target_bytes: int, incoming_bytes: float = 0
) -> list[DataFile]:
    """Select the files of a partition or table to rewrite together with `incoming_bytes` of additional data.

    Previously compacted files of at least half the target size are skipped, unless all the data fits in one file.
    """
    small_files = [
        file
        for file in data_files
        if file.size < target_bytes / (1 if _is_uncompacted(file) else 2)
    ]
    selected = (
        list(data_files)
        if _estimate_file_count(data_files, target_bytes, incoming_bytes) == 1
        else small_files
    )
    should_compact = any(map(_is_uncompacted, selected)) and _estimate_file_count(
        selected, target_bytes
    ) < len(selected)
    return selected if incoming_bytes or should_compact else []


def _is_uncompacted(file: DataFile) -> bool:
    return f"/rewrite={_REWRITE_LABEL}-" not in file.uri


def _estimate_file_count(
    merged: Sequence[DataFile], target_bytes: int, incoming_bytes: float = 0
) -> int:
    return math.ceil((_size(merged) + incoming_bytes) / target_bytes)


def _size(chosen: Sequence[DataFile]) -> int:
    return sum(file.size for file in chosen)


def _get_uris(chosen: Sequence[DataFile]) -> list[str]:
    return [file.uri for file in chosen]


def _estimate_bytes_per_day(
    store: Store, flat_files: Sequence[DataFile]
) -> dict[str, float]:
    """Estimate the bytes per day in the flat files, in proportion to each day's row count."""
    if not flat_files:
        return {}
    flat_df = store.table("observations", DAY, "file").where(
        is_from_files(_get_uris(flat_files), "file")
    )
    row_counts = dict(flat_df.groupBy(F.expr(_DAY_PARTITION_EXPR)).count().collect())
    total_bytes = _size(flat_files)
    total_rows = sum(row_counts.values())
    return {day: total_bytes * count / total_rows for day, count in row_counts.items()}


def _repartition_by_day(
    observations_df: DataFrame, file_counts: Mapping[str, int]
) -> DataFrame:
    """Give each day one Spark partition per output file. The slot lookup has one row per day, so it is broadcast."""
    spark = observations_df.sparkSession
    total_files = sum(file_counts.values())
    slot_ranges = list(
        zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        )
    )
    slots_df = F.broadcast(
        spark.createDataFrame(slot_ranges, "day string, slots int, first_slot int")
    )
    slot = (F.col("first_slot") + F.pmod(F.xxhash64("id"), "slots")).cast("int")
    num_partitions = max(
        *file_counts.values(), min(total_files, get_shuffle_partitions(spark))
    )
    assigned_df = observations_df.join(
        slots_df, F.expr(_DAY_PARTITION_EXPR) == F.col("day")
    ).withColumn("slot", slot)
    return assigned_df.repartitionById(num_partitions, "slot").select(
        observations_df.columns
    )


def _write_range_partitioned(
    rewrite: RewriteTransaction, name: str, df: DataFrame, num_files: int | None
) -> None:
    """Write range-partitioned files and verify them. If `num_files` is None, adaptive query execution chooses it."""
    partitioned_df = df.repartitionByRange(
        *filter(None, [num_files]), *layout.order(name)
    )
    verify_checksums(name, df, rewrite.put(name, partitioned_df))
