"""A directory of versioned Parquet tables that jobs write to.

A job can fail at any time, so each table is written to a new version directory and becomes visible
only once it has a commit marker. The latest committed version is the full table, as plain Parquet:

    <folder>/<table>/write_no=000001/tenant_id=<store>/part-*.parquet
    <folder>/<table>/write_no=000001/_finished.json

Data from earlier runs is never deleted. It can be appended to, but partitions are overwritten only
in versions created by the current run.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.columns import quoted, sql_literal
from tillbook.model import MissingTableError
from tillbook.operators.frames import union_all
from tillbook.session import run_concurrently, new_scratch_path, stage, temporary_stages
from tillbook.sources import folders
from tillbook.sources.layouts import UNPARTITIONED, Layout

MAX_NAMED_PARTITIONS = 200_000

# String values of a layout's partition columns, or of a prefix of them. None means all partitions.
Partitions = Collection[tuple[str, ...]] | None

_COMMIT_MARKER = "_finished.json"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# On a mounted directory, Hadoop writes a checksum file per data file and spawns `chmod` for both.
# Scans verify Parquet's page-level checksums instead. Other file systems are unaffected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class _WriteManifest(NamedTuple):
    path: str
    schema: StructType
    layout: Layout


def collect_partitions(rows: DataFrame, layout: Layout) -> Partitions:
    """Return the partitions of `rows`, or None if unpartitioned or too many to list in a filter."""
    if not layout:
        return None
    partition_exprs = (
        f"coalesce(string({sql}), '') AS {name}" for name, sql in layout.items()
    )
    partitions = (
        rows.selectExpr(*partition_exprs).distinct().take(MAX_NAMED_PARTITIONS + 1)
    )
    return (
        set(map(tuple, partitions)) if len(partitions) <= MAX_NAMED_PARTITIONS else None
    )


@dataclass(frozen=True)
class Warehouse:
    """Named tables under one directory, scoped to one run. Assumes a single writer per table."""

    spark: SparkSession
    folder: str
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "output"))

    def __contains__(self, table: str) -> bool:
        return self._newest(table) is not None

    def columns(self, table: str) -> list[str]:
        return self._finished(table).schema.names

    def layout(self, table: str) -> Layout:
        return self._finished(table).layout

    def path(self, table: str) -> str:
        """Return the directory of the latest committed version, readable by any Parquet reader."""
        return self._finished(table).path

    def read(self, table: str, partitions: Partitions = None) -> DataFrame:
        """Read the full table, or only the given `partitions` using partition pruning."""
        return self._scan(self._finished(table), partitions)

    def read_all(self, tables: Collection[str]) -> dict[str, DataFrame]:
        reads = (partial(self.read, table) for table in tables)
        return dict(zip(tables, run_concurrently(self.spark, reads)))

    def write(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = UNPARTITIONED,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        """Replace the whole table.

        `derived` maps columns of `rows` to expressions over the other columns. They are computed
        after the partitioning shuffle, which reduces the amount of data shuffled.
        """
        self._finish(self._draft(table, rows, layout, derived))

    def write_all(
        self, tables: Mapping[str, DataFrame], layout: Layout = UNPARTITIONED
    ) -> None:
        writes = (
            partial(self.write, table, rows, layout) for table, rows in tables.items()
        )
        run_concurrently(self.spark, writes)

    def publish(
        self, table: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Replace the whole table and read it back."""
        self.write(table, rows, layout)
        return self.read(table)

    def append(
        self, table: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> None:
        """Append `rows` as new files. Not atomic: a failure may leave a partial append."""
        if (manifest := self._newest(table)) is None:
            self.write(table, rows, layout)
        else:
            aligned_rows = rows.selectExpr(*map(quoted, manifest.schema.names))
            _build_writer(aligned_rows, manifest.layout).mode("append").parquet(
                manifest.path
            )

    def append_new(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        layout: Layout = UNPARTITIONED,
    ) -> DataFrame:
        """Idempotently append and return the `rows` whose `key` is not yet in the table.

        Only the min/max range of `rows` in the first key column is scanned. If that column
        increases over time, Parquet statistics skip the older files regardless of `layout`.
        """
        if table in self:
            in_key_range = col(key[0]).between(
                *rows.agg(F.min(key[0]), F.max(key[0])).first()
            )
            existing_keys = (
                self.read(table, collect_partitions(rows, layout))
                .filter(in_key_range)
                .select(*key)
            )
            rows = rows.join(existing_keys, list(key), "left_anti").select(
                *rows.columns
            )
        self.append(table, new_rows := stage(rows), layout)
        return new_rows

    def compact(self, table: str, key: Sequence[str] | None = None) -> None:
        """Rewrite the table into fewer files, deduplicating on `key` if given."""
        manifest = self._finished(table)
        rows = self._scan(manifest, None)
        rows = rows.dropDuplicates(list(key)) if key else rows
        self.write(
            table, rows if manifest.layout else rows.hint("rebalance"), manifest.layout
        )

    def rewrite(
        self,
        table: str,
        rows: DataFrame,
        keys: DataFrame,
        layout: Layout = UNPARTITIONED,
        on: Sequence[str] | None = None,
    ) -> None:
        """Replace rows matching `keys` with `rows`, joining on `on` or else all columns of `keys`.

        `keys` must cover every partition holding an old or new matching row; see `revise`.
        `rows` may add columns, which are null in older rows. An existing table keeps its `layout`.
        """

        def replace_matching_rows(existing_rows: DataFrame) -> DataFrame:
            unmatched_rows = existing_rows.join(
                keys, list(on or keys.columns), "left_anti"
            )
            return union_all(
                [unmatched_rows.selectExpr(*map(quoted, existing_rows.columns)), rows]
            )

        if table in self:
            self.revise(table, keys, replace_matching_rows)
        else:
            self.write(table, rows, layout)

    def revise(
        self, table: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the partitions covered by `keys` and replace them with the result.

        If this run wrote the table, only those partitions are read and overwritten. This is not
        atomic, so a job must rebuild the table after a failure. Otherwise the current version is
        left untouched: `transform` receives all rows, and the result is written as a new version.
        """
        manifest = self._finished(table)
        affected_partitions = (
            collect_partitions(keys, manifest.layout)
            if manifest.path in self._made
            else None
        )
        if affected_partitions == set():
            return
        rows = transform(self._scan(manifest, affected_partitions))
        if affected_partitions is None:
            self.write(table, rows, manifest.layout)
        else:
            with temporary_stages(self.spark):
                self._overwrite_own(manifest, stage(rows), set(affected_partitions))

    def _draft(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout,
        derived: Mapping | None = None,
    ) -> _WriteManifest:
        table_dir = f"{self.folder}/{table}"
        path = f"{table_dir}/{folders.format_version_dir(folders.get_next_version(self.spark, table_dir))}"
        _build_writer(rows, layout, derived).parquet(path)
        return _WriteManifest(path, rows.schema, layout)

    def _finish(self, manifest: _WriteManifest) -> None:
        """Write the commit marker. It stores the schema, since an empty table has no data files."""
        metadata = {"schema": manifest.schema.jsonValue(), "layout": manifest.layout}
        folders.create_text(
            self.spark, f"{manifest.path}/{_COMMIT_MARKER}", json.dumps(metadata)
        )
        self._made.add(manifest.path)

    def _overwrite_own(
        self,
        manifest: _WriteManifest,
        rows: DataFrame,
        partitions: set[tuple[str, ...]],
    ) -> None:
        output_partitions = collect_partitions(rows, manifest.layout)
        if output_partitions is None or not partitions.issuperset(output_partitions):
            raise ValueError(
                f"The keys do not cover all rows that were given for {manifest.path}"
            )
        writer = _build_writer(rows, manifest.layout).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(manifest.path)
        # Dynamic overwrite skips partitions with no output rows, so delete them explicitly.
        if empty_partitions := partitions.difference(output_partitions):
            pattern = "/".join(f"{name}=*" for name in manifest.layout)
            for name in folders.glob_paths(self.spark, manifest.path, pattern):
                if _parse_partition_path(name) in empty_partitions:
                    self._remove_own(manifest, name)
        if rows.columns != manifest.schema.names:
            self._remove_own(manifest, _COMMIT_MARKER)
            self._finish(manifest._replace(schema=rows.schema))

    def _remove_own(self, manifest: _WriteManifest, name: str) -> None:
        """Delete a file or subdirectory from a version created by this run."""
        file_system, path = folders.resolve_hadoop_path(
            self.spark, f"{manifest.path}/{name}"
        )
        file_system.delete(path, True)

    def _newest(self, table: str) -> _WriteManifest | None:
        table_dir = f"{self.folder}/{table}"
        for version in folders.list_versions(self.spark, table_dir):
            path = f"{table_dir}/{folders.format_version_dir(version)}"
            if folders.exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
                metadata = json.loads(
                    folders.read_text(self.spark, f"{path}/{_COMMIT_MARKER}")
                )
                return _WriteManifest(
                    path, StructType.fromJson(metadata["schema"]), metadata["layout"]
                )
        return None

    def _finished(self, table: str) -> _WriteManifest:
        if (manifest := self._newest(table)) is None:
            raise MissingTableError(f"{self.folder} has no finished table {table!r}")
        return manifest

    def _scan(self, manifest: _WriteManifest, partitions: Partitions) -> DataFrame:
        path, schema, layout = manifest
        computed_fields = (
            StructField(name, StringType())
            for name in layout
            if name not in schema.names
        )
        reader = self.spark.read.option("parquet.page.verify-checksum.enabled", "true")
        rows = reader.schema(StructType([*schema, *computed_fields])).parquet(path)
        # Partition paths cannot distinguish an empty id from null, and store ids are never null.
        partition_exprs = {name: f"coalesce({name}, '')" for name in layout}
        if partitions is not None:
            prefix_exprs = list(partition_exprs.values())[
                : max(map(len, partitions), default=0)
            ]
            in_list = ", ".join(
                sql_literal("/".join(partition)) for partition in partitions
            )
            partition_filter = (
                f"concat_ws('/', {', '.join(prefix_exprs)}) IN ({in_list})"
            )
            rows = rows.filter(partition_filter if partitions else "false")
        select_exprs = (
            f"{partition_exprs[n]} AS {n}" if n in layout else quoted(n)
            for n in schema.names
        )
        return rows.selectExpr(*select_exprs)


def _build_writer(
    rows: DataFrame, layout: Layout, derived: Mapping | None = None
) -> DataFrameWriter:
    if not layout:
        return rows.write
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    partitioned = rows.withColumns(
        {name: expr(f"string({sql})") for name, sql in layout.items()}
    )
    # Sort before adding derived columns: the writer's own sort would include them and spill sooner.
    partitioned = partitioned.hint("rebalance", *layout).sortWithinPartitions(*layout)
    writer = partitioned.withColumns(dict(derived or {})).write
    return writer.options(compression="zstd", **_NO_CHECKSUM_OPTIONS).partitionBy(
        *layout
    )


def _parse_partition_path(folder: str) -> tuple[str, ...]:
    values = (segment.partition("=")[2] for segment in folder.split("/"))
    return tuple(
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )
