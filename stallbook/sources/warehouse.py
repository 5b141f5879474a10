"""A warehouse of Parquet tables with atomic multi-table commits.

A purchase run adds orders, decrements stock and logs its decisions. If it failed between two plain
overwrites, a restart would sell the same units again. To prevent this, Spark writes every change to
new folders, and a single small manifest then lists the folders that make up each table::

    <root>/<table>/write_id=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_manifests/<version>.json

Files are immutable and never deleted: a failed run leaves only folders that no manifest references.

Listings and orders are too large to rewrite for a stock or status change. These updates go to a narrow
amendments table, which is merged on read and cleared when the base rows are next rewritten.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stallbook.model.schema import SHARD_PARTITION_COLUMNS, Table, shard_for_id
from stallbook.model.tables import FEEDS, ORDERS, STORED_TABLES
from stallbook.operators.filters import created_before, created_since
from stallbook.operators.keyed import bloom_prefilter, union_all, update_rows
from stallbook.session import enable_skew_join
from stallbook.sources import files
from stallbook.sources.exports import empty_dataframe, read_export
from stallbook.sources.scratch import run_in_parallel

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentCommitError(RuntimeError):
    """Another job committed after this one read the warehouse. Nothing was published; retry the job."""


@dataclass(frozen=True)
class Write:
    """A pending write: the rows to add to a table and the existing data they overwrite."""

    table: Table
    rows: DataFrame
    replaced_partitions: Sequence[tuple] = ()
    replaces_table: bool = False
    is_balanced: bool = False


def append(table: Table, rows: DataFrame, is_balanced: bool = False) -> Write:
    """Build a write that appends rows to the table.

    Set ``is_balanced`` to skip the shuffle when all rows belong to one partition and are spread evenly across tasks.
    """
    return Write(table, rows, is_balanced=is_balanced)


def replace(table: Table, rows: DataFrame) -> Write:
    """Build a write that overwrites the whole table."""
    return Write(table, rows, replaces_table=True)


def replace_partitions(
    table: Table, rows: DataFrame, partitions: Sequence[tuple]
) -> Write:
    """Build a write that overwrites the given partitions, clearing any that receive no rows."""
    return Write(table, rows, replaced_partitions=partitions)


def collect_shard_partitions(id_column: str, condition: str = "true") -> Column:
    """Return an aggregate that collects the distinct shard partitions of the ids in rows matching ``condition``."""
    return F.arrays_zip(
        F.collect_set(
            F.when(F.expr(condition) & F.isnotnull(id_column), shard_for_id(id_column))
        )
    )


class Warehouse:
    """A snapshot of the tables under ``root`` as of this instance's last open, refresh or commit.

    If ``exports`` is given, the warehouse starts from that folder of raw tables without copying them: exported
    rows are read in place until a job overwrites their partition or table.
    """

    def __init__(self, spark: SparkSession, root: str, exports: str | None = None):
        enable_skew_join(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        exports = exports and files.qualify_path(spark, exports)
        self._manifest = {
            "version": 0,
            "exports": exports,
            "exported_ids": {},
            "tables": {},
            "marks": {},
        }
        self._export_scans: dict[Table, DataFrame] = {}
        self.refresh()

    @property
    def version(self) -> int:
        """The manifest version, equal to the number of commits so far."""
        return self._manifest["version"]

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        version = self.version
        if not version:
            names = files.children(self.spark, f"{self.root}/_manifests")
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while files.exists(self.spark, self._manifest_file(version + 1)):
            version += 1
        if version > self.version:
            self._manifest = json.loads(
                files.read_text(self.spark, self._manifest_file(version))
            )

    def holds(self, table: Table) -> bool:
        """Return whether any job has written the table."""
        return table.name in self._manifest["tables"]

    def mark(self, name: str, default=None):
        """Return a progress marker that a job committed atomically with its tables."""
        return self._manifest["marks"].get(name, default)

    def highest_id(self, table: Table) -> int:
        """Return the highest id a stored table has ever contained, including deleted rows.

        Each write records its maximum id and an export is scanned only once, so the cost doesn't grow with the table.
        """
        exports = self._manifest["exports"]
        exported_ids = self._manifest["exported_ids"]
        if exports and table.name not in exported_ids:
            exported_ids[table.name] = (
                self._export(table).agg(F.max(table.key)).first()[0]
            )
        return max(exported_ids.get(table.name) or 0, self._entry(table)["highest_id"])

    def folders(
        self, table: Table, partitions: Sequence[tuple] | None = None
    ) -> list[str]:
        """Return the table's committed data folders, optionally limited to the given partitions."""
        partition_names = (
            None if partitions is None else _partition_names(table, partitions)
        )
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in self._entry(table)["folders"]
            if partition_names is None or _partition_of(folder) in partition_names
        ]

    def read(
        self, table: Table, partitions: Sequence[tuple] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions, with generated columns. The result is empty if nothing is stored."""
        shards = partitions if table.partition_by == SHARD_PARTITION_COLUMNS else None
        return self._amended(table, self._as_written(table, partitions), shards)

    def lookup(self, table: Table, batch: DataFrame) -> DataFrame:
        """Prefilter the table to the batch's ids ahead of a join. The result may include Bloom filter false positives.

        Only the shards and id range covered by the batch are read, and the table is not shuffled.
        """
        min_id, max_id, shards = batch.agg(
            F.min(table.key), F.max(table.key), collect_shard_partitions(table.key)
        ).first()
        rows = self._as_written(
            table, shards if table.partition_by == SHARD_PARTITION_COLUMNS else None
        )
        return self._amended(
            table,
            bloom_prefilter(
                rows.filter(F.col(table.key).between(min_id, max_id)), batch, table.key
            ),
            shards,
        )

    def references(
        self, table: Table, columns: Sequence[str], ids: DataFrame
    ) -> DataFrame:
        """Find current references to ``ids`` (a single column) in ``columns``, possibly with false positives.

        Each result row has the table's key and one of the columns, with the others null. Base rows and amendments are
        Bloom-filtered before they are merged, so the table isn't shuffled no matter how many rows are amended.
        """

        def find_references(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
            return bloom_prefilter(
                rows.unpivot(table.key, list(column_names), "place", "row_id"),
                ids.toDF("row_id"),
                "row_id",
            )

        matches = find_references(self._as_written(table, None), columns)
        source_column = F.col("place")
        mutable_columns = [name for name in columns if name in table.changing]
        if mutable_columns and self.folders(table.amendments):
            amendments = self.read(table.amendments)
            is_outdated = (
                F.col(table.key) == F.col("amended_id")
            ) & source_column.isin(mutable_columns)
            current = matches.join(
                amendments.select(F.col(table.key).alias("amended_id")),
                is_outdated,
                "left_anti",
            )
            matches = union_all([current, find_references(amendments, mutable_columns)])
        return matches.select(
            table.key,
            *(
                F.when(source_column == name, F.col("row_id")).alias(name)
                for name in columns
            ),
        )

    def added_since(self, table: Table, version: int | None) -> DataFrame | None:
        """Return the rows appended since ``version``, without amendments, or None if existing data was overwritten."""
        if version is None:
            return None
        old_tables = (
            json.loads(files.read_text(self.spark, self._manifest_file(version)))[
                "tables"
            ]
            if version
            else {}
        )
        old_entry = old_tables.get(table.name, self._unwritten(table))
        current_entry = self._entry(table)
        same_export = all(
            old_entry[name] == current_entry[name]
            for name in ("reads_export", "replaced_in_export")
        )
        if not (
            same_export and set(old_entry["folders"]) <= set(current_entry["folders"])
        ):
            return None
        added_folders = sorted(
            set(current_entry["folders"]) - set(old_entry["folders"])
        )
        return self._scan(
            table, [f"{self.root}/{table.name}/{folder}" for folder in added_folders]
        )

    def amend(
        self, table: Table, rows: DataFrame, shards: Sequence[tuple]
    ) -> list[Write]:
        """Build writes that upsert the rows' ``changing`` columns as amendments. Their ids must be in ``shards``."""
        if not shards:
            return []
        updates = rows.select(table.amendments.columns)
        unchanged = self.read(table.amendments, shards).join(
            updates, table.key, "left_anti"
        )
        return [
            replace_partitions(
                table.amendments, union_all([unchanged, updates]), shards
            )
        ]

    def commit(self, *writes: Write, marks: Mapping[str, object] | None = None) -> None:
        """Run the writes, at most one per table, then publish them atomically with the progress markers."""
        entries = dict(
            zip(
                (write.table.name for write in writes),
                run_in_parallel(self.spark, self._write, writes),
            )
        )
        for write in writes:
            if write.table.changing and self.holds(
                amendments := write.table.amendments
            ):
                entries.setdefault(
                    amendments.name, self._without_replaced(amendments, write)
                )
        manifest = {
            **self._manifest,
            "tables": self._manifest["tables"] | entries,
            "marks": self._manifest["marks"] | dict(marks or {}),
        }
        if self.version and manifest == self._manifest:
            return
        manifest["version"] += 1
        content = json.dumps(manifest, indent=1).encode()
        try:
            files.create_file(
                self.spark, self._manifest_file(manifest["version"]), content
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has changed since version {self.version}"
            ) from error
        self._manifest = manifest

    def _manifest_file(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _as_written(
        self, table: Table, partitions: Sequence[tuple] | None
    ) -> DataFrame:
        folders = self.folders(table, partitions)
        if not self._entry(table)["reads_export"]:
            return self._scan(table, folders)
        exported = self._exported(table, partitions)
        return exported.union(self._scan(table, folders)) if folders else exported

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, table)
        reader = self.spark.read.schema(table.stored_schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*folders).select(table.stored_columns)

    def _amended(
        self, table: Table, rows: DataFrame, shards: Sequence[tuple] | None
    ) -> DataFrame:
        if not (table.changing and self.folders(table.amendments, shards)):
            return rows
        assignments = {name: F.col(f"change.{name}") for name in table.changing}
        generated = {
            field.name: compute() for field, compute in table.generated.items()
        }
        amended = update_rows(
            rows, self.read(table.amendments, shards), table.key, assignments
        )
        return amended.withColumns(
            {
                name: value
                for name, value in generated.items()
                if name not in table.partition_by
            }
        )

    def _entry(self, table: Table) -> dict:
        return self._manifest["tables"].get(table.name) or self._unwritten(table)

    def _unwritten(self, table: Table) -> dict:
        reads_export = self._manifest["exports"] is not None and table in (
            *STORED_TABLES,
            *FEEDS,
        )
        return {
            "folders": [],
            "highest_id": 0,
            "reads_export": reads_export,
            "replaced_in_export": [],
        }

    def _exported(self, table: Table, partitions: Sequence[tuple] | None) -> DataFrame:
        """Return the exported rows that have not been overwritten, optionally limited to the given partitions."""
        rows = table.with_generated(self._export(table))
        if replaced := self._entry(table)["replaced_in_export"]:
            rows = rows.filter(~_partition_filter(table, replaced))
        if partitions is None:
            return rows
        rows = _filter_month_range(rows, partitions) if table is ORDERS else rows
        return rows.filter(
            _partition_filter(table, _partition_names(table, partitions))
        )

    def _export(self, table: Table) -> DataFrame:
        if table not in self._export_scans:
            self._export_scans[table] = read_export(
                self.spark, self._manifest["exports"], table
            )
        return self._export_scans[table]

    def _write(self, write: Write) -> dict:
        """Write the rows to a new folder and return the table's updated manifest entry."""
        table = write.table
        entry = self._without_replaced(write.table, write)
        observation = Observation()
        rows = table.with_generated(write.rows)
        if table.partition_by:
            # Unlike a repartition, a rebalance splits a skewed month or day partition across many tasks.
            rows = (
                rows
                if write.is_balanced
                else rows.hint("rebalance", *table.partition_by)
            )
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        highest_id_metric = F.max(
            table.key if table in STORED_TABLES else F.lit(0)
        ).alias("highest")
        new_folders = self._write_folder(
            table,
            rows.observe(observation, F.count("*").alias("rows"), highest_id_metric),
        )
        if not (new_folders and observation.get["rows"]):
            return entry
        highest_id = max(entry["highest_id"], observation.get["highest"] or 0)
        return entry | {
            "folders": entry["folders"] + new_folders,
            "highest_id": highest_id,
        }

    def _without_replaced(self, table: Table, write: Write) -> dict:
        """Return the manifest entry of the target table or its amendments, excluding the data being overwritten."""
        entry = dict(self._entry(table))
        if write.replaces_table:
            return entry | {
                "folders": [],
                "reads_export": False,
                "replaced_in_export": [],
            }
        replaced = _partition_names(write.table, write.replaced_partitions)
        if entry["reads_export"]:
            entry["replaced_in_export"] = sorted(
                replaced.union(entry["replaced_in_export"])
            )
        return entry | {
            "folders": [
                folder
                for folder in entry["folders"]
                if _partition_of(folder) not in replaced
            ]
        }

    def _write_folder(self, table: Table, rows: DataFrame) -> list[str]:
        table_path, folders = f"{self.root}/{table.name}", [f"write_id={uuid.uuid4()}"]
        rows.write.partitionBy(*table.partition_by).parquet(
            f"{table_path}/{folders[0]}"
        )
        for column in table.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in files.children(self.spark, f"{table_path}/{folder}")
                if name.startswith(f"{column}=")
            ]
        return folders


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether any job has committed to the folder."""
    return bool(files.children(spark, f"{folder}/_manifests"))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables from ``folder``, which is either a warehouse or a folder of raw exports."""
    enable_skew_join(spark)
    if is_warehouse(spark, folder):
        warehouse = Warehouse(spark, folder)
        return [warehouse.read(table) for table in tables]
    return run_in_parallel(
        spark, lambda table: read_export(spark, folder, table), tables
    )


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _partition_names(table: Table, partitions: Sequence[tuple]) -> set[str]:
    return {
        "/".join(
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(table.partition_by, partition, strict=True)
        )
        for partition in partitions
    }


def _partition_filter(table: Table, partition_names: Iterable[str]) -> Column:
    """Build a partition filter for an exported table, which has a single, non-null partition column."""
    (column,) = table.partition_by
    return F.col(column).isin(
        [name.partition("=")[2] for name in sorted(partition_names)]
    )


def _filter_month_range(orders: DataFrame, months: Sequence[tuple]) -> DataFrame:
    """Filter by creation time, since Parquet statistics allow data skipping on it but not on the derived month."""
    if not months or ("unknown",) in months:
        return orders
    first_month, last_month = (
        datetime.strptime(month, "%Y-%m") for (month,) in (min(months), max(months))
    )
    return created_before(
        created_since(orders, first_month), last_month + timedelta(days=31)
    )
