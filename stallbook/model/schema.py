"""Classes and helpers for declaring table schemas and partitioning."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel for fields that default to the row's insertion time.
NOW = object()

# Ranges of 2^16 ids are assigned round-robin to a fixed number of shards, to preserve locality and keep sparse ids cheap.
SHARD_BITS = 16
SHARDS = 1024
SHARD_PARTITION_COLUMNS = ("shard",)


@dataclass(frozen=True)
class Field:
    """A column definition. ``required`` and ``max_length`` are enforced by the validators, not by the file format."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and file layout. The first field is the primary key.

    ``generated`` columns are recomputed from the fields on every write, so they are never stale. ``changing`` lists
    the mutable columns, which jobs update by writing to the narrow ``amendments`` table instead of rewriting the row.
    """

    name: str
    fields: tuple[Field, ...]
    generated: Mapping[Field, Callable[[], Column]] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    changing: tuple[str, ...] = ()

    @cached_property
    def amendments(self) -> "Table":
        """The table holding the latest values of the ``changing`` columns for rows updated since they were written."""
        return sharded_table(
            f"{self.name}_amendment", self.pick(self.key, *self.changing)
        )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return [column.name for column in (*self.fields, *self.generated)]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            f"{column.name} {column.type}" for column in (*self.fields, *self.generated)
        )

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for use in declaring a derived table."""
        return tuple(self[name] for name in names)

    def with_generated(self, df: DataFrame) -> DataFrame:
        """Project to the stored schema: the declared fields followed by the generated columns."""
        return df.select(
            *self.columns,
            *(
                compute().alias(column.name)
                for column, compute in self.generated.items()
            ),
        )

    def with_defaults(self, df: DataFrame, now: Column) -> DataFrame:
        """Add missing columns with their default values. Nulls in existing columns are preserved."""
        existing_columns = set(df.columns)
        return df.withColumns(
            {
                column.name: (
                    now
                    if column.default is NOW
                    else F.lit(column.default).cast(column.type)
                )
                for column in self.fields
                if column.name not in existing_columns
            }
        )

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Collect the distinct partition values. The result is small, as partitions are days, months or shards."""
        generated = {column.name: compute for column, compute in self.generated.items()}
        partition_columns = [
            name if name in df.columns else generated[name]()
            for name in self.partition_by
        ]
        return [
            tuple(row) for row in df.select(*partition_columns).distinct().collect()
        ]


def text(
    name: str,
    max_length: int | None = None,
    required: bool = False,
    default: str | None = None,
) -> Field:
    """Define a string field."""
    return Field(name, "string", required, max_length, default)


def fields(**types: str) -> tuple[Field, ...]:
    """Define unconstrained fields from ``name=type`` arguments."""
    return tuple(Field(name, type_name) for name, type_name in types.items())


def daily_table(name: str, columns: tuple[Field, ...], timestamp_column: str) -> Table:
    """Define a table partitioned by a ``day`` column derived from ``timestamp_column``."""
    return Table(
        name,
        columns,
        {Field("day", "date"): lambda: F.to_date(timestamp_column)},
        partition_by=("day",),
    )


def shard_for_id(id_column: str) -> Column:
    """Compute the shard number from an id column."""
    return F.expr(
        f"int(pmod(shiftright(coalesce({id_column}, 0), {SHARD_BITS}), {SHARDS}))"
    )


def sharded_table(
    name: str, columns: tuple[Field, ...], changing: tuple[str, ...] = ()
) -> Table:
    """Define a table partitioned by primary key ``shard``, so a batch only touches the shards containing its keys."""
    key = columns[0].name
    return Table(
        name,
        columns,
        {Field("shard", "int"): lambda: shard_for_id(key)},
        SHARD_PARTITION_COLUMNS,
        (key,),
        changing,
    )
