"""Typed scans of raw exports: one ``<table>.parquet`` file or folder per table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallbook.model.schema import NOW, Table
from stallbook.sources import files


def read_export(
    spark: SparkSession, folder: str, table: Table, now: datetime | None = None
) -> DataFrame:
    """Read an exported table with its declared schema. Its files may have different columns.

    Columns missing from a file get their default, or null if they have none; explicit nulls are preserved. Timestamps
    default to ``now`` or, if it is omitted, to the export's modification time, so that reads are deterministic.
    """
    path = f"{folder}/{table.name}.parquet"
    schema = schema_with_defaults(
        table, now or files.modified_at(spark, path) or datetime.now()
    )
    return spark.read.schema(schema).parquet(path)


def schema_with_defaults(table: Table, now: datetime) -> StructType:
    """Return the declared schema with the default values that Spark's reader uses for missing columns.

    Spark uses the same mechanism for files written before an ``ADD COLUMN ... DEFAULT``. Each task checks the Parquet
    footer it already has open, so no files are inspected up front and predicate pushdown still works.
    """
    schema = StructType.fromDDL(table.schema)
    for struct_field, declared_field in zip(schema, table.fields):
        if declared_field.default is NOW:
            struct_field.metadata = {
                "EXISTS_DEFAULT": f"TIMESTAMP_NTZ '{now.isoformat()}'"
            }
        elif declared_field.default is not None:
            struct_field.metadata = {"EXISTS_DEFAULT": repr(declared_field.default)}
    return schema


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, built so the optimizer can prune joins and unions with it."""
    columns = ", ".join(
        f"CAST(NULL AS {column.type}) AS {column.name}"
        for column in (*table.fields, *table.generated)
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")
