"""Helpers for running this package's code in Python workers on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import stallbook
from stallbook.llm.arrays import slice_by_bytes
from stallbook.sources import files
from stallbook.sources.scratch import new_scratch_path


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors, unless it was already loaded from an archive."""
    package_dir = Path(stallbook.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    files.create_file(spark, path, buffer.getvalue())
    files.delete_on_exit(spark, path)
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``column``, so working memory doesn't grow with batch size."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], size):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to each slice of about ``size`` bytes of ``text``. It may return any number of rows."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, slice_batches(batches, size=size)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns one value per text. Only the text column is serialized to Python."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)
