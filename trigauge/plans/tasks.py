"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from trigauge.plans.scratch import get_checkpoint_folder
from trigauge.sources.filesystem import TemporaryFolder

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parents[1]
_applications_with_package: set[str] = set()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``transform`` per partition. It must yield column lists matching ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless Spark already ships it as an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    archive_path = folder / f"{_PACKAGE.name}-{uuid4().hex}.zip"
    archive_path.create(buffer.getvalue())
    sc.addPyFile(str(archive_path))
    _applications_with_package.add(sc.applicationId)
