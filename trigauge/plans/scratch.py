"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is reused across plan branches or loop iterations is written as Parquet under
``spark.checkpoint.dir``. It then survives executor loss, its lineage is truncated, and Spark knows
its actual size when choosing a join strategy.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trigauge.sources.filesystem import TemporaryFolder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_scope_caches: ContextVar[list[DataFrame] | None] = ContextVar(
    "scope_caches", default=None
)
_application_folders: dict[tuple[str, str], str] = {}


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the result.

    Columns in ``partition_by`` support partition pruning and move to the end of the schema.
    """
    return _materialize_to_parquet(
        rows, _get_current_folder(rows.sparkSession), partition_by
    )


def cache_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly cache ``rows`` until the current scope or the application ends.

    Unlike :func:`materialize`, this preserves partitioning and sort order, avoiding later shuffles.
    Data is cached on executor disks, and lost partitions are recomputed from their lineage.
    """
    # Make the plan unique: equal plans share a cache, which could be stale or unpersisted elsewhere.
    cached_df = rows.where(lit(uuid4().hex).isNotNull()).persist(StorageLevel.DISK_ONLY)
    if (caches := _scope_caches.get()) is not None:
        caches.append(cached_df)
    # Spark uses a cached table's partitioning only after the cache is materialized.
    cached_df.count()
    return cached_df


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a short list of rows, so that Spark knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, removed when its scope or the application ends."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the intermediate tables and caches created inside the block on exit.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    Long-running applications should wrap each unit of work in a scope.
    """
    materialize_result = partial(
        _materialize_to_parquet, folder=_get_current_folder(spark)
    )
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    caches: list[DataFrame] = []
    folder_token = _scope_folder.set(str(folder))
    caches_token = _scope_caches.set(caches)
    try:
        yield materialize_result
    finally:
        _scope_folder.reset(folder_token)
        _scope_caches.reset(caches_token)
        for cached_df in reversed(caches):
            cached_df.unpersist()
        folder.remove()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="trigauge-checkpoints-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def _materialize_to_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{folder}/table-{uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = str(TemporaryFolder(spark, parent))
    return _application_folders[key]
