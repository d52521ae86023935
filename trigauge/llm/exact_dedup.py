"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Records are written to spill files and partitioned by a hash of their content. Each bucket that
fits in memory is aggregated in an open-addressing hash table, which merges records only if their
full contents are equal. Oversized buckets are recursively spilled and repartitioned with a
different hash function until they all fit.

Each spill is also pre-aggregated map-side in such a table. Copies of a hot text thus leave each
task as one record, and their ids are never collected in a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from trigauge.llm.documents import doc_id, deduplicate_keyed_rows, text_or_empty
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.skew import lookup, get_shuffle_partitions
from trigauge.plans.tasks import Batches, map_batches

TABLE_BYTES = 8 << 20

# Hash table overhead per record, excluding its content.
_RECORD_BYTES = 100
# Use many buckets per partition to balance the load across partitions.
_BUCKETS_PER_PARTITION = 128
# Don't split buckets with this few records, since a single text may exceed any table size limit.
_MIN_RECORDS_TO_SPLIT = 8


def exact_duplicate_groups(
    docs: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every input row.

    Rows with identical text form a group, and the row with the largest id is kept. The digest
    identifies the group's text but is not used for comparison. Fully duplicated rows are counted
    and reported like any others. A row with a null id is kept only if all ids in its group are
    null. ``table_bytes`` is the approximate amount of content a task holds in memory at a time.
    """
    records = docs.select(
        text_or_empty().cast("binary").alias("content"),
        doc_id().alias("member"),
        doc_id().alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
    )
    with scratch_scope(docs.sparkSession) as keep:
        groups = _group(records, table_bytes, depth=0).withColumnRenamed(
            "member", "doc_id"
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return keep(
            groups.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return one unchanged row per distinct text, as chosen by :func:`exact_duplicate_groups`."""
    groups = exact_duplicate_groups(docs, table_bytes)
    retained_keys = groups.filter("kept").select(
        struct("doc_id", "text_sha256").alias("doc")
    )
    join_key = struct(doc_id(), sha2(text_or_empty(), 256).alias("text_sha256"))
    keyed_rows = docs.select(join_key.alias("doc"), struct("*").alias("row"))
    return deduplicate_keyed_rows(keyed_rows.join(retained_keys, "doc", "left_semi"))


@dataclass(slots=True)
class DuplicateGroup:
    """A group of records with identical content."""

    code: int
    content: bytes
    members: list[int | None] = field(default_factory=list)
    keep_id: int | None = None
    size: int = 0


class ContentHashTable:
    """An open-addressing hash table of groups, with linear probing and a max load factor of 0.5."""

    def __init__(self) -> None:
        self.groups: list[DuplicateGroup] = []
        self.bytes = 0
        self._slots: list[DuplicateGroup | None] = [None] * 16

    def add(
        self,
        code: int,
        content: bytes,
        member: int | None,
        keep_id: int | None,
        size: int,
    ) -> None:
        """Add a record to the group for ``content``, whose hash is ``code``."""
        slot = self._probe(code, content)
        group = self._slots[slot]
        if group is None:
            group = self._slots[slot] = DuplicateGroup(code, content)
            self.groups.append(group)
            self.bytes += len(content)
            if 2 * len(self.groups) > len(self._slots):
                self._grow()
        if group.keep_id is None or (keep_id is not None and keep_id > group.keep_id):
            group.keep_id = keep_id
        group.members.append(member)
        group.size += size
        self.bytes += _RECORD_BYTES

    def _probe(self, code: int, content: bytes) -> int:
        """Return the slot that holds ``content``, or the empty slot to insert it into."""
        slot = code % len(self._slots)
        while (group := self._slots[slot]) and (
            group.code != code or group.content != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for group in self.groups:
            self._slots[self._probe(group.code, group.content)] = group


def _group(records: DataFrame, table_bytes: int, depth: int) -> DataFrame:
    """Return each record's ``member`` with its group's ``keep_id, group_size, text_sha256``.

    ``member`` is a document id at depth 0, and a row id of the parent spill in recursive calls.
    """
    spill = materialize(
        _merge_duplicates(
            records.withColumn("bucket", lit(0)), table_bytes
        ).withColumns(
            {
                "member": monotonically_increasing_id(),
                "code": xxhash64(lit(depth), "content"),
                "bytes": length("content").cast("long") + _RECORD_BYTES,
            }
        )
    )
    total_bytes = spill.agg(F.sum("bytes")).first()[0] or 0
    min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(records.sparkSession)
    spill = spill.withColumn(
        "bucket", pmod("code", max(min_buckets, 4 * total_bytes // table_bytes))
    )
    oversized_buckets = materialize(_find_oversized_buckets(spill, table_bytes))

    bucketed_records = spill.select("bucket", *records.columns)
    small_bucket_records = lookup(
        bucketed_records, oversized_buckets, ["bucket"], "left_anti"
    )
    groups = _merge_duplicates(
        small_bucket_records.repartition("bucket").sortWithinPartitions("bucket"),
        math.inf,
    )
    result_columns = ["keep_id", "group_size", "text_sha256"]
    resolved = groups.withColumn("text_sha256", sha2("content", 256)).select(
        explode("members").alias("member"), *result_columns
    )
    if not oversized_buckets.isEmpty():
        salt = pmod(xxhash64("member"), "parts")
        overflow_records = lookup(
            bucketed_records, oversized_buckets, ["bucket"]
        ).repartition("bucket", salt)
        overflow_results = _group(
            overflow_records.select(records.columns), table_bytes, depth + 1
        )
        resolved = resolved.unionByName(overflow_results)
    joined = spill.select("member", "members").join(resolved, "member")
    return joined.select(explode("members").alias("member"), *result_columns)


def _find_oversized_buckets(spill: DataFrame, table_bytes: int) -> DataFrame:
    """Return each ``bucket`` too large for a hash table, with its split count in ``parts``."""
    sizes = spill.groupBy("bucket").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("rows")
    )
    num_parts = least(col("bytes") / table_bytes, col("rows") / _MIN_RECORDS_TO_SPLIT)
    return sizes.filter(num_parts > 1).select("bucket", floor(num_parts).alias("parts"))


def _merge_duplicates(records: DataFrame, table_bytes: float) -> DataFrame:
    """Merge duplicate records, flushing the hash table after each bucket and when it is full."""
    projected = records.select("bucket", "content", "member", "keep_id", "group_size")
    schema = "content binary, members array<long>, keep_id long, group_size long"
    return map_batches(
        projected, partial(_merge_batches, table_bytes=table_bytes), schema
    )


def _merge_batches(batches: Batches, table_bytes: float) -> Iterator[list]:
    for table in _build_hash_tables(batches, table_bytes):
        rows = (
            (group.content, group.members, group.keep_id, group.size)
            for group in table.groups
        )
        yield list(zip(*rows, strict=True))


def _build_hash_tables(
    batches: Batches, table_bytes: float
) -> Iterator[ContentHashTable]:
    table = ContentHashTable()
    num_records = 0
    current_bucket = None
    for batch in batches:
        for bucket, content, *record in _records(batch):
            is_full = table.bytes > table_bytes and num_records >= _MIN_RECORDS_TO_SPLIT
            if num_records and (bucket != current_bucket or is_full):
                yield table
                table, num_records = ContentHashTable(), 0
            table.add(xxh3_64_intdigest(content), content, *record)
            num_records = num_records + 1
            current_bucket = bucket
    if num_records:
        yield table


def _records(batch: pa.RecordBatch) -> Iterator[tuple]:
    buckets, contents, *other_columns = batch.columns
    other_values = (column.to_pylist() for column in other_columns)
    return zip(
        buckets.to_pylist(),
        (text.as_py() for text in contents),
        *other_values,
        strict=True,
    )
