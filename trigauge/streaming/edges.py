"""Streaming jobs over a feed of edge events: ``feed_no, graph_id, src, dst, seen_at``.

Events are deduplicated by ``feed_no``. Events with a null endpoint are not counted as edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from trigauge.functions.draws import uniform
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, graph_from_edges
from trigauge.grid import DEFAULT_RATIO, DEFAULT_SEED, validate_ratio
from trigauge.sources.filesystem import Location
from trigauge.streaming.base import INITIAL_LOAD_BATCH_ID, RunningTotals, StreamJob

# Bucket feed_no into ranges of 2 ** 22 so that a high-volume graph is written by several tasks.
_RUN_BITS = 22


class EdgeStore(RunningTotals):
    """Distinct edges from the corpus and the feed, with ``copies, is_new, last_seen_at``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "graph_id long, src long, dst long, set_aside long, "
            "loaded long, reported long, last_seen_at timestamp"
        )
        super().__init__(spark, path, schema, [*EDGE_KEY, "set_aside"])

    def initialize(self, corpus: Graph) -> None:
        """Load the initial edges from ``corpus`` if not already loaded."""
        initial_df = corpus.distinct_edges().withColumnRenamed("copies", "loaded")
        self._load_once(lambda: self.totals.append(initial_df, INITIAL_LOAD_BATCH_ID))

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        # Key events with a null endpoint by feed_no so that each is quarantined as its own row.
        quarantine_key = when(~_has_both_endpoints(), col("feed_no")).alias("set_aside")
        by_edge = _deduplicate_events(stream_df).groupBy(*EDGE_KEY, quarantine_key)
        return by_edge.agg(
            count("*").alias("reported"), F.max("seen_at").alias("last_seen_at")
        )

    def read(self) -> DataFrame:
        copies = zeroifnull("loaded") + zeroifnull("reported")
        is_new = col("loaded").isNull()
        edges_df = self.totals.read().filter(_has_both_endpoints())
        return edges_df.select(
            *EDGE_KEY, copies.alias("copies"), is_new.alias("is_new"), "last_seen_at"
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated events that have a null endpoint."""
        invalid_df = self.totals.read().filter(col("set_aside").isNotNull())
        return invalid_df.select("set_aside", *EDGE_KEY, "last_seen_at").toDF(
            "feed_no", *EDGE_KEY, "seen_at"
        )


class VertexDegrees(RunningTotals):
    """Running ``base_degree, added_degree, degree`` for every vertex that appears in the feed."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "graph_id long, id long, base_degree long, added_degree long"
        super().__init__(spark, path, schema, VERTEX_KEY)

    def initialize(self, corpus: Graph) -> None:
        """Load the base degrees from ``corpus`` if not already loaded."""

        def load_base_degrees() -> None:
            degrees_df = corpus.by_vertex(
                _explode_endpoints(corpus), lambda df: _sum_degrees(df, "base_degree")
            )
            self.totals.append(degrees_df, INITIAL_LOAD_BATCH_ID)

        self._load_once(load_base_degrees)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return _sum_degrees(
            _explode_endpoints(graph_from_edges(_deduplicate_events(stream_df))),
            "added_degree",
        )

    def read(self) -> DataFrame:
        updated_df = self.totals.read().dropna(subset="added_degree").fillna(0)
        return updated_df.withColumn("degree", col("base_degree") + col("added_degree"))


class EdgeSample(StreamJob):
    """A sample of the feed, partitioned by graph. Only sampled events are stored.

    Sampling is deterministic per ``feed_no``, so redelivery cannot change whether an event is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ratio: float = DEFAULT_RATIO,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, path)
        validate_ratio(ratio)
        self._is_drawn = uniform(seed, "report", "feed_no") < ratio
        self._folder = Location(spark, f"{path}/sample")
        self._folder.create_folder()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sampled_df = _deduplicate_events(
            stream_df.filter(_has_both_endpoints() & self._is_drawn).select(
                "feed_no", *EDGE_KEY
            )
        )
        repartitioned_df = sampled_df.repartition(
            "graph_id", shiftright("feed_no", _RUN_BITS)
        )
        sink = repartitioned_df.writeStream.format("parquet").option(
            "path", str(self._folder)
        )
        return sink.partitionBy("graph_id")

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(
            "feed_no long, src long, dst long, graph_id long"
        )
        return reader.parquet(str(self._folder)).select("feed_no", *EDGE_KEY)


def _deduplicate_events(stream_df: DataFrame) -> DataFrame:
    return stream_df.dropDuplicates(["feed_no"])


def _explode_endpoints(graph: Graph) -> DataFrame:
    return graph.edges.select(
        "graph_id", explode(array("src", "dst")).alias("id"), "copies"
    )


def _sum_degrees(endpoints_df: DataFrame, output_col: str) -> DataFrame:
    return endpoints_df.groupBy(*VERTEX_KEY).agg(F.sum("copies").alias(output_col))


def _has_both_endpoints() -> Column:
    return col("src").isNotNull() & col("dst").isNotNull()
