"""Feature engineering for graphs and sampling settings. Graph IDs and results are never features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Interaction, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    flatten,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    repeat,
    transform,
    try_divide,
    when,
)

from trigauge.analysis.calibration import UNKNOWN_FAMILY
from trigauge.grid import COUNT_GRID

FAMILY_SLOTS = 64

# Approximate values for a mid-sized graph. Structural features are centred on them, so missing
# values can be imputed as 0.
_TYPICAL_LOG_EDGES = 12.0
_TYPICAL_LOG_DENSITY = 2.0
_TYPICAL_LOG_HUB_SHARE = -5.0


@dataclass(frozen=True)
class GraphEncoder:
    """Encodes graph property columns, any of which may be null, as a feature vector.

    Each token of the free-text ``family`` column is hashed into two of ``family_slots`` buckets,
    so tokens that collide in one bucket can still be distinguished by the other.
    """

    family_slots: int = FAMILY_SLOTS

    def encode(self, properties: DataFrame, output_col: str) -> DataFrame:
        """Add the feature vector ``output_col``.

        It contains each structural feature, its square and a null indicator, plus the hashed family.
        """
        numeric_cols = {"_constant": lit(1.0)}
        for name, feature in _structural_features().items():
            numeric_cols[f"_{name}"] = coalesce(feature, lit(0.0))
            numeric_cols[f"_{name}_squared"] = coalesce(feature * feature, lit(0.0))
            numeric_cols[f"_{name}_missing"] = feature.isNull().cast("double")
        tokens = flatten(
            transform(_tokenize_family(), lambda w: array(w, repeat(w, 2)))
        )
        hasher = HashingTF(
            inputCol="_words", outputCol="_family", numFeatures=self.family_slots
        )
        hashed = hasher.transform(
            properties.withColumn("_words", tokens).withColumns(numeric_cols)
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_family"], outputCol=output_col
        )
        return assembler.transform(hashed).select(*properties.columns, output_col)


def cross_with_setting(
    df: DataFrame, graph_vector_col: str, output_col: str
) -> DataFrame:
    """Add interaction features as ``output_col``, giving each method its own curve over the ratio.

    Each graph feature is crossed with the one-hot encoded method, both alone and multiplied by
    the log of the ratio.
    """
    setting_terms, polynomial_terms = {}, {}
    ratio = col("ratio")
    for method in COUNT_GRID.methods:
        indicator = (col("method") == method).cast("double")
        setting_terms |= {
            f"_{method}": indicator,
            f"_{method}_log_ratio": indicator * log(ratio),
        }
        polynomial_terms |= {
            f"_{method}_ratio": indicator * ratio,
            f"_{method}_squared": indicator * ratio * ratio,
        }
    stages = (
        VectorAssembler(inputCols=list(setting_terms), outputCol="_setting"),
        Interaction(inputCols=["_setting", graph_vector_col], outputCol="_crossed"),
        VectorAssembler(
            inputCols=["_crossed", *polynomial_terms], outputCol=output_col
        ),
    )
    crossed = df.withColumns({**setting_terms, **polynomial_terms})
    for stage in stages:
        crossed = stage.transform(crossed)
    return crossed.select(*df.columns, output_col)


def _structural_features() -> dict[str, Column]:
    log_vertices = log1p("num_vertices")
    log_simple_edges = log1p("simple_edges")
    log_edges = coalesce(
        log1p("num_edges"), log_simple_edges, log_vertices + _TYPICAL_LOG_DENSITY
    )
    sink_share = try_divide("sinks", "num_vertices")
    return {
        "size": log_edges - _TYPICAL_LOG_EDGES,
        "density": log_edges - log_vertices - _TYPICAL_LOG_DENSITY,
        "multiplicity": log1p("num_edges") - log_simple_edges,
        "hub_share": log1p("max_degree") - log_edges - _TYPICAL_LOG_HUB_SHARE,
        "sink_share": when(sink_share.between(0, 1), sink_share),
    }


def _tokenize_family() -> Column:
    tokens = regexp_extract_all(lower("family"), lit(r"\p{L}+"), 0)
    return when(array_size(tokens) > 0, tokens).otherwise(lit([UNKNOWN_FAMILY]))
