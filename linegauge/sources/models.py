"""Persist fitted models as tables with one row per tree node, each including the fit statistics.

Storing nodes and statistics in one table prevents readers from combining the trees of one fit
with the scaling statistics of another.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import ArrayType

from linegauge.operators.anomalies import Detector
from linegauge.operators.forest import NODE_SCHEMA, Forest
from linegauge.operators.moments import Scaling
from linegauge.runtime import run_concurrently
from linegauge.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TableSpec,
    extend_schema,
    struct_of,
)
from linegauge.sources.table import Table

_FIT_SCHEMA = struct_of(
    rows=BIGINT,
    features=ArrayType(STRING),
    means=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
    cutoff=DOUBLE,
    threshold=DOUBLE,
)
_MODEL_SCHEMA = extend_schema(NODE_SCHEMA, fit=_FIT_SCHEMA)


def model_table_spec(name: str) -> TableSpec:
    return TableSpec(name, _MODEL_SCHEMA)


ISOLATION_FOREST = model_table_spec("isolation_forest")
DETECTOR = model_table_spec("detector")


def _model_to_df(
    table: Table, forest: Forest, cutoff: float | None, threshold: float | None
) -> DataFrame:
    scaling = forest.scaling
    statistics = list(scaling.means.values()), list(scaling.deviations.values())
    fit_col = struct(
        *map(lit, (scaling.rows, scaling.features, *statistics, cutoff, threshold))
    )
    # `ForestSettings` bounds the number of nodes.
    return (
        table.spark.createDataFrame(forest.nodes, NODE_SCHEMA)
        .coalesce(1)
        .withColumn("fit", fit_col)
    )


def save_forest(table: Table, forest: Forest) -> None:
    table.replace(_model_to_df(table, forest, None, None))


def save_detector(table: Table, detector: Detector) -> None:
    table.replace(
        _model_to_df(table, detector.forest, detector.cutoff, detector.threshold)
    )


def _load(table: Table) -> tuple[Forest, Row]:
    model_df = table.read()
    (fit,), nodes = run_concurrently(
        table.spark, model_df.select("fit").first, model_df.drop("fit").toArrow
    )
    scaling = Scaling(
        fit.rows,
        dict(zip(fit.features, fit.means)),
        dict(zip(fit.features, fit.deviations)),
    )
    return Forest(scaling, nodes), fit


def load_forest(table: Table) -> Forest | None:
    """Load the saved forest, or return None if the table does not exist."""
    return _load(table)[0] if table.exists else None


def load_detector(table: Table) -> Detector | None:
    """Load the saved detector, or return None if the table does not exist."""
    if not table.exists:
        return None
    forest, fit = _load(table)
    return Detector(forest, fit.cutoff, fit.threshold)
