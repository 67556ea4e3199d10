"""Explicit schemas for all inputs and warehouse tables. Schemas are never inferred."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
MEASURE = DecimalType(10, 2)
MEASURE_TOTAL = DecimalType(20, 2)
ZSCORE = DecimalType(12, 4)
FOREST_SCORE = DecimalType(12, 6)

# Columns required in every export.
RAW_FIELDS = (
    "engine_id",
    "assembly_line",
    "operator_id",
    "torque_value",
    "temperature_celsius",
    "cycle_time_seconds",
    "defect_flag",
    "downtime_minutes",
    "timestamp",
)
# Per-unit numeric measures. READINGS adds the defect flag and follows the table's column order.
MEASURES = (
    "torque_value",
    "temperature_celsius",
    "cycle_time_seconds",
    "downtime_minutes",
)
READINGS = (
    "torque_value",
    "temperature_celsius",
    "cycle_time_seconds",
    "defect_flag",
    "downtime_minutes",
)


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    return StructType([*schema, *struct_of(**columns)])


def _reading_types(measure_type: DataType) -> dict[str, DataType]:
    return {name: measure_type if name in MEASURES else BOOLEAN for name in READINGS}


def _fact_schema(measure_type: DataType) -> StructType:
    return struct_of(
        production_id=BIGINT,
        engine_id=STRING,
        machine_id=BIGINT,
        operator_id=BIGINT,
        date_id=BIGINT,
        **_reading_types(measure_type),
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `dated` tables are partitioned by month, with files sorted by `date_id`, then `order`."""

    name: str
    schema: StructType
    key: str | None = None
    dated: bool = False
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Warehouse tables.
DIM_DATE = TableSpec(
    "dim_date",
    struct_of(
        date_id=BIGINT,
        full_date=DATE,
        day=SMALLINT,
        month=SMALLINT,
        year=SMALLINT,
        week_number=SMALLINT,
    ),
    key="date_id",
)
DIM_MACHINE = TableSpec(
    "dim_machine",
    struct_of(machine_id=BIGINT, assembly_line=SMALLINT, machine_description=STRING),
    key="machine_id",
)
DIM_OPERATOR = TableSpec(
    "dim_operator",
    struct_of(operator_id=BIGINT, shift=STRING, experience_level=STRING),
    key="operator_id",
)
FACT_PRODUCTION = TableSpec(
    "fact_production", _fact_schema(MEASURE), key="production_id", dated=True
)
PRODUCTION_ANOMALIES = TableSpec(
    "production_anomalies",
    struct_of(
        anomaly_id=BIGINT,
        production_id=BIGINT,
        engine_id=STRING,
        machine_id=BIGINT,
        assembly_line=SMALLINT,
        operator_id=BIGINT,
        date_id=BIGINT,
        full_date=DATE,
        **_reading_types(MEASURE),
        torque_zscore=ZSCORE,
        iforest_score=FOREST_SCORE,
        zscore_anomaly=BOOLEAN,
        iforest_anomaly=BOOLEAN,
        anomaly_type=STRING,
        detected_at=TIMESTAMP,
    ),
    key="anomaly_id",
    dated=True,
)
DIMENSIONS = (DIM_DATE, DIM_MACHINE, DIM_OPERATOR)
STAR_TABLES = (*DIMENSIONS, FACT_PRODUCTION)
ANALYSED_TABLES = (FACT_PRODUCTION, DIM_DATE, DIM_MACHINE)

# Schemas for the inputs and the outbound extract.
RAW_PRODUCTION = struct_of(
    source_row=BIGINT, file_id=BIGINT, **dict.fromkeys(RAW_FIELDS, STRING)
)
CSV_FILES = struct_of(upload_id=BIGINT, file_name=STRING, content=STRING)
UNIT_RECORD = struct_of(
    engine_id=STRING,
    assembly_line=INT,
    operator_id=BIGINT,
    **_reading_types(DOUBLE),
    timestamp=TIMESTAMP,
)
UNIT_FEED = StructType([StructField("arrival_seq", BIGINT), *UNIT_RECORD])
STAGED_FACTS = _fact_schema(DOUBLE)
OPERATOR_CHANGES = StructType([StructField("change_seq", BIGINT), *DIM_OPERATOR.schema])
STAR_EXPORT = struct_of(
    position=BIGINT,
    production_id=BIGINT,
    engine_id=STRING,
    machine_id=BIGINT,
    assembly_line=SMALLINT,
    machine_description=STRING,
    operator_id=BIGINT,
    date_id=BIGINT,
    full_date=DATE,
    **_reading_types(MEASURE),
)
