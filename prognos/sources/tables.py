"""Source tables with declared schemas.

Sources are read with an explicit ``StructType`` (no inference), and NaN in any
double column is turned into NULL on read so the rest of the library has a
single notion of a missing value.  Parquet is the default format; CSV is read
with a header and the same declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from prognos.functions.numeric import nan_to_null_sql
from prognos.sources.versions import source_location, table_path
from prognos.spec import SENSORS

READOUTS_SCHEMA = T.StructType(
    [T.StructField("vehicle_id", T.LongType()), T.StructField("time_step", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in SENSORS]
)
LABELS_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("length_of_study_time_step", T.DoubleType()),
    T.StructField("in_study_repair", T.IntegerType()),
])
SPECS_SCHEMA = T.StructType(
    [T.StructField("vehicle_id", T.LongType())]
    + [T.StructField(f"spec_{i}", T.StringType()) for i in range(8)]
)
RISK_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("time_step", T.DoubleType()),
    T.StructField("risk", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])
ATTRIBUTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("time_step", T.DoubleType()),
    T.StructField("risk", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("phi", T.ArrayType(T.DoubleType())),
])
SEARCH_TRIALS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("iter", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("min_child_weight", T.IntegerType()),
    T.StructField("best_iter", T.IntegerType()),
    T.StructField("val_pr_auc", T.DoubleType()),
])
FEATURE_CATALOG_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
])
REPAIRS_SCHEMA = T.StructType([
    T.StructField("repair_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("time_step", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "operational_readouts": READOUTS_SCHEMA,
    "time_to_event": LABELS_SCHEMA,
    "specifications": SPECS_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
    "attributions": ATTRIBUTIONS_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
    "feature_catalog": FEATURE_CATALOG_SCHEMA,
    "component_repairs": REPAIRS_SCHEMA,
}


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turns NaN into NULL in every double column; other columns pass through."""
    return df.selectExpr(*[
        f"{nan_to_null_sql(f.name)} AS `{f.name}`" if isinstance(f.dataType, T.DoubleType) else f"`{f.name}`"
        for f in df.schema.fields
    ])


def _csv_reader(spark: SparkSession, schema: T.StructType | None, mode: str = "FAILFAST") -> DataFrameReader:
    """Reader of CSV with a header line and doubled quotes; by default, a field that doesn't fit its type fails the read.

    Only an unquoted empty field is NULL; ``""`` is an empty text.  Texts may hold
    line breaks, so files with text columns are read whole by one task each; all others are split.
    """
    # Naming a NULL marker that no text holds keeps quoted empty texts apart from empty fields.
    reader = spark.read.option("header", True).option("escape", '"').option("nullValue", "\0").option("mode", mode)
    if schema is None:
        return reader.option("inferSchema", True)
    if any(isinstance(f.dataType, T.StringType) for f in schema.fields):
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    return reader.schema(schema)


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one source table, delivered or ingested, with its declared schema, NaN stored as NULL.

    Columns are cast to the declared types after the scan, so a source whose
    physical type differs (an int counter, say) is still accepted; Catalyst
    prunes unused columns and pushes filters through the projection.
    """
    schema = SCHEMAS[name]
    if fmt == "csv":
        raw = _csv_reader(spark, schema).csv(f"{source_dir.rstrip('/')}/{name}.csv")
    else:
        raw = spark.read.parquet(source_location(spark, source_dir, name))
    physical = {f.name: f.dataType for f in raw.schema.fields}
    exprs = []
    for f in schema.fields:
        sql_type = f.dataType.simpleString()
        same = physical.get(f.name) == f.dataType
        if isinstance(f.dataType, T.DoubleType):
            exprs.append(f"{nan_to_null_sql(f.name, None if same else 'DOUBLE')} AS `{f.name}`")
        elif same:
            exprs.append(f"`{f.name}`")
        else:
            exprs.append(f"CAST(`{f.name}` AS {sql_type}) AS `{f.name}`")
    return raw.selectExpr(*exprs)


def csv_records(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered source with its declared schema, plus each damaged record's own text in ``damaged`` (NULL for sound ones).

    Damage is a field that doesn't fit its type, or a wrong number of fields.  Select all columns: Spark checks only those it reads.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("damaged", T.StringType())])
    reader = _csv_reader(spark, SCHEMAS[name], "PERMISSIVE").schema(schema).option("columnNameOfCorruptRecord", "damaged")
    return nan_as_null(reader.csv(f"{source_dir.rstrip('/')}/{name}.csv"))


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header row; declared schema when given, else inferred types."""
    return nan_as_null(_csv_reader(spark, schema).csv(path))


def readouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "operational_readouts")


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "time_to_event")


def specifications(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "specifications")


def repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "component_repairs")


def risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "risk_scores")


def attributions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "attributions")


def search_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "search_trials")


def feature_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "feature_catalog")
