"""Loading the course data set with declared schemas, bound by column name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.sources.schemas import CSV_COLUMN_NAMES, CSV_CONCEPT_NAMES, SCHEMAS, TABLE_NAMES

# Text a CSV export uses for a missing value.
MISSING_TOKENS = ["", "#N/A", "#NA", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Text read as true and as false in boolean CSV columns (compared case-insensitively).
TRUE_TOKENS = ["true", "t", "1", "yes", "1.0"]
FALSE_TOKENS = ["false", "f", "0", "no", "0.0"]


class MissingColumnError(ValueError):
    """A declared column is absent from the input."""


def bind_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name, cast to the declared types, keep extras.

    Raises MissingColumnError naming the first declared column that is absent.
    Floating-point NaN becomes NULL so that averages skip it.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    for field in schema.fields:
        if field.name not in present:
            raise MissingColumnError(f"{table}: declared column '{field.name}' is missing")
    declared = []
    for field in schema.fields:
        column = F.col(f"`{field.name}`")
        if df.schema[field.name].dataType != field.dataType:
            column = column.cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            column = F.nanvl(column, F.lit(None).cast(field.dataType))
        declared.append(column.alias(field.name))
    known = {f.name for f in schema.fields}
    extras = [F.col(f"`{c}`") for c in df.columns if c not in known]
    return df.select(*declared, *extras)


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one Parquet table of the data set and bind it to its declared schema."""
    return bind_schema(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table)


def load_course_dataset(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six tables of the data set in one folder, each bound to its schema."""
    return {table: load_table(spark, folder, table) for table in TABLE_NAMES}


def dataset_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, rows read (repeats included) and columns read."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _csv_name(header: str) -> str:
    if header in CSV_COLUMN_NAMES:
        return CSV_COLUMN_NAMES[header]
    if header in CSV_CONCEPT_NAMES:
        return CSV_CONCEPT_NAMES[header]
    return header


def _typed_from_text(text: Column, data_type: T.DataType) -> Column:
    cleaned = F.when(~F.trim(text).isin(MISSING_TOKENS), F.trim(text))
    if isinstance(data_type, T.StringType):
        return F.when(~text.isin(MISSING_TOKENS), text)
    if isinstance(data_type, T.BooleanType):
        lowered = F.lower(cleaned)
        return F.when(lowered.isin(TRUE_TOKENS), F.lit(True)).when(lowered.isin(FALSE_TOKENS), F.lit(False))
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        # Whole numbers read exactly; '439.0' (a whole number written as a decimal)
        # falls back to a read through double.
        return F.coalesce(cleaned.try_cast(data_type), cleaned.try_cast("double").try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return cleaned.try_cast("double")
    return cleaned.try_cast(data_type)


def has_fields_over_lines(spark: SparkSession, path: str) -> bool:
    """Whether a CSV file may have a field that goes beyond its line: only if a line has an odd number of quotes.

    Spark can't split a file that it reads with such fields, so it should do so only where there are some.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with every field as text and header names mapped to ours.

    Quoted fields may span lines and use doubled quotes.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=has_fields_over_lines(spark, path), escape='"')
    return raw.select([F.col(f"`{c}`").alias(_csv_name(c)) for c in raw.columns])


def read_csv_table(spark: SparkSession, path: str, table: str, given: Sequence[str] = (), optional: Sequence[str] = ()) -> DataFrame:
    """Read a CSV export of one table: header names mapped, text typed by name.

    Every field is read as text first, missing-value tokens become NULL and the
    declared columns are cast by name, so column order in the file does not matter.
    The caller adds the columns in ``given`` itself; those in ``optional`` are NULL if absent.
    """
    text = read_csv_text(spark, path)
    fields = [f for f in SCHEMAS[table].fields if f.name not in given]
    declared = []
    for field in fields:
        if field.name in text.columns:
            declared.append(_typed_from_text(F.col(field.name), field.dataType).alias(field.name))
        elif field.name in optional:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise MissingColumnError(f"{table}: declared column '{field.name}' is missing")
    known = {f.name for f in SCHEMAS[table].fields}
    return text.select(*declared, *[F.col(f"`{c}`") for c in text.columns if c not in known])


def load_csv_outcomes(spark: SparkSession, early_path: str, late_path: str, optional: Sequence[str] = ("label",)) -> DataFrame:
    """Early and late outcome CSV files, which have no phase column, as one table with a ``phase`` column."""
    early, late = (
        read_csv_table(spark, path, "outcomes", given=["phase"], optional=optional).withColumn("phase", F.lit(phase))
        for path, phase in ((early_path, "early"), (late_path, "late"))
    )
    return early.unionByName(late, allowMissingColumns=True)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved CSV table (for example an exported feature table) with inferred types.

    Header names of the course's export style are mapped to ours; missing-value
    tokens become NULL.
    """
    raw = spark.read.csv(path, header=True, inferSchema=True, multiLine=has_fields_over_lines(spark, path), escape='"', nullValue="NA")
    return raw.select([F.col(f"`{c}`").alias(_csv_name(c)) for c in raw.columns])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header into a new folder (fails if it exists)."""
    df.write.mode("errorifexists").option("header", True).csv(path)
