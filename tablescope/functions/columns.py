"""Type classes, column references and missing-value rules.

A table's columns fall into three classes: numeric, string and timestamp.
Booleans, arrays, maps and structs belong to none of them and pass through
the profilers untouched. NaN in a floating-point column is treated as a
missing value everywhere, exactly like NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)
TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

NUMERIC = "numeric"
STRING = "string"
TIMESTAMP = "timestamp"


def type_class(data_type: T.DataType) -> str | None:
    """The class of a Spark type: numeric, string, timestamp, or None."""
    if isinstance(data_type, T.BooleanType):
        return None
    if isinstance(data_type, NUMERIC_TYPES):
        return NUMERIC
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    if isinstance(data_type, TIMESTAMP_TYPES):
        return TIMESTAMP
    return None


def q(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def field(df: DataFrame, name: str) -> T.StructField:
    """The schema field of a column, matched exactly by name."""
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise ValueError(f"no column named {name!r}; columns are {df.columns}")


def columns_of(df: DataFrame, cls: str) -> list[str]:
    """Names of the columns of one type class, in schema order."""
    return [f.name for f in df.schema.fields if type_class(f.dataType) == cls]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of(df, NUMERIC)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of(df, STRING)


def timestamp_columns(df: DataFrame) -> list[str]:
    return columns_of(df, TIMESTAMP)


def require(df: DataFrame, names: Iterable[str], cls: str | None = None) -> None:
    """Raise ValueError unless every name is a column (of class ``cls``)."""
    for name in names:
        f = field(df, name)
        if cls is not None and type_class(f.dataType) != cls:
            raise ValueError(f"column {name!r} is {f.dataType.simpleString()}, not {cls}")


def is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(field(df, name).dataType, FRACTIONAL_TYPES)


def present(df: DataFrame, name: str) -> Column:
    """The value with NaN turned into NULL; other types unchanged."""
    c = q(name)
    if is_fractional(df, name):
        return F.nanvl(c, F.lit(None).cast(field(df, name).dataType))
    return c


def num(df: DataFrame, name: str) -> Column:
    """A numeric or boolean column as double, with NaN as NULL."""
    return present(df, name).cast("double")


def missing(df: DataFrame, name: str) -> Column:
    """True where the cell is NULL, or NaN in a floating-point column."""
    c = q(name)
    if is_fractional(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_cells(df: DataFrame) -> Column:
    """Number of missing cells in the current row, as a long."""
    flags = [F.when(missing(df, n), 1).otherwise(0) for n in df.columns]
    if not flags:
        return F.lit(0).cast("long")
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total.cast("long")


def inline_rows(df: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """Turn a one-row frame into many rows: one per struct in ``rows``."""
    return df.select(F.inline(F.array(*rows)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer
    partitions than that (a small input from a few files or row groups), so a
    CPU-heavy step runs in parallel; a large input is left as it is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
