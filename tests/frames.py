"""Build small DataFrames from inline text for tests.

An empty field is NULL and ``''`` is the empty string.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _parse(text: str, dtype: T.DataType):
    if text == "":
        return None
    if text == "''":
        return ""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(text)
    if isinstance(dtype, T.DecimalType):
        return Decimal(text)
    if isinstance(dtype, T.DoubleType):
        return float(text)
    if isinstance(dtype, T.BooleanType):
        return text == "true"
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return dt.datetime.fromisoformat(text)
    return text


def frame(spark: SparkSession, schema: T.StructType | str, rows: str) -> DataFrame:
    """Rows given one per line, fields separated by ``|``."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    data = []
    for line in rows.strip().splitlines():
        fields = line.split("|")
        assert len(fields) == len(schema.fields), line
        data.append(tuple(_parse(f.strip() if f.strip() != "" else "", s.dataType) for f, s in zip(fields, schema.fields)))
    return spark.createDataFrame(data, schema)
