"""Text expressions: the space tokenizer and the UTF-16 length function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_words(line: Column | str) -> Column:
    """Split a line on every single space, as Java's `String.split(" ")` does.

    Leading and inner empty tokens are kept and trailing ones dropped; an empty
    line gives one empty token and a line of spaces gives none. Only U+0020
    separates: tabs, carriage returns and other characters stay in tokens.
    `rtrim` removes only trailing U+0020, which is exactly the set of
    trailing empty tokens Java drops.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(trimmed, " "))
    )


def utf16_length(value: Column | str) -> Column:
    """Length in UTF-16 code units: characters beyond the BMP count 2; NULL gives 0.

    Non-string values are measured by their text form (Spark's cast to string).
    """
    value = F.col(value) if isinstance(value, str) else value
    as_text = value.cast(T.StringType())
    units = F.floor(F.octet_length(F.encode(as_text, "UTF-16BE")) / 2)
    return F.coalesce(units, F.lit(0)).cast(T.IntegerType())


def value_length(df, column: str) -> Column:
    """`utf16_length` of a column of `df`, refusing arrays, maps and structs,
    whose text form has no length in the sense of a primitive value."""
    kind = df.schema[column].dataType
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        raise TypeError(f"value_length takes a primitive column, not {kind.simpleString()}")
    return utf16_length(F.col(column))


VALUE_LENGTH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION value_length(x STRING)
RETURNS INT
RETURN coalesce(CAST(octet_length(encode(x, 'UTF-16BE')) DIV 2 AS INT), 0)
"""


def register_value_length(spark: SparkSession) -> None:
    """Register `value_length(x)` as a SQL function for this session.

    The SQL form takes one argument of any primitive type (it is cast to text).
    """
    spark.sql(VALUE_LENGTH_SQL)
