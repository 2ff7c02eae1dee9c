"""Shape operators: bind declared names by position, turn every column into text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, DoubleType, FloatType, StructType, TimestampType


def bind_schema(df: DataFrame, schema: StructType | list[str], keep: list[str] | None = None) -> DataFrame:
    """Rename the columns of ``df`` (after ``keep``) to declared names by position.

    The declared and actual column counts must match; with a StructType each
    column is also converted with ``try_cast`` (a bad value becomes null, the
    row stays).
    """
    keep = keep or []
    rest = [c for c in df.columns if c not in keep]
    names = schema.fieldNames() if isinstance(schema, StructType) else list(schema)
    if len(rest) != len(names):
        raise ValueError(f"{len(rest)} columns, {len(names)} declared")
    cols = [F.col(c) for c in keep]
    for i, (src, name) in enumerate(zip(rest, names)):
        col = F.col(f"`{src}`")
        if isinstance(schema, StructType):
            col = col.try_cast(schema.fields[i].dataType)
        cols.append(col.alias(name))
    return df.select(*cols)


def stringify(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every column as text: null stays null, whole numbers have no '.0' or
    exponent, booleans are 'true'/'false', dates and timestamps are ISO."""
    keep = set(keep or [])
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in keep:
            out.append(c)
            continue
        t = f.dataType
        if isinstance(t, (DoubleType, FloatType)):
            # a double has 17 digits at most; small ones have more zeros before them
            places = F.when(F.abs(c) >= 1e-3, F.format_string("%.20f", c)).otherwise(F.format_string("%.340f", c))
            text = F.when(c == F.floor(c), F.format_string("%.0f", c)).otherwise(F.regexp_replace(places, "0+$", ""))
        elif isinstance(t, DecimalType):
            text = F.regexp_replace(F.regexp_replace(c.cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
        elif isinstance(t, BooleanType):
            text = F.when(c, "true").when(~c, "false")
        elif isinstance(t, DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, TimestampType):
            text = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        else:
            text = c.cast("string")
        out.append(F.when(c.isNotNull(), text).alias(f.name))
    return df.select(*out)
