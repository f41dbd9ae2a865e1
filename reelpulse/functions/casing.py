"""Field-name case conversion, for columns and for whole nested schemas.

camelCase: each ``_`` followed by a lower-case letter is dropped and the
letter raised (``title_km`` → ``titleKm``). snake_case: ``_`` goes between a
lower-case letter and a following upper-case letter, then the name is
lower-cased (``titleKm`` → ``title_km``). The two do not round-trip after a
digit: ``r2_key`` → ``r2Key`` → ``r2key``.

Renaming a nested schema is a single ``cast`` to the renamed type, which
Spark applies by position inside structs, arrays and maps, so values and
nulls are untouched and no data is rewritten row by row in Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CAMEL = re.compile(r"_([a-z])")
_SNAKE = re.compile(r"([a-z])([A-Z])")


def to_camel(name: str) -> str:
    """``title_km`` → ``titleKm``: drop each ``_`` before a lower-case letter and raise the letter."""
    return _CAMEL.sub(lambda m: m.group(1).upper(), name)


def to_snake(name: str) -> str:
    """``titleKm`` → ``title_km``: insert ``_`` between a lower- and an upper-case letter, then lower-case."""
    return _SNAKE.sub(r"\1_\2", name).lower()


def camel_case(column) -> Column:
    """Column form of :func:`to_camel` for string values."""
    c = F.col(column) if isinstance(column, str) else column
    parts = F.split(c, "_(?=[a-z])")
    return F.array_join(
        F.transform(
            parts,
            lambda p, i: F.when(i == 0, p).otherwise(F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 20))),
        ),
        "",
    )


def snake_case(column) -> Column:
    """Column form of :func:`to_snake` for string values."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(c, "([a-z])([A-Z])", "$1_$2"))


def rename_type(dtype: T.DataType, rename) -> T.DataType:
    """``dtype`` with every struct field renamed by ``rename``, at every depth."""
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(rename(f.name), rename_type(f.dataType, rename), f.nullable, f.metadata) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(rename_type(dtype.elementType, rename), dtype.containsNull)
    if isinstance(dtype, T.MapType):
        return T.MapType(
            rename_type(dtype.keyType, rename), rename_type(dtype.valueType, rename), dtype.valueContainsNull
        )
    return dtype


def rename_keys(df: DataFrame, rename) -> DataFrame:
    """Every field name of ``df`` renamed at every level; values unchanged."""
    return df.select(
        *[F.col(f"`{f.name}`").cast(rename_type(f.dataType, rename)).alias(rename(f.name)) for f in df.schema.fields]
    )


def camelize_keys(df: DataFrame) -> DataFrame:
    """Rename every field, nested ones included, to camelCase."""
    return rename_keys(df, to_camel)


def snakeify_keys(df: DataFrame) -> DataFrame:
    """Rename every field, nested ones included, to snake_case."""
    return rename_keys(df, to_snake)
