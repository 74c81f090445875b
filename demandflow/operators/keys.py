"""Item keys: the serving table's key set, positional binding and key differences.

A serving table receives source rows by position: its columns take the
source's leading columns in order, cast to the serving types; extra source
columns are dropped and a source narrower than the target is rejected.
New rows are found with a null-safe anti join on the key, so a null code in
the target blocks a null code in the source, and a changed item (same code,
other values) is never "new".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NarrowInputError(ValueError):
    """The input has fewer columns than the table it is bound to."""


def conform_to_target(source: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Bind ``source`` columns to ``target_schema`` by position, casting to its types."""
    if len(source.columns) < len(target_schema.fields):
        raise NarrowInputError(
            f"input has {len(source.columns)} columns, the target needs {len(target_schema.fields)}"
        )
    return source.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(source.columns, target_schema.fields)]
    )


def key_set(target: DataFrame, key: str | None = None) -> DataFrame:
    """Distinct key values of a table (a null key gives one null row)."""
    key = key or target.columns[0]
    return target.select(F.col(key).alias(key)).distinct()


def rows_with_new_keys(source: DataFrame, keys: DataFrame, key: str | None = None,
                       target_key: str | None = None) -> DataFrame:
    """Source rows whose key equals no key in ``keys`` (null equal to null)."""
    key = key or source.columns[0]
    target_key = target_key or keys.columns[0]
    k = keys.select(F.col(target_key).alias("_target_key"))
    return source.join(k, source[key].eqNullSafe(k["_target_key"]), "left_anti")
