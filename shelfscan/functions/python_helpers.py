"""Run small Python functions as Arrow UDFs, for the few steps that native column expressions cannot handle."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def apply_helper(
    func: Callable[..., object],
    return_type: str,
    *args: Column | str,
    often_equal: bool = False,
) -> Column:
    """Apply ``func`` to each row's arguments; return null where the first argument is null.

    Set ``often_equal`` to deduplicate inputs and call ``func`` once per distinct row in a batch.

    Avoid arguments containing arrays that are mostly null. After writing each row to Arrow, Spark rescans
    all null arrays since the last populated one, which is quadratic in the batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        if columns[0].null_count == len(columns[0]):
            return pa.array([None] * len(columns[0]), arrow_type)
        rows = list(zip(*(column.to_pylist() for column in columns)))
        keys = list(map(repr, rows)) if often_equal else range(len(rows))
        results_by_key = {
            key: None if row[0] is None else func(*row)
            for key, row in dict(zip(keys, rows)).items()
        }
        results = [results_by_key[key] for key in keys]
        try:
            return pa.array(results, arrow_type)
        except UnicodeEncodeError:
            return pa.array(_encodable(results), arrow_type)

    return arrow_udf(process_batch, spark_type)(*args)


def _encodable(value: object) -> object:
    """Replace lone surrogates with '?', as Spark does. JSON escapes can produce them, but UTF-8 cannot encode them."""
    if isinstance(value, dict):
        return {key: _encodable(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return type(value)(map(_encodable, value))
    return value.encode(errors="replace").decode() if isinstance(value, str) else value
