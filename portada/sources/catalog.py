"""Registering the partitioned headline folder as a catalog table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from portada.sources.headline_csv import READ_OPTIONS

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_headlines_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Create the external table ``name`` over ``path`` if absent, then discover partitions.

    Partition columns are declared as strings, so ``month=06`` stays ``"06"``.  Calling it again
    after more partitions were written makes them visible; calling it twice is harmless.
    """
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    options = ", ".join(f"{k} {_sql_string(str(v).lower() if isinstance(v, bool) else str(v))}"
                        for k, v in READ_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ("
        "categoria STRING, titular STRING, enlace STRING, "
        "periodico STRING, year STRING, month STRING, day STRING) "
        f"USING csv OPTIONS ({options}) "
        "PARTITIONED BY (periodico, year, month, day) "
        f"LOCATION {_sql_string(path)}"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)
