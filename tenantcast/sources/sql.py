"""User-supplied SQL extracts with bound run parameters.

New feeds can be declared as SQL over registered tables. Values are bound
as named parameters (``:name``) and table names through ``IDENTIFIER(:t)``,
so nothing from a request is pasted into SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tenantcast.session import configure


def sql_extract(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None) -> DataFrame:
    configure(spark)
    return spark.sql(sql, args=dict(params or {}))
