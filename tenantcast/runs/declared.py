"""Datasets that are declared as SQL instead of code.

A declaration is a name and a SELECT statement over the landed tables. It may
use the run values ``:date`` and ``:month_end``, which are bound as values and
never become part of the statement.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tenantcast.functions.clock import RunClock
from tenantcast.session import new_work_dir
from tenantcast.sources.deliveries import publish_files
from tenantcast.sources.delimited import delimited_lines, line_body
from tenantcast.sources.sql import sql_extract
from tenantcast.sources.tables import read_table, table_names

OUTCOMES = "dataset string, status string, reason string"


def _run_statement(session: SparkSession, source_dir: str, statement: str, values: dict) -> DataFrame:
    """The statement's rows. Spark says which table it misses; each is opened then, so names may have any
    case, quotes or alias, and no other table is opened."""
    landed = {name.lower(): name for name in table_names(session, source_dir)}
    while True:
        try:
            return sql_extract(session, statement, values)
        except AnalysisException as error:
            missing = (error.getMessageParameters() or {}).get("relationName", "").replace("`", "").lower()
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND" or missing not in landed:
                raise
            name = landed.pop(missing)
            read_table(session, source_dir, name).createOrReplaceTempView(name)


def _plain(df: DataFrame) -> DataFrame:
    """``df`` with storable columns: distinct names, untyped nulls as text."""
    names = ["tenant_id" if c.lower() == "tenant_id" else f"column_{i}" for i, c in enumerate(df.columns)]
    types = [f.dataType for f in df.schema.fields]
    return df.toDF(*names).select(*[F.col(n).cast("bigint") if n == "tenant_id"
                                    else F.col(n).cast("string") if isinstance(t, T.NullType) else F.col(n)
                                    for n, t in zip(names, types)])


def run_declared(spark: SparkSession, source_dir: str, declarations: Sequence[tuple[str, str]], as_of,
                 output_root: str) -> DataFrame:
    """Run every declaration, publish its lines per tenant and return ``(dataset, tenant_id, line)``.

    A tenant's published file is ``<output_root>/<name>/<tenant>/<date>/<name>.txt``. The table
    ``<output_root>/_outcomes`` tells for each declaration whether it was a
    SUCCESS, EMPTY or an ERROR; one that fails doesn't stop the others.
    """
    clock = RunClock.of(as_of)
    session = spark.newSession()  # keeps the views of landed tables apart from the caller's
    work = new_work_dir(spark, "declared")
    found, outcomes = [], []
    for n, (name, statement) in enumerate(declarations):
        try:
            data = _run_statement(session, source_dir, statement, {"date": clock.today, "month_end": clock.month_end})
            _plain(data).write.parquet(f"{work}/{n}")
            stored = spark.read.parquet(f"{work}/{n}")
            path = F.concat(F.lit(f"{name}/"), "tenant_id", F.lit(f"/{clock.today.isoformat()}/{name}.txt"))
            publish_files(stored.filter("tenant_id IS NOT NULL").select(path.alias("destination"), line_body(stored).alias("line")), output_root)
            found.append(delimited_lines(stored).select(F.lit(name).alias("dataset"), "tenant_id", "line"))
            outcomes.append((name, "EMPTY" if stored.isEmpty() else "SUCCESS", None))
        except Exception as error:  # whatever a declared statement runs into is its outcome
            outcomes.append((name, "ERROR", str(error)))
    spark.createDataFrame(outcomes, OUTCOMES).write.mode("overwrite").parquet(f"{output_root}/_outcomes")
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], "dataset string, tenant_id bigint, line string"))
