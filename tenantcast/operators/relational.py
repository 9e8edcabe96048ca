"""Projections, joins, latest-load selection and grouping.

These are thin, declarative compositions of DataFrame operators; Catalyst
and adaptive execution choose the physical strategy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.functions.expressions import fold_text

# Largest dimension table (in rows) that is ever broadcast on purpose.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is joined
    by shuffle instead, where adaptive execution may still switch to a
    broadcast once the real size is known.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def project_layout(df: DataFrame, layout: Sequence[tuple[str, Column | str]]) -> DataFrame:
    """Select ``(name, expression)`` pairs in order, renaming as given."""
    cols = []
    for name, expr in layout:
        c = F.col(expr) if isinstance(expr, str) else expr
        cols.append(c.alias(name))
    return df.select(*cols)


def tag_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns such as the vendor label or the run time."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()})


def typed_null(spark_type: str) -> Column:
    """A null of a declared type, for layout positions a source lacks."""
    return F.lit(None).cast(spark_type)


def pad_layout(df: DataFrame, layout: Sequence[tuple[str, str]],
               present: Mapping[str, Column | str]) -> DataFrame:
    """Project a full typed layout, filling positions missing from ``present`` with typed nulls."""
    cols = []
    for name, spark_type in layout:
        if name in present:
            expr = present[name]
            c = F.col(expr) if isinstance(expr, str) else expr
            cols.append(c.cast(spark_type).alias(name))
        else:
            cols.append(typed_null(spark_type).alias(name))
    return df.select(*cols)


def filter_tenant(df: DataFrame, tenant) -> DataFrame:
    """Keep one tenant's rows, or all rows when ``tenant`` is None."""
    if tenant is None:
        return df
    return df.filter(F.col("tenant_id") == F.lit(int(tenant)).cast("bigint"))


def latest_load_time(df: DataFrame, ts: str, clock: RunClock,
                     by: Sequence[str] = ("tenant_id",)) -> DataFrame:
    """Largest ``ts`` per ``by`` among rows on today's UTC date.

    Loads later than the run instant on the same day count. Groups without a
    row today are absent. The result has one row per group, and the day
    predicate reaches the scan.
    """
    return (df.filter(clock.on_today(F.col(ts)))
              .groupBy(*by).agg(F.max(ts).alias("latest_load_date_time")))


def latest_batch(df: DataFrame, ts: str, clock: RunClock,
                 by: Sequence[str] = ("tenant_id",)) -> DataFrame:
    """Every row of each group's latest load today; ties and duplicates kept.

    A left-semi join against the per-group maximum replaces the scalar
    subquery of a one-tenant run, so one job serves all tenants. The join
    side has one row per group; adaptive execution broadcasts it once its
    measured size is small and otherwise splits skewed groups.
    """
    today = df.filter(clock.on_today(F.col(ts)))
    latest = latest_load_time(df, ts, clock, by).withColumnRenamed("latest_load_date_time", "__latest")
    cond = [today[k].eqNullSafe(latest[k]) for k in by] + [today[ts] == latest["__latest"]]
    return today.join(latest, cond, "left_semi")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "quantity") -> DataFrame:
    """Row count per group; null keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def folded_groups(df: DataFrame, exact: Sequence[str], text: Sequence[str],
                  aggregates: Iterable[Column] = ()) -> DataFrame:
    """Group on ``exact`` columns and on ``text`` columns compared ignoring case
    and trailing spaces; each text column shows its smallest spelling.

    Null text forms its own group. This is the deduplicating union of the
    monthly reports, expressed as one hash aggregate with a map-side combine.
    """
    keyed = df.withColumns({f"__fold_{c}": fold_text(c) for c in text})
    group_cols = list(exact) + [f"__fold_{c}" for c in text]
    aggs = [F.min(c).alias(c) for c in text] + list(aggregates)
    return keyed.groupBy(*group_cols).agg(*aggs).drop(*[f"__fold_{c}" for c in text])


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Duplicate-removing union by column name."""
    return a.unionByName(b).distinct()
