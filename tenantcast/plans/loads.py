"""Load-batch analytics over the campaign and mailing-list feeds.

A load batch is every row of a tenant with one ``load_date_time``. Work is
first reduced to one row per (tenant, load time) with a map-side combined
count, so a tenant holding a large share of rows never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.functions.expressions import strip_tag
from tenantcast.operators.relational import latest_batch
from tenantcast.schemas import CAMPAIGN_FLAGS

TS = "load_date_time"


def load_sizes(df: DataFrame) -> DataFrame:
    """One row per (tenant_id, load_date_time) with its row count."""
    return df.groupBy("tenant_id", TS).agg(F.count(F.lit(1)).alias("rows"))


def latest_load_times(sources: dict[str, DataFrame], as_of) -> DataFrame:
    """Per source table and tenant with a load today: the latest load time today
    and how many rows it holds (duplicates counted)."""
    clock = RunClock.of(as_of)
    parts = []
    for name, df in sources.items():
        sizes = load_sizes(df.filter(clock.on_today(F.col(TS))))
        latest = sizes.groupBy("tenant_id").agg(F.max(F.struct(TS, "rows")).alias("m"))
        parts.append(latest.select(F.lit(name).alias("source_table"), "tenant_id",
                                   F.col(f"m.{TS}").alias("latest_load_date_time"),
                                   F.col("m.rows").alias("rows")))
    return _union(parts)


def tenant_load_audit(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source, tenant and UTC load day: batches, rows, first and last load,
    and the size of the last load."""
    parts = []
    for name, df in sources.items():
        sizes = load_sizes(df)
        daily = (sizes.groupBy("tenant_id", F.to_date(TS).alias("load_day"))
                 .agg(F.count(F.lit(1)).alias("loads"), F.sum("rows").alias("rows"),
                      F.min(TS).alias("first_load"), F.max(F.struct(TS, "rows")).alias("m")))
        parts.append(daily.select(F.lit(name).alias("source_table"), "tenant_id", "load_day", "loads",
                                  F.col("rows").cast("bigint").alias("rows"), "first_load",
                                  F.col(f"m.{TS}").alias("last_load"),
                                  F.col("m.rows").alias("last_load_rows")))
    return _union(parts)


def stale_tenants(sources: dict[str, DataFrame], as_of) -> DataFrame:
    """Per source, tenants with rows but no load on the run day, with their last
    earlier load and the days since it."""
    clock = RunClock.of(as_of)
    start = F.lit(clock.day_start).cast("timestamp_ntz")
    parts = []
    for name, df in sources.items():
        per = (df.groupBy("tenant_id")
               .agg(F.max(clock.on_today(F.col(TS)).cast("int")).alias("today"),
                    F.max(F.when(F.col(TS) < start, F.col(TS))).alias("last_load_date_time")))
        parts.append(per.filter(F.col("today") == 0).select(
            F.lit(name).alias("source_table"), "tenant_id", "last_load_date_time",
            F.datediff(clock.today_lit(), F.to_date("last_load_date_time")).alias("days_since")))
    return _union(parts)


def current_and_previous_loads(df: DataFrame, clock: RunClock) -> DataFrame:
    """Per tenant with a load today: its latest load today (``current_load``) and
    its largest earlier load time on any day (``previous_load``, may be null)."""
    loads = df.select("tenant_id", TS).distinct()
    current = (loads.filter(clock.on_today(F.col(TS))).groupBy("tenant_id")
               .agg(F.max(TS).alias("current_load")))
    previous = (loads.join(current, "tenant_id").filter(F.col(TS) < F.col("current_load"))
                .groupBy("tenant_id").agg(F.max(TS).alias("previous_load")))
    return current.join(previous, "tenant_id", "left")


def _within_bounds(df: DataFrame, bounds: DataFrame, clock: RunClock) -> DataFrame:
    """Restrict ``df`` to the time range the bounds can refer to.

    The earliest previous (or current) load over all tenants is one scalar;
    the literal range it gives reaches the Parquet scan, so row groups and
    day partitions older than any tenant's previous load are skipped.
    """
    earliest = bounds.agg(F.min(F.coalesce("previous_load", "current_load"))).first()[0]
    if earliest is None:
        return df.limit(0)
    return df.filter((F.col(TS) >= F.lit(earliest).cast("timestamp_ntz"))
                     & (F.col(TS) < F.lit(clock.next_day_start).cast("timestamp_ntz")))


def mailing_list_changes(mailing: DataFrame, as_of) -> DataFrame:
    """Members added to or removed from each tenant's lists between its previous
    load and today's latest load; without a previous load all are ADDED."""
    clock = RunClock.of(as_of)
    bounds = current_and_previous_loads(mailing, clock).persist()
    members = (_within_bounds(mailing, bounds, clock).filter(F.col("customer_key").isNotNull())
               .join(bounds, "tenant_id")
               .filter((F.col(TS) == F.col("current_load")) | (F.col(TS) == F.col("previous_load")))
               .groupBy("tenant_id", "list_id", "customer_key")
               .agg(F.max((F.col(TS) == F.col("current_load")).cast("int")).alias("in_current"),
                    F.max(F.coalesce(F.col(TS) == F.col("previous_load"), F.lit(False)).cast("int")).alias("in_previous"),
                    F.first("current_load").alias("current_load"),
                    F.first("previous_load").alias("previous_load")))
    change = (F.when((F.col("in_current") == 1) & (F.col("in_previous") == 0), F.lit("ADDED"))
              .when((F.col("in_current") == 0) & (F.col("in_previous") == 1), F.lit("REMOVED")))
    return (members.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("tenant_id", "list_id", "customer_key", "change", "current_load", "previous_load"))


def mailing_list_sizes(mailing: DataFrame, as_of) -> DataFrame:
    """Distinct members and published name of each list in the tenant's latest load today."""
    clock = RunClock.of(as_of)
    rows = latest_batch(mailing, TS, clock)
    return (rows.groupBy("tenant_id", "list_id")
            .agg(F.min(strip_tag("list_name")).alias("list_name"),
                 F.countDistinct("customer_key").alias("members"))
            .select("tenant_id", "list_id", "list_name", "members"))


def campaign_flag_changes(campaign: DataFrame, as_of) -> DataFrame:
    """Campaign flags that changed for a customer between the tenant's previous
    load and today's latest load; customers in only one of them are absent.

    A flag's value in a load is the largest non-null value among the
    customer's rows at that time.
    """
    clock = RunClock.of(as_of)
    bounds = current_and_previous_loads(campaign, clock).persist()
    at_cur = F.col(TS) == F.col("current_load")
    at_prev = F.col(TS) == F.col("previous_load")
    aggs = [F.max(at_cur.cast("int")).alias("in_current"), F.max(at_prev.cast("int")).alias("in_previous")]
    for flag in CAMPAIGN_FLAGS:
        aggs.append(F.max(F.when(at_cur, F.col(flag))).alias(f"cur_{flag}"))
        aggs.append(F.max(F.when(at_prev, F.col(flag))).alias(f"prev_{flag}"))
    states = (_within_bounds(campaign, bounds, clock).join(bounds, "tenant_id").filter(at_cur | at_prev)
              .groupBy("tenant_id", "customer_key").agg(*aggs)
              .filter((F.col("in_current") == 1) & (F.col("in_previous") == 1)))
    pairs = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f"prev_{f}").alias("previous_value"),
                               F.col(f"cur_{f}").alias("current_value")) for f in CAMPAIGN_FLAGS])
    return (states.select("tenant_id", "customer_key", F.explode(pairs).alias("p"))
            .filter(~F.col("p.previous_value").eqNullSafe(F.col("p.current_value")))
            .select("tenant_id", "customer_key", "p.flag", "p.previous_value", "p.current_value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def undelivered_loads(feeds: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Loads that no request delivered on their day, to be run again.

    A request delivers the tenant's latest load of the table it names, if that
    load is of the same UTC day. ``superseded`` tells whether a later load of the
    day followed.
    """
    loads = reduce(DataFrame.unionByName, [
        load_sizes(df).select(F.lit(name).alias("source_table"), "*") for name, df in feeds.items()])
    day = F.to_date("load_date_time")
    later = F.lead("load_date_time").over(Window.partitionBy("source_table", "tenant_id", day).orderBy("load_date_time"))
    loads = loads.select("*", day.alias("day"), later.alias("next_load"))
    asked = requests.filter(F.col("tenant_id").isNotNull()).select(
        F.col("export_key").alias("source_table"), "tenant_id", F.to_date("received_at").alias("day"), "received_at").distinct()
    delivered = ((loads["source_table"] == asked["source_table"]) & (loads["tenant_id"] == asked["tenant_id"])
                 & (loads["day"] == asked["day"]) & (asked["received_at"] >= loads["load_date_time"])
                 & (loads["next_load"].isNull() | (asked["received_at"] < loads["next_load"])))
    return (loads.join(asked, delivered, "left_anti")
            .select("source_table", "tenant_id", "load_date_time", "rows", F.col("next_load").isNotNull().alias("superseded")))


def load_verdicts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each load's size beside the usual one, the median of up to seven loads before it.

    Exact duplicates count once. ``verdict`` is NEW with fewer than three earlier
    loads, SMALL below half the usual size, LARGE above twice that, else OK.
    """
    sizes = reduce(DataFrame.unionByName, [
        df.distinct().groupBy("tenant_id", "load_date_time").agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit(name).alias("source_table"), "tenant_id", "load_date_time", "rows") for name, df in feeds.items()])
    before = Window.partitionBy("source_table", "tenant_id").orderBy("load_date_time").rowsBetween(-7, -1)
    earlier, n, rows = F.col("earlier"), F.size("earlier"), F.col("rows")
    median = (F.get(earlier, F.floor((n - 1) / 2).cast("int")) + F.get(earlier, F.floor(n / 2).cast("int"))) / 2
    sizes = sizes.withColumn("earlier", F.sort_array(F.collect_list("rows").over(before)))
    return sizes.withColumn("usual_rows", F.when(n >= 3, median)).drop("earlier").withColumn(
        "verdict", F.when(F.col("usual_rows").isNull(), "NEW").when(rows * 2 < F.col("usual_rows"), "SMALL")
                    .when(rows > F.col("usual_rows") * 2, "LARGE").otherwise("OK"))
