"""Publishing delimited feeds to per-tenant paths.

Rows are first staged with one folder per tenant (``tenant_id=<id>``) in a
fresh staging folder, then each tenant's file is renamed to its templated,
dated destination, replacing an earlier run's file. A tenant without rows
gets no staged folder, so its previous output stays untouched. Renames are
metadata operations issued from the driver, one per tenant file; no data
passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenantcast.sources.delimited import write_delimited
from tenantcast.sources.storage import move


@dataclass(frozen=True)
class Published:
    tenant_id: int
    path: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, hpath, hpath.getFileSystem(conf), conf


def staged_tenants(spark: SparkSession, staging: str, key: str = "tenant_id") -> dict[int, dict[int, str]]:
    """Tenant id -> file number -> staged file, from the staging folder's listing.

    Names alone are listed; on some storage, asking for blocks or permissions costs far more per file.
    """
    _, files, fs, _ = _fs(spark, f"{staging}/{key}=*/file_number=*/part-*")
    out: dict[int, dict[int, str]] = {}
    for status in fs.globStatus(files) or []:
        path = status.getPath().toString()
        tenant, number = (folder.partition("=")[2] for folder in path.split("/")[-3:-1])
        if tenant != "__HIVE_DEFAULT_PARTITION__":
            out.setdefault(int(tenant), {})[int(number)] = path
    return out


def _empty(spark: SparkSession, target: str) -> None:
    """Put an empty file at ``target``, in place of an earlier one."""
    _, path, fs, _ = _fs(spark, target)
    fs.create(path, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging), never a caller's path."""
    _, hpath, fs, _ = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def publish_partitioned(spark: SparkSession, df: DataFrame, staging: str,
                        destination: Callable[[int], str], files: int = 1,
                        key: str = "tenant_id", columns: Sequence[str] | None = None) -> list[Published]:
    """Write ``df`` as delimited lines and move each tenant's files to ``destination(tenant)``.

    ``files`` alone decides the layout, never the amount of data: one file is
    published as the destination itself, several as ``<destination>.<n>`` for
    every n below ``files``, empty ones included. A rerun with the same option so
    replaces all that the earlier run published. Files are moved in parallel.
    """
    write_delimited(df, staging, key=key, files=files, columns=columns)
    published, moves = [], []
    for tenant, parts in staged_tenants(spark, staging, key).items():
        target = destination(tenant)
        names = [target] if files == 1 else [f"{target}.{n:05d}" for n in range(files)]
        moves += [(parts.get(n), name) for n, name in enumerate(names)]
        published += [Published(tenant, name) for name in names]
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda m: move(spark, *m) if m[0] else _empty(spark, m[1]), moves))
    remove_own(spark, staging)
    return published


def template_path(template: str, **values) -> str:
    """Fill ``{name}`` placeholders of a path template with plain text values."""
    out = template
    for k, v in values.items():
        out = out.replace("{" + k + "}", str(v))
    return out
