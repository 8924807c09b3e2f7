"""The published version of the warehouse, kept in one small file below its root.

The file names the folders that hold each table now.  Folders are written
once, so replacing the file in one step publishes all tables together: a
reader sees the old version or the new one, whatever happens in between.  The
catalog of a session may be lost with it; :func:`open_warehouse` registers
the tables anew from the file.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from starloom.plans.months import MONTH
from starloom.plans.setup import Namespaces, create_warehouse, register_report_views

FILE = "current-version.json"


@dataclass(frozen=True)
class Version:
    """What is published: the folders of dimensions and of months of facts, and of the staged input."""

    run: str
    extract_date: str | None = None
    order_buckets: int = 0
    dimensions: dict[str, str] = field(default_factory=dict)
    facts: dict[str, dict[int, str]] = field(default_factory=dict)
    staged: list[str] = field(default_factory=list)


def _files(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{FILE}")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_version(spark: SparkSession, root: str) -> Version | None:
    """The published version, None before the first refresh."""
    path, files = _files(spark, root)
    if not files.exists(path):
        return None
    stored = json.loads(spark.read.text(path.toString(), wholetext=True).first()[0])
    facts = {name: {int(m): folder for m, folder in months.items()} for name, months in stored.pop("facts").items()}
    return Version(**stored, facts=facts)


def write_version(spark: SparkSession, root: str, version: Version) -> None:
    """Replace the version file in one step."""
    path, files = _files(spark, root)
    new = spark._jvm.org.apache.hadoop.fs.Path(f"{path.toString()}.{version.run}")
    out = files.create(new, False)
    out.write(json.dumps(asdict(version)).encode())
    out.close()
    rename = getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(new), files.makeQualified(path), options)


def register(spark: SparkSession, version: Version, ns: Namespaces) -> None:
    """Point the session's tables to the folders of a version."""
    for name, folder in version.dimensions.items():
        spark.sql(f"ALTER TABLE {ns.warehouse}.{name} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {ns.warehouse}.{name}")
    for name, months in version.facts.items():
        table = f"{ns.warehouse}.{name}"
        known = {int(r["partition"].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for month in known & months.keys():
            spark.sql(f"ALTER TABLE {table} PARTITION ({MONTH}={month}) SET LOCATION '{months[month]}'")
        if new := [f"PARTITION ({MONTH}={m}) LOCATION '{f}'" for m, f in months.items() if m not in known]:
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
        spark.sql(f"REFRESH TABLE {table}")


def open_warehouse(spark: SparkSession, root: str, ns: Namespaces = Namespaces()) -> Version | None:
    """Register the published tables and reports in this session; returns their version, if there is one.

    Tables are created empty where nothing has been published.
    """
    version = read_version(spark, root)
    create_warehouse(spark, root, ns, version.order_buckets if version else None)
    if version:
        register(spark, version, ns)
    register_report_views(spark, ns)
    return version
