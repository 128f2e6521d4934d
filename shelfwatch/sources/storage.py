"""Sinks: the information mart, a set of typed Parquet tables with high-water marks.

A mart lives under one root folder on shared storage.  Its tables are
registered in the session catalog over their folders (re-registering existing
partitions), so writes go through ``insertInto``: appends, dynamic partition
replacement of just the dates a run processed, and whole-snapshot replacement.
Marks are one-line headerless CSV files, ``load_ts,create_ts`` on a 24-hour
clock in UTC.

There is no transaction across tables: a stage writes its output first and
its mark last, and relies on key-based de-duplication (first write wins, or
only changed rows are appended) so that a repeated run adds nothing.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType, StructField

from shelfwatch.schemas import ITEM, STORE

MARK_SCHEMA = StructType([StructField("load_ts", TimestampType()), StructField("create_ts", TimestampType())])
MARK_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Stages keep fractions of a second, or a load within the last second would stay pending for ever.
STAGE_MARK_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

K_DDL = "hub_organization_unit_hk STRING, hub_retailer_item_hk STRING"
#: Every stored row names its tenant.
TENANT_DDL = "tenant_cd STRING"
ALERT_DDL = (f"{K_DDL}, load_ts TIMESTAMP, alert_message_desc STRING, alert_type_nm STRING, "
             "on_hand_inventory_qty DECIMAL(15,2), lost_sales_amt DECIMAL(15,2)")
GROUP_DDL = ("organization_unit_num BIGINT, retailer_item_id STRING, " + K_DDL +
             ", minimum_pos_item_qty INT, mid_threshold_qty DOUBLE, top_threshold_qty DOUBLE, "
             "load_ts TIMESTAMP, days_in_group_num INT, membership_threshold_num INT")

#: Output tables: column DDL (partition columns last) and partition columns.
TABLES = {
    "lost_sales": (f"{TENANT_DDL}, {K_DDL}, load_ts TIMESTAMP, lost_sales_amt DECIMAL(15,2), sales_dt DATE, "
                   "record_source_cd STRING", ["sales_dt", "record_source_cd"]),
    "loess_baseline": (f"{TENANT_DDL}, {K_DDL}, load_ts TIMESTAMP, record_source_cd STRING, "
                       "baseline_pos_item_qty DECIMAL(15,2), sales_dt DATE", ["sales_dt"]),
    "shelf_alerts": (f"{TENANT_DDL}, {ALERT_DDL}, sales_dt DATE, record_source_cd STRING",
                     ["sales_dt", "record_source_cd"]),
    "cleanup_alerts": (f"{TENANT_DDL}, {ALERT_DDL}, weeks_cover_num DECIMAL(15,2), sales_dt DATE, record_source_cd STRING",
                       ["sales_dt", "record_source_cd"]),
    "low_expected_alerts": (f"{ALERT_DDL}, organization_unit_num BIGINT, retailer_item_id STRING, "
                            f"group_nm STRING, {TENANT_DDL}, sales_dt DATE, record_source_cd STRING",
                            ["tenant_cd", "sales_dt", "record_source_cd"]),
    "low_expected_groups": (f"{TENANT_DDL}, {GROUP_DDL}, record_source_code STRING, group_nm STRING",
                            ["record_source_code", "group_nm"]),
    "invalid_alert_groups": (f"{TENANT_DDL}, {GROUP_DDL}, record_source_code STRING, group_nm STRING",
                             ["record_source_code", "group_nm"]),
    "quantity_sketches": (f"{TENANT_DDL}, grouping_type STRING, hub_retailer_item_hk STRING, n_rows BIGINT, sketch BINARY, "
                          "load_ts TIMESTAMP, sales_dt DATE", ["sales_dt"]),
    "intervention_measurement": (
        f"{TENANT_DDL}, {K_DDL}, load_ts TIMESTAMP, retailer_item_id STRING, organization_unit_num BIGINT, "
        "callfile_visit_id BIGINT, intervention_id BIGINT, intervention_type STRING, intervention_group_nm STRING, "
        "pos_item_qty DECIMAL(15,2), baseline_item_qty DECIMAL(15,2), expected_item_qty DECIMAL(15,2), "
        "intervention_effect FLOAT, qintervention_effect FLOAT, diff_day INT, sales_dt DATE, "
        "record_source_cd STRING", ["sales_dt", "record_source_cd"]),
}
#: Current-state views: table -> key of one current row.
CURRENT_VIEWS = {
    "lost_sales": ["hub_organization_unit_hk", "hub_retailer_item_hk", "sales_dt", "record_source_cd"],
    "loess_baseline": ["hub_organization_unit_hk", "hub_retailer_item_hk", "sales_dt"],
    "shelf_alerts": ["hub_organization_unit_hk", "hub_retailer_item_hk", "sales_dt", "record_source_cd"],
    "cleanup_alerts": ["hub_organization_unit_hk", "hub_retailer_item_hk", "sales_dt", "record_source_cd"],
    "low_expected_alerts": ["hub_organization_unit_hk", "hub_retailer_item_hk", "sales_dt", "group_nm",
                            "record_source_cd"],
}


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's working tables: ``spark.checkpoint.dir``.

    When it is unset on a local master, a fresh temporary folder is set (as in
    tests); on a cluster it must be configured.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="shelfwatch-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the work root."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def file_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; 0 if it reads none."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def _names(ddl: str) -> list[str]:
    return [part.strip().split()[0] for part in re.split(r",(?![^()]*\))", ddl)]


#: Shuffled bytes that one task of a write takes. Rows with hash keys need up to fifty times as much memory.
TASK_BYTES = "4m"
#: Bytes of input files that one task of a write reads. A task that deals its rows out to many partitions
#: holds them all in memory to sort them, and rows with hash keys take about eight times their size in a file.
READ_BYTES = "32m"


@contextlib.contextmanager
def session_settings(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Hold Spark settings (``_`` for ``.``) while a job runs, and then put the session's own back."""
    before = {key.replace("_", "."): spark.conf.get(key.replace("_", "."), None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key.replace("_", "."), value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Mart:
    """Output tables of one or all tenants, registered as ``<database>.<table>`` over folders under ``root``.

    Rows are written for ``tenant``, or, when ``series`` gives the tenants of the stores and of
    the items, for the tenant that has both.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, tenant: str = "all",
                 series: tuple[DataFrame, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tenant, self.series = tenant, series
        self.database = database or "mart_" + uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:16]

    def for_tenants(self, store_tenants: DataFrame, item_tenants: DataFrame) -> "Mart":
        """The same tables, with every written row tagged with the tenant of its store and item."""
        return Mart(self.spark, self.root, self.database, series=(store_tenants, item_tenants))

    # Setup -----------------------------------------------------------------------
    def create(self) -> "Mart":
        """Create the typed tables and current-state views, re-registering existing partitions."""
        s = self.spark
        s.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_db'")
        for name, (ddl, parts) in TABLES.items():
            s.sql(f"CREATE TABLE IF NOT EXISTS {self.full(name)} ({ddl}) USING parquet "
                  f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{self.root}/{name}'")
            if path_exists(s, f"{self.root}/{name}"):
                s.catalog.recoverPartitions(self.full(name))
        for name, keys in CURRENT_VIEWS.items():
            cols = ", ".join(keys)
            s.sql(f"CREATE OR REPLACE VIEW {self.database}.vw_{name}_current AS "
                  f"SELECT * EXCEPT (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {cols} "
                  f"ORDER BY load_ts DESC) AS _rn FROM {self.full(name)}) WHERE _rn = 1")
        return self

    def full(self, name: str) -> str:
        return f"{self.database}.{name}"

    def columns(self, name: str) -> list[str]:
        return _names(TABLES[name][0])

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.full(name))

    def current(self, name: str) -> DataFrame:
        """Newest version of each key of an append-only table."""
        return self.spark.table(f"{self.database}.vw_{name}_current")

    # Writes ------------------------------------------------------------------------
    def _tagged(self, df: DataFrame) -> DataFrame:
        if "tenant_cd" in df.columns:
            return df
        if self.series is None:
            return df.withColumn("tenant_cd", F.lit(self.tenant))
        stores, items = self.series
        return df.join(stores, STORE).join(items, [ITEM, "tenant_cd"])

    def _ordered(self, df: DataFrame, name: str) -> DataFrame:
        df = self._tagged(df)
        ddl = TABLES[name][0]
        types = dict(zip(_names(ddl), [p.strip().split(None, 1)[1] for p in re.split(r",(?![^()]*\))", ddl)]))
        return df.select(*[F.col(c).cast(types[c]).alias(c) for c in self.columns(name)])

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows. A large output partition has several writers, small ones one."""
        self._insert(self._ordered(df, name), name)

    def _insert(self, df: DataFrame, name: str, **options) -> None:
        """Read and write in tasks of a bounded size, unless the session sets a size itself."""
        sizes = {"spark_sql_adaptive_advisoryPartitionSizeInBytes": TASK_BYTES, "spark_sql_files_maxPartitionBytes": READ_BYTES}
        with session_settings(self.spark, **{k: v for k, v in sizes.items() if self.spark.conf.get(k.replace("_", "."), None) is None}):
            df.hint("rebalance", *map(F.col, TABLES[name][1])).write.insertInto(self.full(name), **options)

    def replace_partitions(self, df: DataFrame, name: str, processed: Iterable[dict]) -> None:
        """Replace exactly the ``processed`` partitions, including those left without rows.

        Partitions of an earlier run are listed first, so only a repeated run has any to empty.
        """
        parts = TABLES[name][1]
        specs = {tuple({"tenant_cd": self.tenant, **spec}[p] for p in parts) for spec in processed}
        dates = sorted({spec[parts.index("sales_dt")] for spec in specs})
        held = self.table(name).filter(F.col("sales_dt").isin(dates)).select(*parts).distinct().collect()
        old = specs & {tuple(r) for r in held}
        out = self._ordered(df, name)
        self._overwrite(out, name, "dynamic")
        if not old:
            return
        present = {tuple(r) for r in out.select(*parts).distinct().collect()}
        select = ", ".join(f"CAST(NULL AS {self._type(name, c)})" for c in self.columns(name) if c not in parts)
        for spec in old - present:
            where = ", ".join(f"{p} = '{v}'" for p, v in zip(parts, spec))
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.full(name)} PARTITION ({where}) SELECT {select} WHERE false")

    def _type(self, name: str, column: str) -> str:
        ddl = TABLES[name][0]
        return dict(zip(_names(ddl), [p.strip().split(None, 1)[1]
                                      for p in re.split(r",(?![^()]*\))", ddl)]))[column]

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace the whole table (a snapshot such as the peer groups)."""
        self._overwrite(self._ordered(df, name), name, "static")

    def _overwrite(self, df: DataFrame, name: str, mode: str) -> None:
        """Overwrite the partitions that ``df`` has (``dynamic``) or the whole table (``static``)."""
        # insertInto takes the mode from the session only, not from the writer's options
        with session_settings(self.spark, spark_sql_sources_partitionOverwriteMode=mode):
            self._insert(df, name, overwrite=True)

    # Marks -----------------------------------------------------------------------------
    def mark_path(self, stage: str, source: str, tenant: str | None = None) -> str:
        who = f"{tenant}_" if tenant else ""
        return f"{self.root}/_marks/{who}{stage}_{source}"

    def read_mark(self, stage: str, source: str, tenant: str | None = None) -> dt.datetime | None:
        return read_mark(self.spark, self.mark_path(stage, source, tenant), STAGE_MARK_FORMAT)

    def write_mark(self, stage: str, source: str, load_ts: dt.datetime, create_ts: dt.datetime,
                   tenant: str | None = None) -> None:
        write_mark(self.spark, self.mark_path(stage, source, tenant), load_ts, create_ts, STAGE_MARK_FORMAT)


def write_mark(spark: SparkSession, path: str, load_ts: dt.datetime, create_ts: dt.datetime, form: str = MARK_FORMAT) -> None:
    """Overwrite the mark file with one ``load_ts,create_ts`` line."""
    row = spark.range(1).select(F.lit(load_ts).cast("timestamp").alias("load_ts"),
                                F.lit(create_ts).cast("timestamp").alias("create_ts"))
    (row.coalesce(1).write.mode("overwrite").option("header", "false")
     .option("timestampFormat", form).option("timeZone", "UTC").csv(path))


def read_mark(spark: SparkSession, path: str, form: str = MARK_FORMAT) -> dt.datetime | None:
    """The saved mark, or None when the stage has none yet."""
    if not path_exists(spark, path):
        return None
    rows = (spark.read.schema(MARK_SCHEMA).option("header", "false")
            .option("timestampFormat", form).option("timeZone", "UTC").csv(path)
            .orderBy(F.col("load_ts").desc()).limit(1).collect())
    if not rows or rows[0]["load_ts"] is None:
        return None
    return rows[0]["load_ts"].astimezone(dt.timezone.utc)


def read_mark_table(spark: SparkSession, path: str) -> DataFrame:
    """The mark file as a one-row table."""
    return (spark.read.schema(MARK_SCHEMA).option("header", "false")
            .option("timestampFormat", MARK_FORMAT).option("timeZone", "UTC").csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Write a (one-row) request as a single JSON-lines file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """Typed CSV, e.g. a calendar with header and ``MM/dd/yyyy`` dates, or a headerless list."""
    return spark.read.schema(schema).options(**options).csv(path)


def read_config(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Multi-line JSON settings files as a table, one row per file."""
    r = spark.read.option("multiLine", "true")
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def settings_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Tenant settings files (one multi-line JSON object each) in the layout of ``tenant_config``.

    Fields: ``retailer``, ``client``, ``countryCode``, ``StatusLOESS``,
    ``StatusDRFE``, ``recordSourceCode`` and ``groupParameters``; the tenant
    code is retailer_client_country.  Missing fields stay NULL, and the
    tenant-parameter resolution fills them with defaults.
    """
    raw = read_config(spark, path)
    cols = set(raw.columns)

    def col(name: str, kind: str = "string"):
        return (F.col(name) if name in cols else F.lit(None)).cast(kind)

    gp = F.col("groupParameters") if "groupParameters" in cols else F.lit(None)
    fields = [("percentile_high", "double"), ("percentile_low", "double"), ("minimum_pos", "int"),
              ("week_number", "int"), ("group_filter_percentile", "double"), ("min_days_ratio", "double"),
              ("membership_multipler", "double")]
    sub = {f.name for f in raw.schema["groupParameters"].dataType.fields} if "groupParameters" in cols else set()
    group = F.struct(*[(gp[n] if n in sub else F.lit(None)).cast(t).alias(n) for n, t in fields])
    retailer, client, country = col("retailer"), col("client"), F.lower(col("countryCode"))
    return raw.select(
        F.concat_ws("_", retailer, client, country).alias("tenant_cd"), retailer.alias("retailer_cd"),
        client.alias("client_cd"), country.alias("country_cd"), col("companyId", "bigint").alias("company_id"),
        col("recordSourceCode").alias("record_source_cd"), F.upper(col("StatusLOESS")).alias("status_loess"),
        F.upper(col("StatusDRFE")).alias("status_drfe"),
        col("lowExpectedEnabled", "boolean").alias("low_expected_enabled"), group.alias("group_parameters"))
