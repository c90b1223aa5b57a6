"""Retail warehouse: export rows -> staging -> Data Vault -> marts -> reports.

Two kinds of entry points live here:

* jobs that write tables (:func:`warehouse_load`, :func:`incremental_load`),
  which create missing targets, append only unseen keys and return an audit;
* named queries ``(spark, data_dir) -> DataFrame`` that load and return one
  table. Those that store take a ``root`` folder; by default they start a new
  one, and with the same folder again they add only unseen keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from martkit.operators import marts as M
from martkit.operators import staging as S
from martkit.operators import vault as V
from martkit.operators import withdrawal as X
from martkit.operators.sequence import sequence_numbers
from martkit.operators.vault_checks import (
    first_loaded, link_integrity, location_attribute_conflicts, repeated_hashes, repeated_keys, staging_reconciliation,
    transaction_key_conflicts,
)
from martkit.session import work_dir
from martkit.sources.tables import (
    CODEC, append_row, finish_replacement, move_folder, path_exists, read_table, replace_table, spread_rows, stored_table,
)

# Load time stamped on rows by the named queries, so their output is
# reproducible; jobs take the run's own load time.
DEFAULT_LOAD_TS = datetime(2024, 7, 2, 0, 0, 0, tzinfo=timezone.utc)

# Region of the segment margin report when none is given.
DEFAULT_REGION = "Coastal"

RAW_TABLE = "retail_rows"


def retail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows. Not spread: every retail plan shuffles on its keys
    early, and its branches prune different columns, so an up-front
    round-robin shuffle could not be shared between them."""
    return read_table(spark, data_dir, RAW_TABLE, spread=False)


def staged(rows: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return S.stage(S.with_reasons(rows), load_ts)


# ---------------------------------------------------------------- queries


def stage_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Overwrite the staging and quarantine tables; return the typed staging rows with ids in arrival order."""
    layout = WarehouseLayout(root or work_dir(spark, "warehouse"))
    return stage_and_quarantine(spark, layout, retail_rows(spark, data_dir), DEFAULT_LOAD_TS)[0]


def rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined export lines with every failing rule."""
    return S.rejects(S.with_reasons(retail_rows(spark, data_dir)))


def constraint_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per column and rule over the whole export."""
    return S.constraint_summary(S.with_reasons(retail_rows(spark, data_dir)))


def inferred_stage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with types inferred from the data, bound by position."""
    rows = retail_rows(spark, data_dir)
    return S.infer_types(rows.select(*[c.name for c in S.RETAIL_COLUMNS]), [c.name for c in S.RETAIL_COLUMNS])


def keyed_staging_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business and hash keys of every staged row."""
    return V.keyed_staging(staged(retail_rows(spark, data_dir)))


def _arrivals(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Staged rows ranked by arrival order, which needs no numbering pass."""
    raw = retail_rows(spark, data_dir)
    return S.staged_in_arrival_order(S.with_reasons(spread_rows(raw) if spread else raw), DEFAULT_LOAD_TS)


def loaded_vault(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[WarehouseLayout, V.Vault]:
    """Load the export into the vault stored under ``root`` (a new folder by default) and read it back.

    Hubs and satellites are stored before the link and the marts join them,
    so Spark knows their sizes and broadcasts the small ones.
    """
    layout = WarehouseLayout(root or work_dir(spark, "warehouse"))
    load_vault(spark, layout, _arrivals(spark, data_dir, spread=True), DEFAULT_LOAD_TS, order="arrival")
    return layout, stored_vault(spark, layout)


def _appended(spark: SparkSession, table: str, schema: StructType, rows_to_add, root: str | None) -> DataFrame:
    """Append ``rows_to_add(stored rows or None)`` to a stored table; return the whole table."""
    path = WarehouseLayout(root or work_dir(spark, "warehouse")).path(table)
    rows_to_add(stored_table(spark, path, schema)).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def hub_query(name: str):
    entity = V.ENTITY[name]

    def query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
        keyed = V.keyed_full(_arrivals(spark, data_dir))
        add = partial(V.hub_rows, keyed, entity, DEFAULT_LOAD_TS, order="arrival")
        return _appended(spark, f"hub_{name}", V.hub_schema(entity), lambda stored: add(stored=stored), root)

    query.__name__ = f"hub_{name}_query"
    query.__doc__ = f"The stored {name} hub after appending the export's unseen business keys."
    return query


def satellite_query(name: str):
    entity = V.ENTITY[name]

    def query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
        keyed = V.keyed_full(_arrivals(spark, data_dir))
        add = partial(V.satellite_rows, keyed, entity, DEFAULT_LOAD_TS, order="arrival")
        return _appended(spark, f"sat_{name}", V.satellite_schema(entity), lambda stored: add(stored=stored), root)

    query.__name__ = f"sat_{name}_query"
    query.__doc__ = f"The stored {name} satellite after appending the export's unseen hash keys."
    return query


hub_ship_mode_query = hub_query("ship_mode")
hub_segment_query = hub_query("segment")
hub_product_query = hub_query("product")
hub_location_query = hub_query("location")
hub_transaction_query = hub_query("transaction")
sat_ship_mode_query = satellite_query("ship_mode")
sat_segment_query = satellite_query("segment")
sat_product_query = satellite_query("product")
sat_location_query = satellite_query("location")
sat_transaction_query = satellite_query("transaction")


def link_sales_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored sales link after a vault load, resolved through the five hubs."""
    return loaded_vault(spark, data_dir, root)[1].link


def _stored_mart(spark: SparkSession, layout: WarehouseLayout, name: str, mart: DataFrame) -> DataFrame:
    """Overwrite the stored mart and read it back."""
    mart.write.mode("overwrite").parquet(layout.path(name))
    return spark.read.schema(mart.schema).parquet(layout.path(name))


def region_category_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    layout, v = loaded_vault(spark, data_dir, root)
    return _stored_mart(spark, layout, "mart_region_category", M.region_category_mart(v.link, v.satellites))


def customer_segment_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    layout, v = loaded_vault(spark, data_dir, root)
    return _stored_mart(spark, layout, "mart_customer_segment", M.customer_segment_mart(v.link, v.satellites))


def city_category_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    layout, v = loaded_vault(spark, data_dir, root)
    return _stored_mart(spark, layout, "mart_city_category", M.city_category_mart(v.link, v.satellites))


def top_profit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most profitable region/product groups (the flagship report)."""
    return M.top_profit(region_category_query(spark, data_dir))


def segment_margin_query(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    return M.segment_margin(customer_segment_query(spark, data_dir), region)


def region_leaders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.region_leaders(region_category_query(spark, data_dir))


def segment_preferences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.segment_preferences(customer_segment_query(spark, data_dir))


def top_subcategories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_per_group(region_category_query(spark, data_dir), "region")


def approx_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    v = loaded_vault(spark, data_dir)[1]
    return M.approx_transactions_by_region(v.link, v.satellites["location"])


def link_integrity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    v = loaded_vault(spark, data_dir)[1]
    return link_integrity(v.link, v.hubs, v.satellites)


def transaction_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_key_conflicts(V.keyed_full(staged(retail_rows(spark, data_dir))))


def location_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _arrivals(spark, data_dir)
    return location_attribute_conflicts(V.keyed_full(rows), order="arrival")


def reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, what was staged against what the vault gives the marts."""
    v = loaded_vault(spark, data_dir)[1]
    return staging_reconciliation(_arrivals(spark, data_dir, spread=True), v.link, v.satellites)


def transaction_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every transaction's profit across the export files."""
    return V.transaction_versions(V.keyed_full(_arrivals(spark, data_dir)))


# ---------------------------------------------------------------- jobs

AUDIT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows_added", LongType())])
VAULT_TABLES = [f"hub_{e.name}" for e in V.ENTITIES] + [f"sat_{e.name}" for e in V.ENTITIES] + ["link_sales"]
MART_TABLES = ["mart_region_category", "mart_customer_segment"]


@dataclass(frozen=True)
class WarehouseLayout:
    """Folder of every table the warehouse job writes."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def _observed_write(df: DataFrame, path: str, mode: str, metric, name: str) -> int:
    obs = Observation(name)
    df.observe(obs, metric.alias("m")).write.mode(mode).parquet(path, compression=CODEC)
    value = obs.get["m"]
    return int(value or 0)


def _work_table(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result; Spark then knows its size and sends small ones out instead of moving large tables."""
    df.write.parquet(path := work_dir(df.sparkSession, name), compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count():
    return F.count(F.lit(1))


def _run_together[T](spark: SparkSession, writes: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent writes as concurrent Spark jobs; returns what each gives, such as its number of rows.

    Hubs and satellites depend only on keyed staging, and the two marts only
    on the stored vault, so their writes share the cluster instead of
    queueing one after another. The first failure cancels the jobs still
    running and is raised, before anything that depends on these tables is
    written. Tables finished by then keep their rows; a rerun adds the rest.
    """
    context = spark.sparkContext
    tag = f"warehouse-{uuid.uuid4().hex}"

    def tagged(write: Callable[[], T]) -> T:
        context.addJobTag(tag)
        return write()

    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = {table: pool.submit(tagged, write) for table, write in writes.items()}
        done, running = wait(futures.values(), return_when=FIRST_EXCEPTION)
        failed = next((future for future in done if future.exception()), None)
        if failed:
            while running:  # a table may start another job after one was cancelled
                context.cancelJobsWithTag(tag)
                _, running = wait(running, timeout=1)
            raise failed.exception()
    return {table: future.result() for table, future in futures.items()}


def _concurrent_writes(layout: WarehouseLayout, tables: dict[str, DataFrame], mode: str) -> dict[str, int]:
    """Write independent tables at the same time (see :func:`_run_together`)."""
    writes = {t: partial(_observed_write, rows, layout.path(t), mode, _count(), t) for t, rows in tables.items()}
    return _run_together(next(iter(tables.values())).sparkSession, writes)


def load_vault(
    spark: SparkSession, layout: WarehouseLayout, staged_rows: DataFrame, load_ts: datetime, order: str = "id"
) -> dict[str, int]:
    """Append one batch of staged rows to the vault; returns rows added per table.

    Look-alike sales are reduced to their earliest row first, which moves the
    staged rows once for all tables. Then hubs and satellites append only
    unseen keys, and the link is written last, after all hubs hold this
    batch's keys. ``order`` ranks the staged rows.
    """
    sales_path = layout.path("first_sales")
    V.first_sales(staged_rows, order).write.mode("overwrite").parquet(sales_path, compression=CODEC)
    full = V.keyed_full(spark.read.parquet(sales_path))
    keyed = full.select(order, "plain", *[c for e in V.ENTITIES for c in (e.bkey, e.hkey)])
    appends: dict[str, DataFrame] = {}
    for e in V.ENTITIES:
        table = f"hub_{e.name}"
        appends[table] = V.hub_rows(keyed, e, load_ts, stored_table(spark, layout.path(table), V.hub_schema(e)), order)
    for e in V.ENTITIES:
        table = f"sat_{e.name}"
        appends[table] = V.satellite_rows(full, e, load_ts, stored_table(spark, layout.path(table), V.satellite_schema(e)), order)
    added = _concurrent_writes(layout, appends, "append")
    hubs = {e.name: spark.read.schema(V.hub_schema(e)).parquet(layout.path(f"hub_{e.name}")) for e in V.ENTITIES}
    stored_link = stored_table(spark, layout.path("link_sales"), V.link_schema())
    link = V.link_rows(keyed, hubs, load_ts, stored_link, order)
    added["link_sales"] = _observed_write(link, layout.path("link_sales"), "append", _count(), "link_sales")
    return added


def stored_vault(spark: SparkSession, layout: WarehouseLayout) -> V.Vault:
    hubs = {e.name: spark.read.schema(V.hub_schema(e)).parquet(layout.path(f"hub_{e.name}")) for e in V.ENTITIES}
    sats = {e.name: spark.read.schema(V.satellite_schema(e)).parquet(layout.path(f"sat_{e.name}")) for e in V.ENTITIES}
    link = spark.read.schema(V.link_schema()).parquet(layout.path("link_sales"))
    return V.Vault(hubs, sats, link)


def stage_and_quarantine(
    spark: SparkSession, layout: WarehouseLayout, rows: DataFrame, load_ts: datetime
) -> tuple[DataFrame, int, int]:
    """Overwrite staging and quarantine from ``rows``; return staged rows and counts.

    Reasons are computed once into a checked table, which both outputs read.
    """
    checked_path = layout.path("checked")
    S.with_reasons(rows).write.mode("overwrite").parquet(checked_path, compression=CODEC)
    checked = spark.read.parquet(checked_path)
    staged_n = _observed_write(S.stage(checked, load_ts), layout.path("staging"), "overwrite", _count(), "staging")
    quarantine_n = _observed_write(
        S.rejects(checked), layout.path("quarantine"), "overwrite", F.sum("copies"), "quarantine"
    )
    return spark.read.parquet(layout.path("staging")), staged_n, quarantine_n


def _vault_marts(spark: SparkSession, layout: WarehouseLayout) -> dict[str, DataFrame]:
    """Both marts from the stored vault, whose sales are summed up once."""
    vault = stored_vault(spark, layout)
    totals = _work_table(M.sale_totals(vault.link, vault.satellites), "sale-totals")
    return {"mart_region_category": M.region_category_totals(totals), "mart_customer_segment": M.customer_segment_totals(totals)}


def warehouse_load(spark: SparkSession, rows: DataFrame, root: str, load_ts: datetime | None = None) -> DataFrame:
    """The whole warehouse run; stores and returns its load audit (table_name, rows_added).

    Steps run in order and the first failure stops the run. Staging,
    quarantine and marts are overwritten; hubs, satellites and the link only
    grow, so a rerun over the same input adds nothing to them.
    """
    load_ts = load_ts or datetime.now(timezone.utc)
    layout = WarehouseLayout(root)
    staged_rows, staged_n, quarantine_n = stage_and_quarantine(spark, layout, rows, load_ts)
    audit = {"staging": staged_n, "quarantine": quarantine_n}
    audit.update(load_vault(spark, layout, staged_rows, load_ts))
    audit.update(_concurrent_writes(layout, _vault_marts(spark, layout), "overwrite"))
    spark.createDataFrame(list(audit.items()), AUDIT_SCHEMA).write.mode("overwrite").parquet(layout.path("load_audit"))
    return spark.read.schema(AUDIT_SCHEMA).parquet(layout.path("load_audit"))


LOG_SCHEMA = StructType(
    [StructField("src_file", StringType()), StructField("rows_added", LongType()), StructField("part", StringType()),
     StructField("loaded_at", TimestampType()), StructField("table_name", StringType())]
)
# Written after all other tables of a file: once the log has it, the file is loaded.
LAST_TABLE = "link_sales"


def load_log(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """One row per file and table that the file's rows were stored in."""
    log = stored_table(spark, layout.path("load_log"), LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def loaded_table(
    spark: SparkSession, layout: WarehouseLayout, table: str, schema: StructType, unfinished: bool = False
) -> DataFrame | None:
    """Rows of ``table`` from all loaded files, or None before the first.

    Every file's rows lie in a part folder of their own, which counts once it
    is in the load log, from which the rows take their load time; what an
    interrupted run left is never read.
    ``unfinished`` adds the logged parts of files that are still being loaded.
    """
    stored = stored_table(spark, layout.path(table), StructType([*schema.fields, StructField("part", StringType())]))
    if stored is None:
        return None
    log = load_log(spark, layout)
    parts = log.where(F.col("table_name") == table).select("src_file", "part", "loaded_at")
    if not unfinished:
        parts = parts.join(log.where(F.col("table_name") == LAST_TABLE).select("src_file"), "src_file", "left_semi")
    return stored.drop("loaded_at").join(parts.drop("src_file"), "part").select(*schema.names)


# A staged row's place in arrival order is one number: its run above this many bits, its id in the run below.
ID_BITS = 40
BATCH_SCHEMA = StructType([StructField("number", LongType()), StructField("batch", StringType())])


def _export_files(rows: DataFrame) -> DataFrame:
    """One row per export file: when it arrived, its number of rows and a checksum that tells whether they changed."""
    return rows.groupBy("src_file").agg(
        F.min("exported_at").alias("exported_at"), _count().alias("lines"), F.sum(F.hash(*sorted(rows.columns))).alias("checksum")
    )


class _PreparedFiles:
    """What each of several new export files adds to every table, worked out for all files together.

    Files are numbered in arrival order, one run each. A key belongs to the
    first run that has it, unless it is stored already. A run's rows of a
    table lie in a folder of their own, which the run moves to that table.
    All this lies in the warehouse, where a load that is started again finds it.
    """

    def __init__(self, spark: SparkSession, layout: WarehouseLayout, batch: str):
        self.spark, self.layout, self.batch = spark, layout, batch
        self.prepared = WarehouseLayout(layout.path(f"prepared/{batch}"))

    @classmethod
    def of(cls, spark: SparkSession, layout: WarehouseLayout, rows: DataFrame, finished: DataFrame) -> _PreparedFiles | None:
        """The files in ``rows`` that are not ``finished``, or None without any.

        The last batch is taken up again if it has just these files, unchanged.
        Only its own runs can have stored keys since it was prepared.
        """
        files = _work_table(_export_files(rows.join(finished, "src_file", "left_anti")), "export-files")
        if files.isEmpty():
            return None
        batches = stored_table(spark, layout.path("prepared_batches"), BATCH_SCHEMA)
        last = None if batches is None else batches.orderBy(F.desc("number")).first()
        if last is not None:
            found = cls(spark, layout, last.batch)
            waiting = found.runs().join(finished, "src_file", "left_anti").select(*files.columns)
            if files.unionByName(waiting).groupBy(*files.columns).count().where("count <> 2").isEmpty():
                return found
        new = cls(spark, layout, uuid.uuid4().hex)
        new.prepare(files, spread_rows(rows))
        entry = pa.table({"number": [1 if last is None else last.number + 1], "batch": [new.batch]})
        append_row(spark, layout.path("prepared_batches"), entry)
        return new

    def runs(self) -> DataFrame:
        """The files by run, with the number of rows that each adds by table."""
        return self.spark.read.parquet(self.prepared.path("runs"))

    def _store(self, table: str, rows: DataFrame) -> DataFrame:
        """Write prepared rows with a folder for each run. Their load time is that of the run, which the load log has.

        Rows with a ``block`` are first brought together by run and block. A
        given number of partitions keeps Spark from merging them: many small
        files take time by their number, not size.
        """
        if "block" in rows.columns:
            rows = rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "run", "block")
        rows = rows.drop("loaded_at", "block")
        rows.write.partitionBy("run").parquet(self.prepared.path(table), compression=CODEC)
        return self.spark.read.schema(rows.schema).parquet(self.prepared.path(table))

    def prepare(self, files: DataFrame, rows: DataFrame) -> None:
        """Stage the ``rows`` of ``files`` and pick the unseen keys."""
        now, order = datetime.now(timezone.utc), "arrival"
        numbered = _work_table(sequence_numbers(files, "run", bucket=[F.col("exported_at")], order=[F.col("src_file")]), "runs")
        runs = numbered.select("run", "src_file")
        checked = _work_table(S.with_reasons(rows.join(runs, "src_file")), "checked")
        tables = _run_together(self.spark, {
            "staging": lambda: self._store("staging", S.stage(checked, now, per=["run"])),
            "quarantine": lambda: self._store("quarantine", S.rejects(checked).join(runs, "src_file").withColumn("block", F.floor(F.col("line_no") / S.LINE_BLOCK))),
        })
        staged_rows = tables["staging"].withColumn(order, F.shiftleft(F.col("run").cast("long"), ID_BITS) + F.col("id"))
        firsts = _run_together(self.spark, {
            e.name: partial(_work_table, V.first_values(staged_rows, e, order), f"first-{e.name}") for e in V.ENTITIES
        })
        place = {"run": F.shiftright(order, ID_BITS), "block": F.floor(F.col(order) / S.LINE_BLOCK)}
        firsts = {name: first.withColumns(place) for name, first in firsts.items()}
        keyed = {e.name: V.keyed_full(firsts[e.name], [e]) for e in V.ENTITIES}

        def stored(table: str, schema: StructType) -> DataFrame | None:
            return loaded_table(self.spark, self.layout, table, schema, unfinished=True)

        old_hubs = {e.name: stored(f"hub_{e.name}", V.hub_schema(e)) for e in V.ENTITIES}
        hubs = {f"hub_{e.name}": V.hub_rows(keyed[e.name], e, now, old_hubs[e.name], order, list(place)) for e in V.ENTITIES}
        satellites = {
            f"sat_{e.name}": V.satellite_rows(keyed[e.name], e, now, stored(f"sat_{e.name}", V.satellite_schema(e)), order, list(place)) for e in V.ENTITIES
        }
        tables |= _run_together(self.spark, {table: partial(self._store, table, new) for table, new in hubs.items()})
        all_hubs = {}
        for e in V.ENTITIES:
            new, old = tables[f"hub_{e.name}"].select(e.bkey, e.hkey), old_hubs[e.name]
            all_hubs[e.name] = new if old is None else new.unionByName(old.select(e.bkey, e.hkey))
        sales = V.keyed_full(firsts["transaction"])
        link = V.link_rows(sales, all_hubs, now, stored(LAST_TABLE, V.link_schema()), order, list(place))
        others = satellites | {LAST_TABLE: link}
        tables |= _run_together(self.spark, {table: partial(self._store, table, new) for table, new in others.items()})
        counts = [
            new.groupBy("run").agg((F.sum("copies") if table == "quarantine" else _count()).alias("rows")).select("run", F.lit(table).alias("table"), "rows")
            for table, new in tables.items()
        ]
        added = reduce(DataFrame.unionByName, counts).groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("table", "rows"))).alias("added"))
        numbered.join(added, "run").write.parquet(self.prepared.path("runs"), compression=CODEC)

    def run(self, file: Row, logged: set[str], after_table: Callable[[str, str], None], pool: ThreadPoolExecutor) -> None:
        """Load one file: append its rows to every table that the log lacks, and log each; the link comes last."""
        load_ts, part = datetime.now(timezone.utc), f"{self.batch}-{file.run}"

        def append(table: str) -> None:
            added, target = file.added.get(table, 0), f"{self.layout.path(table)}/part={part}"
            # A load that was stopped before the log entry has moved the rows already.
            if added and not path_exists(self.spark, target):
                move_folder(self.spark, f"{self.prepared.path(table)}/run={file.run}", target)
            entry = pa.table({"src_file": [file.src_file], "rows_added": [added], "part": [part], "loaded_at": [load_ts]})
            append_row(self.spark, f"{self.layout.path('load_log')}/table_name={table}", entry)
            after_table(file.src_file, table)

        for tables in (["staging", "quarantine"], [t for t in VAULT_TABLES if t != LAST_TABLE], [LAST_TABLE]):
            list(pool.map(append, [t for t in tables if t not in logged]))


def incremental_load(
    spark: SparkSession, rows: DataFrame, root: str, after_table: Callable[[str, str], None] = lambda src_file, table: None
) -> DataFrame:
    """Load export files one run per file, in arrival order, resuming after a stop.

    Each run appends its file's staged and rejected rows, and only keys that no
    earlier run stored. Which these are is worked out for all new files
    together beforehand, so many small files do not take many small Spark jobs.
    Every table that a run appends to is entered in the load log. A restart
    skips finished files and goes on with the interrupted one: tables in the
    log stay as they are, the others get their rows. What was worked out before
    the stop is used again, unless files were added or changed since. The log
    and the tables then equal those of an unbroken load.
    ``after_table`` is called with the file and table after each entry; an
    exception that it raises stops the load.
    Returns the log: one row per (src_file, table_name).
    """
    layout = WarehouseLayout(root)
    log = load_log(spark, layout)
    finished = log.where(F.col("table_name") == LAST_TABLE).select("src_file")
    logged: dict[str, set[str]] = {}
    for entry in log.join(finished, "src_file", "left_anti").toLocalIterator():
        logged.setdefault(entry.src_file, set()).add(entry.table_name)
    # The log grows while the files are loaded, so those to load are listed before.
    files = _PreparedFiles.of(spark, layout, rows, finished)
    if files is not None:
        waiting = _work_table(files.runs().join(finished, "src_file", "left_anti"), "waiting-files")
        with ThreadPoolExecutor(max_workers=len(VAULT_TABLES)) as pool:
            for file in waiting.orderBy("run").toLocalIterator():
                files.run(file, logged.get(file.src_file, set()), after_table, pool)
    return load_log(spark, layout).select("src_file", "table_name", "rows_added")


def vault_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse job into a fresh folder and return its audit."""
    root = work_dir(spark, "warehouse")
    return warehouse_load(spark, retail_rows(spark, data_dir), root, DEFAULT_LOAD_TS)


def incremental_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-file incremental load into a fresh folder and return its log."""
    root = work_dir(spark, "warehouse-incremental")
    return incremental_load(spark, retail_rows(spark, data_dir), root)


REPAIR_SCHEMA = "table_name string, key_column string, rows_found long, repeated_keys long, conflicting_keys long, rows_left long"


def repair_vault(spark: SparkSession, root: str) -> DataFrame:
    """Check every primary and unique key of the stored vault and remove surplus rows; the row loaded first stays.

    Returns one row per table and key. Only tables with repeated keys are
    written anew; their old versions stay beside them. Running it again changes nothing.
    """
    layout = WarehouseLayout(root)
    keys = {f"hub_{e.name}": [e.bkey, e.hkey] for e in V.ENTITIES} | {f"sat_{e.name}": [e.hkey] for e in V.ENTITIES} | {LAST_TABLE: [V.LINK_KEY]}
    report = []
    for table, columns in keys.items():
        stored = spark.read.parquet(layout.path(table))
        rows_found = rows_left = stored.count()
        hashes = [_work_table(repeated_hashes(stored, key), "repeated-hashes") for key in columns]
        found = [repeated_keys(stored, key, some).first() for key, some in zip(columns, hashes)]
        if found[0].repeated_keys:
            replace_table(first_loaded(stored, columns[0], hashes[0]), layout.path(table))
            rows_left = spark.read.parquet(layout.path(table)).count()
        report += [(table, key, rows_found, *counts, rows_left) for key, counts in zip(columns, found)]
    return spark.createDataFrame(report, REPAIR_SCHEMA)


WITHDRAWAL_SCHEMA = "table_name string, rows_before long, rows_removed long, rows_changed long, rows_after long"
MART_KEYS = {"mart_region_category": ["region", "category", "sub_category"], "mart_customer_segment": ["segment", "region", "ship_mode"]}


def withdraw_file(spark: SparkSession, rows: DataFrame, root: str, src_file: str, load_ts: datetime | None = None) -> DataFrame:
    """Take one export file back out of the warehouse that :func:`warehouse_load` stored from ``rows``.

    Vault and marts then hold what a load of all other files gives: keys that
    only this file has go, others take the values of their earliest remaining
    row. ``rows`` has the lines of all files. Only the file's own keys are
    compared, and only tables that change are written anew; their old versions
    stay beside them. Every table's new rows follow from ``rows`` alone, so a
    withdrawal that was stopped can be started again, and repeating a finished
    one changes nothing. Staging and quarantine keep what the last load left.
    Returns one row per table with its rows before and after.
    """
    layout, order = WarehouseLayout(root), "arrival"
    load_ts = load_ts or datetime.now(timezone.utc)
    loaded_at = F.lit(load_ts).cast(TimestampType())
    staged_rows = S.staged_in_arrival_order(S.with_reasons(spread_rows(rows)), load_ts)
    from_file = F.col("arrival.src_file") == F.lit(src_file)
    staged_rows = _work_table(staged_rows.withColumn("withdrawn", from_file), "staged-rows")
    keyed = V.keyed_full(staged_rows)
    gone = _work_table(V.with_link_key(keyed.where("withdrawn")), "withdrawn-rows")
    # All tables follow from these few rows. Ship modes, segments and products are short lists, so one pass finds their combinations.
    lists = [V.ENTITY[n] for n in ("ship_mode", "segment", "product")]
    few = _run_together(spark, {
        "sales": partial(_work_table, X.related_sales(keyed, gone).select(*staged_rows.columns), "related-sales"),
        "locations": partial(_work_table, X.earliest_values(staged_rows, [V.ENTITY["location"]], order), "earliest-locations"),
        "lists": partial(_work_table, X.earliest_values(staged_rows, lists, order), "earliest-lists"),
    })
    sales = V.keyed_full(few["sales"])
    held = {e.name: V.keyed_full(few["lists"], [e]) for e in lists} | {"location": V.keyed_full(few["locations"], [V.ENTITY["location"]]), "transaction": sales}
    for table in VAULT_TABLES + MART_TABLES:
        finish_replacement(spark, layout.path(table))

    def change(table: str, key: str, successors: DataFrame) -> tuple[int, int, int, int]:
        stored = spark.read.parquet(layout.path(table))
        changes = _work_table(X.effects(stored, _work_table(successors, f"successors-{table}"), key), f"changes-{table}")
        changed, removed = changes.agg(F.count("new"), F.count_if(F.col("new").isNull())).first()
        before = stored.count()
        if changed or removed:
            replace_table(X.applied(stored, changes, key, loaded_at), layout.path(table))
        return before, removed, changed, before - removed

    tables = {}
    for e in V.ENTITIES:
        some, own = held[e.name], held[e.name].where("withdrawn")
        tables[f"hub_{e.name}"] = partial(change, f"hub_{e.name}", e.bkey, X.hub_successors(some, own, e, order))
        tables[f"sat_{e.name}"] = partial(change, f"sat_{e.name}", e.hkey, X.satellite_successors(some, own, e, order))
    report = _run_together(spark, tables)
    new_hubs = {e.name: spark.read.schema(V.hub_schema(e)).parquet(layout.path(f"hub_{e.name}")) for e in V.ENTITIES}
    touched = _work_table(X.touched_links(sales, gone, new_hubs), "touched-links")
    links = _work_table(X.remaining_links(sales, touched, order), "remaining-links")
    report[LAST_TABLE] = change(LAST_TABLE, V.LINK_KEY, X.link_successors(links, new_hubs))

    def renew(table: str, mart: DataFrame) -> tuple[int, int, int, int]:
        before = spark.read.parquet(layout.path(table))
        mart.write.parquet(mart_path := work_dir(spark, table))
        after = spark.read.parquet(mart_path)
        counts = tuple(X.mart_differences(before, after, MART_KEYS[table]).first())
        replace_table(after, layout.path(table))
        return counts

    report |= _run_together(spark, {table: partial(renew, table, mart) for table, mart in _vault_marts(spark, layout).items()})
    return spark.createDataFrame([(table, *counts) for table, counts in report.items()], WITHDRAWAL_SCHEMA)


def file_withdraw_query(spark: SparkSession, data_dir: str, src_file: str | None = None) -> DataFrame:
    """Load the warehouse, then withdraw ``src_file``, by default the file that arrived first."""
    rows, root = retail_rows(spark, data_dir), work_dir(spark, "warehouse")
    warehouse_load(spark, rows, root, DEFAULT_LOAD_TS)
    if src_file is None:
        src_file = rows.agg(F.min(F.struct(*S.ARRIVAL_ORDER))).first()[0]["src_file"]
    return withdraw_file(spark, rows, root, src_file)


class LoadStopped(Exception):
    """The load was told to stop."""


def incremental_resume_query(spark: SparkSession, data_dir: str, stop_after: str = "hub_product") -> DataFrame:
    """Stop the per-file load inside a file, once ``stop_after`` is stored, start it again and return its log.

    The file is the second to arrive, or the only one.
    """
    rows, root = retail_rows(spark, data_dir), work_dir(spark, "warehouse-resumed")
    stop_in = min(2, rows.select("src_file").distinct().count())
    begun: set[str] = set()

    def stop(src_file: str, table: str) -> None:
        begun.add(src_file)
        if len(begun) == stop_in and table == stop_after:
            raise LoadStopped(f"{src_file}: {table}")

    try:
        incremental_load(spark, rows, root, stop)
    except LoadStopped:
        pass
    return incremental_load(spark, rows, root)
