"""Table maintenance: year-partitioned readings, delivery merges, register and list refreshes.

Merges are deterministic: the preferred version of a key is the latest
arrival, then the largest value (null lowest), then quality in text order.
That rule is commutative and idempotent, so applying deliveries twice or in
another order gives the same table, and a merge interrupted before its
ledger entry can simply be run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.functions.calendar import in_years, with_calendar
from stationwx.functions.numeric import exact_sum
from stationwx.operators.quality import READING_COLUMNS, READING_KEY, latest_versions, version_preference
from stationwx.session import list_folders, path_exists
from stationwx.sources.lines import judge_reading_lines, judge_region_lines, judge_station_lines
from stationwx.sources.sinks import write_table
from stationwx.sources.tables import READINGS_SCHEMA

PUBLISHED_SCHEMA = "part string, run string"

# --- readings partitioned by year ----------------------------------------------------


def write_readings_by_year(readings: DataFrame, table_path: str) -> DataFrame:
    """Write every reading into a Parquet table with one partition per year of observation.

    The table is replaced as a whole, never appended to.  Returns one row per
    year, counted from the written table: ``year, n_rows, n_stations,
    min_date, max_date``.  Spark sorts each task's rows by year before
    writing, so a task keeps one file open at a time.
    """
    table = write_table(readings.withColumn("year", F.year("obs_date").cast("int")), table_path, ["year"],
                        replace=True)
    return table.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("station").alias("n_stations"),
        F.min("obs_date").alias("min_date"), F.max("obs_date").alias("max_date")).select(
        F.col("year").cast("int"), "n_rows", "n_stations", "min_date", "max_date")


# --- delivered readings ------------------------------------------------------------------

def judged_deliveries(lines: DataFrame, kind: str) -> DataFrame:
    """The delivery lines of one kind of readings, judged; only precipitation may come without a time."""
    return judge_reading_lines(lines.where(F.col("file_kind") == kind), time_required=kind != "precipitation")


def delivery_versions(lines: DataFrame, kind: str = "temperature") -> DataFrame:
    """Valid delivery lines of one kind as reading versions that arrived at ``received_at``."""
    return judged_deliveries(lines, kind).where(F.col("reason").isNull()).select(
        "station", "obs_date", F.nullif("obs_time", F.lit("")).alias("obs_time"), "value", "quality",
        F.col("received_at").alias("loaded_at"), "delivery_id")


def merge_versions(*frames: DataFrame) -> DataFrame:
    """The preferred version of every key among all given versions.

    The merged rows are then range-partitioned on (date, station, time):
    with one row per key there is no hot key left, a busy day can still be
    split between tasks, and each task holds a contiguous span of days, so
    writing by year makes few files.
    """
    union = None
    for frame in frames:
        part = frame.select(*READING_COLUMNS)
        union = part if union is None else union.unionByName(part)
    return latest_versions(union).select(*READING_COLUMNS).repartitionByRange("obs_date", "station", "obs_time")


def _year_partitioned(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("obs_date").cast("int"))


def _published(spark: SparkSession, table_path: str) -> dict[str, str] | None:
    """The year folders of the newest finished list, each with the run that wrote it; None before the first list."""
    lists = f"{table_path}/published"
    finished = [n for n in list_folders(spark, lists) if path_exists(spark, f"{lists}/{n}/_SUCCESS")]
    if not finished:
        return None
    # One row per calendar year.
    return {r.part: r.run for r in spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{lists}/{finished[-1]}").collect()}


def _publish(spark: SparkSession, table_path: str, runs: dict[str, str]) -> None:
    """Make a list of year folders the table's current state: it counts from the moment it is complete."""
    lists = f"{table_path}/published"
    number = max((int(n) for n in list_folders(spark, lists)), default=0) + 1
    rows = spark.createDataFrame(sorted(runs.items()), PUBLISHED_SCHEMA)
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{lists}/{number:012d}")


def _read_parts(spark: SparkSession, table_path: str, runs: dict[str, str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], READINGS_SCHEMA)
    return spark.read.schema(READINGS_SCHEMA).parquet(
        *[f"{table_path}/runs/{run}/{part}" for part, run in sorted(runs.items())])


def read_merged_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The current state of a readings table that ``apply_deliveries`` keeps."""
    runs = _published(spark, table_path)
    if runs is None:
        raise ValueError(f"no published readings table at {table_path}")
    return _read_parts(spark, table_path, runs)


def apply_deliveries(spark: SparkSession, lines: DataFrame, table_path: str, ledger_path: str,
                     quarantine_path: str, initial_readings: DataFrame | None = None,
                     applied_at: dt.datetime | None = None, kind: str = "temperature") -> DataFrame:
    """Merge pending deliveries of one kind of readings into a year-partitioned readings table.

    * When the table does not exist yet it is built, in one pass, from the
      current versions of ``initial_readings`` and the pending deliveries.
    * Every given line is merged, also of a delivery that was seen before:
      its lines may arrive in parts, and merging one again changes nothing.
      Rejected lines that the quarantine table lacks are added to it.
    * Only the years the pending versions touch are read, merged and written,
      to new folders under ``runs/``.  A small list under ``published/`` then
      names the folder of every year.  Readers follow the newest complete
      list, so a run stopped at any point leaves the table as it was, and
      running it again finishes the work.  Folders that no list names any
      more stay until someone removes them.
    * All pending deliveries merge at once, which equals applying them one by
      one in ``received_at`` order because the merge rule is order-free.
    * The ledger records, after the table is published, which deliveries, or
      parts of them, were applied when.

    One job at a time may write to a table.  Returns the whole merged table.
    """
    own_lines = lines.where(F.col("file_kind") == kind)
    rejected = judged_deliveries(lines, kind).where(F.col("reason").isNotNull()).select(
        "delivery_id", "line_no", "file_kind", "line", "reason")
    if path_exists(spark, f"{quarantine_path}/_SUCCESS"):
        known = spark.read.parquet(quarantine_path).select("delivery_id", "line_no")
        rejected = rejected.join(known, ["delivery_id", "line_no"], "left_anti").select(*rejected.columns)
    rejected.write.mode("append").parquet(quarantine_path)

    versions = delivery_versions(own_lines, kind)
    runs = _published(spark, table_path)
    if runs is None:
        if initial_readings is None:
            raise ValueError(f"no readings table at {table_path} and no initial readings")
        runs, current = {}, initial_readings
    else:
        # The touched years are bounded by the calendar: a few hundred values at most.
        touched = {f"year={r.year}" for r in versions.select(F.year("obs_date").alias("year")).distinct().collect()}
        current = _read_parts(spark, table_path, {part: run for part, run in runs.items() if part in touched})
    run = uuid.uuid4().hex
    write_table(_year_partitioned(merge_versions(current, versions)), f"{table_path}/runs/{run}", ["year"])
    written = [part for part in list_folders(spark, f"{table_path}/runs/{run}") if part.startswith("year=")]
    _publish(spark, table_path, runs | dict.fromkeys(written, run))

    stamp = applied_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger = own_lines.groupBy("delivery_id").agg(
        F.max("file_name").alias("file_name"), F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines")).withColumn("applied_at", F.lit(stamp))
    if path_exists(spark, f"{ledger_path}/_SUCCESS"):
        part = ["delivery_id", "received_at", "n_lines"]
        ledger = ledger.join(spark.read.parquet(ledger_path).select(part), part, "left_anti").select(ledger.columns)
    ledger.write.mode("append").parquet(ledger_path)
    return read_merged_readings(spark, table_path)


# --- what deliveries change ------------------------------------------------------------

def revised_months(readings: DataFrame, delivered: DataFrame, first_year: int = 1993, last_year: int = 2016) -> DataFrame:
    """The station months whose precipitation the delivered versions change.

    Returns ``station, year, month, old_precip, new_precip`` (null without any
    value) and ``n_changed``: keys that get another winning value or are
    new.  Only the months that deliveries touch are read from the readings.
    Each key's winners with and without the deliveries come from one aggregation.
    """
    month = ["station", "year", "month"]
    delivered = with_calendar(in_years(delivered.select(*READING_COLUMNS), first_year, last_year))
    loaded = with_calendar(in_years(readings.select(*READING_COLUMNS), first_year, last_year)).join(
        delivered.select(*month).distinct(), month, "left_semi")
    versions = loaded.withColumn("known", F.lit(True)).unionByName(delivered.withColumn("known", F.lit(False)))
    preference = version_preference()
    winners = versions.groupBy(*READING_KEY, "year", "month").agg(
        F.min(F.when(F.col("known"), preference)).alias("old"), F.min(preference).alias("new"))
    changed = F.col("old").isNull() | ~F.col("old.value").eqNullSafe(F.col("new.value"))
    return winners.groupBy(*month).agg(
        exact_sum("old.value").alias("old_precip"), exact_sum("new.value").alias("new_precip"),
        F.count_if(changed).alias("n_changed")).where(F.col("n_changed") > 0)


def republished_totals(published: DataFrame, revisions: DataFrame) -> DataFrame:
    """Monthly totals (``year, month, station, monthly_precip``) with the revised months put in place of the old ones."""
    revised = revisions.select("year", "month", "station", F.col("new_precip").alias("monthly_precip"))
    kept = published.join(revised, ["year", "month", "station"], "left_anti")
    return kept.unionByName(revised.where(F.col("monthly_precip").isNotNull()))


# --- station register -----------------------------------------------------------------

REGISTER_COLUMNS = ("station", "station_name", "height_m", "lat", "lon", "elevation_m", "active_from",
                    "active_to")


def register_upsert(stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge delivered station-register lines into the register, one row per station.

    Per station the winning line is the latest received, then the largest
    delivery id, then the largest line number.  Stations without delivered
    lines stay as they are, with a null ``updated_at``.
    """
    judged = judge_station_lines(lines.where(F.col("file_kind") == "stations"))
    valid = judged.where(F.col("reason").isNull())
    fields = [c for c in REGISTER_COLUMNS if c != "station"]
    latest = F.struct("received_at", "delivery_id", "line_no", *fields)
    delivered = (valid.groupBy("station").agg(F.max(latest).alias("w"))
                 .select("station", *[F.col(f"w.{c}").alias(c) for c in fields],
                         F.col("w.received_at").alias("updated_at")))
    kept = (stations.join(delivered.select("station"), "station", "left_anti")
            .select(*REGISTER_COLUMNS, F.lit(None).cast("timestamp").alias("updated_at")))
    return kept.unionByName(delivered)


def register_rejects(lines: DataFrame) -> DataFrame:
    judged = judge_station_lines(lines.where(F.col("file_kind") == "stations"))
    return judged.where(F.col("reason").isNotNull()).select("delivery_id", "line_no", "file_kind", "line", "reason")


# --- regional station lists -------------------------------------------------------------

def region_list_refresh(region_stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace each county's list by its latest delivered list file; keep the others.

    The latest file of a county (largest ``received_at``, then delivery id)
    replaces the whole list, even with fewer stations.  One row per county
    and station; a pair named twice keeps the smaller name in text order.
    """
    judged = judge_region_lines(lines.where(F.col("file_kind") == "region"))
    files = judged.select("county", "delivery_id", "received_at").distinct()
    latest = (files.groupBy("county")
              .agg(F.max(F.struct("received_at", "delivery_id")).alias("w"))
              .select("county", F.col("w.delivery_id").alias("delivery_id")))
    delivered = (judged.where(F.col("reason").isNull())
                 .join(latest, ["county", "delivery_id"], "left_semi")
                 .select("county", "station", "station_name"))
    kept = region_stations.join(latest.select("county"), "county", "left_anti").select(
        "county", "station", "station_name")
    return (delivered.unionByName(kept).groupBy("county", "station")
            .agg(F.min("station_name").alias("station_name")))


def region_rejects(lines: DataFrame) -> DataFrame:
    judged = judge_region_lines(lines.where(F.col("file_kind") == "region"))
    return judged.where(F.col("reason").isNotNull()).select("delivery_id", "line_no", "file_kind", "line", "reason")
