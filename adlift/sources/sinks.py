"""Writing and publishing the mart and its derived data sets.

* The mart is written partitioned by platform and load, and sorted by date
  within each file, so platform filters prune folders and date filters skip row
  groups. Every write task holds rows of one export, so each task writes one
  file and the write needs no shuffle. A load is a build or one micro-batch of a
  stream; adding a load again replaces it, and a build replaces all loads.
* The merged (current) mart is partitioned by slot, platform and ISO week. A
  merge writes each week that incoming rows touch to the one of two slots that
  readers do not use, then commits all of them with one small file that says
  which slot holds each week. A merge that stops before its commit changes
  nothing for readers, and the next one writes over what it left. So however
  many merges there are, a week is stored twice at most.
  Restatements and late rows reach back up to about 45 days, so a nightly
  merge touches some seven weeks whether the partitions are days or weeks;
  weeks give the same rewrite volume with a seventh of the folders and files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from adlift.functions.dates import week_start
from adlift.operators.history import number_versions
from adlift.operators.mart import latest_per_key, many_repeats, row_ratios, with_row_metrics
from adlift.sources.exports import CSV_OPTIONS, read_csv_typed
from adlift.sources.schemas import (
    CURRENT_MART_COLUMNS,
    CURRENT_MART_SCHEMA,
    MART_COLUMNS,
    MART_KEY,
    MART_SCHEMA,
)


# Of the stored exports, marts and history: files a fifth smaller than with Spark's default.
COMPRESSION = "zstd"


def _write_load(u: DataFrame, location: str, load: str, replace: str) -> None:
    # The writer needs its rows ordered by the partition columns first; asking
    # for the date after them keeps the date order in each file. Neighbouring
    # rows of one campaign compress better.
    (
        u.select(*MART_COLUMNS, F.lit(load).alias("load"))
        .sortWithinPartitions("platform", "load", "date", "campaign_id", "ad_group_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .option("compression", COMPRESSION)
        .partitionBy("platform", "load")
        .parquet(location)
    )


def write_mart(u: DataFrame, location: str) -> None:
    """Store the mart at ``location``, replacing all earlier content."""
    _write_load(u, location, "build", "static")


def add_load(u: DataFrame, location: str, load: str) -> None:
    """Add rows to the mart at ``location`` as one named load; the same load added again replaces itself."""
    _write_load(u, location, load, "dynamic")


def read_mart(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored mart with its declared schema, columns in mart order."""
    return spark.read.schema(MART_SCHEMA).parquet(location).select(*MART_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; errors other than a missing path are raised."""
    try:
        spark.read.schema("missing int").parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _last_commit(spark: SparkSession, location: str) -> tuple[int, dict]:
    """The number of the last merge, and the slot that holds each (platform, week): a few rows a week."""
    if not table_exists(spark, f"{location}/commits"):
        return 0, {}
    commits = spark.read.schema("merge long, platform string, week date, slot int").json(f"{location}/commits/*").collect()
    last = max((r["merge"] for r in commits), default=0)
    return last, {(r["platform"], r["week"]): r["slot"] for r in commits if r["merge"] == last}


def _read_weeks(spark: SparkSession, location: str, live: dict) -> DataFrame:
    # The rows as stored, without ratios; ``merged_in`` is the number of the merge that brought the row.
    added = [("merged_in", T.LongType()), ("week", T.DateType()), ("slot", T.IntegerType())]
    columns = [f for f in CURRENT_MART_SCHEMA.fields if f.name not in row_ratios()] + [T.StructField(*column) for column in added]
    if not live:
        return spark.createDataFrame([], T.StructType(columns[:-1]))
    held = [f"{slot}|{platform}|{week.isoformat()}" for (platform, week), slot in live.items()]
    place = F.concat_ws("|", F.col("slot").cast("string"), "platform", F.col("week").cast("string"))
    stored = spark.read.schema(T.StructType(columns)).parquet(f"{location}/weeks")
    return stored.where(place.isin(held)).drop("slot")


def read_current_mart(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored merged mart, columns in order, ``exported_at`` last; empty before the first merge.

    The rows stay readable during the next merge, but not beyond it: read again after merging.
    """
    return with_row_metrics(_read_weeks(spark, location, _last_commit(spark, location)[1])).select(*CURRENT_MART_COLUMNS)


def read_current_weeks(spark: SparkSession, location: str, touched: list) -> DataFrame:
    """The stored current mart restricted to some (platform, week) partitions, with ``merged_in`` and ``week``."""
    live = _last_commit(spark, location)[1]
    return with_row_metrics(_read_weeks(spark, location, {week: live[week] for week in touched if week in live}))


# Rows per merged-mart file: as many as one task sorts in memory.
ROWS_PER_FILE = 1_000_000


# Rows that a task sorts at a time before they move.
SORTED_ROWS = 100_000


def ad_groups_together(rows: DataFrame) -> DataFrame:
    """The same rows, in runs sorted by ad group and day: names repeat in neighbouring rows, so a shuffle compresses them better.

    A task holds one run at a time, so unlike a full sort this never spills.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SORTED_ROWS:
                yield from in_order(held)
                held = []
        if held:
            yield from in_order(held)

    def in_order(held: list) -> list:
        table = pa.Table.from_batches(held)
        return table.sort_by([(c, "ascending") for c in ("platform", "campaign_id", "ad_group_id", "date")]).to_batches()

    return rows.mapInArrow(run, rows.schema)


def merge_into_mart(
    incoming: DataFrame, location: str, files_per_week: int | None = None, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Merge rows (mart columns plus ``exported_at``) into the stored current mart.

    For each (platform, date, campaign_id, ad_group_id) the row with the
    greatest ``exported_at`` wins, whether it is stored or incoming; exact
    repeats change nothing, so running the same merge again, or splitting the
    rows into several merges in any order, gives the same table.

    Only the (platform, week) partitions that incoming rows touch are read
    (pruned at planning time) and written anew. The list of touched partitions is
    bounded by the calendar, not by the data. Rows move once: to the task that writes
    their file, which picks the latest row per key and writes in the order it sorted
    them. Incoming rows are put beside others of their ad group first, so that they take
    less room on the way. Ratios are neither moved nor stored, but computed when the mart is read. A week has
    ``files_per_week`` files, by default enough for ``rows_per_file`` rows per
    file, and no task holds many more. Where many incoming rows are repeats, they
    are first collapsed inside each task.
    """
    spark = incoming.sparkSession
    rows = incoming.select(*CURRENT_MART_COLUMNS).drop(*row_ratios()).withColumn("week", week_start("date"))
    per_part = rows.groupBy("platform", "week").agg(F.count("*").alias("n"), many_repeats(*MART_KEY).alias("repeats")).collect()
    if not per_part:
        return read_current_mart(spark, location)
    if any(r["repeats"] for r in per_part):
        rows = latest_per_key(rows)
    sizes = {(r["platform"], r["week"]): r["n"] for r in per_part}
    number, live = _last_commit(spark, location)
    kept = _read_weeks(spark, location, {week: live[week] for week in sizes if week in live})
    for r in kept.groupBy("platform", "week").agg(F.count("*").alias("n")).collect():
        sizes[(r["platform"], r["week"])] += r["n"]
    rows = kept.unionByName(ad_groups_together(rows).withColumn("merged_in", F.lit(number + 1).cast("long")))
    place = F.concat_ws("|", F.col("platform"), F.col("week").cast("string"))
    tasks, task = _writing_tasks(sizes, files_per_week, rows_per_file, spark.sparkContext.defaultParallelism)
    slots = {week: 1 - live.get(week, 1) for week in sizes}
    second = [f"{p}|{w.isoformat()}" for (p, w), slot in slots.items() if slot]
    slot = place.isin(second).cast("int")
    (
        latest_in_file_order(rows, tasks, task, slot)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy("slot", "platform", "week")
        .parquet(f"{location}/weeks")
    )
    commit_merge(spark, location, number + 1, live | slots)
    return read_current_mart(spark, location)


def latest_in_file_order(rows: DataFrame, tasks: int, task: Column, slot: Column) -> DataFrame:
    """The latest row per key, in the task that writes its file and in the order of the merged mart's files.

    ``task`` and ``slot`` must follow from a row's key. Named in the window, they
    spare a second shuffle and a second sort.
    """
    dealt = rows.withColumn("task", task).drop("week").repartitionById(tasks, "task")
    dealt = dealt.withColumn("week", week_start("date")).withColumn("slot", slot)
    versions = Window.partitionBy("slot", "platform", "week", "date", "campaign_id", "ad_group_id", "task")
    latest = F.row_number().over(versions.orderBy(F.col("exported_at").desc(), "merged_in"))
    merged = dealt.withColumn("_rank", latest).where(F.col("_rank") == 1).drop("_rank", "task")
    return merged.sortWithinPartitions("slot", "platform", "week", "date")


def _writing_tasks(sizes: dict, files_per_week: int | None, rows_per_file: int, cores: int) -> tuple[int, Column]:
    """How many tasks write the weeks, and which of them gets a row; small weeks share a task, large ones take several."""
    per_task = max(1, min(rows_per_file, sum(sizes.values()) // cores))
    before, tasks, weeks = 0, 0, []
    for (platform, week), n in sizes.items():
        first, files = before // per_task, files_per_week or -(-n // rows_per_file)
        weeks += [F.lit(f"{platform}|{week.isoformat()}"), F.struct(F.lit(first).alias("first"), F.lit(files).alias("files"))]
        before, tasks = before + n, max(tasks, first + files)
    week = F.create_map(*weeks)[F.concat_ws("|", F.col("platform"), F.col("week").cast("string"))]
    return tasks, (week["first"] + F.pmod(F.xxhash64("campaign_id", "ad_group_id"), week["files"])).cast("int")


def commit_merge(spark: SparkSession, location: str, number: int, slots: dict) -> None:
    """Make the written slots the current content of their weeks; the commit before stays until the next."""
    rows = [(number, p, w, slot) for (p, w), slot in slots.items()]
    commit = spark.createDataFrame(rows, "merge long, platform string, week date, slot int")
    commit.coalesce(1).write.mode("overwrite").json(f"{location}/commits/{number % 2}")


def merge_delivery(incoming: DataFrame, location: str) -> dict:
    """Merge rows into the stored current mart and count what that changed.

    ``inserted_keys`` are ad-group days that the mart did not hold, ``updated_keys`` those
    whose version was replaced by a later export. A merge removes no key and notes its number
    in the rows it brings, so counting rows before and after tells both.
    """
    spark = incoming.sparkSession
    number, live = _last_commit(spark, location)
    held = _read_weeks(spark, location, live).count()
    merge_into_mart(incoming, location)
    stored = _read_weeks(spark, location, _last_commit(spark, location)[1])
    rows, brought = stored.agg(F.count("*"), F.count_if(F.col("merged_in") > number)).first()
    return {"inserted_keys": rows - held, "updated_keys": brought - (rows - held)}


def add_to_history(rows: DataFrame, location: str, load: str) -> None:
    """Add rows (mart columns plus ``exported_at``) to the stored history as one named load.

    Nothing stored is read or rewritten, whatever dates and exports the rows are of; the
    same load added again replaces itself.
    """
    (
        rows.select(*CURRENT_MART_COLUMNS, F.lit(load).alias("load"))
        .sortWithinPartitions("platform", "load", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy("platform", "load")
        .parquet(location)
    )


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each ad-group day in the stored history, numbered, with the time it was current."""
    return number_versions(spark.read.schema(CURRENT_MART_SCHEMA).parquet(location))


def export_csv(u: DataFrame, path: str) -> None:
    """Write the mart as UTF-8 CSV with one header line, replacing the folder's content.

    Leading and trailing spaces are kept (Spark trims them by default), a
    value with a comma, quote or line break is quoted, quotes are doubled and
    NULL is an empty field.
    """
    u.select(*MART_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV mart folder back with the mart's schema."""
    return read_csv_typed(spark, path, MART_SCHEMA, line_breaks=True)


def write_json_feed(df: DataFrame, path: str) -> None:
    """Write a dashboard feed as JSON records (one object per line), replacing earlier content."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)


def read_json_feed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a JSON feed back with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).json(path).select(*like.columns)
