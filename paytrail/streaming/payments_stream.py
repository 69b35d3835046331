"""Streaming ingestion of payment reports with upserts and retractions.

Reports arrive in any order, some years late, and a record may be corrected by a later report. The
current version of a record is the one with the latest ``published_at``, then the greatest amount.

Each micro-batch is merged with the current table by one grouped maximum, after the only shuffle. The table is split into parts
by a hash of the record id, and only the parts that a batch touches are written anew, in a folder named
for the batch. The batch also logs its changes: +1 for a new current version and -1 for the version it
replaces, so totals over the log take back what a replaced version had added.

The checkpoint keeps the stream's progress. A batch's folders appear in one step each, so a batch that
runs again after a failure finds them and neither loses nor repeats a change. No watermark is set: a
report, however late, still meets its record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.sources.tables import PAYMENT_COLUMNS, PAYMENT_TYPES, typed_payments
from paytrail.storage import located, write_once

KEY = "record_id"
ORDER = ["published_at", "total_amount_of_payment_usdollars"]
TYPES = dict(PAYMENT_TYPES)
# The columns that order versions come first, so the greatest struct is the current version.
VERSION = ORDER + [c for c in PAYMENT_COLUMNS if c not in (KEY, *ORDER)]
VERSION_TYPE = "struct<" + ", ".join(f"`{c}`: {TYPES[c]}" for c in VERSION) + ">"
TABLE_SCHEMA = f"`{KEY}` {TYPES[KEY]}, version {VERSION_TYPE}, replaced {VERSION_TYPE}, is_new boolean"
CHANGE_SCHEMA = ", ".join(f"`{c}` {TYPES[c]}" for c in [KEY, *VERSION]) + ", `change` int, batch_id long"

#: Parts of the current table; a location keeps the number it started with.
PARTS = 64
#: Pieces of a part that different tasks may merge and write.
SLICES = 16
#: Replaced parts stay readable for so many batches.
KEPT_BATCHES = 10
#: Input of one micro-batch, so that a long backlog is taken in steps.
BATCH_BYTES = 64 << 30


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw payment reports under ``source`` as a stream, typed by name."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    place, files = located(spark, source)
    if files.getFileStatus(place).isFile():
        # a single file: watch its folder for that name only
        return typed_payments(reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString()))
    return typed_payments(reader.parquet(source))


def part_of_key() -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(PARTS)).cast("int")


def part_folders(spark: SparkSession, location: str) -> list[tuple[int, int, str]]:
    """(batch, part, folder) of every part that the stream has written and not removed."""
    pattern, files = located(spark, f"{location}/current/batch_id=*/part=*")
    found = [f.getPath().toString() for f in files.globStatus(pattern) or []]
    return [(*(int(name.partition("=")[2]) for name in path.split("/")[-2:]), path) for path in found]


def newest(folders: list[tuple[int, int, str]], before: int | None = None) -> dict[int, str]:
    """The latest folder of each part, of all batches or of those before one."""
    return {part: path for batch, part, path in sorted(folders) if before is None or batch < before}


def read_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TABLE_SCHEMA)


def merge_versions(reports: DataFrame, current: DataFrame) -> DataFrame:
    """One row per record of either side: its current version, the version this replaces, whether it is new, and its part.

    Rows are shuffled by part, so that the result can be written by part as it is.
    """
    rows = reports.select(KEY, F.struct(*VERSION).alias("version"), F.lit(None).cast(VERSION_TYPE).alias("old")).union(
        current.select(KEY, "version", F.col("version").alias("old")))
    piece = F.pmod(F.xxhash64(F.lit(SLICES), KEY), F.lit(SLICES))
    placed = rows.select("*", part_of_key().alias("part"), piece.alias("slice")).repartition("part", "slice")
    best = placed.groupBy("part", "slice", KEY).agg(F.max("version").alias("version"), F.max("old").alias("old"))
    return best.select(KEY, "version", F.when(~F.col("version").eqNullSafe(F.col("old")), F.col("old")).alias("replaced"),
                       F.col("old").isNull().alias("is_new"), "part")


def changes_of(merged: DataFrame) -> DataFrame:
    """The change rows of one batch: each new current version, and each version that was replaced."""
    both = F.array(F.struct("version", F.lit(1).alias("change")),
                   F.struct(F.col("replaced").alias("version"), F.lit(-1).alias("change")))
    return (merged.where("is_new or replaced is not null").select(KEY, F.explode(both).alias("c"))
            .where("c.version is not null").select(KEY, "c.version.*", "c.change"))


def start_change_log(spark: SparkSession, source: str, location: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start the upserting stream, or resume it where it stopped; its table, log and progress are in ``location``."""
    made = set()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folders = part_folders(session, location)
        known = newest(folders, before=batch_id)
        touched = [r.part for r in batch.select(part_of_key().alias("part")).distinct().collect()] if known else []  # at most PARTS
        merged = merge_versions(batch, read_parts(session, [known[p] for p in touched if p in known]))
        folder = f"{location}/current/batch_id={batch_id}"
        if write_once(merged, folder, ["part"]):
            made.add(batch_id)
        write_once(changes_of(read_parts(session, [folder])), f"{location}/changes/batch_id={batch_id}")
        oldest = batch_id - KEPT_BATCHES
        in_use = set(newest(folders, before=oldest).values())
        for batch_made, _, path in folders:
            if batch_made in made and batch_made < oldest and path not in in_use:
                place, files = located(session, path)
                files.delete(place, True)

    writer = (payment_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert)
              .option("checkpointLocation", f"{location}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_records(spark: SparkSession, location: str) -> DataFrame:
    """The current table: one typed row per record id."""
    paths = list(newest(part_folders(spark, location)).values())
    return read_parts(spark, paths).select(KEY, "version.*").select(*PAYMENT_COLUMNS)


def read_changes(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{location}/changes")


def physician_totals(changes: DataFrame) -> DataFrame:
    """Per non-null physician: current records, payment count and amount sums, ownership flag."""
    c = F.col("change")
    n_pay, amt = F.col("number_of_payments"), F.col("total_amount_of_payment_usdollars")
    own = F.coalesce(F.col("ownership_indicator"), F.lit(False))
    sums = changes.where(F.col("physician_id").isNotNull()).groupBy("physician_id").agg(
        F.sum(c).alias("n_records"),
        F.sum(F.when(n_pay.isNotNull(), c)).alias("_n_pay"), F.sum(c * n_pay).alias("_pay"),
        F.sum(F.when(amt.isNotNull(), c)).alias("_n_amt"),
        F.sum(c * amt.cast("decimal(38,6)")).alias("_amt"),
        F.sum(F.when(own, c).otherwise(0)).alias("_own"))
    return sums.where(F.col("n_records") > 0).select(
        "physician_id", F.col("n_records").cast("bigint").alias("n_records"),
        F.when(F.col("_n_pay") > 0, F.col("_pay")).cast("bigint").alias("number_of_payments"),
        F.when(F.col("_n_amt") > 0, F.col("_amt")).cast("double").alias("total_amount"),
        (F.col("_own") > 0).alias("any_ownership"))


def flagged_company_counts(changes: DataFrame) -> DataFrame:
    """Companies with current ownership records and how many (null company is one row)."""
    own = changes.where(F.coalesce(F.col("ownership_indicator"), F.lit(False)))
    counted = own.groupBy("company_id").agg(F.sum("change").alias("n"))
    return counted.where(F.col("n") > 0).select("company_id", F.col("n").cast("bigint").alias("n_ownership_records"))
