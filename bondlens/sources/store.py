"""Dated datasets: snapshot store, report tables, candidate CSV, archive.

Every dataset is partitioned by ``snapshot_date`` and written with dynamic
partition overwrite, so a rerun replaces exactly the dates it writes and
leaves all other dates untouched. A rerun that yields nothing for a date
leaves that date with no rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from bondlens.params import LIST_COLUMNS, REPORT_COLUMNS

# Ranked rows that one task writes into one date's folder.
ROWS_PER_FILE = 2_000_000


def by_date(df: DataFrame, rows_per_file: int = ROWS_PER_FILE, tasks: int = 0) -> DataFrame:
    """Hash-partition on the date so each date is written by one task, one file per date.

    The partition count is fixed to the given tasks, at least the session's
    shuffle partitions, so many small dates are written in parallel instead of
    being coalesced into a single writer. A ranked date is cut into files of
    consecutive ranks.
    """
    n = max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    piece = [F.floor((F.col("rank") - 1) / rows_per_file)] if "rank" in df.columns else []
    return df.repartition(n, "snapshot_date", *piece)


def _overwrite_dates(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy("snapshot_date")
        .format(fmt)
        .save(path)
    )


def _stored_files(spark: SparkSession, path: str, fmt: str, dates: DataFrame) -> set[tuple[date, str]]:
    """Dates of a dated dataset with the files that hold their rows, none if there is no dataset yet."""
    try:
        stored = spark.read.schema("snapshot_date date").option("header", "true").format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    files = stored.select("snapshot_date", "_metadata.file_path").distinct()
    return set(map(tuple, files.join(dates, "snapshot_date", "left_semi").collect()))


def _replace_dates(df: DataFrame, path: str, dates: DataFrame, fmt: str = "parquet", **options) -> None:
    """Write the rows and empty those of the given dates that have none.

    A date whose old files are still there after the write got no new rows; its
    folder is overwritten with nothing. The rows are computed once, and the
    driver sees the files of the given dates only.
    """
    old = _stored_files(df.sparkSession, path, fmt, dates)
    _overwrite_dates(df, path, fmt, **options)
    untouched = old & _stored_files(df.sparkSession, path, fmt, dates) if old else old
    for day in sorted({day for day, _ in untouched}):
        nothing = df.drop("snapshot_date").limit(0)
        nothing.write.mode("overwrite").format(fmt).save(f"{path}/snapshot_date={day.isoformat()}")


def write_dated(df: DataFrame, path: str, dates: DataFrame) -> None:
    """Replace the given dates of a dated dataset with these rows (none is allowed)."""
    _replace_dates(by_date(df), path, dates)


def write_lying_by_date(df: DataFrame, path: str, dates: DataFrame) -> None:
    """write_dated for ranked rows whose dates already lie together, which are written without being moved."""
    _replace_dates(df.sortWithinPartitions("snapshot_date", "rank"), path, dates, maxRecordsPerFile=ROWS_PER_FILE, compression="zstd")


def read_dated(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A dated dataset; one that may hold no rows at all needs its schema."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def dated_row_counts(spark: SparkSession, path: str, dates: DataFrame) -> DataFrame:
    """Stored rows of each of the given dates, 0 for a date without any."""
    rows = read_dated(spark, path, StructType([StructField("snapshot_date", DateType())]))
    counts = rows.groupBy("snapshot_date").agg(F.count("*").alias("rows"))
    return dates.join(counts, "snapshot_date", "left").select("snapshot_date", F.coalesce("rows", F.lit(0)).alias("rows"))


CSV_COLUMNS = ("snapshot_date", "rank", *REPORT_COLUMNS)

REPORT_DATASETS = ("universe", "candidates", "watch", "summary")


# What the ranked datasets hold: all columns of the lists and of the candidate CSV.
STORED_COLUMNS = tuple(dict.fromkeys((*LIST_COLUMNS, *CSV_COLUMNS)))
STORED_UNIVERSE = tuple(c for c in STORED_COLUMNS if c != "rank")


def write_candidates_csv(candidates: DataFrame, path: str, dates: DataFrame, lying_by_date: bool = False) -> None:
    """All candidates of the given dates, one CSV per date in rank order, with a header row.

    With ``lying_by_date``, as those read from a dated dataset do, rows are written without being moved.
    Doubles are written in full precision and text with its outer blanks, so
    both read back to the same value.
    """
    rows = candidates.select(*CSV_COLUMNS)
    out = (rows if lying_by_date else by_date(rows)).sortWithinPartitions("snapshot_date", "rank")
    _replace_dates(out, path, dates, fmt="csv", header="true",
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                   timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss")


CANDIDATE_CSV_SCHEMA = (
    "rank int, code string, name string, price double, pchange double, double_low double, premium double, "
    "convert_value double, stock_price double, bond_value double, rating string, issue_size double, "
    "years_left double, anchor double, buy_ceiling double, is_overpriced boolean, anchor_source string, "
    "expire_ts timestamp_ntz, is_listed boolean, snapshot_date date"
)


def read_candidates_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(CANDIDATE_CSV_SCHEMA)
        .option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .csv(path)
    )


def write_archive(rows: DataFrame, path: str) -> None:
    """Dated archive of the front-page rows; a rerun replaces the dates it carries."""
    _overwrite_dates(by_date(rows), path)
