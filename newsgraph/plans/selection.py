"""Select the feed files to download."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.filenames import (
    ARCHIVE_SUFFIX,
    FEED_INTERVAL_SECONDS,
    file_family,
    file_stamp,
    file_suffix,
    file_timestamp,
    is_record_file,
)
from newsgraph.functions.times import to_utc
from newsgraph.operators.materialise import materialise
from newsgraph.parsing.listing import (
    LAST_UPDATE,
    MASTER,
    ListReader,
    parse_archive_listing,
    table_list_reader,
)
from newsgraph.reporting import log, report_each
from newsgraph.sources.tables import Tables, read_table

FEED_INTERVAL = timedelta(seconds=FEED_INTERVAL_SECONDS)
NOW = "now"


@dataclass(frozen=True)
class DownloadRange:
    """The range of files to download, from midnight on ``start_date`` up to but excluding midnight on ``end_date``.

    Dates use the yyyy-mm-dd format, and the end date may be ``now``. With ``resume``, the range starts at the latest
    landed file instead, if there is one.
    """

    start_date: str = "2022-01-25"
    end_date: str = NOW
    resume: bool = True

    def __post_init__(self):
        if self.end(datetime.max.replace(tzinfo=UTC)) < self.start():
            raise ValueError(
                f"the end date {self.end_date} must be later than the start date {self.start_date}"
            )

    def start(self) -> datetime:
        """Return the inclusive lower bound for file timestamps."""
        return _midnight(self.start_date)

    def end(self, run_at: datetime) -> datetime:
        """Return the inclusive upper bound for file timestamps."""
        return (
            run_at if self.end_date == NOW else _midnight(self.end_date) - FEED_INTERVAL
        )


def _midnight(iso_date: str) -> datetime:
    return datetime.combine(date.fromisoformat(iso_date), time(), UTC)


def latest_file_time(landed_files: DataFrame) -> datetime | None:
    """Return the latest file name timestamp among the landed record files, across both families."""
    epoch_seconds = (
        landed_files.filter(is_record_file())
        .agg(F.unix_seconds(F.max(file_timestamp())))
        .first()[0]
    )
    return None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)


def choose_downloads(
    list_reader: ListReader,
    landed_files: DataFrame,
    date_range: DownloadRange,
    run_at: datetime,
) -> DataFrame:
    """Return the distinct listed URLs in the range whose files have not landed yet.

    The last-update list covers only the latest 15 minutes, so it is read only when resuming from a file that recent.
    """
    run_at = to_utc(run_at)
    start = (date_range.resume and latest_file_time(landed_files)) or date_range.start()
    list_name = (
        LAST_UPDATE if date_range.resume and run_at - start < FEED_INTERVAL else MASTER
    )
    downloads = materialise(
        parse_archive_listing(list_reader(list_name))
        .filter(file_timestamp().between(start, date_range.end(run_at)))
        .join(landed_files, "file_name", "anti")
        .select(
            "url",
            "file_name",
            F.lit(list_name).alias("list_name"),
            file_stamp().cast("bigint").alias("numeric_date_time"),
            F.concat(file_suffix(), F.lit(ARCHIVE_SUFFIX)).alias("url_suffix"),
        )
        .distinct()
    )
    url_count = report_each(
        "New", downloads.orderBy("numeric_date_time", "url").select("url")
    )
    log.info("Selection: %d urls", url_count)
    return downloads


def choose_downloads_at(
    list_reader: ListReader, landed_files: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Return the URLs a run resuming from the latest landed file would download at each run time, oldest first."""
    downloads_per_run = (
        choose_downloads(list_reader, landed_files, DownloadRange(), run_at).select(
            F.lit(to_utc(run_at)).alias("run_at"), "*"
        )
        for run_at in run_times
    )
    return (
        reduce(DataFrame.unionByName, downloads_per_run)
        .drop("file_name")
        .orderBy("run_at", "numeric_date_time", "url")
    )


def select_backfill_downloads(
    spark: SparkSession,
    tables: Tables,
    start_date: str = "2024-02-10",
    end_date: str = "2024-03-01",
) -> DataFrame:
    """Return the URLs of the missing files in a date range, regardless of the latest download."""
    list_reader = table_list_reader(read_table(spark, tables, "feed_listing"))
    landed_files = read_table(spark, tables, "landed_files")
    downloads = choose_downloads(
        list_reader,
        landed_files,
        DownloadRange(start_date, end_date, resume=False),
        datetime.now(UTC),
    )
    return downloads.select("url", "numeric_date_time", "url_suffix")


def latest_downloads(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the number of landed record files and the latest file for each family."""
    record_files = read_table(spark, tables, "landed_files").filter(is_record_file())
    return record_files.groupBy(file_family().alias("family")).agg(
        F.count("*").alias("files"),
        F.max("file_name").alias("file_name"),
        F.max(file_timestamp()).alias("file_ts"),
    )


def held_archive_urls(
    spark: SparkSession,
    tables: Tables,
    base_url: str = "http://data.newsfeed.example/v2/",
) -> DataFrame:
    """Return the source URL of each landed record file and whether that URL is still in the master list."""
    list_reader = table_list_reader(read_table(spark, tables, "feed_listing"))
    listed_urls = (
        parse_archive_listing(list_reader(MASTER))
        .select("url", F.lit(True).alias("is_listed"))
        .distinct()
    )
    record_files = read_table(spark, tables, "landed_files").filter(is_record_file())
    urls = record_files.select(
        "file_name",
        F.concat(F.lit(base_url), "file_name", F.lit(ARCHIVE_SUFFIX)).alias("url"),
    )
    return urls.join(listed_urls, "url", "left").fillna({"is_listed": False})
