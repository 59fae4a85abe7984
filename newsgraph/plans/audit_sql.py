"""DuckDB reference queries that define the expected output of the audit jobs."""

from newsgraph.functions.fragments_sql import record_files

_FILE_KEY_COLUMNS = "stamp::BIGINT AS file_stamp, translated AS translingual"

RECONCILE_FILES_SQL = f"""
WITH counted AS (
    SELECT record_id.file_stamp, record_id.translingual, count(*) AS n FROM articles
    WHERE record_id.file_stamp IS NOT NULL AND record_id.translingual IS NOT NULL
    GROUP BY ALL
)
SELECT file_stamp, translingual, size_bytes IS NOT NULL AS landed, total_rows AS ledger_rows,
       coalesce(n, 0) AS stored_rows,
       CASE WHEN total_rows IS NULL AND n IS NULL THEN 'not_loaded' WHEN total_rows IS NULL THEN 'not_in_ledger'
            WHEN n IS NULL THEN 'no_records' WHEN n = total_rows THEN 'ok' ELSE 'count_differs' END AS status
FROM (SELECT {_FILE_KEY_COLUMNS}, size_bytes FROM {record_files("landed_files")})
FULL JOIN (SELECT {_FILE_KEY_COLUMNS}, total_rows FROM {record_files("load_ledger")}) USING (file_stamp, translingual)
FULL JOIN counted USING (file_stamp, translingual)
"""

FEED_GAPS_SQL = f"""
SELECT family, to_timestamp(earlier + 900) AS gap_start, to_timestamp(slot - 900) AS gap_end,
       (slot - earlier) // 900 - 1 AS missing_files
FROM (
    SELECT family, epoch(stamp_ts)::BIGINT AS slot, lag(slot) OVER (PARTITION BY family ORDER BY slot) AS earlier
    FROM {record_files("landed_files")}
    WHERE size_bytes > 0 AND stamp[11:] IN ('0000', '1500', '3000', '4500')
)
WHERE slot - earlier > 900
"""

LEDGER_DAILY_REPORT_SQL = """
SELECT translingual, file_day, count(*) AS files, sum(total_rows)::BIGINT AS records,
       sum(size_mb)::DECIMAL(28, 6) AS size_mb, avg(download_delay) AS avg_download_seconds,
       avg(load_delay) AS avg_load_seconds, max(load_delay) AS max_load_seconds,
       count(*) FILTER (load_delay > 900) AS late_files
FROM (
    SELECT *, (file_ts AT TIME ZONE 'UTC')::DATE AS file_day,
           (epoch_us(downloaded_at) - epoch_us(file_ts)) / 1e6 AS download_delay,
           (epoch_us(loaded_at) - epoch_us(file_ts)) / 1e6 AS load_delay
    FROM load_ledger
)
GROUP BY GROUPING SETS ((translingual, file_day), ())
HAVING count(*) > 0
"""
