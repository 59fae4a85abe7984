"""DuckDB reference queries for the metrics and ledger jobs."""

from newsgraph.functions.fragments_sql import record_files

RUN_TIME = "TIMESTAMPTZ '2024-03-13 00:00:00+00'"

SNAPSHOT_DOWNLOAD_METRICS_SQL = f"""
SELECT file_name, stamp AS file_stamp, stamp_ts AS file_ts, translated AS translingual,
       (size_bytes * 0.000001)::DECIMAL(18, 6) AS size_mb, date_trunc('second', modified_at) AS downloaded_at
FROM {record_files("landed_files")}
"""

RECORD_FILE_METRICS_SQL = f"""
SELECT file_name, file_stamp, translingual, file_ts, downloaded_at, {RUN_TIME} AS loaded_at, size_mb,
       count(*) AS total_rows
FROM ({SNAPSHOT_DOWNLOAD_METRICS_SQL})
JOIN articles ON record_id.file_stamp = try_cast(file_stamp AS BIGINT) AND record_id.translingual = translingual
GROUP BY ALL
"""

PUBLISH_LEDGER_SQL = """
SELECT * FROM (FROM load_ledger UNION ALL FROM ledger_staging)
QUALIFY row_number() OVER (
    PARTITION BY file_name, file_ts
    ORDER BY loaded_at DESC, total_rows DESC, downloaded_at DESC, size_mb DESC, file_stamp DESC, translingual DESC
) = 1
"""
