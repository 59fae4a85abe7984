"""DuckDB reference queries for the download selection jobs."""

from newsgraph.functions.fragments_sql import record_files

_LISTED_ARCHIVES = record_files("""(
    SELECT list_name, string_split(line, ' ')[3] AS url, string_split(url, '/')[-1][:-5] AS file_name
    FROM feed_listing
    WHERE len(string_split(line, ' ')) = 3 AND contains(url, '/') AND ends_with(url, '.zip')
)""")

MISSING_ARCHIVES = f"""(
    SELECT *, stamp::BIGINT AS numeric_date_time, file_name[15:] || '.zip' AS url_suffix
    FROM {_LISTED_ARCHIVES} ANTI JOIN landed_files USING (file_name)
)"""

SELECT_BACKFILL_DOWNLOADS_SQL = f"""
SELECT DISTINCT url, numeric_date_time, url_suffix FROM {MISSING_ARCHIVES}
WHERE list_name = 'master' AND stamp BETWEEN '20240210000000' AND '20240229234500'
"""

LATEST_DOWNLOADS_SQL = f"""
SELECT family, count(*) AS files, arg_max(file_name, stamp_ts) AS file_name, max(stamp_ts) AS file_ts
FROM {record_files("landed_files")}
GROUP BY family
"""

HELD_ARCHIVE_URLS_SQL = f"""
SELECT url, file_name, url IN (SELECT url FROM {_LISTED_ARCHIVES} WHERE list_name = 'master') AS is_listed
FROM (
    SELECT file_name, 'http://data.newsfeed.example/v2/' || file_name || '.zip' AS url
    FROM {record_files("landed_files")}
)
"""
