"""DuckDB reference query that defines the expected batch plan."""

from newsgraph.functions.fragments_sql import record_files

PLAN_INGEST_BATCHES_SQL = f"""
WITH ledger AS (FROM load_ledger UNION ALL FROM ledger_staging WHERE NOT EXISTS (FROM load_ledger))
SELECT batch_period, batch_key, family, list(file_name ORDER BY file_name) AS file_names, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes
FROM (
    SELECT *, unnest(['15min', 'hourly', 'daily']) AS batch_period,
           unnest([stamp[:12], stamp[:10], stamp[:8]]) AS batch_key
    FROM {record_files("landed_files")} ANTI JOIN ledger USING (file_name)
)
GROUP BY ALL
"""
