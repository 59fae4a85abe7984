"""DuckDB reference query for the ledger contents after all staged entries have been processed."""

STREAM_LEDGER_UPSERT_SQL = """
SELECT file_name, max(loaded_at) AS loaded_at, first(total_rows ORDER BY loaded_at DESC, total_rows DESC) AS total_rows,
       count(*) FILTER (is_staged) AS staged_entries
FROM (SELECT *, false AS is_staged FROM load_ledger UNION ALL SELECT *, true FROM ledger_staging)
GROUP BY file_name
"""
