"""DuckDB reference query for the alerts raised after all input has been processed."""

from newsgraph.search.saved_sql import SEARCH_MATCHES

STREAM_SEARCH_ALERTS_SQL = (
    f"SELECT DISTINCT search_id, doc_id FROM {SEARCH_MATCHES} WHERE doc_id <> ''"
)
