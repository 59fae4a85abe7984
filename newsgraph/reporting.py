"""Run reports, written to the ``newsgraph`` logger with a fallback to stderr if logging is not configured.

``logging.getLogger("newsgraph").setLevel("WARNING")`` skips computing them and logs only rejections and failures.
"""

import logging
import sys

from pyspark.sql import Column, DataFrame

log = logging.getLogger("newsgraph")


class _FallbackHandler(logging.Handler):
    def emit(self, record: logging.LogRecord) -> None:
        if log.handlers == [self] and not logging.root.handlers:
            print(self.format(record), file=sys.stderr)


log.addHandler(_FallbackHandler())
log.setLevel(log.level or logging.INFO)


def report_totals(title: str, df: DataFrame, **aggregates: Column) -> None:
    """Log named aggregates of ``df`` on one line."""
    if log.isEnabledFor(logging.INFO):
        totals = df.agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ).first()
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{totals[name] or 0} {name}" for name in aggregates),
        )


def report_rows(title: str, sorted_df: DataFrame, limit: int) -> None:
    """Log the first ``limit`` rows of a sorted DataFrame as a table."""
    if log.isEnabledFor(logging.INFO):
        preview = sorted_df.limit(limit).toPandas()
        log.info(
            "%s:\n%s",
            title,
            "none" if preview.empty else preview.to_string(index=False),
        )


def report_each(title: str, df: DataFrame, level: int = logging.INFO) -> int:
    """Log one line per row, fetching one partition at a time, and return the number of rows logged."""
    count = 0
    if log.isEnabledFor(level):
        for row in df.toLocalIterator():
            log.log(
                level,
                "%s: %s",
                title,
                ", ".join(f"{name} {value}" for name, value in row.asDict().items()),
            )
            count += 1
    return count
