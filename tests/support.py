"""Helpers for building small inputs and comparing results."""

import math
import zipfile
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from newsgraph.schema import RECORD_SCHEMA
from newsgraph.sources.tables import TABLE_SCHEMAS


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


@contextmanager
def spark_settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from dictionaries, with missing fields set to null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_input_tables(spark, **tables):
    """Create input DataFrames, keyed by table name, from lists of dictionaries."""
    return {
        name: make_df(spark, TABLE_SCHEMAS[name], rows) for name, rows in tables.items()
    }


def record_id(file_stamp, number_in_batch, translingual=False):
    return {
        "file_stamp": file_stamp,
        "translingual": translingual,
        "number_in_batch": number_in_batch,
    }


def make_feed_line(**fields):
    """Build a raw feed line from the given fields, defaulting to a valid ID and timestamp with other fields empty."""
    field_values = {
        "record_id": "20240301000000-1",
        "published_at": "20240301000000",
        **fields,
    }
    return "\t".join(field_values.get(name, "") for name in RECORD_SCHEMA.names)


def make_lines_for_file(file_name, count):
    """Build valid feed lines whose record IDs match the given file name."""
    prefix = f"{file_name[:14]}-{'T' if 'translation' in file_name else ''}"
    return [
        make_feed_line(record_id=f"{prefix}{index}", doc_id=f"{prefix}{index}")
        for index in range(count)
    ]


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_archive(folder, file_name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(
        folder / f"{file_name}.zip", "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.writestr(file_name, "".join(f"{line}\n" for line in lines))


def files_under(folder):
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def stop(*arguments, **named):
    raise SimulatedCrash


def collect_dicts(df):
    """Collect DataFrame rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=repr)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalise_value(value, floats):
    """Normalise a value for comparison across engines, extracting its finite floats into ``floats``."""
    if isinstance(value, dict):
        return [
            (name, _normalise_value(field_value, floats))
            for name, field_value in value.items()
        ]
    if isinstance(value, list | tuple):
        return [_normalise_value(element, floats) for element in value]
    if isinstance(value, float) and math.isfinite(value):
        floats.append(value)
        return float
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else str(value.normalize())
    return value


def _normalise_rows(rows):
    normalised = []
    for row in rows:
        floats = []
        normalised.append((repr(_normalise_value(row, floats)), floats))
    return sorted(
        normalised,
        key=lambda pair: (pair[0], [float(f"{number:.8g}") for number in pair[1]]),
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal, ignoring order and tolerating floating-point summation error."""
    actual = _normalise_rows(actual)
    expected = _normalise_rows(expected)
    for (actual_repr, actual_floats), (expected_repr, expected_floats) in zip(
        actual, expected, strict=False
    ):
        is_close = all(
            math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert (
            actual_repr == expected_repr and is_close
        ), f"\n{actual_repr} {actual_floats}\n{expected_repr} {expected_floats}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} instead of {expected.column_names}"
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def assert_is_quantile(estimate, values, quantile, relative_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (
        quantile + relative_error
    ) * len(values)
    assert sum(value <= estimate for value in values) >= (
        quantile - relative_error
    ) * len(values)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _get_latest_stages(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(
        None, False, False, no_quantiles, spark._jvm.java.util.ArrayList()
    )
    return {
        stage.stageId(): stage
        for stage in map(stages.apply, range(min(stages.size(), 200)))
    }


def get_input_records_by_stage(spark):
    """Return the number of rows read from files by each recent stage, keyed by stage ID."""
    return {
        stage_id: stage.inputRecords()
        for stage_id, stage in _get_latest_stages(spark).items()
    }


def collect_stage_metrics(spark, action):
    """Run an action and return the metrics of the stages it executed."""
    last_stage_id = max(_get_latest_stages(spark), default=-1)
    action()
    return [
        stage
        for stage_id, stage in _get_latest_stages(spark).items()
        if stage_id > last_stage_id and stage.numCompleteTasks()
    ]


def count_full_scans(spark, action, min_rows):
    """Run an action and count its stages that read at least ``min_rows`` rows from files."""
    last_stage_id = max(get_input_records_by_stage(spark), default=-1)
    action()
    return sum(
        stage_id > last_stage_id and count >= min_rows
        for stage_id, count in get_input_records_by_stage(spark).items()
    )


def job_name(value):
    """Return the pytest ID for a job or SQL parameter."""
    return getattr(value, "__name__", "sql")
