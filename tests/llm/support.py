"""Small test corpora and assertion helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsgraph.llm.corpus import TABLES
from tests.support import assert_same_rows, collect_dicts

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = TABLES["pages"]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "row ordinal variant bytes others kept count size label score words host path salt tasks a.b".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö ra se ti vo".split()


def table(spark, schema, rows):
    """Create a DataFrame with at most three partitions from tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def words(rng, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng, num_sentences):
    endings = rng.choices([". ", ". ", ".\n"], k=num_sentences)
    return "".join(
        " ".join(words(rng, rng.randint(4, 12))).capitalize() + ending
        for ending in endings
    ).strip()


def make_edge_case_documents(first_id=9000):
    """Build rows with null, empty, non-Latin and very long texts, null and duplicate IDs, and a duplicate row."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "\x00😀 é́ 漢字。\r\n" * 30,
        generate_text(rng, 4000),
        generate_text(rng, 5),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(rng, 5)),
        (None, generate_text(rng, 5)),
        (None, None),
    ]


def read_sample_rows(sample_dir, name):
    return pq.read_table(Path(sample_dir, f"{name}.parquet")).to_pylist()


def assert_agrees_with_sql(result_df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(
            collect_dicts(result_df), connection.sql(sql).to_arrow_table().to_pylist()
        )


def assert_no_python_udfs(result_df):
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
