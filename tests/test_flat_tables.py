from pyspark.sql.types import AtomicType

from newsgraph.plans.flat_tables import publish_flat_tables, register_flat_tables
from newsgraph.plans.flat_tables_sql import FLAT_TABLE_SUMMARY_SQL
from tests.support import assert_matches_sql, run_sql, write_lines

FLAT_PAIRS_SQL = """
SELECT doc_id, person, p.position, t.value AS theme
FROM records JOIN persons_v2 p USING (record_key) JOIN themes_v1 t USING (record_key) WHERE t.position = 1
"""
NESTED_PAIRS_SQL = """
SELECT doc_id, unnest(persons_v2).person AS person, generate_subscripts(persons_v2, 1) AS position,
       themes_v1[1] AS theme
FROM articles WHERE len(themes_v1) > 0
"""


def test_flat_tables_overwrite_previous_output_and_join_on_record_key(
    spark, empty_dir, odd_dir, tmp_path
):
    codebook_path = tmp_path / "codebook.txt"
    output_dir = str(tmp_path / "flat")
    for data_dir in (empty_dir, odd_dir):
        write_lines(
            codebook_path,
            run_sql("SELECT line FROM codebook_lines ORDER BY line_id", data_dir)[
                0
            ].to_pylist(),
        )
        summary_df = publish_flat_tables(
            spark, data_dir, str(codebook_path), output_dir
        )
        assert_matches_sql(summary_df, FLAT_TABLE_SUMMARY_SQL, data_dir)
    assert_matches_sql(spark.sql(FLAT_PAIRS_SQL), NESTED_PAIRS_SQL, odd_dir)
    tables = register_flat_tables(spark, output_dir)
    assert len(tables) == 20 and all(
        isinstance(field.dataType, AtomicType)
        for df in tables.values()
        for field in df.schema
    )
