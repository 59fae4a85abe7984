import math
import statistics

import pyarrow.parquet as pq
import pytest

from newsgraph.search import (
    index,
    index_sql,
    profile,
    profile_sql,
    records,
    records_sql,
    saved,
    saved_sql,
)
from tests.support import (
    assert_is_quantile,
    assert_matches_sql,
    count_full_scans,
    job_name,
    get_physical_plan,
    record_id,
    collect_dicts,
    run_sql,
    spark_settings,
    collect_stage_metrics,
    make_input_tables,
    collect_sorted_tuples,
)

JOBS = [
    (records.records_by_person, records_sql.RECORDS_BY_PERSON_SQL),
    (records.records_by_theme, records_sql.RECORDS_BY_THEME_SQL),
    (records.records_by_org, records_sql.RECORDS_BY_ORG_SQL),
    (records.records_by_count_place, records_sql.RECORDS_BY_COUNT_PLACE_SQL),
    (records.records_by_location, records_sql.RECORDS_BY_LOCATION_SQL),
    (records.records_by_author, records_sql.RECORDS_BY_AUTHOR_SQL),
    (records.records_by_name, records_sql.RECORDS_BY_NAME_SQL),
    (records.records_by_quotation, records_sql.RECORDS_BY_QUOTATION_SQL),
    (records.records_by_places_and_name, records_sql.RECORDS_BY_PLACES_AND_NAME_SQL),
    (records.records_by_media_link, records_sql.RECORDS_BY_MEDIA_LINK_SQL),
    (records.amounts_by_object, records_sql.AMOUNTS_BY_OBJECT_SQL),
    (records.records_with_dimension, records_sql.RECORDS_WITH_DIMENSION_SQL),
    (records.records_with_column, records_sql.RECORDS_WITH_COLUMN_SQL),
    (records.translated_records, records_sql.TRANSLATED_RECORDS_SQL),
    (records.records_near_point, records_sql.RECORDS_NEAR_POINT_SQL),
    (profile.export_record_headers, profile_sql.EXPORT_RECORD_HEADERS_SQL),
    (profile.export_scores, profile_sql.EXPORT_SCORES_SQL),
    (profile.column_fill_counts, profile_sql.COLUMN_FILL_COUNTS_SQL),
    (index.build_entity_index, index_sql.BUILD_ENTITY_INDEX_SQL),
    (index.records_by_index, index_sql.RECORDS_BY_INDEX_SQL),
    (index.rank_search_hits, index_sql.RANK_SEARCH_HITS_SQL),
    (saved.run_saved_searches, saved_sql.RUN_SAVED_SEARCHES_SQL),
]


def ascending(value):
    """Return a sort key matching Spark's ordering of doubles: nulls first, then numbers, then NaN."""
    return (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_saved_searches_match_sql_when_too_large_to_broadcast(
    spark, odd_dir, as_if_large
):
    assert_matches_sql(
        saved.run_saved_searches(spark, odd_dir),
        saved_sql.RUN_SAVED_SEARCHES_SQL,
        odd_dir,
    )


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (records.records_by_name, "polarity", True),
        (records.records_by_quotation, "polarity", True),
        (records.records_by_places_and_name, "polarity", True),
        (records.records_by_media_link, "polarity", True),
        (records.amounts_by_object, "polarity", True),
        (records.records_with_dimension, "tone", False),
    ],
)
def test_results_are_sorted(spark, odd_dir, job, column, descending):
    sort_keys = [ascending(row[column]) for row in collect_dicts(job(spark, odd_dir))]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(
        sort_keys, reverse=descending
    )


def test_search_terms_are_matched_literally(spark):
    text = "it's \"100%\" \\ (.*) ' OR true"
    articles = [
        {"doc_id": quote, "quotations": [{"quote_text": quote}]}
        for quote in (text, text.upper())
    ]
    result_df = records.records_by_quotation(
        spark, make_input_tables(spark, articles=articles), text
    )
    assert collect_sorted_tuples(result_df.select("doc_id")) == [(text,)]


def test_rejects_unknown_media_kinds_and_columns(spark, odd_dir):
    with pytest.raises(ValueError, match="podcast"):
        records.records_by_media_link(spark, odd_dir, {"podcast": "x"})
    with pytest.raises(ValueError, match="body"):
        records.records_with_column(spark, odd_dir, "body")


def test_radius_search_crosses_antimeridian(spark):
    places = [
        {"full_name": "east", "latitude": 1, "longitude": -179},
        {"full_name": "unknown", "latitude": 0},
    ]
    result_df = records.records_near_point(
        spark,
        make_input_tables(spark, articles=[{"locations_v2": places}]),
        1,
        179,
        250,
    )
    assert collect_sorted_tuples(result_df.drop("record_id", "doc_id")) == [
        ("east", pytest.approx(222.36, abs=0.01), 1)
    ]


def test_searches_push_down_filters_and_prune_columns(spark, odd_dir):
    assert "EqualTo(extras.author,Odrin Fallowmere)" in get_physical_plan(
        records.records_by_author(spark, odd_dir)
    )
    read_schema = get_physical_plan(
        records.records_by_places_and_name(spark, odd_dir)
    ).partition("ReadSchema")[2]
    assert (
        "locations_v2:array<struct<full_name:string>>" in read_schema
        and "scores" not in read_schema
    )


def test_sorted_search_scans_once_and_pushes_down_share_image_filter(spark, sample_dir):
    article_count = run_sql("SELECT count(*) FROM articles", sample_dir)[0][0].as_py()
    assert (
        count_full_scans(
            spark, records.records_by_name(spark, sample_dir).collect, article_count
        )
        == 1
    )
    by_image_df = records.records_by_media_link(spark, sample_dir, {"share_image": "x"})
    assert "EqualTo(share_image,x)" in get_physical_plan(by_image_df)


def test_sql_views_and_index_match_direct_search(spark, sample_dir):
    direct_df = records.records_by_location(spark, sample_dir)
    assert (
        collect_sorted_tuples(records.records_by_sql(spark, sample_dir))
        == collect_sorted_tuples(direct_df)
        != []
    )
    indexed_df = index.records_by_index(spark, sample_dir).drop("first_offset")
    assert collect_sorted_tuples(indexed_df) == collect_sorted_tuples(
        direct_df.select("record_id.*").dropna().distinct()
    )


def test_numeric_summary_matches_brute_force(spark, data_dir):
    summaries = collect_dicts(profile.numeric_summary(spark, data_dir))
    assert len(summaries) == 7
    for summary in summaries:
        name, count, *stats = summary.values()
        values = run_sql(
            f"SELECT tone.{name} FROM articles WHERE isfinite(tone.{name})", data_dir
        )[0].to_pylist()
        assert count == len(values)
        if not values:
            assert stats == [None] * 7
            continue
        expected = [
            statistics.mean(values),
            statistics.stdev(values),
            min(values),
            max(values),
        ]
        assert stats[:4] == pytest.approx(expected)
        for estimate, quantile in zip(stats[4:], [0.25, 0.5, 0.75], strict=True):
            assert_is_quantile(estimate, values, quantile, 0.001)


def test_each_index_file_is_sorted_by_term(spark, sample_dir, tmp_path):
    index.build_entity_index(spark, sample_dir, str(tmp_path))
    terms_per_file = [
        pq.ParquetFile(path).read(["term"])["term"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert terms_per_file and all(terms == sorted(terms) for terms in terms_per_file)


def test_rebuild_overwrites_index_and_lookup_prunes_by_kind_and_term(
    spark, odd_dir, tmp_path
):
    index.build_entity_index(spark, odd_dir, str(tmp_path))
    mentions = [{"theme": "TRADE", "char_offset": offset} for offset in (9, None, 4)]
    new_tables = make_input_tables(
        spark, articles=[{"record_id": record_id(1, 2), "themes_v2": mentions}]
    )
    index.build_entity_index(spark, new_tables, str(tmp_path))

    result_df = index.lookup_term(spark, str(tmp_path), "theme", "TRADE")

    assert collect_sorted_tuples(result_df) == [("theme", "TRADE", 1, False, 2, 4)]
    assert "EqualTo(term,TRADE)" in get_physical_plan(result_df)
    assert "= theme" in get_physical_plan(result_df).partition("PartitionFilters")[2]


def test_aggregation_task_count_scales_with_mentions_and_matches(spark):
    themes = [{"theme": f"T{i}"} for i in range(30)]
    articles = [{"record_id": record_id(1, i), "themes_v2": themes} for i in range(200)]
    searches = [{"search_id": i, "kind": "theme", "term": f"T{i}"} for i in range(30)]
    tables = make_input_tables(spark, articles=articles, saved_searches=searches)

    def check_top_hits():
        top_hits_df = index.rank_search_hits(spark, tables, hits=1).select(
            "search_id", "number_in_batch"
        )
        assert dict(collect_sorted_tuples(top_hits_df)) == dict.fromkeys(range(30), 0)

    with spark_settings(spark, {"spark.newsgraph.rowsPerTask": "500"}):
        agg_stages = [
            stage
            for stage in collect_stage_metrics(spark, check_top_hits)
            if stage.shuffleReadRecords() == 200 * 30
        ]
    assert len(agg_stages) == 2 and all(
        stage.shuffleReadRecords() / stage.numTasks() <= 500 for stage in agg_stages
    )
