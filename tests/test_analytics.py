from datetime import timedelta

import pytest

from newsgraph.analytics import (
    coverage,
    coverage_sql,
    dimensions,
    dimensions_sql,
    headlines,
    headlines_sql,
    names,
    names_sql,
    outlets,
    outlets_sql,
    people,
    people_sql,
    places,
    places_sql,
    quotes,
    quotes_sql,
    rules,
    rules_sql,
    themes,
    themes_sql,
)
from tests.support import (
    assert_is_quantile,
    assert_matches_sql,
    job_name,
    collect_dicts,
    run_sql,
    make_input_tables,
    collect_sorted_tuples,
    utc,
)

# These jobs choose their execution plan based on data size or skew.
ADAPTIVE_JOBS = [
    (headlines.document_history, headlines_sql.DOCUMENT_HISTORY_SQL),
    (people.person_cooccurrence, people_sql.PERSON_COOCCURRENCE_SQL),
    (people.person_org_affinity, people_sql.PERSON_ORG_AFFINITY_SQL),
    (people.person_influence, people_sql.PERSON_INFLUENCE_SQL),
    (people.person_reach, people_sql.PERSON_REACH_SQL),
    (people.person_communities, people_sql.PERSON_COMMUNITIES_SQL),
    (quotes.quote_spread, quotes_sql.QUOTE_SPREAD_SQL),
    (quotes.story_clusters, quotes_sql.STORY_CLUSTERS_SQL),
    (rules.theme_rules, rules_sql.THEME_RULES_SQL),
]

JOBS = [
    *ADAPTIVE_JOBS,
    (coverage.coverage_rollup, coverage_sql.COVERAGE_ROLLUP_SQL),
    (coverage.top_entities_per_day, coverage_sql.TOP_ENTITIES_PER_DAY_SQL),
    (coverage.frequent_names, coverage_sql.FREQUENT_NAMES_SQL),
    (coverage.reported_counts, coverage_sql.REPORTED_COUNTS_SQL),
    (coverage.upcoming_dates, coverage_sql.UPCOMING_DATES_SQL),
    (dimensions.max_score_per_dimension, dimensions_sql.MAX_SCORE_PER_DIMENSION_SQL),
    (dimensions.named_dimension_rates, dimensions_sql.NAMED_DIMENSION_RATES_SQL),
    (
        dimensions.dimension_tone_correlation,
        dimensions_sql.DIMENSION_TONE_CORRELATION_SQL,
    ),
    (names.resolve_name_variants, names_sql.RESOLVE_NAME_VARIANTS_SQL),
    (outlets.source_profiles, outlets_sql.SOURCE_PROFILES_SQL),
    (outlets.publication_lag, outlets_sql.PUBLICATION_LAG_SQL),
    (outlets.source_link_graph, outlets_sql.SOURCE_LINK_GRAPH_SQL),
    (people.coverage_episodes, people_sql.COVERAGE_EPISODES_SQL),
    (places.country_tone_trend, places_sql.COUNTRY_TONE_TREND_SQL),
    (places.language_tone_gap, places_sql.LANGUAGE_TONE_GAP_SQL),
    (places.country_pair_tone, places_sql.COUNTRY_PAIR_TONE_SQL),
    (places.geo_grid, places_sql.GEO_GRID_SQL),
    (places.theme_location_proximity, places_sql.THEME_LOCATION_PROXIMITY_SQL),
    (quotes.quote_attribution, quotes_sql.QUOTE_ATTRIBUTION_SQL),
    (themes.daily_theme_tone, themes_sql.DAILY_THEME_TONE_SQL),
    (themes.theme_spikes, themes_sql.THEME_SPIKES_SQL),
]

START = utc(2024, 3, 1, 22)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("job", "sql"), ADAPTIVE_JOBS, ids=job_name)
def test_plan_for_large_skewed_tables_matches_sql(
    spark, odd_dir, as_if_large, job, sql
):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_approx_theme_reach_is_close_to_exact_counts(spark, data_dir):
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(themes.approx_theme_reach(spark, data_dir))
    }
    exact = [
        tuple(row.values())
        for row in run_sql(themes_sql.EXACT_THEME_REACH_SQL, data_dir).to_pylist()
    ]
    assert len(estimated) == len(exact)
    for row in exact:
        for estimate, count in zip(estimated[row[:2]], row[2:], strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_tone_quantiles_are_within_rank_tolerance(spark, data_dir):
    tones = run_sql(
        f"SELECT country_code, list(t) AS tones FROM {places_sql.COUNTRY_TONES} GROUP BY ALL",
        data_dir,
    )
    estimated = {
        row["country_code"]: row
        for row in collect_dicts(places.approx_tone_quantiles(spark, data_dir))
    }
    assert len(estimated) == len(tones)
    for country in tones.to_pylist():
        row = estimated[country["country_code"]]
        assert row["records"] == len(country["tones"])
        for column, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_is_quantile(row[column], country["tones"], quantile, 0.01)


def test_quote_attribution_finds_speaker_for_any_array_length(spark):
    def make_record(length):
        people = [
            {"person": str(i), "char_offset": 10 * i} for i in reversed(range(length))
        ]
        quotations = [
            {"quote_text": str(i), "char_offset": 10 * i + 9} for i in range(length)
        ]
        return {"persons_v2": people, "quotations": quotations}

    lengths = [*range(18), 255, 256, 257, 2048]
    result_df = quotes.quote_attribution(
        spark, make_input_tables(spark, articles=map(make_record, lengths))
    )
    assert (
        result_df.filter("speaker = quote_text AND gap_chars = 9").count()
        == result_df.count()
        == sum(lengths)
    )


def test_gap_of_exactly_one_day_continues_episode(spark):
    timestamps = [
        START,
        START,
        START + timedelta(days=1),
        START + timedelta(days=2, microseconds=1),
    ]
    tables = make_input_tables(
        spark,
        articles=[
            {"published_at": ts, "persons_v2": [{"person": "p"}] * 2}
            for ts in timestamps
        ],
    )
    assert collect_sorted_tuples(
        people.coverage_episodes(spark, tables).select("episode_no", "records")
    ) == [(1, 3), (2, 1)]


def test_document_history_spans_midnight_and_tracks_reverted_titles(spark, any_size):
    crawls = [
        (0, "a"),
        (1, "a"),
        (3, "a"),
        (30, "a"),
        (31, "b"),
        (31, "c"),
        (50, "a"),
        (51, "a"),
    ]
    rows = [
        {
            "doc_id": "d",
            "published_at": START + timedelta(hours=hour),
            "extras": {"title": title},
        }
        for hour, title in crawls
    ]
    changed_at = START + timedelta(hours=31)
    reverted_at = START + timedelta(hours=50)
    assert collect_sorted_tuples(
        headlines.document_history(spark, make_input_tables(spark, articles=rows)).drop(
            "doc_id"
        )
    ) == [
        (1, "a", START, changed_at, 4),
        (2, "b", changed_at, reverted_at, 1),
        (3, "a", reverted_at, None, 2),
    ]


def test_correlation_is_null_for_constant_rate(spark):
    def make_record(tone, **scores):
        entries = [
            {"dim_id": dim_id, "score": score}
            for dim_id, dim_scores in scores.items()
            for score in dim_scores
        ]
        return {"tone": {"tone": tone, "word_count": 10}, "scores": entries}

    rows = [
        make_record(1, c_same=[3], c_zero=[0]),
        make_record(2, c_same=[1, 2], c_up=[1]),
        make_record(3, c_same=[3], c_up=[1, 1]),
    ]
    result_df = dimensions.dimension_tone_correlation(
        spark, make_input_tables(spark, articles=rows)
    )
    assert collect_sorted_tuples(result_df) == [
        ("c_same", 3, None),
        ("c_up", 2, pytest.approx(1)),
        ("c_zero", 1, None),
    ]


def test_large_repeated_basket_yields_rules_of_up_to_three_themes(spark):
    tables = make_input_tables(
        spark, articles=[{"themes_v1": [f"T{i}" for i in range(40)]}] * 5
    )
    assert rules.theme_rules(spark, tables).count() == 40 * 39 + 40 * 39 * 38 // 2
