"""Small test cases for ties and boundary conditions, with hand-computed expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

from newsgraph.analytics.coverage import reported_counts, upcoming_dates
from newsgraph.analytics.names import resolve_name_variants
from newsgraph.analytics.outlets import source_link_graph
from newsgraph.analytics.people import person_communities
from newsgraph.analytics.places import geo_grid
from newsgraph.analytics.quotes import quote_spread
from newsgraph.analytics.themes import theme_spikes
from newsgraph.plans.audit import feed_gaps
from newsgraph.search.index import rank_search_hits
from tests.support import record_id, make_input_tables, collect_sorted_tuples, utc

NOON = utc(2024, 3, 1, 12)


def run_job_on_articles(spark, job, articles):
    return collect_sorted_tuples(
        job(spark, make_input_tables(spark, articles=articles))
    )


def test_communities_break_ties_by_smallest_label_and_ignore_single_document_edges(
    spark,
):
    doc_counts_by_group = {"abc": 3, "xyz": 3, "cx": 2, "mn": 2, "aq": 1}
    articles = [
        {
            "doc_id": f"{people}{i}",
            "persons_v2": [{"person": person} for person in people],
        }
        for people, doc_count in doc_counts_by_group.items()
        for i in range(doc_count)
    ]
    expected = [
        (person, community[0], len(community))
        for community in ("abc", "mn", "xyz")
        for person in community
    ]
    assert run_job_on_articles(spark, person_communities, articles * 2) == expected


def test_quote_spread_first_day_has_inclusive_upper_bound(spark):
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    occurrences = [("b", NOON, "q"), ("a", NOON, "q"), ("a", NOON, "Q")]
    occurrences += [("c", NOON + day, "q"), ("d", NOON + day + second, "q")]
    articles = [
        {
            "source_name": source,
            "doc_id": "same",
            "published_at": published_at,
            "quotations": [{"quote_text": quote}] * 2,
        }
        for source, published_at, quote in occurrences
    ]
    assert run_job_on_articles(spark, quote_spread, articles) == [
        ("q", 4, 1, NOON, NOON + day + second, "a", 3)
    ]


def test_geo_grid_floors_coordinates_and_skips_invalid_points(spark):
    def make_location(name, latitude, longitude):
        return {
            "full_name": name,
            "latitude": Decimal(latitude),
            "longitude": Decimal(longitude),
        }

    articles = [
        {
            "tone": {"tone": 2},
            "locations_v2": [
                make_location("b", "-0.5", "0"),
                make_location("a", "-1", "0.9"),
                make_location("unknown", "0", "0"),
            ],
        },
        {
            "tone": {"tone": math.nan},
            "locations_v2": [
                make_location("", "-0.1", "0.1"),
                make_location("", "90", "-180"),
            ],
        },
        {"locations_v2": [make_location("beyond the pole", "90.1", "0")]},
    ]
    assert run_job_on_articles(spark, geo_grid, articles) == [
        (-1, 0, 3, 2, 2, "a"),
        (90, -180, 1, 1, None, None),
    ]


def test_reported_counts_deduplicates_figures_and_distinguishes_null_from_empty(spark):
    figures = [(5, None), (5, None), (5, ""), (1, "x"), (0, "x")]
    counts = [
        {
            "count_type": "HURT",
            "country_code": "OS",
            "quantity": n,
            "object_type": object_type,
        }
        for n, object_type in figures
    ]
    articles = [
        {"published_at": NOON, "source_name": source, "counts_v2": counts}
        for source in ("a", "")
    ]
    assert run_job_on_articles(spark, reported_counts, articles) == [
        (NOON.date(), "OS", "HURT", 8, 3, 11, 5, 1)
    ]


def test_theme_spike_requires_full_week_baseline_and_at_least_three_times_its_mean(
    spark,
):
    daily_counts_by_theme = {
        "EVEN": {1: 7, 8: 3},
        "SHORT": {1: 8, 8: 3},
        "EARLY": {7: 9},
        "FEW": {8: 2},
        "NEW": {1: 50, 9: 3},
    }
    articles = [
        {"published_at": utc(2024, 3, day), "themes_v1": [theme, theme]}
        for theme, counts in daily_counts_by_theme.items()
        for day, count in counts.items()
        for _ in range(count)
    ]
    expected = [
        ("EVEN", date(2024, 3, 8), 3, 7, 3),
        ("NEW", date(2024, 3, 9), 3, 0, None),
    ]
    assert run_job_on_articles(spark, theme_spikes, articles) == expected


def test_upcoming_dates_includes_only_valid_dates_after_publication(spark):
    date_parts = [(2024, 3, 1), (2024, 3, 2), (2024, 3, 2), (2025, 2, 29), (2025, 1, 0)]
    mentions = [
        {"year_no": year, "month_no": month, "day_no": day}
        for year, month, day in date_parts
    ]
    articles = [
        {
            "doc_id": doc_id,
            "published_at": NOON + timedelta(hours=hours),
            "themes_v1": [theme],
            "date_mentions": mentions,
        }
        for doc_id, hours, theme in [
            ("1", 1, "B"),
            ("1", 2, "B"),
            ("2", 0, "A"),
            ("3", 12, "B"),
            ("", -1, "B"),
        ]
    ]
    assert run_job_on_articles(spark, upcoming_dates, articles) == [
        (date(2024, 3, 2), 2, NOON, "A")
    ]


def test_link_graph_lowercases_hosts_and_strips_one_www_prefix(spark):
    urls = [
        "HTTP://www.B.x:80/",
        "https://b.x?q",
        " http://c.x",
        "http://a.x/self",
        "http://www.www.c.x",
    ]
    links = {"WWW.A.x": ";".join(urls), "b.x": "http://a.x"}
    articles = [
        {"source_name": source, "doc_id": "d", "extras": {"links": text}}
        for source, text in links.items()
    ]
    expected = [
        ("a.x", "b.x", 2, 1, True),
        ("a.x", "www.c.x", 1, 1, False),
        ("b.x", "a.x", 1, 1, True),
    ]
    assert run_job_on_articles(spark, source_link_graph, articles) == expected


def test_feed_gap_spans_midnight_and_empty_files(spark):
    sizes = {
        "0301233000": 1,
        "0302000000": 0,
        "0302000700": 1,
        "0302001500": 1,
        "0302004500": 1,
        "0302020000": 0,
    }
    landed_files = [
        {"file_name": f"2024{timestamp}.kg.csv", "size_bytes": size}
        for timestamp, size in sizes.items()
    ]
    assert collect_sorted_tuples(
        feed_gaps(spark, make_input_tables(spark, landed_files=landed_files))
    ) == [
        ("eng", utc(2024, 3, 1, 23, 45), utc(2024, 3, 2), 2),
        ("eng", utc(2024, 3, 2, 0, 30), utc(2024, 3, 2, 0, 30), 1),
    ]


def test_lowercase_v1_names_do_not_determine_canonical_spelling(spark):
    spellings = ["Zoë Li", " ZOË\xa0 LI", "Zoe Li", " \t", None]
    articles = [
        {
            "persons_v1": ["zoë li"] * 3,
            "persons_v2": [{"person": spelling} for spelling in spellings],
        }
    ]
    assert run_job_on_articles(spark, resolve_name_variants, articles) == [
        ("person", spellings[1], "zoë li", spellings[1], 1, 5),
        ("person", "Zoe Li", "zoe li", "Zoe Li", 1, 1),
        ("person", "Zoë Li", "zoë li", spellings[1], 1, 5),
        ("person", "zoë li", "zoë li", spellings[1], 3, 5),
    ]


def test_ranking_weights_rare_terms_higher_and_reuses_stored_index(spark, tmp_path):
    articles = [
        {
            "record_id": record_id(timestamp, 0),
            "themes_v2": [{"theme": theme} for theme in themes],
        }
        for timestamp, themes in enumerate(["cr", "c", "cc", "r"])
    ]
    searches = [
        {"search_id": 1, "kind": "theme", "term": term}
        for term in ("c", "r", "r", None)
    ]
    common_idf = math.log(1 + 4 / 3)
    rare_idf = math.log(1 + 4 / 2)
    expected_hits = [
        (1, 0, 2, common_idf + rare_idf),
        (2, 3, 1, rare_idf),
        (3, 2, 1, common_idf),
    ]
    for input_articles in (articles, []):
        hits_df = rank_search_hits(
            spark,
            make_input_tables(spark, articles=input_articles, saved_searches=searches),
            str(tmp_path),
            hits=3,
        )
        assert collect_sorted_tuples(hits_df) == [
            (1, rank, timestamp, False, 0, match_count, round(score, 6))
            for rank, timestamp, match_count, score in expected_hits
        ]
