"""Tests for URL filtering and host reputation. The hosts and outcomes defined here are synthetic."""

import random

import numpy as np

from newsgraph.llm.urls import filter_urls, host_reputation
from tests.llm.support import assert_no_python_udfs, table, with_conflicting_columns
from tests.support import collect_dicts, collect_sorted_tuples

URL = "url string"
RULE = "host string, path string, verdict string"
OUTCOME = "url string, bad boolean"


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{page_idx}", page_idx < num_bad)
        for host, (num_bad, num_pages) in host_counts.items()
        for page_idx in range(num_pages)
    ]
    return table(spark, OUTCOME, [*rows, (None, None)])


def test_longest_matching_rule_takes_precedence(spark, any_size):
    rules = [
        ("com", "/", "allow"),
        ("Shop.com", "/en/", "block"),
        ("www.shop.com", "/en/", "allow"),
    ]
    rules += [
        ("tie.org", None, "allow"),
        ("tie.org", "", "block"),
        (None, "/", "block"),
        ("org", "/long/path", None),
    ]
    expected = {
        "http://SHOP.com/en/1?x#y": ("shop.com", "/en/1", "shop.com/en/", "block"),
        "https://a.www.shop.com/en/": (
            "a.www.shop.com",
            "/en/",
            "www.shop.com/en/",
            "allow",
        ),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/", "allow"),
        "http://shop.com/EN/?u=http://x/": ("shop.com", "/EN/", "com/", "allow"),
        "http://shop.com?/en/": ("shop.com", "", None, "allow"),
        "x://É.shop.com:80/en/\n": ("É.shop.com:80", "/en/\n", None, "allow"),
        "http://tie.org/long/path": ("tie.org", "/long/path", "tie.org", "block"),
        f"http://{'a.' * 5000}shop.com/en/": (
            f"{'a.' * 5000}shop.com",
            "/en/",
            "shop.com/en/",
            "block",
        ),
        "shop.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        table(spark, URL, [(url,) for url in expected] * 2)
    )
    result_df = filter_urls(
        pages_df, table(spark, RULE, rules * 2), make_outcomes_df(spark, {})
    )
    actual = collect_sorted_tuples(
        result_df.select("url", "host", "path", "rule", "verdict", "row")
    )
    assert actual == sorted(
        [(url, *result, "mine") for url, result in expected.items()] * 2, key=repr
    )
    assert_no_python_udfs(result_df)


def test_hosts_with_few_observations_shrink_toward_domain_reputation(spark):
    host_counts = {
        f"h{host}.good{domain}.co.uk": (host % 2, 30)
        for domain in range(6)
        for host in range(4)
    }
    host_counts |= {f"h{host}.farm.co.uk": (28, 30) for host in range(5)}
    host_counts |= {"unlucky.good0.co.uk": (2, 2), "hacked.good1.co.uk": (95, 100)}
    expected = {
        "unlucky.good0.co.uk": "allow",
        "hacked.good1.co.uk": "block",
        "new.farm.co.uk": "block",
    }
    expected |= {
        "new.other.co.uk": "allow",
        "me@new.farm.co.uk.:81": "block",
        "10.0.0.1": "allow",
    }
    pages_df = table(
        spark, URL, [(f"http://{host}/",) for host in [*expected, "h0.farm.co.uk"]]
    )
    result_df = filter_urls(
        pages_df,
        table(spark, RULE, [("h0.farm.co.uk", "/", "allow")]),
        make_outcomes_df(spark, host_counts),
    )
    assert dict(
        collect_sorted_tuples(result_df.select("host", "verdict"))
    ) == expected | {"h0.farm.co.uk": "allow"}


def test_shrinkage_reduces_mse_and_lower_bounds_have_expected_coverage(spark):
    rng = random.Random(13)
    true_rate_by_host = {}
    host_counts = {}
    for domain in range(60):
        domain_mean = rng.betavariate(1.5, 3)
        for host in (f"h{host_idx}.d{domain}.s{domain % 3}" for host_idx in range(8)):
            true_rate_by_host[host], num_pages = rng.betavariate(
                30 * domain_mean, 30 * (1 - domain_mean)
            ), rng.randint(1, 12)
            host_counts[host] = (
                sum(rng.random() < true_rate_by_host[host] for _ in range(num_pages)),
                num_pages,
            )
    results = collect_dicts(
        host_reputation(
            table(spark, URL, []), make_outcomes_df(spark, host_counts)
        ).filter("pages > 0")
    )
    true_rates, shrunk_rates, raw_rates, lower_bounds = np.array(
        [
            (
                true_rate_by_host[row["host"]],
                row["bad_share"],
                row["bad"] / row["pages"],
                row["lower_bound"],
            )
            for row in results
        ]
    ).T
    assert np.mean((shrunk_rates - true_rates) ** 2) < 0.3 * np.mean(
        (raw_rates - true_rates) ** 2
    )
    assert 0.92 < np.mean(lower_bounds <= true_rates) < 0.995


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(
            filter_urls(*(table(spark, schema, []) for schema in (URL, RULE, OUTCOME)))
        )
        == []
    )
