import random

import pytest

from facetwise.llm import queries, sql
from facetwise.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows, run_statement
from tests.llm.corpora import make_df, sorted_rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def run_url_filter(spark, urls: list, rules: list[tuple], **options) -> list[tuple]:
    result = apply_url_rules(
        make_df(spark, list(enumerate(urls)), PAGES),
        make_df(spark, rules, RULES),
        **options,
    )
    return [
        row[1:]
        for row in sorted(
            result.select("page_id", "host", "path", "rule", "verdict").collect()
        )
    ]


@pytest.mark.usefixtures("without_broadcast")
def test_overlapping_rules_match_brute_force_reference(spark):
    rng = random.Random(3)

    def random_host_path(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_length))
        )
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("ab/.!", k=rng.randint(0, max_length)))]
        )

    host_paths = [random_host_path(4) for _ in range(2000)] + [("a.b", "/a")] * 1000
    rules = [(*random_host_path(3), rng.choice(["allow", "block"])) for _ in range(300)]

    def expected_row(host: str, path: str) -> tuple:
        matches = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        return host, path, *max(matches, default=(None, "allow"))[-2:]

    urls = [f"https://{host}{path}?q=/a" for host, path in host_paths]
    assert run_url_filter(spark, urls, rules) == [
        expected_row(*pair) for pair in host_paths
    ]


def test_handles_edge_case_urls_and_ignores_invalid_rules(spark):
    long_path = "/es/" + "x" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org#/es/": ("example.org", "", None, "allow"),
        "HTTP://É.Example.ORG/es/\n?x": (
            "É.example.org",
            "/es/\n",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://x.net/b://example.org/es/": (
            "x.net",
            "/b://example.org/es/",
            None,
            "allow",
        ),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    }
    invalid_rules = [
        (host, path, "block")
        for host, path in ((None, "/"), ("", ""), ("net", "/?"), ("net", "b"))
    ]
    invalid_rules.append(("net", "/", None))
    assert run_url_filter(
        spark, list(cases), [*queries.URL_RULES, *invalid_rules]
    ) == list(cases.values())


def test_bare_hosts_strips_userinfo_port_and_trailing_dot(spark):
    [result] = run_url_filter(
        spark,
        ["http://me@example.org.:80/es/"],
        list(queries.URL_RULES),
        bare_hosts=True,
    )
    assert result == ("example.org", "/es/", "example.org/es/", "block")


def test_preserves_rows_without_rules_and_overwrites_conflicting_columns(spark):
    schema = f"{PAGES}, verdict string, rule string"
    pages = make_df(spark, [(None, "http://a.org/", "old", "old")] * 2, schema)
    result = apply_url_rules(pages, make_df(spark, [], RULES), default="block").select(
        "page_id", "rule", "verdict", "key"
    )
    assert sorted_rows(result.collect()) == [(None, None, "block", "x")] * 2
    assert run_url_filter(spark, [], list(queries.URL_RULES)) == []


def test_url_verdicts_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.url_verdicts(spark, medium_dir),
        run_statement(sql.URL_VERDICTS, medium_dir),
    )
