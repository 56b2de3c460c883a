"""Test URL filtering against a brute-force reference implementation. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from fnmatch import fnmatchcase

from deedmart.llm.url_filter import filter_urls, index_rules, create_rule_table
from deedmart.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import lower, uses_python_workers, with_conflicting_columns


def run_url_filter(spark, rows: list[tuple], rules_df):
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )
    return filter_urls(pages_df, rules_df).select(
        "row.page_id", "host", "path", "rule", "verdict"
    )


def reference_url_verdict(url: str, rules: list[tuple[str, str]]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = []
    for verdict, rule in rules:
        domain, path_prefix = re.fullmatch("([^/*]*)(.*)", rule).groups()
        if (not domain or f".{lower(host)}".endswith(f".{domain}")) and fnmatchcase(
            path, f"{path_prefix}*"
        ):
            matches.append((bool(domain), len(rule), verdict, rule))
    *_, verdict, rule = max(matches, default=("allow", None))
    return lower(host), path, rule, verdict


def test_default_rules_return_expected_verdicts(spark, capsys):
    cases = {
        "https://A.Example.ORG/en/12?x=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://example.org.net/es/": ("example.org.net", "/es/", None, "allow"),
        "http://É\n.com/de/x://y": ("É\n.com", "/de/x://y", "com/de/", "block"),
        "://com/fr/login/": ("com", "/fr/login/", "com/fr/", "allow"),
        "http://example.net/fr/login/": (
            "example.net",
            "/fr/login/",
            "*/login/",
            "block",
        ),
        f"http://org/{'a/' * 50_000}": ("org", f"/{'a/' * 50_000}", "org/", "allow"),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, "allow")),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, None)]
    result_df = run_url_filter(spark, rows, create_rule_table(spark))
    assert_same_rows(
        result_df.collect(), [(page_id, *cases[url]) for page_id, url in rows]
    )
    assert not uses_python_workers(result_df, capsys)


def test_indexed_lookup_matches_brute_force(spark, large):
    rng = random.Random(1)

    def random_host(num_labels: int) -> str:
        return ".".join(rng.choices(["a", "ab", "b-a"], k=num_labels))

    def random_path(parts: list[str], part_limit: int) -> str:
        return "/" + "".join(rng.choices(parts, k=rng.randrange(part_limit)))

    parts = ["a", "B", "/", "/", ".", "+", "\\E"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            random_host(rng.randrange(3)) + random_path([*parts, "*"], 5),
        )
        for _ in range(60)
    ]
    urls = [
        f"x://{random_host(rng.randint(1, 3))}{random_path(parts, 8)}"
        for _ in range(400)
    ]
    rules_df = create_local_df(
        spark, [*rules, (None, "a/"), ("block", None)], "verdict string, rule string"
    )
    expected = [
        (page_id, *reference_url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert_same_rows(
        run_url_filter(spark, list(enumerate(urls)), rules_df).collect(), expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules_df = create_rule_table(
        spark, [("block", rule) for rule in ("example.org/en/1", "*ad*", "org/")]
    )
    postings_df = create_local_df(
        spark, zip(["example"] * 3 + ["org"] * 2 + ["en"]), "token string"
    )
    token_by_rule = dict(
        index_rules(rules_df, postings_df).select("rule", "token").collect()
    )
    assert token_by_rule == {"example.org/en/1": "en", "*ad*": "", "org/": "org"}


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], create_rule_table(spark)).collect() == []
    assert run_url_filter(
        spark, [(1, "x://org/")], create_rule_table(spark, [])
    ).collect() == [(1, "org", "/", None, "allow")]
