"""Test rule mining against brute-force itemset counts, and site rules against worked examples."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from cagebook.llm.queries import url_verdicts
from cagebook.llm.url_filter import PruningConfig, classify_urls, mine_rules
from tests.helpers import bag, collect_dicts, executed_plans, create_df
from tests.llm.helpers import write_tables

LABELLED_URL_SCHEMA = "url string, is_bad boolean"


def generate_labelled_urls(seed: int, num_urls: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled bad if the host is "casino" or the path has "free" and "pills"."""
    rng, urls = random.Random(seed), []
    for _ in range(num_urls):
        host = rng.choice(["news", "shop", "wiki", "blog", "casino"])
        path = rng.sample(["free", "pills", "maps", "help", "about"], 2)
        is_bad = host == "casino" or set(path) == {"free", "pills"}
        urls.append(
            (f"https://{host}.test/{'-'.join(path)}/{rng.randrange(99)}", is_bad)
        )
    return urls


TRAINING_URLS = [
    (url, is_bad != (n % 19 == 0))
    for n, (url, is_bad) in enumerate(generate_labelled_urls(1, 1500))
]


@pytest.fixture(scope="module")
def rules(spark):
    return mine_rules(
        create_df(
            spark,
            LABELLED_URL_SCHEMA,
            [*TRAINING_URLS, (None, True), (TRAINING_URLS[0][0], None)],
        )
    )


def compute_expected_rules(labelled_urls) -> list[tuple]:
    support = Counter()
    for url, is_bad in labelled_urls:
        _, host, tld, *path = re.findall("[a-z0-9]+", url)
        tokens = sorted(
            [f"host:{host}", f"host:{tld}", *(f"path:{word}" for word in path)]
        )
        sizes = range(1, len(tokens) + 1)
        support.update(
            (itemset, is_bad) for n in sizes for itemset in combinations(tokens, n)
        )
    confidence = {
        (itemset, is_bad): n / (n + support[itemset, not is_bad])
        for (itemset, is_bad), n in support.items()
    }
    return [
        (
            tokens,
            "block" if is_bad else "allow",
            support[tokens, is_bad],
            rule_confidence,
        )
        for (tokens, is_bad), rule_confidence in confidence.items()
        if support[tokens, is_bad] >= 20 and rule_confidence >= 0.8
        if all(
            rule_confidence > confidence[subset, is_bad]
            for n in range(1, len(tokens))
            for subset in combinations(tokens, n)
        )
    ]


def listed(rules_df) -> list[tuple]:
    rows = rules_df.collect()
    assert all(row["anchor"] in row["rule_tokens"] for row in rows)
    return [(tuple(tokens), *rest) for tokens, *rest, _ in rows]


def test_mined_rules_match_brute_force_reference(rules):
    actual = listed(rules)
    assert bag(actual) == bag(compute_expected_rules(TRAINING_URLS))
    assert (("path:free", "path:pills"), "block") in {rule[:2] for rule in actual}


def test_no_rules_are_missed_with_long_urls_and_co_occurring_tokens(spark):
    # A URL is bad if it has all three frequent words. "las-vegas" yields two tokens that always co-occur.
    rng, labelled_urls = random.Random(3), []
    for _ in range(400):
        frequent_words = [
            word for word in ("buy", "cheap", "las-vegas") if rng.random() < 0.6
        ]
        is_bad = len(frequent_words) == 3
        rare_words = rng.sample(
            "abcdefghijklmnopqrstuvwxyz", 6 if is_bad else rng.randint(0, 6)
        )
        labelled_urls.append(
            (f"http://shop.test/{'/'.join(frequent_words + rare_words)}", is_bad)
        )
    actual = listed(
        mine_rules(
            create_df(spark, LABELLED_URL_SCHEMA, labelled_urls),
            PruningConfig(basket_tokens=5),
        )
    )
    assert bag(actual) == bag(compute_expected_rules(labelled_urls))
    assert (("path:buy", "path:cheap", "path:vegas"), "block") in {
        rule[:2] for rule in actual
    }


@pytest.mark.parametrize("basket_tokens", [12, 2], ids=["short", "long"])
def test_mines_five_token_rule(spark, basket_tokens):
    paths = [path for n in range(6) for path in combinations("abcde", n)]
    labelled_urls = [
        (f"http://shop.test/{'/'.join(path)}", len(path) == 5) for path in paths
    ] * 20
    rules_df = mine_rules(
        create_df(spark, LABELLED_URL_SCHEMA, labelled_urls),
        PruningConfig(basket_tokens=basket_tokens),
    )
    actual = listed(rules_df)
    assert [len(tokens) for tokens, verdict, *_ in actual if verdict == "block"] == [5]
    assert bag(actual) == bag(compute_expected_rules(labelled_urls))


def test_hosts_differing_only_in_digits_are_classified_separately(spark):
    # Synthetic hostnames and IP addresses.
    bad_hosts = ["site12.test", "192.0.2.1", "[2001:db8::1]"]
    good_hosts = ["site13.test", "192.0.2.2", "[2001:db8::2]"]
    labelled_urls = [
        (f"http://{host}/", host in bad_hosts) for host in bad_hosts + good_hosts
    ]
    pages_df = create_df(
        spark, "page_id bigint, url string", enumerate(url for url, _ in labelled_urls)
    )
    actual = collect_dicts(
        classify_urls(
            pages_df,
            mine_rules(create_df(spark, LABELLED_URL_SCHEMA, labelled_urls * 20)),
        )
    )
    assert {row["host"] for row in actual if row["verdict"] == "block"} == set(
        bad_hosts
    )


def test_held_out_urls_are_classified_correctly(spark, rules):
    urls = generate_labelled_urls(2, 300)
    pages_df = create_df(
        spark, "page_id bigint, url string", enumerate(url for url, _ in urls)
    )
    verdicts = [
        row["verdict"]
        for row in collect_dicts(classify_urls(pages_df, rules).sort("page_id"))
    ]
    assert verdicts == ["block" if is_bad else "allow" for _, is_bad in urls]


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "http://a.test/" + "/".join("x" * n for n in range(1, 60))
    labelled_df = create_df(spark, LABELLED_URL_SCHEMA, [(long_url, True)] * 30)
    assert mine_rules(labelled_df, PruningConfig(basket_tokens=8)).count() == 61


def test_applies_longest_site_rule_and_falls_back_to_mined_rules(spark, tmp_path):
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?next=/en/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "http://example.com/de/\n#/",
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("x://É.org/fr/a://b", "É.org", "/fr/a://b", "org/fr/", "allow"),
        ("http://spam.org/fr/", "spam.org", "/fr/", "org/fr/", "allow"),
        (
            "http://spam.org/" + "a/" * 50_000,
            "spam.org",
            "/" + "a/" * 50_000,
            None,
            "block",
        ),
        ("spam.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    spam_pages = [(n, f"http://spam.io/{500 + n}.html") for n in range(30)]
    labels = [(500 + n, *[(0, 0), (1, 1), (None, 1)][n % 3]) for n in range(30)] + [
        (None, 0, 0)
    ]
    pages = spam_pages + [(None, url) for url, *_ in cases]
    with executed_plans(spark) as plans:
        verdicts_df = url_verdicts(
            spark, write_tables(tmp_path, pages=pages, labels=labels)
        )
        actual = bag(
            verdicts_df.filter("page_id IS NULL").select(
                "host", "path", "rule", "verdict"
            )
        )
    assert actual == bag(case[1:] for case in cases)
    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_empty_tables_produce_no_verdicts(spark, tmp_path):
    assert (
        collect_dicts(url_verdicts(spark, write_tables(tmp_path, pages=[], labels=[])))
        == []
    )
