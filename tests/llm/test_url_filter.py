"""Tests for explicit and mined URL filter rules. All URLs are synthetic test data."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import read_sample_rows, table, with_clashing_columns
from tests.support.comparing import bag
from tillbook.llm import queries
from tillbook.llm.url_filter import classify_urls, mine_rules

PAGE = "page_id bigint, url string"
EXAMPLE = "url string, unwanted boolean"
RULE_SCHEMA = "host string, path string, verdict string"


@pytest.fixture(scope="module")
def mined(spark):
    examples = [
        (f"http://{host}.test/{path}/{i}", (host, path) == ("win", "prize"))
        for host in ("win", "news")
        for path in ("prize", "sport")
        for i in range(10)
    ]
    edge_cases = [
        (None, True),
        ("http://win.test/", None),
        *[("http://once.test/", True)] * 50,
    ]
    return mine_rules(
        with_clashing_columns(table(spark, examples + edge_cases, EXAMPLE))
    )


def test_mines_token_combination_when_single_tokens_do_not_qualify(mined):
    rules = mined.select("tokens", "support", "confidence").collect()

    assert rules == [(["host:win", "path:prize"], 10, 1.0)]


def test_mined_rules_match_brute_force(spark):
    rng, words = random.Random(1), list("abcdefgh")
    token_sets = [set(rng.sample(words, 4)) for _ in range(400)]
    labels = [
        (tokens >= {"a", "b"} or tokens >= {"c", "d", "e"}) and rng.random() < 0.9
        for tokens in token_sets
    ]
    examples = [
        (f"x://{n}/{'/'.join(sorted(tokens))}", labels[n])
        for n, tokens in enumerate(token_sets)
    ]

    def is_rule(itemset: tuple) -> bool:
        matched_labels = [
            unwanted
            for tokens, unwanted in zip(token_sets, labels)
            if tokens >= set(itemset)
        ]
        return (
            sum(matched_labels) >= 8
            and sum(matched_labels) / len(matched_labels) >= 0.8
        )

    rules = [
        set(itemset)
        for size in (1, 2, 3)
        for itemset in combinations(words, size)
        if is_rule(itemset)
    ]
    minimal_rules = [rule for rule in rules if not any(other < rule for other in rules)]
    expected = [sorted(f"path:{word}" for word in rule) for rule in minimal_rules]

    actual = [
        rule.tokens for rule in mine_rules(table(spark, examples, EXAMPLE)).collect()
    ]

    assert sorted(actual) == sorted(expected) and len(actual) >= 2


def test_mines_trailing_tokens_of_long_frequent_urls(spark):
    prefix = "http://long.test/" + "/".join(f"w{i}" for i in range(60))
    examples = [
        (f"{prefix}/{suffix}/{n}", suffix == "trap")
        for suffix in ("trap", "ok")
        for n in range(9)
    ]

    assert [
        rule.tokens for rule in mine_rules(table(spark, examples, EXAMPLE)).collect()
    ] == [["path:trap"]]


def test_combines_distant_tokens_in_long_urls(spark):
    rng = random.Random(2)
    words = [f"w{i:02d}" for i in range(22)]
    token_sets = [set(rng.sample(words, 16)) for _ in range(300)]
    labels = [tokens >= {"w00", "w11", "w21"} for tokens in token_sets]
    examples = [
        (f"x://{n}/{'/'.join(sorted(tokens))}", labels[n])
        for n, tokens in enumerate(token_sets)
    ]

    rules_df = mine_rules(table(spark, examples, EXAMPLE), min_confidence=0.95)

    assert rules_df.select("tokens", "support").collect() == [
        (["path:w00", "path:w11", "path:w21"], sum(labels))
    ]


def test_tokens_that_always_cooccur_are_interchangeable_in_a_rule(spark):
    prefix = "/".join(f"w{i}" for i in range(5000))
    examples = [
        (f"x://{host}/{prefix}/{suffix}?{i}", (host, suffix) == ("win.big", "prize"))
        for host in ("win.big", "news")
        for suffix in ("prize", "sport", "art")
        for i in range(9)
    ]

    rules_df = mine_rules(table(spark, examples, EXAMPLE))

    assert rules_df.select("twins", "index_token").collect() == [
        ([["host:big", "host:win"], ["path:prize"]], "path:prize")
    ]
    urls = ["x://big/prize", "x://win/prize", "x://win.big/sport", "x://news/prize"]
    classified_df = classify_urls(
        table(spark, list(enumerate(urls)), PAGE),
        table(spark, [], RULE_SCHEMA),
        rules_df,
    )
    assert {
        row.page_id for row in classified_df.where("verdict = 'block'").collect()
    } == {0, 1}


@pytest.mark.parametrize(("long", "short"), [(2, 6), (5, 3), (8, 0)])
def test_support_counts_both_short_urls_and_urls_with_400_frequent_tokens(
    spark, long, short
):
    rng, rule = random.Random(3), ["a", "m", "z"]
    fillers = [[f"w{url_index}x{i}" for i in range(400)] for url_index in range(long)]
    labeled_tokens = [(filler + rule, True) for filler in fillers] + [
        (rule, True)
    ] * short
    labeled_tokens += [(list(pair), False) for pair in combinations(rule, 2)] * 9
    # Short URLs with both labels make every filler token frequent, without letting it form a rule
    # or always co-occur with another token.
    words = [word for filler in fillers for word in filler]
    for unwanted in [True] * 7 + [False] * 3:
        rng.shuffle(words)
        labeled_tokens += [
            (words[i : i + 4], unwanted) for i in range(0, len(words), 4)
        ]
    examples = [
        (f"x://{n}/{'/'.join(tokens)}", unwanted)
        for n, (tokens, unwanted) in enumerate(labeled_tokens)
    ]

    rules_df = mine_rules(table(spark, examples, EXAMPLE), min_support=0)

    assert rules_df.select("tokens", "support").collect() == [
        (["path:a", "path:m", "path:z"], 8)
    ]


def test_longest_explicit_rule_takes_precedence_over_mined_rules(spark, mined):
    rules = [("org", "/", "allow"), ("Example.org", "/es/", "block")]
    rules += [("win.test", "/prize/ok", "allow")]
    rules += [
        ("tie.net", None, "allow"),
        ("tie.net", "", "block"),
        (None, "/", "block"),
    ]
    cases = {
        "HTTP://A.Example.ORG/es/X?q=/1#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=http://a.org/": ("example.org", "", None, "allow"),
        "http://É.org:80/\n": ("É.org:80", "/\n", None, "allow"),
        "http://tie.net#/": ("tie.net", "", "tie.net", "block"),
        "http://m.WIN.test/big-prize": ("m.win.test", "/big-prize", None, "block"),
        "http://win.test/prize/ok": (
            "win.test",
            "/prize/ok",
            "win.test/prize/ok",
            "allow",
        ),
        "http://win.test/"
        + "x" * 100_000: ("win.test", "/" + "x" * 100_000, None, "allow"),
        "win.test/prize": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGE)
    )

    classified_df = classify_urls(pages_df, table(spark, rules * 2, RULE_SCHEMA), mined)

    actual = bag(classified_df, "host", "path", "rule", "verdict")
    assert sorted(actual.elements(), key=str) == sorted([*cases.values()] * 2, key=str)


def test_empty_tables_block_nothing(spark):
    rule_dfs = table(spark, [], RULE_SCHEMA), mine_rules(table(spark, [], EXAMPLE))

    assert classify_urls(table(spark, [], PAGE), *rule_dfs).isEmpty()
    assert (
        classify_urls(table(spark, [(1, "x://a.test/")], PAGE), *rule_dfs)
        .first()
        .verdict
        == "allow"
    )


def test_query_classifies_every_page_without_python_udfs(spark, sample_data, capsys):
    data_dir = sample_data / "sf0.01"
    urls = dict(read_sample_rows(data_dir, "pages", "page_id", "url"))

    result_df = queries.url_verdicts(spark, str(data_dir))

    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    rows = result_df.collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    explicit_rules = {
        "org/": "allow",
        "example.org/es/": "block",
        "example.org/en/1": "block",
    }
    explicit_rules |= {"com/fr/": "allow", "com/de/": "block"}
    for row in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        labels = host.lower().split(".")
        url_suffixes = [".".join(labels[i:]) + path for i in range(len(labels))]
        matching_rules = (
            rule
            for rule in explicit_rules
            for suffix in url_suffixes
            if suffix.startswith(rule)
        )
        rule = max(matching_rules, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host.lower(), path, rule)
        assert row.verdict == explicit_rules.get(
            rule, "block" if row.mined_rule else "allow"
        )
    assert {row.page_id for row in rows if row.rule and row.verdict == "block"} == {
        page_id
        for page_id, url in urls.items()
        if re.search(r"example\.org/(es/|en/1)|\.com/de/", url)
    }
