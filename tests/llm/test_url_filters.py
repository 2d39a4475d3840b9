"""All URLs and their labels are made up for the tests."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest

from marketbars.llm.url_filters import (
    ALLOW,
    BLOCK,
    TOKEN_RULES_SCHEMA,
    MiningSettings,
    SiteRule,
    mine_token_rules,
    with_url_verdicts,
)
from marketbars.operators.joins import (
    DEFAULT_BROADCAST_THRESHOLD_BYTES,
    BROADCAST_THRESHOLD_CONF,
)
from marketbars.session import create_small_dataframe
from tests.llm.made_up import with_conflicting_columns
from tests.plans import get_physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"


def collect_sorted_rules(rules_df):
    return sorted(
        (tuple(rule.tokens), rule.confidence, rule.support)
        for rule in rules_df.collect()
    )


def mine_minimal_rules_brute_force(examples, min_urls):
    """Return frequent itemsets of any size that meet the confidence threshold and have no proper subset that does."""
    token_masks = {token: 0 for tokens, _ in examples for token in tokens}
    for i, (tokens, _) in enumerate(examples):
        token_masks.update({token: token_masks[token] | 1 << i for token in tokens})
    blocked_mask = sum(is_blocked << i for i, (_, is_blocked) in enumerate(examples))
    candidates = {(token,): url_mask for token, url_mask in token_masks.items()}
    rules = {}
    while candidates:
        next_candidates = {}
        for itemset, url_mask in candidates.items():
            if (support := (url_mask & blocked_mask).bit_count()) < min_urls:
                continue
            if support / url_mask.bit_count() < 0.9:
                next_candidates |= {
                    (*itemset, token): url_mask & mask
                    for token, mask in token_masks.items()
                    if token > itemset[-1]
                }
            elif not any(
                subset in rules
                for size in range(1, len(itemset))
                for subset in combinations(itemset, size)
            ):
                rules[itemset] = (itemset, support / url_mask.bit_count(), support)
        candidates = next_candidates
    return sorted(rules.values())


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng = random.Random(5)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(900):
        site, words = rng.choice(["shop", "news", "wiki", "bets"]), rng.sample(
            ["free", "cash", "cat", "map", "a"], 2
        )
        is_blocked = site == "bets" or {"free", "cash"} == set(words)
        rows.append(
            (f"http://{site}.test/{'-'.join(words)}/{i}", is_blocked != (i % 97 == 0))
        )
        if i < 600:
            tokens = sorted(
                [f"host:{site}", "host:test", *(f"path:{word}" for word in words)]
            )
            itemsets = [
                itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
            ]
            total_counts.update(itemsets)
            blocked_counts.update(itemsets if rows[-1][1] else [])
    candidates = {
        itemset
        for itemset, support in blocked_counts.items()
        if support >= 12 and support / total_counts[itemset] >= 0.9
    }
    expected = {
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    }

    edge_case_rows = [*[rows[1]] * 300, (None, True), ("http://bets.test/", None)]
    rules_df = mine_token_rules(
        create_small_dataframe(spark, rows[:600] + edge_case_rows, LABELLED_SCHEMA),
        MiningSettings(min_support=0.02),
    )
    assert collect_sorted_rules(rules_df) == sorted(
        (
            itemset,
            blocked_counts[itemset] / total_counts[itemset],
            blocked_counts[itemset],
        )
        for itemset in expected
    )
    assert {("host:bets",), ("path:cash", "path:free")} <= expected
    holdout_rows = with_url_verdicts(
        create_small_dataframe(spark, rows[600:], LABELLED_SCHEMA), [], rules_df
    ).collect()
    assert sum(
        (row.verdict == BLOCK) == row.blocked for row in holdout_rows
    ) >= 0.98 * len(holdout_rows)


@pytest.mark.parametrize("fp_tree_depth", [0, 12, 17])
def test_mining_uses_all_tokens_of_long_urls(spark, fp_tree_depth):
    rng, rows, examples = random.Random(3), [], []
    for i in range(200):
        words = sorted(
            rng.sample(string.ascii_lowercase, 20 if i < 3 else rng.choice([6, 11, 14]))
        )
        rows.append(
            (
                f"http://{i}/{'/'.join(words)}",
                {"a", "b"} <= set(words) or {"x", "y", "z"} <= set(words),
            )
        )
        examples.append(([f"path:{word}" for word in words], rows[-1][1]))
    expected = mine_minimal_rules_brute_force(examples, 10)

    settings = MiningSettings(min_urls=10, fp_tree_depth=fp_tree_depth)
    rules_df = mine_token_rules(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA), settings
    )
    assert collect_sorted_rules(rules_df) == expected
    assert {("path:a", "path:b"), ("path:x", "path:y", "path:z")} <= {
        tokens for tokens, _, _ in expected
    }


@pytest.mark.parametrize("shared_tokens", [0, 40], ids=["short urls", "long urls"])
def test_mining_finds_five_token_rule(spark, shared_tokens):
    query = "&".join("q" * length for length in range(1, shared_tokens + 1))
    paths = ["abcde", *combinations("abcde", 4)]
    rows = [
        (f"http://{i}/{'/'.join(path)}?{query}", len(path) == 5)
        for path in paths
        for i in range(4)
    ]
    labelled_df = create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    rules_df = mine_token_rules(labelled_df)
    assert collect_sorted_rules(rules_df) == [
        (tuple(f"path:{word}" for word in "abcde"), 1.0, 4)
    ]
    assert all(
        (row.verdict == BLOCK) == row.blocked
        for row in with_url_verdicts(labelled_df, [], rules_df).collect()
    )


def test_mining_scales_to_many_co_occurring_tokens(spark):
    path = "/".join(
        first + second for first in "ab" for second in string.ascii_lowercase
    )
    rows = [(f"http://site.test/{path * (i % 2)}/{i}", i % 2 == 1) for i in range(40)]
    labelled_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    )
    verdict_rows = with_url_verdicts(
        labelled_df, [], mine_token_rules(labelled_df)
    ).collect()
    assert all((row.verdict == BLOCK) == row.blocked for row in verdict_rows)


@pytest.mark.parametrize(
    "broadcast_bytes",
    [DEFAULT_BROADCAST_THRESHOLD_BYTES, 0],
    ids=["broadcast", "joined"],
)
def test_longest_site_rule_takes_precedence_over_token_rules(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_THRESHOLD_CONF, broadcast_bytes)
    site_rules = [
        SiteRule(ALLOW, "com", "/"),
        SiteRule(BLOCK, "example.com", "/en/"),
        SiteRule(ALLOW, "www.example.com", "/en/"),
        SiteRule(ALLOW, "a.net", "/"),
        SiteRule(BLOCK, "net", "/es"),
    ]
    token_rules = [
        (["query:a"], 0.9, 5),
        (["host:bets"], 0.9, 20),
        (["host:bets", "query:ref"], 1.0, 9),
    ]
    expected = [
        (
            "HTTP://M.Example.COM/en/X?q#f",
            "m.example.com",
            "/en/X",
            "example.com/en/",
            None,
            BLOCK,
        ),
        (
            "https://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            None,
            ALLOW,
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", None, ALLOW),
        ("https://bets.com/", "bets.com", "/", "com/", None, ALLOW),
        ("https://bets.com?a=/", "bets.com", "", None, "host:bets", BLOCK),
        (
            f"x://BETS.org/?{'a&' * 50_000}ref",
            "bets.org",
            "/",
            None,
            "host:bets query:ref",
            BLOCK,
        ),
        ("http://a.net/es", "a.net", "/es", "net/es", None, BLOCK),
        ("http://a.net/es", "a.net", "/es", "net/es", None, BLOCK),
        ("a#b://Ü.com:80/x\ny://z", "Ü.com:80", "/x\ny://z", None, None, ALLOW),
        *((url, "", "", None, None, ALLOW) for url in (None, "", "bets.org/x")),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(
            spark, enumerate(row[0] for row in expected), "page_id int, url string"
        )
    )
    verdicts_df = with_url_verdicts(
        pages_df,
        site_rules,
        create_small_dataframe(spark, token_rules, TOKEN_RULES_SCHEMA),
    )
    assert ("Join" in get_physical_plan(verdicts_df)) == (broadcast_bytes == 0)
    assert (
        verdicts_df.sort("page_id")
        .select("url", "host", "path", "rule", "token_rule", "verdict")
        .collect()
        == expected
    )


def test_empty_input_returns_no_rules_or_verdicts(spark):
    empty_df = create_small_dataframe(spark, [], LABELLED_SCHEMA)
    rules_df = mine_token_rules(empty_df)
    assert collect_sorted_rules(rules_df) == []
    assert with_url_verdicts(empty_df, [], rules_df).collect() == []
