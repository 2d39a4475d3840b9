import random
import re
from itertools import accumulate, combinations, pairwise

import pytest

from marketbars.llm.license_templates import TEMPLATES, Template
from marketbars.llm.licenses import with_licenses
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.plans import get_physical_plan


def tokenize_license_text(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def match_licenses_brute_force(text, min_dice):
    """Match every span of lines or sentences and every sliding window against all templates, without pruning."""
    words = tokenize_license_text(text)
    template_tokens = [tokenize_license_text(template.text) for template in TEMPLATES]
    bigram_sets = [set(pairwise(tokens)) for tokens in template_tokens]

    def find_best_match(start, stop, template_ids):
        bigrams = set(pairwise(words[start:stop]))
        dice = {
            i: 2 * len(bigrams & bigram_sets[i]) / (len(bigrams) + len(bigram_sets[i]))
            for i in template_ids
        }
        return max(
            (dice[n], len(bigram_sets[n]), TEMPLATES[n].license, start, stop, n)
            for n in template_ids
        )

    def is_suppressed_by(match, better_match):
        overlaps = set(range(match[3], match[4] - 1)) & set(
            range(better_match[3], better_match[4] - 1)
        )
        return (
            overlaps
            and 2 * len(bigram_sets[match[5]] & bigram_sets[better_match[5]])
            >= match[1]
        )

    boundaries = accumulate(
        (
            len(tokenize_license_text(segment))
            for segment in re.split(r"\n|[.!?]\s", text)
        ),
        initial=0,
    )
    matches = [
        find_best_match(start, stop, range(len(bigram_sets)))
        for start, stop in combinations(boundaries, 2)
    ]
    for i, tokens in enumerate(template_tokens):
        matches += [
            find_best_match(start, start + len(tokens), [i])
            for start in range(len(words) - len(tokens) + 1)
        ]
    selected = []
    for match in sorted(
        (match for match in matches if match[0] >= min_dice), reverse=True
    ):
        if not any(is_suppressed_by(match, better_match) for better_match in selected):
            selected.append(match)
    return [match[:3] for match in selected]


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng = random.Random(3)

    def corrupt(text):
        # Randomly drop or replace words to create deliberately corrupted license texts for the test.
        rate = rng.choice([0, 0.05, 0.1, 0.2])
        return " ".join(
            rng.choice(["", "odd"]) if rng.random() < rate else word
            for word in text.split(" ")
        )

    templates = [*TEMPLATES[:11] * 4, *rng.sample(TEMPLATES, 50)]
    texts = [
        rng.choice(["\n", "\n\n", ". "]).join(
            [prose(1, 9), corrupt(template.text), "The end"]
        )
        for template in templates
    ]
    rows = with_licenses(
        documents(spark, enumerate(texts)), min_dice=min_dice
    ).collect()
    assert 30 < sum(row.license is not None for row in rows) < len(texts)
    for row in rows:
        matches = match_licenses_brute_force(row.text, min_dice)
        dice, _, name = max(matches, default=(None, None, None))
        assert (row.license, row.dice, row.licenses) == (
            name,
            dice,
            sorted({match[2] for match in matches}),
        )


def test_detects_notices_in_comments_sentences_and_at_end_of_long_text(spark):
    commented = "\n".join(
        f" * {line}" for line in TEMPLATES[0].text.upper().split("\n")
    )
    expected = {
        f"/* Copyright 2001 Nobody\n *\n{commented}\n */\n\n{prose(1, 900)}": ["MIT"],
        f"{prose(2, 9)}. Licenced under CC BY-NC 4.0. {prose(3, 9)}": ["CC-BY-NC-4.0"],
        f"{LONG_TEXT}\nAll rights reserved.\nReleased under the ISC License": [
            "ISC",
            "LicenseRef-All-Rights-Reserved",
        ],
        "A driving license is needed under the law, and all seats are reserved.": [],
    }
    actual = (
        with_licenses(documents(spark, enumerate(expected))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in actual] == list(expected.values())


@pytest.mark.parametrize("gap", ["\n", " "], ids=["single line breaks", "one line"])
def test_detects_embedded_license_without_matching_similar_licenses(spark, gap):
    texts = [
        gap.join([prose(1, 900), re.sub(r"\n+", gap, template.text), prose(2, 900)])
        for template in TEMPLATES[:10]
    ]
    actual = (
        with_licenses(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("license", "dice", "licenses")
    )
    assert actual.collect() == [
        (template.license, 1.0, [template.license]) for template in TEMPLATES[:10]
    ]


def test_detects_truncated_adjacent_nested_and_repeated_notices(spark):
    lines = {
        template.license: re.split(r"\n+", template.text) for template in TEMPLATES[:10]
    }
    cases = [
        (lines["MIT"][:-3], ["MIT"]),
        (lines["GPL-2.0"] + lines["GPL-3.0"], ["GPL-2.0", "GPL-3.0"]),
        (
            lines["BSD-3-Clause"] + lines["BSD-2-Clause"],
            ["BSD-2-Clause", "BSD-3-Clause"],
        ),
        (
            [*lines["MIT"][:4], "All rights reserved.", *lines["MIT"][4:]],
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
        (
            [f"This work is licensed under CC BY-{term} 4.0" for term in ("NC", "SA")],
            ["CC-BY-NC-4.0", "CC-BY-SA-4.0"],
        ),
        (["the same line"] * 5000 + lines["ISC"] * 20, ["ISC"]),
    ]
    texts = ["\n".join([prose(1, 900), *notice, prose(2, 900)]) for notice, _ in cases]
    actual = (
        with_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in actual] == [licenses for _, licenses in cases]


def test_ties_break_by_name_descending_and_threshold_is_inclusive(spark):
    templates = [
        Template("A", "a b c d"),
        Template("B", "b c d e"),
        Template("C", "word"),
        Template("D", ""),
    ]
    [row] = with_licenses(documents(spark, [(1, "b c d")]), templates).collect()
    assert (row.license, row.dice, row.licenses) == ("B", 0.8, ["B"])


def test_edge_case_rows_have_no_license_and_plan_is_projection_only(spark):
    result_df = with_licenses(documents(spark, EDGE_CASE_ROWS, clashing=True))
    actual = [
        (row.license, row.dice, row.licenses, row.score) for row in result_df.collect()
    ]
    assert actual == [(None, None, [], "extra")] * len(EDGE_CASE_ROWS)
    assert not re.search("Exchange|Join|Python", get_physical_plan(result_df))
    assert with_licenses(documents(spark, []), []).collect() == []
