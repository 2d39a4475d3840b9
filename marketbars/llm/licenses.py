"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

A passage with bigram set P matches a template T if ``2 |P & T| / (|P| + |T|)`` is at least the
threshold t. Two filters prune nearly all comparisons without false negatives:

* Size filter: the sizes of P and T differ by a factor of at most ``(2 - t) / t``.
* Overlap filter: P contains at least ``t / (2 - t)`` of T's bigrams. If at most k may be missing, P must
  contain one of T's *anchors*: its k + 1 longest bigrams.

The scan is a single projection of built-in functions: no shuffle, no join and no Python on the executors.
"""

import json
import math
import re
from collections.abc import Sequence
from itertools import groupby, pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.expressions import find_all, let
from marketbars.llm.license_templates import TEMPLATES, Template

MIN_DICE = 0.8

# The templates are embedded as a literal in the query plan, which is sent to every executor.
MAX_TEMPLATE_CHARS = 8 << 20

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"
_SEGMENT_BOUNDARY_PATTERN = r"\n|[.!?]\s"
_CATALOGUE_TYPE = (
    "array<struct<number: int, license: string, length: int, fewest: int, most: int,"
    " bigrams: array<string>, anchors: array<string>>>"
)
# A passage spans the word positions from `start` (inclusive) to `stop` (exclusive).
_PASSAGES_TYPE = "array<struct<start: int, stop: int, bigrams: array<string>>>"
_MATCHES_TYPE = "array<struct<dice: double, size: int, license: string, start: int, stop: int, template: int>>"
_EPSILON = 1e-9


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the best-matching ``license``, its ``dice`` score and all detected ``licenses``, sorted by name.

    Candidate passages are all spans of consecutive lines and sentences, including paragraphs and the
    whole text. Each passage is assigned only its best template. Each template is also compared with every
    sliding window of its own word count, so it is detected regardless of line breaks and punctuation.

    To avoid reporting one notice as several similar licences, a match is suppressed by a better overlapping
    match whose template contains at least half of its template's bigrams. Ties go to the longer template,
    then to the name that sorts last.

    When nothing matches, as with null and empty texts, ``license`` and ``dice`` are null and ``licenses`` is
    empty. Texts of any length are scanned in full, and duplicate rows each get a result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_CHARS} characters; scan for them in several sets"
        )
    tokenized_templates = _tokenize_templates(docs.sparkSession, templates)
    min_overlap = min_dice / (2 - min_dice)
    entries = [
        _build_catalogue_entry(idx, *template, min_overlap)
        for idx, template in enumerate(tokenized_templates)
    ]
    catalogue = _nested_literal(entries, _CATALOGUE_TYPE)
    anchors = sorted({anchor for entry in entries for anchor in entry["anchors"]})
    vocabulary = _nested_literal(
        sorted({bigram for entry in entries for bigram in entry["bigrams"]}),
        "array<string>",
    )

    def search(segments: Column, bigrams: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            window_matches = F.flatten(
                F.transform(
                    candidates,
                    lambda template: _match_sliding_windows(
                        bigrams, template, min_dice
                    ),
                )
            )
            return F.when(
                F.size(candidates) > 0,
                F.concat(
                    _match_segment_spans(segments, bigrams, candidates, min_dice),
                    window_matches,
                ),
            )

        known_bigrams = F.array_intersect(bigrams, vocabulary)
        return let(
            let(
                known_bigrams,
                lambda doc_bigrams: _filter_candidate_templates(doc_bigrams, catalogue),
            ),
            match_candidates,
        )

    def find_matches(text: Column) -> Column:
        raw_matches = let(
            _split_segments(text),
            lambda segments: let(
                _extract_bigrams(segments), lambda bigrams: search(segments, bigrams)
            ),
        )
        filtered_matches = let(
            raw_matches,
            lambda matches: _suppress_overlapping_matches(matches, catalogue),
        )
        return F.coalesce(
            F.when(_may_contain_bigram(text, anchors), filtered_matches),
            F.array().cast(_MATCHES_TYPE),
        )

    matches = F.col("licenses")
    return docs.withColumn(
        "licenses", let(_normalise_text(F.col("text")), find_matches)
    ).withColumns(
        {
            "license": F.array_max(matches)["license"],
            "dice": F.array_max(matches)["dice"],
            "licenses": F.sort_array(F.array_distinct(matches["license"])),
        }
    )


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimiser parses only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[tuple[str, list[str]]]:
    """Tokenize the templates, dropping those with no bigrams. Runs in Spark to match document tokenization."""
    texts = _nested_literal([template.text for template in templates], "array<string>")
    word_lists = (
        spark.sql("SELECT 1")
        .select(
            F.transform(
                texts, lambda text: find_all(_normalise_text(text), _WORD_PATTERN)
            )
        )
        .first()[0]
    )
    return [
        (template.license, words)
        for template, words in zip(templates, word_lists, strict=True)
        if len(words) > 1
    ]


def _build_catalogue_entry(
    template_idx: int, license_id: str, words: list[str], min_overlap: float
) -> dict:
    """Build an entry with a template's word count, bigrams, anchors and the size bounds for matching passages."""
    bigrams = sorted(
        {" ".join(pair) for pair in pairwise(words)},
        key=lambda bigram: (len(bigram), bigram),
    )
    min_bigrams = math.ceil(len(bigrams) * min_overlap - _EPSILON)
    return {
        "number": template_idx,
        "license": license_id,
        "length": len(words),
        "fewest": min_bigrams,
        "most": math.floor(len(bigrams) / min_overlap + _EPSILON),
        "bigrams": bigrams,
        "anchors": bigrams[min_bigrams - 1 :],
    }


def _may_contain_bigram(text: Column, bigrams: list[str]) -> Column:
    """Check for any of the sorted bigrams without tokenizing. May give false positives, but no false negatives."""
    return text.rlike(f"(?<![a-z]){_build_trie_pattern(bigrams)}(?![a-z])")


def _build_trie_pattern(strings: list[str]) -> str:
    """Build a trie regex from sorted strings, matching each common prefix once. A space matches any word separator."""
    branches = []
    for _, group in groupby(strings, key=lambda string: string[:1]):
        prefix = commonprefix(members := list(group))
        suffix_pattern = (
            _build_trie_pattern([string.removeprefix(prefix) for string in members])
            if len(members) > 1
            else ""
        )
        branches.append(
            _SEPARATOR_PATTERN.join(map(re.escape, prefix.split(" "))) + suffix_pattern
        )
    return f"(?:{'|'.join(branches)})"


def _split_segments(text: Column) -> Column:
    """Split the text at line and sentence boundaries into non-empty arrays of words."""
    segments = F.transform(
        F.split(text, _SEGMENT_BOUNDARY_PATTERN),
        lambda segment: find_all(segment, _WORD_PATTERN),
    )
    return F.filter(segments, lambda words: F.size(words) > 0)


def _extract_bigrams(segments: Column) -> Column:
    """Return all bigrams in the text, indexed by the position of their first word."""

    def to_bigrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, idx: F.concat_ws(" ", words[idx], word),
        )

    return let(F.flatten(segments), to_bigrams)


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(F.array_intersect(template["bigrams"], bigrams))


def _filter_candidate_templates(doc_bigrams: Column, catalogue: Column) -> Column:
    """Keep the templates that share enough bigrams with the whole text, an upper bound for any passage."""
    return F.filter(
        catalogue,
        lambda template: _count_shared_bigrams(doc_bigrams, template)
        >= template["fewest"],
    )


def _passage_struct(start: Column, stop: Column, bigrams: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"), bigrams.alias("bigrams"))


def _match_segment_spans(
    segments: Column, bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Match all spans of consecutive segments, extending each span until it is too large for any template.

    Among spans with identical bigram sets only the shortest is kept, so repeated lines do not inflate the state.
    """

    def extend_span(span: Column, words: Column) -> Column:
        boundary = F.greatest(span["start"], span["stop"] - 1)
        stop = span["stop"] + F.size(words)
        new_bigrams = F.slice(bigrams, boundary + 1, stop - boundary - 1)
        return _passage_struct(
            span["start"], stop, F.array_union(span["bigrams"], new_bigrams)
        )

    def prune_spans(spans: Column) -> Column:
        def should_keep(span: Column, idx: Column) -> Column:
            size = F.size(span["bigrams"])
            next_size = F.array_size(F.get(spans, idx + 1)["bigrams"])
            return (size <= F.array_max(templates["most"])) & ~size.eqNullSafe(
                next_size
            )

        return F.filter(spans, should_keep)

    def accumulate_matches(state: Column) -> Column:
        matches = F.transform(
            state["runs"], lambda span: _find_best_match(span, templates, min_dice)
        )
        return F.concat(state["found"], F.array_compact(matches))

    def build_state(pos: Column, spans: Column, matches: Column) -> Column:
        return F.struct(pos.alias("place"), spans.alias("runs"), matches.alias("found"))

    def update_state(state: Column, words: Column) -> Column:
        empty_span = _passage_struct(
            state["place"], state["place"], F.array().cast("array<string>")
        )
        spans = F.transform(
            F.concat(state["runs"], F.array(empty_span)),
            lambda span: extend_span(span, words),
        )
        return build_state(
            state["place"] + F.size(words),
            let(spans, prune_spans),
            accumulate_matches(state),
        )

    initial_state = build_state(
        F.lit(0), F.array().cast(_PASSAGES_TYPE), F.array().cast(_MATCHES_TYPE)
    )
    return F.aggregate(segments, initial_state, update_state, accumulate_matches)


def _match_sliding_windows(
    bigrams: Column, template: Column, min_dice: float
) -> Column:
    """Match a template against sliding windows of its own length. Only windows containing an anchor can match."""
    width = template["length"] - 1

    def get_window_starts(pos: Column) -> Column:
        return F.sequence(
            F.greatest(pos - width + 1, F.lit(0)), F.least(pos, F.size(bigrams) - width)
        )

    def match_window(start: Column) -> Column:
        window = _passage_struct(
            start,
            start + template["length"],
            F.array_distinct(F.slice(bigrams, start + 1, width)),
        )
        return let(
            window,
            lambda passage: _find_best_match(passage, F.array(template), min_dice),
        )

    anchor_positions = F.transform(
        bigrams,
        lambda bigram, pos: F.when(F.array_contains(template["anchors"], bigram), pos),
    )
    starts = F.array_distinct(
        F.flatten(F.transform(F.array_compact(anchor_positions), get_window_starts))
    )
    matches = F.array_compact(F.transform(starts, match_window))
    return F.when(F.size(bigrams) >= width, matches).otherwise(
        F.array().cast(_MATCHES_TYPE)
    )


def _find_best_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return the best match among templates within the size bounds, or null if none reaches ``min_dice``."""
    bigrams = passage["bigrams"]

    def score_template(template: Column) -> Column:
        size = F.size(template["bigrams"])
        return F.struct(
            (
                2 * _count_shared_bigrams(bigrams, template) / (F.size(bigrams) + size)
            ).alias("dice"),
            size.alias("size"),
            template["license"].alias("license"),
            passage["start"].alias("start"),
            passage["stop"].alias("stop"),
            template["number"].alias("template"),
        )

    candidates = F.filter(
        templates,
        lambda template: F.size(bigrams).between(template["fewest"], template["most"]),
    )
    return F.array_max(
        F.filter(
            F.transform(candidates, score_template),
            lambda match: match["dice"] >= min_dice,
        )
    )


def _suppress_overlapping_matches(matches: Column, catalogue: Column) -> Column:
    """Apply non-maximum suppression: drop matches that overlap a better, retained match of a similar template."""

    def is_suppressed_by(match: Column, better_match: Column) -> Column:
        overlaps = (match["start"] < better_match["stop"] - 1) & (
            better_match["start"] < match["stop"] - 1
        )
        shared_count = _count_shared_bigrams(
            catalogue[match["template"]]["bigrams"], catalogue[better_match["template"]]
        )
        return overlaps & (2 * shared_count >= match["size"])

    def add_unless_suppressed(acc: Column, match: Column) -> Column:
        is_suppressed = F.exists(
            acc, lambda better_match: is_suppressed_by(match, better_match)
        )
        return F.when(is_suppressed, acc).otherwise(F.concat(F.array(match), acc))

    filtered_matches = F.aggregate(
        F.sort_array(matches, asc=False),
        F.array().cast(_MATCHES_TYPE),
        add_unless_suppressed,
    )
    return F.when(
        F.size(F.array_distinct(matches["license"])) > 1, filtered_matches
    ).otherwise(matches)
