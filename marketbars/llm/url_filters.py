"""URL filtering with hand-written site rules, falling back to association rules mined from labelled URLs."""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.expressions import find_all
from marketbars.operators.joins import (
    fits_broadcast,
    lookup_join,
    make_unique_column_name,
)
from marketbars.session import create_small_dataframe, get_partition_count
from marketbars.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Among labelled URLs containing all of a rule's tokens, `support` is the number blocked and `confidence` the fraction.
TOKEN_RULES_SCHEMA = "tokens array<string>, confidence double, support bigint"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST, _PATH, _QUERY = 1, 2, 3


class SiteRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule's support must reach both ``min_support`` (a fraction of the distinct labelled URLs) and ``min_urls``.

    FP-growth enumerates every subset of a frequent itemset, so URLs with more than ``fp_tree_depth`` frequent
    tokens have their itemsets extended one token at a time instead. This affects performance, not the mined rules.
    """

    min_support: float = 0.001
    min_urls: int = 2
    min_confidence: float = 0.9
    fp_tree_depth: int = 12


def url_tokens(url: Column) -> Column:
    """Extract distinct lowercase alphabetic tokens, prefixed by URL component, e.g. ``host:shop`` or ``path:cart``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = find_all(F.lower(_url_part(url, group_index)), r"\p{L}+")
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", _HOST),
            tokenize_part("path", _PATH),
            tokenize_part("query", _QUERY),
        )
    )


def mine_token_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine ``url`` token itemsets that predict ``blocked``, as a materialized table with ``TOKEN_RULES_SCHEMA``.

    FP-growth finds itemsets that are frequent among the blocked URLs. Their support and confidence are then
    computed over all tokens of all labelled URLs, and those that meet the thresholds become rules. Mining
    proceeds level-wise while any itemset is *open*: frequent, but below ``min_confidence``. Rule size is unbounded.

    Duplicate rows count once, and rows with nulls are dropped. A rule is omitted if one of its proper subsets
    is also a rule. The result is empty if there are no blocked URLs.
    """
    urls = labelled.select("url", "blocked").dropna().distinct()
    examples = materialize(
        urls.withColumn("tokens", url_tokens(F.col("url"))), "labelled-urls"
    )
    min_urls = max(
        math.ceil(settings.min_support * examples.count()), settings.min_urls, 1
    )
    occurrences = examples.select(
        F.unhex(F.md5("url")).alias("url"),
        "blocked",
        F.explode("tokens").alias("token"),
    )
    frequent = materialize(
        _count_urls_and_hits(occurrences, "token").where(F.col("hits") >= min_urls),
        "frequent-tokens",
    )
    if frequent.isEmpty():
        return create_small_dataframe(labelled.sparkSession, [], TOKEN_RULES_SCHEMA)
    confidence = F.col("hits") / F.col("urls")
    is_rule = confidence >= settings.min_confidence
    low_confidence_tokens = frequent.where(~is_rule)
    baskets = materialize(
        _build_baskets(occurrences, low_confidence_tokens), "url-baskets"
    )
    generate_candidates = _make_candidate_generator(
        baskets.where("blocked"), min_urls, settings.fp_tree_depth
    )
    basket_counts = materialize(
        _count_urls_and_hits(baskets, "tokens"), "distinct-baskets"
    )
    levels = [
        frequent.withColumns(
            {"combination": F.array("token"), "token_urls": F.col("urls")}
        )
    ]
    while not (open_itemsets := levels[-1].where(~is_rule)).isEmpty():
        candidates = materialize(
            _prune_candidates(
                generate_candidates(open_itemsets, len(levels) + 1), open_itemsets
            ),
            "combinations",
        )
        if candidates.isEmpty():
            break
        levels.append(
            materialize(
                _count_candidate_support(candidates, basket_counts, min_urls),
                "measured-combinations",
            )
        )
    rules = (
        reduce(DataFrame.unionByName, levels)
        .where(is_rule)
        .select("combination", confidence, "hits")
    )
    return materialize(rules.toDF("tokens", "confidence", "support"), "token-rules")


def with_url_verdicts(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: DataFrame
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the matching ``rule`` or ``token_rule``, and the ``verdict``.

    The longest matching site rule takes precedence, with block rules winning ties. If none matches, the URL is
    blocked by the highest-confidence token rule whose tokens it contains, or allowed if there is none. Token rule
    ties are broken by higher support, then by token sort order. A URL that is null or lacks ``://`` has an empty
    host and path and no tokens. URLs are never truncated, and duplicate rows get the same verdict.

    Token rules are looked up in an inverted index keyed by each rule's least frequent token, which keeps posting
    lists short. If the rules' measured size allows, the index is broadcast to avoid a shuffle. Otherwise it is joined.
    """
    url, site_rule = F.col("url"), F.col("rule")
    host = F.translate(
        _url_part(url, _HOST), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed = pages.withColumns({"host": host, "path": _url_part(url, _PATH)})
    with_site_rule = parsed.withColumn("rule", _match_longest_site_rule(site_rules))
    match_tokens = _match_by_udf if fits_broadcast(token_rules) else _match_by_join
    matched = match_tokens(with_site_rule, F.when(site_rule.isNull(), url), token_rules)
    token_verdict = F.when(F.col("token_rule").isNull(), ALLOW).otherwise(BLOCK)
    return matched.withColumns(
        {
            "rule": site_rule["name"],
            "verdict": F.coalesce(site_rule["verdict"], token_verdict),
        }
    )


def _rule_precedence() -> Column:
    """Return the sort key for token rules. The matching rule with the smallest key takes precedence."""
    return F.struct(-F.col("confidence"), -F.col("support"), "tokens")


def _match_by_udf(pages: DataFrame, url: Column, rules: DataFrame) -> DataFrame:
    sorted_rules = [
        tuple(rule.tokens)
        for (rule,) in sorted(rules.select(_rule_precedence()).collect())
    ]
    index = pages.sparkSession.sparkContext.broadcast(_index_by_token(sorted_rules))

    def match_batch(token_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_first_match(index.value, tokens) for tokens in token_lists.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "token_rule", F.arrow_udf(match_batch, "string")(url_tokens(url))
    )


def _match_by_join(pages: DataFrame, url: Column, rules: DataFrame) -> DataFrame:
    """Match each distinct URL once and join the result back, salting skewed URLs by source partition id."""
    join_key = make_unique_column_name("url", pages)
    salt_col = make_unique_column_name("partition", pages)
    rule_tokens = rules.select(
        _rule_precedence().alias("rule"), F.explode("tokens").alias("token")
    )
    token_counts = materialize(rule_tokens.groupBy("token").count(), "rule-tokens")
    rarest_token = F.min_by("token", F.struct("count", "token")).alias("token")
    index = (
        lookup_join(rule_tokens, token_counts, ["token"], "inner", ["rule"])
        .groupBy("rule")
        .agg(rarest_token)
    )
    urls = materialize(pages.select(url.alias(join_key)).distinct(), "undecided-urls")
    probes = urls.withColumn("tokens", url_tokens(F.col(join_key))).withColumn(
        "token", F.explode("tokens")
    )
    blocked = (
        lookup_join(
            probes, materialize(index, "rule-index"), ["token"], "inner", [join_key]
        )
        .where(F.size(F.array_except("rule.tokens", "tokens")) == 0)
        .groupBy(join_key)
        .agg(F.array_join(F.min("rule")["tokens"], " ").alias("token_rule"))
    )
    keyed = pages.drop("token_rule").withColumns(
        {join_key: url, salt_col: F.spark_partition_id()}
    )
    return lookup_join(
        keyed, materialize(blocked, "blocked-urls"), [join_key], "left", [salt_col]
    ).drop(join_key, salt_col)


_RuleIndex = dict[str, list[tuple[int, tuple[str, ...]]]]


def _index_by_token(rules: Sequence[tuple[str, ...]]) -> _RuleIndex:
    token_counts = Counter(token for tokens in rules for token in tokens)
    index = defaultdict(list)
    for rank, tokens in enumerate(rules):
        index[min(tokens, key=token_counts.get)].append((rank, tokens))
    return dict(index)


def _first_match(index: _RuleIndex, tokens: Iterable[str]) -> str | None:
    token_set = set(tokens)
    matches = [
        entry
        for token in token_set
        for entry in index.get(token, ())
        if token_set.issuperset(entry[1])
    ]
    return " ".join(min(matches)[1]) if matches else None


def _url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _match_longest_site_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _count_urls_and_hits(df: DataFrame, key: str) -> DataFrame:
    """Count total URLs (``urls``) and blocked URLs (``hits``) per key."""
    return df.groupBy(key).agg(
        F.count_if("blocked").alias("hits"), F.count("*").alias("urls")
    )


def _build_baskets(
    occurrences: DataFrame, low_confidence_tokens: DataFrame
) -> DataFrame:
    """Return each URL's label and sorted frequent, low-confidence ``tokens``, for URLs with at least two of them."""
    return (
        lookup_join(occurrences, low_confidence_tokens, ["token"], "inner", ["url"])
        .groupBy("url", "blocked")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .where(F.size("tokens") > 1)
        .drop("url")
    )


def _make_candidate_generator(
    blocked: DataFrame, min_urls: int, fp_tree_depth: int
) -> Callable[[DataFrame, int], DataFrame]:
    """Return a function that generates size-k candidates (``combination``) from the open itemsets of size k - 1.

    A frequent itemset either occurs in more than ``slack`` long baskets, or in enough short ones for FP-growth
    to find it with the support threshold lowered by ``slack``. Long baskets are therefore expanded only if
    there are more than ``slack`` of them.
    """
    is_long = F.size("tokens") > fp_tree_depth
    long_count, short_count = blocked.agg(
        F.count_if(is_long), F.count_if(~is_long)
    ).first()
    slack = min(long_count, min_urls // 2)
    num_partitions = get_partition_count(blocked.sparkSession)
    mined = blocked.select(F.col("tokens").alias("combination")).limit(0)
    if short_count >= min_urls - slack:
        fp_growth = FPGrowth(
            itemsCol="tokens",
            minSupport=(min_urls - slack - 0.5) / short_count,
            numPartitions=num_partitions,
        )
        itemsets = fp_growth.fit(blocked.where(~is_long)).freqItemsets
        mined = materialize(
            itemsets.select(F.sort_array("items").alias("combination")),
            "frequent-combinations",
        )

    def generate_candidates(open_itemsets: DataFrame, size: int) -> DataFrame:
        fp_candidates = mined.where(F.size("combination") == size)
        if long_count <= slack:
            return fp_candidates
        extension_tokens = F.filter(
            "tokens", lambda token: token > F.element_at("combination", -1)
        )
        extended = (
            _join_contained_itemsets(
                open_itemsets.select("combination", "token"),
                blocked.where(is_long).repartition(num_partitions),
            )
            .select("combination", F.explode(extension_tokens).alias("later"))
            .groupBy(F.array_append("combination", F.col("later")).alias("combination"))
            .count()
        )
        return fp_candidates.union(
            extended.where(F.col("count") > slack).select("combination")
        ).distinct()

    return generate_candidates


def _join_contained_itemsets(index: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join each basket to the itemsets it contains. ``index`` keys each itemset by one member ``token``."""
    probes = baskets.withColumn("token", F.explode("tokens"))
    pairs = lookup_join(probes, index, ["token"], "inner", ["tokens"])
    return pairs.where(F.size(F.array_except("combination", "tokens")) == 0)


def _prune_candidates(candidates: DataFrame, open_itemsets: DataFrame) -> DataFrame:
    """Keep candidates whose immediate subsets are all open, so no subset is already a rule (Apriori pruning).

    Adds each candidate's rarest ``token``, that token's URL count (``token_urls``), and the minimum
    false positive count among those subsets (``fewest_misses``).
    """
    subsets = F.transform(
        "combination", lambda token: F.array_remove("combination", token)
    )
    exploded = candidates.withColumn("part", F.explode(subsets))
    return (
        lookup_join(
            exploded,
            open_itemsets.withColumnRenamed("combination", "part"),
            ["part"],
            "inner",
            ["combination"],
        )
        .groupBy("combination")
        .agg(
            F.count("*").alias("open_parts"),
            F.min_by("token", F.struct("token_urls", "token")).alias("token"),
            F.min("token_urls").alias("token_urls"),
            F.min(F.col("urls") - F.col("hits")).alias("fewest_misses"),
        )
        .where(F.col("open_parts") == F.size("combination"))
        .drop("open_parts")
    )


def _count_candidate_support(
    candidates: DataFrame, baskets: DataFrame, min_urls: int
) -> DataFrame:
    """Count exact ``hits`` and ``urls``, keeping frequent candidates in which every token excludes an allowed URL.

    A token that excludes none cannot raise the confidence of this itemset or any superset, so no rule is lost.
    """
    return (
        _join_contained_itemsets(candidates, baskets)
        .groupBy("combination", "token", "token_urls", "fewest_misses")
        .agg(F.sum("hits").alias("hits"), F.sum("urls").alias("urls"))
        .where(
            (F.col("hits") >= min_urls)
            & (F.col("urls") - F.col("hits") < F.col("fewest_misses"))
        )
        .drop("fewest_misses")
    )
