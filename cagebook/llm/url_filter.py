"""Allow or block URLs using site rules and mined association rules, with DataFrames only.

FP-growth finds the sets of URL tokens that frequently occur with one verdict in labelled URLs.
Itemsets with enough support and confidence become rules. Each rule is indexed by its rarest token,
so a URL is compared only with the rules indexed by one of its own tokens.

Tokens that occur in exactly the same labelled URLs are equivalent. Mining uses one representative
per group, so a long URL costs no more than a short one however often it is repeated.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    forall,
    get,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from cagebook.functions.text import ColumnOrName
from cagebook.operators.joins import semi_join, skew_join, union_by_name
from cagebook.sinks.scratch import materialize, temporary_tables

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_LETTERS_PATTERN = r"\p{L}+"
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"
_IP_ADDRESS_PATTERN = r"\[[0-9a-f:.]+\]|[0-9]+(?:\.[0-9]+){3}"


class SiteRule(NamedTuple):
    """A verdict for the paths that start with ``path``, on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PruningConfig:
    """Support and confidence thresholds for mined rules. Rule length is not limited.

    A rule must be correct for at least ``min_confidence`` of the labelled URLs it matches. Its
    support must be at least ``min_support`` of all labelled URLs and at least ``min_urls``.

    ``basket_tokens`` only affects performance. FP-growth enumerates every subset of a frequent
    itemset, so URLs with more frequent tokens than this are mined level-wise (Apriori) instead.
    """

    min_support: float = 0.001
    min_urls: int = 20
    min_confidence: float = 0.8
    basket_tokens: int = 12


def extract_host(url: ColumnOrName) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: ColumnOrName) -> Column:
    """Return the sorted, distinct tokens of the host, path and query, such as ``host:shop``.

    Both alphanumeric runs and letter-only runs are tokens, so ``site12`` differs from ``site13``
    but shares ``site`` with it. An IP address in the host is a single token.
    """

    def tokenize_part(
        prefix: str, group_index: int, token_pattern: str = _ALPHANUMERIC_PATTERN
    ) -> Column:
        text = lower(_extract_url_part(url, group_index))
        matches = concat(
            *(
                regexp_extract_all(text, lit(pattern), 0)
                for pattern in (_LETTERS_PATTERN, token_pattern)
            )
        )
        return transform(matches, lambda token: concat(lit(f"{prefix}:"), token))

    host_tokens = tokenize_part(
        "host", 1, f"{_IP_ADDRESS_PATTERN}|{_ALPHANUMERIC_PATTERN}"
    )
    tokens = concat(host_tokens, tokenize_part("path", 2), tokenize_part("query", 3))
    return sort_array(array_distinct(tokens))


def mine_rules(
    labelled: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Mine association rules from rows of ``url`` and ``is_bad``.

    Returns ``rule_tokens``, ``verdict``, ``support`` (a row count), ``confidence`` and ``anchor``,
    the token by which the rule is indexed.

    A rule is dropped if a subset of its tokens gives the same verdict with at least the same
    confidence. Rows with a null label are ignored, duplicate rows are all counted, and too few
    rows yield no rules.
    """
    with temporary_tables() as materialize_temp:
        examples = materialize_temp(
            labelled.dropna(subset="is_bad").select(
                monotonically_increasing_id().alias("row_no"),
                tokenize_url("url").alias("tokens"),
                when(col("is_bad"), BLOCK).otherwise(ALLOW).alias("label"),
            )
        )
        num_examples = max(1, examples.count())
        min_rows = max(1, pruning.min_urls, ceil(pruning.min_support * num_examples))
        token_groups = materialize_temp(_group_equivalent_tokens(examples, min_rows))
        frequent_tokens = token_groups.filter("token = twin").drop("twin")
        baskets = materialize_temp(_build_baskets(examples, frequent_tokens))

        singletons = frequent_tokens.select(array("token").alias("rule_tokens"))
        short_basket_itemsets = _mine_frequent_itemsets(
            baskets, min_rows / num_examples, pruning
        )
        long_basket_itemsets = _generate_candidate_itemsets(
            baskets, frequent_tokens, min_rows, pruning, materialize_temp
        )
        candidates = materialize_temp(
            _with_anchor_token(
                union_by_name(singletons, short_basket_itemsets, *long_basket_itemsets),
                frequent_tokens,
            )
        )
        meets_thresholds = (col("support") >= min_rows) & (
            col("confidence") >= pruning.min_confidence
        )
        strong_rules = materialize_temp(
            _compute_rule_metrics(candidates, baskets).filter(meets_thresholds)
        )
        return materialize(
            _expand_equivalent_tokens(
                materialize_temp(_drop_redundant_rules(strong_rules)), token_groups
            )
        )


def classify_urls(
    pages: DataFrame, rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching site ``rule`` and ``verdict`` per row.

    The longest matching site rule takes precedence, with ties broken by list order. If none
    matches, the best of the mined ``rules`` applies; it is reported as ``mined_rule`` with its
    ``confidence``. Mined rules are ranked by confidence, then support, then block over allow.
    Unmatched URLs are allowed.

    A null URL, or one without ``://``, has an empty host and path and no tokens. Long URLs are not
    truncated. Duplicate rows are preserved. Other columns are ignored, and empty input gives an
    empty result.
    """
    urls = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        _set_key(tokenize_url("url")),
    )
    best_rule = F.max(struct("confidence", "support", "verdict", "rule_tokens"))
    mined_matches = _match_rules(
        pages.select(tokenize_url("url").alias("tokens")), rules
    ).groupBy("set_key")

    def match_site_rule(rule: SiteRule) -> Column:
        matches_host = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        name_and_verdict = array(lit(rule.host + rule.path), lit(rule.verdict))
        return when(matches_host & col("path").startswith(rule.path), name_and_verdict)

    longest_first = sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    site_match = coalesce(
        *map(match_site_rule, longest_first), lit(None).cast("array<string>")
    )
    return skew_join(
        urls, mined_matches.agg(best_rule.alias("mined")), ["set_key"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        site_match[0].alias("rule"),
        coalesce(site_match[1], "mined.verdict", lit(ALLOW)).alias("verdict"),
        array_join("mined.rule_tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(url: ColumnOrName, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _set_key(tokens: ColumnOrName) -> Column:
    return unhex(md5(array_join(tokens, " "))).alias("set_key")


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair the ``set_key`` of each distinct ``tokens`` array with every rule that it matches."""
    # The array is replicated for each token that probes the index, so first drop the tokens that
    # appear in no rule.
    keyed = token_sets.select("tokens").distinct().select(_set_key("tokens"), "tokens")
    rule_vocabulary = rules.select(explode("rule_tokens").alias("token"))
    probes = (
        semi_join(
            keyed.select("set_key", explode("tokens").alias("token")), rule_vocabulary
        )
        .groupBy("set_key")
        .agg(collect_list("token").alias("tokens"))
        .withColumn("anchor", explode("tokens"))
    )
    is_match = forall("rule_tokens", lambda token: array_contains("tokens", token))
    return skew_join(probes, rules, ["anchor"]).filter(is_match).drop("tokens")


def _group_equivalent_tokens(examples: DataFrame, min_rows: int) -> DataFrame:
    """Return each frequent token as ``twin``, with its ``count`` and representative ``token``."""
    token_stats = (
        examples.select("row_no", explode("tokens").alias("twin"))
        .groupBy("twin")
        .agg(count("*").alias("count"), bit_xor(xxhash64("row_no")).alias("urls"))
        .filter(col("count") >= min_rows)
    )
    representatives = token_stats.groupBy("count", "urls").agg(
        F.min("twin").alias("token")
    )
    return skew_join(token_stats, representatives, ["count", "urls"]).drop("urls")


def _build_baskets(examples: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each example's ``label`` and its frequent ``tokens``, sorted."""
    occurrences = examples.select(
        "row_no", "label", explode_outer("tokens").alias("token")
    )
    token_if_frequent = when(col("count").isNotNull(), col("token"))
    return (
        skew_join(occurrences, frequent_tokens, ["token"], "left")
        .groupBy("row_no", "label")
        .agg(sort_array(collect_list(token_if_frequent)).alias("tokens"))
        .drop("row_no")
    )


def _with_anchor_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each distinct ``rule_tokens`` array with its rarest token as ``anchor``."""
    exploded = itemsets.select("rule_tokens", explode("rule_tokens").alias("token"))
    rarest_token = F.min(struct("count", "token"))["token"]
    with_counts = skew_join(exploded, frequent_tokens, ["token"])
    return with_counts.groupBy("rule_tokens").agg(rarest_token.alias("anchor"))


def _generate_candidate_itemsets(
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    min_rows: int,
    pruning: PruningConfig,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield candidate ``rule_tokens`` from the long baskets, level by level starting at size two.

    Every subset of a rule is frequent with its verdict. Each token in the subset must also reduce
    ``misses``, or the rule would be as confident without it. Only such subsets are extended.
    """
    long_baskets = baskets.filter(size("tokens") > pruning.basket_tokens)
    if long_baskets.isEmpty():
        return
    long_baskets = materialize_temp(long_baskets.select("tokens").distinct())
    basket_items = long_baskets.select(
        _set_key("tokens"), explode("tokens").alias("next")
    )
    singletons = frequent_tokens.select(
        array("token").alias("rule_tokens"), col("token").alias("anchor")
    )
    is_frequent = col("support") >= min_rows
    level = materialize_temp(
        _compute_rule_metrics(singletons, baskets).filter(is_frequent)
    )
    while not (extendable := level.filter(col("misses") > 0)).isEmpty():
        prefixes = extendable.select(singletons.columns).distinct()
        extended = (
            skew_join(_match_rules(long_baskets, prefixes), basket_items, ["set_key"])
            .filter(col("next") > array_max("rule_tokens"))
            .select(array_append("rule_tokens", col("next")).alias("rule_tokens"))
        )
        candidates = materialize_temp(
            _prune_by_subsets(extended.distinct(), extendable)
        )
        level = materialize_temp(
            _compute_rule_metrics(
                materialize_temp(_with_anchor_token(candidates, frequent_tokens)),
                baskets,
            )
            .join(candidates, ["rule_tokens", "verdict"])
            .filter(is_frequent & (col("misses") < col("fewest_misses")))
            .select(level.columns)
        )
        yield level.select("rule_tokens")


def _prune_by_subsets(itemsets: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep each k-itemset and verdict whose (k-1)-subsets are all in ``previous_level``."""
    subsets = transform("rule_tokens", lambda token: array_remove("rule_tokens", token))
    required_subsets = itemsets.withColumn("part", explode(subsets))
    known_subsets = previous_level.select(_set_key("rule_tokens"), "verdict", "misses")
    return (
        skew_join(
            required_subsets.select("rule_tokens", _set_key("part")),
            known_subsets,
            ["set_key"],
        )
        .groupBy("rule_tokens", "verdict")
        .agg(count("*").alias("n_parts"), F.min("misses").alias("fewest_misses"))
        .filter(col("n_parts") == size("rule_tokens"))
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support: float, pruning: PruningConfig
) -> DataFrame:
    """Return ``rule_tokens`` of size two or more that are frequent with a label in short baskets."""
    tokens_if_short = when(size("tokens") <= pruning.basket_tokens, col("tokens"))
    items = array_append(coalesce(tokens_if_short, array()), col("label"))
    # Lower the threshold slightly so that rounding cannot push it above the intended row count.
    fp_growth = FPGrowth(minSupport=min(1.0, min_support * (1 - 1e-12)))
    itemsets = fp_growth.fit(baskets.select(items.alias("items"))).freqItemsets
    labels = lit([ALLOW, BLOCK])
    return itemsets.filter(
        (size("items") > 2) & arrays_overlap("items", labels)
    ).select(sort_array(array_except("items", labels)).alias("rule_tokens"))


def _compute_rule_metrics(candidates: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute support, confidence and ``misses`` for each candidate under both verdicts."""
    label_counts = examples.groupBy(_set_key("tokens")).agg(
        *(
            count_if(col("label") == verdict).alias(verdict)
            for verdict in (ALLOW, BLOCK)
        )
    )
    support_by_verdict = create_map(lit(ALLOW), col(ALLOW), lit(BLOCK), col(BLOCK))
    return (
        _match_rules(examples, candidates)
        .join(label_counts, "set_key")
        .groupBy("rule_tokens", "anchor")
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
        .select("*", explode(support_by_verdict).alias("verdict", "support"))
        .withColumn("confidence", col("support") / (col(ALLOW) + col(BLOCK)))
        .withColumn("misses", col(ALLOW) + col(BLOCK) - col("support"))
        .drop(ALLOW, BLOCK)
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subrules = _match_rules(rules.select(col("rule_tokens").alias("tokens")), rules)
    max_subrule_confidence = (
        subrules.filter(col("set_key") != _set_key("rule_tokens"))
        .groupBy("set_key", "verdict")
        .agg(F.max("confidence").alias("to_beat"))
    )
    return (
        rules.select("*", _set_key("rule_tokens"))
        .join(max_subrule_confidence, ["set_key", "verdict"], "left")
        .filter(col("confidence") > coalesce("to_beat", lit(0)))
        .select("rule_tokens", "verdict", "support", "confidence", "anchor")
    )


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into one row per combination of equivalent tokens."""
    expanded = rules.withColumn("spelling", array().cast("array<string>"))
    anchor = when(col("anchor") == col("token"), col("twin")).otherwise(col("anchor"))
    column_updates = {
        "spelling": array_append("spelling", col("twin")),
        "anchor": anchor,
    }
    for position in range(rules.agg(F.max(size("rule_tokens"))).first()[0] or 0):
        expanded = expanded.withColumn("token", get("rule_tokens", position))
        expanded = skew_join(
            expanded, token_groups.select("token", "twin"), ["token"], "left"
        )
        expanded = expanded.withColumns(column_updates).drop("token", "twin")
    tokens = sort_array(array_compact("spelling"))
    return expanded.withColumn("rule_tokens", tokens).select(rules.columns)
