"""Rule-based URL classification with a character language model fallback, using only DataFrame functions.

One variable-order Markov model is trained on the URLs that rules allow, and another on those they block. Both use
Witten-Bell interpolation, which gives a longer context more weight the more often it was observed. A URL's score is
the difference in per-character log-likelihood. A holdout set calibrates that score to the odds of being allowed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom import scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# Uniform prior probability of a character, shared by both models.
_BASE_PROBABILITY = 1 / 256
# Keeps the odds finite when all holdout URLs in a class have the same score.
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MarkovSettings:
    """Training and scoring settings for the Markov models.

    A context has up to `longest_context` characters and is used only if it occurs at least `least_count` times.
    One in `calibration_folds` rule-matched URLs is held out for calibration. The most frequent character n-grams,
    up to `broadcast_grams`, are looked up with a broadcast join, so that only rare ones are shuffled.
    """

    longest_context: int = 4
    least_count: int = 3
    calibration_folds: int = 5
    broadcast_grams: int = 200_000


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], settings: MarkovSettings = MarkovSettings()
) -> DataFrame:
    """Classify each URL and return `page_id`, `host`, `path`, `rule`, `verdict`, `score` and `allow_chance`.

    Every input row, including duplicates, produces one output row. The host follows the first `://` in `url` and
    is ASCII-lowercased; the path follows the host up to `?` or `#`. A null URL is treated as empty, and a URL
    without `://` has an empty host and path. The longest matching rule applies, with ties broken by rule order.
    Unmatched URLs are scored without truncation and allowed if `allow_chance` is at least 0.5. If the rules do
    not yield both allowed and blocked URLs, there are no two classes to separate and `allow_chance` is 0.5.
    Other columns are ignored.
    """
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        monotonically_increasing_id().alias("row"),
        _ascii_lower(url).alias("url"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    is_holdout = pmod(xxhash64("url"), lit(settings.calibration_folds)) == 0
    labelled = (
        parsed.withColumn("fit", _match_best_rule(rules))
        .select("*", "fit.*", is_holdout.alias("held_back"))
        .drop("fit")
    )
    labelled = scratch.materialize(labelled, "urls")
    scored = scratch.materialize_and_clean_up(
        pages.sparkSession,
        "scores",
        lambda: labelled.join(_score_urls(labelled, settings), "row"),
    )

    slope, intercept = _calibrate(scored)
    log_odds = slope * col("score") + intercept
    verdict = coalesce("ruling", when(log_odds >= 0, ALLOW).otherwise(BLOCK)).alias(
        "verdict"
    )
    allow_probability = (1 / (1 + exp(-log_odds))).alias("allow_chance")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "score", allow_probability
    )


def filter_allowed_pages(
    pages: DataFrame, rules: Sequence[Rule], settings: MarkovSettings = MarkovSettings()
) -> DataFrame:
    """Drop pages whose `page_id` is blocked by `classify_urls`, leaving the columns unchanged."""
    blocked_ids = (
        classify_urls(pages, rules, settings)
        .filter(col("verdict") == BLOCK)
        .select("page_id")
    )
    return pages.join(blocked_ids, "page_id", "left_anti").select(pages["*"])


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct with the name and `ruling` of the longest matching rule, or null if none matches."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, ruling: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        matches = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        best_match = best_match.when(
            matches,
            struct(lit(host + path).alias("rule"), lit(verdict).alias("ruling")),
        )
    return best_match


def _score_urls(labelled: DataFrame, settings: MarkovSettings) -> DataFrame:
    """Score each `row` by the two models' mean log-likelihood ratio over its characters and end marker."""
    padded = concat(lit(_START * settings.longest_context), "url", lit(_END))
    ngram_array = regexp_extract_all(
        padded, lit(f"(?s)(?=(.{{{settings.longest_context + 1}}}))."), 1
    )
    ngrams = labelled.select(
        "row", "ruling", "held_back", explode(ngram_array).alias("gram")
    )
    train_counts = [
        count_if((col("ruling") == label) & ~col("held_back")).alias(label)
        for label in (ALLOW, BLOCK)
    ]
    counts = scratch.materialize(
        ngrams.groupBy("gram").agg(*train_counts, F.count("*").alias("uses")), "grams"
    )
    ratios = scratch.materialize(_compute_log_ratios(counts, settings), "ratios")

    # The threshold bounds the broadcast size: fewer than k n-grams can each exceed 1/k of all occurrences.
    total_count = counts.agg(zeroifnull(F.sum("uses"))).first()[0]
    frequent_ratios = ratios.filter(
        col("uses") > total_count / settings.broadcast_grams
    ).drop("uses")
    joined = ngrams.join(broadcast(frequent_ratios), "gram", "left")
    unmatched_ngram = when(col("log_ratio").isNull(), col("gram")).alias("gram")
    partial_sums = joined.groupBy("row", unmatched_ngram).agg(
        F.sum("log_ratio").alias("total"), F.count("*").alias("length")
    )
    partial_sums = scratch.materialize(partial_sums, "parts")
    rare_sums = partial_sums.join(ratios, "gram").select(
        "row", col("log_ratio") * col("length"), "length"
    )
    all_sums = partial_sums.filter(col("gram").isNull()).drop("gram").union(rare_sums)
    return all_sums.groupBy("row").agg(
        (F.sum("total") / F.sum("length")).alias("score")
    )


def _compute_log_ratios(counts: DataFrame, settings: MarkovSettings) -> DataFrame:
    """For each n-gram, compute the log ratio of the two models' probabilities of its last character given the rest.

    Each order is interpolated with the next lower one. Every context partition and every suffix join key has at
    most one row per character, so there are no hot keys.
    """
    labels, previous_level = (ALLOW, BLOCK), None
    for order in range(settings.longest_context + 1):
        level = counts.groupBy(right("gram", lit(order + 1)).alias("gram"))
        level = level.agg(*[F.sum(name).alias(name) for name in (*labels, "uses")])
        if previous_level is None:
            level = level.withColumns(
                {f"{label}_below": lit(_BASE_PROBABILITY) for label in labels}
            )
        else:
            lower_order = previous_level.select(
                col("gram").alias("suffix"),
                *[col(c).alias(f"{c}_below") for c in labels],
            )
            level = level.join(lower_order, right("gram", lit(order)) == col("suffix"))
        level = level.withColumn("context", left("gram", lit(order)))
        smoothed = [
            _witten_bell(col(c), col(f"{c}_below"), settings.least_count).alias(c)
            for c in labels
        ]
        previous_level = level.select("gram", "uses", *smoothed)
    return previous_level.select(
        "gram", "uses", log(col(ALLOW) / col(BLOCK)).alias("log_ratio")
    )


def _witten_bell(count: Column, backoff_prob: Column, min_count: int) -> Column:
    """Return the Witten-Bell probability, weighting the lower order by the context's number of distinct successors."""
    window = Window.partitionBy("context")
    total = F.sum(count).over(window)
    num_successors = count_if(count > 0).over(window)
    return when(
        total >= max(1, min_count),
        (count + num_successors * backoff_prob) / (total + num_successors),
    ).otherwise(backoff_prob)


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that map a score to the log odds of being allowed.

    Scores are assumed to be normally distributed with equal variance in both classes. A class with no holdout
    URLs falls back to the statistics of its training URLs.
    """
    moments = [
        F.count("*").alias("size"),
        avg("score").alias("mean"),
        var_pop("score").alias("variance"),
    ]
    split_stats = (
        scored.filter(col("ruling").isNotNull())
        .groupBy("ruling", "held_back")
        .agg(*moments)
        .collect()
    )
    stats_by_label = {
        row.ruling: row for row in sorted(split_stats, key=lambda row: row.held_back)
    }
    if len(stats_by_label) < 2:
        return 0.0, 0.0
    allowed = stats_by_label[ALLOW]
    blocked = stats_by_label[BLOCK]
    variance = (allowed.size * allowed.variance + blocked.size * blocked.variance) / (
        allowed.size + blocked.size
    )
    slope = max(0.0, allowed.mean - blocked.mean) / max(variance, _MIN_VARIANCE)
    label_counts = {
        label: sum(row.size for row in split_stats if row.ruling == label)
        for label in stats_by_label
    }
    return (
        slope,
        math.log(label_counts[ALLOW] / label_counts[BLOCK])
        - slope * (allowed.mean + blocked.mean) / 2,
    )
