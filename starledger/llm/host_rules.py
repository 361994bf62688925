"""Document-level and host-level quality rules.

If most of a host's documents fail, even its passing documents are suspect. The raw failure rate is noisy for
hosts with few documents, so it is shrunk towards a beta prior fitted across all hosts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starledger.llm.frames import array_sum, let, text_or_empty
from starledger.operators.joins import lookup
from starledger.sources.scratch import store

# Each rule is a SQL predicate on the document metrics that is true when the document fails.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 5

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return ``compute_document_metrics`` for each row, plus ``host_failure_rate``, ``host_blocked`` and ``kept``.

    A document is kept if it passes every rule and its host is not blocked.

    Null texts have no words. Texts are never truncated. Documents with a null host skip the host check.
    Duplicate rows each count, and ids, including nulls, are only passed through. Empty input returns no rows.
    """
    metrics = store(compute_document_metrics(docs, host, rules))
    host_stats = evaluate_hosts(metrics, rules, max_failure_rate).select(
        "host", "host_failure_rate", "host_blocked"
    )
    joined = lookup(metrics, store(host_stats), "host", spread_by=["doc_id"]).fillna(
        {"host_blocked": False}
    )
    passes_checks = (size("failed_rules") == 0) & ~col("host_blocked")
    return joined.select(
        *metrics.columns,
        "host_failure_rate",
        "host_blocked",
        passes_checks.alias("kept"),
    )


def compute_document_metrics(
    docs: DataFrame, host: Column | str = "source", rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return ``doc_id``, ``host``, the text metrics and the names of the ``failed_rules`` for each document.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any five-word window that occurs more than once in the text.
    """
    text = col("text")
    input_df = docs.select("doc_id", host, text_or_empty()).toDF(
        "doc_id", "host", "text"
    )
    nested_metrics = input_df.select(
        "doc_id",
        "host",
        let(array_remove(split(text, _SPACE), ""), _compute_word_metrics).alias(
            "words"
        ),
        let(
            F.filter(split(text, "\n"), lambda line: line.rlike(_NOT_SPACE)),
            _compute_line_metrics,
        ).alias("lines"),
        regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
    )
    failed_rules = array_compact(
        array(*(when(expr(rule), lit(name)) for name, rule in rules.items()))
    )
    metrics = nested_metrics.select("doc_id", "host", "words.*", "n_symbols", "lines.*")
    return metrics.withColumn("failed_rules", failed_rules.cast("array<string>"))


def evaluate_hosts(
    metrics: DataFrame, rules: Mapping[str, str] = RULES, max_failure_rate: float = 0.5
) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, per-rule failure counts, the smoothed rate and ``host_blocked`` for each host.

    ``host_failure_rate`` is the posterior mean. A host is blocked if that exceeds ``max_failure_rate``.
    """
    rule_failure_counts = (
        count_if(array_contains("failed_rules", name)).alias(f"failed_{name}")
        for name in rules
    )
    totals = (
        count("*").alias("n_docs"),
        count_if(size("failed_rules") > 0).alias("n_failed"),
    )
    host_stats = store(
        metrics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(*totals, *rule_failure_counts)
    )
    alpha, beta = fit_beta_prior(host_stats)
    failure_rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return host_stats.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_blocked": failure_rate > max_failure_rate,
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    Its variance is the observed variance of the rates minus the sampling variance expected from the host sizes.
    """
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    totals = host_stats.agg(
        count("*"),
        F.sum(n_docs),
        F.sum(n_docs * n_docs),
        F.sum(n_failed),
        F.sum(n_failed * n_failed / n_docs),
    )
    num_hosts, total_docs, sum_sq_sizes, total_failures, weighted_sum_sq_rates = (
        totals.first()
    )
    if not num_hosts:
        return 1.0, 1.0
    mean = total_failures / total_docs
    denominator = total_docs - sum_sq_sizes / total_docs - (num_hosts - 1)
    min_weight, weight = _PRIOR_WEIGHT_BOUNDS
    if 0 < mean < 1 and denominator > 0:
        dispersion = (
            (weighted_sum_sq_rates - total_failures * mean) / (mean * (1 - mean))
            - (num_hosts - 1)
        ) / denominator
        if dispersion > 0:
            weight = min(max(1 / dispersion - 1, min_weight), weight)
    return mean * weight, (1 - mean) * weight


def _compute_line_metrics(lines: Column) -> Column:
    n_dup_lines = size(lines) - size(array_distinct(lines))
    return struct(
        size(lines).cast("long").alias("n_lines"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
    )


def _compute_word_metrics(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - _REPEAT_WINDOW_WORDS + 1)
    windows = transform(
        starts,
        lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW_WORDS)),
    )
    n_repeat_words = when(
        size(words) > _REPEAT_WINDOW_WORDS, let(windows, _count_words_in_repeats)
    ).otherwise(0)
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        n_repeat_words.alias("n_repeat_words"),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped for texts with no duplicates."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry.window.isin(
                get(sorted_windows, index - 1).window,
                get(sorted_windows, index + 1).window,
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return array_sum(increments)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        )
    )
