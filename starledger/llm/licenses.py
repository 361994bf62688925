"""Detect license statements using prioritised regex rules.

A keyword prefilter keeps hundreds of regular expressions cheap to evaluate. A document with no rule keywords
needs only one pass over its words. Otherwise, each keyword hit evaluates only that keyword's rules, on a small
context window. The cost is linear in the text length, and no shuffle is required.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    exists,
    expr,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from starledger.llm.frames import let, text_or_empty
from starledger.llm.license_rules import CONTEXT_WORDS, RULES, LicenseRule

_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def scan_licenses(
    docs_df: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``detections``, the unsuppressed ``labels`` and a ``score`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. Each detection
    has a ``rule`` (an index into ``rules``), ``label``, ``priority``, zero-based ``first_word`` and ``last_word``,
    and a ``suppressed`` flag. When two detections overlap and one strictly contains the other, the inner one is
    suppressed. Otherwise the higher priority takes precedence, with ties going to the earlier rule. ``score`` is
    the highest unsuppressed priority divided by 100, or 0 if there is none.

    Null text is treated as empty, and text is never truncated. Duplicate rows are each reported, and ids,
    including nulls, are passed through unchanged. Empty input returns no rows.
    """
    keywords = sorted({rule.keyword for rule in rules})
    hits_df = docs_df.select(
        "doc_id", _find_keyword_hits(text_or_empty(), keywords).alias("scan")
    ).select("doc_id", "scan.*")
    hit_matches = F.filter(
        expr(f"transform(hits, hit -> {_build_matches_sql(rules)})"),
        lambda matches: size(matches) > 0,
    )
    by_hit = transform(
        hit_matches, lambda matches: transform(matches, _with_match_span)
    )
    detections_df = hits_df.select(
        "doc_id", "n_words", let(by_hit, _with_suppression).alias("detections")
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return detections_df.withColumns(
        {
            "labels": array_sort(array_distinct(unsuppressed.label)),
            "score": coalesce(array_max(unsuppressed.priority), lit(0)) / 100,
        }
    )


def _find_keyword_hits(text: Column, keywords: list[str]) -> Column:
    """Return ``n_words`` and ``hits``: each keyword, its word index (``place``) and its ``#``-marked ``context``."""
    keyword_literals = [lit(keyword) for keyword in keywords]

    def extract_words(lowercase_text: Column) -> Column:
        return regexp_extract_all(lowercase_text, lit(_WORD), 0)

    def build_hit(words: Column, pos: Column) -> Column:
        start = greatest(pos - CONTEXT_WORDS, lit(0))
        before = F.slice(words, start + 1, pos - start)
        after = F.slice(words, pos + 2, CONTEXT_WORDS)
        context = concat_ws(" ", before, concat(lit("#"), words[pos]), after)
        return struct(
            pos.cast("long").alias("place"),
            words[pos].alias("keyword"),
            context.alias("context"),
        )

    def find_hits(words: Column) -> Column:
        positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(keyword_literals), pos))
        )
        return transform(positions, lambda pos: build_hit(words, pos))

    def scan(prefilter_words: Column) -> Column:
        words = extract_words(
            translate(text, string.ascii_uppercase, string.ascii_lowercase)
        )
        hits = when(
            exists(prefilter_words, lambda word: word.isin(keyword_literals)),
            let(words, find_hits),
        ).otherwise(array())
        return struct(
            size(prefilter_words).cast("long").alias("n_words"), hits.alias("hits")
        )

    # Unicode lowercasing is faster than translating only A to Z, and can only add false positives to the prefilter.
    return let(extract_words(lower(text)), scan)


def _build_matches_sql(rules: Sequence[LicenseRule]) -> str:
    """Build SQL that matches a ``hit`` against its keyword's rules. Patterns are literals, so they compile once per task."""

    def quote_literal(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    exprs_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        exprs_by_keyword[rule.keyword].append(
            f"struct({index} AS rule, {quote_literal(rule.label)} AS label, {rule.priority} AS priority, hit.place AS place,"
            f" regexp_extract(hit.context, {quote_literal(rule.regex)}, 0) AS text)"
        )
    cases = " ".join(
        f"WHEN {quote_literal(keyword)} THEN array({', '.join(exprs)})"
        for keyword, exprs in exprs_by_keyword.items()
    )
    return f"filter(CASE hit.keyword {cases} END, tried -> tried.text != '')"


def _with_match_span(match: Column) -> Column:
    n_before, n_after = (
        size(split(substring_index(match.text, "#", side), " ")) - 1 for side in (1, -1)
    )
    span = (match.place - n_before).alias("first_word"), (match.place + n_after).alias(
        "last_word"
    )
    return struct(
        *(match[name].alias(name) for name in ("rule", "label", "priority")), *span
    )


def _with_suppression(by_hit: Column) -> Column:
    """Flatten per-hit detections and flag suppressed ones. Only hits within ``2 * CONTEXT_WORDS`` words can overlap."""

    def flag_suppressed(detections: Column, hit_index: Column) -> Column:
        nearby = flatten(
            F.slice(
                by_hit,
                greatest(hit_index - 2 * CONTEXT_WORDS, lit(0)) + 1,
                4 * CONTEXT_WORDS + 1,
            )
        )
        return transform(
            detections,
            lambda detection: detection.withField(
                "suppressed",
                exists(nearby, lambda other: _suppresses(other, detection)),
            ),
        )

    return flatten(transform(by_hit, flag_suppressed))


def _suppresses(detection: Column, other: Column) -> Column:
    def contains(outer: Column, inner: Column) -> Column:
        return (outer.first_word <= inner.first_word) & (
            inner.last_word <= outer.last_word
        )

    overlaps = (detection.first_word <= other.last_word) & (
        other.first_word <= detection.last_word
    )
    has_precedence = (detection.priority > other.priority) | (
        (detection.priority == other.priority) & (detection.rule < other.rule)
    )
    return overlaps & when(
        contains(detection, other) != contains(other, detection),
        contains(detection, other),
    ).otherwise(has_precedence)
