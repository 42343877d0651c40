"""Finding personal data by rules, and by the contexts that the rules' finds teach. DataFrame functions only.

Validated addresses and numbers are the seeds. The words around any identifier are its patterns, and patterns and
distinct identifiers form a graph. A pattern is trusted for a kind if enough of its identifiers are known to be of
that kind, and then vouches for the rest. They teach further patterns in the next iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ordertrail.operators.joins import lookup_join
from ordertrail.workspace import materialize

_CONTEXT_CHARACTERS = 48
_MIN_IDENTIFIER_LENGTH = 6
# The lowest-entropy random key (32 hex digits) has at least this many distinct characters 99.8% of the time.
_MIN_KEY_CHARACTERS = 11
# The normal quantile of a 99% confidence interval.
_Z_SCORE = 2.576


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(12, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


class _Rule(NamedTuple):
    """A detection rule: a regex, a cheaper prefilter regex that the text must match, and a validator for matches."""

    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long runs.
_RULES = {
    "email": _Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
    ),
    "ip": _Rule(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address),
    "card": _Rule(r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number),
    "phone": _Rule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
RULE_KINDS = tuple(_RULES)

_OBFUSCATED_EMAIL = (
    r"[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
)
_GROUPED_DIGITS = r"[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![\w@])"
_ALPHANUMERIC_ID = r"(?=[A-Za-z_.%+/-]*+[0-9@])\w++(?:[.@%+/-]\w++)*+"
_CANDIDATE = "candidate"
_CANDIDATE_RULE = _Rule(
    rf"(?<![\w.@%+/-])(?:{_OBFUSCATED_EMAIL}|{_GROUPED_DIGITS}|{_ALPHANUMERIC_ID})",
    r"[0-9@\[(]",
    lambda value: length(value) >= _MIN_IDENTIFIER_LENGTH,
)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.5,
    iterations: int = 3,
) -> DataFrame:
    """Each row's `doc_id` and the `spans` of personal data in its whole `text`, by start and then by kind.

    A span has a `kind`, a `start` and an exclusive `end` in code points, whether it was found `by_rule`, and a
    `confidence`. Rules find the kinds `email`, `ip`, `card` and `phone`, and their spans always stay. Long keys that
    look random seed the kind `secret`, and `seeds` may list more values of `kind` and `value`. Both are reported
    wherever they stand. Any other identifier is reported where it stands in a trusted pattern: one whose share of
    known identifiers of a kind is, with 99% certainty, `min_confidence` or more. A key for which only its look speaks
    gets just that confidence.

    A null text is empty and has no spans. Every row gets a result, also a repeated one or one without an id, and
    copies add no evidence. A tie between kinds goes to the later name. Other columns are ignored.
    """
    if not 0 < min_confidence < 1 or iterations < 1:
        raise ValueError(
            "the confidence must lie between 0 and 1, and there must be an iteration"
        )
    # Rows with the same id and text have the same spans, so they can share a join key.
    keyed_docs = docs.select(
        "doc_id",
        "text",
        struct("doc_id", xxhash64("text").alias("version")).alias("row"),
    )
    mentions = materialize(_extract_mentions(keyed_docs))
    is_candidate = col("kind") == _CANDIDATE
    rule_matches = mentions.filter(~is_candidate)
    candidates = mentions.filter(is_candidate).drop("kind")
    user_seeds = (
        (rule_matches.limit(0) if seeds is None else seeds)
        .select("value", "kind")
        .dropna()
    )
    secrets = candidates.filter(_looks_random(col("value"))).withColumn(
        "kind", lit("secret")
    )
    all_seeds = (
        rule_matches.select("value", "kind")
        .union(secrets.select("value", "kind"))
        .union(user_seeds)
    )
    trusted_patterns = _bootstrap_patterns(
        mentions, all_seeds, min_confidence, iterations
    )

    span_cols = ["row", "start", "end"]
    full_confidence = lit(1.0).alias("confidence")
    span_patterns = candidates.select(*span_cols, explode("patterns").alias("pattern"))
    inferred = lookup_join(
        span_patterns, trusted_patterns, ["pattern"], spread_by=span_cols
    ).select(*span_cols, "kind", "confidence")
    inferred = inferred.union(secrets.select(*span_cols, "kind", lit(min_confidence)))
    if seeds is not None:
        seed_matches = lookup_join(
            candidates, user_seeds, ["value"], spread_by=span_cols
        )
        inferred = inferred.union(
            seed_matches.select(*span_cols, "kind", full_confidence)
        )
    best_inferred = (
        inferred.groupBy(*span_cols)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(*span_cols, "best.*")
    )
    detections = rule_matches.select(
        *span_cols, "kind", full_confidence, lit(True).alias("by_rule")
    ).unionByName(best_inferred.withColumn("by_rule", lit(False)))
    kind_rank = array_position(array(*map(lit, RULE_KINDS), "kind"), col("kind"))
    sortable_span = struct(
        "start",
        kind_rank,
        struct("kind", "start", "end", "by_rule", "confidence").alias("span"),
    )
    spans = detections.groupBy("row").agg(
        sort_array(collect_list(sortable_span))["span"].alias("spans")
    )
    return keyed_docs.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _looks_random(value: Column) -> Column:
    n_distinct_chars = array_size(array_distinct(split(value, "")))
    return value.rlike("^[A-Za-z0-9]{32,256}$") & (
        n_distinct_chars >= _MIN_KEY_CHARACTERS
    )


def _extract_mentions(keyed_docs: DataFrame) -> DataFrame:
    """Extract valid rule matches and the candidates not contained in one, with their offsets and context patterns."""

    def apply_rule(kind: str, rule: _Rule) -> Column:
        values = regexp_extract_all("text", lit(rule.pattern), 0)
        gaps = split("text", rule.pattern)
        result = struct(
            lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
        )
        return when(col("text").rlike(rule.hint), result)

    def build_match_struct(value: Column, index: Column) -> Column:
        before = get("gaps", index)
        after = get("gaps", index + 1)
        width = lit(_CONTEXT_CHARACTERS)
        return struct(
            index.alias("number"),
            value.alias("value"),
            (length(before) + length(value)).alias("advance"),
            right(before, width).alias("before"),
            left(after, width).alias("after"),
        )

    rules = {**_RULES, _CANDIDATE: _CANDIDATE_RULE}
    matches = (
        keyed_docs.select(
            "row", inline_outer(array(*map(apply_rule, rules, rules.values())))
        )
        .select("row", "kind", inline(transform("values", build_match_struct)))
        .distinct()
        .repartition("row")
    )
    validity_checks = [
        when(col("kind") == kind, rule.is_valid(col("value")))
        for kind, rule in rules.items()
    ]
    # Matches and the gaps between them cover the text, so a running sum of their lengths gives the offsets.
    valid_matches = (
        matches.withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("row", "kind").orderBy("number")),
        )
        .withColumn("start", col("end") - length("value"))
        .filter(coalesce(*validity_checks))
    )
    is_candidate = col("kind") == _CANDIDATE
    max_rule_end = F.max(when(is_candidate, 0).otherwise(col("end")))
    return (
        valid_matches.withColumn(
            "reach",
            max_rule_end.over(Window.partitionBy("row").orderBy("start", is_candidate)),
        )
        .filter(~is_candidate | (col("end") > col("reach")))
        .select(
            "row",
            "kind",
            "start",
            "end",
            "value",
            _context_patterns("before", "after").alias("patterns"),
        )
    )


def _context_patterns(before_col: str, after_col: str) -> Column:
    """Build context patterns, keeping punctuation: one word before, two before, one on each side, and two after."""

    def extract_context(context_col: str, pattern: str) -> Column:
        normalised = regexp_replace(
            regexp_replace(lower(context_col), r"\d+", "0"), r"\s+", " "
        )
        return regexp_substr(normalised, lit(pattern))

    placeholder = lit("\t")
    one_before = extract_context(before_col, r"\p{L}+\P{L}*$")
    two_before = extract_context(before_col, r"\p{L}+\P{L}+\p{L}+\P{L}*$")
    one_after = extract_context(after_col, r"^\P{L}*\p{L}+")
    two_after = extract_context(after_col, r"^\P{L}*\p{L}+\P{L}+\p{L}+")
    templates = [
        (one_before, placeholder),
        (two_before, placeholder),
        (one_before, placeholder, one_after),
        (placeholder, two_after),
    ]
    return array_compact(array(*(concat(*template) for template in templates)))


def _bootstrap_patterns(
    mentions: DataFrame, seeds: DataFrame, min_confidence: float, iterations: int
) -> DataFrame:
    """Return each trusted `pattern` with its `kind` and `confidence`.

    Stops when no new identifiers are labelled, or after `iterations` rounds.
    """
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    pattern_sizes = edges.groupBy("pattern").agg(count("*").alias("size"))
    # Prune patterns with too few identifiers to reach `min_confidence` even if all of them were labelled.
    pattern_sizes = materialize(
        pattern_sizes.filter(
            _wilson_lower_bound(col("size"), col("size")) >= min_confidence
        )
    )
    edges = materialize(
        lookup_join(edges, pattern_sizes, ["pattern"], spread_by=["value"])
    )

    def select_best_kinds(instances: DataFrame) -> DataFrame:
        best = instances.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        return materialize(best.select("value", "best.*"))

    def score_patterns(instances: DataFrame) -> DataFrame:
        confidence = F.round(_wilson_lower_bound(F.sum("confidence"), F.max("size")), 6)
        labelled_edges = lookup_join(edges, instances, ["value"], spread_by=["pattern"])
        scored = labelled_edges.groupBy("pattern", "kind").agg(
            confidence.alias("confidence")
        )
        return materialize(scored.filter(col("confidence") >= min_confidence))

    instances = select_best_kinds(seeds.withColumn("confidence", lit(1.0)))
    trusted_patterns = score_patterns(instances)
    for _ in range(iterations - 1):
        inferred = lookup_join(
            edges, trusted_patterns, ["pattern"], spread_by=["value"]
        ).select(*instances.columns)
        previous_instances, instances = instances, select_best_kinds(
            instances.union(inferred)
        )
        if instances.count() == previous_instances.count():
            break
        trusted_patterns = score_patterns(instances)
    return trusted_patterns


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval."""
    std_dev = sqrt(
        greatest(successes * (trials - successes) / trials, lit(0)) + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - _Z_SCORE * std_dev) / (trials + _Z_SCORE**2)
