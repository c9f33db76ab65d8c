"""License detection with ordered signature rules, using only built-in Spark functions.

Each text is normalized once and its words are matched against the rule keywords. Only rules whose
keyword is present are evaluated, so most texts run none. All processing is row-local, so it needs
no shuffle and no Python on the executors.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from rollbook.llm.batches import get_unique_column_name, with_struct_fields
from rollbook.llm.license_rules import RULES, Rule

# Phrases that are always reported, regardless of which rules match the surrounding text.
PLAIN_MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "struct<priority: int, label: string, pattern: string, confidence: double>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    mentions: Mapping[str, str] = PLAIN_MENTIONS,
) -> DataFrame:
    """Detect licenses and rights statements in the full text of each document.

    Overlaps are resolved in two steps. First, matches contained in a longer match are dropped, so
    "Lesser General Public License" is not also detected as the GPL. Then, if two remaining matches
    overlap, the one whose rule comes later in `rules` is dropped.

    Returns:
        The documents with these columns added, replacing any existing columns of the same name:

        - `n_words`: the word count. A word is a run of letters, digits and non-ASCII characters.
        - `detections`: the remaining matches in text order, each with `first_word`, `end_word`
          (exclusive, zero-based), `priority`, `label` and `confidence`.
        - `mentions`: every occurrence of a phrase in `mentions`, with the same schema.
        - `score`: the highest detection confidence, or 0 if there are no detections.

        Null text is treated as empty and has no detections or mentions. All rows are preserved,
        including duplicates.
    """
    mention_rules = [
        Rule(label, phrase.split()[0], phrase, 1.0)
        for phrase, label in mentions.items()
    ]
    keywords = _typed_literal(
        sorted({rule.keyword for rule in [*rules, *mention_rules]}), "array<string>"
    )
    scan_col = get_unique_column_name(docs, "scan")
    scan = col(scan_col)
    steps = [
        _normalize_text(col("text")),
        struct(scan.alias("text"), split(scan, " ").alias("words")),
        struct(
            scan.text.alias("text"),
            (size(scan.words) - 2).cast("long").alias("n_words"),
            array_intersect(scan.words, keywords).alias("keywords"),
        ),
        struct(
            scan.n_words.alias("n_words"),
            _find_matches(scan.text, scan.keywords, mention_rules).alias("mentions"),
            _find_matches(scan.text, scan.keywords, rules).alias("detections"),
        ),
        scan.withField("reach", _max_overlap_distance(scan.detections)),
        scan.withField(
            "detections",
            _drop_suppressed_matches(scan.detections, scan.reach, _contains),
        ),
        scan.withField(
            "detections",
            _drop_suppressed_matches(
                scan.detections, scan.reach, _overlaps_with_higher_priority
            ),
        ),
        scan.withField(
            "detections", F.filter(scan.detections, lambda x: x.label.isNotNull())
        ),
    ]
    for step in steps:
        # A single-row generator stops the optimizer from inlining a step into each of its uses.
        # Avoid `explode`: Spark 4.1 prunes nested fields incorrectly through it.
        docs = docs.withColumn(scan_col, stack(lit(1), step))
    score = coalesce(array_max(scan.detections.confidence), lit(0.0))
    output_cols = ["n_words", "detections", "mentions", "score"]
    return with_struct_fields(docs, scan.withField("score", score), output_cols).drop(
        scan_col
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _normalize_text(text: Column) -> Column:
    """Lowercase A-Z and put a single space before, between and after the words."""
    padded = concat(lit(" "), coalesce(text, lit("")), lit(" "))
    return regexp_replace(
        translate(padded, _UPPER_CASE, _UPPER_CASE.lower()), _SEPARATORS, " "
    )


def _find_matches(text: Column, keywords: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules whose keyword is present, sorted by start position."""
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        whole_word_pattern = f" (?:{rule.pattern})(?= )"
        rules_by_keyword[rule.keyword].append(
            {**rule._asdict(), "priority": priority, "pattern": whole_word_pattern}
        )
    rule_lookup = _typed_literal(rules_by_keyword, f"map<string, array<{_RULE_TYPE}>>")
    candidate_rules = flatten(
        array_compact(transform(keywords, lambda word: rule_lookup[word]))
    )
    matching_rules = F.filter(candidate_rules, lambda rule: rlike(text, rule.pattern))
    return sort_array(
        flatten(
            transform(matching_rules, lambda rule: _find_match_positions(text, rule))
        )
    )


def _find_match_positions(text: Column, rule: Column) -> Column:
    """Return each match of `rule` with its word offsets.

    Spark has no function for the offsets of all matches, so the word before each match is marked.
    """
    words = split(regexp_replace(text, rule.pattern, "!$0"), " ")
    first_words = array_compact(
        transform(words, lambda word, i: when(word.endswith("!"), i))
    )

    def build_match(first_word: Column, matched_text: Column) -> Column:
        return struct(
            first_word.cast("long").alias("first_word"),
            (first_word + size(split(matched_text, " ")) - 1)
            .cast("long")
            .alias("end_word"),
            *(
                rule[field].alias(field)
                for field in ("priority", "label", "confidence")
            ),
        )

    return zip_with(first_words, regexp_extract_all(text, rule.pattern, 0), build_match)


def _max_overlap_distance(matches: Column) -> Column:
    """Return an upper bound on the index distance between two overlapping matches.

    The bound holds because each rule starts at most one match per word. Limiting the search to it
    keeps the cost linear for texts that repeat a notice many times.
    """
    max_length = array_max(
        transform(matches, lambda match: match.end_word - match.first_word)
    )
    return (max_length * size(array_distinct(matches.priority))).cast("int")


def _drop_suppressed_matches(
    matches: Column, max_distance: Column, suppresses
) -> Column:
    def should_keep(match: Column, index: Column) -> Column:
        neighbors = F.slice(
            matches, greatest(index - max_distance, lit(0)) + 1, 2 * max_distance + 1
        )
        return ~exists(neighbors, lambda other: suppresses(other, match))

    return F.filter(matches, should_keep)


def _contains(other: Column, match: Column) -> Column:
    covers = (other.first_word <= match.first_word) & (match.end_word <= other.end_word)
    return covers & (
        other.end_word - other.first_word > match.end_word - match.first_word
    )


def _overlaps_with_higher_priority(other: Column, match: Column) -> Column:
    overlaps = (other.first_word < match.end_word) & (match.first_word < other.end_word)
    return overlaps & (other.priority < match.priority)
