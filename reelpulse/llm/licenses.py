"""License notices in texts, found by ordered signature rules with DataFrame functions only."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.license_rules import CONFIDENCE, PHRASES, Rule, build_rules

# Anything but letters, digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 32  # words from its first that a rule can see


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rule_table(rules: list[Rule], phrases: list[tuple[str, str]]) -> str:
    """A SQL map from each word that a rule or phrase can start with to its rules, in order; it may have none."""
    by_anchor: dict[str, list[str]] = defaultdict(list)
    for rule in rules:
        for anchor in dict.fromkeys(rule.anchors):
            fields = f"{rule.priority}, {_quoted(rule.label)}, {_quoted(rule.keyword)}, {_quoted(f'^(?:{rule.pattern})(?= )')}"
            by_anchor[anchor].append(f"struct({fields})")
    table = {phrase.split(" ")[0]: "slice(array(struct(0, '', '', '')), 1, 0)" for _, phrase in phrases}
    table |= {anchor: f"array({', '.join(found)})" for anchor, found in by_anchor.items()}
    return "map(" + ", ".join(f"{_quoted(k)}, {v}" for k, v in sorted(table.items())) + ")"


def _words(text: Column) -> Column:
    """The words of a text with a space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(text, SEPARATORS, " ")), F.lit(" "))


def _detections() -> str:
    """SQL: at every candidate word the first rule that matches there, as (start, stop, priority, label), by start."""
    match = """transform(candidates, c -> transform(
        slice(filter(c.rules, r -> contains(c.ahead, r.col3) AND rlike(c.ahead, r.col4)), 1, 1),
        r -> named_struct('start', c.start,
                          'stop', c.start + size(split(regexp_extract(c.ahead, r.col4, 0), ' ')),
                          'priority', r.col1, 'label', r.col2)))"""
    return f"flatten({match})"


def _kept() -> str:
    """SQL: the detections that no other one suppresses.

    A detection inside another gives way unless its priority is higher; the
    outer one gives way to an inner one of higher priority. There is one detection
    for each start and none is longer than the window, so all rivals are close by in the list.
    """
    return f"""filter(found, (d, i) -> NOT exists(slice(found, greatest(1, i + 1 - {WINDOW}), {2 * WINDOW + 1}), e ->
        (e.start <= d.start AND e.stop >= d.stop AND e.start < d.start AND e.priority <= d.priority)
        OR (e.start = d.start AND e.stop > d.stop AND e.priority <= d.priority)
        OR (e.start >= d.start AND e.stop <= d.stop AND e.priority < d.priority)))"""


def find_licenses(
    docs: DataFrame, rules: list[Rule] | None = None, phrases: list[tuple[str, str]] = PHRASES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """License notices in every whole text, one row per input row.

    ``n_words``; ``notices``: kept detections as (start, stop, priority, label)
    with word numbers from 0; ``phrases``: every place (start, label) of the
    given (label, phrase) pairs, which nothing suppresses. Texts are read as
    words: A-Z in lower case, and only digits, letters and characters beyond
    ASCII count. Null texts count as empty; texts without notices have empty lists.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    places = ", ".join(f"named_struct('label', {_quoted(label)}, 'words', {_quoted(phrase + ' ')})" for label, phrase in phrases)
    return (
        docs.select(F.col(id_col).alias("id"), _words(F.coalesce(text_col, F.lit(""))).alias("spaced"))
        .selectExpr(
            "id",
            "IF(spaced = '  ', 0L, octet_length(spaced) - octet_length(replace(spaced, ' ', '')) - 1L) AS n_words",
            f"split(trim(translate(spaced, '{upper}', '{lower}')), ' ') AS words",
        )
        .selectExpr("id", "n_words", "words", f"{_rule_table(build_rules() if rules is None else rules, phrases)} AS rules")
        .selectExpr(
            "id",
            "n_words",
            f"""transform(filter(transform(words, (w, i) -> named_struct('word', w, 'start', CAST(i AS BIGINT))),
                                 x -> map_contains_key(rules, x.word)),
                          x -> named_struct('start', x.start, 'rules', rules[x.word],
                                            'ahead', concat(array_join(slice(words, INT(x.start) + 1, {WINDOW}), ' '), ' '))) AS candidates""",
        )
        .selectExpr(
            "id",
            "n_words",
            f"{_detections()} AS found",
            f"""flatten(transform(candidates, c -> transform(filter(array({places}), p -> startswith(c.ahead, p.words)),
                                                             p -> named_struct('start', c.start, 'label', p.label)))) AS phrases""",
        )
        .selectExpr(f"id AS `{id_col}`", "n_words", f"{_kept()} AS notices", "phrases")
    )


def summarize_licenses(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One flat row for each row of ``find_licenses``: counts, first and last phrase, labels, and a confidence.

    ``score`` is the confidence of the best notice (0 if there is none).
    """
    confidence = "map(" + ", ".join(f"{k}, {v}D" for k, v in CONFIDENCE.items()) + ")"
    return found.selectExpr(
        f"`{id_col}`",
        "n_words",
        "BIGINT(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(phrases.label, notices.label)), ',') AS labels",
        f"coalesce(array_max(transform(notices, n -> {confidence}[n.priority])), IF(size(phrases) > 0, 0.8D, 0D)) AS score",
    )
