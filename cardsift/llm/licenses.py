"""License detection by sentence matching (German, Manabe and Inoue, 2010), using only Spark SQL functions.

Each text is split into sentences, which are normalized and mapped to the IDs of the known license sentences they
contain. A sentence with legal keywords but no match maps to ``UNKNOWN``, and any other to ``TEXT``. Ordered rules
then match ID sequences, so a license with a missing, added or misplaced clause is not mistaken for the original.
No shuffle is required.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
)

from cardsift.llm.blocks import temp_column_name, sanitize_text
from cardsift.llm.license_rules import (
    CATEGORIES,
    EQUIVALENT_PHRASES,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Split after sentence-ending punctuation (except in abbreviations) and on lines that are blank or only comment markers.
_SENTENCE_END_PATTERN = (
    r"(?<=[.!?])(?<!\bv\.)(?<!\bver\.)(?<!\binc\.)(?<!\bltd\.)\s++|\n[ \t\r*#/;-]*+\n"
)
# Matches everything except letters, digits and the dots in version numbers.
_PUNCTUATION_PATTERN = r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++"


def scan_licenses(
    docs: DataFrame, column: str = "text", rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add columns describing the licenses detected in each text.

    ``licenses`` holds the sorted, distinct license IDs, and ``license_category`` the most restrictive of their
    categories. ``sentence_ids`` lists the legal sentences in order, and ``unmatched_ids`` those that no rule matched.
    If no license is detected, the category is ``unknown`` when there are legal sentences and ``none`` otherwise,
    including for null or empty text.
    """
    text_col = temp_column_name()
    sequence_col = temp_column_name()
    resolved_col = temp_column_name()
    # Phrases may wrap across lines, so this prefilter only checks for the longest word of each phrase.
    has_legal_keyword = reduce(
        operator.or_,
        (
            col(text_col).contains(max(phrase.split(), key=len))
            for phrase in LEGAL_WORDS
        ),
    )
    resolved_expr = col(sequence_col)
    for rule in rules:
        resolved_expr = regexp_replace(
            resolved_expr,
            rf"(?<!\S)(?:{rule.sequence})(?!\S)",
            f"<{rule.category}/{rule.license}>",
        )
    scanned_df = (
        docs.withColumn(text_col, lower(sanitize_text(column)))
        .withColumn(
            sequence_col,
            when(
                has_legal_keyword, _build_sentence_id_sequence(col(text_col))
            ).otherwise(""),
        )
        .withColumn(resolved_col, resolved_expr)
    )

    category_exprs = (
        when(col(resolved_col).contains(f"<{name}/"), name)
        for name in reversed(CATEGORIES)
    )
    fallback_category = when(
        size(_extract_legal_ids(sequence_col)) > 0, "unknown"
    ).otherwise("none")
    output_columns = {
        "licenses": sort_array(
            array_distinct(regexp_extract_all(resolved_col, lit(r"/(\S+)>")))
        ),
        "license_category": coalesce(*category_exprs, fallback_category),
        "sentence_ids": _extract_legal_ids(sequence_col),
        "unmatched_ids": _extract_legal_ids(resolved_col),
    }
    return scanned_df.withColumns(output_columns).drop(
        text_col, sequence_col, resolved_col
    )


def _build_sentence_id_sequence(text: Column) -> Column:
    """Return the space-separated IDs of all sentences containing a letter, collapsing consecutive ``TEXT`` IDs."""
    sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN), lambda sentence: sentence.rlike(r"\p{L}")
    )
    cleaned = transform(
        sentences,
        lambda sentence: trim(regexp_replace(sentence, _PUNCTUATION_PATTERN, " ")),
    )
    legal_pattern = "|".join(LEGAL_WORDS)
    normalized = transform(
        cleaned,
        lambda sentence: when(
            sentence.rlike(legal_pattern), _normalize_phrases(sentence)
        ),
    )
    sentence_ids = transform(
        normalized,
        lambda sentence: when(sentence.isNull(), "TEXT").otherwise(_identify(sentence)),
    )
    return regexp_replace(array_join(sentence_ids, " "), "(?<=TEXT) TEXT", "")


def _normalize_phrases(sentence: Column) -> Column:
    for pattern, replacement in EQUIVALENT_PHRASES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _identify(sentence: Column) -> Column:
    """Return the IDs matching a sentence, ordered by position. Several can match if periods are missing."""
    matches = (
        struct(
            regexp_instr(sentence, lit(pattern)).alias("position"),
            (
                regexp_replace(regexp_extract(sentence, pattern, 0), pattern, name)
                if "$" in name
                else lit(name)
            ),
        ).cast("struct<position: int, id: string>")
        for name, pattern in SENTENCE_PATTERNS
    )
    sorted_matches = sort_array(
        F.filter(array(*matches), lambda match: match.position > 0)
    )
    identifiers = translate(upper(array_join(sorted_matches["id"], ",")), " ,", "- ")
    # Normalize version "3." to "3.0", and remove the leftover dot when the version is missing.
    identifiers = regexp_replace(
        regexp_replace(identifiers, r"(?<=\d)\.(?!\d)", ".0"), r":\.", ":"
    )
    return regexp_replace(identifiers, "^$", "UNKNOWN")


def _extract_legal_ids(sequence_col: str) -> Column:
    return regexp_extract_all(sequence_col, lit(r"(?<!\S)(?!TEXT\b|<)(\S+)"))
