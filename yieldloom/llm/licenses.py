"""License detection by sentence matching (German, Manabe and Inoue, 2010), using only native Spark expressions.

Text is split into sentences, each is normalized and looked up in the license catalog, and the resulting ID
sequence is matched against ordered rules. Phrases are evaluated in sentence context: a negated, questioned or
conditional grant becomes a ``denial``, which matches no rule. The scan is a single projection with no shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.documents import literal
from yieldloom.functions.json_text import bind_once
from yieldloom.llm.license_catalog import (
    CLAUSE_END,
    LICENSE_KEYWORDS,
    NEGATION_WORDS,
    LICENSE_VERSIONS,
    NORMALIZATION_RULES,
    RULES,
    SENTENCE_IDS,
)


def _build_alternation(phrases: Iterable[str]) -> str:
    return rf"(?:{'|'.join(sorted(phrases, key=len, reverse=True))})\b"


# Split after terminal punctuation (except the "v." of a version) or at a line that is blank apart from comment
# markers. License texts are hard-wrapped, so a single newline only ends a sentence when a notice follows.
_SENTENCE_END_PATTERN = (
    r"\s(?<=[.!?]\s)(?<!\s[vV]\.\s)\s*|\n[ \t\r#*/;-]*\n"
    r"|\n(?=[ \t#*/;-]*(?:Licen[cs]e[d:]|Released|Distributed|Copyright|SPDX|This ))"
)
_KEYWORD_PATTERN = "|".join(LICENSE_KEYWORDS)

# Encode license versions as three-digit codes, so the minimum code is the most restrictive license.
_CODES_BY_NAME = {
    name: f"{code:03d}"
    for code, version in enumerate(LICENSE_VERSIONS)
    for name in version.names
}
_CODES_BY_ID = {
    version.license.lower(): f"{code:03d}"
    for code, version in enumerate(LICENSE_VERSIONS)
}
_OPERATORS = {"and": "&", "or": "|", "(": "(", ")": ")"}

_LICENSE_NAME_PATTERN = _build_alternation(_CODES_BY_NAME)
_LICENSE_ITEM_PATTERN = rf"{_LICENSE_NAME_PATTERN}(?: (?:licenses?|only|international|or (?:at your option )?(?:any )?later)\b)*+"
_PROHIBITION_PATTERN = r" (?:is|are) (?:not|prohibited|forbidden)\b"
_NAMED_GRANT_PATTERN = (
    rf"licensed under (?:either (?:of )?|both )?{_LICENSE_ITEM_PATTERN}(?: (?:and )?(?:or )?(?:under )?{_LICENSE_ITEM_PATTERN})*+(?:{_PROHIBITION_PATTERN})?"
    rf"|(?=(?:\w++ ){{1,7}}licensed\b)(?:(?<=\bis |\bare ){_LICENSE_NAME_PATTERN} licensed|{_LICENSE_NAME_PATTERN} licensed(?= ?$| code\b| software\b))"
)
_PHRASE_PATTERN = rf"\b(?=\w)(?:{_build_alternation(SENTENCE_IDS)}|{_NAMED_GRANT_PATTERN}|{_build_alternation([*NEGATION_WORDS, CLAUSE_END])})"

_SPDX_TERM_PATTERN = r"[ \t(]*+[\w.+:-]++[ \t)]*+"
_SPDX_TAG_PATTERN = rf"spdx-license-identifier:({_SPDX_TERM_PATTERN}(?:(?:and|or|with)\b{_SPDX_TERM_PATTERN})*+)"


def scan_licenses(documents: DataFrame, max_gap: int = 3) -> DataFrame:
    """Scan the full ``text`` of each document and add license detection columns.

    ``license_sentences`` lists recognized sentences by position (``place``) and ``id``. ``licenses`` lists the
    licenses of all matching rules in priority order, allowing up to ``max_gap`` unknown sentences between
    consecutive sentences of a rule. ``license`` and ``license_category`` come from the first match, or are null.
    When a sentence or SPDX expression names several licenses, "and" resolves to the most restrictive and "or"
    to the least restrictive. License exceptions ("with") are ignored.

    Null and empty texts produce empty arrays, and runtime is linear in text length. Rows are scanned
    independently, so duplicates are preserved and empty input gives empty output. The four output columns
    are overwritten if present; all others pass through.
    """
    text = F.col("text").cast("string")
    sentences = F.when(
        F.lower(text).rlike(_KEYWORD_PATTERN), F.split(text, _SENTENCE_END_PATTERN)
    ).otherwise(F.array())
    sentences = F.transform(sentences, lambda sentence: F.lower(sentence))
    sentences_df = documents.withColumn(
        "license_sentences", F.flatten(F.transform(sentences, _identify_sentence))
    )
    # Store each step in a column so it is computed once per row rather than once per rule.
    id_strings_df = sentences_df.withColumn(
        "licenses", _join_sentence_ids(F.col("license_sentences"), max_gap)
    )
    matched_df = id_strings_df.withColumn(
        "licenses",
        F.filter(_rules_literal(), lambda rule: F.contains("licenses", rule["trail"])),
    )
    top_rule = F.get("licenses", 0)
    names = F.array_distinct(F.col("licenses")["license"])
    return matched_df.withColumns(
        {
            "licenses": names,
            "license": top_rule["license"],
            "license_category": top_rule["category"],
        }
    )


def _identify_sentence(sentence: Column, place: Column) -> Column:
    """Return a sentence's IDs with its position. There may be several, since notices often omit periods."""
    normalized = F.regexp_replace(sentence, _SPDX_TAG_PATTERN, " ")
    for pattern, replacement in NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    initial_state = F.struct(
        F.lit(False).alias("is_denied"), F.array().cast("array<string>").alias("ids")
    )
    phrase_ids = F.aggregate(
        F.regexp_extract_all(normalized, F.lit(_PHRASE_PATTERN), 0),
        initial_state,
        _update_sentence_state,
    )["ids"]
    tag_ids = F.flatten(
        F.transform(
            F.regexp_extract_all(sentence, F.lit(_SPDX_TAG_PATTERN), 1), _spdx_tag_ids
        )
    )
    ids = F.when(
        sentence.rlike(_KEYWORD_PATTERN), F.concat(tag_ids, phrase_ids)
    ).otherwise(F.array())
    return F.transform(
        ids, lambda sentence_id: F.struct(place.alias("place"), sentence_id.alias("id"))
    )


def _update_sentence_state(state: Column, phrase: Column) -> Column:
    """Update the clause's negation flag or the sentence's accumulated IDs with the next phrase."""
    standard_id = literal(SENTENCE_IDS, "map<string, string>")[phrase]
    tokens = F.regexp_extract_all(
        phrase,
        F.lit(
            rf"\b(?:{_LICENSE_NAME_PATTERN}|or\b(?! (?:at your option )?(?:any )?later))"
        ),
        0,
    )
    is_grant = standard_id.isNull() | standard_id.rlike("grant|dedication|release")
    ids = (
        F.when(
            is_grant & (state["is_denied"] | phrase.rlike(f"{_PROHIBITION_PATTERN}$")),
            F.array(F.lit("denial")),
        )
        .when(standard_id.isNotNull(), F.array(standard_id))
        .otherwise(_grant_ids(tokens, _CODES_BY_NAME))
    )
    negation_state = state.withField("is_denied", phrase != CLAUSE_END)
    return F.when(phrase.isin(*NEGATION_WORDS, CLAUSE_END), negation_state).otherwise(
        state.withField("ids", F.concat(state["ids"], ids))
    )


def _spdx_tag_ids(expression: Column) -> Column:
    simplified = F.regexp_replace(
        expression, r"\swith\s+[\w.+:-]+|-only\b|-or-later\b|\+", ""
    )
    return _grant_ids(
        F.regexp_extract_all(simplified, F.lit(r"[()]|\w(?:[\w.:-]*\w)?"), 0),
        _CODES_BY_ID,
    )


def _grant_ids(tokens: Column, codes: dict[str, str]) -> Column:
    """Return a ``grant`` ID for an expression's governing license and an ``also`` ID for each other license."""

    def build_ids(encoded: Column) -> Column:
        ordered_codes = F.array_distinct(
            F.concat(
                F.array(_resolve_governing_license(encoded)), _extract_codes(encoded)
            )
        )
        licenses = literal(
            [version.license for version in LICENSE_VERSIONS], "array<string>"
        )
        return F.transform(
            ordered_codes,
            lambda code, i: F.concat(
                F.when(i == 0, "grant:").otherwise("also:"), licenses[code.cast("int")]
            ),
        )

    symbols = literal(codes | _OPERATORS, "map<string, string>")
    return bind_once(
        F.array_join(
            F.transform(tokens, lambda token: symbols[token]),
            "",
            _CODES_BY_ID["unknown"],
        ),
        build_ids,
    )


def _resolve_governing_license(encoded: Column) -> Column:
    """Evaluate an encoded license expression, innermost parentheses first. "And" takes precedence over "or"."""

    def evaluate_flat(expression: Column) -> Column:
        return F.array_max(
            F.transform(
                F.split(expression, r"\|"),
                lambda operand: F.array_min(_extract_codes(operand)),
            )
        )

    def reduce_innermost(acc: Column, _: Column) -> Column:
        innermost = F.regexp_substr(acc, F.lit(r"\([^()]*\)"))
        return F.coalesce(F.replace(acc, innermost, evaluate_flat(innermost)), acc)

    return F.aggregate(
        F.regexp_extract_all(encoded, F.lit(r"\("), 0),
        encoded,
        reduce_innermost,
        evaluate_flat,
    )


def _extract_codes(encoded: Column) -> Column:
    return F.regexp_extract_all(encoded, F.lit(r"\d{3}"), 0)


def _join_sentence_ids(sentences: Column, max_gap: int) -> Column:
    """Concatenate sentence IDs, inserting ``|`` at gaps of more than ``max_gap`` unknown sentences."""

    def format_id(sentence: Column, index: Column) -> Column:
        exceeds_gap = (
            sentence["place"] - F.get(sentences, index - 1)["place"] > max_gap + 1
        )
        return F.concat_ws(" ", F.when(exceeds_gap, "|"), sentence["id"])

    return F.concat(
        F.lit(" "), F.array_join(F.transform(sentences, format_id), " "), F.lit(" ")
    )


def _rules_literal() -> Column:
    rules = [
        rule._asdict() | {"trail": f" {' '.join(rule.sentences)} "} for rule in RULES
    ]
    return literal(
        rules, "array<struct<license: string, category: string, trail: string>>"
    )
