"""Process JSON text of any depth and size without Spark's JSON parser.

Spark's parser is limited to 1,000 nesting levels, 50,000 characters per key and 128 MiB of parsed data. This
module validates token order with a regular expression and tracks nesting depth instead of using a stack:
sorting by depth and then by position makes the tokens of each array or object adjacent. There is no
recursion, and processing ``n`` tokens costs no more than sorting them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NON_FINITE_PATTERN = "NaN|-?Infinity"
MAX_MAGNITUDE = 1e308
# Thresholds for ``split_oversized_parts``: above what any feed needs and well below the parser's limits.
KEPT_LEVELS, KEPT_KEY_LENGTH = 32, 10_000

# JSON tokens (RFC 8259), extended with the unquoted non-finite numbers that the feeds send.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null|{NON_FINITE_PATTERN}"
_KEY_PATTERN = f"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}"
# The text between two commas: any opening brackets, one innermost value, then any closing brackets.
_ITEM_PATTERN = (
    rf"(?:\[{_WHITESPACE_PATTERN}(?!\])|\{{{_WHITESPACE_PATTERN}{_KEY_PATTERN})*+"
    rf"(?>{_SCALAR_PATTERN}|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}})"
    r"[\]} \t\r\n]*+"
)
# This control character never appears unescaped in valid JSON, so it is a safe delimiter.
_DELIMITER = "\x01"
_PLACEHOLDER_PATTERN = r'(?<!\\)"\\u0000(\d{1,9})"'


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def is_valid(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, allowing unquoted ``NaN``, ``Infinity`` and ``-Infinity``."""
    has_valid_order = text.rlike(
        rf"\A{_WHITESPACE_PATTERN}{_ITEM_PATTERN}(?:,{_WHITESPACE_PATTERN}(?:{_KEY_PATTERN})?+{_ITEM_PATTERN})*+\z"
    )
    # Keep only the brackets, the commas between array elements and one colon per object member.
    structure = F.replace(
        F.regexp_replace(text, rf'(?:{QUOTED_PATTERN}|[^"\[\]{{}},:]++)++', ""),
        F.lit(",:"),
        F.lit(":"),
    )
    container_pattern = r"\[,*+\]|\{:*+\}"
    # Strip the innermost containers first so that large, flat documents leave little to sort.
    for _ in range(3):
        structure = F.regexp_replace(structure, container_pattern, "")
    by_depth = F.array_join(
        bind_once(F.regexp_replace(structure, r"([,:])\1++", "$1"), _sort_by_depth)[
            "kind"
        ],
        "",
    )
    return has_valid_order & by_depth.rlike(rf"\A(?:{container_pattern})*+\z")


def split_oversized_parts(text: Column) -> Column:
    """Split valid JSON text into parts, with deeply nested values and oversized keys at the odd indices."""
    inline_pattern = rf'[^"]++|(?!"\\u0000)(?:"(?:[^"\\]|\\.){{0,{KEPT_KEY_LENGTH}}}+"|{QUOTED_PATTERN}(?!\s*+:))'

    def insert_delimiters(segment: Column, depth: Column) -> Column:
        # Also split out any string that could be mistaken for a placeholder.
        delimited = F.regexp_replace(
            segment,
            rf"\G((?:{inline_pattern})*+)({QUOTED_PATTERN})",
            f"$1{_DELIMITER}$2{_DELIMITER}",
        )
        return (
            F.when(depth <= KEPT_LEVELS, delimited)
            .when(
                (depth == KEPT_LEVELS + 1) & segment.isin("[", "{"),
                F.concat(F.lit(_DELIMITER), segment),
            )
            .when(
                (depth == KEPT_LEVELS + 1) & segment.isin("]", "}"),
                F.concat(segment, F.lit(_DELIMITER)),
            )
            .otherwise(segment)
        )

    def build_parts(segments: Column) -> Column:
        token_types = F.array_join(
            F.transform(segments, lambda segment: segment.substr(1, 1)), ""
        )
        return F.split(
            F.array_join(
                F.zip_with(
                    segments, bind_once(token_types, _nesting_depths), insert_delimiters
                ),
                "",
            ),
            _DELIMITER,
        )

    return bind_once(
        F.regexp_extract_all(
            text, F.lit(rf'[\[\]{{}}]|(?:{QUOTED_PATTERN}|[^"\[\]{{}}]++)++'), 0
        ),
        build_parts,
    )


def with_stand_ins(parts: Column) -> Column:
    """Join the output of ``split_oversized_parts``, replacing each oversized part with a placeholder.

    Placeholders are short JSON strings. Identical keys share the same placeholder.
    """

    def substitute_part(part: Column, index: Column) -> Column:
        placeholder_id = F.when(
            part.startswith('"'), F.array_position(parts, part) - 1
        ).otherwise(index)
        return F.when(index % 2 == 0, part).otherwise(
            F.format_string(r'"\u0000%d"', placeholder_id)
        )

    return F.array_join(F.transform(parts, substitute_part), "")


def restore_placeholders(text: Column, parts: Column) -> Column:
    """Restore the original content of a key or value (plain text or JSON) parsed from ``with_stand_ins`` output."""

    def lookup_part(placeholder_id: Column) -> Column:
        return F.get(parts, placeholder_id.try_cast("int"))

    wrapped_part = F.concat(
        F.lit("["), lookup_part(F.substr(text, F.lit(2))), F.lit("]")
    )
    segments = F.split(
        F.regexp_replace(text, _PLACEHOLDER_PATTERN, f"{_DELIMITER}$1{_DELIMITER}"),
        _DELIMITER,
    )
    restored = F.transform(
        segments,
        lambda segment, index: F.when(index % 2 == 0, segment).otherwise(
            lookup_part(segment)
        ),
    )
    return (
        F.when(parts.isNull(), text)
        .when(text.rlike(r"\A\x00\d+\z"), F.from_json(wrapped_part, "array<string>")[0])
        .when(text.rlike(_PLACEHOLDER_PATTERN), F.array_join(restored, ""))
        .otherwise(text)
    )


def is_unusable_number(token: Column) -> Column:
    """Check whether a token is a number that is non-finite or exceeds ``MAX_MAGNITUDE`` in absolute value."""
    return token.rlike(r"\A[-\dNI]") & (F.abs(token.try_cast("double")) > MAX_MAGNITUDE)


def leaf_counts(text: Column) -> Column:
    """Count the scalar values (``n_leaves``) in valid JSON text and the unusable numbers among them (``n_unusable``).

    If an object has duplicate keys, only the last value is counted.
    """

    def update_counts(acc: Column, event: Column) -> Column:
        is_counted = (event["place"] >= acc[0]) & event["end"].isNull()
        n_leaves = is_counted.cast("long")
        n_unusable = (is_counted & event["is_unusable"]).cast("long")
        return F.array(
            F.greatest(acc[0], event["end"]), acc[1] + n_leaves, acc[2] + n_unusable
        )

    def build_leaf_event(token: Column, position: Column) -> Column:
        fields = (
            position.alias("place"),
            F.lit(None).alias("end"),
            is_unusable_number(token).alias("is_unusable"),
        )
        return F.when(~token.substr(-1, 1).isin("{", "}", ":"), F.struct(*fields))

    def count_leaves(tokens: Column) -> Column:
        events = F.sort_array(
            F.concat(
                F.array_compact(F.transform(tokens, build_leaf_event)),
                _overridden_members(tokens),
            )
        )
        # The accumulator holds the end position of the overridden tokens, followed by the two counts.
        totals = F.aggregate(
            events, F.lit([0, 0, 0]).cast("array<long>"), update_counts
        )
        return bind_once(
            totals,
            lambda acc: F.struct(acc[1].alias("n_leaves"), acc[2].alias("n_unusable")),
        )

    return bind_once(
        F.regexp_extract_all(
            text, F.lit(rf"{QUOTED_PATTERN}(?:\s*+:)?+|[{{}}]|[-+.\w]++"), 0
        ),
        count_leaves,
    )


def _overridden_members(tokens: Column) -> Column:
    """Return the token range (``place`` to ``end``) of each object member overridden by a later duplicate key."""
    token_types = F.array_join(
        F.transform(tokens, lambda token: token.substr(-1, 1)), ""
    )

    def collect_members(object_tokens: Column) -> Column:
        def build_member(object_id: Column, i: Column) -> Column:
            start = object_tokens[i]["place"].alias("place")
            end = object_tokens[i + 1]["place"].alias("end")
            wrapped_key = F.regexp_replace(
                tokens[object_tokens[i]["place"]], r"(?s)\A(.*):\z", "[$1]"
            )
            member_key = F.struct(
                object_id.alias("object"),
                F.from_json(wrapped_key, "array<string>")[0].alias("key"),
            )
            return F.when(
                object_tokens[i]["kind"] == ":",
                F.struct(member_key.alias("name"), start, end),
            )

        object_ids = _running_count(F.array_join(object_tokens["kind"], ""), r"(?<=\})")
        return F.sort_array(F.array_compact(F.transform(object_ids, build_member)))

    def select_overridden(members: Column) -> Column:
        return F.filter(
            members, lambda member, i: member["name"] == F.get(members, i + 1)["name"]
        )

    object_tokens = F.filter(
        bind_once(token_types, _sort_by_depth),
        lambda token: token["kind"].isin("{", "}", ":"),
    )
    overridden = bind_once(bind_once(object_tokens, collect_members), select_overridden)
    return F.transform(
        overridden,
        lambda member: member.dropFields("name").withField("is_unusable", F.lit(False)),
    )


def _sort_by_depth(token_types: Column) -> Column:
    """Convert a string with one character per token into sorted (``level``, ``place``, ``kind``) structs."""

    def add_depth(token: Column, depth: Column) -> Column:
        return F.struct(
            depth.alias("level"),
            token["place"].alias("place"),
            token["kind"].alias("kind"),
        )

    indexed = F.transform(
        F.split(token_types, ""),
        lambda char, i: F.struct(i.alias("place"), char.alias("kind")),
    )
    return F.sort_array(F.zip_with(indexed, _nesting_depths(token_types), add_depth))


def _nesting_depths(token_types: Column) -> Column:
    """Return the nesting depth of each character. Brackets count as inside the array or object they delimit."""
    open_counts = F.slice(
        _running_count(F.concat(F.lit(" "), token_types), r"(?=[\[{])"),
        2,
        F.length(token_types),
    )
    return F.zip_with(
        open_counts,
        _running_count(token_types, r"(?<=[\]}])"),
        lambda n_opened, n_closed: n_opened - n_closed,
    )


def _running_count(text: Column, boundary_pattern: str) -> Column:
    """Count the matches of the zero-width ``boundary_pattern`` before each character."""
    return F.flatten(
        F.transform(
            F.split(text, boundary_pattern),
            lambda run, i: F.array_repeat(i, F.length(run)),
        )
    )
