"""Test the wide site table, whose schema is inferred from the data."""

import pytest

from tests.helpers import replies, make_reply, values
from yieldloom.feeds.site_columns import (
    FIELD_METADATA_KEY,
    unpivot_added_columns,
    column_names,
    write_wide_table,
)


def test_non_numeric_value_in_any_poll_infers_string_column(spark, tmp_path):
    first_body = '{"A": {"apy": 1, "n": " 2.5 ", "N": 7, "batch_id": "inf", "a.b`": [1, NaN], "": ""}, "B": {}, "tvl": 3}'
    second_body = '{"A": {"n": "", "N": "7%", "batch_id": 1e-30, "a.b`": NaN, "": "Inf"}, "C": {"N": "Inf", "": true}}'
    write_wide_table(
        replies(
            spark, make_reply("site", 1, first_body), make_reply("site", 2, second_body)
        ),
        f"{tmp_path}/wide",
    )
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    types = {
        column.metadata[FIELD_METADATA_KEY]: column.dataType.simpleString()
        for column in wide_df.schema
        if column.metadata
    }
    assert types == {
        "n": "double",
        "N": "string",
        "batch_id": "double",
        "a.b`": "string",
        "": "string",
    }
    assert dict(wide_df.dtypes)["apy"] == "decimal(20,6)"
    assert values(wide_df, "batch_id", "asset") == [
        (1, "A"),
        (1, "B"),
        (1, "tvl"),
        (2, "A"),
        (2, "C"),
    ]
    assert values(
        unpivot_added_columns(wide_df),
        "field",
        "batch_id",
        "number_value",
        "text_value",
    ) == [
        ("", 1, None, ""),
        ("", 2, None, "true"),
        ("N", 1, None, "7"),
        ("N", 2, None, "7%"),
        ("a.b`", 1, None, "[1,NaN]"),
        ("batch_id", 2, 1e-30, None),
        ("n", 1, 2.5, None),
    ]


def test_only_invalid_or_colliding_field_names_are_renamed():
    [generated_name] = column_names(["a b"], []).values()
    names = column_names(
        ["slash_num", "Fee", "fee", "TVL", "a b", "a_b", generated_name, "x" * 99],
        ["tvl"],
    )
    assert [field for field, name in names.items() if field == name] == [
        "slash_num",
        "a_b",
    ]
    assert len({name.lower() for name in names.values()}) == len(names)


def test_exceeding_column_limit_raises_instead_of_truncating(spark, tmp_path):
    with pytest.raises(ValueError, match="more than 2"):
        write_wide_table(
            replies(spark, make_reply("site", 1, {"A": dict.fromkeys("abc", 1)})),
            f"{tmp_path}/wide",
            2,
        )
    assert not (tmp_path / "wide").exists()
