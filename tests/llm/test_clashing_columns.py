"""Extra columns may have the names of those that an operator adds."""

import pytest

from farebox.llm.license_scan import scan_licenses
from farebox.llm.line_templates import drop_recurring_lines
from farebox.llm.mixing import mix_sources
from farebox.llm.resampling import resample
from farebox.llm.sharding import shard_records

OPERATORS = [
    lambda df: scan_licenses(df, "text"),
    lambda df: mix_sources(df, "key", "source", "size"),
    lambda df: resample(df, "key", "text", df.select("key"), df.columns),
    lambda df: shard_records(df, "key", [1.0, 1.0]),
    lambda df: drop_recurring_lines(df, "key", "text"),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_added_columns_replace_those_of_the_same_name(spark, operator):
    df = spark.createDataFrame([(1, "the MIT license", "s", 3), (2, None, "s", 0)], "key long, text string, source string, size long")
    added = operator(df)
    names = [c for c in added.columns if c not in df.columns]
    clashing = df.selectExpr("*", *[f"'mine' as {name}" for name in names])
    again = operator(clashing)
    assert len(set(again.columns)) == len(again.columns)
    assert sorted(map(str, again.select(*added.columns).collect())) == sorted(map(str, added.collect()))
