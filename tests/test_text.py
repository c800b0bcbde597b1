"""Tests for normalizing the case, surrounding spaces and Unicode composition of names."""

from playmart.functions.text import normalize_unicode


def test_normalizes_names_without_python_udf(spark):
    expected = {
        None: None,
        "": "",
        " Plain ": "plain",
        "CAFE\u0301 ": "caf\u00e9",
        "Caf\u00e9": "caf\u00e9",
        "a\u0302\u0323": "\u1ead",
        "\u1112\u1161\u11ab": "\ud55c",
        "\ufb01ve \U0001f3b5": "\ufb01ve \U0001f3b5",
    }
    normalized_df = spark.createDataFrame(
        [(name,) for name in expected], "name string"
    ).select("name", normalize_unicode("name"))
    assert dict(normalized_df.collect()) == expected
    assert (
        "EvalPython"
        not in normalized_df._jdf.queryExecution().executedPlan().toString()
    )
