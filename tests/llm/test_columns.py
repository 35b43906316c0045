"""Tests that input columns don't collide with an operator's internal columns, even in lambdas."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from forumlake.llm.boilerplate import remove_boilerplate
from forumlake.llm.mixing import with_topics
from forumlake.llm.personal_data import sanitise
from forumlake.llm.quality_rules import LikelihoodRatio, judge_quality
from tests.llm.corpus import make_full_docs_df, random_text


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (remove_boilerplate, ["source", 2]),
        (sanitise, []),
        (with_topics, []),
        (judge_quality, [LikelihoodRatio((5, -5))]),
    ],
)
def test_internal_column_name_collisions_do_not_affect_output(
    spark, operator, arguments
):
    # The email address is synthetic.
    rows = [
        (n, f"menu\n{random_text(n)} p{n}@example.org", "en", str(n)) for n in range(3)
    ]
    docs_df = make_full_docs_df(spark, rows)
    expected_df = operator(docs_df, *arguments)
    module_source = inspect.getsource(inspect.getmodule(operator))
    candidate_names = {
        "".join(groups)
        for groups in re.findall(r'"([a-z_]+)"|\b([a-z_]+)=', module_source)
    }
    extra_columns = dict.fromkeys(
        sorted(candidate_names - set(expected_df.columns)), F.lit(["extra"])
    )

    actual_rows = sorted(
        operator(docs_df.withColumns(extra_columns), *arguments).collect()
    )
    assert [
        tuple(row[name] for name in expected_df.columns) for row in actual_rows
    ] == sorted(expected_df.collect())
    assert all(row[name] == ["extra"] for row in actual_rows for name in extra_columns)
