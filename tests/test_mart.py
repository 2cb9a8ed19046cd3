"""The mart queries against their reference SQL, on the generated tables."""

import pytest

from feedmart.operators import mart
from feedmart.operators.registry import Source


def test_source_columns_are_planned_without_an_aggregate_per_source(spark, capsys):
    sources = [Source(name, i, prefix) for i, (name, prefix) in enumerate(
        [("wire", "wire"), ("Wire", "Wire_1"), *((f"s{k}", f"s{k}") for k in range(40))])]
    categories = spark.createDataFrame([(1, "A"), (2, "B")],
                                       "category_id long, category_name string")
    grain = spark.createDataFrame(
        [(1, "wire", 5, 1), (1, "Wire", 7, 0), (1, "s39", 2, 2), (1, "s39", 3, 0)],
        "category_id long, source string, n long, n_last_day long")
    pairs = mart.category_source_counts(spark, grain, categories, sources)
    wide = mart.source_pivot(pairs, categories, sources)
    first, second = (r.asDict() for r in wide.orderBy("category_id").collect())
    assert {c: n for c, n in first.items() if n} == {
        "category_id": 1, "wire_total_count": 5, "wire_last_day_count": 1,
        "Wire_1_total_count": 7, "s39_total_count": 5, "s39_last_day_count": 2}
    assert set(second.values()) == {2, 0} and len(second) == 1 + 2 * len(sources)
    wide.explain()
    # With thousands of sources, such a plan takes longer than the job.
    assert "CASE WHEN (source" not in capsys.readouterr().out
