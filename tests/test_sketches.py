"""Profiles merged from monthly summaries, against the rows themselves."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablescrub.plans import sketches

from .conftest import duck_views

VALUES = r"""
WITH t AS (SELECT CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                  THEN strftime(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') END AS month, price, freight_value
           FROM order_lines),
v AS (SELECT month, 'price' AS name, price AS x FROM t UNION ALL SELECT month, 'freight_value', freight_value FROM t)
SELECT period, name, list(x) FILTER (x IS NOT NULL AND NOT isnan(x))
FROM (SELECT unnest([month, month[:4], 'all']) AS period, name, x FROM v) WHERE period IS NOT NULL GROUP BY 1, 2"""


def assert_profile(row, values):
    values = np.array(values if values is not None else [], float)
    assert row.n == len(values)
    if not len(values):
        assert row.n_distinct == 0 and {row["mean"], row["min"], row["max"], row.p25, row.p50, row.p75} == {None}
        return
    assert math.isclose(row["mean"], values.mean()) and (row["min"], row["max"]) == (values.min(), values.max())
    assert abs(row.n_distinct - len(set(values))) <= 0.05 * len(set(values))
    for q, found in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        low, high = np.quantile(values, [q - 0.01, q + 0.01])
        assert low - 1e-9 <= found <= high + 1e-9


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_profiles_stay_within_their_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = {(p, c): v for p, c, v in duck_views(path).execute(VALUES).fetchall()}
    found = sketches.line_profiles(spark, path).collect()
    assert {(r.period, r.column_name) for r in found} == set(expected) and len(found) == len(expected)
    for row in found:
        assert_profile(row, expected[row.period, row.column_name])


def test_batches_add_up_and_count_once(spark, tmp_path):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 7 > 0, F.make_date(F.lit(2017) + F.col("id").cast("int") % 2, F.lit(3), F.lit(1))).alias("day"),
        F.sqrt("id").alias("x"),
        F.lit(None).cast("double").alias("nothing"),
    )
    store = str(tmp_path / "store")
    for name, part in (("a", rows.where("x < 100")), ("b", rows.where("x >= 100"))):
        sketches.add_batch(part, F.col("day"), ["x", "nothing"], store, name)
    with pytest.raises(AnalysisException):
        sketches.add_batch(rows, F.col("day"), ["x"], store, "b")
    found = {(r.period, r.column_name): r for r in sketches.period_profiles(spark, store).collect()}
    assert {p for p, _ in found} == {"2017-03", "2018-03", "2017", "2018", "all"}
    ids = np.arange(60_000)
    assert_profile(found["all", "x"], np.sqrt(ids))
    assert_profile(found["2018", "x"], np.sqrt(ids[(ids % 7 > 0) & (ids % 2 == 1)]))
    assert_profile(found["2017-03", "nothing"], None)
