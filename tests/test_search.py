"""Model choice and the validation report on a hand-made score table."""

from __future__ import annotations

import pytest
from weekcast.plans.forecast import KEYS, dealt_rows

SCHEMA = "model string, candidate int, params map<string,string>, fold int, msle double, fit_seconds double"


def test_training_rows_are_dealt_to_several_tasks(spark):
    """One part would leave every fit to a single task."""
    rows = spark.range(200).selectExpr("concat('Product_', id % 40) as product_code", "'c' as product_category",
                                       "date_add(date'2016-01-03', cast(7 * (id div 40) as int)) as week_end").coalesce(1)
    dealt = dealt_rows(rows, "dealt_rows_test")
    assert len(dealt.inputFiles()) > 4
    assert sorted(dealt.select(*KEYS).collect()) == sorted(rows.select(*KEYS).collect())
