"""Reading delivered CSV order files and storing the feature table."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from weekcast.plans import forecast
from weekcast.plans.series import daily_lines
from weekcast.sources.feature_store import read_features, write_features

# A made-up order file with reordered columns, a blank date, a parenthesised
# quantity, a trailing blank in a code and a line that repeats another.
CSV_TEXT = """Order_Demand,Date,Warehouse,Product_Code,Product_Category
100,2016/1/4,Whse_A,Product_0001,Category_001
(50),2016/1/4,Whse_A,Product_0001,Category_001
999,,Whse_A,Product_0001,Category_001
30,2016/1/20,Whse_A ,Product_0001,Category_001
100,2016/1/4,Whse_A,Product_0001,Category_001
"""


def test_feature_table_round_trips_through_csv(spark, sf0001):
    features = forecast.stored_features(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="run-")
    write_features(features, folder, fmt="csv")
    write_features(features, folder, fmt="csv")
    back = read_features(spark, folder, fmt="csv")
    assert [f.dataType.simpleString() for f in back.schema] == [f.dataType.simpleString() for f in features.schema]
    assert back.count() == features.count()
    assert back.exceptAll(features.select(*back.columns)).count() == 0
