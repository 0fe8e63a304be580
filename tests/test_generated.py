"""The generated range and its increment."""

from emberline.sources.generated import increment, number_range
from emberline.sources.pickups import named_fields


def test_range_increment(spark):
    out = increment(number_range(spark)).collect()
    assert [r.value for r in out] == list(range(2, 101))
    assert sum(r.value for r in out) == 5049


def test_named_fields(spark):
    df = spark.createDataFrame([("a", "1", "2", "b")], "_c0 string, _c1 string, _c2 string, _c3 string")
    assert named_fields(df).columns == ["dt", "lat", "lon", "base"]
