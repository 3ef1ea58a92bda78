"""CSV text split into records."""

from pitchtab.functions.csv_records import split_records
from pitchtab.operators.archive import NUMBER_TEXT


def test_records_on_odd_text(spark):
    long = "x" * 200_000
    assert split_records('a,b\r\n"1\r2",3\rz\n\n"p""q\nr",' + long) == [
        ["a", "b"], ["1\r2", "3\rz"], [], ['p"q\nr', long],
    ]
    rows = spark.createDataFrame([("12",), ("12\n",), ("-.5",), ("1,2",)], "v string").where(f"v rlike r'{NUMBER_TEXT}'")
    assert sorted(r.v for r in rows.collect()) == ["-.5", "12"]
