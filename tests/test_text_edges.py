"""Text that looks like a valid value, and quoted fields of text extracts. All values are made up for the tests."""

from millrun.functions import parsing
from millrun.sources.extracts import read_csv_extract


def test_a_line_break_after_a_value_makes_it_unreadable(spark):
    rows = spark.createDataFrame([("12", "01/08/2024"), ("12\n", "01/08/2024\n")], "n string, d string")
    got = rows.select(parsing.number("n"), parsing.integer("n"), parsing.day("d")).collect()
    assert None not in got[0] and list(got[1]) == [None] * 3


def test_quoted_fields_lose_their_quotes(spark, scratch):
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as f:
        f.write('a;b\n"pipe 1/2"" long; steel";x\n')
    assert [tuple(r) for r in read_csv_extract(spark, f"{scratch}/a.csv").collect()] == [('pipe 1/2" long; steel', "x")]
