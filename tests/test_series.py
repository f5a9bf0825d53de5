"""Yearly series: strict text conversion, extent, name domain, overlay and rescaling."""

import os

from meterline import schemas as S
from meterline.operators import series as SR
from meterline.operators.ranking import global_row_number
from meterline.sources.csv_series import read_series_csv

# Lines made up for the test: (line_no, year, name, age) as CSV text.
LINES = [
    (1, "1991", "Zoë", "17"),
    (2, "2020", "Ada", "46"),
    (3, "2049", "Zoë", "n/a"),
]


def _typed(spark, lines=LINES):
    return SR.typed_series(spark.createDataFrame(lines, S.SERIES_TEXT_SCHEMA))


def test_text_cells_convert_strictly(spark):
    lines = [(1, " 1998 ", "a", "23.0"), (2, "19x8", "b", ""), (3, None, None, "-1"), (4, "+2001", "c", "130"),
             (5, "99999999999", "d", " 7 ")]
    got = {r.line_no: (r.year, r.age) for r in _typed(spark, lines).collect()}
    assert got == {1: (1998, None), 2: (None, None), 3: (None, -1), 4: (2001, 130), 5: (None, 7)}


def test_chart_points_match_the_worked_example(spark):
    pts = {(r.line_no, r.series): (r.age, r.x, r.y) for r in SR.chart_points(_typed(spark)).collect()}
    assert pts[(1, "observed")] == (17, 0.0, 550.0)
    assert pts[(2, "observed")] == (46, 365.0, 0.0)
    assert pts[(3, "observed")] == (None, 730.0, None)
    assert pts[(1, "baseline")] == (17, 0.0, 550.0)
    assert pts[(2, "baseline")] == (46, 365.0, 0.0)
    assert pts[(3, "baseline")] == (75, 730.0, -550.0)


def test_extent_domain_and_single_line(spark):
    typed = _typed(spark)
    assert tuple(SR.year_extent(typed).first()) == (1991, 2049)
    dom = sorted((r.position, r.name, r.first_seen) for r in SR.name_domain(typed).collect())
    assert dom == [(1, "Zoë", 1), (2, "Ada", 2)]
    one = SR.rescale_series(_typed(spark, LINES[:1])).first()
    assert one.x == 365.0


def test_global_row_number_across_buckets(spark):
    df = spark.createDataFrame([(k,) for k in [5, 1, 900, 33, 34, 2000, 7]], "k long")
    got = [r.n for r in global_row_number(df, "k", "n", bucket_width=10).orderBy("k").collect()]
    assert got == list(range(1, 8))


def test_csv_reader_numbers_lines_in_file_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "data.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("year,name,age\n")
        for i in range(1, 2001):
            f.write(f"{1990 + i % 30},Name {i % 7},{18 + i % 8}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_series_csv(spark, path)
        rows = {r.line_no: r for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == list(range(1, 2001))
    assert all(rows[i].name == f"Name {i % 7}" and rows[i].year == str(1990 + i % 30) for i in rows)


def test_extreme_integers_do_not_overflow(spark):
    lines = [(1, "-2147483648", "a", "2147483647"), (2, "2147483647", "b", "-2147483648")]
    typed = _typed(spark, lines)
    base = {r.line_no: r.baseline_age for r in SR.baseline_age(typed).collect()}
    assert base == {1: None, 2: 2147483647 - 1974}
    pts = {r.line_no: (r.x, r.y) for r in SR.rescale_series(typed).collect()}
    assert pts[1][0] == 0.0 and pts[2][0] == 730.0
    assert pts[1][1] < 0 < pts[2][1]
