"""Quote parsing: every vendor layout, dirty values and the current-bar rule."""

from __future__ import annotations

import datetime as dt

import pytest

from tickframe.sources import quotes

FILES_SCHEMA = "file_id bigint, symbol string, header string, received_at timestamp"
LINES_SCHEMA = "file_id bigint, line_no int, line string"
T0 = dt.datetime(2024, 2, 1)

# Made-up vendor deliveries, one per layout; each data line is the same bar.
LAYOUTS = [
    (1, "AAA", "Date,Open,High,Low,Close,Volume", ["2024-01-02,10.0,12.0,9.0,11.0,1000"]),
    (2, "BBB", "Date,Open,High,Low,Close,Adj Close,Volume", ["2024-01-02,10.0,12.0,9.0,11.0,10.5,1000"]),
    (3, "CCC", "Date,Close/Last,Volume,Open,High,Low", ["01/02/2024,$11.00,1000,$10.00,$12.00,$9.00"]),
    (4, "DDD", "Price,Date,Close,High,Low,Open,Volume",
     ["Ticker,,DDD,DDD,DDD,DDD,DDD", "0,2024-01-02,11.0,12.0,9.0,10.0,1000"]),
    (5, "EEE", "Date,Open,High,Low,Close/Last,Volume", ["2024-01-02 00:00:00-05:00,10.0,12.0,9.0,11.0,1000"]),
]


def _frames(spark, deliveries):
    files = [(fid, sym, header, T0 + dt.timedelta(hours=fid)) for fid, sym, header, _ in deliveries]
    lines = [(fid, i + 2, line) for fid, _, _, ls in deliveries for i, line in enumerate(ls)]
    return spark.createDataFrame(lines, LINES_SCHEMA), spark.createDataFrame(files, FILES_SCHEMA)


def test_every_layout_gives_the_same_bar(spark):
    lines, files = _frames(spark, LAYOUTS)
    bars = quotes.clean_bars(lines, files).orderBy("symbol").collect()
    assert [b.symbol for b in bars] == ["AAA", "BBB", "CCC", "DDD", "EEE"]
    for b in bars:
        assert b.date == dt.date(2024, 1, 2)
        assert (b.open, b.high, b.low, b.close, b.volume) == (10.0, 12.0, 9.0, 11.0, 1000.0)


def test_dirty_lines_are_rejected_with_reasons(spark):
    deliveries = [(7, "ZZZ", "Date,Open,High,Low,Close,Volume", [
        "2024-01-02,N/A,12,9,11,100",            # missing open
        '2024-01-03,"$1,234.50",12,9,11,100',     # thousands comma: not a decimal
        "2024-01-04,12d,12,9,11,100",             # trailing letter
        "2024-01-05,,12,9,11,100",                # empty value
        "2024-13-45,10,12,9,11,100",              # unreadable date
        "Jan 2 2024,10,12,9,11,100",              # unreadable date
        "   ",                                    # blank
        "2024-01-08,10,12,9,11",                  # too few fields
        "2024-01-09,NaN,12,9,11,100",             # NaN is missing
        " 2024-01-10 , 10 , 12 , 9 , 11 , 123.0 ",  # padded fields are fine
        "2024-01-11 00:00:00+09:00,1e1,12,9,11,100",  # offset keeps the written day
    ])]
    lines, files = _frames(spark, deliveries)
    parsed = quotes.parse_lines(lines, files)
    reasons = {r.line_no: r.reason for r in quotes.line_errors(parsed).collect()}
    assert reasons == {2: "missing_value", 3: "missing_value", 4: "missing_value", 5: "missing_value",
                       6: "bad_date", 7: "bad_date", 8: "blank", 9: "missing_value", 10: "missing_value"}
    bars = {b.date: b for b in quotes.current_bars(parsed).collect()}
    assert set(bars) == {dt.date(2024, 1, 10), dt.date(2024, 1, 11)}
    assert bars[dt.date(2024, 1, 10)].volume == 123.0
    assert bars[dt.date(2024, 1, 11)].open == 10.0


def test_quoted_dollar_price_below_a_thousand_parses(spark):
    deliveries = [(8, "QQQ", "Date,Close/Last,Volume,Open,High,Low", ['06/05/2025,"$999.50",10,$1,$1000,$0.5'])]
    lines, files = _frames(spark, deliveries)
    (bar,) = quotes.clean_bars(lines, files).collect()
    assert bar.date == dt.date(2025, 6, 5) and bar.close == 999.5 and bar.high == 1000.0


def test_latest_file_wins_then_file_id_then_line(spark):
    rows = [
        (1, "AAA", "Date,Open,High,Low,Close,Volume", ["2024-01-02,1,1,1,1,1"]),
        (2, "AAA", "Date,Open,High,Low,Close,Volume", ["2024-01-02,2,2,2,2,2"]),
    ]
    lines, files = _frames(spark, rows)
    (bar,) = quotes.clean_bars(lines, files).collect()
    assert bar.close == 2.0 and bar.file_id == 2
    # Same arrival time: the larger file_id wins; within a file the later line.
    same_time = spark.createDataFrame([(1, "AAA", "Date,Open,High,Low,Close,Volume", T0),
                                       (2, "AAA", "Date,Open,High,Low,Close,Volume", T0)], FILES_SCHEMA)
    lines = spark.createDataFrame([(2, 2, "2024-01-02,5,5,5,5,5"), (2, 3, "2024-01-02,6,6,6,6,6"),
                                   (1, 9, "2024-01-02,7,7,7,7,7")], LINES_SCHEMA)
    (bar,) = quotes.clean_bars(lines, same_time).collect()
    assert bar.close == 6.0


def test_bad_line_never_replaces_a_bar(spark):
    rows = [
        (1, "AAA", "Date,Open,High,Low,Close,Volume", ["2024-01-02,1,1,1,1,1"]),
        (2, "AAA", "Date,Open,High,Low,Close,Volume", ["2024-01-02,N/A,2,2,2,2"]),
    ]
    lines, files = _frames(spark, rows)
    (bar,) = quotes.clean_bars(lines, files).collect()
    assert bar.close == 1.0


def test_two_header_rows_skip_headers_and_keep_repeats(spark):
    rows = [(4, "DDD", "Price,Date,Close,High,Low,Open,Volume", [
        "Ticker,,DDD,DDD,DDD,DDD,DDD",
        "0,2024-01-02,11.0,12.0,9.0,10.0,1000",
        "Price,Date,Close,High,Low,Open,Volume",
        "Ticker,,DDD,DDD,DDD,DDD,DDD",
        "0,2024-01-02,11.0,12.0,9.0,10.0,1000",
    ])]
    lines, files = _frames(spark, rows)
    parsed = quotes.parse_lines(lines, files)
    assert quotes.line_errors(parsed).count() == 0
    assert quotes.two_header_rows(parsed).count() == 2
    assert quotes.current_bars(parsed).count() == 1


@pytest.mark.parametrize("text,ok", [("12.5", True), ("-3", True), ("+4.", True), (".5", True),
                                     ("1e-3", True), ("NaN", False), ("12d", False), ("1,2", False),
                                     ("", False), ("Infinity", False)])
def test_decimal_pattern(spark, text, ok):
    from tickframe.functions.columns import parse_decimal

    (row,) = spark.createDataFrame([(text,)], "t string").select(parse_decimal("t").alias("v")).collect()
    assert (row.v is not None) == ok


def test_lines_are_parsed_once_for_all_later_readers(spark, tmp_path):
    from tickframe.plans import market

    # Made-up deliveries in a folder that no job has read yet.
    lines, files = _frames(spark, LAYOUTS)
    lines.write.parquet(str(tmp_path / "quote_lines.parquet"))
    files.write.parquet(str(tmp_path / "quote_files.parquet"))
    first, again = (market.load_bars(spark, str(tmp_path)) for _ in range(2))
    assert first.count() == 5 and again.inputFiles() == first.inputFiles()
    assert not any("quote_lines" in path for path in again.inputFiles())


@pytest.mark.parametrize("line", ["2024-01-02, 10.0\t,12.0,9.0,11.0,1000", '"2024-01-02",10.0,"12.0" ,9.0,"$11.0",1000'])
def test_fields_are_read_alike_with_and_without_quotes(spark, line):
    lines, files = _frames(spark, [(1, "AAA", "Date,Open,High,Low,Close,Volume", [line])])
    (bar,) = quotes.clean_bars(lines, files).collect()
    assert (bar.date, bar.open, bar.high, bar.close, bar.volume) == (dt.date(2024, 1, 2), 10.0, 12.0, 11.0, 1000.0)
