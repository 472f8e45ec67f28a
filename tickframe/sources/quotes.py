"""Quote files as vendors deliver them, parsed into daily bars.

A delivered CSV file is stored as one ``quote_files`` row (symbol, header,
arrival time) and one ``quote_lines`` row per line after the header. The
header fixes the layout, so it is resolved once per file into column
positions and joined to the lines; every line is then parsed with built-in
expressions (``from_csv`` honours CSV quoting). Lines that yield no bar keep
a reason for the quarantine table.

Several files may carry the same (symbol, date). The current bar is the line
from the latest received file, then the larger ``file_id``, then the larger
``line_no``. It is chosen with a grouped ``max_by`` on (symbol, date), which
Spark combines map-side before the shuffle, so a symbol that is downloaded
over and over adds little shuffle volume and no single hot task: the group
key is a single day of a single symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import parse_day, parse_decimal

BAR_COLUMNS = ("open", "high", "low", "close", "volume")
BARS_SCHEMA = ("symbol string, date date, open double, high double, low double, "
               "close double, volume double, file_id bigint")

# A comma and the field after it; a quoted field may hold commas.
_FIELD = r',(\s*"(?:[^"]|"")*+"[^,]*|[^,]*)'

# Layout of two-header exports, read by position: index, date, close, high,
# low, open, volume (1-based positions of the fields named below).
TWO_HEADER_POSITIONS = {"date": 2, "close": 3, "high": 4, "low": 5, "open": 6, "volume": 7}
# First fields that mark the two header rows of such exports.
TWO_HEADER_MARKERS = ("Price", "Ticker")


def split_fields(line: F.Column) -> F.Column:
    """The raw comma-separated fields of a line; a comma inside quotes does not split."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def plain_field(raw: F.Column) -> F.Column:
    """A field without the blanks and quotes around it."""
    raw = F.btrim(raw, F.lit(" \t"))
    inner = F.regexp_replace(F.regexp_extract(raw, r'^"((?:[^"]|"")*)"', 1), '""', '"')
    return F.when(raw.startswith('"'), inner).otherwise(raw)


def file_layouts(files: DataFrame) -> DataFrame:
    """One row per file with the 1-based position of each bar field in its lines.

    Names are looked up in the header (``Close`` or ``Close/Last`` is the
    close; ``Adj Close`` is never used). Files whose header starts with
    ``Price,`` are two-header exports and are read by position.
    """
    names = F.transform(split_fields(F.col("header")), lambda x: F.trim(plain_field(x)))
    two_header = F.col("header").startswith("Price,")

    def pos(*labels: str) -> F.Column:
        found = [F.nullif(F.array_position(names, lab), F.lit(0)) for lab in labels]
        return F.coalesce(*found).cast("int")

    by_name = {
        "date": pos("Date"), "open": pos("Open"), "high": pos("High"),
        "low": pos("Low"), "close": pos("Close", "Close/Last"), "volume": pos("Volume"),
    }
    cols = [F.when(two_header, F.lit(TWO_HEADER_POSITIONS[k])).otherwise(v).alias(f"p_{k}")
            for k, v in by_name.items()]
    return files.select("file_id", "symbol", "received_at", two_header.alias("two_header"), *cols)


def parse_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse every quote line against its file's layout.

    Returns file_id, line_no, symbol, received_at, two_header, date, the five
    values, ``is_header`` (a header row of a two-header export) and
    ``reason`` (NULL for a line that yields a bar, else ``blank``,
    ``bad_date`` or ``missing_value``, the first that applies).
    """
    # Each step is used several times by the next one and computed once. Only lines with a
    # quote need the pattern that honours quoting.
    line = F.col("line")
    fields = F.when(line.contains('"'), F.transform(split_fields(line), plain_field)).otherwise(F.split(line, ",", -1))
    parsed = lines.withColumn("fields", fields).join(file_layouts(files), "file_id")
    texts = [F.btrim(F.get("fields", F.col(f"p_{k}") - 1), F.lit(" \t")).alias(f"t_{k}") for k in ("date", *BAR_COLUMNS)]
    parsed = parsed.select("file_id", "line_no", "symbol", "received_at", "two_header", "line", *texts)

    values = {k: parse_decimal(f"t_{k}") for k in BAR_COLUMNS}
    first = F.trim(F.substring_index(line, ",", 1))
    is_header = F.col("two_header") & first.isin(*TWO_HEADER_MARKERS)
    blank = F.coalesce(line, F.lit("")).rlike(r"^\s*$")
    day = parse_day("t_date")
    any_missing = F.lit(False)
    for k in BAR_COLUMNS:
        any_missing = any_missing | F.col(k).isNull()
    reason = (F.when(F.col("is_header"), F.lit("header"))
              .when(F.col("blank"), F.lit("blank"))
              .when(F.col("date").isNull(), F.lit("bad_date"))
              .when(any_missing, F.lit("missing_value")))
    base = parsed.select("file_id", "line_no", "symbol", "received_at", "two_header", "line",
                         is_header.alias("is_header"), blank.alias("blank"), day.alias("date"),
                         *[v.alias(k) for k, v in values.items()])
    out_cols = [c for c in base.columns if c != "blank"]
    # The one-row generator is a barrier for filter pushdown: a filter on
    # ``reason`` is evaluated on the parsed rows instead of being copied,
    # parser and all, into the join below.
    row = F.struct(*[F.col(c) for c in out_cols], reason.alias("reason"))
    return base.select(F.inline(F.array(row)))


def current_bars(parsed: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the line of the latest received file wins."""
    good = parsed.where(F.col("reason").isNull())
    bar = F.struct(*[F.col(k) for k in BAR_COLUMNS], F.col("file_id"))
    rank = F.struct("received_at", "file_id", "line_no")
    return (good.groupBy("symbol", "date")
            .agg(F.max_by(bar, rank).alias("b"))
            .select("symbol", "date", *[F.col(f"b.{k}").alias(k) for k in BAR_COLUMNS],
                    F.col("b.file_id").alias("file_id")))


def clean_bars(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Quote lines and files to current daily bars (symbol, date, OHLCV, file_id)."""
    return current_bars(parse_lines(lines, files))


def line_errors(parsed: DataFrame) -> DataFrame:
    """Lines that yield no bar, with the reason; two-header header rows are not errors."""
    return (parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "header"))
            .select("file_id", "line_no", "symbol", "reason"))


def two_header_rows(parsed: DataFrame) -> DataFrame:
    """Every readable data line of two-header exports, nothing merged."""
    return (parsed.where(F.col("two_header") & F.col("reason").isNull())
            .select("file_id", "line_no", "symbol", "date", *BAR_COLUMNS))


# DuckDB statements stating what the parser returns, over views named
# quote_files and quote_lines; they test the Spark jobs with an independent
# engine. PARSED_LINES_SQL classifies every line; the statements below select from it.
PARSED_LINES_SQL = r"""
WITH layout AS (
  SELECT file_id, symbol, received_at, starts_with(header, 'Price,') AS two_header,
         list_transform(string_split(header, ','), lambda x: trim(x)) AS hf
  FROM quote_files),
pos AS (
  SELECT file_id, symbol, received_at, two_header,
    CASE WHEN two_header THEN 2 ELSE nullif(list_position(hf, 'Date'), 0) END AS p_date,
    CASE WHEN two_header THEN 6 ELSE nullif(list_position(hf, 'Open'), 0) END AS p_open,
    CASE WHEN two_header THEN 4 ELSE nullif(list_position(hf, 'High'), 0) END AS p_high,
    CASE WHEN two_header THEN 5 ELSE nullif(list_position(hf, 'Low'), 0) END AS p_low,
    CASE WHEN two_header THEN 3 ELSE coalesce(nullif(list_position(hf, 'Close'), 0),
                                              nullif(list_position(hf, 'Close/Last'), 0)) END AS p_close,
    CASE WHEN two_header THEN 7 ELSE nullif(list_position(hf, 'Volume'), 0) END AS p_volume
  FROM layout),
split AS (
  SELECT l.file_id, l.line_no, l.line, p.*,
    list_transform(regexp_extract_all(l.line, '(?:^|,)(\s*"(?:[^"]|"")*"\s*|[^,]*)', 1),
      lambda x: CASE WHEN regexp_matches(trim(x), '^".*"$')
                THEN replace(trim(x)[2:-2], '""', '"') ELSE trim(x) END) AS f
  FROM quote_lines l JOIN pos p USING (file_id)),
typed AS (
  SELECT file_id, line_no, symbol, received_at, two_header, line, f,
    CASE WHEN regexp_matches(trim(f[p_date]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(substr(trim(f[p_date]), 1, 10), '%Y-%m-%d')::DATE
         WHEN regexp_matches(trim(f[p_date]), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
         THEN try_strptime(trim(f[p_date]), '%m/%d/%Y')::DATE END AS date,
    list_transform([f[p_open], f[p_high], f[p_low], f[p_close], f[p_volume]],
      lambda x: CASE WHEN regexp_matches(regexp_replace(trim(x), '^\$', ''),
                                    '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(regexp_replace(trim(x), '^\$', '') AS DOUBLE) END) AS v
  FROM split),
classified AS (
  SELECT *,
    CASE WHEN two_header AND trim(f[1]) IN ('Price', 'Ticker') THEN 'header'
         WHEN regexp_full_match(coalesce(line, ''), '[[:space:]]*') THEN 'blank'
         WHEN date IS NULL THEN 'bad_date'
         WHEN v[1] IS NULL OR v[2] IS NULL OR v[3] IS NULL OR v[4] IS NULL OR v[5] IS NULL THEN 'missing_value'
    END AS reason
  FROM typed)"""

CLEAN_QUOTES_SQL = PARSED_LINES_SQL + r""",
good AS (SELECT * FROM classified WHERE reason IS NULL)
SELECT symbol, date,
  arg_max(v[1], (received_at, file_id, line_no)) AS open,
  arg_max(v[2], (received_at, file_id, line_no)) AS high,
  arg_max(v[3], (received_at, file_id, line_no)) AS low,
  arg_max(v[4], (received_at, file_id, line_no)) AS close,
  arg_max(v[5], (received_at, file_id, line_no)) AS volume,
  arg_max(file_id, (received_at, file_id, line_no)) AS file_id
FROM good GROUP BY symbol, date
"""

QUOTE_LINE_ERRORS_SQL = PARSED_LINES_SQL + r"""
SELECT file_id, line_no, symbol, reason FROM classified WHERE reason IS NOT NULL AND reason <> 'header'
"""

READ_TWO_HEADER_QUOTES_SQL = PARSED_LINES_SQL + r"""
SELECT file_id, line_no, symbol, date, v[1] AS open, v[2] AS high, v[3] AS low, v[4] AS close, v[5] AS volume
FROM classified WHERE two_header AND reason IS NULL
"""
