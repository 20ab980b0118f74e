"""Building blocks of SQL statements that state, independently of Spark, what
several jobs return. The SQL runs on DuckDB over the same tables, registered as
views under their names, and the tests compare it with the Spark jobs.
"""

from __future__ import annotations

# Plain decimal number text (same rule as the Spark parser).
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
YEAR_MONTH_RE = r"[0-9]{4}-(0?[1-9]|1[0-2])"
DATE_LIKE_RE = r"[0-9]{2,4}[-/][0-9]{1,2}"


def number(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{NUMBER_RE}') THEN TRY_CAST({col} AS DOUBLE) END"


def number_dec(col: str) -> str:
    """The amount as an exact decimal, for sums that do not depend on row order."""
    return f"CASE WHEN regexp_full_match({col}, '{NUMBER_RE}') THEN TRY_CAST({col} AS DECIMAL(38,10)) END"


def trailing_mean_sql(w: int, value: str = "sales", window: str = "w") -> str:
    """(lag 1 + ... + lag w) / w over a named window, the same expression the Spark jobs use."""
    total = " + ".join(f"lag({value}, {k}) OVER {window}" for k in range(1, w + 1))
    return f"(({total}) / {float(w)})"


def number_ok(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, '{NUMBER_RE}'), false)"


def year_month(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{YEAR_MONTH_RE}') THEN make_date("
        f"TRY_CAST(split_part({col}, '-', 1) AS INTEGER), TRY_CAST(split_part({col}, '-', 2) AS INTEGER), 1) END"
    )


def _checked(y: str, m: str, d: str) -> tuple[str, str]:
    first = f"make_date(greatest(least({y}, 9999), 1), greatest(least({m}, 12), 1), 1)"
    valid = f"coalesce(({y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= day(last_day({first}))), false)"
    date = f"CAST({first} + (greatest(least({d}, 31), 1) - 1) AS DATE)"
    return valid, date


def lenient_date(col: str, day_first: bool = False, allow_time: bool = True) -> str:
    t = r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?" if allow_time else ""
    iso = f"(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{t}') OR regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}{t}'))"

    def g(pattern: str) -> str:
        return f"TRY_CAST(regexp_extract({col}, '{pattern}', 1) AS INTEGER)"

    iso_valid, iso_date = _checked(g("^([0-9]{4})[-/]"), g("^[0-9]{4}[-/]([0-9]{1,2})[-/]"), g("^[0-9]{4}[-/][0-9]{1,2}[-/]([0-9]{1,2})"))
    compact = f"regexp_full_match({col}, '[0-9]{{8}}')"
    c_valid, c_date = _checked(
        f"TRY_CAST(substr({col}, 1, 4) AS INTEGER)", f"TRY_CAST(substr({col}, 5, 2) AS INTEGER)", f"TRY_CAST(substr({col}, 7, 2) AS INTEGER)"
    )
    ylast = f"(regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') OR regexp_full_match({col}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}'))"
    a, b, y = g("^([0-9]{1,2})[/.]"), g("^[0-9]{1,2}[/.]([0-9]{1,2})[/.]"), g("([0-9]{4})$")
    fm, fd = (b, a) if day_first else (a, b)
    f_valid, f_date = _checked(y, fm, fd)
    s_valid, s_date = _checked(y, fd, fm)
    return (
        f"CASE WHEN {iso} AND {iso_valid} THEN {iso_date} "
        f"WHEN {compact} AND {c_valid} THEN {c_date} "
        f"WHEN {ylast} AND {f_valid} THEN {f_date} "
        f"WHEN {ylast} AND {s_valid} THEN {s_date} END"
    )


def order_line_records_cte(extra: str = "") -> str:
    """CTE ``records``: cleaned order lines (RowID, category, period, sales, LoadedAt...)."""
    return f"""records AS (
  SELECT * FROM (
    SELECT RowID, coalesce(Category, 'nan') AS category, {year_month('YearMonth')} AS period,
           {number('Sales')} AS sales, {number_dec('Sales')} AS sales_dec, LoadedAt{extra}
    FROM order_lines) r
  WHERE sales IS NOT NULL AND period IS NOT NULL
)"""


PANEL_CTE = """panel AS (
  SELECT category, period, CAST(sum(sales_dec) AS DOUBLE) AS sales, count(*) AS n_rows FROM records GROUP BY category, period
)"""


def features_cte(panel: str = "panel", key: str = "category", value: str = "sales") -> str:
    """CTEs ``win`` (chosen windows) and ``feat`` (feature table) over a panel CTE."""

    def roll(w: int) -> str:
        return f"{trailing_mean_sql(w, value, f'(PARTITION BY {key} ORDER BY period)')} AS r{w}"

    return f"""lens AS (SELECT min(c) AS n FROM (SELECT {key}, count(*) AS c FROM {panel} GROUP BY {key})),
win AS (SELECT n, (3 <= greatest(2, n - 1)) AS use3, (6 <= greatest(2, n - 1)) AS use6,
               NOT ((3 <= greatest(2, n - 1)) OR (6 <= greatest(2, n - 1))) AS use2 FROM lens),
feat0 AS (
  SELECT {key}, period, {value} AS sales, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
         lag({value}, 1) OVER (PARTITION BY {key} ORDER BY period) AS lag_1,
         lag({value}, 2) OVER (PARTITION BY {key} ORDER BY period) AS lag_2,
         lag({value}, 3) OVER (PARTITION BY {key} ORDER BY period) AS lag_3,
         {roll(2)}, {roll(3)}, {roll(6)}
  FROM {panel}),
feat AS (
  SELECT {key}, period, sales, year, month, lag_1, lag_2, lag_3,
         CASE WHEN use2 THEN r2 END AS roll_2, CASE WHEN use3 THEN r3 END AS roll_3, CASE WHEN use6 THEN r6 END AS roll_6
  FROM feat0, win
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
    AND (NOT use2 OR r2 IS NOT NULL) AND (NOT use3 OR r3 IS NOT NULL) AND (NOT use6 OR r6 IS NOT NULL))"""


SPLIT_CTE = """months AS (SELECT DISTINCT period FROM feat),
nt AS (SELECT least(6, greatest(1, CAST(round_even(count(*) * 0.2, 0) AS INTEGER))) AS n_test, count(*) AS m FROM months),
holdout AS (
  SELECT period, pos, m FROM (SELECT period, row_number() OVER (ORDER BY period DESC) AS pos FROM months) x, nt
  WHERE pos <= n_test),
labelled AS (
  SELECT f.*, CASE WHEN f.period >= (SELECT min(period) FROM holdout) THEN 'test' ELSE 'train' END AS split FROM feat f)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
