r"""Reference SQL (DuckDB dialect) for the jobs in :mod:`sectorlens.plans.jobs`.

Each constant is one complete query over the landed tables registered as
views under their own names (``stock_lines``, ``index_lines``,
``listings``, ``tracked_indices``) and computes what the job of the same
name computes.  They are written independently of the Spark code - CSV
fields are split by protecting commas inside quoted segments, prices are
parsed into integer cents and rounding uses integer arithmetic - so that the
tests can compare both.  Doubles are produced by the same operations in the
same order as the Spark code, so unrounded values agree to the last bit
where the inputs do.
"""

from __future__ import annotations

_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _fields(text: str) -> str:
    """CSV fields of ``text`` as a list, honouring double quotes."""
    protect = (
        f"array_to_string(list_transform(regexp_extract_all({text}, '\"[^\"]*\"|[^\"]+|\"'), "
        "lambda s: CASE WHEN s[1] = '\"' THEN replace(s, ',', chr(1)) ELSE s END), '')"
    )
    return (
        f"list_transform(string_split({protect}, ','), lambda f: CASE "
        "WHEN length(f) >= 2 AND f[1] = '\"' AND f[length(f)] = '\"' "
        "THEN replace(replace(substr(f, 2, length(f) - 2), chr(1), ','), '\"\"', '\"') "
        "ELSE replace(f, chr(1), ',') END)"
    )


def _date(v: str) -> str:
    return (
        "CASE "
        f"WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN CAST(try_strptime({v}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({v}, '\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}}') THEN CAST(try_strptime({v}, '%d-%b-%Y') AS DATE) "
        f"WHEN regexp_full_match({v}, '\\d{{2}} [A-Za-z]{{3}} \\d{{4}}') THEN CAST(try_strptime({v}, '%d %b %Y') AS DATE) "
        "END"
    )


def _cents(v: str) -> str:
    body = f"ltrim({v}, '+-')"
    frac = f"(split_part({body}, '.', 2) || '000')"
    c = (
        f"(CASE WHEN {v}[1] = '-' THEN -1 ELSE 1 END) * "
        f"(TRY_CAST(split_part({body}, '.', 1) AS HUGEINT) * 100 "
        f"+ CAST(substr({frac}, 1, 2) AS INTEGER) "
        f"+ CASE WHEN substr({frac}, 3, 1) >= '5' THEN 1 ELSE 0 END)"
    )
    return (
        f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"AND abs({c}) < 1000000000000 THEN {c} END"
    )


def _volume(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(split_part({v}, '.', 1) AS BIGINT) END"


def _price(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2))"


def _half_away(num: str, den: str) -> str:
    """round_half_away(num / den) for integer num and positive den."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _pct_units(new_c: str, old_c: str, places: int) -> str:
    return _half_away(f"(({new_c}) - ({old_c})) * {100 * 10**places}", old_c)


def _typed(kind: str) -> str:
    """CTEs ``<kind>_typed`` (every data line typed) and ``<kind>_copies``."""
    if kind == "stock":
        table, key, prefix = "stock_lines", "symbol", "stock_"
        key_expr = "regexp_extract(file_name, '^stock_(.+)\\.csv$', 1)"
        date_pos = "list_position(cols, 'DATE')"
        values = ["open", "high", "low", "close", "volume"]
        exclude = "AND file_name <> 'stock_master.csv'"
    else:
        table, key, prefix = "index_lines", "index_name", "index_"
        key_expr = "replace(regexp_extract(file_name, '^index_(.+)\\.csv$', 1), '_', ' ')"
        date_pos = "coalesce(list_position(cols, 'DATE'), list_position(cols, 'HISTORICALDATE'))"
        values = ["open", "high", "low", "close"]
        exclude = ""
    del prefix
    header = "regexp_replace(regexp_replace(line_text, '^\\x{FEFF}', ''), '\\r$', '')"
    positions = ", ".join(f"list_position(cols, '{v.upper()}') AS p_{v}" for v in values)
    picks = ", ".join(
        (_volume if v == "volume" else _cents)(f"trim(f[p_{v}], {_WS})") + f" AS {v}_c" for v in values
    )
    missing = " OR ".join(["p_date IS NULL"] + [f"p_{v} IS NULL" for v in values])
    return f"""
{kind}_heads AS (
  SELECT file_name, landed_at,
         list_transform({_fields(header)}, lambda x: replace(upper(trim(x, {_WS})), ' ', '_')) AS cols
  FROM {table} WHERE line_no = 1
),
{kind}_copies AS (
  SELECT file_name, landed_at, {key_expr} AS {key}, cols, {date_pos} AS p_date, {positions},
         ({missing}) AS lacks
  FROM {kind}_heads
  WHERE {key_expr} <> '' {exclude}
),
{kind}_raw AS (
  SELECT c.{key}, l.landed_at, l.line_no, l.line_text, c.lacks, c.p_date, {", ".join(f"c.p_{v}" for v in values)},
         {_fields("regexp_replace(l.line_text, '\\r$', '')")} AS f
  FROM {table} l JOIN {kind}_copies c USING (file_name, landed_at)
  WHERE l.line_no > 1 AND regexp_replace(l.line_text, '\\r$', '') <> ''
),
{kind}_typed AS (
  SELECT {key}, landed_at, line_no, line_text, lacks,
         {_date(f"trim(f[p_date], {_WS})")} AS trade_date, {picks}
  FROM {kind}_raw
)"""


def _bars(kind: str) -> str:
    """CTE ``<kind>_bars``: cleaned bars with integer-cent columns alongside."""
    key = "symbol" if kind == "stock" else "index_name"
    values = ["open", "high", "low", "close"] + (["volume"] if kind == "stock" else [])
    out_vals = ", ".join(
        (f"{v}_c AS volume" if v == "volume" else f"{_price(v + '_c')} AS {v}") for v in values
    )
    return _typed(kind) + f""",
{kind}_dedup AS (
  SELECT * FROM {kind}_typed
  WHERE NOT lacks AND trade_date IS NOT NULL AND close_c > 0
  QUALIFY row_number() OVER (PARTITION BY {key}, trade_date ORDER BY landed_at DESC, line_no DESC) = 1
),
{kind}_prev AS (
  SELECT *, lag(close_c) OVER (PARTITION BY {key} ORDER BY trade_date) AS prev_c FROM {kind}_dedup
),
{kind}_bars AS (
  SELECT {key}, trade_date, {out_vals},
         CAST(CAST(CASE WHEN prev_c IS NULL OR 2 * abs(close_c - prev_c) > prev_c THEN NULL
                   ELSE {_pct_units("close_c", "prev_c", 4)} END AS DECIMAL(18,0))
              * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) AS daily_return_pct,
         close_c, prev_c
  FROM {kind}_prev
)"""


_PRICES = """,
prices AS (
  SELECT b.symbol, l.sector, b.trade_date, b.close, b.daily_return_pct, b.close_c
  FROM stock_bars b JOIN listings l ON b.symbol = l.symbol
)"""

STOCK_BARS = "WITH " + _bars("stock")
INDEX_BARS = "WITH " + _bars("index")
PRICES = STOCK_BARS + _PRICES
BOTH = "WITH " + _bars("stock") + "," + _bars("index") + _PRICES

BENCH = "'TALMAR 50'"
CORRECTION = "DATE '2020-01-01' AND DATE '2020-06-30'"
REVIEW = "DATE '2022-03-01' AND DATE '2022-08-31'"

CLEAN_STOCK_BARS = STOCK_BARS + """
SELECT symbol, trade_date, open, high, low, close, volume, daily_return_pct FROM stock_bars"""

CLEAN_INDEX_BARS = INDEX_BARS + """
SELECT index_name, trade_date, open, high, low, close, daily_return_pct FROM index_bars"""

STOCK_DAILY_RETURNS = STOCK_BARS + """
SELECT symbol, trade_date, close, """ + _price("prev_c") + """ AS prev_close, daily_return_pct FROM stock_bars"""

MASKED_RETURNS = STOCK_BARS + """
SELECT symbol, trade_date, """ + _price("prev_c") + """ AS prev_close, close,
       CAST(CAST(""" + _pct_units("close_c", "prev_c", 4) + """ AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS raw_return_pct
FROM stock_bars WHERE prev_c IS NOT NULL AND 2 * abs(close_c - prev_c) > prev_c"""

COERCE_BAR_TYPES = "WITH " + _typed("stock") + """
SELECT symbol, landed_at, line_no, trade_date, """ + ", ".join(
    f"{_price(v + '_c')} AS {v}" for v in ("open", "high", "low", "close")
) + """, volume_c AS volume FROM stock_typed"""

INVALID_BAR_LINES = "WITH " + _typed("stock") + """
SELECT symbol, landed_at, line_no, line_text,
       CASE WHEN trade_date IS NULL THEN 'no_date' ELSE 'bad_close' END AS reason
FROM stock_typed WHERE trade_date IS NULL OR close_c IS NULL OR close_c <= 0"""

INVALID_INDEX_LINES = "WITH " + _typed("index") + """
SELECT index_name, landed_at, line_no, line_text,
       CASE WHEN trade_date IS NULL THEN 'no_date' ELSE 'bad_close' END AS reason
FROM index_typed WHERE NOT lacks AND (trade_date IS NULL OR close_c IS NULL OR close_c <= 0)"""

DEDUPE_BARS = "WITH " + _typed("stock") + """
SELECT symbol, trade_date, arg_max(landed_at, (landed_at, line_no)) AS landed_at,
       arg_max(line_no, (landed_at, line_no)) AS line_no, count(*) AS candidates
FROM stock_typed WHERE trade_date IS NOT NULL AND close_c > 0
GROUP BY symbol, trade_date"""

REVISED_BARS = "WITH " + _typed("stock") + """
SELECT symbol, trade_date, count(DISTINCT (open_c, high_c, low_c, close_c, volume_c)) AS versions,
       """ + _price("arg_min(close_c, (landed_at, line_no))") + """ AS first_close,
       """ + _price("arg_max(close_c, (landed_at, line_no))") + """ AS last_close
FROM stock_typed WHERE trade_date IS NOT NULL AND close_c > 0
GROUP BY symbol, trade_date HAVING count(DISTINCT (open_c, high_c, low_c, close_c, volume_c)) > 1"""

SKIPPED_INDEX_FILES = "WITH " + _typed("index") + """
SELECT file_name, landed_at,
       list_filter(['TRADE_DATE', 'OPEN', 'HIGH', 'LOW', 'CLOSE'], lambda x, i: [p_date, p_open, p_high, p_low, p_close][i] IS NULL) AS missing_columns
FROM index_copies WHERE lacks"""

STOCK_MASTER_TABLE = "SELECT symbol, sector FROM listings"

PENDING_SERIES = """
SELECT 'stock' AS kind, symbol AS series_name FROM listings
WHERE 'stock_' || symbol || '.csv' NOT IN (SELECT DISTINCT file_name FROM stock_lines)
UNION ALL
SELECT 'index', index_name FROM tracked_indices
WHERE 'index_' || replace(index_name, ' ', '_') || '.csv' NOT IN (SELECT DISTINCT file_name FROM index_lines)"""

WITH_SECTOR = PRICES + """
SELECT symbol, sector, trade_date, close, daily_return_pct FROM prices"""

BARS_IN_RANGE = PRICES + f"""
SELECT symbol, sector, trade_date, close, daily_return_pct FROM prices WHERE trade_date BETWEEN {REVIEW}"""

SECTOR_PRICES = PRICES + """
SELECT symbol, trade_date, close FROM prices WHERE sector = 'Banking'"""

INDEX_PRICES = INDEX_BARS + """
SELECT index_name, trade_date, close, daily_return_pct FROM index_bars"""

BENCHMARK_TREND = INDEX_BARS + f"""
SELECT trade_date, close FROM index_bars WHERE index_name = {BENCH}"""

SECTOR_INDEX_SERIES = INDEX_BARS + f"""
SELECT index_name, trade_date, close, daily_return_pct FROM index_bars WHERE index_name <> {BENCH}"""

ALIGN_TO_BENCHMARK = INDEX_BARS + f"""
SELECT o.index_name, o.trade_date, o.daily_return_pct, b.daily_return_pct AS benchmark_return_pct
FROM index_bars o JOIN index_bars b ON o.trade_date = b.trade_date AND b.index_name = {BENCH}
WHERE o.index_name <> {BENCH}"""

ENDPOINT_CLOSES = STOCK_BARS + """
SELECT symbol, min(trade_date) AS first_date, arg_min(close, trade_date) AS first_close,
       max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close
FROM stock_bars GROUP BY symbol"""

_TOTALS = """,
totals AS (
  SELECT sector, symbol, arg_min(close_c, trade_date) AS fc, arg_max(close_c, trade_date) AS lc,
         arg_min(close, trade_date) AS f, arg_max(close, trade_date) AS l
  FROM prices GROUP BY sector, symbol
),
tr AS (
  SELECT sector, symbol, (CAST(100 * l AS DOUBLE) / CAST(100 * f AS DOUBLE) - 1.0) * 100.0 AS ret,
         """ + _pct_units("lc", "fc", 2) + """ / 100.0 AS ret2
  FROM totals
)"""

TOTAL_RETURNS = PRICES + _TOTALS + """
SELECT sector, symbol, ret AS total_return_pct FROM tr"""

BEST_WORST_IN_SECTOR = PRICES + _TOTALS + """,
ext AS (SELECT sector, max(ret) AS hi, min(ret) AS lo FROM tr GROUP BY sector)
SELECT tr.sector, symbol, ret2 AS total_return_pct, CASE WHEN ret = hi THEN 'BEST' ELSE 'WORST' END AS flag
FROM tr JOIN ext USING (sector) WHERE ret = hi OR ret = lo"""

BASKET_BEST_WORST_STOCK = PRICES + _TOTALS + """,
ext AS (SELECT max(ret) AS hi, min(ret) AS lo FROM tr)
SELECT symbol, sector, ret2 AS total_return_pct, CASE WHEN ret = hi THEN 'BEST' ELSE 'WORST' END AS flag
FROM tr, ext WHERE ret = hi OR ret = lo"""

ROLLING_RETURNS = STOCK_BARS + """
SELECT symbol, trade_date, close,
  (CAST(100 * close AS DOUBLE) / CAST(100 * lag(close, 30) OVER w AS DOUBLE) - 1.0) * 100.0 AS rolling_30d_return_pct,
  (CAST(100 * close AS DOUBLE) / CAST(100 * lag(close, 90) OVER w AS DOUBLE) - 1.0) * 100.0 AS rolling_90d_return_pct
FROM stock_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""

INDEX_ROLLING_RETURNS = INDEX_BARS + """
SELECT index_name, trade_date, close,
  (CAST(100 * close AS DOUBLE) / CAST(100 * lag(close, 30) OVER w AS DOUBLE) - 1.0) * 100.0 AS rolling_30d_return_pct,
  (CAST(100 * close AS DOUBLE) / CAST(100 * lag(close, 90) OVER w AS DOUBLE) - 1.0) * 100.0 AS rolling_90d_return_pct
FROM index_bars WINDOW w AS (PARTITION BY index_name ORDER BY trade_date)"""

_POOLED = """,
pooled AS (
  SELECT sector, count(*) AS n, sum(CAST(daily_return_pct * 10000 AS HUGEINT)) AS s,
         stddev_samp(CAST(daily_return_pct AS DOUBLE)) AS sd
  FROM prices WHERE daily_return_pct IS NOT NULL GROUP BY sector
)"""

SECTOR_RISK_RETURN = PRICES + _POOLED + f"""
SELECT sector, n AS trading_days,
       {_half_away("s", "n")} / 10000.0 AS avg_daily_return_pct,
       {_half_away("s * 252", "n * 100")} / 100.0 AS approx_annualized_return_pct,
       round(sd, 4) AS daily_volatility_pct,
       round(sd * sqrt(252.0), 2) AS annualized_volatility_pct,
       CASE WHEN sd > 0 THEN round(CAST(s AS DOUBLE) / 10000.0 / n * 252 / (sd * sqrt(252.0)), 2) END AS return_to_risk_ratio
FROM pooled"""

_SUMMARY = f""",
summary AS (
  SELECT sector, {_half_away("s * 252", "n * 100")} / 100.0 AS annualized_return_pct,
         round(sd * sqrt(252.0), 2) AS annualized_volatility_pct
  FROM pooled
)"""

SECTOR_SUMMARY = PRICES + _POOLED + _SUMMARY + """
SELECT * FROM summary"""

BEST_WORST_SECTOR = PRICES + _POOLED + _SUMMARY + """
SELECT 'best' AS position, sector, annualized_return_pct FROM summary
QUALIFY row_number() OVER (ORDER BY annualized_return_pct DESC, sector) = 1
UNION ALL
SELECT 'worst', sector, annualized_return_pct FROM summary
QUALIFY row_number() OVER (ORDER BY annualized_return_pct ASC, sector) = 1"""

SECTOR_VOLATILITY = PRICES + """
SELECT sector, stddev_samp(CAST(daily_return_pct AS DOUBLE)) * sqrt(252.0) AS annualized_volatility_pct
FROM prices GROUP BY sector"""

SECTOR_AVG_RETURN = PRICES + """
SELECT sector, CAST(sum(daily_return_pct) AS DOUBLE) / count(daily_return_pct) AS avg_daily_return_pct
FROM prices GROUP BY sector"""

DATASET_COUNTS = PRICES + """
SELECT count(DISTINCT symbol) AS stocks, count(*) AS rows FROM prices"""

DATE_BOUNDS = BOTH + """,
b AS (
  SELECT min(trade_date) AS min_date, max(trade_date) AS max_date, 0 AS k FROM index_bars
  UNION ALL SELECT min(trade_date), max(trade_date), 1 FROM prices
)
SELECT min_date, max_date FROM b WHERE min_date IS NOT NULL ORDER BY k LIMIT 1"""

LIST_SECTORS = PRICES + f"""
SELECT DISTINCT sector FROM prices WHERE sector IS NOT NULL AND trade_date BETWEEN {REVIEW}"""

_PERF = f""",
perf AS (
  SELECT sector, symbol,
         {_pct_units("arg_max(close_c, trade_date)", "arg_min(close_c, trade_date)", 2)} / 100.0 AS total_return_pct,
         round(stddev_samp(CAST(daily_return_pct AS DOUBLE)) * sqrt(252.0), 2) AS annualized_volatility_pct
  FROM prices WHERE trade_date BETWEEN {REVIEW}
  GROUP BY sector, symbol HAVING count(*) >= 2
)"""

STOCK_PERFORMANCE = PRICES + _PERF + """
SELECT * FROM perf"""

BEST_WORST_PERFORMER = PRICES + _PERF + """
SELECT sector, 'best' AS position, symbol, total_return_pct FROM perf
QUALIFY row_number() OVER (PARTITION BY sector ORDER BY total_return_pct DESC, symbol) = 1
UNION ALL
SELECT sector, 'worst', symbol, total_return_pct FROM perf
QUALIFY row_number() OVER (PARTITION BY sector ORDER BY total_return_pct ASC, symbol) = 1"""

BENCHMARK_PERIOD_RETURN = INDEX_BARS + f""",
e AS (
  SELECT arg_min(close_c, trade_date) AS fc, arg_max(close_c, trade_date) AS lc
  FROM index_bars WHERE index_name = {BENCH} AND trade_date BETWEEN {REVIEW}
)
SELECT {_pct_units("lc", "fc", 2)} / 100.0 AS period_return_pct FROM e WHERE fc IS NOT NULL"""

_RANGE_DD = f""",
dd AS (
  SELECT index_name, min(trade_date) AS window_start, max(trade_date) AS window_end,
         max(close) AS peak_close, min(close) AS trough_close,
         {_pct_units("min(close_c)", "max(close_c)", 2)} / 100.0 AS max_drawdown_pct
  FROM index_bars WHERE trade_date BETWEEN {CORRECTION} GROUP BY index_name
)"""

RANGE_DRAWDOWN = INDEX_BARS + _RANGE_DD + """
SELECT * FROM dd"""

RUNNING_PEAK = INDEX_BARS + f"""
SELECT index_name, trade_date, close,
       max(close) OVER (PARTITION BY index_name ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak
FROM index_bars WHERE trade_date BETWEEN {CORRECTION}"""

_CORR = """
CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0
     THEN round(greatest(least(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)), 1.0), -1.0), 3) END"""

_ALIGNED = f""",
aligned AS (
  SELECT o.index_name, o.trade_date, CAST(o.daily_return_pct AS DOUBLE) AS y, CAST(b.daily_return_pct AS DOUBLE) AS x
  FROM index_bars o JOIN index_bars b ON o.trade_date = b.trade_date AND b.index_name = {BENCH}
  WHERE o.index_name <> {BENCH}
)"""

BENCHMARK_CORRELATION = INDEX_BARS + _ALIGNED + f"""
SELECT index_name, {_CORR} AS correlation FROM aligned GROUP BY index_name"""

BENCHMARK_CORRELATION_IN_RANGE = INDEX_BARS + _ALIGNED + f"""
SELECT index_name, {_CORR} AS correlation FROM aligned
WHERE trade_date BETWEEN {REVIEW} GROUP BY index_name HAVING count(*) >= 2"""

DEFENSIVE_SECTORS = INDEX_BARS + _RANGE_DD + _ALIGNED + f""",
corr AS (SELECT index_name, {_CORR} AS correlation FROM aligned GROUP BY index_name),
bench AS (SELECT max(max_drawdown_pct) AS benchmark_drawdown_pct FROM dd WHERE index_name = {BENCH})
SELECT dd.index_name, dd.max_drawdown_pct, corr.correlation, bench.benchmark_drawdown_pct,
       dd.max_drawdown_pct > bench.benchmark_drawdown_pct AS fell_less
FROM dd LEFT JOIN corr USING (index_name), bench WHERE dd.index_name <> {BENCH}"""

_MONTHLY_CLOSE = f""",
mc AS (
  SELECT index_name, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
         arg_min(close, trade_date) AS f, arg_max(close, trade_date) AS l,
         arg_min(close_c, trade_date) AS fc, arg_max(close_c, trade_date) AS lc
  FROM index_bars WHERE index_name <> {BENCH} GROUP BY ALL
),
mr AS (
  SELECT index_name, month_start, (CAST(100 * l AS DOUBLE) / CAST(100 * f AS DOUBLE) - 1.0) * 100.0 AS month_return_pct,
         {_pct_units("lc", "fc", 2)} / 100.0 AS r2
  FROM mc
)"""

MONTHLY_RETURNS_CLOSE = INDEX_BARS + _MONTHLY_CLOSE + """
SELECT index_name, month_start, month_return_pct FROM mr"""

MONTHLY_LEADERS_CLOSE = INDEX_BARS + _MONTHLY_CLOSE + """
SELECT month_start, index_name AS leading_sector, r2 AS return_pct FROM mr
QUALIFY month_return_pct = max(month_return_pct) OVER (PARTITION BY month_start)"""

_MONTHLY_SUM = f""",
ms AS (
  SELECT index_name, strftime(trade_date, '%Y-%m') AS month,
         CAST(coalesce(sum(daily_return_pct), 0) AS DECIMAL(18,4)) AS month_return_pct
  FROM index_bars WHERE index_name <> {BENCH} GROUP BY ALL
),
ml AS (
  SELECT month, index_name AS leading_sector, month_return_pct AS return_pct FROM ms
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY month_return_pct DESC, index_name) = 1
)"""

MONTHLY_RETURNS_SUM = INDEX_BARS + _MONTHLY_SUM + """
SELECT index_name, month, month_return_pct FROM ms"""

MONTHLY_LEADERS_SUM = INDEX_BARS + _MONTHLY_SUM + """
SELECT * FROM ml"""

LEADERSHIP_CHANGES = INDEX_BARS + _MONTHLY_SUM + """,
lc AS (SELECT month, lag(leading_sector) OVER (ORDER BY month) AS previous_leader, leading_sector FROM ml)
SELECT * FROM lc WHERE previous_leader IS NOT NULL AND previous_leader <> leading_sector"""

SECTOR_EXCESS_RETURN = BOTH + _POOLED + f""",
bench AS (
  SELECT count(daily_return_pct) AS bn, coalesce(sum(CAST(daily_return_pct * 10000 AS HUGEINT)), 0) AS bs
  FROM index_bars WHERE index_name = {BENCH}
)
SELECT sector, {_half_away("s * 252", "n * 100")} / 100.0 AS annualized_return_pct,
       CASE WHEN bn > 0 THEN {_half_away("(s * bn - bs * n) * 252", "n * bn * 100")} / 100.0 END AS excess_return_pct
FROM pooled, bench"""

APPROX_DATASET_COUNTS = PRICES + """
SELECT CAST(count(DISTINCT symbol) AS DOUBLE) AS stocks_estimate, count(*) AS rows FROM prices"""

CHECK_CONSTRAINTS = BOTH + """,
dup_master AS (SELECT symbol, count(*) AS n FROM listings WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1),
dup_bars AS (SELECT symbol, trade_date, count(*) AS n FROM stock_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
dup_idx AS (SELECT index_name, trade_date, count(*) AS n FROM index_bars WHERE index_name IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT 'stock_master' AS table_name, 'symbol_not_null' AS rule, count_if(symbol IS NULL) AS violations FROM listings
UNION ALL SELECT 'stock_master', 'sector_not_null', count_if(sector IS NULL) FROM listings
UNION ALL SELECT 'stock_master', 'symbol_unique', coalesce(sum(n), 0) FROM dup_master
UNION ALL SELECT 'stock_master', 'symbol_length', count_if(length(symbol) > 20) FROM listings
UNION ALL SELECT 'stock_master', 'sector_length', count_if(length(sector) > 50) FROM listings
UNION ALL SELECT 'daily_prices', 'key_not_null', count_if(symbol IS NULL OR trade_date IS NULL) FROM stock_bars
UNION ALL SELECT 'daily_prices', 'key_unique', coalesce(sum(n), 0) FROM dup_bars
UNION ALL SELECT 'daily_prices', 'symbol_in_master', count(*) FROM stock_bars WHERE symbol NOT IN (SELECT symbol FROM listings WHERE symbol IS NOT NULL)
UNION ALL SELECT 'sector_index_prices', 'key_unique', coalesce(sum(n), 0) FROM dup_idx
UNION ALL SELECT 'sector_index_prices', 'name_length', count_if(length(index_name) > 50) FROM index_bars"""

_RAW_VALUES = "f[p_date] AS trade_date, f[p_open] AS open, f[p_high] AS high, f[p_low] AS low, f[p_close] AS close"

READ_STOCK_FILES = "WITH " + _typed("stock") + """
SELECT symbol, landed_at, line_no, """ + _RAW_VALUES + """, f[p_volume] AS volume FROM stock_raw"""

READ_INDEX_FILES = "WITH " + _typed("index") + """
SELECT index_name, landed_at, line_no, """ + _RAW_VALUES + """ FROM index_raw WHERE NOT lacks"""

FILE_HEADERS = "WITH " + _typed("stock") + "," + _typed("index") + """
SELECT 'stock' AS kind, file_name, landed_at, cols AS columns FROM stock_heads
UNION ALL
SELECT 'index', file_name, landed_at, cols FROM index_heads"""

CLEAN_STOCK_BARS_DEDUPE_AFTER = "WITH " + _typed("stock") + """,
v AS (SELECT * FROM stock_typed WHERE trade_date IS NOT NULL AND close_c > 0),
r AS (SELECT *, lag(close_c) OVER (PARTITION BY symbol, landed_at ORDER BY trade_date, line_no) AS prev_c FROM v)
SELECT symbol, trade_date, """ + ", ".join(f"{_price(v + '_c')} AS {v}" for v in ("open", "high", "low", "close")) + """,
       volume_c AS volume,
       CAST(CAST(CASE WHEN prev_c IS NULL OR 2 * abs(close_c - prev_c) > prev_c THEN NULL
                 ELSE """ + _pct_units("close_c", "prev_c", 4) + """ END AS DECIMAL(18,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) AS daily_return_pct
FROM r
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, line_no DESC) = 1"""

TRUE_DRAWDOWN_RECOVERY = INDEX_BARS + f""",
rng AS (
  SELECT index_name, trade_date, close_c,
         max(close_c) OVER (PARTITION BY index_name ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_c
  FROM index_bars WHERE trade_date BETWEEN {CORRECTION}
),
trough AS (
  SELECT index_name, trade_date AS trough_date, close_c AS trough_c, peak_c FROM rng
  QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY CAST(close_c AS DOUBLE) / CAST(peak_c AS DOUBLE), trade_date) = 1
),
peak AS (
  SELECT t.index_name, min(r.trade_date) AS peak_date FROM trough t
  JOIN rng r ON r.index_name = t.index_name AND r.close_c = t.peak_c AND r.trade_date <= t.trough_date
  GROUP BY t.index_name
),
rec AS (
  SELECT t.index_name, min(b.trade_date) AS recovery_date FROM trough t
  JOIN index_bars b ON b.index_name = t.index_name AND b.trade_date > t.trough_date AND b.close_c >= t.peak_c
  WHERE t.trough_c < t.peak_c GROUP BY t.index_name
),
cnt AS (
  SELECT r.index_name, count(*) AS recovery_bars FROM rec r
  JOIN trough t USING (index_name)
  JOIN index_bars b ON b.index_name = r.index_name AND b.trade_date > t.trough_date AND b.trade_date <= r.recovery_date
  GROUP BY r.index_name
)
SELECT t.index_name, p.peak_date, """ + _price("t.peak_c") + """ AS peak_close, t.trough_date,
       """ + _pct_units("t.trough_c", "t.peak_c", 2) + """ / 100.0 AS max_drawdown_pct,
       rec.recovery_date, cnt.recovery_bars
FROM trough t JOIN peak p USING (index_name) LEFT JOIN rec USING (index_name) LEFT JOIN cnt USING (index_name)"""

# Queries whose reference SQL is above, keyed by the job of the same name.
REFERENCE_SQL: dict[str, str] = {
    "clean_stock_bars": CLEAN_STOCK_BARS,
    "clean_index_bars": CLEAN_INDEX_BARS,
    "stock_daily_returns": STOCK_DAILY_RETURNS,
    "masked_returns": MASKED_RETURNS,
    "coerce_bar_types": COERCE_BAR_TYPES,
    "invalid_bar_lines": INVALID_BAR_LINES,
    "invalid_index_lines": INVALID_INDEX_LINES,
    "dedupe_bars": DEDUPE_BARS,
    "revised_bars": REVISED_BARS,
    "skipped_index_files": SKIPPED_INDEX_FILES,
    "stock_master_table": STOCK_MASTER_TABLE,
    "pending_series": PENDING_SERIES,
    "with_sector": WITH_SECTOR,
    "bars_in_range": BARS_IN_RANGE,
    "sector_prices": SECTOR_PRICES,
    "index_prices": INDEX_PRICES,
    "benchmark_trend": BENCHMARK_TREND,
    "sector_index_series": SECTOR_INDEX_SERIES,
    "align_to_benchmark": ALIGN_TO_BENCHMARK,
    "endpoint_closes": ENDPOINT_CLOSES,
    "total_returns": TOTAL_RETURNS,
    "best_worst_in_sector": BEST_WORST_IN_SECTOR,
    "basket_best_worst_stock": BASKET_BEST_WORST_STOCK,
    "rolling_returns": ROLLING_RETURNS,
    "index_rolling_returns": INDEX_ROLLING_RETURNS,
    "sector_risk_return": SECTOR_RISK_RETURN,
    "sector_summary": SECTOR_SUMMARY,
    "best_worst_sector": BEST_WORST_SECTOR,
    "sector_volatility": SECTOR_VOLATILITY,
    "sector_avg_return": SECTOR_AVG_RETURN,
    "dataset_counts": DATASET_COUNTS,
    "date_bounds": DATE_BOUNDS,
    "list_sectors": LIST_SECTORS,
    "stock_performance": STOCK_PERFORMANCE,
    "best_worst_performer": BEST_WORST_PERFORMER,
    "benchmark_period_return": BENCHMARK_PERIOD_RETURN,
    "range_drawdown": RANGE_DRAWDOWN,
    "running_peak": RUNNING_PEAK,
    "benchmark_correlation": BENCHMARK_CORRELATION,
    "benchmark_correlation_in_range": BENCHMARK_CORRELATION_IN_RANGE,
    "defensive_sectors": DEFENSIVE_SECTORS,
    "monthly_returns_close": MONTHLY_RETURNS_CLOSE,
    "monthly_leaders_close": MONTHLY_LEADERS_CLOSE,
    "monthly_returns_sum": MONTHLY_RETURNS_SUM,
    "monthly_leaders_sum": MONTHLY_LEADERS_SUM,
    "leadership_changes": LEADERSHIP_CHANGES,
    "sector_excess_return": SECTOR_EXCESS_RETURN,
    "check_constraints": CHECK_CONSTRAINTS,
    "read_stock_files": READ_STOCK_FILES,
    "read_index_files": READ_INDEX_FILES,
    "file_headers": FILE_HEADERS,
    "clean_stock_bars_dedupe_after": CLEAN_STOCK_BARS_DEDUPE_AFTER,
    "true_drawdown_recovery": TRUE_DRAWDOWN_RECOVERY,
}
