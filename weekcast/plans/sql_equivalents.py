"""DuckDB SQL stating the results of the jobs, used to test them.

The input tables are registered as views under their own names. The SQL is
written independently of the Spark jobs (gap filling by joining a calendar
grid, the category rolling mean by a plain window, holiday rows by string
splitting), so agreement between the two is evidence for both.
"""

from __future__ import annotations

_Q = r"regexp_replace(regexp_replace(order_demand, '[()]', '', 'g'), '^\s+|\s+$', '', 'g')"

TYPED_LINES = rf"""
typed AS (
  SELECT line_id, batch_id, product_code, warehouse, product_category,
         CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
              THEN CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE) END AS order_date,
         CASE WHEN regexp_full_match({_Q}, '-?[0-9]+') THEN TRY_CAST({_Q} AS BIGINT) END AS order_demand,
         loaded_at
  FROM order_lines
)"""

CURRENT_LINES = TYPED_LINES + """,
current_lines AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC, batch_id DESC) = 1
),
kept AS (
  SELECT line_id, product_code, warehouse, product_category, order_date, order_demand
  FROM current_lines
  WHERE product_code IS NOT NULL AND warehouse IS NOT NULL AND product_category IS NOT NULL
    AND order_date IS NOT NULL AND order_demand IS NOT NULL AND order_demand >= 0
),
daily AS (
  SELECT product_code, warehouse, product_category, order_date, CAST(sum(order_demand) AS BIGINT) AS order_demand
  FROM kept GROUP BY ALL
)"""


def _week_end(d: str) -> str:
    return f"CAST({d} + CAST(7 - isodow({d}) AS INTEGER) AS DATE)"


def _compat(d: str) -> str:
    first_monday = f"(make_date(year({d}), 1, 1) + CAST((8 - isodow(make_date(year({d}), 1, 1))) % 7 AS INTEGER))"
    return f"CAST({first_monday} + CAST(7 * weekofyear({d}) - 1 AS INTEGER) AS DATE)"


WEEKLY = CURRENT_LINES + f""",
weekly AS (
  SELECT product_code, product_category, {_week_end('order_date')} AS week_end,
         CAST(sum(order_demand) AS BIGINT) AS order_demand
  FROM daily WHERE order_date >= DATE '2012-01-01' GROUP BY ALL
),
bounds AS (
  SELECT product_code, product_category, min(week_end) AS first_week, max(week_end) AS last_week
  FROM weekly GROUP BY ALL
),
grid AS (
  SELECT product_code, product_category, CAST(ws AS DATE) AS week_end FROM (
    SELECT product_code, product_category,
           unnest(generate_series(CAST(first_week AS TIMESTAMP),
                                  CAST((SELECT max(week_end) FROM weekly) AS TIMESTAMP), INTERVAL 7 DAY)) AS ws
    FROM bounds)
),
aligned AS (
  SELECT g.product_code, g.product_category, g.week_end,
         CAST(coalesce(w.order_demand, 0) AS BIGINT) AS order_demand, w.order_demand IS NULL AS filled
  FROM grid g LEFT JOIN weekly w USING (product_code, product_category, week_end)
),
series AS (
  SELECT * FROM aligned QUALIFY count(*) OVER (PARTITION BY product_code) > 156
)"""


def _clip(v: str) -> tuple[str, str, str]:
    median = f"median(CAST({v} AS DOUBLE))"
    lo = (f"CAST(CASE WHEN stddev_samp({v}) IS NULL THEN min({v}) "
          f"ELSE greatest(min({v}), avg({v}) - 2 * stddev_samp({v})) END AS DOUBLE)")
    hi = (f"CAST(CASE WHEN stddev_samp({v}) IS NULL THEN max({v}) "
          f"ELSE least(max({v}), avg({v}) + 2 * stddev_samp({v})) END AS DOUBLE)")
    return median, lo, hi


_MED, _LO, _HI = _clip("order_demand")

STATS = WEEKLY + f""",
stats AS (
  SELECT product_code, {_week_end('order_date')} AS week_end,
         {_MED} AS median_weekofyear, {_LO} AS min_weekofyear, {_HI} AS max_weekofyear
  FROM daily GROUP BY ALL
)"""

_W = "PARTITION BY product_code, product_category ORDER BY week_end"

LAGS = STATS + f""",
lagged AS (
  SELECT s.product_code, s.product_category, s.week_end, s.order_demand,
         CAST(lag(s.order_demand, 52) OVER ({_W}) AS DOUBLE) AS y_lag_pre_year,
         CAST(lag(s.order_demand, 1) OVER ({_W}) AS DOUBLE) AS y_lag_pre_oneweek,
         CAST(lag(s.order_demand, 2) OVER ({_W}) AS DOUBLE) AS y_lag_pre_twoweek,
         lag(t.median_weekofyear, 52) OVER ({_W}) AS lag_median_pre_weekofyear,
         lag(t.min_weekofyear, 52) OVER ({_W}) AS lag_min_pre_weekofyear,
         lag(t.max_weekofyear, 52) OVER ({_W}) AS lag_max_pre_weekofyear
  FROM series s LEFT JOIN stats t USING (product_code, week_end)
)"""

_HTML_ROWS = r"""
fetches AS (
  SELECT url, html FROM holiday_pages WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
),
tables AS (
  SELECT url,
         split_part(list_filter(string_split(html, '<table')[2:],
                    lambda x: regexp_matches(regexp_extract(x, '^[^>]*', 0),
                                        'class\s*=\s*"([^"]*\s)?table(\s[^"]*)?"'))[1], '</table', 1) AS body
  FROM fetches
),
trs AS (
  SELECT url, unnest(regexp_extract_all(body, '(?s)<tr[^>]*>.*?</tr>')) AS tr FROM tables
),
cells AS (
  SELECT url, regexp_extract(regexp_extract(tr, '^<tr[^>]*>', 0), '\sdata-date\s*=\s*"?(-?[0-9]+)', 1) AS ms,
         regexp_extract_all(tr, '(?s)<td[^>]*>(.*?)</td>', 1) AS td
  FROM trs
),
holidays AS (
  SELECT regexp_extract(url, '/([^/]+)/([0-9]{4})$', 1) AS country,
         CAST(regexp_extract(url, '/([^/]+)/([0-9]{4})$', 2) AS INTEGER) AS year,
         replace(regexp_replace(regexp_replace(td[2], '<[^>]*>', '', 'g'), '[\r\n]', '', 'g'), '&amp;', '&') AS name,
         replace(regexp_replace(regexp_replace(td[3], '<[^>]*>', '', 'g'), '[\r\n]', '', 'g'), '&amp;', '&') AS type,
         replace(regexp_replace(regexp_replace(td[4], '<[^>]*>', '', 'g'), '[\r\n]', '', 'g'), '&amp;', '&') AS details,
         CAST(to_timestamp(CAST(ms AS BIGINT) / 1000) AT TIME ZONE 'UTC' AS DATE) AS holiday_date
  FROM cells WHERE ms <> '' AND len(td) = 4
),
days_off AS (
  SELECT * FROM holidays WHERE contains(type, 'National holiday') OR contains(type, 'Bank Holiday')
)"""


def _per_week(country: str) -> str:
    return f"""
holiday_weeks AS (
  SELECT {_week_end('holiday_date')} AS week_end, count(*) AS n_holidays
  FROM days_off WHERE country = '{country}' GROUP BY ALL
)"""


FEATURES = LAGS + "," + _HTML_ROWS + "," + _per_week("arvland") + f""",
periods AS (
  SELECT max(year(week_end) % 10) AS p_year, max(weekofyear(week_end)) AS p_week FROM series
),
trail AS (
  SELECT product_category, week_end,
         CASE WHEN count(order_demand) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
              THEN avg(order_demand) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS sma
  FROM series
),
trend AS (SELECT product_category, week_end, avg(sma) AS y_avg_sma FROM trail GROUP BY ALL),
features AS (
  SELECT l.product_code, l.product_category, l.week_end, l.order_demand,
         coalesce(l.y_lag_pre_year, 0.0) AS y_lag_pre_year,
         coalesce(l.y_lag_pre_oneweek, 0.0) AS y_lag_pre_oneweek,
         coalesce(l.y_lag_pre_twoweek, 0.0) AS y_lag_pre_twoweek,
         coalesce(l.lag_median_pre_weekofyear, 0.0) AS lag_median_pre_weekofyear,
         coalesce(l.lag_min_pre_weekofyear, 0.0) AS lag_min_pre_weekofyear,
         coalesce(l.lag_max_pre_weekofyear, 0.0) AS lag_max_pre_weekofyear,
         CASE WHEN p.p_year = 0 THEN 0.0 ELSE sin(2 * pi() * (year(l.week_end) % 10) / p.p_year) END AS sin_year,
         CASE WHEN p.p_year = 0 THEN 0.0 ELSE cos(2 * pi() * (year(l.week_end) % 10) / p.p_year) END AS cos_year,
         CASE WHEN p.p_week = 0 THEN 0.0 ELSE sin(2 * pi() * weekofyear(l.week_end) / p.p_week) END AS sin_weekofyear,
         CASE WHEN p.p_week = 0 THEN 0.0 ELSE cos(2 * pi() * weekofyear(l.week_end) / p.p_week) END AS cos_weekofyear,
         coalesce(t.y_avg_sma, 0.0) AS y_avg_sma,
         CAST(coalesce(h.n_holidays, 0) AS BIGINT) AS n_holidays
  FROM lagged l CROSS JOIN periods p
  LEFT JOIN trend t USING (product_category, week_end)
  LEFT JOIN holiday_weeks h USING (week_end)
),
split AS (
  SELECT *, CASE WHEN week_end < (SELECT max(week_end) FROM features) - INTERVAL 365 DAY
                 THEN 'train' ELSE 'test' END AS split
  FROM features
)"""

_SERIES_COLS = "product_code, product_category, week_end, order_demand"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


SQL_BY_QUERY = {
    "read_order_lines": _with(TYPED_LINES, "SELECT * FROM typed"),
    "parse_quantity": _with(TYPED_LINES.replace("FROM order_lines", "FROM order_lines WHERE false"), f"""
        SELECT order_demand AS order_demand_raw,
               CASE WHEN regexp_full_match({_Q}, '-?[0-9]+') THEN TRY_CAST({_Q} AS BIGINT) END AS order_demand,
               CASE WHEN regexp_full_match({_Q}, '-?[0-9]+') THEN TRY_CAST({_Q} AS BIGINT) END IS NOT NULL AS valid
        FROM (SELECT DISTINCT order_demand FROM order_lines WHERE order_demand IS NOT NULL)"""),
    "upsert_order_lines": _with(CURRENT_LINES, "SELECT * FROM current_lines"),
    "drop_null_keys": _with(CURRENT_LINES, "SELECT * FROM kept"),
    "merge_duplicates": _with(CURRENT_LINES, "SELECT * FROM daily"),
    "product_id": """
        SELECT product_code,
               CASE WHEN regexp_full_match(split_part(product_code, '_', 2), '-?[0-9]+')
                    THEN TRY_CAST(split_part(product_code, '_', 2) AS INTEGER) END AS product
        FROM (SELECT DISTINCT product_code FROM order_lines WHERE product_code IS NOT NULL)""",
    "date_parts": _with(CURRENT_LINES, """
        SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
               CAST(isodow(order_date) - 1 AS INTEGER) AS weekday, CAST(weekofyear(order_date) AS INTEGER) AS weekofyear
        FROM daily"""),
    "week_label": _with(TYPED_LINES, f"""
        SELECT order_date, {_week_end('order_date')} AS week_end
        FROM (SELECT DISTINCT order_date FROM typed WHERE order_date IS NOT NULL)"""),
    "week_label_compat": _with(TYPED_LINES, f"""
        SELECT order_date, {_compat('order_date')} AS week_end_compat, {_week_end('order_date')} AS week_end,
               {_compat('order_date')} = {_week_end('order_date')} AS agree
        FROM (SELECT DISTINCT order_date FROM typed WHERE order_date IS NOT NULL)"""),
    "filter_period": _with(CURRENT_LINES, "SELECT * FROM daily WHERE order_date >= DATE '2012-01-01'"),
    "distinct_counts": _with(CURRENT_LINES, """
        SELECT count(DISTINCT product_code) AS n_products, count(DISTINCT warehouse) AS n_warehouses,
               count(DISTINCT product_category) AS n_categories, count(*) AS n_lines FROM daily"""),
    "approx_distinct_counts": _with(CURRENT_LINES, """
        SELECT count(DISTINCT product_code) AS n_products, count(DISTINCT warehouse) AS n_warehouses,
               count(DISTINCT product_category) AS n_categories, count(*) AS n_lines FROM daily"""),
    "weekday_counts": _with(CURRENT_LINES, """
        SELECT CAST(isodow(order_date) - 1 AS INTEGER) AS weekday, count(order_demand) AS observations
        FROM daily GROUP BY ALL"""),
    "calendar_coverage": _with(CURRENT_LINES, """
        SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
               CAST(weekofyear(order_date) AS INTEGER) AS weekofyear, count(order_demand) AS observations
        FROM daily GROUP BY ALL"""),
    "preview_rows": _with(CURRENT_LINES, """
        SELECT CAST(row_number() OVER (ORDER BY product_code, warehouse, product_category, order_date) AS INTEGER)
               AS rank, *
        FROM daily ORDER BY product_code, warehouse, product_category, order_date LIMIT 5"""),
    "product_series": _with(CURRENT_LINES, """
        SELECT * FROM daily WHERE product_code IN ('Product_9999', 'Product_0001', 'Product_0002')"""),
    "null_date_rows": """
        SELECT line_id, batch_id, product_code, warehouse, product_category,
               order_date AS order_date_raw, order_demand AS order_demand_raw
        FROM order_lines
        WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                           AND try_strptime(order_date, '%Y/%m/%d') IS NOT NULL, false)""",
    "parenthesised_rows": f"""
        SELECT line_id, batch_id, product_code, warehouse, product_category,
               order_date AS order_date_raw, order_demand AS order_demand_raw,
               CASE WHEN regexp_full_match({_Q}, '-?[0-9]+') THEN TRY_CAST({_Q} AS BIGINT) END AS order_demand
        FROM order_lines WHERE contains(order_demand, '(')""",
    "duplicate_rows": _with(CURRENT_LINES, """
        SELECT * FROM (
          SELECT line_id, product_code, warehouse, product_category, order_date, order_demand,
                 row_number() OVER (PARTITION BY product_code, warehouse, product_category, order_date
                                    ORDER BY line_id) AS occurrence,
                 count(*) OVER (PARTITION BY product_code, warehouse, product_category, order_date) AS group_lines
          FROM current_lines) WHERE occurrence > 1"""),
    "late_arrivals": _with(TYPED_LINES, f"""
        SELECT week_end, count(*) AS lines, count(*) FILTER (WHERE delay > 7) AS late_lines,
               count(*) FILTER (WHERE delay > 35) AS very_late_lines, CAST(max(delay) AS INTEGER) AS max_delay_days,
               count(*) FILTER (WHERE delay > 7) / count(*) AS late_share
        FROM (SELECT {_week_end('order_date')} AS week_end,
                     CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - {_week_end('order_date')} AS INTEGER) AS delay
              FROM (SELECT DISTINCT ON (line_id, batch_id) * FROM typed) WHERE order_date IS NOT NULL)
        GROUP BY ALL"""),
    "reconcile_batches": """
        WITH per_batch AS (
          SELECT batch_id, count(DISTINCT line_id) AS received_lines, count(*) - count(DISTINCT line_id) AS copy_rows
          FROM order_lines GROUP BY ALL)
        SELECT b.batch_id, b.file_name, b.declared_lines,
               CAST(coalesce(p.received_lines, 0) AS BIGINT) AS received_lines,
               CAST(coalesce(p.copy_rows, 0) AS BIGINT) AS copy_rows,
               CAST(coalesce(p.received_lines, 0) AS BIGINT) - b.declared_lines AS difference,
               CASE WHEN b.declared_lines IS NULL THEN 'unknown'
                    WHEN b.declared_lines = coalesce(p.received_lines, 0) THEN 'ok' ELSE 'mismatch' END AS status
        FROM order_batches b LEFT JOIN per_batch p USING (batch_id)""",
    "weekly_demand": _with(WEEKLY, "SELECT * FROM weekly"),
    "fill_gaps": _with(WEEKLY, f"""
        SELECT g.product_code, g.product_category, g.week_end, CAST(coalesce(w.order_demand, 0) AS BIGINT) AS order_demand
        FROM (SELECT product_code, product_category, CAST(ws AS DATE) AS week_end FROM (
                SELECT product_code, product_category,
                       unnest(generate_series(CAST(first_week AS TIMESTAMP), CAST(last_week AS TIMESTAMP),
                                              INTERVAL 7 DAY)) AS ws FROM bounds)) g
        LEFT JOIN weekly w USING (product_code, product_category, week_end)"""),
    "align_series_end": _with(WEEKLY, f"SELECT {_SERIES_COLS} FROM aligned"),
    "min_history": _with(WEEKLY, f"SELECT {_SERIES_COLS} FROM series"),
    "weekly_series": _with(WEEKLY, "SELECT * FROM series"),
    "future_weeks": _with(WEEKLY, """
        SELECT product_code, product_category, CAST(week_end + CAST(7 * h AS INTEGER) AS DATE) AS week_end, CAST(h AS INTEGER) AS horizon,
               CASE WHEN h = 0 THEN order_demand END AS order_demand
        FROM series CROSS JOIN range(0, 5) r(h) WHERE week_end = (SELECT max(week_end) FROM series)"""),
    "baseline_by_category": _with(WEEKLY, f"""
        SELECT product_category, count(*) AS weekly_rows, CAST(sum(order_demand) AS BIGINT) AS total_demand,
               avg(pow(ln(1 + order_demand) - ln(1 + prev), 2)) AS naive_msle
        FROM (SELECT *, coalesce(lag(order_demand) OVER ({_W}), 0) AS prev FROM series) GROUP BY ALL"""),
    "clipped_stats": _with(STATS, "SELECT * FROM stats"),
    "period_stats": _with(CURRENT_LINES, f"""
        SELECT product_code, CAST(year(order_date) AS INTEGER) AS year, CAST(weekofyear(order_date) AS INTEGER) AS weekofyear,
               {_MED} AS median_weekofyear, {_LO} AS min_weekofyear, {_HI} AS max_weekofyear
        FROM daily GROUP BY ALL"""),
    "attach_period_stats": _with(STATS, f"""
        SELECT s.product_code, s.product_category, s.week_end, s.order_demand,
               t.median_weekofyear, t.min_weekofyear, t.max_weekofyear
        FROM series s LEFT JOIN stats t USING (product_code, week_end)"""),
    "demand_lags": _with(LAGS, f"SELECT {_SERIES_COLS}, y_lag_pre_oneweek, y_lag_pre_twoweek, y_lag_pre_year FROM lagged"),
    "seasonal_stat_lags": _with(LAGS, f"""
        SELECT {_SERIES_COLS}, lag_median_pre_weekofyear, lag_min_pre_weekofyear, lag_max_pre_weekofyear FROM lagged"""),
    "fill_missing": _with(LAGS, f"""
        SELECT {_SERIES_COLS}, coalesce(y_lag_pre_year, 0.0) AS y_lag_pre_year,
               coalesce(y_lag_pre_oneweek, 0.0) AS y_lag_pre_oneweek, coalesce(y_lag_pre_twoweek, 0.0) AS y_lag_pre_twoweek,
               coalesce(lag_median_pre_weekofyear, 0.0) AS lag_median_pre_weekofyear,
               coalesce(lag_min_pre_weekofyear, 0.0) AS lag_min_pre_weekofyear,
               coalesce(lag_max_pre_weekofyear, 0.0) AS lag_max_pre_weekofyear
        FROM lagged"""),
    "moving_average": _with(WEEKLY, f"""
        SELECT {_SERIES_COLS},
               CASE WHEN count(order_demand) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) = 7
                    THEN avg(order_demand) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS y_avg_sma
        FROM series"""),
    "trailing_average": _with(WEEKLY, f"""
        SELECT {_SERIES_COLS},
               CASE WHEN count(order_demand) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
                    THEN avg(order_demand) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS y_avg_trailing
        FROM series"""),
    "category_trend": _with(WEEKLY, f"""
        SELECT product_category, week_end, avg(sma) AS y_avg_sma FROM (
          SELECT product_category, week_end,
                 CASE WHEN count(order_demand) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) = 7
                      THEN avg(order_demand) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS sma
          FROM series) GROUP BY ALL"""),
    "moving_average_category_scope": _with(WEEKLY, """
        SELECT product_category, week_end, avg(v) AS y_avg_sma FROM (
          SELECT product_category, week_end,
                 CASE WHEN count(order_demand) OVER w = 7 THEN avg(order_demand) OVER w END AS v
          FROM series
          WINDOW w AS (PARTITION BY product_category ORDER BY product_code, week_end
                       ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)) GROUP BY ALL"""),
    "attach_category_trend": _with(FEATURES, """
        SELECT s.product_code, s.product_category, s.week_end, s.order_demand, t.y_avg_sma
        FROM series s LEFT JOIN trend t USING (product_category, week_end)"""),
    "cyclic_features": _with(FEATURES, f"""
        SELECT {_SERIES_COLS}, sin_year, cos_year, sin_weekofyear, cos_weekofyear FROM features"""),
    "extract_holidays": _with(_HTML_ROWS, "SELECT * FROM holidays"),
    "filter_holiday_types": _with(_HTML_ROWS, "SELECT * FROM days_off"),
    "holidays_per_week": _with(_HTML_ROWS + "," + _per_week("arvland"), "SELECT * FROM holiday_weeks"),
    "calendar_holidays_per_week": f"""
        SELECT {_week_end('holiday_date')} AS week_end, count(*) AS n_holidays
        FROM (SELECT DISTINCT * FROM holiday_calendar WHERE country = 'elsmere')
        WHERE contains(type, 'National holiday') OR contains(type, 'Bank Holiday') GROUP BY ALL""",
    "attach_holidays": _with(FEATURES, f"SELECT {_SERIES_COLS}, n_holidays FROM features"),
    "build_features": _with(FEATURES, "SELECT * FROM features"),
    "feature_table_io": _with(FEATURES, "SELECT * FROM features"),
    "holdout_split": _with(FEATURES, "SELECT product_code, product_category, week_end, split FROM split"),
    "validation_split": _with(FEATURES, """
        SELECT product_code, product_category, week_end,
               CASE WHEN split = 'test' THEN 'test'
                    WHEN week_end >= (SELECT max(week_end) FROM features) - INTERVAL 730 DAY THEN 'validation'
                    ELSE 'fit' END AS role
        FROM split"""),
    "union_splits": _with(FEATURES, "SELECT product_code, product_category, week_end, order_demand, split FROM split"),
    "msle": _with(FEATURES, """
        SELECT count(*) AS n, avg(pow(ln(1 + order_demand) - ln(1 + y_lag_pre_twoweek), 2)) AS msle,
               sqrt(avg(pow(ln(1 + order_demand) - ln(1 + y_lag_pre_twoweek), 2))) AS rmsle
        FROM features"""),
    "naive_baseline": _with(FEATURES, """
        SELECT count(*) AS n, avg(pow(ln(1 + order_demand) - ln(1 + y_lag_pre_oneweek), 2)) AS msle,
               sqrt(avg(pow(ln(1 + order_demand) - ln(1 + y_lag_pre_oneweek), 2))) AS rmsle
        FROM features"""),
    "naive_baseline_by_product": _with(FEATURES, """
        SELECT product_code, count(*) AS n, avg(pow(ln(1 + order_demand) - ln(1 + y_lag_pre_oneweek), 2)) AS msle,
               sqrt(avg(pow(ln(1 + order_demand) - ln(1 + y_lag_pre_oneweek), 2))) AS rmsle
        FROM features GROUP BY ALL"""),
    "backtest_folds": _with(FEATURES, """
        SELECT CAST(f AS INTEGER) AS fold, CAST(val_end - INTERVAL 35 DAY AS DATE) AS train_end,
               CAST(val_end - INTERVAL 27 DAY AS DATE) AS val_start, val_end,
               (SELECT count(*) FROM split WHERE split = 'train' AND week_end <= val_end - INTERVAL 35 DAY) AS train_rows,
               (SELECT count(*) FROM split WHERE split = 'train'
                  AND week_end BETWEEN val_end - INTERVAL 27 DAY AND val_end) AS val_rows
        FROM (SELECT f, CAST((SELECT max(week_end) FROM split WHERE split = 'train') - INTERVAL (28 * f) DAY AS DATE)
                     AS val_end FROM range(0, 2) r(f))"""),
    "warehouse_weights": _with(CURRENT_LINES, """
        SELECT product_code, weekofyear, warehouse,
               CASE WHEN sum(s) OVER (PARTITION BY product_code, weekofyear) = 0 THEN NULL
                    ELSE s / sum(s) OVER (PARTITION BY product_code, weekofyear) END AS weight
        FROM (SELECT product_code, CAST(weekofyear(order_date) AS INTEGER) AS weekofyear, warehouse,
                     CAST(sum(order_demand) AS DOUBLE) AS s
              FROM daily WHERE order_date >= DATE '2016-01-01' AND order_date < DATE '2017-01-01' GROUP BY ALL)"""),
}

_STAND_IN = """
last_rows AS (SELECT * FROM series WHERE week_end = (SELECT max(week_end) FROM series)),
stand_in AS (
  SELECT product_code, product_category, CAST(week_end + CAST(7 * h AS INTEGER) AS DATE) AS week_end, CAST(h AS INTEGER) AS horizon,
         CAST(order_demand AS DOUBLE) AS y_pred
  FROM last_rows CROSS JOIN range(1, 5) r(h)
),
weights AS (
  SELECT product_code, weekofyear, warehouse, weight FROM (
    SELECT product_code, weekofyear, warehouse,
           CASE WHEN sum(s) OVER (PARTITION BY product_code, weekofyear) = 0 THEN NULL
                ELSE s / sum(s) OVER (PARTITION BY product_code, weekofyear) END AS weight
    FROM (SELECT product_code, CAST(weekofyear(order_date) AS INTEGER) AS weekofyear, warehouse,
                 CAST(sum(order_demand) AS DOUBLE) AS s
          FROM daily WHERE order_date >= DATE '2016-01-01' AND order_date < DATE '2017-01-01' GROUP BY ALL))
  WHERE weight IS NOT NULL
)"""

SQL_BY_QUERY["disaggregate_forecast"] = _with(WEEKLY + "," + _STAND_IN, """
    SELECT f.product_code, f.product_category, f.week_end, f.horizon, w.warehouse, f.y_pred,
           coalesce(f.y_pred * w.weight, f.y_pred) AS y_pred_warehouse
    FROM stand_in f LEFT JOIN weights w
      ON f.product_code = w.product_code AND weekofyear(f.week_end) = w.weekofyear""")

SQL_BY_QUERY["history_with_forecast"] = _with(WEEKLY + "," + _STAND_IN, """
    SELECT product_code, product_category, week_end, 'history' AS kind, CAST(NULL AS INTEGER) AS horizon,
           CAST(order_demand AS DOUBLE) AS value FROM series
    UNION ALL
    SELECT product_code, product_category, week_end, 'forecast' AS kind, horizon, y_pred AS value FROM stand_in""")

SQL_BY_QUERY["order_quality_report"] = _with(CURRENT_LINES, f"""
    SELECT (SELECT count(*) FROM order_lines) AS rows,
           (SELECT count(*) - count(DISTINCT (line_id, batch_id)) FROM order_lines) AS copy_rows,
           (SELECT count(*) FROM (SELECT line_id FROM order_lines GROUP BY line_id
                                  HAVING count(DISTINCT batch_id) > 1)) AS corrected_lines,
           (SELECT count(*) FROM typed WHERE order_date IS NULL) AS null_dates,
           (SELECT count(*) FROM order_lines WHERE contains(order_demand, '(')) AS parenthesised,
           (SELECT count(*) FROM typed WHERE order_demand IS NULL) AS bad_quantities,
           (SELECT count(*) FROM typed WHERE order_demand < 0) AS negative_quantities,
           (SELECT count(*) FROM (SELECT row_number() OVER (PARTITION BY product_code, warehouse, product_category,
                                  order_date ORDER BY line_id) AS r FROM current_lines) WHERE r > 1) AS repeated_keys,
           (SELECT count(*) FROM order_lines WHERE regexp_matches(product_code, '\\s$')
                 OR regexp_matches(warehouse, '\\s$') OR regexp_matches(product_category, '\\s$')) AS trailing_blank_codes""")

SQL_BY_QUERY["ingest_order_lines"] = _with(TYPED_LINES, """
    SELECT t.* FROM (SELECT DISTINCT ON (line_id, batch_id) * FROM order_lines) o
    JOIN typed t USING (line_id, batch_id)
    WHERE o.product_code IS NOT NULL AND o.warehouse IS NOT NULL AND o.product_category IS NOT NULL
      AND t.order_date IS NOT NULL AND t.order_demand IS NOT NULL AND t.order_demand >= 0
    QUALIFY row_number() OVER (PARTITION BY line_id, batch_id) = 1""")

SQL_BY_QUERY["stream_weekly_demand"] = _with(TYPED_LINES + """,
counted AS (
  SELECT *, CAST(order_date + CAST(7 - isodow(order_date) AS INTEGER) AS DATE) AS week_end FROM typed
  WHERE product_code IS NOT NULL AND warehouse IS NOT NULL AND product_category IS NOT NULL
    AND order_date IS NOT NULL AND order_demand IS NOT NULL AND order_demand >= 0
    AND order_date >= DATE '2012-01-01'
    AND CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)
        < CAST(order_date + CAST(7 - isodow(order_date) AS INTEGER) + 35 AS DATE)
),
latest AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC, batch_id DESC) = 1
)""", """
SELECT product_code, product_category, week_end, CAST(sum(order_demand) AS BIGINT) AS order_demand
FROM latest GROUP BY ALL""")

SQL_BY_QUERY["series_quality"] = _with(WEEKLY + """,
runs AS (
  SELECT *, row_number() OVER s - row_number() OVER (PARTITION BY product_code, product_category, filled ORDER BY week_end) AS run
  FROM aligned WINDOW s AS (PARTITION BY product_code, product_category ORDER BY week_end)
),
gaps AS (
  SELECT product_code, product_category, max(n) AS longest FROM (
    SELECT product_code, product_category, run, count(*) AS n FROM runs WHERE filled GROUP BY ALL) GROUP BY ALL
)""", """
    SELECT a.product_code, a.product_category, count(*) AS weeks, avg(CAST(filled AS INTEGER)) AS filled_share,
           min(week_end) AS first_week, max(week_end) FILTER (NOT filled) AS last_week,
           coalesce(any_value(g.longest), 0) AS longest_gap,
           a.product_code IN (SELECT product_code FROM series) AS long_enough
    FROM aligned a LEFT JOIN gaps g USING (product_code, product_category) GROUP BY a.product_code, a.product_category""")

SQL_BY_QUERY["category_mix_drift"] = _with(WEEKLY + """,
pairs AS (
  SELECT product_code, week_end, lag(week_end) OVER (PARTITION BY product_code ORDER BY week_end) AS previous_week_end
  FROM (SELECT DISTINCT product_code, week_end FROM weekly)
),
sides AS (
  SELECT p.product_code, p.week_end, w.product_category, p.previous_week_end, w.order_demand, NULL AS previous_demand
  FROM pairs p JOIN weekly w ON w.product_code = p.product_code AND w.week_end = p.week_end
  UNION ALL
  SELECT p.product_code, p.week_end, w.product_category, p.previous_week_end, NULL, w.order_demand
  FROM pairs p JOIN weekly w ON w.product_code = p.product_code AND w.week_end = p.previous_week_end
),
both_weeks AS (
  SELECT product_code, week_end, product_category, previous_week_end, max(order_demand) AS order_demand,
         max(previous_demand) AS previous_demand
  FROM sides WHERE previous_week_end IS NOT NULL GROUP BY ALL
)""", """
    SELECT * FROM both_weeks
    QUALIFY bool_or(order_demand IS NULL OR previous_demand IS NULL) OVER (PARTITION BY product_code, week_end)""")

SQL_BY_QUERY["previous_period_stats"] = _with(WEEKLY, "SELECT s.*, " + ", ".join(
    f"{p}.median_pre_{p}, {p}.min_pre_{p}, {p}.max_pre_{p}" for p in ("week", "month", "year")) + " FROM (SELECT "
    + _SERIES_COLS + " FROM series) s " + " ".join(f"""
    LEFT JOIN (SELECT product_code, date_trunc('{p}', order_date) + INTERVAL 1 {p} AS start,
                      {_MED} AS median_pre_{p}, {_LO} AS min_pre_{p}, {_HI} AS max_pre_{p}
               FROM daily GROUP BY ALL) {p}
      ON {p}.product_code = s.product_code AND {p}.start = date_trunc('{p}', s.week_end - 6)""" for p in ("week", "month", "year")))
