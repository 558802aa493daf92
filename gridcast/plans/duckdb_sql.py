"""The jobs' results restated as DuckDB SQL over the landed tables.

Each constant is one self-contained statement over views named like the landed
tables (`feeders`, `demand_readings`, `weather_payloads`, `holiday_feed`,
`issued_forecasts`), run in a DuckDB session whose time zone is UTC. They are an
independent statement of what the Spark jobs compute, written from the same
rules, and the test suite compares the two on the sample tables. Timestamps come
out as naive UTC values, like the Spark session's.
"""

# Plain decimal or scientific notation, as the Spark parser accepts.
_NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), {_NUMBER}) THEN CAST(trim({col}) AS DOUBLE) END"


def _utc_of(date: str, period: str) -> str:
    """Local midnight of `date` plus (period - 1) half-hours of elapsed time, naive UTC."""
    return (f"timezone('UTC', to_timestamp(epoch(timezone('Europe/London', CAST({date} AS TIMESTAMP)))"
            f" + ({period} - 1) * 1800))")


PARSED_READINGS = f"""
SELECT feeder_id, arrival_seq, sd AS settlement_date, CAST(pv AS INTEGER) AS settlement_period,
       nd_mw, tsd_mw, embedded_wind_mw, embedded_solar_mw
FROM (
  SELECT feeder_id, arrival_seq,
         CASE WHEN regexp_matches(trim(settlement_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                THEN CAST(try_strptime(trim(settlement_date), '%Y-%m-%d') AS DATE)
              WHEN regexp_matches(trim(settlement_date), '^[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}$')
                THEN CAST(try_strptime(upper(trim(settlement_date)), '%d-%b-%Y') AS DATE) END AS sd,
         {_num('settlement_period')} AS pv,
         {_num('nd')} AS nd_mw, {_num('tsd')} AS tsd_mw,
         {_num('embedded_wind')} AS embedded_wind_mw, {_num('embedded_solar')} AS embedded_solar_mw
  FROM demand_readings)
WHERE sd IS NOT NULL AND pv IS NOT NULL AND pv = floor(pv) AND pv BETWEEN 1 AND 50
"""

CLEAN_READINGS = f"""
SELECT feeder_id, {_utc_of('settlement_date', 'settlement_period')} AS timestamp_utc,
       settlement_date, settlement_period, nd_mw, tsd_mw, embedded_wind_mw, embedded_solar_mw
FROM (
  SELECT *, row_number() OVER (PARTITION BY feeder_id, settlement_date, settlement_period
                               ORDER BY arrival_seq DESC) AS rn
  FROM ({PARSED_READINGS}))
WHERE rn = 1
"""

CLEAN_SERIES_COUNTS = f"""
SELECT feeder_id, sum(c) AS rows_in, sum(c) - count(*) AS duplicates_removed, count(*) AS rows_out
FROM (
  SELECT feeder_id, {_utc_of('settlement_date', 'settlement_period')} AS ts, settlement_date,
         settlement_period, nd_mw, count(*) AS c
  FROM ({PARSED_READINGS})
  GROUP BY ALL)
GROUP BY feeder_id
"""

READINGS_GRID = f"""
SELECT feeder_id, unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS timestamp_utc
FROM (SELECT feeder_id, min(timestamp_utc) AS lo, max(timestamp_utc) AS hi
      FROM ({CLEAN_READINGS}) GROUP BY feeder_id)
"""

PERIODS_PER_DAY = f"""
SELECT feeder_id, settlement_date, count(DISTINCT settlement_period) AS n_periods,
       CAST((epoch(timezone('Europe/London', CAST(settlement_date + 1 AS TIMESTAMP)))
             - epoch(timezone('Europe/London', CAST(settlement_date AS TIMESTAMP)))) / 1800 AS INTEGER)
         AS expected_periods,
       greatest(count(DISTINCT settlement_period) - expected_periods, 0) AS n_excess
FROM ({CLEAN_READINGS})
GROUP BY feeder_id, settlement_date
"""

HOLIDAY_CALENDAR = """
WITH ev AS (
  SELECT fetched_at, fetch_id, division, pos, ev.title AS title, CAST(ev.date AS DATE) AS date
  FROM (SELECT fetched_at, fetch_id, entry.key AS division,
               unnest(entry.value.events) AS ev,
               generate_subscripts(entry.value.events, 1) AS pos
        FROM (SELECT fetched_at, fetch_id, unnest(map_entries(payload)) AS entry FROM holiday_feed))
), pick AS (
  SELECT division, date,
         arg_max(title, (epoch_us(fetched_at), fetch_id, pos)) AS title
  FROM ev GROUP BY division, date
)
SELECT date,
       coalesce(max(CASE WHEN division = 'england-and-wales' THEN title END),
                max(CASE WHEN division = 'scotland' THEN title END),
                max(CASE WHEN division = 'northern-ireland' THEN title END)) AS holiday_name,
       max(CASE WHEN division = 'england-and-wales' THEN 1 ELSE 0 END) AS is_england_wales_holiday,
       max(CASE WHEN division = 'scotland' THEN 1 ELSE 0 END) AS is_scotland_holiday,
       max(CASE WHEN division = 'northern-ireland' THEN 1 ELSE 0 END) AS is_northern_ireland_holiday,
       greatest(is_england_wales_holiday, is_scotland_holiday, is_northern_ireland_holiday)
         AS is_any_uk_holiday,
       round(0.916 * is_england_wales_holiday + 0.084 * is_scotland_holiday, 4) AS gb_holiday_weight
FROM pick
GROUP BY date
"""

STATION_HOURS = """
WITH ok AS (
  SELECT * FROM weather_payloads
  WHERE hourly IS NOT NULL AND hourly.time IS NOT NULL AND hourly.temperature_2m IS NOT NULL
    AND hourly.apparent_temperature IS NOT NULL AND hourly.precipitation IS NOT NULL
    AND hourly.cloud_cover IS NOT NULL AND hourly.wind_speed_10m IS NOT NULL
    AND len(hourly.time) = len(hourly.temperature_2m)
    AND len(hourly.time) = len(hourly.apparent_temperature)
    AND len(hourly.time) = len(hourly.precipitation)
    AND len(hourly.time) = len(hourly.cloud_cover)
    AND len(hourly.time) = len(hourly.wind_speed_10m)
), rows AS (
  SELECT station_id, fetched_at, payload_id, i,
         CAST(strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS timestamp_utc,
         hourly.temperature_2m[i] AS temperature_2m,
         hourly.apparent_temperature[i] AS apparent_temperature,
         hourly.precipitation[i] AS precipitation, hourly.cloud_cover[i] AS cloud_cover,
         hourly.wind_speed_10m[i] AS wind_speed_10m
  FROM ok, generate_series(1, len(hourly.time)) AS g(i)
)
SELECT station_id, timestamp_utc, temperature_2m, apparent_temperature, precipitation,
       cloud_cover, wind_speed_10m
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, timestamp_utc
                                   ORDER BY fetched_at DESC, payload_id DESC, i DESC) AS rn
      FROM rows)
WHERE rn = 1
"""

ZONE_WEATHER_HOURLY = f"""
SELECT z.zone, s.timestamp_utc,
       avg(temperature_2m) AS temperature_mean, min(temperature_2m) AS temperature_min,
       max(temperature_2m) AS temperature_max, stddev_samp(temperature_2m) AS temperature_std,
       avg(apparent_temperature) AS apparent_temperature_mean, avg(wind_speed_10m) AS wind_speed_mean,
       coalesce(sum(precipitation), 0.0) AS precipitation_total, avg(cloud_cover) AS cloud_cover_mean
FROM ({STATION_HOURS}) s
JOIN (SELECT DISTINCT zone, station_id FROM feeders) z USING (station_id)
GROUP BY z.zone, s.timestamp_utc
"""

# Issued forecasts with their instants as naive UTC values, whatever the session zone.
_ISSUED = """(SELECT * REPLACE (timezone('UTC', forecast_created_at) AS forecast_created_at,
                             timezone('UTC', forecast_for) AS forecast_for)
           FROM issued_forecasts)"""

ISSUED_UNIQUE = f"""
SELECT feeder_id, model_name, model_version, forecast_created_at, forecast_for, horizon_step,
       any_value(point_forecast_mw) AS point_forecast_mw, any_value(lower_80_mw) AS lower_80_mw,
       any_value(upper_80_mw) AS upper_80_mw, any_value(lower_95_mw) AS lower_95_mw,
       any_value(upper_95_mw) AS upper_95_mw
FROM (SELECT DISTINCT * FROM {_ISSUED})
GROUP BY ALL
HAVING count(*) = 1
"""

HORIZON_BUCKETS = """
SELECT DISTINCT horizon_step,
       CASE WHEN horizon_step BETWEEN 1 AND 12 THEN '1-12'
            WHEN horizon_step BETWEEN 13 AND 48 THEN '13-48'
            WHEN horizon_step BETWEEN 49 AND 96 THEN '49-96' ELSE 'other' END AS bucket
FROM issued_forecasts
"""

FORECAST_KEY_CONFLICTS = f"""
SELECT feeder_id, forecast_created_at, forecast_for, model_name, model_version, horizon_step,
       count(*) AS n_copies
FROM {_ISSUED}
GROUP BY ALL
HAVING count(*) > 1
"""


_WEATHER = ["temperature_mean", "temperature_min", "temperature_max", "temperature_std",
            "apparent_temperature_mean", "wind_speed_mean", "precipitation_total", "cloud_cover_mean"]
_LINEAR = [c for c in _WEATHER if c != "precipitation_total"]


def _interpolated(c: str) -> str:
    prev_t = f"last_value(CASE WHEN {c} IS NOT NULL THEN t END IGNORE NULLS) OVER asc_w"
    prev_v = f"last_value({c} IGNORE NULLS) OVER asc_w"
    next_t = f"last_value(CASE WHEN {c} IS NOT NULL THEN t END IGNORE NULLS) OVER desc_w"
    next_v = f"last_value({c} IGNORE NULLS) OVER desc_w"
    return (f"coalesce({c}, CASE WHEN {prev_t} IS NOT NULL AND {next_t} IS NOT NULL THEN "
            f"{prev_v} + ({next_v} - {prev_v}) * (t - {prev_t}) / ({next_t} - {prev_t}) END, "
            f"{prev_v}, {next_v}) AS {c}")


ZONE_WEATHER_HALF_HOURLY = f"""
SELECT zone, timestamp_utc, {", ".join(_WEATHER)}
FROM (
  SELECT g.zone, g.timestamp_utc, epoch(g.timestamp_utc) AS t,
         {", ".join(_interpolated(c) for c in _LINEAR)},
         coalesce(w.precipitation_total,
                  last_value(w.precipitation_total IGNORE NULLS) OVER asc_w,
                  last_value(w.precipitation_total IGNORE NULLS) OVER desc_w) AS precipitation_total
  FROM (SELECT zone, unnest(generate_series(min(timestamp_utc), max(timestamp_utc),
                                            INTERVAL 30 MINUTE)) AS timestamp_utc
        FROM ({ZONE_WEATHER_HOURLY}) GROUP BY zone) g
  LEFT JOIN ({ZONE_WEATHER_HOURLY}) w USING (zone, timestamp_utc)
  WINDOW asc_w AS (PARTITION BY g.zone ORDER BY g.timestamp_utc
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         desc_w AS (PARTITION BY g.zone ORDER BY g.timestamp_utc DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

_FLAGGED = [c for c in _WEATHER if c != "temperature_std"]

PROCESSED_SERIES = f"""
WITH clean AS ({CLEAN_READINGS}),
grid AS ({READINGS_GRID}),
at_instant AS (SELECT feeder_id, timestamp_utc, arg_min(nd_mw, settlement_date) AS nd_mw
               FROM clean GROUP BY ALL),
holidays AS (SELECT date FROM ({HOLIDAY_CALENDAR})
             WHERE is_england_wales_holiday = 1 OR is_scotland_holiday = 1),
base AS (
  SELECT g.feeder_id, g.timestamp_utc,
         timezone('Europe/London', timezone('UTC', g.timestamp_utc)) AS timestamp_local,
         a.nd_mw, {", ".join("w." + c for c in _FLAGGED)}
  FROM grid g
  LEFT JOIN at_instant a USING (feeder_id, timestamp_utc)
  LEFT JOIN feeders f USING (feeder_id)
  LEFT JOIN ({ZONE_WEATHER_HALF_HOURLY}) w ON w.zone = f.zone AND w.timestamp_utc = g.timestamp_utc)
SELECT feeder_id, timestamp_utc, timestamp_local,
       CAST(timestamp_local AS DATE) AS settlement_date,
       CAST(round_even((epoch(timestamp_utc)
             - epoch(timezone('Europe/London', CAST(CAST(timestamp_local AS DATE) AS TIMESTAMP)))) / 1800, 0)
            + 1 AS INTEGER) AS settlement_period,
       nd_mw, {", ".join(_FLAGGED)},
       CASE WHEN isodow(timestamp_local) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN h.date IS NOT NULL THEN 1 ELSE 0 END AS is_bank_holiday,
       CASE WHEN nd_mw IS NULL THEN 1 ELSE 0 END AS nd_mw_is_missing,
       CASE WHEN {" OR ".join(c + " IS NULL" for c in _FLAGGED)} THEN 1 ELSE 0 END AS weather_is_missing
FROM base LEFT JOIN holidays h ON h.date = CAST(timestamp_local AS DATE)
"""

BASELINE_BACKTEST = f"""
WITH s AS (SELECT feeder_id, timestamp_utc, nd_mw FROM ({PROCESSED_SERIES})),
running AS (
  SELECT feeder_id, timestamp_utc,
         count(nd_mw) OVER w AS n_hist,
         last_value(CASE WHEN nd_mw IS NOT NULL THEN timestamp_utc END IGNORE NULLS) OVER w AS anchor_time,
         last_value(nd_mw IGNORE NULLS) OVER w AS anchor_value
  FROM s
  WINDOW w AS (PARTITION BY feeder_id ORDER BY timestamp_utc
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
origins AS (
  SELECT r.* FROM running r
  WHERE hour(timestamp_utc) = 0 AND minute(timestamp_utc) = 0
    AND timestamp_utc >= TIMESTAMP '2024-07-01' AND timestamp_utc < TIMESTAMP '2025-07-01'
    AND n_hist >= 336 AND anchor_time IS NOT NULL),
targets AS (
  SELECT o.feeder_id, o.timestamp_utc AS origin_time, o.anchor_value, h,
         o.anchor_time + h * INTERVAL 30 MINUTE AS target_time
  FROM origins o, generate_series(1, 96) AS g(h)),
preds AS (
  SELECT t.feeder_id, t.origin_time, t.target_time,
         CAST((epoch(t.target_time) - epoch(t.origin_time)) / 1800 AS INTEGER) AS forecast_horizon,
         t.anchor_value AS last_value_pred,
         d.nd_mw AS yesterday_pred, w1.nd_mw AS last_week_pred,
         (SELECT avg(x.nd_mw) FROM s x WHERE x.feeder_id = t.feeder_id
            AND x.timestamp_utc IN (t.target_time - INTERVAL 7 DAY, t.target_time - INTERVAL 14 DAY,
                                    t.target_time - INTERVAL 21 DAY, t.target_time - INTERVAL 28 DAY))
           AS recent_pred,
         y.nd_mw AS y_true
  FROM targets t
  LEFT JOIN s d ON d.feeder_id = t.feeder_id
       AND d.timestamp_utc = t.target_time - CAST(ceil(t.h / 48.0) AS INTEGER) * INTERVAL 1 DAY
  LEFT JOIN s w1 ON w1.feeder_id = t.feeder_id AND w1.timestamp_utc = t.target_time - INTERVAL 7 DAY
  LEFT JOIN s y ON y.feeder_id = t.feeder_id AND y.timestamp_utc = t.target_time)
SELECT model, feeder_id, origin_time, target_time, forecast_horizon, y_pred, y_true
FROM (
  SELECT 'baseline_last_value' AS model, *, last_value_pred AS y_pred FROM preds
  UNION ALL SELECT 'baseline_yesterday', *, yesterday_pred FROM preds
  UNION ALL SELECT 'baseline_last_week', *, last_week_pred FROM preds
  UNION ALL SELECT 'baseline_recent_4wk_avg', *, recent_pred FROM preds)
WHERE y_pred IS NOT NULL AND y_true IS NOT NULL
"""

ISSUED_SCORED = f"""
SELECT u.*, p.nd_mw AS y_true
FROM ({ISSUED_UNIQUE}) u
JOIN ({PROCESSED_SERIES}) p ON p.feeder_id = u.feeder_id AND p.timestamp_utc = u.forecast_for
WHERE p.nd_mw IS NOT NULL AND u.point_forecast_mw IS NOT NULL
"""

ISSUED_SCORES = f"""
WITH s AS ({ISSUED_SCORED}),
q AS (SELECT model_name, model_version, quantile_cont(y_true, 0.9) AS thr FROM s GROUP BY ALL)
SELECT model_name, model_version,
       avg(abs(y_true - point_forecast_mw)) AS mae,
       sqrt(avg((y_true - point_forecast_mw) ^ 2)) AS rmse,
       avg(point_forecast_mw - y_true) AS bias,
       100 * sum(abs(y_true - point_forecast_mw)) / (sum(abs(y_true)) + 1e-9) AS wape,
       100 * avg(CASE WHEN abs(y_true) > 1e-9 THEN abs((y_true - point_forecast_mw) / y_true) END) AS mape,
       avg(CASE WHEN y_true >= thr THEN abs(y_true - point_forecast_mw) END) AS peak_mae,
       count(*) AS n
FROM s JOIN q USING (model_name, model_version)
GROUP BY model_name, model_version
"""

DAILY_ACCURACY = f"""
WITH s AS (SELECT *, lower_95_mw IS NOT NULL AND upper_95_mw IS NOT NULL AS banded FROM ({ISSUED_SCORED}))
SELECT model_name, model_version, CAST(forecast_for AS DATE) AS day, count(*) AS n,
       avg(abs(y_true - point_forecast_mw)) AS mae, avg(point_forecast_mw - y_true) AS bias,
       count(*) FILTER (banded) AS n_banded,
       avg(CAST(y_true BETWEEN lower_95_mw AND upper_95_mw AS INT)) FILTER (banded) AS coverage_95
FROM s GROUP BY ALL
"""

BASELINE_POINT_METRICS = f"""
WITH b AS ({BASELINE_BACKTEST}),
q AS (SELECT model, quantile_cont(y_true, 0.9) AS thr FROM b GROUP BY model)
SELECT model,
       avg(abs(y_true - y_pred)) AS mae, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
       100 * avg(CASE WHEN abs(y_true) > 1e-9 THEN abs((y_true - y_pred) / y_true) END) AS mape,
       100 * sum(abs(y_true - y_pred)) / (sum(abs(y_true)) + 1e-9) AS wape,
       avg(y_pred - y_true) AS bias,
       1 - sum((y_true - y_pred) ^ 2) / (var_pop(y_true) * count(*) + 1e-9) AS r2,
       avg(CASE WHEN y_true >= thr THEN abs(y_true - y_pred) END) AS peak_mae,
       count(*) AS n
FROM b JOIN q USING (model)
GROUP BY model
"""


_BUCKET = """CASE WHEN horizon_step BETWEEN 1 AND 12 THEN '1-12'
                  WHEN horizon_step BETWEEN 13 AND 48 THEN '13-48'
                  WHEN horizon_step BETWEEN 49 AND 96 THEN '49-96' ELSE 'other' END"""

CONFORMAL_RADII = f"""
WITH res AS (
  SELECT model_name, {_BUCKET} AS bucket, abs(y_true - point_forecast_mw) AS r
  FROM ({ISSUED_SCORED}) WHERE forecast_created_at < TIMESTAMP '2025-01-01'),
both_ AS (SELECT model_name, bucket, r FROM res UNION ALL SELECT model_name, 'all', r FROM res),
ranked AS (
  SELECT model_name, bucket, r,
         row_number() OVER (PARTITION BY model_name, bucket ORDER BY r) - 1 AS i,
         count(*) OVER (PARTITION BY model_name, bucket) AS n
  FROM both_),
pos AS (
  SELECT DISTINCT model_name, bucket, n, lv AS level,
         (n - 1) * CASE WHEN bucket = 'all' THEN lv
                        ELSE least(1.0, ceil((n + 1) * lv) / n) END AS p
  FROM ranked, (VALUES (0.8), (0.95)) AS l(lv))
SELECT pos.model_name, pos.bucket, pos.level,
       max(CASE WHEN i = floor(p) THEN r END)
         + (p - floor(p)) * (max(CASE WHEN i = ceil(p) THEN r END) - max(CASE WHEN i = floor(p) THEN r END))
         AS radius,
       pos.n
FROM pos JOIN ranked USING (model_name, bucket)
GROUP BY pos.model_name, pos.bucket, pos.level, pos.n, pos.p
"""

BASELINE_PEAK_MAE = f"""
WITH b AS ({BASELINE_BACKTEST}),
q AS (SELECT model, feeder_id, quantile_cont(y_true, 0.9) AS threshold FROM b GROUP BY ALL)
SELECT model, feeder_id, any_value(threshold) AS threshold,
       avg(CASE WHEN y_true >= threshold THEN abs(y_true - y_pred) END) AS peak_mae,
       count_if(y_true >= threshold) AS n_peak
FROM b JOIN q USING (model, feeder_id)
GROUP BY model, feeder_id
"""

VALIDATION_REPORT = f"""
WITH c AS (
  SELECT r.*, p.arrival_seq FROM ({CLEAN_READINGS}) r
  JOIN (SELECT feeder_id, settlement_date, settlement_period, max(arrival_seq) AS arrival_seq
        FROM ({PARSED_READINGS}) GROUP BY ALL) p USING (feeder_id, settlement_date, settlement_period)),
ordered AS (
  SELECT feeder_id, count_if(timestamp_utc < prev) AS n
  FROM (SELECT feeder_id, timestamp_utc,
               lag(timestamp_utc) OVER (PARTITION BY feeder_id ORDER BY arrival_seq) AS prev FROM c)
  GROUP BY feeder_id),
dup AS (
  SELECT feeder_id, sum(CASE WHEN k > 1 THEN k ELSE 0 END) AS n, count(*) AS distinct_ts,
         min(timestamp_utc) AS lo, max(timestamp_utc) AS hi
  FROM (SELECT feeder_id, timestamp_utc, count(*) AS k FROM c GROUP BY ALL) GROUP BY feeder_id),
periods AS (SELECT feeder_id, sum(n_excess) AS n FROM ({PERIODS_PER_DAY}) GROUP BY feeder_id),
vals AS (
  SELECT feeder_id, count_if(nd_mw < 0) AS neg, count_if(nd_mw < 1000 OR nd_mw > 70000) AS env,
         count_if(nd_mw IS NULL) AS nulls
  FROM c GROUP BY feeder_id),
checks AS (
  SELECT o.feeder_id, 'timestamps_ordered' AS check_name, 'fail' AS severity, o.n AS n_failing FROM ordered o
  UNION ALL SELECT feeder_id, 'no_negative_demand', 'fail', neg FROM vals
  UNION ALL SELECT feeder_id, 'duplicate_timestamps', 'warn', n FROM dup
  UNION ALL SELECT feeder_id, 'missing_timestamps', 'warn',
                   CAST((epoch(hi) - epoch(lo)) / 1800 + 1 - distinct_ts AS BIGINT) FROM dup
  UNION ALL SELECT feeder_id, 'settlement_periods_valid', 'fail', n FROM periods
  UNION ALL SELECT feeder_id, 'units_consistent', 'warn', env FROM vals
  UNION ALL SELECT feeder_id, 'null_demand', 'info', nulls FROM vals)
SELECT feeder_id, check_name, severity, CAST(n_failing AS BIGINT) AS n_failing, n_failing = 0 AS passed,
       bool_and(n_failing = 0 OR severity <> 'fail') OVER (PARTITION BY feeder_id) AS ok
FROM checks
"""


_LOCAL_DATE = "CAST(timestamp_local AS DATE)"


def _christmas(d: str) -> tuple[str, str]:
    """Days to the next and since the last 25 December, both 0 on the day."""
    this = f"make_date(year({d}), 12, 25)"
    nxt = f"CASE WHEN {d} <= {this} THEN {this} ELSE make_date(year({d}) + 1, 12, 25) END"
    last = f"CASE WHEN {d} >= {this} THEN {this} ELSE make_date(year({d}) - 1, 12, 25) END"
    return f"CAST(({nxt}) - {d} AS INTEGER)", f"CAST({d} - ({last}) AS INTEGER)"


_TO, _SINCE = _christmas(_LOCAL_DATE)

CHRONOLOGICAL_SPLIT = f"""
SELECT feeder_id, timestamp_utc,
       CASE WHEN timestamp_utc >= TIMESTAMP '2023-01-01' AND timestamp_utc < TIMESTAMP '2024-07-01' THEN 'train'
            WHEN timestamp_utc >= TIMESTAMP '2024-07-01' AND timestamp_utc < TIMESTAMP '2025-01-01' THEN 'validation'
            WHEN timestamp_utc >= TIMESTAMP '2025-01-01' AND timestamp_utc < TIMESTAMP '2025-07-01' THEN 'test'
       END AS split
FROM ({PROCESSED_SERIES})
"""

DEGREE_FEATURES = f"""
SELECT feeder_id, timestamp_utc,
       CASE WHEN temperature_mean IS NOT NULL THEN greatest(15.5 - temperature_mean, 0) END AS heating_degree,
       CASE WHEN temperature_mean IS NOT NULL THEN greatest(temperature_mean - 18.0, 0) END AS cooling_degree,
       temperature_mean * temperature_mean AS temperature_squared
FROM ({PROCESSED_SERIES})
"""

_SEASON = """CASE WHEN month(timestamp_local) IN (12, 1, 2) THEN 'winter'
                  WHEN month(timestamp_local) IN (3, 4, 5) THEN 'spring'
                  WHEN month(timestamp_local) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END"""

PROFILE_KEYS = f"""
SELECT feeder_id, timestamp_utc, hour(timestamp_local) + minute(timestamp_local) / 60.0 AS time_of_day,
       {_LOCAL_DATE} AS local_date, year(timestamp_local) AS year, month(timestamp_local) AS month,
       isodow(timestamp_local) - 1 AS day_of_week, {_SEASON} AS season
FROM ({PROCESSED_SERIES})
"""

CALENDAR_FEATURES = f"""
SELECT feeder_id, timestamp_utc, hour(timestamp_local) AS hour, minute(timestamp_local) AS minute,
       2 * hour(timestamp_local) + minute(timestamp_local) // 30 AS half_hour_slot,
       isodow(timestamp_local) - 1 AS day_of_week, day(timestamp_local) AS day_of_month,
       dayofyear(timestamp_local) AS day_of_year, weekofyear(timestamp_local) AS week_of_year,
       month(timestamp_local) AS month, quarter(timestamp_local) AS quarter, year(timestamp_local) AS year,
       CASE WHEN isodow(timestamp_local) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       {_TO} AS days_to_christmas, {_SINCE} AS days_since_christmas
FROM ({PROCESSED_SERIES})
"""

CYCLICAL_ENCODING = f"""
SELECT feeder_id, timestamp_utc,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * half_hour_slot / 48) AS half_hour_slot_sin,
       cos(2 * pi() * half_hour_slot / 48) AS half_hour_slot_cos,
       sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
       sin(2 * pi() * day_of_year / 365) AS day_of_year_sin, cos(2 * pi() * day_of_year / 365) AS day_of_year_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
FROM ({CALENDAR_FEATURES})
"""

ANNIVERSARY_DISTANCE = f"""
SELECT DISTINCT {_LOCAL_DATE} AS local_date, {_TO} AS days_to_christmas, {_SINCE} AS days_since_christmas
FROM ({PROCESSED_SERIES})
"""

HOLIDAY_FLAGS = f"""
SELECT d.local_date,
       CASE WHEN h.date IS NOT NULL THEN 1 ELSE 0 END AS is_bank_holiday,
       CASE WHEN isodow(d.local_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT {_LOCAL_DATE} AS local_date FROM ({PROCESSED_SERIES})) d
LEFT JOIN (SELECT date FROM ({HOLIDAY_CALENDAR})
           WHERE is_england_wales_holiday = 1 OR is_scotland_holiday = 1) h ON h.date = d.local_date
"""

SETTLEMENT_TO_TIMESTAMP = f"""
SELECT settlement_date, settlement_period, ts AS timestamp_utc,
       timezone('Europe/London', timezone('UTC', ts)) AS timestamp_local
FROM (SELECT DISTINCT settlement_date, settlement_period,
             {_utc_of('settlement_date', 'settlement_period')} AS ts
      FROM ({PARSED_READINGS}))
"""

TIMESTAMP_TO_SETTLEMENT = f"""
SELECT DISTINCT timestamp_utc, settlement_date, settlement_period FROM ({PROCESSED_SERIES})
"""

EXPECTED_PERIODS = f"""
SELECT settlement_date,
       CAST((epoch(timezone('Europe/London', CAST(settlement_date + 1 AS TIMESTAMP)))
             - epoch(timezone('Europe/London', CAST(settlement_date AS TIMESTAMP)))) / 1800 AS INTEGER)
         AS expected_periods,
       CASE WHEN expected_periods <> 48 THEN 1 ELSE 0 END AS is_clock_change_day
FROM (SELECT DISTINCT settlement_date FROM ({PARSED_READINGS}))
"""

NONEXISTENT_LOCAL_TIMES = f"""
SELECT settlement_date, settlement_period, naive_local
FROM (SELECT DISTINCT settlement_date, settlement_period,
             CAST(settlement_date AS TIMESTAMP) + (settlement_period - 1) * INTERVAL 30 MINUTE AS naive_local
      FROM ({PARSED_READINGS}))
WHERE timezone('Europe/London', timezone('Europe/London', naive_local)) <> naive_local
"""

DUPLICATE_LOCAL_TIMES = f"""
SELECT feeder_id, timestamp_utc, timestamp_local, n_same_local
FROM (SELECT feeder_id, timestamp_utc, timestamp_local,
             count(*) OVER (PARTITION BY feeder_id, timestamp_local) AS n_same_local
      FROM ({PROCESSED_SERIES}))
WHERE n_same_local > 1
"""

TRIM_DATE_RANGE = f"""
SELECT feeder_id, settlement_date, settlement_period, timestamp_utc, nd_mw
FROM ({CLEAN_READINGS})
WHERE timestamp_utc >= TIMESTAMP '2024-01-01' AND timestamp_utc < TIMESTAMP '2025-01-01'
"""

LAG_FEATURES = f"""
SELECT feeder_id, timestamp_utc,
       {", ".join(f"lag(nd_mw, {k}) OVER w AS demand_lag_{k}" for k in (1, 2, 48, 96, 336))}
FROM ({PROCESSED_SERIES})
WINDOW w AS (PARTITION BY feeder_id ORDER BY timestamp_utc)
"""


def _full(agg: str, col: str, n: int, lo: int, hi: int) -> str:
    frame = f"PARTITION BY feeder_id ORDER BY timestamp_utc ROWS BETWEEN {lo} PRECEDING AND " + (
        "CURRENT ROW" if hi == 0 else f"{hi} PRECEDING")
    return f"CASE WHEN count({col}) OVER ({frame}) = {n} THEN {agg}({col}) OVER ({frame}) END"


ROLLING_FEATURES = f"""
SELECT feeder_id, timestamp_utc,
       {_full('avg', 'nd_mw', 48, 48, 1)} AS demand_rolling_mean_48,
       {_full('stddev_samp', 'nd_mw', 48, 48, 1)} AS demand_rolling_std_48,
       {_full('min', 'nd_mw', 48, 48, 1)} AS demand_rolling_min_48,
       {_full('max', 'nd_mw', 48, 48, 1)} AS demand_rolling_max_48,
       {_full('avg', 'nd_mw', 336, 336, 1)} AS demand_rolling_mean_336,
       {_full('stddev_samp', 'nd_mw', 336, 336, 1)} AS demand_rolling_std_336
FROM ({PROCESSED_SERIES})
"""

EXOGENOUS_WINDOWS = f"""
SELECT feeder_id, timestamp_utc,
       lag(temperature_mean, 48) OVER (PARTITION BY feeder_id ORDER BY timestamp_utc) AS temperature_lag_48,
       {_full('avg', 'temperature_mean', 48, 47, 0)} AS temperature_rolling_mean_48
FROM ({PROCESSED_SERIES})
"""

FOURIER_TERMS = f"""
SELECT feeder_id, timestamp_utc, t,
       {", ".join(f"sin(2 * pi() * {j} * t / 336) AS weekly_sin_{j}, cos(2 * pi() * {j} * t / 336) AS weekly_cos_{j}" for j in (1, 2, 3))},
       {", ".join(f"sin(2 * pi() * {j} * t / 17532) AS annual_sin_{j}, cos(2 * pi() * {j} * t / 17532) AS annual_cos_{j}" for j in (1, 2))}
FROM (SELECT feeder_id, timestamp_utc,
             CAST(round((epoch(timestamp_utc) - min(epoch(timestamp_utc)) OVER (PARTITION BY feeder_id)) / 1800)
                  AS BIGINT) AS t
      FROM ({PROCESSED_SERIES}))
"""

DOWNSAMPLE = f"""
SELECT feeder_id, date_trunc('hour', timestamp_utc) AS hour_utc, avg(nd_mw) AS nd_mw,
       avg(temperature_mean) AS temperature_mean, max(is_bank_holiday) AS is_bank_holiday,
       max(is_weekend) AS is_weekend
FROM ({PROCESSED_SERIES})
GROUP BY ALL
HAVING count(nd_mw) > 0
"""

FORECAST_ORIGINS = f"""
SELECT b.feeder_id, o AS origin_time, hour(o) AS hour
FROM (SELECT feeder_id, min(timestamp_utc) AS lo, max(timestamp_utc) AS hi
      FROM ({PROCESSED_SERIES}) GROUP BY feeder_id) b,
     unnest(generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2025-06-30 18:00:00', INTERVAL 6 HOUR)) AS g(o)
WHERE o BETWEEN b.lo AND b.hi
"""

HORIZON_TARGETS = f"""
SELECT feeder_id, origin_time, h AS forecast_horizon, origin_time + h * INTERVAL 30 MINUTE AS target_time
FROM ({FORECAST_ORIGINS}), generate_series(1, 96) AS g(h)
WHERE hour = 0
"""

MEAN_PROFILE = f"""
SELECT feeder_id, hour(timestamp_local) + minute(timestamp_local) / 60.0 AS time_of_day,
       avg(nd_mw) AS mean_all,
       avg(CASE WHEN is_weekend = 0 THEN nd_mw END) AS mean_weekday,
       avg(CASE WHEN is_weekend = 1 THEN nd_mw END) AS mean_weekend,
       avg(CASE WHEN is_bank_holiday = 1 THEN nd_mw END) AS mean_holiday,
       avg(CASE WHEN is_bank_holiday = 0 THEN nd_mw END) AS mean_non_holiday
FROM ({PROCESSED_SERIES})
GROUP BY ALL
"""

BINNED_RESPONSE = f"""
SELECT feeder_id, CAST(ceil(round(temperature_mean, 9)) AS BIGINT) AS bin_upper,
       ceil(round(temperature_mean, 9)) - 0.5 AS bin_centre, avg(nd_mw) AS mean_nd_mw, count(*) AS n
FROM ({PROCESSED_SERIES})
WHERE nd_mw IS NOT NULL AND temperature_mean IS NOT NULL
GROUP BY feeder_id, bin_upper, bin_centre
"""

DRIVER_CORRELATION = f"""
SELECT feeder_id, driver,
       CASE WHEN count(x) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation,
       count(x) AS n
FROM (SELECT feeder_id, driver, CASE WHEN nd_mw IS NOT NULL THEN x END AS x,
             CASE WHEN x IS NOT NULL THEN nd_mw END AS y
      FROM (SELECT feeder_id, nd_mw, unnest(['temperature_mean', 'temperature_min', 'temperature_max',
                                             'apparent_temperature_mean']) AS driver,
                   unnest([temperature_mean, temperature_min, temperature_max, apparent_temperature_mean]) AS x
            FROM ({PROCESSED_SERIES})))
GROUP BY feeder_id, driver
"""

MISSINGNESS_MATRIX = f"""
WITH p AS (SELECT feeder_id, year(timestamp_utc) AS year, month(timestamp_utc) AS month, nd_mw_is_missing
           FROM ({PROCESSED_SERIES})),
cells AS (SELECT feeder_id, y AS year, m AS month
          FROM (SELECT feeder_id, min(year) AS y0, max(year) AS y1 FROM p GROUP BY feeder_id),
               generate_series(y0, y1) AS gy(y), generate_series(1, 12) AS gm(m))
SELECT c.feeder_id, CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month,
       coalesce(sum(p.nd_mw_is_missing), 0) AS n_missing
FROM cells c LEFT JOIN p USING (feeder_id, year, month)
GROUP BY c.feeder_id, c.year, c.month
"""

VALUE_HISTOGRAM = f"""
WITH v AS (SELECT feeder_id, nd_mw AS x FROM ({PROCESSED_SERIES}) WHERE nd_mw IS NOT NULL),
r AS (SELECT feeder_id, min(x) AS lo, max(x) AS hi FROM v GROUP BY feeder_id),
b AS (SELECT v.feeder_id, CASE WHEN hi = lo THEN 1
                               ELSE least(CAST(floor((x - lo) / ((hi - lo) / 80)) AS INTEGER) + 1, 80) END AS bin
      FROM v JOIN r USING (feeder_id))
SELECT r.feeder_id, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 80 AS bin_low,
       lo + g.bin * (hi - lo) / 80 AS bin_high, count(b.bin) AS count
FROM r, generate_series(1, 80) AS g(bin)
LEFT JOIN b ON b.feeder_id = r.feeder_id AND b.bin = g.bin
GROUP BY r.feeder_id, g.bin, lo, hi
"""

SERIES_SUMMARY = f"""
SELECT feeder_id, count(*) AS rows, count(nd_mw) AS count, avg(nd_mw) AS mean, stddev_samp(nd_mw) AS std,
       min(nd_mw) AS min, quantile_cont(nd_mw, 0.25) AS q25, quantile_cont(nd_mw, 0.5) AS median,
       quantile_cont(nd_mw, 0.75) AS q75, max(nd_mw) AS max,
       min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time
FROM ({PROCESSED_SERIES})
GROUP BY feeder_id
"""

YEARLY_DISTRIBUTION = f"""
WITH v AS (SELECT feeder_id, year(timestamp_utc) AS year, nd_mw AS x FROM ({PROCESSED_SERIES})
           WHERE nd_mw IS NOT NULL),
q AS (SELECT feeder_id, year, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT feeder_id, CAST(year AS INTEGER) AS year, count(*) AS n, avg(x) AS mean, median(x) AS median,
       stddev_samp(x) AS std, any_value(q1) AS q1, any_value(q3) AS q3,
       min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS whisker_low,
       max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_high
FROM v JOIN q USING (feeder_id, year)
GROUP BY feeder_id, year
"""

ROBUST_OUTLIERS = f"""
WITH v AS (SELECT feeder_id, timestamp_utc, nd_mw FROM ({PROCESSED_SERIES}) WHERE nd_mw IS NOT NULL),
m AS (SELECT feeder_id, median(nd_mw) AS med FROM v GROUP BY feeder_id),
d AS (SELECT feeder_id, median(abs(nd_mw - med)) AS mad FROM v JOIN m USING (feeder_id) GROUP BY feeder_id)
SELECT feeder_id, timestamp_utc, nd_mw,
       0.6745 * (nd_mw - med) / CASE WHEN mad = 0 THEN 1.0 ELSE mad END AS z
FROM v JOIN m USING (feeder_id) JOIN d USING (feeder_id)
WHERE abs(0.6745 * (nd_mw - med) / CASE WHEN mad = 0 THEN 1.0 ELSE mad END) > 6
"""

FORECAST_READINESS = f"""
WITH o AS (SELECT feeder_id, count(nd_mw) AS n, max(CASE WHEN nd_mw IS NOT NULL THEN timestamp_utc END) AS last
           FROM ({PROCESSED_SERIES}) WHERE timestamp_utc <= TIMESTAMP '2025-06-01' GROUP BY feeder_id)
SELECT f.feeder_id, coalesce(o.n, 0) AS n_observed, o.last AS last_observed,
       (CASE WHEN coalesce(o.n, 0) < 336 THEN 'insufficient_history'
             WHEN o.last IS NULL OR epoch(TIMESTAMP '2025-06-01') - epoch(o.last) > 7200 THEN 'stale_data'
        END) IS NULL AS ready,
       CASE WHEN coalesce(o.n, 0) < 336 THEN 'insufficient_history'
            WHEN o.last IS NULL OR epoch(TIMESTAMP '2025-06-01') - epoch(o.last) > 7200 THEN 'stale_data' END
         AS reason
FROM (SELECT DISTINCT feeder_id FROM feeders) f LEFT JOIN o USING (feeder_id)
"""

_BACKTEST_E = f"(SELECT *, y_true - y_pred AS e FROM ({BASELINE_BACKTEST}))"

ABSOLUTE_ERRORS = f"""
SELECT model, feeder_id, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(-e) AS bias, count(*) AS n
FROM {_BACKTEST_E} GROUP BY model, feeder_id
"""

PERCENTAGE_ERRORS = f"""
SELECT model, feeder_id, 100 * avg(CASE WHEN abs(y_true) > 1e-9 THEN abs(e / y_true) END) AS mape,
       100 * sum(abs(e)) / (sum(abs(y_true)) + 1e-9) AS wape
FROM {_BACKTEST_E} GROUP BY model, feeder_id
"""

R_SQUARED = f"""
SELECT model, feeder_id, 1 - sum(e * e) / (var_pop(y_true) * count(*) + 1e-9) AS r2
FROM {_BACKTEST_E} GROUP BY model, feeder_id
"""

ERROR_BY_HORIZON = f"""
SELECT model, forecast_horizon, avg(abs(e)) AS mae, count(*) AS n
FROM {_BACKTEST_E} WHERE forecast_horizon IS NOT NULL GROUP BY model, forecast_horizon
"""

BASELINE_FOLD_BACKTEST = f"""
SELECT CAST((year(origin_time) - 2024) * 12 + month(origin_time) - 7 AS INTEGER) AS fold_id, model,
       avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, 100 * sum(abs(e)) / (sum(abs(y_true)) + 1e-9) AS wape,
       count(*) AS n
FROM {_BACKTEST_E}
WHERE origin_time >= TIMESTAMP '2024-07-01' AND origin_time < TIMESTAMP '2025-07-01'
GROUP BY ALL
"""


_ORIGIN_ANCHORS = f"""
WITH s AS (SELECT feeder_id, timestamp_utc, nd_mw FROM ({PROCESSED_SERIES})),
running AS (
  SELECT feeder_id, timestamp_utc,
         last_value(CASE WHEN nd_mw IS NOT NULL THEN timestamp_utc END IGNORE NULLS) OVER w AS anchor_time,
         last_value(nd_mw IGNORE NULLS) OVER w AS anchor_value
  FROM s WINDOW w AS (PARTITION BY feeder_id ORDER BY timestamp_utc
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.feeder_id, r.timestamp_utc AS origin_time, r.anchor_time, r.anchor_value, h AS step,
       r.anchor_time + h * INTERVAL 30 MINUTE AS target_time
FROM running r JOIN ({FORECAST_ORIGINS}) o ON o.feeder_id = r.feeder_id AND o.origin_time = r.timestamp_utc,
     generate_series(1, 96) AS g(h)
WHERE o.hour = 0 AND r.anchor_time IS NOT NULL
"""

LAST_VALUE_FORECAST = f"""
SELECT feeder_id, origin_time, CAST(step AS INTEGER) AS step, target_time, anchor_value AS y_pred
FROM ({_ORIGIN_ANCHORS})
"""

SEASONAL_NAIVE_FORECAST = f"""
SELECT a.feeder_id, a.origin_time, CAST(a.step AS INTEGER) AS step, a.target_time, s.nd_mw AS y_pred,
       CAST(k.season AS INTEGER) AS season
FROM ({_ORIGIN_ANCHORS}) a, (VALUES (48), (336)) AS k(season)
LEFT JOIN ({PROCESSED_SERIES}) s ON s.feeder_id = a.feeder_id
     AND s.timestamp_utc = a.target_time - CAST(ceil(a.step / k.season) * k.season AS INTEGER) * INTERVAL 30 MINUTE
"""

SEASONAL_AVERAGE_FORECAST = f"""
SELECT a.feeder_id, a.origin_time, CAST(a.step AS INTEGER) AS step, a.target_time, avg(s.nd_mw) AS y_pred
FROM ({_ORIGIN_ANCHORS}) a, generate_series(1, 4) AS g(k)
LEFT JOIN ({PROCESSED_SERIES}) s ON s.feeder_id = a.feeder_id
     AND s.timestamp_utc = a.target_time - g.k * INTERVAL 7 DAY AND s.timestamp_utc <= a.anchor_time
GROUP BY a.feeder_id, a.origin_time, a.step, a.target_time
"""

CLOCK_CHANGE_DAYS = f"""
WITH p AS (SELECT feeder_id, timestamp_utc, nd_mw, {_LOCAL_DATE} AS d FROM ({PROCESSED_SERIES})),
days AS (SELECT feeder_id, d AS change_date, count(*) AS n_day_rows FROM p GROUP BY ALL
         HAVING count(*) IN (46, 50))
SELECT p.feeder_id, days.change_date, p.timestamp_utc, p.nd_mw, days.n_day_rows
FROM p JOIN days ON p.feeder_id = days.feeder_id AND p.d BETWEEN days.change_date - 1 AND days.change_date + 2
"""

LATEST_WINDOW = f"""
WITH p AS (SELECT feeder_id, timestamp_utc, nd_mw FROM ({PROCESSED_SERIES})),
h AS (SELECT *, row_number() OVER (PARTITION BY feeder_id ORDER BY timestamp_utc DESC) AS position
      FROM p WHERE timestamp_utc <= TIMESTAMP '2025-06-01'),
f AS (SELECT *, row_number() OVER (PARTITION BY feeder_id ORDER BY timestamp_utc) AS position
      FROM p WHERE timestamp_utc > TIMESTAMP '2025-06-01')
SELECT feeder_id, timestamp_utc, 'history' AS role, CAST(position AS INTEGER) AS position, nd_mw
FROM h WHERE position <= 336
UNION ALL
SELECT feeder_id, timestamp_utc, 'future', CAST(position AS INTEGER), nd_mw FROM f WHERE position <= 96
"""

FILL_GAPS = f"""
SELECT feeder_id, timestamp_utc, coalesce(nd_mw, avg(nd_mw) OVER (PARTITION BY feeder_id)) AS nd_mw,
       coalesce(temperature_mean, last_value(temperature_mean IGNORE NULLS) OVER a,
                last_value(temperature_mean IGNORE NULLS) OVER d, 0.0) AS temperature_mean,
       coalesce(wind_speed_mean, last_value(wind_speed_mean IGNORE NULLS) OVER a,
                last_value(wind_speed_mean IGNORE NULLS) OVER d, 0.0) AS wind_speed_mean
FROM ({PROCESSED_SERIES})
WHERE timestamp_utc < TIMESTAMP '2024-07-01'
WINDOW a AS (PARTITION BY feeder_id ORDER BY timestamp_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       d AS (PARTITION BY feeder_id ORDER BY timestamp_utc DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STANDARDIZE_FEATURES = f"""
WITH p AS (SELECT feeder_id, timestamp_utc, nd_mw, temperature_mean FROM ({PROCESSED_SERIES})),
st AS (SELECT feeder_id, avg(nd_mw) AS m1, CASE WHEN stddev_pop(nd_mw) = 0 THEN 1 ELSE stddev_pop(nd_mw) END AS s1,
              avg(temperature_mean) AS m2,
              CASE WHEN stddev_pop(temperature_mean) = 0 THEN 1 ELSE stddev_pop(temperature_mean) END AS s2
       FROM p WHERE timestamp_utc < TIMESTAMP '2024-07-01' GROUP BY feeder_id)
SELECT p.feeder_id, p.timestamp_utc, (nd_mw - m1) / s1 AS nd_mw_z, (temperature_mean - m2) / s2 AS temperature_mean_z
FROM p LEFT JOIN st USING (feeder_id)
"""

EXOGENOUS_DESIGN = f"""
SELECT feeder_id, hour_utc, temperature_mean, is_bank_holiday, is_weekend,
       {", ".join(f"sin(2 * pi() * {j} * t / 168) AS weekly_sin_{j}, cos(2 * pi() * {j} * t / 168) AS weekly_cos_{j}" for j in (1, 2, 3))},
       {", ".join(f"sin(2 * pi() * {j} * t / 8766) AS annual_sin_{j}, cos(2 * pi() * {j} * t / 8766) AS annual_cos_{j}" for j in (1, 2))}
FROM (SELECT *, round((epoch(hour_utc) - min(epoch(hour_utc)) OVER (PARTITION BY feeder_id)) / 3600) AS t
      FROM ({DOWNSAMPLE}))
"""

FOLD_ASSIGNMENT = f"""
WITH folds AS (SELECT CAST(i AS INTEGER) AS fold_id, TIMESTAMP '2023-01-01' AS train_start,
                      TIMESTAMP '2024-07-01' + i * INTERVAL 1 MONTH AS val_start,
                      TIMESTAMP '2024-07-01' + (i + 1) * INTERVAL 1 MONTH AS val_end
               FROM generate_series(0, 11) AS g(i))
SELECT p.feeder_id, p.timestamp_utc, f.fold_id,
       CASE WHEN p.timestamp_utc >= f.val_start THEN 'validation' ELSE 'train' END AS role
FROM (SELECT feeder_id, timestamp_utc FROM ({PROCESSED_SERIES})) p
JOIN folds f ON p.timestamp_utc >= f.train_start AND p.timestamp_utc < f.val_end
"""

_RADII_WIDE = f"""
SELECT model_name, bucket, max(CASE WHEN level = 0.8 THEN radius END) AS r80,
       max(CASE WHEN level = 0.95 THEN radius END) AS r95
FROM ({CONFORMAL_RADII}) GROUP BY model_name, bucket
"""

APPLY_INTERVAL_BANDS = f"""
WITH f AS (SELECT *, {_BUCKET} AS bucket FROM ({ISSUED_UNIQUE})
           WHERE forecast_created_at >= TIMESTAMP '2025-01-01'),
r AS ({_RADII_WIDE})
SELECT f.feeder_id, f.model_name, f.model_version, f.forecast_created_at, f.forecast_for, f.horizon_step,
       f.point_forecast_mw,
       f.point_forecast_mw - coalesce(b.r80, a.r80) AS lower_80_mw, f.point_forecast_mw + coalesce(b.r80, a.r80) AS upper_80_mw,
       f.point_forecast_mw - coalesce(b.r95, a.r95) AS lower_95_mw, f.point_forecast_mw + coalesce(b.r95, a.r95) AS upper_95_mw
FROM f LEFT JOIN r b ON b.model_name = f.model_name AND b.bucket = f.bucket
LEFT JOIN r a ON a.model_name = f.model_name AND a.bucket = 'all'
"""

INTERVAL_REPORT = f"""
WITH b AS (SELECT x.*, p.nd_mw AS y FROM ({APPLY_INTERVAL_BANDS}) x
           LEFT JOIN ({PROCESSED_SERIES}) p ON p.feeder_id = x.feeder_id AND p.timestamp_utc = x.forecast_for),
l AS (SELECT model_name, 0.8 AS level, y, lower_80_mw AS lo, upper_80_mw AS hi FROM b
      UNION ALL SELECT model_name, 0.95, y, lower_95_mw, upper_95_mw FROM b)
SELECT model_name, level, level AS nominal, avg(CASE WHEN lo <= y AND y <= hi THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(hi - lo) AS mean_width, count(*) AS n
FROM l WHERE y IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL
GROUP BY model_name, level
"""

PINBALL_LOSS = f"""
WITH s AS ({ISSUED_SCORED}),
l AS (SELECT model_name, model_version, y_true, unnest([0.025, 0.1, 0.5, 0.9, 0.975]) AS quantile,
             unnest([lower_95_mw, lower_80_mw, point_forecast_mw, upper_80_mw, upper_95_mw]) AS yq FROM s)
SELECT model_name, model_version, quantile,
       avg(greatest(quantile * (y_true - yq), (quantile - 1) * (y_true - yq))) AS loss, count(*) AS n
FROM l WHERE yq IS NOT NULL GROUP BY ALL
"""

BAND_COVERAGE = f"""
WITH s AS ({ISSUED_SCORED}),
l AS (SELECT model_name, model_version, y_true, 0.8 AS level, lower_80_mw AS lo, upper_80_mw AS hi FROM s
      UNION ALL SELECT model_name, model_version, y_true, 0.95, lower_95_mw, upper_95_mw FROM s)
SELECT model_name, model_version, level, avg(CASE WHEN lo <= y_true AND y_true <= hi THEN 1.0 ELSE 0.0 END) AS coverage,
       count(*) AS n
FROM l WHERE lo IS NOT NULL AND hi IS NOT NULL GROUP BY ALL
"""

BEST_MODEL_ERRORS = f"""
WITH best AS (SELECT model_name, model_version FROM ({ISSUED_SCORES})
              ORDER BY mae, model_name, model_version LIMIT 1)
SELECT s.model_name, s.model_version, s.horizon_step, avg(abs(y_true - point_forecast_mw)) AS mae, count(*) AS n
FROM ({ISSUED_SCORED}) s JOIN best USING (model_name, model_version)
GROUP BY ALL
"""

ERROR_BREAKDOWNS = f"""
WITH b AS (SELECT x.model, x.y_true, x.y_pred, x.forecast_horizon, p.timestamp_local, p.is_bank_holiday
           FROM ({BASELINE_BACKTEST}) x
           LEFT JOIN ({PROCESSED_SERIES}) p ON p.feeder_id = x.feeder_id AND p.timestamp_utc = x.target_time),
l AS (SELECT model, y_true, y_pred,
             unnest(['hour', 'day_of_week', 'season', 'forecast_horizon', 'is_bank_holiday']) AS breakdown,
             unnest([CAST(hour(timestamp_local) AS VARCHAR), CAST(isodow(timestamp_local) - 1 AS VARCHAR),
                     {_SEASON.replace("timestamp_local", "timestamp_local")},
                     CAST(forecast_horizon AS VARCHAR), CAST(is_bank_holiday AS VARCHAR)]) AS group_value
      FROM b)
SELECT model, breakdown, group_value, avg(abs(y_true - y_pred)) AS mae, count(*) AS n
FROM l WHERE group_value IS NOT NULL GROUP BY ALL
"""

ISSUE_FORECASTS = f"""
WITH r AS ({FORECAST_READINESS}),
rad AS ({_RADII_WIDE}),
pts AS (
  SELECT r.feeder_id, TIMESTAMP '2025-06-01' AS forecast_created_at,
         TIMESTAMP '2025-06-01' + h * INTERVAL 30 MINUTE AS forecast_for, CAST(h AS INTEGER) AS horizon_step,
         'baseline_last_week' AS model_name, '1.0.0' AS model_version, s.nd_mw AS point_forecast_mw,
         {_BUCKET.replace("horizon_step", "h")} AS bucket
  FROM r, generate_series(1, 96) AS g(h)
  LEFT JOIN ({PROCESSED_SERIES}) s ON s.feeder_id = r.feeder_id
       AND s.timestamp_utc = TIMESTAMP '2025-06-01' + h * INTERVAL 30 MINUTE - INTERVAL 7 DAY
  WHERE r.ready)
SELECT p.feeder_id, p.forecast_created_at, p.forecast_for, p.horizon_step, p.model_name, p.model_version,
       p.point_forecast_mw,
       p.point_forecast_mw - coalesce(b.r80, a.r80) AS lower_80_mw, p.point_forecast_mw + coalesce(b.r80, a.r80) AS upper_80_mw,
       p.point_forecast_mw - coalesce(b.r95, a.r95) AS lower_95_mw, p.point_forecast_mw + coalesce(b.r95, a.r95) AS upper_95_mw,
       CAST(NULL AS VARCHAR) AS refusal
FROM pts p LEFT JOIN rad b ON b.model_name = p.model_name AND b.bucket = p.bucket
LEFT JOIN rad a ON a.model_name = p.model_name AND a.bucket = 'all'
UNION ALL
SELECT feeder_id, TIMESTAMP '2025-06-01', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, reason
FROM r WHERE NOT ready
"""

BUILD_FEATURE_TABLE = f"""
SELECT p.feeder_id, p.timestamp_utc, p.nd_mw, l.demand_lag_1, l.demand_lag_48, r.demand_rolling_mean_48,
       r.demand_rolling_mean_336, c.hour, c.day_of_week, d.heating_degree, e.temperature_lag_48
FROM ({PROCESSED_SERIES}) p
JOIN ({LAG_FEATURES}) l USING (feeder_id, timestamp_utc)
JOIN ({ROLLING_FEATURES}) r USING (feeder_id, timestamp_utc)
JOIN ({CALENDAR_FEATURES}) c USING (feeder_id, timestamp_utc)
JOIN ({DEGREE_FEATURES}) d USING (feeder_id, timestamp_utc)
JOIN ({EXOGENOUS_WINDOWS}) e USING (feeder_id, timestamp_utc)
"""

SEQUENCE_WINDOWS = f"""
SELECT feeder_id, window_start, inputs, outputs
FROM (SELECT feeder_id, timestamp_utc AS window_start,
             list(nd_mw) OVER (PARTITION BY feeder_id ORDER BY timestamp_utc
                               ROWS BETWEEN CURRENT ROW AND 335 FOLLOWING) AS inputs,
             list(nd_mw) OVER (PARTITION BY feeder_id ORDER BY timestamp_utc
                               ROWS BETWEEN 336 FOLLOWING AND 431 FOLLOWING) AS outputs
      FROM ({FILL_GAPS}))
WHERE len(inputs) = 336 AND len(outputs) = 96
"""


_FEATURES_FULL = f"""
SELECT p.*, l.* EXCLUDE (feeder_id, timestamp_utc), r.* EXCLUDE (feeder_id, timestamp_utc),
       c.* EXCLUDE (feeder_id, timestamp_utc), d.* EXCLUDE (feeder_id, timestamp_utc),
       e.* EXCLUDE (feeder_id, timestamp_utc)
FROM ({PROCESSED_SERIES}) p
JOIN ({LAG_FEATURES}) l USING (feeder_id, timestamp_utc)
JOIN ({ROLLING_FEATURES}) r USING (feeder_id, timestamp_utc)
JOIN ({CALENDAR_FEATURES}) c USING (feeder_id, timestamp_utc)
JOIN ({DEGREE_FEATURES}) d USING (feeder_id, timestamp_utc)
JOIN ({EXOGENOUS_WINDOWS}) e USING (feeder_id, timestamp_utc)
"""

DROP_INCOMPLETE = f"""
SELECT feeder_id, timestamp_utc, nd_mw FROM ({_FEATURES_FULL})
WHERE nd_mw IS NOT NULL
  AND demand_lag_1 IS NOT NULL AND demand_lag_2 IS NOT NULL AND demand_lag_48 IS NOT NULL
  AND demand_lag_96 IS NOT NULL AND demand_lag_336 IS NOT NULL
  AND demand_rolling_mean_48 IS NOT NULL AND demand_rolling_std_48 IS NOT NULL
  AND demand_rolling_min_48 IS NOT NULL AND demand_rolling_max_48 IS NOT NULL
  AND demand_rolling_mean_336 IS NOT NULL AND demand_rolling_std_336 IS NOT NULL
  AND temperature_mean IS NOT NULL AND temperature_min IS NOT NULL AND temperature_max IS NOT NULL
  AND apparent_temperature_mean IS NOT NULL AND temperature_lag_48 IS NOT NULL
  AND temperature_rolling_mean_48 IS NOT NULL AND temperature_squared IS NOT NULL
  AND heating_degree IS NOT NULL AND cooling_degree IS NOT NULL
"""


def _samples(origins: str, label: bool) -> str:
    y = ", t.nd_mw AS y" if label else ""
    return f"""
WITH f AS (SELECT *, CAST(epoch(timestamp_utc) / 1800 AS BIGINT) AS slot FROM ({_FEATURES_FULL})),
o AS ({origins})
SELECT o.feeder_id, o.timestamp_utc AS origin_time, t.timestamp_utc AS target_time,
       CAST(h AS INTEGER) AS forecast_horizon, o.nd_mw AS demand_origin, o.demand_lag_1,
       o.demand_rolling_mean_48, t.hour, t.day_of_week, t.temperature_mean, t.is_bank_holiday{y}
FROM o, generate_series(1, 96) AS g(h)
JOIN f t ON t.feeder_id = o.feeder_id AND t.slot = o.slot + h
"""


HORIZON_SAMPLES = _samples(
    "SELECT * EXCLUDE (first_slot) FROM (SELECT *, min(slot) OVER (PARTITION BY feeder_id) AS first_slot FROM f) "
    "WHERE (slot - first_slot) % 2 = 0", True)

ORIGIN_SAMPLES = _samples("SELECT * FROM f WHERE timestamp_utc = TIMESTAMP '2025-06-01'", False)

LOAD_OBSERVATION_TABLES = f"""
SELECT unnest(['demand', 'weather', 'calendar']) AS table_name, count(*) AS rows_written
FROM ({PROCESSED_SERIES})
"""

# Restatements by job name.
BY_JOB = {
    "ingest_demand_readings": CLEAN_READINGS,
    "clean_series": CLEAN_SERIES_COUNTS,
    "time_grid": READINGS_GRID,
    "periods_per_day": PERIODS_PER_DAY,
    "ingest_holiday_feed": HOLIDAY_CALENDAR,
    "ingest_weather_payloads": STATION_HOURS,
    "regional_weather": ZONE_WEATHER_HOURLY,
    "horizon_buckets": HORIZON_BUCKETS,
    "store_forecasts": FORECAST_KEY_CONFLICTS,
    "upsample_weather": ZONE_WEATHER_HALF_HOURLY,
    "prepare_processed_series": PROCESSED_SERIES,
    "backtest_baselines": BASELINE_BACKTEST,
    "point_metrics": BASELINE_POINT_METRICS,
    "score_issued_forecasts": ISSUED_SCORES,
    "calibrate_intervals": CONFORMAL_RADII,
    "peak_mae": BASELINE_PEAK_MAE,
    "validate_readings": VALIDATION_REPORT,
    "chronological_split": CHRONOLOGICAL_SPLIT,
    "degree_features": DEGREE_FEATURES,
    "profile_keys": PROFILE_KEYS,
    "calendar_features": CALENDAR_FEATURES,
    "cyclical_encoding": CYCLICAL_ENCODING,
    "anniversary_distance": ANNIVERSARY_DISTANCE,
    "holiday_flags": HOLIDAY_FLAGS,
    "settlement_to_timestamp": SETTLEMENT_TO_TIMESTAMP,
    "timestamp_to_settlement": TIMESTAMP_TO_SETTLEMENT,
    "expected_periods": EXPECTED_PERIODS,
    "nonexistent_local_times": NONEXISTENT_LOCAL_TIMES,
    "duplicate_local_times": DUPLICATE_LOCAL_TIMES,
    "trim_date_range": TRIM_DATE_RANGE,
    "lag_features": LAG_FEATURES,
    "rolling_features": ROLLING_FEATURES,
    "exogenous_windows": EXOGENOUS_WINDOWS,
    "fourier_terms": FOURIER_TERMS,
    "downsample": DOWNSAMPLE,
    "forecast_origins": FORECAST_ORIGINS,
    "horizon_targets": HORIZON_TARGETS,
    "mean_profile": MEAN_PROFILE,
    "binned_response": BINNED_RESPONSE,
    "driver_correlation": DRIVER_CORRELATION,
    "missingness_matrix": MISSINGNESS_MATRIX,
    "value_histogram": VALUE_HISTOGRAM,
    "series_summary": SERIES_SUMMARY,
    "yearly_distribution": YEARLY_DISTRIBUTION,
    "robust_outliers": ROBUST_OUTLIERS,
    "forecast_readiness": FORECAST_READINESS,
    "absolute_errors": ABSOLUTE_ERRORS,
    "percentage_errors": PERCENTAGE_ERRORS,
    "r_squared": R_SQUARED,
    "error_by_horizon": ERROR_BY_HORIZON,
    "baseline_fold_backtest": BASELINE_FOLD_BACKTEST,
    "stream_demand_readings": CLEAN_READINGS,
    "stream_forecast_readiness": FORECAST_READINESS,
    "stream_accuracy_monitor": DAILY_ACCURACY,
    "last_value_forecast": LAST_VALUE_FORECAST,
    "seasonal_naive_forecast": SEASONAL_NAIVE_FORECAST,
    "seasonal_average_forecast": SEASONAL_AVERAGE_FORECAST,
    "clock_change_days": CLOCK_CHANGE_DAYS,
    "latest_window": LATEST_WINDOW,
    "fill_gaps": FILL_GAPS,
    "standardize_features": STANDARDIZE_FEATURES,
    "exogenous_design": EXOGENOUS_DESIGN,
    "fold_assignment": FOLD_ASSIGNMENT,
    "apply_interval_bands": APPLY_INTERVAL_BANDS,
    "interval_report": INTERVAL_REPORT,
    "pinball_loss": PINBALL_LOSS,
    "band_coverage": BAND_COVERAGE,
    "best_model_errors": BEST_MODEL_ERRORS,
    "error_breakdowns": ERROR_BREAKDOWNS,
    "issue_forecasts": ISSUE_FORECASTS,
    "build_feature_table": BUILD_FEATURE_TABLE,
    "sequence_windows": SEQUENCE_WINDOWS,
    "drop_incomplete": DROP_INCOMPLETE,
    "horizon_samples": HORIZON_SAMPLES,
    "origin_samples": ORIGIN_SAMPLES,
    "load_observation_tables": LOAD_OBSERVATION_TABLES,
}
