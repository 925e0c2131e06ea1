"""Air-quality feature and report jobs over hourly readings, weather forecasts and stored forecasts.

Daily features are rolled up from hourly rows; requests get weather through a
point-in-time join so that training and inference only see what was known
at the time; reports score stored forecasts against measured daily means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.core import mean_rounded, round_half_up
from eventide.operators import features as ft
from eventide.sources.sinks import read_versioned, write_versioned
from eventide.sources.tables import read_table

DAY_MS = ft.DAY_MS
#: Time-to-live of a daily weather row in point-in-time lookups.
WEATHER_TTL_MS = 12 * 3_600_000
LEADS = list(range(1, 8))
#: Model versions by alias.
ALIASES = {"champion": "12", "challenger": "7"}


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "air_readings")


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    return ft.daily_means(readings(spark, root))


def daily_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    return ft.daily_weather(read_table(spark, root, "weather_hourly"))


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather forecasts rolled up per station, day and lead."""
    return daily_weather_rows(spark, root)


def daily_air_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean PM2.5 with weekend flag and the previous calendar day's mean."""
    return ft.daily_air_quality(daily_means(spark, root))


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations in readings and weather forecasts, one row per rule; the failing rows go to a quarantine."""
    counts = []
    for table, rules in (("air_readings", ft.AIR_RULES), ("weather_hourly", ft.WEATHER_RULES)):
        rows = read_table(spark, root, table)
        write_versioned(ft.quarantine(rows, rules), session.table_path(spark, root, f"quarantine/{table}"))
        counts.append(ft.validate(rows, table, rules, on_fail="count"))
    return counts[0].unionByName(counts[1])


def quarantined_rows(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The failing rows that the last validation put aside, with the rules they break."""
    return read_versioned(spark, session.table_path(spark, root, f"quarantine/{table}"))


def pm25_calendar_lags(spark: SparkSession, root: str) -> DataFrame:
    """Daily means with the values one, two and three calendar days earlier."""
    d = daily_means(spark, root).select("location_id", "day", "pm2_5")
    return ft.calendar_lags(d, ["location_id"], "day", "pm2_5", [1, 2, 3]).select(
        "location_id", "day", "pm2_5", "lag1", "lag2", "lag3")


def forecast_requests_for(stations_days: DataFrame, leads: list[int] = LEADS) -> DataFrame:
    """One request per (location_id, as_of) and lead, for the day as_of + lead."""
    return stations_days.select("location_id", "as_of", F.explode(F.array(*[F.lit(k) for k in leads]))
                                .alias("lead_days")).withColumn("day", F.date_add("as_of", F.col("lead_days")))


def forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests for every station, every run date of its reading span, and leads 1 to 7."""
    span = (readings(spark, root).groupBy("location_id")
            .agg(F.to_date(F.min("measured_at")).alias("d0"), F.to_date(F.max("measured_at")).alias("d1")))
    days = span.select("location_id", F.explode(F.sequence("d0", "d1")).alias("as_of"))
    return forecast_requests_for(days).select("location_id", "as_of", F.col("lead_days").cast("int"), "day")


def day_ms(c: str) -> F.Column:
    return F.unix_millis(F.col(c).cast("timestamp"))


def weather_at(requests: DataFrame, weather: DataFrame,
               cols: tuple[str, ...] = ("temperature_2m", "wind_speed_10m", "wet_hours")) -> DataFrame:
    """Attach the newest daily weather row of the request's station and lead within the TTL.

    Requests carry ``location_id``, ``lead_days`` and ``day`` (request time is
    that day at 00:00); weather rows are timed at their day at 00:00.
    """
    req = requests.withColumn("_rt", day_ms("day"))
    w = weather.withColumn("_wt", day_ms("day"))
    out = ft.point_in_time_join(req, w, ["location_id", "lead_days"], "_rt", "_wt", list(cols), WEATHER_TTL_MS,
                                bucket_ms=30 * DAY_MS)
    return out.drop("_rt")


def weather_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Each (station, day) of the daily air table crossed with leads 1 to 7, with its weather row."""
    req = forecast_requests_for(daily_air_quality(spark, root).select("location_id", F.col("day").alias("as_of")))
    req = req.select("location_id", F.col("as_of").alias("day"), F.col("lead_days").cast("int"))
    return weather_at(req, daily_weather_rows(spark, root)).select(
        "location_id", "day", "lead_days", "temperature_2m", "wind_speed_10m", "wet_hours")


def training_rows(spark: SparkSession, root: str, lead: int = 1) -> DataFrame:
    """Label, yesterday baseline, and weather known ``lead`` days ahead plus the weekend flag."""
    daq = daily_air_quality(spark, root)
    req = daq.select("location_id", "day", F.lit(lead).alias("lead_days"), "pm2_5",
                     F.col("pm2_5_lag1").alias("baseline"), "is_weekend")
    with_w = weather_at(req, daily_weather_rows(spark, root))
    out = with_w.select("location_id", "day", "pm2_5", "baseline",
                        F.col("temperature_2m").cast("double"), F.col("wind_speed_10m").cast("double"),
                        F.col("wet_hours").cast("double"),
                        F.when(F.col("is_weekend"), 1.0).otherwise(0.0).alias("is_weekend"))
    return out.dropna(subset=["pm2_5", "baseline", "temperature_2m", "wind_speed_10m", "wet_hours", "is_weekend"])


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """One training row per station and day for lead 1."""
    return training_rows(spark, root, 1)


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of hours without a usable reading, per station."""
    return ft.outages(read_table(spark, root, "air_readings"))


def reading_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station: rows, distinct hours, first and last day, and hours without a reading."""
    agg = (readings(spark, root).groupBy("location_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("measured_at").alias("hours"),
                F.to_date(F.min("measured_at")).alias("first_day"), F.to_date(F.max("measured_at")).alias("last_day")))
    slots = (F.datediff("last_day", "first_day") + 1) * 24
    return agg.select("location_id", "rows", "hours", "first_day", "last_day",
                      (slots - F.col("hours")).cast("long").alias("missing_hours"))


def weekend_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the rounded daily means on weekend days and on weekdays, per station."""
    d = daily_means(spark, root)
    return (d.groupBy("location_id", (F.weekday("day") >= 5).alias("is_weekend"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("pm2_5").alias("mean_pm2_5")))


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pm25_predictions").dropDuplicates(["location_id", "as_of", "day", "model_version"])


def errors_of(preds: DataFrame, observed: DataFrame) -> DataFrame:
    """Forecasts beside the measured daily mean of their day, with the absolute error."""
    obs = observed.select("location_id", "day", F.col("pm2_5").alias("observed"))
    return (preds.join(obs, ["location_id", "day"])
            .select("location_id", "as_of", "day", "lead_days", "model_version", F.col("pm2_5").alias("predicted"),
                    "observed", F.abs(F.col("pm2_5") - F.col("observed")).alias("abs_error")))


def prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every stored forecast with a measurement, and its absolute error."""
    return errors_of(predictions(spark, root), daily_means(spark, root))


def error_table(errors: DataFrame, days: int = 30) -> DataFrame:
    """MAE (2 places) and count per (window, version, lead): all rows, and the last ``days`` measured days."""
    last_day = errors.select(F.max("day")).scalar()
    recent = F.col("day") > F.date_sub(last_day, days)
    windows = F.when(recent, F.array(F.lit("all"), F.lit(f"last_{days}"))).otherwise(F.array(F.lit("all")))
    return (errors.select(F.explode(windows).alias("window"), "model_version", "lead_days", "abs_error")
            .groupBy("window", "model_version", "lead_days")
            .agg(mean_rounded("abs_error", 2).alias("mae"), F.count(F.lit(1)).alias("predictions")))


def error_by_version_and_lead(spark: SparkSession, root: str) -> DataFrame:
    """MAE and count per model version and lead, overall and over the last 30 measured days."""
    return error_table(prediction_errors(spark, root))


def lower_of(champion: F.Column, challenger: F.Column) -> F.Column:
    """Which alias has the lower value; a missing one loses, both missing names the champion."""
    return (F.when(champion.isNull() & challenger.isNull(), F.lit("champion"))
            .when(champion.isNull(), F.lit("challenger"))
            .when(challenger.isNull(), F.lit("champion"))
            .when(champion < challenger, F.lit("champion"))
            .when(champion > challenger, F.lit("challenger"))
            .otherwise(F.lit("equal")))


def compare_aliases(table: DataFrame, spark: SparkSession, leads: list[int] = LEADS) -> DataFrame:
    """Per lead, the champion's and challenger's MAE side by side, the lower one, and the overall winner."""
    t = table.where(F.col("window") == "all")
    piv = t.groupBy("lead_days").agg(
        F.max(F.when(F.col("model_version") == ALIASES["champion"], F.col("mae"))).alias("champion_mae"),
        F.max(F.when(F.col("model_version") == ALIASES["challenger"], F.col("mae"))).alias("challenger_mae"))
    grid = spark.createDataFrame([(k,) for k in leads], "lead_days int")
    rows = (grid.join(piv, "lead_days", "left")
            .withColumn("lower", lower_of(F.col("champion_mae"), F.col("challenger_mae"))))
    n = len(leads)
    winner = rows.select(
        F.when(F.count_if(F.col("lower") == "champion") == n, F.lit("champion"))
        .when(F.count_if(F.col("lower") == "challenger") == n, F.lit("challenger"))).scalar()
    return rows.select("lead_days", "champion_mae", "challenger_mae", "lower", winner.alias("all_leads"))


def champion_vs_challenger(spark: SparkSession, root: str) -> DataFrame:
    """Per lead, champion and challenger MAE and which is lower."""
    return compare_aliases(error_by_version_and_lead(spark, root), spark)


def alias_of(version: F.Column) -> F.Column:
    out = F.lit("")
    for alias, v in ALIASES.items():
        out = F.when(version == v, F.lit(alias)).otherwise(out)
    return out


def latest_run(preds: DataFrame, as_of: str | None) -> DataFrame:
    """All rows of each station's newest run on or before ``as_of`` (any date when None)."""
    p = preds if as_of is None else preds.where(F.col("as_of") <= F.lit(as_of).cast("date"))
    newest = p.groupBy("location_id").agg(F.max("as_of").alias("as_of"))
    return p.join(newest, ["location_id", "as_of"], "left_semi")


#: Run date of the latest-forecast report.
REPORT_AS_OF = "2026-12-20"


def latest_forecast(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Forecasts of the newest run on or before a date, with the model alias."""
    return latest_run(predictions(spark, root), as_of).select(
        "location_id", "as_of", "day", "lead_days", "model_version", "pm2_5",
        alias_of(F.col("model_version")).alias("alias"))


def last_day_vs_measured(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast made for each station's last measured day, beside the measurement."""
    e = prediction_errors(spark, root)
    last = e.groupBy("location_id").agg(F.max("day").alias("day"))
    return e.join(last, ["location_id", "day"], "left_semi").select(
        "location_id", "day", "as_of", "lead_days", "model_version", "predicted", "observed")


#: Day pairs compared by the forecast report.
DAY_PAIRS = [("2026-12-21", "2026-12-25"), ("2026-12-25", "2026-12-22"), ("2026-12-21", "2027-01-15")]


def compare_days(forecast: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """For each station and day pair: both values, which is higher, and the rounded gap."""
    f = forecast.select("location_id", "day", "pm2_5")
    pair_col = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("second_day"))
                         for a, b in pairs])
    grid = (f.select("location_id").distinct()
            .select("location_id", F.explode(pair_col).alias("p")).select("location_id", "p.*"))
    a = f.select("location_id", F.col("day").alias("first_day"), F.col("pm2_5").alias("first_value"))
    b = f.select("location_id", F.col("day").alias("second_day"), F.col("pm2_5").alias("second_value"))
    j = grid.join(a, ["location_id", "first_day"], "left").join(b, ["location_id", "second_day"], "left")
    x, y = F.col("first_value"), F.col("second_value")
    higher = (F.when(x.isNull() | y.isNull(), F.lit("not_covered")).when(x > y, F.lit("first"))
              .when(x < y, F.lit("second")).otherwise(F.lit("equal")))
    return j.select("location_id", "first_day", "second_day", "first_value", "second_value", higher.alias("higher"),
                    round_half_up(F.abs(x - y), 2).alias("gap"))


def compare_forecast_days(spark: SparkSession, root: str) -> DataFrame:
    """Champion forecasts of the latest run compared across fixed day pairs."""
    champ = latest_forecast(spark, root).where(F.col("alias") == "champion")
    return compare_days(champ, DAY_PAIRS)


#: Date range of the range summary, given in reverse order on purpose: it is swapped.
RANGE = ("2026-12-24", "2026-12-12")


def range_summary(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Highest and lowest daily value with their days (earliest on a tie) and the mean, per station."""
    lo, hi = sorted([start, end])
    d = daily.where(F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    dn = F.datediff("day", F.lit("1970-01-01").cast("date"))
    agg = d.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.max(F.struct(F.col("pm2_5").alias("v"), (-dn).alias("nd"))).alias("hi"),
        F.min(F.struct(F.col("pm2_5").alias("v"), dn.alias("d"))).alias("lo"),
        mean_rounded("pm2_5", 2).alias("mean"))
    return agg.select("location_id", "days", F.col("hi.v").alias("highest"),
                      F.date_add(F.lit("1970-01-01").cast("date"), -F.col("hi.nd")).alias("highest_day"),
                      F.col("lo.v").alias("lowest"),
                      F.date_add(F.lit("1970-01-01").cast("date"), F.col("lo.d")).alias("lowest_day"), "mean")


def pm25_range_summary(spark: SparkSession, root: str) -> DataFrame:
    """Highest, lowest and mean daily PM2.5 over a date range, per station."""
    return range_summary(daily_means(spark, root), *RANGE)


def error_history(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """Lead-1 errors of the last ``days`` measured days, by version and day."""
    e = prediction_errors(spark, root)
    last_day = e.select(F.max("day")).scalar()
    return (e.where((F.col("lead_days") == 1) & (F.col("day") > F.date_sub(last_day, days)))
            .select("model_version", "location_id", "day", "predicted", "observed", "abs_error")
            .orderBy("model_version", "day", "location_id"))


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: list[str]) -> DataFrame:
    """n, MAE, RMSE and R squared (null when the actual values do not vary)."""
    err = F.col(predicted) - F.col(actual)
    g = df.groupBy(*by) if by else df.groupBy()
    agg = g.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                F.var_pop(actual).alias("var"))
    return agg.select(*by, "n", "mae", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"))


def forecast_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and R squared of stored forecasts per model version and lead."""
    return regression_metrics(prediction_errors(spark, root), "observed", "predicted", ["model_version", "lead_days"])


def _r2(c: str) -> str:
    """SQL for the mean of ``c`` rounded half up to 2 places, in exact integer arithmetic."""
    s = f"sum(CAST(round({c} * 1e8) AS HUGEINT))"
    n = f"count({c})"
    return f"(sign({s}) * ((abs({s}) * 100 + {n} * 50000000) // ({n} * 100000000))) / 100.0"


# Expected results stated in SQL over the raw tables, for testing the jobs above.
_DAILY = f"""
h AS (SELECT location_id, measured_at, avg(pm2_5) AS v FROM air_readings WHERE pm2_5 BETWEEN 0 AND 500
      GROUP BY location_id, measured_at),
dm AS (SELECT location_id, CAST(measured_at AS DATE) AS day, {_r2('v')} AS pm2_5,
              CAST(count(*) AS INTEGER) AS readings FROM h GROUP BY 1, 2)"""

_DAQ = f"""{_DAILY},
daq AS (SELECT a.location_id, a.day, a.pm2_5, a.readings, isodow(a.day) >= 6 AS is_weekend, b.pm2_5 AS pm2_5_lag1
        FROM dm a JOIN dm b ON a.location_id = b.location_id AND b.day = a.day - INTERVAL 1 DAY)"""

DAILY_AIR_QUALITY_SQL = f"WITH {_DAQ} SELECT location_id, CAST(day AS DATE) AS day, pm2_5, readings, is_weekend, " \
                        "pm2_5_lag1 FROM daq"

_DW = f"""
lw AS (SELECT DISTINCT ON (location_id, forecast_for, lead_days) * FROM weather_hourly
       ORDER BY location_id, forecast_for, lead_days, issued_at DESC, temperature_2m DESC, wind_speed_10m DESC,
                precipitation DESC),
dw AS (SELECT location_id, CAST(forecast_for AS DATE) AS day, lead_days,
              CAST(CAST(forecast_for AS DATE) - lead_days AS DATE) AS issued_on,
              {_r2('temperature_2m')} AS temperature_2m,
              {_r2('wind_speed_10m')} AS wind_speed_10m,
              CAST(count(*) FILTER (WHERE precipitation > 0) AS INTEGER) AS wet_hours,
              CAST(count(*) AS INTEGER) AS hours
       FROM lw GROUP BY 1, 2, 3)"""

DAILY_WEATHER_SQL = f"WITH {_DW} SELECT * FROM dw"

PM25_CALENDAR_LAGS_SQL = f"""
WITH {_DAILY}
SELECT a.location_id, a.day, a.pm2_5, b.pm2_5 AS lag1, c.pm2_5 AS lag2, d.pm2_5 AS lag3
FROM dm a JOIN dm b ON a.location_id = b.location_id AND b.day = a.day - 1
          JOIN dm c ON a.location_id = c.location_id AND c.day = a.day - 2
          JOIN dm d ON a.location_id = d.location_id AND d.day = a.day - 3
"""

FORECAST_REQUESTS_SQL = """
WITH s AS (SELECT location_id, CAST(min(measured_at) AS DATE) AS d0, CAST(max(measured_at) AS DATE) AS d1
           FROM air_readings GROUP BY location_id),
r AS (SELECT location_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS as_of FROM s)
SELECT location_id, as_of, CAST(k AS INTEGER) AS lead_days, CAST(as_of + CAST(k AS INTEGER) AS DATE) AS day
FROM r, range(1, 8) t(k)
"""

WEATHER_POINT_IN_TIME_SQL = f"""
WITH {_DAQ}, {_DW},
req AS (SELECT location_id, day, CAST(k AS INTEGER) AS lead_days FROM daq, range(1, 8) t(k))
SELECT req.location_id, CAST(req.day AS DATE) AS day, req.lead_days, dw.temperature_2m, dw.wind_speed_10m, dw.wet_hours
FROM req LEFT JOIN dw ON req.location_id = dw.location_id AND req.lead_days = dw.lead_days AND dw.day = req.day
"""

TRAINING_FRAME_SQL = f"""
WITH {_DAQ}, {_DW}
SELECT daq.location_id, CAST(daq.day AS DATE) AS day, daq.pm2_5, daq.pm2_5_lag1 AS baseline,
       CAST(dw.temperature_2m AS DOUBLE) AS temperature_2m, CAST(dw.wind_speed_10m AS DOUBLE) AS wind_speed_10m,
       CAST(dw.wet_hours AS DOUBLE) AS wet_hours, CASE WHEN daq.is_weekend THEN 1.0 ELSE 0.0 END AS is_weekend
FROM daq JOIN dw ON daq.location_id = dw.location_id AND dw.lead_days = 1 AND dw.day = daq.day
WHERE dw.temperature_2m IS NOT NULL AND dw.wind_speed_10m IS NOT NULL AND dw.wet_hours IS NOT NULL
"""

VALIDATE_READINGS_SQL = """
WITH a AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE pm2_5 < 0 OR pm2_5 > 500) AS r1,
                  count(*) FILTER (WHERE location_id IS NULL) AS r2,
                  count(*) FILTER (WHERE measured_at IS NULL) AS r3,
                  count(*) FILTER (WHERE pm2_5 IS NULL) AS r4 FROM air_readings),
w AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE lead_days < 1 OR lead_days > 7) AS r1,
             count(*) FILTER (WHERE temperature_2m < -60 OR temperature_2m > 60) AS r2,
             count(*) FILTER (WHERE precipitation < 0 OR precipitation > 500) AS r3,
             count(*) FILTER (WHERE wind_speed_10m < 0 OR wind_speed_10m > 400) AS r4,
             count(*) FILTER (WHERE wind_direction_10m < 0 OR wind_direction_10m >= 360) AS r5,
             count(*) FILTER (WHERE location_id IS NULL) AS n1, count(*) FILTER (WHERE forecast_for IS NULL) AS n2,
             count(*) FILTER (WHERE issued_at IS NULL) AS n3, count(*) FILTER (WHERE lead_days IS NULL) AS n4,
             count(*) FILTER (WHERE temperature_2m IS NULL) AS n5, count(*) FILTER (WHERE precipitation IS NULL) AS n6,
             count(*) FILTER (WHERE wind_speed_10m IS NULL) AS n7,
             count(*) FILTER (WHERE wind_direction_10m IS NULL) AS n8 FROM weather_hourly)
SELECT 'air_readings' AS table_name, 'pm2_5:range' AS rule, CAST(r1 AS BIGINT) AS failures, CAST(n AS BIGINT) AS rows FROM a
UNION ALL SELECT 'air_readings', 'location_id:not_null', r2, n FROM a
UNION ALL SELECT 'air_readings', 'measured_at:not_null', r3, n FROM a
UNION ALL SELECT 'air_readings', 'pm2_5:not_null', r4, n FROM a
UNION ALL SELECT 'weather_hourly', 'lead_days:range', r1, n FROM w
UNION ALL SELECT 'weather_hourly', 'temperature_2m:range', r2, n FROM w
UNION ALL SELECT 'weather_hourly', 'precipitation:range', r3, n FROM w
UNION ALL SELECT 'weather_hourly', 'wind_speed_10m:range', r4, n FROM w
UNION ALL SELECT 'weather_hourly', 'wind_direction_10m:range', r5, n FROM w
UNION ALL SELECT 'weather_hourly', 'location_id:not_null', n1, n FROM w
UNION ALL SELECT 'weather_hourly', 'forecast_for:not_null', n2, n FROM w
UNION ALL SELECT 'weather_hourly', 'issued_at:not_null', n3, n FROM w
UNION ALL SELECT 'weather_hourly', 'lead_days:not_null', n4, n FROM w
UNION ALL SELECT 'weather_hourly', 'temperature_2m:not_null', n5, n FROM w
UNION ALL SELECT 'weather_hourly', 'precipitation:not_null', n6, n FROM w
UNION ALL SELECT 'weather_hourly', 'wind_speed_10m:not_null', n7, n FROM w
UNION ALL SELECT 'weather_hourly', 'wind_direction_10m:not_null', n8, n FROM w
"""

READING_COVERAGE_SQL = """
SELECT location_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT measured_at) AS BIGINT) AS hours,
       CAST(min(measured_at) AS DATE) AS first_day, CAST(max(measured_at) AS DATE) AS last_day,
       CAST((CAST(max(measured_at) AS DATE) - CAST(min(measured_at) AS DATE) + 1) * 24
            - count(DISTINCT measured_at) AS BIGINT) AS missing_hours
FROM air_readings GROUP BY location_id
"""

WEEKEND_EFFECT_SQL = f"""
WITH {_DAILY}
SELECT location_id, isodow(day) >= 6 AS is_weekend, CAST(count(*) AS BIGINT) AS days, avg(pm2_5) AS mean_pm2_5
FROM dm GROUP BY 1, 2
"""

_ERR = f"""{_DAILY},
p AS (SELECT DISTINCT ON (location_id, as_of, day, model_version) * FROM pm25_predictions),
pe AS (SELECT p.location_id, p.as_of, p.day, p.lead_days, p.model_version, p.pm2_5 AS predicted,
              dm.pm2_5 AS observed, abs(p.pm2_5 - dm.pm2_5) AS abs_error
       FROM p JOIN dm ON p.location_id = dm.location_id AND p.day = dm.day)"""

PREDICTION_ERRORS_SQL = f"WITH {_ERR} SELECT * FROM pe"

_EBV = f"""{_ERR},
ebv AS (SELECT 'all' AS "window", model_version, lead_days, {_r2('abs_error')} AS mae,
               CAST(count(*) AS BIGINT) AS predictions FROM pe GROUP BY model_version, lead_days
        UNION ALL
        SELECT 'last_30', model_version, lead_days, {_r2('abs_error')}, count(*)
        FROM pe WHERE day > (SELECT max(day) FROM pe) - INTERVAL 30 DAY GROUP BY model_version, lead_days)"""

ERROR_BY_VERSION_AND_LEAD_SQL = f"WITH {_EBV} SELECT * FROM ebv"

CHAMPION_VS_CHALLENGER_SQL = f"""
WITH {_EBV},
g AS (SELECT CAST(k AS INTEGER) AS lead_days FROM range(1, 8) t(k)),
v AS (SELECT g.lead_days,
             (SELECT mae FROM ebv WHERE "window" = 'all' AND model_version = '12' AND lead_days = g.lead_days)
                 AS champion_mae,
             (SELECT mae FROM ebv WHERE "window" = 'all' AND model_version = '7' AND lead_days = g.lead_days)
                 AS challenger_mae FROM g),
l AS (SELECT *, CASE WHEN champion_mae IS NULL AND challenger_mae IS NULL THEN 'champion'
                     WHEN champion_mae IS NULL THEN 'challenger' WHEN challenger_mae IS NULL THEN 'champion'
                     WHEN champion_mae < challenger_mae THEN 'champion'
                     WHEN champion_mae > challenger_mae THEN 'challenger' ELSE 'equal' END AS lower FROM v)
SELECT *, CASE WHEN (SELECT count(*) FILTER (WHERE lower = 'champion') FROM l) = 7 THEN 'champion'
               WHEN (SELECT count(*) FILTER (WHERE lower = 'challenger') FROM l) = 7 THEN 'challenger' END AS all_leads
FROM l
"""

_LATEST = """
p AS (SELECT DISTINCT ON (location_id, as_of, day, model_version) * FROM pm25_predictions),
lr AS (SELECT location_id, max(as_of) AS as_of FROM p WHERE as_of <= DATE '2026-12-20' GROUP BY location_id),
lf AS (SELECT p.location_id, p.as_of, p.day, p.lead_days, p.model_version, p.pm2_5,
              CASE p.model_version WHEN '12' THEN 'champion' WHEN '7' THEN 'challenger' ELSE '' END AS alias
       FROM p JOIN lr ON p.location_id = lr.location_id AND p.as_of = lr.as_of)"""

LATEST_FORECAST_SQL = f"WITH {_LATEST} SELECT * FROM lf"

LAST_DAY_VS_MEASURED_SQL = f"""
WITH {_ERR}
SELECT location_id, day, as_of, lead_days, model_version, predicted, observed FROM pe
WHERE day = (SELECT max(day) FROM pe x WHERE x.location_id = pe.location_id)
"""

COMPARE_FORECAST_DAYS_SQL = f"""
WITH {_LATEST},
c AS (SELECT * FROM lf WHERE alias = 'champion'),
pairs AS (SELECT * FROM (VALUES (DATE '2026-12-21', DATE '2026-12-25'), (DATE '2026-12-25', DATE '2026-12-22'),
                                (DATE '2026-12-21', DATE '2027-01-15')) t(first_day, second_day)),
g AS (SELECT DISTINCT c.location_id, pairs.first_day, pairs.second_day FROM c, pairs),
j AS (SELECT g.*, a.pm2_5 AS first_value, b.pm2_5 AS second_value FROM g
      LEFT JOIN c a ON a.location_id = g.location_id AND a.day = g.first_day
      LEFT JOIN c b ON b.location_id = g.location_id AND b.day = g.second_day)
SELECT location_id, first_day, second_day, first_value, second_value,
       CASE WHEN first_value IS NULL OR second_value IS NULL THEN 'not_covered' WHEN first_value > second_value
            THEN 'first' WHEN first_value < second_value THEN 'second' ELSE 'equal' END AS higher,
       round(abs(first_value - second_value), 2) AS gap
FROM j
"""

PM25_RANGE_SUMMARY_SQL = f"""
WITH {_DAILY}, r AS (SELECT * FROM dm WHERE day BETWEEN DATE '2026-12-12' AND DATE '2026-12-24')
SELECT location_id, CAST(count(*) AS BIGINT) AS days, max(pm2_5) AS highest, arg_max(day, (pm2_5, -epoch(day))) AS highest_day,
       min(pm2_5) AS lowest, arg_min(day, (pm2_5, epoch(day))) AS lowest_day, {_r2('pm2_5')} AS mean
FROM r GROUP BY location_id
"""

ERROR_HISTORY_SQL = f"""
WITH {_ERR}
SELECT model_version, location_id, day, predicted, observed, abs_error FROM pe
WHERE lead_days = 1 AND day > (SELECT max(day) FROM pe) - INTERVAL 60 DAY
ORDER BY model_version, day, location_id
"""

FORECAST_REGRESSION_METRICS_SQL = f"""
WITH {_ERR}
SELECT model_version, lead_days, CAST(count(*) AS BIGINT) AS n, avg(abs_error) AS mae,
       sqrt(avg((predicted - observed) * (predicted - observed))) AS rmse,
       CASE WHEN var_pop(observed) > 0 THEN 1 - avg((predicted - observed) * (predicted - observed)) / var_pop(observed)
       END AS r2
FROM pe GROUP BY model_version, lead_days
"""

STATION_OUTAGES_SQL = """
WITH h AS (SELECT location_id, date_trunc('hour', measured_at) AS hour, avg(pm2_5) AS v FROM air_readings
           WHERE pm2_5 BETWEEN 0 AND 500 GROUP BY 1, 2),
g AS (SELECT *, lag(hour) OVER w AS p, lag(v) OVER w AS pv FROM h WINDOW w AS (PARTITION BY location_id ORDER BY hour))
SELECT location_id, p + INTERVAL 1 HOUR AS outage_start, hour - INTERVAL 1 HOUR AS outage_end,
       date_diff('hour', p, hour) - 1 AS hours, pv AS value_before, v AS value_after
FROM g WHERE hour > p + INTERVAL 1 HOUR
"""
