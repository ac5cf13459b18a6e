"""DuckDB reference SQL for the air quality queries."""

from aerosift.queries.common_sql import (
    IN_PERIOD,
    LEGACY_LEVEL1_HOURLY,
    LEVEL0_HOURLY,
    LEVEL1_HOURLY,
    VALID_POSITION,
    distance_km,
    format_each,
    first_row_per_key,
    with_place,
)
from aerosift.queries.devices_sql import ENTRIES_WITH_METADATA

_PM25_HOURS = f"SELECT *, timestamp::DATE AS reading_date FROM ({LEVEL1_HOURLY}) WHERE mcpm2x5 IS NOT NULL"
_GEOLOCATED_HOURS = f"FROM ({_PM25_HOURS}) WHERE {VALID_POSITION}"
_OUTDOOR_HOURS = f"{_GEOLOCATED_HOURS} AND NOT is_indoor"
_PEAK_AGGREGATES = "max(mcpm2x5) AS max_pm25, first(timestamp ORDER BY h.mcpm2x5 DESC, timestamp) AS peak_hour"

DAILY_MEANS = f"""
    SELECT serial, reading_date, count(*) AS n_hours, {format_each("avg(@) AS @", ["mcpm2x5", "mcpm10", "temperature", "rh"])},
           {_PEAK_AGGREGATES}
    FROM ({_PM25_HOURS}) h GROUP BY ALL HAVING n_hours >= 18"""

ROLLING_MEANS = f"""
    SELECT serial, timestamp, mcpm2x5, count(mcpm2x5) OVER last_day AS n_hours,
           CASE WHEN n_hours >= 18 THEN avg(mcpm2x5) OVER last_day END AS mean_24h
    FROM ({LEVEL1_HOURLY})
    WINDOW last_day AS (PARTITION BY serial ORDER BY timestamp RANGE INTERVAL 23 HOUR PRECEDING)"""

FILLED_HOURS = f"""
    WITH observed AS (
        SELECT serial, timestamp, mcpm2x5 FROM ({LEVEL0_HOURLY}) WHERE mcpm2x5 IS NOT NULL AND {IN_PERIOD}),
    clock AS (
        SELECT serial, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS hour
        FROM observed GROUP BY serial),
    framed AS (
        SELECT c.*, a.mcpm2x5 AS earlier, b.mcpm2x5 AS later, date_diff('hour', a.timestamp, hour) AS step,
               date_diff('hour', a.timestamp, b.timestamp) AS span
        FROM clock c
        ASOF JOIN observed a ON a.serial = c.serial AND hour >= a.timestamp
        ASOF JOIN observed b ON b.serial = c.serial AND hour <= b.timestamp)
    SELECT serial, hour AS timestamp,
           CASE WHEN span = 0 THEN earlier WHEN span <= 4 THEN earlier + (later - earlier) * step / span END AS mcpm2x5,
           CASE WHEN span = 0 THEN 'observed' WHEN span <= 4 THEN 'interpolated' ELSE 'missing' END AS origin
    FROM framed"""

HOURS_WITH_LISTED_SITE = f"""
    SELECT serial, timestamp, h.cloud_device_id, mcpm2x5, entry_id, friendly_name, e.is_indoor, e.latitude, e.longitude
    FROM ({LEVEL0_HOURLY}) h
    ASOF LEFT JOIN ({ENTRIES_WITH_METADATA}) e ON h.cloud_device_id = e.cloud_device_id AND timestamp >= listed_at"""

POLLUTION_EPISODES = f"""
    SELECT serial, site_name, min(timestamp) AS episode_start, max(timestamp) + INTERVAL 1 HOUR AS episode_end,
           count(*) AS n_hours, avg(mcpm2x5) AS mean_pm25, max(mcpm2x5) AS max_pm25
    FROM (
        SELECT *, timestamp - to_hours(row_number() OVER (PARTITION BY serial ORDER BY timestamp)) AS episode
        FROM ({LEGACY_LEVEL1_HOURLY}) WHERE mcpm2x5 > 55)
    GROUP BY serial, site_name, episode HAVING n_hours >= 3"""

DIURNAL_PROFILES = f"""
    SELECT site_name, hour(timestamp)::INT AS hour_of_day, count(*) AS n_hours, avg(mcpm2x5) AS mean_pm25,
           {format_each("quantile_cont(mcpm2x5, 0.@) AS p@", ["25", "50", "75"])}
    FROM ({LEGACY_LEVEL1_HOURLY}) WHERE site_name IS NOT NULL AND mcpm2x5 IS NOT NULL GROUP BY ALL"""

REGIONAL_SUMMARIES = f"""
    SELECT reading_date,
           CASE grouping(country_code, place_id) WHEN 0 THEN 'place' WHEN 1 THEN 'country' ELSE 'fleet' END AS scope,
           country_code, place_id, count(DISTINCT serial) AS n_sensors, count(*) AS n_hours,
           avg(mcpm2x5) AS mean_pm25, max(mcpm2x5) AS max_pm25
    FROM ({with_place(_OUTDOOR_HOURS)}) GROUP BY reading_date, ROLLUP (country_code, place_id)"""

MOST_POLLUTED_SENSORS = f"""
    SELECT country_code, reading_date,
           (row_number() OVER (PARTITION BY country_code, reading_date ORDER BY max_pm25 DESC, serial))::INT AS pm_rank,
           serial, city, max_pm25, peak_hour
    FROM (SELECT country_code, reading_date, serial, city, {_PEAK_AGGREGATES} FROM ({with_place(_OUTDOOR_HOURS)}) h GROUP BY ALL)
    QUALIFY pm_rank <= 3"""

SITES = f"""
    WITH RECURSIVE sensors AS (
        SELECT serial, latitude, longitude FROM ({first_row_per_key(f"FROM readings WHERE {VALID_POSITION}", "serial")})),
    links AS (
        SELECT a.serial AS one, b.serial AS another FROM sensors a, sensors b WHERE {distance_km("a", "b")} <= 0.5),
    reached(serial, other) AS (
        SELECT serial, serial FROM sensors UNION SELECT serial, another FROM reached JOIN links ON one = other)
    SELECT sensors.*, min(other) AS site_id, count(*) AS n_sensors FROM sensors JOIN reached USING (serial)
    GROUP BY ALL"""

COLLOCATED_PAIRS = f"""
    WITH placed AS ({_GEOLOCATED_HOURS})
    SELECT a.serial AS serial_a, b.serial AS serial_b, count(*) AS n_hours,
           avg(b.mcpm2x5 - a.mcpm2x5) AS mean_difference,
           sqrt(avg(pow(b.mcpm2x5 - a.mcpm2x5, 2))) AS rmse,
           CASE WHEN count(DISTINCT a.mcpm2x5) > 1 AND count(DISTINCT b.mcpm2x5) > 1 THEN corr(a.mcpm2x5, b.mcpm2x5) END
               AS correlation
    FROM placed a JOIN placed b USING (timestamp)
    WHERE a.serial < b.serial AND {distance_km("a", "b")} <= 0.05 GROUP BY ALL HAVING n_hours >= 12"""

NEIGHBOUR_OUTLIERS = f"""
    WITH outdoor AS ({_OUTDOOR_HOURS})
    SELECT a.serial, timestamp, a.mcpm2x5, count(*) AS n_neighbours,
           (quantile_disc(b.mcpm2x5, 0.5) - quantile_disc(-b.mcpm2x5, 0.5)) / 2 AS neighbour_median
    FROM outdoor a JOIN outdoor b USING (timestamp)
    WHERE a.serial != b.serial AND {distance_km("a", "b")} <= 5 GROUP BY ALL
    HAVING n_neighbours >= 3 AND (a.mcpm2x5 > 2 * neighbour_median OR a.mcpm2x5 < neighbour_median / 2)"""

INDOOR_OUTDOOR_RATIOS = f"""
    WITH placed AS ({_GEOLOCATED_HOURS}),
    matches AS (
        SELECT a.serial, b.serial AS partner, a.mcpm2x5 AS inside, b.mcpm2x5 AS outside, {distance_km("a", "b")} AS km
        FROM placed a JOIN placed b USING (timestamp) WHERE a.is_indoor AND NOT b.is_indoor AND km <= 2
        QUALIFY row_number() OVER (PARTITION BY a.serial, timestamp ORDER BY km, partner) = 1)
    SELECT serial, count(*) AS n_hours, count(DISTINCT partner) AS n_partners, avg(inside) AS indoor_pm25,
           avg(outside) AS outdoor_pm25, CASE WHEN outdoor_pm25 > 0 THEN indoor_pm25 / outdoor_pm25 END AS ratio
    FROM matches GROUP BY serial"""

GRID_MAP = f"""
    WITH days AS (
        SELECT serial, reading_date, latitude, longitude, avg(mcpm2x5) AS pm25 FROM ({_OUTDOOR_HOURS})
        GROUP BY ALL HAVING count(*) >= 18),
    weights AS (
        SELECT s.*, cell_y, cell_x, 1 / pow(greatest({distance_km("s", "c")}, 0.1), 2) AS weight
        FROM (SELECT DISTINCT latitude, longitude FROM days) s, range(-2, 3) north(step), range(-3600, 3600) east(x),
             LATERAL (
                 SELECT (floor(s.latitude * 20) + step)::INT AS cell_y, x::INT AS cell_x,
                        (floor(s.latitude * 20) + step + 0.5) / 20 AS latitude, (x + 0.5) / 20 AS longitude) c
        WHERE cell_y BETWEEN -1800 AND 1799 AND {distance_km("s", "c")} <= 10)
    SELECT reading_date, cell_y, cell_x, count(*) AS n_sensors, sum(weight * pm25) / sum(weight) AS pm25
    FROM days JOIN weights USING (latitude, longitude) GROUP BY ALL"""

# Breakpoints per category: AQI range, PM2.5 range (in tenths of a microgram per cubic metre) and PM10 range.
_AQI_BREAKPOINTS = """(VALUES
    ('good', 0, 50, 0, 90, 0, 54),
    ('moderate', 51, 100, 91, 354, 55, 154),
    ('unhealthy for sensitive groups', 101, 150, 355, 554, 155, 254),
    ('unhealthy', 151, 200, 555, 1254, 255, 354),
    ('very unhealthy', 201, 300, 1255, 2254, 355, 424),
    ('hazardous', 301, 500, 2255, 3254, 425, 604)
) bands(category, low, high, pm25_low, pm25_high, pm10_low, pm10_high)"""
_AQI_CATEGORY = f"(SELECT arg_max(category, low) FROM {_AQI_BREAKPOINTS} WHERE low <= aqi) AS category"


def _aqi_sql(pollutant: str, concentration: str) -> str:
    offset = f"(greatest(floor({concentration} + 1e-6), 0) - {pollutant}_low)"
    interpolated = (
        f"low + round({offset} * (high - low) / ({pollutant}_high - {pollutant}_low))"
    )
    return f"(SELECT arg_max({interpolated}, low)::BIGINT FROM {_AQI_BREAKPOINTS} WHERE {offset} >= 0 AND {concentration} IS NOT NULL)"


DAILY_INDEXES = f"""
    SELECT *, CASE WHEN pm10_aqi > pm25_aqi THEN 'pm10' ELSE 'pm25' END AS main_pollutant, {_AQI_CATEGORY}
    FROM (
        SELECT *, greatest(pm25_aqi, pm10_aqi) AS aqi
        FROM (
            SELECT serial, reading_date, {_aqi_sql("pm25", "mcpm2x5 * 10")} AS pm25_aqi,
                   {_aqi_sql("pm10", "mcpm10")} AS pm10_aqi
            FROM ({DAILY_MEANS})))"""

NOWCASTS = f"""
    WITH hours AS (SELECT *, greatest(mcpm2x5, 0) AS value FROM ({_PM25_HOURS})),
    looking_back AS (
        SELECT h.serial, h.timestamp, h.mcpm2x5, past.value, date_diff('hour', past.timestamp, h.timestamp) AS age,
               greatest(min(past.value) OVER now / nullif(max(past.value) OVER now, 0), 0.5) AS factor
        FROM hours h JOIN hours past
            ON h.serial = past.serial AND past.timestamp BETWEEN h.timestamp - INTERVAL 11 HOUR AND h.timestamp
        WINDOW now AS (PARTITION BY h.serial, h.timestamp)),
    levels AS (
        SELECT serial, timestamp, mcpm2x5, sum(value * factor ** age) / sum(factor ** age) AS nowcast_pm25
        FROM looking_back GROUP BY ALL HAVING count(*) FILTER (age < 3) >= 2)
    SELECT *, {_AQI_CATEGORY} FROM (SELECT *, {_aqi_sql("pm25", "nowcast_pm25 * 10")} AS aqi FROM levels)"""
