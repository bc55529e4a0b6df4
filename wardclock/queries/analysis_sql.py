"""DuckDB reference SQL for the exact (non-approximate) analysis queries."""

from wardclock.queries.steps_sql import fact, staged

_MONTH = "date_trunc('month', period_date)::DATE"
_WAITS_CTE = f"""
    waits AS (
        SELECT hospital_key, {_MONTH} AS month_start, max(avg_wait_physician_hrs) AS wait_hrs
        FROM hospital_months WHERE avg_wait_physician_hrs IS NOT NULL GROUP BY ALL
    )"""
_WEIGHTED_WAITS_CTE = f"""
    weighed AS (
        SELECT hospital_key, oh_region, {_MONTH} AS month_start, avg_wait_physician_hrs AS wait,
            volume_physician_assess AS volume
        FROM hospital_months WHERE avg_wait_physician_hrs IS NOT NULL AND volume_physician_assess > 0
    )"""

OVER_TARGET_STREAKS = f"""
    WITH stays AS (
        SELECT hospital_key, {_MONTH} AS month_start, max(avg_los_low_urgency_hrs) AS stay
        FROM hospital_months GROUP BY ALL
    ),
    runs AS (
        SELECT *, month_start
            - to_months((row_number() OVER (PARTITION BY hospital_key ORDER BY month_start))::INTEGER) AS run
        FROM stays WHERE stay > 4
    )
    SELECT hospital_key, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INTEGER AS months,
        max(stay) AS peak_hrs, max(month_start) = (SELECT max(month_start) FROM stays) AS ongoing
    FROM runs GROUP BY hospital_key, run HAVING count(*) >= 3
"""

WAIT_YEAR_OVER_YEAR = f"""
    WITH {_WAITS_CTE}
    SELECT w.*, m.wait_hrs AS prev_month_hrs, y.wait_hrs AS prev_year_hrs,
        w.wait_hrs / nullif(m.wait_hrs, 0) AS month_ratio, w.wait_hrs / nullif(y.wait_hrs, 0) AS year_ratio
    FROM waits AS w
    LEFT JOIN waits AS m ON m.hospital_key = w.hospital_key AND m.month_start = w.month_start - INTERVAL 1 MONTH
    LEFT JOIN waits AS y ON y.hospital_key = w.hospital_key AND y.month_start = w.month_start - INTERVAL 1 YEAR
"""

ROLLING_WAIT_12_MONTHS = f"""
    WITH {_WEIGHTED_WAITS_CTE}
    SELECT m.hospital_key, m.month_start, count(DISTINCT w.month_start)::INTEGER AS months_used,
        coalesce(sum(volume), 0) AS total_volume, sum(wait * volume) / sum(volume) AS rolling_wait_hrs
    FROM (SELECT DISTINCT hospital_key, {_MONTH} AS month_start FROM hospital_months) AS m
    LEFT JOIN weighed AS w
        ON w.hospital_key = m.hospital_key AND w.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
    GROUP BY ALL
"""

WAIT_OUTLIERS = f"""
    WITH {_WAITS_CTE},
    centres AS (SELECT hospital_key, median(wait_hrs) AS median_hrs FROM waits GROUP BY ALL HAVING count(*) >= 12),
    spreads AS (
        SELECT hospital_key, median_hrs, median(abs(wait_hrs - median_hrs)) AS mad_hrs
        FROM waits JOIN centres USING (hospital_key) GROUP BY ALL
    )
    SELECT *, 0.6745::DOUBLE * (wait_hrs - median_hrs) / mad_hrs AS score
    FROM waits JOIN spreads USING (hospital_key) WHERE mad_hrs > 0 AND abs(score) > 3.5
"""

SEASONAL_INDEX = f"""
    WITH {_WEIGHTED_WAITS_CTE},
    usual AS (
        SELECT oh_region, sum(wait * volume) / sum(volume) AS usual_wait, avg(volume) AS usual_volume
        FROM weighed GROUP BY ALL
    )
    SELECT oh_region, month(month_start)::INTEGER AS month_of_year, count(*) AS hospital_rows,
        sum(wait * volume) / sum(volume) AS avg_wait_hrs, avg_wait_hrs / nullif(usual_wait, 0) AS wait_index,
        avg(volume) / usual_volume AS volume_index
    FROM weighed JOIN usual USING (oh_region) GROUP BY oh_region, month_of_year, usual_wait, usual_volume
"""

WAIT_CHANGE_DECOMPOSITION = f"""
    WITH {_WEIGHTED_WAITS_CTE},
    hospitals AS (
        SELECT oh_region, year(month_start)::INTEGER AS report_year, hospital_key,
            sum(wait * volume) / sum(volume) AS hrs,
            sum(volume) / sum(sum(volume)) OVER (PARTITION BY oh_region, report_year) AS share
        FROM weighed GROUP BY 1, 2, 3
    ),
    regions AS (SELECT oh_region, report_year, sum(hrs * share) AS wait_hrs FROM hospitals GROUP BY ALL),
    rates AS (
        SELECT a.oh_region, a.report_year, sum((a.share + b.share) / 2 * (a.hrs - b.hrs)) AS rate
        FROM hospitals AS a JOIN hospitals AS b
            ON a.oh_region = b.oh_region AND a.hospital_key = b.hospital_key AND a.report_year = b.report_year + 1
        GROUP BY ALL
    )
    SELECT a.*, b.wait_hrs AS prev_wait_hrs, coalesce(rate, 0) AS rate_effect_hrs,
        a.wait_hrs - b.wait_hrs - coalesce(rate, 0) AS mix_effect_hrs
    FROM regions AS a LEFT JOIN rates USING (oh_region, report_year)
    JOIN regions AS b ON a.oh_region = b.oh_region AND a.report_year = b.report_year + 1
"""

WAIT_AS_OF_MONTH_END = f"""
    WITH {staged("(SELECT * FROM ed_export UNION ALL BY NAME SELECT * FROM submission_feed)", carry="submitted_at")},
    cut_offs AS (SELECT DISTINCT last_day(submitted_at) + 1 AS as_of FROM submission_feed),
    known AS (
        SELECT * FROM staged JOIN cut_offs ON submitted_at IS NULL OR submitted_at < as_of
        WHERE indicator_code = 'WT_PHYS_ASSESS'
    ),
    {fact("known", per="as_of,")}
    SELECT as_of, reporting_period, count(*) AS hospitals,
        sum(avg_hours * patient_volume) / nullif(sum(patient_volume) FILTER (avg_hours IS NOT NULL), 0) AS avg_wait_hrs
    FROM fact GROUP BY ALL
"""

PEER_BENCHMARK = f"""
    SELECT *, count(*) OVER peer_month AS peers, median(wait_hrs) OVER peer_month AS peer_median_hrs,
        rank() OVER (peer_month ORDER BY wait_hrs) AS peer_rank, (peer_rank - 1) / peers AS share_shorter
    FROM (
        SELECT hospital_key, peer_group, {_MONTH} AS month_start, max(avg_wait_physician_hrs) AS wait_hrs
        FROM hospital_months WHERE avg_wait_physician_hrs IS NOT NULL AND peer_group <> '' GROUP BY ALL
    )
    WINDOW peer_month AS (PARTITION BY peer_group, month_start)
"""

VOLUME_WEIGHTED_WAIT_QUANTILES = f"""
    WITH {_WEIGHTED_WAITS_CTE}
    SELECT oh_region, month_start, sum(volume) AS total_volume,
        min(wait) FILTER (2 * so_far >= total) AS p50_wait_hrs,
            min(wait) FILTER (10 * so_far >= 9 * total) AS p90_wait_hrs
    FROM (
        SELECT *, sum(volume) OVER (region_month ORDER BY wait) AS so_far, sum(volume) OVER region_month AS total
        FROM weighed WHERE oh_region IS NOT NULL WINDOW region_month AS (PARTITION BY oh_region, month_start)
    )
    GROUP BY ALL
"""
