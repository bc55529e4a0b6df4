"""DuckDB reference SQL for the live tables after all input has been processed."""

from wardclock.queries.steps_sql import (
    FEED_MODEL,
    FILE_RECORDS,
    MART_INDICATOR_CODES,
    KEY,
    STAGED_FIELDS,
    staged,
)

STREAM_STAGING = (
    f"WITH {FEED_MODEL} SELECT submission_id, submitted_at, {STAGED_FIELDS} FROM staged"
)

STREAM_FACT_UPSERT = f"""
    WITH {FEED_MODEL}
    SELECT * FROM fact JOIN (
        SELECT {KEY}, count(*) AS submissions, max(submitted_at) AS last_submitted_at
        FROM staged WHERE period_date IS NOT NULL GROUP BY ALL
    ) USING ({KEY})
"""

STREAM_MART_UPKEEP = f"WITH {FEED_MODEL} SELECT * FROM mart"

STREAM_WAIT_TREND = f"""
    WITH {FEED_MODEL}
    SELECT oh_region, reporting_period, count(*) AS hospitals,
        coalesce(sum(patient_volume) FILTER (avg_hours IS NOT NULL), 0) AS total_volume,
        sum(avg_hours * patient_volume) / nullif(total_volume, 0) AS avg_wait_hrs
    FROM fact WHERE indicator_code = 'WT_PHYS_ASSESS' GROUP BY oh_region, reporting_period
"""

STREAM_QUALITY_WINDOWS = f"""
    WITH {FEED_MODEL},
    windowed AS (
        SELECT *, submitted_at::DATE - unnest(range(7))::INTEGER AS window_start,
            hospital_key <> '' AND period_date IS NOT NULL AS usable
        FROM staged_all
    )
    SELECT window_start, count(*) AS submissions, count(*) FILTER (hospital_key = '') AS no_hospital,
        count(*) FILTER (hospital_key <> '' AND period_date IS NULL) AS bad_period,
        100 * count(*) FILTER (usable AND avg_hours IS NULL) / nullif(count(*) FILTER (usable), 0) AS null_avg_pct,
        if(null_avg_pct <= 5, 'PASS', 'FAIL') AS status
    FROM windowed GROUP BY window_start
"""

STREAM_MONTH_COMPLETION = f"""
    WITH {FEED_MODEL},
    arrivals AS (
        SELECT {KEY}, last_day(period_date) AS month_end, min(submitted_at) AS arrived_at
        FROM staged WHERE period_date IS NOT NULL AND indicator_code IN {MART_INDICATOR_CODES} GROUP BY ALL
    )
    SELECT hospital_key, reporting_period, count(*)::INTEGER AS indicators, min(arrived_at) AS first_submitted_at,
        if(count(*) = 4, max(arrived_at), NULL) AS completed_at,
            (completed_at::DATE - month_end)::INTEGER AS days_after_month
    FROM arrivals GROUP BY hospital_key, reporting_period, month_end
"""

STREAM_WAIT_ALERTS = f"""
    WITH {FEED_MODEL}
    SELECT submission_id, submitted_at, hospital_key, reporting_period, avg_hours, target_hours, record_hrs
    FROM staged
    JOIN (SELECT hospital_key, max(avg_wait_physician_hrs) AS record_hrs FROM hospital_months GROUP BY ALL)
        USING (hospital_key)
    WHERE period_date IS NOT NULL AND indicator_code = 'WT_PHYS_ASSESS' AND avg_hours > target_hours
        AND avg_hours > record_hrs
"""

STREAM_EXPORT_FILES = f"""
    WITH {FILE_RECORDS}, {staged("records", carry="file_name")}
    SELECT file_name, if(missing_columns = '', 'loaded', 'refused') AS status, missing_columns,
        count(hospital_key) AS raw_rows, count(*) FILTER (hospital_key <> '') AS staged_rows,
        count(period_date) FILTER (hospital_key <> '') AS dated_rows
    FROM headers LEFT JOIN staged_all USING (file_name) GROUP BY ALL
"""
