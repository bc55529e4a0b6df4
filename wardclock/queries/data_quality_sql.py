"""DuckDB reference SQL for the data quality queries."""

from wardclock.queries.steps_sql import EXPORT_MODEL, KEY, staged

QUALITY_CHECKS_UNREPAIRED = f"""
    WITH {staged("ed_export", repair=False)},
    found AS (
        SELECT 'row_count' AS check_name, count(*)::DOUBLE AS observed FROM staged
        UNION ALL SELECT 'null_avg_hours_threshold', 100 * (count(*) - count(avg_hours)) / nullif(count(*), 0)
        FROM staged
        UNION ALL SELECT 'avg_hours_in_range', count(*) FROM staged WHERE avg_hours NOT BETWEEN 0 AND 72
        UNION ALL SELECT 'pct_within_target_range', count(*) FROM staged WHERE pct_within_target NOT BETWEEN 0 AND 100
        UNION ALL SELECT 'period_date_coverage', count(*) - count(period_date) FROM staged
        UNION ALL SELECT 'no_duplicate_keys', count(*) FROM (SELECT 1 FROM staged GROUP BY {KEY} HAVING count(*) > 1)
    )
    SELECT check_name, if(
            CASE check_name
                WHEN 'row_count' THEN observed >= 100 WHEN 'null_avg_hours_threshold' THEN observed <= 5
                ELSE observed = 0
            END, 'PASS', 'FAIL'
        ) AS status, observed
    FROM found
"""

QUALITY_GATE_BY_MONTH = f"""
    WITH {EXPORT_MODEL}
    SELECT reporting_period, staged_rows, fact_rows, mart_rows, staged_rows - fact_rows AS removed_rows,
        100 * (fact_rows - with_hours) / fact_rows AS null_avg_pct, if(null_avg_pct <= 5, 'PASS', 'FAIL') AS status
    FROM (SELECT reporting_period, count(*) AS fact_rows, count(avg_hours) AS with_hours FROM fact GROUP BY ALL)
    JOIN (SELECT reporting_period, count(period_date) AS staged_rows FROM staged GROUP BY ALL) USING (reporting_period)
    JOIN (SELECT reporting_period, count(*) AS mart_rows FROM mart GROUP BY ALL) USING (reporting_period)
"""

HOSPITAL_QUALITY_SCORECARD = f"""
    WITH {EXPORT_MODEL},
    sent AS (
        SELECT hospital_key, count(*) AS staged_rows, count(DISTINCT raw_name) AS spellings,
            count(DISTINCT oh_region) FILTER (oh_region <> '') AS regions, count(*) - count(period_date) AS undated_rows
        FROM staged GROUP BY ALL
    ),
    kept AS (SELECT hospital_key, count(*) AS kept_rows, count(avg_hours) AS with_hours FROM fact GROUP BY ALL)
    SELECT sent.*, coalesce(kept_rows, 0) AS fact_rows, staged_rows - undated_rows - fact_rows AS superseded_rows,
        100 * (kept_rows - with_hours) / kept_rows AS null_avg_pct, if(null_avg_pct <= 5, 'PASS', 'FAIL') AS status
    FROM sent LEFT JOIN kept USING (hospital_key)
"""

DUPLICATE_SUBMISSIONS = f"""
    WITH {EXPORT_MODEL},
    repeated AS (
        SELECT {KEY}, count(*) AS submissions,
            count(DISTINCT (avg_hours, patient_volume, pct_within_target)) AS versions,
            min(avg_hours) AS min_avg_hours, max(avg_hours) AS max_avg_hours
        FROM staged WHERE period_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
    )
    SELECT repeated.*, patient_volume AS kept_volume, avg_hours AS kept_avg_hours FROM repeated JOIN fact USING ({KEY})
"""

HEAVY_RESUBMITTERS = f"""
    WITH {EXPORT_MODEL}
    SELECT * FROM (
        SELECT {KEY}, count(*) AS submissions, (sum(count(*)) OVER ())::BIGINT AS total_rows
        FROM staged WHERE period_date IS NOT NULL GROUP BY {KEY}
    )
    WHERE 2000 * submissions >= total_rows
"""

MISSING_SUBMISSIONS = f"""
    WITH {EXPORT_MODEL},
    reported AS (SELECT * FROM staged WHERE period_date IS NOT NULL AND indicator_label IS NOT NULL),
    active AS (
        SELECT hospital_key, strftime(
            unnest(generate_series(date_trunc('month', min(period_date)), max(period_date), INTERVAL 1 MONTH)), '%Y%m'
        ) AS reporting_period
        FROM reported GROUP BY hospital_key
    ),
    holes AS (SELECT {KEY} FROM active, indicator_labels EXCEPT SELECT {KEY} FROM reported)
    SELECT *, NOT EXISTS (
        SELECT 1 FROM reported WHERE hospital_key = holes.hospital_key AND reporting_period = holes.reporting_period
    ) AS whole_month
    FROM holes
"""

UNUSUAL_TARGETS = f"""
    WITH {EXPORT_MODEL},
    usual AS (
        SELECT indicator_code, target_hours AS usual_target_hours FROM fact WHERE target_hours IS NOT NULL GROUP BY 1, 2
        QUALIFY 1 = row_number() OVER (PARTITION BY indicator_code ORDER BY count(*) DESC, target_hours)
    )
    SELECT {KEY}, avg_hours, target_hours, usual_target_hours, over_target_flag,
        coalesce(avg_hours > usual_target_hours, false)::INTEGER AS usual_flag
    FROM fact JOIN usual USING (indicator_code) WHERE over_target_flag <> usual_flag
"""

HOSPITAL_ATTRIBUTE_HISTORY = f"""
    WITH {EXPORT_MODEL},
    pairs AS (
        SELECT hospital_key, date_trunc('month', period_date)::DATE AS month_start, oh_region, peer_group,
            count(*) AS votes
        FROM fact WHERE oh_region <> '' AND peer_group <> '' GROUP BY ALL
    ),
    monthly AS (SELECT DISTINCT ON (hospital_key, month_start) * FROM pairs ORDER BY votes DESC, oh_region, peer_group),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY hospital_key ORDER BY month_start)
            - row_number() OVER (PARTITION BY hospital_key, oh_region, peer_group ORDER BY month_start) AS run
        FROM monthly
    )
    SELECT hospital_key, min(month_start) AS valid_from,
        lead(min(month_start)) OVER (PARTITION BY hospital_key ORDER BY min(month_start)) AS valid_to,
        oh_region, peer_group, count(*)::INTEGER AS months_reported
    FROM numbered GROUP BY hospital_key, oh_region, peer_group, run
"""

SPLIT_HOSPITAL_MONTHS = """
    SELECT hospital_key, strftime(period_date, '%Y%m') AS reporting_period, count(*) AS mart_rows,
        count(DISTINCT [oh_region]) AS regions, count(DISTINCT [peer_group]) AS peer_groups,
        count(DISTINCT period_date) AS dates, count(avg_wait_physician_hrs) AS rows_with_wait
    FROM hospital_months GROUP BY 1, 2 HAVING count(*) > 1
"""
