"""DuckDB reference SQL for the refresh queries."""

from wardclock.queries.steps_sql import (
    DUMP_FIELDS,
    EXPORT_MODEL,
    FILE_RECORDS,
    KEY,
    RAW_FIELDS,
    model,
)

_QUALITY_CHECK_CTES = f"""
    found AS (
        SELECT count(*) AS facts, (SELECT count(*) FROM staged) AS staged, (SELECT count(*) FROM mart) AS marts,
            count(*) - count(avg_hours) AS no_hours, (20000 * no_hours + facts) // nullif(2 * facts, 0) AS hundredths,
            count(*) FILTER (avg_hours NOT BETWEEN 0 AND 72) AS bad_hours,
            count(*) FILTER (pct_within_target NOT BETWEEN 0 AND 100) AS bad_percents,
            count(*) - count(period_date) AS undated,
            (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY {KEY} HAVING count(*) > 1)) AS repeated
        FROM fact
    ),
    checks AS (
        SELECT line.* FROM found, LATERAL (VALUES
            ('row_count_fact', facts >= 100, 'fact_ed_wait rows=' || facts),
            ('row_count_mart', marts >= 50, 'mart_hospital_month rows=' || marts),
            ('null_avg_hours_threshold', facts > 0 AND 20 * no_hours <= facts,
                'null avg_hours pct=' || hundredths / 100),
            ('avg_hours_in_range', bad_hours = 0, 'out_of_range rows (not between 0 and 72)=' || bad_hours),
            ('no_duplicate_keys', repeated = 0, 'duplicate natural keys=' || repeated),
            ('pct_within_target_range', bad_percents = 0, 'pct_within_target outside 0-100=' || bad_percents),
            ('period_date_coverage', undated = 0, 'null period_date rows=' || undated),
            ('staging_to_fact_dedupe', staged >= facts AND facts > 0,
                printf('stg=%d fact=%d removed=%d', staged, facts, staged - facts))
        ) AS line(check_name, passed, detail)
    )"""

_MART_WITH_QUALITY_STATUS = "SELECT *, (SELECT if(bool_and(passed), 'PASS', 'FAIL') FROM checks) AS quality_status FROM mart"

REFRESH_FROM_CSV = (
    f"WITH {EXPORT_MODEL}, {_QUALITY_CHECK_CTES} {_MART_WITH_QUALITY_STATUS}"
)

REFRESH_FROM_FIXED_WIDTH = f"WITH {DUMP_FIELDS}, {model('dump')}, {_QUALITY_CHECK_CTES} {_MART_WITH_QUALITY_STATUS}"

REFRESH_FROM_EXPORT_FILES = f"WITH {FILE_RECORDS}, {model('records')}, {_QUALITY_CHECK_CTES} {_MART_WITH_QUALITY_STATUS}"

QUALITY_GATE = f"""
    WITH {EXPORT_MODEL}, {_QUALITY_CHECK_CTES}
    SELECT check_name, if(passed, 'PASS', 'FAIL') AS status, detail FROM checks
    UNION ALL SELECT 'OVERALL', if(bool_and(passed), 'PASS', 'FAIL'), NULL FROM checks
"""

REFRESH_TO_DASHBOARD = f"""
    WITH {EXPORT_MODEL},
    chosen AS (
        SELECT 'All regions' AS region, * FROM mart UNION ALL SELECT oh_region, * FROM mart WHERE oh_region <> ''
    )
    SELECT region, period_date, count(*) AS hospital_rows,
        sum(avg_wait_physician_hrs * volume_physician_assess)
            / nullif(sum(volume_physician_assess) FILTER (avg_wait_physician_hrs IS NOT NULL), 0) AS avg_wait_hrs,
        avg(pct_within_target_low) AS pct_within_target,
        count(*) FILTER (avg_los_low_urgency_hrs > 4) / count(*) AS share_over_4h
    FROM chosen WHERE period_date = (SELECT max(period_date) FROM mart) GROUP BY ALL
"""


def _refresh_summary_sql(refresh_no: int, source: str) -> str:
    return f"""(
        WITH {model(source)}, {_QUALITY_CHECK_CTES}
        SELECT {refresh_no} AS refresh_no, reporting_period, fact_records, mart_records, over_target_records, avg_wait_hrs,
            (SELECT if(bool_and(passed), 'PASS', 'FAIL') FROM checks) AS quality_status,
            (SELECT detail FROM checks WHERE check_name = 'staging_to_fact_dedupe') AS report_detail
        FROM (
            SELECT reporting_period, count(*) AS fact_records, sum(over_target_flag)::BIGINT AS over_target_records
            FROM fact GROUP BY ALL
        )
        JOIN (
            SELECT reporting_period, count(*) AS mart_records, sum(avg_wait_physician_hrs * volume_physician_assess)
                / nullif(sum(volume_physician_assess), 0) AS avg_wait_hrs
            FROM mart GROUP BY ALL
        ) USING (reporting_period)
    )"""


FIXED_PATH_HANDOFF = f"{_refresh_summary_sql(1, 'ed_export')} UNION ALL {_refresh_summary_sql(2, 'submission_feed')}"

_ALL_SUBMISSIONS = f"""(
    SELECT {RAW_FIELDS}, true AS exported FROM ed_export
    UNION ALL SELECT {RAW_FIELDS}, false FROM (SELECT DISTINCT * FROM submission_feed)
)"""

STAR_SCHEMA_UPKEEP = f"""
    WITH {model(_ALL_SUBMISSIONS, carry="exported")}, {_QUALITY_CHECK_CTES}
    SELECT strftime(min(period_date), '%Y-%m') AS year_month, indicator_code, indicator_label, count(*) AS fact_rows,
        sum(over_target_flag)::BIGINT AS over_target_rows,
        count(*) FILTER (hospital_key NOT IN (SELECT hospital_key FROM staged WHERE exported)) AS new_hospital_rows,
        month_staged_rows, month_mart_rows, (SELECT if(bool_and(passed), 'PASS', 'FAIL') FROM checks) AS quality_status
    FROM fact
    JOIN (SELECT reporting_period, count(period_date) AS month_staged_rows FROM staged GROUP BY ALL)
        USING (reporting_period)
    JOIN (SELECT reporting_period, count(*) AS month_mart_rows FROM mart GROUP BY ALL) USING (reporting_period)
    GROUP BY reporting_period, indicator_code, indicator_label, month_staged_rows, month_mart_rows
"""
