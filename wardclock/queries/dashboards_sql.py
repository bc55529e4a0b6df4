"""DuckDB reference SQL for the dashboard, preview and BI queries."""

from wardclock.queries.steps_sql import EXPORT_MODEL

_REGION_SELECTIONS = """(
    SELECT 'All regions' AS region, * FROM hospital_months
    UNION ALL SELECT oh_region, * FROM hospital_months WHERE oh_region NOT IN ('', 'All regions')
)"""
_LATEST_PERIOD_ROWS = "(SELECT * FROM hospital_months WHERE period_date = (SELECT max(period_date) FROM hospital_months))"
_TIE_BREAK_ORDER = (
    "hospital_name, hospital_key, oh_region NULLS LAST, peer_group NULLS LAST"
)

_PATIENT_HOURS = "sum(avg_wait_physician_hrs * volume_physician_assess)"
_WAIT_ALL_VOLUME = f"{_PATIENT_HOURS} / nullif(sum(volume_physician_assess), 0)"
_WAIT_TREND_LINE = (
    f"coalesce({_PATIENT_HOURS}, 0) / nullif(sum(volume_physician_assess), 0)"
)
_PATIENTS_WITH_WAIT = (
    "sum(volume_physician_assess) FILTER (avg_wait_physician_hrs IS NOT NULL)"
)
_WAIT_COMPLETE = f"{_PATIENT_HOURS} / nullif({_PATIENTS_WITH_WAIT}, 0)"
_OVER_TARGET_COUNT = "count(*) FILTER (avg_los_low_urgency_hrs > 4)"


def _format_kpi_sql(value_expr: str, decimals: int, unit: str) -> str:
    scaled = f"round_even((round({value_expr}, 9)::DECIMAL(30, 9) * {10**decimals})::DOUBLE, 0)"
    return f"coalesce(printf('%.{decimals}f', {scaled}::BIGINT / {10**decimals}) || '{unit}', '—')"


DASHBOARD_KPIS = f"""
    SELECT region, period_date, count(*) AS hospital_rows, {_WAIT_COMPLETE} AS avg_wait_hrs,
        avg(pct_within_target_low) AS pct_within_target, {_OVER_TARGET_COUNT} / count(*) AS share_over_4h
    FROM {_REGION_SELECTIONS} GROUP BY ALL
"""

DASHBOARD_KPI_TEXT = f"""
    SELECT region, period_date, strftime(period_date, '%b %Y') AS month_label,
        {_format_kpi_sql("avg_wait_hrs", 1, " hrs")} AS wait_text, {_format_kpi_sql("pct_within_target", 0, "%")} AS within_text,
        {_format_kpi_sql("100 * share_over_4h", 0, "%")} AS over_text
    FROM ({DASHBOARD_KPIS})
"""

DASHBOARD_WAIT_TREND = f"""
    SELECT region, period_date, coalesce(sum(volume_physician_assess), 0) AS total_volume,
        {_WAIT_TREND_LINE} AS avg_wait_hrs
    FROM {_REGION_SELECTIONS} GROUP BY ALL
"""

DASHBOARD_HOSPITAL_RANKING = f"""
    SELECT period_date, hospital_key, hospital_name, oh_region, peer_group, avg_wait_physician_hrs,
        row_number() OVER (PARTITION BY period_date ORDER BY avg_wait_physician_hrs, {_TIE_BREAK_ORDER}) AS position_overall,
        CASE WHEN oh_region <> '' THEN
            row_number() OVER (PARTITION BY period_date, oh_region ORDER BY avg_wait_physician_hrs, {_TIE_BREAK_ORDER})
        END AS position_in_region
    FROM hospital_months WHERE avg_wait_physician_hrs IS NOT NULL
"""

DASHBOARD_DETAIL_TABLE = f"""
    SELECT row_number() OVER (ORDER BY avg_wait_physician_hrs DESC NULLS LAST, {_TIE_BREAK_ORDER}) AS position,
        hospital_name AS hospital, oh_region AS region, avg_wait_physician_hrs AS wait_hrs,
        avg_los_low_urgency_hrs AS low_urgency_los_hrs, pct_within_target_low AS pct_within_target,
        volume_physician_assess AS volume
    FROM {_LATEST_PERIOD_ROWS}
"""

DASHBOARD_SLICERS = """
    SELECT 'region' AS slicer, 1 AS position, 'All regions' AS label, NULL::DATE AS period_date, true AS is_default
    UNION ALL SELECT 'region', (1 + row_number() OVER (ORDER BY oh_region))::INTEGER, oh_region, NULL, false
    FROM (SELECT DISTINCT oh_region FROM hospital_months WHERE oh_region <> '')
    UNION ALL SELECT 'month', (row_number() OVER (ORDER BY period_date))::INTEGER, strftime(period_date, '%b %Y'),
        period_date, period_date = max(period_date) OVER ()
    FROM (SELECT DISTINCT period_date FROM hospital_months)
"""

PREVIEW_CARDS = f"""
    SELECT period_date, strftime(period_date, '%b %Y') AS period_label, {_WAIT_TREND_LINE} AS avg_wait_hrs,
        avg(pct_within_target_low) / 100 AS share_within_target, {_OVER_TARGET_COUNT} / count(*) AS share_over_4h,
            count(*) AS hospitals
    FROM {_LATEST_PERIOD_ROWS} GROUP BY period_date
"""

LONGEST_WAITS_TOP12 = f"""
    SELECT (count(*) OVER () + 1 - place)::INTEGER AS position, hospital_name, period_date, avg_wait_physician_hrs
    FROM (
        SELECT *, row_number() OVER (ORDER BY avg_wait_physician_hrs DESC, {_TIE_BREAK_ORDER}) AS place
        FROM {_LATEST_PERIOD_ROWS} WHERE avg_wait_physician_hrs IS NOT NULL
    )
    WHERE place <= 12
"""

REGION_BREAKDOWN = f"""
    SELECT *, (row_number() OVER (ORDER BY round(mean_wait_hrs, 9) NULLS LAST, oh_region))::INTEGER AS position
    FROM (
        SELECT oh_region, avg(avg_wait_physician_hrs) AS mean_wait_hrs, avg(pct_within_target_low) AS mean_pct_within
        FROM {_LATEST_PERIOD_ROWS} WHERE oh_region <> '' GROUP BY ALL
    )
"""

BI_MEASURES = f"""
    SELECT grouping(oh_region) = 0 AS by_region, grouping(peer_group) = 0 AS by_peer,
        grouping(report_year) = 0 AS by_year,
        oh_region, peer_group, report_year, count(*) AS hospital_rows, {_WAIT_ALL_VOLUME} AS avg_wait_hrs,
        {_OVER_TARGET_COUNT} / nullif(count(avg_los_low_urgency_hrs), 0) AS share_over_4h,
        avg(pct_within_target_low) AS pct_within_target, avg(avg_los_admitted_hrs - 8) AS admitted_vs_target_hrs,
        avg(coalesce(avg_los_admitted_hrs, 0) - 8) AS admitted_vs_target_blank_zero_hrs
    FROM (SELECT *, year(period_date)::INTEGER AS report_year FROM hospital_months)
    GROUP BY CUBE (oh_region, peer_group, report_year) HAVING count(*) > 0
"""

WAIT_BY_HOSPITAL = f"""
    SELECT *, row_number() OVER (ORDER BY round(avg_wait_hrs, 9) DESC NULLS LAST, hospital_name) AS position
    FROM (SELECT hospital_name, {_WAIT_ALL_VOLUME} AS avg_wait_hrs FROM hospital_months GROUP BY ALL)
"""

WAIT_TREND_BY_REGION = f"""
    SELECT period_date, oh_region, {_WAIT_ALL_VOLUME} AS avg_wait_hrs FROM hospital_months GROUP BY ALL
"""

ADMITTED_STAY_MATRIX = f"""
    SELECT hospital_name, period_date, avg(stay) AS avg_los_admitted_hrs, avg(stay - 8) AS vs_target_hrs,
        avg(coalesce(stay, 0) - 8) AS vs_target_blank_zero_hrs
    FROM (SELECT hospital_name, period_date, avg_los_admitted_hrs AS stay FROM {_LATEST_PERIOD_ROWS}) GROUP BY ALL
"""

KPI_DEFINITION_GAPS = f"""
    SELECT oh_region, period_date, {_WAIT_COMPLETE} AS wait_complete_cases, {_WAIT_ALL_VOLUME} AS wait_all_volume,
        {_OVER_TARGET_COUNT} / count(*) AS share_null_as_under, {_OVER_TARGET_COUNT} / nullif(count(avg_los_low_urgency_hrs), 0) AS share_known
    FROM hospital_months GROUP BY ALL
"""

OVER_TARGET_ROLLUP = f"""
    WITH {EXPORT_MODEL}
    SELECT indicator_code, indicator_label, report_year, oh_region, count(*) AS fact_rows,
        count(avg_hours > target_hours) AS judged_rows, sum(over_target_flag)::BIGINT AS over_target_rows,
        over_target_rows / nullif(judged_rows, 0) AS share_over_target
    FROM (SELECT *, year(period_date)::INTEGER AS report_year FROM fact WHERE indicator_label IS NOT NULL)
    GROUP BY indicator_code, indicator_label, ROLLUP (report_year, oh_region)
"""

DRILL_THROUGH = f"""
    WITH {EXPORT_MODEL},
    longest AS (
        SELECT hospital_key, reporting_period,
            (row_number() OVER (PARTITION BY reporting_period ORDER BY avg_hours DESC, hospital_key))::INTEGER
                AS wait_rank
        FROM fact WHERE indicator_code = 'WT_PHYS_ASSESS' AND avg_hours IS NOT NULL
    )
    SELECT wait_rank, fact.* FROM fact JOIN longest USING (hospital_key, reporting_period) WHERE wait_rank <= 12
"""
