"""DuckDB reference SQL for the cleaning queries."""

from wardclock.queries.steps_sql import (
    EXPORT_MODEL,
    RAW_FIELDS,
    STAGED_FIELDS,
    display_name_sql,
    normalise_name_sql,
    number,
    parse_period_sql,
    strip_sql,
    title_case_sql,
)


def _value_counts_sql(*fields: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{field}' AS field_name, coalesce({field}, '') AS raw_text, count(*) AS row_count"
        " FROM ed_export GROUP BY raw_text"
        for field in fields
    )


STAGING_TABLE = f"WITH {EXPORT_MODEL} SELECT {STAGED_FIELDS} FROM staged"

HOSPITAL_NAME_RESOLUTION = f"""
    SELECT raw_text AS raw_name, coalesce(canonical_key, spelling) AS hospital_key,
        {display_name_sql("coalesce(canonical_key, spelling)")} AS hospital_name,
        CASE
            WHEN alias_key IS NOT NULL THEN 'alias'
            WHEN spelling = '' THEN 'blank'
            WHEN spelling IN (SELECT canonical_key FROM hospital_aliases) THEN 'canonical'
            ELSE 'unlisted'
        END AS resolution,
        row_count
    FROM (SELECT *, {normalise_name_sql("raw_text")} AS spelling FROM ({_value_counts_sql("hospital_name")}))
    LEFT JOIN hospital_aliases ON alias_key = spelling
"""

CATEGORY_CLEANUP = f"""
    SELECT field_name, raw_text,
        CASE field_name WHEN 'oh_region' THEN {title_case_sql("tidy")} WHEN 'indicator_code' THEN upper(tidy) ELSE tidy END
            AS clean_text,
        indicator_label, row_count
    FROM (SELECT *, {strip_sql("raw_text")} AS tidy FROM ({_value_counts_sql("oh_region", "peer_group", "indicator_code")}))
    LEFT JOIN indicator_labels ON field_name = 'indicator_code' AND indicator_code = upper(tidy)
"""

PERIOD_PARSING = f"""
    SELECT raw_text, {parse_period_sql("tidy")} AS period_date, coalesce(strftime(period_date, '%Y%m'), tidy) AS reporting_period,
        row_count
    FROM (SELECT *, {strip_sql("raw_text")} AS tidy FROM ({_value_counts_sql("reporting_period")}))
"""

NUMBER_PARSING = f"""
    WITH parsed AS (
        SELECT *, {strip_sql("if(field_name = 'pct_within_target', replace(raw_text, '%', ''), raw_text)")} AS tidy,
            {number("tidy")} AS number
        FROM ({_value_counts_sql("avg_hours", "patient_volume", "pct_within_target", "target_hours")})
    )
    SELECT field_name, raw_text,
        CASE
            WHEN tidy = '' THEN 'blank'
            WHEN number IS NULL THEN 'unreadable'
            WHEN field_name = 'avg_hours' AND number NOT BETWEEN 0 AND 72 THEN 'out_of_range'
            WHEN field_name = 'pct_within_target' AND number NOT BETWEEN 0 AND 100 THEN 'out_of_range'
            ELSE 'ok'
        END AS outcome,
        if(outcome = 'ok', number, NULL) AS parsed_value, row_count
    FROM parsed
"""

REJECTED_ROWS = f"""
    SELECT {RAW_FIELDS},
        CASE
            WHEN coalesce(canonical_key, spelling) = '' THEN 'no_hospital'
            WHEN {parse_period_sql("tidy")} IS NULL THEN 'bad_period'
        END AS reason
    FROM (SELECT *, {normalise_name_sql("hospital_name")} AS spelling, {strip_sql("reporting_period")} AS tidy FROM ed_export)
    LEFT JOIN hospital_aliases ON alias_key = spelling
    WHERE reason IS NOT NULL
"""
