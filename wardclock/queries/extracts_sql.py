"""DuckDB reference SQL for the extract format queries."""

from wardclock.queries.steps_sql import (
    DEDUP_ORDER,
    DUMP_FIELDS,
    EXPORT_MODEL,
    FILE_RECORDS,
    KEY,
    RAW_FIELDS,
    STAGED_FIELDS,
    fact,
    model,
    normalise_name_sql,
    number,
    staged,
)

_LEGACY_JOB_CTES = f"""
    typed AS (
        SELECT * REPLACE (
            {number("avg_hours")} AS avg_hours, {number("patient_volume")} AS patient_volume,
            {number("pct_within_target")} AS pct_within_target, {number("target_hours")} AS target_hours
        )
        FROM dump
    ),
    old_job AS (
        SELECT *, coalesce(avg_hours > coalesce(target_hours, '-inf'), false)::INTEGER AS over_target_flag
        FROM typed
        QUALIFY 1 = row_number() OVER (
            PARTITION BY hospital_name, reporting_period, indicator_code
            ORDER BY patient_volume DESC NULLS LAST, line_id
        )
    )"""

FIXED_WIDTH_TO_CSV = f"WITH {DUMP_FIELDS} SELECT {RAW_FIELDS} FROM dump"

FIXED_WIDTH_WRITE = rf"""
    SELECT array_to_string([
        rpad(regexp_replace(coalesce(field[1], ''), '[\r\n]', ' ', 'g'), field[2], ' ')
        FOR field IN list_zip([{RAW_FIELDS}], [45, 12, 18, 10, 18, 8, 8, 8, 6])
    ], '') AS line_text
    FROM ed_export
"""

FIXED_WIDTH_NAME_LOSSES = f"""
    WITH routes AS (
        SELECT coalesce(whole.canonical_key, whole_name) AS hospital_key,
            coalesce(cut.canonical_key, cut_name) AS dump_key, count(*) AS row_count
        FROM (
            SELECT {normalise_name_sql("hospital_name")} AS whole_name, {normalise_name_sql("hospital_name[1:45]")} AS cut_name
            FROM ed_export
        )
        LEFT JOIN hospital_aliases AS whole ON whole.alias_key = whole_name
        LEFT JOIN hospital_aliases AS cut ON cut.alias_key = cut_name
        GROUP BY ALL
    )
    SELECT *, count(*) OVER (PARTITION BY dump_key) AS hospitals_merged
    FROM routes WHERE hospital_key <> '' QUALIFY hospital_key <> dump_key
"""

EXPORT_HEADER_CHECK = f"""
    WITH {FILE_RECORDS} SELECT file_name, missing_columns = '' AS accepted, missing_columns, extra_columns FROM headers
"""

EXPORT_FILES_READ = f"WITH {FILE_RECORDS} SELECT * EXCLUDE (record_no) FROM records"

DELIVERY_LINEAGE = f"""
    WITH {FILE_RECORDS}, {staged("records", carry="file_name, record_no")},
    contests AS (
        SELECT *, ({STAGED_FIELDS}) AS said, hospital_key <> '' AND period_date IS NOT NULL AS competes,
            first_value(({STAGED_FIELDS})) OVER contest AS kept_said,
            if(competes, first_value(file_name) OVER contest, NULL) AS kept_file,
            if(competes, first_value(record_no) OVER contest, NULL) AS kept_record_no
        FROM staged_all WINDOW contest AS (PARTITION BY {KEY} ORDER BY {DEDUP_ORDER}, file_name, record_no)
    )
    SELECT file_name, record_no, {KEY},
        CASE
            WHEN hospital_key = '' THEN 'no_hospital' WHEN NOT competes THEN 'bad_period'
            WHEN file_name = kept_file AND record_no = kept_record_no THEN 'kept'
            WHEN said IS NOT DISTINCT FROM kept_said THEN 'repeat' ELSE 'superseded'
        END AS outcome,
        kept_file, kept_record_no
    FROM contests
"""

LEGACY_EXTRACT_JOB = f"WITH {DUMP_FIELDS}, {_LEGACY_JOB_CTES} SELECT * FROM old_job"

LEGACY_MIGRATION_DIFF = f"""
    WITH {DUMP_FIELDS}, {_LEGACY_JOB_CTES}, {model("dump", carry="line_id")},
    assigned AS (
        SELECT {KEY}, count(*) AS legacy_rows, sum(over_target_flag)::BIGINT AS legacy_flagged
        FROM staged JOIN (SELECT line_id, over_target_flag FROM old_job) USING (line_id)
        WHERE period_date IS NOT NULL GROUP BY ALL
    )
    SELECT assigned.*, over_target_flag AS new_flag FROM fact JOIN assigned USING ({KEY})
    WHERE legacy_rows > 1 OR legacy_flagged <> over_target_flag
"""

SOURCE_RECONCILIATION = f"""
    WITH {EXPORT_MODEL}, {DUMP_FIELDS}, {staged("dump", "dump_staged")}, {fact("dump_staged", "dump_fact")}
    SELECT {KEY},
        CASE WHEN d.period_date IS NULL THEN 'only_csv' WHEN c.period_date IS NULL THEN 'only_dump' ELSE 'differs' END
            AS finding,
        c.avg_hours AS csv_avg_hours, d.avg_hours AS dump_avg_hours,
        c.patient_volume AS csv_volume, d.patient_volume AS dump_volume,
        c.pct_within_target AS csv_pct, d.pct_within_target AS dump_pct
    FROM (SELECT * FROM fact WHERE hospital_key IN (SELECT hospital_key FROM dump_fact)) AS c
    FULL JOIN dump_fact AS d USING ({KEY})
    WHERE finding <> 'differs' OR csv_avg_hours IS DISTINCT FROM dump_avg_hours
        OR csv_volume IS DISTINCT FROM dump_volume OR csv_pct IS DISTINCT FROM dump_pct
"""
