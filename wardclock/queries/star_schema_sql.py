"""DuckDB reference SQL for the star schema queries."""

from wardclock.queries.steps_sql import (
    DEDUP_ORDER,
    EXPORT_AND_FEED,
    EXPORT_MODEL,
    FEED_MODEL,
    MART_INDICATOR_CODES,
    KEY,
    MEASURES,
    display_name_sql,
    fact,
    mart,
    staged,
)

_EXPORT_AND_FEED_MODEL = f"""
    {staged(EXPORT_AND_FEED, "new_staged")}, {fact("new_staged", "new_fact")}, {mart("new_fact", "new_mart")}"""


def _empty_as_null(*columns: str) -> str:
    return (
        "REPLACE ("
        + ", ".join(f"nullif({column}, '') AS {column}" for column in columns)
        + ")"
    )


def _merged_measure_sql(measure: str, code: str, column: str) -> str:
    volume_column = next(
        name
        for name, indicator, source in MEASURES
        if (indicator, source) == (code, "patient_volume")
    )
    upsert_condition = f"""indicator_code = '{code}'
        AND (stored.hospital_key IS NULL OR coalesce(patient_volume, 0) >= coalesce(stored.{volume_column}, 0))"""
    return f"if(bool_or({upsert_condition}), max({column}) FILTER ({upsert_condition}), max(stored.{measure})) AS {measure}"


DIM_HOSPITAL = f"""
    WITH {EXPORT_MODEL}
    SELECT DISTINCT ON (hospital_key) hospital_key, hospital_name, oh_region, peer_group
    FROM (SELECT hospital_key, hospital_name, oh_region, peer_group, count(*) AS times FROM staged GROUP BY ALL)
    ORDER BY hospital_key, '' IN (oh_region, peer_group), times DESC, oh_region, peer_group
"""

DIM_PERIOD = f"""
    WITH {EXPORT_MODEL}
    SELECT DISTINCT reporting_period, period_date, year(period_date)::INTEGER AS report_year,
        month(period_date)::INTEGER AS report_month, strftime(period_date, '%Y-%m') AS year_month
    FROM staged WHERE period_date IS NOT NULL
"""

DIM_INDICATOR = f"WITH {EXPORT_MODEL} SELECT DISTINCT indicator_code, indicator_label, target_hours FROM staged"

FACT_TABLE = f"WITH {EXPORT_MODEL} SELECT * FROM fact"

MART_TABLE = f"WITH {EXPORT_MODEL} SELECT * FROM mart"

FACT_CSV_EXPORT = f"""
    WITH {EXPORT_MODEL}
    SELECT row_number() OVER (ORDER BY period_date, hospital_name, fact.indicator_code, hospital_key) AS position,
        * {_empty_as_null("oh_region", "peer_group", "indicator_code", "indicator_label")}
    FROM fact
"""

MART_CSV_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY m.period_date, m.hospital_name, m.hospital_key, m.oh_region, m.peer_group)
            AS position,
        * {_empty_as_null("hospital_key", "hospital_name", "oh_region", "peer_group", "reporting_period")}
    FROM hospital_months AS m
"""

FACT_MERGE_RESUBMISSIONS = f"""
    WITH {EXPORT_MODEL}, {_EXPORT_AND_FEED_MODEL}
    SELECT new_fact.*,
        CASE
            WHEN fact.period_date IS NULL THEN 'inserted' WHEN fact IS DISTINCT FROM new_fact THEN 'updated'
            ELSE 'unchanged'
        END AS change_type
    FROM new_fact LEFT JOIN fact USING ({KEY})
"""

PUBLISHED_MART_MERGE = f"""
    WITH {FEED_MODEL},
    stored AS (
        SELECT hospital_key, strftime(period_date, '%Y%m') AS reporting_period, max(COLUMNS('^(avg|volume|pct)_'))
        FROM hospital_months GROUP BY 1, 2
    ),
    merged AS (
        SELECT hospital_key, reporting_period, {", ".join(_merged_measure_sql(*measure) for measure in MEASURES)}
        FROM stored
        FULL JOIN (SELECT * FROM fact WHERE indicator_code IN {MART_INDICATOR_CODES}) USING (hospital_key, reporting_period)
        GROUP BY 1, 2
    )
    SELECT merged.*,
        CASE
            WHEN stored.hospital_key IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged'
        END AS change_type
    FROM merged LEFT JOIN stored USING (hospital_key, reporting_period)
"""

HOSPITAL_REKEY = f"""
    WITH RECURSIVE {EXPORT_MODEL},
    listed AS (SELECT alias_key AS name FROM hospital_aliases UNION SELECT canonical_key FROM hospital_aliases),
    unlisted AS (SELECT DISTINCT spelling FROM staged_text WHERE spelling <> '' AND spelling NOT IN (FROM listed)),
    -- DuckDB counts edits in bytes, so each letter of a pair is first written as one byte.
    compared AS (
        SELECT spelling, name, list_distinct(split(spelling || name, '')) AS letters, levenshtein(
            array_to_string([chr(list_position(letters, letter)) FOR letter IN split(spelling, '')], ''),
            array_to_string([chr(list_position(letters, letter)) FOR letter IN split(name, '')], '')
        ) AS edits
        FROM unlisted JOIN listed ON abs(length(spelling) - length(name)) <= 2
        WHERE levenshtein(spelling, name) <= 8
    ),
    suggested AS (
        SELECT DISTINCT ON (spelling) spelling, coalesce(canonical_key, name) AS suggested_key
        FROM compared LEFT JOIN hospital_aliases ON alias_key = name WHERE edits <= 2 ORDER BY spelling, edits, name
    ),
    walks AS (
        SELECT alias_key AS origin, canonical_key AS reached FROM hospital_aliases
        UNION SELECT origin, canonical_key FROM walks JOIN hospital_aliases ON alias_key = reached
    ),
    ends AS (FROM walks WHERE reached NOT IN (SELECT alias_key FROM hospital_aliases WHERE alias_key <> canonical_key)),
    corrected AS (
        SELECT fact.* REPLACE (coalesce(reached, suggested_key, hospital_key) AS hospital_key), hospital_key AS old_key
        FROM fact LEFT JOIN suggested ON spelling = hospital_key
        LEFT JOIN ends ON origin = coalesce(suggested_key, hospital_key)
    )
    SELECT * EXCLUDE (old_key) REPLACE ({display_name_sql("hospital_key")} AS hospital_name),
        count(*) OVER (PARTITION BY {KEY}) AS merged_rows,
        count(*) FILTER (old_key <> hospital_key) OVER (PARTITION BY {KEY}) AS moved_rows
    FROM corrected QUALIFY 1 = row_number() OVER (PARTITION BY {KEY} ORDER BY {DEDUP_ORDER})
"""

MART_MONTH_BACKFILL = f"""
    WITH {EXPORT_MODEL}, {_EXPORT_AND_FEED_MODEL},
    closed AS (SELECT DISTINCT reporting_period FROM mart ORDER BY 1 DESC OFFSET 3)
    SELECT *, false AS rebuilt FROM mart WHERE reporting_period IN (SELECT * FROM closed)
    UNION ALL SELECT *, true FROM new_mart WHERE reporting_period > ALL (SELECT * FROM closed)
"""
