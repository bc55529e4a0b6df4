"""Common table expressions (CTEs) shared by most DuckDB reference queries.

They implement the business rules as simply as possible and deliberately share no code with the Spark plans.
"""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

RAW_FIELDS = """hospital_name, oh_region, peer_group, reporting_period, indicator_code,
    avg_hours, patient_volume, pct_within_target, target_hours"""
STAGED_FIELDS = """hospital_key, hospital_name, oh_region, peer_group, reporting_period, period_date,
    indicator_code, indicator_label, avg_hours, patient_volume, pct_within_target, target_hours"""
KEY = "hospital_key, reporting_period, indicator_code"
DEDUP_ORDER = """coalesce(patient_volume, 0) DESC, avg_hours DESC NULLS LAST, oh_region, peer_group, period_date,
    pct_within_target NULLS LAST, target_hours NULLS LAST, patient_volume NULLS LAST"""

# Each entry is (mart measure, indicator code, source fact column).
MEASURES = (
    ("avg_wait_physician_hrs", "WT_PHYS_ASSESS", "avg_hours"),
    ("avg_los_low_urgency_hrs", "LOS_LOW_URGENCY", "avg_hours"),
    ("avg_los_high_urgency_hrs", "LOS_HIGH_URGENCY", "avg_hours"),
    ("avg_los_admitted_hrs", "LOS_ADMITTED", "avg_hours"),
    ("volume_physician_assess", "WT_PHYS_ASSESS", "patient_volume"),
    ("volume_low_urgency", "LOS_LOW_URGENCY", "patient_volume"),
    ("volume_high_urgency", "LOS_HIGH_URGENCY", "patient_volume"),
    ("volume_admitted", "LOS_ADMITTED", "patient_volume"),
    ("pct_within_target_low", "LOS_LOW_URGENCY", "pct_within_target"),
    ("pct_within_target_high", "LOS_HIGH_URGENCY", "pct_within_target"),
    ("pct_within_target_admitted", "LOS_ADMITTED", "pct_within_target"),
)
MART_INDICATOR_CODES = (
    "('WT_PHYS_ASSESS', 'LOS_LOW_URGENCY', 'LOS_HIGH_URGENCY', 'LOS_ADMITTED')"
)

# Supported period formats as (regex, strptime format), in order of precedence.
_PERIOD_FORMATS = (
    (r"\d{6}", "%Y%m"),
    (r"\d{4}-\d{1,2}", "%Y-%m"),
    (r"\d{1,2}/\d{4}", "%m/%Y"),
    (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    (r"\d{4}-\d\d-\d\d \d\d:\d\d", "%Y-%m-%d %H:%M"),
    (r"\d{8}", "%Y%m%d"),
    (r"\d{4}/\d\d", "%Y/%m"),
    (r"\d{4}/\d\d/\d\d", "%Y/%m/%d"),
    (r"\d{1,2}-\d{4}", "%m-%Y"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    (r"[A-Za-z]{3} \d{4}", "%b %Y"),
    (r"[A-Za-z]+ \d{4}", "%B %Y"),
    (r"[A-Za-z]{3}-\d{4}", "%b-%Y"),
    (r"\d\d[A-Za-z]{3}\d{4}", "%d%b%Y"),
    (r"\d{4}", "%Y"),
)


def strip_sql(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalise_name_sql(name: str) -> str:
    return (
        f"regexp_replace(lower({strip_sql(name)}), '{WHITESPACE_PATTERN}+', ' ', 'g')"
    )


def title_case_sql(text: str) -> str:
    tokens = rf"regexp_extract_all({text}, '\pL+|\PL+')"
    return f"coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], ''), '')"


def display_name_sql(key: str) -> str:
    title_cased = (
        f"replace(replace({title_case_sql(key)}, 'Of ', 'of '), 'And ', 'and ')"
    )
    return f"regexp_replace({title_cased}, 'St[.] Michael''S|St Michaels', 'St. Michael''s', 'g')"


def parse_period_sql(text: str) -> str:
    parse_exprs = ", ".join(
        f"CASE WHEN regexp_full_match({text}, '{regex}') THEN try_strptime({text}, '{date_format}') END"
        for regex, date_format in _PERIOD_FORMATS
    )
    return f"([day::DATE FOR day IN [{parse_exprs}] IF year(day) BETWEEN 1678 AND 2262])[1]"


def number(text: str, low: str = "'-inf'", high: str = "'inf'") -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite({value}) AND {value} BETWEEN {low} AND {high} THEN {value} END"""


def staged(
    source: str, name: str = "staged", carry: str = "", repair: bool = True
) -> str:
    """Build the staging CTEs: `<name>_all` for all cleaned rows and `<name>` for those with a hospital key."""
    hours_bounds, pct_bounds = (("0", "72"), ("0", "100")) if repair else ((), ())
    return f"""
    {name}_text AS (
        SELECT *, {normalise_name_sql("hospital_name")} AS spelling, {strip_sql("reporting_period")} AS period_text,
            upper({strip_sql("indicator_code")}) AS code, {strip_sql("avg_hours")} AS hours_text,
            {strip_sql("patient_volume")} AS volume_text, {strip_sql("target_hours")} AS target_text,
            {strip_sql("replace(pct_within_target, '%', '')")} AS percent_text
        FROM {source}
    ),
    {name}_keyed AS (
        SELECT *, coalesce(canonical_key, spelling) AS hospital_key, {parse_period_sql("period_text")} AS period_date
        FROM {name}_text LEFT JOIN hospital_aliases ON alias_key = spelling
    ),
    {name}_all AS (
        SELECT hospital_key, {display_name_sql("hospital_key")} AS hospital_name,
            {title_case_sql(strip_sql("oh_region"))} AS oh_region, {strip_sql("peer_group")} AS peer_group,
            coalesce(strftime(period_date, '%Y%m'), period_text) AS reporting_period, period_date,
            code AS indicator_code, indicator_label, {number("hours_text", *hours_bounds)} AS avg_hours,
            {number("volume_text")} AS patient_volume, {number("percent_text", *pct_bounds)} AS pct_within_target,
            {number("target_text")} AS target_hours, coalesce(raw.hospital_name, '') AS raw_name, {carry}
        FROM {name}_keyed AS raw LEFT JOIN indicator_labels AS labels ON labels.indicator_code = code
    ),
    {name} AS (SELECT * FROM {name}_all WHERE hospital_key <> '')"""


def fact(source: str = "staged", name: str = "fact", per: str = "") -> str:
    return f"""
    {name} AS (
        SELECT {per} {STAGED_FIELDS}, coalesce(avg_hours > target_hours, false)::INTEGER AS over_target_flag
        FROM {source} WHERE period_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY {per} {KEY} ORDER BY {DEDUP_ORDER})
    )"""


def mart(source: str = "fact", name: str = "mart") -> str:
    measures = ", ".join(
        f"any_value({column}) FILTER (indicator_code = '{code}') AS {measure}"
        for measure, code, column in MEASURES
    )
    return f"""
    {name} AS (
        SELECT hospital_key, hospital_name, oh_region, peer_group, reporting_period, period_date, {measures}
        FROM {source} GROUP BY ALL
    )"""


def model(source: str, carry: str = "") -> str:
    """Build the `staged`, `fact` and `mart` CTEs from a single source."""
    return f"{staged(source, carry=carry)}, {fact()}, {mart()}"


EXPORT_MODEL = model("ed_export")
FEED_MODEL = model(
    "(SELECT DISTINCT * FROM submission_feed)", carry="submission_id, submitted_at"
)
EXPORT_AND_FEED = f"(SELECT {RAW_FIELDS} FROM ed_export UNION ALL SELECT {RAW_FIELDS} FROM submission_feed)"

DUMP_FIELDS = f"""
    dump AS (
        SELECT line_id, {strip_sql("line_text[1:45]")} AS hospital_name, {strip_sql("line_text[46:57]")} AS oh_region,
            {strip_sql("line_text[58:75]")} AS peer_group, {strip_sql("line_text[76:85]")} AS reporting_period,
            {strip_sql("line_text[86:103]")} AS indicator_code, {strip_sql("line_text[104:111]")} AS avg_hours,
            {strip_sql("line_text[112:119]")} AS patient_volume, {strip_sql("line_text[120:127]")} AS pct_within_target,
            {strip_sql("line_text[128:133]")} AS target_hours
        FROM legacy_lines WHERE {strip_sql("line_text")} <> ''
    )"""

_REQUIRED_COLUMNS = (
    """Hospital_Name OH_Region Peer_Group Reporting_Period Indicator_Code
    Avg_Hours Patient_Volume Pct_Within_Target Target_Hours""".split()
)
_REQUIRED_COLUMN_EXPRS = ", ".join(
    f"coalesce(fields[list_position(names, '{name}')], '') AS {name.lower()}"
    for name in _REQUIRED_COLUMNS
)

# This CSV parser assumes that each file has balanced quotes.
FILE_RECORDS = rf"""
    file_lines AS (
        SELECT file_name, [
            [
                if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:"[^"]*"|[^",])*),', 1)
            ]
            FOR line IN regexp_extract_all(regexp_replace(file_text, '^\x{{feff}}', ''), '(?:"[^"]*"|[^"\n])+')
            IF {strip_sql("line")} <> ''
        ] AS lines
        FROM export_files
    ),
    headers AS (
        SELECT *, coalesce([{strip_sql("name")} FOR name IN lines[1]], []) AS names,
            [name FOR name IN {_REQUIRED_COLUMNS} IF NOT list_contains(names, name)] AS missing,
            coalesce(array_to_string(missing, ','), '') AS missing_columns,
            len([name FOR name IN names IF NOT list_contains({_REQUIRED_COLUMNS}, name)])::INTEGER AS extra_columns
        FROM file_lines
    ),
    records AS (
        SELECT file_name, record_no, {_REQUIRED_COLUMN_EXPRS}
        FROM (
            SELECT file_name, names, unnest(lines[2:]) AS fields, unnest(range(1, len(lines))) AS record_no
            FROM headers WHERE missing_columns = ''
        )
    )"""
