"""Schemas of the source extracts and the tables derived from them."""

# The required header of every CSV extract.
RAW_HEADER = (
    "Hospital_Name",
    "OH_Region",
    "Peer_Group",
    "Reporting_Period",
    "Indicator_Code",
    "Avg_Hours",
    "Patient_Volume",
    "Pct_Within_Target",
    "Target_Hours",
)
RAW_COLUMNS = tuple(name.lower() for name in RAW_HEADER)

# Field widths of the fixed-width dump in code points, in header order.
FIELD_WIDTHS = dict(zip(RAW_COLUMNS, (45, 12, 18, 10, 18, 8, 8, 8, 6)))

# Indicator codes for the physician wait and the three lengths of stay.
PHYSICIAN_WAIT = "WT_PHYS_ASSESS"
LOW_URGENCY_STAY = "LOS_LOW_URGENCY"
HIGH_URGENCY_STAY = "LOS_HIGH_URGENCY"
ADMITTED_STAY = "LOS_ADMITTED"
INDICATORS = (PHYSICIAN_WAIT, LOW_URGENCY_STAY, HIGH_URGENCY_STAY, ADMITTED_STAY)

# Maps each measure of the wide mart to its source indicator and fact column.
MART_MEASURES = {
    "avg_wait_physician_hrs": (PHYSICIAN_WAIT, "avg_hours"),
    "avg_los_low_urgency_hrs": (LOW_URGENCY_STAY, "avg_hours"),
    "avg_los_high_urgency_hrs": (HIGH_URGENCY_STAY, "avg_hours"),
    "avg_los_admitted_hrs": (ADMITTED_STAY, "avg_hours"),
    "volume_physician_assess": (PHYSICIAN_WAIT, "patient_volume"),
    "volume_low_urgency": (LOW_URGENCY_STAY, "patient_volume"),
    "volume_high_urgency": (HIGH_URGENCY_STAY, "patient_volume"),
    "volume_admitted": (ADMITTED_STAY, "patient_volume"),
    "pct_within_target_low": (LOW_URGENCY_STAY, "pct_within_target"),
    "pct_within_target_high": (HIGH_URGENCY_STAY, "pct_within_target"),
    "pct_within_target_admitted": (ADMITTED_STAY, "pct_within_target"),
}
HOURS_MEASURES = tuple(
    name for name, (_, field) in MART_MEASURES.items() if field == "avg_hours"
)

NUMBER_COLUMNS = ("avg_hours", "patient_volume", "pct_within_target", "target_hours")
CATEGORY_COLUMNS = ("oh_region", "peer_group", "indicator_code")
HOSPITAL_MONTH = ("hospital_key", "reporting_period")
NATURAL_KEY = (*HOSPITAL_MONTH, "indicator_code")
MART_KEY = ("hospital_key", "oh_region", "peer_group", "period_date")

# Schemas map column names to SQL types, in column order.
HOSPITAL_PERIOD_FIELDS = {
    "hospital_key": "string",
    "hospital_name": "string",
    "oh_region": "string",
    "peer_group": "string",
    "reporting_period": "string",
    "period_date": "date",
}
RAW = dict.fromkeys(RAW_COLUMNS, "string")
FEED = {"submission_id": "bigint", "submitted_at": "timestamp_ntz", **RAW}
DUMP_LINES = {"line_id": "bigint", "line_text": "string"}
DELIVERED_FILES = {"file_name": "string", "file_text": "string"}
ALIASES = {"alias_key": "string", "canonical_key": "string"}
LABELS = {"indicator_code": "string", "indicator_label": "string"}
STAGING = {
    **HOSPITAL_PERIOD_FIELDS,
    **LABELS,
    **dict.fromkeys(NUMBER_COLUMNS, "double"),
}
FACT = {**STAGING, "over_target_flag": "int"}
MART = {**HOSPITAL_PERIOD_FIELDS, **dict.fromkeys(MART_MEASURES, "double")}

# Published names of the main tables and exports.
STAGING_TABLE = "stg_ed_wait_times"
DIM_HOSPITAL = "dim_hospital"
DIM_PERIOD = "dim_period"
DIM_INDICATOR = "dim_indicator"
FACT_TABLE = "fact_ed_wait"
MART_TABLE = "mart_hospital_month"
FACT_EXPORT = "fact_csv"
MART_EXPORT = "mart_csv"

# State persisted between refreshes: merged submission IDs, counts for the hospital dimension, and rekeyed rows.
MERGED_SUBMISSIONS = "merged_submissions"
HOSPITAL_COUNTS = "hospital_counts"
REKEYED_ROWS = "rekeyed_rows"
UPKEEP_TABLES = (MERGED_SUBMISSIONS, HOSPITAL_COUNTS, REKEYED_ROWS)


def to_ddl(table_schema: dict[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in table_schema.items())
