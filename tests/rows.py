"""Helpers for building small test tables. All hospitals and figures in the tests are synthetic."""

from datetime import date

import pyarrow as pa

from wardclock import schema

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_schema, rows):
    """Create an Arrow table with the given schema from dict or tuple rows."""
    records = [
        row if isinstance(row, dict) else dict(zip(table_schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in table_schema.items()}
        ),
    )


def make_df(spark, table_schema, rows=()):
    """Create a DataFrame with the given schema from dict or tuple rows."""
    return spark.createDataFrame(
        make_arrow_table(table_schema, rows), schema.to_ddl(table_schema)
    )


def raw(
    name="Ash General",
    period="202407",
    code="WT_PHYS_ASSESS",
    hours="2.5",
    volume="100",
    **others,
):
    """Build a raw submission from valid defaults and the given overrides."""
    values = (name, "North", "Teaching", period, code, hours, volume, "80", "2")
    return dict(zip(schema.RAW_COLUMNS, values)) | others


def fixed_width_line(row):
    """Format a raw submission as a fixed-width line of the legacy dump."""
    return "".join(
        row[name].ljust(width)[:width] for name, width in schema.FIELD_WIDTHS.items()
    )


def mart_row(
    key="ash",
    day=date(2024, 7, 1),
    wait=None,
    volume=None,
    stay=None,
    region="North",
    **others,
):
    """Build a mart row with the physician wait, its volume and the low-urgency stay; other measures default to null."""
    return {
        "hospital_key": key,
        "hospital_name": key.title(),
        "oh_region": region,
        "peer_group": "Teaching",
        "reporting_period": f"{day:%Y%m}",
        "period_date": day,
        "avg_wait_physician_hrs": wait,
        "volume_physician_assess": volume,
        "avg_los_low_urgency_hrs": stay,
    } | others


def month(offset, year=2020):
    """Return the first day of the month `offset` months after January of `year`."""
    return date(year + offset // 12, offset % 12 + 1, 1)
