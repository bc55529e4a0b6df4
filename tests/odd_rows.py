"""Edge-case rows for every input table. All names, figures and corrupted texts are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.rows import mart_row, raw
from wardclock import schema

_HEADER = ",".join(schema.RAW_HEADER)

_RAW_VALUES = {
    "hospital_name": [
        *(
            "Ash General",
            " ASH\u00a0\u00a0general\t",
            "ash gen",
            "Old Ash",
            "o'wyn of 3rd-street",
            "Ho\u0302pital",
        ),
        *(
            'Elm, "East" Wing',
            "Oak\r\nand\nDistrict",
            "#1 Site",
            "back\\slash",
            "ÉLAN 🏥",
            "NA",
            "word " * 900,
        ),
        *("loop a", "", " \u2003", None),
    ],
    "oh_region": [
        "North",
        "North",
        " NORTH-east ",
        "côte-brume",
        "\u3000West\u2028",
        "",
        None,
    ],
    "peer_group": [
        "Teaching",
        "Teaching",
        "teaching",
        " Small\u00a0",
        'a,"b"\nc',
        "",
        None,
    ],
    "reporting_period": [
        *("202607", "7/2026", "2026-07-15", " 15JUL2026", "2026-3", "2026"),
        *("202613", "000101", "", None),
    ],
    "indicator_code": [*schema.INDICATORS, " wt_phys_assess\t", "OTHER", "", None],
    "avg_hours": [
        "2.5",
        "2.50",
        "0",
        "-0",
        "72",
        "72.01",
        "-1",
        "4",
        "1e1",
        "\u00a09",
        "nan",
        "1e400",
        "",
        None,
    ],
    "patient_volume": [
        "100",
        "100.0",
        "0",
        "-0.0",
        "-1",
        "5.",
        "1,000",
        "inf",
        "",
        None,
    ],
    "pct_within_target": ["80", "80 %", "%", "0", "100", "100.1", "", None],
    "target_hours": ["2", "2.0", "4", "8h", "-3", "", None],
}


def generate_edge_case_tables():
    """Return rows keyed by table name. Values have low cardinality to produce many duplicate keys and ties."""
    rng = random.Random(7)

    def generate_submissions(count):
        return [
            {field: rng.choice(values) for field, values in _RAW_VALUES.items()}
            for _ in range(count)
        ]

    def to_fixed_width(row):
        fields = (
            (row[name] or "")[:width].ljust(width)
            for name, width in schema.FIELD_WIDTHS.items()
        )
        return "".join(fields).replace("\r", " ").replace("\n", " ")

    lines = [
        *map(to_fixed_width, generate_submissions(600)),
        "",
        " \u00a0\t",
        "short line",
        to_fixed_width(raw()) + "overflow",
        " " + to_fixed_width(raw()),
    ]
    feed = [
        row
        | {
            "submission_id": -index,
            "submitted_at": datetime(2026, 9, 1) + timedelta(hours=6 * (index % 250)),
        }
        for index, row in enumerate(generate_submissions(600), start=1)
    ]
    return {
        "ed_export": [
            *generate_submissions(1500),
            *[raw(period="202607")] * 3,
            dict.fromkeys(schema.RAW_COLUMNS),
        ],
        "submission_feed": feed + feed[:150],
        "legacy_lines": list(enumerate(lines, start=10**12)),
        "export_files": list(_edge_case_files().items()),
        "hospital_aliases": [
            *(("ash gen", "ash general"), ("old ash", "ash gen"), ("na", "na")),
            *(("loop a", "loop b"), ("loop b", "loop a")),
        ],
        "indicator_labels": [],
        "hospital_months": _generate_mart_rows(rng),
    }


def _edge_case_files():
    record = ",".join(raw().values())
    return {
        "empty.csv": "",
        "blank lines.csv": "\n  \r\n",
        "_header only.csv": _HEADER,
        ".marked+50%:é.csv": f"\ufeff\r\n{_HEADER}\r\n{record}\r\n\r\n{record}",
        "quoted.gz": f'"Hospital_Name",{_HEADER}\n"Elm, ""East""\r\nWing",{record}\n,,,\nshort,one\n',
        "semicolons.csv": f"{_HEADER}\n{record}\n".replace(",", ";"),
        "lower case.csv": f"{_HEADER.lower()}\n{record}\n",
        "[extra].csv": f" Note ,{_HEADER},\nNA,{record},null,surplus\n",
    }


def _generate_mart_rows(rng):
    rows = {}
    for _ in range(400):
        key = rng.choice(
            ["ash general", "ASH general", ' elm,\r\n"east" ', "NA", "#oak\r", "é🏥"]
        )
        day = rng.choice(
            [
                date(2023, 7, 1),
                date(2023, 6, 15),
                date(2023, 6, 1),
                date(2022, 7, 1),
                date(2017, 2, 1),
            ]
        )
        region = rng.choice(["North", "north", "", None])
        peer_group = rng.choice(["Teaching", " ", "", None])
        measures = {
            measure: rng.choice(
                [None, 0.0, -1.0, 1.0, 30.0]
                if field == "patient_volume"
                else [None, 0.0, 4.0, 4.5]
            )
            for measure, (_, field) in schema.MART_MEASURES.items()
        }
        rows[key, day, region, peer_group] = mart_row(
            key, day, region=region, peer_group=peer_group, **measures
        )
    return list(rows.values())
