"""Default indicator labels and hospital aliases, used unless a team supplies its own."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardclock import schema

# Maps each indicator code to its display label.
INDICATOR_LABELS = {
    "WT_PHYS_ASSESS": "Wait time to first physician assessment",
    "LOS_LOW_URGENCY": "Length of stay — low urgency, not admitted",
    "LOS_HIGH_URGENCY": "Length of stay — high urgency, not admitted",
    "LOS_ADMITTED": "Length of stay — admitted patients",
}

# Maps hospital name variants found in public wait-time exports to their canonical hospital keys.
HOSPITAL_ALIASES = {
    "uhn - toronto general": "toronto general hospital",
    "toronto general": "toronto general hospital",
    "toronto general hosp.": "toronto general hospital",
    "sunnybrook hsc": "sunnybrook health sciences centre",
    "sunnybrook": "sunnybrook health sciences centre",
    "st michaels hospital": "st. michael's hospital",
    "unity health - st. michael's": "st. michael's hospital",
    "the ottawa hospital civic": "ottawa hospital - civic campus",
    "toh civic": "ottawa hospital - civic campus",
    "hhs general site": "hamilton health sciences - general",
    "hamilton general": "hamilton health sciences - general",
    "lhsc victoria": "london health sciences centre - victoria",
    "london victoria hospital": "london health sciences centre - victoria",
    "khsc": "kingston health sciences centre",
    "kingston general hospital": "kingston health sciences centre",
    "thp mississauga": "trillium health partners - mississauga",
    "mississauga hospital": "trillium health partners - mississauga",
    "osler brampton civic": "william osler health system - brampton civic",
    "brampton civic hospital": "william osler health system - brampton civic",
    "oak valley health - markham": "markham stouffville hospital",
    "markham stouffville": "markham stouffville hospital",
    "shn general": "scarborough health network - general",
    "scarborough general": "scarborough health network - general",
    "nygh": "north york general hospital",
    "north york general": "north york general hospital",
    "grh kitchener": "grand river hospital",
    "grand river hosp": "grand river hospital",
    "tbrhsc": "thunder bay regional health sciences centre",
    "thunder bay regional": "thunder bay regional health sciences centre",
    "hsn sudbury": "health sciences north",
    "sudbury regional hospital": "health sciences north",
    "lakeridge oshawa": "lakeridge health - oshawa",
    "oshawa general": "lakeridge health - oshawa",
    "wrh ouellette": "windsor regional hospital - ouellette",
    "windsor ouellette campus": "windsor regional hospital - ouellette",
    "prhc": "peterborough regional health centre",
    "peterborough regional": "peterborough regional health centre",
    "rvh barrie": "royal victoria regional health centre",
    "royal victoria barrie": "royal victoria regional health centre",
    "niagara health scs": "niagara health - st. catharines",
    "st catharines general": "niagara health - st. catharines",
}


def aliases(spark: SparkSession) -> DataFrame:
    """Return the default hospital aliases as a DataFrame."""
    return _dict_to_dataframe(spark, HOSPITAL_ALIASES, schema.ALIASES)


def labels(spark: SparkSession) -> DataFrame:
    """Return the default indicator labels as a DataFrame."""
    return _dict_to_dataframe(spark, INDICATOR_LABELS, schema.LABELS)


def _dict_to_dataframe(
    spark: SparkSession, mapping: dict[str, str], table_schema: dict[str, str]
) -> DataFrame:
    # Broadcast joins need a size estimate, which Spark has for an Arrow table but not for a Python list.
    return spark.createDataFrame(
        pa.table([list(mapping), list(mapping.values())], names=list(table_schema))
    )
