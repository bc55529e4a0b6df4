"""Helpers for referencing, aliasing and naming columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `groupBy` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
