"""Dictionary and fixed-point encoding of column values to reduce shuffle size."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    get,
    lit,
    rint,
    shiftleft,
    shiftright,
    when,
)

from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.functions.numbers import null_to_zero

_TEXT_BITS, _FIGURE_BITS = 8, 21
_MOST_TEXTS = (1 << _TEXT_BITS) - 1
_MOST_HUNDREDTHS = (1 << _FIGURE_BITS) - 1


class Shorthand:
    """Lossless integer encoding for frequent values of the string columns in `texts` and the doubles in `double_cols`.

    Regions, codes and two-decimal values have low entropy but dominate shuffle size. Strings are encoded by frequency
    rank and doubles as hundredths, bit-packed several to a bigint. Other values pass through unchanged, so
    `value_counts`, which holds values and their row `count`, affects only the encoded size and never the results.
    """

    def __init__(
        self,
        value_counts: DataFrame,
        texts: Sequence[str],
        double_cols: Sequence[str] = (),
    ):
        text_counts = value_counts.select(
            explode(array(*texts)).alias("text"), "count"
        ).filter("text IS NOT NULL")
        most_common = (
            text_counts.groupBy("text")
            .agg(*sum_columns("count"))
            .orderBy(desc("count"), "text")
            .take(_MOST_TEXTS)
        )
        self._texts = set(texts)
        self._commonest = lit([row.text for row in most_common]).cast("array<string>")
        # Maps each column to the location of its code: (packed bigint column, bit offset, bit width).
        self._places = {
            name: (f"_with_{group[0]}", bit_width * index, bit_width)
            for names, bit_width in ((double_cols, _FIGURE_BITS), (texts, _TEXT_BITS))
            for group in batched(names, 63 // bit_width)
            for index, name in enumerate(group)
        }

    @classmethod
    def of(cls, df: DataFrame, texts: Sequence[str]) -> "Shorthand":
        """Build an encoder for `texts` and all double columns. `df` should be cheap to scan, e.g. materialized."""
        return cls(
            df.groupBy(*texts).count(),
            texts,
            [name for name, dtype in df.dtypes if dtype == "double"],
        )

    def shorten(self, df: DataFrame) -> DataFrame:
        """Encode `df` by adding the packed columns and replacing each encoded value with null."""
        fallback_cols, packed_cols = {}, {}
        for name, (packed_col, bit_offset, _) in self._places.items():
            code = null_to_zero(self._number(name))
            fallback_cols[name] = when(code == 0, col(name))
            packed_cols[packed_col] = shiftleft(code, bit_offset) + packed_cols.get(
                packed_col, 0
            )
        return df.select(
            *alias_columns(**fallback_cols, **packed_cols),
            *(name for name in df.columns if name not in fallback_cols),
        )

    def value(self, name: str) -> Column:
        """Return an expression for the original value of any column in an encoded DataFrame."""
        if name not in self._places:
            return col(name)
        packed_col, bit_offset, bit_width = self._places[name]
        code = (
            shiftright(packed_col, bit_offset)
            .bitwiseAND((1 << bit_width) - 1)
            .cast("int")
        )
        decoded = get(self._commonest, code - 1) if name in self._texts else code / 100
        return when(code > 0, decoded).otherwise(col(name))

    def expand(self, df: DataFrame) -> DataFrame:
        """Decode `df` by restoring the original values and dropping the packed columns."""
        packed_cols = {packed_col for packed_col, _, _ in self._places.values()}
        return df.withColumns({name: self.value(name) for name in self._places}).drop(
            *packed_cols
        )

    def _number(self, name: str) -> Column:
        value = col(name)
        if name in self._texts:
            return array_position(self._commonest, value)
        hundredths = rint(value * 100)
        return when(
            hundredths.between(1, _MOST_HUNDREDTHS) & (hundredths / 100 == value),
            hundredths.cast("bigint"),
        )
