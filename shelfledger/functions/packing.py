"""Bit-pack several small integer columns into one bigint.

Spark computes the maximum of a bigint with a hash aggregate, but needs a sort aggregate for a struct.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


class PackedKeyCodec:
    """Encodes columns with known ranges as one key that preserves their lexicographic order, nulls first."""

    def __init__(self, **columns: range) -> None:
        # In each bit field, 0 encodes null and 1 encodes the minimum value.
        self._fields, used_bits = [], 0
        for name, value_range in reversed(columns.items()):
            bit_width = len(value_range).bit_length()
            self._fields.append(
                (name, value_range.start - 1, used_bits, (1 << bit_width) - 1)
            )
            used_bits += bit_width
        if used_bits > 63:
            raise ValueError("these columns do not fit a bigint")

    def pack(self) -> Column:
        """Pack the columns into a single bigint."""
        terms = (
            f"shiftleft(ifnull(bigint({name}) - ({base}), 0), {shift})"
            for name, base, shift, _ in self._fields
        )
        return expr(" + ".join(terms))

    def unpack(self, packed: str) -> dict[str, Column]:
        """Unpack the ``packed`` column into bigint expressions keyed by column name."""
        return {
            name: expr(f"nullif(shiftright({packed}, {shift}) & {mask}, 0) + ({base})")
            for name, base, shift, mask in self._fields
        }
