"""Tables laid out for lookups by any one of several columns.

Sorting by one column scatters the others over all files. Here every column is cut into ranges of about equally many rows, and
rows are stored along the curve that interleaves the bits of their ranges (Z-order): a file then spans few ranges of each column, and
Parquet's smallest and largest values let a lookup by any of them skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges per column are 2 to this power. Their bounds come from a sample of this many rows, which affects the layout only.
RANGE_BITS = 5
SAMPLED_ROWS = 4096


def curve_position(table: DataFrame, columns: list[str]) -> Column:
    """Where a row of ``table`` lies on the curve through ``columns``; nulls lie in the first range."""
    sample = table.select(*columns).orderBy(F.rand(1)).limit(SAMPLED_ROWS).collect()
    position = F.lit(0).cast("long")
    for offset, column in enumerate(columns):
        values = sorted(row[column] for row in sample if row[column] is not None)
        bounds = sorted({values[len(values) * i >> RANGE_BITS] for i in range(1, 1 << RANGE_BITS)}) if values else []
        bounds = F.array(*[F.lit(b) for b in bounds]).cast(f"array<{table.schema[column].dataType.simpleString()}>")
        value = F.col(column)
        part = F.size(F.filter(bounds, lambda b: b <= value))
        for bit in range(RANGE_BITS):
            moved = F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(columns) + offset)
            position = position.bitwiseOR(moved)
    return position


def write_clustered(table: DataFrame, path: str, columns: list[str], files: int) -> DataFrame:
    """Write ``table`` to the new folder ``path`` in up to ``files`` files for lookups by any of ``columns``, and return it as stored."""
    placed = table.withColumn("_position", curve_position(table, columns))
    # The columns themselves split a place on the curve that many rows share.
    (placed.repartitionByRange(files, "_position", *columns).sortWithinPartitions("_position", *columns)
     .drop("_position").write.parquet(path))
    return table.sparkSession.read.schema(table.schema).parquet(path)
