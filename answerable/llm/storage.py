"""Tables that a job writes for itself and reads again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerable.workspace import new_location


def kept(table: DataFrame, name: str) -> DataFrame:
    """Write the table to the shared folder of the session and read it back.

    What follows then starts from files that outlive any executor, and does not
    repeat the work before it.  The files stay until the folder is cleared.
    """
    path = new_location(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def whole_row(table: DataFrame) -> Column:
    """All columns of a table as one struct called ``row``, whatever their names are."""
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    return F.struct(*[quoted(c).alias(c) for c in table.columns]).alias("row")


def beside_row(table: DataFrame, more: str) -> StructType:
    """The schema of :func:`whole_row` followed by the columns that ``more`` declares."""
    return StructType([*StructType().add("row", table.schema), *StructType.fromDDL(more)])
