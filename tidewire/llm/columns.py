"""Column expressions shared by the operators that use Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.session import work_dir

BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, also where `use` refers to it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def blank_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, BLANKS), "")


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared work folder: computed once, and safe from lost executors."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_rows(spark: SparkSession, rows: list[dict[str, object]]) -> DataFrame:
    """A small table of constants, given as a list of at least one row."""
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in row.items()]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
