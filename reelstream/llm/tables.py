"""Table access and lineage cuts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from reelstream.session import fresh_dir

# ASCII white space, as a character class body and as characters to trim.
SPACE = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\f\r"
# Rows that a worker converts at a time.
_SLICE = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int) -> DataFrame:
    """The table as a stream of its files. The pattern fits the one name, whether the
    table is a file or a folder, as a stream doesn't take a single file's path."""
    return (spark.readStream.schema(read_table(spark, data_dir, name).schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(f"{data_dir}/{name}.parque[t]"))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared working folder and read back.

    This cuts the lineage at a copy that survives lost executors, and gives
    the optimizer the true size of the data for its choice of joins."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space. A text without words
    gives an empty array, a null text null."""
    trimmed = F.trim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def settled(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with one more column, computed once for each row.

    A plain column is computed again wherever a later filter or lambda names it,
    for a lambda once for each element. A one-row generator keeps it in place."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def converted(docs: DataFrame, old: str, new: str, kind: DataType, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with column ``old`` last, converted and named ``new``; another column
    of that name goes. Rows pass in small slices, so a worker holds few of them
    whatever their length."""
    rest = [c for c in docs.columns if c not in (old, new)]
    rows = docs.select(*rest, old)
    schema = StructType([*rows.schema.fields[:-1], StructField(new, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], convert(part.columns[-1])], [*rest, new])

    return rows.mapInArrow(run, schema)
