"""Lines of text files of any size with their line numbers.

Spark reads a large file as several splits at once, and no split knows how many lines come before it.  Each line is therefore
stored with a running number within its split.  The splits' line counts, one row per split, are then added up along each
file, which gives every split the number of its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.scratch import materialize

_SOURCE = ("file_path", "file_block_start", "file_modification_time")


def text_lines(reader, path: str) -> DataFrame:
    """Lines as a reader (``spark.read`` or ``spark.readStream``) finds them below ``path``, with the split that each is from.

    Only a line feed ends a line.  Carriage returns, blanks and empty lines stay as they are.
    """
    lines = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(path)
    return lines.select(F.col("value").alias("line"), *(F.col(f"_metadata.{c}").alias(c) for c in _SOURCE))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 within each file, to lines of whole files from :func:`text_lines`.

    The lines are stored once with the order in which their task read them; everything else is computed from there, so the
    numbers do not depend on how the files were split.
    """
    stored = materialize(lines.withColumn("_order", F.monotonically_increasing_id()))
    splits = stored.groupBy("file_path", "file_block_start").agg(F.count(F.lit(1)).alias("_lines"), F.min("_order").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select(
        "file_path", "file_block_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    numbered = stored.join(before, ["file_path", "file_block_start"])
    return numbered.select((F.col("_order") + F.col("_shift")).alias("line_no"), *lines.columns)


def dated_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of partner day files, which lie in folders named ``landed_date=<date>``: landed_date, line_no, line."""
    date = F.regexp_extract("file_path", r"landed_date=(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    return with_line_numbers(text_lines(spark.read, folder)).select(date.cast("date").alias("landed_date"), "line_no", "line")
