"""Restore text files from an archive table with ``file_name``, ``line_no`` and ``line_text`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace

from tickloom.operators.series import Series, total
from tickloom.sources.text_files import write_named_files
from tickloom.workspace import broadcast_if_small, new_temp_path


def restore_archive(archive: DataFrame) -> str:
    """Write the archived files to a new shared temp folder, exactly one line per row, and return its path."""
    folder = new_temp_path(archive.sparkSession, "restored-files")
    single_line_text = replace(col("line_text"), lit("\n"), lit("\r"))
    write_named_files(
        archive.withColumn("line_text", single_line_text), folder, ["line_no"]
    )
    return folder


def with_archived_line_numbers(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Map ``line_no`` in restored files back to the archive's numbering, which differs if it has gaps."""
    lines = archive.select("file_name", col("line_no").alias("archived_no"))
    numbered = Series.of(lines, ["file_name"], ["archived_no"], stored=True).running(
        line_no=total(lit(1))
    )
    line_no_mapping = numbered.result().where(col("line_no") != col("archived_no"))
    return (
        df.join(broadcast_if_small(line_no_mapping), ["file_name", "line_no"], "left")
        .withColumn("line_no", coalesce("archived_no", "line_no"))
        .select(*df.columns)
    )
