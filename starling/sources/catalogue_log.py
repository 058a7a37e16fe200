"""Parse raw ``item::title::genres`` catalogue lines into item rows.

Each line loses one trailing carriage return and splits at its first two
``::`` only, so further separators stay inside genres. A missing title or
genres is the empty string; title and genres are otherwise kept exactly as
written (quotes are plain text). A blank line, or one whose first field
(trimmed) is not a 64-bit decimal integer, is rejected. Exact repeats of an
accepted ``(item_id, title, genres)`` collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.parsing import parse_long, strip_one_trailing_cr
from starling.sources.writers import write_table

CATALOGUE_COLUMNS = ("item_id", "title", "genres")


def classify_catalogue_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    raw = F.col(line_col)
    body = strip_one_trailing_cr(raw)
    fields = F.split(body, "::", 3)
    item = parse_long(F.trim(F.get(fields, 0)))
    reason = (
        F.when(F.trim(body) == "", F.lit("blank"))
        .when(item.isNull(), F.lit("id"))
    )
    return lines.select(
        raw.alias("line"),
        reason.alias("reason"),
        item.alias("item_id"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
    )


def parse_catalogue_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Accepted catalogue lines as distinct ``item_id, title, genres`` rows."""
    parsed = classify_catalogue_lines(lines, line_col)
    return parsed.filter(F.col("reason").isNull()).select(*CATALOGUE_COLUMNS).dropDuplicates()


def quarantine_catalogue_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    parsed = classify_catalogue_lines(lines, line_col)
    return parsed.filter(F.col("reason").isNotNull()).select("line", "reason")


def combine_catalogues(typed: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """All rows of both catalogues, unchanged; no row is dropped."""
    return typed.select(*CATALOGUE_COLUMNS).unionByName(parsed_lines.select(*CATALOGUE_COLUMNS))


def ingest_catalogue_log(spark: SparkSession, lines: DataFrame, items_out: str,
                         quarantine_out: str) -> dict[str, int]:
    """Write parsed items and rejected lines as new Parquet table attempts; return the counts."""
    items = write_table(parse_catalogue_lines(lines), items_out)
    rejected = write_table(quarantine_catalogue_lines(lines), quarantine_out)
    return {
        "items": spark.read.parquet(items).count(),
        "rejected": spark.read.parquet(rejected).count(),
    }
