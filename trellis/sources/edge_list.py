"""Edge-list text: one directed weighted edge `src dst weight delay` per line.

Lines are trimmed of white space at both ends; empty lines are skipped. The rest is
split at runs of blanks or tabs. A line is rejected with the first reason that
applies: 'token_count' when it has other than four tokens, 'not_integer' when a
token is not an optional '-' and decimal digits, 'out_of_range' when a value does
not fit a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.tokens import INTEGER_PATTERN, trim_white
from trellis.sources.lines import number_lines

EDGE_COLUMNS = ("src", "dst", "weight", "delay")


def _classified(lines: DataFrame) -> DataFrame:
    text = trim_white(F.col("line"))
    staged = (lines.select("line_id", "line", text.alias("text"))
              .filter(F.col("text") != "")
              .withColumn("tokens", F.split("text", "[ \t]+")))
    values = F.transform("tokens", lambda t: t.try_cast("bigint"))
    reason = (F.when(F.size("tokens") != 4, F.lit("token_count"))
              .when(~F.forall("tokens", lambda t: t.rlike(INTEGER_PATTERN)), F.lit("not_integer"))
              .when(~F.forall(values, lambda v: v.isNotNull()), F.lit("out_of_range")))
    return staged.select("line_id", "line", "tokens", reason.alias("reason"))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """(line_id, src, dst, weight, delay) for each valid line of (line_id, line)."""
    valid = _classified(lines).filter(F.col("reason").isNull())
    return valid.select("line_id", *[F.col("tokens").getItem(i).cast("bigint").alias(name)
                                     for i, name in enumerate(EDGE_COLUMNS)])


def edge_line_rejects(lines: DataFrame) -> DataFrame:
    """(line_id, line, reason) for each non-blank line that is not a valid edge."""
    return _classified(lines).filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """(src, dst, weight, delay) for each valid line of the text files at `path`."""
    lines = number_lines(spark, path).withColumnRenamed("line_no", "line_id")
    return parse_edge_lines(lines).select(*EDGE_COLUMNS)
