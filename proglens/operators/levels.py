"""Banding scale scores into proficiency levels with the cut score table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Highest proficiency level of the summative test.
TOP_LEVEL = 4


def cut_bands(cuts: DataFrame) -> DataFrame:
    """Distinct bands (test_year, grade, level, min_ss, max_ss); copies collapse."""
    return cuts.select("test_year", "grade", "level", "min_ss", "max_ss").dropDuplicates()


def check_bands(cuts: DataFrame) -> None:
    """Raise when two bands of one year and grade overlap.

    Overlapping bands would give a score two levels. The check runs on the
    small cut table only.
    """
    a, b = cut_bands(cuts).alias("a"), cut_bands(cuts).alias("b")
    overlap = a.join(b, (F.col("a.test_year") == F.col("b.test_year"))
                     & (F.col("a.grade") == F.col("b.grade"))
                     & (F.col("a.level") < F.col("b.level"))
                     & (F.col("a.min_ss") <= F.col("b.max_ss"))
                     & (F.col("b.min_ss") <= F.col("a.max_ss")))
    if overlap.limit(1).count():
        raise ValueError("cut score bands overlap")


def band_table(cuts: DataFrame) -> DataFrame:
    """The bands renamed for joining; Spark broadcasts them below its own size threshold."""
    return cut_bands(cuts).select(
        F.col("test_year").alias("_cut_year"), F.col("grade").alias("_cut_grade"),
        F.col("level").alias("_cut_level"), F.col("min_ss").alias("_cut_min"),
        F.col("max_ss").alias("_cut_max"))


def with_level(df: DataFrame, cuts: DataFrame, year="test_year", grade="grade",
               score="overall_ss", level="level", how: str = "left") -> DataFrame:
    """Add `level`: the band with the same year and grade holding the score.

    `how="left"` keeps rows without a band (level null); `how="inner"` keeps
    only scores inside a band. The join is an equi-join on year and grade with
    a range condition, against the band table.
    """
    bands = band_table(cuts)
    cond = ((F.col(year) == F.col("_cut_year")) & (F.col(grade) == F.col("_cut_grade"))
            & F.col(score).between(F.col("_cut_min"), F.col("_cut_max")))
    joined = df.join(bands, cond, how)
    return joined.withColumnRenamed("_cut_level", level).drop(
        "_cut_year", "_cut_grade", "_cut_min", "_cut_max")


def band_by_thresholds(score, cuts: list[float]):
    """Level 1..len(cuts)+1 for half-open bands lo <= score < hi.

    `cuts` are the ascending inner boundaries; a null score gives null.
    """
    score = F.col(score) if isinstance(score, str) else score
    expr = F.lit(len(cuts) + 1)
    for i in range(len(cuts), 0, -1):
        expr = F.when(score < F.lit(cuts[i - 1]), F.lit(i)).otherwise(expr)
    return F.when(score.isNotNull(), expr)
