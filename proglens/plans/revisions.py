"""Keeping the published school indicator current while late results and corrections arrive."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.operators.dedup import pick_max
from proglens.operators.progress import SCORE_COLUMNS
from proglens.plans.common import REPORT_YEAR, inputs, output_path
from proglens.plans.indicator import REPORT_CUTOFF, indicator_students, school_figures
from proglens.sources.store import cut_lineage, table_exists, write_table

FIGURES = ["n", "n_met", "rate_bp", "suppressed"]
_SCHEMA = "school_id long, as_of timestamp_ntz, n long, n_met long, rate_bp long, suppressed boolean"
_STUDENTS = "student_id long, school_id long, met boolean"
# Up to so many ids (16 MB) are sent to the rows that they select; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _months(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Starts of months from `first` until one at or after `last`."""
    found = [first]
    while found[-1] < last:
        found.append((found[-1].replace(day=1) + dt.timedelta(days=32)).replace(day=1))
    return found


def _folder(store: str, as_of: dt.datetime) -> str:
    return f"{store}/as_of={as_of:%Y-%m-%d}"


def published(spark: SparkSession, store: str, until: dt.datetime, first: dt.datetime = REPORT_CUTOFF) -> DataFrame | None:
    """All revisions of finished refreshes before `until`; None without any."""
    folders = [_folder(store, m) for m in _months(first, until) if m < until and table_exists(spark, _folder(store, m))]
    return spark.read.schema(_SCHEMA).parquet(*folders) if folders else None


def _distinct_ids(ids: DataFrame) -> DataFrame:
    """The distinct ids, stored, and marked for a broadcast if they are few."""
    stored = cut_lineage(ids.distinct())
    return F.broadcast(stored) if stored.count() <= BROADCAST_IDS else stored


def _touched(inp, since: dt.datetime, as_of: dt.datetime) -> tuple[DataFrame, SimpleNamespace]:
    """Students who may count otherwise than at `since`, and the tables narrowed to all results of theirs.

    Rows are followed by result, as any copy of a result may lack its student or school.
    """
    between = lambda at: (F.col(at) > F.lit(since)) & (F.col(at) <= F.lit(as_of))
    results = inp.test_results.where(F.col("loaded_at") <= F.lit(as_of)).select(*SCORE_COLUMNS)
    new = _distinct_ids(results.where(between("loaded_at")).select("result_id")
                        .unionByName(inp.score_corrections.where(between("corrected_at")).select("result_id")))
    students = _distinct_ids(results.join(new, "result_id", "left_semi").select("student_id"))
    theirs = _distinct_ids(results.join(students, "student_id", "left_semi").select("result_id"))
    return students, SimpleNamespace(test_results=cut_lineage(results.join(theirs, "result_id", "left_semi")), cut_scores=inp.cut_scores,
                                     score_corrections=inp.score_corrections.join(theirs, "result_id", "left_semi"))


def _refresh_students(inp, store: str, since: dt.datetime | None, as_of: dt.datetime, year: int) -> tuple[DataFrame, DataFrame]:
    """Store the students counted at `as_of`; return them and the schools at which they may differ from those of `since`."""
    spark, folder = inp.schools.sparkSession, lambda at: _folder(f"{store}/_students", at)
    counted = lambda tables: indicator_students(tables, year, as_of).select("student_id", "school_id", "met")
    if since is None or not table_exists(spark, folder(since)):
        return write_table(counted(inp), folder(as_of)), inp.schools.select("school_id").distinct()
    stored = spark.read.schema(_STUDENTS).parquet(folder(since))
    touched, narrowed = _touched(inp, since, as_of)
    anew = counted(narrowed).join(touched, "student_id", "left_semi")
    students = write_table(stored.join(touched, "student_id", "left_anti").unionByName(anew), folder(as_of))
    return students, _distinct_ids(stored.unionByName(students).join(touched, "student_id", "left_semi").select("school_id"))


def refresh_indicator(inp, store: str, as_of: dt.datetime, year: int = REPORT_YEAR, first: dt.datetime = REPORT_CUTOFF) -> DataFrame:
    """Bring the stored school indicator up to `as_of` and return this refresh's revisions.

    `inp` has the tables test_results, score_corrections, cut_scores and schools. Only students
    that rows since the last refresh touch are judged again, and only their schools are counted
    again; the other students are taken from the last refresh's table in `store/_students`.
    A revision is a school whose figures differ from its latest ones in the store; one that has no counted
    students any more gets nulls. Each refresh has a folder of its own below `store`, so earlier figures
    stay as published, and a refresh that is repeated or was stopped midway leaves the same rows.
    """
    spark = inp.schools.sparkSession
    before = published(spark, store, as_of, first)
    since = max((m for m in _months(first, as_of) if m < as_of and table_exists(spark, _folder(store, m))), default=None)
    students, schools = _refresh_students(inp, store, since, as_of, year)
    if before is None:
        revised = school_figures(inp, students)
    else:
        now = school_figures(inp, students.join(schools, "school_id", "left_semi")).select("school_id", F.struct(*FIGURES).alias("_now"))
        # A school that dropped out has a row of nulls, which counts like none.
        latest = pick_max(before.join(schools, "school_id", "left_semi"), ["school_id"], [F.col("as_of")], FIGURES) \
            .select("school_id", F.when(F.col("suppressed").isNotNull(), F.struct(*FIGURES)).alias("_before"))
        revised = now.join(latest, "school_id", "full").where(~F.col("_now").eqNullSafe(F.col("_before"))).select("school_id", "_now.*")
    rows = revised.select("school_id", F.lit(as_of).cast("timestamp_ntz").alias("as_of"), *FIGURES)
    return write_table(rows, _folder(store, as_of))


def indicator_revisions(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Every published figure of each school's indicator, refreshed on the first of each month until all rows are in.

    The latest row of a school is its indicator over all data.
    """
    inp = inputs(spark, data_dir)
    last = inp.test_results.agg(F.max("loaded_at")).unionAll(inp.score_corrections.agg(F.max("corrected_at"))).agg(F.max("max(loaded_at)")).first()[0]
    # Stored as files, whose sizes Spark knows when it plans the joins of each refresh.
    recent = write_table(inp.test_results.where(F.col("test_year").isin(year - 1, year)).select(*SCORE_COLUMNS),
                         output_path(spark, data_dir, f"indicator_rows_{year}"))
    tables = SimpleNamespace(test_results=recent, score_corrections=inp.score_corrections, cut_scores=inp.cut_scores, schools=inp.schools)
    store = output_path(spark, data_dir, f"indicator_revisions_{year}")
    write_table(spark.createDataFrame([], _SCHEMA), store)   # starts anew
    months = _months(REPORT_CUTOFF, last or REPORT_CUTOFF)
    for month in months:
        refresh_indicator(tables, store, month, year)
    return published(spark, store, months[-1] + dt.timedelta(days=1))
