"""Declared schemas of the raw inputs.

Files are read with these schemas rather than inferred ones, so a delivery with
a drifted column type fails loudly instead of silently changing the tables.
Timestamps carry no time zone (`timestamp_ntz`), as delivered.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TEST_RESULTS = _schema(
    ("result_id", LongType()), ("student_id", LongType()), ("school_id", LongType()),
    ("test_year", IntegerType()), ("grade", StringType()), ("test_type", StringType()),
    ("score_status", StringType()), ("completed_at", TimestampNTZType()),
    ("listening_ss", IntegerType()), ("speaking_ss", IntegerType()),
    ("reading_ss", IntegerType()), ("writing_ss", IntegerType()),
    ("overall_ss", IntegerType()), ("overall_level", IntegerType()),
    ("accommodations", ArrayType(StringType())), ("loaded_at", TimestampNTZType()),
    ("source_file", StringType()), ("remarks", StringType()),
)

ENROLLMENTS = _schema(
    ("enrollment_id", LongType()), ("student_id", LongType()), ("school_id", LongType()),
    ("school_year", IntegerType()), ("grade", StringType()), ("entry_date", DateType()),
    ("exit_date", DateType()), ("el_status", StringType()), ("reported_at", TimestampNTZType()),
)

STUDENT_UPDATES = _schema(
    ("update_id", LongType()), ("student_id", LongType()), ("op", StringType()),
    ("updated_at", TimestampNTZType()), ("first_name", StringType()),
    ("last_name", StringType()), ("birth_date", DateType()), ("gender", StringType()),
    ("ethnicity", StringType()), ("home_language", StringType()), ("sped", BooleanType()),
    ("econ_disadv", BooleanType()), ("us_entry_date", DateType()),
)

SCHOOLS = _schema(
    ("school_id", LongType()), ("district_id", LongType()), ("school_name", StringType()),
    ("district_name", StringType()), ("school_type", StringType()),
    ("is_charter", BooleanType()), ("open_date", DateType()), ("close_date", DateType()),
)

CUT_SCORES = _schema(
    ("test_year", IntegerType()), ("grade", IntegerType()), ("level", IntegerType()),
    ("min_ss", IntegerType()), ("max_ss", IntegerType()),
)

SCORE_CORRECTIONS = _schema(
    ("correction_id", LongType()), ("result_id", LongType()), ("action", StringType()),
    ("new_overall_ss", IntegerType()), ("new_level", IntegerType()),
    ("corrected_at", TimestampNTZType()), ("reason", StringType()),
)

ACADEMIC_RESULTS = _schema(
    ("academic_id", LongType()), ("student_id", LongType()), ("school_id", LongType()),
    ("test_year", IntegerType()), ("grade", IntegerType()), ("subject", StringType()),
    ("scale_score", IntegerType()), ("achievement_level", IntegerType()),
    ("tested_on", DateType()), ("loaded_at", TimestampNTZType()),
)

# Order tables used by the stand-in runs of the indicator logic.
ORDERS = _schema(
    ("o_orderkey", LongType()), ("o_custkey", LongType()), ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()), ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()),
)
CUSTOMER = _schema(
    ("c_custkey", LongType()), ("c_name", StringType()), ("c_nationkey", IntegerType()),
    ("c_acctbal", DoubleType()), ("c_mktsegment", StringType()),
)
NATION = _schema(("n_nationkey", IntegerType()), ("n_name", StringType()), ("n_regionkey", IntegerType()))
REGION = _schema(("r_regionkey", IntegerType()), ("r_name", StringType()))

SCHEMAS = {
    "test_results": TEST_RESULTS,
    "enrollments": ENROLLMENTS,
    "student_updates": STUDENT_UPDATES,
    "schools": SCHOOLS,
    "cut_scores": CUT_SCORES,
    "score_corrections": SCORE_CORRECTIONS,
    "academic_results": ACADEMIC_RESULTS,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "nation": NATION,
    "region": REGION,
}
