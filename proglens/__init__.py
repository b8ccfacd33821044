"""proglens: yearly English-proficiency progress measures on Spark.

The library turns raw assessment deliveries, enrollment extracts and a student
change feed into the tables a state education agency publishes: one
representative test record per student and year, proficiency levels from cut
scores, year-over-year progress flags, school and district progress rates with
small-group suppression, plus the data-quality, audit and streaming jobs that
keep those tables honest.

Layout:
    sources    declared schemas, table readers and the table store
    functions  column expressions that standardize codes, grades and names
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs taking (spark, data_dir)
    streaming  Structured Streaming ingest, counts and merges
"""

__version__ = "0.1.0"
