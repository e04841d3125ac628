"""Person jobs: ``person_lines`` (space-separated ``id name age`` text) and
the typed ``person`` table (``id, name, age, face_value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import people as Pp
from loglens.session import job_dir
from loglens.sinks.files import write_json_new
from loglens.sources.jdbc import read_id_slices
from loglens.tables import read_table

# The top-two queries of the SQL jobs, run against a registered view.
TOP_TWO_BY_AGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC, id ASC, name ASC) AS INT) AS position,
       id, name, age
FROM (SELECT id, name, age FROM {view} ORDER BY age DESC, id ASC, name ASC LIMIT 2)
"""

# DuckDB forms over views person_lines and person.
_PERSON_SPLIT_SQL = """
f AS (
  SELECT value,
         CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM person_lines
),
good AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS id,
         regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name,
         TRY_CAST(f[3] AS INTEGER) AS age
  FROM f
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)"""

PERSON_TYPED_LOAD_SQL = "WITH " + _PERSON_SPLIT_SQL + "\nSELECT id, name, age FROM good"

PERSON_DUPLICATE_IDS_SQL = "WITH " + _PERSON_SPLIT_SQL + """
SELECT id, count(*)::BIGINT AS lines, count(DISTINCT (name, age))::BIGINT AS records
FROM good GROUP BY id HAVING count(*) >= 2"""

PERSON_TOP_TWO_NUMERIC_AGE_SQL = "WITH " + _PERSON_SPLIT_SQL + """
SELECT row_number() OVER (ORDER BY age DESC, id, name)::INTEGER AS position, id, name, age
FROM (SELECT * FROM good ORDER BY age DESC, id, name LIMIT 2)"""

PERSON_TOP_TWO_TEXT_AGE_SQL = """
WITH f AS (
  SELECT CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM person_lines
),
t AS (SELECT f[1] AS id, f[2] AS name, f[3] AS age FROM f WHERE len(f) >= 3)
SELECT row_number() OVER (ORDER BY age DESC, id, name)::INTEGER AS position, id, name, age
FROM (SELECT * FROM t ORDER BY age DESC, id, name LIMIT 2)"""

SCORED_TWO_KEY_SORT_SQL = """
SELECT id, row_number() OVER (ORDER BY face_value DESC NULLS LAST, age ASC NULLS LAST, id)::BIGINT AS position,
       name, face_value, age
FROM person"""

PERSON_ID_RANGE_READ_SQL = """
WITH s AS (
  SELECT *, CAST(floor(((id - 1 + 1) * 2 - 1) / 4) AS INTEGER) AS slice FROM person WHERE id BETWEEN 1 AND 4
)
SELECT slice, row_number() OVER (PARTITION BY slice ORDER BY age DESC NULLS LAST, id)::INTEGER AS position,
       id, name, age
FROM s"""

DEFAULT_PERSON_VIEW_SQL = "SELECT age, count(*) AS people FROM person GROUP BY age"


def person_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "person_lines")


def person_typed_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ``id, name, age`` rows; the other lines go to a quarantine with
    their reason.  One pass writes both, partitioned by outcome; the good
    rows are read back from what was written."""
    out_dir = out_dir or job_dir(spark, "person_typed_load")
    parsed = Pp.parse_person_lines(person_lines(spark, base_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    )
    parsed.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.where(F.col("outcome") == "good").select("id", "name", "age")


def person_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """``value, reason`` of the lines a :func:`person_typed_load` run rejected."""
    return spark.read.parquet(out_dir).where(F.col("outcome") == "quarantine").select("value", "reason")


def person_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids found on two or more good person lines, with line and distinct-record counts."""
    return Pp.duplicate_ids(Pp.typed_people(person_lines(spark, base_dir)))


def _top_two_json(spark: SparkSession, people: DataFrame, view: str, schema: str,
                  out_dir: str | None, job: str) -> DataFrame:
    people.createOrReplaceTempView(view)
    top = spark.sql(TOP_TWO_BY_AGE_SQL.format(view=view))
    out_dir = out_dir or job_dir(spark, job)
    write_json_new(top, out_dir)
    return spark.read.schema(schema).json(out_dir)


def person_top_two_numeric_age(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load (``id bigint, name string, age int``), SQL top two by age,
    written as JSON lines to a new folder; returns what was written."""
    return _top_two_json(spark, Pp.typed_people(person_lines(spark, base_dir)), "person_typed",
                         "position INT, id BIGINT, name STRING, age INT", out_dir, "person_top_two_numeric")


def person_top_two_text_age(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-text load, SQL top two by age compared as text ('9' beats '100')."""
    return _top_two_json(spark, Pp.text_people(person_lines(spark, base_dir)), "person_text",
                         "position INT, id STRING, name STRING, age STRING", out_dir, "person_top_two_text")


def person_view_sql(spark: SparkSession, base_dir: str, sql: str = DEFAULT_PERSON_VIEW_SQL,
                    view: str = "person", args: dict | None = None) -> DataFrame:
    """Register the typed person rows as view ``view`` and run ``sql`` on it, with
    ``args`` as the values of its ``:name`` parameters."""
    Pp.typed_people(person_lines(spark, base_dir)).createOrReplaceTempView(view)
    return spark.sql(sql, args or {})


def scored_two_key_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person numbered by score descending, then age ascending."""
    return Pp.two_key_ranking(read_table(spark, base_dir, "person"))


def person_id_range_read(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 4, n: int = 2,
                         jdbc_url: str | None = None, table: str = "person",
                         properties: dict[str, str] | None = None) -> DataFrame:
    """People with ids in ``lo..hi`` as ``n`` slices, each numbered by age
    descending.

    With ``jdbc_url`` the rows are read over a database connection, one
    query per slice selecting only that slice's id range; otherwise from the
    ``person`` table of ``base_dir``.
    """
    if jdbc_url:
        people = read_id_slices(spark, jdbc_url, table, lo, hi, n, properties)
    else:
        people = read_table(spark, base_dir, "person")
    return Pp.id_range_slices(people.select("id", "name", "age"), lo, hi, n)
