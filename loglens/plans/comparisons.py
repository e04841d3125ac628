"""Jobs that hold one set of records against another: a file against a table,
a document against all others, a day against the day before, hosts against each
other, and clients against the day they were first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import field, parse_compact_time, strip_control, url_host, utc_date
from loglens.operators import messages as M
from loglens.operators import people as Pp
from loglens.operators import weblog as W
from loglens.operators.ranking import top_n_per_group
from loglens.operators.sizing import broadcast_if_small
from loglens.plans.people import _PERSON_SPLIT_SQL
from loglens.plans.weblog import _DUCK_HOST, _DUCK_SPLIT_TABS, _DUCK_TIME
from loglens.session import reliable_checkpoint
from loglens.tables import read_table

# DuckDB forms over the views of the tables' names.
PERSON_FILE_RECONCILIATION_SQL = "WITH " + _PERSON_SPLIT_SQL + """,
file AS (SELECT id, count(DISTINCT (name, age)) AS kinds, min(name) AS name, min(age) AS age FROM good GROUP BY id),
t AS (SELECT id, regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name, age FROM person)
SELECT coalesce(file.id, t.id) AS id,
       CASE WHEN kinds > 1 THEN 'conflict' WHEN t.id IS NULL THEN 'file_only' WHEN file.id IS NULL THEN 'table_only'
            WHEN file.name IS NOT DISTINCT FROM t.name AND file.age IS NOT DISTINCT FROM t.age THEN 'same'
            ELSE 'changed' END AS status,
       CASE WHEN kinds = 1 THEN file.name END AS file_name, CASE WHEN kinds = 1 THEN file.age END AS file_age,
       t.name AS table_name, t.age AS table_age
FROM file FULL JOIN t ON file.id = t.id"""

DOCUMENT_KEY_TERMS_SQL = """
WITH d AS (SELECT doc_id, string_split_regex(text, '[ \\n]+') AS terms FROM documents
           WHERE regexp_matches(text, '[^ \\n]')),
tf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM d)
       WHERE term <> '' GROUP BY ALL),
df AS (SELECT term, count(*)::BIGINT AS df FROM (SELECT unnest(list_distinct(terms)) AS term FROM d) GROUP BY term),
s AS (SELECT doc_id, term, tf, df, round(tf * ln((SELECT count(*) FROM d) / df), 6) AS score FROM tf JOIN df USING (term)),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term)::INTEGER AS rank FROM s)
SELECT doc_id, rank, term, tf, df, score FROM r WHERE rank <= 5"""

HOST_AUDIENCE_OVERLAP_SQL = f"""
WITH lines AS (SELECT {_DUCK_SPLIT_TABS.format(c="regexp_replace(value, '\\r$', '')")} AS f FROM url_log),
a AS (SELECT DISTINCT {_DUCK_HOST.format(c='f[2]')} AS host, f[3] AS client FROM lines WHERE len(f) >= 3),
n AS (SELECT host, count(*) AS n FROM a WHERE host IS NOT NULL GROUP BY host),
p AS (SELECT x.host, y.host AS other_host, count(*)::BIGINT AS shared
      FROM a x JOIN a y ON x.client = y.client AND x.host <> y.host GROUP BY ALL),
s AS (SELECT p.*, shared / (x.n + y.n - shared) AS overlap
      FROM p JOIN n x ON x.host = p.host JOIN n y ON y.host = p.other_host),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY overlap DESC, other_host)::INTEGER AS rank FROM s)
SELECT host, rank, other_host, shared, overlap FROM r WHERE rank <= 5"""

CLIENT_RETENTION_SQL = f"""
WITH lines AS (SELECT {_DUCK_SPLIT_TABS.format(c="regexp_replace(value, '\\r$', '')")} AS f FROM url_log),
h AS (SELECT f[3] AS client, ({_DUCK_TIME.format(c='f[1]')})::DATE AS day FROM lines WHERE len(f) >= 3),
d AS (SELECT client, day, min(day) OVER (PARTITION BY client) AS first_day FROM h WHERE day IS NOT NULL),
c AS (SELECT first_day, (day - first_day)::INTEGER AS days_later, count(DISTINCT client)::BIGINT AS clients
      FROM d GROUP BY ALL)
SELECT first_day, days_later, clients, clients / max(clients) OVER (PARTITION BY first_day) AS share FROM c"""


def person_file_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the person file and the person table say about each id.

    An id with different records in the file is a ``conflict``.  Others are
    ``same`` or ``changed``, or stand on one side only.
    """
    record = F.struct("name", "age")
    file = Pp.typed_people(read_table(spark, base_dir, "person_lines")).groupBy("id").agg(
        F.min(record).alias("one"), F.max(record).alias("other"))
    file = file.select("id", (F.col("one") != F.col("other")).alias("conflict"), F.when(
        F.col("one") == F.col("other"), F.col("one")).alias("file"))
    table = read_table(spark, base_dir, "person").select(
        "id", F.struct(strip_control("name").alias("name"), "age").alias("table"))
    status = (F.when(F.col("conflict"), "conflict").when(F.col("table").isNull(), "file_only")
              .when(F.col("conflict").isNull(), "table_only")
              .when(F.col("file").eqNullSafe(F.col("table")), "same").otherwise("changed"))
    return file.join(table, "id", "full").select(
        "id", status.alias("status"), F.col("file.name").alias("file_name"), F.col("file.age").alias("file_age"),
        F.col("table.name").alias("table_name"), F.col("table.age").alias("table_age"))


def document_key_terms(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` terms that set each document apart: frequent in it, rare elsewhere.

    A document's terms are counted where it is read, so that they move twice: to their
    frequencies and back to their document.  A term that nearly all documents hold meets
    its one frequency row in a join that Spark splits where it is skewed.
    """
    terms = F.array_sort(F.filter(F.split("text", "[ \n]+"), lambda t: t != ""))
    docs = read_table(spark, base_dir, "documents").select("doc_id", terms.alias("terms")).where(F.size("terms") > 0)
    # equal terms stand together: each run begins where the term before is another, and ends where the next begins
    starts = docs.withColumn("starts", F.expr("filter(sequence(0, size(terms) - 1), i -> i = 0 or terms[i] != terms[i - 1])"))
    counted = starts.select("doc_id", F.expr("""inline(transform(starts, (at, k) -> struct(
        terms[at] as term, cast(coalesce(get(starts, k + 1), size(terms)) - at as long) as n)))"""))
    df = counted.groupBy("term").agg(F.count("*").alias("df"))
    found = counted.join(df, "term").repartition("doc_id")
    tf = found.groupBy("doc_id", "term", "df").agg(F.sum("n").alias("tf"))  # an id may stand for several documents
    score = F.round(F.col("tf") * F.log(F.lit(docs.count()) / F.col("df")), 6)
    ranked = top_n_per_group(tf.withColumn("score", score), ["doc_id"], [F.desc("score"), F.asc("term")], n)
    return ranked.select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "tf", "df", "score")


def trending_words(records: DataFrame, n: int = 10) -> DataFrame:
    """``topic, day, rank, word, count, rise``: the words of message-log records
    whose share of a topic's words rose most since the day before."""
    recs = M.dedup_records(records.select("topic", "partition", "offset", "timestamp", "value"))
    text = M.message_text(recs.withColumn("day", utc_date("timestamp")), ["topic", "day"])
    words = text.select("topic", "day", F.explode(F.split("text", " +")).alias("word")).where("word <> ''")
    counts = reliable_checkpoint(words.groupBy("topic", "day", "word").agg(F.count("*").alias("count")))

    def day_before(value: str, *keys: str):
        w = Window.partitionBy(*keys).orderBy("day")
        return F.when(F.date_add(F.lag("day").over(w), 1) == F.col("day"), F.lag(value).over(w))

    totals = counts.groupBy("topic", "day").agg(F.sum("count").alias("total")).withColumn(
        "total_before", day_before("total", "topic")).where("total_before is not null")
    rise = F.round(F.col("count") / F.col("total") - F.coalesce("before", F.lit(0)) / F.col("total_before"), 12)
    risen = (counts.withColumn("before", day_before("count", "topic", "word"))
             .join(broadcast_if_small(totals), ["topic", "day"]).withColumn("rise", rise).where("rise > 0"))
    return top_n_per_group(risen, ["topic", "day"], [F.desc("rise"), F.asc("word")], n).select(
        "topic", "day", F.col("rank").cast("int").alias("rank"), "word", "count", "rise")


def topic_trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic's ten fastest-rising words of each day."""
    return trending_words(read_table(spark, base_dir, "topic_messages"))


def host_audience_overlap(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For each host the ``n`` others that share most of their clients with it.

    Clients that visit the same hosts count together, so pairs of hosts are formed
    once for each distinct set of hosts and not for each client.
    """
    f = W.log_fields(read_table(spark, base_dir, "url_log"), strip_cr=True).where(F.size("fields") >= 3)
    visits = f.select(url_host(field(F.col("fields"), 1)).alias("host"), field(F.col("fields"), 2).alias("client"))
    sets = reliable_checkpoint(
        visits.where("host is not null").groupBy("client").agg(F.sort_array(F.collect_set("host")).alias("hosts"))
        .groupBy("hosts").agg(F.count("*").alias("clients")))
    each = sets.select(F.explode("hosts").alias("host"), "hosts", "clients")
    size = each.groupBy("host").agg(F.sum("clients").alias("size"))
    pairs = each.select("host", F.explode(F.filter("hosts", lambda h: h > F.col("host"))).alias("other_host"), "clients")
    shared = (pairs.groupBy("host", "other_host").agg(F.sum("clients").alias("shared"))
              .join(size, "host").join(size.select(F.col("host").alias("other_host"), F.col("size").alias("other_size")), "other_host")
              .withColumn("overlap", F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))))
    both = shared.select("host", "other_host", "shared", "overlap").union(
        shared.select("other_host", "host", "shared", "overlap"))
    return top_n_per_group(both, ["host"], [F.desc("overlap"), F.asc("other_host")], n).select(
        "host", F.col("rank").cast("int").alias("rank"), "other_host", "shared", "overlap")


def client_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the clients first seen on each day, how many have hits on each later day."""
    f = W.log_fields(read_table(spark, base_dir, "url_log"), strip_cr=True).where(F.size("fields") >= 3)
    hits = f.select(field(F.col("fields"), 2).alias("client"),
                    utc_date(parse_compact_time(field(F.col("fields"), 0))).alias("day")).where("day is not null")
    seen = hits.groupBy("client").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    counts = seen.select("first_day", F.explode("days").alias("day")).groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("clients"))
    # all clients of a first day have a hit on it, so its count is the largest
    return counts.withColumn("share", F.col("clients") / F.max("clients").over(Window.partitionBy("first_day")))
