"""Word jobs over text: ``text_lines``, the shared ``documents`` and
message-log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import tokens
from loglens.operators import messages as M
from loglens.operators import words as Wd
from loglens.session import job_dir
from loglens.sinks.files import write_sorted_text
from loglens.tables import read_table

# DuckDB forms over view text_lines.  Tokens: trailing spaces removed, cut
# at every space; a line of only spaces has none.
_TOKENS_SQL = """
toks AS (
  SELECT arrived_at, string_split(rtrim(value, ' '), ' ') AS t
  FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> ''
),
counts AS (SELECT w AS word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS w FROM toks) GROUP BY w)"""

WORD_COUNTS_SQL = "WITH " + _TOKENS_SQL + "\nSELECT word, count FROM counts"

LINE_BATCH_WORD_COUNTS_SQL = """
WITH toks AS (
  SELECT make_timestamp((epoch_us(arrived_at) // 5000000) * 5000000) AS batch_start,
         string_split(rtrim(value, ' '), ' ') AS t
  FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> ''
)
SELECT batch_start, w AS word, count(*)::BIGINT AS count
FROM (SELECT batch_start, unnest(t) AS w FROM toks) GROUP BY batch_start, w"""

TOUCHED_WORD_TOTALS_SQL = """
WITH c AS (""" + LINE_BATCH_WORD_COUNTS_SQL + """)
SELECT batch_start, word,
       sum(count) OVER (PARTITION BY word ORDER BY batch_start ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM c"""

LINE_TOKENS_SQL = "WITH " + _TOKENS_SQL + """
SELECT arrived_at, (unnest(range(len(t))))::INTEGER AS idx, unnest(t) AS token FROM toks"""

WORD_COUNT_RAREST_FIRST_SQL = "WITH " + _TOKENS_SQL + """
SELECT word, count, row_number() OVER (ORDER BY count, word)::BIGINT AS position FROM counts"""

TOP_WORDS_SQL = "WITH " + _TOKENS_SQL + """
SELECT rank::INTEGER AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank FROM counts
) WHERE rank <= 20"""

DOCUMENT_WORD_COUNTS_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL),
toks AS (SELECT string_split(rtrim(value, ' '), ' ') AS t FROM lines
         WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT w AS word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS w FROM toks) GROUP BY w"""


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``arrived_at, idx, token``: every token of every line."""
    return Wd.line_tokens(text_lines(spark, base_dir), keep=["arrived_at"], with_index=True)


def word_count_rarest_first(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole word-count job: counts numbered rarest first, written as
    ``(word,count)`` lines in that order to a new text folder."""
    out_dir = out_dir or job_dir(spark, "word_count")
    ranked = Wd.rarest_first(Wd.word_counts(text_lines(spark, base_dir)))
    line = F.format_string("(%s,%d)", F.col("word"), F.col("count"))
    write_sorted_text(ranked, line, out_dir)
    return ranked.select("word", "count", "position")


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent space-separated words of the text lines."""
    return Wd.top_words(Wd.word_counts(text_lines(spark, base_dir)), 20)


def document_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over the documents' text, cut into lines first."""
    docs = read_table(spark, base_dir, "documents")
    return Wd.word_counts(Wd.document_lines(docs))


def approx_distinct_words_per_topic(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct tokens per topic, estimated with HyperLogLog++ (relative
    standard deviation ``rsd``) after removing redelivered records."""
    recs = M.dedup_records(read_table(spark, base_dir, "topic_messages").select(
        "topic", "partition", "offset", "value"))
    # a topic without any word keeps a row, with none to count
    toks = M.message_text(recs, ["topic"]).select("topic", F.explode_outer(tokens("text")).alias("token"))
    return toks.groupBy("topic").agg(F.approx_count_distinct("token", rsd).alias("approx_words"))
