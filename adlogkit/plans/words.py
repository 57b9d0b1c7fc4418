"""Word statistics over document text.

Lines are the text split on newlines; words are the pieces of a line split on
single spaces, with empty pieces at the end of a line dropped (a line of only
spaces has none, an empty line is one empty word).  Words compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.text import split_drop_trailing
from adlogkit.sources.tables import read_table


def document_lines(docs: DataFrame) -> DataFrame:
    """[doc_id, line_no (1-based), line] for every line of every document."""
    return docs.select("doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def line_words(line_col: str = "line") -> F.Column:
    return split_drop_trailing(line_col, " ")


def word_count(lines: DataFrame) -> DataFrame:
    """[word, n]: occurrences of each word; partial counts before the shuffle."""
    words = lines.select(F.explode(line_words()).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def words_per_line(lines: DataFrame) -> DataFrame:
    return lines.select("doc_id", "line_no", F.size(line_words()).cast("long").alias("n_words"))


def most_frequent_words(counts: DataFrame) -> DataFrame:
    """Every word whose count equals the largest count (a scalar subquery)."""
    top = counts.select(F.max("n")).scalar()
    return counts.where(F.col("n") == top)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_lines(read_table(spark, data_dir, "documents", "doc_id", "text"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all document text."""
    return word_count(_lines(spark, data_dir))


def words_per_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words on each line of each document."""
    return words_per_line(_lines(spark, data_dir))


def most_frequent_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words sharing the highest count over all document text."""
    return most_frequent_words(word_count(_lines(spark, data_dir)))


_LINES_SQL = """
WITH l AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS line_no
  FROM documents
), w AS (
  SELECT doc_id, line_no, line,
    CASE WHEN line = '' THEN [''] WHEN regexp_matches(line, '^ +$') THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS words
  FROM l
)
"""

WORD_COUNT_SQL = _LINES_SQL + "SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(words) AS word FROM w) GROUP BY word"

WORDS_PER_LINE_SQL = _LINES_SQL + "SELECT doc_id, line_no::INT AS line_no, len(words)::BIGINT AS n_words FROM w"

MOST_FREQUENT_WORDS_SQL = _LINES_SQL + """
, c AS (SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(words) AS word FROM w) GROUP BY word)
SELECT word, n FROM c WHERE n = (SELECT max(n) FROM c)
"""
