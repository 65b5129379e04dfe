"""Text jobs: tweet cleaning and counts, bag of words, conversation assembly, entity tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import ENGLISH_STOP_WORDS, clean_text
from cairn.operators import text as ops
from cairn.sources.tables import read_table


def cleaned_tweets(spark: SparkSession, tables_dir: str, lexicon: dict[str, str] | None = None) -> DataFrame:
    tweets = read_table(spark, tables_dir, "tweets")
    return tweets.select("id", "label", clean_text("tweet", ENGLISH_STOP_WORDS, 4, lexicon).alias("clean"))


def clean_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tweets without mentions, short words or stop words."""
    return cleaned_tweets(spark, tables_dir)


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences per label in the cleaned tweets."""
    return ops.hashtag_counts(cleaned_tweets(spark, tables_dir), "clean", "label")


def word_frequencies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 most frequent words overall and per label."""
    return ops.word_frequencies(cleaned_tweets(spark, tables_dir), "clean", "label", k)


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per tweet over the 1000 most frequent eligible terms."""
    rows, _ = ops.bag_of_words(cleaned_tweets(spark, tables_dir), "id", "clean", 1000)
    return rows


def assemble_conversation_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text per conversation: its fragments in turn order, one per line."""
    conv = read_table(spark, tables_dir, "conversations").distinct()
    return ops.assemble_text(conv, "conv_id", ["turn", "text", "role"], "text").select("conv_id", "text", "fragments")


def tag_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of part names in documents, longest match first."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    parts = read_table(spark, tables_dir, "part").select("p_name")
    return ops.tag_entities(docs, "doc_id", "text", parts, "p_name", "PART")


# --- SQL statements of the results (DuckDB), used to test the jobs ---

_STOPS = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(ENGLISH_STOP_WORDS))) + "]"
CLEAN_TWEETS_SQL = f"""
SELECT id, label, CASE WHEN tweet IS NULL THEN NULL ELSE array_to_string(list_filter(
    regexp_split_to_array(regexp_replace(lower(tweet), '@[\\p{{L}}\\p{{N}}_]*', ' ', 'g'), '\\s+'),
    lambda t: length(t) > 3 AND NOT list_contains({_STOPS}, t)), ' ') END AS clean
FROM tweets
"""
HASHTAG_COUNTS_SQL = f"""
WITH c AS ({CLEAN_TWEETS_SQL}),
t AS (SELECT label, unnest(regexp_extract_all(clean, '#([\\p{{L}}\\p{{Nd}}_]+)', 1)) AS hashtag FROM c)
SELECT label, hashtag, count(*) AS count FROM t GROUP BY label, hashtag
"""
WORD_FREQUENCIES_SQL = f"""
WITH c AS ({CLEAN_TWEETS_SQL}),
w AS (SELECT label, unnest(string_split(clean, ' ')) AS word FROM c),
s AS (SELECT 'all' AS scope, word FROM w WHERE word <> '' UNION ALL
      SELECT CAST(label AS VARCHAR), word FROM w WHERE word <> ''),
g AS (SELECT scope, word, count(*) AS count FROM s GROUP BY scope, word),
r AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY count DESC, word) AS rank FROM g)
SELECT scope, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 20
"""
BAG_OF_WORDS_SQL = f"""
WITH c AS ({CLEAN_TWEETS_SQL}),
t AS (SELECT id, unnest(regexp_extract_all(clean, '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM c),
tc AS (SELECT id, term, count(*) AS count FROM t WHERE NOT list_contains({_STOPS}, term) GROUP BY id, term),
st AS (SELECT term, count(*) AS df, sum(count) AS total FROM tc GROUP BY term),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS term_index FROM st
      WHERE df >= 2 AND df <= 0.9 * (SELECT count(clean) FROM c) ORDER BY total DESC, term LIMIT 1000)
SELECT id, term, term_index, count FROM tc JOIN v USING (term)
"""
ASSEMBLE_CONVERSATION_TEXT_SQL = """
SELECT conv_id, string_agg(text || chr(10), '' ORDER BY turn, text, role) AS text, count(*) AS fragments
FROM (SELECT DISTINCT * FROM conversations) WHERE text IS NOT NULL GROUP BY conv_id
"""
