"""Text analytics over the documents table and raw web pages.

Tokens are produced by Spark's own split and filter functions and counted with
``groupBy``, so every count is combined map-side before the shuffle and whole documents
are processed, never prefixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.columns import NON_WORD, space_tokens, word_tokens
from emberlake.sources.tables import read_table

# Programming-language names searched for in documents.
LANGUAGES = ("JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS", "Objective-C",
             "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy")

# Default stop list for the filtered vocabulary (matched case-sensitively).
STOP_WORDS = ("a", "an", "and", "the", "of", "to", "in", "is", "it", "le", "la", "der", "die", "el")


def word_counts_of(texts: DataFrame, text_col: str = "text", lower: bool = True) -> DataFrame:
    """word, count over a column of text."""
    return (texts.select(F.explode(word_tokens(text_col, lower)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, data_dir: str, lower: bool = True) -> DataFrame:
    """Occurrences of every word over all documents."""
    return word_counts_of(read_table(spark, data_dir, "documents"), "text", lower)


def _duck_tokens(lower: bool = True) -> str:
    text = "lower(text)" if lower else "text"
    return f"""tok AS (SELECT doc_id, lang, source, unnest(regexp_split_to_array({text}, '[^\\p{{L}}\\p{{N}}_]+')) AS word
             FROM documents WHERE text IS NOT NULL),
w AS (SELECT * FROM tok WHERE word <> '')"""


WORD_COUNT_SQL = f"WITH {_duck_tokens()} SELECT word, count(*) AS count FROM w GROUP BY 1"


def read_stop_words(spark: SparkSession, path: str) -> list[str]:
    """Stop words from a text file, one per line; empty lines are ignored."""
    rows = spark.read.text(path).where(F.trim("value") != "").collect()
    return [r.value.strip() for r in rows]


def filtered_vocabulary(spark: SparkSession, data_dir: str,
                        stop_words: Sequence[str] = STOP_WORDS, min_length: int = 3,
                        stop_words_path: str | None = None) -> DataFrame:
    """Case-kept words of at least ``min_length`` characters that are not stop words."""
    stops = list(read_stop_words(spark, stop_words_path) if stop_words_path else stop_words)
    counts = word_counts_of(read_table(spark, data_dir, "documents"), "text", lower=False)
    return counts.where((F.char_length("word") >= min_length) & ~F.col("word").isin(stops))


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent lower-cased word pairs within sentences (cut at '.', '!' and '?')."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    sentences = docs.select(F.explode(F.split(F.lower("text"), r"[.!?]")).alias("s"))
    toks = sentences.select(F.array_remove(F.split("s", NON_WORD), "").alias("t"))
    n = F.size("t") - 1
    pairs = (toks.where(F.size("t") > 1)
             .select(F.explode(F.arrays_zip(F.slice("t", 1, n).alias("first"),
                                            F.slice("t", 2, n).alias("second"))).alias("p")))
    return (pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("count")))


def top_word_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent word of each source; equal counts go to the smaller word.

    The winner is picked by a second aggregation (the smallest of (-count, word)), so
    no window has to hold a whole source's vocabulary.
    """
    docs = read_table(spark, data_dir, "documents").where(F.col("source").isNotNull())
    counts = (docs.select("source", F.explode(word_tokens("text")).alias("word"))
              .groupBy("source", "word").agg(F.count(F.lit(1)).alias("count")))
    best = counts.groupBy("source").agg(F.min(F.struct((-F.col("count")).alias("neg"), "word")).alias("b"))
    return best.select("source", F.col("b.word").alias("word"), (-F.col("b.neg")).alias("count"))


TOP_WORD_PER_SOURCE_SQL = f"""
WITH {_duck_tokens()},
c AS (SELECT source, word, count(*) AS n FROM w WHERE source IS NOT NULL GROUP BY 1, 2)
SELECT source, word, n AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS r FROM c) WHERE r = 1
"""


def shared_word_counts(spark: SparkSession, data_dir: str, lang_a: str = "en",
                       lang_b: str = "fr") -> DataFrame:
    """Words present in both corpora with their counts in each, in one aggregation."""
    docs = read_table(spark, data_dir, "documents").where(F.col("lang").isin(lang_a, lang_b))
    toks = docs.select("lang", F.explode(word_tokens("text")).alias("word"))
    return (toks.groupBy("word")
            .agg(F.count_if(F.col("lang") == lang_a).alias("count_a"),
                 F.count_if(F.col("lang") == lang_b).alias("count_b"))
            .where((F.col("count_a") > 0) & (F.col("count_b") > 0))
            .withColumn("total", F.col("count_a") + F.col("count_b")))


SHARED_WORD_COUNTS_SQL = f"""
WITH {_duck_tokens()}
SELECT word, count(*) FILTER (WHERE lang = 'en') AS count_a,
       count(*) FILTER (WHERE lang = 'fr') AS count_b, count(*) AS total
FROM w WHERE lang IN ('en', 'fr') GROUP BY 1
HAVING count(*) FILTER (WHERE lang = 'en') > 0 AND count(*) FILTER (WHERE lang = 'fr') > 0
"""


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first character: token occurrences and their integer mean length."""
    toks = read_table(spark, data_dir, "documents").select(F.explode(word_tokens("text")).alias("w"))
    return (toks.groupBy(F.substring("w", 1, 1).alias("key"))
            .agg(F.count(F.lit(1)).alias("words"), F.sum(F.char_length("w")).alias("_len"))
            .select("key", "words", (F.col("_len") / F.col("words")).cast("int").alias("avg_length")))


AVERAGE_WORD_LENGTH_SQL = f"""
WITH {_duck_tokens()}
SELECT substring(word, 1, 1) AS key, count(*) AS words, CAST(sum(length(word)) // count(*) AS INT) AS avg_length
FROM w GROUP BY 1
"""


def language_mentions(spark: SparkSession, data_dir: str,
                      names: Sequence[str] = LANGUAGES) -> DataFrame:
    """Distinct (name, doc_id) where a space-separated token of the text equals the name."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    wanted = F.array(*[F.lit(n) for n in names])
    return (docs.select("doc_id", F.explode(F.array_intersect(F.split("text", " "), wanted)).alias("name"))
            .select("name", "doc_id"))


def language_document_index(spark: SparkSession, data_dir: str,
                            names: Sequence[str] = LANGUAGES) -> DataFrame:
    """For each language name, the documents that mention it."""
    return language_mentions(spark, data_dir, names)


def _duck_mentions() -> str:
    names = ", ".join("'" + n + "'" for n in LANGUAGES)
    return f"""m AS (SELECT DISTINCT name, doc_id FROM (
      SELECT doc_id, unnest(string_split(text, ' ')) AS name FROM documents WHERE text IS NOT NULL)
    WHERE name IN ({names}))"""


LANGUAGE_DOCUMENT_INDEX_SQL = f"WITH {_duck_mentions()} SELECT name, doc_id FROM m"


def rank_languages_in_documents(spark: SparkSession, data_dir: str,
                                names: Sequence[str] = LANGUAGES) -> DataFrame:
    """Language names ranked by the number of documents that mention them (zeros kept).

    The ranking window runs over one row per name, a list the caller passes.
    """
    counts = (language_mentions(spark, data_dir, names).groupBy("name")
              .agg(F.count(F.lit(1)).alias("documents")))
    all_names = spark.createDataFrame([(n,) for n in names], "name string")
    full = (F.broadcast(all_names).join(counts, "name", "left")
            .select("name", F.coalesce("documents", F.lit(0)).alias("documents")))
    return full.withColumn("rank", F.rank().over(Window.orderBy(F.col("documents").desc())).cast("int"))


def description_term_hashing(spark: SparkSession, data_dir: str, num_features: int = 1 << 20) -> DataFrame:
    """Hashed term counts of each product description (MurmurHash3, seed 42).

    Spark ML's HashingTF hashes the tokens in the JVM; the sparse vector is unpacked to
    (feature, count) rows through its JSON form, so no Python runs per row.
    """
    tokens = F.filter(F.split(F.lower(F.coalesce("product_description", F.lit(""))), r"\s+"),
                      lambda w: w != "")
    products = read_table(spark, data_dir, "products").select("product_id", tokens.alias("tokens"))
    hashed = HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="tf").transform(products)
    vec = F.from_json(F.to_json(F.struct("tf")),
                      "tf struct<type:tinyint,size:int,indices:array<int>,values:array<double>>")["tf"]
    return (hashed.select("product_id", F.arrays_zip(vec["indices"].alias("feature"),
                                                     vec["values"].alias("count")).alias("z"))
            .select("product_id", F.inline("z")))


def document_tokens_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null texts, lines, blank lines and tokens of the documents in one pass."""
    docs = read_table(spark, data_dir, "documents")
    line_arr = F.split("text", "\n")
    per_doc = docs.select(
        F.col("text").isNull().alias("is_null"),
        F.coalesce(F.size(line_arr), F.lit(0)).alias("lines"),
        F.coalesce(F.size(F.filter(line_arr, lambda s: s.rlike(r"^\s*$"))), F.lit(0)).alias("blank"),
        F.coalesce(F.size(space_tokens("text")), F.lit(0)).alias("tokens"))
    return per_doc.agg(F.count(F.lit(1)).alias("documents"),
                       F.count_if("is_null").alias("null_text"),
                       F.sum("lines").cast("bigint").alias("lines"),
                       F.sum("blank").cast("bigint").alias("blank_lines"),
                       F.sum("tokens").cast("bigint").alias("tokens"))


def page_title_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and tag-free body text of each raw web page."""
    pages = read_table(spark, data_dir, "pages")
    title_re = r"(?is)<title>(.*?)</title>"
    body_re = r"(?is)<body[^>]*>(.*?)</body>"

    def strip_ws(c):
        return F.regexp_replace(c, r"^\s+|\s+$", "")

    body_text = F.regexp_replace(F.regexp_replace(F.regexp_extract("html", body_re, 1), r"<[^>]*>", ""),
                                 r"\s+", " ")
    return pages.select(
        "page_id", "url",
        F.when(F.col("html").rlike(title_re), strip_ws(F.regexp_extract("html", title_re, 1))).alias("title"),
        F.when(F.col("html").rlike(body_re), strip_ws(body_text)).alias("body"))
