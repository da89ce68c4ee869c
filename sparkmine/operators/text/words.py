"""Word statistics for a corpus.

``documents`` is a DataFrame with one row per document and a ``words`` array, as produced by ``split_documents``.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    get,
    lit,
    ln,
    max_by,
    posexplode_outer,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from sparkmine.functions.numbers import round_score
from sparkmine.functions.text import tokenize
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.operators.ordering import number_rows, top_per_group
from sparkmine.workspace import measure


@dataclass(frozen=True)
class Vocabulary:
    """A materialized ``table`` with one row per ``word``, its ``size``, and the number of source ``documents``."""

    table: DataFrame
    size: int
    documents: int


def split_documents(texts: DataFrame) -> DataFrame:
    """Tokenize ``text`` into ``words``. Null texts are dropped; empty and duplicate texts are kept."""
    return (
        texts.filter(col("text").isNotNull())
        .withColumn("words", tokenize(col("text")))
        .drop("text")
    )


def occurrences(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode documents into one row per ``word`` occurrence, retaining ``keep_cols``."""
    return documents.select(*keep_cols, explode_outer("words").alias("word")).filter(
        col("word").isNotNull()
    )


def word_baskets(documents: DataFrame) -> DataFrame:
    """Convert each document to a basket of its distinct non-empty words."""
    items = explode(array_distinct(array_remove("words", "")))
    return documents.select(col("doc_id").alias("basket_id"), items.alias("item"))


def corpus_stats(documents: DataFrame) -> DataFrame:
    """Return a single row with the counts of ``documents``, word ``occurrences`` and ``distinct_words``."""
    per_word = (
        documents.select(posexplode_outer("words").alias("place", "word"))
        .groupBy("word")
        .agg(
            count_if(zeroifnull("place") == 0).alias("documents"),
            count("word").alias("occurrences"),
        )
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in ("documents", "occurrences")
    )
    return per_word.agg(*totals, count("word").alias("distinct_words"))


def word_counts(documents: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``word`` across the corpus."""
    return occurrences(documents).groupBy("word").agg(count("*").alias("occurrences"))


def rank_terms(term_weights: DataFrame, weight_col: str) -> DataFrame:
    """Add a global ``rank_no`` ordered by descending weight, breaking ties by word."""
    return number_rows(term_weights, [desc(weight_col), "word"], "rank_no")


def term_frequency(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``word``, its ``occurrences`` in that document and its relative frequency ``tf``.

    Sorts and run-length encodes each document's words to avoid a shuffle. Supports streaming input.
    """
    return _word_runs(documents).filter(col("word").isNotNull()).drop("run")


def inverse_document_frequency(
    num_docs: Column, doc_freq: Column, floor: bool = False
) -> Column:
    """Return ``ln(num_docs / doc_freq)``. With ``floor``, round the quotient down first to match the legacy scores."""
    return ln(F.floor(num_docs / doc_freq) if floor else num_docs / doc_freq)


def build_count_vocabulary(
    documents: DataFrame, count_col: str = "occurrences"
) -> Vocabulary:
    """Build a vocabulary with word counts in ``count_col``, materializing it and collecting its metrics in one pass."""
    words = documents.select(posexplode_outer("words").alias("place", "word"))
    return _build_vocabulary(words, "place", count("*").alias(count_col))


def term_idf(documents: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``doc_freq``, its ``idf`` and the legacy ``floor_idf``."""
    return _with_idf(
        build_count_vocabulary(
            documents.select(array_distinct("words").alias("words")), "doc_freq"
        )
    )


def term_tfidf(documents: DataFrame) -> DataFrame:
    """Return the per-word scores from ``build_tfidf_vocabulary`` as a DataFrame."""
    return build_tfidf_vocabulary(documents).table


def build_tfidf_vocabulary(documents: DataFrame) -> Vocabulary:
    """Build a vocabulary with two corpus-level TF-IDF scores per ``word``.

    ``mean_score`` is the word's mean ``tf`` times its ``idf``. The legacy ``last_score`` is its ``tf`` in the last
    document that contains it times its ``floor_idf``.
    """
    agg_exprs = (
        count("*").alias("doc_freq"),
        avg("tf").alias("mean_tf"),
        max_by("tf", "doc_id").alias("last_tf"),
    )
    vocabulary = _build_vocabulary(_word_runs(documents), "run", *agg_exprs)
    score_exprs = "mean_tf * idf AS mean_score", "last_tf * floor_idf AS last_score"
    return replace(
        vocabulary, table=_with_idf(vocabulary).selectExpr("word", *score_exprs)
    )


def document_keywords(documents: DataFrame, n: int = 10) -> DataFrame:
    """Return ``doc_id``, ``rank_no``, ``word`` and TF-IDF ``score`` for each document's top ``n`` non-empty words."""
    frequencies = term_frequency(documents).filter(col("word") != "")
    scored = lookup_join(
        frequencies,
        materialize_lookup_table(term_idf(documents).select("word", "idf")),
        "word",
    )
    scored = scored.select("doc_id", "word", (col("tf") * col("idf")).alias("score"))
    top_words = top_per_group(
        scored, ["doc_id"], [round_score(col("score")).desc(), "word"], n
    )
    return top_words.select("doc_id", "rank_no", "word", "score")


def _word_runs(documents: DataFrame) -> DataFrame:
    """Return term frequencies with each word's ``run`` index. A document without words yields one null-word row."""
    words = col("words")
    run_ends = col("run_ends")
    run_index = col("run")
    end_positions = transform(
        words, lambda word, i: when(~word.eqNullSafe(get(words, i + 1)), i + 1)
    )
    run_length = (col("end") - zeroifnull(get(run_ends, run_index - 1))).cast("bigint")
    return (
        documents.select("doc_id", sort_array(words).alias("words"))
        .withColumn("run_ends", array_compact(end_positions))
        # Use posexplode_outer so the optimizer does not duplicate the sort in an inferred non-empty filter.
        .select("*", posexplode_outer(run_ends).alias("run", "end"))
        .select(
            "doc_id",
            run_index,
            element_at(words, col("end")).alias("word"),
            run_length.alias("occurrences"),
            (run_length / F.size(words)).alias("tf"),
        )
    )


def _build_vocabulary(
    words: DataFrame, position_col: str, *agg_exprs: Column
) -> Vocabulary:
    """Aggregate by ``word``. Each document is counted once, by its row where ``position_col`` is 0 or null."""
    per_word = words.groupBy("word").agg(
        *agg_exprs, count_if(zeroifnull(position_col) == 0).alias("begun")
    )
    table, metrics = measure(
        per_word, size=count("word"), documents=zeroifnull(F.sum("begun"))
    )
    return Vocabulary(table.filter(col("word").isNotNull()).drop("begun"), **metrics)


def _with_idf(vocabulary: Vocabulary) -> DataFrame:
    counts = lit(vocabulary.documents), col("doc_freq")
    idf_cols = {
        "idf": inverse_document_frequency(*counts),
        "floor_idf": inverse_document_frequency(*counts, floor=True),
    }
    return vocabulary.table.withColumns(idf_cols)
