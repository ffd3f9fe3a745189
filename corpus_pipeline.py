"""Five-stage pipeline that turns raw documents into a training mixture. This module is part of :mod:`barlake.llm`.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but the last
return exactly the columns of ``documents``. Each stage handles nulls, duplicate rows and empty tables as described
in its operator's docstring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from barlake.llm import queries
from barlake.llm.decontamination import drop_contaminated
from barlake.llm.mixing import mix_documents
from barlake.llm.sentence_spans import remove_repeated_spans
from barlake.llm.simhash import drop_near_duplicates
from barlake.sources.tables import read_table
from barlake.workspace import drop_staged_table, stage_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    features_df = queries.with_length(docs.select(*COLUMNS))
    probability = queries.fit_default_quality_model(spark, sf_dir).probability(
        features_df
    )
    return features_df.filter(probability >= queries.MIN_QUALITY).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        docs.select(*COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur earlier in the corpus, update ``n_chars``, and drop documents that become empty."""
    deduped_df = remove_repeated_spans(docs.select(*COLUMNS))
    is_unchanged = col("n_removed_chars") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.filter(is_unchanged | (col("text") != ""))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold a benchmark item, word for word or re-parameterised."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mixture from the default config: one row per document and epoch, including the text."""
    return mix_documents(
        queries.with_domain(docs.select(*COLUMNS)), queries.MIXTURE_CONFIG
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory.

    Each staging table is dropped as soon as the next is written, so at most two copies of the corpus are staged.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        staged_df = stage_table(stage(spark, docs, sf_dir), name)
        drop_staged_table(docs)
        docs = staged_df
    return docs
