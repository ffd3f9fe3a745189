"""Queries that run the operators on full tables with production settings. Each takes a session and a table directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, when

from barlake.llm.decontamination import find_leaks
from barlake.llm.language_model import fit_language_model
from barlake.llm.mixing import MixtureConfig, mix_documents
from barlake.llm.quality_classifier import QualityModel, fit_quality_model
from barlake.llm.quality_rules import apply_rules, fit_likelihood_ratio_model
from barlake.llm.sentence_spans import remove_repeated_spans
from barlake.llm.simhash import find_near_duplicate_groups
from barlake.llm.toxicity import fit_severity_model_from_flags
from barlake.llm.warc import read_archive, write_archive
from barlake.llm.word_counts import count_words
from barlake.operators.skew import broadcast_or_salted_join
from barlake.sources.tables import read_table
from barlake.workspace import new_scratch_path, stage_table

MIN_QUALITY = 0.7
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# Pages have no capture timestamp, and using the current time would make archives non-reproducible.
CAPTURED_AT = datetime(1970, 1, 1)

# The curated domains and their sources. All other sources default to web.
DOMAINS = {
    "wiki": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
MIXTURE_CONFIG = MixtureConfig(
    weights={
        "domain": {"web": 40, "wiki": 20, "books": 25, "news": 15},
        "lang": {"en": 45, "de": 20, "fr": 20, "es": 15},
        "source": {"src1": 3, "src3": 2},
    },
    max_epochs=3,
)


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity, from 0 (none) to 3, and whether it is toxic."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return (
        fit_severity_model_from_flags(documents, read_table(spark, sf_dir, "labels"))
        .score(documents)
        .drop("text")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def sentence_span_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus from each document, and report what was removed."""
    return remove_repeated_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good. A quarter of the labels are held out to measure accuracy."""
    scored = fit_default_quality_model(spark, sf_dir).score(
        with_length(read_table(spark, sf_dir, "documents"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", predicted
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents sampled for each epoch of the training mixture defined by ``MIXTURE_CONFIG``."""
    mixture = mix_documents(
        with_domain(read_table(spark, sf_dir, "documents")), MIXTURE_CONFIG
    )
    return mixture.select(
        "doc_id", *MIXTURE_CONFIG.levels, "epoch", "n_tokens", "tokens_taken", "lot"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, word for word or re-parameterised, and where."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_leaks(documents, read_table(spark, sf_dir, "benchmark")).drop("text")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archive(read_table(spark, sf_dir, "pages"), archive_dir, CAPTURED_AT)
    records = read_archive(spark, archive_dir, payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using documents labelled good as the trusted corpus."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        read_table(spark, sf_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    flagged = broadcast_or_salted_join(
        documents,
        stage_table(trusted_ids.withColumn("trusted", lit(True)), "trusted"),
        ["doc_id"],
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = apply_rules(documents, fit_likelihood_ratio_model(flagged, col("trusted")))
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "likeness")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under an exact unigram model and a Bloom filter bigram model.

    Both models are trained on 90% of the documents.
    """
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", _in_fold(0, of=10).alias("held_out")
    )
    train_documents = documents.filter(~col("held_out"))
    unigram_model = count_words(train_documents)
    bigram_scored = fit_language_model(train_documents, words=unigram_model).score(
        documents
    )
    scored = unigram_model.score(
        bigram_scored, "doc_id", "held_out", "score", "perplexity"
    )
    train_tokens = lit(unigram_model.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def fit_default_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the quality classifier on labelled documents outside the held-out fold, with length as the only metadata."""
    labels = read_table(spark, sf_dir, "labels").filter(~_in_fold(2, of=4))
    return fit_quality_model(
        with_length(read_table(spark, sf_dir, "documents")), labels, metadata=["length"]
    )


def with_length(documents: DataFrame) -> DataFrame:
    """Add a ``length`` column from ``n_chars``, falling back to the text length and then to zero."""
    return documents.withColumn("length", coalesce("n_chars", length("text"), lit(0)))


def with_domain(documents: DataFrame) -> DataFrame:
    """Add the ``domain`` of each document's source."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    ]
    return documents.withColumn("domain", coalesce(*domain_cases, lit("web")))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds.

    CRC32 makes the split reproducible in other tools. A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
