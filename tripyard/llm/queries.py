"""Queries that run each corpus operator on a dataset's full tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.cross_entropy import cross_entropy_difference
from tripyard.llm.decontamination import with_benchmark_matches
from tripyard.llm.documents import document_key_columns, text_or_empty
from tripyard.llm.encoding import Encoding
from tripyard.llm.jaccard_join import find_similarity_components
from tripyard.llm.line_dedup import remove_duplicate_lines
from tripyard.llm.mixing import mix_sources, compute_sampling_rates
from tripyard.llm.nearest import PostingIndex
from tripyard.llm.runtime import stored
from tripyard.llm.shingles import SimilaritySettings
from tripyard.llm.sieve import join_with_bloom_filter
from tripyard.llm.token_counts import with_token_counts
from tripyard.llm.token_files import read_token_documents, write_token_files
from tripyard.llm.toxicity import ToxicityModel
from tripyard.llm.url_templates import ALLOW, BLOCK, Rule, classify_urls
from tripyard.sources.dataset import table_path
from tripyard.workspace import create_temp_folder

CONTEXT_TOKENS = 4096
QUERY_SAMPLE_INTERVAL = 100
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_training_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Load the encoding used for the token files."""
    path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return Encoding.from_file(path, end_id=1, by_word=True)


def is_held_out() -> Column:
    """Flag the 25% of documents held out for evaluating the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.train(read_corpus_table(spark, data_dir, "documents"), labels)


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's start offset, token count and checksum from a token folder."""
    documents = read_token_documents(spark, folder)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return their digests."""
    documents = read_corpus_table(spark, data_dir, "documents")
    folder = create_temp_folder(spark, "tokens")
    write_token_files(documents, folder, get_training_encoding(tokenizer_dir))
    return read_token_digests(spark, folder)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs by rule, falling back to templates learned from the rule matches."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one edit of an earlier line in the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_duplicate_lines(documents.select("doc_id", "text"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the corpus."""
    labels = read_corpus_table(spark, data_dir, "labels")
    doc_id, _ = document_key_columns()
    high_quality_ids = stored(
        labels.filter(F.col("quality") == 1).select(doc_id).distinct(), "good_ids"
    )
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = join_with_bloom_filter(
        documents, high_quality_ids, {"doc_id": doc_id}, "good", keep_all=True
    )
    return cross_entropy_difference(flagged, F.col("good").isNotNull()).drop("text_key")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    model_file = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), model_file
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by word-trigram Jaccard similarity >= 0.9."""
    settings = SimilaritySettings(shingle_words=3, threshold=0.9)
    components = find_similarity_components(
        read_corpus_table(spark, data_dir, "documents"), settings
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and score every document."""
    scored = fit_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return with_benchmark_matches(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample a shuffled corpus of the same size, weighting each source by `sqrt(size)`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_sampling_rates(documents))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each `vec_id` divisible by `QUERY_SAMPLE_INTERVAL`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return PostingIndex.build(embeddings).search(queries)
