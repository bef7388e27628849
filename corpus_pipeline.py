"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes a session, the previous stage's output, and the dataset directory. Its result is
checkpointed as Parquet in the shared directory, so losing an executor recomputes at most part of
one stage. Every stage except the last preserves its input columns and their values, regardless of
column names. Texts are never truncated, whatever their length, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import queries
from tripyard.llm.__main__ import main
from tripyard.llm.decontamination import remove_contaminated
from tripyard.llm.jaccard_join import remove_near_duplicates
from tripyard.llm.mixing import mix_sources, compute_sampling_rates
from tripyard.llm.runtime import stored
from tripyard.llm.shingles import SimilaritySettings
from tripyard.llm.token_files import write_token_files
from tripyard.workspace import create_temp_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the dataset's labels and filter out toxic documents.

    Scores depend only on the text, so duplicates score equally. Null or empty text gets the base score.
    """
    return queries.fit_toxicity_model(spark, sf_dir).remove_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row per group of exact and near duplicates.

    The row with the smallest `doc_id` (nulls last) is kept. Rows without words are always kept.
    """
    return remove_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the dataset's benchmark.

    Shorter items must match in full. Duplicates get the same result, and rows without words are kept.
    """
    return remove_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source by the square root of its size.

    The expected corpus size is unchanged. Null is treated as a separate source. Duplicate rows are
    sampled the same number of times, possibly zero.
    """
    return mix_sources(docs, compute_sampling_rates(docs), copy_column=None)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's position in them, plus the output `folder`.

    Rows are written in stored order to preserve the shuffled order for training. Every row is
    written; null or empty text is encoded as just the end-of-text token.
    """
    folder = create_temp_folder(spark, "training_tokens")
    storage_order = [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    write_token_files(
        docs, folder, queries.get_training_encoding(), order_by=storage_order
    )
    return queries.read_token_digests(spark, folder).withColumn("folder", F.lit(folder))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table and return the final stage's output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(offered={"run": run})
