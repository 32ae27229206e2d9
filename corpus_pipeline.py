"""Build a training mix: quality filtering, line deduplication, near-duplicate removal, decontamination and mixing.

Each stage takes a Spark session, the previous stage's output and the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.llm.decontamination import remove_contaminated
from cityshade.llm.jaccard_join import remove_near_duplicates
from cityshade.llm.jobs import SOURCE_WEIGHTS
from cityshade.llm.line_dedup import remove_repeated_lines
from cityshade.llm.mixing import assign_cyclic_weights, mix_documents
from cityshade.llm.quality import fit_quality_model, remove_low_quality
from cityshade.llm.staging import materialise, scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. Keep all documents if none are labelled."""
    return remove_low_quality(
        docs, fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop documents that become blank as a result.

    `n_chars` is recomputed for modified documents. Unmodified documents pass through, even if null or empty.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    cleaned_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.isnull("text").alias("was_null"), metadata)
    )
    is_changed = F.col("n_dropped") > 0
    row = F.col("row").withField("text", F.when(~F.col("was_null"), F.col("text")))
    row = row.withField(
        "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    )
    # Use explode because a filter would make Spark evaluate the cleaning expression twice.
    retained_row = F.explode(
        F.when(~is_changed | F.col("text").rlike(r"\S"), F.array(row))
    )
    return cleaned_df.select(retained_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return remove_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a `benchmark` item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. `epoch` indexes the copies of a document."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing the output as Parquet between stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (_, final_stage) = STAGES
    with scratch(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
