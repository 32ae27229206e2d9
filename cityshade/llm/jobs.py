"""Job entry points. Each takes a SparkSession and the corpus directory, and applies an operator to a whole table."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from cityshade.llm.decontamination import contamination_report
from cityshade.llm.jaccard_join import find_similarity_groups
from cityshade.llm.licenses import scan_licenses
from cityshade.llm.line_dedup import remove_repeated_lines
from cityshade.llm.mixing import assign_cyclic_weights, plan_mix
from cityshade.llm.neighbours import nearest_neighbours
from cityshade.llm.quality import fit_quality_model, score_quality
from cityshade.llm.substring_dedup import remove_repeated_passages
from cityshade.llm.url_filter import Rule, filter_urls

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)

# DuckDB reference queries for independently checking these two jobs with their default parameters.
LINE_DEDUP_SQL = (files(__package__) / "sql" / "line_dedup.sql").read_text(
    encoding="utf-8"
)
SUBSTRING_DEDUP_SQL = (files(__package__) / "sql" / "substring_dedup.sql").read_text(
    encoding="utf-8"
)


def line_dedup(
    spark: SparkSession, data_dir: str, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove lines repeated across many documents. Return per-document line counts and a hash of the remaining text."""
    cleaned = remove_repeated_lines(
        _read_table(spark, data_dir, "documents"), min_length, min_documents
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 35) -> DataFrame:
    """Remove long repeated passages. Return per-document word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        _read_table(spark, data_dir, "documents"), window
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256")
    )


def vector_search(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each embedding whose id is divisible by `query_every`."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_every == 0), k
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, and validate its turn order."""
    return format_conversations(_read_table(spark, data_dir, "conversations"))


def audit_chat_formatting(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and reparse conversations, returning checksums to verify that turns and loss text round-trip unchanged.

    SHA-256 digests cannot be combined across parts, so each conversation must fit in a single value.
    """
    parsed = format_conversations(turns, template, turns_per_part=None).withColumns(
        {
            "turns": parse_turns(F.col("formatted"), template),
            "learned": extract_loss_text(F.col("segments"), template),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        _sha256(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "is_valid",
        "first_violation",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its similarity to the URLs that the rules match."""
    classified = filter_urls(
        _read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "p_allow")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by word shingle similarity."""
    return find_similarity_groups(
        _read_table(spark, data_dir, "documents"), width, threshold
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A third are marked `held_out` and their labels are excluded from training."""
    documents = _read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(
        documents, _read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document, with the location and match quality of each notice."""
    return scan_licenses(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "notices"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, error_rate: float = 0.2
) -> DataFrame:
    """Report the benchmark items found in each document, as exact or approximate matches."""
    documents = _read_table(spark, data_dir, "documents")
    benchmark = _read_table(spark, data_dir, "benchmark")
    return contamination_report(documents, benchmark, error_rate=error_rate)


def source_mix(
    spark: SparkSession, data_dir: str, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Return the word count sampled from each document for a data mix whose source weights cycle through 5, 2, 1."""
    documents = _read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), share, max_repeats
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
