"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input schema. Every stage tolerates
nulls, empty tables and duplicate rows; see its docstring for how they are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from forecourt.llm import plans
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.frames import run_staged_job
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.packing import pack_documents
from forecourt.llm.substrings import remove_duplicate_substrings
from forecourt.llm.toxicity import fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    model = fit_toxicity(docs, plans.training_labels(spark, sf_dir))
    return docs.filter(model.chance() < plans.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity on 5-word shingles, keeping the first.

    Duplicate rows are reduced to one. Documents with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word substrings that occurred earlier in the corpus and update ``n_chars``.

    Documents that lose all their words are dropped. Those that had no words are left unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", struct(docs.drop("text")["*"]).alias("others")
    )
    deduped_df = remove_duplicate_substrings(nested_df, window=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = expr("IF(n_removed > 0, length(text), others.n_chars)")
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return deduped_df.select(
        *(
            col("text") if c == "text" else col("others")[c].alias(c)
            for c in docs.columns
        )
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Null text never matches."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the chunks into 2048-token sequences. Null text counts as empty."""
    return pack_documents(docs, plans.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_staged_job(spark, partial(stage, spark, docs, sf_dir))
    return docs
