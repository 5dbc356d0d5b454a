"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve the input columns. Null text is treated as empty, null ids sort
last, duplicate rows are deduplicated, and empty input produces empty output. Extra columns may have
any name. Each text is processed whole and needs tens of times its size in a single task's memory.

Calling a stage directly leaves the session configured with a small Arrow batch size, which the
lazily evaluated result depends on. :func:`run` restores the original setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.jobs.resuming import compute_run_version
from mapfolio.llm.batches import BATCH_BYTES, BATCH_SETTING, configure_small_batches
from mapfolio.llm.corpus import read_corpus_table
from mapfolio.llm.exact_dedup import drop_exact_duplicates
from mapfolio.llm.packing import pack_pieces
from mapfolio.llm.passages import remove_repeated_passages
from mapfolio.llm.plans import TOXIC_FROM, packing_pieces, toxicity_model
from mapfolio.llm.simhash import drop_near_duplicates
from mapfolio.llm.toxicity import drop_toxic
from mapfolio.runtime import new_run_dir, session_defaults
from mapfolio.sources.store import PublishedDirectory, publish_parquet
from mapfolio.sources.tables import table_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled data in ``sf_dir``."""
    configure_small_batches(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXIC_FROM)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    configure_small_batches(spark)
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and recompute ``n_chars`` if present."""
    configure_small_batches(spark)
    deduped_df = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and position in a packed sequence."""
    configure_small_batches(spark)
    return pack_pieces(packing_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output under ``target`` for the next to read.

    ``target`` defaults to a new directory under ``spark.checkpoint.dir``. With an explicit target,
    the run resumes after the last completed stage, provided the documents and labels are unchanged.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    version = None
    if target:
        version = compute_run_version(
            docs, compute_run_version(read_corpus_table(spark, sf_dir, "labels"))
        )
    target = target or new_run_dir(spark, "corpus")
    lineage = []
    with session_defaults(spark, {BATCH_SETTING: BATCH_BYTES}):
        for name, stage in STAGES:
            lineage.append(name)
            stage_dir, metadata = PublishedDirectory(spark, f"{target}/{name}"), {
                "made": [version, *lineage]
            }
            if stage_dir.exists() and stage_dir.note()["made"] == metadata["made"]:
                docs = spark.read.parquet(stage_dir.path)
            else:
                docs = publish_parquet(
                    stage(spark, docs, sf_dir), stage_dir.path, metadata
                )
    return docs
