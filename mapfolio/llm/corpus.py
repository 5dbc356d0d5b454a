"""Corpus table schemas and shared helpers for document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.operators.skew import first_per_key
from mapfolio.runtime import reliable_checkpoint
from mapfolio.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}

FOLDS, HELD_OUT_FOLD = 4, 2
# Default limit on the number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 50_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        doc_id(),
        F.xxhash64("text").alias("content"),
    ).alias("key")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per :func:`row_key` in the ``key`` column of ``keys``.

    Deduplication and the join share a single shuffle of the texts. This requires flattening the
    key, since Spark would cast a struct key and then shuffle on it again.
    """
    key = F.col("key")
    key_names = ["unnamed", "doc_id", "content"]
    key_fields = key["unnamed"], F.zeroifnull(key["doc_id"]), key["content"]
    key_cols = [field.alias(name) for field, name in zip(key_fields, key_names)]
    keyed = docs.select(row_key(), F.struct("*").alias("row")).select(*key_cols, "row")
    other_columns = F.col("row").dropFields("text").cast("string")
    deduped = first_per_key(keyed, key_names, [other_columns])
    return deduped.join(
        keys.select(*key_cols).distinct().hint("merge"), key_names
    ).select("row.*")


def dealt(
    rows: DataFrame, name: str, parts: int, content: Column, by_place: bool
) -> DataFrame:
    """Add column ``name``, assigning rows to ``parts`` even buckets, stable across task retries.

    Rows are bucketed by the hash ``content``, so duplicates share a bucket. If that would cause
    skew, set ``by_place`` to bucket by row position instead. The result is then checkpointed,
    because positions can change between task attempts.
    """
    if not by_place:
        return rows.withColumn(name, F.pmod(content, F.lit(parts)))
    position_hash = F.xxhash64(F.monotonically_increasing_id())
    return reliable_checkpoint(
        rows.withColumn(name, F.pmod(position_hash, F.lit(parts)))
    )


def held_out() -> Column:
    """Flag documents in the 25% test split. Documents with a null id are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, as ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored. Each id appears once, with its highest label and one of
    its texts. The sample is checkpointed, so reusing it does not rescan the corpus.
    """
    valid_labels = labels.filter(
        F.isnotnull("doc_id") & F.col(label_col).cast("int").isin(0, 1)
    )
    deduped = valid_labels.groupBy(doc_id()).agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    sampled = deduped.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select(doc_id(), text_or_empty()).join(
        F.broadcast(sampled), "doc_id"
    )
    return reliable_checkpoint(
        first_per_key(examples, ["doc_id"], [F.xxhash64("text")])
    )
