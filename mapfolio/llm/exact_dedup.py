"""Exact deduplication by chunk signatures, using only built-in Spark functions.

Texts are split with content-defined chunking. Each distinct chunk gets an id, which is verified
against the chunk's bytes, and a text's ordered chunk ids form its *signature* (the ``recipe``
column). Texts are equal if and only if their signatures are. Chunks are shuffled once, for
verification; all grouping and joining uses signatures, which are about 1% of the size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.llm.corpus import select_rows_by_key, row_key, text_or_empty
from mapfolio.operators.skew import lookup_join, salted_join
from mapfolio.runtime import reliable_checkpoint
from mapfolio.sources.store import scratch_table

SENTENCES_PER_CHUNK = 16

# Runs of ASCII whitespace, except single spaces, which need no replacement.
_WHITESPACE_PATTERN = r"\s{2,}|[\x09-\x0D]"
# Text up to and including the next sentence terminator, capped at 256 characters.
_SENTENCE_PATTERN = r"(?s)[^.!?。]{0,255}+.?"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, " ")


def chunk_documents(
    docs: DataFrame, sentences_per_chunk: int = SENTENCES_PER_CHUNK
) -> DataFrame:
    """Return each document's ``key``, ``text_sha256`` and the ``chunks`` of its normalised text.

    A chunk ends after a sentence whose hash is divisible by ``sentences_per_chunk``, so an edit
    changes only the chunks around it.
    """
    sentences = F.col("sentences")
    ends = F.col("ends")

    def is_chunk_boundary(pos: Column) -> Column:
        hash_matches = (
            F.pmod(F.hash(F.get(sentences, pos - 1)), F.lit(sentences_per_chunk)) == 0
        )
        return hash_matches | (pos == F.size(sentences))

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(ends, index - 1), F.lit(0))
        return F.array_join(F.slice(sentences, start + 1, end - start), "")

    return (
        docs.select(row_key(), normalise_whitespace(text_or_empty()).alias("text"))
        .select(
            "key",
            F.sha2("text", 256).alias("text_sha256"),
            F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0).alias(
                "sentences"
            ),
        )
        .withColumn(
            "ends", F.filter(F.sequence(F.lit(1), F.size(sentences)), is_chunk_boundary)
        )
        .select("key", "text_sha256", F.transform(ends, build_chunk).alias("chunks"))
    )


def build_chunk_signatures(
    docs: DataFrame, sentences_per_chunk: int = SENTENCES_PER_CHUNK, hash_bits: int = 64
) -> DataFrame:
    """Return each document's ``key``, unique ``row`` id, ``text_sha256`` and ``recipe`` signature.

    A chunk is identified by its hash and, on a hash collision, by its rank among the colliding
    chunks. Results therefore do not depend on ``hash_bits``; fewer bits only cause more collisions.
    """

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits)

    chunked = chunk_documents(docs, sentences_per_chunk).withColumns(
        {
            "hashes": F.transform("chunks", hash_chunk),
            "row": F.monotonically_increasing_id(),
        }
    )
    with scratch_table(chunked, "chunks") as staged:
        occurrences = staged.select(
            "row", F.posexplode(F.arrays_zip("hashes", "chunks"))
        ).select(
            "row",
            "pos",
            F.col("col.hashes").alias("hash"),
            F.col("col.chunks").alias("chunk"),
        )
        chunks_per_hash = (
            occurrences.select("hash", "chunk").distinct().groupBy("hash").count()
        )
        collisions = reliable_checkpoint(
            chunks_per_hash.filter("count > 1").select("hash")
        )
        if collisions.isEmpty():
            ranked = staged.withColumn("ranks", F.lit(None).cast("array<int>"))
        else:
            ranks = _rank_hash_collisions(
                lookup_join(occurrences, collisions, ["hash"])
            )
            ranked = staged.join(ranks.hint("merge"), "row", "left")
        signature = F.struct("hashes", "ranks").alias("recipe")
        return reliable_checkpoint(
            ranked.select("key", "row", "text_sha256", signature)
        )


def _rank_hash_collisions(occurrences: DataFrame) -> DataFrame:
    """Rank distinct chunks within each hash and collect the ranks per ``row`` in text order."""
    rank = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    distinct_chunks = (
        occurrences.select("hash", "chunk").distinct().withColumn("rank", rank)
    )
    ranked = salted_join(occurrences, distinct_chunks.hint("merge"), ["hash", "chunk"])
    sorted_by_pos = F.sort_array(F.collect_list(F.struct("pos", "rank")))
    return ranked.groupBy("row").agg(sorted_by_pos["rank"].alias("ranks"))


def find_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = SENTENCES_PER_CHUNK, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared after :func:`normalise_whitespace`, with null treated as empty. Exactly one
    row per group is kept, even among identical rows: one with the smallest id, or any row if all
    ids are null.
    """
    signatures = build_chunk_signatures(
        docs, sentences_per_chunk, hash_bits
    ).withColumn("own", F.struct("key", "row"))
    groups = signatures.groupBy("recipe").agg(
        F.min("own").alias("first"), F.count("*").alias("size")
    )
    # Checkpointing makes the groups a plain join input, so Spark can split skewed keys.
    duplicate_groups = reliable_checkpoint(groups.filter("size > 1"))
    canonical = F.coalesce("first", "own")
    return salted_join(
        signatures, duplicate_groups.hint("merge"), ["recipe"], "left"
    ).select(
        "key.doc_id",
        canonical["key"]["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical["row"] == F.col("row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = SENTENCES_PER_CHUNK
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` keeps, unchanged."""
    groups = build_chunk_signatures(docs, sentences_per_chunk).groupBy("recipe")
    return select_rows_by_key(docs, groups.agg(F.min("key").alias("key")))
