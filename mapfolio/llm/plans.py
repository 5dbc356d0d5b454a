"""Predefined corpus pipelines that run on the standard tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.llm.alignment import (
    ALIGNMENT_BATCH_CONFIG,
    align_tokens,
    format_alignment_groups,
)
from mapfolio.llm.corpus import held_out, read_corpus_table, text_or_empty
from mapfolio.llm.decontamination import benchmark_overlap
from mapfolio.llm.exact_dedup import find_exact_duplicates
from mapfolio.llm.html_text import extract_main_text
from mapfolio.llm.packing import split_into_pieces, pack_pieces
from mapfolio.llm.passages import find_repeated_passages
from mapfolio.llm.quality import train_quality
from mapfolio.llm.sentence_pieces import SentencePieceTokenizer
from mapfolio.llm.simhash import find_near_duplicates
from mapfolio.llm.token_files import read_tokens, write_tokens
from mapfolio.llm.token_pairs import compute_link_support, count_token_pairs
from mapfolio.llm.tokenizing import resolve_tokenizer_path
from mapfolio.llm.toxicity import ToxicityModel, train_toxicity
from mapfolio.llm.vector_search import quantize_embedding, top_inner_products
from mapfolio.llm.whitening import (
    Centroid,
    fit_whitening,
    identity_error,
    is_valid_vector,
)
from mapfolio.runtime import reliable_checkpoint, new_run_dir, session_defaults
from mapfolio.sources.store import scratch_table

TOXIC_FROM, GOOD_FROM = 0.3, 0.7
VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
PIECE_MODEL = "piece_bpe_32k.model"
VECTOR_OFFSET, WHITENED_COMPONENTS = 100_000, 8
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", PIECE_MODEL)

# DuckDB reference queries for three of the pipelines.
EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, line, size, unnest(range(1, len(words) - size + 2)) AS place, unnest(
        [array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]
    ) AS run
    FROM split, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.line, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM runs d JOIN runs i USING (run)
    WHERE i.is_item AND NOT d.is_item
)
SELECT any_value(id) AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (line)
WHERE NOT is_item
GROUP BY line
"""


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = pages.select(
        "page_id", "url", extract_main_text(pages.html).alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predict_labels(
        docs, toxicity_model(spark, data_dir).score(docs.text), TOXIC_FROM
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every 100th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn(
        "vector", quantize_embedding(embeddings.embedding, VECTOR_SCALE)
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents and return per-document statistics."""
    return find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, comparing texts after whitespace normalisation."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read them back and summarise each document."""
    output_dir = output_dir or new_run_dir(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_tokens(
        docs,
        output_dir,
        resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir),
        FILE_END_ID,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check that decoding restores the text."""
    tokenizer = SentencePieceTokenizer(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", text_or_empty()
    )
    encoded = docs.withColumn("coded", tokenizer.round_trip(docs.text)).select(
        "*", "coded.*"
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.col("text")).alias("round_trip"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split the documents into pieces and pack them into 1,024-token sequences."""
    pieces = packing_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.select("doc_id", "start", "length", _checksum(), "doc_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality with a model trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality(docs, _read_training_labels(spark, data_dir))
    return _predict_labels(docs, model.score(docs.text), GOOD_FROM)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise and whiten the embeddings, returning each one's projection onto eight components."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    scaled = quantize_embedding(embeddings.embedding, VECTOR_SCALE)
    shifted = F.transform(scaled, lambda x: F.try_add(x, F.lit(VECTOR_OFFSET)))
    # Wrap the vector in explode so it is computed once instead of being inlined into each filter.
    vectors = embeddings.select("vec_id", F.explode(F.array(shifted)).alias("vector"))
    vectors = vectors.filter(is_valid_vector(vectors.vector))
    model = fit_whitening(vectors, "vector", WHITENED_COMPONENTS, fill=VECTOR_OFFSET)
    deviation = _squared_deviation(vectors.vector, model.centre).alias("deviation")
    whitened = model.whiten(vectors.vector).alias("white")
    projections = reliable_checkpoint(vectors.select("vec_id", deviation, whitened))
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return projections.select("*", F.posexplode("white")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.centre.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained_variance[F.col("pos")].alias("explained"),
        F.lit(identity_error(projections, "white")).alias("identity_error"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document and score its links by their corpus frequency."""
    docs = read_corpus_table(spark, data_dir, "documents")
    paths = (resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    summary_cols = "doc_id", "n_a", "n_b", "n_groups", "n_links"
    digest = F.when(F.col("n_a") > 0, F.sha2(format_alignment_groups(), 256)).otherwise(
        ""
    )
    with (
        session_defaults(spark, ALIGNMENT_BATCH_CONFIG),
        scratch_table(align_tokens(docs, *paths), "alignments") as aligned,
    ):
        scored = compute_link_support(
            aligned,
            count_token_pairs(aligned),
            *summary_cols,
            digest.alias("groups_sha256"),
        )
        return reliable_checkpoint(
            scored.select(*summary_cols, "n_best", "count_sum", "groups_sha256")
        )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_toxicity(docs, _read_training_labels(spark, data_dir))


def packing_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _squared_deviation(vector: Column, centroid: Centroid) -> Column:
    """Return the exact sum of (n * x - S)^2 over all dimensions, or null on 64-bit overflow."""
    divmods = [divmod(total, centroid.count) for total in centroid.sums]
    quotients, remainders = (
        F.lit([pair[i] for pair in divmods]).cast("array<long>") for i in range(2)
    )

    def compute_deviation(quotient: Column, index: Column) -> Column:
        x = F.coalesce(F.get(vector, index), F.lit(VECTOR_OFFSET))
        scaled = F.try_multiply(F.try_subtract(x, quotient), F.lit(centroid.count))
        return F.try_subtract(scaled, remainders[index])

    def add_square(acc: Column, value: Column) -> Column:
        return F.try_add(acc, F.try_multiply(value, value))

    return F.aggregate(
        F.transform(quotients, compute_deviation), F.lit(0).cast("long"), add_square
    )


def _checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")
