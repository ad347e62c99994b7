"""Predefined queries. Each applies one text operator to a full table in ``data_dir`` and reports the results."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.llm.bpe import decode_documents, encode_documents, load_vocabulary
from loadledger.llm.decontamination import mark_contaminated
from loadledger.llm.exact_dedup import mark_exact_duplicates
from loadledger.llm.frames import broadcast_or_salted_join, materialise
from loadledger.llm.hard_negatives import mine_hard_negatives
from loadledger.llm.html_extraction import extract_main_text
from loadledger.llm.language_model import fit_language_model, score_documents
from loadledger.llm.near_dedup import mark_near_duplicates
from loadledger.llm.packing import pack_documents
from loadledger.llm.pii import find_personal_data
from loadledger.llm.pii_labelers import BASE_KINDS
from loadledger.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, quality_score
from loadledger.llm.substring_dedup import remove_repeated_passages
from loadledger.llm.tables import (
    in_fold,
    is_anchor,
    is_quality_test,
    read_table,
    read_texts,
    training_labels,
)
from loadledger.llm.vector_codes import compress_vectors
from loadledger.llm.warc import (
    assemble_captures,
    metadata_field,
    read_warc,
    resolve_revisits,
    write_warc,
)
from loadledger.runtime import new_temp_folder


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_texts(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then return per-page metadata read back from the archives alone."""
    warc_dir = new_temp_folder(spark, "warc")
    write_warc(read_texts(spark, data_dir, "pages"), warc_dir)
    columns = [
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "fields",
    ]
    records = materialise(read_warc(spark, warc_dir).select(columns), "records")
    page_id = metadata_field("page-id").cast("long")
    captures = resolve_revisits(
        materialise(assemble_captures(records), "captures"),
        page_id=page_id,
        payload_bytes=F.col("response.payload_bytes"),
        payload_digest=F.col("response.payload_digest"),
    )
    return captures.select(
        page_id.alias("page_id"),
        "original.payload_bytes",
        "original.payload_digest",
        "response.record_type",
        F.when(
            F.col("response.record_type") == "revisit", F.col("original.page_id")
        ).alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    docs = read_texts(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on two-word shingles."""
    return mark_near_duplicates(
        read_texts(spark, data_dir, "documents"), shingle_words=2
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    return remove_repeated_passages(read_texts(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by the base patterns."""
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    model = fit_quality_model(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    docs = read_texts(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        is_quality_test().alias("held_out"),
        quality_score(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain text from a benchmark item, and report where it matches."""
    return mark_contaminated(
        read_texts(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    encoded = encode_documents(read_texts(spark, data_dir, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets from all embeddings, using every fiftieth one as an anchor."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor())


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code, the quantization error per row and per label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    # Wrap the label in a struct to make the join key null-safe.
    codes = codes.withColumn("label", F.struct("label"))
    label_totals = codes.groupBy("label").agg(
        F.count("*").alias("count"), F.sum("error").alias("label_error")
    )
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return broadcast_or_salted_join(
        codes, materialise(label_totals, "label-errors"), "label", "vec_id"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
