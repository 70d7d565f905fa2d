"""Queries that run each operator on a full corpus with production settings. Long outputs are reported as digests."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.llm.bpe import encode_texts
from dunlake.llm.corpus import in_fold, read_corpus, repartition_if_needed
from dunlake.llm.decontamination import find_contamination
from dunlake.llm.languages import fit_language_model, identify_languages
from dunlake.llm.neighbours import nearest_neighbours
from dunlake.llm.quality import fit_quality_model, score_quality
from dunlake.llm.simhash import find_near_duplicate_groups
from dunlake.llm.substrings import remove_repeated_passages
from dunlake.llm.token_counts import count_tokens
from dunlake.llm.tokenizer import get_tokenizer_path
from dunlake.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from dunlake.llm.warc import read_archive, write_archive
from dunlake.operators.joins import lookup_join
from dunlake.storage import create_scratch_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_if_needed(
        read_corpus(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoded = encode_texts(
        _read_documents(spark, data_dir), tokenizer_path, decode=True
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark; word coverage of at least 5% is contamination."""
    overlap = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
        window=13,
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), window=50, keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model with a 20% holdout and score every document, using a decision threshold of 0.3."""
    docs = _read_documents(spark, data_dir, "n_chars").withColumn(
        "size_class", F.floor(F.log2("n_chars"))
    )
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs,
        read_corpus(spark, data_dir, "labels").filter(~held_out),
        metadata=["size_class"],
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def token_budget(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir),
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return token_counts.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > 512).alias("over_limit")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its path template.

    A page whose path ends in the id of a labelled document inherits that document's quality label.
    """
    doc_id = F.regexp_extract(
        "url", r"://[^/?#]*+[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)", 1
    ).try_cast("bigint")
    pages = read_corpus(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = (
        read_corpus(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    classified = classify_urls(
        lookup_join(pages, labels, "doc_id"), F.col("quality") == 0, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/pages"
    write_archive(
        read_corpus(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(UTC),
        min_revisit_bytes=0,
    )
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language classifier with a 25% holdout and predict each document's primary language."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    n_languages = F.size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)
