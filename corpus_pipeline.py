"""Prepare training tokens from raw documents: filter by language, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns,
regardless of column names, and every stage supports an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.llm.bpe import encode_texts
from dunlake.llm.corpus import read_corpus, repartition_if_needed
from dunlake.llm.decontamination import find_contamination
from dunlake.llm.languages import fit_language_model, identify_languages
from dunlake.llm.simhash import drop_near_duplicates
from dunlake.llm.substrings import remove_repeated_passages
from dunlake.llm.tokenizer import get_tokenizer_path
from dunlake.operators.frames import create_local_df
from dunlake.session import build_session
from dunlake.sources.tables import write_folder_atomically
from dunlake.storage import IterativeMaterializer, Storage

MIN_LANGUAGE_SHARE = 0.5


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and pack the rest into a ``box`` struct to avoid column name collisions."""
    return repartition_if_needed(docs).select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("box")
    )


def _unpack_row_struct(packed: DataFrame) -> DataFrame:
    return packed.select(
        F.col("box").withField("text", F.col("text")).alias("box")
    ).select("box.*")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, have no letters, or are not mostly in one language learned from ``lang`` labels.

    Texts too short to distinguish between two languages are kept. If the model has no languages, every text
    containing a letter is kept.
    """
    model = fit_language_model(repartition_if_needed(docs))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    top_language_share = F.get("languages", 0)["share"]
    return _unpack_row_struct(
        identify_languages(_pack_row_struct(docs), model).filter(
            top_language_share >= MIN_LANGUAGE_SHARE
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance of at most 3), keeping one row with the lowest id per cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(
        repartition_if_needed(docs), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a lower id, and update ``n_chars``.

    Documents with all words removed are dropped. Those with none removed are kept unchanged, even if null or empty.
    """
    deduped = remove_repeated_passages(
        _pack_row_struct(docs).withColumn("is_null", F.isnull("text")), window=50
    )
    deduped = deduped.filter("n_removed = 0 OR n_removed < n_words").withColumn(
        "text", F.expr("IF(is_null, NULL, kept_text)")
    )
    if "n_chars" in docs.columns:
        n_chars = F.expr("IF(n_removed = 0, box.n_chars, length(text))").cast(
            docs.schema["n_chars"].dataType
        )
        deduped = deduped.withColumn("box", F.col("box").withField("n_chars", n_chars))
    return _unpack_row_struct(deduped)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts have no overlap and are kept."""
    flagged = find_contamination(
        _pack_row_struct(docs), read_corpus(spark, sf_dir, "benchmark"), window=13
    )
    return _unpack_row_struct(flagged.filter("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``token_ids``, with SHA-256 digests of the ids and decoded text."""
    encoded = encode_texts(
        repartition_if_needed(docs),
        get_tokenizer_path("word_bpe_49k.json"),
        decode=True,
    )
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each output as Parquet on shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    materializer = IterativeMaterializer(spark)
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs


def run_and_persist(spark: SparkSession, corpus_dir: str, out_dir: str) -> DataFrame:
    """Run all stages, persist each output in ``out_dir`` under the stage's name, and return per-stage row counts.

    Writes are atomic and existing outputs are reused, so an interrupted run resumes from its last completed
    stage. A changed corpus therefore needs a new ``out_dir``.
    """
    docs = read_corpus(spark, corpus_dir, "documents")
    storage = Storage(spark, out_dir)
    report = []
    rows_out = docs.count()
    for name, stage in STAGES:
        reused = storage.exists(f"{out_dir}/{name}")
        if not reused:
            write_folder_atomically(stage(spark, docs, corpus_dir), out_dir, name)
        docs = spark.read.parquet(f"{out_dir}/{name}")
        rows_in, rows_out = rows_out, docs.count()
        report.append((name, rows_in, rows_out, reused))
    return create_local_df(
        spark, report, "stage string, rows_in bigint, rows_out bigint, reused boolean"
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Prepare a corpus for training, and print a line of JSON for each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages' results; give it again to resume",
    )
    args = parser.parse_args(argv)
    report = run_and_persist(spark or build_session(), args.corpus, args.out)
    for (line,) in report.select(F.to_json(F.struct("*"))).collect():
        print(line)


if __name__ == "__main__":
    main()
