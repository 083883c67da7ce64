"""Pipeline that turns raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last return only the columns of the ``documents`` table. Empty input produces empty output. Nulls in columns other
than the text are passed through, and duplicate rows are treated as separate documents.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, mixing, quality, queries, secret_scan, simhash
from tillhouse.session import new_scratch_path, session_builder
from tillhouse.sources.folder import Folder, escape_glob

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_SOURCE_MARKER = "_made_from"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality policy. Null and empty texts are dropped."""
    return quality.filter_by_policy(docs.select(COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.keep_one_of_each_group(
        docs.select(COLUMNS), queries.NEAR_DUPLICATE_HASHER
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for redacted rows. Other rows are unchanged."""
    docs = docs.select(*COLUMNS, F.col("text").alias("original"))
    redacted = secret_scan.redact(docs, secret_scan.train_tagger(docs))
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix. Each appears zero, one or two times and keeps its ID."""
    docs = docs.select(COLUMNS)
    return mixing.apply_mix(docs, queries.build_training_mix_config(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``tokens``, token count and round-trip digests. A null text has no tokens."""
    encoded = bpe.round_trip(docs.select(COLUMNS), queries.get_tokenizer_path())
    return encoded.select(*queries.token_digest_columns(), "lang", "source", "tokens")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result as Parquet.

    Results are written to ``output_dir``, which defaults to a new shared scratch directory. Each result is staged and
    renamed only once complete, so a rerun with the same ``output_dir`` resumes after the last completed stage. Raises
    ``ValueError`` if ``output_dir`` was initialized from a different input directory, or if a document file has since
    been added, removed or rewritten.
    """
    folder = Folder(spark, output_dir or new_scratch_path(spark))
    docs = queries.read_documents(spark, sf_dir)
    if output_dir:
        _init_or_validate_output(
            folder, f"{Folder(spark, sf_dir).path} with files {_hash_input_files(docs)}"
        )

    last_completed = max(
        (index for index, (name, _) in enumerate(STAGES) if folder.exists(name)),
        default=0,
    )
    for name, stage in STAGES[last_completed:]:
        if not folder.exists(name):
            staging_path = _staging_path(name)
            stage(spark, docs, sf_dir).write.parquet(
                f"{folder.path}/{staging_path}", compression="zstd"
            )
            folder.rename(staging_path, name)
        docs = spark.read.parquet(escape_glob(f"{folder.path}/{name}"))
    return docs


def _hash_input_files(docs: DataFrame) -> str:
    """Hash the name, size and modification time of every input file that has rows. No data columns are read."""
    metadata = docs.metadataColumn("_metadata")
    file_hashes = docs.select(
        F.xxhash64(
            metadata.file_name, metadata.file_size, metadata.file_modification_time
        ).alias("stamp")
    )
    return file_hashes.distinct().agg(F.hex(F.bit_xor("stamp"))).first()[0] or "0"


def _init_or_validate_output(folder: Folder, source: str) -> None:
    """Write the source marker to a new output folder, or validate that the existing marker matches ``source``."""
    if not folder.exists(_SOURCE_MARKER):
        staging_path = _staging_path(_SOURCE_MARKER)
        folder.write_text(staging_path, source)
        folder.rename(staging_path, _SOURCE_MARKER)
    elif (recorded_source := folder.read_text(_SOURCE_MARKER)) != source:
        raise ValueError(
            f"{folder.path} holds a corpus made from {recorded_source}, not from {source}"
        )


def _staging_path(name: str) -> str:
    return f"_unfinished/{name}-{uuid.uuid4().hex}"


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens. Run it again to resume."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    encoded = run(session_builder().getOrCreate(), args.input, args.output)
    doc_count, token_count = encoded.agg(F.count("*"), F.sum("n_tokens")).first()
    print(
        f"{doc_count} documents and {token_count or 0} tokens are in {args.output}/{STAGES[-1][0]}"
    )


if __name__ == "__main__":
    main()
