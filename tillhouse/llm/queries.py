"""Run each corpus operator with production settings on the full ``documents`` or ``pages`` table in a directory.

Large outputs, such as token ids and cleaned texts, are reported as SHA-256 digests, so that two runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    language,
    lm_scoring,
    mixing,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    url_filter,
)
from tillhouse.llm.frames import materialize

NEAR_DUPLICATE_HASHER = simhash.SimHash(shingle_words=4, max_distance=4)
URL_RULES = [
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
]


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def build_training_mix_config(docs: DataFrame) -> mixing.MixConfig:
    """Build a mix config with a budget of 1.5x the corpus, cyclic source weights of 5, 2, 1 and at most two epochs."""
    return mixing.MixConfig(
        mixing.assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_documents(spark, root)
    plan = mixing.plan_mix(docs, build_training_mix_config(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL, with the rule or host scores that determined it."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    verdicts = url_filter.filter_urls(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def token_round_trip(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, root), get_tokenizer_path(tokenizer_dir)
    ).select(token_digest_columns())


def token_digest_columns() -> list[Column | str]:
    """Return the columns that summarize a document's encode/decode round trip."""
    return [
        "doc_id",
        "n_tokens",
        _sha256("tokens", "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    ]


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of 400+ bytes, including their first occurrences."""
    cleaned = suffix_dedup.remove_duplicate_substrings(
        read_documents(spark, root),
        suffix_dedup.SubstringDedupConfig(400, keep_first=False),
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        _sha256("kept", "kept_sha256"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the regex matches."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, root)
    return secret_scan.with_secrets(
        docs, secret_scan.train_tagger(docs), whole_matches=True
    ).select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        _sha256(
            format_spans(
                F.filter("secrets", lambda span: span.kind != secret_scan.TAGGER_KIND)
            ),
            "base_sha256",
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.TAGGER_KIND),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's main quality metrics and failure bitmask, and whether the standard policy keeps it.

    For a document rejected by a single rule, ``n_regained`` is the number of documents recovered by dropping that rule.
    """
    metrics = materialize(
        quality.with_quality_metrics(
            read_documents(spark, root).select("doc_id", "text")
        ).drop("text")
    )
    ablations = quality.compute_rule_ablations(metrics).select(
        F.col("rule").alias("deciding_rule"), "n_regained"
    )
    verdicts = quality.apply_policy(metrics).join(
        F.broadcast(ablations), "deciding_rule", "left"
    )
    return verdicts.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        *["kept", "failures", "policy_version", "deciding_rule", "n_regained"],
    )


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    docs = read_documents(spark, root).select(
        "doc_id", "text", "lang", _in_fold(1, of=3).alias("held_out")
    )
    model = language.train(docs.filter(~F.col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, root), NEAR_DUPLICATE_HASHER
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's log10 probability and perplexity, with a tenth of them ``held_out`` from training."""
    scored = lm_scoring.score_texts(
        read_documents(spark, root), held_out=_in_fold(0, of=10)
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of a document's id assigns it to ``fold`` among ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(value: Column | str, name: str) -> Column:
    return F.sha2(value, 256).alias(name)
