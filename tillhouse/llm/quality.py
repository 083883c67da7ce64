"""Rule-based quality filtering. Each rule is evaluated once, and policies are applied to the resulting bitmask.

Scanning the text is the expensive part of filtering. The metrics table holds each document's metrics and one failure
bit per rule, so applying a new policy or measuring a rule's impact needs only a mask over the stored table.
Only built-in Spark functions are used, and computing the metrics requires no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import WORD_PATTERN, let, sanitize_text

PHRASE_WORDS = 8

# Failure condition of each rule, as SQL over the metrics. Position determines the bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "shouting": "100 * n_capital_runs > 60 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "few_letters": "100 * n_letterless_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "broken_encoding": "100 * n_replacement_chars > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teaser_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rejection rules. Published versions are immutable; any change requires a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return F.col("failures").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "shouting",
        "stuttering",
        "few_letters",
        "odd_word_length",
        "broken_encoding",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "repeated_lines", "bullet_list", "teaser_lines")
)


def with_quality_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add each document's quality metrics and a ``failures`` bitmask of the rules it fails.

    Null or empty texts have all-zero metrics and fail ``too_short``. Each row, including duplicates, is evaluated
    independently on its full text. Existing columns with the same names are overwritten. Empty input returns an
    empty result.
    """
    metrics_struct = let(sanitize_text(text_column), _compute_text_metrics)
    metric_names = docs.select(metrics_struct).schema[0].dataType.names
    # Spark would inline a plain expression into every filter on its fields. A generator is evaluated only once.
    metrics = docs.withColumn("failures", F.explode(F.array(metrics_struct)))
    metrics = metrics.withColumns(
        {name: F.col("failures")[name] for name in metric_names}
    )
    failure_bits = [
        F.when(F.expr(condition), RULE_BITS[rule]).otherwise(0).cast("bigint")
        for rule, condition in RULES.items()
    ]
    return metrics.withColumn(
        "failures", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy_version``, ``kept`` and ``deciding_rule``, which is set when exactly one rule rejects the row."""
    violations = policy.violations()
    deciding_rule = F.coalesce(
        *[F.when(violations == bit, rule) for rule, bit in RULE_BITS.items()]
    )
    return metrics.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": violations == 0,
            "deciding_rule": deciding_rule,
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    metrics = with_quality_metrics(
        docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    )
    return apply_policy(metrics, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the impact of each ``rule`` in the policy that rejects at least one document.

    ``n_failing`` documents fail the rule. Removing it would recover ``n_regained`` of them, with ``words_regained``
    words. ``always_with`` and ``ever_with`` are bitmasks of the other rules violated by all and by any of the
    failing documents, respectively.
    """
    violation_counts = metrics.groupBy(policy.violations().alias("violations")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        [
            F.struct(F.lit(rule).alias("rule"), F.lit(bit).alias("bit"))
            for rule, bit in RULE_BITS.items()
        ]
    )
    rule_failures = violation_counts.select("*", F.inline(rules)).filter(
        F.col("violations").bitwiseAND(F.col("bit")) != 0
    )
    other_violations = F.col("violations").bitwiseXOR(F.col("bit"))
    is_only_violation = (other_violations == 0).cast("int")
    return rule_failures.groupBy("rule").agg(
        F.sum("documents").alias("n_failing"),
        F.sum(is_only_violation * F.col("documents")).alias("n_regained"),
        F.sum(is_only_violation * F.col("words")).alias("words_regained"),
        F.bit_and(other_violations).alias("always_with"),
        F.bit_or(other_violations).alias("ever_with"),
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, hashes: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(hashes),
            "n_lines": F.size(lines),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
            "n_stutters": F.size(
                F.filter(hashes, lambda word, i: word == F.get(hashes, i - 1))
            ),
            "n_letterless_words": F.size(F.filter(words, _has_no_letter)),
            "n_replacement_chars": F.length(text)
            - F.length(F.replace(text, F.lit("�"))),
            "n_bullet_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.substring(F.ltrim(line), 1, 2).isin("- ", "• "),
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            [count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    def compute_from_words(words: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return let(
            word_hashes,
            lambda hashes: let(
                non_blank_lines, lambda lines: build_metrics(words, hashes, lines)
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_from_words)


def _has_no_letter(word: Column) -> Column:
    """Check whether a word has no letters. Most words start with a-z, so the range check usually skips the regex."""
    return ~word.between("a", "zz") & ~word.rlike(r"\p{L}")


def _count_repeated_phrase_words(hashes: Column) -> Column:
    """Count the words covered by phrases that occur more than once in the text, comparing phrases by 64-bit hash."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                F.get(sorted_entries, i - 1)["phrase"],
                F.get(sorted_entries, i + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(PHRASE_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(phrases: Column) -> Column:
        entries = F.transform(
            phrases,
            lambda phrase, i: F.struct(phrase.alias("phrase"), i.alias("start")),
        )
        num_repeated = let(
            let(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(phrases)) < F.size(phrases), num_repeated
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(hashes) - PHRASE_WORDS)
    phrases = F.transform(
        starts,
        lambda i: F.xxhash64(
            *[F.get(hashes, i + offset) for offset in range(PHRASE_WORDS)]
        ),
    )
    return F.when(
        F.size(hashes) > PHRASE_WORDS, let(phrases, count_repeated_words)
    ).otherwise(0)
