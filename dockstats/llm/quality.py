"""Document-level quality rules and host-level filtering.

If most of a host's documents fail, its remaining documents are rejected too. Each host's failure
rate is first shrunk towards the mean across hosts using a fitted beta prior, so that a small host
is not rejected over two bad pages. Everything runs in Spark SQL: metrics are computed per row, so
only the metrics are shuffled, not the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    var_samp,
    when,
    xxhash64,
    zip_with,
)

from dockstats.llm.groups import join_lookup_table
from dockstats.llm.texts import WORD_PATTERN
from dockstats.sources.scratch import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
TOO_SHORT, REPETITIVE = "too_short", "repetitive"

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Standalone tokens that separate items in menus and tag clouds.
_SEPARATORS = ["|", "/", "-", "·", "•"]
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_DOCUMENTS = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value exactly at its threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.5
    max_dup_line_percent: int = 50
    max_separator_percent: int = 30
    max_shouted_percent: int = 50
    max_stutter_percent: int = 30
    max_mean_word_length: float = 20.0
    max_host_failure_rate: float = 0.5

    def failures(self) -> Column:
        """Return an array of failed rule names, computed from a document's metric columns."""
        n_words = col("n_words")
        n_lines = col("n_lines")
        failure_conditions = {
            TOO_SHORT: n_words < self.min_words,
            REPETITIVE: 100 * col("n_repeat_words") > self.max_repeat_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
            "keyword_list": 100 * col("n_separators")
            > self.max_separator_percent * n_words,
            "shouting": 100 * col("n_shouted") > self.max_shouted_percent * n_words,
            "stutter": 100 * col("n_stutters") > self.max_stutter_percent * n_words,
            "long_words": col("word_chars") > self.max_mean_word_length * n_words,
        }
        return array_compact(
            array(
                *(
                    when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )


def evaluate_quality(
    docs: DataFrame,
    host: Column | str,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `QUALITY_METRICS`, `failures`, `host_failure_rate` and `kept` for each row.

    A document is kept if it passes every rule and its host's smoothed failure rate is within the
    threshold. For web pages, `host` can be `urls.extract_host("url")`.

    Null or blank text has no words and fails as too short. Rows with a null or empty host have no
    host failure rate and are evaluated on the document rules alone. Rows with null or duplicate IDs
    are all evaluated, and all count towards their host's rate.
    """
    doc_metrics = measure(
        docs.select(
            col(id_col).alias("doc_id"),
            nullif(coalesce(host).cast("string"), lit("")).alias("host"),
            col(text_col).alias("text"),
        ),
        rules.repeat_window,
    )
    evaluated = materialize(doc_metrics).withColumn("failures", rules.failures())
    host_rates = materialize(
        compute_host_failure_rates(evaluated).select("host", "host_failure_rate")
    )
    host_passes = coalesce(
        col("host_failure_rate") <= rules.max_host_failure_rate, lit(True)
    )
    return join_lookup_table(evaluated, host_rates, "host", "doc_id").select(
        "doc_id",
        *QUALITY_METRICS,
        "failures",
        "host_failure_rate",
        (host_passes & (size("failures") == 0)).alias("kept"),
    )


def measure(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Replace `text` with `QUALITY_METRICS` and the additional counts that the rules need.

    Lines without words are ignored, and `n_dup_lines` counts lines that duplicate an earlier line.
    `n_repeat_words` counts words covered by repeated n-grams of `ngram_size` words. `n_shouted`
    counts runs of two or more uppercase letters, and `n_stutters` counts words equal to the
    previous word.
    """
    # Store intermediate results as columns, or Spark would recompute them for every array element.
    intermediate_cols = {
        "text": coalesce("text", lit("")),
        "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        **_repeat_detection_columns(ngram_size),
    }
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_separators": size(F.filter("words", lambda word: word.isin(_SEPARATORS))),
        "n_shouted": regexp_count("text", lit(r"\p{Lu}{2,}")),
        "n_stutters": F.expr(
            "size(filter(words, (word, at) -> word = get(words, at - 1)))"
        ),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": F.expr(f"""coalesce(aggregate(
                transform(starts, (at, n) -> least(at - get(starts, n - 1), {ngram_size})),
                0, (total, more) -> total + more), 0)"""),
    }
    passthrough_cols = [name for name in docs.columns if name != "text"]
    for name, expr in intermediate_cols.items():
        docs = docs.withColumn(name, expr)
    metric_cols = (metric.cast("long").alias(name) for name, metric in metrics.items())
    return docs.select(*passthrough_cols, *metric_cols)


def _repeat_detection_columns(ngram_size: int) -> dict[str, Column]:
    """Build the columns that derive `starts`, the sorted positions of repeated n-grams in `words`.

    N-gram hashes, built by doubling the n-gram length at each step, cheaply rule out most texts.
    For the rest, the n-grams are built as strings and sorted so that duplicates are adjacent.
    """
    columns, hash_col = {}, "words"
    for half_length in (2**level for level in range(ngram_size.bit_length() - 1)):
        shifted_hashes = F.slice(hash_col, half_length + 1, size(hash_col))
        combined_hashes = zip_with(
            hash_col, shifted_hashes, lambda left, right: xxhash64(left, right)
        )
        columns[hash_col := f"hashes_of_{2 * half_length}"] = combined_hashes
    ngram_words_sql = ", ".join(f"words[at + {n}]" for n in range(ngram_size))
    columns["runs"] = F.expr(
        f"""CASE WHEN size(array_distinct({hash_col})) < size(words) THEN sort_array(transform(
            array_repeat(0, size(words) - {ngram_size - 1}),
            (_, at) -> struct(concat_ws(' ', {ngram_words_sql}) AS run, at))) END"""
    )
    columns["starts"] = F.expr(
        """sort_array(filter(
            runs, (this, n) -> this.run IN (get(runs, n - 1).run, get(runs, n + 1).run)).at)"""
    )
    return columns


def compute_host_failure_rates(evaluated: DataFrame) -> DataFrame:
    """Compute per-host `documents` and `failed` counts and posterior mean `host_failure_rate`."""
    host_counts = materialize(
        evaluated.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size("failures") > 0).alias("failed"),
        )
    )
    prior_mean, prior_strength = estimate_beta_prior(host_counts)
    posterior_mean = (col("failed") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    return host_counts.withColumn("host_failure_rate", posterior_mean)


def estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (in documents) of a beta prior on host failure rates.

    Uses the method of moments, corrected for the sampling variance of small hosts. Hosts are
    weighted equally so that one very large host does not dominate the prior.
    """
    failure_rate = col("failed") / col("documents")
    moments = (avg(failure_rate), var_samp(failure_rate), avg(1 / col("documents")))
    mean, variance, mean_inverse_count = host_counts.select(
        *(F.round(moment, 12) for moment in moments)
    ).first()
    min_strength, max_strength = _PRIOR_DOCUMENTS
    if variance is None or mean_inverse_count == 1 or mean in (0, 1):
        return mean or 0.0, min_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
