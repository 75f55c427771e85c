"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes two guaranteed copies of every document, plus a
sample for the remaining 0.4. Inclusion probabilities vary by document. Each document is ranked by
the odds of a uniform random number divided by the odds of its inclusion probability, and a fixed
number of documents with the lowest keys is selected.

A fixed-size sample still varies in word count, so sampling is stratified by document length. The
plan then reduces to one cutoff per source and size class. Applying it does not shuffle any text as
long as the cutoff table can be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dockstats.llm.groups import join_lookup_table, with_exclusive_prefix_sum
from dockstats.llm.texts import WORD_PATTERN
from dockstats.sources.scratch import materialize

_CLASSES_PER_DOUBLING = 4
# Word count at which the default preference is 0.5.
_REFERENCE_SIZE = 200


@dataclass(frozen=True)
class _MixColumns:
    """Input columns and seed used to compute each row's size, preference and random draw."""

    doc_id: str
    text: str
    source: str
    preference: Column | None
    seed: int

    def measure(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        raw_preference = lit(None) if self.preference is None else self.preference
        random_bits = shiftrightunsigned(
            xxhash64(lit(self.seed), self.doc_id, self.text), 12
        )
        word_count = regexp_count(coalesce(self.text, lit("")), lit(WORD_PATTERN))
        doc_stats = docs.select(
            col(self.doc_id).alias("doc_id"),
            _null_safe_source_key(self.source),
            word_count.cast("long").alias("size"),
            nanvl(raw_preference.cast("double"), lit(None)).alias("preference"),
            ((random_bits + 0.5) / 2**52).alias("draw"),
            *passthrough_cols,
        )
        preference = coalesce(
            "preference", col("size") / (col("size") + _REFERENCE_SIZE)
        )
        return doc_stats.withColumn(
            "preference", least(greatest(preference, lit(0)), lit(1))
        )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many copies of each document to emit."""

    _columns: _MixColumns
    _measured: DataFrame
    _sources: DataFrame
    _cutoffs: DataFrame

    def ledger(self) -> DataFrame:
        """Return each document's size, `chance` and `copies`, with its source's size and target."""
        return self._with_copies(self._measured).select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "chance",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit the planned copies of each row. `docs` must be the table the plan was built from."""
        with_copies = self._with_copies(
            self._columns.measure(docs, struct("*").alias("row"))
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _with_copies(self, doc_stats: DataFrame) -> DataFrame:
        with_cutoffs = join_lookup_table(
            _with_sampling_rank(doc_stats, self._sources),
            self._cutoffs,
            "stratum",
            "draw",
        )
        is_sampled = coalesce(col("rank_key") <= col("cutoff"), lit(False))
        return with_cutoffs.withColumn(
            "copies", col("certain") + is_sampled.cast("int")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    target_fraction: float = 1.0,
    max_repeats: int = 3,
    preference: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Allocate `target_fraction` of all words across sources by their `weight` in `weights`.

    Each source's target is capped at `max_repeats` times its size, and the excess is redistributed
    to the other sources by weight. A higher `preference` (0 to 1) makes a document more likely to
    be sampled within its source. If it is omitted or null, longer documents are preferred. Results
    are deterministic for a given seed.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    and blank texts have size 0 and get only the guaranteed copies. The random draw is a hash of ID
    and text, so rows that match on both tie and are included or excluded together.
    """
    columns = _MixColumns(id_col, text_col, source_col, preference, seed)
    doc_stats = materialize(columns.measure(docs))
    source_stats = doc_stats.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        try_divide(_deterministic_sum("size * preference"), F.sum("size")).alias(
            "mean_preference"
        ),
    )
    weights_by_source = weights.filter(col("weight") > 0).groupBy(
        _null_safe_source_key("source")
    )
    weighted_sources = source_stats.join(
        weights_by_source.agg(F.sum("weight").alias("weight")), "origin", "left"
    )
    sources = materialize(
        _with_targets(
            materialize(weighted_sources.fillna(0)), target_fraction, max_repeats
        )
    )

    candidates = _with_sampling_rank(doc_stats, sources).filter(col("chance") > 0)
    quotas = materialize(_compute_stratum_quotas(candidates))
    ranked = with_exclusive_prefix_sum(
        candidates.select("stratum", "rank_key"),
        "rank",
        lit(1),
        ["rank_key"],
        ["stratum"],
    )
    cutoff_rows = ranked.join(
        quotas.selectExpr("stratum", "quota - 1 AS rank"), ["stratum", "rank"]
    )
    cutoffs = materialize(cutoff_rows.selectExpr("stratum", "rank_key AS cutoff"))
    return MixPlan(columns, doc_stats, sources, cutoffs)


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select(
        col(source_col).alias("source"), isnull(source_col).alias("last")
    ).distinct()
    indexed_sources = with_exclusive_prefix_sum(
        sources, "place", lit(1), ["last", "source"]
    )
    weight = lit(list(weight_cycle))[(col("place") % len(weight_cycle)).cast("int")]
    return indexed_sources.select("source", weight.alias("weight"))


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("origin")


def _deterministic_sum(expression: str) -> Column:
    """Sum as decimals so that the result does not depend on task completion order."""
    return F.sum(expr(expression).cast("decimal(28, 9)")).cast("double")


def _with_targets(
    sources: DataFrame, target_fraction: float, max_repeats: int
) -> DataFrame:
    """Add each source's target word count, allocated by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (target_fraction * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= level
        ):
            break
        level = next_level
    target = least(col("weight") * level, cap).cast("double")
    sampling_rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns(
        {
            "target": target,
            "certain": floor(sampling_rate).cast("int"),
            "fraction": sampling_rate % 1,
        }
    )


def _with_sampling_rank(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's `stratum`, inclusion probability (`chance`) and Pareto `rank_key`."""
    # This adjustment keeps probabilities in [0, 1] and the expected share of sampled words equal
    # to the source's fraction.
    fraction = col("fraction")
    centered_preference = col("preference") - col("mean_preference")
    inclusion_prob = when(
        col("size") > 0, fraction + fraction * (1 - fraction) * centered_preference
    ).otherwise(0.0)
    size_class = floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING).alias(
        "size_class"
    )
    with_probs = join_lookup_table(doc_stats, sources, "origin", "draw").withColumn(
        "chance", inclusion_prob
    )
    rank_key = expr("try_divide(draw * (1 - chance), (1 - draw) * chance)")
    return with_probs.withColumns(
        {"stratum": struct("origin", size_class), "rank_key": rank_key}
    )


def _compute_stratum_quotas(candidates: DataFrame) -> DataFrame:
    """Compute the sample size for each stratum.

    A quota is the rounded sum of inclusion probabilities. Size classes are processed from longest
    to shortest, carrying the rounding error (in words) into the next class. A source has fewer than
    130 size classes, which bounds the collected list.
    """
    strata = candidates.groupBy("stratum").agg(
        count("*").alias("rows"),
        _deterministic_sum("chance").alias("expected_rows"),
        _deterministic_sum("chance * size").alias("expected_words"),
    )
    class_stats = struct(
        "stratum.size_class", "rows", "expected_rows", "expected_words"
    )
    by_source = (
        strata.filter("expected_rows > 0")
        .groupBy("stratum.origin")
        .agg(sort_array(collect_list(class_stats), asc=False).alias("classes"))
    )

    def allocate_quota(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["expected_words"]
        mean_size = stratum["expected_words"] / stratum["expected_rows"]
        quota = least(
            greatest(floor(target_words / mean_size + 0.5), lit(0)), stratum["rows"]
        )
        return struct(
            array_append(acc["quotas"], quota).alias("quotas"),
            (target_words - quota * mean_size).alias("owed"),
        )

    initial_acc = struct(
        array().cast("array<long>").alias("quotas"), lit(0.0).alias("owed")
    )
    quotas = aggregate("classes", initial_acc, allocate_quota)["quotas"].alias("quota")
    allocations = by_source.select("origin", inline(arrays_zip("classes", quotas)))
    return allocations.select(
        struct("origin", "classes.size_class").alias("stratum"), "quota"
    )
