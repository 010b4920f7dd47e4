"""Token statistics for delimited records."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from kithdex.functions.fields import fields, normalize_text
from kithdex.operators.index import hot_tokens, posting_counts, tokenize
from kithdex.plans.pairing import Memberships, count_shared_groups
from kithdex.plans.ranking import rank_by, top_overall, top_per_group
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import skew_join

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch that tracks m items has a maximum error of 3.5 / m of all occurrences.
_SKETCH_ERROR_FACTOR = 3.5
# Number of intermediate groups in the two-stage merge of per-task sketches.
_MERGE_GROUPS = 256


def non_empty_tokens(line: Column) -> Column:
    """Split a line into an array of non-empty tokens, keeping duplicates."""
    return array_remove(split(line, ","), "")


def count_tokens(lines: DataFrame) -> DataFrame:
    """Return ``n_occurrences`` for each non-empty ``token``."""
    tokens = lines.select(explode(non_empty_tokens(col("line"))).alias("token"))
    return tokens.groupBy("token").agg(count("*").alias("n_occurrences"))


def token_frequencies(lines: DataFrame) -> DataFrame:
    """Return each token's occurrence count, line count and rank, including the empty token."""
    # Prepending a line's distinct tokens to its full token list gives both counts in one shuffle.
    exploded = (
        lines.select(fields(col("line")).alias("all"))
        .select("all", array_distinct("all").alias("distinct"))
        .select(
            size("distinct").alias("n_distinct"),
            concat("distinct", "all").alias("listed"),
        )
        .select("n_distinct", posexplode_outer("listed").alias("place", "token"))
        .dropna()
    )
    is_distinct_entry = col("place") < col("n_distinct")
    counts = exploded.groupBy("token").agg(
        count_if(~is_distinct_entry).alias("n_occurrences"),
        count_if(is_distinct_entry).alias("n_lines"),
    )
    return rank_by(materialize(counts), "n_occurrences", "freq_rank")


def token_completions(counts: DataFrame, k: int = 5, max_prefix: int = 4) -> DataFrame:
    """Return the ``k`` most frequent tokens per ``prefix`` of up to ``max_prefix`` characters."""
    lengths = sequence(lit(1), least(length("token"), lit(max_prefix)))
    prefixed = counts.withColumn("length", explode(lengths)).withColumn(
        "prefix", left("token", "length")
    )
    top_tokens = top_per_group(prefixed, "prefix", [desc("n_occurrences"), "token"], k)
    return top_tokens.select("prefix", "place", "token", "n_occurrences")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Map tokens that differ only in case or surrounding spaces to their most frequent spelling."""
    spellings = materialize(
        counts.withColumn("folded", normalize_text(col("token"))).filter(
            col("folded") != ""
        )
    )
    groups = (
        spellings.groupBy("folded")
        .agg(
            F.min(struct(-col("n_occurrences"), "token"))["token"].alias("usual_token"),
            F.sum("n_occurrences").alias("n_group"),
            count("*").alias("n_spellings"),
        )
        .filter(col("n_spellings") > 1)
    )
    variants = skew_join(spellings, groups, "folded")
    return variants.select("token", "usual_token", "n_occurrences", "n_group")


def rising_tokens(
    counts: DataFrame, archive: DataFrame, k: int = 100, min_new: int = 5
) -> DataFrame:
    """Return the top ``k`` tokens by growth over their posting counts in an archived index."""
    old_counts = (
        posting_counts(archive)
        .groupBy("token")
        .agg(F.sum("n_occurrences").alias("n_old"))
    )
    growth = (
        counts.select("token", col("n_occurrences").alias("n_new"))
        .filter(col("n_new") >= min_new)
        .join(old_counts, "token", "left")
        .fillna(0)
        .withColumn("growth", (col("n_new") + 1) / (col("n_old") + 1))
    )
    return top_overall(growth, [desc("growth"), "token"], k).select(
        "place", *growth.columns
    )


def _token_sets(lines: DataFrame, min_copies: int) -> Stage:
    """Materialize each line's distinct ``tokens`` with a ``group`` id.

    A token set that occurs at least ``min_copies`` times becomes one group, weighted by its count.
    """
    tokens = sort_array(array_distinct(non_empty_tokens(col("line")))).alias("tokens")
    n_copies = col("count")
    unit_weights = array_repeat(lit(1), least(n_copies, lit(min_copies)).cast("int"))
    weights = when(n_copies >= min_copies, array(n_copies)).otherwise(unit_weights)
    groups = (
        lines.filter(col("line").rlike("[^,]"))
        .groupBy(tokens)
        .count()
        .select("tokens", explode(weights).alias("weight"))
        .withColumn("group", monotonically_increasing_id())
    )
    return Stage.save(groups, n_lines=coalesce(F.sum("weight"), lit(0)))


def token_cooccurrence(lines: DataFrame, min_lines: int = 5) -> DataFrame:
    """Return non-empty token pairs that co-occur in at least ``min_lines`` lines, with ``lift``.

    Rare tokens are pruned and duplicate lines are collapsed before pair generation. A token's
    longest lines only add to the counts of pairs found elsewhere, so the cost of a few very long
    lines is linear in their length. Counts remain exact.
    """
    groups = _token_sets(lines, min_lines)
    entries = groups.rows.select(
        "group",
        "weight",
        size("tokens").alias("size"),
        explode("tokens").alias("member"),
    )
    frequent_tokens = materialize(
        entries.groupBy("member")
        .agg(F.sum("weight").alias("n_lines"))
        .filter(col("n_lines") >= min_lines)
    )
    hot = hot_tokens(lines)
    frequent_entries = materialize(
        hot.join(entries, frequent_tokens, "member", "left_semi")
    )
    pairs = (
        Memberships(frequent_entries, min_lines - 1, hot)
        .meetings()
        .groupBy(col("member_a").alias("token_a"), col("member_b").alias("token_b"))
        .agg(count_shared_groups().alias("n_both"))
        .filter(col("n_both") >= min_lines)
    )
    for side in "ab":
        pairs = hot.join(
            pairs, frequent_tokens.toDF(f"token_{side}", f"n_{side}"), f"token_{side}"
        )
    count_product = col("n_a").cast("double") * col("n_b")
    lift = col("n_both").cast("double") * groups.measures["n_lines"] / count_product
    return pairs.select(
        "token_a", "token_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def estimate_distinct_tokens(lines: DataFrame) -> DataFrame:
    """Count token occurrences and estimate distinct tokens, per file and overall.

    The text is scanned once, and only one sketch per file and task is shuffled.
    """
    tokens = lines.select(
        "file_name", explode_outer(fields(col("line"))).alias("token")
    )
    # Hash the tokens first, because the sketch ignores empty strings.
    token_hash = when(isnotnull("token"), xxhash64("token"))
    file_stats = tokens.groupBy("file_name").agg(
        count("token").alias("n_occurrences"),
        hll_sketch_agg(token_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    overall_stats = file_stats.agg(
        lit("all"),
        lit(""),
        coalesce(F.sum("n_occurrences"), lit(0)),
        hll_union_agg("sketch"),
    )
    stats = file_stats.select(lit("file").alias("scope"), "*").union(overall_stats)
    return stats.withColumn("est_distinct", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_heavy_tokens(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy-hitter tokens with a sketch, without counting the full vocabulary.

    Every token with at least ``min_share`` of all occurrences is returned, and none below half
    that share. The error in ``est_count`` is at most a quarter of ``min_share * n_total``.
    """
    n_tracked = math.ceil(4 * _SKETCH_ERROR_FACTOR / min_share)
    merged = (
        tokenize(lines)
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(token, {n_tracked})").alias("sketch"),
            count("*").alias("n_total"),
        )
        # Group by an always-true condition so that empty input yields no rows instead of an error.
        .groupBy(col("merge_group") >= 0)
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
            F.sum("n_total").alias("n_total"),
        )
    )
    top_tokens = inline(
        expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    )
    return merged.select(top_tokens.alias("token", "est_count"), "n_total").filter(
        col("est_count") >= 0.75 * min_share * col("n_total")
    )
