"""Batch evaluation of saved searches over numbered record lines.

A search has a ``search_id``, ``terms`` and ``banned_terms``. Terms match whole tokens exactly.
Each search type generates candidates from its rarer terms, so a high-frequency token is only looked
up for those candidates instead of being joined to every search that contains it.

Searches only compare ``line_no``, so it can be replaced by any column that orders the lines.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    levenshtein,
    lit,
    log,
    posexplode,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from kithdex.operators.index import hot_tokens, tokenize
from kithdex.operators.vocabulary import non_empty_tokens
from kithdex.plans.overlap import run_concurrently
from kithdex.plans.ranking import top_per_group
from kithdex.plans.scratch import materialize
from kithdex.plans.skew import HotKeys, skew_join
from kithdex.sources.text import POSITION_COLUMNS, number_lines

_MATCH_KEY = ["search_id", "line_no"]
# Round scores for comparison, so that floating-point summation order cannot break a tie.
_SCORE_DECIMALS = 6


def search_then_number(
    lines: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search_fn`` on lines keyed by file and offset, then join line numbers to the matches.

    Numbering the lines first would shuffle all their text.
    """
    position = struct(*POSITION_COLUMNS)
    matches, numbered = run_concurrently(
        lines.sparkSession,
        lambda: search_fn(lines.select(position.alias("line_no"), "line")),
        lambda: number_lines(lines.select(POSITION_COLUMNS)),
    )
    line_numbers = numbered.select("line_no", position.alias("position"))
    matches_by_position = matches.withColumnRenamed("line_no", "position")
    return matches_by_position.join(line_numbers, "position").select(matches.columns)


def _without_nulls(column: str) -> Column:
    return coalesce(array_compact(column), array().cast("array<string>"))


def _filter_postings_by_terms(
    terms: DataFrame, postings: DataFrame, hot: HotKeys
) -> DataFrame:
    return hot.join(
        postings, materialize(terms.select("token").distinct()), "token", "left_semi"
    )


def _attach_hit_counts(terms: DataFrame, hits: DataFrame) -> DataFrame:
    return skew_join(terms, hits.groupBy("token").count(), "token", "left").fillna(
        0, ["count"]
    )


def _select_rarest_terms(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """For each search, select the row of ``terms`` whose token has the fewest hits."""
    rarest = F.min(struct("count", *terms.columns)).alias("rarest")
    rarest_terms = _attach_hit_counts(terms, hits).groupBy("search_id").agg(rarest)
    return materialize(rarest_terms.select("rarest.*").drop("count"))


def boolean_search(
    postings: DataFrame, searches: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Find the lines that contain all of a search's terms and none of its banned terms.

    Only ``token`` and ``line_no`` are read from ``postings``, so it can be a stored index.
    """
    hot = HotKeys.find(postings, "token") if hot is None else hot
    cleaned = searches.select(
        "search_id",
        _without_nulls("terms").alias("wanted"),
        _without_nulls("banned_terms").alias("banned"),
    )
    all_terms = cleaned.select(explode(concat("wanted", "banned")).alias("token"))
    terms_by_line = materialize(
        _filter_postings_by_terms(all_terms, postings.select("token", "line_no"), hot)
        .groupBy("line_no")
        .agg(collect_set("token").alias("held"))
    )
    hits = terms_by_line.select("line_no", explode("held").alias("token"))
    rarest_terms = _select_rarest_terms(
        cleaned.withColumn("token", explode("wanted")), hits
    )
    has_all_terms = size(array_except("wanted", "held")) == 0
    return (
        hot.join(hits, rarest_terms, "token")
        .join(terms_by_line, "line_no")
        .filter(has_all_terms & ~arrays_overlap("banned", "held"))
        .select(_MATCH_KEY)
    )


def phrase_search(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Find exact phrase matches, returning the match count and first position for each line."""
    hot = hot_tokens(lines)
    terms = searches.select(
        "search_id", _without_nulls("terms").alias("phrase")
    ).select("*", posexplode("phrase").alias("offset", "token"))
    hits = materialize(
        _filter_postings_by_terms(terms, tokenize(lines.select("line_no", "line")), hot)
    )
    starts = hot.join(hits, _select_rarest_terms(terms, hits), "token").select(
        *_MATCH_KEY, "phrase", (col("field_no") - col("offset")).alias("start")
    )
    expected = starts.select(
        *_MATCH_KEY,
        "start",
        size("phrase").alias("length"),
        posexplode("phrase").alias("offset", "token"),
    ).withColumn("field_no", col("start") + col("offset"))
    return (
        expected.join(hits, ["line_no", "field_no", "token"])
        .groupBy(*_MATCH_KEY, "start", "length")
        .count()
        .filter(col("count") == col("length"))
        .groupBy(_MATCH_KEY)
        .agg(count("*").alias("n_matches"), F.min("start").alias("first_field"))
    )


def _bm25_weights(
    lines: DataFrame, terms: DataFrame, hot: HotKeys, k1: float, b: float
) -> DataFrame:
    """Materialize the BM25 ``score`` of each searched ``token`` in each line that contains it."""
    tokens = non_empty_tokens(col("line"))
    totals = lines.agg(count("*"), avg(size(tokens)))
    occurrences = lines.select("line_no", size(tokens).alias("length"), "line").select(
        "line_no", "length", explode(tokens).alias("token")
    )

    def count_hits() -> DataFrame:
        by_line = _filter_postings_by_terms(terms, occurrences, hot).groupBy(
            "line_no", "length", "token"
        )
        return materialize(by_line.agg(count("*").alias("frequency")))

    hits, (n_lines, mean_length) = run_concurrently(
        lines.sparkSession, count_hits, totals.first
    )
    doc_freq = count("*")
    term_freq = col("frequency")
    idf = log(1 + (n_lines - doc_freq + 0.5) / (doc_freq + 0.5))
    token_idf = hits.groupBy("token").agg(idf.alias("rarity"))
    saturation = term_freq + k1 * (1 - b + b * col("length") / lit(mean_length))
    score = col("rarity") * (k1 + 1) * term_freq / saturation
    weights = hot.join(hits, token_idf, "token").select(
        "token", "line_no", score.alias("score")
    )
    return materialize(weights)


def ranked_search(
    lines: DataFrame, searches: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``k`` lines for each search by BM25 over non-empty tokens.

    Ties are broken by ascending line number. A line that matches only the search's most frequent
    term can qualify only if it is in that term's own top ``k``, so the candidates are those lines
    plus all lines that match another term.
    """
    hot = hot_tokens(lines)
    rank_order = [F.round("score", _SCORE_DECIMALS).desc(), "line_no"]
    terms = searches.select(
        "search_id", explode(array_distinct("terms")).alias("token")
    )
    weights = _bm25_weights(lines, terms, hot, k1, b)
    search_plans = materialize(
        _attach_hit_counts(terms, weights)
        .filter(col("count") > 0)
        .groupBy("search_id")
        .agg(
            F.max(struct("count", "token"))["token"].alias("commonest"),
            collect_list("token").alias("found"),
        )
    )
    rarer_terms = search_plans.select(
        "search_id",
        "commonest",
        explode(array_remove("found", col("commonest"))).alias("token"),
    )
    top_lines_by_term = top_per_group(weights, "token", rank_order, k).select(
        col("token").alias("commonest"), "line_no", lit(0.0).alias("score")
    )
    candidates = (
        hot.join(weights, rarer_terms, "token")
        .drop("token")
        .unionByName(
            skew_join(search_plans.drop("found"), top_lines_by_term, "commonest")
        )
        .groupBy(*_MATCH_KEY, col("commonest").alias("token"))
        .agg(F.sum("score").alias("rarer_score"))
    )
    scored = candidates.join(weights, ["token", "line_no"], "left").withColumn(
        "score", col("rarer_score") + coalesce("score", lit(0.0))
    )
    top_matches = top_per_group(scored, "search_id", rank_order, k)
    return top_matches.select("search_id", "place", "line_no", "score")


def _segment_key(
    text_col: str, length: Column, n_segments: int, shift: Column
) -> Column:
    """Build a join key from ``text_col`` at a term's segment ``segment_no``, offset by ``shift``."""
    start = floor(col("segment_no") * length / n_segments)
    end = floor((col("segment_no") + 1) * length / n_segments)
    in_bounds = (start + shift >= 0) & (end + shift <= F.length(text_col))
    substring = substr(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )
    return when(in_bounds, xxhash64(length, "segment_no", substring)).alias("segment")


def term_corrections(
    counts: DataFrame, searches: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest token by edit distance for each out-of-vocabulary term.

    Ties go to the more frequent token. If a term is split into ``max_distance + 1`` segments, at
    least one is left unedited and only slightly shifted (Li et al., VLDB 2012). Terms and tokens
    are joined on these segments before the edit distance is computed.
    """
    n_segments = max_distance + 1
    counts = materialize(counts)
    terms = searches.select(explode("terms").alias("token"))
    terms = terms.filter(col("token") != "").distinct()
    known = counts.join(terms, "token", "left_semi")
    unknown = materialize(terms.join(known, "token", "left_anti").toDF("term"))
    segments = unknown.withColumn(
        "segment_no", explode(lit(list(range(n_segments))))
    ).select("term", _segment_key("term", F.length("term"), n_segments, lit(0)))
    # The first unedited segment has at most segment_no edits before it, and the rest after it.
    deltas = range(-max_distance, max_distance + 1)
    alignments = ", ".join(
        f"({length_diff}, {segment_no}, {shift})"
        for length_diff in deltas
        for segment_no in range(n_segments)
        for shift in deltas
        if abs(shift) <= segment_no
        and abs(length_diff - shift) <= max_distance - segment_no
    )
    probes = counts.selectExpr(
        "*", f"inline(array({alignments})) AS (growth, segment_no, shift)"
    ).select(
        *counts.columns,
        _segment_key(
            "token", F.length("token") - col("growth"), n_segments, col("shift")
        ),
    )
    nearest = (
        skew_join(probes.dropna(), materialize(segments), "segment")
        .withColumn(
            "distance", levenshtein("term", "token", max_distance).cast("bigint")
        )
        .filter(col("distance") >= 0)
        .groupBy("term")
        .agg(
            F.min(struct("distance", -col("n_occurrences"), *counts.columns)).alias(
                "best"
            )
        )
    )
    return unknown.join(nearest, "term", "left").select(
        "term",
        col("best.token").alias("suggestion"),
        "best.distance",
        "best.n_occurrences",
    )
