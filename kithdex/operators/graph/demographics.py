"""Demographic analyses of the friendship graph: ages, birthdays, locations and duplicate accounts.

``profiles`` has one row per ``user_id``. Strings are compared exactly unless stated otherwise.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    percentile_approx,
    sequence,
    struct,
    unix_date,
    when,
)

from kithdex.functions.dates import birthday_in
from kithdex.functions.fields import normalize_text, null_if_empty
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.profiles import compute_ages, parse_birthdates
from kithdex.plans.ranking import top_per_group
from kithdex.plans.scratch import materialize
from kithdex.plans.skew import HotKeys, skew_join

_MAX_PLAUSIBLE_AGE = 120
_GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _plausible_ages(profiles: DataFrame, as_of: date | None) -> DataFrame:
    ages = compute_ages(profiles, as_of).select("user_id", "age")
    return ages.filter(col("age").between(0, _MAX_PLAUSIBLE_AGE))


def friend_age_stats(
    graph: FriendGraph, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each user's youngest friend and the min, max, mean and median of known friend ages."""
    ages = compute_ages(profiles, as_of).select("user_id", "dob", "age")
    youngest_first = when(isnotnull("dob"), struct(-unix_date("dob"), "friend_id"))
    return (
        graph.edges_with(ages, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_friends"),
            count("age").alias("n_aged"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            avg("age").alias("mean_age"),
            # Spark's median keeps one count per distinct age, so its buffer stays small for hubs.
            median("age").alias("median_age"),
            F.min(youngest_first)["friend_id"].alias("youngest_friend_id"),
        )
    )


def oldest_friend_groups(
    graph: FriendGraph,
    profiles: DataFrame,
    as_of: date | None = None,
    k: int = 10,
    min_known_ages: int = 5,
) -> DataFrame:
    """Return the top ``k`` users per province by mean friend age, ignoring implausible ages."""
    mean_ages = (
        graph.edges_with(_plausible_ages(profiles, as_of))
        .groupBy("user_id")
        .agg(count("*").alias("n_aged"), avg("age").alias("mean_age"))
        .filter(col("n_aged") >= min_known_ages)
    )
    with_province = mean_ages.join(profiles.filter(col("province") != ""), "user_id")
    return top_per_group(
        with_province, "province", [desc("mean_age"), "user_id"], k
    ).select("province", "place", "user_id", "username", "city", "n_aged", "mean_age")


def age_mixing_matrix(
    graph: FriendGraph,
    profiles: DataFrame,
    as_of: date | None = None,
    band_years: int = 10,
) -> DataFrame:
    """Return each age band's share of friendships by friend band, and its ``lift`` over chance."""
    bands = _plausible_ages(profiles, as_of).select(
        "user_id", (col("age") - col("age") % band_years).alias("band")
    )
    pair_counts = graph.friendships_with(bands).groupBy("band_a", "band_b").count()
    cells = (
        pair_counts.selectExpr(
            "stack(2, band_a, band_b, band_b, band_a) AS (user_band, friend_band)",
            "count",
        )
        .groupBy("user_band", "friend_band")
        .agg(F.sum("count").alias("n_links"))
    )
    # These windows are cheap because the input has only one row per pair of bands.
    user_band_total, friend_band_total, grand_total = (
        F.sum("n_links").over(Window.partitionBy(*partition_cols))
        for partition_cols in (["user_band"], ["friend_band"], [])
    )
    share = col("n_links") / user_band_total
    return cells.withColumns(
        {"share": share, "lift": share / (friend_band_total / grand_total)}
    )


def upcoming_friend_birthdays(
    graph: FriendGraph, profiles: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a reminder for each user and friend birthday within the date range, inclusive."""
    year = explode(sequence(lit(start_date.year), lit(end_date.year)))
    birthdays = (
        parse_birthdates(profiles)
        .withColumn("year", year)
        .select(
            "user_id",
            birthday_in(col("dob"), col("year")).alias("birthday"),
            (col("year") - F.year("dob")).cast("bigint").alias("new_age"),
        )
        .filter(col("birthday").between(start_date, end_date) & (col("new_age") > 0))
    )
    reminders = graph.edges_with(materialize(birthdays))
    return reminders.select("user_id", "friend_id", "birthday", "new_age")


def estimate_age_gap_quantiles(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Estimate per-province quantiles of the age gap, in days, between users and their friends."""
    birthdates = (
        parse_birthdates(profiles)
        .select("user_id", "dob", "province")
        .dropna(subset=["dob"])
    )
    gaps = graph.friendships_with(birthdates).select(
        explode(array("province_a", "province_b")).alias("province"),
        F.abs(datediff("dob_a", "dob_b")).cast("bigint").alias("gap"),
    )
    quantiles = percentile_approx(
        "gap", list(_GAP_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        gaps.filter(col("province") != "")
        .groupBy("province")
        .agg(
            count("*").alias("n_gaps"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_GAP_QUANTILES)
            ),
        )
    )


def city_friendship_counts(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return the friendship count and ``density`` per pair of ``province/city`` locations.

    Density is the fraction of all possible pairs of residents who are friends.
    """
    location = concat(
        null_if_empty(col("province")), lit("/"), null_if_empty(col("city"))
    )
    residents = materialize(
        profiles.select("user_id", location.alias("location")).dropna()
    )
    location_cols = ["location_a", "location_b"]
    counts = (
        graph.friendships_with(residents)
        .groupBy(
            least(*location_cols).alias("location_a"),
            greatest(*location_cols).alias("location_b"),
        )
        .agg(count("*").alias("n_friendships"))
    )
    sizes = residents.groupBy("location").agg(count("*").cast("double"))
    hot_keys = HotKeys.find(residents, "location")
    for side in "ab":
        counts = hot_keys.join(
            counts, sizes.toDF(f"location_{side}", f"size_{side}"), f"location_{side}"
        )
    size_a, size_b = col("size_a"), col("size_b")
    same_location = col("location_a") == col("location_b")
    n_possible = when(same_location, size_a * (size_a - 1) / 2).otherwise(
        size_a * size_b
    )
    density = col("n_friendships") / n_possible
    return counts.select(*location_cols, "n_friendships", density.alias("density"))


def friends_top_city(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return each user's most common friend city, including ties, and whether it is their own."""
    cities = profiles.select("user_id", "city").filter(col("city") != "")
    counts = (
        graph.edges_with(cities)
        .groupBy("user_id", "city")
        .agg(count("*").alias("n_there"))
    )
    user_stats = (
        counts.groupBy("user_id")
        .agg(F.max("n_there").alias("n_most"), F.sum("n_there").alias("n_located"))
        .join(cities.withColumnRenamed("city", "own_city"), "user_id", "left")
    )
    is_own_city = col("city") == col("own_city")
    return (
        graph.hubs.join(counts, user_stats, "user_id")
        .filter(col("n_there") >= col("n_most"))
        .select(
            "user_id", "city", "n_there", "n_located", is_own_city.alias("is_own_city")
        )
    )


def duplicate_accounts(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Find duplicate accounts by name and birth date, adding ``same_city`` and ``n_mutual``.

    Name matching ignores case and surrounding spaces. Each account is compared only with the
    lowest id in its group, so the cost is linear in the group size.
    """
    match_keys = ["first_name", "last_name", "dob"]
    names = {
        name: null_if_empty(normalize_text(col(name)))
        for name in ("first_name", "last_name")
    }
    accounts = materialize(
        parse_birthdates(profiles)
        .withColumns(names)
        .select("user_id", *match_keys, null_if_empty(col("city")).alias("city"))
        .dropna(subset=match_keys)
    )
    main_accounts = (
        accounts.groupBy(match_keys)
        .agg(
            F.min(struct("user_id", "city")).alias("main"),
            count("*").alias("n_accounts"),
        )
        .filter(col("n_accounts") > 1)
    )
    pairs = (
        skew_join(accounts, main_accounts, match_keys)
        .filter(col("user_id") != col("main.user_id"))
        .select(
            col("main.user_id").alias("user_a"),
            col("user_id").alias("user_b"),
            coalesce(col("city") == col("main.city"), lit(False)).alias("same_city"),
        )
    )
    return graph.mutual_counts(materialize(pairs)).select(
        col("user_b").alias("user_id"),
        col("user_a").alias("main_user_id"),
        "same_city",
        "n_mutual",
    )
