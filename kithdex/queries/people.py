"""Birth date, age and location queries over profiles and the friend lists joined to them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, size

from kithdex.functions.formats import format_list
from kithdex.operators import birthdates, profiles
from kithdex.operators.graph import demographics
from kithdex.operators.links import filter_valid_links
from kithdex.queries.inputs import (
    REPORT_DATE,
    load_exported_birth_dates,
    load_exported_friend_lists,
    load_friend_graph,
    load_current_profiles,
)
from kithdex.sources.tables import PROFILE_FIELDS, read_table

# The last day on which someone born on 29 February has not yet had their 2021 birthday.
_PROFILE_AGE_DATE = date(2021, 2, 28)
_REMINDER_WEEK = (date(2021, 2, 25), date(2021, 3, 3))


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded stored profile for each user."""
    return load_current_profiles(spark, data_dir, *PROFILE_FIELDS)


def parse_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported user's birth date, returning null for invalid dates."""
    return profiles.parse_birthdates(load_exported_birth_dates(spark, data_dir))


def compute_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exported user's age in completed years."""
    return profiles.compute_ages(
        load_exported_birth_dates(spark, data_dir), REPORT_DATE
    )


def extract_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each exported user's birth year, even if the month or day is invalid."""
    return profiles.extract_birth_years(load_exported_birth_dates(spark, data_dir))


def profile_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored user's birth date, birth year and age as of 28 February 2021."""
    ages = profiles.compute_ages(
        load_current_profiles(spark, data_dir, "dob_raw"), _PROFILE_AGE_DATE
    )
    return profiles.extract_birth_years(ages)


def attach_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored link to the friend's birth date, which is null for unknown friends."""
    links = filter_valid_links(read_table(spark, data_dir, "friend_links")).distinct()
    return birthdates.attach_birthdates(
        links, load_current_profiles(spark, data_dir, "dob_raw")
    )


def attach_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored link to the friend's age, dropping links where the age is unknown."""
    links = filter_valid_links(read_table(spark, data_dir, "friend_links")).distinct()
    ages = profiles.compute_ages(
        load_current_profiles(spark, data_dir, "dob_raw"), REPORT_DATE
    )
    return birthdates.attach_ages(links, ages, on_missing="skip")


def min_age_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum age in each user's stored friend list."""
    return birthdates.min_age_per_user(attach_ages(spark, data_dir))


def collect_friend_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each exported friend list to an array of birth dates, with nulls for unknown friends."""
    return birthdates.collect_friend_birthdates(
        load_exported_friend_lists(spark, data_dir),
        load_exported_birth_dates(spark, data_dir),
    )


def count_born_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each exported friend list with a birth year after 1995."""
    birthdate_lists = collect_friend_birthdates(spark, data_dir)
    return birthdates.count_born_after(birthdate_lists).drop("birthdates")


def friend_birthdate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each exported friend list as birth dates, with total and unknown entry counts."""
    n_entries = size("birthdates").cast("bigint")
    return collect_friend_birthdates(spark, data_dir).withColumns(
        {
            "birthdates": format_list(col("birthdates")),
            "n_entries": n_entries,
            "n_unknown": n_entries - size(array_compact("birthdates")),
        }
    )


def mutual_friend_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List birth dates of each linked pair's mutual friends (by id) and count those after 1995."""
    mutual_birthdates = birthdates.shared_friend_birthdates(
        read_table(spark, data_dir, "friend_links"),
        load_current_profiles(spark, data_dir, "dob_raw"),
        match_on="id",
    )
    return mutual_birthdates.withColumn("birthdates", format_list(col("birthdates")))


def friend_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean and median of friend ages per user, and the youngest friend."""
    users = load_current_profiles(spark, data_dir, "dob_raw")
    return demographics.friend_age_stats(
        load_friend_graph(spark, data_dir), users, REPORT_DATE
    )


def oldest_friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users in each province by mean friend age."""
    users = load_current_profiles(
        spark, data_dir, "dob_raw", "province", "city", "username"
    )
    return demographics.oldest_friend_groups(
        load_friend_graph(spark, data_dir), users, REPORT_DATE
    )


def age_mixing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare friendship counts between ten-year age buckets with those expected by chance."""
    users = load_current_profiles(spark, data_dir, "dob_raw")
    return demographics.age_mixing_matrix(
        load_friend_graph(spark, data_dir), users, REPORT_DATE
    )


def upcoming_friend_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's friend birthday reminders for the week starting 25 February 2021."""
    graph = load_friend_graph(spark, data_dir)
    users = load_current_profiles(spark, data_dir, "dob_raw")
    return demographics.upcoming_friend_birthdays(graph, users, *_REMINDER_WEEK)


def city_friendship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friendships between cities, normalized by city size."""
    users = load_current_profiles(spark, data_dir, "province", "city")
    return demographics.city_friendship_counts(
        load_friend_graph(spark, data_dir), users
    )


def friends_top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common city of each user's friends, to impute or validate the user's city."""
    users = load_current_profiles(spark, data_dir, "city")
    return demographics.friends_top_city(load_friend_graph(spark, data_dir), users)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts by name and birth date, with mutual friends as evidence."""
    users = load_current_profiles(
        spark, data_dir, "first_name", "last_name", "city", "dob_raw"
    )
    return demographics.duplicate_accounts(load_friend_graph(spark, data_dir), users)
