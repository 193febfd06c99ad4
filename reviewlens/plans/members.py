"""Member report: sign-up cohorts, leaderboards, elite and silent shares, yearly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import checkins as checkin_ops
from reviewlens.operators import users as ops
from reviewlens.plans.common import report_counts_sql, table, write_result_tables

USERS_JOINED_PER_YEAR_SQL = """
SELECT CAST(year(user_since) AS INTEGER) AS joining_year, count(*) AS user_count
FROM reviewers GROUP BY 1 ORDER BY 1
"""

TOP_REVIEWERS_SQL = """
SELECT user_id, user_name, user_review_count FROM reviewers
ORDER BY user_review_count DESC, user_id LIMIT 20
"""

TOP_USERS_BY_FANS_SQL = """
SELECT user_id, user_name, user_fans FROM reviewers
ORDER BY user_fans DESC, user_id LIMIT 20
"""

ELITE_SHARE_PER_YEAR_SQL = """
SELECT CAST(year(user_since) AS INTEGER) AS join_year,
       CAST(sum(CASE WHEN user_elite <> '' THEN 1 ELSE 0 END) AS BIGINT) AS elite_count,
       CAST(sum(CASE WHEN user_elite = '' THEN 1 ELSE 0 END) AS BIGINT) AS regular_count,
       sum(CASE WHEN user_elite <> '' THEN 1 ELSE 0 END) / count(*) AS elite_ratio
FROM reviewers GROUP BY 1 ORDER BY 1
"""

SILENT_SHARE_PER_YEAR_SQL = """
SELECT CAST(year(user_since) AS INTEGER) AS join_year, count(*) AS total_users,
       CAST(sum(CASE WHEN user_review_count = 0 THEN 1 ELSE 0 END) AS BIGINT) AS silent_users,
       sum(CASE WHEN user_review_count = 0 THEN 1 ELSE 0 END) / count(*) AS silent_user_ratio
FROM reviewers GROUP BY 1 ORDER BY 1
"""

YEARLY_ACTIVITY_SQL = """
WITH cohorts AS (
    SELECT CAST(year(user_since) AS INTEGER) AS join_year,
           count(DISTINCT user_id) AS new_users,
           CAST(sum(user_review_count) AS BIGINT) AS total_reviews,
           CAST(sum(CASE WHEN user_elite <> '' THEN 1 ELSE 0 END) AS BIGINT) AS elite_users,
           CAST(sum(user_compliment_hot + user_compliment_more + user_compliment_profile
               + user_compliment_cute + user_compliment_list + user_compliment_note
               + user_compliment_plain + user_compliment_cool + user_compliment_funny
               + user_compliment_writer + user_compliment_photos) AS BIGINT) AS total_tips
    FROM reviewers GROUP BY 1
), items AS (
    SELECT regexp_replace(unnest(string_split(checkin_dates, ',')), '^\\s+|\\s+$', '', 'g') AS item
    FROM (SELECT DISTINCT business_id, checkin_dates FROM checkins)
), years AS (
    SELECT CAST(year(try_strptime(item, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS y, count(*) AS n
    FROM items
    WHERE regexp_matches(item, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    GROUP BY 1
)
SELECT c.join_year, c.new_users, c.total_reviews, c.elite_users, c.total_tips,
       CAST(coalesce(y.n, 0) AS BIGINT) AS total_checkins
FROM cohorts c LEFT JOIN years y ON c.join_year = y.y ORDER BY 1
"""

USER_REPORT_JOB_SQL = report_counts_sql(
    {
        "users_joined_per_year": USERS_JOINED_PER_YEAR_SQL,
        "top_reviewers": TOP_REVIEWERS_SQL,
        "top_users_by_fans": TOP_USERS_BY_FANS_SQL,
        "elite_share_per_year": ELITE_SHARE_PER_YEAR_SQL,
        "silent_share_per_year": SILENT_SHARE_PER_YEAR_SQL,
        "yearly_activity": YEARLY_ACTIVITY_SQL,
    }
)


def _u(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "reviewers")


def users_joined_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.users_joined_per_year(_u(spark, folder))


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_reviewers(_u(spark, folder))


def top_users_by_fans(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_users_by_fans(_u(spark, folder))


def elite_share_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.elite_share_per_year(_u(spark, folder))


def silent_share_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.silent_share_per_year(_u(spark, folder))


def yearly_activity(spark: SparkSession, folder: str) -> DataFrame:
    events = checkin_ops.checkin_events(table(spark, folder, "checkins"))
    return ops.yearly_activity(_u(spark, folder), checkin_ops.checkins_per_year(events))


def user_report_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write every member result as a table named after its query; one row per table."""
    users = _u(spark, folder).cache()
    events = checkin_ops.checkin_events(table(spark, folder, "checkins"))
    results = {
        "users_joined_per_year": ops.users_joined_per_year(users),
        "top_reviewers": ops.top_reviewers(users),
        "top_users_by_fans": ops.top_users_by_fans(users),
        "elite_share_per_year": ops.elite_share_per_year(users),
        "silent_share_per_year": ops.silent_share_per_year(users),
        "yearly_activity": ops.yearly_activity(users, checkin_ops.checkins_per_year(events)),
    }
    try:
        return write_result_tables(spark, results, database)
    finally:
        users.unpersist()
