"""Check-in report and the check-in event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import checkins as ops
from reviewlens.plans.common import report_counts_sql, result_table_name, table, write_result_tables
from reviewlens.sources.stores import catalog_store

# Distinct checkins rows and their trimmed items, shared by the SQL below.
CHECKIN_ITEMS_SQL = """
rows AS (SELECT DISTINCT business_id, checkin_dates FROM checkins),
items AS (
    SELECT business_id, regexp_replace(unnest(string_split(checkin_dates, ',')), '^\\s+|\\s+$', '', 'g') AS raw_item FROM rows
),
events AS (
    SELECT business_id, raw_item,
           CASE WHEN regexp_matches(raw_item, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN try_strptime(raw_item, '%Y-%m-%d %H:%M:%S') END AS checkin_ts
    FROM items
),
counts AS (
    SELECT business_id, CAST(coalesce(sum(len(string_split(checkin_dates, ','))), 0) AS BIGINT) AS checkin_count
    FROM rows GROUP BY business_id
)"""

CHECKIN_EVENTS_SQL = f"WITH {CHECKIN_ITEMS_SQL} SELECT business_id, raw_item, checkin_ts FROM events"

CHECKINS_PER_YEAR_SQL = f"""WITH {CHECKIN_ITEMS_SQL}
SELECT CAST(year(checkin_ts) AS INTEGER) AS year, count(*) AS count FROM events GROUP BY 1
"""

CHECKINS_PER_HOUR_SQL = f"""WITH {CHECKIN_ITEMS_SQL}
SELECT CAST(hour(checkin_ts) AS INTEGER) AS hour, count(*) AS count FROM events GROUP BY 1 ORDER BY 1 NULLS LAST
"""

CHECKINS_PER_CITY_SQL = f"""WITH {CHECKIN_ITEMS_SQL}
SELECT b.city, CAST(coalesce(sum(CASE WHEN b.city IS NOT NULL THEN c.checkin_count ELSE 0 END), 0) AS BIGINT) AS cnt
FROM counts c JOIN businesses b ON c.business_id = b.business_id
GROUP BY b.city ORDER BY cnt DESC, b.city NULLS LAST
"""

CHECKINS_PER_BUSINESS_SQL = f"""WITH {CHECKIN_ITEMS_SQL}
SELECT b.business_id, b.name, c.checkin_count
FROM counts c JOIN businesses b ON c.business_id = b.business_id
ORDER BY c.checkin_count DESC, b.business_id
"""

BUSINESS_PROFILE_SQL = f"""WITH {CHECKIN_ITEMS_SQL}
SELECT b.business_id, b.name, b.city, b.stars, b.review_count,
       CAST(coalesce(c.checkin_count, 0) AS BIGINT) AS checkin_count
FROM businesses b LEFT JOIN counts c ON c.business_id = b.business_id
"""

TOP_MERCHANTS_PER_CITY_SQL = f"""WITH {CHECKIN_ITEMS_SQL},
profile AS (
    SELECT b.business_id, b.name, b.city, b.stars, b.review_count,
           CAST(coalesce(c.checkin_count, 0) AS BIGINT) AS checkin_count
    FROM businesses b LEFT JOIN counts c ON c.business_id = b.business_id
)
SELECT * FROM (
    SELECT city, business_id, name, stars, review_count, checkin_count,
           CAST(row_number() OVER (PARTITION BY city ORDER BY review_count DESC, stars DESC,
                                   checkin_count DESC, business_id) AS INTEGER) AS rank
    FROM profile
) WHERE rank <= 5
"""

CHECKIN_WEEKDAY_HOUR_SQL = f"""WITH {CHECKIN_ITEMS_SQL}
SELECT dayname(checkin_ts) AS day_of_week, CAST(isodow(checkin_ts) AS INTEGER) AS day_order,
       CAST(hour(checkin_ts) AS INTEGER) AS hour, count(*) AS checkins
FROM events WHERE checkin_ts IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 2, 3
"""

CHECKIN_REPORT_JOB_SQL = report_counts_sql(
    {
        "checkins_per_year": CHECKINS_PER_YEAR_SQL,
        "checkins_per_hour": CHECKINS_PER_HOUR_SQL,
        "checkins_per_city": CHECKINS_PER_CITY_SQL,
        "checkins_per_business": CHECKINS_PER_BUSINESS_SQL,
    }
)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return ops.checkin_events(table(spark, folder, "checkins"))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.checkin_counts(table(spark, folder, "checkins"))


def checkin_events(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write the check-in event table and a quarantine of unparsable items; return the events.

    Quarantined rows keep business_id and the raw item so the source can be
    corrected; they stay in the event table with a NULL time as well.
    """
    stored = catalog_store(_events(spark, folder), result_table_name(database, "checkin_events"))
    quarantine = stored.where(F.col("checkin_ts").isNull()).select(
        "business_id", "raw_item", F.lit("time does not parse").alias("reason")
    )
    catalog_store(quarantine, result_table_name(database, "checkin_event_quarantine"))
    return stored


def checkins_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.checkins_per_year(_events(spark, folder))


def checkins_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ops.checkins_per_hour(_events(spark, folder))


def checkins_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return ops.checkins_per_city(_counts(spark, folder), table(spark, folder, "businesses"))


def checkins_per_business(spark: SparkSession, folder: str) -> DataFrame:
    return ops.checkins_per_business(_counts(spark, folder), table(spark, folder, "businesses"))


def business_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.business_profile(table(spark, folder, "businesses"), _counts(spark, folder))


def top_merchants_per_city(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Rank each city's businesses, keep five per city and write the ranking as a table."""
    profile = ops.business_profile(table(spark, folder, "businesses"), _counts(spark, folder))
    return catalog_store(ops.top_merchants_per_city(profile), result_table_name(database, "top_merchants_per_city"))


def checkin_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ops.checkin_weekday_hour(_events(spark, folder))


def checkin_report_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write check-ins per year, hour, city and business as tables; one row per table."""
    events = _events(spark, folder).cache()
    counts = _counts(spark, folder).cache()
    business = table(spark, folder, "businesses")
    results = {
        "checkins_per_year": ops.checkins_per_year(events),
        "checkins_per_hour": ops.checkins_per_hour(events),
        "checkins_per_city": ops.checkins_per_city(counts, business),
        "checkins_per_business": ops.checkins_per_business(counts, business),
    }
    try:
        return write_result_tables(spark, results, database)
    finally:
        events.unpersist()
        counts.unpersist()
