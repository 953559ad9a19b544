"""DuckDB SQL for the final results of :mod:`housemill.plans.streams`."""

from housemill.plans.retrieval_sql import NEAREST_LISTINGS

HOURLY_CRAWL_HEALTH = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) FILTER (status = 200) AS succeeded, count(*) FILTER (status = 403) AS blocked,
       fetches - succeeded - blocked AS failed
FROM detail_pages GROUP BY 1
"""

NEIGHBORHOOD_CENTROIDS = """
SELECT city, neighborhood, count(*) AS scrapes, avg(long) AS mean_long, avg(lat) AS mean_lat,
       max(timestamp) AS last_seen
FROM raw_listings WHERE city IS NOT NULL AND neighborhood IS NOT NULL GROUP BY ALL
"""

# For each new id, the stream may emit any one of these rows.
SCRAPES_OF_NEW_IDS = """
SELECT id, link, timestamp FROM raw_listings ANTI JOIN fact_listing USING (id) WHERE id IS NOT NULL
"""

RETRIEVED_LISTINGS = f"""
SELECT message_id, conv_id,
       coalesce(list(id ORDER BY rank) FILTER (id IS NOT NULL), []) AS listing_ids
FROM chat_messages LEFT JOIN ({NEAREST_LISTINGS}) USING (message_id)
WHERE role = 'user' GROUP BY message_id, conv_id
"""
