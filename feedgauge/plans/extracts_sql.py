"""DuckDB reference queries for the extract jobs."""

from feedgauge.plans.common_sql import VIEWS_LIKES, WITH_LOGS
from feedgauge.plans.experiments_sql import USER_HASHES

FEED_LOG = f"{WITH_LOGS} SELECT * FROM feed"
MESSAGE_LOG = f"{WITH_LOGS} SELECT * FROM msg"
COMBINED_LOG = f"{WITH_LOGS} SELECT * FROM logs"
YESTERDAY_FEED = f"{FEED_LOG} WHERE event_date = '2025-01-10'"
MESSAGES_BETWEEN = (
    f"{MESSAGE_LOG} WHERE event_date BETWEEN '2024-10-25' AND '2024-10-31'"
)
MONITORED_FEED = (
    f"{FEED_LOG} WHERE time >= '2025-01-10' AND time < '2025-01-11 16:00:00'"
)
FEED_OF_GROUPS = f"{FEED_LOG} WHERE exp_group IN (1, 2)"
HEAVY_VIEWERS = f"{WITH_LOGS} SELECT user_id, {VIEWS_LIKES} FROM feed GROUP BY user_id HAVING views >= 30"
USER_BUCKETS = f"{WITH_LOGS}, {USER_HASHES} SELECT user_id, bucket_no FROM user_hashes"

MESSAGE_EDGES = f"""{WITH_LOGS}
SELECT user_id AS sender_id, receiver_id, time AS sent_at, 1 AS weight FROM msg WHERE receiver_id IS NOT NULL
"""

SINGLE_SERVICE_USERS = f"""{WITH_LOGS}
SELECT user_id, min(service) AS service FROM logs GROUP BY user_id HAVING count(DISTINCT logs.service) = 1
"""

SENDERS_IN_FEED = f"""{WITH_LOGS}
SELECT user_id, {VIEWS_LIKES} FROM feed WHERE user_id IN (SELECT user_id FROM msg) GROUP BY user_id
"""

POST_REACTIONS = f"""{WITH_LOGS}
SELECT post_id, author_id, {VIEWS_LIKES}
FROM (SELECT DISTINCT post_id, author_id FROM posts) LEFT JOIN feed USING (post_id) GROUP BY ALL
"""
