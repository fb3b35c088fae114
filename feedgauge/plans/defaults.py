"""Default job parameters for trial runs. Scheduled runs pass their own dates."""

from datetime import date, datetime, timezone

RUN_DATE = date(2025, 1, 11)
NOW = datetime(2025, 1, 11, 16, 5, tzinfo=timezone.utc)

# The A/A test week (same feed for all groups) and the recommendation A/B test that followed it.
AA_START = date(2024, 10, 18)
AA_END = date(2024, 10, 24)
AB_START = date(2024, 10, 25)
AB_END = date(2024, 10, 31)
CONTROL_GROUP, TEST_GROUP = 1, 2

# The forecast training window, and the period within it with uplift from the flash mob campaign.
HISTORY_START = date(2024, 9, 28)
HISTORY_END = date(2024, 12, 12)
CAMPAIGN_START = date(2024, 11, 8)
CAMPAIGN_END = date(2024, 11, 19)
# Campaign entries closed a few days before the uplift ended.
ENTRIES_END = date(2024, 11, 14)
HORIZON_DAYS = 30

SEED = 42
