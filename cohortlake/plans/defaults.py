"""Default run parameters of the jobs.

``AS_OF`` stands in for the clock: every job takes it as an argument, so a
run is repeatable and a backfill is the same code with another date. The
other values are business constants of the app family.
"""

import datetime as dt

# The run's "now" (UTC wall time): the day after the last full event day.
AS_OF = dt.datetime(2025, 7, 1)

# Billing feeds switch from the legacy to the current delivery on this date.
BILLING_CUTOVER = dt.date(2024, 7, 1)

# Product identifiers of Android subscriptions start with this prefix.
ANDROID_PRODUCT_PREFIX = "android."

# Store test purchases carry original transaction ids starting with this prefix.
TEST_PURCHASE_PREFIX = "1000000"

# Placeholder ids that attribution records carry when the ad is unknown.
PLACEHOLDER_CAMPAIGN_ID = 1234567890
PLACEHOLDER_ADGROUP_ID = 1234567890
PLACEHOLDER_KEYWORD_ID = 12323222

# The seven apps of the family, as labelled in the event log.
APPS = ["photo_ios", "photo_android", "story_ios", "story_android", "selfie_ios", "video_ios", "text_ios"]
