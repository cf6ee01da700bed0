"""Shard-day ranges that the scheduled rating jobs cover."""

# The month of page views behind view ratings and co-view ratings.
VIEW_MONTH = ("2026-04-01", "2026-04-30")
# The week of order lines behind order ratings.
ORDER_WEEK = ("2026-04-01", "2026-04-07")
# Days after the training month whose purchases judge the recommendations.
PURCHASE_DAYS = ("2026-05-01", "2026-05-05")
