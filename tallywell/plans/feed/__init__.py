"""News feed and messenger: activity mart, KPIs, audience flow and drop alerts."""

# Dataset names for the two services, in the argument order that functions expect.
LOGS = ("feed_actions", "message_actions")
