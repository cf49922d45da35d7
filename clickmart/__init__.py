"""Spark-native clickstream analytics for web-shop event exports.

The package turns nested tag-manager event exports into a flat star schema
(events, event items, users, items), derives sessions, orders and marketing
touchpoints from it, and computes the marts a commerce analytics team reads:
funnels, attribution, lifetime value, cohorts, RFM and device segments,
per-user behavioural features, data-quality checks and schema contracts.

Every operator is a plain ``DataFrame -> DataFrame`` function, so Catalyst
plans each mart end to end; nothing passes through the Python driver.
"""

__version__ = "0.1.0"
