"""mercato: a Spark-native ELT and analytics engine for a marketplace's shop orders.

Landed text copies of shop tables (Bronze) are typed, deduplicated and checked into
Silver with a Quarantine, then shaped into a star schema and a daily revenue report
(Gold). Every step is a DataFrame transformation that handles one business date or a
whole backfill range in a single Spark job and is safe to rerun.
"""

__version__ = "0.1.0"
