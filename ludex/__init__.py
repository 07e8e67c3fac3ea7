"""ludex: a Spark-native analytics engine for game-marketplace listing feeds.

Raw partner feeds are cleaned into one typed catalogue (``ludex.plans.cleaning``),
from which marts and ad-hoc queries are built as DataFrame functions
(``ludex.plans``).  ``ludex.jobs`` exposes every job as a function of
``(spark, tables_dir)``.
"""
