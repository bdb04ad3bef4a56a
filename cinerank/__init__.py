"""cinerank: customer affinity, recommendation and rental analytics on Spark.

The library turns a film-rental log and its catalogue into per-customer
favourite genres and actors, peer comparisons, suggestions of unseen films and
a campaign-ready table with one mailing row per customer, plus the supporting
data-quality, streaming, graph and approximate jobs.  Every job is a plain
DataFrame plan: Catalyst chooses joins, AQE re-plans at run time, and the only
Python that runs inside tasks is vectorised pandas code where Spark has no
built-in operator.
"""

__version__ = "0.1.0"
