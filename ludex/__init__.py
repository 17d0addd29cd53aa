"""ludex: game-catalogue analytics on Spark.

Landed API responses (application lists, game details, player statistics) flow
through immutable layers:

    landed -> stored documents -> collection -> normalised tables
           -> cleaned report tables -> rankings, distributions, trends

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune, push down and pipeline the whole
chain.  ``ludex.plans.catalogue.Catalogue`` wires the layers together for one
folder of landed tables; ``ludex.plans.jobs`` holds the writing jobs and
``ludex.streaming`` the incremental collectors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
