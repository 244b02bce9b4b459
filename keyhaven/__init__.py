"""keyhaven: a Spark-native data engine for a residential brokerage.

It turns a raw listing and deal feed into typed brokerage tables, checks those
tables for integrity, derives the rows that follow from captured changes, and
answers business reports on pricing, rentals, agents, offices, marketing and
revenue.  Every job is a DataFrame transformation built from Spark's own
functions, so Catalyst plans it and the cluster runs it.
"""

from keyhaven.session import DEFAULT_AS_OF, build_session, checkpoint_dir

__all__ = ["DEFAULT_AS_OF", "build_session", "checkpoint_dir"]
