"""Spark jobs for a retail back office.

Two workloads share this package:

* duty-drawback export claims: trace serialised items that left the country
  to the customs entry they were imported on, and keep a quarterly claim
  file in which no item is claimed twice (``dutyrisk.plans.drawback``);
* fraud and chargeback calibration: order acceptance by fraud-score band,
  monthly chargeback cost beside order volume, and per-chargeback exposure
  (``dutyrisk.plans.calibration``).

Every operator is a function from DataFrames to a DataFrame built from
native Spark expressions, so Catalyst plans the whole job.
"""

__all__ = ["config"]
