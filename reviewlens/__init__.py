"""reviewlens: Spark-native analytics over product review logs.

A shop submits a product for review; a reviewer approves or rejects it; the
shop may try again.  The library turns a day-partitioned submission log and a
few daily snapshots into per-product lifecycles, rejection funnels, relisting
and follow-up analyses and reproducible review samples.  Every function maps
DataFrames to a lazy DataFrame, so Catalyst plans the whole job.
"""

from reviewlens.params import RunParams

__all__ = ["RunParams"]
