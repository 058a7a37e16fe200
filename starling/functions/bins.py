"""Right-closed histogram bins centred on multiples of the bin width.

For width ``w`` and smallest value ``lo_min``::

    origin = w/2 + floor((lo_min - w/2) / w) * w
    bin    = greatest(0, ceil((x - origin) / w - 1e-8) - 1)
    lo     = origin + bin * w,  hi = lo + w

The 1e-8 guard puts values that sit on an edge into the bin on their left,
so the smallest value lands in bin 0 even when it is itself an edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_TOLERANCE = 1e-8


def bin_origin(width: float, minimum: float) -> float:
    return width / 2 + math.floor((minimum - width / 2) / width) * width


def bin_index(x: Column, width: float, origin: float) -> Column:
    raw = F.ceil((x - F.lit(origin)) / F.lit(width) - F.lit(EDGE_TOLERANCE)) - 1
    return F.greatest(F.lit(0), raw).cast("int")
