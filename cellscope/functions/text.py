"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_suffix(col: Column | str, segments: int = 1) -> Column:
    """The last ``segments`` '-'-separated parts of an identifier.

    ``segments=1`` turns a tracking area identity ``MCC-MNC-TAC`` into its
    area code; ``segments=2`` turns a global cell id ``MCC-MNC-eNB-cell``
    into the short ``eNB-cell`` form used by measurement reports. Text with
    fewer separators is returned whole; null stays null.
    """
    return F.substring_index(F.col(col) if isinstance(col, str) else col, "-", -segments)


def salted_key(bucket: int, epoch_ms: int) -> str:
    """Row-key prefix of one salt bucket and instant: ``hbaseNN-<epoch ms>``
    with a two-digit, zero-padded bucket number."""
    return f"hbase{bucket:02d}-{epoch_ms}"
