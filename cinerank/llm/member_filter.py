"""A compact filter of ids, which keeps rows that match nothing out of a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One bit an id in 8 MB: three in a hundred other ids pass beside two million members.
SLOTS = 1 << 26


def slot_of(ids: Column) -> Column:
    """Where the filter keeps the bit of an id."""
    return F.pmod(F.xxhash64(ids), F.lit(SLOTS))


@dataclass
class MemberFilter:
    """Tells of an id's slot whether the id may be a member: true for every member and for few others.

    The filter has a fixed size.  Far more members than it has slots for fill
    it up; it then lets everything pass, so what follows it has to be exact by
    itself.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, members: DataFrame, id_col: str) -> MemberFilter:
        slot = slot_of(F.col(id_col))
        words = members.select(F.floor(slot / 64).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")).alias("bit"))
        set_words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # SLOTS / 64 rows at most
        bits = np.zeros(SLOTS // 64, np.int64)
        bits[set_words["word"].to_numpy()] = set_words["bits"].to_numpy()
        return cls(bits)

    def may_hold(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 6] >> (slots & 63) & 1).astype(bool)
