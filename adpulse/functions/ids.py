"""Stable 64-bit event ids derived from a record's position in the topic.

A record is identified by (topic, partition, offset), so its id is packed from
those values alone. It is the same on every run, restart, replay and batch
split, needs no coordination between tasks (unlike a global row number), and
two records can never share an id (unlike a hash).

Bit layout of the non-negative bigint::

    [1 sign bit = 0][7 bits topic code][16 bits partition][40 bits offset]

Offsets up to 2**40 - 1 (about 1.1e12 per partition) and partitions up to
65,535 fit. A bronze table usually holds one topic, whose code is 0; callers
that land several topics in one table pass a mapping topic -> code. A record
outside these ranges fails the job instead of silently sharing an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_BITS = 40
PARTITION_BITS = 16
TOPIC_BITS = 7


#: Codes used when the caller gives none; other topics need their own.
DEFAULT_TOPIC_CODES = {"ad_events": 0}


def event_id(topic: Column, partition: Column, offset: Column,
             topic_codes: dict[str, int] | None = None) -> Column:
    """Pack (topic, partition, offset) into one bigint id.

    ``topic_codes`` gives every topic its own number, so ids of different
    topics never meet; a record of a topic without a number is an error.
    """
    code = F.lit(None).cast("bigint")
    for name, value in (topic_codes or DEFAULT_TOPIC_CODES).items():
        if not 0 <= value < (1 << TOPIC_BITS):
            raise ValueError(f"topic code {value} out of range")
        code = F.when(topic == F.lit(name), F.lit(value).cast("bigint")
                      ).otherwise(code)
    in_range = (
        code.isNotNull()
        & partition.between(0, (1 << PARTITION_BITS) - 1)
        & offset.between(0, (1 << OFFSET_BITS) - 1))
    packed = (F.shiftleft(code, OFFSET_BITS + PARTITION_BITS)
              .bitwiseOR(F.shiftleft(partition.cast("bigint"), OFFSET_BITS))
              .bitwiseOR(offset.cast("bigint")))
    return F.when(in_range, packed).otherwise(F.raise_error(F.concat(
        F.lit("record position cannot be packed into an event id: "),
        F.coalesce(topic, F.lit("NULL")), F.lit("/"),
        F.coalesce(partition.cast("string"), F.lit("NULL")), F.lit("/"),
        F.coalesce(offset.cast("string"), F.lit("NULL"))))).cast("bigint")
