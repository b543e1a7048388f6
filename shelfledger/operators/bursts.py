"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, when

from shelfledger.functions.clock import epoch_seconds, seconds_between
from shelfledger.operators.joins import join_aggregate


def with_session_start(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the start time of each event's session. Inactivity of ``gap`` or longer ends a session.

    Events in the same ``gap``-sized time bucket always share a session, so the window only processes
    the first and last timestamp of each bucket, however many events a key has.
    """
    gap_seconds = gap // timedelta(seconds=1)
    bucketed_df = events_df.withColumn(
        "_slot", floor(epoch_seconds(col(time_col)) / gap_seconds)
    )
    bounds_df = bucketed_df.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = (
        seconds_between(lag("_last").over(window), col("_first")) < gap_seconds
    )
    marked_df = bounds_df.withColumn(
        "_opening", when(is_same_session, None).otherwise(col("_first"))
    )
    session_starts_df = marked_df.select(
        *keys, "_slot", F.max("_opening").over(window).alias(output_col)
    )
    return join_aggregate(bucketed_df, session_starts_df, [*keys, "_slot"]).drop(
        "_slot"
    )
