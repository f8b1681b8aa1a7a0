"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, struct

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import checkpoint


def asof_join(
    df: DataFrame, events: DataFrame, on: Sequence[str], time_col: str, payload: Column
) -> DataFrame:
    """Add `match`, a struct of the `time` and `payload` of the latest event at or before each row.

    Timestamp ties are broken by the smallest payload. `match` is null if there is no such event, or
    if the row's join key or timestamp is null. `df` is read several times.

    Rows are never joined directly to events. Both are reduced to one entry per key and timestamp
    and unioned into a timeline, which is scanned with a window partitioned by key and day. A second
    window over one entry per day forward-fills the latest event into later days. A hot key is
    therefore spread over as many tasks as it has days.
    """
    timeline_keys = [*on, time_col]
    probes = df.select(*timeline_keys).dropna()
    relevant_events = lookup_join(
        events.dropna(subset=timeline_keys),
        probes.select(*on).distinct(),
        on,
        "left_semi",
    )
    event_structs = relevant_events.select(
        *timeline_keys,
        struct(col(time_col).alias("time"), payload.alias("payload")).alias("_event")
    )
    timeline = checkpoint(
        event_structs.unionByName(probes, allowMissingColumns=True)
        .groupBy(*timeline_keys)
        .agg(F.min("_event").alias("_event"), bool_or(isnull("_event")).alias("_asked"))
        .withColumn("_day", col(time_col).cast("date"))
    )

    day_window = Window.partitionBy(*on).orderBy("_day")
    prior_days_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    forward_filled = (
        timeline.groupBy(*on, "_day")
        .agg(F.max("_event").alias("_event"), bool_or("_asked").alias("_asked"))
        .withColumn("_carried", F.max("_event").over(prior_days_window))
        .filter("_asked")
        .select(*on, "_day", "_carried")
    )
    same_day_event = F.max("_event").over(
        Window.partitionBy(*on, "_day").orderBy(time_col)
    )
    matches = (
        timeline.join(forward_filled, [*on, "_day"])
        .withColumn("match", coalesce(same_day_event, "_carried"))
        .filter("_asked AND match IS NOT NULL")
        .select(*timeline_keys, "match")
    )
    return lookup_join(df, matches, timeline_keys, "left").select(*df.columns, "match")
