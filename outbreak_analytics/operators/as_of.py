"""As-of join: the most recent value up to a date, however long ago it was reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_value_as_of(
    probes: DataFrame, facts: DataFrame, by: Sequence[str], date: str, value: str, name: str | None = None
) -> DataFrame:
    """Adds to each row of ``probes`` the latest non-NULL ``value`` of ``facts`` up to its ``date``, and its age in days.

    Both sides are put into one sequence per key, in which every probe takes
    the value last seen before it.  So each side is shuffled and sorted once,
    however many probes there are, and no probe is compared with a whole
    history.  The added columns ``name`` and ``<name>_age`` are NULL where there
    is no earlier value.  Of several values on one date the largest counts.
    Rows without a date find nothing; keys are compared exactly and a NULL key
    equals another.
    """
    name = name or value
    own = [c for c in probes.columns if c not in (*by, date)]
    seen = facts.where(F.col(value).isNotNull() & F.col(date).isNotNull()).groupBy(*by, date).agg(F.max(value).alias("seen"))
    seen = seen.select(*by, date, F.struct(F.col(date).alias("day"), F.col("seen").alias("value")).alias("seen"))
    asked = probes.select(*by, date, F.struct(F.lit(True).alias("asked"), *own).alias("probe"))
    both = asked.unionByName(seen, allowMissingColumns=True)
    # A value of the same day comes before the probes of that day.
    earlier = Window.partitionBy(*by).orderBy(date, F.col("probe").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.select(*by, date, "probe", F.last("seen", ignorenulls=True).over(earlier).alias("seen"))
    return found.where("probe.asked").select(
        *by, date, *[F.col(f"probe.`{c}`") for c in own], F.col("seen.value").alias(name),
        F.datediff(date, "seen.day").cast("long").alias(f"{name}_age"),
    )
