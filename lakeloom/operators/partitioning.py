"""Input balancing for row-heavy steps (parsing, regexes, Python per batch).

A scan gets one task per file split, so a small table stored as one file is read by a single
task, and every expensive step that follows runs there. Large inputs have splits enough, and
dealing their rows anew would cost a shuffle. So nothing is dealt unless the session asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LEAST_TASKS = "spark.lakeloom.leastInputTasks"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many tasks as the session sets with ``LEAST_TASKS``, if it has fewer."""
    wanted = int(df.sparkSession.conf.get(LEAST_TASKS, "0"))
    return df.repartition(wanted) if wanted and df.rdd.getNumPartitions() < wanted else df
