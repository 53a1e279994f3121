"""Spreading numbered units of heavy work evenly over a cluster."""

from pyspark.sql import DataFrame, GroupedData

from coverlens.session import get_shuffle_partitions

# Beyond this many times the session's shuffle partitions, units share tasks in turn.
_MAX_TASK_WAVES = 8


def group_by_task(df: DataFrame, unit: str, units: int) -> GroupedData:
    """Group rows by the expression ``unit``, which counts from 0, and deal the groups out in turn.

    Such groups are few bytes but much arithmetic. Hashing would leave some tasks with several and
    others with none, and adaptive execution would merge them by size.
    """
    tasks = max(
        1, min(units, _MAX_TASK_WAVES * get_shuffle_partitions(df.sparkSession))
    )
    numbered = df.selectExpr(
        "*", f"bigint({unit}) AS _unit", f"int(({unit}) % {tasks}) AS _task"
    )
    return numbered.repartitionById(tasks, "_task").groupBy("_task", "_unit")
