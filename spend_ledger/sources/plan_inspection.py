"""Inspect a Spark query plan without executing the query."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from spend_ledger.errors import ScanTooLarge

# Plan nodes that allow a SELECT to run a shell command or call a Java method.
_EXTERNAL_CODE_CLASSES = (
    "org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation",
    "org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection",
    "org.apache.spark.sql.catalyst.expressions.TryReflect",
)


def calls_external_code(query_df: DataFrame) -> bool:
    """Return True if the query runs a script or calls a Java method, either of which could modify data."""
    plan_json = query_df._jdf.queryExecution().analyzed().toJSON()
    return any(
        f'"class":"{class_name}"' in plan_json for class_name in _EXTERNAL_CODE_CLASSES
    )


def estimate_scan_bytes(query_df: DataFrame) -> int:
    """Estimate the on-disk size of the files the query would scan after partition pruning.

    This is an upper bound: each file's full size is counted once per scan.
    """
    execution = query_df._jdf.queryExecution()
    session_state = execution.sparkSession().sessionState()
    subqueries = _iter_scala_seq(execution.optimizedPlan().subqueriesAll())
    executions = [
        execution,
        *(
            session_state.executePlan(subquery, execution.mode())
            for subquery in subqueries
        ),
    ]
    return sum(
        _get_leaf_scan_bytes(leaf)
        for qe in executions
        for leaf in _iter_scala_seq(qe.sparkPlan().collectLeaves())
    )


def enforce_scan_budget(query_df: DataFrame, max_bytes: int) -> int:
    """Return the estimated scan size, or raise `ScanTooLarge` if it exceeds `max_bytes`."""
    scan_bytes = estimate_scan_bytes(query_df)
    if scan_bytes > max_bytes:
        raise ScanTooLarge(
            f"the query would read {scan_bytes} bytes, and {max_bytes} are allowed"
        )
    return scan_bytes


def _get_leaf_scan_bytes(leaf: JavaObject) -> int:
    class_name = leaf.getClass().getSimpleName()
    if class_name == "FileSourceScanExec":
        return leaf.selectedPartitions().totalFileSize()
    if class_name == "BatchScanExec":
        return int(
            leaf.logicalLink().get().collectLeaves().head().stats().sizeInBytes()
        )
    return 0


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
