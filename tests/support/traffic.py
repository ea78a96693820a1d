"""Collect Spark shuffle and input metrics for a block of code."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def traffic(spark):
    """Yield a counter that is populated on exit with the `shuffled_rows` and `read_rows` of the block's tasks."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                read_rows=stage.inputRecords(),
            )
