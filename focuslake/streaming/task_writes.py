"""Streaming job for task write requests."""

from focuslake.plans.cloud import merge_batch
from focuslake.streaming.runner import StreamJob

# Validates each micro-batch against the current cloud_tasks and merges it, like the batch job.
TASK_WRITES = StreamJob("task-writes", "task_writes", merge_batch)
