"""Spark jobs for the event logs, devices and cloud tables of a task planner with a focus timer."""

__version__ = "0.1.0"
