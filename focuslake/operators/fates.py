"""Task outcome probabilities, modeling each user's quadrant moves as an absorbing Markov chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.contract import QUADRANTS
from focuslake.functions.columns import first_matching_label, alias_columns, make_struct
from focuslake.functions.events import is_type

# "stuck" absorbs tasks in quadrants from which neither "done" nor "deleted" is reachable.
_ABSORBING_STATES = ("done", "deleted", "stuck")


def _transition_column_name(origin: str, target: str) -> str:
    return f"{origin}_to_{target}"


def compute_outcome_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probabilities that a task ends up done or deleted, per user and quadrant.

    Each user's transition counts are aggregated into one row. The chain is then solved exactly,
    without iteration, by eliminating one quadrant at a time (Grassmann-Taksar-Heyman state
    reduction). The algorithm is subtraction-free, so unreachable outcomes get exactly 0.
    """
    transitions = _count_transitions(events)
    for index, quadrant in enumerate(QUADRANTS):
        targets = (*QUADRANTS[index + 1 :], *_ABSORBING_STATES)
        transitions = transitions.withColumns(
            _normalize_exit_weights(quadrant, targets)
        )
        transitions = transitions.withColumns(_eliminate_state(quadrant, targets))

    outcomes = [
        make_struct(
            quadrant=quadrant,
            steps_out=F.col(f"{quadrant}_steps"),
            p_done=F.col(_transition_column_name(quadrant, "done")),
            p_deleted=F.col(_transition_column_name(quadrant, "deleted")),
        )
        for quadrant in QUADRANTS
    ]
    # Clamp the probabilities, since floating-point error can push a sum slightly above 1.
    p_done = F.least("p_done", F.lit(1.0))
    return transitions.select("user_id", F.inline(F.array(*outcomes))).withColumns(
        {"p_done": p_done, "p_deleted": F.least("p_deleted", 1 - p_done)}
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    terminal_conditions = {
        "done": is_type("task_completed"),
        "deleted": is_type("task_deleted"),
    }
    target = first_matching_label(terminal_conditions).when(
        is_type("task_moved"), F.col("quadrant")
    )
    origin = F.when(target.isNotNull(), F.coalesce("from_quadrant", "quadrant"))
    counts = events.groupBy(
        "user_id", origin.alias("origin"), target.alias("target")
    ).count()

    sums = {}
    for quadrant in QUADRANTS:
        sums[f"{quadrant}_steps"] = F.expr(f"sum(if(origin = '{quadrant}', count, 0))")
        for state in (*QUADRANTS, *_ABSORBING_STATES):
            condition = f"origin = '{quadrant}' and target = '{state}'"
            sums[_transition_column_name(quadrant, state)] = F.expr(
                f"double(sum(if({condition}, count, 0)))"
            )
    return counts.groupBy("user_id").agg(*alias_columns(sums))


def _normalize_exit_weights(
    quadrant: str, targets: tuple[str, ...]
) -> dict[str, Column]:
    """Normalize the quadrant's outgoing weights to sum to 1. Self-loops do not affect outcomes."""
    total = " + ".join(_transition_column_name(quadrant, target) for target in targets)
    return {
        _transition_column_name(quadrant, target): F.coalesce(
            F.expr(f"try_divide({_transition_column_name(quadrant, target)}, {total})"),
            F.lit(1.0 if target == "stuck" else 0.0),
        )
        for target in targets
    }


def _eliminate_state(quadrant: str, targets: tuple[str, ...]) -> dict[str, Column]:
    """Redistribute the quadrant's incoming weights to its targets by transition probability."""
    return {
        _transition_column_name(origin, target): F.expr(
            f"{_transition_column_name(origin, target)} + {_transition_column_name(origin, quadrant)} * {_transition_column_name(quadrant, target)}"
        )
        for origin in QUADRANTS
        if origin != quadrant
        for target in targets
    }
