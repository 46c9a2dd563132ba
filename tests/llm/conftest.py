from hypothesis import HealthCheck, settings

# Use deterministic examples and disable timing checks so results don't depend on machine load.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
