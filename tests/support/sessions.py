from contextlib import contextmanager

from playledger.operators.skew import ROWS_PER_TASK_SETTING

# Force large-scale code paths on small tables: disable broadcast joins, salt keys and split groups.
LARGE_SCALE_SETTINGS = {
    ROWS_PER_TASK_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Reduce the fixed overhead of thousands of tiny Spark jobs without changing their query plans.
SMALL_DATA_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
    "spark.default.parallelism": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.sql.artifact.isolation.enabled": "false",
}


def make_isolated_session(spark, settings):
    """Create a separate session so that its settings do not affect concurrent jobs."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def changed_settings(spark, settings):
    """Temporarily override session settings and restore the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
