"""Temporary Spark session configuration overrides, scoped to a ``with`` block."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Delete a step's shuffle files when it finishes instead of waiting for driver garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_CONF_LOCK = Lock()
# Maps each overridden (session, config key) to its reference count and original value.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}


@contextmanager
def held_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings. Threads share them, so the last context to exit restores them."""

    def update_overrides(delta: int) -> None:
        with _CONF_LOCK:
            for name, value in settings.items():
                ref_count, original = _active_overrides.pop(
                    (spark, name), (0, spark.conf.get(name))
                )
                if ref_count := ref_count + delta:
                    _active_overrides[spark, name] = ref_count, original
                spark.conf.set(name, value if ref_count else original)

    update_overrides(1)
    try:
        yield
    finally:
        update_overrides(-1)
