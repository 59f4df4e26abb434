"""Job logging in the line format parsed by tillstream.plans.job_logs. Timestamps are in UTC."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

_ROOT_LOGGER_NAME = "tillstream"


def get_job_logger(name: str) -> logging.Logger:
    return logging.getLogger(f"{_ROOT_LOGGER_NAME}.{name}")


@contextmanager
def _attach_handler(logger: logging.Logger, handler: logging.Handler) -> Iterator[None]:
    formatter = logging.Formatter("%(asctime)s %(levelname)s %(name)s %(message)s")
    formatter.converter = time.gmtime
    handler.setFormatter(formatter)
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)
        logger.setLevel(previous_level)
        handler.close()


@contextmanager
def log_to_console() -> Iterator[None]:
    """Write all job logs to the console while the context is active."""
    with _attach_handler(logging.getLogger(_ROOT_LOGGER_NAME), logging.StreamHandler()):
        yield


@contextmanager
def log_to_file(job: str, folder: str) -> Iterator[None]:
    """Append a job's logs to `<folder>/<job>.log` while the context is active."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    with _attach_handler(
        get_job_logger(job),
        logging.FileHandler(Path(folder) / f"{job}.log", encoding="utf-8"),
    ):
        yield
