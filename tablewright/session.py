"""Where jobs keep their state: databases, stream checkpoints and staging.

Stateful jobs (tables that are loaded run after run, stream checkpoints,
staged batches) need a folder every executor can reach. On a cluster that is
the shared folder named by ``spark.checkpoint.dir``; the library reads it from
the session and only sets one when the session has none (local runs, tests).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_NAME_OK = re.compile(r"[^a-z0-9_]")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job state, from ``spark.checkpoint.dir``.

    When a local session names none, a folder under the session's warehouse
    directory is used and recorded as the checkpoint directory, so that
    ``DataFrame.checkpoint`` and the stored tables land side by side. On a
    cluster that folder might lie on one machine only, so it is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    chosen = f"{warehouse}/_tablewright_state"
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def job_database(spark: SparkSession, job: str) -> str:
    """Create a fresh database for one run of a stateful job and return its name.

    Its location is a new folder under the shared state folder, so two runs
    of the same job never see each other's tables.
    """
    clean = _NAME_OK.sub("_", job.lower())
    name = f"tw_{clean}_{unique_suffix()}"
    location = f"{shared_dir(spark)}/databases/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder path (not created) under the shared state folder."""
    clean = _NAME_OK.sub("_", job.lower())
    return f"{shared_dir(spark)}/jobs/{clean}-{unique_suffix()}"

