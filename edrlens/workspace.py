"""Where jobs put the tables and checkpoints they create.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the context's checkpoint directory). Only when neither is set, as in a local
session, the session's warehouse folder is used and registered as checkpoint
directory. On a cluster, a warehouse on the driver's own disk is refused. Each run gets a fresh sub-folder, so reruns never collide.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if context is not None and not context.master.startswith("local") and warehouse.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    fallback = f"{warehouse}/_edrlens_checkpoints"
    if context is not None:
        context.setCheckpointDir(fallback)
    return fallback


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/edrlens-runs/{name}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, name: str, database: str | None = None) -> str:
    """The database that a run of job ``name`` writes to.

    That is ``database``, created if need be, so that later runs find its tables; by default it is
    a new one, stored in a fresh run folder.
    """
    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        return database
    safe = re.sub(r"[^a-z0-9_]", "_", name.lower())
    db = f"edrlens_{safe}_{uuid.uuid4().hex[:12]}"
    location = new_run_dir(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db
