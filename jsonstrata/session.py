"""Session settings the jobs rely on.

The jobs never create a session themselves; they receive one.  ``configure``
applies the few settings whose defaults would change results, and
``checkpoint_root`` finds the shared folder used to cut long lineages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that change results, not only speed.
RESULT_SETTINGS = {
    # Bodies with a repeated key are still valid JSON; keep them parseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only help speed; applied when the session has no value of its own.
SPEED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on and return the session."""
    for key, value in RESULT_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in SPEED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir`` (or the context already has
    a checkpoint folder).  When neither is set, a ``_checkpoints`` folder under
    the session's warehouse directory
    (``spark.sql.warehouse.dir``, also shared by the cluster) is used and
    recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
