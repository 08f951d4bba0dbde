"""Session settings the library relies on, and where jobs keep durable state.

Every job calls :func:`configure` before building its plan:

* ``spark.sql.session.timeZone = UTC`` so that timestamps print and compare in UTC.
* ``spark.sql.variant.allowDuplicateKeys = true`` so that a JSON object with a repeated key
  parses, the last occurrence winning, instead of being rejected.

Streaming checkpoints and materialised intermediate tables live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's semantics depend on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: durable state must not fall back to a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs need a shared folder for checkpoints"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    For a table that several branches of a plan read: its work is done once, and a lost executor
    does not repeat it.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to executors.

    Functions given to ``applyInPandas`` are then self-contained, and executors need not have
    this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
