"""Arrays of bounded size that every task maps into memory instead of holding a copy."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def share_array(spark: SparkSession, values: np.ndarray) -> str:
    """Hands an array to all executors, later ones included, and returns its name."""
    name = f"{uuid.uuid4().hex}.npy"
    # Spark serves the file from its own folder on the driver and removes that when it stops.
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    np.save(path, values)
    spark.sparkContext.addFile(path)
    return name


def shared_array(name: str) -> np.ndarray:
    """In a task: the array of that name."""
    return np.load(SparkFiles.get(name), mmap_mode="r")
