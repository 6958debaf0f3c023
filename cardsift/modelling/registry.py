"""Model registry that tracks the deployed model's versions and which one is active."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from cardsift.sources.files import HadoopPath
