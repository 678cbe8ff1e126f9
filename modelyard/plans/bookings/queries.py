"""Booking queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.encoders import (
    add_class_weights,
    fit_vocabularies,
    label_encode,
    collect_levels,
)
from modelyard.operators.joins import lookup_join
from modelyard.operators.reshape import target_count_pivot
from modelyard.session import run_concurrently
from modelyard.sources.scratch import Stored, materialize, scratch_path
from modelyard.sources.tables import read_table
from modelyard.sources.versions import VersionedFolder
