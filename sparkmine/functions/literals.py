"""Helpers for embedding small lookup tables in expressions as literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a single ``data_type`` literal from nested lists and dicts, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
