"""Enrichment of change-data-capture transaction feeds with customer data.

:func:`enrich` is the entry point for embedding the job: two typed inputs in, one
enriched table out, batch or streaming alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_GRACE_MS = 5_000
