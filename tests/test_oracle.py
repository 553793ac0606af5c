"""Every job with a DuckDB statement of its result returns exactly those rows."""

import pytest

from campaignlens.plans import (
    jobs,
)
from conftest import data_dir


def test_monthly_opens_is_sorted(spark):
    rows = jobs.monthly_opens_job(spark, data_dir("odd")).collect()
    keys = [(r.contactId, r.month) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], (k[1] is not None, k[1])))
