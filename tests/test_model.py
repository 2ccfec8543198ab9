"""Boosted-tree training on the sample table: held-out quality, reload and round choice."""

import pytest
from quillspark.plans import model as plans


def test_text_values_fail_the_job_by_default(spark, sf):
    with pytest.raises(Exception, match="sparse value is not a number"):
        plans.model_job(spark, sf, max_rounds=1)
