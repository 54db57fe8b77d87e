"""Writing jobs delete their intermediate tables."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from hydrotidy.session import cut_lineage, ensure_checkpoint_dir, leaves_only_outputs


def tables(spark) -> set[str]:
    return set(os.listdir(urlparse(ensure_checkpoint_dir(spark)).path))


def test_only_the_report_stays(spark):
    @leaves_only_outputs
    def job(spark, fail):
        """A made-up job whose report still reads an intermediate table."""
        rows = cut_lineage(cut_lineage(spark.range(5)).where("id > 1"))
        if fail:
            raise ValueError("made up")
        return rows.groupBy().count()

    before = tables(spark)
    assert job(spark, False).first()[0] == 3
    assert len(tables(spark) - before) == 1
    before = tables(spark)
    with pytest.raises(ValueError, match="made up"):
        job(spark, True)
    assert tables(spark) == before
