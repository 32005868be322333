"""Streaming jobs: a stopped and restarted stream ends with the batch result, no loss, no repeats."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from domainlex.operators import lexicon
from domainlex.streaming import landed as streams


@pytest.fixture(scope="module")
def landing(sf001):
    """Landed lines cut into three files in landing order; the third repeats lines of the first."""
    table = pq.read_table(os.path.join(sf001, "review_lines.parquet")).sort_by("landed_at")
    n = table.num_rows
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    parts[2] = pa.concat_tables([parts[2], parts[0].slice(0, 25)])
    return folder, parts


def _write(folder, parts, which):
    for i in which:
        pq.write_table(parts[i], os.path.join(folder, f"review_lines-{i}.parquet"))


def test_no_landed_files_is_an_error(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.landed_line_stream(spark, tempfile.mkdtemp(prefix="empty-"))
