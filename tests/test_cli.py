"""The command line lists jobs, runs one and stores its result."""

from __future__ import annotations

import os

from drivelake.__main__ import main
from drivelake.sources import lake


def test_list_and_run(spark, sf0001, scratch, capsys):
    main(["list"])
    listed = capsys.readouterr().out
    assert "detections_by_location:" in listed and "silver_tables" not in listed
    out = os.path.join(scratch, "by_location")
    main(["job", "detections_by_location", "--data", sf0001, "--out", out])
    assert "rows written" in capsys.readouterr().out
    assert lake.read_table(spark, out).count() >= 1
