"""Every module imports without a Spark session (no column built at import time)."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import drivelake


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(drivelake.__path__, "drivelake.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    root = os.path.dirname(os.path.dirname(os.path.abspath(drivelake.__file__)))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True,
                          timeout=300, cwd=root)
    assert done.returncode == 0, done.stderr[-2000:]
    assert len(names) > 15
