"""Every library module imports on its own, without the entry module or its helpers."""

from __future__ import annotations

import os
import subprocess
import sys

import tickflow

CHECK = """
import importlib, pkgutil, sys
import tickflow
names = [m.name for m in pkgutil.walk_packages(tickflow.__path__, "tickflow.")]
for name in names:
    importlib.import_module(name)
assert len(names) > 20, names
assert "_checks" not in sys.modules
assert "__spark_entry__" not in sys.modules
"""


def test_library_modules_import_alone():
    root = os.path.dirname(os.path.dirname(os.path.abspath(tickflow.__file__)))
    done = subprocess.run([sys.executable, "-c", CHECK], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
