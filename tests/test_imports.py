"""Every module imports without a running Spark session (no columns built at import)."""

import importlib
import pkgutil

import retailscope


def test_all_modules_import():
    names = [m.name for m in pkgutil.walk_packages(retailscope.__path__, "retailscope.")]
    for name in names:
        importlib.import_module(name)
    assert "retailscope.operators.ranking" in names
