"""The library stands alone: it imports nothing outside itself and Spark's stack."""

from __future__ import annotations

import ast
import pathlib

import tallyline

ALLOWED_ROOTS = {"tallyline", "pyspark", "pandas", "pyarrow", "numpy", "__future__"}
OPTIONAL = "llm"  # a part with further dependencies, which no other part may import


def test_library_imports_only_itself_and_the_spark_stack():
    import sys

    stdlib = set(sys.stdlib_module_names)
    root = pathlib.Path(tallyline.__file__).parent
    for path in root.rglob("*.py"):
        if path.relative_to(root).parts[0] == OPTIONAL:
            continue
        tree = ast.parse(path.read_text())
        for node in ast.walk(tree):
            names = []
            if isinstance(node, ast.Import):
                names = [a.name for a in node.names]
            elif isinstance(node, ast.ImportFrom) and node.module:
                names = [node.module]
            for name in names:
                top = name.split(".")[0]
                assert not name.startswith(f"tallyline.{OPTIONAL}"), f"{path.name} imports {name}"
                assert top in ALLOWED_ROOTS or top in stdlib, f"{path.name} imports {name}"
