"""Where tokenizer files are found and how their content reaches the workers."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

_LOADED: dict[tuple, Any] = {}


def tokenizer_path(name: str, path: str | None = None) -> str:
    """``path`` if given, else ``name`` in the folder that TOKENIZER_DIR names."""
    if path:
        return path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(folder, name)


def once_per_worker(build: Callable[..., Any], path: str) -> Any:
    """``build(path)``, kept for as long as the Python worker lives.

    Workers are reused between tasks, so the words they have learnt to encode
    serve all their later tasks too.
    """
    key = (build, path)
    if key not in _LOADED:
        _LOADED[key] = build(path)
    return _LOADED[key]
