"""Locate vocabulary files for public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def vocabulary_file(name: str) -> Path:
    """Resolve ``name`` against ``TOKENIZER_DIR``, unless it is already an absolute path.

    The file is read on the driver; executors do not need a copy.
    """
    if Path(name).is_absolute():
        return Path(name)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the absolute path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return Path(os.environ["TOKENIZER_DIR"], name)
