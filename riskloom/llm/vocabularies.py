"""Tokenizer file path resolution. The files are read once on the driver and shipped to the executors."""

import os
from pathlib import Path


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``filename`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)
