"""Tokenizer file loading. Files are read on the driver and broadcast, so executors need no local copy."""

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes, which no vocabulary should be."
        )
    return Path(path).read_bytes()
