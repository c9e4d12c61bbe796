"""Path resolution for the vocabulary files used by the built-in queries."""

from __future__ import annotations

import os

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path to `filename` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)
