"""Path resolution for tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and shipped with the tasks, so executors need no local copy.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
