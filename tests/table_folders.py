"""Where the test tables lie: ``TEST_DATA_DIR`` names the folder of table sets."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)
