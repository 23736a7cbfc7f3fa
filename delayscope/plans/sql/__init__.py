"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each ``NAME.sql`` reads the tables as views under their own names. A
``{other}`` placeholder stands for the text of ``other.sql`` as a subquery,
so shared steps (message parsing, the rolling scan) are written once.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not _is_part(f[:-4]))


def _is_part(name: str) -> bool:
    return name in {"parsed_messages", "rolling_scan", "delay_log_parsed"}


def reference_sql(name: str) -> str:
    """The full SQL text of ``name`` with every placeholder expanded."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text)
