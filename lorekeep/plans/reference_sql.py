"""Reference SQL for the jobs whose answer plain SQL can state.

Each ``sql/<name>.sql`` file computes what the job of the same name returns,
over views named like the stored tables (``edge_lines``, ``creature_records``,
``spell_docs``, ``wiki_pages``).  The SQL is an independent statement of the
result, used to test the Spark jobs; ``{other}`` inlines another file as a
subquery and ``{pagerank_rounds_K}`` inlines the rank rounds up to ``K``.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\{([a-z_]+?)(?:_(\d+))?\}")


def _raw(name: str) -> str:
    return resources.files("lorekeep.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("lorekeep.plans").joinpath("sql").iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, rounds: int | None = None) -> str:
    """The SQL text of ``name`` with every ``{...}`` reference expanded."""
    text = _raw(name)
    if rounds is not None:
        text = text.replace("{rounds}", str(rounds))

    def expand(m: re.Match) -> str:
        ref, k = m.group(1), m.group(2)
        if ref == "rounds":
            return m.group(0)
        if k is not None:
            return reference_sql(ref, int(k))
        return reference_sql(m.group(0)[1:-1])

    body = _REF.sub(expand, text)
    return "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
