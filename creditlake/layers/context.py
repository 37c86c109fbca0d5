"""Run context: where a run writes, which run it is and when it runs."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from creditlake.layers.store import DEFAULT_FORMAT, layer_path


@dataclass(frozen=True)
class RunContext:
    """Everything a run needs to name its outputs; tests fix every field.

    ``root`` is the environment root (``<root>/bronze``, ``/silver``, ``/gold``,
    ``/audit``, ``/quality``); ``run_ts`` stamps every row the run writes.
    """

    root: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    fmt: str = DEFAULT_FORMAT

    def path(self, layer: str, name: str) -> str:
        return layer_path(self.root, layer, name)

    @property
    def audit_path(self) -> str:
        return self.path("audit", "control_metadata")

    @property
    def results_path(self) -> str:
        return self.path("quality", "dq_results")
