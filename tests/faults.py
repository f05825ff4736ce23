"""Fault injection helpers for crashing a job at a specific point."""

from __future__ import annotations

from tillhouse.sources.warehouse import Warehouse


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends ``BaseException`` to bypass the library's exception handlers."""


class CrashingWarehouse(Warehouse):
    """Warehouse over the same tables that crashes after writing the files for ``table``, just before or after publishing."""

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        exc_type: type[BaseException] = SimulatedCrash,
        after_publishing: bool = False,
    ):
        super().__init__(warehouse.spark, warehouse.root)
        self._doomed = table
        self._death = exc_type
        self._after_publishing = after_publishing

    def _publish(self, name: str, *args) -> None:
        if name != self._doomed or self._after_publishing:
            super()._publish(name, *args)
        if name == self._doomed:
            raise self._death(name)
