"""Fault injection for verifying that a deployment recovers from a failed run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from rollbook.schemas import Table
from rollbook.storage.warehouse import Transaction, Warehouse


class InjectedFailure(RuntimeError):
    """Raised when a run reaches a configured failure point."""


@dataclass(frozen=True)
class FailurePoint:
    """A failure to inject once a table's files are written, either before or after the commit."""

    table: Table
    after_publishing: bool = False


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails once at each of the given failure points, in order."""

    def __init__(self, warehouse: Warehouse, failure_points: Iterable[FailurePoint]):
        super().__init__(warehouse.spark, str(warehouse.root))
        self.stops = list(failure_points)

    def publish(self, transaction: Transaction) -> None:
        failure_point = next(iter(self.stops), None)
        if failure_point is None or not transaction.changes().get(
            failure_point.table.full_name
        ):
            super().publish(transaction)
            return
        self.stops.pop(0)
        if failure_point.after_publishing:
            super().publish(transaction)
        raise InjectedFailure(f"stopped at {failure_point.table.full_name}")
