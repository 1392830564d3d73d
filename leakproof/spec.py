"""Column roles and protocol defaults of a labelled table."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of one labelled table.

    ``columns`` is the full export header in file order (key first).  The
    ``numeric`` and ``categorical`` lists are the model features in declared
    order; ``prohibited`` columns must never reach a model; ``slices`` are the
    columns test metrics are broken down by.
    """

    key: str
    columns: tuple[str, ...]
    target: str
    positive: str
    negative: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    prohibited: tuple[str, ...]
    count_columns: tuple[str, ...] = ()
    slices: tuple[str, ...] = ()
    seed: int = 20260719
    test_fraction: float = 0.2
    folds: int = 5
    extra: dict = field(default_factory=dict)

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def export_columns(self) -> tuple[str, ...]:
        """All columns except the key, in file order."""
        return tuple(c for c in self.columns if c != self.key)

    @property
    def group_columns(self) -> tuple[str, ...]:
        """Feature columns in file order: the identity of a feature group."""
        allowed = set(self.features)
        return tuple(c for c in self.export_columns if c in allowed)


# The web-shop session export: header in file order, then the column roles.
SESSION_COLUMNS = (
    "session_id",
    "Administrative", "Administrative_Duration",
    "Informational", "Informational_Duration",
    "ProductRelated", "ProductRelated_Duration",
    "BounceRates", "ExitRates", "PageValues", "SpecialDay",
    "Month", "OperatingSystems", "Browser", "Region", "TrafficType",
    "VisitorType", "Weekend", "Revenue",
)

SESSION_SPEC = TableSpec(
    key="session_id",
    columns=SESSION_COLUMNS,
    target="Revenue",
    positive="TRUE",
    negative="FALSE",
    numeric=(
        "Administrative", "Administrative_Duration",
        "Informational", "Informational_Duration",
        "ProductRelated", "ProductRelated_Duration",
        "BounceRates", "ExitRates", "SpecialDay",
    ),
    categorical=(
        "Month", "OperatingSystems", "Browser", "Region", "TrafficType",
        "VisitorType", "Weekend",
    ),
    prohibited=("PageValues",),
    count_columns=("Administrative", "Informational", "ProductRelated"),
    slices=("Month", "VisitorType", "Weekend"),
)

# Recall floors of the constrained operating points and the F-beta used to
# choose a threshold.
RECALL_FLOORS = (0.5, 0.6, 0.7)
FBETA = 2.0
DEFAULT_THRESHOLD = 0.5
GATE_MARGIN = 0.01
