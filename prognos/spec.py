"""Column roles of the truck sensor panel.

The readouts table has two keys, eight cumulative counters and six histograms
whose bins are stored as ``<group>_<bin>`` columns.  ``PanelSpec`` bundles the
roles so operators take them as one parameter; ``DEFAULT_SPEC`` describes the
readouts table as delivered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# The eight counter channels, in the order features are derived for them.
COUNTERS: tuple[str, ...] = (
    "s171_0", "s666_0", "s427_0", "s837_0", "s309_0", "s835_0", "s370_0", "s100_0",
)

# Histogram groups and their bin counts, in feature order.
HISTOGRAMS: dict[str, int] = {
    "s167": 10, "s272": 10, "s291": 11, "s158": 10, "s459": 20, "s397": 36,
}

# Column order of the readouts file: counters and histogram groups interleaved.
_FILE_LAYOUT: tuple[str, ...] = (
    "s171_0", "s666_0", "s427_0", "s837_0", "s167", "s309_0", "s272", "s835_0",
    "s370_0", "s291", "s158", "s100_0", "s459", "s397",
)


def bin_columns(group: str, bins: int | None = None) -> list[str]:
    """Bin column names of one histogram group, in numeric suffix order."""
    n = HISTOGRAMS[group] if bins is None else bins
    return [f"{group}_{i}" for i in range(n)]


def _sensor_order() -> tuple[str, ...]:
    out: list[str] = []
    for item in _FILE_LAYOUT:
        out.extend(bin_columns(item) if item in HISTOGRAMS else [item])
    return tuple(out)


# The 105 sensor columns in file order.
SENSORS: tuple[str, ...] = _sensor_order()
BINS: tuple[str, ...] = tuple(c for c in SENSORS if c not in COUNTERS)


def histogram_groups_of(columns: list[str]) -> dict[str, list[str]]:
    """Groups ``<group>_<i>`` columns by prefix, each ordered by numeric suffix.

    Suffixes are parsed while planning, so ``_10`` follows ``_9``.
    """
    groups: dict[str, list[tuple[int, str]]] = {}
    for c in columns:
        m = re.fullmatch(r"(.+)_(\d+)", c)
        if m:
            groups.setdefault(m.group(1), []).append((int(m.group(2)), c))
    return {g: [c for _, c in sorted(v)] for g, v in groups.items()}


@dataclass(frozen=True)
class PanelSpec:
    """Roles of the columns of a panel of per-entity time series."""

    entity: str = "vehicle_id"
    time: str = "time_step"
    counters: tuple[str, ...] = COUNTERS
    histograms: dict[str, int] = field(default_factory=lambda: dict(HISTOGRAMS))
    sensors: tuple[str, ...] = SENSORS
    label: str = "in_study_repair"
    study_length: str = "length_of_study_time_step"
    # Observation-length proxies: features that leak the label through how long a
    # truck was observed, so they are never model inputs.
    leak_proxies: tuple[str, ...] = ("readout_count", "mean_time_step")

    @property
    def keys(self) -> tuple[str, str]:
        return (self.entity, self.time)

    @property
    def bins(self) -> tuple[str, ...]:
        return tuple(c for c in self.sensors if c not in self.counters)

    def bin_columns(self, group: str) -> list[str]:
        return [f"{group}_{i}" for i in range(self.histograms[group])]


DEFAULT_SPEC = PanelSpec()

# Feature name lists in model-input order (105 sensors, then derived features).
def model_feature_names(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    names = list(spec.sensors)
    for c in spec.counters:
        names += [f"{c}_rolling_mean", f"{c}_rolling_std", f"{c}_delta"]
    for g in spec.histograms:
        names += [f"{g}_mean_index", f"{g}_entropy", f"{g}_max_bin"]
    for g in spec.histograms:
        names += [f"{g}_mean_index_rolling_mean", f"{g}_mean_index_rolling_std", f"{g}_mean_index_delta"]
    return names
