"""Vocabularies and constants of the telemetry feature layout.

The vocabularies fix the output columns and their order, so that feature
tables built from different periods always line up column for column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Grid width: a bucket is [s, s + 15 min) of UTC epoch time.
BUCKET_MS = 15 * 60 * 1000
# Chunk width used to bound ordered operators (fills, grids): one UTC day.
CHUNK_MS = 24 * 60 * 60 * 1000

# Command subsystem groups (first four characters of a command code),
# case-sensitive, in output column order.
COMMAND_GROUPS = (
    "AXXX", "AAAA", "ASEQ", "ATTT", "APSF", "AMMM", "MOCS", "PENS", "PENE", "MPER",
    "MOCE", "MAPO", "SCMN", "AOOO", "ASSS", "AHHH", "ASXX", "AVVV", "ATMB", "PPNS",
    "PPNE", "APWF", "UPBS", "UPBE", "PDNS", "PDNE", "UDBS", "UDBE", "AACF", "OBCP",
    "ADMC", "Trig", "DISA",
)

# The five fixed command-group pairs flagged when both occur in a bucket.
COMMAND_PAIRS = (
    ("AMMM", "ATTT"), ("APSF", "ATTT"), ("AMMM", "APSF"), ("AAAA", "ATTT"), ("ASSS", "ATTT"),
)

# Pointing modes of the pointing timeline, in output column order.
POINTING_TYPES = (
    "EARTH", "SLEW", "ACROSS_TRACK", "MAINTENANCE", "NADIR", "INERTIAL",
    "RADIO_SCIENCE", "WARMUP", "D1PVMC", "SPECULAR", "D4PNPO", "D3POCM",
    "D2PLND", "D7PLTS", "D8PLTP", "D5PPHB", "SPOT", "D9PSPO",
)

# Event-log keywords, matched as case-sensitive substrings of the description.
EVENT_KEYWORDS = (
    "LOS", "AOS", "PHO_PENUMBRA_START", "PHO_PENUMBRA_END", "PHO_UMBRA_START", "PHO_UMBRA_END",
    "MAR_PENUMBRA_START", "MAR_PENUMBRA_END", "MAR_UMBRA_START", "MAR_UMBRA_END",
    "OCC_PHOBOS_START", "OCC_PHOBOS_END", "OCC_DEIMOS_START", "OCC_DEIMOS_END",
    "DEI_PENUMBRA_START", "DEI_PENUMBRA_END", "ASCEND", "DESCEND", "PERICENTER", "APOCENTER",
)

ANGLES = ("sa", "sx", "sy", "sz")

CONTEXT_COLUMNS = (
    "sunmars_km", "earthmars_km", "sunmarsearthangle_deg",
    "solarconstantmars", "eclipseduration_min", "occultationduration_min",
)

# Peak received power constant of the received-energy feature.
P_MAX = 2e17

TARGET = "NPWD2372"

# Window model selection: 7-hour closed windows stepped by 6 hours,
# 20% seeded shuffle holdout.
WINDOW_SIZE_MS = 7 * 60 * 60 * 1000
WINDOW_STEP_MS = 6 * 60 * 60 * 1000
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42

# The names of the raw sources, in feature merge order.
SOURCES = ("saaf", "dmop", "ftl", "evtf", "ltdata", "power")


def pair_name(first: str, second: str) -> str:
    """Column name of a command pair flag, e.g. AMMM_and_ATTT."""
    return f"{first}_and_{second}"


def pointing_name(mode: str) -> str:
    """Column name of a pointing-mode count, e.g. is_earth."""
    return f"is_{mode.lower()}"


@dataclass(frozen=True)
class FeatureConfig:
    """Everything the feature build needs beyond the source tables."""

    bucket_ms: int = BUCKET_MS
    chunk_ms: int = CHUNK_MS
    command_groups: tuple[str, ...] = COMMAND_GROUPS
    command_pairs: tuple[tuple[str, str], ...] = COMMAND_PAIRS
    pointing_types: tuple[str, ...] = POINTING_TYPES
    event_keywords: tuple[str, ...] = EVENT_KEYWORDS
    angles: tuple[str, ...] = ANGLES
    context_columns: tuple[str, ...] = CONTEXT_COLUMNS
    p_max: float = P_MAX
    target: str = TARGET
    keys: tuple[str, ...] = ("craft_id",)
    group_width: int = 4
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.chunk_ms % self.bucket_ms:
            raise ValueError("chunk width must be a whole number of buckets")
        if (24 * 60 * 60 * 1000) % self.bucket_ms:
            raise ValueError("bucket width must divide a day")

    @property
    def pair_columns(self) -> list[str]:
        return [pair_name(a, b) for a, b in self.command_pairs]

    @property
    def pointing_columns(self) -> list[str]:
        return [pointing_name(m) for m in self.pointing_types]

    @property
    def energy_columns(self) -> list[str]:
        return [f"energy_received_{a}" for a in self.angles]

    def feature_columns(self, with_target: bool = True) -> list[str]:
        """Feature columns after keys and bucket_start, in layout order."""
        cols = [
            *self.angles,
            *self.energy_columns,
            *self.command_groups,
            *self.pair_columns,
            *self.event_keywords,
            *self.pointing_columns,
            *self.context_columns,
        ]
        if with_target:
            cols.append(self.target)
        return cols

    def command_slice(self, start: int = 9, stop: int = 49) -> list[str]:
        """The dashboard's command slice: layout positions [start, stop).

        Position 0 is the bucket time, so positions count from the first
        feature at 1.
        """
        layout = ["bucket_start", *self.feature_columns(with_target=False)]
        return layout[start:stop]


DEFAULT = FeatureConfig()
