"""The frozen description of a grouped-means job.

One spec says which columns join the fact to the dimension, which side each
group key comes from, which measures are averaged and at what precision, and
whether dimension rows with unreadable measures are dropped first.  The batch
lake and the streaming job answer the same question with two specs that
differ exactly where their answers differ.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class GroupKey:
    """A grouping column: ``source`` on the ``side`` ('fact' or 'dim'), output as ``name``."""

    name: str
    side: str
    source: str | None = None

    @property
    def column(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class MeansSpec:
    join_key: str
    keys: tuple[GroupKey, ...]
    measures: tuple[str, ...] = ("height", "weight")
    precision: str = "double"
    require_all_measures: bool = False
    finite_only: bool = False
    stamp: str = "timestamp"

    def output_columns(self) -> list[str]:
        return [k.name for k in self.keys] + [f"avg_{m}" for m in self.measures] + [self.stamp]

    def key_names(self) -> list[str]:
        return [k.name for k in self.keys]

    def fact_sources(self) -> list[str]:
        return [k.column for k in self.keys if k.side == "fact"]

    def dim_sources(self) -> list[str]:
        return [k.column for k in self.keys if k.side == "dim"]


# Gold avg_stats of the batch lake: country from the dimension, each measure
# parsed on its own as a double, groups kept even when nothing parses.
BATCH_SPEC = MeansSpec(
    join_key="athlete_id",
    keys=(
        GroupKey("sport", "fact"),
        GroupKey("medal", "fact"),
        GroupKey("sex", "dim"),
        GroupKey("bio_country_noc", "dim", "country_noc"),
    ),
    precision="double",
    require_all_measures=False,
    stamp="timestamp",
)

# Running means of the streaming job: country from the message, and a
# dimension row only counts when both measures read as 32-bit floats.
STREAM_SPEC = MeansSpec(
    join_key="athlete_id",
    keys=(
        GroupKey("sport", "fact"),
        GroupKey("medal", "fact"),
        GroupKey("sex", "dim"),
        GroupKey("country_noc", "fact"),
    ),
    precision="float",
    require_all_measures=True,
    stamp="calculation_time",
)
