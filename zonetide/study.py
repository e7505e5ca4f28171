"""Study configuration: year range, geographic area, filters and clustering settings."""

from dataclasses import dataclass

from zonetide.columns import CHANGE_KPIS, CLUSTER_FEATURES


@dataclass(frozen=True)
class BoundingBox:
    """An area in degrees of latitude and longitude. Bounds are exclusive."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class Study:
    """Settings shared by every step.

    Attributes:
        min_year: First year of the panel, and the base year of every comparison.
        max_year: Last year of the panel, and the target year of every comparison.
        box: Places outside this bounding box are treated as geocoding errors.
        unassigned_zone: The sentinel zone code that sources use for rows with no zone.
        incident_categories: Categories of the incident label list to count.
        skipped_registers: Place registers that are loaded but excluded from the counts.
        dropped_place_labels: Labels to exclude because they do not indicate how a zone is used.
        min_base_incidents: A zone's incidents are ranked only if the base-year count exceeds this
            threshold, because small counts produce large percentage changes.
        vehicle_ages: Whether to add the optional vehicle-age source to the panel.
        categories_from_data: Whether the panel counts every place category found in the data,
            instead of the nine default categories.
        all_shape_properties: Whether maps include every property of the shape files, instead of
            only code, name and district.
        cluster_features: The KPIs whose changes are used as clustering features.
        cluster_counts: The values of k for which cluster labels and profiles are published.
        seed: Random seed for clustering.
    """

    min_year: int = 2015
    max_year: int = 2018
    box: BoundingBox = BoundingBox(south=41.0, north=42.0, west=2.0, east=2.5)
    unassigned_zone: int = 99
    incident_categories: tuple[str, ...] = ("contado",)
    skipped_registers: tuple[str, ...] = ("roba_amiga",)
    dropped_place_labels: tuple[str, ...] = (
        "Arxius municipals",
        "Altres",
        "Interiors d'illa",
    )
    min_base_incidents: int = 1000
    vehicle_ages: bool = False
    categories_from_data: bool = False
    all_shape_properties: bool = False
    cluster_features: tuple[str, ...] = CLUSTER_FEATURES
    cluster_counts: tuple[int, ...] = (3, 4)
    seed: int = 55

    def __post_init__(self) -> None:
        if self.min_year > self.max_year:
            raise ValueError(
                f"min_year {self.min_year} is after max_year {self.max_year}"
            )
        if not self.cluster_features or set(self.cluster_features) - set(CHANGE_KPIS):
            raise ValueError(f"cluster_features must be some of {CHANGE_KPIS}")
        if min(self.cluster_counts, default=0) < 1:
            raise ValueError("cluster_counts must be one or more positive numbers")

    @property
    def years(self) -> range:
        """All years from `min_year` to `max_year`, inclusive."""
        return range(self.min_year, self.max_year + 1)

    @property
    def period(self) -> tuple[int, int]:
        """The base year and the target year."""
        return self.min_year, self.max_year


DEFAULT_STUDY = Study()
