"""Magnitude and depth categories."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Scale:
    """Labels with inclusive lower magnitude thresholds, in descending order, plus a default."""

    steps: dict[str, float]
    otherwise: str

    def label(self, mag: Column) -> Column:
        """Return the label for `mag`. A null magnitude gets the lowest label."""
        (top_name, top_threshold), *lower_steps = self.steps.items()
        label = when(mag >= top_threshold, top_name)
        for name, threshold in lower_steps:
            label = label.when(mag >= threshold, name)
        return label.otherwise(self.otherwise)

    def capitalised(self) -> "Scale":
        """Return a copy of this scale with capitalised labels."""
        steps = {name.capitalize(): threshold for name, threshold in self.steps.items()}
        return Scale(steps, self.otherwise.capitalize())

    @property
    def names(self) -> list[str]:
        """All labels, in ascending order of magnitude."""
        return [self.otherwise, *reversed(self.steps)]


# Scales for the stored magnitude category, event-count alerts and impact-score alerts.
MAGNITUDE_CATEGORIES = Scale(
    {"Destructive": 7.0, "Strong": 6.0, "Moderate": 4.5}, "Minor"
)
ALERT_LEVELS = Scale({"red": 6.0, "orange": 5.0, "yellow": 4.0}, "green")
IMPACT_LEVELS = Scale(
    {"Red (High Alert)": 7.0, "Orange (Moderate)": 5.5, "Yellow (Low)": 4.0},
    "Green (Minor)",
)


def depth_category(depth_km: Column) -> Column:
    """Return 'Deep' for depths over 70 km and 'shallow' otherwise, including for nulls."""
    return when(depth_km > 70, "Deep").otherwise("shallow")


def is_shallow_focus(depth_km: Column) -> Column:
    """Check whether the focal depth is less than 70 km."""
    return depth_km < 70


def is_deep_focus(depth_km: Column) -> Column:
    """Check whether the focal depth is greater than 300 km."""
    return depth_km > 300


def has_tsunami_flag() -> Column:
    """Check whether a row's tsunami flag is set."""
    return col("tsunami") == 1


def is_blast() -> Column:
    """Check whether the event `type` is a blast or explosion; null if `type` is null."""
    return col("type").rlike("(?i)blast|explosion")
