"""Classification labels and thresholds for users, firms and days."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from tallyhouse.functions.columns import ColumnOrName, as_column, reusable


@dataclass(frozen=True, eq=False)
class LabelScale:
    """Ordered labels and the metric thresholds required for each.

    A row is assigned the first label whose thresholds are all met. A label may define thresholds
    for just the leading metrics. A null metric never meets a threshold.
    """

    bounds: Mapping[str, Sequence[float]]
    otherwise: str
    meets: Callable[[Column, float], Column] = operator.ge

    @property
    def labels(self) -> tuple[str, ...]:
        return (*self.bounds, self.otherwise)

    @reusable
    def label(self, *metrics: ColumnOrName) -> Column:
        first_label, *remaining_labels = self.bounds
        case_expr = when(self._earns(first_label, metrics), first_label)
        for label in remaining_labels:
            case_expr = case_expr.when(self._earns(label, metrics), label)
        return case_expr.otherwise(self.otherwise)

    @reusable
    def contradicts(self, label: ColumnOrName, *metrics: ColumnOrName) -> Column:
        """Check whether a row's metrics violate the thresholds of its assigned label."""
        violations = (
            (as_column(label) == name) & ~self._earns(name, metrics)
            for name in self.bounds
        )
        return reduce(operator.or_, violations)

    def _earns(self, label: str, metrics: Sequence[ColumnOrName]) -> Column:
        conditions = map(self.meets, map(as_column, metrics), self.bounds[label])
        return reduce(operator.and_, conditions)


# Minimum queries and active days per month.
ENGAGEMENT_LEVEL = LabelScale(
    {
        "High Frequency User": (20, 15),
        "Mid Frequency User": (10, 8),
        "Low Frequency User": (5, 3),
        "Occasional User": (1,),
    },
    otherwise="Inactive User",
)

# Minimum average feedback score.
QUALITY_LEVEL = LabelScale(
    {"High Quality": (4.5,), "Good Quality": (3.5,), "Average Quality": (2.5,)},
    otherwise="Needs Improvement",
)

# Minimum power score.
POWER_TIER = LabelScale(
    {
        "Power User": (80,),
        "High Value User": (60,),
        "Medium Value User": (40,),
        "Low Value User": (20,),
    },
    otherwise="Inactive User",
)

# Maximum months since the user was created.
TENURE_BAND = LabelScale(
    {"0-1 months": (1,), "1-3 months": (3,), "3-6 months": (6,), "6-12 months": (12,)},
    otherwise="12+ months",
    meets=operator.le,
)

# Minimum average feedback score and queries per active user.
FIRM_HEALTH = LabelScale(
    {
        "Excellent Health": (4.5, 10),
        "Good Health": (4.0, 5),
        "Fair Health": (3.5, 2),
        "Needs Attention": (3.0,),
    },
    otherwise="Critical Issues",
)

# Maximum days since the firm was created.
FIRM_MATURITY = LabelScale(
    {"New Firm": (30,), "Early Stage": (90,), "Growing": (180,), "Established": (365,)},
    otherwise="Mature",
    meets=operator.le,
)

# Minimum headcount.
FIRM_SIZE = LabelScale(
    {"Large Firm": (500,), "Medium Firm": (100,), "Small Firm": (25,)},
    otherwise="Boutique Firm",
)

# Minimum annual recurring revenue, in thousands.
ARR_TIER = LabelScale(
    {"High Value": (1000,), "Medium Value": (500,), "Standard Value": (100,)},
    otherwise="Entry Level",
)

# Minimum ratio of daily active users to firm headcount.
ADOPTION_LEVEL = LabelScale(
    {
        "High Adoption": (0.8,),
        "Good Adoption": (0.6,),
        "Moderate Adoption": (0.4,),
        "Low Adoption": (0.2,),
    },
    otherwise="Very Low Adoption",
)

# Minimum daily event count.
USAGE_VOLUME = LabelScale(
    {"High Volume": (10000,), "Medium Volume": (5000,), "Low Volume": (1000,)},
    otherwise="Minimal Usage",
)

# Minimum month-over-month growth, in percent.
GROWTH_TREND = LabelScale(
    {"Strong Growth": (20,), "Growing": (5,), "Stable": (-5,), "Declining": (-20,)},
    otherwise="Critical Decline",
)

# Labels for usage dominated by assistant, vault or workflow queries, respectively.
FOCUS_LABELS = ("Assistant-Focused", "Vault-Focused", "Workflow-Focused")

# Null id and invalid score rate thresholds, in percent. Exceeding either triggers the alert.
ALERT_THRESHOLDS = {"Critical": (5, 10), "Warning": (2, 5)}


@reusable
def usage_pattern(
    assistant: ColumnOrName, vault: ColumnOrName, workflow: ColumnOrName
) -> Column:
    """Label usage by the most-queried feature: balanced if all three tie, mixed if the top two do."""
    counts = [as_column(count) for count in (assistant, vault, workflow)]
    pattern = when(
        (counts[0] == counts[1]) & (counts[1] == counts[2]), "Balanced Usage"
    )
    for index, label in enumerate(FOCUS_LABELS):
        feature_count, other_a, other_b = counts[index:] + counts[:index]
        pattern = pattern.when(
            (feature_count > other_a) & (feature_count > other_b), label
        )
    return pattern.otherwise("Mixed Usage")


def alert_level(
    records: ColumnOrName, null_ids: ColumnOrName, invalid_scores: ColumnOrName
) -> Column:
    """Return Critical or Warning if either error rate exceeds its threshold, otherwise null."""

    def exceeds_rate(error_count: ColumnOrName, threshold_pct: int) -> Column:
        return as_column(error_count) * 100 > as_column(records) * threshold_pct

    return coalesce(
        *(
            when(
                exceeds_rate(null_ids, id_limit)
                | exceeds_rate(invalid_scores, score_limit),
                level,
            )
            for level, (id_limit, score_limit) in ALERT_THRESHOLDS.items()
        )
    )
