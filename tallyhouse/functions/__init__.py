"""Business rules as column expressions: dates, exact arithmetic, labels and the power score."""
