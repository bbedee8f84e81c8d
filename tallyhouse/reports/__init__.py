"""Power user, user, firm and platform reports built on the warehouse models."""
