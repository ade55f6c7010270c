"""Read-only checks on deliveries, rules, labels and the report."""
