"""DataFrame-to-DataFrame operators: business rules, reports and shared utilities."""
