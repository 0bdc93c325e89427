"""Producer jobs: requests, validation, publishing and delivery reports."""
